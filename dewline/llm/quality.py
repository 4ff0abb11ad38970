"""Document-level and host-level quality filtering.

A page from a low-quality site can pass every rule and still be junk, so failures are also aggregated
per host. Rates are noisy for hosts with few pages, so each is shrunk towards the mean across hosts
using a beta prior fitted to the per-host rates (empirical Bayes).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.llm import documents
from dewline.llm.staging import ScratchSpace, join_lookup, materialise

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3

# Minimum and maximum prior weight, as a pseudo-count of documents. Without the upper bound, hosts
# with near-identical rates would give a prior that no evidence could outweigh.
_PRIOR_WEIGHT_BOUNDS = (2.0, 1_000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Quality thresholds. The first two are the base rules; ``max_host_failure_rate`` applies to the smoothed rate."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_symbols_per_100_words: int = 25
    max_dup_line_percent: int = 50
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        too_repetitive = 100 * F.col(
            "n_repeat_words"
        ) > self.max_repeat_word_percent * F.col("n_words")
        return (F.col("n_words") < self.min_words) | too_repetitive

    def failed(self) -> Column:
        too_many_symbols = 100 * F.col(
            "n_symbols"
        ) > self.max_symbols_per_100_words * F.col("n_words")
        too_many_dup_lines = 100 * F.col(
            "n_dup_lines"
        ) > self.max_dup_line_percent * F.col("n_lines")
        return self.base_failed() | too_many_symbols | too_many_dup_lines


def evaluate_quality(
    docs: DataFrame,
    host: Column | str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
    carry: Sequence[str] = ("*",),
) -> DataFrame:
    """Compute quality signals and pass/fail flags over each full text. Returns one row per input row, with:

    - ``document``: a struct of the ``carry`` columns, which may have any names;
    - ``n_words``; ``word_chars``, the code points in those words; ``n_symbols``; ``n_lines``, the lines
      containing a word; ``n_dup_lines``, those that duplicate an earlier line; ``n_repeat_words``,
      the words covered by a repeated word trigram;
    - ``base_failed`` if a base rule fails, and ``failed`` if any rule fails;
    - ``host`` and ``host_failure_rate``, the smoothed fraction of its documents that fail;
    - ``kept``: whether both the document and its host pass.

    A null or empty text has no words and fails. A document with a null host is evaluated on its
    text alone. Duplicate rows are counted separately. A value exactly at a threshold passes. Empty
    input gives an empty result. Texts are read once and only per-host counts are shuffled, unless
    there are too many hosts to broadcast.
    """
    host = (F.col(host) if isinstance(host, str) else host).cast("string").alias("host")
    signals = _with_quality_signals(
        docs.select(documents.passthrough_struct(carry), host, documents.text())
    )
    flagged_docs = materialise(
        signals.withColumns(
            {"base_failed": thresholds.base_failed(), "failed": thresholds.failed()}
        ),
        "quality",
    )
    host_rates = compute_host_failure_rates(flagged_docs).select(
        "host", "host_failure_rate"
    )
    host_passes = F.coalesce(
        F.col("host_failure_rate") <= thresholds.max_host_failure_rate, F.lit(True)
    )
    return join_lookup(flagged_docs, host_rates, "host", "left").withColumn(
        "kept", ~F.col("failed") & host_passes
    )


def filter_by_quality(
    docs: DataFrame,
    host: Column | str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the input rows that pass ``evaluate_quality``, unchanged."""
    return evaluate_quality(docs, host, thresholds).filter("kept").select("document.*")


def compute_host_failure_rates(flagged_docs: DataFrame) -> DataFrame:
    """Aggregate ``failed`` flags by ``host`` into ``documents``, ``failures`` and a smoothed ``host_failure_rate``."""
    counts = [F.count("*").alias("documents"), F.count_if("failed").alias("failures")]
    with ScratchSpace(flagged_docs.sparkSession, "hosts") as scratch:
        host_counts = scratch.write(
            flagged_docs.filter(F.col("host").isNotNull()).groupBy("host").agg(*counts)
        )
        prior_mean, prior_weight = _fit_beta_prior(host_counts)
        smoothed_rate = (F.col("failures") + prior_mean * prior_weight) / (
            F.col("documents") + prior_weight
        )
        return materialise(
            host_counts.withColumn("host_failure_rate", smoothed_rate), "host-rates"
        )


def _fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and weight (in documents) by the method of moments.

    Hosts are weighted equally regardless of size. The prior's variance is the variance of the host
    rates minus the sampling variance expected for hosts of those sizes.
    """
    rate = F.col("failures") / F.col("documents")
    mean, variance, mean_inverse_size = host_counts.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("documents"))
    ).first()
    min_weight, max_weight = _PRIOR_WEIGHT_BOUNDS
    if mean is None or not 0 < mean < 1 or mean_inverse_size == 1:
        return mean or 0.0, max_weight
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    return mean, (
        min(max(1 / correlation - 1, min_weight), max_weight)
        if correlation > 0
        else max_weight
    )


def _with_quality_signals(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its quality signals. Each intermediate array gets a column so it is computed only once."""
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(documents.WORD_PATTERN)
    )
    tokenised = df.withColumns(
        {"words": documents.words(text), "lines": lines_with_words}
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
    }
    with_ngrams = tokenised.withColumn("windows", _sorted_windows(words))
    return with_ngrams.select(
        "document",
        "host",
        *[count.cast("bigint").alias(name) for name, count in counts.items()],
    )


def _sorted_windows(words: Column) -> Column:
    """Return all word n-grams with their positions, sorted so that duplicates are adjacent.

    The hash is the first sort key, so it resolves most comparisons.
    """
    ngram_count = F.greatest(F.size(words) - (_WINDOW_WORDS - 1), F.lit(0))
    ngrams = F.arrays_zip(
        *[F.slice(words, 1 + offset, ngram_count) for offset in range(_WINDOW_WORDS)]
    )

    def build_entry(ngram: Column, position: Column) -> Column:
        return F.struct(
            F.xxhash64(ngram).alias("hash"),
            ngram.alias("window"),
            position.alias("position"),
        )

    return F.sort_array(F.transform(ngrams, build_entry))


def _count_repeated_words(ngrams: Column) -> Column:
    def get_repeated_positions(left: Column, right: Column) -> Column:
        positions = [
            entry["position"] + offset
            for entry in (left, right)
            for offset in range(_WINDOW_WORDS)
        ]
        return F.when(
            (left["hash"] == right["hash"]) & (left["window"] == right["window"]),
            F.array(*positions),
        )

    repeated_positions = F.zip_with(
        ngrams, F.slice(ngrams, 2, F.size(ngrams)), get_repeated_positions
    )
    return F.size(F.array_distinct(F.flatten(F.array_compact(repeated_positions))))
