"""Character n-gram language models of accepted and rejected URLs, with a calibrated likelihood ratio.

Each is a variable-order Markov model. Witten-Bell smoothing interpolates between the estimates from a
context and its shorter suffix, weighting the longer context by how often it was observed. A URL's
score is the mean, over its characters, of log P(rejected model) - log P(accepted model).
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.llm.staging import ScratchSpace, join_lookup, materialise

_CLASSES = ("accepted", "rejected")

# Normalised URLs use only the 94 visible ASCII characters. These two sentinels mark the start and end.
_START, _END = "\x02", "\x03"
_ALPHABET_SIZE = 95

_HOLDOUT_MODULUS = 5
_BINS_PER_NAT = 256
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class UrlModel:
    """URL classifier with per-class counts of n-grams up to ``order`` (``grams``) and their sums by prefix (``contexts``)."""

    order: int
    grams: DataFrame
    contexts: DataFrame
    slope: float = 1.0
    intercept: float = 0.0

    def score(self, urls: DataFrame) -> DataFrame:
        """Return the ``score`` and rejection ``probability`` for each ``form``. Input values must be distinct."""
        url_ngrams = urls.select("form", _explode_ngrams(self.order))
        with ScratchSpace(urls.sparkSession, "url-grams") as scratch:
            log_ratios = scratch.write(
                self._log_ratios(url_ngrams.select("gram").distinct())
            )
            scores = (
                join_lookup(url_ngrams, log_ratios, "gram")
                .groupBy("form")
                .agg(F.avg("log_ratio").alias("score"))
            )
            probability = 1 / (
                1 + F.exp(-(self.slope * F.col("score") + self.intercept))
            )
            return materialise(
                scores.withColumn("probability", probability), "url-scores"
            )

    def _log_ratios(self, ngrams: DataFrame) -> DataFrame:
        suffixes = ngrams.select("gram", _explode_suffixes(self.order)).withColumn(
            "context", _ngram_context()
        )
        suffix_counts = join_lookup(
            join_lookup(suffixes, self.grams, "suffix", "left"),
            self.contexts,
            "context",
            "left",
        ).fillna(0)
        count_columns = [
            name + stat for name in _CLASSES for stat in ("", "_total", "_kinds")
        ]
        shortest_first = F.sort_array(
            F.collect_list(F.struct(F.length("suffix"), *count_columns))
        )
        by_ngram = suffix_counts.groupBy("gram").agg(shortest_first.alias("orders"))
        return by_ngram.select(
            "gram",
            F.log(
                _smoothed_probability("rejected") / _smoothed_probability("accepted")
            ).alias("log_ratio"),
        )


def fit_url_model(examples: DataFrame, order: int = 5) -> UrlModel | None:
    """Fit a model on the ``form`` and ``rejected`` columns. Return None if either class has no examples.

    Examples are deduplicated so that a frequent URL cannot dominate, and rows with nulls are dropped.
    Calibration uses a 20% holdout set, scored by a model trained on the rest; the final model is
    trained on all examples. Calibration is skipped if either split is missing a class.
    """
    if order < 1:
        raise ValueError("the order is at least 1")
    is_holdout = F.pmod(F.xxhash64("form"), F.lit(_HOLDOUT_MODULUS)) == 0
    with ScratchSpace(examples.sparkSession, "url-fit") as scratch:
        urls = scratch.write(
            examples.select("form", "rejected")
            .dropna()
            .distinct()
            .withColumn("held_out", is_holdout)
        )
        class_splits = urls.select("rejected", "held_out").distinct().collect()
        if len({row.rejected for row in class_splits}) < 2:
            return None
        ngram_counts = materialise(_count_ngrams(urls, order), "url-gram-counts")
        model = UrlModel(
            order,
            ngram_counts,
            materialise(_count_contexts(ngram_counts), "url-context-counts"),
        )
        if len(class_splits) < 4:
            return model

        train_counts = scratch.write(
            _count_ngrams(urls.filter(~F.col("held_out")), order)
        )
        train_model = UrlModel(
            order, train_counts, scratch.write(_count_contexts(train_counts))
        )
        scored = urls.join(
            train_model.score(urls.filter("held_out").select("form").distinct()), "form"
        )
        slope, intercept = _fit_platt_scaling(scored)
        return replace(model, slope=slope, intercept=intercept)


def _explode_ngrams(order: int) -> Column:
    """Explode ``form`` into padded n-grams, one ending at each character and one at the end marker."""
    padded = F.concat(F.lit(_START * (order - 1)), "form", F.lit(_END))
    return F.explode(
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order}}}))"), 1)
    ).alias("gram")


def _explode_suffixes(order: int) -> Column:
    return F.explode(
        F.array(*[F.right("gram", F.lit(length + 1)) for length in range(order)])
    ).alias("suffix")


def _ngram_context() -> Column:
    return F.left("suffix", F.length("suffix") - 1)


def _count_ngrams(urls: DataFrame, order: int) -> DataFrame:
    """Count the highest-order n-grams per class, then sum them by suffix to get the lower-order counts."""
    class_counts = F.count_if(~F.col("rejected")).alias("accepted"), F.count_if(
        "rejected"
    ).alias("rejected")
    max_order_counts = (
        urls.select("rejected", _explode_ngrams(order))
        .groupBy("gram")
        .agg(*class_counts)
    )
    suffixes = max_order_counts.select(*_CLASSES, _explode_suffixes(order))
    return suffixes.groupBy("suffix").agg(
        *[F.sum(name).alias(name) for name in _CLASSES]
    )


def _count_contexts(ngram_counts: DataFrame) -> DataFrame:
    totals = [F.sum(name).alias(f"{name}_total") for name in _CLASSES]
    distinct_counts = [
        F.count_if(F.col(name) > 0).alias(f"{name}_kinds") for name in _CLASSES
    ]
    return ngram_counts.groupBy(_ngram_context().alias("context")).agg(
        *totals, *distinct_counts
    )


def _smoothed_probability(class_name: str) -> Column:
    """Return a class's Witten-Bell probability of an n-gram's last character, from ``orders`` sorted shortest first."""

    def interpolate(lower_order: Column, counts: Column) -> Column:
        total = counts[f"{class_name}_total"]
        num_distinct = counts[f"{class_name}_kinds"]
        return F.when(
            total > 0,
            (counts[class_name] + num_distinct * lower_order) / (total + num_distinct),
        ).otherwise(lower_order)

    return F.aggregate("orders", F.lit(1 / _ALPHABET_SIZE), interpolate)


def _fit_platt_scaling(scored: DataFrame) -> tuple[float, float]:
    """Fit Platt scaling (Platt, 1999) with balanced class weights and return the slope and intercept.

    The fit uses a histogram of scores. Scores are log ratios of counts, so the number of bins is bounded.
    """
    binned = (F.round(F.col("score") * _BINS_PER_NAT) / _BINS_PER_NAT).alias("score")
    histogram = np.array(
        sorted(scored.groupBy(binned, "rejected").count().collect()), float
    )
    score = histogram[:, 0]
    rejected = histogram[:, 1] > 0
    count = histogram[:, 2]
    class_size = np.where(rejected, count[rejected].sum(), count[~rejected].sum())

    # Label smoothing keeps the slope finite when the classes are perfectly separable.
    label = np.where(rejected, class_size + 1, 1) / (class_size + 2)
    weight = count / class_size
    design = np.column_stack([score, np.ones(len(score))])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        predicted = (1 + np.tanh(design @ coefficients / 2)) / 2
        hessian = design.T @ (design * (weight * predicted * (1 - predicted))[:, None])
        coefficients += np.linalg.lstsq(
            hessian, design.T @ (weight * (label - predicted))
        )[0]
    return float(coefficients[0]), float(coefficients[1])
