"""Tests for source mixing: per-source targets, proportional interleaving and output order."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from dewline.llm.mixing import MixConfig, mix_sources
from dewline.llm.prefix_sums import with_running_total
from dewline.llm.settings import MIX_CONFIG
from dewline.llm.staging import ScratchSpace
from dewline.session import setting
from tests.building import collect_sorted_tuples, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, split_words


@pytest.fixture
def many_ranges(spark):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        yield


def make_corpus(counts: dict) -> list[tuple]:
    """Build the given number of ten-word documents for each source."""
    return [
        (doc_id, prose(doc_id, 10), source)
        for doc_id, source in enumerate(Counter(counts).elements())
    ]


def test_running_totals_continue_across_range_partitions_of_a_large_group(
    spark, many_ranges
):
    df = spark.range(900).withColumn(
        "group", F.greatest(F.floor(F.col("id") / 100), F.lit(6))
    )
    with ScratchSpace(spark, "test") as scratch:
        result = with_running_total(
            df, "total", F.col("id"), ["id"], scratch, by=["group"]
        )
        totals = collect_sorted_tuples(result, "id", "total")
    assert totals == [
        (n, sum(range(0 if n < 700 else n // 100 * 100, n + 1))) for n in range(900)
    ]


def test_redistributes_exhausted_source_budget_and_interleaves_proportionally(
    spark, many_ranges
):
    # In code point order with null last, the weights are 3, 1, 2 and 3. "B" can supply only 200 of the 6,000 words.
    rows = make_corpus({"B": 10, "a": 140, "é": 100, None: 150})
    targets = {"B": 200, "a": 5_800 / 6, "é": 5_800 / 3, None: 2_900}
    mix = mix_sources(documents(spark, rows), MIX_CONFIG)

    by_source = collect_tuples(
        mix.usage()
        .groupBy("document.source", "target")
        .agg(F.sum("taken"), F.max("taken"))
    )
    assert {source: target for source, target, _, _ in by_source} == pytest.approx(
        targets
    )
    assert all(
        abs(total_taken - target) <= 10 and max_taken <= 20
        for _, target, total_taken, max_taken in by_source
    )

    order = collect_tuples(mix.documents(), "source", "doc_id")
    assert len(order) == 600
    for end in range(10, 600, 7):
        prefix_counts = Counter(source for source, _ in order[:end])
        assert all(
            abs(prefix_counts[source] - end * target / 6_000) <= 2
            for source, target in targets.items()
        )
    first_epoch = [doc_id for source, doc_id in order if source is None][:150]
    assert sorted(first_epoch) == list(range(250, 400)) != first_epoch
    rerun = mix_sources(documents(spark, rows[::-1]).repartition(5), MIX_CONFIG)
    assert collect_tuples(rerun.documents(), "source", "doc_id") == order


def test_supports_named_weights_and_custom_size_column(spark):
    docs = documents(spark, make_corpus({"a": 50, "b": 50, "unnamed": 50, None: 50}))
    mixed = mix_sources(
        docs, MixConfig({"a": 2, "b": 1, None: 1}, budget=0.4), size=F.lit(3)
    ).documents()
    assert mixed.dtypes == docs.dtypes
    assert dict(collect_tuples(mixed.groupBy("source").count())) == {
        "a": 40,
        "b": 20,
        None: 20,
    }


def test_oversized_budget_repeats_edge_case_rows_for_max_epochs(spark):
    usage = mix_sources(
        documents(spark, EDGE_CASE_ROWS), MixConfig([1], budget=5, max_epochs=2)
    ).usage()
    expected = [
        (doc_id, len(split_words(text)), 2 * len(split_words(text)))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert Counter(
        collect_tuples(usage, "document.doc_id", "size", "taken")
    ) == Counter(expected)


def test_empty_input_returns_empty_mix(spark):
    mix = mix_sources(documents(spark, []), MIX_CONFIG)
    assert collect_tuples(mix.usage()) == collect_tuples(mix.documents()) == []
