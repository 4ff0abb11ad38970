"""Tests for connected components and for matching within buckets without an all-pairs comparison."""

import random
from itertools import combinations, pairwise

from pyspark.sql import functions as F

from dewline.llm import buckets
from dewline.llm.buckets import connect_members, drop_singleton_buckets
from dewline.llm.components import find_connected_components
from dewline.llm.staging import ScratchSpace, join_lookup
from dewline.operators import joins
from dewline.storage.files import Files
from tests.building import make_df, collect_sorted_tuples, collect_tuples
from tests.llm.corpus import find_component_roots


def drop_root_nodes(roots: dict) -> dict:
    return {node: root for node, root in roots.items() if node != root}


def test_finds_components_of_chains_stars_and_self_loops(spark):
    chain = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *pairwise(chain),
        *pairwise(range(30)),
        *[(999, leaf) for leaf in range(500, 600)],
        (70, 70),
        (1, 0),
    ]
    with ScratchSpace(spark, "test") as scratch:
        roots = find_connected_components(
            make_df(spark, edges, "a bigint, b bigint"), scratch
        )
        assert dict(collect_tuples(roots)) == drop_root_nodes(
            find_component_roots(range(1_000), edges)
        )
        scratch_file = roots.inputFiles()[0]
    assert not Files(spark, scratch_file).exists(scratch_file)


def test_hot_buckets_keep_all_matches_with_few_comparisons(spark, monkeypatch):
    monkeypatch.setattr(buckets, "_TILE_MEMBERS", 50)
    monkeypatch.setattr(buckets, "_PAIRS_PER_MEMBER", 50)
    # Values at most one apart match: two large clusters, a chain off the first, an isolated pair, and a small bucket.
    hot_bucket = [0] * 300 + [50] * 200 + [1, 2, 3, 20, 21, 30]
    small_bucket = [3, 4, 9]
    members = [(0, node, value) for node, value in enumerate(hot_bucket)]
    members += [
        (1, node, value) for node, value in zip((502, 600, 601), small_bucket)
    ] + [(2, 700, 0)]
    edges = [
        (a[1], b[1])
        for a, b in combinations(members, 2)
        if a[0] == b[0] and abs(a[2] - b[2]) <= 1
    ]
    pair_counts = []

    def record_pair_count(pairs):
        pair_counts.append(pairs.count())
        return pairs

    with ScratchSpace(spark, "test") as scratch:
        candidates = drop_singleton_buckets(
            make_df(spark, members, "bucket bigint, node bigint, sketch int"), scratch
        )
        roots = dict(
            collect_tuples(
                connect_members(
                    candidates,
                    lambda a, b: F.abs(a - b) <= 1,
                    scratch,
                    record_pair_count,
                )
            )
        )
    assert roots == drop_root_nodes(find_component_roots(range(701), edges))
    assert sum(pair_counts) < 3 * len(members)


def test_join_lookup_gives_same_result_above_broadcast_threshold(spark, monkeypatch):
    df = spark.range(300).select(
        "id", F.struct(F.least("id", F.lit(2)).alias("n")).alias("key")
    )
    lookup_df = spark.range(1, 3).select(
        F.struct(F.col("id").alias("n")).alias("key"), F.array("id").alias("list")
    )
    broadcast_rows = collect_sorted_tuples(
        join_lookup(df, lookup_df, "key", "left"), "id", "list"
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    assert (
        collect_sorted_tuples(join_lookup(df, lookup_df, "key", "left"), "id", "list")
        == broadcast_rows
    )
    assert (
        broadcast_rows[:3] == [(0, None), (1, [1]), (2, [2])]
        and len(broadcast_rows) == 300
    )
