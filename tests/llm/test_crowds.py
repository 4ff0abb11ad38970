"""Tests for hot buckets in which most candidate pairs are false positives."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from dewline.llm import buckets
from dewline.llm import lines as line_dedup
from dewline.llm.staging import ScratchSpace
from tests.building import make_df, collect_tuples
from tests.llm.corpus import (
    documents,
    replace_words,
    make_document_rows,
    prose,
    find_component_roots,
)
from tests.llm.test_components import drop_root_nodes
from tests.llm.test_lines import edit_distance, add_typos


def test_lines_sharing_a_passage_do_not_materialise_all_pairs(spark, monkeypatch):
    pair_counts = []
    original_write = ScratchSpace.write

    def write_and_count_pairs(scratch, df):
        written_df = original_write(scratch, df)
        if {"a", "b"} <= set(written_df.columns):
            pair_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr(ScratchSpace, "write", write_and_count_pairs)
    passage = prose(0, 25)
    texts = [f"{passage} {prose(seed, 25)}" for seed in range(1, 151)]
    # Outside the passage, these near-duplicates share no 16-character substring with their originals.
    near_duplicates = [
        add_typos(text, range(len(passage), len(text), 10)) for text in texts[:5]
    ]
    result = line_dedup.deduplicate_lines(
        documents(spark, make_document_rows(["\n".join(texts + near_duplicates)]))
    )
    assert collect_tuples(result, "removed_lines") == [([150, 151, 152, 153, 154],)]
    assert max(pair_counts) < 10 * len(texts)


def test_tiled_value_comparison_finds_matches_in_any_shared_bucket(spark, monkeypatch):
    monkeypatch.setattr(buckets, "_SEARCHED_MEMBERS", 25)
    monkeypatch.setattr(buckets, "_TESTED_MEMBERS", 10)
    rng = random.Random(1)
    buckets_by_node = [set(rng.sample(range(5), rng.randint(1, 3))) for _ in range(150)]
    rows = [
        (bucket, node, node % 2)
        for node, node_buckets in enumerate(buckets_by_node)
        for bucket in node_buckets
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(150), 2)
        if buckets_by_node[a] & buckets_by_node[b] and a % 50 == b % 50
    ]
    lookup = buckets.ValueLookup(
        lambda nodes: nodes.withColumn("value", F.col("node") % 50), F.equal_null
    )
    with ScratchSpace(spark, "test") as scratch:
        members = buckets.drop_singleton_buckets(
            make_df(spark, rows, "bucket bigint, node bigint, sketch int"), scratch
        )
        roots = buckets.connect_members(
            members,
            F.equal_null,
            scratch,
            lambda p: p.filter("a % 50 = b % 50"),
            3,
            lookup,
        )
        assert dict(collect_tuples(roots)) == drop_root_nodes(
            find_component_roots(range(150), edges)
        )


def test_nodes_outside_largest_component_pair_with_each_bucket_member_once(spark):
    members = spark.range(60).selectExpr(
        "id AS node", "least(id % 10, 1) AS bucket", "0.1D AS weight"
    )
    with ScratchSpace(spark, "test") as scratch:
        hot_buckets = buckets.Crowds.of(
            members,
            make_df(spark, [(2, 1), (10, 0)], "node bigint, root bigint"),
            scratch,
        )
        pair_counts = Counter()
        for part in range(4):
            probe_rows, member_rows = (
                collect_tuples(side, "tile", "node")
                for side in hot_buckets.tiles(part, 4)
            )
            pair_counts.update(
                (a, b)
                for tile_a, a in probe_rows
                for tile_b, b in member_rows
                if tile_a == tile_b
            )
    probe_nodes = set(range(60)) - {0, 1, 2, 10}
    assert pair_counts == Counter(
        (a, b) for a in probe_nodes for b in range(60) if (a % 10 == 0) == (b % 10 == 0)
    )


def test_anchored_distance_is_upper_bound_and_tight_for_near_duplicates(spark):
    texts = [prose(word_count, word_count) for word_count in range(40, 120, 4)]
    near_duplicates = [(text, replace_words(text, 2, 1)) for text in texts] + [
        (text, text[:60] + text[80:]) for text in texts
    ]
    edge_cases = [
        ("", "ab"),
        ("ab", ""),
        ("ж😀" * 90, "😀ж" * 70),
        (texts[0], texts[0][::-1]),
        *zip(texts, texts[1:]),
    ]
    pairs = make_df(spark, near_duplicates + edge_cases, "a string, b string")
    bounds = {
        (a, b): n
        for a, b, n in collect_tuples(
            pairs, "a", "b", line_dedup._anchored_distance(pairs.a, pairs.b)
        )
    }
    assert all(bound >= edit_distance(*pair) for pair, bound in bounds.items())
    assert all(bounds[pair] <= len(pair[0]) // 5 for pair in near_duplicates)
