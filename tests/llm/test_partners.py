"""Tests that coincidental key matches are pruned in the first shuffle."""

import operator

from dewline.llm import buckets
from dewline.llm import lines as line_dedup
from dewline.llm.staging import ScratchSpace
from tests.building import collect_sorted_tuples, collect_tuples
from tests.llm.corpus import documents, replace_words, make_document_rows, prose


def test_drops_unmatched_members_unless_bucket_is_too_large_to_search(
    spark, monkeypatch
):
    monkeypatch.setattr(buckets, "_COUNT_EVERY", 1)
    monkeypatch.setattr(buckets, "_SEARCHED_MEMBERS", 3)
    rows = [
        (0, 5, [1, 2, 9]),
        (1, 5, [1, 3, 9]),
        (2, 6, [1, 2, 4, 9]),
        (3, 6, [4, 9]),
        (4, 6, []),
        (5, 6, None),
    ]
    nodes = spark.createDataFrame(rows, "node bigint, sketch int, keys array<bigint>")
    with ScratchSpace(spark, "test") as scratch:
        members = buckets.find_candidate_buckets(nodes, operator.eq, scratch, passes=3)
        actual = collect_sorted_tuples(
            members, "bucket", "node", "sketch", "bucket_size"
        )
    large_bucket_rows = [(9, node, sketch, 4) for node, sketch, _ in rows[:4]]
    assert actual == [
        (1, 0, 5, 2),
        (1, 1, 5, 2),
        (4, 2, 6, 2),
        (4, 3, 6, 2),
        *large_bucket_rows,
    ]


def test_lines_sharing_only_a_phrase_are_pruned_before_pairing(spark, monkeypatch):
    paired_nodes = set()
    original_connect = line_dedup.connect_members
    monkeypatch.setattr(
        line_dedup,
        "connect_members",
        lambda *args: paired_nodes.update(collect_tuples(args[0], "node"))
        or original_connect(*args),
    )
    texts = [
        f"{prose(seed, 30)} {prose(-1 - seed // 4, 6)} {prose(seed + 500, 30)}"
        for seed in range(200)
    ]
    docs = documents(
        spark, make_document_rows(["\n".join([*texts, replace_words(texts[0], 5, 1)])])
    )
    assert collect_tuples(line_dedup.deduplicate_lines(docs), "removed_lines") == [
        ([200],)
    ]
    assert len(paired_nodes) < 20
