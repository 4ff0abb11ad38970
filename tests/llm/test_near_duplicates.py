"""Tests for near-duplicate grouping, checked against brute-force pairwise Jaccard similarity."""

import random
from collections import Counter
from itertools import combinations

from dewline.llm import near_duplicates
from dewline.llm.chosen_path import JaccardSimilarity
from dewline.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from dewline.llm.settings import NEAR_DUPLICATE_SIMILARITY
from tests.building import collect_sorted_tuples, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    make_document_rows,
    prose,
    find_component_roots,
    split_words,
)


def shingles(text: str | None) -> set:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    }


def test_groups_match_brute_force_when_a_cluster_spans_multiple_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_TILE_SETS", 60)
    base_text = prose(0, 150)
    passage = prose(1, 60)
    short_doc_words = prose(2, 22).split()
    texts = [replace_words(base_text, seed % 9, seed) for seed in range(300)] + [
        prose(3)
    ] * 200
    texts += [f"{passage} {prose(seed, 25)}" for seed in range(100, 200)]
    texts += [
        replace_words(prose(seed, 100), changes, seed)
        for seed in range(200, 260)
        for changes in (0, 2, 4)
    ]
    texts += [
        " ".join(short_doc_words),
        " ".join(short_doc_words[:19]),
        "A b",
        "a\tB",
        "a",
        "É",
        "é",
        "",
        " ",
        None,
        None,
    ]
    random.Random(1).shuffle(texts)

    shingle_sets = list(map(shingles, texts))
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 85 * len(a | b)
    ]
    roots = find_component_roots(range(len(shingle_sets)), edges)
    sizes = Counter(roots.values())
    groups = group_near_duplicates(
        documents(spark, make_document_rows(texts)), NEAR_DUPLICATE_SIMILARITY
    ).drop("key", "first_key")
    assert collect_sorted_tuples(groups) == [
        (n, len(shingle_sets[n]), roots[n], n == roots[n], sizes[roots[n]])
        for n in roots
    ]
    assert (
        roots[texts.index(" ".join(short_doc_words))]
        == roots[texts.index(" ".join(short_doc_words[:19]))]
    ), "17 of 20 is the threshold"


def test_higher_recall_requires_more_trees():
    tree_counts = [
        JaccardSimilarity(recall=recall).trees for recall in (0.5, 0.9, 0.999, 0.99999)
    ]
    assert (
        tree_counts == sorted(set(tree_counts))
        and JaccardSimilarity(threshold=1).trees == 1
    )


def test_keeps_one_row_per_group_for_edge_case_rows(spark):
    long_text = EDGE_CASE_ROWS[11][1]
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (None, prose(1), "x"),
            (30, replace_words(long_text, 100, 1), "x"),
            (3, "", None),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert Counter(collect_tuples(deduplicated, "doc_id", "text", "source")) == Counter(
        [*set(EDGE_CASE_ROWS), (3, "", None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(drop_near_duplicates(documents(spark, []))) == []
