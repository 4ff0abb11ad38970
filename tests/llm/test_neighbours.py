"""Tests for nearest-neighbour graph construction and search, checked against brute force."""

import logging
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dewline.llm.neighbours import descent, search
from dewline.llm.neighbours.descent import build_graph
from dewline.llm.neighbours.search import SearchConfig, find_nearest_neighbours
from dewline.operators import joins
from tests.building import collect_sorted_tuples, collect_tuples


def make_embeddings_df(spark, rows):
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = pa.array([row[1] for row in rows], pa.list_(pa.float32()))
    conflicting_columns = dict.fromkeys(
        ["vector", "node", "query", "block", "score", "rank"], F.lit("own")
    )
    return spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": vectors})
    ).withColumns(conflicting_columns)


def brute_force_neighbours(vectors: dict, queries, k: int) -> list[tuple]:
    neighbours = []
    for query in queries:
        scores = [
            (-float(np.float64(vectors[query]) @ vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query
        ]
        neighbours += [
            (query, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return neighbours


def test_meets_recall_across_blocks_with_a_hub_and_duplicate_vectors(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(descent, "_BLOCK_NODES", 400)
    monkeypatch.setattr(search, "_VISITS_PER_TASK", 100)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(3_000, 16)) * rng.uniform(0.7, 1.3, (3_000, 1))).astype(
        np.float32
    )
    vectors[1::3], vectors[2] = vectors[1], 20 * vectors[2]
    df = make_embeddings_df(spark, list(enumerate(vectors)))

    graph = build_graph(df, degree=16)
    with caplog.at_level(logging.INFO, "dewline"):
        actual = collect_sorted_tuples(
            find_nearest_neighbours(
                graph, df.filter("vec_id % 20 = 0"), 10, SearchConfig(beam=16)
            )
        )
    expected = brute_force_neighbours(dict(enumerate(vectors)), range(0, 3_000, 20), 10)

    assert (graph.rows.count(), graph.nodes.count()) == (3_000, 2_001)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) >= 0.9 * len(expected)
    dot_products = [
        np.float64(vectors[query]) @ vectors[neighbour]
        for query, _, neighbour, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(dot_products, rel=1e-12)
    assert caplog.records[-1].args[1] >= SearchConfig.target_recall


def test_falls_back_to_exact_search_when_max_beam_misses_target_recall(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(descent, "_BLOCK_NODES", 100)
    monkeypatch.setattr(search, "_BLOCKS_PER_SCAN", 2, raising=False)
    vectors = np.random.default_rng(5).normal(size=(300, 32)).astype(np.float32)
    df = make_embeddings_df(spark, list(enumerate(vectors)))

    config = SearchConfig(beam=6, open_share=1, max_beam=6)
    actual = collect_sorted_tuples(
        find_nearest_neighbours(
            build_graph(df, degree=2), df.filter("vec_id % 10 = 0"), 5, config
        )
    )
    expected = brute_force_neighbours(dict(enumerate(vectors)), range(0, 300, 10), 5)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert "all nodes are scored" in caplog.text


def test_falls_back_to_exact_search_instead_of_widening_an_expensive_beam(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(search, "_CHEAP_BEAM_NODES", 100, raising=False)
    vectors = np.random.default_rng(6).normal(size=(300, 32)).astype(np.float32)
    df = make_embeddings_df(spark, list(enumerate(vectors)))
    graph = build_graph(df, degree=2, max_passes=1)
    actual = collect_sorted_tuples(
        find_nearest_neighbours(graph, df, 5, SearchConfig(beam=6, open_share=1))
    )
    assert [row[:3] for row in actual] == [
        row[:3]
        for row in brute_force_neighbours(dict(enumerate(vectors)), range(300), 5)
    ]
    assert "beams of 6 nodes reached a recall of only" in caplog.text


def test_top_k_per_group_ranks_all_groups_with_one_argsort(monkeypatch):
    argsort_calls, original_argsort = [], np.argsort
    monkeypatch.setattr(
        np,
        "argsort",
        lambda *args, **kwargs: argsort_calls.append(1)
        or original_argsort(*args, **kwargs),
    )
    group_ids = np.repeat(np.arange(1_000), 4)
    top_indices = descent.top_k_per_group(
        group_ids, np.tile([7, 5, 7, 6], 1_000), np.tile([2.0, 1.0, 9.0, 2.0], 1_000), 2
    )
    assert top_indices.tolist() == [
        4 * group_id + offset for group_id in range(1_000) for offset in (3, 0)
    ]
    assert len(argsort_calls) == 1


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_vectors = {
        -4: [1, 0],
        1: [1, 0],
        2: [1, 5],
        3: [1, -5],
        4: [-2, 0],
        5: [0, 2.0**100],
    }
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [math.nan, 1],
        [1, -math.inf],
        [1, 2, 3],
    ]
    df = make_embeddings_df(
        spark,
        [
            *valid_vectors.items(),
            *enumerate(invalid_vectors, 10),
            (None, [9, 9]),
            (1, [1, 0]),
            (2, [0, 7]),
        ],
    )
    assert collect_sorted_tuples(
        find_nearest_neighbours(build_graph(df), df, 20)
    ) == brute_force_neighbours(valid_vectors, valid_vectors, 20)


@pytest.mark.parametrize(
    ("ids", "expected"), [([], []), ([1, 2], [(1, 1, 2, 9.0), (2, 1, 1, 9.0)])]
)
def test_handles_graphs_without_edges(spark, ids, expected):
    df = make_embeddings_df(spark, [(vec_id, [-3.0]) for vec_id in ids])
    assert (
        sorted(collect_tuples(find_nearest_neighbours(build_graph(df), df, 5)))
        == expected
    )
