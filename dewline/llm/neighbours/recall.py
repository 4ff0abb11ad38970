"""Measure search recall against a brute-force baseline."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dewline.llm.batches import Batches, map_batches
from dewline.llm.neighbours.layout import to_matrix

# Relative tolerance: two computations of the same inner product may differ by floating-point rounding.
SCORE_TOLERANCE = 1e-9


def compute_score_thresholds(
    nodes: DataFrame, queries: DataFrame, k: int, sample_size: int
) -> DataFrame:
    """Score a random sample of ``sample_size`` queries against all nodes.

    Returns one row per sampled ``query``, with its number of true nearest neighbours in ``wanted``
    (``k``, or the node count if smaller) and their minimum score in ``bar``.
    """
    sampled_queries = queries.orderBy(F.xxhash64("query")).limit(sample_size).toArrow()
    score_partition = partial(
        _compute_top_k_scores,
        sampled_queries["query"].to_numpy(),
        to_matrix(sampled_queries["vector"]),
        k,
    )
    scores = map_batches(
        nodes.select("vector"), score_partition, "query bigint, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    nearest = scores.withColumn("rank", rank).filter(F.col("rank") <= k)
    return nearest.groupBy("query").agg(
        F.count("*").alias("wanted"), F.min("score").alias("bar")
    )


def measure_recall(beams: DataFrame, thresholds: DataFrame) -> float:
    """Return the fraction of true nearest neighbours found in the beams. Ties with the threshold count as hits."""
    hit_count = F.size(
        F.filter(
            "scores",
            lambda score: score >= F.col("bar") - SCORE_TOLERANCE * F.abs("bar"),
        )
    )
    return (
        beams.join(thresholds, "query")
        .agg(F.sum(F.least(hit_count, "wanted")) / F.sum("wanted"))
        .first()[0]
    )


def _compute_top_k_scores(
    ids: np.ndarray, queries: np.ndarray, k: int, batches: Batches
) -> Batches:
    top_scores = np.empty((len(ids), 0))
    for batch in batches:
        top_scores = np.sort(
            np.hstack([top_scores, queries @ to_matrix(batch["vector"]).T]), axis=1
        )[:, -k:]
    yield pa.record_batch(
        {"query": np.repeat(ids, top_scores.shape[1]), "score": top_scores.ravel()}
    )
