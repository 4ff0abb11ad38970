"""Batched greedy beam search over a k-NN graph.

Each query keeps a *beam* of its highest-scoring nodes so far. In each iteration, all queries expand
their *open* nodes, those whose edges have not been followed yet. Queries are shuffled to the blocks
that hold the neighbouring nodes and scored there in double precision, keeping the top candidates.
"""

import logging
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dewline.llm.batches import (
    Batches,
    to_binary_array,
    map_batches,
    map_groups,
    find_run_boundaries,
    sorted_distinct,
)
from dewline.llm.neighbours.descent import KnnGraph
from dewline.llm.neighbours.layout import (
    SLOT_BITS,
    SLOT_MASK,
    top_k_per_group,
    block_id,
    flatten_list_column,
    collect_lists_by_group,
    to_matrix,
    select_valid_vectors,
)
from dewline.llm.neighbours.recall import (
    SCORE_TOLERANCE,
    measure_recall,
    compute_score_thresholds,
)
from dewline.llm.staging import ScratchSpace, join_lookup, materialise

_LOG = logging.getLogger(__name__)

_BEAM_SCHEMA = (
    "query bigint, nodes array<bigint>, scores array<double>, open array<boolean>"
)
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_SLOT_DTYPE = np.dtype("<u2")
_BEAM_NODES_PER_TASK = 2**16
_VISITS_PER_TASK = 20_000
_BLOCKS_PER_SCAN = 16
_ALL_SLOTS = b""
_QUERIES_PER_PRODUCT = 256

# Expanding one beam node, including the shuffles, costs about as much as this many scores in a matrix product.
_SCORES_PER_BEAM_NODE = 4_096
_CHEAP_BEAM_NODES = 2**22


@dataclass(frozen=True)
class SearchConfig:
    """Settings that trade search cost against recall.

    The search iterates until at most ``open_share`` of all beam nodes are open. Recall is then measured
    against brute force on ``recall_sample`` queries. While it is below ``target_recall``, the beam
    width doubles, up to ``max_beam``. If the target is still missed, the search falls back to brute
    force. With millions of beam nodes, it also falls back as soon as brute force is cheaper than doubling.
    """

    beam: int = 160
    open_share: float = 0.02
    target_recall: float = 0.95
    recall_sample: int = 256
    max_beam: int = 5_120

    def allows(self, width: int, query_count: int, node_count: int) -> bool:
        """Whether to try beams of this width before all nodes are scored."""
        is_cost_effective = (
            query_count * width <= _CHEAP_BEAM_NODES
            or width * _SCORES_PER_BEAM_NODE < node_count
        )
        return is_cost_effective and width <= self.max_beam


def find_nearest_neighbours(
    graph: KnnGraph, queries: DataFrame, k: int, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find the approximate top ``k`` indexed rows by inner product for each query (``vec_id``, ``embedding``).

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``. Ties go to the smaller
    ``vec_id``. The row with the query's own id is excluded. If there are fewer than ``k`` candidates,
    all are returned. Queries that ``build_graph`` would filter out produce no rows, and an empty
    graph gives an empty result. Other columns are ignored.
    """
    spark = queries.sparkSession
    with ScratchSpace(spark, "search") as scratch:
        valid_queries = select_valid_vectors(queries).filter(
            F.size("vector") == graph.dimension
        )
        staged_queries = scratch.write(
            valid_queries.withColumnRenamed("vec_id", "query")
        )
        if not (query_count := staged_queries.count()) or graph.nodes.isEmpty():
            return spark.createDataFrame([], _RESULT_SCHEMA)

        thresholds = scratch.write(
            compute_score_thresholds(
                graph.nodes, staged_queries, k + 1, config.recall_sample
            )
        )
        beams, width = spark.createDataFrame([], _BEAM_SCHEMA).limit(0), max(
            config.beam, k + 1
        )
        while True:
            search = _BeamSearch(graph, staged_queries, query_count, width, scratch)
            beams = search.run(beams, config.open_share)
            recall = measure_recall(beams, thresholds)
            if recall >= config.target_recall or not config.allows(
                2 * width, query_count, graph.nodes.count()
            ):
                break
            width *= 2
        if recall < config.target_recall:
            _LOG.warning(
                "beams of %d nodes reached a recall of only %.3f, so all nodes are scored",
                width,
                recall,
            )
            beams = search.scan(beams)
        else:
            _LOG.info("beams of %d nodes reached a recall of %.3f", width, recall)
        return materialise(_rank_results(graph, staged_queries, beams, k), "neighbours")


@dataclass(frozen=True)
class _BeamSearch:
    """Fixed-width beam search. A *visit* is a row of ``query``, ``block`` and the ``slots`` to score in that block."""

    graph: KnnGraph
    queries: DataFrame
    query_count: int
    width: int
    scratch: ScratchSpace

    def run(self, beams: DataFrame, open_share: float) -> DataFrame:
        """Resume the search from narrower beams, reopening all their nodes and adding new entry points."""
        beams = self.scratch.write(
            beams.withColumn("open", F.array_repeat(F.lit(True), F.size("open")))
        )
        visits = self._entries().unionByName(
            self._follow(self._open_nodes(beams).unionByName(self._own_nodes()))
        )
        while True:
            visits = self.scratch.write(visits)
            previous_beams = beams
            beams = self.scratch.write(self._merged(beams, self._scored(visits, beams)))
            self.scratch.discard(previous_beams, visits)
            if (
                self._open_nodes(beams).count()
                <= open_share * self.width * self.query_count
            ):
                return beams
            visits = self._follow(self._open_nodes(beams))

    def scan(self, beams: DataFrame) -> DataFrame:
        """Make materialised beams exact by scoring every query against every node, a few blocks at a time."""
        for start in range(0, self.graph.blocks, _BLOCKS_PER_SCAN):
            blocks = F.lit(
                list(range(start, min(start + _BLOCKS_PER_SCAN, self.graph.blocks)))
            ).cast("array<bigint>")
            visits = self.queries.select(
                "query",
                F.explode(blocks).alias("block"),
                F.lit(_ALL_SLOTS).alias("slots"),
            )
            visits = self.scratch.write(visits)
            previous_beams = beams
            beams = self.scratch.write(self._merged(beams, self._scored(visits, beams)))
            self.scratch.discard(previous_beams, visits)
        return beams

    def _own_nodes(self) -> DataFrame:
        return self.queries.join(self.graph.nodes, "vector").select("query", "node")

    def _entries(self) -> DataFrame:
        """Return entry points: the query's own node, if indexed, and random nodes of a random block (null ``slots``)."""
        block = F.pmod(
            F.xxhash64("query", F.lit(self.width)), F.lit(self.graph.blocks)
        ).alias("block")
        self_visits = _build_visits(
            self._own_nodes().select("query", F.array("node").alias("members"))
        )
        return self_visits.unionByName(
            self.queries.select("query", block), allowMissingColumns=True
        )

    @staticmethod
    def _open_nodes(beams: DataFrame) -> DataFrame:
        entries = beams.select("query", F.inline(F.arrays_zip("nodes", "open")))
        return entries.filter("open").select("query", F.col("nodes").alias("node"))

    def _follow(self, nodes: DataFrame) -> DataFrame:
        return _build_visits(
            join_lookup(nodes, self.graph.links, "node").select("query", "members")
        )

    def _scored(self, visits: DataFrame, beams: DataFrame) -> DataFrame:
        """Score visits by block. Skewed blocks, such as those with a hub node, are salted on ``lane``."""
        salt_counts = visits.groupBy("block").agg(
            F.ceil(F.count("*") / _VISITS_PER_TASK).alias("lanes")
        )
        thresholds = beams.select("query", F.get("scores", self.width - 1).alias("bar"))
        query_visits = visits.join(
            self.queries.join(thresholds, "query", "left"), "query"
        ).join(salt_counts, "block")
        query_visits = query_visits.withColumn(
            "lane", F.pmod(F.xxhash64("query"), "lanes") + 1
        )
        block_nodes = self.graph.nodes.withColumn("home", block_id("node")).join(
            salt_counts.toDF("home", "lanes"), "home"
        )
        block_nodes = block_nodes.select(
            "home",
            F.explode(F.sequence(F.lit(1), "lanes")).alias("copy"),
            "node",
            "vector",
        )
        cogrouped = query_visits.groupBy("block", "lane").cogroup(
            block_nodes.groupBy("home", "copy")
        )
        return cogrouped.applyInArrow(partial(_score_visits, self.width), _BEAM_SCHEMA)

    def _merged(self, beams: DataFrame, candidates: DataFrame) -> DataFrame:
        group_count = math.ceil(self.query_count * self.width / _BEAM_NODES_PER_TASK)
        closed_beams = beams.withColumn(
            "open", F.array_repeat(F.lit(False), F.size("open"))
        )
        grouped = closed_beams.unionByName(candidates).withColumn(
            "group", F.pmod(F.xxhash64("query"), F.lit(group_count))
        )
        return map_groups(
            grouped, "group", partial(_merge_beams, self.width), _BEAM_SCHEMA
        )


def _build_visits(neighbours: DataFrame) -> DataFrame:
    return map_batches(
        neighbours, _sort_by_block, "query bigint, block bigint, slots binary"
    )


def _sort_by_block(batches: Batches) -> Batches:
    for batch in batches:
        query_ids, query_indices = np.unique(
            batch["query"].to_numpy(), return_inverse=True
        )
        nodes, sizes = flatten_list_column(batch["members"])
        node_bits = max(SLOT_BITS, int(nodes.max(initial=0)).bit_length())
        packed_keys = sorted_distinct(
            np.repeat(query_indices, sizes) << node_bits | nodes
        )
        bounds = find_run_boundaries(packed_keys >> SLOT_BITS)
        run_query_indices, first_nodes = np.divmod(
            packed_keys[bounds[:-1]], 2**node_bits
        )
        slots = to_binary_array(
            (packed_keys & SLOT_MASK).astype(_SLOT_DTYPE), np.diff(bounds)
        )
        yield pa.record_batch(
            {
                "query": query_ids[run_query_indices],
                "block": first_nodes >> SLOT_BITS,
                "slots": slots,
            }
        )


def _score_visits(width: int, visits: pa.Table, block: pa.Table) -> pa.Table:
    """Return up to ``width`` top nodes per visit to a block. If the query's beam is full, they must beat its lowest score."""
    if not len(visits) or not len(block):
        return _to_beam_table(
            *(np.empty(0, dtype) for dtype in (np.int64, np.int64, float, bool))
        )
    block = block.sort_by("node")
    nodes = block["node"].to_numpy()
    vectors = to_matrix(block["vector"])
    columns = (
        visits["query"].to_pylist(),
        visits["slots"].to_pylist(),
        visits["bar"].fill_null(-np.inf).to_pylist(),
    )

    query_vectors = to_matrix(visits["vector"])
    block_slots = np.arange(len(nodes))
    scan_vectors = query_vectors[
        [requested_slots == _ALL_SLOTS for requested_slots in columns[1]]
    ]
    step = _QUERIES_PER_PRODUCT
    scan_scores = (
        row
        for start in range(0, len(scan_vectors), step)
        for row in scan_vectors[start : start + step] @ vectors.T
    )

    candidates = []
    for vector, query_id, requested_slots, threshold in zip(query_vectors, *columns):
        if requested_slots is None:
            slots = (query_id * width % len(nodes) + block_slots[:width]) % len(nodes)
        elif requested_slots == _ALL_SLOTS:
            slots = block_slots
        else:
            slots = np.frombuffer(requested_slots, _SLOT_DTYPE)
        scores = (
            next(scan_scores)
            if requested_slots == _ALL_SLOTS
            else vectors.take(slots, axis=0) @ vector
        )
        selected = np.flatnonzero(scores > threshold)
        selected = (
            selected[np.argsort(-scores[selected], kind="stable")[:width]]
            if len(selected) > width
            else selected
        )
        candidates.append(
            (np.full(len(selected), query_id), nodes[slots[selected]], scores[selected])
        )
    query_ids, nodes, scores = (np.concatenate(values) for values in zip(*candidates))
    return _to_beam_table(query_ids, nodes, scores, np.ones(len(nodes), bool))


def _merge_beams(width: int, rows: pa.Table) -> pa.Table:
    """Merge new candidates into the beams. Nodes already in a beam are not reopened."""
    (nodes, sizes), (scores, _), (is_open, _) = (
        flatten_list_column(rows[name]) for name in ("nodes", "scores", "open")
    )
    query_ids, query_indices = np.unique(rows["query"].to_numpy(), return_inverse=True)
    query_indices = np.repeat(query_indices, sizes)
    closed_first = np.argsort(is_open, kind="stable")
    selected = closed_first[
        top_k_per_group(
            query_indices[closed_first],
            nodes[closed_first],
            scores[closed_first],
            width,
        )
    ]
    return _to_beam_table(
        query_ids[query_indices[selected]],
        nodes[selected],
        scores[selected],
        is_open[selected],
    )


def _to_beam_table(
    query_ids: np.ndarray, nodes: np.ndarray, scores: np.ndarray, is_open: np.ndarray
) -> pa.Table:
    return collect_lists_by_group(
        "query", query_ids, nodes=nodes, scores=scores, open=is_open
    )


def _rank_results(
    graph: KnnGraph, queries: DataFrame, beams: DataFrame, k: int
) -> DataFrame:
    """Map nodes back to rows and rank them. Among duplicate vectors, only the k + 1 smallest ids can reach the top k."""
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    rows = (
        graph.rows.withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
        .join(graph.nodes, "vector")
    )

    entries = beams.select(
        "query",
        F.get("scores", k).alias("bar"),
        F.inline(F.arrays_zip("nodes", "scores")),
    )
    top_entries = entries.filter(
        F.col("bar").isNull()
        | (F.col("scores") >= F.col("bar") - SCORE_TOLERANCE * F.abs("bar"))
    )
    pairs = top_entries.join(rows, F.col("nodes") == F.col("node")).join(
        queries.toDF("query", "asked"), "query"
    )

    score = F.aggregate(
        F.zip_with("asked", "vector", lambda x, y: x * y),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    ranked = (
        pairs.filter(F.col("vec_id") != F.col("query"))
        .withColumn("score", score)
        .withColumn("rank", rank)
    )
    return ranked.filter(F.col("rank") <= k).select(
        F.col("query").alias("query_id"), "rank", "vec_id", "score"
    )
