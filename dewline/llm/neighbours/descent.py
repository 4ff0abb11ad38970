"""Build a k-nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

A neighbour's neighbour is likely to be a neighbour. In each pass, every node's neighbourhood (``circles``),
made up of its neighbours and a sample of its reverse neighbours, is joined with its members' vectors. The
members are compared pairwise, and each keeps its best candidates so far. Pairs in which neither member is
*fresh* (new since the last pass) have already been compared and are skipped.
"""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dewline.llm.batches import (
    Batches,
    to_binary_array,
    bytes_of,
    to_list_array,
    map_batches,
    map_groups,
    sorted_distinct,
)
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
from dewline.llm.staging import ScratchSpace, materialise

_LOG = logging.getLogger(__name__)

_NEIGHBOUR_LIST_SCHEMA = (
    "node bigint, neighbours array<bigint>, scores array<float>, fresh array<boolean>"
)
_REQUEST_SCHEMA = "to bigint, wanted array<bigint>, sender bigint"
_RESPONSE_SCHEMA = "to bigint, nodes array<bigint>, directions binary, norms array<float>, bars array<float>"
_CANDIDATE_SCHEMA = (
    "to bigint, owners array<bigint>, offered array<bigint>, worth array<float>"
)

_BLOCK_NODES = 4_096
_VALUES_PER_BLOCK = 2**18
_INITIAL_NEIGHBOURHOOD_SIZE = 128
_PAIRS_PER_STEP = 2**20


@dataclass(frozen=True)
class KnnGraph:
    """A materialised index: ``rows`` (vec_id, vector), distinct ``nodes`` (node, vector) and ``links`` (node, members)."""

    rows: DataFrame
    nodes: DataFrame
    links: DataFrame
    dimension: int
    blocks: int


def build_graph(
    embeddings: DataFrame,
    degree: int = 32,
    convergence_threshold: float = 0.1,
    max_passes: int = 30,
) -> KnnGraph:
    """Index every valid row of ``vec_id`` and ``embedding``, with ``degree`` neighbours per node.

    Iteration stops when the fraction of edges changed by a pass is at most ``convergence_threshold``.

    Rows without an id are excluded, as are vectors that are null or zero, contain a null or non-finite
    value, or do not have the most common dimension. For duplicate ids, the greatest vector is kept.
    Identical vectors share one node. An empty input produces an empty graph. Other columns are ignored.
    """
    rows = materialise(select_valid_vectors(embeddings), "vectors")
    dimension_counts = rows.groupBy(F.size("vector").alias("dimension")).count()
    dimension, count = dimension_counts.orderBy(
        F.desc("count"), "dimension"
    ).first() or (1, 0)
    num_blocks = max(
        1,
        math.ceil(count / min(_BLOCK_NODES, math.ceil(_VALUES_PER_BLOCK / dimension))),
    )
    rows = rows.filter(F.size("vector") == dimension)
    nodes = materialise(_assign_node_ids(rows, num_blocks), "graph-nodes")

    with ScratchSpace(embeddings.sparkSession, "descent") as scratch:
        quantised = scratch.write(
            map_batches(
                nodes, _quantise_vectors, "node bigint, direction binary, norm float"
            )
        )
        neighbourhoods = _init_random_neighbourhoods(nodes, count, num_blocks)
        neighbour_lists = embeddings.sparkSession.createDataFrame(
            [], _NEIGHBOUR_LIST_SCHEMA
        ).limit(0)
        for pass_index in range(max_passes):
            neighbourhoods = scratch.write(neighbourhoods)
            previous_lists, neighbour_lists = neighbour_lists, scratch.write(
                _run_descent_pass(neighbour_lists, neighbourhoods, quantised, degree)
            )
            scratch.discard(neighbourhoods, *([previous_lists] if pass_index else []))
            neighbourhoods = _build_neighbourhoods(neighbour_lists, degree, pass_index)

            fresh_count = F.size(F.filter("fresh", lambda is_fresh: is_fresh))
            update_rate = (
                neighbour_lists.agg(
                    F.try_divide(F.sum(fresh_count), F.sum(F.size("fresh")))
                ).first()[0]
                or 0
            )
            _LOG.info(
                "pass %d changed %.1f%% of the links", pass_index + 1, 100 * update_rate
            )
            if update_rate <= convergence_threshold:
                break
        return KnnGraph(
            rows,
            nodes,
            materialise(neighbourhoods.select("node", "members"), "graph-links"),
            dimension,
            num_blocks,
        )


def _assign_node_ids(rows: DataFrame, num_blocks: int) -> DataFrame:
    distinct_vectors = rows.groupBy("vector").agg(F.min("vec_id").alias("first"))
    block = F.pmod(F.xxhash64("first"), F.lit(num_blocks))
    slot = (
        F.row_number().over(Window.partitionBy(block).orderBy(F.hash("first"), "first"))
        - 1
    )
    return distinct_vectors.select(
        (F.shiftleft(block, SLOT_BITS) + slot).alias("node"), "vector"
    )


def _quantise_vectors(batches: Batches) -> Batches:
    """Compress each vector to a float16 unit vector and a norm, since vectors are shuffled in every pass."""
    for batch in batches:
        vectors = to_matrix(batch["vector"])
        norms = np.hypot.reduce(np.abs(vectors), axis=1)
        directions = (vectors / norms[:, None]).astype(np.float16)
        yield pa.record_batch(
            {
                "node": batch["node"],
                "direction": to_binary_array(
                    directions.ravel(), np.full(len(batch), vectors.shape[1])
                ),
                "norm": norms.clip(max=np.finfo(np.float32).max / 2).astype(np.float32),
            }
        )


def _init_random_neighbourhoods(
    nodes: DataFrame, count: int, num_blocks: int
) -> DataFrame:
    """Assign each node to two random initial neighbourhoods, so that their overlap connects the graph."""
    num_neighbourhoods = max(1, math.ceil(count / _INITIAL_NEIGHBOURHOOD_SIZE))
    neighbourhood_ids = F.array(
        *[
            F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(num_neighbourhoods))
            + seed * num_neighbourhoods
            for seed in range(2)
        ]
    )
    assignments = nodes.select("node", F.explode(neighbourhood_ids).alias("circle"))
    members = assignments.groupBy("circle").agg(F.collect_list("node").alias("members"))
    all_fresh = F.array_repeat(F.lit(True), F.size("members"))
    return members.select(
        (F.col("circle") % num_blocks).alias("block"),
        "members",
        all_fresh.alias("fresh"),
    )


def _build_neighbourhoods(
    neighbour_lists: DataFrame, degree: int, seed: int
) -> DataFrame:
    """Build each node's neighbourhood. Spark samples a hub's reverse neighbours both before and after the shuffle."""
    edges = neighbour_lists.select(
        F.col("node").alias("follower"), F.inline(F.arrays_zip("neighbours", "fresh"))
    )
    sample_rank = F.row_number().over(
        Window.partitionBy("neighbours").orderBy(
            F.hash("follower", "neighbours", F.lit(seed))
        )
    )
    reverse_neighbours = (
        edges.withColumn("draw", sample_rank)
        .filter(F.col("draw") <= degree)
        .groupBy(F.col("neighbours").alias("node"))
        .agg(
            F.collect_list("follower").alias("followers"),
            F.collect_list("fresh").alias("fresh_followers"),
        )
    )
    return neighbour_lists.join(reverse_neighbours, "node", "left").select(
        block_id("node"),
        "node",
        F.coalesce(F.concat("neighbours", "followers"), "neighbours").alias("members"),
        F.coalesce(F.concat("fresh", "fresh_followers"), "fresh").alias("fresh"),
    )


def _run_descent_pass(
    neighbour_lists: DataFrame, circles: DataFrame, quantised: DataFrame, degree: int
) -> DataFrame:
    """Run one pass as three cogroups by block: fetch the members' vectors, compare them, and merge the candidates.

    All data sent from one block to another is packed into a single row that holds each vector once.
    """
    thresholds = neighbour_lists.select(
        "node", F.get("scores", degree - 1).alias("bar")
    )
    block_vectors = quantised.join(thresholds, "node", "left").withColumn(
        "block", block_id("node")
    )
    requests = map_groups(
        circles.select("block", "members"),
        "block",
        _build_vector_requests,
        _REQUEST_SCHEMA,
    )
    responses = _cogroup_by_block(
        block_vectors, requests, _build_vector_responses, _RESPONSE_SCHEMA
    )
    neighbourhoods = circles.select("block", "members", "fresh")
    candidates = _cogroup_by_block(
        neighbourhoods,
        responses,
        partial(_generate_candidates, degree),
        _CANDIDATE_SCHEMA,
    )
    current_lists = neighbour_lists.select(
        block_id("node"), "node", "neighbours", "scores"
    )
    return _cogroup_by_block(
        current_lists,
        candidates,
        partial(_merge_candidates, degree),
        _NEIGHBOUR_LIST_SCHEMA,
    )


def _cogroup_by_block(
    block_rows: DataFrame, messages: DataFrame, func: Callable, schema: str
) -> DataFrame:
    """Cogroup each block's rows with the messages addressed ``to`` it and apply ``func``."""
    return (
        block_rows.groupBy("block")
        .cogroup(messages.groupBy("to"))
        .applyInArrow(func, schema)
    )


def _build_vector_requests(circles: pa.Table) -> pa.Table:
    nodes = sorted_distinct(flatten_list_column(circles["members"])[0])
    requests = collect_lists_by_group("to", nodes >> SLOT_BITS, wanted=nodes)
    return requests.append_column(
        "sender", pa.repeat(circles["block"][0], len(requests))
    )


def _build_vector_responses(residents: pa.Table, requests: pa.Table) -> pa.Table:
    """Return the requested vectors, each with the score threshold (``bar``) that a new neighbour must exceed."""
    nodes, sizes = flatten_list_column(requests["wanted"])
    requested = residents.sort_by("node").take(nodes & SLOT_MASK)
    directions, widths = bytes_of(requested["direction"].combine_chunks())
    return pa.table(
        {
            "to": requests["sender"],
            "nodes": to_list_array(nodes, sizes),
            "directions": to_binary_array(directions, sizes * widths.max(initial=0)),
            "norms": to_list_array(requested["norm"].to_numpy(), sizes),
            "bars": to_list_array(
                requested["bar"].fill_null(-np.inf).to_numpy(), sizes
            ),
        }
    )


def _generate_candidates(degree: int, circles: pa.Table, parcels: pa.Table) -> pa.Table:
    """Score the pairs within each of a block's neighbourhoods and return each member's top candidates."""
    parcels = parcels.take(pc.sort_indices(pc.list_element(parcels["nodes"], 0)))
    nodes, norms, thresholds = (
        flatten_list_column(parcels[name])[0] for name in ("nodes", "norms", "bars")
    )
    directions = bytes_of(parcels["directions"].combine_chunks())[0].view(np.float16)
    directions = directions.reshape(len(nodes), -1).astype(np.float32)

    member_ids, sizes = flatten_list_column(circles["members"])
    valid_mask = np.arange(sizes.max()) < sizes[:, None]
    all_members = np.zeros(valid_mask.shape, np.int64)
    all_fresh = np.zeros(valid_mask.shape, bool)
    all_members[valid_mask], all_fresh[valid_mask] = (
        np.searchsorted(nodes, member_ids),
        flatten_list_column(circles["fresh"])[0],
    )

    candidates, batch_size = [], max(1, _PAIRS_PER_STEP // valid_mask.shape[1] ** 2)
    for start in range(0, len(valid_mask), batch_size):
        members, fresh, valid = (
            values[start : start + batch_size]
            for values in (all_members, all_fresh, valid_mask)
        )
        member_directions = directions[members]
        # A member's own norm scales all of its scores equally, so it does not affect their ranking.
        scores = member_directions @ (
            member_directions * norms[members][..., None]
        ).transpose(0, 2, 1)
        is_candidate = scores > np.where(valid, thresholds[members], np.inf)[:, :, None]
        is_candidate &= (fresh[:, :, None] & valid[:, None, :]) | fresh[:, None, :]
        neighbourhood_idx, source_idx, target_idx = np.nonzero(is_candidate)
        sources, targets = (
            members[neighbourhood_idx, source_idx],
            members[neighbourhood_idx, target_idx],
        )
        candidates.append(
            [
                values[sources != targets]
                for values in (
                    sources,
                    targets,
                    scores[neighbourhood_idx, source_idx, target_idx],
                )
            ]
        )
        if sum(len(sources) for sources, _, _ in candidates[1:]) > max(
            _PAIRS_PER_STEP, len(candidates[0][0])
        ):
            candidates = [_select_top_candidates(candidates, degree)]
    sources, targets, scores = _select_top_candidates(candidates, degree)
    return collect_lists_by_group(
        "to",
        nodes[sources] >> SLOT_BITS,
        owners=nodes[sources],
        offered=nodes[targets],
        worth=scores,
    )


def _select_top_candidates(
    offers: list[list[np.ndarray]], degree: int
) -> list[np.ndarray]:
    columns = [np.concatenate(values) for values in zip(*offers)]
    top_indices = top_k_per_group(*columns, degree)
    return [values[top_indices] for values in columns]


def _merge_candidates(degree: int, present: pa.Table, offers: pa.Table) -> pa.Table:
    """Merge candidates into one block's neighbour lists. An existing neighbour proposed again is not marked fresh."""
    (current_neighbours, sizes), (current_scores, _) = flatten_list_column(
        present["neighbours"]
    ), flatten_list_column(present["scores"])
    nodes = np.concatenate(
        [
            np.repeat(present["node"].to_numpy(), sizes),
            flatten_list_column(offers["owners"])[0],
        ]
    )
    neighbours = np.concatenate(
        [current_neighbours, flatten_list_column(offers["offered"])[0]]
    )
    scores = np.concatenate([current_scores, flatten_list_column(offers["worth"])[0]])
    top_indices = top_k_per_group(nodes & SLOT_MASK, neighbours, scores, degree)
    columns = {
        "neighbours": neighbours[top_indices],
        "scores": scores[top_indices],
        "fresh": top_indices >= len(current_neighbours),
    }
    return collect_lists_by_group("node", nodes[top_indices], **columns)
