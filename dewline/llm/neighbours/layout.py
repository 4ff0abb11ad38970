"""Vector layout for k-NN graph construction and search.

Distinct vectors are *nodes*, randomly partitioned into *blocks* that each fit in one task. A node id
holds the block in its high bits and the *slot* within that block in its low bits, so any task can
locate a neighbour from its id.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.llm.batches import to_list_array, find_run_boundaries, expand_spans

SLOT_BITS = 16
SLOT_MASK = 2**SLOT_BITS - 1


def block_id(node_col: str) -> Column:
    return F.shiftright(node_col, SLOT_BITS).alias("block")


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return one double-precision ``vector`` per non-null ``vec_id`` that has a finite, non-zero ``embedding``."""
    vectors = df.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall(
        "vector", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def flatten_list_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False), np.diff(
        column.offsets.to_numpy()
    )


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return flatten_list_column(column)[0].reshape(len(column), -1)


def top_k_per_group(
    owners: np.ndarray, nodes: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each group's top ``k`` distinct nodes, ordered by group and then descending score.

    ``owners`` holds small, zero-based group ids. Duplicates keep their first occurrence, and ties go to
    the smaller node id.
    """
    _, unique_indices = np.unique(
        owners * (nodes.max(initial=0) + 1) + nodes, return_index=True
    )
    bounds = find_run_boundaries(owners[unique_indices])
    starts, sizes = bounds[:-1], np.diff(bounds)
    # Vectorise the sort by treating groups of equal size as the rows of one matrix.
    for size in np.unique(sizes[sizes > 1]):
        positions = starts[sizes == size, None] + np.arange(size)
        groups = unique_indices[positions]
        unique_indices[positions] = np.take_along_axis(
            groups, np.argsort(-scores[groups], kind="stable"), axis=1
        )
    return unique_indices[expand_spans(starts, np.minimum(sizes, k))]


def collect_lists_by_group(
    name: str, owners: np.ndarray, /, **columns: np.ndarray
) -> pa.Table:
    """Return one row per run of equal ``owners``, with the group key in ``name`` and each column collected into a list."""
    bounds = find_run_boundaries(owners)
    list_columns = {
        column: to_list_array(values, np.diff(bounds))
        for column, values in columns.items()
    }
    return pa.table({name: owners[bounds[:-1]], **list_columns})
