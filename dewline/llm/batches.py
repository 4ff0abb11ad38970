"""Arrow batch utilities for Python workers: size-limited slices and variable-length rows as flat NumPy arrays."""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

import dewline

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 4 * 2**20


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the driver's dewline location to the workers' ``PYTHONPATH`` so that a checkout runs without installation."""
    env = spark.sparkContext.environment
    existing_paths = [
        path for path in env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    env["PYTHONPATH"] = os.pathsep.join(
        dict.fromkeys([*existing_paths, str(Path(dewline.__file__).parents[1])])
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, ensuring that workers can import this package."""
    add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, group_key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply a dewline function or ``partial`` to each group with ``applyInArrow``. Groups must be of bounded size."""

    def apply(group: pa.Table) -> pa.Table:
        return func(group)

    add_package_to_worker_path(df.sparkSession)
    return df.groupBy(group_key).applyInArrow(apply, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Batches:
    """Yield slices with at most ``max_bytes`` in a string or binary column, not counting each slice's last row."""
    for batch in batches:
        byte_lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(
            find_run_boundaries(lengths_to_offsets(byte_lengths)[:-1] // max_bytes)
        ):
            yield batch[start:end]
            # Arrow's pool would otherwise retain the memory freed for this slice, even while the worker is idle.
            pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets in a flat array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_boundaries(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by ``len(keys)``."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices ``start, start + 1, ...`` of all spans."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and per-row element counts."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(
    values: np.ndarray, lengths: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build a zero-copy Arrow binary or string array from flat values and per-row element counts."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        data_type, len(lengths), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and per-row byte lengths of a string or binary column, which must have no nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and dictionary-encode the words.

    Returns the vocabulary, a flat array of each word's vocabulary index, and the word count per text.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_non_empty).dictionary_encode()
    word_counts = np.diff(
        lengths_to_offsets(is_non_empty)[word_lists.offsets.to_numpy()]
    )
    return encoded.dictionary, encoded.indices.to_numpy(), word_counts


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned 64-bit XXH3 hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[find_run_boundaries(values)[:-1]]
