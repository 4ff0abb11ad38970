"""Word shingle sets, their MinHash sketches, and exact Jaccard comparison within a tile."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from dewline.llm.batches import (
    Batches,
    to_binary_array,
    slice_batches,
    hash_strings,
    lengths_to_offsets,
    find_run_boundaries,
    sorted_distinct,
    split_words,
)

NUM_HASHES = 128
TOKEN_BYTES = 2
SKETCH_SCHEMA = (
    "n_shingles bigint, digest binary, tokens binary, low_bits bigint, high_bits bigint"
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.array(
    [xxhash.xxh3_64_intdigest(bytes([i])) for i in range(NUM_HASHES)], np.uint64
)
_FACTORS = _SEEDS.astype(np.uint32) | 1
_SHIFTS = (_SEEDS >> 32).astype(np.uint32)
_SHINGLES_PER_STEP = 2_048


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct ``width``-word shingles as sorted 64-bit hashes, after ASCII lower-casing.

    A text with fewer than ``width`` words forms a single shingle. A text with no words yields an empty set.
    """
    distinct_words, word_indices, word_counts = split_words(pc.ascii_lower(texts))
    hashes = hash_strings(distinct_words)[word_indices]
    for start, end in pairwise(lengths_to_offsets(word_counts).tolist()):
        shingle_size = max(1, min(width, end - start))
        shingles = hashes[start : end - shingle_size + 1]
        for offset in range(1, shingle_size):
            shingles = (
                shingles * _HASH_MULTIPLIER
                + hashes[start + offset : end - shingle_size + 1 + offset]
            )
        yield sorted_distinct(shingles)


def sketch_texts(width: int, batches: Batches) -> Batches:
    """Replace the ``text`` column with the columns in ``SKETCH_SCHEMA``.

    ``digest`` identifies the shingle set and ``tokens`` holds a 16-bit MinHash token per hash function.
    ``low_bits`` and ``high_bits`` together hold one bit of each token.
    """
    for batch in slice_batches(batches, "text"):
        shingle_sets = list(iter_shingle_sets(batch["text"], width))
        tokens = (
            (
                np.array([_compute_minhashes(shingles) for shingles in shingle_sets])
                * _HASH_MULTIPLIER
            )
            >> 48
        ).astype("<u2")
        bits = np.packbits(tokens >> 15, axis=1).view("<i8")
        sketch = {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "tokens": to_binary_array(
                tokens.ravel(), np.full(len(shingle_sets), NUM_HASHES)
            ),
            "low_bits": bits[:, 0],
            "high_bits": bits[:, 1],
        }
        yield pa.record_batch(
            {name: batch[name] for name in batch.column_names if name != "text"}
            | sketch
        )


def link_tile(width: int, threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Cluster a tile by exact Jaccard similarity of ``text``. Return ``a``-``b`` edges spanning each ``node`` cluster."""
    nodes, row_indices = np.unique(tile["node"].to_numpy(), return_index=True)
    shingle_sets = list(
        iter_shingle_sets(tile["text"].take(row_indices).combine_chunks(), width)
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    intersection = _compute_intersection_sizes(shingle_sets)
    union = sizes[:, None] + sizes - intersection
    labels = _label_components(
        intersection * threshold.denominator >= union * threshold.numerator
    )
    is_non_root = labels != np.arange(len(nodes))
    return pa.table({"a": nodes[is_non_root], "b": nodes[labels[is_non_root]]})


def _compute_minhashes(shingles: np.ndarray) -> np.ndarray:
    minhashes = np.full(NUM_HASHES, 2**32 - 1, np.uint32)
    values = (shingles >> 32).astype(np.uint32)[:, None]
    for start in range(0, len(values), _SHINGLES_PER_STEP):
        permuted = values[start : start + _SHINGLES_PER_STEP] * _FACTORS
        permuted += _SHIFTS
        np.minimum(minhashes, permuted.min(axis=0), out=minhashes)
    return minhashes


def _compute_intersection_sizes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices.

    Only shingles that occur in multiple sets are included, so only off-diagonal entries are valid.
    """
    set_ids = np.repeat(np.arange(len(shingle_sets)), [len(s) for s in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    counts = np.diff(find_run_boundaries(shingles[order]))
    set_ids = set_ids[order][np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]

    intersection = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    offsets = lengths_to_offsets(counts)
    for start in range(0, len(counts), _SHINGLES_PER_STEP):
        chunk = counts[start : start + _SHINGLES_PER_STEP]
        incidence = np.zeros((len(shingle_sets), len(chunk)), np.float32)
        incidence[
            set_ids[offsets[start] : offsets[start + len(chunk)]],
            np.repeat(np.arange(len(chunk)), chunk),
        ] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    return intersection


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        min_labels := np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        ),
        labels,
    ):
        labels = min_labels[min_labels]
    return labels
