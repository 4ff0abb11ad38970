"""Canonical, length-limited Huffman codes for token ids."""

from functools import cached_property

import numpy as np

from dewline.llm.batches import lengths_to_offsets, find_run_boundaries

# A code plus up to seven preceding bits in its first byte must fit in a 32-bit window.
MAX_CODE_LENGTH = 24


def compute_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_length`` bits using package-merge (Larmore and Hirschberg, 1990)."""
    if not 1 <= max_length <= MAX_CODE_LENGTH or len(counts) > 2**max_length:
        raise ValueError(
            f"cannot code {len(counts)} ids in {max_length} bits; the limit may be 1 to {MAX_CODE_LENGTH}"
        )
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)

    rarest_first = np.argsort(counts, kind="stable")
    leaves = counts[rarest_first].astype(np.int64)
    weights, levels = leaves[:0], []
    for _ in range(max_length):
        merged = np.concatenate([leaves, weights[:-1:2] + weights[1::2]])
        order = np.argsort(merged, kind="stable")
        weights = merged[order]
        levels.append(order < len(leaves))

    lengths = np.zeros(len(counts), np.int64)
    num_selected = 2 * len(counts) - 2
    for is_leaf in reversed(levels):
        num_selected_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[rarest_first[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code for the given ids and code lengths. Codes are ordered by length, then by id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        order = np.lexsort([ids, lengths])
        self._ids = ids[order].astype(np.uint32)
        self._lengths = lengths[order].astype(np.uint8)
        self._longest = int(lengths.max(initial=1))

    def encode(self, ids: np.ndarray, block: int) -> tuple[bytes, np.ndarray]:
        """Encode ``ids`` MSB-first and return the payload with the starting bit offset of each block."""
        codes, lengths = self._codes_by_id
        offsets = lengths_to_offsets(lengths.take(ids))
        starts, bit_count = offsets[:-1], int(offsets[-1])

        # A code may span two 32-bit words, so treat them as the two halves of a 64-bit value.
        shifted_codes = codes.take(ids) >> (starts & 31).view(np.uint64)
        word_pairs = np.bitwise_or.reduceat(
            shifted_codes, find_run_boundaries(starts >> 5)[:-1]
        )
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> 32
        words[1:] |= word_pairs.astype(np.uint32)
        return (
            words.astype(">u4").tobytes()[: (bit_count + 7) // 8],
            starts[::block].copy(),
        )

    def decode(
        self, payload: bytes, block_offsets: np.ndarray, block: int, count: int
    ) -> np.ndarray:
        """Decode the first ``count`` ids from the blocks starting at the given bit offsets.

        Blocks are independent, so any subset can be requested. They are decoded in lockstep, with one table lookup per id.
        """
        ids, lengths = self._table
        steps = min(block, count)
        padded = payload + bytes(steps * MAX_CODE_LENGTH // 8 + 4)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )

        decoded = np.empty((steps, len(block_offsets)), np.uint32)
        bit_offsets = block_offsets.astype(np.int64)
        for step in range(steps):
            entry = (
                windows.take(bit_offsets >> 3)
                >> (32 - self._longest - (bit_offsets & 7))
            ) & (2**self._longest - 1)
            decoded[step] = ids.take(entry)
            bit_offsets += lengths.take(entry)
        return decoded.T.ravel()[:count]

    @cached_property
    def _shares(self) -> np.ndarray:
        """Number of maximum-length bit patterns prefixed by each code."""
        return 1 << (self._longest - self._lengths.astype(np.int64))

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """Decoding table mapping each maximum-length bit pattern to the id and length of the code that prefixes it."""
        return np.repeat(self._ids, self._shares), np.repeat(
            self._lengths, self._shares
        )

    @cached_property
    def _codes_by_id(self) -> tuple[np.ndarray, np.ndarray]:
        """Encoding table mapping each id to its code, left-aligned in 64 bits, and its code length."""
        size = int(self._ids.max()) + 1
        codes = np.zeros(size, np.uint64)
        lengths = np.zeros(size, np.uint8)
        codes[self._ids] = lengths_to_offsets(self._shares)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._longest)
        lengths[self._ids] = self._lengths
        return codes, lengths
