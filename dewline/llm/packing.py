"""Vector bin packing of tokenised examples into training sequences.

A sequence has three limits: tokens, segments and tokens that contribute to the loss. Each piece of an
example has a demand vector over those dimensions. Sequences are filled using the dot-product heuristic
(Panigrahy et al., 2011): among the pieces that still fit, pick the one whose demand has the largest
dot product with the remaining capacity, both normalised by the limits.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import count
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.llm import documents
from dewline.llm.batches import Batches, to_binary_array, slice_batches, map_batches
from dewline.llm.staging import materialise
from dewline.llm.tokens import TOKEN_ID_DTYPE

_PIECE_FIELDS = ("example", "doc_id", "doc_tokens", "start", "length", "offset")
_PIECES_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS]))
_SEQUENCE_SCHEMA = (
    "sequence_id bigint, ids binary, loss_mask binary, "
    f"pieces array<struct<{', '.join(f'{name}: bigint' for name in _PIECE_FIELDS)}>>"
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for one packed sequence.

    Examples are split only when they exceed a limit, unless ``max_padding`` is set: a sequence that
    would need more padding than that is extended with a prefix of a pending piece.
    """

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048
    max_padding: int | None = None

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


def pack_sequences(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    loss_mask_col: str | None = None,
    pad_id: int = 0,
    pool_tokens: int = 2_000_000,
    pool_examples: int = 4_096,
) -> DataFrame:
    """Pack the output of ``tokenise`` (``doc_id``, ``ids``) into sequences, with each token in exactly one piece.

    ``loss_mask_col`` names a binary column with one byte per token, non-zero if the token contributes
    to the loss. If the mask is null or too short, the tokens it does not cover contribute to the loss.

    Returns one row per sequence: a unique ``sequence_id``; ``ids`` and ``loss_mask``, padded to the
    token limit; and ``pieces``, in order. A piece has ``example`` (unique per input row), ``doc_id``,
    ``doc_tokens``, its ``start`` in the example, its ``length`` and its ``offset`` in the sequence.

    No shuffle is needed. Each task packs pools of consecutive examples, flushed on reaching
    ``pool_tokens`` or ``pool_examples``, which bounds memory and keeps mixed sources interleaved. The
    examples are materialised first, so a retried task sees the same pools.

    Examples with null or empty ``ids`` produce no pieces, and very long ones produce many. Duplicate
    rows and null or duplicate ``doc_id`` values are packed like any other; ties go to the earlier
    piece. Empty input produces no sequences. Other columns are ignored.
    """
    mask = F.col(loss_mask_col) if loss_mask_col else F.lit(None).cast("binary")
    indexed_examples = examples.select(
        F.monotonically_increasing_id().alias("example"),
        documents.doc_id(),
        "ids",
        mask.alias("mask"),
        F.octet_length("ids").alias("size"),
    )
    staged_examples = materialise(indexed_examples, "examples").filter(
        F.col("size") > 0
    )

    # Every task ends with a partially filled sequence, so each should get at least one full pool.
    pool_count = (staged_examples.agg(F.sum("size")).first()[0] or 0) // (
        TOKEN_ID_DTYPE.itemsize * pool_tokens
    )
    pack_partition = partial(
        _pack_partition, limits, pad_id, pool_tokens, pool_examples
    )
    return map_batches(
        staged_examples.coalesce(max(1, pool_count)), pack_partition, _SEQUENCE_SCHEMA
    )


@dataclass(frozen=True, slots=True)
class _Piece:
    example: int
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray
    bears_loss: np.ndarray

    def demand(self) -> tuple[int, int, int]:
        return len(self.ids), 1, np.count_nonzero(self.bears_loss)

    def longest_head(self, max_tokens: int, max_loss_tokens: int) -> int:
        """Return the length of the longest prefix that fits both limits."""
        head_mask = self.bears_loss[:max_tokens]
        return (
            len(head_mask)
            if np.count_nonzero(head_mask) <= max_loss_tokens
            else int(np.flatnonzero(head_mask)[max_loss_tokens])
        )

    def cut(self, index: int) -> tuple[Self, Self]:
        head = replace(self, ids=self.ids[:index], bears_loss=self.bears_loss[:index])
        return head, replace(
            self,
            start=self.start + index,
            ids=self.ids[index:],
            bears_loss=self.bears_loss[index:],
        )


def _pack_partition(
    limits: SequenceLimits,
    pad_id: int,
    pool_tokens: int,
    pool_examples: int,
    batches: Batches,
) -> Batches:
    sequence_ids = count(TaskContext.get().partitionId() << 32)
    for pool in _iter_pools(batches, pool_tokens, pool_examples):
        pieces = [
            piece for example in pool for piece in _split_to_limits(example, limits)
        ]
        yield _build_sequence_batch(
            list(_fill_sequences(pieces, limits)), sequence_ids, limits.tokens, pad_id
        )


def _iter_pools(
    batches: Batches, pool_tokens: int, pool_examples: int
) -> Iterator[list[_Piece]]:
    pool, token_count = [], 0
    for row in (
        row for batch in slice_batches(batches, "ids") for row in batch.to_pylist()
    ):
        ids = np.frombuffer(row["ids"], TOKEN_ID_DTYPE)
        loss_mask = (
            np.frombuffer(
                (row["mask"] or b"").ljust(len(ids), b"\x01"), np.uint8, len(ids)
            )
            != 0
        )
        pool.append(_Piece(row["example"], row["doc_id"], len(ids), 0, ids, loss_mask))
        token_count += len(ids)
        if token_count >= pool_tokens or len(pool) >= pool_examples:
            yield pool
            pool, token_count = [], 0
    if pool:
        yield pool


def _split_to_limits(piece: _Piece, limits: SequenceLimits) -> Iterator[_Piece]:
    while (length := piece.longest_head(limits.tokens, limits.loss_tokens)) < len(
        piece.ids
    ):
        head, piece = piece.cut(length)
        yield head
    yield piece


def _fill_sequences(
    pieces: list[_Piece], limits: SequenceLimits
) -> Iterator[list[_Piece]]:
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    demands = np.array([piece.demand() for piece in pieces], float).T.copy()
    pending = np.ones(len(pieces), bool)
    while pending.any():
        sequence, remaining = [], capacity.copy()
        while (
            remaining[0]
            and (fits := pending & (demands <= remaining[:, None]).all(axis=0)).any()
        ):
            best_index = np.argmax(
                np.where(fits, (remaining / capacity**2) @ demands, -1)
            )
            sequence.append(pieces[best_index])
            remaining -= demands[:, best_index]
            pending[best_index] = False

        free_tokens, free_segments, free_loss_tokens = map(int, remaining)
        if (
            limits.max_padding is not None
            and free_tokens > limits.max_padding
            and free_segments
            and pending.any()
        ):
            longest_index = np.argmax(demands[0] * pending)
            if length := pieces[longest_index].longest_head(
                free_tokens, free_loss_tokens
            ):
                head, pieces[longest_index] = pieces[longest_index].cut(length)
                demands[:, longest_index] = pieces[longest_index].demand()
                sequence.append(head)
        yield sequence


def _build_sequence_batch(
    sequences: list[list[_Piece]], sequence_ids: Iterator[int], width: int, pad_id: int
) -> pa.RecordBatch:
    ids = np.full((len(sequences), width), pad_id, TOKEN_ID_DTYPE)
    loss_mask = np.zeros((len(sequences), width), np.uint8)
    piece_metadata = [[] for _ in sequences]
    for row, sequence in enumerate(sequences):
        offset = 0
        for piece in sequence:
            end = offset + len(piece.ids)
            ids[row, offset:end], loss_mask[row, offset:end] = (
                piece.ids,
                piece.bears_loss,
            )
            piece_metadata[row].append(
                (
                    piece.example,
                    piece.doc_id,
                    piece.doc_tokens,
                    piece.start,
                    len(piece.ids),
                    offset,
                )
            )
            offset = end
    widths = np.full(len(sequences), width)
    return pa.record_batch(
        {
            "sequence_id": [next(sequence_ids) for _ in sequences],
            "ids": to_binary_array(ids.ravel(), widths),
            "loss_mask": to_binary_array(loss_mask.ravel(), widths),
            "pieces": pa.array(piece_metadata, _PIECES_TYPE),
        }
    )
