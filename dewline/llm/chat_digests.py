"""Compute checksums of formatted conversations to verify that turns and loss masks were preserved."""

import hashlib
from collections.abc import Iterable
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.llm.batches import Batches, slice_batches, map_batches
from dewline.llm.chat import ChatTemplate

_DIGEST_ARROW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_DIGEST_SCHEMA = ", ".join(
    f"{field.name} {'string' if field.type == pa.string() else 'bigint'}"
    for field in _DIGEST_ARROW_SCHEMA
)
_ROWS_PER_BATCH = 4_096


def digest_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one digest row per conversation from ``format_conversations``, using only its formatted text and spans.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256`` covers the
    unescaped text in the loss spans. Hashing is sequential, so the parts of a long conversation are streamed
    through a single task, one at a time. All other conversations are hashed without a shuffle.
    """
    unsplit = formatted.filter(F.col("part").isNull())
    parts = (
        formatted.filter(F.col("part").isNotNull())
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    unsplit_digests, split_digests = (
        map_batches(df, partial(_digest_batches, template), _DIGEST_SCHEMA)
        for df in (unsplit, parts)
    )
    return unsplit_digests.union(split_digests)


def _digest_batches(template: ChatTemplate, batches: Batches) -> Batches:
    rows = (
        row for batch in slice_batches(batches, "text") for row in batch.to_pylist()
    )
    digests = (
        _digest_conversation(template, conv_id, parts)
        for conv_id, parts in groupby(rows, itemgetter("conv_id"))
    )
    while chunk := list(islice(digests, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _DIGEST_ARROW_SCHEMA)


def _digest_conversation(
    template: ChatTemplate, conv_id: int | None, parts: Iterable[dict]
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["text"])
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in part["loss_spans"]:
            text = template.unescaped(part["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            counts["loss_chars"] += len(text)
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }
