"""Format conversations as training text with a loss mask.

A turn has five segments: start marker, role, role-end marker, text and end marker. For a whole batch
of turns, NumPy computes the segment lengths, their cumulative offsets and from those the position of
every byte. Each segment type is then scattered into one preallocated Arrow buffer in a single copy.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.llm import documents
from dewline.llm.batches import (
    Batches,
    to_binary_array,
    slice_batches,
    bytes_of,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    find_run_boundaries,
    expand_spans,
)
from dewline.llm.prefix_sums import with_running_total
from dewline.llm.staging import ScratchSpace, join_lookup, materialise

_FORMATTED_SCHEMA = "conv_id bigint, part bigint, text string, loss_spans array<struct<start: bigint, end: bigint>>"
_TURN_ORDER = ["no_turn", "turn", "role", "text"]
_TEXT_SEGMENT = 3
_ASSEMBLY_BYTES = 2**20


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers and loss mask settings. Loss covers the text of ``loss_roles``, plus the end marker if ``loss_on_end``.

    Texts and roles are escaped to prevent marker injection. The ``escape`` character is inserted after
    the first character of any string in ``controls``, and the escape character itself is doubled.
    """

    turn_start: str = "<|"
    role_end: str = "|>\n"
    turn_end: str = "</s>\n"
    controls: tuple[str, ...] = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_end: bool = False

    def __post_init__(self) -> None:
        if len(self.escape) != 1 or any(
            len(control) < 2 or self.escape in control for control in self.controls
        ):
            raise ValueError(
                "the escape is one character, and a control string two or more others"
            )
        if not all(
            marker.startswith(self.controls)
            for marker in (self.turn_start, self.role_end, self.turn_end)
        ):
            raise ValueError("every mark must begin with a control string")
        for marker in (self.role_end, self.turn_end):
            if any(
                marker.endswith(marker[:length]) for length in range(1, len(marker))
            ):
                raise ValueError(
                    f"{marker!r} ends as it begins, so a text could run into it"
                )

    def escaped(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts, self.escape, 2 * self.escape)
        for control in self.controls:
            # A single pass can miss overlapping occurrences.
            while pc.any(pc.match_substring(texts, control)).as_py():
                texts = pc.replace_substring(
                    texts, control, control[0] + self.escape + control[1:]
                )
        return texts

    def unescaped(self, text: str) -> str:
        return re.sub(f"(?s){re.escape(self.escape)}(.)", r"\1", text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text into the original role and text of each turn."""
        pattern = "(?s){}(.*?){}(.*?){}".format(
            *map(re.escape, (self.turn_start, self.role_end, self.turn_end))
        )
        return (
            (self.unescaped(turn[1]), self.unescaped(turn[2]))
            for turn in re.finditer(pattern, formatted)
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, the formatted ``text`` and ``loss_spans``: the code point ranges that
    contribute to the loss, as ``start`` and exclusive ``end``. Each conversation is one row with a null
    ``part``, unless it exceeds ``part_bytes``. It is then split at turn boundaries into numbered parts of
    about that size, formatted by separate tasks. Concatenating them in order gives the full text.

    Null roles and texts become empty strings. Rows with a null ``conv_id`` form one conversation. Null
    turn numbers sort last, ties are broken by role and then text, and duplicate rows are kept as repeated
    turns. Empty input gives an empty result. Other columns are ignored.
    """
    conv_id = F.col("conv_id").cast("bigint")
    normalised = turns.select(
        conv_id.alias("conv_id"),
        F.concat_ws("", conv_id).alias("conversation"),
        F.col("turn").isNull().alias("no_turn"),
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        documents.text(),
    )
    with_parts = _with_part(normalised, template, part_bytes).withColumn(
        "unit", F.concat_ws(":", "conversation", "part")
    )
    ordered = with_parts.repartition("unit").sortWithinPartitions("unit", *_TURN_ORDER)
    projected = ordered.select("unit", "conv_id", "part", "role", "text")
    return map_batches(projected, partial(_format, template), _FORMATTED_SCHEMA)


def _with_part(turns: DataFrame, template: ChatTemplate, part_bytes: int) -> DataFrame:
    marker_bytes = len(
        (template.turn_start + template.role_end + template.turn_end).encode()
    )
    turn_bytes = (
        F.octet_length("role").cast("bigint") + F.octet_length("text") + marker_bytes
    )
    sizes = turns.groupBy("conversation").agg(F.sum(turn_bytes).alias("bytes"))
    oversized = materialise(
        sizes.filter(F.col("bytes") > part_bytes), "long-conversations"
    )
    if oversized.isEmpty():
        return turns.withColumn("part", F.lit(None).cast("bigint"))

    with_sizes = join_lookup(turns, oversized, "conversation", "left")
    with ScratchSpace(turns.sparkSession, "chat") as scratch:
        numbered = scratch.write(
            with_sizes.dropna(subset="bytes").withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        with_offsets = with_running_total(
            numbered,
            "end",
            turn_bytes,
            [*_TURN_ORDER, "row"],
            scratch,
            by=["conversation"],
        )
        parts = materialise(
            with_offsets.select(
                *turns.columns,
                F.floor((F.col("end") - turn_bytes) / part_bytes).alias("part"),
            ),
            "turns",
        )
    return with_sizes.filter(F.col("bytes").isNull()).unionByName(
        parts, allowMissingColumns=True
    )


def _format(template: ChatTemplate, batches: Batches) -> Batches:
    """Format batches of turns, buffering the last unit of each slice because it may continue in the next."""
    pending = []
    for batch in slice_batches(batches, "text", _ASSEMBLY_BYTES):
        turns = pa.concat_batches([*pending, batch])
        bounds = find_run_boundaries(
            turns["unit"].dictionary_encode().indices.to_numpy()
        )[:-1]
        pending = [turns[bounds[-1] :]]
        if bounds[-1]:
            yield _format_turns(template, turns[: bounds[-1]], bounds)
    for turns in pending:
        yield _format_turns(template, turns, np.array([0, len(turns)]))


def _format_turns(
    template: ChatTemplate, turns: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    """Format the turns between each pair of consecutive ``bounds`` as one row."""
    markers = template.turn_start, template.role_end, template.turn_end
    start, role_end, end = (pa.repeat(marker, len(turns)) for marker in markers)
    segments = [
        start,
        template.escaped(turns["role"]),
        role_end,
        template.escaped(turns["text"]),
        end,
    ]
    sources, lengths = zip(*map(bytes_of, segments))
    offsets = lengths_to_offsets(np.column_stack(lengths).ravel())

    output = np.frombuffer(pa.allocate_buffer(offsets[-1]), np.uint8)
    for segment_index, source in enumerate(sources):
        output[
            expand_spans(
                offsets[segment_index : -1 : len(segments)], lengths[segment_index]
            )
        ] = source
    return pa.record_batch(
        {
            "conv_id": turns["conv_id"].take(bounds[:-1]),
            "part": turns["part"].take(bounds[:-1]),
            "text": to_binary_array(
                output, np.diff(offsets[bounds * len(segments)]), pa.string()
            ),
            "loss_spans": _compute_loss_spans(
                template, turns["role"], segments, bounds
            ),
        }
    )


def _compute_loss_spans(
    template: ChatTemplate,
    roles: pa.Array,
    segments: list[pa.Array],
    bounds: np.ndarray,
) -> pa.ListArray:
    offsets = lengths_to_offsets(
        np.column_stack([pc.utf8_length(segment) for segment in segments]).ravel()
    )
    unit_starts = np.repeat(offsets[bounds[:-1] * len(segments)], np.diff(bounds))
    is_loss_role = pc.is_in(roles, pa.array(template.loss_roles, roles.type)).to_numpy(
        zero_copy_only=False
    )
    text_indices = np.flatnonzero(is_loss_role) * len(segments) + _TEXT_SEGMENT
    span_bounds = [
        offsets[indices] - unit_starts[is_loss_role]
        for indices in (text_indices, text_indices + 1 + template.loss_on_end)
    ]
    return to_list_array(
        pa.StructArray.from_arrays(span_bounds, ["start", "end"]),
        np.diff(lengths_to_offsets(is_loss_role)[bounds]),
    )
