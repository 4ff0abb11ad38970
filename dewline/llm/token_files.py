"""Read and write a corpus as Huffman-encoded token ids.

The folder contains ``code.json`` and Parquet files under ``frames/shard=<number>``. The token ids of all
documents form a single stream, partitioned into *shards* (ascending ``doc_id`` ranges). Each shard is
split into *frames* covering a few megabytes of text. Each frame is stored as one row:

- ``offset``: the frame's token offset within its shard;
- ``doc_ids`` and ``lengths``: its document ids and their token counts;
- ``payload``: the encoded token ids, most significant bit first;
- ``checkpoints``: the bit offset of each block of tokens. Decoding can start at any checkpoint.

``code.json`` stores the block size, each id's code length and each shard's offset in the stream. It
is written last, so a folder without it is incomplete.
"""

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.llm import documents
from dewline.llm.batches import (
    Batches,
    to_binary_array,
    slice_batches,
    to_list_array,
    map_batches,
    lengths_to_offsets,
)
from dewline.llm.huffman import HuffmanCode, compute_code_lengths
from dewline.llm.staging import PARQUET_OPTIONS, ScratchSpace
from dewline.llm.tokens import TOKEN_ID_DTYPE, Vocabulary
from dewline.storage.files import Files

_INDEX_SCHEMA = "shard int, offset bigint, doc_ids array<bigint>, lengths array<bigint>"
_RAW_FRAME_SCHEMA = f"{_INDEX_SCHEMA}, n_tokens bigint, ids binary"
_ENCODED_FRAME_SCHEMA = f"{_INDEX_SCHEMA}, checkpoints array<bigint>, payload binary"


def write_tokens(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    max_bits: int = 18,
    block: int = 512,
) -> None:
    """Tokenise each document in full and write the token ids to a new ``folder``, in ascending ``doc_id`` order.

    A single Huffman code with at most ``max_bits`` bits per id is built from corpus-wide token counts. Only
    those counts (one per vocabulary id) and one total per shard are collected to the driver.

    Null or empty text produces only the end id, and a very long text produces a larger frame. Null ids
    sort first. Rows with duplicate ids are all written, ordered by text hash. Empty input produces
    a folder with no documents. Other columns are ignored.
    """
    if block < 1:
        raise ValueError("a block holds at least one id")
    spark = docs.sparkSession
    with ScratchSpace(spark, "token-frames") as scratch:
        frames = scratch.write(
            map_batches(
                _assign_shards(docs),
                partial(_build_frames, vocabulary),
                _RAW_FRAME_SCHEMA,
            )
        )
        ids, counts = _collect_token_counts(frames)
        code_lengths = compute_code_lengths(counts, max_bits)
        encoded = map_batches(
            frames,
            partial(_encode_frames, HuffmanCode(ids, code_lengths), block),
            _ENCODED_FRAME_SCHEMA,
        )
        writer = encoded.sortWithinPartitions("shard", "offset").write.partitionBy(
            "shard"
        )
        writer.options(**{**PARQUET_OPTIONS, "compression": "none"}).parquet(
            f"{folder}/frames"
        )
        shard_sizes = dict(sorted(frames.groupBy("shard").sum("n_tokens").collect()))

    metadata = {
        "block": block,
        "ids": ids.tolist(),
        "code_lengths": code_lengths.tolist(),
        "shard_starts": dict(
            zip(shard_sizes, accumulate(shard_sizes.values(), initial=0))
        ),
    }
    Files(spark, folder).write_json_once(f"{folder}/code.json", metadata)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the output of ``write_tokens`` into ``doc_id``, ``start`` (token offset in the stream) and ``ids``."""
    metadata = Files(spark, folder).read_json(f"{folder}/code.json")
    if metadata is None:
        raise FileNotFoundError(f"{folder} holds no finished token files")
    code = HuffmanCode(
        np.array(metadata["ids"], np.int64),
        np.array(metadata["code_lengths"], np.int64),
    )
    frames = spark.read.schema(_ENCODED_FRAME_SCHEMA).parquet(f"{folder}/frames")
    decode = partial(_decode_frames, code, metadata["block"], metadata["shard_starts"])
    return map_batches(frames, decode, "doc_id bigint, start bigint, ids binary")


def _assign_shards(docs: DataFrame) -> DataFrame:
    """Range-partition and sort by id. The input partition id breaks ties so even identical rows spread across shards."""
    sort_keys = ["doc_id", "text_hash", "origin"]
    texts = docs.select(documents.doc_id(), documents.text())
    keyed = texts.withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    ordered = keyed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return ordered.select(F.spark_partition_id().alias("shard"), "doc_id", "text")


def _build_frames(vocabulary: Vocabulary, batches: Batches) -> Batches:
    offset = 0
    for batch in slice_batches(batches, "text"):
        ids, lengths = vocabulary.encode(batch["text"])
        yield pa.record_batch(
            {
                "shard": batch["shard"][:1],
                "offset": [offset],
                "doc_ids": to_list_array(batch["doc_id"], [len(batch)]),
                "lengths": to_list_array(lengths, [len(batch)]),
                "n_tokens": [len(ids)],
                "ids": to_binary_array(ids, [len(ids)]),
            }
        )
        offset += len(ids)


def _collect_token_counts(frames: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct token ids in ascending order, and their counts."""
    partial_counts = map_batches(
        frames.select("ids"), _count_tokens, "id bigint, n bigint"
    )
    totals = (
        partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow().sort_by("id")
    )
    return totals["id"].to_numpy(), totals["n"].to_numpy()


def _count_tokens(batches: Batches) -> Batches:
    for batch in batches:
        for ids in batch["ids"]:
            counts = np.bincount(np.frombuffer(ids.as_buffer(), TOKEN_ID_DTYPE))
            yield pa.record_batch(
                {"id": np.flatnonzero(counts), "n": counts[counts > 0]}
            )


def _iter_frames(batches: Batches) -> Batches:
    return (batch[row : row + 1] for batch in batches for row in range(len(batch)))


def _encode_frames(code: HuffmanCode, block: int, batches: Batches) -> Batches:
    for frame in _iter_frames(batches):
        payload, checkpoints = code.encode(
            np.frombuffer(frame["ids"][0].as_buffer(), TOKEN_ID_DTYPE), block
        )
        encoded = frame.drop_columns(["n_tokens", "ids"]).append_column(
            "checkpoints", pa.array([checkpoints])
        )
        yield encoded.append_column("payload", pa.array([payload]))


def _decode_frames(
    code: HuffmanCode, block: int, shard_starts: dict[str, int], batches: Batches
) -> Batches:
    for frame in _iter_frames(batches):
        lengths = frame["lengths"].flatten().to_numpy()
        checkpoints = frame["checkpoints"].flatten().to_numpy()
        ids = code.decode(
            frame["payload"][0].as_py(), checkpoints, block, int(lengths.sum())
        )
        frame_start = shard_starts[str(frame["shard"][0])] + frame["offset"][0].as_py()
        yield pa.record_batch(
            {
                "doc_id": frame["doc_ids"].flatten(),
                "start": frame_start + lengths_to_offsets(lengths)[:-1],
                "ids": to_binary_array(ids.astype(TOKEN_ID_DTYPE, copy=False), lengths),
            }
        )
