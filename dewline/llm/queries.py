"""Queries that run the operators with default settings on a directory of Parquet tables.

Each query runs one operator over a full table and summarises its output with counts and digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.llm import settings
from dewline.llm.identifiers import IDENTIFIER_KINDS
from dewline.llm.lines import deduplicate_lines
from dewline.llm.mixing import mix_sources
from dewline.llm.near_duplicates import group_near_duplicates
from dewline.llm.neighbours.descent import build_graph
from dewline.llm.neighbours.search import find_nearest_neighbours
from dewline.llm.packing import pack_sequences
from dewline.llm.quality import evaluate_quality
from dewline.llm.sanitise import sanitise
from dewline.llm.token_files import read_tokens, write_tokens
from dewline.llm.tokens import TOKEN_ID_DTYPE, tokenise
from dewline.llm.urls import classify_urls
from dewline.session import work_folder
from dewline.sources.archive import repartition_if_small, table_path


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load the ``documents``, ``conversations``, ``embeddings`` or ``pages`` table."""
    path = table_path(data_dir, table_name)
    return repartition_if_small(spark.read.parquet(path), path)


def huffman_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's start offset, length and checksum."""
    output_dir = work_folder(spark, "token-files")
    write_tokens(
        load(spark, data_dir, "documents"),
        output_dir,
        settings.get_default_vocabulary(settings.FILE_END_ID),
    )
    n_tokens = (F.octet_length("ids") / TOKEN_ID_DTYPE.itemsize).cast("bigint")
    decoded = read_tokens(spark, output_dir)
    return decoded.select(
        "doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII identifier counts by kind, and the spans of its identifiers and sensitive terms."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitise(load(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ],
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.length("text").cast("bigint").alias("sanitised_chars"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 20 nearest neighbours of every row whose id is divisible by 20."""
    embeddings = load(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_graph(embeddings), embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences and return each piece's position and the checksum of its packed token ids."""
    examples = tokenise(
        load(spark, data_dir, "documents"),
        settings.get_default_vocabulary(settings.PACKED_END_ID),
    )
    pieces = pack_sequences(examples, settings.SEQUENCE_LIMITS).select(
        "sequence_id", "ids", F.inline("pieces")
    )
    byte_offset, byte_count = (
        (F.col(name) * TOKEN_ID_DTYPE.itemsize).cast("int")
        for name in ("offset", "length")
    )
    checksum = F.crc32(F.substring("ids", byte_offset + 1, byte_count)).alias(
        "ids_crc32"
    )
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the URL rules, falling back to the character models."""
    classified = classify_urls(load(spark, data_dir, "pages"), settings.URL_RULES)
    return classified.select(
        "document.page_id", "host", "path", "rule", "verdict", "score", "probability"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are exact or near duplicates of earlier lines in the corpus."""
    deduplicated = deduplicate_lines(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_removed = F.size("removed_lines").cast("bigint").alias("n_removed")
    return deduplicated.select("document.doc_id", "text", "n_lines", n_removed)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and pass/fail flags, using its source as the host."""
    evaluated = evaluate_quality(load(spark, data_dir, "documents"), carry=["doc_id"])
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "document.doc_id",
        *signal_cols,
        "base_failed",
        "kept",
        "failed",
        "host_failure_rate",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    groups = group_near_duplicates(
        load(spark, data_dir, "documents"), settings.NEAR_DUPLICATE_SIMILARITY
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept", "group_size")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    usage = mix_sources(
        load(spark, data_dir, "documents"),
        settings.MIX_CONFIG,
        carry=["doc_id", "source"],
    ).usage()
    return usage.select(
        "document.doc_id", "size", "source_size", "target", "taken", "document.source"
    )
