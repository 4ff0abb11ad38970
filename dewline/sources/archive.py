"""Batch and streaming readers for a directory of archive tables, each stored as ``<name>.parquet``."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.operators.cleaning import filter_usable
from dewline.operators.encode import API, HUB
from dewline.schemas import ARCHIVE_SCHEMAS
from dewline.session import work_folder
from dewline.storage.files import Files

# Number of files, and therefore tasks, per micro-batch when a table is split for replay.
_SEGMENTS_PER_BATCH = 8
_MIN_BATCH_FILL_RATIO = 0.75
_SMALL_FILE_BYTES = 16 * 2**20


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an archive table with an explicit schema, so no file is opened until a query runs."""
    return spark.read.schema(ARCHIVE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_usable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived readings that have a timestamp and finite values."""
    return filter_usable(load(spark, data_dir, "readings"))


def load_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table of raw messages, lines or responses for parsing, repartitioning it if it is one small file."""
    return repartition_if_small(load(spark, data_dir, name), table_path(data_dir, name))


def load_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the archived cloud API and hub polls, tagged with a ``source`` column."""
    api, hub = (
        load_raw(spark, data_dir, f"{source}_polls").withColumn("source", F.lit(source))
        for source in (API, HUB)
    )
    return api.unionByName(hub)


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition a small single-file input by its first (id) column, so it isn't processed by one task.

    Parsing costs far more than this shuffle. Larger inputs already have enough splits and are returned unchanged.
    """
    files = Files(df.sparkSession, path)
    if files.is_file(path) and files.size(path) < _SMALL_FILE_BYTES:
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, df.columns[0]
        )
    return df


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert ``path`` for the streaming file source, which accepts a single file only as a glob pattern."""
    parent_dir, _, name = path.rpartition("/")
    return (
        f"{parent_dir or '.'}/{{{name}}}" if Files(spark, path).is_file(path) else path
    )


def replay(spark: SparkSession, data_dir: str, name: str, batch_rows: int) -> DataFrame:
    """Stream an archive table in micro-batches of at most ``batch_rows`` rows, for rebuilding a live view."""
    segment_dir, segment_rows = split_into_segments(spark, data_dir, name, batch_rows)
    reader = spark.readStream.schema(ARCHIVE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", batch_rows // segment_rows
    )
    return reader.parquet(segment_dir)


def split_into_segments(
    spark: SparkSession, data_dir: str, name: str, batch_rows: int
) -> tuple[str, int]:
    """Split a table into files that fit a micro-batch; return their directory and the maximum rows per file.

    Streams read whole files. A directory whose files already fill a batch well enough is streamed in place;
    any other table is first rewritten to the shared directory, without a shuffle.
    """
    df = load(spark, data_dir, name)
    path = table_path(data_dir, name)
    if not Files(spark, path).is_file(path):
        max_file_rows = (
            df.groupBy("_metadata.file_path").count().agg(F.max("count")).first()[0]
            or 1
        )
        if (
            batch_rows - batch_rows % max_file_rows
            >= _MIN_BATCH_FILL_RATIO * batch_rows
        ):
            return path, max_file_rows

    segment_dir = work_folder(spark, f"replay-{name}")
    segment_rows = max(1, batch_rows // _SEGMENTS_PER_BATCH)
    df.write.option("maxRecordsPerFile", segment_rows).parquet(segment_dir)
    _set_mtimes_in_name_order(Files(spark, segment_dir), segment_dir)
    return segment_dir, segment_rows


def _set_mtimes_in_name_order(files: Files, directory: str) -> None:
    """Assign increasing modification times in file name order, since streams read files by modification time."""
    part_files = files.glob(f"{directory}/part-*")
    start_millis = time.time_ns() // 1_000_000 - len(part_files)
    for index, part_file in enumerate(part_files):
        files.set_modified(part_file, start_millis + index)
