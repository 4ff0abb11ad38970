"""Staging tables in shared storage, and size-aware broadcast joins."""

from itertools import count
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from dewline.operators.joins import lookup_join
from dewline.session import work_folder
from dewline.storage.files import Files

# A row can hold megabytes of text or ids, so keep row groups small and check their size from the first row.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1000",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SLOT_BYTES = 8
_HASH_TABLE_FACTOR = 2


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Persist a DataFrame that a result depends on. The files survive executor loss and remain in shared storage."""
    return _write_and_reload(df, work_folder(df.sparkSession, purpose))


class ScratchSpace:
    """Context manager for an operator's temporary tables, which are deleted on exit."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._folder = work_folder(spark, purpose)
        self._files = Files(spark, self._folder)
        self._numbers = count()
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._files.remove(self._folder)

    def write(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as a temporary table, truncating its lineage."""
        path = f"{self._folder}/{next(self._numbers)}"
        table = _write_and_reload(df, path)
        self._paths[table] = path
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``write`` before exit, e.g. those from a completed iteration."""
        for table in tables:
            self._files.remove(self._paths.pop(table))


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a materialised ``lookup_df`` that is unique by ``key``. Broadcast it if small enough, else salt hot keys."""
    size_bytes = lookup_df.agg(
        F.sum(_estimate_bytes(F.struct("*"), lookup_df.schema))
    ).first()[0]
    return lookup_join(df, lookup_df, key, how, _HASH_TABLE_FACTOR * (size_bytes or 0))


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value within a row, in bytes."""
    slot = F.lit(_SLOT_BYTES).cast("bigint")
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            2 * slot,
        )
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            value,
            3 * slot,
            lambda acc, item: acc + _estimate_bytes(item, data_type.elementType),
        )
        return F.coalesce(array_bytes, slot)
    return (
        slot + F.zeroifnull(F.octet_length(value))
        if isinstance(data_type, (StringType, BinaryType))
        else slot
    )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back.

    The upstream shuffle files are not needed after the write, so cleanup is enabled to free disk space.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        df.write.options(**PARQUET_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
