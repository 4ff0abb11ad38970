"""Helpers for building small test inputs and collecting results as plain Python values."""

import itertools
import json
import os
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from dewline.schemas import ARCHIVE_SCHEMAS, MESSAGE_KEY, MESSAGE_FIELDS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_reading(
    sensor: int,
    time: datetime | str | None,
    temperature=20.0,
    humidity=50.0,
    arrived=None,
) -> tuple:
    """Build a row of the readings table. The arrival time defaults to the event time."""
    time = at(time) if isinstance(time, str) else time
    return sensor, time, temperature, humidity, arrived or time or at("2024-01-01")


def make_message(
    message_id: int,
    time: str | None = "2024-01-10",
    temperature=20.0,
    humidity=50.0,
    sensor: int = 1,
) -> tuple:
    """Build a row of the topic_messages table."""
    payload = json.dumps(dict(zip(MESSAGE_FIELDS, (time, temperature, humidity))))
    return message_id, message_id % 2, sensor, at("2024-01-10"), MESSAGE_KEY, payload


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(", "))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame. ``schema`` is a flat DDL string or the name of an archive table."""
    return spark.createDataFrame(
        make_arrow_table(rows, ARCHIVE_SCHEMAS.get(schema, schema))
    )


def write_file(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def write_archive(directory: Path, **tables: Iterable[Sequence]) -> str:
    """Write every archive table as Parquet. Omitted tables are written empty."""
    for name, schema in ARCHIVE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema),
            directory / f"{name}.parquet",
        )
    return str(directory)


def collect_tuples(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect rows as tuples, preserving order. Timestamps are UTC regardless of the session or system time zone."""
    table = df.select(*columns or ["*"]).toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_sorted_tuples(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    return sorted(
        collect_tuples(df, *columns),
        key=lambda row: [(value is not None, value) for value in row],
    )


def evaluate(
    spark: SparkSession, dtype: str, inputs: Iterable, expression: Column
) -> list:
    """Evaluate an expression over column ``x`` for each input value."""
    return [
        value
        for (value,) in collect_tuples(
            make_df(spark, [(x,) for x in inputs], f"x {dtype}"), expression
        )
    ]


class FileStreamSource:
    """A streaming file source for an archive table. Each delivered batch is read as one micro-batch."""

    def __init__(self, spark: SparkSession, directory: Path, table: str) -> None:
        self.path = str(directory)
        self._spark = spark
        self._schema = ARCHIVE_SCHEMAS[table]
        self._numbers = itertools.count()
        directory.mkdir(parents=True)

    def deliver(self, *batches: Iterable[Sequence]) -> None:
        for rows, batch_id in zip(batches, self._numbers):
            path = f"{self.path}/{batch_id}.parquet"
            pq.write_table(make_arrow_table(rows, self._schema), path)
            os.utime(path, (1e9 + batch_id, 1e9 + batch_id))

    def stream(self) -> DataFrame:
        return (
            self._spark.readStream.schema(self._schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(self.path)
        )
