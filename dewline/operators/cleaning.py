"""Validate and deduplicate readings before computing statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.values import is_finite
from dewline.schemas import (
    HUMIDITY,
    INGESTED,
    READING_COLUMNS,
    SENSOR,
    TEMPERATURE,
    TIME,
)


def is_usable() -> Column:
    """Return whether a reading has a timestamp and a finite temperature and humidity."""
    return F.col(TIME).isNotNull() & has_finite_values()


def has_finite_values() -> Column:
    """Return whether temperature and humidity are both finite. Never null, so it is safe to negate."""
    temperature = F.col(TEMPERATURE)
    humidity = F.col(HUMIDITY)
    return (
        temperature.isNotNull()
        & humidity.isNotNull()
        & is_finite(temperature)
        & is_finite(humidity)
    )


def filter_usable(readings: DataFrame) -> DataFrame:
    """Keep readings that have a timestamp and a finite temperature and humidity."""
    return readings.filter(is_usable())


def resolve_duplicates(readings: DataFrame) -> DataFrame:
    """Deduplicate by sensor and timestamp, adding a ``copies`` count and a ``conflicting`` flag.

    Partial aggregation combines duplicates before the shuffle, so no single task receives every
    copy of a heavily duplicated row.
    """
    has_conflict = (F.min(TEMPERATURE) != F.max(TEMPERATURE)) | (
        F.min(HUMIDITY) != F.max(HUMIDITY)
    )
    resolved = readings.groupBy(TIME, SENSOR).agg(
        _latest_ingested_values(),
        F.count("*").alias("copies"),
        has_conflict.alias("conflicting"),
    )
    return resolved.select("*", "winner.*").select(
        *READING_COLUMNS, INGESTED, "copies", "conflicting"
    )


def deduplicate_by_sensor_time(
    readings: DataFrame,
    partition_keys: Sequence[str] = (),
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the most recently ingested values for each sensor and timestamp.

    Columns that are constant across duplicates can be retained: ``partition_keys``, within which the
    result should be ordered by time, and any other ``passthrough_columns``.
    """
    keys = list(dict.fromkeys([*partition_keys, TIME, SENSOR, *passthrough_columns]))
    return (
        readings.groupBy(*keys)
        .agg(_latest_ingested_values())
        .select(*keys, f"winner.{TEMPERATURE}", f"winner.{HUMIDITY}")
    )


def _latest_ingested_values() -> Column:
    """Aggregate to the most recently ingested values, breaking ties by highest temperature, then humidity."""
    return F.max(F.struct(INGESTED, TEMPERATURE, HUMIDITY)).alias("winner")


def latest_reading() -> Column:
    """Aggregate to the latest timestamp and its values, breaking ties by highest temperature, then humidity."""
    return F.max(F.struct(TIME, TEMPERATURE, HUMIDITY))
