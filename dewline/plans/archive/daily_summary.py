"""A table of daily aggregates per sensor, updated incrementally with each load."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.functions.intervals import Interval
from dewline.functions.times import DAY_SECONDS, period_index, utc_date
from dewline.operators import metrics
from dewline.operators.cleaning import filter_usable
from dewline.schemas import HUMIDITY, INGESTED, SENSOR, TEMPERATURE, TIME
from dewline.storage.table import Table, partition_by_period

_KEYS = [SENSOR, "reading_date"]


@dataclass(frozen=True, eq=False)
class LoadBatch:
    """A batch of readings ingested in ``[start, end)``. ``days`` holds their event dates as epoch days."""

    name: str
    start: Column
    end: Column
    days: Collection[int]


def summary_table(spark: SparkSession, path: str, period: str = "month") -> Table:
    """Return the daily summary table, partitioned by ``period``."""
    return Table(spark, path, partition_by_period(F.col("reading_date"), period))


def compute_daily_summary(readings: DataFrame) -> DataFrame:
    """Compute count, min/median/max temperature, mean humidity and last ingestion time per sensor and UTC date."""
    return metrics.aggregate(
        readings.withColumn("reading_date", utc_date(TIME)),
        _KEYS,
        reading_count=metrics.count(),
        min_temperature=metrics.minimum(TEMPERATURE),
        median_temperature=metrics.median(TEMPERATURE, few_values=True),
        max_temperature=metrics.maximum(TEMPERATURE),
        mean_humidity=metrics.mean(HUMIDITY),
        last_ingested_at=metrics.maximum(INGESTED),
    )


def find_pending_loads(
    readings: DataFrame, load_interval: str, done: Collection[str] = ()
) -> list[LoadBatch]:
    """Return one load per ingestion interval with usable readings, oldest first, excluding those in ``done``.

    A load's name includes its row count, so one that has grown since it was applied is treated as
    new. Only the last applied load can have grown, so readings ingested before it are not rescanned.
    """
    interval = Interval.of(load_interval)
    usable = filter_usable(readings)

    def interval_start(index: int) -> Column:
        return interval.start(F.lit(index).cast("bigint"))

    if applied_indices := [
        int(name.split(".")[1]) for name in done if name.startswith(f"{load_interval}.")
    ]:
        usable = usable.filter(F.col(INGESTED) >= interval_start(max(applied_indices)))
    epoch_days = F.collect_set(period_index(TIME, DAY_SECONDS))
    load_stats = usable.groupBy(interval.number(INGESTED)).agg(F.count("*"), epoch_days)
    loads = [
        LoadBatch(
            f"{load_interval}.{index}.{row_count}",
            interval_start(index),
            interval_start(index + 1),
            days,
        )
        for index, row_count, days in sorted(load_stats.collect())
    ]
    return [load for load in loads if load.name not in done]


def apply_load(table: Table, readings: DataFrame, load: LoadBatch) -> bool:
    """Upsert the daily summaries affected by a load. Return False if the load was already applied."""
    return table.merge(
        compute_daily_summary(get_affected_day_readings(readings, load)),
        load.name,
        _upsert_days,
    )


def get_affected_day_readings(readings: DataFrame, load: LoadBatch) -> DataFrame:
    """Return a load's readings plus earlier ones for the same sensor and day, as medians cannot be updated incrementally."""
    # Literal bounds let the scan skip files outside the time range.
    start, end = (
        F.timestamp_seconds(F.lit(day * DAY_SECONDS))
        for day in (min(load.days), max(load.days) + 1)
    )
    in_range = (
        filter_usable(readings)
        .filter(F.col(TIME).between(start, end))
        .withColumn("day", period_index(TIME, DAY_SECONDS))
    )
    incoming = in_range.filter(
        (F.col(INGESTED) >= load.start) & (F.col(INGESTED) < load.end)
    )
    existing = in_range.filter(F.col(INGESTED) < load.start).filter(
        f"day IN ({', '.join(map(str, load.days))})"
    )
    return incoming.unionByName(
        existing.join(
            incoming.select(SENSOR, "day").distinct(), [SENSOR, "day"], "left_semi"
        )
    )


def apply_pending_loads(
    table: Table, readings: DataFrame, load_interval: str = "1y"
) -> list[str]:
    """Split readings into loads by ingestion time and apply the pending ones, oldest first.

    Return the names of the applied loads.
    """
    loads = find_pending_loads(
        readings, load_interval, {commit.load for commit in table.commits()}
    )
    if not loads:
        table.create(compute_daily_summary(readings).schema)
    return [load.name for load in loads if apply_load(table, readings, load)]


def _upsert_days(stored: DataFrame, days: DataFrame) -> DataFrame:
    return stored.join(days, _KEYS, "left_anti").unionByName(days)
