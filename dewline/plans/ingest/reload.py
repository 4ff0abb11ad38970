"""Upsert reloaded history files into a table keyed by sensor and timestamp."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.functions.times import utc_date
from dewline.functions.zones import DEFAULT_ZONE
from dewline.operators.cleaning import deduplicate_by_sensor_time, filter_usable
from dewline.plans.ingest.parsing import history_readings
from dewline.schemas import HUMIDITY, READING_COLUMNS, SENSOR, TEMPERATURE, TIME
from dewline.storage.table import Table, partition_by_period

_VALUES = (TEMPERATURE, HUMIDITY)


def keyed_archive(spark: SparkSession, path: str, period: str = "month") -> Table:
    """Return the upsert target table. Each row records the last ``load`` that contained it and its ``outcome``."""
    return Table(spark, path, partition_by_period(utc_date(TIME), period))


def merge_readings(archive: Table, readings: DataFrame, load_id: str) -> bool:
    """Upsert typed readings, keeping the last to arrive for each sensor and timestamp."""
    return _merge(archive, deduplicate_by_sensor_time(filter_usable(readings)), load_id)


def merge_history(
    archive: Table, lines: DataFrame, load_id: str, time_zone: str = DEFAULT_ZONE
) -> bool:
    """Upsert history lines, keeping the most recently read line for each sensor and timestamp.

    Inserts new readings and updates recalibrated ones, touching only the partitions the lines
    cover. Nothing is deleted. Returns False if ``load_id`` has already been merged.
    """
    last_read = F.max(F.struct("read_at", "line_id", *_VALUES)).alias("last")
    latest = (
        filter_usable(history_readings(lines, time_zone))
        .groupBy(SENSOR, TIME)
        .agg(last_read)
    )
    return _merge(
        archive,
        latest.select(SENSOR, TIME, *[f"last.{name}" for name in _VALUES]),
        load_id,
    )


def get_merge_outcomes(archive: Table, load_id: str) -> DataFrame:
    """Return all readings, marked as ``inserted``, ``updated``, ``confirmed`` or ``untouched`` by the latest load."""
    outcome = F.when(F.col("load") == load_id, F.col("outcome")).otherwise("untouched")
    return archive.read().select(*READING_COLUMNS, outcome.alias("outcome"))


def _merge(archive: Table, readings: DataFrame, load_id: str) -> bool:
    loaded = readings.select(
        *READING_COLUMNS,
        F.lit(load_id).alias("load"),
        F.lit("inserted").alias("outcome"),
    )
    return archive.merge(loaded, load_id, _upsert)


def _upsert(stored: DataFrame, loaded: DataFrame) -> DataFrame:
    def nest_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            SENSOR, TIME, F.struct(*_VALUES, "load", "outcome").alias(alias)
        )

    old, new = F.col("old"), F.col("new")
    unchanged = (old[TEMPERATURE] == new[TEMPERATURE]) & (
        old[HUMIDITY] == new[HUMIDITY]
    )
    matched = new.withField(
        "outcome", F.when(unchanged, "confirmed").otherwise("updated")
    )
    merged = F.when(new.isNull(), old).when(old.isNull(), new).otherwise(matched)
    joined = nest_values(stored, "old").join(
        nest_values(loaded, "new"), [SENSOR, TIME], "full"
    )
    return joined.withColumn("winner", merged).select(SENSOR, TIME, "winner.*")
