"""Measure how long rooms stay outside humidity and temperature limits."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.times import SECOND_MICROS, to_micros, micros_between, utc_month
from dewline.operators.blocks import TimeBlocks
from dewline.operators.joins import lookup_join
from dewline.operators.register import (
    BREACHES,
    indoor_sensors,
    is_breach,
    filter_by_sensors,
    sensor_limits,
)
from dewline.operators.timelines import find_consecutive_runs, compute_state_durations
from dewline.schemas import HUMIDITY, SENSOR, TEMPERATURE, TIME


def find_humid_episodes(
    readings: DataFrame,
    sensors: DataFrame,
    humidity_threshold: float = 70,
    max_gap: timedelta = timedelta(hours=2),
    min_duration: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Find runs of consecutive indoor readings above ``humidity_threshold`` that last at least ``min_duration``."""
    indoor = lookup_join(readings, indoor_sensors(sensors), SENSOR, "left_semi")
    runs = find_consecutive_runs(
        TimeBlocks.balancing(readings).timelines(indoor),
        F.col(HUMIDITY) > humidity_threshold,
        max_gap,
        reading_count=(F.sum, F.lit(1)),
        peak_humidity=(F.max, F.col(HUMIDITY)),
        temperature_total=(F.sum, F.col(TEMPERATURE)),
    )
    return runs.filter(
        micros_between("first_at", "last_at") >= to_micros(min_duration)
    ).select(
        SENSOR,
        F.col("first_at").alias("started_at"),
        F.col("last_at").alias("ended_at"),
        "reading_count",
        "peak_humidity",
        (F.col("temperature_total") / F.col("reading_count")).alias("mean_temperature"),
    )


def time_outside_limits(
    readings: DataFrame,
    sensors: DataFrame,
    room_limits: DataFrame,
    max_hold: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return the seconds covered by readings and spent in breach of each limit, per sensor and UTC month.

    Each reading is carried forward to the sensor's next one, for at most ``max_hold``. The last has zero duration.
    """
    limits = sensor_limits(sensors, room_limits)
    monitored_readings = filter_by_sensors(readings, limits)
    timelines = TimeBlocks.balancing(monitored_readings).timelines(monitored_readings)
    states = {
        "month_start": utc_month(TIME),
        **{breach: is_breach(breach) for breach in BREACHES},
    }
    durations = compute_state_durations(
        lookup_join(timelines, limits, SENSOR), states, max_hold
    )

    def sum_seconds_if(condition: Column) -> Column:
        return (
            F.sum(F.when(condition, F.col("held_micros")).otherwise(0)) / SECOND_MICROS
        )

    return durations.groupBy(SENSOR, "month_start").agg(
        sum_seconds_if(F.lit(True)).alias("covered_seconds"),
        *[
            sum_seconds_if(F.col(breach)).alias(f"{breach}_seconds")
            for breach in BREACHES
        ],
    )
