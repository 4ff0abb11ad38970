"""Sensor fault and outage detection, and hourly resampling with gap interpolation."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dewline.functions.intervals import Interval
from dewline.functions.times import SECOND_MICROS, to_micros, micros_between
from dewline.operators import metrics
from dewline.operators.blocks import TimeBlocks
from dewline.operators.series import fill_linear
from dewline.operators.spans import preaggregate_spans
from dewline.operators.timelines import filter_by_neighbours, time_ordered_window
from dewline.schemas import HUMIDITY, READING_COLUMNS, SENSOR, TEMPERATURE, TIME

FLAGS = ("bad_humidity", "spike", "frozen")


def find_suspect_readings(
    readings: DataFrame,
    spike_degrees: float = 5,
    spike_window: timedelta = timedelta(hours=2),
    min_frozen_count: int = 12,
) -> DataFrame:
    """Return readings that suggest a sensor fault, with one flag per fault type.

    ``bad_humidity``: 0 or less, or above 100. ``spike``: more than ``spike_degrees`` above or below
    both neighbours, each within ``spike_window``. ``frozen``: one of at least ``min_frozen_count``
    consecutive readings with identical values.
    """

    def with_flags(df: DataFrame, partition_cols: list[str]) -> DataFrame:
        window = time_ordered_window(*partition_cols)
        offset_fns = (F.lag, F.lead)
        deltas = [
            F.col(TEMPERATURE) - fn(TEMPERATURE).over(window) for fn in offset_fns
        ]
        in_spike_window = [
            F.abs(micros_between(TIME, fn(TIME).over(window)))
            <= to_micros(spike_window)
            for fn in offset_fns
        ]
        unchanged = [
            F.col(name).eqNullSafe(F.lag(name).over(window))
            for name in (TEMPERATURE, HUMIDITY)
        ]
        spike_magnitude = F.when(
            in_spike_window[0] & in_spike_window[1],
            F.greatest(F.least(*deltas), -F.greatest(*deltas)),
        )
        # Rounding is slow, so short-circuit for readings well below the spike threshold.
        is_spike = (F.col("beyond_both") > spike_degrees - 1) & (
            F.round("beyond_both", 2) > spike_degrees
        )
        is_frozen = (
            F.count("*").over(Window.partitionBy(*partition_cols, "run"))
            >= min_frozen_count
        )
        return (
            df.withColumns(
                {
                    "beyond_both": spike_magnitude,
                    "changed": ~(unchanged[0] & unchanged[1]),
                }
            )
            .withColumn("run", F.count_if("changed").over(window))
            .select(
                *df.columns,
                is_spike.eqNullSafe(True).alias("spike"),
                is_frozen.alias("frozen"),
            )
        )

    is_bad_humidity = (F.col(HUMIDITY) <= 0) | (F.col(HUMIDITY) > 100)
    blocks = TimeBlocks.balancing(readings)
    timelines = blocks.timelines(readings).withColumn("bad_humidity", is_bad_humidity)
    flagged = filter_by_neighbours(
        timelines,
        blocks,
        max(1, min_frozen_count - 1),
        with_flags,
        F.expr(" OR ".join(FLAGS)),
    )
    return flagged.select(*READING_COLUMNS, *FLAGS)


def detect_outages(
    readings: DataFrame, gap_threshold: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Return each sensor's outages. Those still ongoing at the fleet's latest reading have a null ``next_seen``."""
    timestamped = readings.filter(F.col(TIME).isNotNull())
    next_seen = F.lead("first_at").over(Window.partitionBy(SENSOR).orderBy("first_at"))
    gaps = preaggregate_spans(timestamped, [SENSOR], gap_threshold).select(
        SENSOR, F.col("last_at").alias("last_seen"), next_seen.alias("next_seen")
    )
    gap_micros = micros_between(
        "last_seen", F.coalesce("next_seen", timestamped.select(F.max(TIME)).scalar())
    )
    outages = gaps.withColumn("silence", gap_micros).filter(
        F.col("silence") > to_micros(gap_threshold)
    )
    return outages.withColumn(
        "silent_seconds", F.expr(f"silence div {SECOND_MICROS}")
    ).drop("silence")


def resample_hourly(readings: DataFrame, max_missing_hours: int = 24) -> DataFrame:
    """Return each sensor's hourly medians, linearly interpolating gaps of up to ``max_missing_hours``."""
    hour = Interval.of("1h")
    bucketed = readings.withColumn("hour_start", hour.floor(TIME))
    blocks = TimeBlocks.balancing(bucketed.select(F.col("hour_start").alias(TIME)))
    if not blocks.crowded:
        # Values within an hour are mostly distinct, so map-side counting would hold a whole input split in memory.
        bucketed = blocks.spread(bucketed, SENSOR, "hour_start")
    medians = metrics.median_metrics(few_values=True, tasks=blocks.tasks)
    observed = blocks.spread(
        metrics.aggregate(bucketed, [SENSOR, "hour_start"], **medians), SENSOR
    )
    return fill_linear(
        observed, [SENSOR], "hour_start", list(medians), hour, max_missing_hours
    )
