"""Feed quality metrics: failed polls, discrepancies between feeds, and late or duplicate rows."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.times import (
    MINUTE_SECONDS,
    SECOND_MICROS,
    micros_between,
    period_index,
    utc_date,
)
from dewline.functions.values import clamp
from dewline.operators import metrics
from dewline.operators.cleaning import filter_usable
from dewline.operators.decode import POLL_OUTCOMES, decode_polls
from dewline.schemas import INGESTED, READING_COLUMNS, SENSOR, TIME


def poll_outcomes(polls: DataFrame) -> DataFrame:
    """Count polls per source, sensor and UTC date, in total and by outcome."""
    return (
        decode_polls(polls)
        .groupBy("source", SENSOR, utc_date("polled_at").alias("poll_date"))
        .agg(
            F.count("*").alias("poll_count"),
            *[
                F.count_if(F.col("outcome") == outcome).alias(outcome)
                for outcome in POLL_OUTCOMES
            ],
        )
    )


def compare_history_to_live(history: DataFrame, live: DataFrame) -> DataFrame:
    """Compute each sensor's bias (history minus live) over the minutes present in both feeds.

    A constant bias suggests a calibration error; a large maximum gap with a small bias suggests a wrong time zone.
    """

    def prepare_feed(readings: DataFrame, is_history: bool) -> DataFrame:
        minute = period_index(TIME, MINUTE_SECONDS).alias("minute")
        return filter_usable(readings).select(
            *READING_COLUMNS, minute, F.lit(is_history).alias("is_history")
        )

    def history_minus_live(column: str) -> Column:
        return F.round(
            F.sum(F.when(F.col("is_history"), F.col(column)).otherwise(-F.col(column))),
            4,
        )

    combined = prepare_feed(history, True).unionByName(prepare_feed(live, False))
    minute_diffs = (
        metrics.aggregate(
            combined,
            [SENSOR, "minute", "is_history"],
            **metrics.median_metrics(few_values=True),
        )
        .groupBy(SENSOR, "minute")
        .agg(
            F.count("*").alias("sides"),
            history_minus_live("median_temperature").alias("temperature_difference"),
            history_minus_live("median_humidity").alias("humidity_difference"),
        )
    )
    return metrics.aggregate(
        minute_diffs.filter("sides = 2").withColumn(
            "temperature_gap", F.abs("temperature_difference")
        ),
        [SENSOR],
        matched_minutes=metrics.count(),
        temperature_bias=metrics.median("temperature_difference", few_values=True),
        humidity_bias=metrics.median("humidity_difference", few_values=True),
        max_temperature_gap=metrics.maximum("temperature_gap"),
    )


def arrivals(
    readings: DataFrame, late_after: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Return row counts, duplicate counts and ingestion lag in seconds per UTC ingestion date.

    Lag values are almost all distinct, and a single backfill day can hold a third of all rows. Lags
    are therefore clamped to narrow bounds around the median before the exact median is computed,
    and the values within the bounds are sorted in thousands of separate ranges.
    """
    lag = F.col("lag")
    lags = readings.select(
        utc_date(INGESTED).alias("ingested_on"),
        (micros_between(TIME, INGESTED) / SECOND_MICROS).alias("lag"),
    )
    # Small enough to broadcast: one row per date.
    median_bounds = F.broadcast(
        lags.groupBy("ingested_on").agg(
            metrics.approx_median_bounds("lag").alias("bracket")
        )
    )
    clamped_lag = clamp(lag, F.get("bracket", 0), F.get("bracket", 1))
    daily_stats = metrics.aggregate(
        lags.join(median_bounds, "ingested_on").withColumn("central_lag", clamped_lag),
        ["ingested_on", "bracket"],
        row_count=metrics.count(),
        untimed=metrics.count(lag.isNull()),
        late=metrics.count(lag > late_after.total_seconds()),
        early=metrics.count(lag < 0),
        median_lag=metrics.Percentile("central_lag", 0.5, bracket="bracket"),
        max_lag=metrics.maximum("lag"),
    )
    first_seen_counts = (
        readings.filter(F.col(TIME).isNotNull())
        .groupBy(SENSOR, TIME)
        .agg(utc_date(F.min(INGESTED)).alias("ingested_on"))
        .groupBy("ingested_on")
        .agg(F.count("*").alias("originals"))
    )
    duplicate_count = (
        F.col("row_count") - F.col("untimed") - F.coalesce("originals", F.lit(0))
    ).alias("repeats")
    return daily_stats.join(first_seen_counts, "ingested_on", "left").select(
        "ingested_on",
        "row_count",
        "untimed",
        duplicate_count,
        "late",
        "early",
        "median_lag",
        "max_lag",
    )
