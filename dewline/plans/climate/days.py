"""Reports built on daily aggregates.

Readings are first aggregated to one row per sensor and date, so the date range bounds each window partition's size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dewline.functions.times import utc_date
from dewline.operators.columns import explode_matching_cases
from dewline.operators.joins import lookup_join
from dewline.operators.register import (
    outdoor_sensors,
    sensors_with_site,
    filter_by_sensors,
)
from dewline.schemas import SENSOR, SITE, TEMPERATURE, TIME

_MIN_STDDEV = 0.001


def daily_temperatures(readings: DataFrame) -> DataFrame:
    """Compute ``daily_mean``, ``lowest`` and ``highest`` temperature per sensor and UTC ``reading_date``."""
    return readings.groupBy(SENSOR, utc_date(TIME).alias("reading_date")).agg(
        F.avg(TEMPERATURE).alias("daily_mean"),
        F.min(TEMPERATURE).alias("lowest"),
        F.max(TEMPERATURE).alias("highest"),
    )


def rolling_means(
    readings: DataFrame, window_days: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Compute rolling averages of each sensor's daily mean over trailing calendar days, excluding days without readings."""
    date_window = Window.partitionBy(SENSOR).orderBy("day_number")
    trailing_windows = {
        days: date_window.rangeBetween(1 - days, 0) for days in window_days
    }
    max_days = max(window_days)
    return (
        daily_temperatures(readings)
        .withColumn("day_number", F.unix_date("reading_date"))
        .select(
            SENSOR,
            "reading_date",
            "daily_mean",
            *[
                F.avg("daily_mean").over(window).alias(f"mean_{days}d")
                for days, window in trailing_windows.items()
            ],
            F.count("*")
            .over(trailing_windows[max_days])
            .cast("int")
            .alias(f"days_in_{max_days}d"),
        )
    )


def detect_anomalies(
    readings: DataFrame, z_threshold: float = 2.0, min_baseline_days: int = 10
) -> DataFrame:
    """Return days more than ``z_threshold`` standard deviations from their sensor's mean for that month of the year."""
    baseline_window = Window.partitionBy(SENSOR, "month")
    scored = (
        daily_temperatures(readings)
        .withColumn("month", F.month("reading_date"))
        .withColumns(
            {
                "usual_mean": F.avg("daily_mean").over(baseline_window),
                "deviation": F.stddev_samp("daily_mean").over(baseline_window),
                "baseline_days": F.count("*").over(baseline_window).cast("int"),
            }
        )
        .withColumn(
            "z_score",
            F.try_divide(F.col("daily_mean") - F.col("usual_mean"), "deviation"),
        )
    )
    has_valid_baseline = (F.col("baseline_days") >= min_baseline_days) & (
        F.col("deviation") >= _MIN_STDDEV
    )
    anomalies = scored.filter(has_valid_baseline & (F.abs("z_score") > z_threshold))
    return anomalies.select(
        SENSOR, "reading_date", "daily_mean", "usual_mean", "z_score", "baseline_days"
    )


def find_temperature_spells(
    readings: DataFrame,
    sensors: DataFrame,
    hot_threshold: float = 30,
    frost_threshold: float = 0,
    min_days: int = 3,
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive hot days, or frost days, at outdoor sensors."""
    daily = daily_temperatures(filter_by_sensors(readings, outdoor_sensors(sensors)))
    spell_cases = [
        (F.col("highest") >= hot_threshold, F.lit("hot")),
        (F.col("lowest") < frost_threshold, F.lit("frost")),
    ]
    # Gaps and islands: date minus row number is constant within a run, so it serves as the run ID.
    row_number = F.row_number().over(
        Window.partitionBy(SENSOR, "spell_kind").orderBy("reading_date")
    )
    with_run_id = explode_matching_cases(daily, "spell_kind", spell_cases).withColumn(
        "run", F.unix_date("reading_date") - row_number
    )
    runs = with_run_id.groupBy(SENSOR, "spell_kind", "run").agg(
        F.min("reading_date").alias("first_date"),
        F.max("reading_date").alias("last_date"),
        F.count("*").cast("int").alias("day_count"),
        F.when(F.col("spell_kind") == "hot", F.max("highest"))
        .otherwise(F.min("lowest"))
        .alias("extreme_temperature"),
    )
    return runs.filter(F.col("day_count") >= min_days).drop("run")


def monthly_degree_days(
    readings: DataFrame,
    sensors: DataFrame,
    heating_base: float = 18,
    cooling_base: float = 24,
    growing_base: float = 10,
) -> DataFrame:
    """Compute heating, cooling and growing degree days per site and month, from daily outdoor min/max midpoints."""
    midpoints = (
        lookup_join(readings, sensors_with_site(outdoor_sensors(sensors)), SENSOR)
        .groupBy(SITE, utc_date(TIME).alias("reading_date"))
        .agg(((F.min(TEMPERATURE) + F.max(TEMPERATURE)) / 2).alias("midpoint"))
    )

    def sum_degree_days(excess: Column) -> Column:
        return F.round(F.sum(F.greatest(excess, F.lit(0.0))), 4)

    return midpoints.groupBy(
        SITE, F.trunc("reading_date", "month").alias("month_start")
    ).agg(
        F.count("*").cast("int").alias("day_count"),
        sum_degree_days(heating_base - F.col("midpoint")).alias("heating"),
        sum_degree_days(F.col("midpoint") - cooling_base).alias("cooling"),
        sum_degree_days(F.col("midpoint") - growing_base).alias("growing"),
    )
