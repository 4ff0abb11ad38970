"""Sketch-based dashboard panels and long-term rollups, using a few kilobytes per group regardless of row count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.seasons import get_season
from dewline.functions.times import utc_date, utc_month
from dewline.operators.solar import DEFAULT_LOCATION, Location, with_day_night
from dewline.plans.dashboard.panels import with_heatmap_cell
from dewline.schemas import HUMIDITY, SENSOR, TEMPERATURE, TIME

# 2**13 HyperLogLog registers give distinct counts a standard error of 1.2%.
_REGISTER_BITS = 13
# KLL sketches of this size have a rank error below 0.4%, even after merging.
_QUANTILE_SKETCH_SIZE = 800
# Approximate medians have a relative rank error of at most 1 / accuracy.
_MEDIAN_ACCURACY = 1_000

PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def _distinct_readings_sketch() -> Column:
    return F.hll_sketch_agg(F.xxhash64(SENSOR, F.unix_seconds(TIME)), _REGISTER_BITS)


def heatmap(
    readings: DataFrame, degrees: int = 2, humidity_points: int = 5
) -> DataFrame:
    """Build the heatmap with approximate distinct counts, shuffling sketches instead of every distinct key."""
    return (
        with_heatmap_cell(readings, degrees, humidity_points)
        .groupBy("temperature_from", "humidity_from")
        .agg(
            F.count("*").alias("reading_count"),
            F.hll_sketch_estimate(_distinct_readings_sketch()).alias("approx_instants"),
        )
    )


def monthly_trend(
    readings: DataFrame, location: Location = DEFAULT_LOCATION
) -> DataFrame:
    """Return the approximate median temperature and humidity per UTC month, split by day and night."""
    return (
        with_day_night(readings, location)
        .groupBy(utc_month(TIME).alias("month_start"), "day_night")
        .agg(
            F.count("*").alias("reading_count"),
            F.percentile_approx(TEMPERATURE, 0.5, _MEDIAN_ACCURACY).alias(
                "approx_temperature"
            ),
            F.percentile_approx(HUMIDITY, 0.5, _MEDIAN_ACCURACY).alias(
                "approx_humidity"
            ),
        )
    )


def daily_sketches(readings: DataFrame) -> DataFrame:
    """Build one row of bounded-size sketches per UTC date. They are mergeable, so later loads can be appended."""
    return readings.groupBy(utc_date(TIME).alias("reading_date")).agg(
        F.count("*").alias("reading_count"),
        F.kll_sketch_agg_double(
            F.col(TEMPERATURE).cast("double"), _QUANTILE_SKETCH_SIZE
        ).alias("temperatures"),
        _distinct_readings_sketch().alias("instants"),
        F.hll_sketch_agg(SENSOR, _REGISTER_BITS).alias("sensors"),
    )


def season_rollup(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into temperature percentiles and distinct counts per year and season."""
    date = F.col("reading_date")
    merged = sketches.groupBy(
        F.year(date).alias("year"), get_season(date).alias("season")
    ).agg(
        F.sum("reading_count").alias("reading_count"),
        F.kll_merge_agg_double("temperatures", _QUANTILE_SKETCH_SIZE).alias(
            "temperatures"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("instants")).alias("approx_instants"),
        F.hll_sketch_estimate(F.hll_union_agg("sensors")).alias("approx_sensors"),
    )
    percentiles = [
        F.kll_sketch_get_quantile_double("temperatures", F.lit(rank)).alias(name)
        for name, rank in PERCENTILES.items()
    ]
    return merged.select(
        "year",
        "season",
        "reading_count",
        *percentiles,
        "approx_instants",
        "approx_sensors",
    )
