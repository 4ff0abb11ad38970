"""Approximate reports over a directory of archive tables."""

from pyspark.sql import DataFrame, SparkSession

from dewline.plans.sketches import estimates
from dewline.session import work_folder
from dewline.sources.archive import load_usable
from dewline.storage.table import Table


def approx_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperature and humidity heatmap with approximate distinct counts."""
    return estimates.heatmap(load_usable(spark, data_dir))


def approx_median_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly day and night trend with approximate medians."""
    return estimates.monthly_trend(load_usable(spark, data_dir))


def approx_season_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches, then roll them up into percentiles and distinct counts per season."""
    table = Table(spark, work_folder(spark, "daily-sketches"))
    table.append(estimates.daily_sketches(load_usable(spark, data_dir)), "archive")
    return estimates.season_rollup(table.read())
