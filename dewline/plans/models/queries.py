"""Model queries that run on a directory of archive tables."""

from pyspark.sql import DataFrame, SparkSession

from dewline.plans.models import (
    baseline,
    cycles,
    day_shapes,
    fleet_level,
    forecast,
    rain,
)
from dewline.session import work_folder
from dewline.sources.archive import load, load_usable
from dewline.storage.table import Table


def clipped_sensor_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's normal temperature range per season, excluding outliers."""
    return baseline.compute_clipped_baseline(load_usable(spark, data_dir))


def fleet_monthly_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly outdoor temperature, adjusted for warm or cold sensors joining and leaving the fleet."""
    return fleet_level.monthly_levels(
        load_usable(spark, data_dir), load(spark, data_dir, "sensors")
    )


def seasonal_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each sensor's temperature into a yearly cycle, a daily cycle and a trend."""
    return cycles.fit_cycles_and_trend(load_usable(spark, data_dir))


def humidity_effect_on_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how temperature varies with humidity per season, controlling for sensor and hour of day."""
    return cycles.estimate_humidity_effect(load_usable(spark, data_dir))


def day_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sensor days into four clusters by the shape of their temperature curve."""
    return day_shapes.cluster_days(
        load_usable(spark, data_dir), Table(spark, work_folder(spark, "mean-shapes"))
    )


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each sensor's mean temperature one day ahead, from 2024 onwards."""
    return forecast.forecast_next_day(load_usable(spark, data_dir)).predictions


def rain_day_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict rain probability per site and day from 2024 onwards, training on earlier rain notes."""
    sensors = load(spark, data_dir, "sensors")
    notes = load(spark, data_dir, "rain_notes")
    return rain.estimate_rain(load_usable(spark, data_dir), sensors, notes).predictions
