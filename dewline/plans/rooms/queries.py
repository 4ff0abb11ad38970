"""Room reports over a directory of archive tables."""

from pyspark.sql import DataFrame, SparkSession

from dewline.plans.rooms import conditions, outdoors
from dewline.sources.archive import load, load_usable


def excess_humidity_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return indoor episodes of six hours or more above 70% humidity, a risk to buildings and health."""
    return conditions.find_humid_episodes(
        load_usable(spark, data_dir), load(spark, data_dir, "sensors")
    )


def room_limit_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time each room spent outside its temperature and humidity limits per month."""
    sensors = load(spark, data_dir, "sensors")
    limits = load(spark, data_dir, "room_limits")
    return conditions.time_outside_limits(load_usable(spark, data_dir), sensors, limits)


def indoor_outdoor_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the difference between each indoor reading and its site's latest outdoor reading."""
    return outdoors.compute_indoor_outdoor_differences(
        load_usable(spark, data_dir), load(spark, data_dir, "sensors")
    )


def room_insulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag and gain of each room's response to the outdoor temperature."""
    return outdoors.estimate_insulation(
        load_usable(spark, data_dir), load(spark, data_dir, "sensors")
    )


def room_airing_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often ventilation would dry each room and how often condensation is possible, per season."""
    return outdoors.assess_ventilation(
        load_usable(spark, data_dir), load(spark, data_dir, "sensors")
    )
