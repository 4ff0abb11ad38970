"""Queries over the sensor register.

The register grows with the number of sensors. Join it to readings with ``joins.lookup_join``, or
after aggregating the readings by sensor and period, which removes the skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.operators.joins import lookup_join
from dewline.schemas import HUMIDITY, OUTDOOR, SENSOR, SITE, TEMPERATURE

# Maps each room limit breach type to (value column, limit column, whether the limit is an upper bound).
BREACHES = {
    "cold": (TEMPERATURE, "min_temperature", False),
    "warm": (TEMPERATURE, "max_temperature", True),
    "dry": (HUMIDITY, "min_humidity", False),
    "damp": (HUMIDITY, "max_humidity", True),
}


def sensors_with_site(sensors: DataFrame) -> DataFrame:
    """Return the sensor and site columns for sensors with a non-null site."""
    return sensors.filter(F.col(SITE).isNotNull()).select(SENSOR, SITE)


def outdoor_sensors(sensors: DataFrame) -> DataFrame:
    """Return the sensor and site columns for outdoor sensors."""
    return sensors.filter(F.col("room_kind") == OUTDOOR).select(SENSOR, SITE)


def indoor_sensors(sensors: DataFrame) -> DataFrame:
    """Return the sensor and site columns for indoor sensors, excluding those with a null ``room_kind``."""
    return sensors.filter(F.col("room_kind") != OUTDOOR).select(SENSOR, SITE)


def sensors_with_outdoor_flag(sensors: DataFrame) -> DataFrame:
    """Return the sensor, site and an ``outdoor`` flag for sensors with a non-null ``room_kind``."""
    room_kind = F.col("room_kind")
    return sensors.filter(room_kind.isNotNull()).select(
        SENSOR, SITE, (room_kind == OUTDOOR).alias(OUTDOOR)
    )


def sensor_limits(sensors: DataFrame, room_limits: DataFrame) -> DataFrame:
    """Join sensors to their limits on ``room_kind``, dropping sensors with no match."""
    return (
        sensors.select(SENSOR, "room_kind")
        .join(room_limits, "room_kind")
        .drop("room_kind")
    )


def is_breach(breach_type: str) -> Column:
    """Return whether a reading joined to its limits is strictly outside the given limit. Null if the limit is null."""
    value_column, limit_column, is_upper_bound = BREACHES[breach_type]
    return (
        F.col(value_column) > F.col(limit_column)
        if is_upper_bound
        else F.col(value_column) < F.col(limit_column)
    )


def filter_by_sensors(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Keep only readings from the given sensors, to avoid processing the rest."""
    return lookup_join(readings, sensors.select(SENSOR), SENSOR, "left_semi")
