"""Sunrise, sunset and day/night labels, from the NOAA solar equations (based on Meeus).

Solar declination and the equation of time are evaluated at 12:00 on each reading's UTC date. Everything
is computed in column expressions, so labelling needs no join, shuffle or Python worker.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.times import (
    DAY_SECONDS,
    MINUTE_SECONDS,
    period_index,
    second_of_day,
)
from dewline.operators.columns import with_computed_once
from dewline.schemas import DAY, NIGHT, TIME, UNKNOWN


@dataclass(frozen=True)
class Location:
    """Geographic coordinates in degrees north and east."""

    latitude: float
    longitude: float

    def __post_init__(self) -> None:
        if not (abs(self.latitude) <= 90 and abs(self.longitude) <= 180):
            raise ValueError(f"no such place on earth: {self}")


DEFAULT_LOCATION = Location(latitude=37.5079, longitude=15.0830)

# Zenith angle of the sun's centre at sunrise and sunset, allowing for refraction and its radius.
_COS_ZENITH = math.cos(math.radians(90.833))
_MINUTES_PER_DEGREE = 4
_NOON_MINUTE = 720

# Upper bounds for years 1 to 9999, with a safety margin, in degrees and minutes respectively.
_MAX_DECLINATION = 24
_MAX_EQUATION_OF_TIME = 20

# Each step may reference columns from earlier steps. _t is in Julian centuries since 2000; angles are radians.
_SUN_STEPS = (
    {
        "_mean_longitude": "radians(280.46646D + 36000.76983D * _t + 0.0003032D * _t * _t)",
        "_anomaly": "radians(357.52911D + 35999.05029D * _t - 0.0001537D * _t * _t)",
        "_eccentricity": "0.016708634D - 0.000042037D * _t - 0.0000001267D * _t * _t",
        "_node": "radians(125.04D - 1934.136D * _t)",
    },
    {
        "_centre": """(1.914602D - 0.004817D * _t - 0.000014D * _t * _t) * sin(_anomaly)
            + (0.019993D - 0.000101D * _t) * sin(2 * _anomaly) + 0.000289D * sin(3 * _anomaly)""",
        "_obliquity": """radians(
            (84381.448D - 46.815D * _t - 0.00059D * _t * _t + 0.001813D * _t * _t * _t) / 3600
            + 0.00256D * cos(_node))""",
    },
    {
        "_apparent_longitude": "_mean_longitude + radians(_centre - 0.00569D - 0.00478D * sin(_node))",
        "_y": "pow(tan(_obliquity / 2), 2)",
    },
    {
        "_sin_declination": "sin(_obliquity) * sin(_apparent_longitude)",
        "_equation_of_time": """4 * degrees(
            _y * sin(2 * _mean_longitude) - 2 * _eccentricity * sin(_anomaly)
            + 4 * _eccentricity * _y * sin(_anomaly) * cos(2 * _mean_longitude)
            - 0.5D * _y * _y * sin(4 * _mean_longitude)
            - 1.25D * _eccentricity * _eccentricity * sin(2 * _anomaly))""",
    },
)
_SUN_COLUMNS = ("_t", *[name for step in _SUN_STEPS for name in step])


def with_sun_times(
    dates: DataFrame, date_col: str, location: Location = DEFAULT_LOCATION
) -> DataFrame:
    """Add ``sunrise_minute`` and ``sunset_minute`` (minutes after UTC midnight), and ``daylight_minutes``.

    All three are null during polar day and polar night.
    """
    cos_sunrise = _cos_sunrise_angle(F.lit(location.latitude))
    half_day = F.when(
        F.abs(cos_sunrise) <= 1, _MINUTES_PER_DEGREE * F.degrees(F.acos(cos_sunrise))
    )
    noon = _solar_noon(F.lit(location.longitude))
    sun_times = {
        "sunrise_minute": noon - half_day,
        "sunset_minute": noon + half_day,
        "daylight_minutes": 2 * half_day,
    }
    return (
        _with_sun_position(dates, F.unix_date(date_col))
        .withColumns(sun_times)
        .drop(*_SUN_COLUMNS)
    )


def with_day_night_at(
    readings: DataFrame, latitude: Column, longitude: Column
) -> DataFrame:
    """Add ``day_night`` using each row's coordinates. Day lasts from sunrise to sunset inclusive.

    The label is unknown for a null timestamp or invalid coordinates, and during polar day and polar night.
    """
    return _with_day_night_label(
        readings, latitude, longitude, F.lit(None).cast("string")
    )


def with_day_night(
    readings: DataFrame, location: Location = DEFAULT_LOCATION
) -> DataFrame:
    """Add ``day_night`` for a fixed location.

    Most times of day have the same label all year, so the solar equations are evaluated only for the rest.
    """
    return _with_day_night_label(
        readings,
        F.lit(location.latitude),
        F.lit(location.longitude),
        _year_round_label(location),
    )


def _with_day_night_label(
    readings: DataFrame, latitude: Column, longitude: Column, known_label: Column
) -> DataFrame:
    # Comparing cosines of hour angles remains correct when daylight spans UTC midnight.
    cos_sunrise = _cos_sunrise_angle(latitude)
    cos_hour_angle = F.cos(
        F.radians((_minute_of_day() - _solar_noon(longitude)) / _MINUTES_PER_DEGREE)
    )
    is_defined = (
        (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180) & (F.abs(cos_sunrise) <= 1)
    )
    computed_label = F.when(
        is_defined, F.when(cos_hour_angle >= cos_sunrise, DAY).otherwise(NIGHT)
    ).otherwise(UNKNOWN)
    with_position = _with_sun_position(
        readings, F.when(known_label.isNull(), period_index(TIME, DAY_SECONDS))
    )
    return with_computed_once(
        with_position, "day_night", F.coalesce(known_label, computed_label)
    ).drop(*_SUN_COLUMNS)


def _year_round_label(location: Location) -> Column:
    """Return the label for a reading's time of day if it is the same all year, otherwise null."""
    latitude = math.radians(abs(location.latitude))
    declination = math.radians(_MAX_DECLINATION)
    sin_product = math.sin(latitude) * math.sin(declination)
    cos_product = math.cos(latitude) * math.cos(declination)
    cos_winter = (_COS_ZENITH + sin_product) / cos_product
    cos_summer = (_COS_ZENITH - sin_product) / cos_product
    if cos_summer < -1:
        return F.lit(None).cast("string")
    min_half_day, max_half_day = (
        _MINUTES_PER_DEGREE * math.degrees(math.acos(cosine))
        for cosine in (cos_winter, cos_summer)
    )
    local_minute = F.pmod(
        _minute_of_day() + _MINUTES_PER_DEGREE * location.longitude,
        F.lit(2 * _NOON_MINUTE),
    )
    noon_offset = F.abs(local_minute - _NOON_MINUTE)
    always_day = noon_offset < min_half_day - _MAX_EQUATION_OF_TIME
    always_night = noon_offset > max_half_day + _MAX_EQUATION_OF_TIME
    return F.when(always_day, DAY).when(always_night, NIGHT)


def _with_sun_position(df: DataFrame, epoch_day: Column) -> DataFrame:
    """Add the solar position columns for ``epoch_day``. A null day short-circuits to nulls at negligible cost."""
    result = df.withColumn("_t", (epoch_day - 10_957) / 36_525)
    for step in _SUN_STEPS:
        result = result.selectExpr(
            "*", *[f"{formula} AS {name}" for name, formula in step.items()]
        )
    return result


def _cos_sunrise_angle(latitude: Column) -> Column:
    """Return the cosine of the sunrise hour angle, which is outside [-1, 1] during polar day and polar night."""
    sin_decl = F.col("_sin_declination")
    latitude_rad = F.radians(latitude)
    return F.try_divide(
        _COS_ZENITH - F.sin(latitude_rad) * sin_decl,
        F.cos(latitude_rad) * F.sqrt(1 - sin_decl * sin_decl),
    )


def _solar_noon(longitude: Column) -> Column:
    return _NOON_MINUTE - _MINUTES_PER_DEGREE * longitude - F.col("_equation_of_time")


def _minute_of_day() -> Column:
    return second_of_day(TIME) / MINUTE_SECONDS
