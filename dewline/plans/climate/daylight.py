"""Daily cycle reports: sunrise and sunset, local hourly profiles and day/night comparisons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.times import utc_date
from dewline.functions.zones import DEFAULT_ZONE, local_hour, zone_or_default
from dewline.operators import metrics
from dewline.operators.enrich import with_calendar
from dewline.operators.joins import lookup_join
from dewline.operators.solar import (
    DEFAULT_LOCATION,
    Location,
    with_day_night,
    with_day_night_at,
    with_sun_times,
)
from dewline.schemas import DAY, NIGHT, SENSOR, SITE, TIME


def sun_times_of_readings(
    readings: DataFrame, location: Location = DEFAULT_LOCATION
) -> DataFrame:
    """Return sunrise, sunset and day length for every UTC date with readings."""
    dates = (
        readings.filter(F.col(TIME).isNotNull())
        .select(utc_date(TIME).alias("reading_date"))
        .distinct()
    )
    return with_sun_times(dates, "reading_date", location)


def day_night_by_site(
    readings: DataFrame, sensors: DataFrame, sites: DataFrame
) -> DataFrame:
    """Add ``site_id`` to every reading, and a ``day_night`` label based on that site's coordinates."""
    locations = sensors.select(SENSOR, SITE).join(
        sites.select(SITE, "latitude", "longitude"), SITE, "left"
    )
    labelled = with_day_night_at(
        lookup_join(readings, locations, SENSOR, "left"),
        F.col("latitude"),
        F.col("longitude"),
    )
    return labelled.drop("latitude", "longitude")


def compute_daily_cycle(
    readings: DataFrame,
    sensors: DataFrame,
    sites: DataFrame,
    default_zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Compute the count and medians per room kind, season and hour in the site's time zone."""
    site_zones = sites.select(
        SITE,
        zone_or_default(sites.sparkSession, F.col("time_zone"), default_zone).alias(
            "zone"
        ),
    )
    sensor_lookup = sensors.join(site_zones, SITE, "left").select(
        SENSOR, "room_kind", "zone"
    )
    enriched = with_calendar(
        lookup_join(readings, sensor_lookup, SENSOR, "left")
    ).fillna("unknown", ["room_kind"])
    with_hour = enriched.withColumn(
        "local_hour", local_hour(F.col(TIME), F.col("zone"), default_zone)
    )
    keys = ["room_kind", "season", "local_hour"]
    return metrics.aggregate(
        with_hour, keys, reading_count=metrics.count(), **metrics.median_metrics()
    )


def compare_day_night(
    readings: DataFrame, location: Location = DEFAULT_LOCATION
) -> DataFrame:
    """Compute day medians minus night medians per sensor and season."""
    labelled = with_calendar(with_day_night(readings, location))
    medians = metrics.aggregate(
        labelled, [SENSOR, "season", "day_night"], **metrics.median_metrics()
    )

    def pivot_value(label: str, column: str) -> Column:
        return F.max(F.when(F.col("day_night") == label, F.col(column)))

    def day_night_diff(column: str) -> Column:
        return F.round(pivot_value(DAY, column) - pivot_value(NIGHT, column), 4)

    return medians.groupBy(SENSOR, "season").agg(
        pivot_value(DAY, "median_temperature").alias("day_temperature"),
        pivot_value(NIGHT, "median_temperature").alias("night_temperature"),
        day_night_diff("median_temperature").alias("temperature_gap"),
        day_night_diff("median_humidity").alias("humidity_gap"),
    )
