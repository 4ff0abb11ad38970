"""Compare indoor readings with outdoor readings from the same site."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.functions.times import HOUR_SECONDS, period_index
from dewline.functions.values import dew_point
from dewline.operators.blocks import TimeBlocks
from dewline.operators.enrich import with_calendar
from dewline.operators.joins import lookup_join
from dewline.operators.register import sensors_with_outdoor_flag
from dewline.operators.timelines import as_of_join
from dewline.schemas import HUMIDITY, OUTDOOR, SENSOR, SITE, TEMPERATURE, TIME

DEFAULT_TOLERANCE = timedelta(hours=2)

_MIN_STDDEV = 0.001
# The dew point of saturated air equals its temperature only up to this rounding error.
_ROUNDING_TOLERANCE = 1e-9


def with_latest_outdoor_reading(
    readings: DataFrame, sensors: DataFrame, tolerance: timedelta
) -> DataFrame:
    """As-of join each indoor reading to its site's latest outdoor reading (``partner``) within ``tolerance``."""
    blocks = TimeBlocks.balancing(readings)
    timelines = blocks.timelines(
        lookup_join(readings, sensors_with_outdoor_flag(sensors), SENSOR),
        SITE,
        carry=[OUTDOOR],
    )
    return as_of_join(
        timelines, blocks, SITE, F.col(OUTDOOR), [TEMPERATURE, HUMIDITY], tolerance
    )


def compute_indoor_outdoor_differences(
    readings: DataFrame, sensors: DataFrame, tolerance: timedelta = DEFAULT_TOLERANCE
) -> DataFrame:
    """Subtract the matched outdoor reading from each indoor reading. Differences are null if there is no match."""
    outdoor_reading = F.col("partner")
    return with_latest_outdoor_reading(readings, sensors, tolerance).select(
        SENSOR,
        TIME,
        outdoor_reading[SENSOR].alias("outdoor_sensor_id"),
        outdoor_reading[TIME].alias("outdoor_measured_at"),
        (F.col(TEMPERATURE) - outdoor_reading[TEMPERATURE]).alias(
            "temperature_difference"
        ),
        (F.col(HUMIDITY) - outdoor_reading[HUMIDITY]).alias("humidity_difference"),
    )


def assess_ventilation(
    readings: DataFrame,
    sensors: DataFrame,
    margin: float = 2,
    tolerance: timedelta = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Compute how often ventilation would dry each room and how often condensation is possible, per season.

    Both metrics use dew points, because relative humidity changes with air temperature.
    ``drying_share``: the outdoor dew point is more than ``margin`` degrees below the indoor one.
    ``condensation_share``: outdoor air, and so any poorly insulated surface, is colder than the indoor dew point.
    """
    outdoor_reading = F.col("partner")
    indoor_dew_point = F.col("inside")
    dew_points = {
        "inside": dew_point(F.col(TEMPERATURE), F.col(HUMIDITY)),
        "outside": dew_point(outdoor_reading[TEMPERATURE], outdoor_reading[HUMIDITY]),
    }
    return (
        with_calendar(with_latest_outdoor_reading(readings, sensors, tolerance))
        .withColumns(dew_points)
        .dropna(subset=list(dew_points))
        .groupBy(SENSOR, "season")
        .agg(
            F.count("*").alias("pair_count"),
            F.avg(indoor_dew_point).alias("mean_dew_point"),
            F.avg(
                (
                    indoor_dew_point - F.col("outside") > margin + _ROUNDING_TOLERANCE
                ).cast("int")
            ).alias("drying_share"),
            F.avg(
                (
                    indoor_dew_point - outdoor_reading[TEMPERATURE]
                    > _ROUNDING_TOLERANCE
                ).cast("int")
            ).alias("condensation_share"),
        )
    )


def estimate_insulation(
    readings: DataFrame,
    sensors: DataFrame,
    max_lag_hours: int = 12,
    min_pairs: int = 48,
) -> DataFrame:
    """Find the lag that maximises each room's correlation with the outdoor temperature, and return that fit.

    ``gain`` is the indoor change per degree of outdoor change. A long lag and a low gain indicate good insulation.
    """
    lag_stats = (
        _join_lagged_outdoor_means(readings, sensors, max_lag_hours)
        .groupBy(SENSOR, SITE, "lag_hours")
        .agg(
            F.count("*").alias("pair_count"),
            F.covar_samp("inside", "outside").alias("covariance"),
            F.stddev_samp("inside").alias("inside_deviation"),
            F.stddev_samp("outside").alias("outside_deviation"),
        )
    )
    indoor_stddev = F.col("inside_deviation")
    outdoor_stddev = F.col("outside_deviation")
    correlation = F.col("covariance") / (indoor_stddev * outdoor_stddev)
    gain = F.col("covariance") / (outdoor_stddev * outdoor_stddev)
    fit = F.struct(
        "lag_hours", "pair_count", correlation.alias("correlation"), gain.alias("gain")
    )
    best_fit = F.max_by(fit, F.struct(F.round(correlation, 9), -F.col("lag_hours")))
    candidates = lag_stats.filter(
        (F.col("pair_count") >= min_pairs)
        & (F.least(indoor_stddev, outdoor_stddev) > _MIN_STDDEV)
    )
    return (
        candidates.groupBy(SENSOR, SITE)
        .agg(best_fit.alias("best"))
        .select(SENSOR, SITE, "best.*")
    )


def _join_lagged_outdoor_means(
    readings: DataFrame, sensors: DataFrame, max_lag_hours: int
) -> DataFrame:
    """Join each room's hourly mean (``inside``) to its site's outdoor mean from ``lag_hours`` earlier.

    Outdoor means are packed into one small map per site and time block. Lags are exploded only
    after the join, so the shuffle size doesn't grow with the number of lags.
    """
    block_hours = max(24, max_lag_hours)
    hour = F.col("hour")
    target_blocks = F.sequence(
        F.floor(hour / block_hours), F.floor((hour + max_lag_hours) / block_hours)
    )
    site_readings = lookup_join(
        readings,
        sensors_with_outdoor_flag(sensors).filter(F.col(SITE).isNotNull()),
        SENSOR,
    )
    bucketed = site_readings.withColumn("hour", period_index(TIME, HOUR_SECONDS))
    outdoor_means = (
        bucketed.filter(OUTDOOR)
        .groupBy(SITE, "hour")
        .agg(F.avg(TEMPERATURE).alias("outside"))
        .withColumn("block", F.explode(target_blocks))
        .groupBy(SITE, "block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "outside"))).alias(
                "outside_by_hour"
            )
        )
    )
    return (
        bucketed.filter(~F.col(OUTDOOR))
        .groupBy(SENSOR, SITE, "hour")
        .agg(F.avg(TEMPERATURE).alias("inside"))
        .withColumn("block", F.floor(hour / block_hours))
        .join(outdoor_means, [SITE, "block"])
        .withColumn("lag_hours", F.explode(F.sequence(F.lit(0), F.lit(max_lag_hours))))
        .withColumn(
            "outside", F.try_element_at("outside_by_hour", hour - F.col("lag_hours"))
        )
        .filter("outside IS NOT NULL")
    )
