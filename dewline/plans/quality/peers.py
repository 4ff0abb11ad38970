"""Compare sensors with their peers at the same site to detect drift and impute missing readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.functions.intervals import Interval
from dewline.functions.times import utc_month
from dewline.operators import metrics
from dewline.operators.joins import lookup_join
from dewline.operators.register import outdoor_sensors, sensors_with_site
from dewline.schemas import HUMIDITY, SENSOR, SITE, TEMPERATURE, TIME
from dewline.session import materialise

HOUR, PEER = "hour_start", "peer_sensor_id"


def detect_drift(
    readings: DataFrame,
    sensors: DataFrame,
    max_degrees: float = 1,
    max_humidity_points: float = 5,
    min_hours: int = 24,
) -> DataFrame:
    """Compute each outdoor sensor's bias against its site per UTC month, with a ``needs_recalibration`` flag.

    The bias is the median residual over the hours shared with peers, which makes it robust to spikes.
    A residual is the sensor's hourly mean minus the median of all the site's outdoor sensors.
    ``peer_count`` is the median number of reporting peers, rounded down.

    A sensor is flagged only if it is a clear outlier: its bias exceeds a threshold, it has at least
    ``min_hours`` shared hours and two peers, and most of the site's sensors are within the thresholds.
    Two sensors that disagree get opposite biases and no flag, since either could be faulty.
    """
    hourly = _hourly_means(readings, outdoor_sensors(sensors))
    measures = ("temperature", "humidity")
    medians = {f"site_{name}": metrics.median(name) for name in measures}
    site_medians = metrics.aggregate(
        hourly, [SITE, HOUR], reporting=metrics.count(), **medians
    ).filter("reporting > 1")
    residual_cols = {
        f"{name}_gap": F.col(name) - F.col(f"site_{name}") for name in measures
    }
    residuals = hourly.join(site_medians, [SITE, HOUR]).withColumns(
        {**residual_cols, "month_start": utc_month(HOUR)}
    )

    # Each sensor and month has at most 744 hourly values.
    biases = {
        f"{name}_bias": metrics.median(f"{name}_gap", few_values=True)
        for name in measures
    }
    counts = {
        "shared_hours": metrics.count(),
        "reporting": metrics.median("reporting", few_values=True),
    }
    monthly = metrics.aggregate(
        residuals, [SENSOR, SITE, "month_start"], **counts, **biases
    )

    abs_temperature_bias, abs_humidity_bias = (
        F.abs(F.round(name, 6)) for name in biases
    )
    sensor_status = monthly.withColumn(
        "off",
        (abs_temperature_bias > max_degrees)
        | (abs_humidity_bias > max_humidity_points),
    )
    site_status = sensor_status.groupBy(SITE, "month_start").agg(
        (2 * F.count_if("off") < F.count("*")).alias("site_sound")
    )
    peer_count = F.floor("reporting") - 1
    needs_recalibration = (
        F.col("off")
        & F.col("site_sound")
        & (peer_count >= 2)
        & (F.col("shared_hours") >= min_hours)
    )
    return sensor_status.join(site_status, [SITE, "month_start"]).select(
        SENSOR,
        SITE,
        "month_start",
        "shared_hours",
        peer_count.alias("peer_count"),
        *biases,
        needs_recalibration.alias("needs_recalibration"),
    )


def impute_from_peers(
    readings: DataFrame,
    sensors: DataFrame,
    min_hours: int = 48,
    min_stddev: float = 0.001,
    min_correlation: float = 0.8,
) -> DataFrame:
    """Impute missing hourly mean temperatures after a sensor's first hour, wherever a peer has data.

    Peers are sensors at the same site whose hourly means are non-constant and correlated over at least
    ``min_hours``. Each estimate uses the least-squares fit against the most correlated peer reporting
    in that hour, with ties broken by lowest id. Imputed values are never used to impute others.

    The self-join is keyed on site and hour, so a large site is distributed across partitions.
    """
    hourly = _hourly_means(readings, sensors).drop("humidity")
    peer_hourly = hourly.withColumnsRenamed(
        {SENSOR: PEER, "temperature": "peer_temperature"}
    )
    pairs = hourly.join(peer_hourly, [SITE, HOUR]).filter(F.col(SENSOR) != F.col(PEER))
    pair_stats = pairs.groupBy(SENSOR, PEER).agg(
        F.count("*").alias("shared_hours"),
        F.avg("temperature").alias("mean"),
        F.avg("peer_temperature").alias("peer_mean"),
        F.stddev_pop("temperature").alias("deviation"),
        F.stddev_pop("peer_temperature").alias("peer_deviation"),
        F.covar_pop("temperature", "peer_temperature").alias("covariance"),
    )
    correlation = F.try_divide(
        "covariance", F.col("deviation") * F.col("peer_deviation")
    )
    peers = pair_stats.withColumns(
        {"correlation": correlation, "strength": F.round(correlation, 9)}
    ).filter(
        (F.col("shared_hours") >= min_hours)
        & (F.least("deviation", "peer_deviation") > min_stddev)
        & (F.col("strength") >= min_correlation)
    )

    first_hours = hourly.groupBy(SENSOR).agg(F.min(HOUR).alias("first_hour"))
    candidates = (
        peers.join(first_hours, SENSOR)
        .join(peer_hourly, PEER)
        .filter(F.col(HOUR) > F.col("first_hour"))
    )
    slope = F.col("covariance") / F.col("peer_deviation") ** 2
    estimate = F.col("mean") + slope * (F.col("peer_temperature") - F.col("peer_mean"))
    candidate = F.struct(
        PEER, "shared_hours", "correlation", estimate.alias("estimated_temperature")
    )
    best_candidate = F.min_by(candidate, F.struct(-F.col("strength"), PEER)).alias(
        "best"
    )
    gap_candidates = candidates.join(hourly, [SENSOR, HOUR], "left_anti")
    return (
        gap_candidates.groupBy(SENSOR, HOUR)
        .agg(best_candidate)
        .select(SENSOR, HOUR, "best.*")
    )


def _hourly_means(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Materialise the hourly mean ``temperature`` and ``humidity`` of sensors that share a site with another."""
    sensor_sites = sensors_with_site(sensors)
    multi_sensor_sites = sensor_sites.groupBy(SITE).count().filter(F.col("count") > 1)
    site_readings = lookup_join(
        readings, sensor_sites.join(multi_sensor_sites, SITE, "left_semi"), SENSOR
    )
    means = F.avg(TEMPERATURE).alias("temperature"), F.avg(HUMIDITY).alias("humidity")
    hourly = site_readings.groupBy(
        SENSOR, SITE, Interval.of("1h").floor(TIME).alias(HOUR)
    ).agg(*means)
    return materialise(hourly, "hourly-means")
