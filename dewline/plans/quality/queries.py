"""Data quality reports over a directory of archive tables."""

from pyspark.sql import DataFrame, SparkSession
from dewline.plans.quality import feeds, peers, sensors
from dewline.sources.archive import load, load_polls, load_raw, load_usable


def suspect_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that suggest a sensor fault: out-of-range humidity, isolated spikes and stuck values."""
    return sensors.find_suspect_readings(load_usable(spark, data_dir))


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sensor outages longer than six hours, including ongoing ones."""
    return sensors.detect_outages(load(spark, data_dir, "readings"))


def outdoor_sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outdoor sensor's monthly bias relative to its site's median."""
    return peers.detect_drift(
        load_usable(spark, data_dir), load(spark, data_dir, "sensors")
    )


def rebuild_outages_from_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing hourly temperatures from the most correlated sensor at the same site."""
    return peers.impute_from_peers(
        load_usable(spark, data_dir), load(spark, data_dir, "sensors")
    )


def hourly_linear_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's readings to an hourly series, linearly interpolating short gaps."""
    return sensors.resample_hourly(load_usable(spark, data_dir))


def poll_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful polls, and failed polls by reason, per source, sensor and day."""
    return feeds.poll_outcomes(load_polls(spark, data_dir))


def arrival_lag_and_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingestion lag and duplicate counts per ingestion date."""
    return feeds.arrivals(load(spark, data_dir, "readings"))
