"""Climate reports over a directory of archive tables."""

from pyspark.sql import DataFrame, SparkSession

from dewline.plans.climate import daylight, days, seasons
from dewline.schemas import SENSOR, TIME
from dewline.sources.archive import load, load_usable


def sun_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sunrise, sunset and day length at the default location for every date with readings."""
    return daylight.sun_times_of_readings(load(spark, data_dir, "readings"))


def site_day_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every reading as day or night based on its site's coordinates."""
    readings = load(spark, data_dir, "readings").select(SENSOR, TIME)
    return daylight.day_night_by_site(
        readings, load(spark, data_dir, "sensors"), load(spark, data_dir, "sites")
    )


def daily_cycle_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median hourly profile in local time for each room kind and season."""
    sensors = load(spark, data_dir, "sensors")
    sites = load(spark, data_dir, "sites")
    return daylight.compute_daily_cycle(load_usable(spark, data_dir), sensors, sites)


def day_night_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day/night difference in median temperature and humidity per sensor and season."""
    return daylight.compare_day_night(load_usable(spark, data_dir))


def dampest_sites_with_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most humid sites per season, with all other sites aggregated into one row."""
    return seasons.rank_sites_by_humidity(
        load_usable(spark, data_dir), load(spark, data_dir, "sensors")
    )


def temperature_humidity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between temperature and humidity: overall, by season and by day or night."""
    return seasons.compute_correlation(load_usable(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every season with the same season one year earlier."""
    return seasons.compute_year_over_year_change(load_usable(spark, data_dir))


def season_transition_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's change in mean temperature and humidity across every season boundary."""
    return seasons.compute_transition_shifts(load_usable(spark, data_dir))


def rolling_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 7-, 30- and 90-day averages of each sensor's daily mean temperature."""
    return days.rolling_means(load_usable(spark, data_dir))


def daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days that were unusually warm or cold for their sensor and month of the year."""
    return days.detect_anomalies(load_usable(spark, data_dir))


def hot_and_frost_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive hot days and of consecutive frost days at outdoor sensors."""
    return days.find_temperature_spells(
        load_usable(spark, data_dir), load(spark, data_dir, "sensors")
    )


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's monthly heating, cooling and growing degree days."""
    return days.monthly_degree_days(
        load_usable(spark, data_dir), load(spark, data_dir, "sensors")
    )
