"""Comparisons between seasons, years and sites."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dewline.functions.seasons import get_season, season_start
from dewline.functions.times import utc_date
from dewline.operators import metrics
from dewline.operators.enrich import with_calendar
from dewline.operators.joins import null_safe_join, lookup_join
from dewline.operators.ranking import RANK, fold_other_terms, top_terms
from dewline.operators.register import sensors_with_site
from dewline.operators.solar import DEFAULT_LOCATION, Location, with_day_night
from dewline.schemas import HUMIDITY, SENSOR, SITE, TEMPERATURE, TIME
from dewline.session import materialise

_SHORTEST_SEASON_DAYS = 90


def rank_sites_by_humidity(
    readings: DataFrame, sensors: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` sites by median humidity per year and season, plus one row for all other sites."""
    keys = ["year", "season"]
    site_readings = with_calendar(
        lookup_join(readings, sensors_with_site(sensors), SENSOR)
    )
    value_counts = materialise(
        metrics.preaggregate_counts(site_readings, *keys, SITE, HUMIDITY),
        "site-humidities",
    )
    humidities = value_counts.withColumn("own_site", F.col(SITE))
    # Safe to broadcast: at most 4 * top_n rows per year, regardless of the number of sites.
    top_sites = F.broadcast(
        top_terms(humidities, keys, SITE, top_n, metrics.median(HUMIDITY))
    )

    def aggregate_by_rank(df: DataFrame, **aggregates: metrics.Metric) -> DataFrame:
        return metrics.aggregate(
            fold_other_terms(df, top_sites, SITE, top_n),
            [*keys, RANK, SITE],
            **aggregates,
        )

    humidity_stats = aggregate_by_rank(
        humidities,
        site_count=metrics.distinct("own_site"),
        median_humidity=metrics.median(HUMIDITY),
    )
    distinct_seconds = aggregate_by_rank(
        site_readings, distinct_seconds=metrics.distinct(F.unix_seconds(TIME))
    )
    return null_safe_join(humidity_stats, distinct_seconds, [*keys, RANK, SITE])


def compute_correlation(
    readings: DataFrame, location: Location = DEFAULT_LOCATION
) -> DataFrame:
    """Compute the Pearson correlation of temperature and humidity per season and day/night label.

    Subtotals are labelled ``all``. The correlation is null where either value is constant.
    """
    keys = ["season", "day_night"]
    # Merging partial means can give a constant column a tiny nonzero stddev, so compare min and max instead.
    has_variance = (F.min(TEMPERATURE) < F.max(TEMPERATURE)) & (
        F.min(HUMIDITY) < F.max(HUMIDITY)
    )
    stddev_product = F.stddev_pop(TEMPERATURE) * F.stddev_pop(HUMIDITY)
    coefficient = F.when(
        has_variance, F.try_divide(F.covar_pop(TEMPERATURE, HUMIDITY), stddev_product)
    )
    labelled = with_calendar(with_day_night(readings, location))
    correlations = labelled.cube(*keys).agg(
        F.count("*").alias("reading_count"), coefficient.alias("correlation")
    )
    return correlations.fillna("all", keys)


def compute_year_over_year_change(readings: DataFrame) -> DataFrame:
    """Compute each season's medians and their change from the same season exactly one year earlier."""
    season_stats = metrics.aggregate(
        with_calendar(readings),
        ["year", "season"],
        reading_count=metrics.count(),
        **metrics.median_metrics(),
    )
    previous_year_window = (
        Window.partitionBy("season").orderBy("year").rangeBetween(-1, -1)
    )

    def yoy_change(column: str) -> Column:
        return F.round(F.col(column) - F.max(column).over(previous_year_window), 4)

    return season_stats.withColumns(
        {
            "temperature_change": yoy_change("median_temperature"),
            "humidity_change": yoy_change("median_humidity"),
        }
    )


def compute_transition_shifts(readings: DataFrame, window_days: int = 14) -> DataFrame:
    """Compute each sensor's means over the ``window_days`` after a season boundary minus those over the ``window_days`` before."""
    if not 0 < 2 * window_days <= _SHORTEST_SEASON_DAYS:
        raise ValueError(
            f"days must be from 1 to {_SHORTEST_SEASON_DAYS // 2}, or the periods would overlap"
        )
    reading_date = utc_date(TIME)
    with_season_start = readings.withColumn(
        "starts_on", season_start(F.date_add(reading_date, window_days))
    )
    day_offset = F.datediff(reading_date, "starts_on")
    is_after = day_offset >= 0

    def mean_change(column: str) -> Column:
        return F.avg(F.when(is_after, F.col(column))) - F.avg(
            F.when(~is_after, F.col(column))
        )

    transitions = (
        with_season_start.filter(day_offset < window_days)
        .groupBy(SENSOR, "starts_on")
        .agg(
            get_season(F.col("starts_on")).alias("season"),
            F.count_if(~is_after).alias("count_before"),
            F.count_if(is_after).alias("count_after"),
            mean_change(TEMPERATURE).alias("temperature_shift"),
            mean_change(HUMIDITY).alias("humidity_shift"),
        )
    )
    return transitions.filter("count_before > 0 AND count_after > 0")
