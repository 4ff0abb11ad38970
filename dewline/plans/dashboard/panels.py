"""The dashboard's ten panels.

Each takes usable readings with the label columns it groups by (see ``operators.enrich``) and
returns the rows to plot. Rank and share windows run over aggregated rows, never over raw readings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.functions.intervals import Interval
from dewline.functions.times import DAY_SECONDS, utc_date
from dewline.functions.values import gauge_band, floor_to_bin
from dewline.operators import metrics
from dewline.operators.cleaning import latest_reading
from dewline.operators.ranking import OTHER, RANK, with_rank, with_share
from dewline.operators.series import fill_linear
from dewline.schemas import HUMIDITY, TEMPERATURE, TIME


def trend(readings: DataFrame, width: str = "1h", fill_gaps: bool = True) -> DataFrame:
    """Median temperature and humidity over time, by day and by night; the damper series ranks first."""
    interval = Interval.of(width)
    bucketed_df = readings.withColumn("bucket_start", interval.floor(TIME))
    median_metrics = metrics.median_metrics()
    series_df = metrics.aggregate(
        bucketed_df, ["bucket_start", "day_night"], **median_metrics
    )
    if fill_gaps:
        series_df = fill_linear(
            series_df, ["day_night"], "bucket_start", list(median_metrics), interval
        )
    humidity_df = metrics.aggregate(
        readings, ["day_night"], dampness=metrics.median(HUMIDITY)
    )
    # collect_list is safe here because there are at most three labels.
    sorted_labels_df = humidity_df.agg(
        F.sort_array(F.collect_list(F.struct(-F.col("dampness"), "day_night"))).alias(
            "labels"
        )
    )
    ranks_df = sorted_labels_df.select(
        F.posexplode("labels.day_night").alias(RANK, "day_night")
    ).withColumn(RANK, F.col(RANK) + 1)
    return series_df.join(F.broadcast(ranks_df), "day_night").select(
        *series_df.columns, RANK
    )


def latest(readings: DataFrame) -> DataFrame:
    """Return the latest temperature and humidity as two gauge rows, each with its colour band."""
    latest_df = (
        readings.agg(latest_reading().alias("newest"))
        .filter("newest IS NOT NULL")
        .select("newest.*")
    )
    gauges_df = latest_df.withColumnsRenamed(
        {TEMPERATURE: "temperature", HUMIDITY: "humidity"}
    ).unpivot(TIME, ["temperature", "humidity"], "measure", "latest_value")
    return gauges_df.select(
        "measure", TIME, "latest_value", gauge_band(F.col("latest_value")).alias("band")
    )


def day_night(
    readings: DataFrame, width: str = "1d", as_dates: bool = True
) -> DataFrame:
    """Return the median temperature bin per time bucket and day/night label.

    The bucket column is ``reading_date`` for whole-day widths with ``as_dates``, and ``bucket_start`` otherwise.
    """
    interval = Interval.of(width)
    bucket_start = interval.floor(TIME)
    use_dates = as_dates and not interval.seconds % DAY_SECONDS
    bucket_column, bucket_expr = (
        ("reading_date", utc_date(bucket_start))
        if use_dates
        else ("bucket_start", bucket_start)
    )
    bucketed_df = readings.withColumn(bucket_column, bucket_expr)
    medians_df = metrics.aggregate(
        bucketed_df,
        [bucket_column, "day_night"],
        median_bin=metrics.median("temp_bin", few_values=True),
    )
    return with_rank(medians_df, [bucket_column], "day_night", "median_bin")


def treemap(readings: DataFrame) -> DataFrame:
    """Return the count and share of distinct readings per temperature bin and day/night label."""
    return with_share(
        metrics.aggregate(
            readings,
            ["temp_bin", "day_night"],
            instants=metrics.distinct_reading_count(),
        ),
        "instants",
    )


def with_heatmap_cell(
    readings: DataFrame, degrees: int = 2, humidity_points: int = 5
) -> DataFrame:
    """Add ``temperature_from`` and ``humidity_from``, the lower edges of a reading's heatmap cell."""
    bin_specs = {
        "temperature_from": (TEMPERATURE, degrees),
        "humidity_from": (HUMIDITY, humidity_points),
    }
    return readings.withColumns(
        {
            name: floor_to_bin(F.col(source_column), width)
            for name, (source_column, width) in bin_specs.items()
        }
    )


def heatmap(
    readings: DataFrame, degrees: int = 2, humidity_points: int = 5
) -> DataFrame:
    """Count distinct readings per combination of temperature and humidity bins."""
    binned_df = with_heatmap_cell(readings, degrees, humidity_points)
    return metrics.aggregate(
        binned_df,
        ["temperature_from", "humidity_from"],
        instants=metrics.distinct_reading_count(),
    )


def season_counts(readings: DataFrame, size: int = 3) -> DataFrame:
    """Count readings per temperature bin for its ``size`` most frequent seasons, grouping the rest as ``OTHER``."""
    counts_df = metrics.aggregate(
        readings, ["temp_bin", "season"], reading_count=metrics.count()
    )
    ranked_df = with_rank(
        counts_df, ["temp_bin"], "season", "reading_count"
    ).withColumns(
        {
            "season": F.when(F.col(RANK) <= size, F.col("season")).otherwise(OTHER),
            RANK: F.least(RANK, F.lit(size + 1)),
        }
    )
    total_count = F.sum("reading_count").alias("reading_count")
    return ranked_df.groupBy("temp_bin", "season").agg(
        total_count, F.min(RANK).alias(RANK)
    )


def season_shares(readings: DataFrame, size: int = 3) -> DataFrame:
    """Return ``season_counts`` as shares of each temperature bin's total."""
    return with_share(
        season_counts(readings, size), "reading_count", ["temp_bin"]
    ).drop("reading_count", RANK)


def year_max(readings: DataFrame) -> DataFrame:
    """Return the maximum temperature bin per year and season."""
    return _rank_seasons_by_year(readings, "max_bin", metrics.maximum("temp_bin"))


def year_median(readings: DataFrame) -> DataFrame:
    """Return the median temperature bin per year and season."""
    return _rank_seasons_by_year(
        readings, "median_bin", metrics.median("temp_bin", few_values=True)
    )


def year_min(readings: DataFrame) -> DataFrame:
    """Return the minimum temperature bin per year and season. The highest minimum ranks first."""
    return _rank_seasons_by_year(readings, "min_bin", metrics.minimum("temp_bin"))


def _rank_seasons_by_year(
    readings: DataFrame, metric_name: str, metric: metrics.Metric
) -> DataFrame:
    return with_rank(
        metrics.aggregate(readings, ["year", "season"], **{metric_name: metric}),
        ["year"],
        "season",
        metric_name,
    )
