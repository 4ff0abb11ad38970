"""Dashboard queries over a directory of archive tables, using readings with a timestamp and finite values."""

from datetime import UTC, date, datetime
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from dewline.operators.enrich import with_calendar, with_labels, with_temp_bin
from dewline.operators.filters import ReadingFilter
from dewline.plans.dashboard import panels, refresh, zoom
from dewline.plans.dashboard.saved import import_dashboard
from dewline.plans.dashboard.zoomed import run_zoomed
from dewline.schemas import AUTUMN, NIGHT, READING_COLUMNS, SPRING, SUMMER, WINTER
from dewline.session import work_folder
from dewline.sources.archive import load_usable

EXAMPLE_EXPORT = resources.files(__package__) / "fleet_overview.ndjson"
TEN_PANELS_EXPORT = resources.files(__package__) / "ten_panels.ndjson"


def _load_binned_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings with every label except day/night, the only one that adds overhead even when unused."""
    return with_calendar(with_temp_bin(load_usable(spark, data_dir)))


def _load_labelled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_labels(load_usable(spark, data_dir).select(*READING_COLUMNS))


def panel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly median temperature and humidity per day/night label, with gaps interpolated."""
    return panels.trend(_load_labelled_readings(spark, data_dir))


def panel_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest temperature and humidity, each with its colour band."""
    return panels.latest(load_usable(spark, data_dir))


def panel_day_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median temperature bin per date and day/night label."""
    return panels.day_night(_load_labelled_readings(spark, data_dir))


def panel_treemap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of distinct readings per temperature bin and day/night label."""
    return panels.treemap(_load_labelled_readings(spark, data_dir))


def panel_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct readings per combination of temperature and humidity bins."""
    return panels.heatmap(load_usable(spark, data_dir))


def panel_season_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per temperature bin for its three most frequent seasons and an "other" bucket."""
    return panels.season_counts(_load_binned_readings(spark, data_dir))


def panel_season_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's share of the readings in each temperature bin."""
    return panels.season_shares(_load_binned_readings(spark, data_dir))


def panel_year_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum temperature bin per year and season."""
    return panels.year_max(_load_binned_readings(spark, data_dir))


def panel_year_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median temperature bin per year and season."""
    return panels.year_median(_load_binned_readings(spark, data_dir))


def panel_year_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum temperature bin per year and season."""
    return panels.year_min(_load_binned_readings(spark, data_dir))


def saved_dashboard_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every panel in the example dashboard export."""
    dashboard = import_dashboard(EXAMPLE_EXPORT.read_text(encoding="utf-8"))
    return dashboard.run(load_usable(spark, data_dir), label=with_labels)


def imported_dashboard_zoom(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = datetime(2024, 9, 10, 17, 20, tzinfo=UTC),
) -> DataFrame:
    """Compute the ten exported panels for each quick range ending at ``now``, with bucket widths fitted per range."""
    dashboard = import_dashboard(TEN_PANELS_EXPORT.read_text(encoding="utf-8"))
    return run_zoomed(
        dashboard, load_usable(spark, data_dir), now=now, label=with_labels
    )


def last_ranges_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each relative time range, from the last two hours to the last three years."""
    return zoom.summarise_ranges(load_usable(spark, data_dir))


def single_day_view(
    spark: SparkSession, data_dir: str, day: date = date(2024, 9, 9)
) -> DataFrame:
    """Return one calendar day in 30-minute buckets per sensor."""
    return zoom.day_view(load_usable(spark, data_dir), day)


def season_subset_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature distributions for single seasons and opposite-season pairs, over one and three years."""
    return zoom.season_distributions(_load_binned_readings(spark, data_dir))


def filtered_readings(
    spark: SparkSession,
    data_dir: str,
    selection: ReadingFilter = ReadingFilter(
        last="1y", seasons=(SPRING, AUTUMN), day_night=NIGHT
    ),
) -> DataFrame:
    """Return readings matching a dashboard filter; by default, spring and autumn nights in the past year."""
    readings = load_usable(spark, data_dir)
    filtered_df = selection.apply(with_labels(readings), unlabelled=readings)
    return filtered_df.select(*READING_COLUMNS, "temp_bin", "season", "day_night")


def auto_interval_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median trend at four zoom levels, each with a bucket width derived from its data."""
    return zoom.auto_trend(load_usable(spark, data_dir))


def auto_width_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of the numeric fields, with bin widths derived from the data."""
    return zoom.auto_histograms(_load_binned_readings(spark, data_dir))
