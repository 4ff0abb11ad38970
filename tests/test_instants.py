"""Tests for counting distinct readings by shuffling only the duplicate candidates."""

from datetime import timedelta

from dewline.operators import metrics
from dewline.plans.dashboard.queries import imported_dashboard_zoom
from dewline.schemas import HUMIDITY, TEMPERATURE
from tests.building import (
    at,
    make_df,
    make_reading,
    collect_sorted_tuples,
    write_archive,
)
from tests.comparing import physical_plan


def test_adding_duplicate_candidates_preserves_metrics(spark):
    start = at("2024-05-01")
    unique_rows = [
        make_reading(n % 3, start + timedelta(minutes=n), n % 4, n)
        for n in range(1, 100)
    ]
    duplicate_rows = [
        make_reading(1, start, 1),
        make_reading(1, start, 1),
        make_reading(1, start + timedelta(milliseconds=5), 2),
    ]
    readings = make_df(
        spark,
        [
            *unique_rows,
            *duplicate_rows,
            make_reading(None, start, 9),
            *[make_reading(2, None, 3)] * 2,
        ],
        "readings",
    )
    aggregations = {
        "instants": metrics.distinct_reading_count(),
        "rows": metrics.count(),
        "median": metrics.median(HUMIDITY),
    }
    flagged_df = metrics.with_duplicate_candidates(readings)
    assert flagged_df.count() == readings.count() + 5
    expected, actual = (
        collect_sorted_tuples(metrics.aggregate(df, [TEMPERATURE], **aggregations))
        for df in (readings, flagged_df)
    )
    assert actual == expected


def test_zoomed_panels_shuffle_only_duplicates_for_distinct_count(spark, tmp_path):
    archive = write_archive(
        tmp_path,
        readings=[
            make_reading(sensor_id, "2024-09-10T17:00") for sensor_id in (1, 1, 2)
        ],
    )
    heatmap_df = imported_dashboard_zoom(spark, archive).filter(
        "panel = 'panel_heatmap' AND range_name = '2h'"
    )
    assert collect_sorted_tuples(heatmap_df, "metric_value") == [(2.0,)]
    assert "count(distinct sensor_id" not in physical_plan(heatmap_df)
