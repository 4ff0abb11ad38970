"""Compare exported dashboard results with pandas reference values. All exports are synthetic."""

import json
from datetime import datetime

import pandas as pd
import pytest

from dewline.catalog import QUERIES
from dewline.operators.enrich import with_labels
from dewline.plans.dashboard.saved import UnsupportedDashboard, import_dashboard
from dewline.statements import get_statement
from tests.building import make_df, make_reading, collect_sorted_tuples, collect_tuples
from tests.comparing import physical_plan, run_sql


@pytest.fixture(scope="module")
def example(spark, small_archive) -> pd.DataFrame:
    return QUERIES["saved_dashboard_run"](spark, small_archive).toArrow().to_pandas()


@pytest.fixture(scope="module")
def shown(small_archive) -> pd.DataFrame:
    """Return the readings that match the example dashboard's time range and filter."""
    readings = run_sql(small_archive, get_statement("labelled_readings")).to_pandas()
    start = (readings.measured_at.max() - pd.DateOffset(years=2)).normalize()
    return readings[
        (readings.measured_at >= start)
        & readings.relative_humidity.between(0, 100, inclusive="right")
    ]


def get_panel_values(
    results: pd.DataFrame, panel_no: int, metric: str, column: str = "metric_value"
) -> dict:
    return (
        results[(results.panel_no == panel_no) & (results.metric == metric)]
        .set_index("bucket")[column]
        .to_dict()
    )


def approx_by_bucket(values: pd.Series) -> object:
    return pytest.approx(
        {" > ".join(map(str, keys)): value for keys, value in values.items()}
    )


def test_gauge_shows_latest_value(example, shown):
    latest = shown.sort_values(
        ["measured_at", "temperature_celsius", "relative_humidity"]
    ).relative_humidity.iloc[-1]
    low, high = get_panel_values(example, 1, "Latest humidity", "band")[""].split("-")
    assert get_panel_values(example, 1, "Latest humidity") == {"": latest}
    assert int(low) <= latest < int(high)


def test_two_year_range_uses_monthly_buckets(example, shown):
    months = shown.groupby(
        ["day_night", shown.measured_at.dt.to_period("M").dt.start_time]
    )
    assert get_panel_values(example, 2, "Median temperature") == approx_by_bucket(
        months.temperature_celsius.median()
    )
    assert get_panel_values(example, 2, "Mean humidity") == approx_by_bucket(
        months.relative_humidity.mean()
    )


def group_into_other_bucket(
    df: pd.DataFrame, scores: pd.Series, top_n: int
) -> pd.DataFrame:
    parent_col, term_col = scores.index.names
    top_terms = scores[
        scores.groupby(parent_col).rank(method="first", ascending=False) <= top_n
    ]
    is_top_term = df.set_index([parent_col, term_col]).index.isin(top_terms.index)
    return df.assign(
        **{term_col: df[term_col].astype(str).where(is_top_term, "__other__")}
    )


def test_top_term_shares_within_auto_histogram_buckets(example, shown):
    width = next(
        width
        for width in (1, 2, 5, 10, 20)
        if width * 20 >= shown.temp_bin.max() - shown.temp_bin.min()
    )
    binned_df = shown.assign(bar=shown.temp_bin // width * width)
    bucketed_df = group_into_other_bucket(
        binned_df, binned_df.groupby(["bar", "season"]).size(), 2
    )
    shares = bucketed_df.groupby("bar").season.value_counts(normalize=True)
    assert get_panel_values(example, 3, "Readings", "share") == approx_by_bucket(shares)


def test_applies_panel_filters_and_ranks_terms_by_percentile(example, shown):
    nights = shown[
        shown.season.isin(["Inverno", "Autunno"]) & (shown.day_night == "notte")
    ]
    keys = ["year", "sensor_id"]
    nights = nights.assign(
        instant=nights.groupby(["sensor_id", "whole_second"]).ngroup()
    )
    cells = group_into_other_bucket(
        nights, nights.groupby(keys).relative_humidity.quantile(0.95), 5
    ).groupby(keys)
    assert get_panel_values(
        example, 4, "95th percentile of humidity"
    ) == approx_by_bucket(cells.relative_humidity.quantile(0.95))
    assert get_panel_values(example, 4, "Instants") == approx_by_bucket(
        cells.instant.nunique()
    )


def test_named_ranges_report_share_of_total(example, shown):
    bands = pd.cut(
        shown.temperature_celsius,
        [-1e9, 0, 30, 1e9],
        right=False,
        labels=["frost", "mild", "hot"],
    )
    assert get_panel_values(example, 5, "Readings", "share") == pytest.approx(
        bands.value_counts(normalize=True).to_dict()
    )


def make_chart_export(columns: dict, time_range: tuple | None = None, **state) -> str:
    """Build a dashboard export with one embedded chart and the standard trailing summary line."""
    return make_dashboard_export([make_lens_panel(columns, **state)], time_range)


def make_lens_panel(columns: dict, **state) -> dict:
    layers = {"main": {"columnOrder": list(columns), "columns": columns}}
    chart = {
        "state": {
            "datasourceStates": {"indexpattern": {"layers": layers}},
            "visualization": {},
            **state,
        }
    }
    return {"type": "lens", "title": "Chart", "embeddableConfig": {"attributes": chart}}


def make_dashboard_export(panels: list[dict], time_range: tuple | None = None) -> str:
    attributes = {
        "title": "Board",
        "panelsJSON": json.dumps(panels),
        "timeRestore": bool(time_range),
    }
    attributes.update(zip(["timeFrom", "timeTo"], time_range or ()))
    return (
        json.dumps({"type": "dashboard", "id": "board", "attributes": attributes})
        + '\n{"exportedCount": 1}\n'
    )


def column(operation: str, field: str, bucketed: bool = False, **params) -> dict:
    return {
        "label": operation,
        "operationType": operation,
        "sourceField": field,
        "isBucketed": bucketed,
        "params": params,
    }


def test_embedded_chart_with_fixed_interval_interpolation_and_rounded_time_range(spark):
    columns = {
        "x": column("date_histogram", "Timestamp", True, interval="6h"),
        "y": column("max", "temp_bin"),
    }
    export = make_chart_export(
        columns, ("now/d", "now/d"), visualization={"fittingFunction": "Linear"}
    )
    points = [
        ("2024-01-09T23:59", 99.0),
        ("2024-01-10T06:00", 10.0),
        ("2024-01-10T23:59", 20.0),
        ("2024-01-11", 99.0),
    ]
    readings = with_labels(
        make_df(spark, [make_reading(1, *point) for point in points], "readings")
    )
    result = import_dashboard(export).run(readings, anchor=datetime(2024, 1, 10, 8))
    assert collect_sorted_tuples(result, "bucket", "metric_value", "interpolated") == [
        ("2024-01-10 06:00:00", 10, False),
        ("2024-01-10 12:00:00", 15, True),
        ("2024-01-10 18:00:00", 20, False),
    ]


@pytest.fixture(scope="module")
def fifteen_readings(spark):
    """Return 1 winter-day, 2 winter-night, 4 summer-day and 8 summer-night readings, in chronological order."""
    times = [
        "2024-01-10T12:00",
        "2024-01-10T23:00",
        "2024-07-01T12:00",
        "2024-07-10T23:00",
    ]
    rows = [
        make_reading(1, time, 40.0 - exponent)
        for exponent, time in enumerate(times)
        for _ in range(2**exponent)
    ]
    return with_labels(make_df(spark, rows, "readings"))


def test_panel_time_range_overrides_dashboard_time_range(fifteen_readings):
    panels = [make_lens_panel({"y": column("count", "Records")}) for _ in range(3)]
    for panel, start in zip(panels, ["now-7d", "now-1y"]):
        panel["embeddableConfig"]["timeRange"] = {"from": start, "to": "now"}
    result = import_dashboard(make_dashboard_export(panels, ("now-30d", "now"))).run(
        fifteen_readings
    )
    assert collect_sorted_tuples(result, "panel_no", "metric_value") == [
        (1, 8),
        (2, 15),
        (3, 12),
    ]


def test_bool_filter_honours_all_clauses(fifteen_readings):
    summer = {"match_phrase": {"season": "Estate"}}
    night = {"match_phrase": {"day_night": "notte"}}
    cases = [
        ({"should": [summer], "must_not": [night]}, 4),
        ({"must": summer, "filter": [night]}, 8),
        ({"must": [summer], "should": [night]}, 12),
        ({"should": [summer, night]}, 14),
        ({"should": [summer, night], "minimum_should_match": 2}, 8),
        ({"filter": [night], "should": [summer], "minimum_should_match": "100%"}, 8),
        ({"must_not": {"bool": {"should": [summer, night]}}}, 1),
    ]
    panels = [
        make_lens_panel(
            {"y": column("count", "Records")}, filters=[{"query": {"bool": clauses}}]
        )
        for clauses, _ in cases
    ]
    result = import_dashboard(make_dashboard_export(panels)).run(fifteen_readings)
    assert [
        value for _, value in collect_sorted_tuples(result, "panel_no", "metric_value")
    ] == [count for _, count in cases]


def test_skips_embedded_markdown_and_computes_embedded_charts(fifteen_readings):
    night_filter = {"filter": [{"query": {"match_phrase": {"day_night": "notte"}}}]}
    count_data = {
        "aggs": [{"id": "1", "schema": "metric", "type": "count", "params": {}}],
        "searchSource": night_filter,
    }
    markdown = {
        "type": "markdown",
        "params": {"markdown": "Hello"},
        "data": {"aggs": []},
    }
    embedded = [markdown, {"type": "metric", "data": count_data}]
    export = make_dashboard_export(
        [
            {"type": "visualization", "embeddableConfig": {"savedVis": vis}}
            for vis in embedded
        ]
    )
    assert collect_tuples(
        import_dashboard(export).run(fifteen_readings), "metric_value"
    ) == [(10,)]


def test_series_are_ranked_by_saved_sort_order(fifteen_readings):
    def make_season_panel(size: int, order_by: str, **extra_columns: dict) -> dict:
        terms = column(
            "terms",
            "season",
            True,
            size=size,
            otherBucket=True,
            orderBy={"type": "column", "columnId": order_by},
        )
        return make_lens_panel(
            {
                "x": terms,
                **extra_columns,
                "count": column("count", "Records"),
                "max": column("max", "temp_bin"),
            }
        )

    panels = [
        make_season_panel(4, "count"),
        make_season_panel(1, "max"),
        make_season_panel(4, "max", year=column("histogram", "year", True)),
    ]
    result = (
        import_dashboard(make_dashboard_export(panels))
        .run(fifteen_readings)
        .where("metric = 'count'")
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(result, "panel_no", "series_rank", "bucket")
    ] == [
        *[(1, "Estate"), (2, "Inverno")],
        *[(1, "Inverno"), (2, "__other__")],
        *[(1, "Inverno > 2024"), (2, "Estate > 2024")],
    ]


def test_example_dashboard_reuses_materialised_labels_and_counts(
    spark, awkward_archive
):
    plan = physical_plan(QUERIES["saved_dashboard_run"](spark, awkward_archive))
    assert "readings.parquet" not in plan and "ACOS" not in plan
    assert plan.count("/shown-readings-") <= 9 and plan.count("/label-counts-") == 2


@pytest.mark.parametrize(
    "export",
    [
        make_chart_export({"y": column("moving_average", "temp_bin")}),
        make_chart_export({"y": column("max", "pressure")}),
        make_chart_export({"y": {**column("max", "temp_bin"), "timeShift": "1y"}}),
        make_chart_export(
            {"y": column("max", "temp_bin")}, query={"query": "season : Estate"}
        ),
        make_chart_export(
            {"y": column("max", "temp_bin")},
            filters=[{"query": {"wildcard": {"season": "E*"}}}],
        ),
    ],
    ids=["metric", "field", "time shift", "query bar", "filter"],
)
def test_rejects_unsupported_features_that_affect_results(spark, export):
    with pytest.raises(UnsupportedDashboard):
        import_dashboard(export)
