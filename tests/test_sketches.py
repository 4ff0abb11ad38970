"""Test that sketch estimates match exact values within their stated error bounds."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from dewline.catalog import QUERIES
from dewline.plans.sketches.estimates import PERCENTILES, daily_sketches
from dewline.statements import get_statement
from tests.comparing import run_sql


@pytest.fixture(scope="module", params=["awkward_archive", "large_archive"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def readings(data_dir) -> pd.DataFrame:
    df = run_sql(data_dir, get_statement("labelled_readings")).to_pandas()
    return df.assign(instant=df.groupby(["sensor_id", "whole_second"]).ngroup())


def pair_estimates_with_groups(spark, data_dir, query_name, groups):
    """Pair each result row with its source readings, using the first two columns as the group key."""
    rows_by_key = {
        tuple(row.values())[:2]: row
        for row in QUERIES[query_name](spark, data_dir).toArrow().to_pylist()
    }
    assert {
        key: row["reading_count"] for key, row in rows_by_key.items()
    } == groups.size().to_dict()
    return [(rows_by_key[key], group) for key, group in groups]


def rank_error(values: pd.Series, estimate: float, rank: float) -> float:
    return max(
        (values < estimate).mean() - rank, (values > estimate).mean() - (1 - rank)
    )


def test_heatmap_distinct_counts_are_within_tolerance(spark, data_dir, readings):
    cells = readings.groupby(
        [readings.temperature_celsius // 2 * 2, readings.relative_humidity // 5 * 5]
    )
    for row, group in pair_estimates_with_groups(
        spark, data_dir, "approx_heatmap", cells
    ):
        assert row["approx_instants"] == pytest.approx(
            group.instant.nunique(), rel=0.05, abs=2
        )


def test_monthly_medians_are_within_tolerance(spark, data_dir, readings):
    months = readings.groupby(
        [readings.measured_at.dt.to_period("M").dt.start_time.dt.date, "day_night"]
    )
    for row, group in pair_estimates_with_groups(
        spark, data_dir, "approx_median_trend", months
    ):
        assert (
            rank_error(group.temperature_celsius, row["approx_temperature"], 0.5)
            <= 0.01
        )
        assert rank_error(group.relative_humidity, row["approx_humidity"], 0.5) <= 0.01


def test_season_rollup_is_within_tolerance(spark, data_dir, readings):
    seasons = readings.groupby(["year", "season"])
    for row, group in pair_estimates_with_groups(
        spark, data_dir, "approx_season_rollup", seasons
    ):
        assert (
            max(
                rank_error(group.temperature_celsius, row[p], rank)
                for p, rank in PERCENTILES.items()
            )
            <= 0.02
        )
        assert row["p05"] <= row["p50"] <= row["p95"]
        assert row["approx_instants"] == pytest.approx(
            group.instant.nunique(), rel=0.08, abs=2
        )
        assert row["approx_sensors"] == pytest.approx(
            group.sensor_id.nunique(), rel=0.08, abs=2
        )


def test_daily_sketch_size_is_bounded(spark):
    day_df = spark.range(500_000).selectExpr(
        "id AS sensor_id",
        "timestamp_micros(id) AS measured_at",
        "id / 7 AS temperature_celsius",
    )
    sketch_bytes = sum(
        F.octet_length(name) for name in ("temperatures", "instants", "sensors")
    )
    assert daily_sketches(day_df).select(sketch_bytes).first()[0] < 64_000
