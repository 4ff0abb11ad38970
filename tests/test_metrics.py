"""Tests for grouped metrics, top terms and gap filling, using NumPy as the reference."""

import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from dewline.functions.intervals import Interval
from dewline.functions.values import clamp
from dewline.operators import metrics
from dewline.operators.series import fill_linear
from dewline.plans.climate.seasons import compute_correlation
from tests.building import at, make_df, collect_sorted_tuples, collect_tuples


@pytest.mark.parametrize(
    ("precounted", "few_values"),
    [(False, False), (False, True), (True, False), (True, True)],
)
def test_metrics_match_numpy(spark, precounted, few_values):
    rng = random.Random(4)
    rows = [
        (rng.choice([None, 1, 1, 2]), rng.choice([None, 3.0, -0.0, rng.gauss(0, 9)]))
        for _ in range(400)
    ]
    rows += [(3, 7.0), (4, 1.0), (4, 2.0)] + [
        (5, round(rng.gauss(-20, 0.02), 4)) for _ in range(400)
    ]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)

    df = make_df(spark, rows, "key int, value double").repartition(3)
    result = metrics.aggregate(
        metrics.preaggregate_counts(df, "key", "value") if precounted else df,
        ["key"],
        rows=metrics.count(),
        positive=metrics.count(F.col("value") > 0),
        total=metrics.total("value"),
        mean=metrics.mean("value"),
        different=metrics.distinct("value"),
        **{
            f"p{rank}": metrics.Percentile("value", rank / 100, few_values)
            for rank in (0, 50, 95, 100)
        },
    )
    actual = {key: metric_values for key, *metric_values in collect_tuples(result)}
    assert actual.keys() == groups.keys()
    for key, group in groups.items():
        values = np.array([value for value in group if value is not None])
        expected = [
            len(group),
            (values > 0).sum(),
            values.sum(),
            values.mean(),
            len(set(values)),
        ]
        assert actual[key] == pytest.approx(
            [*expected, *np.percentile(values, [0, 50, 95, 100])]
        )


def test_median_of_all_null_group_is_null(spark):
    df = make_df(spark, [(None, 1.0)], "a double, b double")
    assert collect_tuples(
        metrics.aggregate(df, [], a=metrics.median("a"), b=metrics.median("b"))
    ) == [(None, 1.0)]


def test_clamping_to_approx_bounds_preserves_median_and_reduces_cardinality(spark):
    values = np.random.default_rng(5).lognormal(size=200_000)
    df = make_df(spark, [(value,) for value in values], "value double").repartition(8)
    ((bounds,),) = collect_tuples(df.agg(metrics.approx_median_bounds("value")))
    clamped_df = df.select(clamp(F.col("value"), *bounds).alias("value"))
    ((median, distinct_count),) = collect_tuples(
        metrics.aggregate(
            clamped_df, [], m=metrics.median("value"), d=metrics.distinct("value")
        )
    )
    assert median == np.median(values)
    assert distinct_count < len(values) / 500


def test_correlation_is_null_for_constant_column_across_partitions(spark):
    readings = spark.range(100, numPartitions=7).selectExpr(
        "timestamp_seconds(id * 3000) AS measured_at",
        "0.1D AS temperature_celsius",
        "id * 1D AS relative_humidity",
    )
    assert set(collect_tuples(compute_correlation(readings), "correlation")) == {
        (None,)
    }


def make_series_df(spark, points):
    return make_df(spark, points, "key int, time timestamp, value double")


def test_interpolation_is_time_weighted_for_unequal_buckets(spark):
    points = [
        (1, at("2023-01-01"), 0.0),
        (1, at("2023-03-01"), 59.0),
        (2, at("2023-06-01"), 5.0),
    ]
    actual = collect_sorted_tuples(
        fill_linear(
            make_series_df(spark, points),
            ["key"],
            "time",
            ["value"],
            Interval.of("1mo"),
        )
    )
    interpolated_row = (1, at("2023-02-01"), pytest.approx(31, rel=1e-12), True)
    assert actual == [
        (*points[0], False),
        interpolated_row,
        (*points[1], False),
        (*points[2], False),
    ]


@pytest.mark.parametrize(
    ("max_missing", "hours"), [(None, range(25_003)), (1, [0, 1, 2, 25_002])]
)
def test_long_gaps_are_fully_interpolated_or_skipped(spark, max_missing, hours):
    points = [
        (1, at("2020-01-01") + timedelta(hours=hour), float(hour))
        for hour in (0, 2, 25_002)
    ]
    filled_df = fill_linear(
        make_series_df(spark, points),
        ["key"],
        "time",
        ["value"],
        Interval.of("1h"),
        max_missing,
    )
    assert [
        value for _, value in collect_sorted_tuples(filled_df, "time", "value")
    ] == pytest.approx(list(hours))
