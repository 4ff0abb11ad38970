"""Tests that compare model fits with NumPy reference solutions and evaluate predictions on holdout days."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dewline.catalog import QUERIES
from dewline.plans.models import (
    baseline,
    cycles,
    day_shapes,
    fleet_level,
    forecast,
    rain,
)
from dewline.schemas import TEMPERATURE
from dewline.sources.archive import load, load_usable
from dewline.statements import prepend_ctes
from dewline.storage.table import Table
from tests.building import (
    at,
    make_df,
    make_reading,
    collect_sorted_tuples,
    collect_tuples,
)
from tests.comparing import assert_same_rows, run_sql

READINGS_WITH_ROOMS = prepend_ctes("""-- uses: labelled_readings
    SELECT sensor_id, site_id, room_kind, measured_at, reading_date, hour(measured_at) AS hour, season,
           date_trunc('month', measured_at)::DATE AS month_start, temperature_celsius AS temperature
    FROM labelled_readings LEFT JOIN sensors USING (sensor_id)""")


@pytest.fixture(params=["awkward_archive", "large_archive"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def load_readings(data_dir: str) -> pd.DataFrame:
    return run_sql(data_dir, READINGS_WITH_ROOMS).to_pandas()


def approx_by_key(df, key_length: int) -> dict:
    return {
        row[:key_length]: pytest.approx(row[key_length:], rel=1e-7, abs=1e-7)
        for row in collect_tuples(df)
    }


def load_complete_days(data_dir: str) -> pd.DataFrame:
    return (
        load_readings(data_dir)
        .pivot_table("temperature", ["sensor_id", "reading_date"], "hour")
        .dropna()
    )


def compute_clipped_stats(values: np.ndarray) -> tuple:
    inliers, iterations = values, 0
    while not (
        is_inlier := abs(inliers - inliers.mean()) <= 3 * inliers.std() + 1e-9
    ).all():
        inliers = inliers[is_inlier]
        iterations = iterations + 1
    return (
        iterations,
        len(inliers),
        len(values) - len(inliers),
        inliers.min(),
        inliers.mean(),
        inliers.max(),
    )


def test_sigma_clipping_matches_numpy(spark, data_dir):
    groups = load_readings(data_dir).groupby(["sensor_id", "season"]).temperature
    actual = approx_by_key(QUERIES["clipped_sensor_baseline"](spark, data_dir), 2)
    assert {
        key: compute_clipped_stats(values.to_numpy()) for key, values in groups
    } == actual


def test_sigma_clipping_handles_groups_exceeding_max_values_in_row(spark):
    groups = {
        1: np.r_[np.linspace(19, 21, 60), 30, 300, 3_000],
        2: np.r_[[20.0] * 30, 90],
        3: np.arange(20.0),
    }
    rows = [
        make_reading(sensor_id, "2024-01-10", float(value))
        for sensor_id, values in groups.items()
        for value in values
    ]
    actual = approx_by_key(
        baseline.compute_clipped_baseline(
            make_df(spark, rows, "readings"), max_values_in_row=10
        ),
        2,
    )
    assert {
        (sensor_id, "Inverno"): compute_clipped_stats(values)
        for sensor_id, values in groups.items()
    } == actual


def test_fleet_levels_match_least_squares_solution(spark, data_dir):
    outdoor = load_readings(data_dir).query("room_kind == 'outdoor'")
    monthly_means = outdoor.groupby(
        ["month_start", "sensor_id"], as_index=False
    ).temperature.mean()
    months, sensors = (
        pd.get_dummies(monthly_means[name]).to_numpy(float)
        for name in ("month_start", "sensor_id")
    )
    zero_sum_constraint = np.r_[np.zeros(months.shape[1]), np.ones(sensors.shape[1])]
    solution = np.linalg.lstsq(
        np.vstack([np.c_[months, sensors], zero_sum_constraint]),
        np.r_[monthly_means.temperature, 0],
    )[0]
    by_month = zip(monthly_means.groupby("month_start").temperature, solution)
    expected = {
        (month,): (len(means), means.mean(), level)
        for (month, means), level in by_month
    }
    assert expected == approx_by_key(QUERIES["fleet_monthly_level"](spark, data_dir), 1)


def test_sensor_offsets_have_zero_mean_per_connected_component(spark):
    levels = {1: 5.0, 2: 7.0, 3: 11.0, 7: 25.0, 8: 24.0, 12: 3.0}
    fleet = [(-3, [1, 2]), (1, [2, 3]), (2, [3]), (10, [7, 8]), (-10, [8]), (0, [12])]
    rows = [
        make_reading(sensor_id, f"2024-{month:02}-10", levels[month] + offset)
        for sensor_id, (offset, months) in enumerate(fleet)
        for month in months
    ]
    sensors = make_df(
        spark,
        [(sensor_id, None, "outdoor", None) for sensor_id in range(len(fleet))],
        "sensors",
    )
    actual = fleet_level.monthly_levels(make_df(spark, rows, "readings"), sensors)
    assert dict(
        collect_tuples(actual, F.month("month_start"), "adjusted_level")
    ) == pytest.approx(levels)


def test_cycles_and_trend_match_least_squares_solution(spark, data_dir):
    expected = {}
    for sensor_id, rows in load_readings(data_dir).groupby("sensor_id"):
        days = (
            (rows.measured_at - pd.Timestamp("2023-01-01")) / pd.Timedelta(days=1)
        ).to_numpy()
        if (
            np.ptp(days) >= 365
            and rows.measured_at.dt.month.nunique() >= 6
            and rows.hour.nunique() >= 12
        ):
            harmonics = [
                trig_fn(2 * np.pi * days / period)
                for period in (365.25, 1)
                for trig_fn in (np.sin, np.cos)
            ]
            coeffs, (rss,), *_ = np.linalg.lstsq(
                np.column_stack([days**0, days / 365.25, *harmonics]), rows.temperature
            )
            amplitudes = np.hypot(*coeffs[2:4]), np.hypot(*coeffs[4:])
            expected[(sensor_id,)] = (
                len(rows),
                *coeffs[:2],
                *amplitudes,
                np.sqrt(rss / len(rows)),
            )
    assert expected == approx_by_key(QUERIES["seasonal_model_fit"](spark, data_dir), 1)


def test_cycle_fit_skips_sensor_with_constant_reporting_hour(spark):
    rows = [
        make_reading(1, at("2022-01-01T07:00") + timedelta(days=day), float(day % 9))
        for day in range(0, 800, 5)
    ]
    assert cycles.fit_cycles_and_trend(
        make_df(spark, rows, "readings"), min_hours=1
    ).isEmpty()


@pytest.mark.parametrize(
    "data_dir",
    ["awkward_archive", "tiny_archive", "small_archive", "large_archive"],
    indirect=True,
)
def test_clustering_converges_to_compact_clusters(spark, data_dir, tmp_path):
    centroid_table = Table(spark, str(tmp_path))
    assignments = (
        day_shapes.cluster_days(load_usable(spark, data_dir), centroid_table)
        .toArrow()
        .to_pandas()
    )
    assignments = assignments.set_index(["sensor_id", "reading_date"]).sort_index()
    days = load_complete_days(data_dir)
    assert assignments.index.equals(days.index)

    profiles = days.sub(days.mean(axis=1), axis=0)
    centroids = profiles.groupby(assignments.cluster_no).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.allclose(
        [centroid for _, centroid in collect_sorted_tuples(centroid_table.read())],
        centroids,
    )
    assert np.allclose(assignments.day_range, np.ptp(days.to_numpy(), axis=1))
    assert np.allclose(
        assignments.distance,
        distances[np.arange(len(assignments)), assignments.cluster_no],
    )
    assert (distances.argmin(axis=1) == assignments.cluster_no).mean() >= 0.98
    assert (assignments.distance**2).sum() <= 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize(
    ("slopes", "clusters"),
    [([1, 1, 1], 1), ([0, 1, 1, 2], 3), ([0] * 30 + [1, 2, 3], 4)],
)
def test_cluster_count_is_limited_by_distinct_profiles(
    spark, tmp_path, slopes, clusters
):
    rows = [
        make_reading(
            sensor_id,
            at("2024-01-10") + timedelta(hours=hour),
            0.1 * sensor_id + slope * hour,
        )
        for sensor_id, slope in enumerate(slopes)
        for hour in range(24)
    ]
    assignments = day_shapes.cluster_days(
        make_df(spark, rows, "readings"), Table(spark, str(tmp_path))
    )
    assert set(collect_tuples(assignments, "cluster_no", F.round("distance", 6))) == {
        (cluster_no, 0) for cluster_no in range(clusters)
    }


def test_forecasts_every_holdout_day_with_complete_previous_day(spark, data_dir):
    predictions = QUERIES["next_day_forecast"](spark, data_dir)
    means = load_complete_days(data_dir).mean(axis=1).to_dict()
    expected = {
        (sensor_id, day): (mean, means[sensor_id, day - timedelta(days=1)])
        for (sensor_id, day), mean in means.items()
        if day.year >= 2024 and (sensor_id, day - timedelta(days=1)) in means
    }
    assert expected == approx_by_key(predictions.drop("predicted_mean"), 2)
    assert np.isfinite(collect_tuples(predictions, "predicted_mean")).all()


@pytest.mark.parametrize("data_dir", ["small_archive", "large_archive"], indirect=True)
def test_forecast_outperforms_persistence_baseline(spark, data_dir):
    result = forecast.forecast_next_day(load_usable(spark, data_dir))
    actual, previous, predicted = np.array(
        [row[2:] for row in collect_tuples(result.predictions)]
    ).T
    assert result.error == pytest.approx(abs(predicted - actual).mean())
    assert (
        result.error
        < result.persistence_error
        == pytest.approx(abs(previous - actual).mean())
    )


def test_forecast_fits_on_twenty_training_days(spark):
    hours = [at("2023-12-11") + timedelta(hours=hour) for hour in range(24 * 24)]
    linear_trend_df = make_df(
        spark,
        [make_reading(1, time, hour / 24) for hour, time in enumerate(hours)],
        "readings",
    )
    result = forecast.forecast_next_day(linear_trend_df)
    assert (result.error, result.persistence_error) == pytest.approx((0, 1), abs=1e-6)


def test_fleet_levels_scale_to_thousands_of_months(spark):
    def compute_level(month: int) -> float:
        return 15 + 10 * np.sin(month)

    fleet = [
        (2.0, range(0, 3_000)),
        (-5.0, range(2_990, 5_000)),
        (3.0, range(0, 5_000, 7)),
    ]
    rows = [
        make_reading(
            sensor_id,
            f"{1700 + month // 12}-{month % 12 + 1:02}-10",
            compute_level(month) + offset,
        )
        for sensor_id, (offset, months) in enumerate(fleet)
        for month in months
    ]
    sensors = make_df(
        spark,
        [(sensor_id, None, "outdoor", None) for sensor_id in range(len(fleet))],
        "sensors",
    )
    actual = collect_sorted_tuples(
        fleet_level.monthly_levels(make_df(spark, rows, "readings"), sensors)
    )
    assert [row[-1] for row in actual] == pytest.approx(
        list(map(compute_level, range(5_000))), abs=1e-7
    )


def test_forecast_has_no_lookahead_leakage(spark, small_archive):
    readings = load_usable(spark, small_archive)
    before = forecast.forecast_next_day(readings).predictions.drop("actual_mean")
    dates = collect_sorted_tuples(before, "reading_date")
    (cutoff,) = dates[len(dates) // 2]
    perturbation = F.when(
        F.col("measured_at") >= at(cutoff.isoformat()),
        F.sin(F.unix_seconds("measured_at")) + 5,
    ).otherwise(0)
    after = forecast.forecast_next_day(
        readings.withColumn(TEMPERATURE, F.col(TEMPERATURE) + perturbation)
    ).predictions
    up_to_cutoff = F.col("reading_date") <= cutoff
    assert_same_rows(
        after.drop("actual_mean").where(up_to_cutoff), before.where(up_to_cutoff)
    )


def test_every_holdout_site_day_is_scored_and_joined_to_latest_label(spark, data_dir):
    predictions = QUERIES["rain_day_classifier"](spark, data_dir)
    site_days_sql = prepend_ctes("""-- uses: usable_readings
        SELECT site_id, reading_date, count(*) AS reading_count,
               (SELECT arg_max(rained, note_id) FROM rain_notes AS note
                WHERE note.site_id = sensors.site_id AND noted_on = reading_date) AS noted_rain
        FROM usable_readings JOIN sensors USING (sensor_id)
        WHERE room_kind = 'outdoor' AND site_id IS NOT NULL AND year(reading_date) >= 2024
        GROUP BY site_id, reading_date""")
    assert_same_rows(
        predictions.drop("rain_probability"), run_sql(data_dir, site_days_sql)
    )


@pytest.mark.parametrize("data_dir", ["small_archive", "large_archive"], indirect=True)
def test_rain_classifier_meets_auc_threshold_on_holdout_days(spark, data_dir):
    tables = [load(spark, data_dir, name) for name in ("sensors", "rain_notes")]
    result = rain.estimate_rain(load_usable(spark, data_dir), *tables)
    scored = collect_tuples(result.predictions, "noted_rain", "rain_probability")
    positives, negatives = (
        np.array([prob for actual, prob in scored if actual is label])
        for label in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert all(0 <= prob <= 1 for _, prob in scored)
    assert 0.75 <= auc == pytest.approx(result.area_under_roc, abs=0.005)


def test_holdout_labels_do_not_affect_predictions(spark, small_archive):
    readings = load_usable(spark, small_archive)
    sensors = load(spark, small_archive, "sensors")
    notes = load(spark, small_archive, "rain_notes")
    flipped_notes = notes.withColumn(
        "rained", F.col("rained") != (F.col("noted_on") >= date(2024, 1, 1))
    )
    before, after = (
        rain.estimate_rain(readings, sensors, labels).predictions
        for labels in (notes, flipped_notes)
    )
    assert_same_rows(after.drop("noted_rain"), before.drop("noted_rain"))


def test_rain_probability_defaults_to_half_without_labels(spark, awkward_archive):
    sensors = load(spark, awkward_archive, "sensors")
    notes = make_df(spark, [], "rain_notes")
    result = rain.estimate_rain(load_usable(spark, awkward_archive), sensors, notes)
    assert set(
        collect_tuples(result.predictions, "noted_rain", "rain_probability")
    ) == {(None, 0.5)}
    assert result.area_under_roc is None
