"""Test reports that compare sensors within a site, using hand-calculated expected values."""

import math
from datetime import date, timedelta

import pytest

from dewline.plans.quality import peers
from dewline.plans.rooms.outdoors import assess_ventilation
from tests.building import (
    at,
    make_df,
    make_reading,
    collect_sorted_tuples,
    collect_tuples,
)


def weather(hour: int) -> float:
    return 10 + 8 * math.sin(hour / 4)


def test_drift_detection_flags_drifting_sensor_and_ignores_spike(spark):
    def simulate_temperature(sensor: int, month: int, hour: int) -> float:
        drift = 1.5 * (month - 1) if sensor in (3, 5) else 0
        return weather(hour) + drift + (900 if (sensor, hour) == (1, 5) else 0)

    rows = [
        make_reading(
            sensor,
            at(f"2024-0{month}-01") + timedelta(hours=hour),
            simulate_temperature(sensor, month, hour),
        )
        for sensor in range(1, 6)
        for month in (1, 2)
        for hour in range(48)
    ]
    sensors = make_df(
        spark,
        [(sensor, sensor // 4, "outdoor", None) for sensor in range(1, 6)],
        "sensors",
    )
    report = peers.detect_drift(make_df(spark, rows, "readings"), sensors)

    assert collect_tuples(
        report.filter("needs_recalibration"), "sensor_id", "month_start"
    ) == [(3, date(2024, 2, 1))]
    february = collect_sorted_tuples(
        report.filter("month(month_start) = 2"),
        "sensor_id",
        "peer_count",
        "temperature_bias",
    )
    assert february == [
        pytest.approx(row)
        for row in [(1, 2, 0), (2, 2, 0), (3, 2, 1.5), (4, 1, -0.75), (5, 1, 0.75)]
    ]


def test_missing_hours_are_imputed_from_best_available_peer(spark):
    def make_series(sensor: int, hours: range, temperature_fn) -> list[tuple]:
        return [
            make_reading(
                sensor, at("2024-01-01") + timedelta(hours=hour), temperature_fn(hour)
            )
            for hour in hours
        ]

    incomplete = make_series(1, range(5, 60), lambda hour: 2 * weather(hour) + 1)
    exact = make_series(3, range(61), weather)
    noisy = make_series(2, range(62), lambda hour: weather(hour) + hour % 2)
    constant = make_series(4, range(70), lambda _: 20.0)
    other_site = make_series(9, range(70), weather)
    sensors = make_df(
        spark,
        [(sensor, sensor // 9, None, None) for sensor in (1, 2, 3, 4, 9)],
        "sensors",
    )
    estimates = peers.impute_from_peers(
        make_df(spark, incomplete + exact + noisy + constant + other_site, "readings"),
        sensors,
    )

    first, second = collect_sorted_tuples(estimates.filter("sensor_id = 1"))
    assert first[1:] == (
        at("2024-01-03T12:00"),
        3,
        55,
        pytest.approx(1),
        pytest.approx(2 * weather(60) + 1),
    )
    assert second[1:3] == (at("2024-01-03T13:00"), 2)


def test_ventilation_dries_room_only_when_outdoor_dew_point_is_lower(spark):
    # The indoor dew point is a constant 12.0 degrees. Outdoors, it equals the temperature at 100% humidity and is 6.2
    # at 25 degrees and 30%. Ventilation thus dries in the first and last hours; condensation can occur in the first two.
    outdoor_conditions = [
        (5.0, 100.0),
        (11.0, 100.0),
        (15.0, 100.0),
        (13.0, 100.0),
        (25.0, 30.0),
    ]
    rows = [make_reading(1, f"2024-01-10T0{hour}:00", 20.0, 60.0) for hour in range(5)]
    rows += [
        make_reading(2, f"2024-01-10T0{hour}:00", *values)
        for hour, values in enumerate(outdoor_conditions)
    ]
    sensors = make_df(spark, [(1, 1, "home", None), (2, 1, "outdoor", None)], "sensors")
    assessment = collect_tuples(
        assess_ventilation(make_df(spark, rows, "readings"), sensors)
    )
    assert assessment == [(1, "Inverno", 5, pytest.approx(12.0, abs=0.01), 0.4, 0.4)]
