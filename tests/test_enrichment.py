"""Tests for binning, gauge bands, calendar arithmetic and sunrise/sunset calculations."""

import math
import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from dewline.functions.intervals import Interval
from dewline.functions.seasons import get_season, season_start
from dewline.functions.times import format_iso_timestamp
from dewline.functions.values import (
    dew_point,
    choose_bin_width,
    gauge_band,
    floor_to_bin,
)
from dewline.operators.enrich import enrich
from dewline.operators.solar import (
    DEFAULT_LOCATION,
    Location,
    with_day_night,
    with_day_night_at,
    with_sun_times,
)
from dewline.schemas import ENRICHED_TYPES
from tests.building import at, evaluate, make_df, make_reading, collect_tuples


def test_bins_round_down_and_are_null_outside_int_range(spark):
    values = [
        -0.3,
        21.5,
        -5.0,
        2**31 - 0.5,
        2.0**31,
        -(2.0**31),
        math.nan,
        math.inf,
        None,
    ]
    size_1_bins, size_5_bins = (
        evaluate(spark, "double", values, floor_to_bin(F.col("x"), size))
        for size in (1, 5)
    )
    assert size_1_bins == [-1, 21, -5, 2**31 - 1, None, -(2**31), None, None, None]
    assert size_5_bins == [-5, 20, -5, 2**31 - 3, 2**31 - 3, None, None, None, None]


@pytest.mark.parametrize("size", [0, -1, 2.5, True, "5"])
def test_rejects_invalid_bin_sizes(spark, size):
    with pytest.raises(ValueError, match="positive whole number"):
        enrich(make_df(spark, [], "readings"), size)


def test_gauge_bands_exclude_upper_bound_and_skip_35_to_40(spark):
    bands = {
        -0.1: None,
        0: "0-10",
        10: "10-20",
        34.9: "30-35",
        35: None,
        39.9: None,
        40: "40-100",
        100: None,
    }
    assert evaluate(spark, "double", bands, gauge_band(F.col("x"))) == list(
        bands.values()
    )


def test_dew_points_match_published_tables(spark):
    dew_points = evaluate(
        spark, "double", [50, 100, 0, 101], dew_point(F.lit(20.0), F.col("x"))
    )
    assert dew_points == [pytest.approx(9.3, abs=0.05), pytest.approx(20), None, None]


def test_assigns_season_to_every_date_in_leap_year(spark):
    seasons = {
        date(2023, 12, 21): "Inverno",
        date(2024, 3, 21): "Primavera",
        date(2024, 6, 21): "Estate",
    }
    seasons |= {date(2024, 9, 21): "Autunno", date(2024, 12, 21): "Inverno"}
    dates = [date(2024, 1, 1) + timedelta(days) for days in range(366)]
    start_dates = [max(start for start in seasons if start <= day) for day in dates]
    assert evaluate(spark, "date", dates, season_start(F.col("x"))) == start_dates
    assert evaluate(spark, "date", [*dates, None], get_season(F.col("x"))) == [
        *map(seasons.get, start_dates),
        "Inverno",
    ]


@pytest.mark.parametrize(
    ("width", "start"),
    [
        ("30m", "2024-02-29T23:30"),
        ("12h", "2024-02-29T12:00"),
        ("7d", "2024-02-26"),
        ("3mo", "2024-01-01"),
    ],
)
def test_buckets_are_aligned_in_utc(spark, width, start):
    assert evaluate(
        spark, "timestamp", [at("2024-02-29T23:59:59.9")], Interval.of(width).floor("x")
    ) == [at(start)]


def test_pre_epoch_timestamps_round_down(spark):
    timestamps = [at("1969-12-31T23:59:59.25")]
    assert evaluate(spark, "timestamp", timestamps, Interval.of("1h").floor("x")) == [
        at("1969-12-31T23:00")
    ]
    assert evaluate(spark, "timestamp", timestamps, format_iso_timestamp("x")) == [
        "1969-12-31T23:59:59.250000Z"
    ]


def test_subtracting_year_from_leap_day_clamps_to_feb_28(spark):
    actual = evaluate(
        spark,
        "timestamp",
        [at("2024-02-29T01:00:00.5")],
        Interval.of("1y").before(F.col("x")),
    )
    assert actual == [at("2023-02-28T01:00:00.5")]


def test_selects_smallest_sufficient_interval_and_bin_width():
    hour_us = 3_600_000_000
    assert [
        Interval.fitting(span).name
        for span in (0, 50 * hour_us, 50 * hour_us + 1, 10**17)
    ] == ["1s", "1h", "3h", "1y"]
    assert [choose_bin_width(span) for span in (0, 0.5, 50, 50.1, 250, 251)] == [
        1,
        0.01,
        1,
        2,
        5,
        10,
    ]
    assert choose_bin_width(3, whole=True) == 1


@pytest.mark.parametrize("length", ["", "0h", "-1d", "1.5h", "2 h", "3ms"])
def test_rejects_invalid_intervals(length):
    with pytest.raises(ValueError):
        Interval.of(length)


def test_enriched_rows_match_table_schema(spark):
    readings = make_df(
        spark,
        [
            make_reading(1, "2024-06-20T23:59:59.999", 20.9999999),
            make_reading(2, None, None),
        ],
        "readings",
    )
    enriched_df = enrich(readings)
    assert dict(enriched_df.dtypes) == ENRICHED_TYPES
    assert collect_tuples(enriched_df) == [
        (
            1,
            at("2024-06-20T23:59:59"),
            21.0,
            50.0,
            20,
            2024,
            6,
            20,
            "Primavera",
            "notte",
        ),
        (2, None, None, 50.0, None, None, None, None, "Inverno", "unknown"),
    ]


def compute_sun_times(spark, days, location=DEFAULT_LOCATION):
    dates = make_df(spark, [(day,) for day in days], "day date")
    return collect_tuples(
        with_sun_times(dates, "day", location), "sunrise_minute", "sunset_minute"
    )


def compute_day_night_labels(spark, times, location=DEFAULT_LOCATION):
    labelled_df = with_day_night(
        make_df(spark, [make_reading(1, time) for time in times], "readings"), location
    )
    return [label for (label,) in collect_tuples(labelled_df, "day_night")]


def test_sun_times_match_almanac_within_one_minute(spark):
    london = Location(51.5074, -0.1278)
    svalbard = Location(78.2, 15.6)
    solstices = [date(2024, 6, 21), date(2024, 12, 21)]
    summer, winter = compute_sun_times(spark, solstices, london)
    assert summer == pytest.approx((3 * 60 + 43, 20 * 60 + 21.5), abs=1)
    assert winter == pytest.approx((8 * 60 + 4, 15 * 60 + 53.5), abs=1)
    assert compute_sun_times(spark, solstices, svalbard) == [(None, None)] * 2


def test_day_night_boundaries_use_whole_second_precision(spark):
    ((sunrise, sunset),) = compute_sun_times(spark, [date(2024, 9, 10)])
    first = math.ceil(sunrise * 60)
    last = math.floor(sunset * 60)
    times = [
        at("2024-09-10") + timedelta(seconds=second)
        for second in (first - 0.001, first, last + 0.999, last + 1)
    ]
    assert compute_day_night_labels(spark, times) == [
        "notte",
        "giorno",
        "giorno",
        "notte",
    ]


def test_daylight_across_utc_midnight_and_polar_days(spark):
    times = ["2024-01-10T23:59", "2024-01-11T00:01", "2024-01-11T12:00"]
    assert compute_day_night_labels(spark, times, Location(-36.8, 174.8)) == [
        "giorno",
        "giorno",
        "notte",
    ]
    assert (
        compute_day_night_labels(spark, times, Location(78.2, 15.6)) == ["unknown"] * 3
    )


@pytest.mark.parametrize("place", [(37.5079, 15.083), (0, -180), (-65.1, 170), (90, 0)])
def test_day_night_fast_path_matches_full_calculation(spark, place):
    rng = random.Random(3)
    times = [
        at("0001-01-02") + timedelta(seconds=rng.randrange(9_997 * 365 * 86_400))
        for _ in range(30_000)
    ]
    readings = make_df(spark, [make_reading(1, time) for time in times], "readings")
    expected = collect_tuples(
        with_day_night_at(readings, *map(F.lit, place)), "day_night"
    )
    assert compute_day_night_labels(spark, times, Location(*place)) == [
        label for (label,) in expected
    ]


def test_rejects_out_of_range_coordinates():
    with pytest.raises(ValueError):
        Location(91, 0)
