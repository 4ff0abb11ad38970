"""Tests for dashboard filters, panel settings and panel refresh."""

from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from dewline.operators.enrich import with_labels
from dewline.operators.filters import ReadingFilter
from dewline.plans.dashboard import panels, refresh
from tests.building import (
    at,
    make_df,
    make_reading,
    collect_sorted_tuples,
    collect_tuples,
)

TIMES = [
    "2023-02-28T12:00",
    "2023-07-01T12:00",
    "2024-02-28T23:59:59.9",
    "2024-02-29",
    "2024-02-29T12:00",
]


def test_relative_range_ends_at_latest_reading_even_if_future_dated(spark):
    rows = [
        make_reading(hours, datetime.now(UTC) + timedelta(hours=hours))
        for hours in (-500, -100, 0, 30)
    ]
    filtered_df = ReadingFilter(last="7d").apply(
        with_labels(make_df(spark, rows, "readings"))
    )
    assert collect_sorted_tuples(filtered_df, "sensor_id") == [(-100,), (0,), (30,)]


@pytest.mark.parametrize(
    "settings", [{"last": "lately"}, {"seasons": ("Winter",)}, {"day_night": "dusk"}]
)
def test_rejects_invalid_filter_settings(settings):
    with pytest.raises(ValueError):
        ReadingFilter(**settings)
