"""Test that streaming views produce the same tables regardless of batching, input order and interruptions."""

import logging
import random
from pathlib import Path

import pytest

from dewline.sources.archive import split_into_segments, load
from dewline.storage.table import Table
from dewline.streaming import views
from tests.building import (
    FileStreamSource,
    at,
    make_df,
    make_message,
    make_reading,
    collect_sorted_tuples,
    collect_tuples,
)
from tests.comparing import physical_plan


def test_batch_time_range_filter_prunes_stored_readings_and_is_pushed_down(
    spark, awkward_archive
):
    batch = make_df(
        spark,
        [make_reading(1, time) for time in ("2023-05-02", "2023-05-03", "2024-05-01")],
        "readings",
    )
    time_filter = views._build_time_range_filter(batch, "month")
    stored = make_df(
        spark, [make_reading(n, f"2023-05-0{n}") for n in range(1, 5)], "readings"
    )
    assert collect_sorted_tuples(stored.filter(time_filter), "sensor_id") == [
        (2,),
        (3,),
    ]
    plan = physical_plan(load(spark, awkward_archive, "readings").filter(time_filter))
    assert (
        "Or(And(GreaterThanOrEqual(measured_at" in plan.partition("PushedFilters: ")[2]
    )


def test_table_with_small_files_is_streamed_in_place(spark, tmp_path):
    source = FileStreamSource(
        spark, tmp_path / "topic_messages.parquet", "topic_messages"
    )
    source.deliver(
        [make_message(0), make_message(1)],
        *[[make_message(number)] for number in range(2, 7)],
    )
    assert split_into_segments(spark, str(tmp_path), "topic_messages", 5) == (
        source.path,
        2,
    )
    assert split_into_segments(spark, str(tmp_path), "topic_messages", 1)[1] == 1
