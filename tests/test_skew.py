"""Test that hot keys (sensors, hours and timestamps) are distributed across tasks without changing results."""

import re

import pytest
from pyspark.sql import functions as F

from dewline.catalog import QUERIES
from dewline.operators import joins, metrics, running_counts
from dewline.operators.blocks import BLOCK, TimeBlocks
from dewline.plans.dashboard.panels import trend
from dewline.plans.quality.feeds import arrivals
from dewline.plans.quality.sensors import resample_hourly, find_suspect_readings
from dewline.schemas import SENSOR, TIME
from dewline.sources.archive import load_usable
from dewline.statements import get_statement
from tests.building import make_df, collect_sorted_tuples, collect_tuples
from tests.comparing import assert_same_rows, physical_plan, run_sql

ROW_COUNT = 60_000


def max_key_fraction(df, *keys) -> float:
    return df.groupBy(*keys).count().agg(F.max("count") / F.sum("count")).first()[0]


def make_skewed_readings(spark, micros_expr: str):
    """Build readings where sensor 0 has a third of the rows, timestamped by `micros_expr` (SQL, epoch microseconds)."""
    return spark.range(ROW_COUNT, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS sensor_id",
        f"timestamp_micros(if(id % 3 = 0, {micros_expr}, id * 1000000000)) AS measured_at",
        "20D AS temperature_celsius",
        "50D AS relative_humidity",
        "timestamp_micros(0) AS ingested_at",
    )


@pytest.fixture
def without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def without_coalescing(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize(
    "time", ["id * 1000000000", "id"], ids=["over two years", "within a second"]
)
def test_hot_sensor_is_split_into_small_blocks(spark, time):
    readings = make_skewed_readings(spark, time)
    blocks = TimeBlocks.balancing(readings)
    timelines = blocks.timelines(readings)
    assert not blocks.crowded
    assert physical_plan(timelines).count("Exchange") == 1
    assert max_key_fraction(timelines, SENSOR, BLOCK) < 0.06


def test_sort_partitions_scale_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(
        "dewline.operators.blocks._ROWS_PER_TASK", ROW_COUNT // 20, raising=False
    )
    readings = make_skewed_readings(spark, "id * 1000000000")
    partition_ids = (
        TimeBlocks.balancing(readings)
        .timelines(readings)
        .select(F.spark_partition_id())
    )
    assert partition_ids.distinct().count() == 20


def test_duplicate_readings_are_preaggregated_before_shuffle(spark):
    readings = make_skewed_readings(spark, "5")
    blocks = TimeBlocks.balancing(readings)
    plan = physical_plan(blocks.timelines(readings))
    assert blocks.crowded
    assert plan.rindex("Exchange") < plan.index("partial_max")


@pytest.mark.parametrize("times_per_block", [1, 37])
@pytest.mark.parametrize(
    "name",
    [
        "suspect_readings",
        "excess_humidity_episodes",
        "room_limit_compliance",
        "indoor_outdoor_difference",
    ],
)
def test_results_do_not_depend_on_block_boundaries(
    spark, awkward_archive, monkeypatch, name, times_per_block
):
    timestamps = (
        load_usable(spark, awkward_archive)
        .select(F.unix_micros(TIME).cast("double"))
        .distinct()
    )
    boundaries = tuple(timestamp for (timestamp,) in collect_sorted_tuples(timestamps))[
        ::times_per_block
    ]
    monkeypatch.setattr(
        TimeBlocks, "balancing", lambda readings: TimeBlocks(boundaries, crowded=False)
    )
    assert_same_rows(
        QUERIES[name](spark, awkward_archive),
        run_sql(awkward_archive, get_statement(name)),
    )


def test_median_of_unique_values_is_exact_and_uses_distributed_sort(spark):
    values = spark.range(ROW_COUNT).selectExpr(
        "0 AS key", f"20 + id / {ROW_COUNT} AS _value", "1L AS _count"
    )
    cumulative_df = running_counts.in_ranges(values, ["key"])
    assert (
        max(
            max_key_fraction(cumulative_df, "_range"),
            max_key_fraction(cumulative_df, "_lane"),
        )
        < 0.01
    )
    ((median,),) = collect_tuples(
        metrics.aggregate(
            values.selectExpr("_value AS x"), [], median=metrics.median("x")
        )
    )
    assert median == pytest.approx(20 + (ROW_COUNT - 1) / 2 / ROW_COUNT, abs=1e-12)


@pytest.mark.parametrize(
    ("time", "combined_first"), [("id * 1000000000", False), ("5", True)]
)
def test_hourly_resampling_preaggregates_only_when_skewed(spark, time, combined_first):
    plan = physical_plan(resample_hourly(make_skewed_readings(spark, time)))
    assert (plan.rindex("HashAggregate") > plan.rindex("Exchange")) == combined_first


def get_shuffle_partition_counts(df) -> list[int]:
    """Return the partition count of each hash shuffle, in reverse execution order."""
    return [
        int(count)
        for count in re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\), ", physical_plan(df)
        )
    ]


def test_hourly_resampling_partitions_scale_with_row_count(spark, monkeypatch):
    monkeypatch.setattr("dewline.operators.blocks._ROWS_PER_TASK", ROW_COUNT // 20)
    assert get_shuffle_partition_counts(
        resample_hourly(make_skewed_readings(spark, "id * 1000000000"))
    ) == [20, 20]
    assert get_shuffle_partition_counts(
        resample_hourly(make_skewed_readings(spark, "5"))
    )[:2] == [20, 20]


def test_block_boundary_shuffle_partitions_scale_with_row_count(spark, monkeypatch):
    monkeypatch.setattr("dewline.operators.blocks._ROWS_PER_TASK", ROW_COUNT // 20)
    assert get_shuffle_partition_counts(
        find_suspect_readings(make_skewed_readings(spark, "id * 1000000000"))
    ) == [20, 20]
    assert get_shuffle_partition_counts(
        find_suspect_readings(make_skewed_readings(spark, "5"))
    )[:2] == [20, 20]


def test_size_estimate_includes_string_bytes(spark):
    lookup_df = make_df(spark, [(1, "é" * 1_000), (2, None)], "key bigint, note string")
    assert 2_000 < joins.size_in_bytes(lookup_df) < 2_100


@pytest.mark.usefixtures("without_broadcast", "without_coalescing")
def test_large_lookup_join_distributes_identical_hot_rows_across_partitions(spark):
    lookup_df = spark.range(5_000).selectExpr("id AS sensor_id", "id * 2 AS site_id")
    joined = joins.lookup_join(make_skewed_readings(spark, "5"), lookup_df, SENSOR)
    assert (
        max_key_fraction(joined.select(F.spark_partition_id().alias("task")), "task")
        < 0.25
    )
    assert collect_tuples(
        joined.agg(F.count("*"), F.count_if(F.expr("site_id = sensor_id * 2")))
    ) == [(ROW_COUNT, ROW_COUNT)]


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize(
    "name",
    [
        "site_day_night",
        "excess_humidity_episodes",
        "indoor_outdoor_difference",
    ],
)
def test_results_do_not_depend_on_broadcast_joins(spark, awkward_archive, name):
    assert_same_rows(
        QUERIES[name](spark, awkward_archive),
        run_sql(awkward_archive, get_statement(name)),
    )


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (arrivals, {"median_lag": 1e7 + (ROW_COUNT - 1) / 2e6}),
        (trend, {"median_temperature": 15 + (ROW_COUNT - 1) / 2e4}),
    ],
    ids=["a day of backfilling", "an hour of the fleet"],
)
def test_reports_use_distributed_sort_for_high_cardinality_values(
    spark, monkeypatch, report, expected
):
    captured_dfs = []
    in_ranges = running_counts.in_ranges
    monkeypatch.setattr(running_counts, "in_one_task", None)
    monkeypatch.setattr(
        running_counts,
        "in_ranges",
        lambda *args: captured_dfs.append(in_ranges(*args)) or captured_dfs[-1],
    )
    readings = spark.range(ROW_COUNT).selectExpr(
        "id AS sensor_id",
        "timestamp_micros(0) AS measured_at",
        "15 + id / 1e4 AS temperature_celsius",
        "50 + id / 1e4 AS relative_humidity",
        "timestamp_micros(10000000000000 + id) AS ingested_at",
        "'notte' AS day_night",
    )
    assert collect_tuples(report(readings), *expected) == [
        pytest.approx(tuple(expected.values()), rel=1e-14)
    ]
    assert max_key_fraction(captured_dfs[0], "_slot", "_range") < 0.05
