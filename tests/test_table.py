"""Test that table writes are atomic and idempotent."""

import shutil
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from dewline.storage.files import Files
from dewline.storage.retry import RetryPolicy
from dewline.storage.table import ConcurrentWriteError, Table, partition_by_period
from tests.building import make_df, collect_sorted_tuples

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, pairs, "day date, value int")


@pytest.fixture
def monthly(spark, tmp_path):
    """Return a factory that reopens the same month-partitioned table on each call, simulating separate job runs."""
    return lambda **settings: Table(
        spark, str(tmp_path / "table"), partition_by_period(F.col("day")), **settings
    )


def values(table: Table) -> list[int]:
    return [value for (value,) in collect_sorted_tuples(table.read(), "value")]


def together(stored, changes):
    return stored.unionByName(changes)


def test_append_is_idempotent_per_load(spark, monthly, rows):
    assert monthly().append(rows((JANUARY, 1), (None, 2)), "first")
    assert not monthly().append(rows((JANUARY, 1), (None, 2)), "first")
    assert monthly().append(rows((JANUARY, 1)), "second")
    assert collect_sorted_tuples(Table.open(spark, monthly().path).read()) == [
        (None, 2),
        (JANUARY, 1),
        (JANUARY, 1),
    ]


def test_failed_write_is_rolled_back(spark, monthly, rows):
    table = monthly()
    table.append(rows((JANUARY, 1)), "first")
    failing_col = (
        F.when(F.col("id") == 99, F.raise_error("broken on purpose"))
        .otherwise(F.col("id"))
        .cast("int")
    )
    with pytest.raises(Exception, match="broken on purpose"):
        table.replace(
            spark.range(100).select(
                F.lit(JANUARY).alias("day"), failing_col.alias("value")
            )
        )
    assert values(table) == [1]
    assert not list(Path(table.path).glob("_draft*"))


def test_job_killed_before_commit_can_be_rerun(monthly, rows, monkeypatch):
    def simulate_crash(*_):
        raise SystemExit

    monthly().append(rows((JANUARY, 1)), "first")
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Files, "rename", simulate_crash)
        monthly().merge(rows((JANUARY, 2)), "second", together)
    assert values(monthly()) == [1]
    assert monthly().merge(rows((JANUARY, 2)), "second", together)
    assert not monthly().merge(rows((JANUARY, 2)), "second", together)
    assert values(monthly()) == [1, 2]


def test_merge_rewrites_only_affected_partitions_and_can_empty_them(monthly, rows):
    table = monthly()
    table.append(rows((JANUARY, 1), (FEBRUARY, 2), (None, 3)), "first")
    table.merge(rows((None, 4)), "second", together)
    assert collect_sorted_tuples(table.read_load("second"), "value") == [(3,), (4,)]
    table.merge(
        rows((FEBRUARY, 2)), "third", lambda stored, changes: stored.subtract(changes)
    )
    assert values(table) == [1, 3, 4]


def test_merge_rejects_writes_to_unread_partitions(monthly, rows):
    table = monthly()
    table.append(rows((JANUARY, 1), (FEBRUARY, 2)), "first")
    with pytest.raises(ValueError, match="had not read"):
        table.merge(
            rows((JANUARY, 3)),
            "second",
            lambda stored, changes: changes.withColumn("day", F.lit(FEBRUARY)),
        )
    assert values(table) == [1, 2]


def test_merge_detects_concurrent_write(monthly, rows):
    def merge_with_concurrent_append(stored, changes):
        monthly().append(rows((JANUARY, 9)), "intruder")
        return together(stored, changes)

    monthly().append(rows((JANUARY, 1)), "first")
    with pytest.raises(ConcurrentWriteError):
        monthly().merge(rows((JANUARY, 2)), "second", merge_with_concurrent_append)
    assert values(monthly()) == [1, 9]


def test_compaction_preserves_concurrent_stream_appends(
    spark, monthly, rows, monkeypatch
):
    stream_table = monthly()
    stream_table.append(rows((FEBRUARY, 0), (JANUARY, 1)), "backfill")
    for batch in (2, 3, 4):
        stream_table.append(rows((JANUARY, batch)), f"stream@{batch}")

    maintenance_table = Table.open(spark, stream_table.path)
    original_rename = maintenance_table.files.rename

    def rename_after_concurrent_append(source, target):
        stream_table.append(rows((JANUARY, 5)), "stream@5")
        original_rename(source, target)

    monkeypatch.setattr(
        maintenance_table.files, "rename", rename_after_concurrent_append
    )
    assert maintenance_table.compact() == 1
    for folder in maintenance_table.superseded_folders():
        shutil.rmtree(folder)
    assert values(stream_table) == [0, 1, 2, 3, 4, 5]
    assert len(stream_table.read().inputFiles()) == 3
    assert [commit.load for commit in stream_table.commits()] == [
        "backfill",
        "compaction",
        "stream@5",
    ]


def test_replay_of_last_stream_batch_is_skipped_after_compaction(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path))
    for batch in (0, 1):
        table.append(rows((JANUARY, batch)), f"stream@{batch}")
    assert (table.compact(), table.compact(min_parts=1)) == (1, 0)
    for folder in table.superseded_folders():
        shutil.rmtree(folder)
    assert not table.append(rows((JANUARY, 1)), "stream@1")
    assert values(table) == [0, 1]


def test_long_running_job_removes_only_its_own_superseded_commits(monthly, rows):
    monthly().replace(rows((JANUARY, 0)))
    (earlier_file,) = monthly().read().inputFiles()
    table = monthly(retention=timedelta(0))
    for batch in range(1, 6):
        table.merge(rows((JANUARY, batch)), f"stream@{batch}", together)
    assert values(table) == [0, 1, 2, 3, 4, 5]
    assert [commit.load for commit in table.commits()] == [
        "all",
        "stream@4",
        "stream@5",
    ]
    assert table.files.exists(earlier_file)


def test_append_skips_commit_listing_unless_another_writer_committed(
    monthly, rows, monkeypatch
):
    table, glob_calls = monthly(), []
    table.append(rows((JANUARY, 0)), "stream@0")
    original_glob = table.files.glob
    monkeypatch.setattr(
        table.files,
        "glob",
        lambda pattern: glob_calls.append(pattern) or original_glob(pattern),
    )
    assert table.append(rows((JANUARY, 1)), "stream@1") and not table.append(
        rows((JANUARY, 1)), "stream@1"
    )
    assert (table.properties(), glob_calls) == ({}, [])

    monthly().append(rows((JANUARY, 2)), "other")
    assert not table.append(rows((JANUARY, 2)), "other") and table.append(
        rows((JANUARY, 3)), "stream@2"
    )
    assert len(glob_calls) == 1 and values(table) == [0, 1, 2, 3]


def test_full_table_merge_skips_listing_unless_another_writer_committed(
    spark, tmp_path, rows, monkeypatch
):
    table = Table(spark, str(tmp_path))
    glob_calls = []
    table.merge(rows((JANUARY, 0)), "stream@0", together)
    original_glob = table.files.glob
    monkeypatch.setattr(
        table.files,
        "glob",
        lambda pattern: glob_calls.append(pattern) or original_glob(pattern),
    )
    assert table.merge(rows((JANUARY, 1)), "stream@1", together)
    assert not table.merge(rows((JANUARY, 1)), "stream@1", together)
    assert (values(table), glob_calls) == ([0, 1], [])

    Table(spark, table.path).append(rows((JANUARY, 2)), "other")
    table.merge(rows((JANUARY, 3)), "stream@2", together)
    assert values(table) == [0, 1, 2, 3]


def test_stream_appends_trigger_auto_compaction(monthly, rows, monkeypatch):
    monkeypatch.setattr("dewline.storage.table.COMPACTION_BATCHES", 4)
    table = monthly()
    for batch in range(5):
        table.append(rows((JANUARY, batch)), f"stream@{batch}")
    table.remove_own_superseded()
    assert values(table) == [0, 1, 2, 3, 4]
    assert len(list(Path(table.path).glob("commit=*/*/part-*"))) == 2


def test_auto_compaction_rewrites_large_partition_only_after_it_doubles(
    spark, monthly, rows, monkeypatch
):
    monkeypatch.setattr("dewline.storage.table.COMPACTION_BATCHES", 4)
    table = monthly()
    large_df = spark.range(20_000).select(
        F.lit(JANUARY).alias("day"), F.hash("id").alias("value")
    )
    table.append(large_df, "backfill")
    for batch in range(6):
        table.append(rows((JANUARY, batch), (FEBRUARY, batch)), f"stream@{batch}")
    assert collect_sorted_tuples(table.read_load("compaction")) == [
        (FEBRUARY, batch) for batch in range(4)
    ]
    for batch in (6, 7):
        table.append(large_df, f"stream@{batch}")
    assert table.read().count() == 60_012
    assert len(table.read(table.partitions_of(large_df)).inputFiles()) == 1


def test_compaction_honours_target_file_size_and_is_crash_safe(
    spark, monthly, monkeypatch
):
    def simulate_crash(*_):
        raise SystemExit

    table = monthly()
    large_df = spark.range(20_000).select(
        F.lit(None).cast("date").alias("day"), F.hash("id").alias("value")
    )
    for batch in range(4):
        table.append(large_df, f"stream@{batch}")
    part_bytes = max(
        path.stat().st_size for path in Path(table.path).glob("commit=*/*/part-*")
    )
    assert table.compact(file_bytes=part_bytes) == 0
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Files, "rename", simulate_crash)
        table.compact()
    assert table.read().count() == 80_000
    assert table.compact(file_bytes=3 * part_bytes) == 1
    assert table.read().count() == 80_000 and len(table.read().inputFiles()) == 2


def test_file_listing_tasks_are_capped_at_default_parallelism(spark, monthly, rows):
    sc, table = spark.sparkContext, monthly()
    years = range(1900, 1940 + sc.defaultParallelism)
    table.append(rows(*[(date(year, 1, 1), year) for year in years]), "first")
    tracker = sc.statusTracker()
    table.read()
    (stage_id,) = tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds
    assert tracker.getStageInfo(stage_id).numTasks == sc.defaultParallelism
    assert values(table) == list(years)


def test_rejects_invalid_schema_partitioning_load_name_or_path(spark, monthly, rows):
    monthly().create(rows().schema)
    assert values(monthly()) == []
    with pytest.raises(ValueError, match="holds"):
        monthly().append(rows().drop("value"), "narrower")
    with pytest.raises(ValueError, match="partitioned"):
        Table(spark, monthly().path).append(rows(), "flat")
    with pytest.raises(ValueError, match="name"):
        monthly().append(rows(), "../outside")
    with pytest.raises(ValueError, match="pattern"):
        Table(spark, monthly().path + "[1]")
    with pytest.raises(FileNotFoundError):
        Table.open(spark, monthly().path + "-missing")


def make_flaky_write(*errors):
    """Return a write function that raises each of the given errors in turn, then succeeds."""
    remaining_errors = list(errors)

    def write():
        if remaining_errors:
            raise remaining_errors.pop(0)
        return "stored"

    return write


def test_failed_write_is_retried_after_two_seconds(monkeypatch):
    delays = []
    monkeypatch.setattr("dewline.storage.retry.sleep", delays.append)
    assert RetryPolicy().run(make_flaky_write(OSError(), OSError())) == "stored"
    assert delays == [2, 2]


def test_retry_raises_on_exhausted_attempts_non_retryable_errors_and_interrupts():
    with pytest.raises(OSError):
        RetryPolicy(attempts=2, delay_seconds=0).run(
            make_flaky_write(OSError(), OSError())
        )
    with pytest.raises(AnalysisException):
        RetryPolicy(delay_seconds=0).run(
            make_flaky_write(AnalysisException("no such column"))
        )
    with pytest.raises(OSError):
        RetryPolicy(delay_seconds=0).run(
            make_flaky_write(OSError("java.lang.InterruptedException"))
        )
