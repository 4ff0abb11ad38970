"""Test that batch write jobs are idempotent and safe to interrupt. All credentials and URLs are fake."""

import io
import json
import math
import urllib.error

import pytest

from dewline.catalog import QUERIES
from dewline.plans.archive import daily_summary, upkeep
from dewline.plans.ingest import reload
from dewline.sources.archive import load
from dewline.statements import get_statement
from dewline.storage.files import Files
from dewline.storage.retry import RetryPolicy
from dewline.storage.search_index import ElasticsearchIndex, FolderIndex
from dewline.storage.table import Table
from tests.building import (
    at,
    make_df,
    make_reading,
    collect_sorted_tuples,
    collect_tuples,
    write_file,
)
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture
def next_write_fails(monkeypatch):
    """Return a callable that makes the next write to any table fail at commit."""
    original_rename = Files.rename

    def fail_once(files, source, target):
        if "/commit=" in target:
            monkeypatch.undo()
            raise OSError("failed on purpose")
        original_rename(files, source, target)

    return lambda: monkeypatch.setattr(Files, "rename", fail_once)


def test_load_recomputes_only_affected_sensor_days(spark):
    earlier_rows = [
        make_reading(sensor, f"2023-05-0{day}")
        for sensor in range(50)
        for day in (1, 2)
    ]
    readings = make_df(
        spark,
        [*earlier_rows, make_reading(7, "2023-05-01T12:00", arrived=at("2024-01-01"))],
        "readings",
    )
    first_load, _ = daily_summary.find_pending_loads(readings, "1y")
    (late_load,) = daily_summary.find_pending_loads(
        readings, "1y", done={first_load.name}
    )
    assert collect_tuples(
        daily_summary.get_affected_day_readings(readings, late_load), "sensor_id"
    ) == [(7,), (7,)]


def test_history_reload_upserts_without_duplicates(spark, tmp_path, next_write_fails):
    archive = reload.keyed_archive(spark, str(tmp_path))
    existing_rows = [make_reading(1, f"2024-01-10T18:2{minute}") for minute in range(3)]
    reload.merge_readings(archive, make_df(spark, existing_rows, "readings"), "archive")
    csv_lines = [
        "2024-01-10 19:21,20,50",
        "2024-01-10 19:22,99,50",
        "2024-01-10 19:22,20,51",
        "2024-02-10 19:23,5,50",
    ]
    history_df = make_df(
        spark,
        [
            (i, 1, "log.csv", at("2024-03-01"), i, line)
            for i, line in enumerate(csv_lines)
        ],
        "history_lines",
    )

    next_write_fails()
    with pytest.raises(OSError):
        reload.merge_history(archive, history_df, "march")
    assert reload.merge_history(archive, history_df, "march")
    assert not reload.merge_history(archive, history_df, "march")
    merged = collect_sorted_tuples(reload.get_merge_outcomes(archive, "march"))
    expected = [
        (20, 50, "untouched"),
        (20, 50, "confirmed"),
        (20, 51, "updated"),
        (5, 50, "inserted"),
    ]
    assert [row[2:] for row in merged] == expected

    assert reload.merge_history(archive, history_df, "march-again")
    assert [row[:4] for row in collect_sorted_tuples(archive.read())] == [
        row[:4] for row in merged
    ]


def test_deduplication_accounts_for_every_row(spark, awkward_archive, tmp_path):
    readings = load(spark, awkward_archive, "readings")
    clean, quarantine = (
        Table(spark, str(tmp_path / name)) for name in ("clean", "unusable")
    )
    upkeep.deduplicate(readings, clean, quarantine)
    assert (
        sum(copies for (copies,) in collect_tuples(clean.read(), "copies"))
        + quarantine.read().count()
        == readings.count()
    )


def test_daily_summary_applies_pending_loads_incrementally(
    spark, awkward_archive, tmp_path
):
    readings = load(spark, awkward_archive, "readings")
    table = daily_summary.summary_table(spark, str(tmp_path))
    assert (
        len(
            daily_summary.apply_pending_loads(
                table, readings.filter("ingested_at < '2024-06-19 12:00:00Z'"), "4y"
            )
        )
        == 3
    )
    assert len(daily_summary.apply_pending_loads(table, readings, "4y")) == 1
    assert daily_summary.apply_pending_loads(table, readings, "4y") == []
    assert_same_rows(
        table.read(), run_sql(awkward_archive, get_statement("daily_summary_upsert"))
    )


def test_exported_documents_contain_enriched_readings(spark, awkward_archive):
    exported = QUERIES["index_documents_export"](spark, awkward_archive)
    assert_same_rows(
        exported.drop("document"),
        run_sql(awkward_archive, get_statement("indexed_members")),
    )


def test_export_retries_and_quarantines_unindexable_rows(
    spark, tmp_path, next_write_fails
):
    write_file(tmp_path / "index/_mapping.json", '{"tuned": "by hand"}')
    index = FolderIndex(spark, str(tmp_path / "index"))
    quarantine = Table(spark, str(tmp_path / "aside"))
    readings = [
        make_reading(1, "2024-01-10T11:00:00.9", 21.5),
        make_reading(2, None, math.nan),
        make_reading(3, None, humidity=None),
    ]

    next_write_fails()
    retry = RetryPolicy(delay_seconds=0)
    assert (
        upkeep.export_documents(
            make_df(spark, readings, "readings"), index, quarantine, "all", retry=retry
        )
        == 2
    )
    assert (tmp_path / "index/_mapping.json").read_text() == '{"tuned": "by hand"}'
    ((document,),) = collect_tuples(index.read(), "document")
    assert json.loads(document) == {
        "sensor_id": 1,
        "Timestamp": "2024-01-10 11:00:00",
        "Temperature_Celsius": 21.5,
        "Relative_Humidity": 50,
        "temp_bin": 21,
        "year": 2024,
        "month": 1,
        "day": 10,
        "season": "Inverno",
        "day_night": "giorno",
    }


def test_search_index_is_created_only_if_missing(monkeypatch):
    put_bodies = []

    def fake_urlopen(request, timeout):
        if request.method == "PUT":
            put_bodies.append(json.loads(request.data))
        elif not put_bodies:
            raise urllib.error.HTTPError(
                request.full_url, 404, "missing", {}, io.BytesIO()
            )
        return io.BytesIO(json.dumps({"readings": put_bodies[0]}).encode())

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    index = ElasticsearchIndex(
        "readings", "http://search.example:9200", "writer", "made-up"
    )
    index.prepare(1)
    index.prepare(1)
    with pytest.raises(ValueError, match="bin size 1"):
        index.prepare(5)
    (body,) = put_bodies
    assert body["mappings"]["properties"]["Timestamp"] == {
        "type": "date",
        "format": "yyyy-MM-dd HH:mm:ss",
    }
    assert "made-up" not in repr(index)
