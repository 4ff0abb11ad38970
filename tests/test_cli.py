"""End-to-end tests for the CLI commands. All responses, credentials and addresses are synthetic."""

from datetime import UTC

import pytest

from dewline.cli import main, options
from dewline.plans.dashboard.queries import EXAMPLE_EXPORT
from dewline.storage.search_index import FolderIndex
from dewline.storage.table import Table
from tests.building import (
    make_reading,
    collect_sorted_tuples,
    write_archive,
    write_file,
)


@pytest.fixture(scope="module", autouse=True)
def in_the_tests_session(spark):
    """Patch `build_session` so commands don't apply their own defaults, such as UTC, to the shared SparkSession."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("dewline.cli.build_session", lambda master: spark)
        yield


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    """Create a directory with one sensor's source files and a minimal archive."""
    base_dir = tmp_path_factory.mktemp("home")
    lines = [
        "Date,T,RH",
        "2024-01-10 12:20,12.5,61",
        "2024-01-10 12:20,12.5,61",
        "2024-07-10 23:00,27,40",
        "junk",
    ]
    write_file(base_dir / "csv/meter-7/log.csv", "\n".join(lines))
    write_file(
        base_dir / "hub/meter-7/reply.json", '{"body": {"temperature": "unavailable"}}'
    )
    limits = [("home", 18.0, 26.0, None, None)]
    write_archive(
        base_dir,
        readings=[make_reading(7, "2024-01-10")],
        sensors=[(7, 1, "home", None)],
        room_limits=limits,
    )
    return base_dir


@pytest.fixture(scope="module")
def topic(spark, home) -> str:
    main(
        f"collect --history {home}/csv --hub {home}/hub --topic {home}/topic --checkpoint {home}/collector".split()
    )
    return f"{home}/topic"


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name, *columns: collect_sorted_tuples(
        Table.open(spark, f"{tmp_path}/{name}").read(), *columns
    )


def test_pipeline_from_topic_to_dashboard(topic, tmp_path, stored):
    table_arg = f"--table {tmp_path}/table"
    main(
        f"consume --topic {topic} {table_arg} --quarantine {tmp_path}/bad --checkpoint {tmp_path}/progress".split()
    )
    assert stored("bad", "reason") == [("missing_value",)] * 2

    main(f"rebin {table_arg} --bin-size 5".split())
    main(
        f"refresh {table_arg} --out {tmp_path}/panels --last 1y --seasons Inverno --day-night giorno".split()
    )
    assert stored("panels/panel_season_counts") == [(10, "Inverno", 2, 1)]

    main(
        f"saved-dashboard --export {EXAMPLE_EXPORT} {table_arg} --out {tmp_path}/saved".split()
    )
    assert stored("saved", "panel_no", "metric_value")[0] == (1, 40)

    zoom_args = "--ranges 2h 1y --anchor 2024-01-10T12:00"
    main(
        f"zoom --export {EXAMPLE_EXPORT} {table_arg} {zoom_args} --out {tmp_path}/zoom".split()
    )
    assert {
        row for row in stored("zoom", "range_name", "metric_value") if row[1] == 61
    } == {("2h", 61), ("1y", 61)}
    main(f"recover {table_arg} --quarantine {tmp_path}/bad".split())
    assert len(stored("bad")) == 2


def test_run_all_executes_every_stage(home, tmp_path, stored):
    path_args = f"--topic {tmp_path}/topic --table {tmp_path}/table --checkpoint {tmp_path}/progress --out {tmp_path}/out"
    main(
        f"run-all --history {home}/csv --time-zone Pacific/Auckland {path_args}".split()
    )
    assert stored("out", "season", "day_night", "reading_count") == [
        ("Estate", "giorno", 1),
        ("Inverno", "notte", 2),
    ]


@pytest.mark.parametrize(
    ("line", "row_count"),
    [
        ("watch-gauges {stream}", 1),
        ("watch-hours {stream}", 2),
        ("watch-sites {stream} --archive {home}", 8),
        ("watch-limits {stream} --archive {home}", 2),
        ("watch-seasons {stream}", 2),
        ("watch-messages {stream}", 1),
        ("drop-replays {stream}", 2),
        ("backfill --history {home}/csv", 3),
        ("reload --history {home}/csv --load july", 2),
        ("summarise-days --archive {home}", 1),
    ],
)
def test_command_writes_expected_row_count(
    home, topic, tmp_path, stored, line, row_count
):
    stream_args = f"--topic {topic} --checkpoint {tmp_path}/progress"
    main(
        [
            *line.format(home=home, stream=stream_args).split(),
            "--table",
            f"{tmp_path}/table",
        ]
    )
    assert len(stored("table")) == row_count


def test_compact_prints_obsolete_paths(spark, tmp_path, stored, capsys):
    for batch_id in range(2):
        Table(spark, f"{tmp_path}/table").append(spark.range(1), f"stream@{batch_id}")
    main(f"compact --table {tmp_path}/table".split())
    assert len(capsys.readouterr().out.split()) == 2
    assert stored("table") == [(0,), (0,)]


def test_export_and_query(spark, home, tmp_path, capsys):
    main(
        f"export --archive {home} --index {tmp_path}/index --set-aside {tmp_path}/aside --load all".split()
    )
    assert FolderIndex(spark, f"{tmp_path}/index").read().count() == 1
    main(f"query panel_latest --archive {home}".split())
    assert "20-30" in capsys.readouterr().out
