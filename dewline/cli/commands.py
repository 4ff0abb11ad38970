"""CLI subcommands. Each passes its options to one library job, and its docstring is used as its help text."""

import os
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dewline.catalog import QUERIES
from dewline.cli import options
from dewline.cli.options import Options, optional, required
from dewline.plans.archive import daily_summary, upkeep
from dewline.plans.dashboard.refresh import Widths, refresh
from dewline.plans.dashboard.saved import import_dashboard
from dewline.plans.dashboard.zoom import QUICK_RANGES
from dewline.plans.dashboard.zoomed import run_zoomed
from dewline.plans.ingest.backfill import backfill
from dewline.plans.ingest.parsing import message_readings
from dewline.plans.ingest.recovery import RepairOptions, recover
from dewline.plans.ingest.reload import keyed_archive, merge_history
from dewline.sources.archive import load
from dewline.storage.enriched import EnrichedTable
from dewline.storage.files import Files
from dewline.storage.table import DEFAULT_FILE_BYTES, Table
from dewline.streaming import views
from dewline.streaming.alerts import start_limit_alerts
from dewline.streaming.collector import start_collector
from dewline.streaming.consumer import start_consumer
from dewline.streaming.end_to_end import run_all_stages
from dewline.streaming.poller import (
    ENDPOINT_SCHEMA,
    POLL_INTERVAL,
    HttpClient,
    start_poller,
)
from dewline.streaming.runner import run_until_signalled

Action = Callable[[SparkSession, Namespace], None]

COMMANDS: dict[str, tuple[Action, Options]] = {}

_RESULT_OPTIONS = optional(
    "--out",
    "a table to replace with the result; without it, the first rows are printed",
)
_EXPORT_OPTIONS = {
    **required("--export", "the dashboard's saved objects, as NDJSON"),
    **optional("--title", "which dashboard to run, if the export holds several"),
}
_VIEW_OPTION_GROUPS = (
    options.TOPIC,
    options.TABLE,
    options.STREAM,
    options.BATCH_LIMIT,
)


def command(name: str, *option_groups: Options) -> Callable[[Action], Action]:
    """Register a function as a subcommand with the merged ``option_groups``; later groups override earlier ones."""

    def register(action: Action) -> Action:
        COMMANDS[name] = action, {
            flag: kwargs for group in option_groups for flag, kwargs in group.items()
        }
        return action

    return register


@command(
    "poll",
    required(
        "--endpoints", "JSON lines with sensor_id, url and, for a POST, request_body"
    ),
    required(
        "--out",
        f"the folder for the replies; any credentials are read from {options.POLL_AUTHORIZATION_ENV}",
    ),
    options.STREAM,
    optional("--interval", "how often to poll when following", POLL_INTERVAL),
)
def poll(spark: SparkSession, args: Namespace) -> None:
    """Poll the sensor cloud or home hubs for current values and save the responses in the capture layout."""
    endpoints_df = spark.read.json(args.endpoints, ENDPOINT_SCHEMA, mode="FAILFAST")
    client = HttpClient(os.environ.get(options.POLL_AUTHORIZATION_ENV))
    run_until_signalled(
        start_poller(
            endpoints_df, args.out, options.build_stream_settings(args), client
        )
    )


@command("collect", options.FEEDS, options.TOPIC, options.STREAM)
def collect(spark: SparkSession, args: Namespace) -> None:
    """Publish history files and saved poll responses to the topic."""
    run_until_signalled(
        start_collector(
            spark,
            options.build_feeds(args),
            options.build_topic(args),
            options.build_stream_settings(args),
        )
    )


@command(
    "consume",
    options.TOPIC,
    optional("--table", "the folder of the enriched table"),
    optional("--index", f"a search index to write to instead: {options.INDEX_HELP}"),
    optional("--quarantine", "the folder of a table that keeps the skipped messages"),
    options.STREAM,
    options.CONSUMER,
)
def consume(spark: SparkSession, args: Namespace) -> None:
    """Enrich the topic's readings and append them to a table or search index."""
    if bool(args.table) == bool(args.index):
        raise SystemExit("give either --table or --index")
    sink = (
        EnrichedTable(spark, args.table)
        if args.table
        else options.build_index(spark, args)
    )
    quarantine = Table(spark, args.quarantine) if args.quarantine else None
    topic = options.build_topic(args)
    stream_settings = options.build_stream_settings(args)
    consumer_settings = options.build_consumer_settings(args)
    run_until_signalled(
        start_consumer(
            spark, topic, sink, stream_settings, consumer_settings, quarantine
        )
    )


@command(
    "run-all",
    options.FEEDS,
    options.TOPIC,
    options.TABLE,
    options.CHECKPOINT,
    options.CONSUMER,
    _RESULT_OPTIONS,
)
def run_all(spark: SparkSession, args: Namespace) -> None:
    """Collect and consume all new data, then compute seasonal statistics per year."""
    stages = (
        options.build_feeds(args),
        options.build_topic(args),
        EnrichedTable(spark, args.table),
    )
    _write_or_show(
        run_all_stages(
            spark, *stages, args.checkpoint, options.build_consumer_settings(args)
        ),
        args.out,
    )


@command("backfill", options.HISTORY, options.TABLE, options.ENRICHMENT)
def backfill_history(spark: SparkSession, args: Namespace) -> None:
    """Backfill the enriched table directly from new, appended and recalibrated history files."""
    table = EnrichedTable(spark, args.table)
    backfill(
        spark,
        options.build_history_feed(args),
        table,
        args.bin_size,
        args.time_zone,
        options.build_location(args),
    )


@command("reload", options.HISTORY, options.TABLE, options.LOAD, options.PERIOD)
def reload_history(spark: SparkSession, args: Namespace) -> None:
    """Upsert readings from appended or recalibrated history files into a table keyed by sensor and timestamp."""
    lines_df = options.build_history_feed(args).read(spark)
    merge_history(
        keyed_archive(spark, args.table, args.period),
        lines_df,
        args.load,
        args.time_zone,
    )


@command(
    "recover",
    options.TABLE,
    required("--quarantine", "the folder of the table of skipped messages"),
    optional(
        "--temperature-unit",
        "text to drop from the end of a temperature",
        RepairOptions.temperature_unit,
    ),
    {
        "--humidity-unit": {
            "default": RepairOptions.humidity_unit,
            "help": "the same for a humidity (default: %(default)s)",
        }
    },
    optional(
        "--exact-names",
        "do not accept member names in another case",
        action="store_true",
    ),
    optional("--no-decimal-comma", "do not read commas as points", action="store_true"),
    options.LOCATION,
)
def recover_messages(spark: SparkSession, args: Namespace) -> None:
    """Repair quarantined messages that are in another device's format, and move them to the enriched table."""
    repair_options = RepairOptions(
        not args.exact_names,
        args.temperature_unit,
        args.humidity_unit,
        not args.no_decimal_comma,
    )
    recover(
        Table(spark, args.quarantine),
        EnrichedTable(spark, args.table),
        repair_options,
        options.build_location(args),
    )


@command(
    "refresh",
    options.TABLE,
    options.OUT,
    options.FILTER,
    optional(
        "--widths",
        "fit the buckets to the selection, or keep hours and days",
        "auto",
        choices=["auto", "fixed"],
    ),
)
def refresh_panels(spark: SparkSession, args: Namespace) -> None:
    """Compute the ten dashboard panels from the enriched table and write each to its own table."""
    widths = Widths() if args.widths == "fixed" else None
    refresh(
        Table.open(spark, args.table).read(),
        args.out,
        options.build_reading_filter(args),
        widths,
    )


@command(
    "saved-dashboard", _EXPORT_OPTIONS, options.TABLE, options.ANCHOR, _RESULT_OPTIONS
)
def saved_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Compute the panels of an exported dashboard from the enriched table."""
    dashboard = import_dashboard(
        Files(spark, args.export).read_text(args.export), args.title
    )
    _write_or_show(
        dashboard.run(Table.open(spark, args.table).read(), args.anchor), args.out
    )


@command(
    "zoom",
    _EXPORT_OPTIONS,
    options.TABLE,
    optional(
        "--ranges", "the relative time ranges to compute", QUICK_RANGES, nargs="+"
    ),
    optional(
        "--anchor", "when they end: now or an ISO time", "now", type=options.moment
    ),
    _RESULT_OPTIONS,
)
def zoom(spark: SparkSession, args: Namespace) -> None:
    """Compute an exported dashboard for several time ranges at once, with bucket widths chosen per range."""
    dashboard = import_dashboard(
        Files(spark, args.export).read_text(args.export), args.title
    )
    _write_or_show(
        run_zoomed(
            dashboard, Table.open(spark, args.table).read(), args.ranges, args.anchor
        ),
        args.out,
    )


@command("watch-gauges", *_VIEW_OPTION_GROUPS)
def watch_gauges(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of the latest values for each sensor."""
    run_until_signalled(
        views.start_latest_gauges(
            _stream_readings(spark, args),
            args.table,
            options.build_stream_settings(args),
        ).query
    )


@command("watch-hours", *_VIEW_OPTION_GROUPS, options.PERIOD)
def watch_hours(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of hourly aggregates per sensor."""
    view = views.start_hourly_summary(
        _stream_readings(spark, args),
        args.table,
        options.build_stream_settings(args),
        args.period,
    )
    run_until_signalled(view.query)


@command("watch-sites", *_VIEW_OPTION_GROUPS, options.ARCHIVE, options.PERIOD)
def watch_sites(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of two-hour sliding window aggregates per site."""
    inputs = _stream_readings(spark, args), load(spark, args.archive, "sensors")
    view = views.start_sliding_site_summary(
        *inputs, args.table, options.build_stream_settings(args), period=args.period
    )
    run_until_signalled(view.query)


@command("watch-limits", *_VIEW_OPTION_GROUPS, options.ARCHIVE, options.PERIOD)
def watch_limits(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of alerts for rooms that breach their limits."""
    inputs = (
        _stream_readings(spark, args),
        load(spark, args.archive, "sensors"),
        load(spark, args.archive, "room_limits"),
    )
    run_until_signalled(
        start_limit_alerts(
            *inputs, args.table, options.build_stream_settings(args), period=args.period
        ).query
    )


@command("watch-seasons", *_VIEW_OPTION_GROUPS)
def watch_seasons(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of the temperature distribution by season."""
    run_until_signalled(
        views.start_season_distribution(
            _stream_messages(spark, args),
            args.table,
            options.build_stream_settings(args),
        ).query
    )


@command("watch-messages", *_VIEW_OPTION_GROUPS)
def watch_messages(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of received, accepted and skipped message counts."""
    run_until_signalled(
        views.start_message_counts(
            _stream_messages(spark, args),
            args.table,
            options.build_stream_settings(args),
        ).query
    )


@command("drop-replays", *_VIEW_OPTION_GROUPS, options.PERIOD)
def drop_replays(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of deduplicated readings from the topic."""
    view = views.start_deduplicated_readings(
        _stream_messages(spark, args),
        args.table,
        options.build_stream_settings(args),
        args.period,
    )
    run_until_signalled(view.query)


@command(
    "export",
    options.ARCHIVE,
    required("--index", options.INDEX_HELP),
    required(
        "--set-aside", "the folder of a table for the readings that cannot be indexed"
    ),
    options.LOAD,
    options.ENRICHMENT,
)
def export(spark: SparkSession, args: Namespace) -> None:
    """Enrich the archive's readings and export them to a search index."""
    readings_df = load(spark, args.archive, "readings")
    index = options.build_index(spark, args)
    quarantine = Table(spark, args.set_aside)
    upkeep.export_documents(
        readings_df,
        index,
        quarantine,
        args.load,
        args.bin_size,
        options.build_location(args),
    )


@command(
    "summarise-days",
    options.ARCHIVE,
    options.TABLE,
    optional(
        "--load-length",
        "the stretch of arrivals to apply at a time, such as 1d or 1mo",
        "1y",
    ),
    options.PERIOD,
)
def summarise_days(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table of daily aggregates per sensor from the archive."""
    table = daily_summary.summary_table(spark, args.table, args.period)
    daily_summary.apply_pending_loads(
        table, load(spark, args.archive, "readings"), args.load_length
    )


@command(
    "rebin",
    options.TABLE,
    required("--bin-size", "the new width of the bins, in whole degrees", type=int),
)
def rebin(spark: SparkSession, args: Namespace) -> None:
    """Change the temperature bin size of the enriched table."""
    upkeep.rebin(EnrichedTable(spark, args.table), args.bin_size)


@command(
    "compact",
    options.TABLE,
    optional("--min-parts", "the writes that make a partition due", 2, type=int),
    optional(
        "--file-bytes", "the size of file to aim for", DEFAULT_FILE_BYTES, type=int
    ),
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files and list the superseded directories that can then be deleted."""
    table = Table.open(spark, args.table)
    table.compact(args.min_parts, args.file_bytes)
    print(*table.superseded_folders(), sep="\n")


@command(
    "query",
    {"name": {"choices": QUERIES, "metavar": "NAME", "help": "%(choices)s"}},
    options.ARCHIVE,
    _RESULT_OPTIONS,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the named queries over the archive."""
    _write_or_show(QUERIES[args.name](spark, args.archive), args.out)


def _stream_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    return options.build_topic(args).stream(spark, args.batch_limit or None)


def _stream_readings(spark: SparkSession, args: Namespace) -> DataFrame:
    return message_readings(_stream_messages(spark, args))


def _write_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        Table(df.sparkSession, path).replace(df)
    else:
        df.show(truncate=False)
