"""Shared CLI option groups and the functions that build settings from them.

Secrets are read from environment variables to keep them out of process lists and shell histories.
"""

import os
from argparse import Namespace
from datetime import UTC, date, datetime
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from dewline.functions.zones import DEFAULT_ZONE
from dewline.operators.enrich import DEFAULT_BIN_SIZE
from dewline.operators.filters import ReadingFilter
from dewline.operators.solar import DEFAULT_LOCATION, Location
from dewline.schemas import DAY_NIGHT_LABELS, SEASONS
from dewline.sources.feeds import DEFAULT_BYTES_PER_BATCH, HistoryFeed, PollFeed
from dewline.sources.topic import (
    DEFAULT_BATCH_LIMIT,
    DEFAULT_SEGMENT_SIZE,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from dewline.storage.retry import RetryPolicy
from dewline.storage.search_index import ElasticsearchIndex, FolderIndex
from dewline.storage.table import PERIODS
from dewline.streaming.collector import Feeds
from dewline.streaming.consumer import ConsumerSettings
from dewline.streaming.runner import StreamSettings

INDEX_USER = "DEWLINE_INDEX_USER"
INDEX_PASSWORD = "DEWLINE_INDEX_PASSWORD"
POLL_AUTHORIZATION_ENV = "DEWLINE_POLL_AUTHORIZATION"

Options = dict[str, dict]


def required(flag: str, help_text: str, **kwargs: object) -> Options:
    return {flag: {"required": True, "help": help_text, **kwargs}}


def optional(
    flag: str, help_text: str, default: object = None, **kwargs: object
) -> Options:
    full_help = help_text if default is None else f"{help_text} (default: {default})"
    return {flag: {"default": default, "help": full_help, **kwargs}}


def moment(text: str) -> datetime:
    return datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)


ARCHIVE = required("--archive", "the folder of archive tables")
TABLE = required("--table", "the folder of the table")
OUT = required("--out", "the folder for the result")
LOAD = required("--load", "a name for this load; one that is stored already is skipped")
CHECKPOINT = required(
    "--checkpoint", "a shared folder for the job's progress; use it again to resume"
)
PERIOD = optional(
    "--period", "the stretch of time in one folder of the table", "day", choices=PERIODS
)
INDEX_HELP = f"a folder or http(s)://host:port/name, with any login in {INDEX_USER} and {INDEX_PASSWORD}"

STREAM = {
    **CHECKPOINT,
    **optional(
        "--follow",
        "keep running until stopped, instead of ending with the input",
        action="store_true",
    ),
    **optional(
        "--interval",
        "how often to look for input when following",
        StreamSettings.interval,
    ),
}
HISTORY_FORMAT = {
    **optional(
        "--history-layout",
        "how the history files are laid out",
        "device",
        choices=HistoryFeed.LAYOUTS,
    ),
    **optional(
        "--time-zone", "the zone of the history files' wall-clock times", DEFAULT_ZONE
    ),
}
HISTORY = {**required("--history", "the folder of CSV history files"), **HISTORY_FORMAT}
FEEDS = {
    **optional("--history", "the folder of CSV history files"),
    **HISTORY_FORMAT,
    **optional("--api", "the folder of the sensor cloud's replies"),
    **optional("--hub", "the folder of the home hubs' replies"),
    **optional(
        "--reply-layout",
        "how the replies are laid out",
        "files",
        choices=PollFeed.LAYOUTS,
    ),
    **optional(
        "--files-per-batch",
        "the most files that a batch takes from each feed",
        type=int,
    ),
    **optional(
        "--bytes-per-batch", "the most bytes instead", DEFAULT_BYTES_PER_BATCH, type=int
    ),
}
TOPIC = {
    **required("--topic", "a folder or kafka://host:port/name"),
    **optional(
        "--partitions",
        "the topic partitions to use; by default all of Kafka's, one of a folder's",
        type=int,
    ),
    **optional(
        "--segment-size",
        "the most messages in one file of a folder topic",
        DEFAULT_SEGMENT_SIZE,
        type=int,
    ),
    **optional(
        "--fetch-max-bytes",
        "the most bytes in one fetch from Kafka",
        KafkaTopic.fetch_max_bytes,
        type=int,
    ),
    **optional(
        "--fetch-max-wait-ms",
        "how long a fetch from Kafka may wait",
        KafkaTopic.fetch_max_wait_ms,
        type=int,
    ),
}
BATCH_LIMIT = optional(
    "--batch-limit",
    "the most messages in a batch, or 0 for all",
    DEFAULT_BATCH_LIMIT,
    type=int,
)
LOCATION = {
    **optional(
        "--latitude",
        "degrees north of the place whose sun defines day",
        DEFAULT_LOCATION.latitude,
        type=float,
    ),
    **optional(
        "--longitude",
        "degrees east of that place",
        DEFAULT_LOCATION.longitude,
        type=float,
    ),
}
ENRICHMENT = {
    **optional(
        "--bin-size",
        "the width of the temperature bins, in whole degrees",
        DEFAULT_BIN_SIZE,
        type=int,
    ),
    **LOCATION,
}
RETRY = optional(
    "--write-attempts",
    "how often to try a write, two seconds apart",
    RetryPolicy.attempts,
    type=int,
)
CONSUMER = {**BATCH_LIMIT, **ENRICHMENT, **RETRY}
ANCHOR = optional(
    "--anchor",
    "when relative ranges end: now or an ISO time; else at the latest reading",
    type=moment,
)
FILTER = {
    **optional("--last", "a relative time range, such as 2h, 90d, 3y or today"),
    **ANCHOR,
    **optional("--day", "one UTC date", type=date.fromisoformat),
    **optional("--seasons", "the seasons to keep", nargs="+", choices=SEASONS),
    **optional("--day-night", "the part of the day to keep", choices=DAY_NIGHT_LABELS),
}


def build_stream_settings(args: Namespace) -> StreamSettings:
    return StreamSettings(args.checkpoint, bool(args.follow), args.interval)


def build_history_feed(args: Namespace) -> HistoryFeed:
    return HistoryFeed(args.history, args.history_layout)


def build_feeds(args: Namespace) -> Feeds:
    batch_limits = {
        "files_per_batch": args.files_per_batch,
        "bytes_per_batch": args.bytes_per_batch,
    }
    history = (
        HistoryFeed(args.history, args.history_layout, **batch_limits)
        if args.history
        else None
    )
    api, hub = (
        PollFeed(path, args.reply_layout, **batch_limits) if path else None
        for path in (args.api, args.hub)
    )
    return Feeds(history, api, hub, args.time_zone)


def build_topic(args: Namespace) -> Topic:
    parsed_url = urlsplit(args.topic)
    if parsed_url.scheme != "kafka":
        return FolderTopic(args.topic, args.segment_size, args.partitions or 1)
    fetch_options = {
        "fetch_max_bytes": args.fetch_max_bytes,
        "fetch_max_wait_ms": args.fetch_max_wait_ms,
    }
    return KafkaTopic(
        parsed_url.netloc, parsed_url.path.strip("/"), args.partitions, **fetch_options
    )


def build_location(args: Namespace) -> Location:
    return Location(args.latitude, args.longitude)


def build_consumer_settings(args: Namespace) -> ConsumerSettings:
    return ConsumerSettings(
        args.bin_size,
        args.batch_limit or None,
        build_location(args),
        RetryPolicy(args.write_attempts),
    )


def build_index(
    spark: SparkSession, args: Namespace
) -> ElasticsearchIndex | FolderIndex:
    if urlsplit(args.index).scheme not in ("http", "https"):
        return FolderIndex(spark, args.index)
    url, _, name = args.index.rpartition("/")
    return ElasticsearchIndex(
        name, url, os.environ.get(INDEX_USER), os.environ.get(INDEX_PASSWORD, "")
    )


def build_reading_filter(args: Namespace) -> ReadingFilter:
    return ReadingFilter(
        args.last, args.anchor, args.day, tuple(args.seasons or ()), args.day_night
    )
