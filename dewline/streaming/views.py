"""Live views: small tables that are maintained incrementally by streaming queries.

History files arrive months late and must still be included, so no view has a watermark, and Spark's
state store would grow without bound. Each view uses its table as its state instead. Where key
cardinality grows with time or with the number of sensors, a batch appends only partial aggregates
for the keys that it changes; these are merged with earlier ones on read and during compaction.
"""

import logging
import operator
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dewline.functions.intervals import Interval
from dewline.functions.times import utc_date, truncate_to_second
from dewline.functions.values import gauge_band
from dewline.operators.cleaning import latest_reading, filter_usable
from dewline.operators.decode import decode_messages, has_both_values
from dewline.operators.enrich import DEFAULT_BIN_SIZE, with_calendar, with_temp_bin
from dewline.operators.joins import lookup_join_batch, size_in_bytes
from dewline.operators.ranking import with_share
from dewline.operators.register import sensors_with_site
from dewline.schemas import HUMIDITY, READING_COLUMNS, SENSOR, SITE, TEMPERATURE, TIME
from dewline.session import cached
from dewline.storage.folding import MergeOnReadSpec
from dewline.storage.table import Table, partition_by_period
from dewline.streaming.runner import (
    Batch,
    RunningTotals,
    StreamSettings,
    for_each_batch,
    run,
)

log = logging.getLogger(__name__)

_MESSAGE_COUNT_COLUMNS = ("received", "accepted", "skipped", "untimed")

# Expressions that merge partial aggregates across batches.
_SUMMARY_MERGE_EXPRS = {
    "reading_count": "sum(reading_count)",
    "min_temperature": "min(min_temperature)",
    "max_temperature": "max(max_temperature)",
    "temperature_total": "sum(temperature_total)",
    "humidity_total": "sum(humidity_total)",
    "mean_temperature": "sum(temperature_total) / sum(reading_count)",
    "mean_humidity": "sum(humidity_total) / sum(reading_count)",
}

# With more sensors, more of a batch falls into one period, which a single task would otherwise write.
_PERIOD_PARALLELISM_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}

_GAUGE_VALUES = (TIME, TEMPERATURE, HUMIDITY)
_GAUGE_BANDS = {"temperature_band": TEMPERATURE, "humidity_band": HUMIDITY}
_GAUGE_COLUMNS = (*_GAUGE_VALUES, *_GAUGE_BANDS)
_MAX_SCAN_RANGES = 32
_MAX_FILES_PER_PERIOD = 12


@dataclass(frozen=True)
class LiveView:
    """A running query and the table that it maintains."""

    query: StreamingQuery
    table: Table

    def final(self) -> DataFrame:
        """Wait for the query to terminate and read the table."""
        run(self.query)
        return self.table.read()


def _upsert_into(
    table: Table,
    stream_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    settings: StreamSettings,
) -> LiveView:
    """Apply ``aggregate`` to each micro-batch and upsert the result into a merge-on-read table."""
    table.create(
        aggregate(stream_df.sparkSession.createDataFrame([], stream_df.schema)).schema
    )

    def upsert_batch(batch: Batch) -> None:
        batch.tune(_PERIOD_PARALLELISM_CONF)
        table.append(aggregate(batch.rows), batch.load)

    return LiveView(for_each_batch(stream_df, upsert_batch, settings), table)


def _summary_aggregates() -> list[Column]:
    """Return the per-batch aggregates. Means are left null because the merge derives them from the totals."""
    return [
        F.count("*").alias("reading_count"),
        F.min(TEMPERATURE).alias("min_temperature"),
        F.max(TEMPERATURE).alias("max_temperature"),
        F.sum(TEMPERATURE).alias("temperature_total"),
        F.sum(HUMIDITY).alias("humidity_total"),
        F.lit(None).cast("double").alias("mean_temperature"),
        F.lit(None).cast("double").alias("mean_humidity"),
    ]


def start_latest_gauges(
    readings: DataFrame, path: str, settings: StreamSettings
) -> LiveView:
    """Maintain each sensor's latest reading and gauge bands. A late, older reading never replaces it."""
    latest = latest_reading().alias("latest")
    values = [F.col("latest")[name].alias(name) for name in _GAUGE_VALUES]
    bands = [
        gauge_band(F.col("latest")[name]).alias(band)
        for band, name in _GAUGE_BANDS.items()
    ]

    def get_latest_readings(df: DataFrame) -> DataFrame:
        return df.groupBy(SENSOR).agg(latest).select(SENSOR, *values, *bands)

    merge_spec = MergeOnReadSpec(
        [SENSOR],
        {
            name: f"max(struct({', '.join(_GAUGE_COLUMNS)})).{name}"
            for name in _GAUGE_COLUMNS
        },
    )
    table = Table(readings.sparkSession, path, folding=merge_spec)
    return _upsert_into(
        table,
        filter_usable(readings).select(*READING_COLUMNS),
        get_latest_readings,
        settings,
    )


def start_hourly_summary(
    readings: DataFrame, path: str, settings: StreamSettings, period: str = "month"
) -> LiveView:
    """Maintain count, min, max and means per sensor and UTC hour, partitioned by ``period``."""
    hour_start = Interval.of("1h").floor(TIME).alias("hour_start")
    merge_spec = MergeOnReadSpec([SENSOR, "hour_start"], _SUMMARY_MERGE_EXPRS)
    table = Table(
        readings.sparkSession,
        path,
        partition_by_period(utc_date("hour_start"), period),
        folding=merge_spec,
    )
    usable_df = filter_usable(readings).select(*READING_COLUMNS)
    agg_exprs = _summary_aggregates()
    return _upsert_into(
        table,
        usable_df,
        lambda df: df.groupBy(SENSOR, hour_start).agg(*agg_exprs),
        settings,
    )


def start_sliding_site_summary(
    readings: DataFrame,
    sensors: DataFrame,
    path: str,
    settings: StreamSettings,
    window_duration: str = "2h",
    slide_duration: str = "30m",
    period: str = "month",
) -> LiveView:
    """Maintain count, min, max and means per site over ``window_duration`` windows, one every ``slide_duration``."""
    window_size = Interval.of(window_duration)
    slide = Interval.of(slide_duration)
    if window_size.months or slide.months or window_size.seconds % slide.seconds:
        raise ValueError(
            f"a window of {window_duration} isn't a whole number of fixed steps of {slide_duration}"
        )
    window = F.window(
        TIME, f"{window_size.seconds} seconds", f"{slide.seconds} seconds"
    )
    keys = [SITE, "window_start"]
    sensor_sites = sensors_with_site(sensors)
    lookup_bytes = size_in_bytes(sensor_sites)
    agg_exprs = _summary_aggregates()

    def aggregate_batch(df: DataFrame) -> DataFrame:
        windowed = lookup_join_batch(df, sensor_sites, SENSOR, lookup_bytes).withColumn(
            "window_start", window["start"]
        )
        return windowed.groupBy(*keys).agg(*agg_exprs)

    partitioning = partition_by_period(utc_date("window_start"), period)
    table = Table(
        readings.sparkSession,
        path,
        partitioning,
        folding=MergeOnReadSpec(keys, _SUMMARY_MERGE_EXPRS),
    )
    return _upsert_into(
        table,
        filter_usable(readings).select(*READING_COLUMNS),
        aggregate_batch,
        settings,
    )


def start_message_counts(
    messages: DataFrame, path: str, settings: StreamSettings
) -> LiveView:
    """Count messages received, accepted, skipped and accepted without a timestamp, per topic partition.

    Each batch's counts and the running totals are logged as well.
    """
    is_accepted = has_both_values()
    flags = [F.lit(True), is_accepted, ~is_accepted, is_accepted & F.col(TIME).isNull()]
    increments = decode_messages(messages).select(
        "topic_partition",
        *[
            flag.cast("bigint").alias(name)
            for name, flag in zip(_MESSAGE_COUNT_COLUMNS, flags)
        ],
    )
    sum_exprs = {name: f"sum({name})" for name in _MESSAGE_COUNT_COLUMNS}
    merge_spec = MergeOnReadSpec(["topic_partition"], sum_exprs)
    table = Table(messages.sparkSession, path, folding=merge_spec)
    table.create(increments.schema)
    totals = RunningTotals(messages.sparkSession, settings)

    def update_counts(batch: Batch) -> None:
        with cached(merge_spec.apply(batch.rows)) as counts_df:
            partition_counts = counts_df.collect()
            batch_counts = Counter(
                {name: sum(row[name] for row in partition_counts) for name in sum_exprs}
            )
            table.append(counts_df, batch.load)
        log.info(
            "batch %d: %s; in total: %s",
            batch.number,
            dict(batch_counts),
            dict(totals.add(batch.number, batch_counts)),
        )

    return LiveView(for_each_batch(increments, update_counts, settings), table)


def start_season_distribution(
    messages: DataFrame,
    path: str,
    settings: StreamSettings,
    bin_size: int = DEFAULT_BIN_SIZE,
) -> LiveView:
    """Count readings per temperature bin and season, with each season's share of the bin.

    Key cardinality doesn't grow with time or with the number of sensors, so every batch can rewrite the whole table.
    """
    keys = ["temp_bin", "season"]
    enriched = with_calendar(
        with_temp_bin(filter_usable(decode_messages(messages)), bin_size)
    )
    increments = enriched.select(
        *keys, F.lit(1).cast("bigint").alias("reading_count"), F.lit(0.0).alias("share")
    )
    table = Table(messages.sparkSession, path)
    table.create(increments.schema)

    def merge_counts(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        counts_df = (
            existing_df.unionByName(batch_df)
            .groupBy(*keys)
            .agg(F.sum("reading_count").alias("reading_count"))
        )
        return with_share(counts_df, "reading_count", ["temp_bin"])

    return LiveView(
        for_each_batch(
            increments,
            lambda batch: table.merge(batch.rows, batch.load, merge_counts),
            settings,
        ),
        table,
    )


def start_deduplicated_readings(
    messages: DataFrame, path: str, settings: StreamSettings, period: str = "month"
) -> LiveView:
    """Deduplicate the topic's readings at one-second precision, however late a duplicate arrives.

    A batch is compared only with the partitions that its readings fall into, and within those
    only with the time range that it covers. Partitions are compacted as files accumulate, so the
    number of files that a batch opens does not grow with the number of earlier batches.
    """
    readings = (
        filter_usable(decode_messages(messages))
        .withColumn(TIME, truncate_to_second(TIME))
        .select(*READING_COLUMNS)
    )
    table = Table(
        messages.sparkSession, path, partition_by_period(utc_date(TIME), period)
    )
    table.create(readings.schema)

    def append_new_readings(batch: Batch) -> None:
        with cached(batch.rows.distinct()) as batch_df:
            # A small batch is broadcast for the semi join, so the existing rows are never shuffled.
            existing_df = table.read(table.partitions_of(batch_df)).filter(
                _build_time_range_filter(batch_df, period)
            )
            duplicates_df = existing_df.join(
                batch_df, list(READING_COLUMNS), "left_semi"
            )
            table.append(
                batch_df.join(duplicates_df, list(READING_COLUMNS), "left_anti"),
                batch.load,
            )
        table.try_to_compact(_MAX_FILES_PER_PERIOD)

    return LiveView(for_each_batch(readings, append_new_readings, settings), table)


def _build_time_range_filter(readings: DataFrame, period: str) -> Column:
    """Build a filter covering the readings' time range in each period. Literal bounds allow predicate pushdown."""
    bound_exprs = F.min(F.unix_micros(TIME)).alias("first"), F.max(
        F.unix_micros(TIME)
    ).alias("last")
    bounds = sorted(
        readings.groupBy(*partition_by_period(utc_date(TIME), period).values())
        .agg(*bound_exprs)
        .collect()
    )
    if len(bounds) > _MAX_SCAN_RANGES:
        bounds = [(None, bounds[0].first, bounds[-1].last)]
    predicates = [
        F.col(TIME).between(
            *[F.timestamp_micros(F.lit(micros)) for micros in endpoints]
        )
        for _, *endpoints in bounds
    ]
    return reduce(operator.or_, predicates, F.lit(False))
