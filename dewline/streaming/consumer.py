"""The main job: consume the topic, skip invalid messages, and enrich and store the rest."""

import logging
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dewline.operators.cleaning import has_finite_values
from dewline.operators.decode import decode_messages
from dewline.operators.enrich import DEFAULT_BIN_SIZE, enrich
from dewline.operators.solar import DEFAULT_LOCATION, Location
from dewline.plans.ingest.parsing import QUARANTINE_COLUMNS
from dewline.schemas import ENRICHED_TYPES
from dewline.session import cached
from dewline.sources.topic import DEFAULT_BATCH_LIMIT, Topic
from dewline.storage.enriched import RECORD_ID, ReadingsTarget
from dewline.storage.retry import RetryPolicy
from dewline.storage.table import Table
from dewline.streaming.runner import (
    Batch,
    RunningTotals,
    StreamSettings,
    for_each_batch,
)

log = logging.getLogger(__name__)

ACCEPTED, NOT_FINITE = "accepted", "not_finite"

# Batches are small but span many months. AQE would coalesce one into a single task that opens each file serially.
_MONTH_PARALLELISM_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}


@dataclass(frozen=True)
class ConsumerSettings:
    """Read and enrichment settings. A ``batch_limit`` of None processes the whole backlog in one batch."""

    bin_size: int = DEFAULT_BIN_SIZE
    batch_limit: int | None = DEFAULT_BATCH_LIMIT
    location: Location = DEFAULT_LOCATION
    retry: RetryPolicy = RetryPolicy()


@dataclass(frozen=True)
class BatchReport:
    """Message counts by outcome (``accepted`` or a skip reason), for one batch and since the start of the topic."""

    number: int
    counts: Counter
    totals: Counter


def log_report(report: BatchReport) -> None:
    """Log a batch's message count and the running total; warn if messages were skipped."""
    log.info(
        "batch %d: %d messages, %d in total",
        report.number,
        report.counts.total(),
        report.totals.total(),
    )
    if skipped := {
        reason: count for reason, count in report.counts.items() if reason != ACCEPTED
    }:
        log.warning("batch %d: skipped %s", report.number, skipped)


def start_consumer(
    spark: SparkSession,
    topic: Topic,
    target: ReadingsTarget,
    stream: StreamSettings,
    settings: ConsumerSettings = ConsumerSettings(),
    quarantine: Table | None = None,
    report: Callable[[BatchReport], None] = log_report,
) -> StreamingQuery:
    """Start appending the topic's readings to ``target`` and its invalid messages to ``quarantine``.

    Progress is checkpointed after a batch is written and reported. If the job stops in between,
    the replayed batch is identified by its load name and is not duplicated.

    Search indexes cannot store NaN or infinity. For those targets, such messages are also skipped as
    ``not_finite``, and the quarantine defaults to the ``set-aside`` table in the checkpoint directory.
    """
    decoded_df = decode_messages(topic.stream(spark, settings.batch_limit))
    if target.needs_finite_values:
        decoded_df = decoded_df.withColumn(
            "reason", F.coalesce("reason", F.when(~has_finite_values(), NOT_FINITE))
        )
        quarantine = quarantine or Table(spark, f"{stream.checkpoint}/set-aside")
    # Only skipped messages need their raw payload downstream.
    pruned_df = decoded_df.withColumn(
        "message_value", F.when(F.col("reason").isNotNull(), F.col("message_value"))
    )
    passthrough_columns = [
        name for name in QUARANTINE_COLUMNS if name not in ENRICHED_TYPES
    ]
    enriched_df = enrich(
        pruned_df, settings.bin_size, settings.location, keep=passthrough_columns
    )

    settings.retry.run(lambda: target.prepare(settings.bin_size))
    totals = RunningTotals(spark, stream)
    outcome = F.coalesce("reason", F.lit(ACCEPTED))
    record_id = F.col("message_id").alias(RECORD_ID)
    output_columns = [record_id, *map(F.col, ENRICHED_TYPES)]

    def write_batch(batch: Batch) -> None:
        batch.tune(_MONTH_PARALLELISM_CONF)
        with cached(batch.rows) as batch_df:
            counts = Counter(dict(batch_df.groupBy(outcome).count().collect()))
            valid_df = batch_df.filter("reason IS NULL").select(*output_columns)
            if counts[ACCEPTED]:
                settings.retry.run(lambda: target.append(valid_df, batch.load))
            if quarantine and counts.total() > counts[ACCEPTED]:
                invalid_df = batch_df.filter("reason IS NOT NULL").select(
                    *QUARANTINE_COLUMNS
                )
                settings.retry.run(lambda: quarantine.append(invalid_df, batch.load))
        report(BatchReport(batch.number, counts, totals.add(batch.number, counts)))

    return for_each_batch(enriched_df, write_batch, stream)
