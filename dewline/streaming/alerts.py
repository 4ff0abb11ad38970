"""Alerts for room limit breaches, aggregated per incident instead of per reading."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dewline.functions.times import utc_date
from dewline.operators.cleaning import filter_usable
from dewline.operators.columns import explode_matching_cases
from dewline.operators.joins import lookup_join_batch, size_in_bytes
from dewline.operators.register import BREACHES, is_breach, sensor_limits
from dewline.operators.spans import preaggregate_spans
from dewline.schemas import READING_COLUMNS, SENSOR, TIME
from dewline.storage.folding import MergeOnReadSpec
from dewline.storage.table import Table, partition_by_period
from dewline.streaming.runner import Batch, StreamSettings, for_each_batch
from dewline.streaming.views import LiveView

DEFAULT_MAX_GAP = timedelta(minutes=100)
ALERT_COLUMNS = (
    "sensor_id bigint, alert_kind string, first_at timestamp, last_at timestamp, "
    "breach_count bigint, worst_value double"
)

_ALERT_KEYS = [SENSOR, "alert_kind"]


def find_breaches(readings_with_limits: DataFrame) -> DataFrame:
    """Return one row per reading and breached limit, with the ``alert_kind`` and the offending ``value``."""
    cases = [
        (
            is_breach(kind),
            F.struct(F.lit(kind).alias("alert_kind"), F.col(measure).alias("value")),
        )
        for kind, (measure, _, _) in BREACHES.items()
    ]
    return explode_matching_cases(readings_with_limits, "breach", cases).select(
        SENSOR, TIME, "breach.*"
    )


def _worst_value_sql(column: str) -> str:
    """Return the SQL aggregate for the worst breach: max for upper limits, min for lower limits."""
    upper_limit_kinds = ", ".join(
        repr(kind)
        for kind, (_, _, is_upper_limit) in BREACHES.items()
        if is_upper_limit
    )
    return f"if(alert_kind IN ({upper_limit_kinds}), max({column}), min({column}))"


def start_limit_alerts(
    readings: DataFrame,
    sensors: DataFrame,
    room_limits: DataFrame,
    path: str,
    stream: StreamSettings,
    max_gap: timedelta = DEFAULT_MAX_GAP,
    period: str = "month",
) -> LiveView:
    """Start a stream that groups breaches at most ``max_gap`` apart into incidents, per sensor and alert kind.

    The output table is the job's only state, so alerts are never finalized. Each batch appends only
    its own breach spans. These are merged with stored spans within ``max_gap`` on read and during
    compaction, so a late reading can extend an alert or merge two alerts.
    """
    limits_df = sensor_limits(sensors, room_limits)
    limits_bytes = size_in_bytes(limits_df)
    merge_exprs = {
        "breach_count": "sum(breach_count)",
        "worst_value": _worst_value_sql("worst_value"),
    }
    merge_spec = MergeOnReadSpec(_ALERT_KEYS, merge_exprs, max_gap.total_seconds())
    table = Table(
        readings.sparkSession,
        path,
        partition_by_period(utc_date("last_at"), period),
        folding=merge_spec,
    )

    def upsert(batch: Batch) -> None:
        breaches_df = find_breaches(
            lookup_join_batch(batch.rows, limits_df, SENSOR, limits_bytes)
        )
        aggregations = {
            "breach_count": (F.sum, F.lit(1)),
            "worst_value": (F.expr, _worst_value_sql("value")),
        }
        spans_df = preaggregate_spans(breaches_df, _ALERT_KEYS, max_gap, **aggregations)
        table.append(spans_df, batch.load)

    table.create(StructType.fromDDL(ALERT_COLUMNS))
    return LiveView(
        for_each_batch(
            filter_usable(readings).select(*READING_COLUMNS), upsert, stream
        ),
        table,
    )
