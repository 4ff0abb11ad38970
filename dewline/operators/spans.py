"""Aggregation of rows into time spans from ``first_at`` to ``last_at``."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dewline.functions.times import to_micros, micros_between
from dewline.operators.metrics import PartialAggregate
from dewline.schemas import TIME

MergeFunction = Callable[[str], Column]


def preaggregate_spans(
    rows: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    **aggregates: PartialAggregate,
) -> DataFrame:
    """Pre-aggregate rows into one span per key and time bucket of length ``max_gap``, using a plain group-by.

    No gap within a span exceeds ``max_gap``, so all longer gaps fall between spans. The number
    of spans per key is bounded by the time range, regardless of reporting frequency.
    """
    if max_gap <= timedelta(0):
        raise ValueError(f"the gap must be positive, not {max_gap}")
    epoch_micros = F.unix_micros(TIME)
    bucket_start = epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(max_gap)))
    return (
        rows.groupBy(*keys, bucket_start.alias("_period"))
        .agg(*span_aggregates(aggregates))
        .drop("_period")
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    **merge_fns: MergeFunction,
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``max_gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_at", "last_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "_continues", micros_between(max_previous_end, "first_at") <= to_micros(max_gap)
    )
    runs = flagged.withColumn("_run", assign_run_id("_continues", window))
    return (
        runs.groupBy(*keys, "_run").agg(*span_merge_aggregates(merge_fns)).drop("_run")
    )


def assign_run_id(continues_col: str, window: WindowSpec) -> Column:
    """Return a 1-based run ID over ``window``. A new run starts wherever ``continues_col`` is false or null."""
    return F.count_if(~F.col(continues_col).eqNullSafe(True)).over(window)


def span_aggregates(aggregates: Mapping[str, PartialAggregate]) -> list[Column]:
    """Return the expressions that aggregate a group of rows into a span, with one column per aggregate."""
    agg_exprs = [
        agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()
    ]
    return [F.min(TIME).alias("first_at"), F.max(TIME).alias("last_at"), *agg_exprs]


def span_merge_aggregates(merge_fns: Mapping[str, MergeFunction]) -> list[Column]:
    """Return the aggregate expressions that merge a group of spans into one."""
    return [
        merge_fn(name).alias(name)
        for name, merge_fn in {"first_at": F.min, "last_at": F.max, **merge_fns}.items()
    ]
