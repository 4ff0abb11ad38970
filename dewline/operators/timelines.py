"""Time-ordered operations on readings that avoid sorting a whole sensor or site in one task.

The functions take rows from ``TimeBlocks.timelines``. Blocks are processed in parallel, and only a
fixed number of rows per block are shuffled to a single task to merge results across block boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dewline.functions.times import to_micros, micros_between
from dewline.operators.blocks import BLOCK, TimeBlocks
from dewline.operators.metrics import PartialAggregate
from dewline.operators.spans import (
    assign_run_id,
    span_aggregates,
    span_merge_aggregates,
)
from dewline.schemas import SENSOR, TIME


def time_ordered_window(*partition_cols: str) -> WindowSpec:
    """Return a window partitioned by ``partition_cols`` and ordered by ascending time."""
    return Window.partitionBy(*partition_cols).orderBy(TIME)


def filter_by_neighbours(
    df: DataFrame,
    blocks: TimeBlocks,
    radius: int,
    compute: Callable[[DataFrame, list[str]], DataFrame],
    condition: Column,
) -> DataFrame:
    """Filter by ``condition`` after a per-sensor window calculation over ``radius`` rows on each side.

    ``compute(df, partition_cols)`` adds its columns using time-ordered windows over ``partition_cols``.
    Interior rows have all their neighbours in the same block. Rows near a block boundary are
    recomputed over the first and last ``2 * radius`` rows of all the sensor's blocks.
    """
    df = blocks.spread(df, SENSOR, BLOCK)
    block_window = time_ordered_window(SENSOR, BLOCK)

    def is_interior(margin: int) -> Column:
        return (
            F.lag(TIME, margin).over(block_window).isNotNull()
            & F.lead(TIME, margin).over(block_window).isNotNull()
        )

    flagged = df.withColumns(
        {
            "_settled": is_interior(radius),
            "_lane": F.when(is_interior(2 * radius), F.col(BLOCK)),
        }
    )
    first_pass = compute(flagged, [SENSOR, BLOCK])
    result_cols = [name for name in first_pass.columns if name not in flagged.columns]

    # Boundary rows of all blocks share the null _lane partition; interior matches stay partitioned by block.
    candidates = blocks.spread(
        first_pass.filter(condition | F.col("_lane").isNull()), SENSOR, "_lane"
    )
    second_pass = compute(
        candidates.select(*flagged.columns, F.struct(*result_cols).alias("_first")),
        [SENSOR, "_lane"],
    )
    final_cols = [
        F.when(F.col("_settled"), F.col("_first")[name])
        .otherwise(F.col(name))
        .alias(name)
        for name in result_cols
    ]
    return second_pass.select(*df.columns, *final_cols).filter(condition)


def find_consecutive_runs(
    df: DataFrame, condition: Column, max_gap: timedelta, **aggregates: PartialAggregate
) -> DataFrame:
    """Return one span per maximal run of a sensor's consecutive rows that meet ``condition``, at most ``max_gap`` apart.

    Each span has ``first_at``, ``last_at`` and one column per aggregate.
    """
    block_window = time_ordered_window(SENSOR, BLOCK)
    previous_time = F.lag(TIME).over(block_window)
    continues_run = (F.lag("_met").over(block_window) == F.col("_met")) & (
        micros_between(previous_time, TIME) <= to_micros(max_gap)
    )
    segments = (
        df.withColumn("_met", condition.eqNullSafe(True))
        .withColumns(
            {
                "_continues": continues_run,
                "_edge": previous_time.isNull()
                | F.lead(TIME).over(block_window).isNull(),
            }
        )
        .withColumn("_piece", assign_run_id("_continues", block_window))
        .groupBy(SENSOR, BLOCK, "_piece", "_met")
        .agg(F.max("_edge").alias("_edge"), *span_aggregates(aggregates))
    )

    # Interior segments are already complete runs and stay partitioned by block. Boundary segments
    # (at most two per block) share one partition per sensor, where adjacent segments are merged.
    merge_window = Window.partitionBy(SENSOR, "_lane").orderBy("first_at")
    within_gap = micros_between(
        F.lag("last_at").over(merge_window), "first_at"
    ) <= to_micros(max_gap)
    return (
        segments.filter("_met OR _edge")
        .withColumn("_lane", F.when(~F.col("_edge"), F.col(BLOCK)))
        .withColumn(
            "_continues",
            (F.col("_piece") == 1) & F.lag("_met").over(merge_window) & within_gap,
        )
        .withColumn("_run", assign_run_id("_continues", merge_window))
        .filter("_met")
        .groupBy(SENSOR, "_lane", "_run")
        .agg(
            *span_merge_aggregates(
                {name: agg_fn for name, (agg_fn, _) in aggregates.items()}
            )
        )
        .drop("_lane", "_run")
    )


def compute_state_durations(
    df: DataFrame, states: Mapping[str, Column], max_duration: timedelta
) -> DataFrame:
    """Compute the total duration, ``held_micros``, per sensor, block and combination of ``states``.

    A row lasts until its sensor's next row, capped at ``max_duration``. The last row has zero duration.
    """

    def capped_duration(start: str, end: Column | str) -> Column:
        return F.least(
            F.zeroifnull(micros_between(start, end)), F.lit(to_micros(max_duration))
        )

    block_totals = (
        df.withColumns(
            {
                **states,
                "_next_at": F.lead(TIME).over(time_ordered_window(SENSOR, BLOCK)),
            }
        )
        .groupBy(SENSOR, BLOCK, *states)
        .agg(
            F.sum(capped_duration(TIME, "_next_at")).alias("_inside"),
            F.min(TIME).alias("_first_at"),
            F.max(F.when(F.col("_next_at").isNull(), F.col(TIME))).alias("_open_since"),
        )
    )
    later_blocks = (
        Window.partitionBy(SENSOR)
        .orderBy(F.desc(BLOCK))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    cross_block_duration = capped_duration(
        "_open_since", F.min("_first_at").over(later_blocks)
    )
    return block_totals.select(
        SENSOR,
        BLOCK,
        *states,
        (F.col("_inside") + cross_block_duration).alias("held_micros")
    )


def as_of_join(
    df: DataFrame,
    blocks: TimeBlocks,
    key: str,
    is_right: Column,
    value_cols: Sequence[str],
    tolerance: timedelta,
) -> DataFrame:
    """Match each left row to the latest right row with the same key, at or before its timestamp.

    ``df`` holds both sides, distinguished by ``is_right``. The ``partner`` struct holds the match's time, sensor
    and ``value_cols``; ties go to the lowest sensor ID. It is null if the key is null or has no match within
    ``tolerance``. Both sides are sorted together rather than joined, to avoid generating row pairs.
    """
    candidate = F.struct(
        TIME, F.bitwise_not(SENSOR).alias("precedence"), SENSOR, *value_cols
    )
    is_candidate = is_right & F.col(key).isNotNull()

    # Carry each block's last right row forward to the later blocks that start within the tolerance.
    candidates = blocks.number(
        df.filter(is_candidate), "_reach", F.unix_micros(TIME) + to_micros(tolerance)
    )
    carried_forward = (
        candidates.filter(F.col("_reach") > F.col(BLOCK))
        .groupBy(key, BLOCK)
        .agg(F.max(candidate).alias("_last"), F.max("_reach").alias("_reach"))
        .select(
            key, F.explode(F.sequence(F.col(BLOCK) + 1, "_reach")).alias(BLOCK), "_last"
        )
        .groupBy(key, BLOCK)
        .agg(F.max("_last").alias("_earlier"))
    )
    latest_match = F.coalesce("_own", "_earlier")
    within_tolerance = micros_between(latest_match[TIME], TIME) <= to_micros(tolerance)
    return (
        df.withColumn(
            "_own",
            F.max(F.when(is_candidate, candidate)).over(
                time_ordered_window(key, BLOCK)
            ),
        )
        .filter(~is_right)
        .join(carried_forward, [key, BLOCK], "left")
        .select(*df.columns, F.when(within_tolerance, latest_match).alias("partner"))
    )
