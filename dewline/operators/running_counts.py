"""Cumulative counts over each group's distinct values, used by ``metrics`` to compute percentiles.

Both functions take one row per group and ``_value``, with its ``_count``. They add ``_reached``,
the cumulative count up to and including that value, and ``_size``, the group's total count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Ranges are log-scaled: 0.005 wide around 20, with 170,000 in total between -1e9 and 1e9.
_RANGES_PER_UNIT = 4_096


def in_one_task(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute cumulative counts by sorting each group's values in a single task."""
    order = _value_window(*group)
    return counts.withColumns(
        {
            "_reached": _running_sum("_count", order),
            "_size": _partition_sum("_count", order),
        }
    )


def in_ranges(
    counts: DataFrame, group: Sequence[str], bracket: str | None = None
) -> DataFrame:
    """Compute cumulative counts by sorting narrow value ranges separately, to support high-cardinality groups.

    The last row of each range is shuffled to the group's null ``_lane`` partition, where range totals are
    accumulated and then propagated back to each range. All other rows stay partitioned by range.

    For tightly clustered values, ``bracket`` names a ``[low, high]`` array column to split into equal-width ranges.
    """
    scaled_value = F.signum("_value") * F.log1p(F.abs("_value"))
    if bracket:
        low, high = F.get(bracket, 0), F.get(bracket, 1)
        scaled_value = F.zeroifnull(F.try_divide(F.col("_value") - low, high - low))
    range_window = _value_window(*group, "_range")
    merge_window = _value_window(*group, "_lane")
    merge_partition = F.when(
        F.lead("_value").over(range_window).isNotNull(), F.col("_range")
    )
    totals = {
        "_before": _running_sum("_inside", merge_window) - F.col("_inside"),
        "_size": _partition_sum("_inside", merge_window),
    }
    return (
        counts.withColumn("_range", F.floor(scaled_value * _RANGES_PER_UNIT))
        .withColumns(
            {"_inside": _running_sum("_count", range_window), "_lane": merge_partition}
        )
        .withColumns(
            {
                name: F.when(F.col("_lane").isNull(), total)
                for name, total in totals.items()
            }
        )
        .withColumns({name: _partition_sum(name, range_window) for name in totals})
        .withColumn("_reached", F.col("_before") + F.col("_inside"))
    )


def _value_window(*partition_cols: str) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy("_value")


def _running_sum(column: str, order: WindowSpec) -> Column:
    return F.sum(column).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _partition_sum(column: str, order: WindowSpec) -> Column:
    return F.sum(column).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
