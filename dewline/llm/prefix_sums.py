"""Running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dewline.llm.staging import ScratchSpace


def with_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[str],
    scratch: ScratchSpace,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the inclusive running total of ``value`` within each ``by`` group.

    ``order_by`` must have no ties, and ``by`` must contain no nulls. Rows are range-partitioned, so a
    large group spans several partitions. Each partition computes a local running total and adds the
    totals of the preceding ones. The partitions are materialised because Spark resamples the range
    boundaries for every job.
    """
    partitioned = scratch.write(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    offset_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*by, "_range")
        .agg(F.sum(value).alias("_total"))
        .select(
            *by,
            "_range",
            F.zeroifnull(F.sum("_total").over(offset_window)).alias("_offset")
        )
    )
    running_window = (
        Window.partitionBy(*by, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.col("_offset") + F.sum(value).over(running_window)
    return partitioned.join(offsets, [*by, "_range"]).select(
        *df.columns, total.alias(output_col)
    )
