"""Gap filling for bucketed time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dewline.functions.intervals import Interval
from dewline.functions.times import micros_between

# Gaps are filled in chunks of this many buckets, so array size is bounded regardless of gap length.
_FILL_CHUNK_SIZE = 10_000


def fill_linear(
    series: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    width: Interval,
    max_missing: int | None = None,
) -> DataFrame:
    """Fill the missing buckets between observed ones by linear interpolation.

    ``series`` has one row per key and bucket, so the time range bounds each window partition's size. Gaps of
    more than ``max_missing`` buckets are not filled. The ``interpolated`` column flags the added rows.
    """
    window = Window.partitionBy(*keys).orderBy(time_col)
    next_values = {
        f"_next_{name}": F.lead(name).over(window) for name in (time_col, *value_cols)
    }
    missing_count = width.number(f"_next_{time_col}") - width.number(time_col) - 1
    fill_count = (
        missing_count
        if max_missing is None
        else F.when(missing_count <= max_missing, missing_count)
    )
    exploded = (
        series.withColumns(next_values)
        .withColumn("_missing", F.coalesce(fill_count, F.lit(0)))
        .selectExpr(
            "*", f"explode(sequence(0L, _missing, {_FILL_CHUNK_SIZE})) AS _from"
        )
        .selectExpr(
            "*",
            f"explode(sequence(_from, least(_from + {_FILL_CHUNK_SIZE - 1}, _missing))) AS _step",
        )
    )
    is_filled = F.col("_step") > 0
    bucket_start = width.start(width.number(time_col) + F.col("_step"))
    fraction = F.try_divide(
        micros_between(time_col, bucket_start),
        micros_between(time_col, f"_next_{time_col}"),
    )
    interpolated = {
        name: F.when(
            is_filled, F.col(name) + (F.col(f"_next_{name}") - F.col(name)) * fraction
        ).otherwise(F.col(name))
        for name in value_cols
    }
    return exploded.withColumns(
        {time_col: bucket_start, **interpolated, "interpolated": is_filled}
    ).select(*series.columns, "interpolated")
