"""Dashboard views over selected time ranges and seasons, with automatically sized buckets."""

import operator
from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.functions.intervals import TARGET_BUCKETS, Interval
from dewline.functions.times import micros_between
from dewline.functions.values import histogram_bin_index, choose_bin_width
from dewline.operators import metrics
from dewline.operators.columns import explode_matching_cases
from dewline.operators.filters import (
    TODAY,
    ReadingFilter,
    in_range,
    range_start,
    resolve_anchor,
)
from dewline.operators.ranking import with_share
from dewline.schemas import (
    AUTUMN,
    HUMIDITY,
    SEASONS,
    SENSOR,
    SPRING,
    SUMMER,
    TEMPERATURE,
    TIME,
    WINTER,
)

ALL = "all"
QUICK_RANGES = ("2h", "12h", "16h", "7d", "30d", "90d", "1y", "2y", "3y", TODAY)
SEASON_SETS = (*[(season,) for season in SEASONS], (SPRING, AUTUMN), (WINTER, SUMMER))

# Maps each numeric field to (column name, is_integer).
HISTOGRAM_FIELDS = {
    "temperature": (TEMPERATURE, False),
    "humidity": (HUMIDITY, False),
    "temp_bin": ("temp_bin", True),
    "year": ("year", True),
}


def summarise_ranges(
    readings: DataFrame,
    ranges: Sequence[str] = QUICK_RANGES,
    anchor: datetime | None = None,
) -> DataFrame:
    """Compute the count, min/max temperature and medians for each relative time range in a single scan."""
    end = resolve_anchor(readings, anchor)
    # Pre-aggregate by a range membership bitmask so only the counts, not the readings, are exploded per range.
    conditions = [in_range(name, end) for name in ranges]
    membership = sum(
        condition.cast("bigint") * 2**bit for bit, condition in enumerate(conditions)
    ).alias("membership")
    counts = metrics.preaggregate_counts(
        readings.filter(reduce(operator.or_, conditions)),
        membership,
        TEMPERATURE,
        HUMIDITY,
    )
    range_names = F.filter(
        F.lit(list(ranges)), lambda _, bit: F.getbit("membership", bit) == 1
    )
    summary = metrics.aggregate(
        counts.withColumn("range_name", F.explode_outer(range_names)),
        ["range_name"],
        reading_count=metrics.count(),
        min_temperature=metrics.minimum(TEMPERATURE),
        median_temperature=metrics.median(TEMPERATURE),
        max_temperature=metrics.maximum(TEMPERATURE),
        median_humidity=metrics.median(HUMIDITY),
    )
    start = F.coalesce(
        *[
            F.when(F.col("range_name") == name, range_start(name, end))
            for name in ranges
        ]
    )
    return summary.select(
        "range_name", start.alias("range_start"), *summary.columns[1:]
    )


def day_view(readings: DataFrame, day: date, width: str = "30m") -> DataFrame:
    """Compute per-sensor counts and medians for one UTC day, in time buckets of ``width``."""
    bucketed = (
        ReadingFilter(day=day)
        .apply(readings)
        .withColumn("bucket_start", Interval.of(width).floor(TIME))
    )
    medians = metrics.median_metrics(few_values=True)
    return metrics.aggregate(
        bucketed, [SENSOR, "bucket_start"], reading_count=metrics.count(), **medians
    )


def season_distributions(
    readings: DataFrame,
    years_back: Sequence[int] = (1, 3),
    season_sets: Sequence[Sequence[str]] = SEASON_SETS,
    anchor: datetime | None = None,
) -> DataFrame:
    """Compute the temperature bin distribution for each season set and lookback period in ``years_back``."""
    end = resolve_anchor(readings, anchor)
    periods = explode_matching_cases(
        readings, "years_back", [(in_range(f"{n}y", end), F.lit(n)) for n in years_back]
    )
    counts = periods.groupBy("years_back", "season", "temp_bin").count()
    cases = [
        (F.col("season").isin(*seasons), F.lit("+".join(seasons)))
        for seasons in season_sets
    ]
    group_keys = ["years_back", "season_set"]
    totals = metrics.aggregate(
        explode_matching_cases(counts, "season_set", cases),
        [*group_keys, "temp_bin"],
        reading_count=metrics.total("count"),
    )
    return with_share(totals, "reading_count", group_keys)


def auto_trend(
    readings: DataFrame,
    ranges: Sequence[str] = ("2h", "7d", "90d", ALL),
    anchor: datetime | None = None,
    target_buckets: int = TARGET_BUCKETS,
) -> DataFrame:
    """Compute the median trend for each range, splitting its readings into about ``target_buckets`` time buckets."""
    end = resolve_anchor(readings, anchor)
    times = [
        F.col(TIME) if name == ALL else F.when(in_range(name, end), F.col(TIME))
        for name in ranges
    ]
    spans = readings.agg(
        *[micros_between(F.min(time), F.max(time)) for time in times]
    ).first()
    widths = [Interval.fitting(span or 0, target_buckets) for span in spans]

    bucket_indices = F.posexplode(
        F.array(*[width.number(time) for width, time in zip(widths, times)])
    )
    bucketed = readings.select("*", bucket_indices.alias("range", "bucket")).filter(
        "bucket IS NOT NULL"
    )
    trend = metrics.aggregate(
        bucketed,
        ["range", "bucket"],
        reading_count=metrics.count(),
        **metrics.median_metrics(),
    )
    starts = [
        F.when(F.col("range") == i, width.start(F.col("bucket")))
        for i, width in enumerate(widths)
    ]
    return trend.select(
        F.get(F.lit(list(ranges)), "range").alias("range_name"),
        F.coalesce(*starts).alias("bucket_start"),
        F.get(F.lit([width.name for width in widths]), "range").alias("bucket_width"),
        *trend.columns[2:],
    )


def auto_histograms(
    readings: DataFrame, target_buckets: int = TARGET_BUCKETS
) -> DataFrame:
    """Compute a histogram per numeric field, using a round bin width that gives about ``target_buckets`` bins."""
    columns = [column for column, _ in HISTOGRAM_FIELDS.values()]
    spans = readings.agg(
        *[F.max(column).cast("double") - F.min(column) for column in columns]
    ).first()
    widths = [
        choose_bin_width(span or 0, is_int, target_buckets)
        for span, (_, is_int) in zip(spans, HISTOGRAM_FIELDS.values())
    ]

    bin_indices = F.array(
        *[
            histogram_bin_index(F.col(column), width)
            for column, width in zip(columns, widths)
        ]
    )
    counts = (
        readings.select(F.posexplode(bin_indices).alias("field", "bar_no"))
        .groupBy("field", "bar_no")
        .count()
    )
    width = F.get(F.lit(widths), "field")
    return counts.select(
        F.get(F.lit(list(HISTOGRAM_FIELDS)), "field").alias("field_name"),
        "bar_no",
        (F.col("bar_no") * width).alias("bar_from"),
        width.alias("bar_width"),
        F.col("count").alias("reading_count"),
    )
