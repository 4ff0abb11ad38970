"""Dashboard filters for time range, season and day/night.

Time bounds are resolved to constants before query planning, so they are pushed down to the Parquet scan.
"""

import operator
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.intervals import Interval
from dewline.functions.times import instant, utc_midnight, utc_date
from dewline.schemas import DAY_NIGHT_LABELS, SEASONS, TIME

TODAY = "today"

_RECENT_LOOKBACK = timedelta(days=2)


def resolve_anchor(readings: DataFrame, anchor: datetime | None = None) -> Column:
    """Return the end timestamp for relative ranges: ``anchor`` if given, otherwise that of the latest reading."""
    if anchor is not None:
        return instant(anchor)
    # Check recent files first, which avoids a full scan as long as sensors are reporting.
    for candidates in (
        filter_time_range(readings, instant(datetime.now(UTC) - _RECENT_LOOKBACK)),
        readings,
    ):
        if (
            latest_micros := candidates.agg(F.unix_micros(F.max(TIME))).first()[0]
        ) is not None:
            break
    return F.timestamp_micros(F.lit(latest_micros).cast("bigint"))


def range_start(range_name: str, anchor: Column) -> Column:
    """Return the start of a relative range: the anchor minus a duration such as ``7d``, or its UTC midnight for ``today``."""
    return (
        utc_midnight(utc_date(anchor))
        if range_name == TODAY
        else Interval.of(range_name).before(anchor)
    )


def in_range(range_name: str, anchor: Column) -> Column:
    """Return whether a reading is within a relative range. The start is inclusive only for ``today``."""
    timestamp = F.col(TIME)
    start = range_start(range_name, anchor)
    return (timestamp >= start if range_name == TODAY else timestamp > start) & (
        timestamp <= anchor
    )


def filter_time_range(
    readings: DataFrame, start: Column, end: Column | None = None
) -> DataFrame:
    """Keep readings between ``start`` and an optional ``end``, both inclusive.

    Also filters on ``year`` and ``month``, when present, to enable partition pruning.
    """
    for compare, bound in [(operator.ge, start)] + (
        [] if end is None else [(operator.le, end)]
    ):
        readings = readings.filter(compare(F.col(TIME), bound))
        if {"year", "month"} <= set(readings.columns):
            bound_month = F.year(utc_date(bound)) * 12 + F.month(utc_date(bound))
            readings = readings.filter(
                compare(F.col("year") * 12 + F.col("month"), bound_month)
            )
    return readings


@dataclass(frozen=True)
class ReadingFilter:
    """Optional filter conditions, combined with AND.

    Attributes:
        last: a relative range such as ``2h``, ``90d``, ``3y`` or ``today``.
        anchor: the end of that range; defaults to the latest timestamp before any filtering.
        day: one UTC calendar day.
        seasons: the seasons to keep.
        day_night: the day/night label to keep.
    """

    last: str | None = None
    anchor: datetime | None = None
    day: date | None = None
    seasons: tuple[str, ...] = ()
    day_night: str | None = None

    def __post_init__(self) -> None:
        if self.last not in (None, TODAY):
            Interval.of(self.last)
        if not set(self.seasons) <= set(SEASONS):
            raise ValueError(f"seasons must be among {SEASONS}, not {self.seasons}")
        if self.day_night not in (None, *DAY_NIGHT_LABELS):
            raise ValueError(
                f"day_night must be one of {DAY_NIGHT_LABELS}, not {self.day_night!r}"
            )

    def apply(
        self, readings: DataFrame, unlabelled: DataFrame | None = None
    ) -> DataFrame:
        """Return the readings that match all conditions.

        If labels are computed on the fly, also pass the same rows as ``unlabelled`` so that the
        anchor can be resolved without labelling every row.
        """
        filtered = readings
        if self.last:
            anchor = resolve_anchor(
                readings if unlabelled is None else unlabelled, self.anchor
            )
            filtered = filter_time_range(
                filtered, range_start(self.last, anchor), anchor
            ).filter(in_range(self.last, anchor))
        if self.day:
            start, end = (
                instant(datetime.combine(self.day, time_of_day))
                for time_of_day in (time.min, time.max)
            )
            filtered = filter_time_range(filtered, start, end)
        if self.seasons:
            filtered = filtered.filter(F.col("season").isin(*self.seasons))
        if self.day_night:
            filtered = filtered.filter(F.col("day_night") == self.day_night)
        return filtered
