"""Time intervals in dashboard notation (``30m``, ``7d``, ``1y``), used for bucket widths and time ranges."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from dewline.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    MINUTE_SECONDS,
    SECOND_MICROS,
    micros_between,
    utc_midnight,
    utc_date,
)

_WEEK_SECONDS = 7 * DAY_SECONDS
_FIRST_MONDAY_OFFSET = 4 * DAY_SECONDS
_UNIT_SECONDS = {
    "s": 1,
    "m": MINUTE_SECONDS,
    "h": HOUR_SECONDS,
    "d": DAY_SECONDS,
    "w": _WEEK_SECONDS,
}
_UNIT_MONTHS = {"mo": 1, "M": 1, "q": 3, "y": 12}

# Candidate widths for automatic bucketing of a time axis.
AUTO_WIDTHS = "1s 5s 10s 30s 1m 5m 10m 30m 1h 3h 12h 1d 7d 1mo 3mo 1y".split()
TARGET_BUCKETS = 50


@dataclass(frozen=True)
class Interval:
    """A fixed number of seconds or a number of calendar months.

    Buckets are aligned in UTC: whole weeks to Mondays, months to January, all others to midnight.
    """

    name: str
    seconds: int = 0
    months: int = 0

    @classmethod
    def of(cls, name: str) -> "Interval":
        """Parse a count and a unit: ``s``, ``m``, ``h``, ``d``, ``w``, ``mo`` (or ``M``), ``q``, ``y``."""
        match = re.fullmatch(r"([1-9][0-9]*)?(mo|[smhdwMqy])", name)
        if not match:
            raise ValueError(f"not a length of time such as 30m, 7d or 1y: {name!r}")
        count, unit = int(match[1] or 1), match[2]
        return cls(
            name, count * _UNIT_SECONDS.get(unit, 0), count * _UNIT_MONTHS.get(unit, 0)
        )

    @classmethod
    def fitting(
        cls, span_micros: int, target_buckets: int = TARGET_BUCKETS
    ) -> "Interval":
        """Return the smallest of ``AUTO_WIDTHS`` that covers the span in ``target_buckets``, else the largest."""
        widths = [cls.of(name) for name in AUTO_WIDTHS]
        return next(
            (
                width
                for width in widths
                if width.nominal_micros * target_buckets >= span_micros
            ),
            widths[-1],
        )

    @property
    def nominal_micros(self) -> int:
        """The duration in microseconds, assuming 30-day months."""
        return (self.seconds + self.months * 30 * DAY_SECONDS) * SECOND_MICROS

    @property
    def _origin(self) -> int:
        return 0 if self.seconds % _WEEK_SECONDS else _FIRST_MONDAY_OFFSET

    def number(self, timestamp: Column | str) -> Column:
        """Return the index of the bucket containing ``timestamp``. Adjacent buckets have consecutive indices."""
        if self.months:
            date = utc_date(timestamp)
            return F.floor((F.year(date) * 12 + F.month(date) - 1) / self.months)
        return F.floor((F.unix_seconds(timestamp) - self._origin) / self.seconds)

    def start(self, bucket_index: Column) -> Column:
        """Return the start timestamp of the bucket with the given index."""
        if self.months:
            months_since_epoch = (bucket_index * self.months - 1970 * 12).cast("int")
            return utc_midnight(
                F.add_months(F.expr("DATE '1970-01-01'"), months_since_epoch)
            )
        return F.timestamp_seconds(bucket_index * self.seconds + self._origin)

    def floor(self, timestamp: Column | str) -> Column:
        """Round ``timestamp`` down to the start of its bucket."""
        return self.start(self.number(timestamp))

    def before(self, timestamp: Column) -> Column:
        """Subtract this interval from ``timestamp``, clamping to month end if the target month is too short."""
        if self.months:
            date = utc_date(timestamp)
            duration_micros = micros_between(
                utc_midnight(F.add_months(date, -self.months)), utc_midnight(date)
            )
        else:
            duration_micros = F.lit(self.seconds * SECOND_MICROS)
        return F.timestamp_micros(F.unix_micros(timestamp) - duration_micros)
