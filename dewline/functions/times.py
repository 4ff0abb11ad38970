"""UTC date and time arithmetic on Unix epoch values, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_SECONDS = 60
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
SECOND_MICROS = 1_000_000

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds, the unit used to compare timestamps."""
    return duration // timedelta(microseconds=1)


def instant(dt: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return F.timestamp_micros(F.lit(to_micros(aware_dt - _EPOCH)))


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def truncate_to_second(timestamp: Column | str) -> Column:
    """Truncate a timestamp to second precision."""
    return F.timestamp_seconds(F.unix_seconds(timestamp))


def second_of_day(timestamp: Column | str) -> Column:
    """Return the number of whole seconds since UTC midnight."""
    return F.pmod(F.unix_seconds(timestamp), F.lit(DAY_SECONDS))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return F.floor(second_of_day(timestamp) / HOUR_SECONDS).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date."""
    return F.date_from_unix_date(period_index(timestamp, DAY_SECONDS).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the UTC calendar month."""
    return F.trunc(utc_date(timestamp), "month")


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp at the start of ``date`` in UTC."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * DAY_SECONDS)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC as ``2024-01-10 18:20:00``."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")


def format_iso_timestamp(timestamp: Column | str, fraction_digits: int = 6) -> Column:
    """The UTC time as ``2024-01-10T18:20:00.000000Z``."""
    fraction = F.lpad(
        F.pmod(F.unix_micros(timestamp), F.lit(SECOND_MICROS)).cast("string"), 6, "0"
    )
    datetime_text = F.replace(format_utc_timestamp(timestamp), F.lit(" "), F.lit("T"))
    return F.concat(
        datetime_text, F.lit("."), F.substring(fraction, 1, fraction_digits), F.lit("Z")
    )
