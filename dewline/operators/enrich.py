"""Row-level enrichment of readings for batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.functions.seasons import get_season
from dewline.functions.times import utc_date, truncate_to_second
from dewline.functions.values import floor_to_bin
from dewline.operators.solar import DEFAULT_LOCATION, Location, with_day_night
from dewline.schemas import ENRICHED_TYPES, TEMPERATURE, TIME

DEFAULT_BIN_SIZE = 1


def with_temp_bin(readings: DataFrame, bin_size: int = DEFAULT_BIN_SIZE) -> DataFrame:
    """Add ``temp_bin``: the temperature rounded down to a multiple of ``bin_size``."""
    return readings.withColumn("temp_bin", floor_to_bin(F.col(TEMPERATURE), bin_size))


def with_calendar(readings: DataFrame) -> DataFrame:
    """Add the UTC ``year``, ``month``, ``day`` and ``season``."""
    date = utc_date(TIME)
    return readings.withColumns(
        {
            "year": F.year(date),
            "month": F.month(date),
            "day": F.dayofmonth(date),
            "season": get_season(date),
        }
    )


def with_labels(
    readings: DataFrame,
    bin_size: int = DEFAULT_BIN_SIZE,
    location: Location = DEFAULT_LOCATION,
) -> DataFrame:
    """Add the temperature bin, date parts, season and day/night label, keeping timestamps and values at full precision."""
    return with_calendar(with_temp_bin(with_day_night(readings, location), bin_size))


def enrich(
    readings: DataFrame,
    bin_size: int = DEFAULT_BIN_SIZE,
    location: Location = DEFAULT_LOCATION,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Label readings and cast them to the storage schema: whole-second timestamps and floats.

    Bins are computed before downcasting, which could round a temperature into the next bin.
    The columns in ``keep`` come first in the result; other extra columns are dropped.
    """
    labelled = with_labels(readings, bin_size, location).withColumn(
        TIME, truncate_to_second(TIME)
    )
    return labelled.select(
        *keep,
        *[F.col(name).cast(data_type) for name, data_type in ENRICHED_TYPES.items()]
    )
