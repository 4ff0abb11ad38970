"""Seasons defined by fixed calendar dates that apply to all sites."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dewline.schemas import AUTUMN, SPRING, SUMMER, WINTER

# Each season starts on the 21st of its month.
START_MONTHS = {SPRING: 3, SUMMER: 6, AUTUMN: 9, WINTER: 12}
START_DAY = 21


def _align_to_season_months(date: Column) -> Column:
    """Shift dates back so that seasons start on the first of a month and span three whole months."""
    return F.date_sub(date, START_DAY - 1)


def get_season(date: Column) -> Column:
    """Return the season for a date. Null dates default to winter."""
    season_by_month = {
        (start_month + offset - 1) % 12 + 1: season
        for season, start_month in START_MONTHS.items()
        for offset in range(3)
    }
    season_names = F.lit([season_by_month[month] for month in range(1, 13)])
    return F.coalesce(
        F.element_at(season_names, F.month(_align_to_season_months(date))),
        F.lit(WINTER),
    )


def season_start(date: Column) -> Column:
    """Return the start date of the season containing ``date``."""
    shifted_date = _align_to_season_months(date)
    first_month = F.add_months(
        F.trunc(shifted_date, "month"), -(F.month(shifted_date) % 3)
    )
    return F.date_add(first_month, START_DAY - 1)
