"""Hourly temperature profiles for days on which a sensor reported in all 24 hours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.times import utc_date, utc_hour
from dewline.schemas import SENSOR, TEMPERATURE, TIME

HOUR_COLUMNS = [f"hour_{hour:02}" for hour in range(24)]


def complete_days(readings: DataFrame) -> DataFrame:
    """Return hourly mean temperatures and their ``day_mean`` per sensor and complete UTC ``reading_date``."""
    # Unlike ``pivot``, which aggregates twice, conditional aggregation shuffles only one row per day.
    means = [
        F.expr(f"avg(if(hour = {hour}, {TEMPERATURE}, NULL)) AS {name}")
        for hour, name in enumerate(HOUR_COLUMNS)
    ]
    days = (
        readings.withColumn("hour", utc_hour(TIME))
        .groupBy(SENSOR, utc_date(TIME).alias("reading_date"))
        .agg(*means)
    )
    return days.dropna().withColumn("day_mean", row_mean(HOUR_COLUMNS))


def row_mean(columns: list[str]) -> Column:
    """Return the row-wise mean of ``columns``."""
    return F.expr(" + ".join(columns)) / len(columns)
