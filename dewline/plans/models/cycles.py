"""Least-squares regressions from sums of cross products, using one scan and shuffling one row per group and task."""

import math
from datetime import datetime
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.matrices import gauss_jordan_eliminate
from dewline.functions.times import (
    DAY_SECONDS,
    SECOND_MICROS,
    instant,
    micros_between,
    utc_date,
    utc_hour,
)
from dewline.operators.columns import with_computed_once
from dewline.operators.enrich import with_calendar
from dewline.schemas import HUMIDITY, SENSOR, TEMPERATURE, TIME

_YEAR_DAYS = 365.25
_TERMS = (
    "constant",
    "years",
    "yearly_sin",
    "yearly_cos",
    "daily_sin",
    "daily_cos",
    "response",
)

# A term is collinear if its residual mean square, after regressing on the earlier terms, is below this threshold.
_COLLINEARITY_TOLERANCE = 1e-12
_VARIATION_TOLERANCE = 1e-9


def fit_cycles_and_trend(
    readings: DataFrame,
    origin: datetime = datetime(2023, 1, 1),
    min_span_days: int = 365,
    min_months: int = 6,
    min_hours: int = 12,
) -> DataFrame:
    """Fit each sensor's temperature with an intercept at ``origin``, a linear trend, and yearly and daily harmonics.

    Sensors are excluded if their readings span too short a period, cover too few months of the
    year or hours of the day, or give a rank-deficient design matrix.
    """
    days = F.col("days")
    years = days / _YEAR_DAYS
    yearly = 2 * math.pi * years
    daily = 2 * math.pi * days
    terms = [
        F.lit(1.0),
        years,
        F.sin(yearly),
        F.cos(yearly),
        F.sin(daily),
        F.cos(daily),
        F.col(TEMPERATURE),
    ]
    design = readings.withColumn(
        "days", micros_between(instant(origin), TIME) / (DAY_SECONDS * SECOND_MICROS)
    ).select(
        SENSOR,
        TIME,
        F.month(utc_date(TIME)).alias("month"),
        utc_hour(TIME).alias("hour"),
        *[term.cast("double").alias(name) for name, term in zip(_TERMS, terms)],
    )
    pairs = list(combinations_with_replacement(range(len(_TERMS)), 2))
    sums = design.groupBy(SENSOR).agg(
        F.count("*").alias("reading_count"),
        micros_between(F.min(TIME), F.max(TIME)).alias("span"),
        *[
            F.expr(f"bit_count(bit_or(shiftleft(1, {part}))) AS {part}s_seen")
            for part in ("month", "hour")
        ],
        *[
            F.expr(f"sum({_TERMS[i]} * {_TERMS[j]}) AS product_{i}_{j}")
            for i, j in pairs
        ],
    )
    eligible_sensors = sums.filter(
        (F.col("span") >= min_span_days * DAY_SECONDS * SECOND_MICROS)
        & (F.col("months_seen") >= min_months)
        & (F.col("hours_seen") >= min_hours)
    )
    indices = range(len(_TERMS))
    gram_matrix = F.array(
        *[
            F.array(*[f"product_{min(i, j)}_{max(i, j)}" for j in indices])
            for i in indices
        ]
    )
    solution = gauss_jordan_eliminate(
        gram_matrix, len(_TERMS) - 1, _COLLINEARITY_TOLERANCE * F.col("reading_count")
    )

    def get_estimate(term: str) -> Column:
        return F.col("solution")[_TERMS.index(term)][len(_TERMS) - 1]

    return (
        with_computed_once(eligible_sensors, "solution", solution)
        .filter("solution IS NOT NULL")
        .select(
            SENSOR,
            "reading_count",
            get_estimate("constant").alias("base_level"),
            get_estimate("years").alias("trend_per_year"),
            F.hypot(get_estimate("yearly_sin"), get_estimate("yearly_cos")).alias(
                "yearly_amplitude"
            ),
            F.hypot(get_estimate("daily_sin"), get_estimate("daily_cos")).alias(
                "daily_amplitude"
            ),
            F.sqrt(
                F.greatest(get_estimate("response"), F.lit(0.0))
                / F.col("reading_count")
            ).alias("rmse"),
        )
    )


def estimate_humidity_effect(readings: DataFrame) -> DataFrame:
    """Regress temperature on humidity per season, with a fixed effect for each (sensor, hour of day) pair."""
    row_count = F.count("*")
    group_stats = (
        with_calendar(readings)
        .groupBy("season", SENSOR, utc_hour(TIME))
        .agg(
            row_count.alias("size"),
            (row_count * F.var_pop(HUMIDITY)).alias("humidity_squares"),
            (row_count * F.var_pop(TEMPERATURE)).alias("temperature_squares"),
            (row_count * F.covar_pop(TEMPERATURE, HUMIDITY)).alias("products"),
        )
    )
    ss_xx = F.sum("humidity_squares")
    ss_yy = F.sum("temperature_squares")
    ss_xy = F.sum("products")
    has_variance = F.least(ss_xx, ss_yy) >= _VARIATION_TOLERANCE
    return group_stats.groupBy("season").agg(
        F.sum("size").alias("reading_count"),
        F.when(has_variance, ss_xy / ss_xx).alias("degrees_per_point"),
        F.when(has_variance, ss_xy * ss_xy / (ss_xx * ss_yy)).alias("r_squared"),
    )
