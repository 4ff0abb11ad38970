"""Forecast each sensor's mean temperature one day ahead.

A single fleet-wide linear model predicts the change from the previous day's mean using that day's
trend features. To avoid data leakage, nothing measured on or after the forecast date is used.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dewline.functions.values import clamp
from dewline.plans.models.complete_days import HOUR_COLUMNS, complete_days, row_mean
from dewline.schemas import SENSOR
from dewline.session import materialise

log = logging.getLogger(__name__)

# Weight of the "no change" ridge prior, in training examples. Small training sets are shrunk towards it.
_PRIOR_DAYS = 50
# Clamp changes to this many degrees so one sensor's spikes cannot dominate the fleet-wide model.
_MAX_CHANGE = 10.0


@dataclass(frozen=True)
class Forecast:
    """Test set predictions, with the mean absolute errors of the model and the persistence baseline."""

    predictions: DataFrame
    error: float | None
    persistence_error: float | None


def forecast_next_day(
    readings: DataFrame, test_start: date = date(2024, 1, 1)
) -> Forecast:
    """Train on days before ``test_start`` and predict each remaining complete day that follows a complete day."""
    examples = materialise(_build_examples(readings), "forecast-examples").withColumn(
        "features", array_to_vector("signals")
    )
    is_train = F.col("reading_date") < test_start
    train = examples.filter(is_train)
    test = examples.filter(~is_train)

    if train_count := train.count():
        ridge = LinearRegression(
            labelCol="change", regParam=_PRIOR_DAYS / train_count, solver="normal"
        )
        scored = ridge.fit(train).transform(test)
    else:
        log.warning(
            "no two complete days in a row before %s to learn from; repeating the previous day",
            test_start,
        )
        scored = test.withColumn("prediction", F.lit(0.0))
    predicted = (F.col("previous_mean") + F.col("prediction")).alias("predicted_mean")
    predictions = scored.select(
        SENSOR, "reading_date", "actual_mean", "previous_mean", predicted
    )

    mae_exprs = [
        F.avg(F.abs(F.col(name) - F.col("actual_mean")))
        for name in ("predicted_mean", "previous_mean")
    ]
    error, persistence_error = predictions.agg(*mae_exprs).first()
    log.info(
        "mean absolute error: %s for the forecast, %s for repeating the previous day",
        error,
        persistence_error,
    )
    return Forecast(predictions, error, persistence_error)


def _build_examples(readings: DataFrame) -> DataFrame:
    """Build one row per pair of consecutive complete days, with the first day's features and the second day's mean."""
    sensor_window = Window.partitionBy(SENSOR).orderBy("reading_date")
    rolling_window = sensor_window.rowsBetween(-13, 0)
    mean = F.col("day_mean")

    def subtract_rolling_mean(name: str) -> Column:
        return F.col(name) - F.avg(name).over(rolling_window)

    def clamp_change(change: Column) -> Column:
        return clamp(change, -_MAX_CHANGE, _MAX_CHANGE)

    has_previous_day = (
        F.datediff("reading_date", F.lag("reading_date").over(sensor_window)) == 1
    )
    features = [
        F.col("drift"),
        subtract_rolling_mean("drift"),
        subtract_rolling_mean("evening"),
        F.when(has_previous_day, mean - F.lag(mean).over(sensor_window)).otherwise(0.0),
        F.when(
            has_previous_day, F.col("close") - F.lag("close").over(sensor_window)
        ).otherwise(F.col("drift")),
    ]
    first_hour = F.col(HOUR_COLUMNS[0])
    last_hour = F.col(HOUR_COLUMNS[-1])
    pairs = (
        complete_days(readings)
        .withColumns(
            {
                "close": last_hour,
                "drift": last_hour - first_hour,
                "evening": row_mean(HOUR_COLUMNS[-6:]) - mean,
            }
        )
        .withColumns(
            {
                "signals": F.array(*map(clamp_change, features)),
                "next_date": F.lead("reading_date").over(sensor_window),
                "actual_mean": F.lead(mean).over(sensor_window),
            }
        )
    )
    return pairs.filter(F.datediff("next_date", "reading_date") == 1).select(
        SENSOR,
        F.col("next_date").alias("reading_date"),
        "actual_mean",
        mean.alias("previous_mean"),
        "signals",
        clamp_change(F.col("actual_mean") - mean).alias("change"),
    )
