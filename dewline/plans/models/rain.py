"""Classify rainy days from outdoor readings, using logistic regression trained on manual rain notes.

Rainy days are more humid and cooler than usual, with little variation between day and night.
The baseline is each sensor's own rolling average, which cancels out climate and calibration differences.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dewline.functions.times import utc_date
from dewline.functions.values import clamp
from dewline.operators.joins import lookup_join
from dewline.operators.register import outdoor_sensors, sensors_with_site
from dewline.schemas import HUMIDITY, SENSOR, SITE, TEMPERATURE, TIME
from dewline.session import materialise

log = logging.getLogger(__name__)

_BASELINE_DAYS = 30


@dataclass(frozen=True)
class RainEstimate:
    """Predicted probabilities for the test set, and its ROC AUC if both classes are present."""

    predictions: DataFrame
    area_under_roc: float | None


def estimate_rain(
    readings: DataFrame,
    sensors: DataFrame,
    rain_notes: DataFrame,
    test_from: date = date(2024, 1, 1),
) -> RainEstimate:
    """Train on labelled days before ``test_from`` and predict ``rain_probability`` per site and day from then on."""
    labelled = _build_site_day_features(readings, sensors).join(
        _build_labels(rain_notes), [SITE, "reading_date"], "left"
    )
    dataset = materialise(labelled, "rain-days").withColumns(
        {
            "features": array_to_vector("signals"),
            "label": F.col("noted_rain").cast("double"),
        }
    )
    is_train = F.col("reading_date") < test_from
    train_df = dataset.filter(is_train & F.col("label").isNotNull())
    test_df = dataset.filter(~is_train)
    train_positives, train_negatives, test_positives, test_negatives = dataset.agg(
        *[
            F.count_if(in_split & (F.col("noted_rain") == rained))
            for in_split in (is_train, ~is_train)
            for rained in (True, False)
        ]
    ).first()

    if train_positives and train_negatives:
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(train_df)
        scored = model.transform(test_df).withColumn(
            "rain_probability", vector_to_array("probability")[1]
        )
    else:
        # Training needs both classes, so fall back to the Laplace-smoothed base rate of rain.
        scored = test_df.withColumn(
            "rain_probability",
            F.lit((train_positives + 1) / (train_positives + train_negatives + 2)),
        )

    auc = None
    if test_positives and test_negatives:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="rain_probability")
        auc = evaluator.evaluate(scored.filter("label IS NOT NULL"))
    log.info(
        "area under the ROC curve on %d held-out labels: %s",
        test_positives + test_negatives,
        auc,
    )
    return RainEstimate(
        scored.select(
            SITE, "reading_date", "reading_count", "noted_rain", "rain_probability"
        ),
        auc,
    )


def _build_labels(rain_notes: DataFrame) -> DataFrame:
    """Return the latest non-null ``rained`` value for each site and date."""
    notes = rain_notes.filter("rained IS NOT NULL").withColumnRenamed(
        "noted_on", "reading_date"
    )
    return notes.groupBy(SITE, "reading_date").agg(
        F.max_by("rained", "note_id").alias("noted_rain")
    )


def _build_site_day_features(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return the outdoor ``reading_count`` and count-weighted mean features (``signals``) per site and UTC date."""
    humidity = clamp(F.col(HUMIDITY), 0.0, 100.0)
    temperature = clamp(F.col(TEMPERATURE), -90.0, 60.0)
    daily_aggs = {
        "mean_humidity": F.avg(humidity),
        "humidity_swing": F.stddev_pop(humidity),
        "mean_temperature": F.avg(temperature),
        "temperature_swing": F.stddev_pop(temperature),
    }
    baseline_window = (
        Window.partitionBy(SENSOR)
        .orderBy("reading_date")
        .rowsBetween(1 - _BASELINE_DAYS, 0)
    )
    anomalies = {
        f"unusual_{name}": F.col(name) - F.avg(name).over(baseline_window)
        for name in daily_aggs
    }
    sensor_days = (
        lookup_join(readings, sensors_with_site(outdoor_sensors(sensors)), SENSOR)
        .groupBy(SENSOR, SITE, utc_date(TIME).alias("reading_date"))
        .agg(
            F.count("*").alias("weight"),
            *[expr.alias(name) for name, expr in daily_aggs.items()],
        )
        .withColumns(anomalies)
    )
    features = [
        F.sum(F.col(name) * F.col("weight")) / F.sum("weight")
        for name in (*daily_aggs, *anomalies)
    ]
    return sensor_days.groupBy(SITE, "reading_date").agg(
        F.sum("weight").alias("reading_count"), F.array(*features).alias("signals")
    )
