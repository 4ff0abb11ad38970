"""Estimate each sensor's normal temperature range per season using sigma clipping.

Clipping needs only a group's distinct temperatures and their counts. Low-cardinality groups, typical
at normal sensor resolution, are collected into a single row and run all iterations in one task.
Larger groups stay distributed, with a Spark job per iteration. Both methods are exact.
"""

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.operators.enrich import with_calendar
from dewline.schemas import SENSOR, TEMPERATURE
from dewline.session import materialise

_KEYS = [SENSOR, "season", "group_count"]
_SUMMARY_COLUMNS = ("min_temperature", "mean_temperature", "max_temperature")
_TOLERANCE = 1e-9


def compute_clipped_baseline(
    readings: DataFrame, sigmas: float = 3.0, max_values_in_row: int = 2_000
) -> DataFrame:
    """Iteratively drop temperatures more than ``sigmas`` standard deviations from the mean until convergence.

    ``rounds`` counts the iterations that removed outliers. The temperature statistics cover the remaining readings.
    """
    if sigmas < 1:
        raise ValueError(
            "clipping at less than one deviation can discard every reading"
        )
    counts = (
        with_calendar(readings)
        .groupBy(SENSOR, "season", F.col(TEMPERATURE).cast("double").alias("value"))
        .count()
    )
    group_sizes = counts.groupBy(SENSOR, "season").agg(
        F.sum("count").alias("group_count"),
        (F.count("*") <= max_values_in_row).alias("fits_in_row"),
    )
    value_counts = materialise(counts.join(group_sizes, [SENSOR, "season"]), "clipping")

    small = value_counts.where("fits_in_row")
    large = value_counts.where("NOT fits_in_row")
    clipped = reduce(
        DataFrame.unionByName,
        _sigma_clip_distributed(large, sigmas),
        _sigma_clip_arrays(small, sigmas),
    )
    removed_count = (F.col("group_count") - F.col("kept_count")).alias("removed_count")
    return clipped.select(
        SENSOR, "season", "rounds", "kept_count", removed_count, *_SUMMARY_COLUMNS
    )


def _sigma_clip_arrays(value_counts: DataFrame, sigmas: float) -> DataFrame:
    def clip(values: np.ndarray, counts: np.ndarray) -> tuple:
        for iteration in itertools.count():
            mean = values @ counts / counts.sum()
            distances = np.abs(values - mean)
            is_inlier = (
                distances
                <= sigmas * np.sqrt(distances**2 @ counts / counts.sum()) + _TOLERANCE
            )
            if is_inlier.all():
                return iteration, counts.sum(), values.min(), mean, values.max()
            values = values[is_inlier]
            counts = counts[is_inlier]

    @F.pandas_udf(
        ", ".join(
            [
                "rounds int",
                "kept_count bigint",
                *[f"{name} double" for name in _SUMMARY_COLUMNS],
            ]
        )
    )
    def clip_udf(values: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(clip, values, counts),
            columns=["rounds", "kept_count", *_SUMMARY_COLUMNS],
        )

    groups = value_counts.groupBy(*_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("value", "count"))).alias("cells")
    )
    return groups.withColumn("clipped", clip_udf("cells.value", "cells.count")).select(
        *_KEYS, "clipped.*"
    )


def _sigma_clip_distributed(
    value_counts: DataFrame, sigmas: float
) -> Iterator[DataFrame]:
    """Yield the results for the groups that converge in each iteration."""
    value = F.col("value")
    distance = F.col("distance")
    stats = [
        agg_fn(value).alias(name)
        for name, agg_fn in zip(_SUMMARY_COLUMNS, (F.min, _weighted_mean, F.max))
    ]
    threshold = sigmas * F.sqrt(_weighted_mean(distance * distance)) + _TOLERANCE

    for iteration in itertools.count():
        if value_counts.isEmpty():
            return
        means = value_counts.groupBy(*_KEYS).agg(_weighted_mean(value).alias("mean"))
        deviations = value_counts.join(means, _KEYS).withColumn(
            "distance", F.abs(value - F.col("mean"))
        )
        limits = deviations.groupBy(*_KEYS).agg(
            threshold.alias("reach"), (F.max(distance) <= threshold).alias("unchanged")
        )
        within_limits = deviations.join(limits, _KEYS).where("distance <= reach")
        inliers = materialise(
            within_limits.select(*_KEYS, "value", "count", "unchanged"), "clipping"
        )
        converged = inliers.where("unchanged").groupBy(*_KEYS)
        yield converged.agg(
            F.lit(iteration).alias("rounds"), F.sum("count").alias("kept_count"), *stats
        )
        value_counts = inliers.where("NOT unchanged").drop("unchanged")


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * F.col("count")) / F.sum("count")
