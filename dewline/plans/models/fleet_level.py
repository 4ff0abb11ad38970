"""Fleet-wide monthly outdoor temperature, adjusted for changes in the set of reporting sensors.

Each sensor's monthly mean (a cell) follows a two-way fixed effects model: a level per month plus an
offset per sensor. A sensor's offset is the mean of its cells minus the mean level of its months.
Substituting this leaves one equation per month, solved by the preconditioned conjugate gradient method.
Each iteration is one Spark pass over the cells, and only per-month vectors are collected to the driver.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dewline.functions.times import utc_month
from dewline.operators.joins import lookup_join
from dewline.operators.register import outdoor_sensors, filter_by_sensors
from dewline.schemas import SENSOR, TEMPERATURE, TIME
from dewline.session import materialise

# Number of months, ranked by sensor count, that the preconditioner inverts directly. This affects only
# the iteration count: one iteration is enough unless faulty clocks spread readings over more months.
_GUIDING_MONTHS = 256
_TOLERANCE = 1e-11

_ENTRY_BYTES = 24


def monthly_levels(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return the outdoor sensor count, ``plain_mean`` and ``adjusted_level`` for each month.

    To make the levels unique, offsets are constrained to average zero within each connected
    component of sensors linked by shared months.
    """
    outdoor = filter_by_sensors(readings, outdoor_sensors(sensors))
    month = F.unix_date(utc_month(TIME)).alias("month")
    cells = materialise(
        outdoor.groupBy(SENSOR, month).agg(F.avg(TEMPERATURE).alias("cell")),
        "monthly-cells",
    )

    sensor_cols = {
        "weight": 1 / _over_sensor_window(F.count("*")),
        "deviation": F.col("cell") - _over_sensor_window(F.avg("cell")),
    }
    summary = (
        cells.withColumns(sensor_cols)
        .groupBy("month")
        .agg(
            F.count("*").alias("sensor_count"),
            F.avg("cell").alias("plain_mean"),
            F.sum("deviation").alias("deviation"),
            F.sum("weight").alias("weight"),
            F.sum(F.col("weight") * F.col("cell")).alias("weighted_cells"),
        )
        .toArrow()
        .sort_by("month")
    )
    levels = _levels(cells, summary) if len(summary) else np.empty(0)
    result = readings.sparkSession.createDataFrame(
        summary.append_column("adjusted_level", pa.array(levels))
    )
    month_start = F.date_from_unix_date("month").alias("month_start")
    return result.select(month_start, "sensor_count", "plain_mean", "adjusted_level")


def _levels(cells: DataFrame, summary: pa.Table) -> np.ndarray:
    columns = {name: summary[name].to_numpy() for name in summary.column_names}
    equations = _LevelEquations(cells, columns["month"], columns["sensor_count"])
    levels = equations.solve(columns["deviation"])
    components = equations.linked_groups()
    offset_sums = np.bincount(
        components, columns["weighted_cells"] - columns["weight"] * levels
    )
    return (
        levels
        + offset_sums[components]
        / np.bincount(components, columns["weight"])[components]
    )


@dataclass(frozen=True)
class _LevelEquations:
    """Linear system that determines the levels of the sorted ``months`` up to a constant per connected component."""

    cells: DataFrame
    months: np.ndarray
    sensor_counts: np.ndarray

    def solve(self, deviations: np.ndarray) -> np.ndarray:
        precondition = self._guide()
        levels = np.zeros(len(self.months))
        residual = deviations
        direction = precondition(residual)
        error = initial_error = residual @ direction
        while error > _TOLERANCE**2 * initial_error:
            matvec = self.sensor_counts * direction - self._through_sensors(
                direction, F.avg, F.sum
            )
            # Only rounding error can put the search direction in the null space (the per-component constants).
            if (curvature := direction @ matvec) <= _TOLERANCE * (
                self.sensor_counts @ direction**2
            ):
                break
            levels = levels + error / curvature * direction
            residual = residual - error / curvature * matvec
            error, previous_error = residual @ precondition(residual), error
            direction = precondition(residual) + error / previous_error * direction
        return levels

    def linked_groups(self) -> np.ndarray:
        """Label each month with the lowest index in its connected component (months linked by shared sensors)."""
        labels = np.arange(len(self.months))
        while (
            (min_labels := self._through_sensors(labels, F.min, F.min)) < labels
        ).any():
            np.minimum.at(labels, labels.copy(), min_labels)
            while (labels[labels] < labels).any():
                labels = labels[labels]
        return labels

    def _through_sensors(
        self, values: np.ndarray, sensor_agg: Callable, month_agg: Callable
    ) -> np.ndarray:
        """Aggregate ``values`` over each sensor's months, then aggregate the results over each month's sensors."""
        by_sensor = self._cells_with(self.months, values).withColumn(
            "value", _over_sensor_window(sensor_agg("value"))
        )
        by_month = by_sensor.groupBy("month").agg(month_agg("value").alias("value"))
        return by_month.toArrow().sort_by("month")["value"].to_numpy()

    def _guide(self) -> Callable[[np.ndarray], np.ndarray]:
        """Build the preconditioner: a pseudoinverse for the months with most sensors, diagonal scaling for the rest."""
        top_indices = np.argsort(-self.sensor_counts, kind="stable")[:_GUIDING_MONTHS]
        indexed_cells = self._cells_with(
            self.months[top_indices], np.arange(len(top_indices))
        )
        by_sensor = indexed_cells.groupBy(SENSOR).agg(
            F.sort_array(F.collect_list("value")), 1 / F.count("*")
        )
        patterns = (
            by_sensor.toDF(SENSOR, "places", "weight")
            .groupBy("places")
            .agg(_summed_weight())
        )
        pairs = patterns.withColumn("row", F.explode("places")).withColumn(
            "column", F.explode("places")
        )
        overlaps = pairs.groupBy("row", "column").agg(_summed_weight()).toArrow()
        row, column, overlap = (values.to_numpy() for values in overlaps.columns)

        block = np.diag(self.sensor_counts[top_indices].astype(float))
        block[row, column] -= overlap
        inverse = np.linalg.pinv(block, _TOLERANCE, hermitian=True)

        def precondition(residual: np.ndarray) -> np.ndarray:
            preconditioned = residual / self.sensor_counts
            preconditioned[top_indices] = inverse @ residual[top_indices]
            return preconditioned

        return precondition

    def _cells_with(self, months: np.ndarray, values: np.ndarray) -> DataFrame:
        lookup = self.cells.sparkSession.createDataFrame(
            pa.table({"month": months, "value": values})
        )
        return lookup_join(
            self.cells, lookup, "month", "left", size=_ENTRY_BYTES * len(months)
        )


def _over_sensor_window(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy(SENSOR))


def _summed_weight() -> Column:
    return F.sum("weight").alias("weight")
