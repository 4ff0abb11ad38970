"""Grouped metrics, including exact medians that avoid shuffling all of a group's rows to one task.

Percentiles are computed from cumulative counts over a group's *distinct* values. Values are counted
before the shuffle, so even a group with a third of all readings usually reduces to the few hundred
values that a sensor can report. For high-cardinality values, ``running_counts`` distributes the work.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.operators import running_counts
from dewline.operators.joins import null_safe_join
from dewline.schemas import HUMIDITY, SENSOR, TEMPERATURE, TIME
from dewline.session import materialise

# Optional column holding the number of readings that each row represents. See ``preaggregate_counts``.
WEIGHT = "row_weight"

# Optional column flagging the extra rows appended by ``with_duplicate_candidates``.
_REPEAT = "_repeat"

PartialAggregate = tuple[Callable[[Column], Column], Column]
"""A mergeable aggregate function (sum, min or max) and its input expression."""


@dataclass(frozen=True, eq=False)
class MergeableMetric:
    """A metric that ``finish`` computes from partial aggregates, which can be merged in any grouping."""

    parts: tuple[PartialAggregate, ...]
    finish: Callable[..., Column] = lambda value: value


@dataclass(frozen=True)
class Percentile:
    """An exact percentile of a column of finite values, using linear interpolation.

    Set ``few_values`` when every group has low cardinality, such as whole degrees or readings from
    a short period. This saves three shuffles of the counts and never changes the result.
    If there are very many such groups, set ``tasks`` to the number of partitions to use.
    For a column clamped to ``approx_median_bounds``, set ``bracket`` to the key column holding the bounds.
    """

    column: str
    fraction: float
    few_values: bool = False
    bracket: str | None = None
    tasks: int | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.fraction <= 1:
            raise ValueError(
                f"a percentile lies between 0 and 1, not at {self.fraction}"
            )


@dataclass(frozen=True, eq=False)
class DistinctCount:
    """An exact count of distinct value combinations, excluding any that contain a null."""

    columns: tuple[Column | str, ...]


class Instants(DistinctCount):
    """A distinct count of (sensor, second) pairs, nearly all of which are unique. See ``with_duplicate_candidates``."""


Metric = MergeableMetric | Percentile | DistinctCount


def count(condition: Column | None = None) -> Metric:
    """Count all rows, or only those matching ``condition``."""
    weight = F.col(WEIGHT) if condition is None else F.when(condition, F.col(WEIGHT))
    return MergeableMetric(((F.sum, weight),), F.zeroifnull)


def total(column: str) -> Metric:
    """Compute the sum of a column."""
    return MergeableMetric(((F.sum, F.col(column) * F.col(WEIGHT)),))


def minimum(column: str) -> Metric:
    """Compute the minimum of a column."""
    return MergeableMetric(((F.min, F.col(column)),))


def maximum(column: str) -> Metric:
    """Compute the maximum of a column."""
    return MergeableMetric(((F.max, F.col(column)),))


def mean(column: str) -> Metric:
    """Compute the mean of a column's non-null values."""
    value, weight = F.col(column), F.col(WEIGHT)
    return MergeableMetric(
        ((F.sum, value * weight), (F.sum, F.when(value.isNotNull(), weight))),
        F.try_divide,
    )


def first_or_last_value(
    column: str, order_by: Sequence[str], last: bool = True
) -> Metric:
    """Select a column's value from the last (or first) row, ordered by ``order_by``."""
    row = F.when(
        F.col(order_by[0]).isNotNull(),
        F.struct(*order_by, F.col(column).alias("_edge")),
    )
    return MergeableMetric(
        ((F.max if last else F.min, row),), lambda selected_row: selected_row["_edge"]
    )


def median(column: str, few_values: bool = False, tasks: int | None = None) -> Metric:
    """Compute the exact median of a column, averaging the two middle values when the count is even."""
    return Percentile(column, 0.5, few_values, tasks=tasks)


def median_metrics(
    few_values: bool = False, tasks: int | None = None
) -> dict[str, Metric]:
    """Return the ``median_temperature`` and ``median_humidity`` metrics."""
    columns = {"median_temperature": TEMPERATURE, "median_humidity": HUMIDITY}
    return {name: median(column, few_values, tasks) for name, column in columns.items()}


def distinct(*columns: Column | str) -> Metric:
    """Compute the exact distinct count over ``columns``."""
    return DistinctCount(columns)


def distinct_reading_count() -> Metric:
    """Count distinct (sensor, second) pairs, so that duplicate readings count only once."""
    return Instants((F.col(SENSOR), F.unix_seconds(TIME)))


def approx_median_bounds(column: str, accuracy: int = 10_000) -> Column:
    """Aggregate to lower and upper bounds on the median, with about 10 / ``accuracy`` of the rows between them.

    Clamping a column to these bounds preserves the exact median while mapping nearly all values
    to one of the two bounds. The margin is five times the quantile sketch's guaranteed error.
    """
    margin = 5 / accuracy
    return F.percentile_approx(column, [0.5 - margin, 0.5 + margin], accuracy)


def preaggregate_counts(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Pre-aggregate to one row per distinct combination of ``columns``, weighted by its row count.

    Metric results are unchanged, so several metrics can share one scan.
    """
    return _with_default_weight(rows).groupBy(*columns).agg(F.sum(WEIGHT).alias(WEIGHT))


def with_duplicate_candidates(readings: DataFrame) -> DataFrame:
    """Append a flagged, zero-weight copy of each reading that may share its (sensor, second) key with another.

    Metric results are unchanged. Any grouping that computes ``distinct_reading_count`` then shuffles
    only the duplicate candidates; the remaining rows are counted map-side.
    """
    rows = _with_default_weight(readings)
    keyed = rows.withColumn("_instant", F.xxhash64(*distinct_reading_count().columns))
    duplicate_keys = (
        keyed.groupBy("_instant").count().filter(F.col("count") > 1).select("_instant")
    )
    candidates = materialise(
        keyed.join(duplicate_keys, "_instant", "left_semi").drop("_instant"),
        "repeated-instants",
    )
    flagged = candidates.withColumns({_REPEAT: F.lit(True), WEIGHT: F.lit(0)})
    return rows.withColumn(_REPEAT, F.lit(False)).unionByName(flagged)


def aggregate(rows: DataFrame, keys: Sequence[str], /, **metrics: Metric) -> DataFrame:
    """Group by ``keys`` and compute one column per named metric."""
    if not keys:
        return aggregate(
            rows.withColumn("_all", F.lit(True)), ["_all"], **metrics
        ).drop("_all")
    rows = _with_default_weight(rows)
    if not any(isinstance(metric, Percentile) for metric in metrics.values()):
        return _aggregate_rows(rows, keys, metrics)

    distinct_metrics = {
        name: metric
        for name, metric in metrics.items()
        if isinstance(metric, DistinctCount)
    }
    other_metrics = {
        name: metric for name, metric in metrics.items() if name not in distinct_metrics
    }
    result = _aggregate_value_counts(rows, keys, other_metrics)
    if distinct_metrics:
        result = null_safe_join(
            result, _aggregate_rows(rows, keys, distinct_metrics), keys
        )
    return result.select(*keys, *metrics)


def _with_default_weight(rows: DataFrame) -> DataFrame:
    return rows if WEIGHT in rows.columns else rows.withColumn(WEIGHT, F.lit(1))


def _aggregate_rows(
    rows: DataFrame, keys: Sequence[str], metrics: Mapping[str, Metric]
) -> DataFrame:
    def build_agg_expr(metric: Metric) -> Column:
        if isinstance(metric, Instants) and _REPEAT in rows.columns:
            candidate_columns = [
                F.when(F.col(_REPEAT), column) for column in metric.columns
            ]
            singleton_count = F.call_function(
                "count", *metric.columns
            ) - 2 * F.call_function("count", *candidate_columns)
            return singleton_count + F.count_distinct(*candidate_columns)
        if isinstance(metric, DistinctCount):
            return F.count_distinct(*metric.columns)
        return metric.finish(*[agg_func(value) for agg_func, value in metric.parts])

    return rows.groupBy(*keys).agg(
        *[build_agg_expr(metric).alias(name) for name, metric in metrics.items()]
    )


def _aggregate_value_counts(
    rows: DataFrame, keys: Sequence[str], metrics: Mapping[str, Metric]
) -> DataFrame:
    """Compute metrics from value counts, with one ``_slot`` index per percentile column. Other metrics use slot 0."""
    percentiles = [
        metric for metric in metrics.values() if isinstance(metric, Percentile)
    ]
    percentile_columns = list(
        dict.fromkeys(percentile.column for percentile in percentiles)
    )
    partial_aggs, final_aggs = [], []
    for name, metric in metrics.items():
        if isinstance(metric, Percentile):
            final_aggs.append(
                _percentile_in_slot(
                    percentile_columns.index(metric.column), metric.fraction
                ).alias(name)
            )
            continue
        merge_aggs = []
        for agg_func, value in metric.parts:
            partial_name = f"_part_{len(partial_aggs)}"
            partial_aggs.append(agg_func(value).alias(partial_name))
            merge_aggs.append(
                agg_func(F.when(F.col("_slot") == 0, F.col(partial_name)))
            )
        final_aggs.append(metric.finish(*merge_aggs).alias(name))

    values = F.posexplode(
        F.array(*[F.col(name).cast("double") for name in percentile_columns])
    )
    value_counts = (
        rows.select("*", values.alias("_slot", "_value"))
        .groupBy(*keys, "_slot", "_value")
        .agg(F.expr(f"sum(if(_value IS NULL, 0, {WEIGHT})) AS _count"), *partial_aggs)
    )
    if all(percentile.few_values for percentile in percentiles):
        # Repartition by the grouping keys only, so the window and the final aggregation share one shuffle.
        tasks = percentiles[0].tasks
        repartitioned = (
            value_counts.repartition(tasks, *keys)
            if tasks
            else value_counts.repartition(*keys)
        )
        cumulative_counts = running_counts.in_one_task(repartitioned, [*keys, "_slot"])
    else:
        cumulative_counts = running_counts.in_ranges(
            value_counts, [*keys, "_slot"], percentiles[0].bracket
        )
    return cumulative_counts.groupBy(*keys).agg(*final_aggs)


def _percentile_in_slot(slot: int, fraction: float) -> Column:
    position = f"if(_slot = {slot}, (_size - 1) * {float(fraction)!r}D, NULL)"
    lower = f"min(if(_reached > floor({position}), _value, NULL))"
    upper = f"min(if(_reached > ceil({position}), _value, NULL))"
    weight = f"max({position} - floor({position}))"
    return F.expr(
        f"if({lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * {weight})"
    )
