"""Bucket aggregation types that can be nested in a custom panel.

Each type provides ``assign`` to add a bucket key within its ``parents``, ``label`` to format that
key as a string, and ``most``, an upper bound on the number of buckets per parent.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from dewline.functions.intervals import TARGET_BUCKETS, Interval
from dewline.functions.times import micros_between, format_utc_timestamp
from dewline.functions.values import histogram_bin_index, choose_bin_width
from dewline.operators.columns import explode_matching_cases
from dewline.operators.metrics import Metric, minimum
from dewline.operators.ranking import OTHER, RANK, fold_other_terms, top_terms
from dewline.schemas import DAY_NIGHT_LABELS, SEASONS, TIME

MISSING = "__missing__"

ParentBuckets = Mapping[str, "Bucket"]

# Known low-cardinality columns. Top-N selection is skipped when the size covers every value.
_CARDINALITIES = {"season": len(SEASONS), "day_night": len(DAY_NIGHT_LABELS)}
_MAX_BROADCAST_TERMS = 500_000


@dataclass(frozen=True)
class TimeBuckets:
    """Date histogram buckets. If ``width`` is omitted, it is derived from the data's time span."""

    width: Interval | None = None
    column: str = TIME
    most: float = math.inf

    def span(self, min_value: Column, max_value: Column) -> Column:
        return micros_between(min_value, max_value)

    def fitted(self, span: int, data_type: DataType) -> "TimeBuckets":
        width = self.width or Interval.fitting(span)
        return replace(self, width=width, most=span / width.nominal_micros + 3)

    def assign(self, rows: DataFrame, key: str, parents: ParentBuckets) -> DataFrame:
        return rows.withColumn(key, self.width.floor(self.column))

    def label(self, key: str) -> Column:
        return format_utc_timestamp(key)


@dataclass(frozen=True)
class Histogram:
    """Equal-width bins. If ``width`` is omitted, it is chosen to give about ``target`` bins."""

    column: str
    width: float | None = None
    target: int = TARGET_BUCKETS
    most: float = math.inf

    def span(self, min_value: Column, max_value: Column) -> Column:
        return max_value.cast("double") - min_value

    def fitted(self, span: float, data_type: DataType) -> "Histogram":
        width = self.width or choose_bin_width(
            span, isinstance(data_type, IntegralType), self.target
        )
        return replace(self, width=width, most=span / width + 2)

    def assign(self, rows: DataFrame, key: str, parents: ParentBuckets) -> DataFrame:
        return rows.withColumn(key, histogram_bin_index(F.col(self.column), self.width))

    def label(self, key: str) -> Column:
        lower_edge = F.round(F.col(key) * self.width, 12)
        return (
            lower_edge.cast("bigint") if float(self.width).is_integer() else lower_edge
        ).cast("string")


@dataclass(frozen=True)
class Ranges:
    """Named half-open ranges, which may overlap. A bound of None means unbounded."""

    column: str
    bounds: Mapping[str, tuple[float | None, float | None]]

    @property
    def most(self) -> float:
        return len(self.bounds)

    def assign(self, rows: DataFrame, key: str, parents: ParentBuckets) -> DataFrame:
        value = F.col(self.column)
        cases = [
            (
                (F.lit(low).isNull() | (value >= low))
                & (F.lit(high).isNull() | (value < high)),
                F.lit(name),
            )
            for name, (low, high) in self.bounds.items()
        ]
        return explode_matching_cases(rows, key, cases)

    def label(self, key: str) -> Column:
        return F.col(key)


@dataclass(frozen=True)
class Terms:
    """The top ``size`` values per parent bucket, ordered by the ``by`` metric or, if unset, by value.

    ``other`` adds a bucket for all remaining values, and ``missing`` treats null as a value.
    """

    column: str
    size: int
    by: Metric | None = None
    descending: bool = True
    other: bool = True
    missing: bool = False

    @property
    def most(self) -> float:
        return self.size + 1

    @property
    def keeps_all(self) -> bool:
        return self.size >= _CARDINALITIES.get(self.column, math.inf)

    @property
    def score(self) -> Metric:
        return self.by or minimum(self.column)

    def assign(self, rows: DataFrame, key: str, parents: ParentBuckets) -> DataFrame:
        """Add the bucket key. Unless ``keeps_all`` is true, also rank the terms and add the rank column."""
        filtered_df = (
            rows if self.missing else rows.filter(F.col(self.column).isNotNull())
        )
        keyed_df = filtered_df.drop(RANK).withColumn(key, F.col(self.column))
        term_label = F.coalesce(F.col(key).cast("string"), F.lit(MISSING))
        if self.keeps_all:
            return keyed_df.withColumn(key, term_label)

        top_terms_df = top_terms(
            keyed_df, list(parents), key, self.size, self.score, self.descending
        )
        if (
            self.size * math.prod(parent.most for parent in parents.values())
            <= _MAX_BROADCAST_TERMS
        ):
            top_terms_df = F.broadcast(top_terms_df)
        is_top_term = F.col(RANK) <= self.size
        ranked_df = fold_other_terms(keyed_df, top_terms_df, key, self.size).filter(
            is_top_term | F.lit(self.other)
        )
        return ranked_df.withColumn(
            key, F.when(is_top_term, term_label).otherwise(OTHER)
        )

    def label(self, key: str) -> Column:
        return F.col(key)


@dataclass(frozen=True)
class PrecomputedBuckets:
    """Buckets that use an existing column as their key."""

    column: str
    most: float

    def assign(self, rows: DataFrame, key: str, parents: ParentBuckets) -> DataFrame:
        return rows

    def label(self, key: str) -> Column:
        return F.col(key)


Axis = TimeBuckets | Histogram
Bucket = Axis | Ranges | Terms | PrecomputedBuckets
