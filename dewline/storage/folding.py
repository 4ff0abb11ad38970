"""Merge-on-read support for tables that store partial aggregates."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.operators.spans import merge_spans


@dataclass(frozen=True)
class MergeOnReadSpec:
    """Rules for merging rows with the same ``keys``. ``columns`` maps each other column to a SQL aggregate.

    Updates only append their own rows, regardless of table size. If ``max_gap_seconds`` is set, rows
    are treated as time spans and are merged only when the gap between them does not exceed it.
    """

    keys: Sequence[str]
    columns: Mapping[str, str]
    max_gap_seconds: float | None = None

    def apply(self, df: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
        """Merge rows by key. If ``partition_cols`` are given, assign each merged row to the latest partition."""
        agg_exprs = {
            **{
                name: f"max({name})" for name in partition_cols if name not in self.keys
            },
            **self.columns,
        }
        if self.max_gap_seconds is None:
            merged_df = df.groupBy(*self.keys).agg(
                *[F.expr(sql).alias(name) for name, sql in agg_exprs.items()]
            )
        else:
            aggregators = dict.fromkeys(agg_exprs, lambda name: F.expr(agg_exprs[name]))
            merged_df = merge_spans(
                df, self.keys, timedelta(seconds=self.max_gap_seconds), **aggregators
            )
        return merged_df.select(*df.columns)
