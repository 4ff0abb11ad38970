"""Small helpers for adding columns."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column so that downstream filters do not re-evaluate it.

    Catalyst's predicate pushdown inlines projected expressions into filters, which would parse
    each message once per condition. Wrapping the expression in a generator prevents this.
    """
    return df.select("*", F.explode(F.array(expression)).alias(name))


def explode_matching_cases(
    df: DataFrame, name: str, cases: Sequence[tuple[Column, Column]]
) -> DataFrame:
    """Emit each row once per matching ``(condition, value)`` case, with the value in column ``name``.

    This lets overlapping subsets be aggregated together in a single scan, which skips rows
    that match no condition.
    """
    filtered = df.filter(reduce(operator.or_, [condition for condition, _ in cases]))
    matches = F.array(*[F.when(condition, value) for condition, value in cases])
    return filtered.select("*", F.explode(matches).alias(name)).filter(
        F.col(name).isNotNull()
    )
