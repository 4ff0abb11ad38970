"""Declarative panels built from any combination of nested buckets, metrics and filters."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.values import gauge_band
from dewline.operators.joins import null_safe_join
from dewline.operators.metrics import Metric, aggregate, preaggregate_counts
from dewline.operators.ranking import RANK, top_terms, with_rank, with_share
from dewline.operators.series import fill_linear
from dewline.plans.dashboard.buckets import (
    Axis,
    Bucket,
    PrecomputedBuckets,
    Terms,
    TimeBuckets,
)
from dewline.session import materialise

# These columns have low combined cardinality regardless of the number of readings.
LABELS = frozenset({"temp_bin", "year", "month", "day", "season", "day_night"})


@dataclass(frozen=True, eq=False)
class Panel:
    """The definition of a single chart.

    Attributes:
        buckets: bucket aggregations, ordered from outermost to innermost.
        metrics: metrics keyed by label.
        condition: a filter applied to this panel only.
        fill_gaps: whether to fill missing time buckets by linear interpolation.
        share_within: indices of the buckets to partition by when computing shares; empty for the grand total.
        bands: colour band ranges used to classify metric values.
        time_range: a saved time range that overrides the dashboard's for this panel.
        columns: all columns that the panel may read, if known.
    """

    title: str
    buckets: Sequence[Bucket]
    metrics: Mapping[str, Metric]
    condition: Column = field(default_factory=lambda: F.lit(True))
    fill_gaps: bool = False
    share_within: Sequence[int] | None = None
    bands: Sequence[tuple[float, float]] = ()
    time_range: tuple[str, str] | None = None
    columns: frozenset[str] | None = None

    @property
    def key_columns(self) -> list[str]:
        return [
            b.column if isinstance(b, PrecomputedBuckets) else f"_bucket_{depth}"
            for depth, b in enumerate(self.buckets)
        ]

    @property
    def value_columns(self) -> list[str]:
        return [f"_metric_{index}" for index in range(len(self.metrics))]


def compute_panels(readings: DataFrame, panels: Sequence[Panel]) -> DataFrame:
    """Aggregate usable, labelled readings into one row per panel, innermost bucket and metric.

    ``bucket`` is the bucket path from outermost to innermost, e.g. ``2024 > Estate``. ``series_rank``
    ranks the innermost term by its saved sort order, with "other" last; it is null without a terms bucket.
    """
    if not panels:
        raise ValueError("there are no panels to compute")
    numbered_panels = enumerate(
        zip(build_panel_inputs(readings, panels), _fit_panel_axes(readings, panels)), 1
    )
    return reduce(
        DataFrame.unionByName,
        [
            _unpivot_cells(compute_panel_cells(df, panel), panel, panel_no)
            for panel_no, (df, panel) in numbered_panels
        ],
    )


def build_panel_inputs(
    readings: DataFrame, panels: Sequence[Panel], *keys: str
) -> list[DataFrame]:
    """Return each panel's input. Panels that read only labels and ``keys`` share one pre-aggregated scan."""
    label_only_panels = [
        panel
        for panel in panels
        if panel.columns is not None and panel.columns <= LABELS
    ]
    if not label_only_panels:
        return [readings] * len(panels)
    label_columns = sorted(
        {"season"}.union(*[panel.columns for panel in label_only_panels])
    )
    counts_df = materialise(
        preaggregate_counts(readings, *keys, *label_columns), "label-counts"
    )
    return [counts_df if panel in label_only_panels else readings for panel in panels]


def _fit_panel_axes(readings: DataFrame, panels: Sequence[Panel]) -> list[Panel]:
    """Fit each axis to its panel's filtered value range, using a single scan for all panels."""

    def build_span_expr(panel: Panel, axis: Axis) -> Column:
        filtered_value = F.when(panel.condition, F.col(axis.column))
        return axis.span(F.min(filtered_value), F.max(filtered_value))

    span_exprs = [
        build_span_expr(panel, bucket)
        for panel in panels
        for bucket in panel.buckets
        if isinstance(bucket, Axis)
    ]
    spans = iter(readings.agg(*span_exprs).first() if span_exprs else ())

    def fit_bucket(bucket: Bucket) -> Bucket:
        if not isinstance(bucket, Axis):
            return bucket
        return bucket.fitted(next(spans) or 0, readings.schema[bucket.column].dataType)

    return [
        replace(panel, buckets=[fit_bucket(bucket) for bucket in panel.buckets])
        for panel in panels
    ]


def compute_panel_cells(readings: DataFrame, panel: Panel) -> DataFrame:
    """Return one row per innermost bucket of a panel whose axes are already fitted.

    The result has the key and value columns, any ``<value>_share``, ``series_rank`` and ``interpolated``.
    """
    df, parents = readings.filter(panel.condition), {}
    for key, bucket in zip(panel.key_columns, panel.buckets):
        df = bucket.assign(df, key, parents)
        parents[key] = bucket
    cells_df = _aggregate_and_rank_cells(df, panel).withColumns(
        {name: F.col(name).cast("double") for name in panel.value_columns}
    )

    time_keys = [
        key for key, bucket in parents.items() if isinstance(bucket, TimeBuckets)
    ]
    if panel.fill_gaps and time_keys:
        time_axis = parents.pop(time_keys[-1])
        cells_df = fill_linear(
            cells_df, list(parents), time_keys[-1], panel.value_columns, time_axis.width
        )
    else:
        cells_df = cells_df.withColumn("interpolated", F.lit(False))
    for value_column in panel.value_columns if panel.share_within is not None else ():
        cells_df = with_share(
            cells_df,
            value_column,
            [panel.key_columns[depth] for depth in panel.share_within],
            f"{value_column}_share",
        )
    return cells_df


def _aggregate_and_rank_cells(bucketed_df: DataFrame, panel: Panel) -> DataFrame:
    """Aggregate bucketed rows. Terms that skipped top-N selection are ranked here, from the aggregates if possible."""
    keys = panel.key_columns
    aggregations = dict(zip(panel.value_columns, panel.metrics.values()))
    terms_depths = [
        depth for depth, bucket in enumerate(panel.buckets) if isinstance(bucket, Terms)
    ]
    if not terms_depths:
        return aggregate(bucketed_df, keys, **aggregations).withColumn(
            RANK, F.lit(None).cast("int")
        )

    terms = panel.buckets[terms_depths[-1]]
    parent_keys = keys[: terms_depths[-1]]
    term_key = keys[terms_depths[-1]]
    if not terms.keeps_all:
        return aggregate(bucketed_df, [*keys, RANK], **aggregations)
    if term_key == keys[-1]:
        scored_df = aggregate(bucketed_df, keys, **aggregations, _score=terms.score)
        return with_rank(
            scored_df, parent_keys, term_key, "_score", terms.descending
        ).drop("_score")
    ranks_df = top_terms(
        bucketed_df, parent_keys, term_key, terms.size, terms.score, terms.descending
    )
    return null_safe_join(
        aggregate(bucketed_df, keys, **aggregations),
        ranks_df,
        [*parent_keys, term_key],
        "left",
    )


def _unpivot_cells(cells_df: DataFrame, panel: Panel, panel_no: int) -> DataFrame:
    """Unpivot a panel's cells into the long-format schema shared by all panels."""
    keys, metric_structs = panel.key_columns, []
    for label, value_column in zip(panel.metrics, panel.value_columns):
        share = (
            F.lit(None).cast("double")
            if panel.share_within is None
            else F.col(f"{value_column}_share")
        )
        metric_structs.append(
            F.struct(
                F.lit(label).alias("metric"),
                F.col(value_column).alias("metric_value"),
                share.alias("share"),
            )
        )
    long_df = cells_df.select(
        F.lit(panel_no).alias("panel_no"),
        F.lit(panel.title).alias("panel"),
        F.concat_ws(
            " > ", *[bucket.label(key) for key, bucket in zip(keys, panel.buckets)]
        ).alias("bucket"),
        F.inline(F.array(*metric_structs)),
        RANK,
        "interpolated",
    )
    return long_df.withColumn("band", gauge_band(F.col("metric_value"), panel.bands))
