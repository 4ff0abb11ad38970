"""Run an imported dashboard over several time ranges at once, sizing buckets to each range's readings.

The range is the outermost grouping key of every panel, so adding ranges does not add scans.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.intervals import Interval
from dewline.functions.times import instant
from dewline.operators.cleaning import filter_usable
from dewline.operators.columns import explode_matching_cases
from dewline.operators.filters import filter_time_range, in_range, range_start
from dewline.operators.metrics import Instants, with_duplicate_candidates
from dewline.operators.ranking import RANK
from dewline.plans.dashboard.buckets import (
    Axis,
    Bucket,
    PrecomputedBuckets,
    Histogram,
    Terms,
    TimeBuckets,
)
from dewline.plans.dashboard.custom import (
    Panel,
    compute_panel_cells,
    build_panel_inputs,
)
from dewline.plans.dashboard.saved import Dashboard, Labeller
from dewline.plans.dashboard.zoom import QUICK_RANGES

RANGE = "range_name"


def run_zoomed(
    dashboard: Dashboard,
    readings: DataFrame,
    ranges: Sequence[str] = QUICK_RANGES,
    now: datetime | None = None,
    label: Labeller | None = None,
) -> DataFrame:
    """Compute every panel for each of the ``ranges`` ending at ``now`` (default: the current time).

    The ranges override all time ranges saved in the export. See ``Dashboard.run`` for ``label``.
    Returns one row per range, panel, ``bucket``, ``series`` and ``metric``, including shares and series
    ranks. Time buckets are labelled by start time and histogram bins by index. ``time_width``, ``bar_width``
    and ``series_width`` hold the chosen widths if the panel has the corresponding axis.
    """
    end = instant(now or datetime.now(UTC))
    earliest = F.array_min(F.array(*[range_start(name, end) for name in ranges]))
    filtered = dashboard.shown(
        filter_time_range(filter_usable(readings), earliest, end), label
    )
    cases = [(in_range(name, end), F.lit(name)) for name in ranges]
    range_readings = explode_matching_cases(filtered, RANGE, cases)

    fitted = _fit_axes(range_readings, dashboard.panels)
    panels = [
        replace(
            panel,
            buckets=[
                PrecomputedBuckets(RANGE, len(ranges)),
                *[fitted[b] if isinstance(b, Axis) else b for b in panel.buckets],
            ],
            share_within=(
                None
                if panel.share_within is None
                else [0, *[depth + 1 for depth in panel.share_within]]
            ),
        )
        for panel in dashboard.panels
    ]
    inputs = build_panel_inputs(range_readings, panels, RANGE)
    if distinct_count_panels := [
        panel
        for panel in panels
        if any(isinstance(m, Instants) for m in panel.metrics.values())
    ]:
        flagged = explode_matching_cases(
            with_duplicate_candidates(filtered), RANGE, cases
        )
        inputs = [
            flagged if panel in distinct_count_panels else df
            for df, panel in zip(inputs, panels)
        ]
    results = [
        _unpivot_cells(compute_panel_cells(df, panel), panel)
        for df, panel in zip(inputs, panels)
    ]
    return reduce(DataFrame.unionByName, results)


def _select_by_range(
    choices: Mapping[str, object], to_column: Callable[..., Column], data_type: str
) -> Column:
    """Build an expression that applies ``to_column`` to the entry in ``choices`` for each row's range."""
    cases = [
        F.when(
            F.col(RANGE).isin([name for name in choices if choices[name] == choice]),
            to_column(choice),
        )
        for choice in dict.fromkeys(choices.values())
    ]
    return F.coalesce(*cases, F.lit(None).cast(data_type))


@dataclass(frozen=True, eq=False)
class _IntervalByRange:
    """An ``Interval``-like object whose length depends on each row's range."""

    intervals: Mapping[str, Interval]

    @property
    def name(self) -> Column:
        return _select_by_range(
            self.intervals, lambda interval: F.lit(interval.name), "string"
        )

    def number(self, time: Column | str) -> Column:
        return _select_by_range(
            self.intervals, lambda interval: interval.number(time), "bigint"
        )

    def start(self, bucket_index: Column) -> Column:
        return _select_by_range(
            self.intervals, lambda interval: interval.start(bucket_index), "timestamp"
        )

    def floor(self, time: Column | str) -> Column:
        return _select_by_range(
            self.intervals, lambda interval: interval.floor(time), "timestamp"
        )


def _fit_axes(range_readings: DataFrame, panels: Sequence[Panel]) -> dict[Axis, Axis]:
    """Map each panel axis to a copy with per-range bucket widths, computed in a single scan."""
    axes = list(
        dict.fromkeys(
            bucket
            for panel in panels
            for bucket in panel.buckets
            if isinstance(bucket, Axis)
        )
    )
    span_exprs = [axis.span(F.min(axis.column), F.max(axis.column)) for axis in axes]
    spans = (
        sorted(range_readings.groupBy(RANGE).agg(*span_exprs).collect()) if axes else []
    )

    def fit_axis(axis: Axis, position: int) -> Axis:
        by_range = {
            row[RANGE]: axis.fitted(
                row[position] or 0, range_readings.schema[axis.column].dataType
            )
            for row in spans
        }
        widths = {name: fitted.width for name, fitted in by_range.items()}
        max_buckets = max((fitted.most for fitted in by_range.values()), default=0)
        if isinstance(axis, TimeBuckets):
            return replace(axis, width=_IntervalByRange(widths), most=max_buckets)
        return replace(
            axis,
            width=_select_by_range(widths, lambda width: F.lit(float(width)), "double"),
            most=max_buckets,
        )

    return {axis: fit_axis(axis, position) for position, axis in enumerate(axes, 1)}


def _unpivot_cells(cells: DataFrame, panel: Panel) -> DataFrame:
    """Unpivot to one row per metric. The first axis becomes ``bucket``; other axes and terms form ``series``."""
    keys = sorted(
        zip(panel.key_columns[1:], panel.buckets[1:]),
        key=lambda key: not isinstance(key[1], Axis),
    )
    key_labels = [_bucket_label(key, bucket) for key, bucket in keys]
    metric_structs = [
        F.struct(
            (key_labels[0] if key_labels else F.lit(label)).alias("bucket"),
            F.lit(metric).alias("metric"),
            value.alias("metric_value"),
        )
        for label, metric, value in _panel_metrics(panel)
    ]

    def get_width(
        position: int, axis_type: type, getter: Callable[[Axis], Column]
    ) -> Column:
        return next(
            (
                getter(axis)
                for _, axis in keys[position : position + 1]
                if isinstance(axis, axis_type)
            ),
            F.lit(None),
        )

    unpivoted = cells.select(
        RANGE,
        F.lit(panel.title).alias("panel"),
        F.concat_ws(" > ", *key_labels[1:]).alias("series"),
        F.inline(F.array(*metric_structs)),
        get_width(0, TimeBuckets, lambda axis: axis.width.name)
        .cast("string")
        .alias("time_width"),
        get_width(0, Histogram, lambda axis: axis.width)
        .cast("double")
        .alias("bar_width"),
        get_width(1, Histogram, lambda axis: axis.width)
        .cast("double")
        .alias("series_width"),
    )
    return unpivoted.select(
        RANGE,
        "panel",
        "bucket",
        "series",
        "metric",
        "metric_value",
        *unpivoted.columns[-3:],
    )


def _bucket_label(key: str, bucket: Bucket) -> Column:
    return (
        F.col(key).cast("string")
        if isinstance(bucket, Histogram)
        else bucket.label(key)
    )


def _panel_metrics(panel: Panel) -> list[tuple[str, str, Column]]:
    """Return (label, name, value) for each metric a panel displays. Gauges use the labels as buckets."""
    metrics = []
    for label, value_col in zip(panel.metrics, panel.value_columns):
        # 100% stacked bars show only shares, not absolute values.
        if panel.share_within is None or len(panel.share_within) == 1:
            metrics.append(
                (label, "latest_value" if panel.bands else label, F.col(value_col))
            )
        if panel.share_within is not None:
            metrics.append(
                (
                    label,
                    "share" if len(panel.metrics) == 1 else f"{label} share",
                    F.col(f"{value_col}_share"),
                )
            )
    if any(isinstance(bucket, Terms) for bucket in panel.buckets):
        metrics.append((RANK, RANK, F.col(RANK).cast("double")))
    return metrics
