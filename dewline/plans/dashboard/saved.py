"""Import and run a dashboard exported from Kibana as saved objects (NDJSON).

Lens charts and aggregation-based visualisations are parsed into ``custom.Panel`` definitions.
Unsupported features that would affect the results, such as query-bar text or formulas, raise an
error rather than being ignored.
"""

import json
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.intervals import TARGET_BUCKETS, Interval
from dewline.functions.times import instant
from dewline.operators import metrics
from dewline.operators.cleaning import filter_usable
from dewline.operators.filters import filter_time_range, resolve_anchor
from dewline.plans.dashboard.buckets import (
    Bucket,
    Histogram,
    Ranges,
    Terms,
    TimeBuckets,
)
from dewline.plans.dashboard.custom import Panel, compute_panels
from dewline.schemas import HUMIDITY, SENSOR, TEMPERATURE, TIME
from dewline.session import materialise
from dewline.storage.search_index import COLUMN_TO_FIELD

Labeller = Callable[[DataFrame], DataFrame]

_FIELD_TO_COLUMN = {name: column for column, name in COLUMN_TO_FIELD.items()}
_COMPARISONS = {
    "gt": operator.gt,
    "gte": operator.ge,
    "lt": operator.lt,
    "lte": operator.le,
}
_BOOL_CLAUSES = ("must", "filter", "must_not", "should")
_SIMPLE_METRICS = {
    "sum": metrics.total,
    "avg": metrics.mean,
    "average": metrics.mean,
    "min": metrics.minimum,
    "max": metrics.maximum,
    "median": metrics.median,
}


class UnsupportedDashboard(ValueError):
    """Raised when a dashboard export uses an unsupported feature."""


@dataclass(frozen=True, eq=False)
class Dashboard:
    """A set of panels with a shared filter and an optional saved time range."""

    title: str
    panels: Sequence[Panel]
    condition: Column
    time_range: tuple[str, str] | None

    def run(
        self,
        readings: DataFrame,
        anchor: datetime | None = None,
        label: Labeller | None = None,
    ) -> DataFrame:
        """Compute all panels. In time ranges, "now" resolves to ``anchor``, defaulting to the latest reading time.

        For unlabelled readings, pass a ``label`` function that adds the label columns.
        """
        readings, panels = filter_usable(readings), list(self.panels)
        time_ranges = [panel.time_range or self.time_range for panel in panels]
        if any(time_ranges):
            now = resolve_anchor(readings, anchor)
            bounds = {
                time_range: (
                    _parse_time_bound(time_range[0], now),
                    _parse_time_bound(time_range[1], now, round_up=True),
                )
                for time_range in time_ranges
                if time_range
            }
            if all(time_ranges):
                starts, ends = zip(*bounds.values())
                readings = filter_time_range(
                    readings, F.array_min(F.array(*starts)), F.array_max(F.array(*ends))
                )
            if len(set(time_ranges)) > 1:
                panels = [
                    (
                        _with_time_filter(panel, *bounds[time_range])
                        if time_range
                        else panel
                    )
                    for panel, time_range in zip(panels, time_ranges)
                ]
        return compute_panels(self.shown(readings, label), panels)

    def shown(self, readings: DataFrame, label: Labeller | None) -> DataFrame:
        """Apply the dashboard filter. If ``label`` is given, label and materialise the readings once for all panels."""
        if label is None:
            return readings.filter(self.condition)
        required_columns = {SENSOR, TIME, TEMPERATURE, HUMIDITY, "season"}.union(
            *[panel.columns for panel in self.panels]
        )
        return materialise(
            label(readings).filter(self.condition).select(*sorted(required_columns)),
            "shown-readings",
        )


def _with_time_filter(panel: Panel, start: Column, end: Column) -> Panel:
    return replace(
        panel,
        condition=panel.condition & F.col(TIME).between(start, end),
        columns=panel.columns | {TIME},
    )


def import_dashboard(ndjson: str, title: str | None = None) -> Dashboard:
    """Parse a dashboard from an NDJSON export. Use ``title`` to select one if there are several."""
    objects = [json.loads(line) for line in ndjson.split("\n") if line.strip()]
    attributes_by_key = {
        (obj["type"], obj["id"]): obj["attributes"] for obj in objects if "type" in obj
    }
    dashboards = [
        obj
        for obj in objects
        if obj.get("type") == "dashboard"
        and title in (None, obj["attributes"]["title"])
    ]
    if len(dashboards) != 1:
        raise ValueError(
            f"expected one dashboard in the export, found {len(dashboards)}"
        )
    attributes = dashboards[0]["attributes"]
    references = {
        ref["name"].rpartition(":")[2]: (ref["type"], ref["id"])
        for ref in dashboards[0].get("references", [])
    }

    panels = []
    for panel_config in json.loads(attributes["panelsJSON"]):
        embedded = panel_config.get("embeddableConfig", {})
        panel_type = panel_config.get("type")
        chart = embedded.get("attributes")
        if "panelRefName" in panel_config:
            panel_type = references[panel_config["panelRefName"]][0]
            chart = attributes_by_key.get(references[panel_config["panelRefName"]])
        elif "savedVis" in embedded:
            panel_type = "visualization"
            chart = _to_saved_object(embedded["savedVis"])
        if chart is None or panel_type not in ("lens", "visualization"):
            raise UnsupportedDashboard(
                f"the export holds no usable definition of a {panel_type} panel"
            )

        panel_time_range = (
            (embedded["timeRange"]["from"], embedded["timeRange"]["to"])
            if embedded.get("timeRange")
            else None
        )
        parse_panels = (
            _parse_lens_panels if panel_type == "lens" else _parse_visualization_panels
        )
        for panel in parse_panels(
            chart, panel_config.get("title") or chart.get("title", "")
        ):
            panels.append(
                replace(
                    panel,
                    time_range=panel_time_range,
                    columns=_find_referenced_columns(chart),
                )
            )

    time_range = (
        (attributes["timeFrom"], attributes["timeTo"])
        if attributes.get("timeRestore")
        else None
    )
    return Dashboard(
        attributes["title"],
        panels,
        _search_condition(_parse_search_source(attributes)),
        time_range,
    )


def _find_referenced_columns(chart: Mapping) -> frozenset[str]:
    """Return columns whose field names appear anywhere in a chart, plus tie-breakers for last-value metrics."""
    tokens = set(re.findall(r"\w+", json.dumps(chart)))
    tie_breakers = (
        {TEMPERATURE, HUMIDITY} if tokens & {"last_value", "top_hits"} else set()
    )
    return (
        frozenset(
            column
            for field_name, column in _FIELD_TO_COLUMN.items()
            if field_name in tokens
        )
        | tie_breakers
    )


def _to_saved_object(embedded: Mapping) -> dict:
    """Convert an embedded visualisation to the standalone saved-object format."""
    data = embedded.get("data", {})
    return {
        "title": embedded.get("title", ""),
        "visState": json.dumps(
            {
                "aggs": data.get("aggs", []),
                "params": embedded.get("params", {}),
                **embedded,
            }
        ),
        "kibanaSavedObjectMeta": {
            "searchSourceJSON": json.dumps(data.get("searchSource", {}))
        },
    }


def _parse_lens_panels(chart: Mapping, title: str) -> Iterator[Panel]:
    """Yield one panel per data layer of a Lens chart."""
    state = chart["state"]
    vis_config = state["visualization"]
    datasources = state["datasourceStates"]
    layer_configs = {
        layer_config.get("layerId"): layer_config
        for layer_config in vis_config.get("layers", [vis_config])
    }
    if (fitting_function := vis_config.get("fittingFunction", "None")) not in (
        "None",
        "Linear",
    ):
        raise UnsupportedDashboard(f"gaps cannot be filled by {fitting_function!r}")

    for layer_id, layer in (
        datasources.get("indexpattern") or datasources["formBased"]
    )["layers"].items():
        columns, layer_config = layer["columns"], layer_configs.get(layer_id, {})
        bucket_ids = [
            column_id
            for column_id in layer["columnOrder"]
            if columns[column_id]["isBucketed"]
        ]
        metrics_by_id = {
            column_id: _parse_lens_metric(columns[column_id])
            for column_id in layer["columnOrder"]
            if column_id not in bucket_ids
        }
        share_within = None
        if layer_config.get(
            "numberDisplay"
        ) == "percent" or "percentage" in layer_config.get("seriesType", ""):
            share_within = [
                depth
                for depth, column_id in enumerate(bucket_ids)
                if column_id == layer_config.get("xAccessor")
            ]
        yield Panel(
            title,
            [
                _parse_lens_bucket(columns[column_id], metrics_by_id)
                for column_id in bucket_ids
            ],
            _index_metrics_by_label(
                [
                    (columns[column_id]["label"], metric)
                    for column_id, metric in metrics_by_id.items()
                ]
            ),
            _search_condition(state),
            fill_gaps=fitting_function == "Linear",
            share_within=share_within,
        )


def _parse_lens_metric(column: Mapping) -> metrics.Metric:
    if unsupported_options := [
        option
        for option in ("filter", "timeShift", "timeScale", "reducedTimeRange")
        if column.get(option)
    ]:
        raise UnsupportedDashboard(
            f"a metric cannot have its own {unsupported_options[0]}"
        )
    return _parse_metric(
        column["operationType"], column.get("sourceField"), column.get("params", {})
    )


def _parse_lens_bucket(
    column: Mapping, metrics_by_id: Mapping[str, metrics.Metric]
) -> Bucket:
    agg_type = column["operationType"]
    params = column.get("params", {})
    order_by = params.get("orderBy", {})
    if order_by.get("type") not in (None, "column", "alphabetical") or params.get(
        "secondaryFields"
    ):
        raise UnsupportedDashboard(
            "terms must be of one field, ordered by a metric or alphabetically"
        )
    agg_type = params["type"] if agg_type == "range" else agg_type
    descending = params.get("orderDirection") != "asc"
    return _parse_bucket(
        agg_type,
        column.get("sourceField"),
        params,
        metrics_by_id.get(order_by.get("columnId")),
        descending,
    )


def _parse_visualization_panels(chart: Mapping, title: str) -> Iterator[Panel]:
    """Yield the panel for an aggregation-based visualisation, or nothing for a Markdown one."""
    state = json.loads(chart["visState"])
    enabled_aggs = [agg for agg in state.get("aggs", []) if agg.get("enabled", True)]
    metrics_by_id = {}
    labelled_metrics = []
    buckets = []
    for agg in enabled_aggs:
        if agg["schema"] == "metric":
            agg_type = agg["type"]
            field_name = agg["params"].get("field")
            metrics_by_id[agg["id"]] = _parse_metric(
                agg_type, field_name, agg["params"]
            )
            labelled_metrics.append(
                (
                    agg["params"].get("customLabel")
                    or f"{agg_type} of {field_name or 'records'}",
                    metrics_by_id[agg["id"]],
                )
            )
    for agg in enabled_aggs:
        if agg["schema"] != "metric":
            params = agg["params"]
            order_metric = metrics_by_id.get(params.get("orderBy"))
            if params.get("orderBy") == "custom":
                order_agg = params["orderAgg"]
                order_metric = _parse_metric(
                    order_agg["type"],
                    order_agg["params"].get("field"),
                    order_agg["params"],
                )
            buckets.append(
                _parse_bucket(
                    agg["type"],
                    params.get("field"),
                    params,
                    order_metric,
                    params.get("order") != "asc",
                )
            )
    bands = [
        (band["from"], band["to"])
        for band in state.get("params", {}).get("gauge", {}).get("colorsRange", [])
    ]
    if metrics_by_id:
        yield Panel(
            title,
            buckets,
            _index_metrics_by_label(labelled_metrics),
            _search_condition(_parse_search_source(chart)),
            bands=bands,
        )
    elif state.get("type") != "markdown":
        raise UnsupportedDashboard(
            f"a {state.get('type')} visualisation has no aggregations to compute"
        )


def _index_metrics_by_label(
    labelled_metrics: Sequence[tuple[str, metrics.Metric]],
) -> dict[str, metrics.Metric]:
    """Key metrics by label, suffixing duplicate labels with their position."""
    metrics_by_label = {}
    for position, (label, metric) in enumerate(labelled_metrics, 1):
        metrics_by_label[
            f"{label} ({position})" if label in metrics_by_label else label
        ] = metric
    return metrics_by_label


def _resolve_column(field_name: str | None) -> str:
    column = _FIELD_TO_COLUMN.get((field_name or "").removesuffix(".keyword"))
    if column is None:
        raise UnsupportedDashboard(f"enriched readings have no field {field_name!r}")
    return column


def _parse_metric(
    agg_type: str, field_name: str | None, params: Mapping
) -> metrics.Metric:
    match agg_type:
        case "count":
            return metrics.count()
        case "unique_count" | "cardinality":
            # A distinct count of timestamps is meant to count readings, but different sensors can share a timestamp.
            return (
                metrics.distinct_reading_count()
                if _resolve_column(field_name) == TIME
                else metrics.distinct(_resolve_column(field_name))
            )
        case "percentile":
            return metrics.Percentile(
                _resolve_column(field_name), params["percentile"] / 100
            )
        case "last_value" | "top_hits" if params.get("size", 1) == 1:
            sort_columns = list(
                dict.fromkeys(
                    [_resolve_column(params["sortField"]), TEMPERATURE, HUMIDITY]
                )
            )
            return metrics.first_or_last_value(
                _resolve_column(field_name),
                sort_columns,
                last=params.get("sortOrder") != "asc",
            )
        case _ if agg_type in _SIMPLE_METRICS:
            return _SIMPLE_METRICS[agg_type](_resolve_column(field_name))
    raise UnsupportedDashboard(f"unsupported metric: {agg_type}")


def _parse_bucket(
    agg_type: str,
    field_name: str | None,
    params: Mapping,
    order_metric: metrics.Metric | None,
    descending: bool,
) -> Bucket:
    interval = None if params.get("interval", "auto") == "auto" else params["interval"]
    match agg_type:
        case "date_histogram":
            return TimeBuckets(
                interval and Interval.of(interval), _resolve_column(field_name)
            )
        case "histogram":
            max_bars = params.get("maxBars", "auto")
            return Histogram(
                _resolve_column(field_name),
                interval,
                TARGET_BUCKETS if max_bars == "auto" else max_bars,
            )
        case "range":
            ranges = [
                (entry.get("label"), entry.get("from"), entry.get("to"))
                for entry in params["ranges"]
            ]
            return Ranges(
                _resolve_column(field_name),
                {
                    label or _range_label(low, high): (low, high)
                    for label, low, high in ranges
                },
            )
        case "terms" if not (params.get("include") or params.get("exclude")):
            include_other = bool(params.get("otherBucket"))
            include_missing = bool(params.get("missingBucket"))
            return Terms(
                _resolve_column(field_name),
                params["size"],
                order_metric,
                descending,
                include_other,
                include_missing,
            )
    raise UnsupportedDashboard(f"unsupported bucket: {agg_type} with {sorted(params)}")


def _range_label(low: float | None, high: float | None) -> str:
    return " to ".join("*" if bound is None else f"{bound:g}" for bound in (low, high))


def _parse_search_source(attributes: Mapping) -> Mapping:
    return json.loads(
        attributes.get("kibanaSavedObjectMeta", {}).get("searchSourceJSON", "{}")
    )


def _search_condition(search_source: Mapping) -> Column:
    """Combine the enabled filters of a dashboard or chart with AND."""
    if search_source.get("query", {}).get("query"):
        raise UnsupportedDashboard(
            "query-bar text is not read; save it as filters instead"
        )
    condition = F.lit(True)
    for entry in search_source.get("filters") or search_source.get("filter") or []:
        meta = entry.get("meta", {})
        if not meta.get("disabled"):
            predicate = _filter_condition(entry.get("query", entry)).eqNullSafe(True)
            condition &= ~predicate if meta.get("negate") else predicate
    return condition


def _filter_condition(clause: Mapping) -> Column:
    match clause:
        case {"exists": {"field": field_name}}:
            return F.col(_resolve_column(field_name)).isNotNull()
        case {"bool": bool_query} if set(bool_query) <= {
            *_BOOL_CLAUSES,
            "minimum_should_match",
        }:
            return _bool_condition(bool_query)
        case {"match_phrase": phrase}:
            ((field_name, value),) = phrase.items()
            return _compare_field(
                field_name,
                operator.eq,
                value["query"] if isinstance(value, Mapping) else value,
            )
        case {"range": range_query}:
            ((field_name, bounds),) = range_query.items()
            range_ops = [op for op in _COMPARISONS if bounds.get(op) is not None]
            return reduce(
                operator.and_,
                [
                    _compare_field(field_name, _COMPARISONS[op], bounds[op])
                    for op in range_ops
                ],
                F.lit(True),
            )
    raise UnsupportedDashboard(f"unsupported filter: {sorted(clause)}")


def _bool_condition(bool_query: Mapping) -> Column:
    """Build a predicate matching all ``must`` and ``filter`` clauses, no ``must_not``, and the minimum number of ``should``."""

    def parse_clauses(clause_type: str) -> list[Column]:
        clauses = bool_query.get(clause_type, [])
        clause_list = clauses if isinstance(clauses, list) else [clauses]
        return [_filter_condition(clause).eqNullSafe(True) for clause in clause_list]

    must, filters, must_not, should = map(parse_clauses, _BOOL_CLAUSES)
    raw_minimum = str(bool_query.get("minimum_should_match", 0))
    if not (parsed_minimum := re.fullmatch(r"(-?)([0-9]+)(%?)", raw_minimum)):
        raise UnsupportedDashboard(f"unsupported minimum_should_match: {raw_minimum!r}")
    count = (
        int(parsed_minimum[2]) * len(should) // 100
        if parsed_minimum[3]
        else int(parsed_minimum[2])
    )
    # "should" clauses are optional by default alongside "must" or "filter"; otherwise at least one must match.
    required_matches = max(
        len(should) - count if parsed_minimum[1] else count,
        int(bool(should and not must and not filters)),
    )
    meets_minimum = (
        sum((predicate.cast("int") for predicate in should), F.lit(0))
        >= required_matches
    )
    return reduce(
        operator.and_,
        [*must, *filters, *[~predicate for predicate in must_not]],
        meets_minimum,
    )


def _compare_field(
    field_name: str, compare: Callable[[Column, Column], Column], value: object
) -> Column:
    """Compare a field to a value, casting temperature and humidity to float to match the search index."""
    column = _resolve_column(field_name)
    if column == TIME:
        return compare(F.col(column), _parse_absolute_time(value))
    if column in (TEMPERATURE, HUMIDITY):
        return compare(F.col(column).cast("float"), F.lit(value).cast("float"))
    return compare(F.col(column), F.lit(value))


def _parse_absolute_time(text: str) -> Column:
    try:
        return instant(datetime.fromisoformat(text))
    except (TypeError, ValueError):
        raise UnsupportedDashboard(f"unsupported time: {text!r}") from None


def _parse_time_bound(text: str, now: Column, round_up: bool = False) -> Column:
    """Parse a time range bound: an ISO timestamp, or date math such as ``now``, ``now-7d`` or ``now/d``."""
    relative_match = re.fullmatch(r"now(?:-(\w+))?(?:/(\w))?", text)
    if not relative_match:
        return _parse_absolute_time(text)
    offset, rounding_unit = relative_match.groups()
    timestamp = Interval.of(offset).before(now) if offset else now
    if not rounding_unit:
        return timestamp
    period = Interval.of(rounding_unit)
    next_period_start = period.start(period.number(timestamp) + 1)
    return (
        F.timestamp_micros(F.unix_micros(next_period_start) - 1)
        if round_up
        else period.floor(timestamp)
    )
