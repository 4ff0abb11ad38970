"""Refresh all panel tables from the stored readings using a shared filter."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, TimestampType

from dewline.functions.intervals import Interval
from dewline.functions.times import micros_between, format_utc_timestamp
from dewline.functions.values import choose_bin_width
from dewline.operators.cleaning import filter_usable
from dewline.operators.filters import ReadingFilter
from dewline.operators.metrics import preaggregate_counts
from dewline.plans.dashboard import panels
from dewline.schemas import HUMIDITY, TEMPERATURE, TIME
from dewline.session import materialise
from dewline.storage.table import Table

PanelBuilders = Mapping[str, Callable[[DataFrame], DataFrame]]


@dataclass(frozen=True)
class Widths:
    """Bucket widths for the two time axes and the heatmap. ``as_dates`` is passed to ``panels.day_night``."""

    trend: str = "1h"
    day_night: str = "1d"
    degrees: int = 2
    humidity_points: int = 5
    as_dates: bool = True

    @classmethod
    def fitting(cls, readings: DataFrame) -> "Widths":
        """Choose the smallest standard widths that give each axis about 50 buckets."""
        span_exprs = [
            F.max(name).cast("double") - F.min(name) for name in (TEMPERATURE, HUMIDITY)
        ]
        time_span, *value_spans = readings.agg(
            micros_between(F.min(TIME), F.max(TIME)), *span_exprs
        ).first()
        time_width = Interval.fitting(time_span or 0).name
        return cls(
            time_width,
            time_width,
            *[int(choose_bin_width(span or 0, whole=True)) for span in value_spans],
            as_dates=False,
        )


def get_reading_panels(widths: Widths = Widths()) -> PanelBuilders:
    return {
        "panel_trend": partial(panels.trend, width=widths.trend),
        "panel_latest": panels.latest,
        "panel_treemap": panels.treemap,
        "panel_heatmap": partial(
            panels.heatmap,
            degrees=widths.degrees,
            humidity_points=widths.humidity_points,
        ),
    }


def get_bin_count_panels(widths: Widths = Widths()) -> PanelBuilders:
    return {
        "panel_day_night": partial(
            panels.day_night, width=widths.day_night, as_dates=widths.as_dates
        ),
        "panel_season_counts": panels.season_counts,
        "panel_season_shares": panels.season_shares,
        "panel_year_max": panels.year_max,
        "panel_year_median": panels.year_median,
        "panel_year_min": panels.year_min,
    }


def refresh(
    readings: DataFrame,
    output_dir: str,
    selection: ReadingFilter = ReadingFilter(),
    widths: Widths | None = Widths(),
) -> dict[str, Table]:
    """Write each panel to its own table under ``output_dir``, overwriting the previous refresh.

    If ``widths`` is None, each axis's bucket width is derived from the filtered readings.

    Panels run concurrently. Six share one scan that pre-aggregates counts per time bucket and bin.
    The others read only the few columns they need, which is cheaper than caching years of readings.
    """
    spark = readings.sparkSession
    filtered_df = selection.apply(filter_usable(readings))
    widths = widths or Widths.fitting(filtered_df)
    reading_panels = get_reading_panels(widths)
    bin_count_panels = get_bin_count_panels(widths)

    def write_panel(
        name: str, build_panel: Callable[[DataFrame], DataFrame], df: DataFrame
    ) -> tuple[str, Table]:
        table = Table(spark, f"{output_dir}/{name}")
        table.replace(build_panel(df))
        return name, table

    with ThreadPoolExecutor(len(reading_panels) + len(bin_count_panels)) as pool:

        def submit_writes(builders: PanelBuilders, df: DataFrame) -> list:
            return [
                pool.submit(inheritable_thread_target(spark)(write_panel), *panel, df)
                for panel in builders.items()
            ]

        futures = submit_writes(reading_panels, filtered_df)
        time_bucket = Interval.of(widths.day_night).floor(TIME).alias(TIME)
        bin_counts_df = preaggregate_counts(
            filtered_df, time_bucket, "year", "season", "day_night", "temp_bin"
        )
        futures += submit_writes(
            bin_count_panels, materialise(bin_counts_df, "counted-bins")
        )
    return dict(future.result() for future in futures)


def unpivot_panels(tables: Mapping[str, Table]) -> DataFrame:
    """Unpivot and union all panels into ``panel``, ``bucket``, ``series``, ``metric``, ``metric_value``."""
    return reduce(
        DataFrame.unionByName,
        [_unpivot_panel(name, table.read()) for name, table in tables.items()],
    )


def _unpivot_panel(name: str, panel_df: DataFrame) -> DataFrame:
    key_count = 1 if name == "panel_latest" else 2
    fields = panel_df.schema.fields
    bucket, series, *_ = *map(_format_key, fields[:key_count]), F.lit("")
    metric_columns = [
        field.name
        for field in fields[key_count:]
        if isinstance(field.dataType, NumericType)
    ]
    keys = [F.lit(name).alias("panel"), bucket.alias("bucket"), series.alias("series")]
    wide_df = panel_df.select(
        *keys, *[F.col(column).cast("double") for column in metric_columns]
    )
    return wide_df.unpivot(
        ["panel", "bucket", "series"], metric_columns, "metric", "metric_value"
    )


def _format_key(key: StructField) -> Column:
    return (
        format_utc_timestamp(key.name)
        if isinstance(key.dataType, TimestampType)
        else F.col(key.name).cast("string")
    )
