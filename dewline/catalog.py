"""Registry of all queries that run on a directory of archive tables, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dewline.plans.archive import queries as archive
from dewline.plans.climate import queries as climate
from dewline.plans.dashboard import queries as dashboard
from dewline.plans.ingest import queries as ingest
from dewline.plans.models import queries as models
from dewline.plans.quality import queries as quality
from dewline.plans.rooms import queries as rooms
from dewline.plans.sketches import queries as sketches
from dewline.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: func
    for module in (
        ingest,
        streaming,
        archive,
        dashboard,
        climate,
        rooms,
        quality,
        sketches,
        models,
    )
    for name, func in vars(module).items()
    if inspect.isfunction(func)
    and func.__module__ == module.__name__
    and not name.startswith("_")
}
