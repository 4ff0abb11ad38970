"""Jobs that store, clean and convert the whole archive."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.functions.values import validate_bin_size, clamp, floor_to_bin
from dewline.operators.cleaning import (
    has_finite_values,
    is_usable,
    resolve_duplicates,
    filter_usable,
)
from dewline.operators.enrich import DEFAULT_BIN_SIZE, enrich
from dewline.operators.solar import DEFAULT_LOCATION, Location
from dewline.schemas import TEMPERATURE
from dewline.storage.enriched import RECORD_ID, EnrichedTable, ReadingsTarget
from dewline.storage.retry import RetryPolicy
from dewline.storage.table import Table

log = logging.getLogger(__name__)


def store_enriched(
    readings: DataFrame,
    target: ReadingsTarget,
    load_name: str,
    bin_size: int = DEFAULT_BIN_SIZE,
    location: Location = DEFAULT_LOCATION,
    retry: RetryPolicy = RetryPolicy(),
) -> None:
    """Enrich typed readings and append them as one named load. They have no source record, so the record ID is null."""
    enriched = enrich(
        readings.withColumn(RECORD_ID, F.lit(None).cast("bigint")),
        bin_size,
        location,
        keep=[RECORD_ID],
    )
    retry.run(lambda: target.prepare(bin_size))
    retry.run(lambda: target.append(enriched, load_name))


def export_documents(
    readings: DataFrame,
    index: ReadingsTarget,
    quarantine_table: Table,
    load_name: str,
    bin_size: int = DEFAULT_BIN_SIZE,
    location: Location = DEFAULT_LOCATION,
    retry: RetryPolicy = RetryPolicy(),
) -> int:
    """Export readings to a search index. Return the number quarantined for missing or non-finite values."""
    store_enriched(
        readings.filter(has_finite_values()),
        index,
        load_name,
        bin_size,
        location,
        retry,
    )
    retry.run(
        lambda: quarantine_table.append(
            readings.filter(~has_finite_values()), load_name
        )
    )
    quarantined_count = quarantine_table.read_load(load_name).count()
    log.info(
        "%d readings cannot be indexed and are kept in %s",
        quarantined_count,
        quarantine_table.path,
    )
    return quarantined_count


def deduplicate(
    readings: DataFrame, clean_table: Table, quarantine_table: Table
) -> None:
    """Write one reading per sensor and timestamp, and quarantine rows that lack a timestamp or finite values."""
    quarantine_table.replace(readings.filter(~is_usable()))
    clean_table.replace(resolve_duplicates(filter_usable(readings)))


def rebin(table: EnrichedTable, bin_size: int) -> None:
    """Change a stored table's bin size. Readers see the old bins until all new ones are written.

    Casting to float may have rounded a stored temperature up to the next whole degree, so it
    is first clamped to the bin that was computed from the original value.
    """
    validate_bin_size(bin_size)
    old_size = table.bin_size()
    if bin_size == old_size:
        return
    old_bin = F.col("temp_bin").cast("double")
    temperature = clamp(
        F.col(TEMPERATURE).cast("double"), old_bin, old_bin + (old_size - 1)
    )
    table.rewrite(
        {"temp_bin": F.when(old_bin.isNotNull(), floor_to_bin(temperature, bin_size))},
        bin_size=bin_size,
    )
