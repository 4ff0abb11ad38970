"""Maintenance jobs over a directory of archive tables. Each returns the data it wrote."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.plans.archive import daily_summary, upkeep
from dewline.session import work_folder
from dewline.sources.archive import load
from dewline.storage.search_index import FolderIndex
from dewline.storage.table import Table


def index_documents_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export enriched readings as JSON documents that conform to the search index mapping."""
    output_dir = work_folder(spark, "export")
    index = FolderIndex(spark, f"{output_dir}/index")
    upkeep.export_documents(
        load(spark, data_dir, "readings"),
        index,
        Table(spark, f"{output_dir}/set-aside"),
        "archive",
    )
    return index.read()


def deduplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate readings caused by reprocessed files and retried writes."""
    output_dir = work_folder(spark, "deduplicated")
    clean_table = Table(spark, f"{output_dir}/clean")
    upkeep.deduplicate(
        load(spark, data_dir, "readings"),
        clean_table,
        Table(spark, f"{output_dir}/unusable"),
    )
    return clean_table.read()


def daily_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-sensor daily summary by upserting one load per ingestion year."""
    # Partition by year: the table is small (one row per sensor and day), and a yearly load touches whole years.
    table = daily_summary.summary_table(
        spark, work_folder(spark, "daily-summary"), period="year"
    )
    daily_summary.apply_pending_loads(table, load(spark, data_dir, "readings"))
    return table.read()
