"""Ingest jobs that run on a directory of archive tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.operators.enrich import DEFAULT_BIN_SIZE, enrich
from dewline.plans.ingest import recovery, reload
from dewline.schemas import HUMIDITY, READING_COLUMNS, SENSOR, TEMPERATURE, TIME
from dewline.session import work_folder
from dewline.sources.archive import load, load_polls, load_raw
from dewline.storage.table import Table


def history_reload_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the history lines into the archive and return every reading with its merge outcome."""
    archive = reload.keyed_archive(spark, work_folder(spark, "keyed-archive"))
    reload.merge_readings(archive, load(spark, data_dir, "readings"), "archive")
    reload.merge_history(archive, load_raw(spark, data_dir, "history_lines"), "history")
    return reload.get_merge_outcomes(archive, "history")
