"""Run the streaming jobs over a directory of archive tables until all input is processed.

Each run stores its topic, tables and checkpoints in a new subdirectory of the shared checkpoint directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.functions.text import parse_iso_timestamp
from dewline.operators.decode import decode_messages, with_message_texts
from dewline.schemas import HUMIDITY, SENSOR, SITE, TEMPERATURE, TIME
from dewline.session import work_folder
from dewline.sources.archive import split_into_segments, load, replay, table_path
from dewline.streaming import alerts, views
from dewline.streaming.consumer import (
    BatchReport,
    ConsumerSettings,
    log_report,
    start_consumer,
)

# Typed readings need no parsing, so their batches can be larger than raw message batches.
READINGS_PER_BATCH = 400_000

_MESSAGE_COLUMNS = ("message_key", "message_value")
_RECOVERY_TEST_BATCHES = 3
