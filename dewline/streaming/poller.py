"""Polling the sensor cloud or home hubs for current values, with the fleet spread over the executors.

Replies are saved as they come, failures included, in the ``capture`` layout that the collector reads.
"""

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dewline.schemas import SENSOR
from dewline.streaming.runner import StreamSettings, for_each_batch

ENDPOINT_SCHEMA = "sensor_id bigint, url string, request_body string"
POLL_INTERVAL = "10 seconds"

Fetch = Callable[[str, str | None], str | None]


@dataclass(frozen=True)
class HttpClient:
    """Sends a GET, or a POST where there is a request body. ``authorization`` is that header's whole value."""

    authorization: str | None = field(default=None, repr=False)
    timeout_seconds: float = 60

    def __call__(self, url: str, request_body: str | None) -> str | None:
        """The text of the reply, whatever its status; None if none came."""
        body = request_body.encode() if request_body else None
        request = urllib.request.Request(
            url, body, {"Content-Type": "application/json"}
        )
        if self.authorization:
            request.add_unredirected_header("Authorization", self.authorization)
        try:
            try:
                reply = urllib.request.urlopen(request, timeout=self.timeout_seconds)
            except urllib.error.HTTPError as refusal:
                reply = refusal
            with reply:
                return reply.read().decode(errors="replace")
        except (OSError, HTTPException):
            return None


def poll_once(
    endpoints: DataFrame, fetch: Fetch = HttpClient(), connections_per_task: int = 16
) -> DataFrame:
    """One row per endpoint, like those of the archive's ``api_polls``. Every action on it polls afresh."""

    def ask(url: str, request_body: str | None) -> tuple[str | None, datetime]:
        return fetch(url, request_body), datetime.now(UTC)

    def ask_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(connections_per_task) as pool:
            for batch in batches:
                texts, arrivals = zip(
                    *pool.map(
                        ask, batch["url"].to_pylist(), batch["request_body"].to_pylist()
                    )
                )
                columns = [
                    batch[SENSOR],
                    pa.array(arrivals),
                    pa.array(texts, pa.string()),
                ]
                yield pa.record_batch(columns, [SENSOR, "polled_at", "response_text"])

    spread = endpoints.repartition(
        endpoints.sparkSession.sparkContext.defaultParallelism
    )
    replies = spread.mapInArrow(
        ask_all, "sensor_id bigint, polled_at timestamp, response_text string"
    )
    return replies.select(F.xxhash64(SENSOR, "polled_at").alias("poll_id"), "*")


def start_poller(
    endpoints: DataFrame,
    folder: str,
    stream: StreamSettings,
    fetch: Fetch = HttpClient(),
) -> StreamingQuery:
    """Poll all endpoints at every trigger, or once if the stream doesn't follow, and append to ``folder``.

    A poll that is repeated after a failure is simply a newer measurement.
    """
    complete = F.col(SENSOR).isNotNull() & F.col("url").rlike("^https?://")
    if not endpoints.filter(~complete.eqNullSafe(True)).isEmpty():
        raise ValueError("every endpoint needs a sensor_id and an http or https url")
    ticks = (
        endpoints.sparkSession.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return for_each_batch(
        ticks,
        lambda _: poll_once(endpoints, fetch).write.mode("append").parquet(folder),
        stream,
    )
