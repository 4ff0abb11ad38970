"""Search index sinks for enriched readings: Elasticsearch or a directory of JSON Lines files."""

import base64
import json
import urllib.error
import urllib.request
from dataclasses import dataclass, field
from http import HTTPStatus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.functions.times import format_utc_timestamp
from dewline.schemas import (
    ENRICHED_TYPES,
    HUMIDITY,
    HUMIDITY_FIELD,
    TEMPERATURE,
    TEMPERATURE_FIELD,
    TIME,
    TIME_FIELD,
)
from dewline.storage.enriched import RECORD_ID
from dewline.storage.table import Table

_FIELD_NAME_OVERRIDES = {
    TIME: TIME_FIELD,
    TEMPERATURE: TEMPERATURE_FIELD,
    HUMIDITY: HUMIDITY_FIELD,
}

COLUMN_TO_FIELD = {
    column: _FIELD_NAME_OVERRIDES.get(column, column) for column in ENRICHED_TYPES
}

# Maps Spark SQL types to index field types.
_FIELD_TYPES = {
    "timestamp": {"type": "date", "format": "yyyy-MM-dd HH:mm:ss"},
    "float": {"type": "float"},
    "int": {"type": "integer"},
    "bigint": {"type": "long"},
    "string": {"type": "keyword"},
}


def index_mapping(bin_size: int) -> dict:
    """Build the index mapping for enriched readings."""
    fields = {
        COLUMN_TO_FIELD[column]: _FIELD_TYPES[dtype]
        for column, dtype in ENRICHED_TYPES.items()
    }
    return {"_meta": {"bin_size": bin_size}, "properties": fields}


def _check_bin_size(index: str, mapping: dict, bin_size: int) -> None:
    """Raise on a bin size mismatch. A manually created mapping may omit the bin size, which is accepted."""
    if (
        stored_bin_size := mapping.get("_meta", {}).get("bin_size", bin_size)
    ) != bin_size:
        raise ValueError(
            f"{index} has bin size {stored_bin_size}, not {bin_size}; write to another index"
        )


def _document_fields() -> list[Column]:
    values = {
        column: format_utc_timestamp(column) if column == TIME else F.col(column)
        for column in COLUMN_TO_FIELD
    }
    return [value.alias(COLUMN_TO_FIELD[column]) for column, value in values.items()]


class FolderIndex:
    """File-based substitute for a search index, storing the mapping and gzipped JSON Lines documents."""

    needs_finite_values = True

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._documents = Table(spark, path, file_format="text", compression="gzip")

    def prepare(self, bin_size: int) -> None:
        """Write the mapping if it does not exist. Raise on a bin size mismatch."""
        path = self._documents.path
        files = self._documents.files
        _check_bin_size(
            path,
            files.write_json_once(f"{path}/_mapping.json", index_mapping(bin_size)),
            bin_size,
        )

    def append(self, df: DataFrame, load_name: str) -> bool:
        """Append enriched readings unless the load is already committed."""
        return self._documents.append(
            df.select(F.to_json(F.struct(*_document_fields())).alias("document")),
            load_name,
        )

    def read(self) -> DataFrame:
        """Return each raw JSON ``document`` along with its parsed fields."""
        dtypes = {**ENRICHED_TYPES, TIME: "string"}
        schema = ", ".join(
            f"{name} {dtypes[column]}" for column, name in COLUMN_TO_FIELD.items()
        )
        parsed_df = self._documents.read().select(
            F.inline(F.array(F.from_json("document", schema))), "document"
        )
        return parsed_df.toDF(*COLUMN_TO_FIELD, "document").withColumnRenamed(
            TIME, "timestamp_text"
        )


@dataclass(frozen=True)
class ElasticsearchIndex:
    """An Elasticsearch index, written by the executors. Requires the ``elasticsearch-spark`` connector."""

    name: str
    url: str = "http://127.0.0.1:9200"
    user: str | None = None
    password: str = field(default="", repr=False)
    shards: int = 5
    replicas: int = 1
    connector: str = "es"

    needs_finite_values = True

    def prepare(self, bin_size: int) -> None:
        """Create the index with its mapping if it does not exist. Raise on a bin size mismatch."""
        try:
            for name, metadata in self._request("GET").items():
                _check_bin_size(name, metadata["mappings"], bin_size)
        except urllib.error.HTTPError as error:
            if error.code != HTTPStatus.NOT_FOUND:
                raise
            settings = {
                "number_of_shards": self.shards,
                "number_of_replicas": self.replicas,
            }
            self._request(
                "PUT", {"settings": settings, "mappings": index_mapping(bin_size)}
            )

    def append(self, df: DataFrame, load: str) -> bool:
        """Index enriched readings. Idempotent: a replayed load overwrites its own documents."""
        self.documents(df, load).write.format(self.connector).options(
            **self.writer_options()
        ).mode("append").save()
        return True

    def documents(self, df: DataFrame, load_name: str) -> DataFrame:
        """Build documents with deterministic IDs that are independent of partitioning and row order.

        Each ID combines the load name with the record ID, falling back to a content hash.
        Duplicate rows after the first get a sequence number suffix.
        """
        row_hash = F.md5(F.to_json(F.struct(*_document_fields())))
        counts_df = df.groupBy(RECORD_ID, *ENRICHED_TYPES).count()
        numbered_df = counts_df.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "count"))
        )
        id_parts = (
            F.lit(load_name),
            F.coalesce(F.col(RECORD_ID).cast("string"), row_hash),
            F.nullif("copy", F.lit(1)),
        )
        return numbered_df.select(
            F.concat_ws(":", *id_parts).alias("document_id"), *_document_fields()
        )

    def writer_options(self) -> dict[str, str]:
        """Return the connector options. They include the password, so don't log them."""
        options = {
            "es.nodes": self.url,
            "es.resource": self.name,
            "es.mapping.id": "document_id",
            "es.mapping.exclude": "document_id",
        }
        auth_options = {
            "es.net.http.auth.user": self.user,
            "es.net.http.auth.pass": self.password,
        }
        return {**options, **auth_options} if self.user else options

    def _request(self, method: str, body: dict | None = None) -> dict:
        headers = {"Content-Type": "application/json"}
        if self.user:
            headers["Authorization"] = (
                "Basic "
                + base64.b64encode(f"{self.user}:{self.password}".encode()).decode()
            )
        data = json.dumps(body).encode() if body else None
        request = urllib.request.Request(
            f"{self.url}/{self.name}", data, headers, method=method
        )
        with urllib.request.urlopen(request, timeout=60) as response:
            return json.load(response)
