"""Column expressions for document tables, which have at least ``doc_id`` and ``text``."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def words(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(WORD_PATTERN), 0)


def ascii_lower(value: Column) -> Column:
    return F.translate(value, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> Column:
    """Return a non-null join key that distinguishes rows with the same ``doc_id`` but different text."""
    return F.concat_ws(":", doc_id(), F.xxhash64(text())).alias("key")


def passthrough_struct(columns: Sequence[str] = ("*",)) -> Column:
    """Wrap the caller's columns in a ``document`` struct to avoid name collisions with an operator's own columns."""
    return F.struct(*columns).alias("document")
