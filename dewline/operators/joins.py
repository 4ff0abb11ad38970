"""Join helpers that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

MAX_BROADCAST_BYTES = 64 * 2**20
MAX_BATCH_BROADCAST_BYTES = 64 * 2**10

# A key is hot if it has more than 1 / _PARTS of the rows, so there are fewer than _PARTS hot keys.
# Each hot key is split into _PARTS salt buckets.
_PARTS = 1_000
_FIELD_BYTES = 8


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join a large DataFrame to a flat ``lookup`` table that is unique by ``key``, such as the sensor register.

    The lookup table's ``size`` is computed with ``size_in_bytes`` unless provided. Tables up to
    ``MAX_BROADCAST_BYTES`` are broadcast to avoid shuffling ``rows``. Larger tables use a shuffle
    join with hot keys salted.
    """
    if how not in ("inner", "left", "left_semi"):
        raise ValueError(f"a lookup is an inner, left or left_semi join, not {how!r}")
    if (size_in_bytes(lookup) if size is None else size) <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), key, how)
    return _salted_join(rows, lookup, key, how)


def lookup_join_batch(
    batch: DataFrame, lookup: DataFrame, key: str, size: int
) -> DataFrame:
    """Join a bounded micro-batch to a static ``lookup`` table of ``size`` bytes.

    A broadcast goes through the driver again for every batch, so only very small tables are broadcast.
    The batch size limit also bounds the rows per key, so no salting is needed.
    """
    should_broadcast = size <= min(MAX_BATCH_BROADCAST_BYTES, MAX_BROADCAST_BYTES)
    return batch.join(
        lookup.hint("broadcast" if should_broadcast else "shuffle_hash"), key
    )


def size_in_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed size of a DataFrame with no nested columns. Triggers a Spark job."""
    variable_width_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (StringType, BinaryType))
    ]
    fixed_bytes = F.lit(_FIELD_BYTES * (1 + len(df.columns))).cast("bigint")
    return (
        df.agg(
            F.sum(
                sum(
                    (
                        F.zeroifnull(F.octet_length(name))
                        for name in variable_width_columns
                    ),
                    fixed_bytes,
                )
            )
        ).first()[0]
        or 0
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on grouping keys using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def _salted_join(rows: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    key_counts = rows.groupBy(key).count()
    hot_key_counts = key_counts.filter(
        F.col("count") * _PARTS > key_counts.select(F.sum("count")).scalar()
    )
    hot_keys = F.broadcast(hot_key_counts.select(key, F.lit(_PARTS).alias("_parts")))
    num_salts = F.coalesce("_parts", F.lit(1))

    # Unlike a random salt, the partition ID is stable across task retries. It can also split up identical rows.
    salt = F.pmod(F.spark_partition_id(), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_rows = null_safe_join(rows, hot_keys, [key], "left").select(
        *rows.columns, salt.alias("_salt")
    )
    salted_lookup = null_safe_join(lookup, hot_keys, [key], "left").select(
        *lookup.columns, all_salts.alias("_salt")
    )
    return salted_rows.join(salted_lookup, [key, "_salt"], how).drop("_salt")
