"""Filter candidate pairs on large values, such as texts, without shuffling a value for every pair.

The number of pairs in a bucket is quadratic in its size. Pairs are therefore partitioned into *tiles*
of bounded size, and a node's value is shuffled once for each tile in which the node appears.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from dewline.llm.staging import ScratchSpace
from dewline.session import PARTITIONS_SETTING, setting

Test = Callable[[Column, Column], Column]

_TILE_MEMBERS = 256
_PAIRS_PER_TASK = 50_000
_BUCKET_BITS = 24

# Unless this is disabled, Spark reshuffles rows already partitioned by tile when joining on node and tile.
_CO_PARTITION_CONF = "spark.sql.requireAllClusterKeysForCoPartition"


def assign_tiles(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs as ``a`` < ``b`` and assign each a ``tile`` of the largest ``bucket`` that contains it."""
    rank = F.shiftleft("bucket_size", _BUCKET_BITS) + F.pmod(
        F.xxhash64("bucket"), F.lit(2**_BUCKET_BITS)
    )
    pair_key = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    distinct_pairs = pairs.groupBy(*pair_key).agg(F.max(rank).alias("rank"))
    block_count = F.ceil(F.shiftright("rank", _BUCKET_BITS) / _TILE_MEMBERS)
    block_ids = [F.pmod(F.xxhash64(side), block_count) for side in "ab"]
    return distinct_pairs.select(
        "a",
        "b",
        F.hash("rank", F.least(*block_ids), F.greatest(*block_ids)).alias("tile"),
    )


def collect_tiles_by_node(pairs: DataFrame) -> DataFrame:
    """Return each ``node`` in the output of ``assign_tiles``, with the ``tiles`` that need its value."""
    endpoints = pairs.select("tile", F.explode(F.array("a", "b")).alias("node"))
    return endpoints.groupBy("node").agg(F.collect_set("tile").alias("tiles"))


def get_min_partitions(spark: SparkSession) -> int:
    """Return the minimum partition count for an expensive predicate. Spark would otherwise size partitions by bytes."""
    return max(
        int(spark.conf.get(PARTITIONS_SETTING)), spark.sparkContext.defaultParallelism
    )


def filter_pairs(
    pairs: DataFrame, values: DataFrame, predicate: Test, scratch: ScratchSpace
) -> DataFrame:
    """Return the pairs whose values satisfy ``predicate``.

    ``values`` has the columns ``node``, ``tiles`` and ``value``. Missing values are passed as null.
    """
    spark = pairs.sparkSession
    partition_count = max(get_min_partitions(spark), pairs.count() // _PAIRS_PER_TASK)
    tile_values = values.select(
        "node", F.explode("tiles").alias("tile"), "value"
    ).repartition(partition_count, "tile")
    joined = pairs.repartition(partition_count, "tile")
    for side in "ab":
        joined = joined.join(
            tile_values.toDF(side, "tile", f"{side}_value").hint("merge"),
            [side, "tile"],
            "left",
        )
    with setting(spark, _CO_PARTITION_CONF, False):
        return scratch.write(
            joined.filter(predicate(F.col("a_value"), F.col("b_value"))).select(
                *pairs.columns
            )
        )


def join_with_predicate(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    predicate: Test,
    how: str = "inner",
) -> DataFrame:
    """Join on ``join_keys`` and ``predicate``, returning rows as structs ``a`` and ``b`` (only ``a`` for ``left_semi``).

    The predicate is part of the join condition, so failing pairs are never materialised. A null struct
    becomes a struct of null fields.
    """
    (left, left_row), (right, right_row) = _flatten_structs(
        left, "a"
    ), _flatten_structs(right, "b")
    joined = left.join(
        right.hint("merge"),
        [
            *[left_row[key] == right_row[key] for key in join_keys],
            predicate(left_row, right_row),
        ],
        how,
    )
    return (
        joined.select(left_row.alias("a"))
        if how == "left_semi"
        else joined.select(left_row.alias("a"), right_row.alias("b"))
    )


def _flatten_structs(df: DataFrame, prefix: str) -> tuple[DataFrame, Column]:
    """Return ``df`` with its structs flattened, and a struct expression that rebuilds the original row.

    Flattening avoids slow struct field access for every pair.
    """
    leaf_columns = []

    def flatten_and_rebuild(column: Column, data_type: DataType) -> Column:
        if isinstance(data_type, StructType):
            return F.struct(
                *[
                    flatten_and_rebuild(column[field.name], field.dataType).alias(
                        field.name
                    )
                    for field in data_type
                ]
            )
        leaf_columns.append(column.alias(name := f"{prefix}_{len(leaf_columns)}"))
        return F.col(name)

    row_struct = F.struct(
        *[
            flatten_and_rebuild(F.col(field.name), field.dataType).alias(field.name)
            for field in df.schema
        ]
    )
    return df.select(*leaf_columns), row_struct
