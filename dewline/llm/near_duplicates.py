"""Group near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Documents with identical sets collapse into one node, so exact duplicates add no comparisons.
2. Chosen-path trees assign nodes to leaves. Nodes in a leaf with similar sketches form candidate *clusters*.
3. Each cluster's texts are fetched once and compared on their full sets. Only these verified edges form groups.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.llm import documents
from dewline.llm.batches import map_batches, map_groups
from dewline.llm.buckets import Crowds, connect_members
from dewline.llm.chosen_path import JaccardSimilarity, build_leaf_buckets
from dewline.llm.components import find_connected_components, with_root
from dewline.llm.shingles import SKETCH_SCHEMA, link_tile, sketch_texts
from dewline.llm.staging import ScratchSpace, join_lookup, materialise

# One side of a tile holds about this many sets or this many shingles, whichever limit is reached first.
_TILE_SETS = 400
_SHINGLES_PER_TILE = 400_000
_NUM_PIVOTS = 8


def group_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Group documents into connected components of near-duplicates. Returns one row per input row:

    ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id), ``kept`` (whether the row
    has that id), ``group_size``, and the ``document_key`` of the row and of its group's first row as
    ``key`` and ``first_key``.

    Texts are never truncated, and the similarity threshold is inclusive. A null text or one without
    words matches nothing. Identical rows are duplicates of each other; rows that share only their id
    are separate documents. Null ids sort last. An empty input produces an empty result. Other
    columns are ignored.
    """
    texts = docs.select(documents.doc_id(), documents.document_key(), documents.text())
    schema = f"doc_id bigint, key string, {SKETCH_SCHEMA}"
    sketched = map_batches(texts, partial(sketch_texts, similarity.words), schema)
    with ScratchSpace(docs.sparkSession, "near-duplicates") as scratch:
        rows = scratch.write(
            sketched.withColumn("node", F.monotonically_increasing_id())
        )
        exact_roots = _find_exact_duplicate_roots(rows, scratch)
        distinct_sets = with_root(rows, exact_roots).filter(
            (F.col("node") == F.col("root")) & (F.col("n_shingles") > 0)
        )

        sketches = distinct_sets.select(
            "node",
            "tokens",
            F.struct("n_shingles", "low_bits", "high_bits").alias("sketch"),
        )
        clusters = connect_members(
            build_leaf_buckets(sketches, similarity, scratch), similarity.near, scratch
        )
        roots = _verify_clusters(
            _get_cluster_texts(texts, distinct_sets, clusters, scratch),
            similarity,
            scratch,
        )
        return materialise(
            _with_groups(
                with_root(with_root(rows, exact_roots), roots, "root"), scratch
            ),
            "near-duplicate-groups",
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep one row with the smallest id, unchanged, from each group found by ``group_near_duplicates``."""
    duplicates = group_near_duplicates(docs, similarity).filter(F.col("group_size") > 1)
    first_row_counts = duplicates.groupBy("key").agg(
        F.count_if(F.col("key") == F.col("first_key")).alias("first_rows")
    )
    keyed_docs = docs.select(documents.document_key(), documents.passthrough_struct())
    joined = join_lookup(
        keyed_docs,
        count_lookup := materialise(first_row_counts, "near-duplicate-verdicts"),
        "key",
        "left",
    )

    retained = joined.filter(F.coalesce("first_rows", F.lit(1)) == 1)
    has_identical_rows = F.col("first_rows") > 1
    if not count_lookup.filter(has_identical_rows).isEmpty():
        retained = retained.unionByName(
            joined.filter(has_identical_rows).dropDuplicates(["key"])
        )
    return retained.select("document.*")


def _find_exact_duplicate_roots(rows: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map rows with the same non-empty shingle set to a common root."""
    non_empty = rows.filter(F.col("n_shingles") > 0)
    by_digest = non_empty.groupBy("digest").agg(
        F.min("node").alias("root"), F.count("*").alias("count")
    )
    duplicates = join_lookup(
        non_empty, scratch.write(by_digest.filter(F.col("count") > 1)), "digest"
    )
    return scratch.write(
        duplicates.filter(F.col("node") != F.col("root")).select("node", "root")
    )


def _get_cluster_texts(
    texts: DataFrame,
    distinct_sets: DataFrame,
    clusters: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return one row per clustered ``node``, with its cluster as ``bucket``, its ``weight`` in a tile and its ``text``."""
    root_nodes = clusters.select(F.col("root").alias("node"), "root").distinct()
    weight = F.greatest(F.col("n_shingles") / _SHINGLES_PER_TILE, F.lit(1 / _TILE_SETS))
    clustered = join_lookup(
        distinct_sets.drop("root"),
        scratch.write(clusters.unionByName(root_nodes)),
        "node",
    )
    members = clustered.select(
        "key", "node", F.col("root").alias("bucket"), weight.alias("weight")
    )
    return scratch.write(
        join_lookup(texts.drop("doc_id"), members, "key").drop("key").distinct()
    )


def _verify_clusters(
    members: DataFrame, similarity: JaccardSimilarity, scratch: ScratchSpace
) -> DataFrame:
    """Find the connected components within each cluster using exact Jaccard similarity.

    Most clusters fit in one tile. Larger ones are hash-partitioned into several tiles, with a few pivots replicated
    to each to connect them. Nodes left outside the main component are then compared with all cluster members.
    """

    def find_edges(tiles: DataFrame) -> DataFrame:
        compare = partial(link_tile, similarity.words, similarity.exact_threshold)
        return map_groups(
            tiles.select("tile", "node", "text"), "tile", compare, "a bigint, b bigint"
        )

    pivots = F.array(
        *[
            F.min_by("node", F.xxhash64("node", F.lit(seed)))
            for seed in range(_NUM_PIVOTS)
        ]
    )
    cluster_sizes = members.groupBy("bucket").agg(
        F.ceil(F.sum("weight")).alias("parts"), pivots.alias("pivots")
    )
    large_clusters = scratch.write(cluster_sizes.filter(F.col("parts") > 1))

    num_partitions = F.coalesce("parts", F.lit(1))
    hash_partition = F.array(F.pmod(F.xxhash64("node"), num_partitions) + 1)
    partition_ids = F.when(
        F.array_contains("pivots", F.col("node")), F.sequence(F.lit(1), num_partitions)
    ).otherwise(hash_partition)
    partitioned = join_lookup(members, large_clusters, "bucket", "left").withColumn(
        "part", F.explode(partition_ids)
    )
    roots = find_connected_components(
        find_edges(partitioned.withColumn("tile", F.struct("bucket", "part"))), scratch
    )
    if large_clusters.isEmpty():
        return roots
    outliers, all_members = Crowds.of(
        join_lookup(members, large_clusters, "bucket", "left_semi"), roots, scratch
    ).tiles()
    return find_connected_components(
        find_edges(outliers.unionByName(all_members)), scratch, roots
    )


def _with_groups(rows: DataFrame, scratch: ScratchSpace) -> DataFrame:
    sort_key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
    groups = rows.groupBy("root").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("size")
    )
    grouped = join_lookup(
        rows, scratch.write(groups.filter(F.col("size") > 1)), "root", "left"
    )
    first = F.coalesce("first", sort_key)
    return grouped.select(
        "doc_id",
        "n_shingles",
        first["doc_id"].alias("component_id"),
        F.col("doc_id").eqNullSafe(first["doc_id"]).alias("kept"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        "key",
        first["key"].alias("first_key"),
    )
