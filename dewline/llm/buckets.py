"""Find connected components of similar nodes within candidate buckets of any size.

*Members* are rows with ``bucket`` and ``node``. Small buckets are compared exhaustively. A large
bucket is usually dominated by one cluster of duplicates, so its members are first compared with a
single pivot. After that, only pairs involving an *outsider*, a member outside the bucket's largest
component, can still merge components. Those pairs are compared in tiles of bounded size. The result
is identical to an all-pairs comparison within every bucket.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dewline.llm.components import find_connected_components, with_root
from dewline.llm.pairs import Test, join_with_predicate, get_min_partitions
from dewline.llm.staging import ScratchSpace, join_lookup

SMALL_BUCKET_SIZE = 16

_TILE_MEMBERS = 512
_BUCKET_COLUMNS = ("bucket", "bucket_size")
_TILE_KEYS = ("bucket", "tile_rows", "tile_columns")

# Approximate number of members per task when comparing sketches and full values, respectively.
_SEARCHED_MEMBERS, _TESTED_MEMBERS = 2_048, 256

# Sample one in this many nodes to detect buckets too large for one task. This affects cost, not the edges found.
_COUNT_EVERY = 64

# Try another pivot pass while more than this many unresolved pairs remain per large-bucket member.
_PAIRS_PER_MEMBER = 512


def drop_singleton_buckets(members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Drop buckets with a single member and add ``bucket_size`` to the remaining rows."""
    sizes = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("bucket_size"))
        .filter(F.col("bucket_size") > 1)
    )
    sizes = scratch.write(sizes)
    filtered = scratch.write(join_lookup(members, sizes, "bucket"))
    scratch.discard(sizes)
    return filtered


def find_candidate_buckets(
    nodes: DataFrame, near: Test, scratch: ScratchSpace, passes: int = 1
) -> DataFrame:
    """Build non-singleton buckets from rows of ``node``, ``sketch`` and bucket ``keys``, pruning unmatched members.

    Chance key collisions grow with corpus size. One shuffle of the keys, split into ``passes`` passes, therefore
    drops members that are not ``near`` any other in their bucket. Buckets too large for one task are not pruned.
    """

    def explode_keys(rows: DataFrame) -> DataFrame:
        return rows.select(
            "node", "sketch", F.explode_outer("keys").alias("bucket")
        ).filter("bucket IS NOT NULL")

    def is_candidate_pair(left: Column, right: Column) -> Column:
        return (left["node"] != right["node"]) & near(left["sketch"], right["sketch"])

    def drop_unmatched(part: DataFrame) -> DataFrame:
        matched = join_with_predicate(
            part, part, ["bucket"], is_candidate_pair, "left_semi"
        ).select("a.bucket", "a.node")
        return scratch.write(
            matched.withColumn(
                "bucket_size", F.count("*").over(Window.partitionBy("bucket"))
            )
        )

    sample_counts = (
        explode_keys(nodes.filter(F.pmod(F.xxhash64("node"), _COUNT_EVERY) == 0))
        .groupBy("bucket")
        .count()
    )
    oversized = scratch.write(
        sample_counts.filter(F.col("count") * _COUNT_EVERY > _SEARCHED_MEMBERS)
    )
    members, parts = explode_keys(nodes), []
    if not oversized.isEmpty():
        parts.append(
            drop_singleton_buckets(
                join_lookup(members.drop("sketch"), oversized, "bucket", "left_semi"),
                scratch,
            )
        )
        members = (
            join_lookup(members, oversized, "bucket", "left")
            .filter(F.col("count").isNull())
            .drop("count")
        )
    parts += map(drop_unmatched, split_by_key(members, "bucket", passes))
    candidates = scratch.write(
        reduce(DataFrame.unionByName, parts).join(nodes.drop("keys"), "node")
    )
    scratch.discard(oversized, *parts)
    return candidates


def split_by_key(rows: DataFrame, key: str, count: int) -> list[DataFrame]:
    """Split rows into ``count`` DataFrames by the hash of ``key``, keeping equal keys together."""
    return (
        [
            rows.filter(F.pmod(F.xxhash64(key), F.lit(count)) == part)
            for part in range(count)
        ]
        if count > 1
        else [rows]
    )


@dataclass(frozen=True)
class ValueLookup:
    """Lookup of large values used to verify an edge. ``of`` adds ``value`` to a materialised table of distinct ``node``."""

    of: Callable[[DataFrame], DataFrame]
    linked: Test


def connect_members(
    members: DataFrame,
    near: Test,
    scratch: ScratchSpace,
    confirm: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
    passes: int = 1,
    values: ValueLookup | None = None,
) -> DataFrame:
    """Return the component roots for members from ``drop_singleton_buckets``.

    Two nodes in a bucket are linked if ``near`` holds for their ``sketch`` columns and ``confirm`` keeps
    the pair. ``confirm`` filters a table of candidate nodes ``a`` and ``b``, with their ``bucket`` and
    ``bucket_size``. Pairs are generated in ``passes`` passes, each of which frees its shuffle files.

    If given, ``values`` must agree with ``confirm``. Pairs left unresolved by the pivots are then verified within
    their tiles. This avoids storing or shuffling them, as their number is quadratic in the bucket size.
    """
    small_buckets = members.filter(F.col("bucket_size") <= SMALL_BUCKET_SIZE)
    large_buckets = members.filter(F.col("bucket_size") > SMALL_BUCKET_SIZE)
    are_near = near(F.col("a.sketch"), F.col("b.sketch"))

    def find_edges(*pair_dfs: DataFrame) -> DataFrame:
        # Both sides have the bucket columns. Reading the same columns from each lets a self-join reuse one shuffle.
        bucket_cols = [F.coalesce(f"a.{name}", f"b.{name}") for name in _BUCKET_COLUMNS]
        candidates = [
            pairs.filter(are_near)
            .select("a.node", "b.node", *bucket_cols)
            .toDF("a", "b", *_BUCKET_COLUMNS)
            for pairs in pair_dfs
        ]
        return confirm(
            reduce(
                DataFrame.union,
                map(scratch.write, candidates) if passes > 1 else candidates,
            )
        )

    is_ordered = F.col("a.node") < F.col("b.node")
    small_pairs = [
        _join_as_pairs(part, part, "bucket").filter(is_ordered)
        for part in split_by_key(small_buckets, "bucket", passes)
    ]
    roots = find_connected_components(
        find_edges(*small_pairs, _with_pivot(large_buckets, scratch)), scratch
    )
    prev_unresolved = inf
    weight = F.lit(1 / (_SEARCHED_MEMBERS if values else _TILE_MEMBERS))
    while True:
        mixed_buckets = Crowds.of(
            large_buckets.withColumn("weight", weight), roots, scratch
        )
        if not (num_unresolved := mixed_buckets.open_pairs()):
            return roots
        if (
            num_unresolved > prev_unresolved / 2
            or num_unresolved <= _PAIRS_PER_MEMBER * large_buckets.count()
        ):
            break
        roots = find_connected_components(
            find_edges(_with_pivot(mixed_buckets.outsiders, scratch)), scratch, roots
        )
        prev_unresolved = num_unresolved

    if values:
        return find_connected_components(
            _find_edges_in_tiles(mixed_buckets, roots, near, values, scratch, passes),
            scratch,
            roots,
        )
    is_unresolved = (F.col("a.root") != F.col("b.root")) & (
        ~F.col("b.outside") | is_ordered
    )
    join_sides = [mixed_buckets.tiles(part, passes) for part in range(passes)]
    return find_connected_components(
        find_edges(
            *[
                _join_as_pairs(*sides, "tile").filter(is_unresolved)
                for sides in join_sides
            ]
        ),
        scratch,
        roots,
    )


@dataclass(frozen=True)
class Crowds:
    """Buckets that span multiple components, and their members with ``root`` and ``outside`` columns."""

    buckets: DataFrame
    members: DataFrame

    @classmethod
    def of(
        cls, members: DataFrame, roots: DataFrame, scratch: ScratchSpace
    ) -> "Crowds":
        """Build from ``members`` with a ``weight`` column: the fraction of one side of a tile that each occupies."""
        with_roots = with_root(members, roots)
        components = with_roots.groupBy("bucket", "root").agg(
            F.count("*").alias("count"), F.sum("weight").alias("weight")
        )
        totals = components.groupBy("bucket").agg(
            F.max(F.struct("count", "root", "weight")).alias("main"),
            F.sum("count").alias("count"),
            F.sum("weight").alias("weight"),
        )
        buckets = totals.filter(F.col("count") > F.col("main.count")).select(
            "bucket",
            F.col("main.root").alias("main_root"),
            (
                (F.col("count") - F.col("main.count")) * F.col("count").cast("double")
            ).alias("open_pairs"),
            F.ceil(F.col("weight") - F.col("main.weight")).alias("tile_rows"),
            F.ceil("weight").alias("tile_columns"),
        )
        buckets = scratch.write(buckets)
        joined = join_lookup(with_roots, buckets, "bucket")
        return cls(
            buckets, joined.withColumn("outside", F.col("root") != F.col("main_root"))
        )

    @property
    def outsiders(self) -> DataFrame:
        return self.members.filter("outside")

    def open_pairs(self) -> float:
        return self.buckets.agg(F.sum("open_pairs")).first()[0] or 0

    def tiles(self, part: int = 0, num_parts: int = 1) -> tuple[DataFrame, DataFrame]:
        """Return the outsiders and all members, replicated so that each outsider-member pair shares one ``tile``.

        Tile rows are split across ``num_parts`` parts, and only those assigned to ``part`` are generated.
        """

        def tile_index(axis: str) -> Column:
            return F.pmod(F.xxhash64("node"), axis) + 1

        def assign_tiles(
            rows: DataFrame, hash_axis: str, explode_axis: str, indices: Column
        ) -> DataFrame:
            replicated = rows.withColumn(hash_axis, tile_index(hash_axis)).withColumn(
                explode_axis, F.explode(indices)
            )
            return replicated.withColumn("tile", F.struct(*_TILE_KEYS))

        first_row = (F.pmod(F.xxhash64("bucket"), num_parts) + part) % num_parts + 1
        outsiders = self.outsiders.filter(
            (tile_index("tile_rows") - first_row) % num_parts == 0
        )
        members = self.members.filter(first_row <= F.col("tile_rows"))
        return (
            assign_tiles(
                outsiders,
                "tile_rows",
                "tile_columns",
                F.sequence(F.lit(1), "tile_columns"),
            ),
            assign_tiles(
                members,
                "tile_columns",
                "tile_rows",
                F.sequence(first_row, "tile_rows", F.lit(num_parts)),
            ),
        )


def _find_edges_in_tiles(
    mixed_buckets: Crowds,
    roots: DataFrame,
    near: Test,
    values: ValueLookup,
    scratch: ScratchSpace,
    passes: int,
) -> DataFrame:
    """Return the edges ``a``-``b`` between different components that share a bucket.

    Each pair is compared only in its largest shared bucket, and values are shuffled only to the tiles that need them.
    """

    def should_compare(left: Column, right: Column) -> Column:
        # Overlapping ``larger`` arrays nearly always share their first element, which is much cheaper to compare.
        same_first = (F.get(left["larger"], 0) == F.get(right["larger"], 0)).eqNullSafe(
            True
        )
        is_candidate = (
            (left["root"] != right["root"])
            & ~same_first
            & near(left["sketch"], right["sketch"])
        )
        return is_candidate & ~F.arrays_overlap(left["larger"], right["larger"])

    def is_match(left: Column, right: Column) -> Column:
        # Inside a CASE branch, no part of the expensive predicate is evaluated eagerly for skipped pairs.
        is_mirrored = right["outside"] & (left["node"] >= right["node"])
        return F.when(is_mirrored, False).when(
            should_compare(left, right), values.linked(left["value"], right["value"])
        )

    size_window = Window.partitionBy("node").orderBy(F.desc("bucket_size"), "bucket")
    larger_buckets = F.collect_list("bucket").over(
        size_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = scratch.write(mixed_buckets.members.withColumn("larger", larger_buckets))
    outsiders, all_members = replace(mixed_buckets, members=ranked).tiles()
    join_sides = (outsiders, all_members), (
        all_members.filter(~F.col("outside")),
        outsiders,
    )
    matched = reduce(
        DataFrame.union,
        [
            join_with_predicate(*sides, _TILE_KEYS, should_compare, "left_semi")
            for sides in join_sides
        ],
    )
    candidates = scratch.write(
        matched.select("a.bucket", "a.node", "a.sketch", "a.larger").distinct()
    )
    scratch.discard(ranked)
    if candidates.isEmpty():
        return candidates.select(F.col("node").alias("a"), F.col("node").alias("b"))

    mixed_buckets = Crowds.of(
        candidates.withColumn("weight", F.lit(1 / _TESTED_MEMBERS)), roots, scratch
    )
    with_values = mixed_buckets.members.join(
        values.of(scratch.write(candidates.select("node").distinct())), "node"
    )
    mixed_buckets = replace(mixed_buckets, members=scratch.write(with_values))

    def find_edges(part: int) -> DataFrame:
        repartitioned = [
            side.repartition(get_min_partitions(side.sparkSession), *_TILE_KEYS)
            for side in mixed_buckets.tiles(part, passes)
        ]
        return scratch.write(
            join_with_predicate(*repartitioned, _TILE_KEYS, is_match)
            .select("a.node", "b.node")
            .toDF("a", "b")
        )

    return reduce(DataFrame.union, map(find_edges, range(passes)))


def _join_as_pairs(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    return left.select(key, F.struct("*").alias("a")).join(
        right.select(key, F.struct("*").alias("b")), key
    )


def _with_pivot(members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Pair each member with its bucket's pivot, chosen by hash so that buckets of one cluster yield the same pairs."""
    member = F.struct("node", "sketch", *_BUCKET_COLUMNS)
    pivots = members.groupBy("bucket").agg(
        F.min_by(member, F.xxhash64("node")).alias("a")
    )
    pairs = join_lookup(
        members.select("bucket", member.alias("b")), scratch.write(pivots), "bucket"
    )
    return pairs.filter(F.col("a.node") != F.col("b.node"))
