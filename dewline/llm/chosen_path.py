"""Chosen Path candidate generation for set similarity joins (Christiani, Pagh and Sivertsen, 2018).

All sets start at the root of a tree. Each node randomly selects a few MinHash functions, 1/threshold
on average, and assigns each of its sets to one child per function, keyed by the set's minwise token.
Two sets at the threshold thus share one child on average at every depth, while less similar sets are
separated. Small nodes stop branching and are compared exhaustively. Independent trees raise the
probability that a similar pair shares a leaf to the target recall.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, reduce
from itertools import count
from math import comb

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.llm.buckets import SMALL_BUCKET_SIZE, drop_singleton_buckets
from dewline.llm.shingles import NUM_HASHES, TOKEN_BYTES
from dewline.llm.staging import ScratchSpace, join_lookup

# Counting the sets in each node requires a shuffle, so trees grow this many levels between counts.
_STRIDES = (2, 2, 4)

# Fraction of the false-negative budget allocated to the sketch filter.
_FILTER_FRACTION = 0.001


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match sets of ``words``-word shingles with a Jaccard similarity of at least ``threshold``.

    ``recall`` is the probability of finding a pair in the worst case: exactly at the threshold, and in nodes
    that stay large down to the maximum depth. Typical pairs share a leaf near the root and are almost never missed.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.999

    def __post_init__(self) -> None:
        if self.words < 1 or not 0.5 <= self.threshold <= 1 or not 0 < self.recall < 1:
            raise ValueError(
                "shingles need a word, the threshold may be 0.5 to 1, and recall lies between 0 and 1"
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    @cached_property
    def trees(self) -> int:
        """Minimum tree count for the target recall. Trees share MinHashes, so recall is averaged over how many match."""
        match_rates, survival_prob = np.arange(NUM_HASHES + 1) / NUM_HASHES, 1.0
        min_branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        for _ in range(sum(_STRIDES)):
            miss_prob = 1 - match_rates * survival_prob
            survival_prob = 1 - miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * miss_prob
            )
        match_pmf = _binomial_pmf(self.threshold)
        max_miss_rate = (1 - self.recall) * (1 - _FILTER_FRACTION)
        return next(
            num_trees
            for num_trees in count(1)
            if match_pmf @ (1 - survival_prob) ** num_trees <= max_miss_rate
        )

    @cached_property
    def max_sketch_distance(self) -> int:
        """Maximum Hamming distance allowed between the one-bit MinHashes of a pair at the threshold."""
        tail_probs = 1 - np.cumsum(_binomial_pmf((1 - self.threshold) / 2))
        return int(np.count_nonzero(tail_probs > (1 - self.recall) * _FILTER_FRACTION))

    def near(self, left: Column, right: Column) -> Column:
        """Return whether two sets pass the size and sketch distance filters for a candidate match."""
        sizes = (left["n_shingles"], right["n_shingles"])
        threshold = self.exact_threshold
        sizes_compatible = (
            F.least(*sizes) * threshold.denominator
            >= F.greatest(*sizes) * threshold.numerator
        )
        distance = sum(
            F.bit_count(left[field].bitwiseXOR(right[field]))
            for field in ("low_bits", "high_bits")
        )
        return sizes_compatible & (distance <= self.max_sketch_distance)


def build_leaf_buckets(
    sets: DataFrame, similarity: JaccardSimilarity, scratch: ScratchSpace
) -> DataFrame:
    """Build the trees over sets with ``node``, ``tokens`` and ``sketch``, and return the leaves as non-singleton buckets.

    A node that is still large at the maximum depth, such as a cluster of near-duplicates, is also a leaf.
    """
    leaves = []
    frontier = sets.withColumn(
        "paths", F.sequence(F.lit(1), F.lit(similarity.trees).cast("bigint"))
    )
    for depth, stride in enumerate(_STRIDES, 1):
        paths = frontier.select(
            "node", "tokens", "sketch", F.explode("paths").alias("bucket")
        )
        for _ in range(stride):
            paths = _extend_paths(paths, similarity.exact_threshold)
        members = drop_singleton_buckets(paths.drop("tokens"), scratch)
        large_buckets = members.filter(F.col("bucket_size") > SMALL_BUCKET_SIZE)
        if depth == len(_STRIDES) or large_buckets.isEmpty():
            break
        leaves.append(members.filter(F.col("bucket_size") <= SMALL_BUCKET_SIZE))
        active_paths = scratch.write(
            large_buckets.groupBy("node").agg(F.collect_list("bucket").alias("paths"))
        )
        frontier = join_lookup(sets, active_paths, "node")
    return reduce(DataFrame.unionByName, leaves, members)


def _extend_paths(paths: DataFrame, threshold: Fraction) -> DataFrame:
    """Extend every path by one level. Random choices hash the node's path, so its sets agree without a shuffle."""
    min_branches, remainder = divmod(threshold.denominator, threshold.numerator)
    num_branches = min_branches + (
        F.pmod(F.xxhash64("bucket"), F.lit(threshold.numerator)) < remainder
    ).cast("int")
    branch_hash = F.xxhash64("bucket", "selection")
    token = F.substring(
        "tokens",
        F.pmod(branch_hash, F.lit(NUM_HASHES)).cast("int") * TOKEN_BYTES + 1,
        TOKEN_BYTES,
    )
    branches = paths.withColumn(
        "selection", F.explode(F.sequence(F.lit(1), num_branches))
    )
    return branches.withColumn("bucket", F.xxhash64(branch_hash, token)).drop(
        "selection"
    )


def _binomial_pmf(prob: float) -> np.ndarray:
    """Return the binomial PMF for ``NUM_HASHES`` trials with success probability ``prob``."""
    return np.array(
        [
            comb(NUM_HASHES, k) * prob**k * (1 - prob) ** (NUM_HASHES - k)
            for k in range(NUM_HASHES + 1)
        ]
    )
