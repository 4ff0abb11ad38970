"""SimHash fingerprints (Charikar, 2002) and pigeonhole blocking keys for finding near matches (Manku et al., 2007)."""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINGERPRINT_BITS = 60

# Extra key bits beyond those needed to index all fingerprints, to keep random collisions rare.
_SPARE_KEY_BITS = 6


def compute_fingerprints(
    df: DataFrame, keys: Sequence[str], features: Column, max_features: int
) -> DataFrame:
    """Return each row's identifying ``keys`` and SimHash ``fingerprint``. Rows with no features are omitted.

    Each bit is a majority vote over the hashes of the row's distinct features. Several bit counters are
    packed into each sum, each just wide enough for ``max_features``. This upper bound affects
    performance but not the fingerprint.
    """
    width = next(
        width
        for width in range(max_features.bit_length(), FINGERPRINT_BITS + 1)
        if not FINGERPRINT_BITS % width
    )
    counter_offsets = range(0, FINGERPRINT_BITS, width)
    exploded = df.select(
        *keys, F.explode_outer(F.array_distinct(features)).alias("feature")
    )
    hashed = exploded.filter(F.col("feature").isNotNull()).select(
        *keys, F.xxhash64("feature").alias("hash")
    )
    lsb_mask = sum(1 << offset for offset in counter_offsets)
    sums = [
        F.sum(F.shiftright("hash", shift).bitwiseAND(lsb_mask))
        for shift in reversed(range(width))
    ]
    bit_counts = hashed.groupBy(*keys).agg(
        F.count("*").alias("features"), F.array(*sums).alias("sums")
    )

    # Adding this bias sets a counter's top bit if and only if it exceeds half the feature count.
    bias = ((1 << (width - 1)) - 1 - F.shiftright("features", 1)) * lsb_mask

    def append_majority_bits(fingerprint: Column, counts: Column) -> Column:
        return F.shiftleft(fingerprint, 1).bitwiseOR(
            F.shiftright(counts + bias, width - 1).bitwiseAND(lsb_mask)
        )

    return bit_counts.select(
        *keys,
        F.aggregate("sums", F.lit(0).cast("bigint"), append_majority_bits).alias(
            "fingerprint"
        )
    )


def distance(left: Column, right: Column) -> Column:
    return F.bit_count(left.bitwiseXOR(right))


def build_block_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Build bit masks such that two fingerprints within Hamming distance ``max_distance`` match under at least one.

    Bits are assigned to blocks round-robin. At most ``max_distance`` blocks can differ, so there is one
    mask for each way to exclude that many. More blocks give longer keys but more masks. The block count
    grows with ``num_fingerprints``, which affects performance but not the pairs found.
    """
    key_bits = min(
        num_fingerprints.bit_length() + _SPARE_KEY_BITS, 3 * FINGERPRINT_BITS // 4
    )
    num_blocks = max_distance + 1
    while FINGERPRINT_BITS * (num_blocks - max_distance) < key_bits * num_blocks:
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    return [
        reduce(operator.or_, subset)
        for subset in combinations(block_masks, num_blocks - max_distance)
    ]


def block_keys(fingerprint: Column, masks: Sequence[int]) -> Column:
    """Return one blocking key per mask. Bits outside the mask are set so keys from different masks rarely collide."""
    return F.array(*[fingerprint.bitwiseOR(~mask) for mask in masks])
