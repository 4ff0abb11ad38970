"""Character n-gram bitmap signatures that distinguish near-duplicates from texts that only share a phrase.

A comparison reads a few machine words instead of the texts, so it is cheap enough for every pair in a large bucket.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.llm.grams import CHARACTER_BYTES, SAMPLE_SIZE

_SHORT_NGRAM_SIZE = 2
_MARGIN = 0.75
_MIN_INFORMATIVE_BITS = 24


@dataclass(frozen=True)
class Signatures:
    """Bitmaps of width ``bits`` over n-grams of length ``size``. ``share`` is the overlap ratio required to match."""

    bits: int
    size: int
    share: float

    @classmethod
    def coarse(cls, similarity: float) -> "Signatures":
        """Configure signatures small enough to shuffle with every key.

        A match requires most of the overlap expected after randomly distributed edits.
        """
        size = max((size for size in range(1, 6) if similarity**size >= 0.3), default=1)
        return cls(256, size, _MARGIN * similarity**size)

    @classmethod
    def fine(cls, similarity: float) -> "Signatures":
        """Configure signatures for long texts, which share many short n-grams just by being in the same language."""
        size = max(
            (size for size in range(1, 9) if similarity**size >= 0.15), default=1
        )
        return cls(1_024, size, _MARGIN * similarity**size)

    def of(self, texts: DataFrame) -> DataFrame:
        """Return ``node``, ``length`` and ``signature`` for input rows of ``node`` and non-empty ``text``.

        Texts of up to ``SAMPLE_SIZE`` characters set one bit per bigram. Longer texts sample the n-grams with
        the smallest hashes, about half as many as there are bits. Texts with no sampled n-grams are omitted.
        """
        # Derive the length from the encoded text so Spark encodes it once rather than once per n-gram.
        length = (F.octet_length("encoded") / CHARACTER_BYTES).cast("int")
        size = F.when(length <= SAMPLE_SIZE, _SHORT_NGRAM_SIZE).otherwise(self.size)
        starts = F.sequence(
            F.lit(1),
            F.greatest(length - size, F.lit(0)) * CHARACTER_BYTES + 1,
            F.lit(CHARACTER_BYTES),
        )
        encoded = texts.select("node", F.encode("text", "UTF-32").alias("encoded"))
        ngram = F.substring("encoded", F.col("at"), size * CHARACTER_BYTES)
        hashed = encoded.withColumn("at", F.explode_outer(starts)).withColumn(
            "hash", F.xxhash64(ngram)
        )
        sampled = hashed.filter(
            F.shiftrightunsigned("hash", 32) * length < self.bits // 2 * 2**32
        )

        bit = F.col("hash").bitwiseAND(self.bits - 1).cast("int")
        word_index = F.shiftright(bit, 6)
        mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit % 64)
        words = [
            F.bit_or(F.when(word_index == i, mask).otherwise(0)).alias(name)
            for i, name in enumerate(self._words)
        ]
        popcount = reduce(operator.add, map(F.bit_count, self._words)).alias("filled")
        bitmaps = sampled.groupBy("node", length.alias("length")).agg(*words)
        return bitmaps.select(
            "node", "length", F.struct(*self._words, popcount).alias("signature")
        )

    def may_match(self, left: Column, right: Column, max_edits: Column) -> Column:
        """Check whether two (``length``, ``signature``) structs could belong to similar texts.

        Short texts have no false negatives, since an edit changes at most two bigrams. For longer texts the check
        is approximate. A pair always passes if its signatures are missing, too sparse or of different kinds.
        """
        bitmaps = left["signature"], right["signature"]
        overlap = reduce(
            operator.add,
            [F.bit_count(bitmaps[0][w].bitwiseAND(bitmaps[1][w])) for w in self._words],
        )
        popcounts = [bitmap["filled"] for bitmap in bitmaps]
        random_overlap = popcounts[0] * popcounts[1] / self.bits
        is_short = [side["length"] <= SAMPLE_SIZE for side in (left, right)]
        min_overlap = (
            F.when(
                is_short[0] & is_short[1],
                F.greatest(*popcounts) - _SHORT_NGRAM_SIZE * max_edits,
            )
            .when(
                is_short[0]
                | is_short[1]
                | (F.least(*popcounts) < _MIN_INFORMATIVE_BITS),
                0,
            )
            .otherwise(
                self.share * F.least(*popcounts) + (1 - self.share) * random_overlap
            )
        )
        return F.coalesce(overlap >= min_overlap, F.lit(True))

    @property
    def _words(self) -> list[str]:
        return [f"bits_{i}" for i in range(self.bits // 64)]


def count_bigrams(texts: DataFrame) -> DataFrame:
    """Return ``node`` and ``tally``, a map of bigram frequencies, for texts of at least two characters.

    A highly repetitive text has a nearly empty signature, but its bigram counts are still informative.
    """
    starts = F.sequence(
        F.lit(1), F.octet_length("encoded") - CHARACTER_BYTES, F.lit(CHARACTER_BYTES)
    )
    encoded = texts.select("node", F.encode("text", "UTF-32").alias("encoded"))
    bigram = F.hash(F.substring("encoded", F.col("at"), 2 * CHARACTER_BYTES)).alias(
        "bigram"
    )
    counts = (
        encoded.withColumn("at", F.explode_outer(starts))
        .groupBy("node", bigram)
        .count()
    )
    return counts.groupBy("node").agg(
        F.map_from_entries(F.collect_list(F.struct("bigram", "count"))).alias("tally")
    )


def edit_distance_lower_bound(left: Column, right: Column) -> Column:
    """Return a lower bound on edit distance from two (``length``, ``tally``) structs, or 0 if a ``tally`` is null.

    An edit changes at most two bigrams, and every surplus bigram in the longer text must be changed.
    """
    diffs = F.map_zip_with(
        left["tally"],
        right["tally"],
        lambda _, a, b: F.abs(F.zeroifnull(a) - F.zeroifnull(b)),
    )
    l1_distance = F.aggregate(
        F.map_values(diffs), F.lit(0).cast("bigint"), lambda acc, diff: acc + diff
    )
    surplus = (l1_distance + F.abs(left["length"] - right["length"])) / 2
    return F.zeroifnull(surplus / 2)
