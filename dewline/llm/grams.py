"""Join keys for edit similarity: the smallest hashes of each text's character n-grams (Broder, 1997).

The edits between two texts leave runs of characters unchanged. The length of the longer text and the
similarity determine an n for which such a run can be expected. Each text then emits its ``SAMPLE_SIZE``
smallest n-gram hashes, so both tend to sample the same shared n-grams.
"""

import math
from bisect import bisect_left
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

SAMPLE_SIZE = 32
CHARACTER_BYTES = 4

_NGRAM_SIZES = (1, 2, 3, 4, 6, 8, 12, 16)
_UNBOUNDED_LENGTH = 2**31

# Deduplication costs more than sorting, so start with this many of the smallest hashes. They nearly always fill a sample.
_INITIAL_SAMPLE_SIZE = 48


def choose_ngram_sizes(similarity: Fraction) -> dict[int, range]:
    """Map each n-gram size to the range of lengths it applies to, measured on a pair's longer text.

    Up to ``SAMPLE_SIZE`` characters, an n-gram stays intact wherever the edits occur. Beyond that, one stays intact if
    they form two contiguous spans, and at least one is expected to if they are all randomly distributed.
    """

    def preserves_ngram(size: int, length: int) -> bool:
        max_edits = math.floor(length * (1 - similarity))
        if length <= SAMPLE_SIZE:
            return size * (max_edits + 1) <= length
        return (
            3 * size <= length - max_edits and (max_edits + 1) * similarity**size >= 1
        )

    def find_min_length(size: int) -> int:
        length = bisect_left(
            range(_UNBOUNDED_LENGTH),
            True,
            SAMPLE_SIZE + 1,
            key=lambda length: preserves_ngram(size, length),
        )
        while preserves_ngram(size, length - 1):
            length -= 1
        return length

    starts = [find_min_length(size) for size in _NGRAM_SIZES]
    return {
        size: lengths
        for size, lengths in zip(
            _NGRAM_SIZES, map(range, starts, [*starts[1:], _UNBOUNDED_LENGTH])
        )
        if lengths
    }


def ngram_keys(text: Column, length: Column, similarity: Fraction) -> Column:
    """Return a text's join keys for its own ``length`` and for the length of any longer text it could match."""

    def sample_hashes(size: int, lengths: range) -> Column:
        def hash_ngrams(encoded: Column) -> Column:
            starts = F.sequence(
                F.lit(1), (length - size) * CHARACTER_BYTES + 1, F.lit(CHARACTER_BYTES)
            )
            return F.transform(
                starts,
                lambda start: F.xxhash64(
                    F.substring(encoded, start, size * CHARACTER_BYTES)
                ),
            )

        # Fixed-width characters allow random access to n-grams. Passing the text as a lambda argument encodes it only once.
        all_hashes = F.transform(F.array(F.encode(text, "UTF-32")), hash_ngrams)[0]
        in_range = length.between(math.ceil(lengths[0] * similarity), lengths[-1])
        smallest_hashes = F.array_distinct(
            F.slice(F.sort_array(all_hashes), 1, _INITIAL_SAMPLE_SIZE)
        )
        sample = F.when(in_range, F.slice(smallest_hashes, 1, SAMPLE_SIZE)).otherwise(
            F.array()
        )
        num_missing = SAMPLE_SIZE - F.array_size(sample)
        extra_hashes = F.slice(
            F.sort_array(F.array_distinct(all_hashes)),
            SAMPLE_SIZE - num_missing + 1,
            num_missing,
        )
        return F.concat(
            sample,
            F.when(
                (num_missing > 0) & in_range & (length > _INITIAL_SAMPLE_SIZE),
                extra_hashes,
            ).otherwise(F.array()),
        )

    return F.concat(
        *[
            sample_hashes(size, lengths)
            for size, lengths in choose_ngram_sizes(similarity).items()
        ]
    )
