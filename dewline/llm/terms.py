"""Term extraction, with a Bloom filter to find selected terms in a corpus without shuffling the rest."""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.llm import documents
from dewline.llm.batches import (
    Batches,
    hash_strings,
    map_batches,
    sorted_distinct,
    split_words,
)

_PUNCTUATION = string.punctuation + "«»‘’“”„…¿¡"
_WORD_PATTERN = re.compile(documents.WORD_PATTERN)

_BITS_PER_TERM = 64
_MAX_FILTER_WORDS = 2**21


class Term(NamedTuple):
    """A lower-cased word stripped of surrounding punctuation, with its character offsets."""

    form: str
    start: int
    end: int


def normalise_terms(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(words, _PUNCTUATION))


def find_terms(text: str) -> Iterator[Term]:
    words = list(_WORD_PATTERN.finditer(text))
    forms = normalise_terms(
        pa.array([word[0] for word in words], pa.string())
    ).to_numpy(zero_copy_only=False)
    for word, form in zip(words, forms):
        if form:
            start = word.end() - len(word[0].lstrip(_PUNCTUATION))
            yield Term(form, start, word.start() + len(word[0].rstrip(_PUNCTUATION)))


@dataclass(frozen=True)
class TermBloomFilter:
    """A Bloom filter of at most 16 MB. It has no false negatives; a downstream join removes false positives."""

    words: Broadcast

    @classmethod
    def of(cls, terms: DataFrame) -> Self:
        """Build a filter from the ``term`` column of a materialised DataFrame."""
        size = min(1 + terms.count() * _BITS_PER_TERM // 64, _MAX_FILTER_WORDS)

        def compute_batch_probes(batches: Batches) -> Batches:
            for batch in batches:
                word_indices, masks = _compute_probes(batch["term"], size)
                yield pa.record_batch(
                    {"word": word_indices.ravel(), "bits": masks.ravel()}
                )

        probes = map_batches(
            terms.select("term"), compute_batch_probes, "word bigint, bits bigint"
        )
        nonzero_words = (
            probes.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
        )
        words = np.zeros(size, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(terms.sparkSession.sparkContext.broadcast(words))

    def passes(self, terms: pa.Array) -> np.ndarray:
        word_indices, masks = _compute_probes(terms, len(self.words.value))
        return (self.words.value[word_indices] & masks != 0).all(axis=1)


def build_postings(
    texts: pa.Array, wanted: TermBloomFilter | None = None
) -> tuple[np.ndarray, pa.Array]:
    """Return distinct (text index, term) pairs as parallel arrays, optionally filtered by ``wanted``."""
    distinct_words, word_indices, word_counts = split_words(texts)
    forms = normalise_terms(distinct_words).dictionary_encode()
    term_ids = forms.indices.to_numpy()[word_indices]
    pairs = np.repeat(np.arange(len(texts)), word_counts) << 32 | term_ids
    pairs = sorted_distinct(
        pairs[wanted.passes(forms.dictionary)[term_ids]] if wanted else pairs
    )
    return pairs >> 32, forms.dictionary.take(pairs & (2**32 - 1))


def _compute_probes(terms: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices and 64-bit masks for two probes per term, one from each half of its hash."""
    hash_halves = hash_strings(terms).view(np.uint32).reshape(-1, 2).astype(np.int64)
    return (hash_halves >> 6) % size, 1 << (hash_halves & 63)
