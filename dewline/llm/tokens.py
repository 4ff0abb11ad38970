"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

from dataclasses import dataclass
from functools import lru_cache, partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from dewline.llm import documents
from dewline.llm.batches import (
    Batches,
    to_binary_array,
    slice_batches,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    split_words,
)

# Token ids are passed between operators as binary values of little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 256
_SPACING_PROBE = " It's  two\nlines,\tof 12 words. "


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer configuration. The only special token added is ``end_id``, which is appended to every text.

    ``file`` must be readable on every executor. ``by_word`` requires a tokenizer that drops whitespace
    and never merges across it. It produces the same ids several times faster by encoding each
    distinct word once.
    """

    file: str
    end_id: int
    by_word: bool = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        encoder = _get_encoder(self.file, self.by_word)
        ids, lengths = encoder.encode(texts)
        return np.insert(ids, np.cumsum(lengths), self.end_id), lengths + 1


def tokenise(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and ``ids`` per row. Null or empty text produces only the end id; other columns are ignored."""
    texts = docs.select(documents.doc_id(), documents.text())
    return map_batches(
        texts, partial(_tokenise_batches, vocabulary), "doc_id bigint, ids binary"
    )


def _tokenise_batches(vocabulary: Vocabulary, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": to_binary_array(*vocabulary.encode(batch["text"])),
            }
        )


class _TextEncoder:
    def __init__(self, file: str) -> None:
        self._tokenizer = Tokenizer.from_file(file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        rows = [np.array(self._ids(text), TOKEN_ID_DTYPE) for text in texts.to_pylist()]
        return np.concatenate(rows), np.array([len(row) for row in rows])

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class _WordEncoder(_TextEncoder):
    """Encoder that caches token ids for the first words it sees, which tend to include the most frequent ones."""

    def __init__(self, file: str) -> None:
        super().__init__(file)
        if self._ids(_SPACING_PROBE) != [
            token for word in _SPACING_PROBE.split() for token in self._ids(word)
        ]:
            raise ValueError(
                f"{file} encodes white space, so it cannot be applied word by word"
            )
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        distinct_words, word_indices, word_counts = split_words(texts)
        cache_indices = self._entries_of(distinct_words.cast(pa.large_string()))
        ids_by_word = self._word_ids.take(cache_indices).take(word_indices)
        self._words, self._word_ids = (
            self._words[:_REMEMBERED_WORDS],
            self._word_ids[:_REMEMBERED_WORDS],
        )
        lengths = np.diff(
            ids_by_word.offsets.to_numpy()[lengths_to_offsets(word_counts)]
        )
        return ids_by_word.flatten().to_numpy(), lengths.astype(np.int64)

    def _entries_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and adding any words that are not yet cached."""
        match_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._word_ids = pa.concat_arrays(
                [self._word_ids, self._encode_each(words.take(misses))]
            )
            self._words = pa.concat_arrays([self._words, words.take(misses)])
        return cache_indices

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word.

        To amortise the tokenizer's per-input overhead, words are joined into chunks and the output is split by offset.
        """
        ids, lengths = [], []
        strings = words.to_numpy(zero_copy_only=False)
        sizes = pc.utf8_length(words).to_numpy() + 1
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = slice(start, start + _WORDS_PER_CALL)
            encoded = self._tokenizer.encode(
                " ".join(strings[chunk]), add_special_tokens=False
            )
            token_starts = np.fromiter(map(itemgetter(0), encoded.offsets), np.int64)
            word_ends = np.cumsum(sizes[chunk]) - 1
            lengths.append(
                np.bincount(
                    np.searchsorted(word_ends, token_starts, "right"),
                    minlength=len(word_ends),
                )
            )
            ids.append(np.array(encoded.ids, TOKEN_ID_DTYPE))
        return to_list_array(np.concatenate(ids), np.concatenate(lengths))


@lru_cache(maxsize=1)
def _get_encoder(file: str, by_word: bool) -> _TextEncoder:
    """Return the encoder, cached per Python worker for reuse across tasks."""
    return _WordEncoder(file) if by_word else _TextEncoder(file)
