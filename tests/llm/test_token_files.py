"""Tests for Huffman coding and round-tripping token IDs through token files."""

import heapq
import itertools
import os
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dewline.llm import tokens
from dewline.llm.huffman import HuffmanCode, compute_code_lengths
from dewline.llm.settings import get_default_vocabulary
from dewline.llm.token_files import read_tokens, write_tokens
from dewline.llm.tokens import Vocabulary
from tests.building import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    encode_token_ids,
    make_document_rows,
    prose,
)

hypothesis_settings = settings(deadline=None, database=None)


def huffman_cost(counts: list[int]) -> int:
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        cost += merged
    return cost


@hypothesis_settings
@given(st.lists(st.integers(1, 10**12), min_size=2, max_size=20))
def test_non_binding_length_limit_matches_unconstrained_huffman_cost(counts):
    assert compute_code_lengths(np.array(counts), 20) @ counts == huffman_cost(counts)


@hypothesis_settings
@given(st.lists(st.integers(1, 10**6), min_size=2, max_size=7))
def test_length_limited_codes_are_optimal(counts):
    feasible_lengths = [
        candidate
        for candidate in itertools.product((1, 2, 3), repeat=len(counts))
        if sum(0.5**n for n in candidate) <= 1
    ]
    lengths = compute_code_lengths(np.array(counts), 3)
    assert tuple(lengths) in feasible_lengths
    assert lengths @ counts == (np.array(feasible_lengths) @ counts).min()


def test_codes_are_canonical():
    code = HuffmanCode(np.array([7, 9, 3, 5]), np.array([3, 1, 3, 2]))
    payload, checkpoints = code.encode(np.array([9, 5, 3, 7]), block=2)
    assert payload == bytes([0b0_10_110_11, 0b1_0000000])
    assert checkpoints.tolist() == [0, 3]


@hypothesis_settings
@given(
    st.lists(st.integers(0, 70_000) | st.integers(0, 3), min_size=1, max_size=300),
    st.integers(1, 40),
)
def test_each_block_decodes_independently(ids, block_size):
    distinct, counts = np.unique(ids, return_counts=True)
    code = HuffmanCode(distinct, compute_code_lengths(counts**5, 18))
    payload, checkpoints = code.encode(np.array(ids), block_size)
    assert code.decode(payload, checkpoints, block_size, len(ids)).tolist() == ids
    for block_index, expected in enumerate(itertools.batched(ids, block_size)):
        assert (
            tuple(
                code.decode(
                    payload, checkpoints[[block_index]], block_size, len(expected)
                )
            )
            == expected
        )


def test_raises_when_max_code_length_is_too_small():
    with pytest.raises(ValueError, match="5 ids in 2 bits"):
        compute_code_lengths(np.ones(5), 2)


@hypothesis_settings
@given(
    st.lists(
        st.text() | st.text(" \t\n\x0b\x1c\x85\xa0'sSΣe\u03011.<|>"),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids, lengths = get_default_vocabulary(2).encode(pa.array(texts))
    assert [part.tobytes() for part in np.split(ids, lengths.cumsum()[:-1])] == [
        encode_token_ids(text, 2) for text in texts
    ]


def test_uncached_words_are_encoded_in_one_call_with_correct_ids_per_word():
    # Synthetic words whose length changes when they are normalised.
    words = [
        "\u0130\u0130x",
        "\u0344a",
        "e\u0301e\u0301",
        "\xa0\xa0",
        "<|endoftext|>'s",
        "\U0001f600",
        "plain",
    ]
    encoder = tokens._WordEncoder(get_default_vocabulary(2).file)
    encoder._tokenizer = Mock(wraps=encoder._tokenizer)
    ids, lengths = encoder.encode(pa.array(words))
    assert [call.args for call in encoder._tokenizer.encode.call_args_list] == [
        (" ".join(words),)
    ]
    assert [part.tobytes() for part in np.split(ids, lengths.cumsum()[:-1])] == [
        encode_token_ids(word, 2)[:-4] for word in words
    ]


def test_encodes_correctly_when_word_cache_overflows(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 10)
    for text in (prose(1), prose(1) + " " + prose(2)):
        assert get_default_vocabulary(2).encode(pa.array([text]))[
            0
        ].tobytes() == encode_token_ids(text, 2)


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = pa.array(["two  words\n"])
    assert Vocabulary(tokenizer_path, 9).encode(texts)[0].tobytes() == encode_token_ids(
        "two  words\n", 9, tokenizer_path
    )
    with pytest.raises(ValueError, match="white space"):
        Vocabulary(tokenizer_path, 9, by_word=True).encode(texts)


def test_edge_case_documents_round_trip_in_order_with_contiguous_offsets(
    spark, tmp_path
):
    rows = (
        EDGE_CASE_ROWS
        + make_document_rows(map(prose, range(300)), first=100)
        + [(50, "again", None)] * 200
    )
    write_tokens(
        documents(spark, rows), str(tmp_path), get_default_vocabulary(2), block=64
    )
    actual = sorted(
        collect_tuples(read_tokens(spark, str(tmp_path)), "start", "doc_id", "ids")
    )

    assert Counter(row[1:] for row in actual) == Counter(
        (doc_id, encode_token_ids(text, 2)) for doc_id, text, _ in rows
    )
    sort_keys = [(doc_id is not None, doc_id) for _, doc_id, _ in actual]
    assert sort_keys == sorted(sort_keys)
    *starts, total_tokens = itertools.accumulate(
        (len(ids) // 4 for _, _, ids in actual), initial=0
    )
    assert [start for start, _, _ in actual] == starts
    assert (
        sum(
            len(payload)
            for (payload,) in collect_tuples(
                spark.read.parquet(f"{tmp_path}/frames"), "payload"
            )
        )
        < 1.5 * total_tokens
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_input_and_empty_documents_round_trip(spark, tmp_path, texts):
    with pytest.raises(FileNotFoundError):
        read_tokens(spark, str(tmp_path))
    write_tokens(
        documents(spark, make_document_rows(texts)),
        str(tmp_path),
        get_default_vocabulary(2),
    )
    assert sorted(collect_tuples(read_tokens(spark, str(tmp_path)))) == [
        (n, n, encode_token_ids("", 2)) for n in range(len(texts))
    ]
