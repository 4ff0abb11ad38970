"""Tests that packing puts every token in exactly one piece, within the token, segment and loss-token limits."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from dewline.llm.packing import SequenceLimits, pack_sequences
from dewline.llm.settings import SEQUENCE_LIMITS, get_default_vocabulary
from dewline.llm.tokens import tokenise
from tests.building import collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents, encode_token_ids


def make_examples_df(spark, lengths):
    """Build examples from (prompt length, answer length) pairs. Only answer tokens contribute to the loss."""
    rows = [
        (
            doc_id,
            (np.arange(prompt_len + answer_len, dtype="<u4") + doc_id + 1).tobytes(),
            bytes(prompt_len) + b"\x01" * answer_len,
        )
        for doc_id, (prompt_len, answer_len) in enumerate(lengths)
    ]
    return rows, spark.createDataFrame(
        rows, "doc_id bigint, ids binary, answer binary"
    ).coalesce(1)


def validate_and_unpack(sequences: list[tuple], limits: SequenceLimits) -> Counter:
    """Validate each sequence and reassemble the original examples from their pieces."""
    assert len({sequence[0] for sequence in sequences}) == len(sequences)
    pieces_by_example = defaultdict(list)
    for _, ids, mask, pieces in sequences:
        assert len(ids) == 4 * len(mask) == 4 * limits.tokens
        assert 1 <= len(pieces) <= limits.segments and sum(mask) <= limits.loss_tokens
        end = 0
        for piece in pieces:
            assert piece["offset"] == end and piece["length"] > 0
            start, end = end, end + piece["length"]
            example_key = piece["example"], piece["doc_id"], piece["doc_tokens"]
            pieces_by_example[example_key].append(
                (piece["start"], ids[4 * start : 4 * end], mask[start:end])
            )
        assert end <= limits.tokens and not any(ids[4 * end :]) and not any(mask[end:])

    examples = Counter()
    for (_, doc_id, doc_tokens), pieces in pieces_by_example.items():
        starts, ids, masks = zip(*sorted(pieces))
        assert [*starts, doc_tokens] == np.cumsum([0, *map(len, masks)]).tolist()
        examples[doc_id, b"".join(ids), b"".join(masks)] += 1
    return examples


def test_packs_examples_with_complementary_loss_token_counts_together(spark):
    _, df = make_examples_df(spark, [(0, 5), (1, 4), (4, 1), (3, 2)])
    sequences = collect_tuples(
        pack_sequences(
            df, SequenceLimits(tokens=10, segments=3, loss_tokens=6), "answer"
        ),
        "pieces",
    )
    assert [[piece["doc_id"] for piece in pieces] for (pieces,) in sequences] == [
        [0, 2],
        [1, 3],
    ]


@pytest.mark.parametrize("max_padding", [None, 0])
def test_instruction_data_is_packed_close_to_its_lower_bound(spark, max_padding):
    rng = random.Random(4)
    limits = SequenceLimits(
        tokens=256, segments=6, loss_tokens=140, max_padding=max_padding
    )
    lengths = [(rng.randint(0, 60), rng.randint(1, 60)) for _ in range(1_500)] + [
        (900, 0),
        (0, 900),
    ]
    rows, df = make_examples_df(spark, lengths)
    sequences = collect_tuples(pack_sequences(df, limits, "answer", pool_examples=800))

    assert validate_and_unpack(sequences, limits) == Counter(rows)
    assert len(sequences) <= 1.08 * sum(map(sum, lengths)) / limits.tokens
    split_doc_ids = {
        piece["doc_id"]
        for *_, pieces in sequences
        for piece in pieces
        if piece["start"]
    }
    assert (split_doc_ids == {1_500, 1_501}) == (max_padding is None)


def test_splitting_limits_padding_when_no_two_examples_fit_together(spark):
    _, df = make_examples_df(spark, [(0, 1_100)] * 100)
    assert pack_sequences(df, SEQUENCE_LIMITS).count() == 54


def test_packs_edge_case_documents_without_losing_tokens(spark):
    sequences = collect_tuples(
        pack_sequences(
            tokenise(documents(spark, EDGE_CASE_ROWS), get_default_vocabulary(1)),
            SEQUENCE_LIMITS,
        )
    )
    expected = [
        (doc_id, ids := encode_token_ids(text, 1), b"\x01" * (len(ids) // 4))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert validate_and_unpack(sequences, SEQUENCE_LIMITS) == Counter(expected)


@pytest.mark.parametrize("rows", [[], [(1, None, 7), (2, b"", 7)]])
def test_input_without_tokens_returns_no_sequences(spark, rows):
    assert (
        collect_tuples(
            pack_sequences(
                spark.createDataFrame(rows, "doc_id bigint, ids binary, example int")
            )
        )
        == []
    )
