"""Tests for redacting identifiers and the terms that reveal them. All names, addresses and numbers are synthetic."""

import math
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dewline.llm import terms
from dewline.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from dewline.llm.sanitise import RedactionPolicy, find_revealing_terms, sanitise
from dewline.operators import joins
from tests.building import collect_sorted_tuples, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    make_document_rows,
    prose,
)

# Reference regexes for each identifier kind. Matches are validated separately.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a_@.+- ()0é٣\n",
    "1.2",
    "255",
    "256",
    "x@y.z",
    "@y.z",
    "4111 1111",
    "41111111",
    "+1 (555) ",
    "0000",
]


def passes(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
    luhn_valid = (
        sum(sum(map(int, str(digit * (1 + i % 2)))) for i, digit in enumerate(digits))
        % 10
        == 0
    )
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    return {
        "email": True,
        "card": 12 <= len(digits) <= 19 and luhn_valid,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


@settings(deadline=None, database=None, max_examples=2_000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join))
def test_identifiers_match_reference_patterns(text):
    expected = [
        (kind, *m.span())
        for kind in IDENTIFIER_KINDS
        for m in re.finditer(PATTERNS[kind], text)
        if passes(kind, m[0])
    ]
    assert find_identifiers(text) == sorted(expected, key=lambda span: span[1])


def test_long_repetitive_input_does_not_take_quadratic_time():
    text = " x ".join(
        [
            "a" * 300_000,
            "7" * 300_000 + ".1.1.1",
            "a@" * 100_000,
            "+1" * 100_000,
            "😀 bo@mail.example",
        ]
    )
    assert find_identifiers(text) == [("email", len(text) - 15, len(text))]


def wrap_in_prose(seed: int, middle: str) -> str:
    return f"{prose(seed, 20)} {middle} {prose(seed + 100, 20)}"


def test_terms_are_removed_or_generalised_by_disclosure_risk(spark, monkeypatch):
    monkeypatch.setattr(terms, "_MAX_FILTER_WORDS", 1)
    with_email = [
        wrap_in_prose(
            n, f"Quillon {prose(n, 1)} q@mail.example Marsh, {prose(-n, 1)} the"
        )
        for n in range(1, 5)
    ]
    without_email = [
        "«Quillon» wrote",
        "the Marsh",
        "a marsh",
        *[wrap_in_prose(seed, "the") for seed in range(10, 20)],
    ]
    docs = documents(spark, make_document_rows(with_email + without_email))
    policy = RedactionPolicy(remove_bits=0.4, generalise_bits=1, min_passages=2)

    revealing_terms = find_revealing_terms(docs, policy)
    assert collect_sorted_tuples(revealing_terms) == [
        ("marsh", pytest.approx(-math.log2(4 / 6)), "generalised"),
        ("quillon", pytest.approx(-math.log2(4 / 5)), "removed"),
    ]
    texts = [
        text
        for _, text in collect_sorted_tuples(
            sanitise(docs, policy, revealing_terms), "doc_id", "text"
        )
    ]
    assert texts[0] == wrap_in_prose(
        1, f" {prose(1, 1)} [EMAIL] [NAME], {prose(-1, 1)} the"
    )
    assert texts[4:] == ["«» wrote", "the [NAME]", "a [WORD]", *without_email[3:]]


def test_detects_name_far_from_email_in_distinct_texts_but_not_near_duplicates(spark):
    distant_name_texts = [
        f"Quillon {wrap_in_prose(seed, 'q@mail.example')} the Marsh"
        for seed in range(1, 4)
    ]
    adjacent_name_text = wrap_in_prose(4, "q@mail.example Marsh")
    near_duplicates = [
        f"Orrin {replace_words(prose(5, 300), 1, seed)} o@mail.example"
        for seed in range(3)
    ]
    docs = documents(
        spark,
        make_document_rows(
            [
                *distant_name_texts,
                adjacent_name_text,
                *near_duplicates,
                *["the end"] * 5,
            ]
        ),
    )

    revealing_terms = find_revealing_terms(docs)
    residual_bits = dict(collect_tuples(revealing_terms, "term", "residual_bits"))
    assert [
        residual_bits.get(term) for term in ("quillon", "marsh", "the", "orrin")
    ] == [0, 0, None, None]
    first_text = dict(
        collect_tuples(sanitise(docs, terms=revealing_terms), "doc_id", "text")
    )[0]
    assert "Quillon" not in first_text and first_text.endswith(" the ")


def test_common_words_in_a_heavily_duplicated_page_are_not_flagged(spark):
    docs = documents(
        spark,
        make_document_rows(
            ["please call Orrin +1 (555) 010-0199"] * 200 + ["please call soon"]
        ),
    )
    assert collect_sorted_tuples(find_revealing_terms(docs), "term") == [("orrin",)]


def test_protected_terms_are_treated_as_identifiers_without_broadcast_joins(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    docs = documents(
        spark, make_document_rows(["Pox needs zorvex", "sleep needs quiet"])
    )
    result = sanitise(docs, RedactionPolicy(protected=frozenset({"pox"})))
    assert collect_sorted_tuples(result, "doc_id", "text") == [
        (0, "[PROTECTED] needs "),
        (1, "sleep needs quiet"),
    ]


def test_edge_case_rows_are_not_redacted_and_overlapping_spans_get_one_placeholder(
    spark,
):
    rows = collect_tuples(
        sanitise(
            documents(
                spark,
                [
                    *EDGE_CASE_ROWS,
                    (None, "😀 +4222222222222 😀", None),
                    (20, "😀", None),
                ],
            )
        )
    )
    spans = [
        {"kind": "phone", "start": 2, "end": 16},
        {"kind": "card", "start": 3, "end": 16},
    ]
    assert [row for row in rows if row[2]] == [(None, "😀 [PHONE] 😀", spans)]
    unredacted = [(doc_id, text or "") for doc_id, text, _ in EDGE_CASE_ROWS] + [
        (20, "😀")
    ]
    assert Counter(row[:2] for row in rows if not row[2]) == Counter(unredacted)


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(sanitise(documents(spark, []))) == []
