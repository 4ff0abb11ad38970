"""Tests for quality signals, checked against a reference implementation, and for host-level filtering."""

import random
import re
from collections import Counter

import pytest

from dewline.llm.quality import (
    compute_host_failure_rates,
    evaluate_quality,
    filter_by_quality,
)
from tests.building import make_df, collect_sorted_tuples, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    prose,
    split_words,
)

SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_signals(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(2)
    rows = EDGE_CASE_ROWS + make_document_rows(
        "".join(rng.choices("aab😀#  \n\r", k=length)) for length in range(200)
    )
    result = evaluate_quality(documents(spark, rows))
    assert Counter(collect_tuples(result, "document.doc_id", *SIGNALS)) == Counter(
        (doc_id, *compute_signals(text)) for doc_id, text, _ in rows
    )


def test_thresholds_are_inclusive(spark):
    repeated_prefix = f"{prose(1, 15)} {prose(1, 15)} "
    passing = [prose(2, 50), repeated_prefix + prose(3, 30), "#" * 15 + prose(4, 60)]
    failing = [prose(2, 49), repeated_prefix + prose(3, 29), "#" * 16 + prose(4, 60)]
    result = evaluate_quality(
        documents(
            spark,
            [(doc_id, text, None) for doc_id, text in enumerate(passing + failing)],
        )
    )
    flags = [
        row[1:]
        for row in collect_sorted_tuples(
            result, "document.doc_id", "base_failed", "kept"
        )
    ]
    assert flags == [(False, True)] * 3 + [(True, False), (True, False), (False, False)]


def test_drops_passing_documents_of_low_quality_hosts_unless_sample_is_small(spark):
    hosts = {
        "farm": (80, 20),
        "unlucky": (2, 1),
        None: (30, 1),
        **{f"site{n}": (1, 19) for n in range(30)},
    }
    rows = [
        (0, text, host)
        for host, (n_failing, n_passing) in hosts.items()
        for text in ["junk"] * n_failing + [prose(1)] * n_passing
    ]
    docs = documents(spark, rows)
    filtered = filter_by_quality(docs)
    assert filtered.dtypes == docs.dtypes
    expected = {
        host: n_passing for host, (_, n_passing) in hosts.items() if host != "farm"
    }
    assert dict(collect_tuples(filtered.groupBy("source").count())) == expected


def test_shrinkage_estimates_are_more_accurate_than_raw_failure_rates(spark):
    rng = random.Random(5)
    true_rates = {str(host): rng.betavariate(2, 8) for host in range(500)}
    pages = [
        (host, rng.random() < rate)
        for host, rate in true_rates.items()
        for _ in range(rng.choice([1, 3, 10, 40]))
    ]
    rates = collect_tuples(
        compute_host_failure_rates(make_df(spark, pages, "host string, failed boolean"))
    )
    raw_error = sum(
        (failures / count - true_rates[host]) ** 2 for host, count, failures, _ in rates
    )
    optimal_error = sum(
        ((failures + 2) / (count + 10) - true_rates[host]) ** 2
        for host, count, failures, _ in rates
    )
    shrinkage_error = sum(
        (estimate - true_rates[host]) ** 2 for host, _, _, estimate in rates
    )
    assert shrinkage_error < raw_error / 3 and shrinkage_error == pytest.approx(
        optimal_error, rel=0.15
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(filter_by_quality(documents(spark, []))) == []
