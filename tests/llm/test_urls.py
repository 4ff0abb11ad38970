"""Tests for URL rules and the character n-gram models that classify unseen hosts. All URLs are synthetic."""

import math
import random
from collections import Counter

import pytest

from dewline.llm.settings import URL_RULES
from dewline.llm.url_model import fit_url_model
from dewline.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from tests.building import make_df, collect_sorted_tuples, collect_tuples
from tests.llm.corpus import documents, prose

COLUMNS = "page_id bigint, url string"


def log_likelihood(form: str, examples: list[str], order: int) -> float:
    def extract_ngrams(text: str) -> list[str]:
        padded = "\x02" * (order - 1) + text + "\x03"
        return [padded[start : start + order] for start in range(len(text) + 1)]

    total = 0.0
    training_ngrams = [
        ngram for example in examples for ngram in extract_ngrams(example)
    ]
    for ngram in extract_ngrams(form):
        probability = 1 / 95
        for start in reversed(range(order)):
            if next_counts := Counter(
                other[-1]
                for other in training_ngrams
                if other[start:-1] == ngram[start:-1]
            ):
                num_types = len(next_counts)
                probability = (next_counts[ngram[-1]] + num_types * probability) / (
                    next_counts.total() + num_types
                )
        total += math.log(probability)
    return total / (len(form) + 1)


def test_scores_match_reference_witten_bell_implementation(spark):
    good = ["news.example/a", "notes.example/b"]
    bad = ["win-now.example/x"]
    unseen = ["new.example/", "win", "z"]
    examples = [(form, form in bad) for form in good + bad + bad] + [
        (None, True),
        ("undecided", None),
    ]
    model = fit_url_model(
        make_df(spark, examples, "form string, rejected boolean"), order=3
    )
    scores = dict(
        collect_tuples(
            model.score(make_df(spark, zip(unseen), "form string")), "form", "score"
        )
    )
    assert scores == pytest.approx(
        {
            form: log_likelihood(form, bad, 3) - log_likelihood(form, good, 3)
            for form in unseen
        }
    )


def test_model_classifies_hosts_without_matching_rule(spark):
    rng = random.Random(1)
    keywords = {
        True: ["casino", "bets", "pills", "free-cash"],
        False: ["library", "science", "museum", "journal"],
    }
    tlds = {True: "bad", False: "good"}

    def make_url(page_id: int) -> str:
        tld = tlds[bool(page_id % 2)] if page_id < 400 else "other"
        name, path = rng.choices(keywords[bool(page_id % 2)], k=2)
        return f"https://{name}{prose(page_id, 1)}.{tld}/{path}"

    pages = documents(
        spark, [(page_id, make_url(page_id)) for page_id in range(600)], COLUMNS
    )
    classified_df = classify_urls(
        pages, [UrlRule(BLOCK, "bad"), UrlRule(ALLOW, "good")]
    ).filter("rule IS NULL")
    rows = collect_tuples(classified_df, "document.page_id", "verdict", "probability")
    assert len(rows) == 200
    assert (
        sum((verdict == BLOCK) == bool(page_id % 2) for page_id, verdict, _ in rows)
        >= 196
    )
    assert (
        sum((probability - page_id % 2) ** 2 for page_id, _, probability in rows)
        / len(rows)
        < 0.03
    )


def test_applies_longest_matching_rule_and_handles_malformed_urls(spark):
    cases = [
        (
            "HTTP://A.Example.NET/en/x?q#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("x://org/fr/?to=http://a.net/", "org", "/fr/", "org/fr/", ALLOW),
        (
            "http://É😀.example.com/de/" + "ü" * 50_000,
            "É😀.example.com",
            "/de/" + "ü" * 50_000,
            "example.com/de/",
            BLOCK,
        ),
        ("example.net/en/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages = documents(
        spark, [(None, url) for url, *_ in cases * 2] + [(1, "http://a.net?/")], COLUMNS
    )
    *rows, empty_path_row = collect_sorted_tuples(
        classify_urls(pages, URL_RULES),
        "document.page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert Counter(row[1:] for row in rows) == Counter(case[1:] for case in cases * 2)
    assert empty_path_row[:4] == (1, "a.net", "", None)


def test_falls_back_to_rules_without_examples_of_both_classes(spark):
    pages = documents(spark, [(1, "http://a.net/"), (2, "http://a.com/")], COLUMNS)
    assert collect_sorted_tuples(
        classify_urls(pages, URL_RULES), "host", "verdict"
    ) == [("a.com", ALLOW), ("a.net", BLOCK)]
    assert collect_tuples(classify_urls(pages.limit(0), [])) == []
