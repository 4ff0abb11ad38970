"""Tests for fuzzy line deduplication, checked against a brute-force pairwise comparison."""

import operator
import random
import unicodedata
from collections import Counter
from collections.abc import Container
from fractions import Fraction
from itertools import combinations, zip_longest

import numpy as np
import pytest
from pyspark.sql import functions as F

from dewline.llm import buckets
from dewline.llm import lines as line_dedup
from dewline.llm.grams import SAMPLE_SIZE, ngram_keys, choose_ngram_sizes
from dewline.llm.lines import (
    LineSimilarity,
    deduplicate_lines,
    drop_repeated_lines,
    normalised_words,
)
from dewline.llm.signatures import Signatures
from dewline.llm.simhash import FINGERPRINT_BITS, build_block_masks
from dewline.llm.staging import ScratchSpace
from tests.building import make_df, collect_sorted_tuples, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    make_document_rows,
    prose,
    find_component_roots,
)


def edit_distance(left: str, right: str) -> int:
    right_chars = np.array(list(right))
    offsets = np.arange(len(right) + 1)
    row = offsets
    for char in left:
        row = np.concatenate(
            [row[:1] + 1, np.minimum(row[1:] + 1, row[:-1] + (right_chars != char))]
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def similar(left: str, right: str) -> bool:
    """Check for at most one edit per five characters. Lower and upper bounds avoid most slow comparisons."""
    max_edits = max(len(left), len(right)) // 5
    if sum(left[i : i + 3] not in right for i in range(0, len(left), 3)) > max_edits:
        return False
    word_costs = (
        max(len(a), len(b)) + 1
        for a, b in zip_longest(left.split(), right.split(), fillvalue="")
        if a != b
    )
    return sum(word_costs) <= max_edits or edit_distance(left, right) <= max_edits


def add_typos(text: str, positions: Container[int]) -> str:
    """Return the text with synthetic typos at the given positions."""
    return "".join("ж" if i in positions else char for i, char in enumerate(text))


@pytest.mark.parametrize("count", [0, 10**6, 10**12])
def test_close_fingerprints_share_a_key_at_every_size(count):
    masks = build_block_masks(3, count)
    for bits in combinations(range(FINGERPRINT_BITS), 3):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)
    assert min(mask.bit_count() for mask in masks) >= count.bit_length()


def test_normalised_words_extracts_unicode_letters_marks_and_numbers(spark):
    def reference_words(line: str) -> list[str]:
        return "".join(
            char if unicodedata.category(char)[0] in "LMN" else " "
            for char in line.lower()
        ).split()

    chars = [char for char in map(chr, range(256)) if char not in "123456789"] + [
        *"Ж語٣𐐨😀—\u0301\u2003"
    ]
    lines = [
        "",
        "  ",
        "éж " * 100_000,
        *[f"{char}a{char}b {char}{char}  c{char}" for char in chars],
    ]
    actual = collect_tuples(
        make_df(spark, [(line,) for line in lines], "line string"),
        "line",
        normalised_words(F.col("line")),
    )
    assert dict(actual) == {line: reference_words(line) for line in lines}


def test_keeps_first_line_of_each_connected_component(spark):
    rng, base_line = random.Random(7), prose(0, 45)
    lines = (
        [replace_words(base_line, 1, seed) for seed in range(120)]
        + [base_line] * 30
        + [" ".join(base_line.split()[::-1])]
    )
    lines += [
        replace_words(prose(seed, 60), changes, seed)
        for seed in range(1, 25)
        for changes in (0, 1, 2)
    ]
    rng.shuffle(lines)

    distinct = sorted(set(lines))
    edges = [(a, b) for a, b in combinations(distinct, 2) if similar(a, b)]
    assert 30 < len(edges)
    roots = list(map(find_component_roots(distinct, edges).get, lines))
    assert (
        roots[lines.index(base_line)]
        != roots[lines.index(" ".join(base_line.split()[::-1]))]
    )
    expected_lines = [
        line if roots.index(root) == i else None
        for i, (line, root) in enumerate(zip(lines, roots))
    ]

    def build_texts(all_lines: list) -> list[str]:
        return [
            "\n".join(filter(None, all_lines[start : start + 4]))
            for start in range(0, len(all_lines), 4)
        ]

    result = deduplicate_lines(documents(spark, make_document_rows(build_texts(lines))))
    assert collect_sorted_tuples(result, "document.doc_id", "text") == list(
        enumerate(build_texts(expected_lines))
    )


def test_deduplicates_by_edit_similarity_regardless_of_fingerprint_distance(
    spark, monkeypatch
):
    monkeypatch.setattr("dewline.llm.lines._KEYS_PER_PASS", 5_000)
    monkeypatch.setattr("dewline.llm.lines._MIN_PAIRS_PER_PASS", 1)
    texts = [prose(n_words, n_words) for n_words in range(1, 121)]
    copies = [
        replace_words(text, max(1, n_words // 5), n_words)
        for n_words, text in enumerate(texts, 1)
    ]
    copies[::3] = [
        add_typos(text, random.Random(1).sample(range(len(text)), len(text) // 10))
        for text in texts[::3]
    ]
    copies[:4] = [add_typos(text, range(4, SAMPLE_SIZE, 5)) for text in texts[:4]]
    similar_indices = [i for i, pair in enumerate(zip(texts, copies)) if similar(*pair)]
    assert 80 < len(similar_indices) < len(texts)

    result = deduplicate_lines(
        documents(spark, make_document_rows(["\n".join(texts), "\n".join(copies)]))
    )
    assert collect_sorted_tuples(result, "document.doc_id", "removed_lines") == [
        (0, []),
        (1, similar_indices),
    ]


def test_pairs_sharing_only_a_phrase_are_pruned_before_text_comparison(
    spark, monkeypatch
):
    compared_pairs = []
    original_confirm = line_dedup._confirm
    monkeypatch.setattr(
        line_dedup,
        "_confirm",
        lambda *args: compared_pairs.extend(collect_tuples(args[-1]))
        or original_confirm(*args),
    )
    texts = [
        f"{prose(seed, 30)} {prose(-1 - seed // 10 - 10**4, 6)} {prose(seed + 500, 30)}"
        for seed in range(200)
    ]
    result = deduplicate_lines(
        documents(
            spark,
            make_document_rows(["\n".join([*texts, replace_words(texts[0], 5, 1)])]),
        )
    )
    assert collect_tuples(result, "removed_lines") == [([200],)]
    assert len(set(compared_pairs)) < 50


def test_matches_similar_lines_that_share_only_hot_keys(spark):
    prefix = prose(1, 4)[:18]
    suffix = prose(2, 4)[:18]
    # Typos break all other 16-character n-grams, and the filler lines are too long to match either line.
    pairs = [
        (f"{prefix} {prose(seed, 20)[:60].strip()} {suffix}", range(19, 100, 12))
        for seed in range(10, 40)
    ]
    pairs = [(text, add_typos(text, positions)) for text, positions in pairs]
    keys = [ngram_keys(F.col(name), F.length(name), Fraction(4, 5)) for name in "ab"]
    candidate_pairs = collect_tuples(
        make_df(spark, pairs, "a string, b string").filter(F.arrays_overlap(*keys))
    )
    assert len(candidate_pairs) > 10

    filler_lines = [f"{prefix} {prose(seed, 30)[:110]}" for seed in range(100, 200)]
    texts = ["\n".join(filler_lines), *map("\n".join, zip(*candidate_pairs))]
    result = deduplicate_lines(documents(spark, make_document_rows(texts)))
    assert collect_sorted_tuples(
        result, "document.doc_id", F.size("removed_lines")
    ) == [(0, 0), (1, 0), (2, len(candidate_pairs))]


def test_ngram_keys_are_smallest_distinct_hashes_for_repetitive_lines(spark):
    texts = [
        (prose(n_words, n_words) + " ") * (1 + 200 // n_words)
        for n_words in (1, 2, 5, 6, 10, 50, 150, 300)
    ]
    hashes_sql = "transform(sequence(1, length(text) - 15), at -> xxhash64(encode(substring(text, at, 16), 'UTF-32')))"
    keys = ngram_keys(F.col("text"), F.length("text"), Fraction(4, 5))
    for actual, all_hashes in collect_tuples(
        make_df(spark, [(text,) for text in texts], "text string"),
        keys,
        F.expr(hashes_sql),
    ):
        assert actual == sorted(set(all_hashes))[:SAMPLE_SIZE]


def test_multi_pass_pairing_finds_all_matches_in_small_and_large_buckets(spark):
    columns = (
        "id AS node",
        "if(id < 80, id % 2, id % 10 + 2) AS bucket",
        "id % 20 AS sketch",
    )
    members = spark.range(120).selectExpr(*columns)
    with ScratchSpace(spark, "passes") as scratch:
        roots = buckets.connect_members(
            buckets.drop_singleton_buckets(members, scratch),
            operator.eq,
            scratch,
            passes=3,
        )
        expected_roots = {
            node: node % 20 + (80 if node >= 80 else 0) for node in range(120)
        }
        assert collect_sorted_tuples(roots) == [
            (node, root) for node, root in expected_roots.items() if node != root
        ]


def test_exhaustive_search_matches_lines_without_a_long_common_substring(spark):
    text = prose(1, 50)
    docs = documents(
        spark,
        make_document_rows(
            [f"{text}\n{prose(2, 50)}\n{add_typos(text, range(4, len(text), 5))}"]
        ),
    )
    assert collect_tuples(
        deduplicate_lines(docs, LineSimilarity(exhaustive=True)), "removed_lines"
    ) == [([2],)]


@pytest.mark.parametrize(
    "similarity", [Fraction(percent, 100) for percent in (10, 50, 80, 95, 100)]
)
def test_each_length_has_one_ngram_size_and_short_lines_keep_an_ngram_after_max_edits(
    similarity,
):
    sizes = choose_ngram_sizes(similarity)
    for length in range(1, 500):
        (size,) = [size for size, lengths in sizes.items() if length in lengths]
        assert length > SAMPLE_SIZE or length // size > int(length * (1 - similarity))


@pytest.mark.parametrize(
    "kind", [Signatures.coarse(0.8), Signatures.fine(0.8)], ids=["coarse", "fine"]
)
def test_signatures_accept_near_duplicates_of_any_length_and_reject_unrelated_lines(
    spark, kind
):
    texts = [prose(n_words, n_words) for n_words in range(1, 200)]
    copies = [
        add_typos(text, range(4, len(text), 5 if len(text) <= SAMPLE_SIZE else 15))
        for text in texts
    ]
    signatures = kind.of(
        make_df(spark, enumerate(texts + copies), "node bigint, text string")
    ).select(F.struct("*"))
    left, right = F.col("one"), F.col("other")
    max_edits = LineSimilarity().max_edits(left["length"], right["length"])
    pairs = (
        signatures.toDF("one")
        .crossJoin(signatures.toDF("other"))
        .filter(kind.may_match(left, right, max_edits))
    )
    candidates = set(
        collect_tuples(pairs, left["node"].alias("a"), right["node"].alias("b"))
    )
    assert candidates >= {(node, node + len(texts)) for node in range(len(texts))}
    assert (
        sum(pair in candidates for pair in combinations(range(40, len(texts)), 2)) < 50
    )


def test_ignores_case_punctuation_and_dates_but_not_numbers_in_tables(spark):
    long_line = prose(3, 30_000)
    first = f"© 2021 Example Press. All rights reserved.\n\n}}\n10 20 30\n{long_line}"
    second = f"2024 EXAMPLE PRESS - all rights reserved\r\n\n}}\n11 21 31\n{replace_words(long_line, 2, 1)}\nÉnd\nénd!"
    result = deduplicate_lines(
        documents(spark, [(None, second, None), (5, first, None), (6, None, None)])
    )
    assert collect_sorted_tuples(
        result, "document.doc_id", "text", "n_lines", "removed_lines"
    ) == [
        (None, "\n}\n11 21 31\nÉnd", 7, [0, 4, 6]),
        (5, first, 5, []),
        (6, None, 0, []),
    ]


def test_similarity_is_exact_when_chunked_bounds_are_inconclusive(spark):
    text = prose(1, 200)
    pairs = [
        ("abcde", "abcdx"),
        ("abcd", "abcx"),
        (text, text[100:] + "x" * 100),
        (text, text[300:] + "x" * 300),
    ]
    is_similar = LineSimilarity().similar(F.col("a"), F.col("b"))
    assert collect_tuples(make_df(spark, pairs, "a string, b string"), is_similar) == [
        (True,),
        (False,),
        (True,),
        (False,),
    ]


def test_dissimilar_repetitive_lines_are_pruned_before_text_comparison(
    spark, monkeypatch
):
    compared_pairs = []
    original_confirm = line_dedup._confirm
    monkeypatch.setattr(
        line_dedup,
        "_confirm",
        lambda *args: compared_pairs.extend(collect_tuples(args[-1], "a", "b"))
        or original_confirm(*args),
    )
    # Synthetic junk text: all lines share a prefix, but only the last is similar to the first.
    texts = [
        "the " * 100 + f"{word} " * 250 for word in ("abc", "dfg", "ijk", "lmn", "opq")
    ]
    result = deduplicate_lines(
        documents(
            spark,
            make_document_rows(["\n".join([*texts, "the " * 130 + "abc " * 220])]),
        )
    )
    assert collect_tuples(result, "removed_lines") == [([5],)]
    assert len(set(compared_pairs)) == 1


def test_affix_filter_rejects_pairs_sharing_only_a_passage_and_keeps_similar_pairs(
    spark,
):
    passage, rng = prose(0, 30), random.Random(3)
    lines_with_passage = [
        f"{prose(seed, 40)} {passage} {prose(seed + 100, 20)}" for seed in range(1, 9)
    ]
    dissimilar_pairs = [
        *combinations(lines_with_passage, 2),
        (f"{passage} {prose(20, 50)}", f"{passage} {prose(21, 50)}"),
    ]
    texts = [prose(n_words, n_words) for n_words in range(1, 60)]
    similar_pairs = [(text, add_typos(text, range(len(text) // 5))) for text in texts]
    similar_pairs += [(text, text[len(text) // 5 :]) for text in texts]
    similar_pairs += [
        (text, text[len(text) // 10 :] + "ж" * (len(text) // 10)) for text in texts
    ]
    similar_pairs += [
        (text, add_typos(text, rng.sample(range(len(text)), len(text) // 5)))
        for text in texts
    ]
    similar_pairs += [(right[::-1], left[::-1]) for left, right in similar_pairs]

    left, right = F.col("a"), F.col("b")
    exceeds_max_edits = line_dedup._affix_distance_exceeds(
        left, right, LineSimilarity().max_edits(F.length(left), F.length(right))
    )
    actual = collect_tuples(
        make_df(spark, dissimilar_pairs + similar_pairs, "a string, b string"),
        exceeds_max_edits,
        LineSimilarity().similar(left, right),
    )
    assert actual == [(True, False)] * len(dissimilar_pairs) + [(False, True)] * len(
        similar_pairs
    )


def test_values_are_shuffled_once_per_tile_regardless_of_pair_count(spark):
    nodes = spark.range(600)
    candidates = (
        nodes.toDF("a")
        .crossJoin(nodes.toDF("b"))
        .filter("a != b")
        .selectExpr("*", "7L bucket", "600L bucket_size")
    )
    with ScratchSpace(spark, "tiles") as scratch:
        pairs = scratch.write(line_dedup.assign_tiles(candidates))
        values = line_dedup.collect_tiles_by_node(pairs).withColumn(
            "value", F.col("node") % 300
        )
        assert set(collect_tuples(values, F.size("tiles"))) == {(3,)}
        equal_pairs = line_dedup.filter_pairs(pairs, values, operator.eq, scratch)
        assert collect_sorted_tuples(equal_pairs, "a", "b") == [
            (node, node + 300) for node in range(300)
        ]


def test_drops_only_the_duplicate_from_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduplicated = drop_repeated_lines(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert Counter(collect_tuples(deduplicated, "doc_id", "text", "source")) == Counter(
        set(EDGE_CASE_ROWS)
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(drop_repeated_lines(documents(spark, []))) == []
