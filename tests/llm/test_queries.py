"""Tests for the named queries on the sample tables, checked against reference SQL or the tokenizer."""

import hashlib
import zlib
from itertools import accumulate

import duckdb
import pytest
from pyspark.sql import functions as F

from dewline.llm import queries
from dewline.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from dewline.statements import get_statement
from tests.building import collect_sorted_tuples, collect_tuples
from tests.comparing import assert_same_rows
from tests.llm.corpus import encode_token_ids


@pytest.fixture(scope="module")
def texts(spark, small_archive) -> dict[int, str]:
    return dict(
        collect_sorted_tuples(
            queries.load(spark, small_archive, "documents"), "doc_id", "text"
        )
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.quality_verdicts, "quality_verdicts"),
        (queries.near_duplicate_groups, "near_duplicate_groups"),
        (queries.url_verdicts, "url_rule_matches"),
    ],
)
def test_query_matches_reference_sql(spark, small_archive, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{small_archive}/{name}.parquet").create_view(name)
        expected = connection.sql(get_statement(sql)).to_arrow_table()
    assert_same_rows(
        query(spark, small_archive).select(*expected.column_names), expected
    )


def test_token_files_contain_every_document(spark, small_archive, texts):
    ids = [encode_token_ids(text, 2) for text in texts.values()]
    token_counts = [len(encoded) // 4 for encoded in ids]
    expected = zip(
        texts, accumulate(token_counts, initial=0), token_counts, map(zlib.crc32, ids)
    )
    assert collect_sorted_tuples(
        queries.huffman_token_files(spark, small_archive)
    ) == list(expected)


def test_packed_pieces_contain_every_token_with_little_padding(
    spark, small_archive, texts
):
    ids = {doc_id: encode_token_ids(text, 1) for doc_id, text in texts.items()}
    pieces = collect_tuples(queries.packed_pieces(spark, small_archive))
    assert all(
        crc == zlib.crc32(ids[doc_id][4 * start : 4 * (start + length)])
        for doc_id, start, length, crc, *_ in pieces
    )
    total_tokens = sum(len(encoded) // 4 for encoded in ids.values())
    assert (
        sum(piece[2] for piece in pieces)
        == total_tokens
        > 0.99 * 2048 * len({piece[5] for piece in pieces})
    )


def test_only_documents_with_identifiers_get_spans(spark, small_archive, texts):
    n_removed_spans = 0
    for doc_id, *counts, digest, spans, _ in collect_tuples(
        queries.personal_data_spans(spark, small_archive)
    ):
        identifier_spans = [
            ":".join(map(str, span)) for span in find_identifiers(texts[doc_id])
        ]
        assert digest == hashlib.sha256(",".join(identifier_spans).encode()).hexdigest()
        assert counts == [
            sum(span.startswith(kind) for span in identifier_spans)
            for kind in IDENTIFIER_KINDS
        ]
        assert [
            span for span in spans.split(",") if span.startswith(IDENTIFIER_KINDS)
        ] == identifier_spans and bool(spans) == bool(identifier_spans)
        n_removed_spans += spans.count("removed")
    assert n_removed_spans


def test_each_source_is_within_one_document_of_its_target(spark, small_archive):
    usage = queries.source_mix(spark, small_archive)
    sources = collect_tuples(
        usage.groupBy("source", "source_size", "target").agg(
            F.sum("taken"), F.max("size")
        )
    )
    assert sum(row[2] for row in sources) == pytest.approx(
        1.5 * sum(row[1] for row in sources)
    )
    assert all(
        abs(taken - target) <= max_doc_size and target <= 2 * size
        for _, size, target, taken, max_doc_size in sources
    )
