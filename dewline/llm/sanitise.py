"""Redact PII and the terms that could re-identify it (based on Sánchez and Batet, 2016).

Masking an address is not enough if a rare name next to it can re-identify it. Identifying an entity
c takes IC(c) = -log2 p(c) bits, of which a term t discloses PMI(c; t) = log2 p(c | t) / p(c). The
information left undisclosed by t is the *residual*, IC(c) - PMI(c; t) = -log2 p(c | t).

p(c | t) is estimated from the corpus as the fraction of documents containing t in which t occurs near c
or, if the two co-occur in multiple distinct texts, at any distance from c. Duplicate passages and texts
count as one observation, so common words on a heavily duplicated page are not flagged as revealing.
"""

import zlib
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.llm import documents
from dewline.llm.batches import Batches, slice_batches, hash_strings, map_batches
from dewline.llm.identifiers import Span, find_identifiers
from dewline.llm.staging import ScratchSpace, join_lookup, materialise
from dewline.llm.terms import Term, TermBloomFilter, find_terms, build_postings

PROTECTED = "protected"
GENERALISED = "generalised"
REMOVED = "removed"

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_SANITISED_SCHEMA = "doc_id bigint, text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
_MENTION_TYPE = pa.struct(
    {"term": pa.string(), "entity": pa.string(), "passage": pa.int64()}
)
_STRING_LIST_TYPE = pa.list_(pa.string())
_FEATURES_TYPE = pa.struct(
    {
        "mentions": pa.list_(_MENTION_TYPE),
        "entities": _STRING_LIST_TYPE,
        "terms": _STRING_LIST_TYPE,
        "sketch": pa.list_(pa.int64()),
    }
)
_FEATURES_SCHEMA = (
    "mentions array<struct<term: string, entity: string, passage: bigint>>, "
    "entities array<string>, terms array<string>, sketch array<bigint>"
)

# Each odd multiplier permutes a text's shingle hashes differently, producing a separate MinHash.
_MINHASH_FACTORS = np.array(
    [pow(0x9E3779B97F4A7C15, n, 2**64) for n in range(9)], np.uint64
)


@dataclass(frozen=True)
class RedactionPolicy:
    """The entities to protect and the thresholds for redacting related terms.

    Entities are the identifiers detected by ``find_identifiers`` plus any ``protected`` terms, given in
    lower case. A term co-occurs with an entity if it is within ``window`` terms on either side. It is removed
    if its residual for any entity is at most ``remove_bits``, and otherwise generalised to its class if that
    residual is at most ``generalise_bits``. Both require at least ``min_passages`` distinct passages as evidence.
    Co-occurrence at any distance also counts if it is seen in that many distinct texts, with a minimum of two.
    """

    protected: frozenset[str] = frozenset()
    window: int = 5
    remove_bits: float = 0.1
    generalise_bits: float = 0.5
    min_passages: int = 1


def find_revealing_terms(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each corpus ``term`` that meets a redaction threshold, with its ``residual_bits`` and ``action``."""
    texts = docs.select(documents.text())
    with ScratchSpace(docs.sparkSession, "disclosure") as scratch:
        features = map_batches(
            texts, partial(_extract_batch_features, policy), _FEATURES_SCHEMA
        )
        features = scratch.write(
            features.withColumn("row", F.monotonically_increasing_id())
        )
        by_pair = features.select(F.inline("mentions")).groupBy("term", "entity")
        nearby_pairs = by_pair.agg(
            F.count("*").alias("together"),
            F.count_distinct("passage").alias("passages"),
        )
        cooccurrences = nearby_pairs.unionByName(
            _find_recurring_pairs(features, scratch)
        )
        pairs = scratch.write(
            cooccurrences.filter(F.col("passages") >= policy.min_passages).drop(
                "entity"
            )
        )
        partial_counts = map_batches(
            texts, _count_document_frequencies, "term string, documents bigint"
        )
        totals = partial_counts.groupBy("term").agg(
            F.sum("documents").alias("documents")
        )
        frequencies = scratch.write(
            totals.join(pairs.select("term").distinct(), "term")
        )

        residual = F.log2(
            1 + (F.col("documents") - F.col("together")) / F.col("passages")
        )
        min_residuals = (
            join_lookup(pairs, frequencies, "term")
            .groupBy("term")
            .agg(F.min(residual).alias("residual_bits"))
        )
        bits = F.col("residual_bits")
        action = F.when(bits <= policy.remove_bits, REMOVED).when(
            bits <= policy.generalise_bits, GENERALISED
        )
        return materialise(
            min_residuals.withColumn("action", action).dropna(), "revealing-terms"
        )


def sanitise(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    terms: DataFrame | None = None,
) -> DataFrame:
    """Redact entities and all occurrences of the revealing ``terms`` from the full text of each document.

    If ``terms`` is omitted, it is computed from ``docs``. Returns one row per input row: ``doc_id``, the
    sanitised ``text``, and ``spans`` (``kind``, ``start``, ``end``) in the original text, sorted by start.
    Entities are replaced with a placeholder such as ``[EMAIL]`` and generalised terms with ``[NAME]``,
    ``[NUMBER]`` or ``[WORD]``. Removed terms leave no placeholder.

    Null text is treated as empty and has no spans. Duplicate rows and rows with null or duplicate ids
    each get the result for their own text. Thresholds are inclusive. Empty input produces an empty
    result. Other columns are ignored.
    """
    terms = (find_revealing_terms(docs, policy) if terms is None else terms).select(
        "term", "action"
    )
    texts = docs.select(documents.document_key(), documents.doc_id(), documents.text())
    postings = map_batches(
        texts.drop("doc_id"),
        partial(_build_batch_postings, TermBloomFilter.of(terms)),
        "key string, term string",
    )
    actions = F.collect_set(F.struct("term", "action")).alias("terms")
    actions_by_doc = join_lookup(postings, terms, "term").groupBy("key").agg(actions)
    texts_with_actions = join_lookup(
        texts, materialise(actions_by_doc, "document-terms"), "key", "left"
    )
    return map_batches(
        texts_with_actions.drop("key"),
        partial(_sanitise_batches, policy),
        _SANITISED_SCHEMA,
    )


def _find_recurring_pairs(features: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Find term-entity pairs that co-occur in multiple distinct texts. Non-recurring entities are filtered out first."""
    entity_rows = features.select(
        "row", "sketch", F.explode("entities").alias("entity")
    )
    recurring = scratch.write(
        _find_recurring_keys(entity_rows, "entity").select("entity")
    )
    entities_by_row = (
        join_lookup(entity_rows, recurring, "entity")
        .groupBy("row")
        .agg(F.collect_list("entity").alias("entities"))
    )
    texts = join_lookup(
        features.select("row", "sketch", "terms"), scratch.write(entities_by_row), "row"
    )
    pairs = texts.withColumn("entity", F.explode("entities")).withColumn(
        "term", F.explode("terms")
    )
    return _find_recurring_keys(pairs, "term", "entity")


def _find_recurring_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the ``keys`` that occur in multiple distinct texts.

    ``together`` is the document count and ``passages`` is the estimated number of distinct texts.
    Near-duplicates share most MinHashes, so taking the median distinct count counts them once.
    """
    distinct_counts = F.array(
        *[F.count_distinct(F.col("sketch")[i]) for i in range(len(_MINHASH_FACTORS))]
    )
    median_count = F.sort_array(distinct_counts)[len(_MINHASH_FACTORS) // 2].alias(
        "passages"
    )
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("together"), median_count)
        .filter(F.col("passages") > 1)
    )


def _extract_entities_and_terms(
    text: str, identifiers: list[Span], policy: RedactionPolicy
) -> tuple[list[Span], list[Term]]:
    """Return a text's entity spans and the terms that do not overlap them."""
    covered = bytearray(len(text))
    for span in identifiers:
        covered[span.start : span.end] = b"\x01" * (span.end - span.start)
    terms = [
        term for term in find_terms(text) if covered.find(1, term.start, term.end) < 0
    ]
    protected_spans = [
        Span(PROTECTED, term.start, term.end)
        for term in terms
        if term.form in policy.protected
    ]
    return identifiers + protected_spans, [
        term for term in terms if term.form not in policy.protected
    ]


def _extract_batch_features(policy: RedactionPolicy, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        rows = [
            features
            for text in batch["text"].to_pylist()
            if (features := _extract_text_features(text, policy))
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _FEATURES_TYPE))


def _extract_text_features(
    text: str, policy: RedactionPolicy
) -> tuple[list, list, list, list] | None:
    """Return a text's mentions, distinct entities, distinct terms and MinHash sketch, or None if it has no entities."""
    identifiers = find_identifiers(text)
    if not identifiers and not policy.protected:
        return None
    entities, terms = _extract_entities_and_terms(text, identifiers, policy)
    if not entities:
        return None
    forms = [term.form for term in terms]
    entity_keys = {_normalise_entity(text, entity) for entity in entities}
    shingles = hash_strings(
        pa.array(
            [" ".join(forms[i : i + 3]) for i in range(max(1, len(forms) - 2))],
            pa.string(),
        )
    )
    sketch = (
        np.outer(_MINHASH_FACTORS, shingles.view(np.uint64)).view(np.int64).min(axis=1)
    )
    return (
        list(_find_mentions(text, entities, terms, policy)),
        sorted(entity_keys),
        sorted(set(forms)),
        sketch.tolist(),
    )


def _find_mentions(
    text: str, entities: list[Span], terms: list[Term], policy: RedactionPolicy
) -> Iterator[tuple[str, str, int]]:
    """Yield each distinct term-entity pair within the window, with a MinHash for deduplicating similar passages."""
    starts = [term.start for term in terms]
    passage_hashes = {}
    for entity in entities:
        index, entity_key = bisect_left(starts, entity.start), _normalise_entity(
            text, entity
        )
        context = [
            term.form
            for term in terms[max(0, index - policy.window) : index + policy.window]
        ]
        passage_hash = min(
            zlib.crc32(" ".join(context[i : i + 3]).encode())
            for i in range(max(1, len(context) - 2))
        )
        for form in context:
            passage_hashes.setdefault((form, entity_key), passage_hash)
    yield from (
        (form, entity_key, passage_hash)
        for (form, entity_key), passage_hash in passage_hashes.items()
    )


def _normalise_entity(text: str, span: Span) -> str:
    """Return a canonical entity key, ignoring case and the formatting of card and phone numbers."""
    value = text[span.start : span.end].lower()
    return f"{span.kind}:{''.join(filter(str.isdigit, value)) if span.kind in ('card', 'phone') else value}"


def _count_document_frequencies(batches: Batches) -> Batches:
    """Pre-aggregate document frequencies per task. The result size is bounded by one input split's vocabulary."""
    counts = pa.schema({"term": pa.string(), "documents": pa.int64()}).empty_table()
    for batch in slice_batches(batches, "text"):
        _, terms = build_postings(batch["text"])
        combined = pa.concat_tables(
            [counts, pa.table(pc.value_counts(terms).flatten(), schema=counts.schema)]
        )
        counts = combined.group_by("term", use_threads=False).aggregate(
            [("documents", "sum")]
        )
        counts = counts.rename_columns({"documents_sum": "documents"})
    yield from counts.to_batches()


def _build_batch_postings(wanted: TermBloomFilter, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        row_indices, terms = build_postings(batch["text"], wanted)
        yield pa.record_batch({"key": batch["key"].take(row_indices), "term": terms})


def _sanitise_batches(policy: RedactionPolicy, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        texts = batch["text"].to_pylist()
        actions = (
            {entry["term"]: entry["action"] for entry in terms or []}
            for terms in batch["terms"].to_pylist()
        )
        spans = [
            _find_redaction_spans(text, doc_actions, policy)
            for text, doc_actions in zip(texts, actions)
        ]
        redacted = pa.array(map(_redact_spans, texts, spans), pa.string())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": redacted,
                "spans": pa.array(spans, _SPANS_TYPE),
            }
        )


def _find_redaction_spans(
    text: str, actions: Mapping[str, str], policy: RedactionPolicy
) -> list[Span]:
    identifiers = find_identifiers(text)
    if not actions and not policy.protected:
        return identifiers
    entities, terms = _extract_entities_and_terms(text, identifiers, policy)
    term_spans = [
        Span(actions[term.form], term.start, term.end)
        for term in terms
        if term.form in actions
    ]
    return sorted(entities + term_spans, key=lambda span: span.start)


def _redact_spans(text: str, spans: list[Span]) -> str:
    """Redact each span. Overlapping spans are merged and use the first span's replacement."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [
                text[cursor : span.start],
                _get_replacement(span.kind, text[span.start : span.end]),
            ]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _get_replacement(kind: str, original: str) -> str:
    if kind == GENERALISED:
        return (
            "[NUMBER]"
            if any(map(str.isdigit, original))
            else "[NAME]" if original[0].isupper() else "[WORD]"
        )
    return "" if kind == REMOVED else f"[{kind.upper()}]"
