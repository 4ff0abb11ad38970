"""Remove exact and near-duplicate lines, such as menus, footers and notices, from a corpus.

Lines are normalised to lower case, letters and digits only, and single spaces. Digits are replaced with 0
unless they make up much of the line. Two normalised lines are a candidate pair if the SimHashes of their words
differ in few bits, or if they share a sampled character n-gram, however common, and their ``signatures``
overlap. Candidates are linked if their edit distance is small. One occurrence is kept per connected component.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.llm import documents, grams, simhash
from dewline.llm.buckets import (
    ValueLookup,
    connect_members,
    find_candidate_buckets,
    split_by_key,
    drop_singleton_buckets,
)
from dewline.llm.components import with_root
from dewline.llm.pairs import assign_tiles, filter_pairs, collect_tiles_by_node
from dewline.llm.signatures import Signatures, count_bigrams, edit_distance_lower_bound
from dewline.llm.staging import ScratchSpace, join_lookup, materialise

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Matches words and spaces up to the next punctuation, which is much cheaper than matching each word.
# Explicitly listed characters compile to a single lookup table, which is cheaper than the Unicode classes.
_LATIN1_ALNUM_CHARS = "".join(filter(str.isalnum, map(chr, range(256))))
_PHRASE_PATTERN = f"(?:[ {_LATIN1_ALNUM_CHARS}]+|{_WORD_PATTERN})++"

# Up to this fraction of a line, digits are treated as a date or counter. Above it they are content, as in a table.
_INCIDENTAL_DIGIT_RATIO = 0.2

# A word and its separator take at least two bytes. Nearly all lines are short, and cheaper to fingerprint.
_SHORT_LINE_WORDS = 2**10 - 1
_ANY_LINE_WORDS = 2**30 - 1

# Keys and candidate pairs far outnumber the lines, so they are shuffled in passes that each free their disk space.
# A key and its sketch take about 50 bytes.
_KEYS_PER_PASS, _MAX_KEY_PASSES = 2_000_000, 12
_MEMBERS_PER_PASS = 3_000_000
_MIN_PAIRS_PER_PASS = 1_500_000

# Stored keys are truncated to the key count's bit length plus this many bits. Equal n-grams still have equal keys.
_SPARE_KEY_BITS = 8

_LONG_LINE_THRESHOLD = 200
_MAX_DIRECT_COMPARE_LENGTH = 1_024
_LOOKAHEAD = 4
_CHUNK_LENGTHS = (128, 4_096)

# Anchors give the tightest bound. Short lines don't need them, and on huge lines the other bounds are cheaper.
_ANCHORED_LENGTHS = (100, 2**16)
_ANCHOR = 8
_ANCHOR_EVERY = 24
_COMPARED_STRETCH = 256

# Unrelated text needs about two edits per three characters, so affixes sized by this ratio exceed the edit limit.
_AFFIX_CHARS_PER_EDIT = 1.7
_AFFIX_CHECK_THRESHOLD = 4_096
_PROBE_SIZE = 16


@dataclass(frozen=True)
class LineSimilarity:
    """Criteria for treating two normalised lines as near-duplicates.

    Lines match if ``1 - edit_distance / max_length`` is at least ``min_similarity``. This threshold also
    determines the n-grams used to find candidates, see ``grams``. Similar lines of up to 32 characters,
    and lines whose 60-bit fingerprints differ in at most ``max_bits`` bits, are always compared.
    Other pairs can be missed, mainly if single-character edits are spread throughout. With ``exhaustive``,
    none are missed: all lines of compatible lengths are compared, which is quadratic in the number of lines.
    """

    max_bits: int = 3
    min_similarity: float = 0.8
    exhaustive: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.max_bits <= 16 or not 0 < self.min_similarity <= 1:
            raise ValueError(
                "max_bits may be 0 to 16, and min_similarity above 0 up to 1"
            )

    @property
    def similarity(self) -> Fraction:
        return Fraction(str(self.min_similarity))

    def max_edits(self, length: Column, other_length: Column) -> Column:
        edit_ratio = 1 - self.similarity
        return (
            F.greatest(length, other_length).cast("bigint")
            * edit_ratio.numerator
            / edit_ratio.denominator
        ).cast("int")

    def near(self, one: Column, other: Column) -> Column:
        """Check whether two lines may match, using only ``length``, ``fingerprint`` and ``signature``."""
        max_edits = self.max_edits(one["length"], other["length"])
        lengths_compatible = F.abs(one["length"] - other["length"]) <= max_edits
        if self.exhaustive:
            return lengths_compatible
        simhash_match = (
            simhash.distance(one["fingerprint"], other["fingerprint"]) <= self.max_bits
        )
        return lengths_compatible & (
            simhash_match
            | Signatures.coarse(self.min_similarity).may_match(one, other, max_edits)
        )

    def similar(self, one: Column, other: Column) -> Column:
        """Check whether two texts match. Edit distance is quadratic, so cheap bounds are tried first on long lines."""
        max_edits = self.max_edits(F.length(one), F.length(other))
        anchored_match = F.length(one).between(*_ANCHORED_LENGTHS) & (
            _anchored_distance(one, other) <= max_edits
        )
        upper_bounds = [
            _aligned_distance(one, other),
            *[_chunked_distance(one, other, n) for n in _CHUNK_LENGTHS],
        ]
        levenshtein_match = F.call_function("levenshtein", one, other, max_edits) >= 0
        bound_match = reduce(
            operator.or_,
            [(bound <= max_edits).eqNullSafe(True) for bound in upper_bounds],
        )
        affix_mismatch = _affix_distance_exceeds(one, other, max_edits)
        check_affixes_first = F.length(one) <= _AFFIX_CHECK_THRESHOLD
        return (
            F.when(check_affixes_first & affix_mismatch, False)
            .when((~check_affixes_first & bound_match) | anchored_match, True)
            .when(~check_affixes_first & affix_mismatch, False)
            .otherwise(levenshtein_match)
        )


def deduplicate_lines(
    docs: DataFrame, likeness: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Keep the first occurrence of each group of near-duplicate lines, within and across documents.

    Returns one row per input row: ``document`` (a struct of all input columns, whatever their names),
    ``text`` (the retained lines, unchanged), ``n_lines``, and ``removed_lines`` (zero-based indices).

    Lines are split on ``\\n`` and never truncated. Occurrences are ordered by ``doc_id``, nulls last,
    then by line number. Rows that share an id are ordered by text hash, and among identical rows only
    one keeps its lines. Lines without a letter or digit are always kept. A null text stays null and
    has no lines; an empty text has one line. An empty input produces an empty result.
    """
    rows = materialise(
        docs.select(
            F.monotonically_increasing_id().alias("row"), documents.passthrough_struct()
        ),
        "line-documents",
    )
    rows = rows.withColumn("lines", F.split(F.col("document.text"), "\n"))
    with ScratchSpace(docs.sparkSession, "lines") as scratch:
        lines = scratch.write(_normalise_lines(rows)).filter(F.col("text") != "")
        occurrences = scratch.write(_build_occurrences(lines))
        by_form = occurrences.groupBy("sketch")
        forms = scratch.write(
            by_form.agg(F.min("node").alias("node"), F.count("*").alias("count"))
        )

        texts = lines.select("node", "text")
        members = _members(
            forms,
            _deduplicate_texts(texts, occurrences, forms, scratch),
            likeness,
            scratch,
        )
        verify = partial(
            _confirm,
            texts,
            likeness,
            max(_MIN_PAIRS_PER_PASS, forms.count() // 2),
            scratch,
        )
        num_passes = min(1 + members.count() // _MEMBERS_PER_PASS, _MAX_KEY_PASSES)
        prefilter = partial(_prefilter_pairs, texts, forms, likeness, scratch)
        value_lookup = ValueLookup(
            partial(_load_texts_with_sketches, texts, forms, likeness, scratch),
            partial(_is_near_duplicate, likeness),
        )
        roots = connect_members(
            members,
            likeness.near,
            scratch,
            lambda pairs: verify(prefilter(pairs)),
            num_passes,
            value_lookup,
        )

        duplicates_by_row = _find_duplicate_occurrences(
            occurrences, forms, roots, scratch
        ).groupBy(F.col("place.row").alias("row"))
        removals = materialise(
            duplicates_by_row.agg(
                F.sort_array(F.collect_list("place.line")).alias("removed")
            ),
            "line-removals",
        )
    return _drop_removed_lines(join_lookup(rows, removals, "row", "left"))


def drop_repeated_lines(
    docs: DataFrame, likeness: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return the documents with text from ``deduplicate_lines``, dropping those that lose all letters and digits."""
    deduplicated = deduplicate_lines(docs, likeness)
    retained = deduplicated.filter(
        (F.size("removed_lines") == 0) | F.col("text").rlike(_WORD_PATTERN)
    )
    return retained.select(
        F.col("document").withField("text", F.col("text")).alias("document")
    ).select("document.*")


def normalised_words(line: Column) -> Column:
    """Normalise a line and split it into words."""
    has_few_digits = F.regexp_count(
        line, F.lit("[0-9]")
    ) <= _INCIDENTAL_DIGIT_RATIO * F.length(line)
    masked_line = F.when(
        line.rlike("[0-9]") & has_few_digits, F.regexp_replace(line, "[0-9]", "0")
    ).otherwise(line)
    phrases = F.regexp_extract_all(F.lower(masked_line), F.lit(_PHRASE_PATTERN), 0)
    return F.array_remove(F.split(F.array_join(phrases, " "), " "), "")


def _normalise_lines(rows: DataFrame) -> DataFrame:
    """Return one row per line, with its sort key ``place``, normalised ``text`` and unique ``node`` id."""
    doc_id = F.col("document.doc_id").cast("bigint")
    sort_columns = (
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        F.hash("document.text").alias("text_hash"),
        "row",
    )
    lines = rows.select(*sort_columns, "lines").select(
        "*", F.posexplode_outer("lines").alias("line", "content")
    )
    return lines.select(
        F.struct("no_id", "doc_id", "text_hash", "row", "line").alias("place"),
        F.array_join(normalised_words(F.col("content")), " ").alias("text"),
        F.monotonically_increasing_id().alias("node"),
    )


def _build_occurrences(lines: DataFrame) -> DataFrame:
    """Return each line's ``place`` and ``node``, and the ``sketch`` of its normalised form."""
    is_short = F.octet_length("text") <= 2 * _SHORT_LINE_WORDS
    return _sketch_lines(lines.filter(is_short), _SHORT_LINE_WORDS).union(
        _sketch_lines(lines.filter(~is_short), _ANY_LINE_WORDS)
    )


def _sketch_lines(lines: DataFrame, max_words: int) -> DataFrame:
    place_columns = lines.select("place.*").columns
    sketch = F.struct("digest", "fingerprint", "length").alias("sketch")
    hashed = lines.select("*", "place.*").withColumns(
        {"digest": F.xxhash64("text"), "length": F.length("text")}
    )
    fingerprinted = simhash.compute_fingerprints(
        hashed,
        [*place_columns, "node", "digest", "length"],
        F.split("text", " "),
        max_words,
    )
    return fingerprinted.select(F.struct(*place_columns).alias("place"), "node", sketch)


def _deduplicate_texts(
    texts: DataFrame, occurrences: DataFrame, forms: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return one text per normalised form. No text is shuffled as long as the duplicate ids can be broadcast."""
    duplicates = scratch.write(
        occurrences.join(forms, "node", "left_anti").select(
            "node", F.lit(True).alias("copy")
        )
    )
    return (
        join_lookup(texts, duplicates, "node", "left")
        .filter(F.col("copy").isNull())
        .drop("copy")
    )


def _members(
    forms: DataFrame, texts: DataFrame, likeness: LineSimilarity, scratch: ScratchSpace
) -> DataFrame:
    """Bucket the forms by their n-gram and SimHash block keys, keeping those that may have a match in the bucket."""
    if likeness.exhaustive:
        return drop_singleton_buckets(
            forms.select("node", "sketch", F.lit(0).alias("bucket")), scratch
        )

    form_count = forms.count()
    masks = simhash.build_block_masks(likeness.max_bits, form_count)
    key_count = form_count * (grams.SAMPLE_SIZE + len(masks))
    key_mask = 2 ** (key_count.bit_length() + _SPARE_KEY_BITS) - 1
    samples = grams.ngram_keys(
        F.col("text"), F.col("length"), likeness.similarity
    ).alias("samples")
    # Referencing the samples twice keeps them in their own codegen projection. Inlined, they would be interpreted.
    keys = F.when(
        F.size("samples") > 0,
        F.transform("samples", lambda key: key.bitwiseAND(key_mask)),
    ).alias("keys")
    sketch = F.struct("sketch.length", "sketch.fingerprint", "signature").alias(
        "sketch"
    )

    def build_keys(forms: DataFrame, texts: DataFrame) -> DataFrame:
        sampled = (
            texts.withColumn("length", F.length("text"))
            .select("node", samples)
            .select("node", keys)
        )
        with_signatures = forms.join(sampled, "node").join(
            Signatures.coarse(likeness.min_similarity).of(texts), "node", "left"
        )
        return scratch.write(with_signatures.select("node", sketch, "keys"))

    num_passes = min(1 + key_count // _KEYS_PER_PASS, _MAX_KEY_PASSES)
    partitions = list(
        map(
            build_keys,
            *[split_by_key(df, "node", 1 + num_passes // 6) for df in (forms, texts)],
        )
    )
    all_keys = F.concat(
        F.coalesce("keys", F.array()),
        simhash.block_keys(F.col("sketch.fingerprint"), masks),
    )
    nodes = reduce(DataFrame.union, partitions).withColumn("keys", all_keys)
    members = find_candidate_buckets(nodes, likeness.near, scratch, num_passes)
    scratch.discard(*partitions)
    return members


def _prefilter_pairs(
    texts: DataFrame,
    forms: DataFrame,
    likeness: LineSimilarity,
    scratch: ScratchSpace,
    pairs: DataFrame,
) -> DataFrame:
    """Tile the pairs and drop long-line pairs ruled out by bigram counts, or by both fingerprints and signatures."""
    pairs = scratch.write(assign_tiles(pairs))
    if (
        long_forms := scratch.write(
            _select_long_forms(forms).join(collect_tiles_by_node(pairs), "node")
        )
    ).isEmpty():
        return pairs

    sketches = scratch.write(
        _build_fine_sketches(texts, long_forms, likeness).select(
            "node", "tiles", "value"
        )
    )
    candidates = filter_pairs(
        pairs, sketches, partial(_may_be_similar, likeness), scratch
    )
    scratch.discard(pairs, long_forms, sketches)
    return candidates


def _select_long_forms(forms: DataFrame) -> DataFrame:
    return forms.filter(F.col("sketch.length") > _LONG_LINE_THRESHOLD).select(
        "node", "sketch.fingerprint"
    )


def _build_fine_sketches(
    texts: DataFrame, long_forms: DataFrame, likeness: LineSimilarity
) -> DataFrame:
    """Add the ``value`` that ``_may_be_similar`` compares to the materialised output of ``_select_long_forms``."""
    fine_signatures = Signatures.fine(likeness.min_similarity)
    long_texts = join_lookup(texts, long_forms.select("node"), "node")
    bigram_counts = count_bigrams(
        long_texts.filter(F.length("text") > _MAX_DIRECT_COMPARE_LENGTH)
    )
    sketch = F.struct("length", "fingerprint", "signature", "tally")
    return (
        fine_signatures.of(long_texts)
        .join(long_forms, "node")
        .join(bigram_counts, "node", "left")
        .withColumn("value", sketch)
    )


def _may_be_similar(likeness: LineSimilarity, one: Column, other: Column) -> Column:
    max_edits = likeness.max_edits(one["length"], other["length"])
    simhash_match = (
        simhash.distance(one["fingerprint"], other["fingerprint"]) <= likeness.max_bits
    )
    is_candidate = (
        F.lit(likeness.exhaustive)
        | simhash_match
        | Signatures.fine(likeness.min_similarity).may_match(one, other, max_edits)
    )
    return (
        one["length"].isNull()
        | other["length"].isNull()
        | (is_candidate & (edit_distance_lower_bound(one, other) <= max_edits))
    )


def _load_texts_with_sketches(
    texts: DataFrame,
    forms: DataFrame,
    likeness: LineSimilarity,
    scratch: ScratchSpace,
    nodes: DataFrame,
) -> DataFrame:
    """Load each node's ``value`` for ``_is_near_duplicate``: its ``text`` and, for long lines, a fine ``sketch``."""
    sketches = _build_fine_sketches(
        texts, scratch.write(_select_long_forms(forms).join(nodes, "node")), likeness
    )
    joined = join_lookup(texts, nodes, "node").join(
        sketches.select("node", F.col("value").alias("sketch")), "node", "left"
    )
    return joined.select("node", F.struct("text", "sketch").alias("value"))


def _is_near_duplicate(likeness: LineSimilarity, one: Column, other: Column) -> Column:
    """Combine the checks of ``_prefilter_pairs`` and ``_confirm`` into a single predicate."""
    return _may_be_similar(likeness, one["sketch"], other["sketch"]) & likeness.similar(
        one["text"], other["text"]
    )


def _confirm(
    texts: DataFrame,
    likeness: LineSimilarity,
    per_pass: int,
    scratch: ScratchSpace,
    pairs: DataFrame,
) -> DataFrame:
    """Return the pairs from ``_prefilter_pairs`` whose lines are similar, fetching only the texts they reference."""
    if not (pair_count := pairs.count()):
        return pairs

    def verify_partition(partition: DataFrame) -> DataFrame:
        nodes = scratch.write(collect_tiles_by_node(partition))
        node_texts = (
            join_lookup(texts, nodes.select("node"), "node")
            .join(nodes, "node")
            .withColumnRenamed("text", "value")
        )
        similar_pairs = filter_pairs(partition, node_texts, likeness.similar, scratch)
        scratch.discard(nodes)
        return similar_pairs

    edges = reduce(
        DataFrame.union,
        map(verify_partition, split_by_key(pairs, "tile", 1 + pair_count // per_pass)),
    )
    scratch.discard(pairs)
    return edges


def _aligned_distance(one: Column, other: Column) -> Column:
    """Return an upper bound on the edit distance by greedily aligning words within a short lookahead window."""

    def count_matched_chars(words: Column) -> Column:
        def match_word(state: Column, word: Column) -> Column:
            matched = (state["matched"] + F.length(word) + 1).alias("matched")
            positions = [state["at"] + offset for offset in range(_LOOKAHEAD)]
            next_states = [
                F.when(
                    F.get(words, pos) == word, F.struct((pos + 1).alias("at"), matched)
                )
                for pos in positions
            ]
            return F.coalesce(*next_states, state)

        initial_state = F.struct(F.lit(0).alias("at"), F.lit(0).alias("matched"))
        return F.aggregate(F.split(one, " "), initial_state, match_word)["matched"]

    # Bind the other line's words to a lambda argument so that it is split once instead of once per word.
    return (
        F.length(one)
        + F.length(other)
        + 2
        - 2 * F.transform(F.array(F.split(other, " ")), count_matched_chars)[0]
    )


def _anchored_distance(one: Column, other: Column) -> Column:
    """Return an upper bound on the edit distance by splitting at shared substrings and summing segment distances."""

    def add_segment(state: Column, pos: Column, other_pos: Column) -> Column:
        lengths = pos - state["at"], other_pos - state["other_at"]
        left = F.substring(one, state["at"], lengths[0])
        right = F.substring(other, state["other_at"], lengths[1])
        max_length = F.greatest(*lengths)
        edits = (
            F.when(max_length > _COMPARED_STRETCH, max_length)
            .when(left == right, 0)
            .otherwise(F.levenshtein(left, right))
        )
        return F.struct(
            pos.alias("at"),
            other_pos.alias("other_at"),
            (state["edits"] + edits).alias("edits"),
        )

    def match_anchor(state: Column, pos: Column) -> Column:
        search_window = F.substring(
            other, state["other_at"], 2 * (pos - state["at"] + _ANCHOR)
        )
        match_pos = F.array(F.instr(search_window, F.substring(one, pos, _ANCHOR)))
        return F.transform(
            match_pos,
            lambda n: F.when(
                n > 0, add_segment(state, pos, state["other_at"] + n - 1)
            ).otherwise(state),
        )[0]

    initial_state = F.struct(
        F.lit(1).alias("at"), F.lit(1).alias("other_at"), F.lit(0).alias("edits")
    )
    anchors = F.sequence(F.lit(1), F.length(one) + 1, F.lit(_ANCHOR_EVERY))
    return F.aggregate(
        anchors,
        initial_state,
        match_anchor,
        lambda state: add_segment(state, F.length(one) + 1, F.length(other) + 1)[
            "edits"
        ],
    )


def _affix_distance_exceeds(one: Column, other: Column, most: Column) -> Column:
    """Check whether the prefixes or the suffixes of two lines alone need more than ``most`` edits.

    Trimming the same number of characters from the same end of both lines never increases their edit distance, so
    this never rejects a similar pair. An affix is skipped if a short probe of it looks similar.
    """
    affix_length = (most * _AFFIX_CHARS_PER_EDIT).cast("int") + 2
    trim_length = F.greatest(
        F.greatest(F.length(one), F.length(other)) - affix_length, F.lit(0)
    )

    def exceeds_limit(take_affix: Callable[[Column, Column], Column]) -> Column:
        probe_differs = (
            F.levenshtein(
                *[take_affix(text, F.lit(_PROBE_SIZE)) for text in (one, other)]
            )
            >= _PROBE_SIZE // 2
        )
        return probe_differs & (
            F.levenshtein(
                *[
                    take_affix(text, F.length(text) - trim_length)
                    for text in (one, other)
                ]
            )
            > most
        )

    return exceeds_limit(F.left) | exceeds_limit(F.right)


def _chunked_distance(one: Column, other: Column, length: int) -> Column:
    """Return an upper bound on the edit distance by summing per-chunk distances, or null for a single chunk."""
    num_chunks = F.ceil(F.greatest(F.length(one), F.length(other)) / length)

    def get_chunk(text: Column, chunk_number: Column) -> Column:
        start, end = (
            (boundary * F.length(text) / num_chunks).cast("int")
            for boundary in (chunk_number - 1, chunk_number)
        )
        return F.substring(text, start + 1, end - start)

    def add_chunk_distance(total: Column, chunk_number: Column) -> Column:
        left = get_chunk(one, chunk_number)
        right = get_chunk(other, chunk_number)
        return total + F.when(left == right, 0).otherwise(F.levenshtein(left, right))

    return F.when(
        num_chunks > 1,
        F.aggregate(F.sequence(F.lit(1), num_chunks), F.lit(0), add_chunk_distance),
    )


def _find_duplicate_occurrences(
    occurrences: DataFrame, forms: DataFrame, roots: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``place`` of all but the first occurrence in each group. Most lines are unique and are never sorted."""
    root_nodes = roots.select(F.col("root").alias("node"), "root").distinct()
    forms_with_roots = join_lookup(
        forms, scratch.write(roots.unionByName(root_nodes)), "node", "left"
    )
    repeated_forms = forms_with_roots.filter(
        F.col("root").isNotNull() | (F.col("count") > 1)
    )
    groups = scratch.write(
        repeated_forms.select("sketch", F.coalesce("root", "node").alias("root"))
    )
    group_occurrences = scratch.write(
        join_lookup(occurrences, groups, "sketch").select("place", "root")
    )
    first_occurrences = scratch.write(
        group_occurrences.groupBy("root").agg(F.min("place").alias("first"))
    )
    return (
        join_lookup(group_occurrences, first_occurrences, "root")
        .filter(F.col("place") != F.col("first"))
        .select("place")
    )


def _drop_removed_lines(rows: DataFrame) -> DataFrame:
    lines = F.col("lines")
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    retained_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), F.array_size(lines) - 1), removed),
        lambda i: lines[i],
    )
    return rows.select(
        "document",
        F.array_join(retained_lines, "\n").alias("text"),
        F.zeroifnull(F.array_size(lines)).cast("bigint").alias("n_lines"),
        removed.alias("removed_lines"),
    )
