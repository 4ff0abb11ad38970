"""Synthetic test documents and plain Python reference implementations of the operators."""

import random
import re
import string
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dewline.llm import settings
from tests.building import make_df

COLUMNS = "doc_id bigint, text string, source string"

# Names that the operators use for their internal columns.
COLLIDING_COLUMNS = "document key row node root size host lines words kept failed form part ids end rank bucket a.b".split()


def prose(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(words)
    )


def replace_words(text: str, count: int, seed: int) -> str:
    """Replace ``count`` randomly chosen words in the text."""
    words = text.split(" ")
    positions = random.Random(seed).sample(range(len(words)), count)
    for position, word in zip(positions, prose(-seed - 10**6, count).split()):
        words[position] = word
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, prose(1), "a"),
    (2, None, "a"),
    (3, "", None),
    (4, " \n\t\r\n", "b"),
    (None, prose(5), "b"),
    (None, None, None),
    (6, prose(6), "a"),
    (6, prose(6), "a"),
    (7, prose(7), ""),
    (7, prose(8), "é"),
    (8, "Ünï😀code\u00a0ΟΔΟΣ e\u0301 \u0301x \x00\x1c<|endoftext|> it's\x0b42", "b"),
    (9, "\n".join(prose(line, 400) for line in range(100, 200)), "b"),
    (-(2**63), "two words", "a"),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = COLUMNS
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with internal column names."""
    return (
        make_df(spark, rows, schema)
        .repartition(3)
        .select("*", *[F.lit("own").alias(name) for name in COLLIDING_COLUMNS])
    )


def make_document_rows(texts: Iterable[str | None], first: int = 0) -> list[tuple]:
    return [(doc_id, text, "web") for doc_id, text in enumerate(texts, first)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def _tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(file)


def encode_token_ids(text: str | None, eos_id: int, file: str | None = None) -> bytes:
    """Encode text directly with the tokenizer and pack the token IDs in the operators' binary format."""
    encoded = _tokenizer(file or settings.get_default_vocabulary(eos_id).file).encode(
        text or "", add_special_tokens=False
    )
    return np.array([*encoded.ids, eos_id], "<u4").tobytes()


def find_component_roots(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
