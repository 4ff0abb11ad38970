"""Operator settings shared by the named queries and the corpus pipeline."""

import os

from dewline.llm.chosen_path import JaccardSimilarity
from dewline.llm.mixing import MixConfig
from dewline.llm.packing import SequenceLimits
from dewline.llm.tokens import Vocabulary
from dewline.llm.urls import ALLOW, BLOCK, UrlRule

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

NEAR_DUPLICATE_SIMILARITY = JaccardSimilarity(words=3, threshold=0.85)

MIX_CONFIG = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)

# Plain documents can be split at any position, and every token contributes to the loss.
SEQUENCE_LIMITS = SequenceLimits(
    tokens=2048, segments=128, loss_tokens=2048, max_padding=8
)

TOKENIZER_FILE = "word_bpe_49k.json"
FILE_END_ID = 2
PACKED_END_ID = 1


def get_default_vocabulary(end_id: int, folder: str | None = None) -> Vocabulary:
    """Return the default vocabulary from ``folder``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return Vocabulary(os.path.join(folder, TOKENIZER_FILE), end_id, by_word=True)
