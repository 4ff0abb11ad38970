"""Filter pages by URL using hand-written rules, falling back to a model trained on the URLs they match."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.llm import documents
from dewline.llm.staging import join_lookup, materialise
from dewline.llm.url_model import fit_url_model

ALLOW, BLOCK = "allow", "block"

# Capture groups after the first "://": (1) host, (2) path, (3) query and fragment.
_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(.*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching a lower-case host or its subdomains, and the path prefix ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK) or not self.host:
            raise ValueError(
                f"a rule needs a host and the verdict {ALLOW!r} or {BLOCK!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    max_probability: float = 0.5,
    order: int = 5,
    passthrough_columns: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Classify each ``url`` as allowed or blocked.

    The longest matching rule applies, with ties broken by rule order. URLs that match a rule are the
    training data for a ``UrlModel`` with n-grams of up to ``order`` characters. Unmatched URLs are
    blocked if their calibrated rejection probability exceeds ``max_probability``.

    Returns one row per input row, including duplicates: ``document`` (a struct of ``passthrough_columns``,
    which may have any names), ``host``, ``path``, ``rule``, ``score``, ``probability`` and ``verdict``.

    URLs are scored without truncation. A URL that is null or has no ``://`` gets an empty host and path
    and a null score. Unmatched URLs without a score are allowed; this covers all unmatched URLs if
    either class has no training examples. Empty input produces an empty result.
    """
    host, path, query_fragment = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    host = documents.ascii_lower(host)
    parsed = pages.select(
        documents.passthrough_struct(passthrough_columns),
        host.alias("host"),
        path.alias("path"),
        query_fragment.alias("rest"),
    )
    with_decisions = parsed.withColumns(
        {"form": _normalise_url(), "decision": _match_rules(rules)}
    )
    labelled = materialise(
        with_decisions.select("document", "host", "path", "form", "decision.*"), "urls"
    )

    if model := fit_url_model(
        labelled.select("form", (F.col("verdict") == BLOCK).alias("rejected")), order
    ):
        scored = join_lookup(
            labelled,
            model.score(labelled.select("form").dropna().distinct()),
            "form",
            "left",
        )
    else:
        scored = labelled.withColumns(
            dict.fromkeys(["score", "probability"], F.lit(None).cast("double"))
        )
    verdict = F.coalesce(
        "verdict", F.when(F.col("probability") > max_probability, BLOCK), F.lit(ALLOW)
    )
    return scored.select(
        "document",
        "host",
        "path",
        "rule",
        "score",
        "probability",
        verdict.alias("verdict"),
    )


def _normalise_url() -> Column:
    """Drop the scheme, lower-case, map digits outside the host to 0, and map all but visible ASCII to ``~``."""
    after_host = F.regexp_replace(
        documents.ascii_lower(F.concat("path", "rest")), "[0-9]", "0"
    )
    return F.nullif(
        F.regexp_replace(F.concat("host", after_host), "[^!-~]", "~"), F.lit("")
    )


def _match_rules(rules: Sequence[UrlRule]) -> Column:
    cases = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(*cases, F.lit(None).cast("struct<rule: string, verdict: string>"))
