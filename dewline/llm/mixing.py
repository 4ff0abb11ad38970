"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of its documents, reshuffled for each epoch. A document's virtual finish time
is the cumulative size of its queue up to and including it, divided by the source's target. Sorting by
that time interleaves the sources in proportion to their targets, in every window of the mix as well
as overall. The mix ends when the budget is exhausted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.llm import documents
from dewline.llm.prefix_sums import with_running_total
from dewline.llm.staging import ScratchSpace, join_lookup, materialise


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a mix.

    ``weights`` is either a mapping from source name to weight, where unlisted sources get zero, or a
    list, which is assigned cyclically to the sources in code point order, null last. The total target
    size is ``budget`` times the size of the corpus. Each source is capped at ``max_epochs`` times its
    own size, and any shortfall is redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "a recipe needs weights and a budget that are not negative, and at least one epoch"
            )

    def weight(self, source: Column, rank: Column) -> Column:
        if isinstance(self.weights, Mapping):
            cases = [
                F.when(source.eqNullSafe(name), float(weight))
                for name, weight in self.weights.items()
            ]
            return F.coalesce(*cases, F.lit(0.0))
        return F.lit([float(weight) for weight in self.weights])[
            ((rank - 1) % len(self.weights)).cast("int")
        ]


@dataclass(frozen=True)
class MixResult:
    """The materialised tables of a mix.

    ``rows`` holds the input keyed by a unique ``row`` id, and ``targets`` the per-source targets. ``schedule``
    holds each selected ``row`` once per ``epoch``, with the cumulative size of the mix as ``end``.
    """

    rows: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def documents(self) -> DataFrame:
        """Return the passthrough columns in mix order. A document appears once for each epoch that selects it."""
        scheduled = join_lookup(self.rows, self._served(), "row").select(
            "document", F.explode("ends").alias("end")
        )
        return scheduled.orderBy("end").select("document.*")

    def usage(self) -> DataFrame:
        """Return each input row's ``document``, ``size``, ``source_size``, source ``target`` and total size ``taken``."""
        targets = self.targets.select("queue", "source_size", "target")
        joined = join_lookup(self.rows, targets, "queue").join(
            self._served(), "row", "left"
        )
        used_size = F.col("size") * F.zeroifnull(F.array_size("ends"))
        return joined.select(
            "document", "size", "source_size", "target", used_size.alias("taken")
        )

    def _served(self) -> DataFrame:
        return self.schedule.groupBy("row").agg(F.collect_list("end").alias("ends"))


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    size: Column | None = None,
    carry: Sequence[str] = ("*",),
) -> MixResult:
    """Mix documents by ``source``. ``size`` is each document's token count and defaults to its word count.

    Documents are never split, so a source can miss its target by about one document, and the mix
    never exceeds the budget. A null source is treated as a separate source. Null or empty texts and
    null or negative sizes count as size 0 and are never selected. Duplicate rows and rows with null or
    duplicate ids are treated as ordinary documents. Ties in finish time are broken by source order, and the
    result is deterministic. An empty input produces an empty mix. The ``carry`` columns may have any names.
    """
    size = F.size(documents.words(documents.text())) if size is None else size
    source = F.col("source").cast("string")
    sized_docs = docs.select(
        F.monotonically_increasing_id().alias("row"),
        documents.passthrough_struct(carry),
        source.alias("source"),
        F.concat_ws("", source.isNull().cast("int"), source).alias("queue"),
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
        F.xxhash64(documents.doc_id(), documents.text()).alias("identity"),
    )
    rows = materialise(sized_docs, "mix-rows")
    with ScratchSpace(docs.sparkSession, "mix") as scratch:
        sources = rows.groupBy("queue", "source").agg(
            F.sum("size").alias("source_size")
        )
        ranked = with_running_total(sources, "rank", F.lit(1), ["queue"], scratch)
        weighted = scratch.write(
            ranked.withColumn("weight", config.weight(F.col("source"), F.col("rank")))
        )
        budget = config.budget * (weighted.agg(F.sum("source_size")).first()[0] or 0)
        targets = materialise(
            weighted.withColumn(
                "target", _target_size(weighted, budget, config.max_epochs)
            ),
            "mix-targets",
        )
        return MixResult(
            rows,
            targets,
            materialise(
                _build_schedule(rows, targets, budget, config, scratch), "mix-schedule"
            ),
        )


def _target_size(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Compute targets by water-filling: raise the size per unit of weight until uncapped sources fill the budget."""
    weight = F.col("weight")
    capacity = (F.col("source_size") * max_epochs).cast("double")
    size_per_weight, previous_capped_count = 0.0, -1
    while True:
        is_capped = weight * size_per_weight >= capacity
        aggregates = (
            F.count_if(is_capped),
            F.zeroifnull(F.sum(F.when(is_capped, capacity))),
            F.sum(F.when(~is_capped, weight)),
        )
        capped_count, capped_size, uncapped_weight = sources.agg(*aggregates).first()
        if capped_count <= previous_capped_count or not uncapped_weight:
            return F.least(weight * size_per_weight, capacity)
        size_per_weight = (budget - capped_size) / uncapped_weight
        previous_capped_count = capped_count


def _build_schedule(
    rows: DataFrame,
    targets: DataFrame,
    budget: float,
    config: MixConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    active_targets = targets.filter(F.col("target") > 0).select(
        "queue", "rank", "target"
    )
    epochs = F.explode(F.sequence(F.lit(1), F.lit(config.max_epochs)))
    queued = (
        join_lookup(rows.filter(F.col("size") > 0), active_targets, "queue")
        .select("row", "size", "rank", "target", "identity", epochs.alias("epoch"))
        .withColumn("identity", F.xxhash64("identity", "epoch", F.lit(config.seed)))
    )
    running_totals = with_running_total(
        queued,
        "sent",
        F.col("size"),
        ["epoch", "identity", "row"],
        scratch,
        by=["rank"],
    )
    finish_times = running_totals.select(
        "row",
        "epoch",
        "size",
        "rank",
        (F.col("sent") / F.col("target")).alias("finish"),
    )
    interleaved = with_running_total(
        finish_times, "end", F.col("size"), ["finish", "rank"], scratch
    )
    return interleaved.filter(F.col("end") <= budget).select(
        "row", "epoch", "finish", "end"
    )
