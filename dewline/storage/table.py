"""Parquet output tables with atomic, idempotent writes.

Spark's built-in append can duplicate rows when a job is rerun, and its overwrite loses data when a job
fails midway. Each write therefore goes to a hidden staging directory, which is then renamed to
``commit=<number>-<kind>-<load>``. Like streaming checkpoints, this requires a file system with atomic
renames and a single writer per table at a time.
"""

import logging
import math
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dewline.session import cached, setting
from dewline.storage.commits import (
    APPEND,
    MERGE,
    REPLACE,
    REWRITE_LOAD,
    Commit,
    CommitLog,
    Part,
    checked_load_name,
    current_parts,
    since_last_replace,
    superseded,
)
from dewline.storage.files import Files
from dewline.storage.folding import MergeOnReadSpec

log = logging.getLogger(__name__)

PERIODS = ("day", "month", "year")
DEFAULT_FILE_BYTES = 128 * 2**20

# Streaming auto-compaction: the interval in batches, and the minimum number of writes to a partition.
COMPACTION_BATCHES, _COMPACTION_PARTS = 256, 4
# The partition must also have grown by this ratio, which keeps total rewrite cost proportional to table size.
_COMPACTION_GROWTH = 1.0

_SINGLE_LISTINGS = 4
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SINGLE_PARTITION = "partition=all"


class ConcurrentWriteError(OSError):
    """Another job changed the table while a rewrite was being prepared."""


def partition_by_period(date: Column, period: str = "month") -> dict[str, Column]:
    """Return a partition spec by ``day``, ``month`` or ``year``. Finer periods rewrite less data per merge."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, not {period!r}")
    date_key = (
        F.year(date).cast("bigint") * 10_000 + F.month(date) * 100 + F.dayofmonth(date)
    )
    return {f"period_{period}": F.floor(date_key / 100 ** PERIODS.index(period))}


class Table:
    """A table stored at ``path``.

    Args:
        partition_by: partition column names mapped to the integer expressions that compute them.
            Partition columns that aren't in the table schema are hidden from readers.
        file_format: the Spark format of the data files.
        compression: the compression codec, if not the format's default.
        retention: how long superseded directories written by this instance remain readable before
            it deletes them. It never deletes those of other writers; see ``superseded_folders``.
        folding: a merge-on-read spec that turns appends into upserts. Rows with the same key are
            merged on read and during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Mapping[str, Column] | None = None,
        file_format: str = "parquet",
        compression: str | None = None,
        retention: timedelta = timedelta(hours=1),
        folding: MergeOnReadSpec | None = None,
    ) -> None:
        if set(path) & set("*?[]{}"):
            raise ValueError(
                f"Spark would take this table's path for a pattern: {path}"
            )
        self.spark = spark
        self.path = path.rstrip("/")
        self.files = Files(spark, self.path)
        self._levels = dict(partition_by or {})
        self._format = file_format
        self._write_options = {"compression": compression} if compression else {}
        self._retention = retention
        self._folding = folding
        self._log = CommitLog(self.files, self.path)
        self._schema: StructType | None = None
        self._parts_by_commit: dict[Commit, list[Part]] = {}
        self._own_commits: set[str] = set()
        self._doomed: list[str] = []
        self._last_sweep = time.monotonic()

    @staticmethod
    def open(spark: SparkSession, path: str) -> "Table":
        """Open an existing Parquet table for reading and compaction."""
        metadata = Table(spark, path)._description()
        merge_spec = (
            MergeOnReadSpec(**metadata["folding"]) if metadata.get("folding") else None
        )
        return Table(
            spark,
            path,
            {name: F.col(name) for name in metadata["partition_by"]},
            folding=merge_spec,
        )

    def create(self, schema: StructType, **properties: object) -> None:
        """Create the table if it does not exist. Raise if the existing schema or partitioning differs."""
        if self._schema is None:
            metadata = {
                "schema": schema.toNullable().jsonValue(),
                "partition_by": list(self._levels),
            }
            metadata["folding"] = self._folding and asdict(self._folding)
            self.files.write_json_once(
                f"{self.path}/_table.json", {**metadata, "properties": properties}
            )
        if self.schema.simpleString() != schema.simpleString():
            raise ValueError(
                f"{self.path} holds {self.schema.simpleString()}, not {schema.simpleString()}"
            )

    @property
    def schema(self) -> StructType:
        if self._schema is None:
            metadata = self._description()
            if metadata["partition_by"] != list(self._levels):
                raise ValueError(
                    f"{self.path} is partitioned by {metadata['partition_by']}"
                )
            self._schema = StructType.fromJson(metadata["schema"])
        return self._schema

    def properties(self) -> dict:
        """Return the table properties set by ``create``, including any updates from ``rewrite``."""
        last_rewrite = self._log.last(REWRITE_LOAD)
        updated = last_rewrite and self.files.read_json(
            f"{self.path}/{last_rewrite.folder}/_properties.json"
        )
        return updated or self._description()["properties"]

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        return self._log.listed()

    def has_load(self, load_name: str) -> bool:
        """Return whether the named load has been committed."""
        return self._log.last(checked_load_name(load_name)) is not None

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``partitions`` as returned by ``partitions_of``."""
        sources = commits = self._current_commits()
        if partitions is not None or any(
            commit.kind == MERGE for commit in commits[1:]
        ):
            parts = current_parts(commits, self._parts_of(commits))
            sources = [
                part
                for part in parts
                if partitions is None or part.partition in partitions
            ]
        return (
            self._folding.apply(self._scan(sources))
            if self._folding
            else self._scan(sources)
        )

    def read_load(self, load_name: str) -> DataFrame:
        """Read the rows written by the named load."""
        return self._scan(
            commit for commit in self.commits() if commit.load == load_name
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the table partitions that ``df`` maps to. They are date-based, so few enough to collect."""
        if not self._levels:
            return {_SINGLE_PARTITION}
        partition_rows = (
            df.withColumns(self._levels).select(*self._levels).distinct().collect()
        )
        return {
            "/".join(
                f"{name}={_NULL_PARTITION if value is None else value}"
                for name, value in row.asDict().items()
            )
            for row in partition_rows
        }

    def append(self, df: DataFrame, load_name: str) -> bool:
        """Append ``df`` unless the load is already committed. Return whether a write occurred."""
        self.create(df.schema)
        if self.has_load(load_name):
            return False
        with self._draft(self._gathered(df.withColumns(self._levels))) as staging_dir:
            self._publish(staging_dir, APPEND, load_name)
        if (batch_id := load_name.partition("@")[2]) and (
            int(batch_id) + 1
        ) % COMPACTION_BATCHES == 0:
            self.try_to_compact(_COMPACTION_PARTS, _COMPACTION_GROWTH)
        return True

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.create(df.schema)
        with self._draft(self._gathered(df.withColumns(self._levels))) as staging_dir:
            self._publish(staging_dir, REPLACE, "all")

    def rewrite(self, columns: Mapping[str, Column], **properties: object) -> None:
        """Recompute ``columns`` for every row, file by file, and update ``properties`` in the same commit."""
        snapshot = self.commits()
        updated_df = self.read().withColumns(dict(columns))
        self.create(updated_df.schema)
        with self._draft(updated_df.withColumns(self._levels)) as staging_dir:
            self.files.write_json_once(
                f"{staging_dir}/_properties.json", {**self.properties(), **properties}
            )
            self._publish(staging_dir, REPLACE, REWRITE_LOAD, after=snapshot)

    def merge(
        self,
        changes_df: DataFrame,
        load_name: str,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        find_affected: Callable[[DataFrame], DataFrame] | None = None,
    ) -> bool:
        """Rewrite the partitions affected by ``changes_df`` unless the load is already committed.

        ``changes_df`` has the table's schema, and ``combine(existing_df, changes_df)`` returns the new
        content of those partitions. If the changes can affect existing rows in other partitions,
        ``find_affected(changes_df)`` must return those rows. Return whether a write occurred.
        """
        self.create(changes_df.schema)
        snapshot = self._current_commits()
        if self.has_load(load_name):
            return False

        def commit_merge(
            existing_df: DataFrame, partitions: Collection[str] | None = None
        ) -> None:
            with self._draft(
                self._gathered(
                    combine(existing_df, changes_df).withColumns(self._levels)
                )
            ) as staging_dir:
                if partitions is not None:
                    self._cover(staging_dir, partitions)
                self._publish(staging_dir, MERGE, load_name, after=snapshot)

        if snapshot and self._levels:
            with cached(changes_df):
                affected_df = (
                    changes_df.unionByName(find_affected(changes_df), True)
                    if find_affected
                    else changes_df
                )
                affected_partitions = self.partitions_of(affected_df)
                commit_merge(
                    self.read(affected_partitions), partitions=affected_partitions
                )
        else:
            commit_merge(self.read())
        return True

    def compact(
        self,
        min_parts: int = 2,
        file_bytes: int = DEFAULT_FILE_BYTES,
        min_growth: float = 0,
    ) -> int:
        """Compact fragmented partitions into files of about ``file_bytes``. Return the number of partitions compacted.

        A partition qualifies if it has at least ``min_parts`` writes, more writes than its target file
        count, and its later writes total at least ``min_growth`` times the size of the oldest.
        Concurrent streaming appends are safe: regular commits use even numbers, and compaction
        takes the odd number immediately after the last commit it read.
        """
        snapshot = self.commits()
        parts_by_partition = defaultdict(list)
        for part in current_parts(snapshot, self._parts_of(snapshot)):
            parts_by_partition[part.partition].append(part)
        file_counts = {}
        for name, parts in parts_by_partition.items():
            if len(parts) >= min_parts:
                base_size, *delta_sizes = (
                    self.files.size(f"{self.path}/{part.folder}")
                    for part in sorted(parts)
                )
                target_file_count = math.ceil(
                    (base_size + sum(delta_sizes)) / file_bytes
                )
                if (
                    target_file_count < len(parts)
                    and sum(delta_sizes) >= min_growth * base_size
                ):
                    file_counts[name] = max(target_file_count, 1)
        if not file_counts or snapshot[-1].number % 2:
            return 0

        df = self._scan(
            (part for name in file_counts for part in parts_by_partition[name]),
            with_levels=True,
        )
        df = self._folding.apply(df, list(self._levels)) if self._folding else df
        commit = Commit(snapshot[-1].number + 1, MERGE, "compaction")
        with self._draft(self._in_files(df, file_counts)) as staging_dir:
            self._cover(staging_dir, file_counts)
            self.files.rename(staging_dir, f"{self.path}/{commit.folder}")
        self._own_commits.add(commit.folder)
        before = len(df.inputFiles())
        after = len(self._scan([commit]).inputFiles())
        log.info(
            "compacted %d partitions of %s from %d files to %d",
            len(file_counts),
            self.path,
            before,
            after,
        )
        return len(file_counts)

    def try_to_compact(self, min_parts: int, min_growth: float = 0) -> None:
        """Run best-effort compaction, logging any ``OSError`` so that the calling stream can continue."""
        try:
            self.compact(min_parts, min_growth=min_growth)
        except OSError as error:
            log.warning(
                "%s was not compacted, perhaps because another job just did: %s",
                self.path,
                error,
            )

    def remove_own_superseded(self) -> None:
        """Immediately delete superseded directories written by this instance. Use only if no reader needs them."""
        self._doomed = self._own_superseded()
        self._sweep()

    def superseded_folders(self) -> list[str]:
        """List directories that no new reader or writer needs. They can be deleted once older readers finish."""
        return [
            f"{self.path}/{folder}"
            for folder in superseded(self.commits(), self._parts())
        ]

    def _description(self) -> dict:
        metadata = self.files.read_json(f"{self.path}/_table.json")
        if metadata is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return metadata

    def _current_commits(self) -> list[Commit]:
        """Return commits that may hold current rows. In an unpartitioned table, a merge supersedes all earlier ones."""
        if (
            not self._levels
            and (last := self._log.last())
            and last.kind == MERGE
            and last.folder in self._own_commits
        ):
            return [last]
        return list(since_last_replace(self.commits()))

    def _scan(
        self, sources: Iterable[Commit | Part], with_levels: bool = False
    ) -> DataFrame:
        paths = [f"{self.path}/{source.folder}" for source in sources]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        hidden_fields = [
            StructField(name, LongType())
            for name in self._levels
            if name not in self.schema.names
        ]
        schema = (
            StructType(self.schema.fields + hidden_fields)
            if with_levels
            else self.schema
        )
        # Cap listing parallelism: Spark starts a task per directory, and streams create thousands with one file each.
        with setting(
            self.spark,
            _LISTING_TASKS_SETTING,
            self.spark.sparkContext.defaultParallelism,
        ):
            return self.spark.read.load(
                paths, self._format, schema, basePath=self.path
            ).select(*schema.names)

    def _partitions_in(self, folder_pattern: str) -> list[tuple[str, str]]:
        """List (directory name, partition) pairs for the directories matching ``folder_pattern``."""
        globs = [f"{name}=*" for name in self._levels] or [_SINGLE_PARTITION]
        matches = [
            path.split("/")[-1 - len(globs) :]
            for path in self.files.glob("/".join([folder_pattern, *globs]))
        ]
        return [(folder, "/".join(partition)) for folder, *partition in matches]

    def _parts(self) -> list[Part]:
        return [
            Part(Commit.from_folder(folder), name)
            for folder, name in self._partitions_in(f"{self.path}/commit=*")
        ]

    def _parts_of(self, commits: Collection[Commit]) -> list[Part]:
        """Return the parts written by ``commits``. These are immutable and cached, so streams only list new commits."""
        cache = {commit: self._parts_by_commit.get(commit) for commit in commits}
        uncached = [commit for commit, parts in cache.items() if parts is None]
        patterns = (
            [commit.folder for commit in uncached]
            if len(uncached) <= _SINGLE_LISTINGS
            else ["commit=*"]
        )
        parts_by_folder = defaultdict(list)
        for pattern in patterns:
            for folder, name in self._partitions_in(f"{self.path}/{pattern}"):
                parts_by_folder[folder].append(Part(Commit.from_folder(folder), name))
        self._parts_by_commit = cache = cache | {
            commit: parts_by_folder[commit.folder] for commit in uncached
        }
        return [part for parts in cache.values() for part in parts]

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Cluster rows by the partition columns. Unlike repartition, rebalance splits skewed partitions."""
        return df.hint("rebalance", *self._levels) if self._levels else df

    def _in_files(self, df: DataFrame, file_counts: Mapping[str, int]) -> DataFrame:
        """Repartition rows so that each table partition gets one task per target file."""
        values = {
            name: F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PARTITION))
            for name in self._levels
        }
        folders = [
            F.concat(F.lit(f"{name}="), value) for name, value in values.items()
        ] or [F.lit(_SINGLE_PARTITION)]

        def lookup(numbers: Iterable[int]) -> Column:
            entries = ",".join(
                f"{name}:{number}" for name, number in zip(file_counts, numbers)
            )
            return F.str_to_map(F.lit(entries))[F.concat_ws("/", *folders)].cast("int")

        counts = file_counts.values()
        task_id = lookup(accumulate(counts, initial=0)) + F.pmod(
            F.hash(*self.schema.names), lookup(counts)
        )
        return df.repartitionById(sum(counts), task_id)

    @contextmanager
    def _draft(self, df: DataFrame) -> Iterator[str]:
        """Write ``df`` to a hidden staging directory, which is deleted if the write or the ``with`` block fails."""
        staging_dir = f"{self.path}/_draft-{uuid.uuid4().hex}"
        try:
            columns = dict.fromkeys([*self.schema.names, *self._levels])
            writer = (
                df.select(*columns)
                .write.format(self._format)
                .partitionBy(list(self._levels))
            )
            writer.save(
                staging_dir if self._levels else f"{staging_dir}/{_SINGLE_PARTITION}",
                **self._write_options,
            )
            yield staging_dir
        except Exception:
            self.files.remove(staging_dir)
            raise

    def _cover(self, staging_dir: str, partitions: Collection[str]) -> None:
        """Ensure a staged merge supersedes exactly ``partitions``, including any that it left empty."""
        written = {partition for _, partition in self._partitions_in(staging_dir)}
        if unexpected := written - set(partitions):
            raise ValueError(
                f"a merge moved rows into partitions that it had not read: {sorted(unexpected)}"
            )
        for partition in set(partitions) - written:
            self.files.make_folder(f"{staging_dir}/{partition}")

    def _publish(
        self,
        staging_dir: str,
        kind: str,
        load_name: str,
        after: list[Commit] | None = None,
    ) -> None:
        last_commit = self._log.last()
        if after is not None and last_commit != max(after, default=None):
            raise ConcurrentWriteError(
                f"{self.path} was changed during the rewrite; run it again"
            )
        self._own_commits.add(self._log.publish(staging_dir, kind, load_name).folder)
        if time.monotonic() - self._last_sweep >= self._retention.total_seconds():
            self._sweep()

    def _sweep(self) -> None:
        """Delete directories written by this instance that were already superseded at the previous cleanup."""
        for folder in self._doomed:
            self.files.remove(f"{self.path}/{folder}")
        self._own_commits -= set(self._doomed)
        self._doomed = self._own_superseded()
        self._last_sweep = time.monotonic()

    def _own_superseded(self) -> list[str]:
        superseded_folders = superseded(self.commits(), self._parts())
        return [
            folder
            for folder in superseded_folders
            if folder.partition("/")[0] in self._own_commits
        ]
