"""A keyed, merge-on-read Parquet table with exactly-once batch inserts and upserts.

Each batch is written to its own date-partitioned directory and becomes visible only once its commit marker exists.
A batch therefore reads and writes only the affected partitions, an interrupted write leaves the table unchanged, and
files are never rewritten or deleted. Each commit also writes a manifest of live partitions, so older batches never
have to be listed. Readers take the latest version of each key. Concurrent writers are not supported.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lead, lit, trunc

from barloom.columns import ColumnNames
from barloom.session import cached
from barloom.sources.folders import (
    create_marker,
    iter_matching_names,
    parquet_options,
    read_text_file,
    write_text_file,
)

VERSION_COL = "version"
PERIOD_COL = "period"


class _Commit(NamedTuple):
    """A committed write. Its fields, joined by dots, form the name of its marker file."""

    version: str
    attempt: str
    kind: str
    label: str


# A partition written by a commit, identified by the ISO start date of its period.
_CommitPartition = tuple[_Commit, str]


@dataclass(frozen=True)
class StoredTable:
    """A table stored in ``folder`` with the given ``schema`` and primary key ``keys``.

    Each write has a ``label`` as its idempotency key: a second write with the same label is skipped. If ``ts`` is set,
    the table is partitioned by that column's day or month, and its value must never change for a key. Compaction runs
    automatically when there are more than ``compact_after`` uncompacted batches.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: ColumnNames
    ts: str | None = "ts"
    period: Literal["day", "month"] = "month"
    compact_after: int = 64

    def has_batch(self, label: str) -> bool:
        """Return whether a batch with this label has been committed."""
        return bool(self._labelled(label))

    def read(self) -> DataFrame:
        """Read the current state of the table. Later writes do not affect the returned DataFrame."""
        return self._current(self._live_parts())

    def read_batch(self, label: str) -> DataFrame:
        """Read the rows inserted or updated by the batch with this label."""
        return self._scan(
            [
                partition
                for commit in self._labelled(label)
                for partition in self._parts(commit)
            ]
        ).drop(VERSION_COL)

    def versions(self, since: date = date.min) -> DataFrame:
        """Read all row versions, with ``VERSION_COL``, from the live partitions for the period of ``since`` onward.

        Filter the result before passing it to ``newest`` to keep the shuffle small.
        """
        start_date = since if self.period == "day" else since.replace(day=1)
        return self._scan(
            self._live_parts(lambda period: period >= start_date.isoformat())
        )

    def newest(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate ``versions_df``, keeping the latest version of each key.

        A key's few versions are in different files, so partial aggregation before the shuffle would only widen the rows.
        """
        next_version = lead(VERSION_COL).over(
            Window.partitionBy(*self.keys).orderBy(VERSION_COL)
        )
        return (
            versions_df.withColumn("_successor", next_version)
            .filter("_successor IS NULL")
            .drop("_successor", VERSION_COL)
        )

    def upsert(self, df: DataFrame, label: str, rebalance: bool = True) -> None:
        """Upsert ``df``, which must be unique by key, replacing any existing rows with the same keys.

        With ``rebalance=False`` there is no shuffle, and each input partition writes one file per period it contains.
        """
        if not self.has_batch(label):
            self._write(df, "upsert", label, rebalance)

    def insert_new(self, df: DataFrame, label: str) -> None:
        """Insert the rows of ``df`` whose keys are not already in the table."""
        if not self.has_batch(label):
            with cached(df):
                existing_keys_df = self._versions_matching(df).select(*self.keys)
                self._write(
                    df.join(existing_keys_df, list(self.keys), "anti"), "insert", label
                )

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame], label: str
    ) -> None:
        """Union ``df`` with the existing rows that have the same keys, apply ``merge_fn`` and upsert the result."""
        if not self.has_batch(label):
            with cached(df):
                self._write(
                    merge_fn(self.newest(self._versions_matching(df)).unionByName(df)),
                    "upsert",
                    label,
                )

    def compact(self) -> list[str]:
        """Rewrite the partitions that changed since the last compaction, so that reads avoid a shuffle.

        Return the superseded partition directories.
        """
        changed_periods = {
            period for commit, period in self._live_parts() if commit.kind != "snapshot"
        }
        superseded_partitions = self._live_parts(changed_periods.__contains__)
        self._write(
            self._current(superseded_partitions),
            "snapshot",
            f"compaction-{uuid.uuid4().hex}",
        )
        return self._folders(superseded_partitions)

    def _period(self) -> Column:
        day = col(self.ts).cast("date") if self.ts else lit(date(1970, 1, 1))
        return (day if self.period == "day" else trunc(day, "month")).cast("string")

    def _versions_matching(self, cached_df: DataFrame) -> DataFrame:
        periods = set()
        if any(self._commits()):
            # This also materializes the cache, so Spark knows the batch's actual size and broadcasts it only if small.
            periods = {
                period
                for (period,) in cached_df.select(self._period()).distinct().collect()
            }
        existing_df = self._scan(self._live_parts(periods.__contains__))
        return existing_df.join(cached_df.select(*self.keys), list(self.keys), "semi")

    def _commits(self, pattern: str = "*") -> Iterator[_Commit]:
        """Iterate over the commits whose marker names match ``pattern``, newest first."""
        marker_names = iter_matching_names(
            self.spark, f"{self.folder}/_commits/{pattern}"
        )
        return (_Commit(*name.split(".", 3)) for name in marker_names)

    def _labelled(self, label: str) -> list[_Commit]:
        if not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(
                f"A batch label may hold only letters, digits, '_', '-' and '.', unlike {label!r}"
            )
        return [
            commit for commit in self._commits(f"*.{label}") if commit.label == label
        ]

    def _parts(self, commit: _Commit) -> list[_CommitPartition]:
        partition_names = iter_matching_names(
            self.spark, f"{self._path(commit)}/{PERIOD_COL}=*"
        )
        return [
            (commit, name.removeprefix(f"{PERIOD_COL}=")) for name in partition_names
        ]

    def _live_parts(
        self, period_filter: Callable[[str], bool] = bool
    ) -> list[_CommitPartition]:
        """Return the live partitions of each matching period (its latest snapshot and later writes), newest first."""
        latest_commit = next(self._commits(), None)
        manifest = (
            json.loads(
                read_text_file(self.spark, f"{self._path(latest_commit)}/_live.json")
            )
            if latest_commit
            else []
        )
        return [
            (_Commit(*commit), period)
            for commit, period in manifest
            if period_filter(period)
        ]

    def _current(self, partitions: list[_CommitPartition]) -> DataFrame:
        versions_df = self._scan(partitions)
        oldest_commit_by_period = {period: commit for commit, period in partitions}
        needs_dedupe = any(
            commit.kind == "upsert" and commit != oldest_commit_by_period[period]
            for commit, period in partitions
        )
        return (
            self.newest(versions_df) if needs_dedupe else versions_df.drop(VERSION_COL)
        )

    def _path(self, commit: _Commit) -> str:
        return f"{self.folder}/{VERSION_COL}={int(commit.version)}/attempt={commit.attempt}"

    def _folders(self, partitions: list[_CommitPartition]) -> list[str]:
        return [
            f"{self._path(commit)}/{PERIOD_COL}={period}"
            for commit, period in partitions
        ]

    def _scan(self, partitions: list[_CommitPartition]) -> DataFrame:
        if not partitions:
            return self.spark.createDataFrame(
                [], f"{self.schema}, {VERSION_COL} long"
            ).limit(0)
        reader = self.spark.read.schema(
            f"{self.schema}, {VERSION_COL} long, attempt string, {PERIOD_COL} string"
        )
        return (
            reader.option("basePath", self.folder)
            .parquet(*self._folders(partitions))
            .drop("attempt", PERIOD_COL)
        )

    def _write(
        self, df: DataFrame, kind: str, label: str, rebalance: bool = True
    ) -> None:
        latest_commit = next(self._commits(), None)
        commit = _Commit(
            f"{int(latest_commit.version) + 1 if latest_commit else 0:012d}",
            uuid.uuid4().hex,
            kind,
            label,
        )
        output_df = df.withColumn(PERIOD_COL, self._period())
        if rebalance:
            # Rebalancing writes a small partition as one file and splits a large one across multiple tasks.
            output_df = output_df.hint("rebalance", PERIOD_COL)
        output_df.write.options(**parquet_options(df)).partitionBy(PERIOD_COL).parquet(
            self._path(commit)
        )
        new_partitions = self._parts(commit)
        compacted_periods = {
            period for _, period in new_partitions if kind == "snapshot"
        }
        live_partitions = new_partitions + self._live_parts(
            lambda period: period not in compacted_periods
        )
        write_text_file(
            self.spark, f"{self._path(commit)}/_live.json", json.dumps(live_partitions)
        )
        create_marker(self.spark, f"{self.folder}/_commits/{'.'.join(commit)}")
        if (
            len(
                {
                    live_commit
                    for live_commit, _ in live_partitions
                    if live_commit.kind != "snapshot"
                }
            )
            > self.compact_after
        ):
            self.compact()
