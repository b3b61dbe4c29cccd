"""Parquet tables with versioned, atomic writes.

Plain Parquet directories support neither merges nor safe overwrites. Here every write goes to a
new subdirectory and becomes visible only once a small commit file lists it, so a job that fails
midway leaves the previous snapshot readable, and rewriting a committed version is a no-op. Files
are never deleted. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from tablemend.functions.names import quoted
from tablemend.operators import screened
from tablemend.operators.joins import union_all
from tablemend.operators.repairs import keep_max_by
from tablemend.sources import files
from tablemend.sources.key_ranges import build_key_range_filter

_COMMITS, _COMPANIONS = "_commits", "_companions"
_FULL = "full"
_APPEND = "append"
_UPSERT = "upsert"


class _Commit(NamedTuple):
    version: int
    kind: str
    times_merged: int
    name: str
    schema: dict


class StoredTable:
    """A table at ``path`` that supports overwrites, appends or, if it has ``keys``, upserts.

    Writes use the next version unless one is provided, such as a streaming batch number. Every
    ``merge_every`` appends or upserts are compacted into one, and likewise at each higher level,
    so a table has few live directories and a row is rewritten only a logarithmic number of times.
    Files are sorted by the integer column ``sorted_by``, which enables data skipping when
    filtering on it. Readers do not need any of these settings.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        merge_every: int = 8,
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.merge_every = max(merge_every, 2)
        self.sorted_by = sorted_by

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if there is none."""
        return max((commit.version for commit in self._live()), default=-1)

    def exists(self, before: int | None = None) -> bool:
        """Return whether the table has a committed version, lower than ``before`` if given."""
        return bool(self._live(before))

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the last snapshot prior to version ``before``.

        If ``only`` is given, the result is semi-joined with it on all of its columns. This filter
        is applied before upserts are merged, so the rest of the table is not shuffled. If those
        columns include ``sorted_by``, the rest is not read either; ``only`` should then be cheap
        to compute.
        """
        commits = self._existing(before)
        can_prune = only is not None and self.sorted_by in only.columns
        range_filter = (
            build_key_range_filter(only, self.sorted_by) if can_prune else lit(True)
        )

        def apply_filter(rows: DataFrame) -> DataFrame:
            if only is None:
                return rows
            return screened.matching(rows.where(range_filter), only, only.columns)

        rows = self._load([commit for commit in commits if commit.kind != _UPSERT])
        upserts = [commit for commit in commits if commit.kind == _UPSERT]
        if not upserts:
            return apply_filter(rows)
        changes = self._load(upserts)
        keys = self.keys or self._commit(self._commit_count() - 1)["keys"]
        if only is not None and set(only.columns) <= set(keys):
            row_versions = apply_filter(union_all([rows, changes]))
            return _drop_tombstones(
                keep_max_by(row_versions, keys, struct("_version")), like=rows
            )
        # An upsert may have changed whether its row matches the filter.
        latest = keep_max_by(changes, keys, "_version") if len(upserts) > 1 else changes
        return apply_filter(
            screened.unmatched(rows, changes, keys).union(
                _drop_tombstones(latest, like=rows)
            )
        )

    def companion(self, name: str) -> DataFrame:
        """Read a companion table committed by the latest ``replace``."""
        folder = files.child(self.path, self._existing()[0].name)
        return self.spark.read.parquet(f"{folder}/{_COMPANIONS}/{name}")

    def replace(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
        companions: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Overwrite the table with ``rows``, writing ``companions`` in the same atomic commit."""
        self._write(rows, _FULL, version, partition_by, companions)

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append ``rows`` to a table without keys."""
        if self.keys:
            raise ValueError("a table with keys is changed by upserts")
        self._write(rows, _APPEND, version)

    def upsert(
        self,
        rows: DataFrame,
        deleted: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Upsert ``rows`` and delete the keys in ``deleted``. Keys must be unique across both."""
        if not self.keys:
            raise ValueError("only a table with keys can be upserted into")
        if not self.exists():
            self.replace(rows, version)
            return
        version = self.version + 1 if version is None else version
        changes = rows.withColumn("_deleted", lit(False))
        if deleted is not None:
            tombstones = deleted.select(*self.keys, lit(True).alias("_deleted"))
            changes = union_all([changes, tombstones])
        self._write(
            changes.withColumn("_version", lit(version).cast("bigint")),
            _UPSERT,
            version,
        )

    def obsolete_folders(self) -> list[str]:
        """List superseded and uncommitted directories a retention job may remove between runs."""
        retained = {
            _COMMITS,
            *(commit.name for commit in [*self._live(), *self._live(self.version)]),
        }
        folders = files.glob_paths(self.spark, files.child(self.path, "*"))
        return [
            folder for folder in folders if folder.rpartition("/")[2] not in retained
        ]

    def _commit_path(self, commit_id: int) -> str:
        return files.child(self.path, f"{_COMMITS}/{commit_id}.json")

    def _commit(self, commit_id: int) -> dict:
        return json.loads(files.read_text(self.spark, self._commit_path(commit_id)))

    def _commit_count(self) -> int:
        """Count commits by binary search. IDs are contiguous, so no file listing is needed."""

        def is_missing(commit_id: int) -> bool:
            return not files.exists(self.spark, self._commit_path(commit_id))

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, (upper_bound + 1) // 2, key=is_missing
        )

    def _live(self, before: int | None = None) -> list[_Commit]:
        for commit_id in reversed(range(self._commit_count())):
            commits = [_Commit(*entry) for entry in self._commit(commit_id)["writes"]]
            if before is None or commits[-1].version < before:
                return commits
        return []

    def _existing(self, before: int | None = None) -> list[_Commit]:
        if commits := self._live(before):
            return commits
        raise FileNotFoundError(f"no finished write in {self.path}")

    def _load(self, commits: Sequence[_Commit]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(commits[-1].schema))
        return reader.parquet(
            *(files.child(self.path, commit.name) for commit in commits)
        )

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        version: int | None,
        partition_by: Sequence[str] = (),
        companions: Mapping[str, DataFrame] | None = None,
    ) -> None:
        latest_version = self.version
        if version is not None and version <= latest_version:
            return
        version = latest_version + 1 if version is None else version
        retained, rows, compaction_level = (
            ([], rows, 0) if kind == _FULL else self._merged(rows, kind)
        )
        if self.sorted_by:
            rows = (rows.orderBy if compaction_level else rows.sortWithinPartitions)(
                self.sorted_by
            )

        dir_name = files.unique_name(f"{version:012d}-{kind}")
        writer = rows.write.option("compression", files.PARQUET_CODEC)
        writer.parquet(
            files.child(self.path, dir_name), partitionBy=list(partition_by) or None
        )
        for companion_name, companion_df in (companions or {}).items():
            writer = companion_df.write.option("compression", files.PARQUET_CODEC)
            writer.parquet(
                files.child(self.path, f"{dir_name}/{_COMPANIONS}/{companion_name}")
            )
        commits = [
            *retained,
            _Commit(version, kind, compaction_level, dir_name, rows.schema.jsonValue()),
        ]
        commit_json = json.dumps({"keys": self.keys, "writes": commits})
        files.publish_text(
            self.spark, self._commit_path(self._commit_count()), commit_json
        )

    def _merged(
        self, rows: DataFrame, kind: str
    ) -> tuple[list[_Commit], DataFrame, int]:
        """Compact recent commits into ``rows``, cascading through each level that is full.

        Returns the retained commits, the rows to write and their compaction level.
        """
        live_commits = self._live()
        level_capacity = self.merge_every - 1
        retained, level = live_commits, 0
        while [(c.kind, c.times_merged) for c in retained[-level_capacity:]] == [
            (kind, level)
        ] * level_capacity:
            retained, level = retained[:-level_capacity], level + 1
        if level:
            rows = rows.unionByName(self._load(live_commits[len(retained) :]))
            rows = keep_max_by(rows, self.keys, "_version") if kind == _UPSERT else rows
        return retained, rows, level


def _drop_tombstones(df: DataFrame, like: DataFrame) -> DataFrame:
    return df.where("_deleted IS NOT TRUE").select(*map(quoted, like.columns))
