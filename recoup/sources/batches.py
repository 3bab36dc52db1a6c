"""Parquet tables with exactly-once commits of named batches, used by merges and streams.

Each batch is a single Spark write to its own directory, and is committed once that directory has a ``_SUCCESS``
marker. Stored files are immutable, so an interrupted write leaves the table unchanged, and the marker commits the
rows and the batch name atomically. Concurrent writers are not supported.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from recoup.functions.windows import ordered_window
from recoup.operators.joins import KeySet, filter_by_keys, null_safe_anti_join
from recoup.sources.files import glob_paths, escape_glob
from recoup.sources.schemas import Schema, to_ddl, empty_frame

BATCH_NAME_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")
COMMIT_FOLDER_PATTERN = re.compile(
    r"(?P<path>.*/(?P<version>\d+)-(?P<kind>batch|whole|from(?P<first>\d+))-\w+?-(?P<name>[^/]+))/_SUCCESS"
)


class Commit(NamedTuple):
    """A completed write: either the ``span`` batches ending at ``version``, or the table's base snapshot."""

    version: int
    span: int
    is_whole: bool
    name: str
    path: str


class BatchTable:
    """An append-only table of committed batches, with tiered compaction.

    Every ``compact_after`` batches are compacted into one directory, every ``compact_after`` of those into a larger
    one, and so on. Readers therefore open few directories, and a row is rewritten once each time the history grows by
    that factor. ``condense`` runs during compaction and may reduce the rows, e.g. by aggregating partial sums. If
    ``sorted_by`` is set, every file is sorted by that column, so that selective filters on it can skip Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        compact_after: float = 20,
        condense: Callable[[DataFrame], DataFrame] = lambda rows: rows.hint(
            "rebalance"
        ),
        sorted_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.compact_after = compact_after
        self.condense = condense
        self.sorted_by = sorted_by

    def read(self, among: KeySet | None = None) -> DataFrame:
        """Return a snapshot of the table, optionally filtered to the keys in ``among``. Later writes do not affect it."""
        base_commits, batch_commits = self._live(self._commits())
        return filter_by_keys(
            self._scan(base_commits + batch_commits, self.schema), among
        )

    def read_batch(self, name: str) -> DataFrame:
        """Return the rows written by the named batch."""
        matches = [
            commit
            for commit in self._commits()
            if (commit.name, commit.span, commit.is_whole) == (name, 1, False)
        ]
        return self._scan(matches, self.schema)

    def applied(self) -> set[str]:
        """Return the names of all committed batches."""
        return {commit.name for commit in self._commits()}

    def start_from(self, name: str, rows: DataFrame) -> None:
        """Initialize a new table with a base snapshot. No-op if the table already has commits."""
        if not self._commits():
            self._write(1, "whole", name, rows.selectExpr(*self.schema))

    def apply(self, name: str, rows: DataFrame) -> None:
        """Commit a batch and compact if needed. No-op if a batch with this name is already committed."""
        commits = self._commits()
        if any(commit.name == name for commit in commits):
            return
        version = commits[-1].version + 1 if commits else 1
        self._write(version, "batch", name, self._as_stored(rows, version))
        while (
            version >= self.compact_after
            and len(candidates := self._newest_peers()) >= self.compact_after
        ):
            self._write(
                version,
                f"from{candidates[0].version - candidates[0].span + 1}",
                name,
                self._merged(candidates),
            )

    def superseded(self) -> list[str]:
        """Return directories whose data files no new reader needs. Keep their markers, which record the batch names."""
        commits = self._commits()
        base_commits, batch_commits = self._live(commits)
        return [
            commit.path
            for commit in commits
            if commit not in base_commits + batch_commits
        ]

    def _as_stored(self, rows: DataFrame, version: int) -> DataFrame:
        return rows.selectExpr(*self.schema)

    def _merged(self, commits: Sequence[Commit]) -> DataFrame:
        return self.condense(self._scan(commits, self.schema))

    def _newest_peers(self) -> list[Commit]:
        """Return the compaction candidates: the latest live commits, stopping before any at a higher compaction level."""
        _, batch_commits = self._live(self._commits())

        def get_level(commit: Commit) -> int:
            return int(math.log(commit.span + 0.5, self.compact_after))

        return sorted(
            takewhile(
                lambda commit: get_level(commit) <= get_level(batch_commits[-1]),
                reversed(batch_commits),
            )
        )

    def _commits(self) -> list[Commit]:
        commits = []
        for marker in filter(
            None,
            map(
                COMMIT_FOLDER_PATTERN.fullmatch,
                glob_paths(self.spark, self.path, "*/_SUCCESS"),
            ),
        ):
            version = int(marker["version"])
            is_base = marker["kind"] == "whole"
            first_version = 1 if is_base else int(marker["first"] or version)
            commits.append(
                Commit(
                    version,
                    version - first_version + 1,
                    is_base,
                    marker["name"],
                    marker["path"],
                )
            )
        return sorted(commits)

    @staticmethod
    def _live(commits: list[Commit]) -> tuple[list[Commit], list[Commit]]:
        """Return the base snapshot, if any, and the minimal set of commits covering each later batch exactly once."""
        live: list[Commit] = []
        for commit in reversed(commits):
            if not live or commit.version <= live[0].version - live[0].span:
                live.insert(0, commit)
        return [commit for commit in live if commit.is_whole], [
            commit for commit in live if not commit.is_whole
        ]

    def _scan(self, commits: Sequence[Commit], schema: Schema) -> DataFrame:
        if not commits:
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(to_ddl(schema)).parquet(
            *(escape_glob(commit.path) for commit in commits)
        )

    def _write(self, version: int, kind: str, name: str, rows: DataFrame) -> None:
        if not BATCH_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a batch name may hold only letters, digits, '_', '.' and '-': {name!r}"
            )
        attempt_id = uuid.uuid4().hex[:8]
        output_df = (
            rows.sortWithinPartitions(self.sorted_by) if self.sorted_by else rows
        )
        writer = output_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{self.path}/{version:08d}-{kind}-{attempt_id}-{name}")


class KeyedTable(BatchTable):
    """A merge-on-read table in which each batch is upserted by key, using null-safe key equality.

    A batch must have at most one row per key. A row whose optional ``deleted`` column is true is a tombstone that
    deletes the key. Only changed rows are written, and reads merge them with the base snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str],
        compact_after: int = 20,
        sorted_by: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema, compact_after, sorted_by=sorted_by)
        self.key = tuple(key)

    def read(self, among: KeySet | None = None) -> DataFrame:
        """Return a snapshot, optionally filtered on one key column by ``among``. Later writes do not affect it."""
        base_commits, batch_commits = self._live(self._commits())
        base_df = filter_by_keys(self._scan(base_commits, self.schema), among)
        if not batch_commits:
            return base_df
        changes_df = filter_by_keys(self._changes(batch_commits), among)
        latest_df = self._newest(changes_df) if len(batch_commits) > 1 else changes_df
        unchanged_df = null_safe_anti_join(base_df, changes_df.selectExpr(*self.key))
        return unchanged_df.unionByName(
            latest_df.filter("NOT deleted").selectExpr(*self.schema)
        )

    def _as_stored(self, rows: DataFrame, version: int) -> DataFrame:
        deleted_expr = "deleted" if "deleted" in rows.columns else "false AS deleted"
        return rows.selectExpr(*self.schema, deleted_expr, f"{version:d}L AS version")

    def _merged(self, commits: Sequence[Commit]) -> DataFrame:
        """Return the latest change per key, keeping tombstones only while there are older commits they apply to."""
        latest_df = self._newest(self._changes(commits))
        return (
            latest_df.filter("NOT deleted")
            if commits[0].span == commits[0].version
            else latest_df
        )

    def _changes(self, commits: Sequence[Commit]) -> DataFrame:
        return self._scan(
            commits, {**self.schema, "deleted": "BOOLEAN", "version": "BIGINT"}
        )

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        ranked_df = changes_df.selectExpr(
            "*", f"row_number() {ordered_window(self.key, 'version DESC')} AS age"
        )
        return ranked_df.filter("age = 1").drop("age")
