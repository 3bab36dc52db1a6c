"""Atomic publishing of multiple outputs.

Each output is first written in full under ``<folder>/_staging``, or to a staging table in its database. A failure
during this phase is invisible to readers. The commit then moves the previous versions to a backup location, renames
the new ones into place, and finally runs a single database transaction. If a step fails, the renames are rolled back.

The renames are recorded in a manifest before any is applied. If the process crashes mid-commit, the next writer of any
of those outputs can recover with ``settle``: a commit whose last step completed is kept, and any other is rolled back.
Until recovery, and briefly while the renames run, a direct reader may miss an output or see a mix of old and new
versions. Readers that use ``read_consistently`` never do.

Each output supports one writer at a time and must be on the same file system as ``folder``. That file system must
support atomic directory renames, as HDFS, local disks and object stores with a hierarchical namespace do.
"""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import Protocol, TypeVar

from pyspark.sql import SparkSession

from recoup.sources.files import FileSystem, glob_paths, escape_glob

log = logging.getLogger(__name__)

STAGING_DIR = "_staging"
PENDING, SETTLED = "pending.json", "settled.json"

# Retry policy for consistent reads: the maximum number of attempts, and the delay while a commit is pending.
MAX_READ_ATTEMPTS = 30
PAUSE_SECONDS = 1.0

T = TypeVar("T")

# Metadata that lets a writer identify its own commit later, and a callback that checks the database for that commit.
CommitReceipt = dict[str, str | int]
IsCommitted = Callable[[CommitReceipt], bool]


class UnresolvedCommitError(RuntimeError):
    """An interrupted commit could be neither confirmed nor rolled back. The job's next run retries the recovery."""


class Transactional(Protocol):
    """A database that supports transactions."""

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Run the statements in a single transaction."""


class Staging:
    """Collects staged outputs from any thread and commits them if the ``with`` block exits without an error.

    Without a ``folder``, only database statements can be staged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        receipt: CommitReceipt | None = None,
        is_committed: IsCommitted | None = None,
    ) -> None:
        self._spark, self._folder = spark, folder
        self._receipt = receipt
        self._is_committed = is_committed
        self._area = f"{folder}/{STAGING_DIR}/{uuid.uuid4().hex}"
        self._replacements: dict[str, str | None] = {}
        self._additions: dict[str, str] = {}
        self._statements: list[tuple[Transactional, Sequence[str]]] = []
        self._clean_ups: list[Callable[[], object]] = []

    def __enter__(self) -> Staging:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        try:
            if exc_type is None:
                self._switch()
        finally:
            for cleanup in self._clean_ups:
                _try_cleanup(cleanup)

    def path(self, name: str) -> str:
        """Return the staging path for an output."""
        if self._folder is None:
            raise ValueError("files need a folder to be staged in")
        return f"{self._area}/new/{name}"

    def replace(self, target: str, staged_path: str | None) -> None:
        """Replace ``target`` with ``staged_path`` on commit. If it is None, only move ``target`` to the backup path."""
        self._replacements[target] = staged_path

    def add(self, target: str, staged_path: str) -> None:
        """Append the files and partitions in ``staged_path`` to ``target`` on commit."""
        self._additions[target] = staged_path

    def execute(self, database: Transactional, *statements: str) -> None:
        """Queue statements for the transaction that runs as the last step of the commit."""
        self._statements.append((database, statements))

    def afterwards(self, cleanup: Callable[[], object]) -> None:
        """Register a cleanup callback that always runs on exit. Its failure does not affect the commit."""
        self._clean_ups.append(cleanup)

    def _switch(self) -> None:
        if len({database for database, _ in self._statements}) > 1:
            raise ValueError(
                "tables in different databases cannot be published together"
            )
        if self._folder is None:
            self._commit()
            return
        settle(
            self._spark,
            self._folder,
            [*self._replacements, *self._additions],
            self._is_committed,
        )
        fs = FileSystem(self._spark, self._folder)
        moves = [
            (fs.qualified(source), fs.qualified(target))
            for source, target in self._moves(fs)
        ]
        commit = _StagedCommit(
            fs.qualified(self._area), moves, self._receipt, bool(self._statements)
        )
        fs.write_text(f"{commit.area}/{PENDING}", json.dumps(asdict(commit)))
        try:
            for source, target in moves:
                fs.move(source, target)
            self._commit()
        except Exception:
            # The last step may have succeeded even though its response was lost.
            if not commit.settle(fs, self._is_committed or (lambda receipt: False)):
                raise
        else:
            _try_cleanup(lambda: commit.close(fs))

    def _moves(self, fs: FileSystem) -> Iterator[tuple[str, str]]:
        for index, (target, staged_path) in enumerate(self._replacements.items()):
            if fs.exists(target):
                yield target, f"{self._area}/old/{index}/{target.rpartition('/')[2]}"
            if staged_path:
                yield staged_path, target
        for target, staged_path in self._additions.items():
            yield from _plan_merge_renames(fs, staged_path, target)

    def _commit(self) -> None:
        if self._statements:
            self._statements[0][0].execute(
                self._spark,
                *(sql for _, statements in self._statements for sql in statements),
            )


def settle(
    spark: SparkSession,
    folder: str,
    outputs: Sequence[str] = (),
    is_committed: IsCommitted | None = None,
) -> list[CommitReceipt]:
    """Recover the pending commits left by a crashed process.

    Covers commits that affect ``outputs`` and, if ``is_committed`` is given, all commits that have a receipt.
    Returns the receipts of the commits that were rolled back.
    """
    fs = FileSystem(spark, folder)
    rolled_back_receipts = []
    manifest_paths = fs.glob(f"{escape_glob(folder)}/{STAGING_DIR}/*/{PENDING}")
    for commit in filter(
        None, (_StagedCommit.read(fs, path) for path in manifest_paths)
    ):
        should_recover = (is_committed and commit.receipt) or any(
            commit.touches(fs.qualified(output)) for output in outputs
        )
        if should_recover and not commit.settle(fs, is_committed) and commit.receipt:
            rolled_back_receipts.append(commit.receipt)
    return rolled_back_receipts


def read_consistently(spark: SparkSession, folder: str, read_fn: Callable[[], T]) -> T:
    """Return the result of a ``read_fn`` call that overlapped no commit in ``folder``, so it saw a consistent snapshot.

    ``read_fn`` must finish reading the outputs before it returns. It is retried after a concurrent commit, even if it
    raised. A commit that stays pending, such as after a crash, raises ``UnresolvedCommitError``. This function writes
    nothing and never blocks writers.
    """

    def list_manifests() -> list[str]:
        return glob_paths(
            spark, f"{folder}/{STAGING_DIR}", f"*/{{{PENDING},{SETTLED}}}"
        )

    for _ in range(MAX_READ_ATTEMPTS):
        manifests_before = list_manifests()
        if any(path.endswith(PENDING) for path in manifests_before):
            time.sleep(PAUSE_SECONDS)
            continue
        try:
            result = read_fn()
        except Exception:
            if list_manifests() == manifests_before:
                raise
        else:
            if list_manifests() == manifests_before:
                return result
    raise UnresolvedCommitError(
        f"the outputs in {folder} are still being switched; if their writer has died, settle them"
    )


def find_stale_folders(spark: SparkSession, folder: str) -> list[str]:
    """List the staging folders of replaced versions and unpublished outputs. They are safe to delete between runs."""
    pending_dirs = {
        path.rpartition("/")[0]
        for path in glob_paths(spark, f"{folder}/{STAGING_DIR}", f"*/{PENDING}")
    }
    return [
        path
        for path in glob_paths(spark, f"{folder}/{STAGING_DIR}", "*")
        if path not in pending_dirs
    ]


@dataclass(frozen=True)
class _StagedCommit:
    """The commit manifest of one ``Staging``, with its renames in execution order."""

    area: str
    moves: Sequence[tuple[str, str]]
    receipt: CommitReceipt | None
    ends_in_transaction: bool

    @classmethod
    def read(cls, fs: FileSystem, manifest_path: str) -> _StagedCommit | None:
        """Load a manifest, or return None if another output's writer has closed it since it was listed."""
        try:
            return cls(**json.loads(fs.read_text(manifest_path)))
        except Exception:
            if fs.exists(manifest_path):
                raise
            return None

    def touches(self, output: str) -> bool:
        return any(
            f"{path}/".startswith(f"{output}/") for move in self.moves for path in move
        )

    def settle(self, fs: FileSystem, is_committed: IsCommitted | None) -> bool:
        """Return whether the commit succeeded, rolling it back if not. An interrupted rollback is safe to retry."""

        def is_moved(source: str, target: str) -> bool:
            return fs.exists(target) and not fs.exists(source)

        try:
            succeeded = not self.moves or is_moved(*self.moves[-1])
            if succeeded and self.ends_in_transaction:
                if is_committed is None:
                    raise LookupError("only the job that began it can ask the database")
                succeeded = is_committed(self.receipt)
            for source, target in () if succeeded else reversed(self.moves):
                if is_moved(source, target):
                    fs.move(target, source)
            self.close(fs)
        except Exception as error:
            raise UnresolvedCommitError(
                f"the switch noted in {self.area} is unsettled: {error}"
            ) from error
        return succeeded

    def close(self, fs: FileSystem) -> None:
        fs.move(f"{self.area}/{PENDING}", f"{self.area}/{SETTLED}")


def _plan_merge_renames(
    fs: FileSystem, staged_path: str, target: str
) -> Iterator[tuple[str, str]]:
    """Yield the fewest renames that merge one folder into another. Relies on Spark's file names being unique."""
    if not fs.exists(target):
        yield staged_path, target
        return
    for name in fs.names(staged_path):
        yield from _plan_merge_renames(fs, f"{staged_path}/{name}", f"{target}/{name}")


def _try_cleanup(cleanup: Callable[[], object]) -> None:
    try:
        cleanup()
    except Exception:
        log.exception("could not tidy up after a switch")
