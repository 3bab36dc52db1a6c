"""Helpers for injecting write and rename failures and inspecting the files visible to readers afterwards."""

from itertools import count
from pathlib import Path

from pyspark.sql import DataFrame

from recoup.sources.files import FileSystem


class SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing the library's exception handlers."""


def with_failing_task(df: DataFrame) -> DataFrame:
    """Append a partition whose task fails when the DataFrame is evaluated."""
    failing_df = df.sparkSession.range(1, numPartitions=1).filter(
        "assert_true(id < 0, 'the write broke off') IS NULL"
    )
    return df.unionByName(failing_df.drop("id"), allowMissingColumns=True)


def inject_rename_failures(
    monkeypatch, call_indices, error_type: type[BaseException]
) -> None:
    """Patch ``FileSystem.move`` to raise ``error_type`` on the given zero-based calls."""
    original_move, counter = FileSystem.move, count()

    def move_or_fail(fs, source, target):
        if next(counter) in call_indices:
            raise error_type("the rename failed")
        original_move(fs, source, target)

    monkeypatch.setattr(FileSystem, "move", move_or_fail)


def read_visible_files(directory: Path, *ignored_dirs: str) -> dict[Path, bytes]:
    """Return the contents of the part files in ``directory`` by relative path, skipping staging and ``ignored_dirs``."""
    paths = (path.relative_to(directory) for path in directory.rglob("part-*"))
    return {
        path: (directory / path).read_bytes()
        for path in paths
        if path.parts[0] not in ("_staging", *ignored_dirs)
    }
