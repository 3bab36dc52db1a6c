"""Hadoop file system helpers for listing and renaming paths. Nothing in this module deletes or overwrites data."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters in a path. Spark's readers, unlike its writers, treat paths as glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern, or an empty list if it does not exist."""
    return FileSystem(spark, folder).glob(f"{escape_glob(folder)}/{pattern}")


class FileSystem:
    """A wrapper around the Hadoop file system for ``folder``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(folder).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._hadoop.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted, fully qualified paths that match ``pattern``."""
        return sorted(
            status.getPath().toString()
            for status in self._hadoop.globStatus(self._path(pattern)) or []
        )

    def names(self, folder: str) -> list[str]:
        """List the entry names in ``folder``, skipping those hidden from Spark's readers. Empty if it does not exist."""
        names = (
            path.rpartition("/")[2] for path in self.glob(f"{escape_glob(folder)}/*")
        )
        return [name for name in names if not name.startswith(("_", "."))]

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under ``folder``."""
        return self._hadoop.getContentSummary(self._path(folder)).getLength()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. ``target`` must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        self._hadoop.mkdirs(self._path(target).getParent())
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small text file."""
        with closing(
            self._hadoop.create(self._path(temp_path := f"{path}.draft"), False)
        ) as stream:
            stream.write(text.encode())
        self.move(temp_path, path)

    def read_text(self, path: str) -> str:
        """Return the contents of a small text file."""
        with closing(self._hadoop.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()
