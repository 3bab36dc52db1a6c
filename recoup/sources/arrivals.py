"""Change detection for incremental ingestion, so that unchanged parts of a table can be skipped.

For a plain file-based table, each file is a part and the file listing is enough to detect changes. Any other table,
such as a database table, is split by a low-cardinality column, and each part is checksummed in a single scan that
shuffles only partial aggregates.
"""

from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from recoup.functions import alias_exprs
from recoup.sources.files import escape_glob

PART_VERSION_SCHEMA = {"part": "STRING", "size": "BIGINT", "version": "BIGINT"}


class TableParts(NamedTuple):
    """A ``table``, an expression for each row's ``part``, and the ``versions`` of all parts (``PART_VERSION_SCHEMA``)."""

    table: DataFrame
    part: Column
    versions: DataFrame

    def rows_in(self, changed_parts: DataFrame) -> DataFrame:
        """Return the rows in ``changed_parts``, a subset of ``versions``. Other files are not opened.

        Part names are collected to the driver. For files, they are a subset of the listing Spark holds for any scan.
        """
        return self.table.filter(
            self.part.isin(changed_parts.select("part").toArrow()["part"].to_pylist())
        )


def split_into_parts(table: DataFrame, key: str, otherwise_by: str) -> TableParts:
    """Split a table by file (versioned by size and mtime), or else by ``otherwise_by`` (row count and key checksum)."""
    if _is_full_file_scan(table) and (
        paths := [escape_glob(unquote(uri)) for uri in table.inputFiles()]
    ):
        listing = (
            table.sparkSession.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(paths)
        )
        version_exprs = alias_exprs(
            part="_metadata.file_path",
            size="length",
            version="unix_micros(modificationTime)",
        )
        return TableParts(
            table,
            table.metadataColumn("_metadata")["file_path"],
            listing.select(*version_exprs),
        )
    part = expr(f"coalesce(string({otherwise_by}), '')")
    checksum_exprs = alias_exprs(
        size="count(*)",
        version=f"xxhash64(sum(CAST(xxhash64({key}) AS DECIMAL(28, 0))))",
    )
    return TableParts(
        table, part, table.groupBy(part.alias("part")).agg(*checksum_exprs)
    )


def _is_full_file_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is an unfiltered scan of a single file-based table, ignoring projections."""
    execution = df._jdf.queryExecution()
    plan = execution.optimizedPlan()
    while plan.nodeName() == "Project":
        plan = plan.child()
    has_metadata = (
        execution.analyzed().getMetadataAttributeByNameOpt("_metadata").isDefined()
    )
    return has_metadata and plan.nodeName() == "LogicalRelation"
