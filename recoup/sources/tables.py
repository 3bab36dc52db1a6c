"""Plain Parquet tables and the minimal table interface required by the report load."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit

from recoup.sources.files import glob_paths, escape_glob
from recoup.sources.schemas import Schema, to_ddl, empty_frame
from recoup.sources.staging import Staging


class Table(Protocol):
    """A table that supports reads, appends and staged writes."""

    spark: SparkSession

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first write."""

    def append(self, df: DataFrame) -> None:
        """Append rows immediately, without staging."""

    def stage(
        self, df: DataFrame, staging: Staging, overwrite_date: date | None = None
    ) -> DataFrame:
        """Stage rows and return them. On commit they are appended, or replace all rows for ``overwrite_date``."""


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet folder with a declared schema. A ``rows_per_file`` of 0 leaves file sizes to Spark."""

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: str | None = None
    rows_per_file: int = 0

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first write."""
        if not glob_paths(self.spark, self.path, ""):
            return empty_frame(self.spark, self.schema)
        return (
            self.spark.read.schema(to_ddl(self.schema))
            .parquet(escape_glob(self.path))
            .selectExpr(*self.schema)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows. They become visible when the job commits, so a failed task leaves no partial output."""
        self._writer(df).parquet(self.path, mode="append")

    def stage(
        self, df: DataFrame, staging: Staging, overwrite_date: date | None = None
    ) -> DataFrame:
        """Stage rows and return them. On commit they are appended, or replace the ``overwrite_date`` partition."""
        staged_path = staging.path(self.path.rpartition("/")[2])
        if overwrite_date is None:
            self._writer(df).parquet(staged_path)
            staging.add(self.path, staged_path)
        else:
            self._writer(df.withColumn(self.partition_by, lit(overwrite_date))).parquet(
                staged_path
            )
            partition = f"{self.partition_by}={overwrite_date}"
            staging.replace(
                f"{self.path}/{partition}",
                next(iter(glob_paths(self.spark, staged_path, partition)), None),
            )
        return replace(self, path=staged_path).read()

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.selectExpr(*self.schema).write.option(
            "maxRecordsPerFile", self.rows_per_file
        )
        return writer.partitionBy(self.partition_by) if self.partition_by else writer


def stage_table(
    df: DataFrame,
    folder: str,
    name: str,
    staging: Staging,
    partition_by: Sequence[str] = (),
) -> None:
    """Stage ``df`` to overwrite the whole table ``name`` on commit."""
    df.write.partitionBy(*partition_by).parquet(staged_path := staging.path(name))
    staging.replace(f"{folder}/{name}", staged_path)


def publish(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table ``name`` with ``df`` and return the stored rows. A failure keeps the previous version."""
    with Staging(df.sparkSession, folder) as staging:
        stage_table(df, folder, name, staging, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(
        escape_glob(f"{folder}/{name}")
    )
