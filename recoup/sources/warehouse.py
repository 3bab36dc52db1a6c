"""A storage-independent interface to the source tables."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from recoup.functions import alias_exprs
from recoup.operators.revenue import install_revenue
from recoup.runtime import run_concurrently
from recoup.sources.schemas import SOURCE_TABLES, conform_to_schema, empty_frame


class Warehouse:
    """Provides the source tables by name. Each is opened lazily and validated against its declared schema.

    Set ``is_conformed`` if ``read_table`` validates the schema itself, as it does for a ``Layout``.
    """

    def __init__(
        self,
        spark: SparkSession,
        read_table: Callable[[str], DataFrame],
        is_conformed: bool = False,
    ) -> None:
        self.spark = spark
        self._read = (
            read_table
            if is_conformed
            else lambda name: _conform_source_table(name, read_table(name))
        )
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._read(name)
        return self._opened[name]

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Warehouse:
        """Open the tables stored as ``<source>/<table>.parquet``. An existing warehouse is returned unchanged."""
        if isinstance(source, Warehouse):
            return source
        return cls(
            spark,
            lambda name: spark.read.parquet(f"{os.fspath(source)}/{name}.parquet"),
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Warehouse:
        """Create a warehouse from a database in the Spark catalog."""
        return cls(spark, lambda name: spark.table(f"{database}.{name}"))

    @classmethod
    def from_frames(cls, spark: SparkSession, **tables: DataFrame) -> Warehouse:
        """Create a warehouse from DataFrames. Omitted tables are empty."""
        return cls(
            spark, lambda name: empty_frame(spark, SOURCE_TABLES[name])
        ).replacing(**tables)

    def checked(self, *names: str) -> Warehouse:
        """Eagerly open the named tables in parallel to fail fast on a schema mismatch."""
        run_concurrently(
            self.spark,
            *(
                partial(self.__getitem__, name)
                for name in names
                if name not in self._opened
            ),
        )
        return self

    def reopened(self) -> Warehouse:
        """Return a copy that refreshes its file listings to pick up newly added files."""
        return Warehouse(self.spark, self._read, is_conformed=True)

    def replacing(self, **overrides: DataFrame) -> Warehouse:
        """Return a copy with some tables overridden, for example by corrected or cleaned versions."""
        if unknown_tables := sorted(overrides.keys() - SOURCE_TABLES.keys()):
            raise ValueError(f"unknown tables: {unknown_tables}")
        return Warehouse(
            self.spark,
            lambda name: (
                _conform_source_table(name, overrides[name])
                if name in overrides
                else self[name]
            ),
            is_conformed=True,
        )

    def revenue_of(
        self,
        installs: DataFrame,
        rows: str = "true",
        country_tier: DataFrame | None = None,
        **derived_columns: str,
    ) -> DataFrame:
        """Run ``install_revenue`` on a subset of the installs, filtering revenue by the SQL predicate ``rows``.

        ``derived_columns`` are computed on the revenue side before the join, so their inputs need not be shuffled.
        """
        return install_revenue(
            installs,
            self["user_revenue"]
            .filter(rows)
            .select("*", *alias_exprs(**derived_columns)),
            country_tier,
        )

    def query(self, text: str, **parameters: object) -> DataFrame:
        """Run a stored Spark SQL query that references tables as ``{attribution}`` and parameters as ``:name``.

        Parameters are bound as values and never interpolated into the SQL text.
        """
        tables = {name: self[name] for name in SOURCE_TABLES if f"{{{name}}}" in text}
        return self.spark.sql(text, args=parameters, **tables)


def _conform_source_table(name: str, df: DataFrame) -> DataFrame:
    return conform_to_schema(df, SOURCE_TABLES[name], name)


# The input accepted by every query: a folder of Parquet tables or an open warehouse.
Source = str | os.PathLike | Warehouse
