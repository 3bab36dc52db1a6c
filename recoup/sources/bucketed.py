"""Bucketed storage for tables that grow with the install count, so that joining a load to them shuffles only the load.

Each is a regular Parquet table, bucketed and sorted by its key and partitioned by load. Spark reads the bucketing
metadata from the catalog, so each table is registered as an external table on first use.

A table does not track which loads are committed. The owning job does, and passes in the loads to read. The partition
of an interrupted load is therefore never read, and is moved out of the table when that load is retried.
"""

import hashlib
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from recoup.operators.joins import (
    KeySet,
    build_key_set,
    filter_by_keys,
    min_tasks_for_rows,
)
from recoup.runtime import materialize
from recoup.sources.batches import BATCH_NAME_PATTERN
from recoup.sources.files import FileSystem, glob_paths, escape_glob
from recoup.sources.schemas import Schema, to_ddl, empty_frame, quote_identifier
from recoup.sources.staging import Staging, settle

LOAD_PARTITION_PREFIX = "load="

# Partition count at which small partitions are compacted.
MERGE_AT = 20

# Keep using a shuffled hash join until buckets exceed this multiple of a new job's target bucket size.
HASHED_GROWTH_FACTOR = 2

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table with a fixed number of ``buckets``. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    schema: Schema
    buckets: int
    key: str = "install_pk"

    def read(self, loads: Collection[str], among: KeySet | None = None) -> DataFrame:
        """Read the given loads, optionally filtered by ``among``. The ``load`` column is each row's current partition.

        Bucketing is preserved for downstream joins and aggregations by key. A small key set enables Parquet page
        skipping. A large one is repartitioned to match the buckets and hash joined, which avoids sorting stored rows.
        """
        if not (existing_loads := self._present(loads)):
            return empty_frame(self.spark, {**self.schema, "load": "STRING"})
        partition_specs = " ".join(
            f"PARTITION (load = '{load}')" for load in existing_loads
        )
        self.spark.sql(f"ALTER TABLE {self._name} ADD IF NOT EXISTS {partition_specs}")
        if among and not among.is_few:
            among = among._replace(
                values=self.aligned(among.values).hint("shuffle_hash")
            )
        return filter_by_keys(
            self.spark.table(self._name).filter(col("load").isin(existing_loads)), among
        )

    def lookup(self, loads: Collection[str]) -> DataFrame:
        """Read the given loads, with a shuffled hash join hint if a bucket fits in a task's memory."""
        df = self.read(loads)
        return (
            df.hint("shuffle_hash")
            if min_tasks_for_rows(df.count()) <= HASHED_GROWTH_FACTOR * self.buckets
            else df
        )

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the buckets, so that Spark does not shuffle the stored side of a join."""
        return df.repartition(self.buckets, self.key)

    def write(self, load: str, df: DataFrame) -> None:
        """Write an uncommitted load with one file per bucket, replacing any previous attempt."""
        if not BATCH_NAME_PATTERN.fullmatch(load):
            raise ValueError(
                f"a load's name may hold only letters, digits, '_', '.' and '-': {load!r}"
            )
        self.set_aside(load)
        self._insert(load, self.aligned(df))

    def write_unseen(
        self, load: str, df: DataFrame, committed_loads: Collection[str]
    ) -> KeySet | None:
        """Write one row per non-null key that is not in ``committed_loads``. Return the keys looked up there, if any."""
        non_null_df = df.select(*self.schema).dropna(subset=self.key)
        deduped_df = self.aligned(non_null_df).dropDuplicates([self.key])
        keys = None
        if committed_loads:
            keys = build_key_set(
                (deduped_df := materialize(deduped_df)).select(self.key)
            )
        self.write(
            load,
            self.aligned(deduped_df).join(
                self.read(committed_loads, keys), self.key, "anti"
            ),
        )
        return keys

    def set_aside(self, load: str) -> None:
        """Move any output from a previous attempt at ``load`` out of the table."""
        if self._present([load]):
            with Staging(self.spark, self.path) as staging:
                staging.replace(self._partition(load), None)

    def compact(
        self,
        committed_loads: Collection[str],
        combine_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Compact the small partitions of ``committed_loads``. Afterwards, these loads must always be read together.

        Partitions are merged only if each at least doubles in size, so a row is rewritten a logarithmic number of
        times. No shuffle is needed if ``combine_fn`` groups by key. Call this at the start of every load, since it also
        recovers from an interrupted compaction. Previously read DataFrames may reference files that have moved.
        """
        settle(self.spark, self.path, [self.path])
        if len(existing_loads := self._present(committed_loads)) < MERGE_AT:
            return
        sizes = {
            load: self._files.size(self._partition(load)) for load in existing_loads
        }
        small_loads = sorted(sizes, key=sizes.get)
        while small_loads and sizes[small_loads[-1]] > sum(
            map(sizes.get, small_loads[:-1])
        ):
            small_loads.pop()
        if len(small_loads) > 1:
            self._insert(
                temp_load := f"merging-{uuid.uuid4().hex}",
                combine_fn(self.read(small_loads).drop("load")),
            )
            with Staging(self.spark, self.path) as staging:
                for load in small_loads:
                    staging.replace(self._partition(load), None)
                if self._present([temp_load]):
                    staging.replace(
                        self._partition(small_loads[-1]), self._partition(temp_load)
                    )

    def copy(self, loads: Collection[str], path: str, num_buckets: int) -> None:
        """Copy the given loads to table files at ``path``. ``num_buckets`` must be a multiple of the current count."""
        target = replace(self, path=path, buckets=num_buckets)
        try:
            self.read(loads).write.insertInto(target._name)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {target._name}")

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.path)

    @cached_property
    def _name(self) -> str:
        location = self._files.qualified(self.path)
        digest = hashlib.sha256(location.encode()).hexdigest()[:16]
        name = (
            f"{quote_identifier(self.spark.catalog.currentDatabase())}.recoup_{digest}"
        )
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {name} ({to_ddl(self.schema)}, load STRING) USING parquet PARTITIONED BY (load)
                CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets:d} BUCKETS LOCATION :location""",
            args={"location": location},
        )
        return name

    def _partition(self, load: str) -> str:
        return f"{self.path}/{LOAD_PARTITION_PREFIX}{load}"

    def _present(self, loads: Collection[str]) -> list[str]:
        stored_loads = (
            name.removeprefix(LOAD_PARTITION_PREFIX)
            for name in self._files.names(self.path)
        )
        return [load for load in stored_loads if load in loads]

    def _insert(self, load: str, df: DataFrame) -> None:
        df.select(*self.schema, lit(load)).write.insertInto(self._name)


def resolve_bucket_layout(
    spark: SparkSession, folder: str, num_buckets: int = 0, num_installs: int = 0
) -> tuple[str, int]:
    """Return the directory and bucket count of a job's tables that are bucketed by install.

    A new job uses ``num_buckets``. If that is 0, it uses the session's shuffle partition count, or more if the initial
    ``num_installs`` would not fit in that many tasks. Once data is written, only ``split_buckets`` changes the count.
    """
    if existing_paths := glob_paths(spark, folder, "buckets-*"):
        num_buckets = max(int(path.rpartition("-")[2]) for path in existing_paths)
    num_buckets = num_buckets or min(
        max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            min_tasks_for_rows(num_installs),
        ),
        MAX_BUCKETS,
    )
    return f"{folder}/buckets-{num_buckets}", num_buckets


def split_buckets(spark: SparkSession, folder: str, factor: int) -> str:
    """Multiply a job's bucket count by ``factor`` when its buckets have grown too large. Return the old directory.

    Each bucket maps to only ``factor`` new buckets, so the tables are copied without a shuffle. All copies are
    published in a single rename, and the job's state is unchanged until then. The job must not run concurrently.
    """
    old_dir, num_buckets = resolve_bucket_layout(spark, folder)
    if not num_buckets < num_buckets * factor <= MAX_BUCKETS:
        raise ValueError(f"{num_buckets} buckets cannot be split {factor} ways")
    table_names = FileSystem(spark, folder).names(old_dir)
    for name in table_names:
        settle(spark, f"{old_dir}/{name}", [f"{old_dir}/{name}"])
    if not (
        partitions_by_table := {
            name: paths
            for name in table_names
            if (
                paths := glob_paths(
                    spark, f"{old_dir}/{name}", f"{LOAD_PARTITION_PREFIX}*"
                )
            )
        }
    ):
        raise ValueError(f"{folder} holds no bucketed tables")
    with Staging(spark, folder) as staging:
        for name, partitions in partitions_by_table.items():
            schema = dict(spark.read.parquet(escape_glob(partitions[0])).dtypes)
            table = BucketedTable(spark, f"{old_dir}/{name}", schema, num_buckets)
            loads = [path.rpartition(LOAD_PARTITION_PREFIX)[2] for path in partitions]
            table.copy(loads, staging.path(f"tables/{name}"), num_buckets * factor)
        staging.replace(
            f"{folder}/buckets-{num_buckets * factor}", staging.path("tables")
        )
    return old_dir
