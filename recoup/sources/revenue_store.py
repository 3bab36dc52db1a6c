"""Co-bucketed storage for installs and user revenue, so that joining their full history shuffles neither table.

Each row is shuffled once, when its load is added. Any query on install revenue can then use a bucketed join,
regardless of settings. Pre-aggregated cohort sums are cheaper still, but are only valid for one set of settings.

A hot key, such as a catch-all install id that accounts for a large share of a load, would skew its bucket. Rows with
hot or null keys are instead stored in unbucketed ("spread") files and matched to installs with a broadcast join.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recoup.functions import alias_exprs
from recoup.operators.joins import KeySet, estimate_salt_buckets, build_key_set
from recoup.operators.lookups import with_tier
from recoup.operators.revenue import COHORT_AGE_SQL, join_bucketed
from recoup.runtime import run_concurrently
from recoup.sources.bucketed import (
    LOAD_PARTITION_PREFIX,
    BucketedTable,
    resolve_bucket_layout,
)
from recoup.sources.files import glob_paths, escape_glob
from recoup.sources.schemas import INSTALLS, USER_REVENUE, to_ddl
from recoup.sources.tables import publish
from recoup.sources.warehouse import Warehouse


class RevenueStore:
    """Stores ``installs`` and ``user_revenue`` under ``folder``. Concurrent writers are not supported.

    A load's directory of unbucketed rows is its commit marker, so it is published last, even when empty. A load that
    is interrupted before then is invisible to readers and can be retried.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 0) -> None:
        self.spark = spark
        self.folder = folder
        self._buckets = buckets
        self._spread = f"{folder}/spread_revenue"

    def loads(self) -> set[str]:
        """Return the names of the committed loads."""
        return {
            path.rpartition(LOAD_PARTITION_PREFIX)[2]
            for path in glob_paths(
                self.spark, self._spread, f"{LOAD_PARTITION_PREFIX}*"
            )
        }

    def add(self, name: str, revenue: DataFrame, installs: DataFrame) -> None:
        """Write a load unless its name is already committed. Revenue may arrive before its install, or without one.

        All revenue rows are kept, including duplicates. ``installs`` are deduplicated, keeping the first delivery.
        """
        if name in (committed_loads := self.loads()):
            return
        installs_table, revenue_table = self._tables()
        installs_table.compact(committed_loads, lambda rows: rows.distinct())
        revenue_table.compact(committed_loads, revenue_table.aligned)

        hot_keys = [
            key
            for key in estimate_salt_buckets(revenue, "install_pk")
            if key is not None
        ]
        is_hot_or_null = col("install_pk").isNull() | col("install_pk").isin(hot_keys)
        run_concurrently(
            self.spark,
            lambda: installs_table.write_unseen(name, installs, committed_loads),
            lambda: revenue_table.write(name, revenue.filter(~is_hot_or_null)),
        )
        publish(
            revenue.filter(is_hot_or_null).select(*USER_REVENUE),
            self._spread,
            f"{LOAD_PARTITION_PREFIX}{name}",
        )

    def beside(self, fallback: Warehouse) -> Warehouse:
        """Return a warehouse over the currently committed loads that reads all other tables from ``fallback``.

        Call this again after adding a load, since compaction may replace the files that the returned warehouse reads.
        """
        if not (loads := self.loads()):
            raise ValueError(f"no load is stored in {self.folder}")
        installs, bucketed = (
            table.read(loads).drop("load") for table in self._tables()
        )
        paths = (
            escape_glob(f"{self._spread}/{LOAD_PARTITION_PREFIX}{name}")
            for name in sorted(loads)
        )
        return _BucketedWarehouse(
            fallback,
            installs,
            bucketed,
            self.spark.read.schema(to_ddl(USER_REVENUE)).parquet(*paths),
        )

    def _tables(self) -> tuple[BucketedTable, BucketedTable]:
        folder, buckets = resolve_bucket_layout(self.spark, self.folder, self._buckets)
        return (
            BucketedTable(self.spark, f"{folder}/installs", INSTALLS, buckets),
            BucketedTable(self.spark, f"{folder}/user_revenue", USER_REVENUE, buckets),
        )


class _BucketedWarehouse(Warehouse):
    """A warehouse that uses bucketed joins. Calling ``replacing`` returns a regular warehouse with regular joins."""

    def __init__(
        self,
        fallback: Warehouse,
        installs: DataFrame,
        bucketed: DataFrame,
        spread: DataFrame,
    ) -> None:
        overrides = {"installs": installs, "user_revenue": bucketed.unionByName(spread)}
        super().__init__(
            fallback.spark,
            lambda name: overrides[name] if name in overrides else fallback[name],
            is_conformed=True,
        )
        self._bucketed, self._spread = bucketed, spread

    def revenue_of(
        self,
        installs: DataFrame,
        rows: str = "true",
        country_tier: DataFrame | None = None,
        **derived: str,
    ) -> DataFrame:
        bucketed, spread = (
            df.filter(rows).select("*", *alias_exprs(**derived))
            for df in (self._bucketed, self._spread)
        )
        joined_df = join_bucketed(bucketed, spread, self._spread_keys, installs)
        return (
            joined_df if country_tier is None else with_tier(joined_df, country_tier)
        ).selectExpr("*", COHORT_AGE_SQL)

    @cached_property
    def _spread_keys(self) -> KeySet:
        return build_key_set(self._spread.select("install_pk"))
