"""Incrementally join revenue to installs, allowing either side to arrive arbitrarily late.

The join state holds a copy of the installs and a buffer of unmatched revenue, both bucketed by install key. Each load
is aggregated per install and date to remove skew, then repartitioned to match the buckets. For large loads, only hot
keys are pre-aggregated, so the remaining rows are shuffled once. Shuffle volume therefore depends only on the current
load, whatever its size, and not on the amount of history.

Each install is stored once, as first delivered. Its buffered revenue is emitted at that point and never again, so
stored rows never need to be updated or marked as processed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from recoup.functions import alias_exprs
from recoup.functions.amounts import MONEY_TYPE, sum_money
from recoup.operators.joins import (
    KeySet,
    preaggregate_hot_keys,
    has_many_rows,
    build_key_set,
)
from recoup.operators.revenue import COHORT_AGE_SQL, daily_revenue
from recoup.runtime import materialize, run_concurrently
from recoup.sources.arrivals import PART_VERSION_SCHEMA, split_into_parts
from recoup.sources.batches import BatchTable
from recoup.sources.bucketed import BucketedTable, resolve_bucket_layout
from recoup.sources.schemas import INSTALLS

TOTALS_SCHEMA = {
    "revenue": MONEY_TYPE,
    "revenue_rows": "BIGINT",
    "last_loaded_at": "TIMESTAMP",
}
DAILY_TOTALS_SCHEMA = {
    "install_pk": "BIGINT",
    "date": "DATE",
    "arrived_in": "STRING",
    **TOTALS_SCHEMA,
}

TOTALS_AGGREGATIONS = {
    "revenue": sum_money("revenue"),
    "revenue_rows": "sum(revenue_rows)",
    "last_loaded_at": "max(last_loaded_at)",
}


class IncrementalInstallJoin:
    """A stateful join of revenue to installs that stores its state in ``folder`` and its output in ``matches``.

    A load is committed once its batch is written to ``matches``, which is the last step. A load that fails before then
    has no effect, even if other loads are applied before it is retried.
    """

    def __init__(self, folder: str, matches: BatchTable, buckets: int = 0) -> None:
        self.spark, self.matches = matches.spark, matches
        self._folder, self._buckets = folder, buckets
        self._parts_read = BucketedTable(
            self.spark, f"{folder}/parts_read", PART_VERSION_SCHEMA, 1, key="part"
        )

    def installs(self) -> DataFrame:
        """Return all committed installs, paid or not. Joins on ``install_pk`` do not shuffle them."""
        self._open()
        return self._installs.read(self.matches.applied()).drop("load")

    def waiting(self) -> DataFrame:
        """Return the buffered revenue whose install has not arrived, in ``DAILY_TOTALS_SCHEMA``."""
        self._open()
        return self._unreleased(
            self._early_revenue.read(self.matches.applied()).drop("load")
        )

    def apply(
        self,
        name: str,
        revenue: DataFrame,
        installs: DataFrame,
        is_wanted: Column,
        summarise: Callable[[DataFrame], DataFrame] = lambda matched: matched,
        is_whole_table: bool = False,
        sum_by: Sequence[str] = (),
    ) -> None:
        """Process one load of revenue rows and installs. Idempotent per load name.

        ``installs`` may contain duplicates of earlier installs. With ``is_whole_table``, only changed parts are ingested.
        ``summarise`` builds the batch for ``matches`` from the newly matched ``DAILY_TOTALS_SCHEMA`` rows that satisfy
        ``is_wanted``. Both can also reference the install columns and the cohort age, ``day``. With ``sum_by``,
        ``summarise`` receives only the ``TOTALS_SCHEMA`` measures grouped by those columns, and individual matches are
        never materialized.
        """
        if name in (committed_loads := self.matches.applied()):
            return
        self._open(0 if committed_loads or self._buckets else installs.count())
        self._installs.compact(committed_loads, lambda df: df.distinct())
        self._early_revenue.compact(committed_loads, self._unreleased)
        self._parts_read.compact(committed_loads, lambda df: df.distinct())

        self._parts_read.set_aside(name)
        incoming_installs = (
            self._changed_parts(name, installs, committed_loads)
            if is_whole_table
            else installs
        )
        late_matches, (totals, install_keys) = run_concurrently(
            self.spark,
            lambda: self._add_installs(
                name, incoming_installs, committed_loads
            ).selectExpr("*", COHORT_AGE_SQL),
            lambda: self._in_buckets(revenue, is_summed_later=bool(sum_by)),
        )
        visible_loads = {*committed_loads, name}
        known_installs = (
            self._installs.read(visible_loads, among=install_keys)
            if install_keys
            else self._installs.lookup(visible_loads)
        )
        joined = (
            totals.join(known_installs, "install_pk", "left")
            .withColumn("arrived_in", lit(name))
            .selectExpr("*", COHORT_AGE_SQL)
        )
        is_early = col("is_early")
        join_results = (
            joined.unionByName(late_matches)
            .selectExpr("*", "load IS NULL AS is_early")
            .filter(is_early | is_wanted)
        )
        join_results = materialize(
            _aggregate_join_outcomes(join_results, sum_by) if sum_by else join_results
        )
        self._early_revenue.write(name, join_results.filter(is_early))
        self.matches.apply(name, summarise(join_results.filter(~is_early)))

    def _open(self, initial_install_count: int = 0) -> None:
        """Open the bucketed state tables. Their location is not fixed until the first load."""
        bucketed_path, buckets = resolve_bucket_layout(
            self.spark, self._folder, self._buckets, initial_install_count
        )
        self._installs = BucketedTable(
            self.spark, f"{bucketed_path}/installs", INSTALLS, buckets
        )
        self._early_revenue = BucketedTable(
            self.spark, f"{bucketed_path}/early_revenue", DAILY_TOTALS_SCHEMA, buckets
        )

    def _in_buckets(
        self, revenue: DataFrame, is_summed_later: bool
    ) -> tuple[DataFrame, KeySet | None]:
        """Return a load's bucket-aligned totals per install and date, and its key set (``None`` for a large load).

        With ``is_summed_later``, a large load may keep multiple rows per install and date.
        """
        if not has_many_rows(revenue):
            totals = materialize(
                daily_revenue(
                    revenue, revenue_rows="count(*)", last_loaded_at="max(loaded_at)"
                )
            )
            return self._installs.aligned(totals), build_key_set(
                totals.select("install_pk")
            )

        def aggregate_daily(df: DataFrame) -> DataFrame:
            return df.groupBy("install_pk", "date").agg(
                *alias_exprs(**TOTALS_AGGREGATIONS)
            )

        valid_revenue = revenue.filter("install_pk IS NOT NULL AND date IS NOT NULL")
        row_measures = valid_revenue.selectExpr(
            "install_pk",
            "date",
            "revenue",
            "1L AS revenue_rows",
            "loaded_at AS last_loaded_at",
        )
        repartitioned = self._installs.aligned(
            preaggregate_hot_keys(
                row_measures, "install_pk", aggregate_daily, self._installs.buckets
            )
        )
        return (
            repartitioned if is_summed_later else aggregate_daily(repartitioned)
        ), None

    def _changed_parts(
        self, name: str, installs: DataFrame, committed_loads: set[str]
    ) -> DataFrame:
        parts = split_into_parts(installs, "install_pk", otherwise_by="install_date")
        self._parts_read.write(
            name,
            parts.versions.join(
                self._parts_read.read(committed_loads),
                list(PART_VERSION_SCHEMA),
                "anti",
            ),
        )
        return (
            parts.rows_in(self._parts_read.read([name]))
            if committed_loads
            else installs
        )

    def _add_installs(
        self, name: str, incoming_installs: DataFrame, committed_loads: set[str]
    ) -> DataFrame:
        """Store the new installs and return them joined to their buffered revenue."""
        install_keys = self._installs.write_unseen(
            name, incoming_installs, committed_loads
        )
        early_revenue = self._early_revenue.read(committed_loads, install_keys).drop(
            "load"
        )
        return early_revenue.join(self._installs.read([name]), "install_pk")

    def _unreleased(self, early_revenue: DataFrame) -> DataFrame:
        return early_revenue.join(self.installs(), "install_pk", "anti")


def _aggregate_join_outcomes(
    join_results: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Aggregate matched rows by ``group_columns`` and unmatched rows to ``DAILY_TOTALS_SCHEMA`` in a single pass."""
    early_keys = {
        name: f"IF(is_early, {name}, NULL)"
        for name in DAILY_TOTALS_SCHEMA
        if name not in (*TOTALS_SCHEMA, *group_columns)
    }
    return join_results.groupBy(
        "is_early", *alias_exprs(**early_keys), *group_columns
    ).agg(*alias_exprs(**TOTALS_AGGREGATIONS))
