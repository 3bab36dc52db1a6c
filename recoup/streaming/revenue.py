"""Streaming jobs that ingest, monitor and aggregate the revenue feed by cohort."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import window

from recoup.functions import alias_exprs
from recoup.functions.amounts import MONEY_TYPE, sum_money, total
from recoup.functions.bits import bitmap_bit_mask, bitmap_word_index
from recoup.functions.dates import date_literal, month_start, utc_date
from recoup.operators.joins import (
    preaggregate_hot_keys,
    null_safe_join,
    min_tasks_for_rows,
)
from recoup.plans.incremental import cohort_revenue_table, merge_cohort_revenue
from recoup.sources.batches import KeyedTable
from recoup.sources.schemas import USER_REVENUE
from recoup.sources.tables import ParquetTable
from recoup.streaming.job import AggregateJob, StreamJob


class CohortRevenue(StreamJob):
    """Maintains revenue per daily cohort and age, so that curves need no full recomputation.

    Each batch is merged like an incremental load. It picks up the install files added since the previous batch and
    retries unmatched revenue for those installs only. Country tiers are looked up as of processing time.
    """

    feeds = ("user_revenue",)

    @property
    def table(self) -> KeyedTable:
        """The table of revenue aggregates, keyed by cohort and age."""
        return cohort_revenue_table(self.spark, self.folder)

    def apply(self, name: str, batch_df: DataFrame) -> None:
        """Merge the batch into the affected aggregates."""
        merge_cohort_revenue(self.table, name, batch_df, self.static, self.settings)

    def read(self) -> DataFrame:
        """Return one row per cohort and age that has received a revenue row."""
        return self.table.read()


class RevenueLanding(StreamJob):
    """Ingests the revenue feed into a landing table, deduplicating redelivered rows.

    Duplicates have the same ``loaded_at``, so a batch is compared only with stored rows from its own load dates.
    Replays are idempotent because their rows are already stored.
    """

    feeds = ("user_revenue",)

    @property
    def table(self) -> ParquetTable:
        """The landing table, partitioned by month and sorted so that a load date filter skips most of a partition."""
        schema = {**USER_REVENUE, "load_date": "DATE", "load_month": "DATE"}
        return ParquetTable(
            self.spark, f"{self.folder}/user_revenue", schema, partition_by="load_month"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Add the load date and month columns used for data skipping and partition pruning."""
        load_date = utc_date("loaded_at")
        return stream_df.select(
            "*", *alias_exprs(load_date=load_date, load_month=month_start(load_date))
        )

    def apply(self, name: str, batch_df: DataFrame) -> None:
        """Append the batch's distinct rows that are not already stored.

        A single shuffle co-locates each row with its duplicates, new or stored. It range-partitions by load time so
        that rows loaded together stay together, which preserves their compression ratio.
        """
        counts_by_date = dict(batch_df.groupBy("load_date").count().collect())
        if not counts_by_date:
            return
        load_months = {day.replace(day=1) for day in counts_by_date}
        existing_df = self.table.read()
        for column, values in (
            ("load_month", load_months),
            ("load_date", counts_by_date),
        ):
            existing_df = existing_df.filter(
                f"{column} IN ({', '.join(map(date_literal, sorted(values)))})"
            )
        num_partitions = max(
            min_tasks_for_rows(sum(counts_by_date.values()) + existing_df.count()),
            batch_df.rdd.getNumPartitions(),
        )
        incoming_df = preaggregate_hot_keys(
            batch_df,
            f"xxhash64({', '.join(USER_REVENUE)})",
            lambda hot_df: hot_df.distinct(),
            num_partitions,
        )
        new_df = (
            incoming_df.selectExpr(*USER_REVENUE, "false AS is_stored")
            .unionByName(existing_df.selectExpr(*USER_REVENUE, "true AS is_stored"))
            .repartitionByRange(
                num_partitions, "loaded_at", "install_pk", "date", "revenue"
            )
            .groupBy(*USER_REVENUE)
            .agg(*alias_exprs(is_stored="any(is_stored)"))
            .filter("NOT is_stored")
        )
        self.table.append(
            self.prepare(new_df).sortWithinPartitions("load_month", "loaded_at")
        )

    def read(self) -> DataFrame:
        """Return the deduplicated revenue rows."""
        return self.table.read().selectExpr(*USER_REVENUE)

    def daily_summary(self) -> DataFrame:
        """Return the row count, distinct install count and total revenue per date.

        The distinct count is exact and uses bitmaps, so up to 64 installs share one row in the shuffle.
        """
        revenue_df = self.read()
        totals_df = revenue_df.groupBy("date").agg(
            *alias_exprs(revenue_rows="count(*)", revenue=sum_money("revenue"))
        )
        grouped_by_word = revenue_df.groupBy(
            "date", *alias_exprs(word=bitmap_word_index("install_pk"))
        )
        bitmaps_df = grouped_by_word.agg(
            *alias_exprs(bits=f"bit_or({bitmap_bit_mask('install_pk')})")
        )
        install_counts_df = bitmaps_df.groupBy("date").agg(
            *alias_exprs(installs=total("bit_count(bits)"))
        )
        return null_safe_join(totals_df, install_counts_df, ["date"]).select(
            "date", "revenue_rows", "installs", "revenue"
        )


class LoadMonitor(AggregateJob):
    """Tracks revenue feed volume, late rows and invalid rows in 24-hour windows that slide every six hours."""

    feeds = ("user_revenue",)

    @property
    def table(self) -> KeyedTable:
        """The table of metrics, keyed by window start."""
        count_columns = dict.fromkeys(
            ("revenue_rows", "late_rows", "broken_rows"), "BIGINT"
        )
        schema = {"window_start": "TIMESTAMP", **count_columns, "revenue": MONEY_TYPE}
        return KeyedTable(
            self.spark, f"{self.folder}/load_windows", schema, ["window_start"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate metrics per window. The state grows by only four rows a day, so windows are never evicted."""
        metrics = {
            "revenue_rows": "count(*)",
            "late_rows": f"count_if(datediff({utc_date('loaded_at')}, date) > 1)",
            "broken_rows": "count_if(install_pk IS NULL OR date IS NULL OR revenue IS NULL)",
            "revenue": sum_money("revenue"),
        }
        windowed_df = stream_df.groupBy(window("loaded_at", "24 hours", "6 hours")).agg(
            *alias_exprs(**metrics)
        )
        return windowed_df.selectExpr("window.start AS window_start", *metrics)
