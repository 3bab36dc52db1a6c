"""Streaming jobs that track revenue per install.

Each batch is pre-aggregated by install and date before any shuffle on install alone, so a placeholder ID with a large
share of the rows cannot skew a single task. Per-install state is bucketed by install, so it is never shuffled,
whatever the batch size. Its files are also sorted by install, so a small batch can skip the Parquet pages in the wide
gaps between its install IDs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from recoup.functions import alias_exprs
from recoup.functions.amounts import MONEY_TYPE, cast_money, sum_money
from recoup.functions.dates import cohort_age, sql_int_list
from recoup.functions.windows import ordered_window
from recoup.operators.joins import build_key_set
from recoup.operators.revenue import daily_revenue
from recoup.operators.scope import is_paid
from recoup.plans.install_join import IncrementalInstallJoin
from recoup.sources.batches import BatchTable, KeyedTable
from recoup.sources.bucketed import BucketedTable, resolve_bucket_layout
from recoup.sources.schemas import INSTALLS
from recoup.streaming.job import StreamJob

INSTALL_DAY_SCHEMA = {"install_pk": "BIGINT", "date": "DATE", "revenue": MONEY_TYPE}
FIRST_WEEK_DAYS = (1, 3, 7)


class FirstWeekRevenue(StreamJob):
    """Joins the install and revenue feeds to compute first-week revenue per paid install.

    Either side can arrive first, with unbounded delay, so a stream-stream join would have to keep every revenue row in
    state indefinitely. Instead, revenue is buffered in a table only until its install arrives, which happens once.
    """

    feeds = ("installs", "user_revenue")

    @property
    def join(self) -> IncrementalInstallJoin:
        """The join state: installs, unmatched revenue, and first-week revenue matched to paid installs."""
        schema = {**INSTALLS, **INSTALL_DAY_SCHEMA, "revenue_rows": "BIGINT"}
        matches_table = BatchTable(
            self.spark, f"{self.folder}/matches", schema, condense=lambda df: df
        )
        return IncrementalInstallJoin(self.folder, matches_table, self.settings.buckets)

    def prepare(self, installs_df: DataFrame, revenue_df: DataFrame) -> DataFrame:
        """Union both feeds into one stream so that they share a streaming checkpoint."""
        tagged_installs_df = installs_df.selectExpr("*", "true AS is_install")
        return tagged_installs_df.unionByName(
            revenue_df.selectExpr("*", "false AS is_install"), allowMissingColumns=True
        )

    def apply(self, name: str, batch_df: DataFrame) -> None:
        """Write the new matches produced by the batch's installs and revenue."""
        match_condition = is_paid(self.settings) & col("day").between(
            0, FIRST_WEEK_DAYS[-1]
        )
        self.join.apply(
            name,
            batch_df.filter("NOT is_install"),
            batch_df.filter("is_install").select(*INSTALLS),
            match_condition,
        )

    def read(self) -> DataFrame:
        """Return one row per paid install that has first-week revenue so far."""
        cumulative_revenue = {
            f"revenue_{day}": sum_money("revenue", f"{cohort_age()} <= {day}")
            for day in FIRST_WEEK_DAYS
        }
        grouped_by_install = self.join.matches.read().groupBy(
            "install_pk", "install_date", "app_name", "source"
        )
        return grouped_by_install.agg(
            *alias_exprs(revenue_rows="sum(revenue_rows)", **cumulative_revenue)
        )


class ValueMilestones(StreamJob):
    """Tracks the date on which each install's lifetime value first reached each milestone.

    Late-arriving data can shift or invalidate a milestone, so daily totals are stored in a ledger from which every
    install in a batch is recomputed.
    """

    feeds = ("user_revenue",)
    milestones = (1, 5, 20)

    @property
    def ledger(self) -> BucketedTable:
        """Revenue per install and date, stored by batch. A batch is committed once it has been applied to ``table``."""
        folder, num_buckets = resolve_bucket_layout(
            self.spark, self.folder, self.settings.buckets
        )
        return BucketedTable(
            self.spark, f"{folder}/ledger", INSTALL_DAY_SCHEMA, num_buckets
        )

    @property
    def table(self) -> KeyedTable:
        """The table of reached milestones."""
        schema = {
            "install_pk": "BIGINT",
            "milestone": "INT",
            "reached_date": "DATE",
            "revenue_to_date": MONEY_TYPE,
        }
        key_columns = ("install_pk", "milestone")
        return KeyedTable(
            self.spark,
            f"{self.folder}/milestones",
            schema,
            key_columns,
            sorted_by="install_pk",
        )

    def apply(self, name: str, batch_df: DataFrame) -> None:
        """Write the batch to the ledger, then upsert changed milestones and delete those no longer reached."""
        if name in (applied_batches := self.table.applied()):
            return
        ledger = self.ledger
        ledger.compact(applied_batches, daily_revenue)
        ledger.write(name, daily_revenue(batch_df))
        entries_df = ledger.read(
            {*applied_batches, name},
            among=build_key_set(ledger.read([name]).select("install_pk")),
        )
        self.table.apply(
            name, self._changes(entries_df.withColumn("is_new", col("load") == name))
        )

    def read(self) -> DataFrame:
        """Return one row per install and reached milestone."""
        return self.table.read()

    def _changes(self, entries_df: DataFrame) -> DataFrame:
        """Diff the milestones computed with and without the new ledger entries, which avoids reading stored ones."""
        running_window = ordered_window(
            ["install_pk"], "date", "RANGE UNBOUNDED PRECEDING"
        )
        running_totals = alias_exprs(
            now=cast_money(f"sum(revenue) {running_window}"),
            before=cast_money(f"sum(IF(is_new, 0, revenue)) {running_window}"),
        )

        def first_at_milestone(total_column: str, value_column: str) -> str:
            return f"min_by({value_column}, date) FILTER (WHERE {total_column} >= milestone)"

        milestone_aggs = alias_exprs(
            reached_date=first_at_milestone("now", "date"),
            revenue_to_date=first_at_milestone("now", "now"),
        )
        return (
            entries_df.select("install_pk", "date", *running_totals)
            .filter(f"greatest(now, before) >= {min(self.milestones):d}")
            .selectExpr(
                "*", f"explode(array({sql_int_list(self.milestones)})) AS milestone"
            )
            .groupBy("install_pk", "milestone")
            .agg(
                *milestone_aggs,
                *alias_exprs(
                    earlier_date=first_at_milestone("before", "date"),
                    earlier_revenue=first_at_milestone("before", "before"),
                ),
            )
            .filter(
                "NOT (reached_date <=> earlier_date AND revenue_to_date <=> earlier_revenue)"
            )
            .selectExpr("*", "reached_date IS NULL AS deleted")
        )
