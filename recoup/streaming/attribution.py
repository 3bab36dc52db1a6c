"""Streaming jobs for the attribution provider's feeds. Their state is one fixed-size row per key."""

from functools import cached_property

from pyspark.sql import DataFrame

from recoup.functions import alias_exprs
from recoup.functions.amounts import MONEY_TYPE, sum_money
from recoup.keys import BUY_KEYS
from recoup.operators.buys import with_payback_status
from recoup.operators.cohorts import recent_checkpoint_rows
from recoup.plans.restatements import SERIES_DAY_KEYS, latest_restatements
from recoup.plans.targets import GrowthModel
from recoup.sources.batches import KeyedTable
from recoup.sources.schemas import BUY_COLUMNS, RESTATEMENTS
from recoup.streaming.job import AggregateJob


class CurrentRestatements(AggregateJob):
    """Maintains the provider's latest restatement per series and age, despite duplicate or out-of-order records.

    A withdrawn restatement is deleted from the table but stays in the state as a tombstone, so an older restatement
    cannot reinsert its key.
    """

    feeds = ("attribution_restatements",)

    @property
    def table(self) -> KeyedTable:
        """The table of active restatements."""
        schema = {
            column: RESTATEMENTS[column]
            for column in (*SERIES_DAY_KEYS, *RESTATEMENTS)
            if column != "withdrawn"
        }
        return KeyedTable(
            self.spark, f"{self.folder}/corrections", schema, SERIES_DAY_KEYS
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Keep the latest restatement per key and flag withdrawals as deletes."""
        return latest_restatements(stream_df).withColumnRenamed("withdrawn", "deleted")


class PaybackAlerts(AggregateJob):
    """Maintains an alert for each buy that is behind its payback target."""

    feeds = ("attribution",)

    @property
    def table(self) -> KeyedTable:
        """The table of open alerts."""
        checkpoint_columns = {
            "latest_day": "INT",
            "cost": MONEY_TYPE,
            "latest_revenue": MONEY_TYPE,
        }
        schema = {
            **BUY_COLUMNS,
            **checkpoint_columns,
            "predicted_revenue": "DOUBLE",
            "target_revenue": "DOUBLE",
        }
        return KeyedTable(self.spark, f"{self.folder}/alerts", schema, BUY_KEYS)

    @cached_property
    def growth(self) -> DataFrame:
        """Growth targets by season, fitted once on the static tables."""
        return (
            GrowthModel.learn(self.spark, self.static, self.settings)
            .keep("targets")
            .by_season()
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Return each buy's totals at its latest checkpoint. All checkpoints are summed, as any may be the latest."""

        def sum_at_latest_day(column: str) -> str:
            when_clauses = (
                f"WHEN {day:d} THEN {sum_money(f'IF(day = {day:d}, {column}, NULL)')}"
                for day in checkpoint_days
            )
            return f"CASE max(day) {' '.join(when_clauses)} END"

        checkpoint_days = self.settings.checkpoints
        grouped_by_buy = recent_checkpoint_rows(
            stream_df, self.static["country_tier"], self.settings
        ).groupBy(*BUY_KEYS)
        return grouped_by_buy.agg(
            *alias_exprs(
                latest_day="max(day)",
                cost=sum_at_latest_day("cost"),
                latest_revenue=sum_at_latest_day("revenue"),
            )
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Return alert upserts for the changed buys that are behind target, and deletes for the other changed buys."""
        return with_payback_status(batch_df, self.growth, self.settings).selectExpr(
            "*", "status != 'behind' AS deleted"
        )
