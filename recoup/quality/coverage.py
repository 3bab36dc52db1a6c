"""Checks for spend that the report omits, double-counts, or scores using figures that have since been restated."""

from pyspark.sql import DataFrame, SparkSession

from recoup.functions import alias_exprs
from recoup.functions.amounts import sum_money
from recoup.functions.windows import ordered_window
from recoup.keys import BUY_KEYS, CAMPAIGN_COHORT_KEYS
from recoup.operators.buys import latest_actuals, with_payback_status
from recoup.operators.cohorts import buy_actuals
from recoup.plans.extracts import campaign_checkpoint_actuals
from recoup.plans.report import matched_cohorts
from recoup.plans.restatements import apply_restatements
from recoup.plans.targets import GrowthModel
from recoup.settings import DEFAULT_SETTINGS, Settings
from recoup.sources.warehouse import Source, Warehouse


def report_coverage_gaps(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the campaign cohorts missing from the report, with their spend and the reason for exclusion."""
    reason = """
        CASE WHEN tier IS NULL THEN 'no_tier'
             WHEN growth IS NULL THEN 'no_season_week'
             WHEN growth[latest_day] IS NULL THEN 'no_growth' END"""
    return (
        matched_cohorts(spark, source, settings, how="left")
        .selectExpr(
            *CAMPAIGN_COHORT_KEYS, "season_week", "latest_day", f"{reason} AS reason"
        )
        .filter("reason IS NOT NULL")
    )


def split_campaign_cohorts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return buys that the report scores more than once because their cost, installs or labels vary between rows."""
    # Ranking the variants gives all three distinct counts in a single shuffle.
    ranked_variants = (
        campaign_checkpoint_actuals(spark, source, settings)
        .selectExpr(
            *CAMPAIGN_COHORT_KEYS,
            f"dense_rank() {ordered_window(BUY_KEYS, 'campaign_type, network_group')} AS label_variant",
            f"dense_rank() {ordered_window(BUY_KEYS, 'cost, installs')} AS amount_variant",
        )
        .distinct()
    )
    measures = alias_exprs(
        variants="count(*)",
        label_variants="bigint(max(label_variant))",
        amount_variants="bigint(max(amount_variant))",
        reported_cost=sum_money("cost"),
        largest_cost="max(cost)",
    )
    return ranked_variants.groupBy(*BUY_KEYS).agg(*measures).filter("variants > 1")


def restatement_impact(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return buys whose cost, revenue or payback status would change under the provider's pending restatements.

    Growth is held constant to isolate the effect of each buy's own restatements. Added buys have null
    ``*_before`` columns, and deleted buys have null ``*_after`` columns.
    """
    tables = Warehouse.open(spark, source)
    growth = GrowthModel.learn(spark, tables, settings).by_season()

    def tag_actuals(attribution: DataFrame, version: str) -> DataFrame:
        latest = latest_actuals(
            buy_actuals(attribution, tables["country_tier"], settings)
        )
        return latest.selectExpr("*", f"'{version}' AS moment")

    restated_df = apply_restatements(
        tables["attribution"], tables["attribution_restatements"]
    )
    combined_df = tag_actuals(tables["attribution"], "before").unionByName(
        tag_actuals(restated_df, "after")
    )
    diff_columns = ("cost", "latest_revenue", "status")
    pivot_exprs = {
        f"{c}_{v}": f"max({c}) FILTER (WHERE moment = '{v}')"
        for c in diff_columns
        for v in ("before", "after")
    }
    return (
        with_payback_status(combined_df, growth, settings)
        .groupBy(*BUY_KEYS)
        .agg(*alias_exprs(**pivot_exprs))
        .filter(
            " OR ".join(
                f"NOT {column}_before <=> {column}_after" for column in diff_columns
            )
        )
    )
