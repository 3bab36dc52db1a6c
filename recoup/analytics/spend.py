"""Campaign spend and revenue metrics based on actuals only, without forecasts."""

from pyspark.sql import DataFrame, SparkSession

from recoup.functions import alias_exprs
from recoup.functions.amounts import (
    add_amounts,
    cast_money,
    sum_money,
    positive_or_null,
    safe_divide,
    total,
)
from recoup.functions.dates import is_observed
from recoup.functions.windows import cumulative_window, trailing_days_window
from recoup.keys import CAMPAIGN_KEYS, NETWORK_COHORT_KEYS
from recoup.operators.cohorts import cohort_cost
from recoup.operators.curves import with_cumulative_revenue
from recoup.operators.lookups import with_campaign_label
from recoup.operators.scope import is_before_run_date, on_days, paid_attribution
from recoup.plans.extracts import paid_revenue
from recoup.settings import DEFAULT_SETTINGS, Settings
from recoup.sources.schemas import REVENUE_MEASURES
from recoup.sources.warehouse import Source, Warehouse


def rolling_campaign_spend(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each campaign's daily spend, cumulative spend and cost per install over 7 and 28 calendar days."""

    def cost_per_install(days: int) -> str:
        window = trailing_days_window(CAMPAIGN_KEYS, "install_date", days)
        return safe_divide(
            f"sum(cost) {window}", positive_or_null(f"sum(installs) {window}")
        )

    window_cols = alias_exprs(
        cost_to_date=cast_money(
            f"sum(cost) {cumulative_window(CAMPAIGN_KEYS, 'unix_date(install_date)')}"
        ),
        cost_per_install_7=cost_per_install(7),
        cost_per_install_28=cost_per_install(28),
    )
    return (
        paid_attribution(Warehouse.open(spark, source)["attribution"], settings)
        .filter("day = 0 AND install_date IS NOT NULL")
        .groupBy(*CAMPAIGN_KEYS, "install_date")
        .agg(*alias_exprs(cost=sum_money("cost"), installs=total("users")))
        .select("*", *window_cols)
    )


def campaign_revenue_mix(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Break down revenue into the five ad and purchase measures, by app, campaign type and checkpoint."""
    tables = Warehouse.open(spark, source)
    measure_aggs = alias_exprs(
        **{measure: sum_money(measure) for measure in REVENUE_MEASURES}
    )
    attribution_df = paid_attribution(tables["attribution"], settings).filter(
        on_days(settings.checkpoints)
    )
    campaigns_df = attribution_df.groupBy(*CAMPAIGN_KEYS, "day").agg(*measure_aggs)
    group_keys = ["app_name", "platform", "campaign_type", "day"]
    return (
        with_campaign_label(
            campaigns_df, tables["campaign_type"], "campaign_type", REVENUE_MEASURES
        )
        .groupBy(*group_keys)
        .agg(*measure_aggs)
        .selectExpr("*", f"{add_amounts(REVENUE_MEASURES)} AS all_measures")
        .unpivot(
            [*group_keys, "all_measures"], list(REVENUE_MEASURES), "measure", "revenue"
        )
        .selectExpr(
            *group_keys,
            "measure",
            "revenue",
            f"{safe_divide('revenue', 'all_measures')} AS revenue_share",
        )
    )


def cohort_payback_day(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the age at which each network's daily cohort first broke even, using publisher-tracked revenue.

    ``paid_by_horizon`` is null for a cohort that has not paid back and whose horizon day is not yet observed.
    """
    tables = Warehouse.open(spark, source)
    daily_revenue_df = (
        paid_revenue(tables, settings, rows=is_before_run_date(settings))
        .filter("day >= 0")
        .groupBy(*NETWORK_COHORT_KEYS, "day")
        .agg(*alias_exprs(revenue_on_day=sum_money("revenue")))
    )
    cohorts_df = cohort_cost(tables["attribution"], NETWORK_COHORT_KEYS, settings).join(
        daily_revenue_df, list(NETWORK_COHORT_KEYS), "left"
    )
    paid_by_horizon_expr = f"""
        CASE WHEN payback_day <= {settings.horizon:d} THEN true
             WHEN {is_observed(settings.horizon, settings.run_date)} THEN false END"""
    return (
        with_cumulative_revenue(cohorts_df, NETWORK_COHORT_KEYS)
        .groupBy(*NETWORK_COHORT_KEYS, "cost")
        .agg(
            *alias_exprs(
                revenue_to_date=sum_money("revenue_on_day"),
                payback_day="min(day) FILTER (WHERE revenue_cumulative >= cost)",
            )
        )
        .selectExpr("*", f"{paid_by_horizon_expr} AS paid_by_horizon")
    )
