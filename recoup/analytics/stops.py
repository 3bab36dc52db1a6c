"""Backtest of a rule that stops each campaign at its first missed target."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from recoup.functions import alias_exprs
from recoup.functions.amounts import sum_money
from recoup.keys import TARGET_KEYS
from recoup.operators.cohorts import INSTALL_WEEK_SQL, buy_totals
from recoup.operators.joins import broadcast_if_small, null_safe_join
from recoup.operators.lookups import with_tier
from recoup.operators.scope import is_mature, on_days, paid_attribution
from recoup.plans.targets import GrowthModel
from recoup.runtime import materialize
from recoup.settings import DEFAULT_SETTINGS, Settings
from recoup.sources.warehouse import Source, Warehouse

# The grain at which a media buyer stops spend: one campaign on one network in one tier.
CAMPAIGN_TIER_KEYS = ("app_name", "platform", "tier", "source", "campaign")

MISSED_TARGET_CONDITION = "cost > 0 AND cost > revenue_cumulative AND double(cost) > double(revenue_cumulative) * growth[day]"


def campaign_stop_replay(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the spend saved and revenue lost if each campaign had stopped at its first missed target.

    Each checkpoint is backtested as a separate rule on the fully observed buys of mature apps. A buy misses its target
    if its revenue is below its cost, both as is and after applying its install week's growth factor. The campaign stops
    in that tier on the day after the checkpoint. The cost and revenue of buys from that date on come from the
    provider's horizon report.

    Both reports are aggregated per buy first, so the join has at most one row per campaign tier, date and checkpoint.
    """
    tables = Warehouse.open(spark, source)
    growth_df = broadcast_if_small(
        materialize(GrowthModel.mature_half(spark, tables, settings).mature)
    )
    stops_df = (
        _get_mature_buys(tables, "attribution", settings.checkpoints, settings)
        .selectExpr("*", INSTALL_WEEK_SQL)
        .join(growth_df, list(TARGET_KEYS))
        .filter(MISSED_TARGET_CONDITION)
        .groupBy(*CAMPAIGN_TIER_KEYS, *alias_exprs(rule_day="day"))
        .agg(*alias_exprs(stop_date="min(date_add(install_date, day + 1))"))
    )
    outcomes_df = _get_mature_buys(
        tables, "attribution_horizon", [settings.horizon], settings
    )
    is_cancelled = "install_date >= stop_date"
    aggs = alias_exprs(
        cancelled_buys=f"count_if({is_cancelled})",
        cost_saved=sum_money("cost", is_cancelled),
        revenue_lost=sum_money("revenue_cumulative", is_cancelled),
    )
    return (
        null_safe_join(stops_df, outcomes_df, CAMPAIGN_TIER_KEYS, "left")
        .groupBy(*CAMPAIGN_TIER_KEYS, "rule_day", "stop_date")
        .agg(*aggs)
    )


def _get_mature_buys(
    tables: Warehouse, table_name: str, days: Sequence[int], settings: Settings
) -> DataFrame:
    attribution_df = paid_attribution(tables[table_name], settings).filter(
        is_mature(settings) & on_days(days)
    )
    return buy_totals(with_tier(attribution_df, tables["country_tier"]))
