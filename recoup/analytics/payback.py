"""Forecast-based analytics: payback status, break-even bids, campaign rankings and revenue projections."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from recoup.functions import alias_exprs
from recoup.functions.amounts import (
    FLOAT_TOLERANCE,
    sum_money,
    positive_or_null,
    safe_divide,
)
from recoup.functions.dates import sql_int_list, month_start
from recoup.functions.grouping import rollup_level
from recoup.functions.windows import ordered_window, partition_window
from recoup.keys import CAMPAIGN_KEYS, COHORT_KEYS
from recoup.operators.buys import latest_actuals, with_payback_status
from recoup.operators.cohorts import buy_actuals
from recoup.operators.scoring import join_season_growth
from recoup.plans.targets import GrowthModel
from recoup.settings import DEFAULT_SETTINGS, Settings
from recoup.sources.warehouse import Source, Warehouse


def campaign_latest_actuals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the cost, installs and revenue of each recent media buy at its latest checkpoint."""
    tables = Warehouse.open(spark, source)
    return latest_actuals(
        buy_actuals(tables["attribution"], tables["country_tier"], settings)
    )


def campaign_payback_status(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each recent media buy as paid back, on track to pay back by the horizon, or behind."""
    tables = Warehouse.open(spark, source)
    seasonal_growth = GrowthModel.learn(spark, tables, settings).by_season()
    return with_payback_status(
        campaign_latest_actuals(spark, tables, settings), seasonal_growth, settings
    )


def payback_rollup(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up spend, forecast return and spend at risk by app, platform, tier and network, with subtotals."""
    tables_dimensions = ("app_name", "platform", "tier", "source")
    measures = {
        "buys": "count(*)",
        "cost": sum_money("cost"),
        "latest_revenue": sum_money("latest_revenue"),
        "predicted_revenue": "sum(predicted_revenue)",
        "cost_at_risk": sum_money("cost", where="status = 'behind'"),
        "predicted_return": safe_divide(
            "sum(predicted_revenue)", positive_or_null("sum(cost)")
        ),
    }
    return (
        campaign_payback_status(spark, source, settings)
        .filter("predicted_revenue IS NOT NULL")
        .rollup(*tables_dimensions)
        .agg(*alias_exprs(level=rollup_level(tables_dimensions), **measures))
        .selectExpr("level", *tables_dimensions, *measures)
    )


def aggregate_campaign_forecasts(status: DataFrame) -> DataFrame:
    """Sum cost and predicted revenue per campaign, over media buys with a positive cost and a forecast."""
    return (
        status.filter("cost > 0 AND predicted_revenue IS NOT NULL")
        .groupBy(*CAMPAIGN_KEYS)
        .agg(
            *alias_exprs(
                cost=sum_money("cost"), predicted_revenue="sum(predicted_revenue)"
            )
        )
    )


def campaign_profit_ranking(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    places: int = 10,
) -> DataFrame:
    """Rank the campaigns to scale up (``best``) and to stop (``worst``) per app and platform by forecast profit.

    Spark limits each partition to ``places`` rows per ranking before the shuffle, so no task ranks an entire app.
    """
    order_by = "direction * (predicted_revenue - double(cost)), source NULLS LAST, campaign NULLS LAST"
    return (
        aggregate_campaign_forecasts(campaign_payback_status(spark, source, settings))
        .selectExpr("*", "stack(2, 'best', -1, 'worst', 1) AS (side, direction)")
        .selectExpr(
            "*",
            f"row_number() {ordered_window(('app_name', 'platform', 'side'), order_by)} AS place",
        )
        .filter(f"place <= {places:d}")
        .selectExpr(
            "app_name",
            "platform",
            "side",
            "place",
            "source",
            "campaign",
            "cost",
            "predicted_revenue",
        )
    )


def break_even_bids(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    min_age: int = 7,
    recent_days: int = 28,
) -> DataFrame:
    """Compare the break-even bid per install with the actual cost per install, per campaign and tier.

    Uses media buys at least ``min_age`` days old, within a ``recent_days`` window ending at the latest such buy.
    """
    group_keys = ("app_name", "platform", "tier", "source", "campaign")
    measures = alias_exprs(
        installs="sum(installs)",
        cost_per_install=safe_divide("sum(cost)", "sum(installs)"),
        max_bid=safe_divide("sum(predicted_revenue)", "sum(installs)"),
        bid_headroom=safe_divide(
            "sum(predicted_revenue)", positive_or_null("sum(cost)")
        ),
    )
    return (
        campaign_payback_status(spark, source, settings)
        .filter(
            f"latest_day >= {min_age:d} AND installs > 0 AND predicted_revenue IS NOT NULL"
        )
        .selectExpr(
            "*", f"max(install_date) {partition_window(group_keys)} AS last_date"
        )
        .filter(f"datediff(last_date, install_date) < {recent_days:d}")
        .groupBy(*group_keys, "last_date")
        .agg(*measures)
        .filter(f"installs > {settings.min_installs:d}")
    )


def monthly_revenue_projection(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Project remaining revenue from recent media buys by month, interpolating linearly between checkpoints."""
    tables = Warehouse.open(spark, source)
    # Media buys with the same cohort and age share a curve, so aggregate them before exploding into daily rows.
    cohorts = (
        campaign_latest_actuals(spark, tables, settings)
        .groupBy(*COHORT_KEYS, "latest_day")
        .agg(
            *alias_exprs(buys="count(*)", latest_revenue="double(sum(latest_revenue))")
        )
    )
    days = settings.report_days
    intervals = ", ".join(
        f"struct({start:d} AS start, {stop:d} AS stop)"
        for start, stop in pairwise(days)
    )
    horizon_revenue = "latest_revenue * growth[latest_day]"
    daily_revenue = f"({horizon_revenue} / growth[stop] - {horizon_revenue} / growth[start]) / (stop - start)"
    is_first_projected_day_in_month = "age = latest_day + 1 OR dayofmonth(date) = 1"
    return (
        join_season_growth(
            cohorts, GrowthModel.learn(spark, tables, settings).by_season(), settings
        )
        .filter(
            f"forall(array({sql_int_list(days)}), day -> day < latest_day OR growth[day] > 0)"
        )
        .selectExpr("*", f"inline(array({intervals}))")
        .filter("start >= latest_day")
        .selectExpr("*", f"{daily_revenue} AS daily_revenue")
        .selectExpr("*", "explode(sequence(start + 1, stop)) AS age")
        .selectExpr("*", "date_add(install_date, age) AS date")
        .groupBy(
            "app_name", "platform", *alias_exprs(revenue_month=month_start("date"))
        )
        .agg(
            *alias_exprs(
                buys=f"sum(buys) FILTER (WHERE {is_first_projected_day_in_month})",
                projected_revenue=f"IF(abs(sum(daily_revenue)) <= {FLOAT_TOLERANCE}, 0, sum(daily_revenue))",
            )
        )
    )
