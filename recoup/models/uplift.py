"""Estimate the organic install uplift from paid spend, which the payback report excludes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recoup.functions import alias_exprs
from recoup.functions.amounts import clip, sum_money, safe_divide, total
from recoup.functions.dates import date_literal, week_start
from recoup.functions.windows import partition_window
from recoup.keys import APP_PLATFORM_KEYS
from recoup.operators.revenue import install_revenue
from recoup.operators.scope import is_in_scope, paid_attribution
from recoup.settings import DEFAULT_SETTINGS, Settings
from recoup.sources.warehouse import Source, Warehouse

# Minimum residual variation in spend, as a share of total spend, for the effect to be identifiable.
MIN_VARIATION = 1e-9


def organic_uplift_model(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate organic installs per unit of spend, and the implied installs and revenue, per app and platform.

    Country size and seasonality are confounders: they raise both spend and organic installs. To control for
    them, each country-week is compared with the value expected from its country and week totals, and the
    organic install residuals are regressed on the spend residuals. ``standard_error`` is clustered by week; an
    effect within about two standard errors of 0 is no evidence of uplift. The estimate is null where spend has
    no residual variation, and it is biased if media buyers follow local organic demand.

    ``uplift_revenue`` values the incremental installs at the revenue per organic install to date, up to the horizon.
    """
    weekly_terms = _weekly_residual_terms(
        _weekly_market_totals(Warehouse.open(spark, source), settings)
    )
    app_window = partition_window(APP_PLATFORM_KEYS)
    spend_variation = f"IF(sum(spend_moment) {app_window} > {MIN_VARIATION} * sum(spend) {app_window}, sum(spend_moment) {app_window}, NULL)"
    residual = "organic_moment - installs_per_spend * spend_moment"
    uplift = f"nvl2(installs_per_spend, {clip('installs_per_spend * spend', 0, 'organic_installs')}, NULL)"
    return (
        weekly_terms.selectExpr(
            "*",
            f"{safe_divide(f'sum(organic_moment) {app_window}', spend_variation)} AS installs_per_spend",
        )
        .groupBy(*APP_PLATFORM_KEYS)
        .agg(
            *alias_exprs(
                weeks="count(*)",
                spend=sum_money("spend"),
                organic_installs=total("organic_installs"),
                organic_revenue=sum_money("organic_revenue"),
                standard_error=safe_divide(
                    f"sqrt(sum(pow({residual}, 2)))", "sum(spend_moment)"
                ),
                installs_per_spend="max(installs_per_spend)",
            )
        )
        .selectExpr("*", f"{uplift} AS uplift_installs")
        .selectExpr(
            "*",
            "uplift_installs * organic_revenue / greatest(organic_installs, 1) AS uplift_revenue",
        )
        .selectExpr("*", f"{safe_divide('uplift_revenue', 'spend')} AS uplift_return")
    )


def _weekly_market_totals(tables: Warehouse, settings: Settings) -> DataFrame:
    """Aggregate paid spend, organic installs and organic revenue per app, platform, country and install week."""
    market_keys = (*APP_PLATFORM_KEYS, "country_code")
    run_date = date_literal(settings.run_date)
    organic_installs = tables["installs"].filter(
        is_in_scope(settings) & (col("source") == settings.organic_label)
    )
    revenue = install_revenue(
        organic_installs, tables["user_revenue"].filter(f"date < {run_date}")
    )
    revenue = revenue.filter(f"day BETWEEN 0 AND {settings.horizon:d}").selectExpr(
        *market_keys, "install_date", "revenue"
    )
    spend = paid_attribution(tables["attribution"], settings).filter("day = 0")
    return (
        revenue.unionByName(
            organic_installs.selectExpr(*market_keys, "install_date", "1 AS installs"),
            allowMissingColumns=True,
        )
        .unionByName(
            spend.selectExpr(*market_keys, "install_date", "cost"),
            allowMissingColumns=True,
        )
        .filter(f"install_date < {run_date}")
        .groupBy(*market_keys, *alias_exprs(week=week_start("install_date")))
        .agg(
            *alias_exprs(
                spend=f"greatest({sum_money('cost')}, 0)",
                organic_installs=total("installs"),
                organic_revenue=sum_money("revenue"),
            )
        )
    )


def _weekly_residual_terms(market_totals: DataFrame) -> DataFrame:
    """Compute each week's regression terms, weighted by the inverse of expected spend.

    Residuals sum to 0 within a week, so country-weeks without spend drop out and no dense grid is needed.
    """

    def expected_value(column: str) -> str:
        country_window = partition_window((*APP_PLATFORM_KEYS, "country_code"))
        week_window = partition_window((*APP_PLATFORM_KEYS, "week"))
        return f"sum({column}) {country_window} * " + safe_divide(
            f"sum({column}) {week_window}",
            f"sum({column}) {partition_window(APP_PLATFORM_KEYS)}",
        )

    spend_ratio = safe_divide("spend", "expected_spend")
    return (
        market_totals.select(
            "*",
            *alias_exprs(
                expected_spend=expected_value("spend"),
                expected_organic=expected_value("organic_installs"),
            ),
        )
        .groupBy(*APP_PLATFORM_KEYS, "week")
        .agg(
            *alias_exprs(
                spend_moment=total(f"{spend_ratio} * (spend - expected_spend)"),
                organic_moment=total(
                    f"{spend_ratio} * (organic_installs - expected_organic)"
                ),
                spend=sum_money("spend"),
                organic_installs=total("organic_installs"),
                organic_revenue=sum_money("organic_revenue"),
            )
        )
    )
