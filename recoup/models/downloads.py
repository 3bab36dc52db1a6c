"""Estimate the organic download uplift from paid spend, using the app stores' daily download counts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from recoup.functions import alias_exprs
from recoup.functions.amounts import FLOAT_TOLERANCE, sum_money, safe_divide, total
from recoup.functions.dates import week_start
from recoup.functions.windows import partition_window
from recoup.keys import APP_PLATFORM_KEYS
from recoup.operators.scope import installed_between, is_in_scope, paid_attribution
from recoup.runtime import materialize
from recoup.settings import DEFAULT_SETTINGS, Settings
from recoup.sources.warehouse import Source, Warehouse

MARKET_KEYS = (*APP_PLATFORM_KEYS, "country_code")
MEASURES = ("spend", "pressure", "downloads", "valued_downloads", "revenue_7")


def organic_download_uplift(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    lag_shares: Sequence[float] = (1 / 2, 1 / 6, 1 / 6, 1 / 6),
) -> DataFrame:
    """Estimate organic downloads per unit of spend, and the first-week revenue they add, per app and platform.

    Spend is distributed over the same day and the following days using the ``lag_shares`` weights. Country size and
    busy days confound spend and downloads, so both are demeaned by country and by date (two-way fixed effects) before
    downloads are regressed on spend. ``standard_error`` is clustered by week. The estimate is null when the country
    and date effects explain all variation in spend.
    """
    panel_df = _fill_missing_dates(
        materialize(
            _daily_market_measures(Warehouse.open(spark, source), settings, lag_shares)
        )
    )
    demeaned_df = panel_df.selectExpr("*", "pressure AS x", "double(downloads) AS y")
    for window in (
        partition_window(MARKET_KEYS),
        partition_window((*APP_PLATFORM_KEYS, "install_date")),
    ):
        demeaned_df = demeaned_df.select(
            *panel_df.columns,
            *alias_exprs(x=f"x - avg(x) {window}", y=f"y - avg(y) {window}"),
        )
    sum_exprs = {name: f"sum({name})" for name in MEASURES}
    weekly_df = demeaned_df.groupBy(
        *APP_PLATFORM_KEYS, *alias_exprs(week=week_start("install_date"))
    ).agg(*alias_exprs(xx="sum(x * x)", xy="sum(x * y)", **sum_exprs))
    app_window = partition_window(APP_PLATFORM_KEYS)
    slope = safe_divide(
        f"sum(xy) {app_window}",
        f"IF(sum(xx) {app_window} > {FLOAT_TOLERANCE}, sum(xx) {app_window}, 0)",
    )
    return (
        weekly_df.selectExpr("*", f"{slope} AS slope")
        .groupBy(*APP_PLATFORM_KEYS)
        .agg(
            *alias_exprs(
                spend=sum_money("spend"),
                downloads=total("downloads"),
                downloads_per_spend="max(slope)",
                standard_error=safe_divide(
                    "sqrt(sum(pow(xy - slope * xx, 2)))", "sum(xx)"
                ),
                uplift_downloads="max(slope) * sum(pressure)",
                revenue_7_per_download=safe_divide(
                    "sum(revenue_7)", "sum(valued_downloads)"
                ),
            )
        )
        .selectExpr(
            "*", "uplift_downloads * revenue_7_per_download AS uplift_revenue_7"
        )
    )


def _daily_market_measures(
    tables: Warehouse, settings: Settings, lag_shares: Sequence[float]
) -> DataFrame:
    """Aggregate ``MEASURES`` per market and completed date. ``pressure`` is the lag-weighted spend for that date."""
    downloads_df = tables["organic_downloads"].filter(is_in_scope(settings))
    downloads_df = downloads_df.selectExpr(
        "*", "date AS install_date", "nvl2(revenue_7, downloads, 0) AS valued_downloads"
    )
    shares_sql = ", ".join(f"{float(share)!r}D" for share in lag_shares)
    lagged_spend_df = (
        paid_attribution(tables["attribution"], settings)
        .filter("day = 0")
        .selectExpr(
            *MARKET_KEYS,
            "install_date",
            "cost",
            f"posexplode(array({shares_sql})) AS (lag, share)",
        )
        .select(
            *MARKET_KEYS,
            *alias_exprs(
                install_date="date_add(install_date, lag)",
                spend="IF(lag = 0, cost, 0)",
                pressure="cost * share",
            ),
        )
    )
    return (
        downloads_df.unionByName(lagged_spend_df, allowMissingColumns=True)
        .filter("country_code IS NOT NULL")
        .filter(
            installed_between(settings.history_start, settings.run_date - timedelta(1))
        )
        .groupBy(*MARKET_KEYS, "install_date")
        .agg(*alias_exprs(**{name: total(name) for name in MEASURES}))
    )


def _fill_missing_dates(daily_df: DataFrame) -> DataFrame:
    """Expand each market to the full date range of its app and platform, filling missing days with 0."""
    app_window = partition_window(APP_PLATFORM_KEYS)
    date_spine_df = (
        daily_df.groupBy(*MARKET_KEYS)
        .agg(
            *alias_exprs(first_date="min(install_date)", last_date="max(install_date)")
        )
        .select(
            *MARKET_KEYS,
            *alias_exprs(
                first_date=f"min(first_date) {app_window}",
                last_date=f"max(last_date) {app_window}",
            ),
        )
        .selectExpr(
            *MARKET_KEYS, "explode(sequence(first_date, last_date)) AS install_date"
        )
    )
    return date_spine_df.join(daily_df, [*MARKET_KEYS, "install_date"], "left").fillna(
        0, list(MEASURES)
    )
