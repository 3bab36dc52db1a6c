"""Install lifecycle analytics: retention, earning spells, survival and revenue by vintage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, product, when

from recoup.functions import alias_exprs
from recoup.functions.amounts import cast_money, sum_money, safe_divide
from recoup.functions.dates import (
    MAX_BLOCK_DAYS,
    date_literal,
    date_block_index,
    count_distinct_dates_in_block,
    is_observed,
    last_observed_day,
    month_start,
    week_start,
)
from recoup.functions.windows import ordered_window, cumulative_window, partition_window
from recoup.operators.revenue import join_installs
from recoup.operators.scope import is_before_run_date, paid_installs
from recoup.plans.extracts import paid_revenue
from recoup.settings import DEFAULT_SETTINGS, Settings
from recoup.sources.warehouse import Source, Warehouse


def cohort_retention_triangle(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute fully observed installs, earners, retention and revenue per install week and week since install."""
    tables = Warehouse.open(spark, source)
    group_keys = ["install_week", "app_name", "platform", "life_week"]
    install_week = f"{week_start('install_date')} AS install_week"
    num_life_weeks = settings.horizon // 7 + 1
    observed_installs = (
        paid_installs(tables["installs"], settings)
        .filter(is_observed(6, settings.run_date))
        .groupBy("install_date", "app_name", "platform")
        .agg(*alias_exprs(installs="count(*)"))
        .selectExpr(
            "*",
            f"least(({last_observed_day(settings.run_date)} + 1) DIV 7, {num_life_weeks}) AS finished",
        )
        .selectExpr(
            "*", install_week, "explode(sequence(0, int(finished) - 1)) AS life_week"
        )
        .groupBy(*group_keys)
        .agg(*alias_exprs(installs="sum(installs)"))
    )
    weekly_revenue = (
        paid_revenue(tables, settings)
        .filter(f"day BETWEEN 0 AND {7 * num_life_weeks - 1}")
        .selectExpr("*", install_week, "int(day DIV 7) AS life_week")
        .filter(is_observed("7 * life_week + 6", settings.run_date))
        .groupBy(*group_keys, "install_pk")
        .agg(*alias_exprs(earns="bool_or(revenue > 0)", revenue="sum(revenue)"))
        .groupBy(*group_keys)
        .agg(*alias_exprs(earners="count_if(earns)", revenue="sum(revenue)"))
    )
    return observed_installs.join(weekly_revenue, group_keys, "left").selectExpr(
        *group_keys,
        "installs",
        "coalesce(earners, 0) AS earners",
        f"{safe_divide('coalesce(earners, 0)', 'installs')} AS retention",
        f"{cast_money('coalesce(revenue, 0)')} AS revenue",
    )


def install_earning_spells(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    max_gap: int = 7,
) -> DataFrame:
    """Sessionise each install's earning days into spells, splitting on gaps of more than ``max_gap`` days.

    A block of ``max_gap + 1`` days cannot contain such a gap, so only one row per install and block is shuffled.
    """
    install_keys = ["install_pk"]
    is_spell_start = f"(gap IS NULL OR gap > {max_gap:d})"
    block_aggs = alias_exprs(
        first_date="min(date)",
        last_date="max(date)",
        earning_days=count_distinct_dates_in_block("date"),
        revenue=sum_money("revenue"),
    )
    spell_aggs = alias_exprs(
        first_date="min(first_date)",
        last_date="max(last_date)",
        earning_days="sum(earning_days)",
        revenue=sum_money("revenue"),
        days_away=f"max(gap) FILTER (WHERE {is_spell_start})",
    )
    return (
        Warehouse.open(spark, source)["user_revenue"]
        .filter("revenue > 0 AND install_pk IS NOT NULL AND date IS NOT NULL")
        .groupBy(
            "install_pk",
            *alias_exprs(
                block=date_block_index("date", min(max_gap + 1, MAX_BLOCK_DAYS))
            ),
        )
        .agg(*block_aggs)
        .selectExpr(
            "*",
            f"datediff(first_date, lag(last_date) {ordered_window(install_keys, 'block')}) AS gap",
        )
        .selectExpr(
            "*",
            f"int(count_if({is_spell_start}) {cumulative_window(install_keys, 'block')}) AS spell",
        )
        .groupBy("install_pk", "spell")
        .agg(*spell_aggs)
    )


def earning_survival_curves(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    active_days: int = 14,
) -> DataFrame:
    """Compute Kaplan-Meier curves of how long installs generate revenue, per app, platform and network.

    An install with revenue in the last ``active_days`` may earn again, so it is treated as censored, not churned.
    """
    group_keys = ("app_name", "platform", "source")
    has_churned = (
        f"datediff({date_literal(settings.run_date)}, last_date) > {active_days:d}"
    )
    running_window = (
        Window.partitionBy(*group_keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        paid_revenue(
            Warehouse.open(spark, source),
            settings,
            rows=f"revenue > 0 AND {is_before_run_date(settings)}",
        )
        .filter("day >= 0")
        .groupBy("install_pk", *group_keys)
        .agg(*alias_exprs(day="max(day)", last_date="max(date)"))
        .groupBy(*group_keys, "day")
        .agg(
            *alias_exprs(
                ended=f"count_if({has_churned})",
                still_active=f"count_if(NOT {has_churned})",
            )
        )
        .selectExpr(
            *group_keys,
            "day",
            f"sum(ended + still_active) {cumulative_window(group_keys, 'day DESC')} AS at_risk",
            "ended",
            "still_active",
        )
        .withColumn(
            "survival", product(expr("1 - ended / at_risk")).over(running_window)
        )
    )


def revenue_by_vintage(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate all revenue by calendar month, app, acquisition channel and install month."""
    tables = Warehouse.open(spark, source)
    is_organic = col("source") == settings.organic_label
    origin = when(is_organic, "organic").otherwise(
        expr("nvl2(source, 'paid', 'unknown')")
    )
    installs = tables["installs"].select(
        "install_pk",
        "app_name",
        origin.alias("origin"),
        *alias_exprs(install_month=month_start("install_date")),
    )
    month_total = f"sum(revenue) {partition_window(('revenue_month', 'app_name'))}"
    return (
        join_installs(tables["user_revenue"], installs, "left")
        .select(
            "*",
            *alias_exprs(
                revenue_month=month_start("date"),
                channel="coalesce(origin, 'no_install')",
            ),
        )
        .groupBy("revenue_month", "app_name", "channel", "install_month")
        .agg(*alias_exprs(revenue_rows="count(*)", revenue=sum_money("revenue")))
        .selectExpr("*", f"{safe_divide('revenue', month_total)} AS month_share")
    )
