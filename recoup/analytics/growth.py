"""Alternative growth estimates for checking where the weekly tier-level targets are too coarse or too noisy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from recoup.functions import alias_exprs
from recoup.functions.amounts import (
    clip,
    sum_money,
    positive_or_null,
    safe_divide,
    total,
)
from recoup.functions.by_day import map_by_day
from recoup.functions.dates import (
    date_literal,
    last_observed_day,
    next_checkpoint,
    week_start,
)
from recoup.functions.windows import cumulative_window
from recoup.keys import APP_PLATFORM_KEYS, COHORT_KEYS, TARGET_KEYS
from recoup.operators.cohorts import INSTALL_WEEK_SQL, filter_large_cohorts
from recoup.operators.curves import checkpoint_totals, day_spine, with_growth
from recoup.operators.lookups import with_tier
from recoup.operators.reshape import unpack_days
from recoup.operators.revenue import (
    installs_and_revenue,
    aggregate_per_install,
    revenue_through,
)
from recoup.operators.scope import is_mature, paid_installs
from recoup.plans.extracts import cohort_install_counts
from recoup.plans.targets import growth_history
from recoup.settings import DEFAULT_SETTINGS, Settings
from recoup.sources.warehouse import Source, Warehouse


def source_country_growth(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute mature growth and revenue per install by network and country, for groups above the minimum size."""
    tables = Warehouse.open(spark, source)
    group_keys = (*APP_PLATFORM_KEYS, "source", "country_code")
    installs = paid_installs(tables["installs"], settings).filter(is_mature(settings))
    checkpoint_revenue = (
        installs_and_revenue(installs, tables["user_revenue"])
        .groupBy(
            *group_keys, *alias_exprs(day=next_checkpoint("day", settings.report_days))
        )
        .agg(*alias_exprs(revenue_on_day="sum(revenue)", installs="sum(installs)"))
    )
    totals = checkpoint_totals(
        checkpoint_revenue, group_keys, settings.report_days, installs="sum(installs)"
    )
    return unpack_days(
        with_growth(
            totals.filter(f"installs > {settings.min_installs:d}"), "curve", settings
        ),
        group_keys,
        settings.checkpoints,
        installs="installs",
        revenue_cumulative="curve[day]",
        revenue_at_horizon=f"curve[{settings.horizon:d}]",
        growth="growth[day]",
        revenue_per_install=safe_divide("curve[day]", "installs"),
    )


def smoothed_growth_targets(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    weeks_around: int = 2,
) -> DataFrame:
    """Smooth mature targets over a centred window of weeks, which reduces noise and fills weeks without a cohort."""
    history = growth_history(
        Warehouse.open(spark, source), settings, is_mature(settings)
    )
    cohorts = checkpoint_totals(
        history.filter("tier IS NOT NULL"),
        (*COHORT_KEYS, "install_week", "installs"),
        settings.report_days,
    )
    first_week = week_start(date_literal(settings.history_start))
    last_week = week_start(date_literal(settings.last_mature_install))
    curve_expr = map_by_day(settings.report_days, lambda day: f"sum(curve[{day}])")
    pooled_curves = (
        cohorts.selectExpr(
            "*", f"explode(sequence(-{weeks_around:d}, {weeks_around:d})) AS weeks_away"
        )
        .withColumn("install_week", expr("date_add(install_week, 7 * weeks_away)"))
        .filter(f"install_week BETWEEN {first_week} AND {last_week}")
        .groupBy(*TARGET_KEYS)
        .agg(
            *alias_exprs(cohorts="count(*)", installs="sum(installs)", curve=curve_expr)
        )
    )
    output_exprs = {
        "cohorts": "cohorts",
        "installs": "installs",
        "growth": "growth[day]",
    }
    return unpack_days(
        with_growth(pooled_curves, "curve", settings),
        TARGET_KEYS,
        settings.checkpoints,
        **output_exprs,
    )


def chained_growth_factors(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate growth from every age to the horizon with the chain-ladder method.

    Each day-to-day factor is estimated from all installs that have completed the later day, and the factors are
    multiplied, so recent cohorts also contribute.
    """
    step_factor = safe_divide(
        positive_or_null("revenue_cumulative"),
        positive_or_null("revenue_cumulative - revenue_on_day"),
    )
    reverse_window = cumulative_window(APP_PLATFORM_KEYS, "day DESC")
    cumulative_product = f"IF(bool_and(step_factor IS NOT NULL) {reverse_window}, exp(sum(ln(step_factor)) {reverse_window}), NULL)"
    return (
        _build_observed_curves(Warehouse.open(spark, source), settings)
        .filter(f"day BETWEEN 1 AND {settings.horizon:d}")
        .selectExpr(
            *APP_PLATFORM_KEYS,
            "day - 1 AS day",
            "observed_installs",
            f"{step_factor} AS step_factor",
        )
        .selectExpr("*", f"{cumulative_product} AS growth")
    )


def _build_observed_curves(tables: Warehouse, settings: Settings) -> DataFrame:
    """Return the observed install count and its daily and cumulative revenue per app, platform and age.

    Uses signed deltas to avoid building per-cohort curves: each amount or install is added to the running totals
    at its age and subtracted on its cohort's first unobserved day.
    """
    first_unobserved_day = clip(
        f"{last_observed_day(settings.run_date)} + 1", 0, settings.horizon + 1
    )
    installs = (
        paid_installs(tables["installs"], settings)
        .filter(f"install_date >= {date_literal(settings.history_start)}")
        .selectExpr(
            "install_pk",
            "install_date",
            *APP_PLATFORM_KEYS,
            f"{first_unobserved_day} AS leaves_on",
        )
    )
    deltas = (
        installs_and_revenue(installs, tables["user_revenue"])
        .filter("installs = 1 OR (day >= 0 AND day < leaves_on)")
        .groupBy(
            *APP_PLATFORM_KEYS, "leaves_on", *alias_exprs(enters_on="coalesce(day, 0)")
        )
        .agg(*alias_exprs(revenue=sum_money("revenue"), installs=total("installs")))
        .selectExpr(
            *APP_PLATFORM_KEYS,
            "revenue",
            "installs",
            "stack(2, enters_on, 1, leaves_on, -1) AS (day, sign)",
        )
    )
    spine = day_spine(
        installs.selectExpr(*APP_PLATFORM_KEYS).distinct(), settings.horizon
    )
    daily_aggs = alias_exprs(
        revenue_on_day=sum_money("revenue", "sign = 1"),
        revenue_cumulative=f"sum({sum_money('sign * revenue')}) {cumulative_window(APP_PLATFORM_KEYS)}",
        observed_installs=f"sum({total('sign * installs')}) {cumulative_window(APP_PLATFORM_KEYS)}",
    )
    return (
        deltas.unionByName(spine, allowMissingColumns=True)
        .groupBy(*APP_PLATFORM_KEYS, "day")
        .agg(*daily_aggs)
    )


def growth_without_top_install(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each mature target with and without its highest-revenue install.

    A large difference means that one outlier (a big spender or a catch-all ID) dominates the target, which will
    distort forecasts for next year's campaigns.
    """
    tables = Warehouse.open(spark, source)
    installs = (
        paid_installs(tables["installs"], settings)
        .filter(is_mature(settings))
        .drop("source")
    )
    days = settings.report_days
    install_revenue = aggregate_per_install(
        installs,
        tables["user_revenue"],
        **{f"through_{day}": revenue_through(day) for day in days},
    )
    # Find the top install per daily cohort first, because the size filter applies at that grain, then per week.
    checkpoint_cols = ", ".join(f"through_{day}" for day in settings.checkpoints)
    revenue_sums = {f"through_{day}": sum_money(f"through_{day}") for day in days}
    top_install_expr = (
        f"max(struct(through_{settings.horizon}, install_pk, {checkpoint_cols}))"
    )
    cohorts = (
        with_tier(install_revenue, tables["country_tier"])
        .groupBy(*COHORT_KEYS)
        .agg(*alias_exprs(top=top_install_expr, **revenue_sums))
    )
    weekly_curves = (
        filter_large_cohorts(
            cohorts.filter("tier IS NOT NULL"),
            cohort_install_counts(spark, tables, settings),
            settings,
        )
        .selectExpr("*", INSTALL_WEEK_SQL)
        .groupBy(*TARGET_KEYS)
        .agg(*alias_exprs(top="max(top)", **revenue_sums))
        .filter(f"top.through_{settings.horizon} > 0")
        .select(
            *TARGET_KEYS,
            *alias_exprs(
                top_install="top.install_pk",
                curve=map_by_day(days, "through_{}".format),
                rest=map_by_day(days, "through_{0} - top.through_{0}".format),
            ),
        )
    )
    curve_cols = {"growth": "curve", "growth_without_top": "rest"}
    growth_exprs = {
        name: safe_divide(f"{curve}[{settings.horizon:d}]", f"{curve}[day]")
        for name, curve in curve_cols.items()
    }
    return unpack_days(
        weekly_curves,
        TARGET_KEYS,
        settings.checkpoints,
        top_install="top_install",
        **growth_exprs,
    )
