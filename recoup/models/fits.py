"""Parametric fits per cohort or series, each computed from a few aggregates or a bounded array."""

from pyspark.sql import DataFrame, SparkSession

from recoup.functions import alias_exprs
from recoup.functions.amounts import sum_money, safe_divide
from recoup.functions.dates import last_observed_day
from recoup.functions.roots import bisect, log_return_rate
from recoup.keys import NETWORK_COHORT_KEYS, SERIES_KEYS
from recoup.operators.cohorts import cohort_cost
from recoup.operators.scope import installed_between, on_days, paid_series
from recoup.plans.extracts import paid_revenue
from recoup.settings import DEFAULT_SETTINGS, Settings
from recoup.sources.warehouse import Source, Warehouse

# Bisection bound for the log decay rate. No ratio of two monetary amounts exceeds exp(MAX_LOG_DECAY).
MAX_LOG_DECAY = 50.0


def earning_days(install_revenue: DataFrame) -> DataFrame:
    """Sum net ``revenue`` per network cohort and age, keeping only days with a positive total."""
    daily_revenue = install_revenue.groupBy(*NETWORK_COHORT_KEYS, "day").agg(
        *alias_exprs(revenue=sum_money("revenue"))
    )
    return daily_revenue.filter("revenue > 0")


def cohort_return_rate(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the internal rate of return (IRR) on each mature cohort's spend. IRR rewards early payback.

    ``daily_factor`` is one plus the daily rate, so it is below 1 for a cohort that lost money. Revenue is treated
    as an end-of-day cash flow.
    """
    tables = Warehouse.open(spark, source)
    mature_filter = installed_between(
        settings.history_start, settings.last_mature_install
    )
    revenue = paid_revenue(tables, settings, mature_filter).filter(
        f"day BETWEEN 0 AND {settings.horizon:d}"
    )
    normalized_cash_flow = f"struct(flow.day + 1 AS period, {safe_divide('flow.revenue', 'cost')} AS amount)"
    return (
        earning_days(revenue)
        .groupBy(*NETWORK_COHORT_KEYS)
        .agg(
            *alias_exprs(
                inflow=sum_money("revenue"),
                days="sort_array(collect_list(struct(day, revenue)))",
            )
        )
        .join(
            cohort_cost(tables["attribution"], NETWORK_COHORT_KEYS, settings),
            list(NETWORK_COHORT_KEYS),
        )
        .selectExpr("*", f"transform(days, flow -> {normalized_cash_flow}) AS flows")
        .selectExpr(
            *NETWORK_COHORT_KEYS,
            "cost",
            "inflow",
            f"exp({log_return_rate('flows')}) AS daily_factor",
        )
    )


def geometric_decay_fit(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    min_earning_days: int = 5,
) -> DataFrame:
    """Fit geometric decay to each daily cohort's revenue tail, matching the observed total and mean age.

    This is the Poisson maximum-likelihood fit. It is far more robust to zero-revenue days and spikes than a mean
    of ratios.
    """
    first_day = settings.decay_start + 1
    last_day = f"least({last_observed_day(settings.run_date)}, {settings.horizon:d})"
    tail = paid_revenue(Warehouse.open(spark, source), settings).filter(
        f"day BETWEEN {first_day:d} AND {last_day}"
    )
    first_day_share = (
        "coalesce(try_divide(expm1(log_decay), expm1(length * log_decay)), 1 / length)"
    )
    return (
        earning_days(tail)
        .groupBy(*NETWORK_COHORT_KEYS)
        .agg(
            *alias_exprs(
                earning_days="count(*)",
                tail_revenue=sum_money("revenue"),
                mean_offset=safe_divide(
                    f"sum(revenue * (day - {first_day:d}))", "sum(revenue)"
                ),
            )
        )
        .filter(f"earning_days >= {min_earning_days:d}")
        .selectExpr(
            "*",
            f"{last_day} AS last_day",
            f"double({last_day} - {first_day:d} + 1) AS length",
        )
        .selectExpr(
            "*",
            f"{bisect(_mean_geometric_offset, 'mean_offset', MAX_LOG_DECAY)} AS log_decay",
        )
        .selectExpr(
            *NETWORK_COHORT_KEYS,
            "last_day",
            "tail_revenue",
            f"tail_revenue * {first_day_share} AS first_amount",
            "exp(log_decay) AS decay",
        )
    )


def _mean_geometric_offset(rate: str) -> str:
    """Return SQL for the mean of ``k`` from 0 to ``length - 1``, weighted by ``exp(rate * k)``.

    Uses a Taylor series for rates near zero, where the closed form suffers from catastrophic cancellation.
    """
    taylor_series = f"(length - 1) / 2 + {rate} * (pow(length, 2) - 1) / 12 - pow({rate}, 3) * (pow(length, 4) - 1) / 720"
    return f"IF(abs(length * {rate}) < 1e-2, {taylor_series}, 1 / expm1(-{rate}) - length / expm1(-length * {rate}))"


def power_law_curve_fit(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    min_points: int = 3,
) -> DataFrame:
    """Fit a power law to each series' checkpoints and extrapolate to the horizon, without seasonal matching."""
    regression_args = "ln(revenue), ln(day)"
    return (
        paid_series(Warehouse.open(spark, source)["attribution"], settings)
        .filter(on_days(settings.checkpoints))
        .filter("date IS NOT NULL")
        .groupBy(*SERIES_KEYS, "day")
        .agg(*alias_exprs(revenue="sum(revenue)"))
        .filter("revenue > 0")
        .groupBy(*SERIES_KEYS)
        .agg(
            *alias_exprs(
                points="count(*)",
                slope=f"regr_slope({regression_args})",
                intercept=f"regr_intercept({regression_args})",
            )
        )
        .filter(f"points >= {min_points:d}")
        .selectExpr(
            *SERIES_KEYS,
            "points",
            "exp(intercept) AS day_1_revenue",
            "pow(2, slope) AS doubling_growth",
            f"exp(intercept) * pow({settings.horizon:d}, slope) AS predicted_revenue",
        )
    )
