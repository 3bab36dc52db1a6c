"""Campaign budget allocation under diminishing returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from recoup.analytics.payback import (
    aggregate_campaign_forecasts,
    campaign_payback_status,
)
from recoup.functions import alias_exprs
from recoup.functions.amounts import clip, safe_divide
from recoup.keys import CAMPAIGN_KEYS
from recoup.operators.ordered import ranges_by_magnitude, running_totals
from recoup.runtime import materialize
from recoup.settings import DEFAULT_SETTINGS, Settings
from recoup.sources.warehouse import Source


def allocate_budget(
    campaigns: DataFrame, floor: float = 0.5, ceiling: float = 2.0
) -> DataFrame:
    """Allocate each app's ``cost`` across its campaigns to maximise total expected revenue.

    A campaign given ``m`` times its cost is assumed to earn ``sqrt(m)`` times its ``predicted_revenue``, which must
    be positive. At the optimum, all campaigns not at a bound have the same marginal return, so ``m`` is the squared
    return on cost (``appeal``) divided by a per-app threshold, clipped to the bounds.
    """
    if not 0 < floor < 1 < ceiling:
        raise ValueError("the budget bounds must satisfy 0 < floor < 1 < ceiling")
    low, high = f"{floor}D", f"{ceiling}D"
    scored_campaigns = materialize(
        campaigns.selectExpr(
            "*", f"pow({safe_divide('predicted_revenue', 'cost')}, 2) AS appeal"
        )
    )
    app_thresholds = broadcast(_solve_budget_thresholds(scored_campaigns, low, high))
    return (
        scored_campaigns.join(app_thresholds, "app_name")
        .selectExpr("*", f"{clip('appeal / threshold', low, high)} AS multiple")
        .selectExpr(
            *CAMPAIGN_KEYS,
            "cost",
            "cost * multiple AS budget",
            "predicted_revenue * sqrt(multiple) AS expected_revenue",
        )
    )


def _solve_budget_thresholds(
    scored_campaigns: DataFrame, low: str, high: str
) -> DataFrame:
    """Solve in closed form for the threshold at which each app's total budget equals its cost.

    As the threshold rises from 0, each campaign has two breakpoints (``bend``): where it drops below the ceiling
    and where it reaches the floor. Between consecutive breakpoints an app spends ``fixed + free / threshold``, and
    both terms are running totals over the breakpoints.
    """
    breakpoints = scored_campaigns.selectExpr(
        "app_name",
        f"""stack(2, appeal / {high}, cost * appeal, -{high} * cost, double(cost),
                     appeal / {low}, -cost * appeal, {low} * cost, 0D) AS (bend, free_step, fixed_step, cost_step)""",
    )
    step_cols = {"free": "free_step", "fixed": "fixed_step", "cost": "cost_step"}
    distinct_breakpoints = breakpoints.groupBy("app_name", "bend").agg(
        *alias_exprs(**{col: f"sum({col})" for col in step_cols.values()})
    )
    segments = running_totals(
        ranges_by_magnitude(distinct_breakpoints, "bend"),
        ["app_name"],
        "bend",
        **step_cols,
    )
    remaining_budget = f"((1 - {high}) * cost_overall - fixed)"
    exhausts_budget = f"free / bend >= {remaining_budget}"
    solutions = segments.groupBy("app_name").agg(
        *alias_exprs(
            solution=f"max_by({safe_divide('free', remaining_budget)}, bend) FILTER (WHERE {exhausts_budget})",
            bend_before=f"max(bend) FILTER (WHERE {exhausts_budget})",
            bend_after=f"min(bend) FILTER (WHERE NOT ({exhausts_budget}))",
        )
    )
    threshold = clip("coalesce(solution, bend_before)", "bend_before", "bend_after")
    return solutions.selectExpr("app_name", f"{threshold} AS threshold")


def campaign_budget_allocation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each campaign's optimal budget, between half and twice its cost, keeping each app's total unchanged."""
    campaigns = aggregate_campaign_forecasts(
        campaign_payback_status(spark, source, settings)
    )
    return allocate_budget(campaigns.filter("predicted_revenue > 0"))
