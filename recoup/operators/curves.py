"""Cumulative revenue curves and their growth multiples.

All inputs are pre-aggregated per key and day, so every window and array is bounded by the number of calendar days.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from recoup.functions import alias_exprs
from recoup.functions.amounts import (
    cast_money,
    sum_money,
    infer_money_type,
    safe_divide,
)
from recoup.functions.by_day import map_by_day
from recoup.functions.dates import is_observed, last_observed_day
from recoup.functions.windows import ordered_window, cumulative_window, partition_window
from recoup.keys import COHORT_KEYS
from recoup.settings import Settings

SIZED_COHORT_KEYS = (*COHORT_KEYS, "install_week", "installs")


def day_spine(cohorts_df: DataFrame, last_day: int) -> DataFrame:
    """Explode each row into one row per ``day`` from 0 through ``last_day``."""
    return cohorts_df.selectExpr("*", f"explode(sequence(0, {last_day:d})) AS day")


def with_cumulative_revenue(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``revenue_cumulative``, the running total of ``revenue_on_day``."""
    running_total = cast_money(
        f"sum(revenue_on_day) {cumulative_window(keys)}",
        infer_money_type(daily_df, "revenue_on_day"),
    )
    return daily_df.selectExpr("*", f"{running_total} AS revenue_cumulative")


def densify(sparse_df: DataFrame, keys: Sequence[str], last_day: int) -> DataFrame:
    """Return ``revenue_on_day`` and ``revenue_cumulative`` for every key and ``day`` from 0 through ``last_day``.

    Missing days are filled with 0 revenue. Amounts on out-of-range days are ignored, but their key still appears in
    the output. Each input row is exploded to fill the preceding gap, and the last row also fills the remaining days,
    so only the sparse rows are shuffled and sorted.
    """
    in_range = f"day BETWEEN 0 AND {last_day:d}"
    prev_cumulative = cast_money(
        "revenue_cumulative - revenue_on_day",
        infer_money_type(sparse_df, "revenue_on_day"),
    )
    normalized_df = sparse_df.selectExpr(
        *keys,
        f"IF({in_range}, day, -1) AS day",
        f"IF({in_range}, coalesce(revenue_on_day, 0), 0) AS revenue_on_day",
    )
    return (
        with_cumulative_revenue(normalized_df, keys)
        .selectExpr(
            "*",
            f"lag(day, 1, -1) {ordered_window(keys)} + 1 AS from_day",
            f"IF(lead(day) {ordered_window(keys)} IS NULL, {last_day:d}, day) AS to_day",
        )
        .filter("from_day <= to_day")
        .selectExpr("*", "explode(sequence(from_day, to_day)) AS age")
        .selectExpr(
            *keys,
            "age AS day",
            "IF(age = day, revenue_on_day, 0) AS revenue_on_day",
            f"IF(age < day, {prev_cumulative}, revenue_cumulative) AS revenue_cumulative",
        )
    )


def daily_curves(sized_cohorts_df: DataFrame, settings: Settings) -> DataFrame:
    """Build a dense cumulative curve for each daily cohort with a non-null tier, up to its last observed day."""
    return (
        densify(
            sized_cohorts_df.filter("tier IS NOT NULL"),
            SIZED_COHORT_KEYS,
            settings.horizon,
        )
        .filter(is_observed("day", settings.run_date))
        .selectExpr(
            *COHORT_KEYS, "day", "install_week", "installs", "revenue_cumulative"
        )
    )


def weekly_curves(
    sized_cohorts_df: DataFrame, keys: Sequence[str], settings: Settings
) -> DataFrame:
    """Sum the daily curves and their installs per ``keys`` and ``day``, up to the horizon.

    A cohort contributes revenue only on fully observed days, so an immature curve declines as its cohorts drop out
    and ends at 0. Cohorts with a null tier contribute installs but no revenue. The daily curves are never built: each
    amount becomes a positive delta at its cohort age and a negative delta on the cohort's first unobserved day.
    """
    distinct_cohorts = f"collect_set(struct({', '.join(COHORT_KEYS)}, installs)) {partition_window(keys)}"
    last_day = last_observed_day(settings.run_date)
    amount = (
        f"IF(tier IS NOT NULL AND day BETWEEN 0 AND {last_day}, revenue_on_day, NULL)"
    )
    deltas_df = (
        sized_cohorts_df.selectExpr(
            "*",
            f"aggregate({distinct_cohorts}, 0L, (so_far, cohort) -> so_far + cohort.installs) AS size",
        )
        .selectExpr(
            *keys,
            "size AS installs",
            f"stack(2, day, {amount}, {last_day} + 1, -{amount}) AS (day, change)",
        )
        .groupBy(*keys, "installs", "day")
        .agg(
            *alias_exprs(
                revenue_on_day=sum_money(
                    "change", kind=infer_money_type(sized_cohorts_df, "revenue_on_day")
                )
            )
        )
    )
    return densify(deltas_df, (*keys, "installs"), settings.horizon).drop(
        "revenue_on_day"
    )


def checkpoint_totals(
    sparse_df: DataFrame, keys: Sequence[str], days: Sequence[int], **extra_aggs: str
) -> DataFrame:
    """Aggregate to one row per key, with a ``curve`` map of the cumulative revenue at each of ``days``.

    ``extra_aggs`` are additional aggregate expressions to compute per key.
    """
    money_type = infer_money_type(sparse_df, "revenue_on_day")
    curve = map_by_day(
        days,
        lambda day: sum_money(
            "revenue_on_day", f"day BETWEEN 0 AND {day:d}", money_type
        ),
    )
    return sparse_df.groupBy(*keys).agg(*alias_exprs(curve=curve, **extra_aggs))


def with_growth(curves_df: DataFrame, curve_col: str, settings: Settings) -> DataFrame:
    """Add ``growth``, the ratio of ``curve_col`` at the horizon to its value at each checkpoint."""
    growth = map_by_day(
        settings.checkpoints,
        lambda day: safe_divide(
            f"{curve_col}[{settings.horizon:d}]", f"{curve_col}[{day:d}]"
        ),
    )
    return curves_df.selectExpr("*", f"{growth} AS growth")
