"""Extrapolate incomplete revenue curves to the horizon using geometric decay.

The input has one row per curve, where ``curve`` is an array of cumulative revenue starting at day 0. Each
array added by a later step is indexed by the same days.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from recoup.functions.amounts import (
    cast_money,
    infer_money_type,
    positive_or_null,
    safe_divide,
)
from recoup.functions.by_day import array_mean, scan_by_day
from recoup.functions.windows import partition_window


def with_increments(curves: DataFrame) -> DataFrame:
    """Add the daily ``increments``. Non-positive values become null, since those days may just be unobserved."""
    increment = cast_money(
        positive_or_null("(today - get(curve, age - 1))"),
        infer_money_type(curves, "curve"),
    )
    return curves.selectExpr(
        "*", f"transform(curve, (today, age) -> {increment}) AS increments"
    )


def with_decay_ratios(curves: DataFrame) -> DataFrame:
    """Add the day-over-day ``ratios`` of the increments. A ratio is null if either increment is missing."""
    daily_ratio = safe_divide("today", "get(increments, age - 1)")
    return curves.selectExpr(
        "*", f"transform(increments, (today, age) -> {daily_ratio}) AS ratios"
    )


def with_curve_decay(curves: DataFrame, decay_start: int | str) -> DataFrame:
    """Add each curve's mean ratio, ``curve_decay``, and the number of ``ratios_used``.

    Ratios start at day 2. The first ``decay_start`` of them (an integer or a column name) are excluded
    because early revenue decays faster than the tail.
    """
    tail_ratios = f"filter(ratios, (today, age) -> age >= {decay_start} + 2 AND today IS NOT NULL)"
    return curves.selectExpr(
        "*",
        f"bigint(array_size({tail_ratios})) AS ratios_used",
        f"{array_mean(tail_ratios)} AS curve_decay",
    )


def with_shared_decay(curves: DataFrame, pool: Sequence[str] = ()) -> DataFrame:
    """Add ``decay``: the unweighted, uncapped mean of ``curve_decay`` per ``pool`` partition, or globally by default."""
    if pool:
        return curves.selectExpr(
            "*", f"avg(curve_decay) {partition_window(pool)} AS decay"
        )
    return curves.withColumn("decay", curves.selectExpr("avg(curve_decay)").scalar())


def fill_increments(curves: DataFrame) -> DataFrame:
    """Add ``filled``, imputing each missing increment as ``decay`` times the previous one. Day 1 is never imputed."""
    filled = scan_by_day(
        "increments", on_day_0="NULL", step="coalesce(today, yesterday * decay)"
    )
    return curves.selectExpr("*", f"{filled} AS filled")


def rebuild_curves(curves: DataFrame) -> DataFrame:
    """Add ``completed``: day-0 revenue plus the cumulative sum of ``filled``, null from the first null increment on."""
    completed = scan_by_day("filled", on_day_0="curve[0]", step="yesterday + today")
    return curves.selectExpr("*", f"{completed} AS completed")


def complete_curves(
    curves: DataFrame, decay_start: int | str, pool: Sequence[str] = ()
) -> DataFrame:
    """Add ``completed`` and all its intermediate columns. Spark prunes any that are unused."""
    return (
        curves.transform(with_increments)
        .transform(with_decay_ratios)
        .transform(with_curve_decay, decay_start)
        .transform(with_shared_decay, pool)
        .transform(fill_increments)
        .transform(rebuild_curves)
    )
