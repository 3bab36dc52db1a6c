"""Bootstrap confidence intervals for growth multiples, resampled at the install level."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from recoup.functions import alias_exprs
from recoup.functions.amounts import to_minor_units
from recoup.functions.by_day import map_by_day
from recoup.keys import APP_PLATFORM_KEYS
from recoup.operators.curves import with_growth
from recoup.operators.joins import num_shuffle_partitions
from recoup.operators.reshape import unpack_days
from recoup.operators.revenue import aggregate_per_install, revenue_through
from recoup.operators.scope import is_mature, paid_installs
from recoup.settings import DEFAULT_SETTINGS, Settings
from recoup.sources.warehouse import Source, Warehouse

DRAW_BITS = 32

# A Poisson(1) sample exceeds this value with probability below 2**-32.
MAX_WEIGHT = 12


def growth_bootstrap_intervals(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    resamples: int = 200,
) -> DataFrame:
    """Compute 95% confidence intervals for mature growth per app and platform with a Poisson bootstrap of installs."""
    tables = Warehouse.open(spark, source)
    installs = paid_installs(tables["installs"], settings).filter(is_mature(settings))
    installs = installs.selectExpr("install_pk", "install_date", *APP_PLATFORM_KEYS)
    revenue_exprs = {
        f"through_{day}": to_minor_units(revenue_through(day))
        for day in settings.report_days
    }
    curve_expr = map_by_day(settings.report_days, "sum(weight * through_{})".format)
    curves = (
        _poisson_resample(
            aggregate_per_install(installs, tables["user_revenue"], **revenue_exprs),
            list(revenue_exprs),
            resamples,
        )
        .groupBy(*APP_PLATFORM_KEYS, "resample")
        .agg(*alias_exprs(installs="count(*)", curve=curve_expr))
    )
    multiples = unpack_days(
        with_growth(curves, "curve", settings),
        (*APP_PLATFORM_KEYS, "resample", "installs"),
        settings.checkpoints,
        revenue="curve[day]",
        multiple="growth[day]",
    )
    summary_aggs = alias_exprs(
        installs="max(installs) FILTER (WHERE resample = 0)",
        growth="max(multiple) FILTER (WHERE resample = 0 AND revenue > 0)",
        growth_low="percentile(multiple, 0.025) FILTER (WHERE resample > 0)",
        growth_high="percentile(multiple, 0.975) FILTER (WHERE resample > 0)",
    )
    return (
        multiples.groupBy(*APP_PLATFORM_KEYS, "day")
        .agg(*summary_aggs)
        .filter("growth IS NOT NULL")
    )


def _poisson_resample(
    installs: DataFrame, amount_cols: Sequence[str], resamples: int
) -> DataFrame:
    """Return each install with its ``weight`` per ``resample``; resample 0 is the original data.

    Weights are Poisson samples derived from a hash of the key, so they are deterministic and need no coordination
    between tasks. Installs whose amounts are all 0 do not affect any sum and appear only in resample 0.
    """
    has_nonzero_amount = " OR ".join(f"{col} != 0" for col in amount_cols)
    return (
        # Set an explicit partition count so AQE does not coalesce the small shuffle before the explode.
        installs.repartition(num_shuffle_partitions(installs), "install_pk")
        .selectExpr(
            "*",
            f"explode(sequence(0, IF({has_nonzero_amount}, {resamples:d}, 0))) AS resample",
        )
        .selectExpr(
            "*",
            f"shiftrightunsigned(xxhash64(install_pk, resample), {64 - DRAW_BITS}) AS draw",
        )
        .selectExpr(
            "*", f"IF(resample = 0, 1, {_poisson_weight_expr('draw')}) AS weight"
        )
        .filter("weight > 0")
    )


def _poisson_weight_expr(draw_col: str) -> str:
    when_clauses, cdf = [], 0.0
    for count in range(MAX_WEIGHT):
        cdf += math.exp(-1) / math.factorial(count)
        when_clauses.append(
            f"WHEN {draw_col} < {round(cdf * 2**DRAW_BITS)}L THEN {count}"
        )
    return f"CASE {' '.join(when_clauses)} ELSE {MAX_WEIGHT} END"
