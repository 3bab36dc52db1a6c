"""Approximate distinct counts, percentiles and heavy hitters using fixed-size sketches with map-side aggregation."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from recoup.functions import alias_exprs
from recoup.functions.amounts import sum_money
from recoup.functions.dates import date_literal, sql_int_list, is_observed, month_start
from recoup.functions.grouping import rollup_level
from recoup.functions.windows import trailing_days_window
from recoup.keys import NETWORK_COHORT_KEYS
from recoup.operators.revenue import aggregate_per_install, revenue_through
from recoup.operators.scope import paid_installs
from recoup.plans.extracts import paid_revenue
from recoup.settings import DEFAULT_SETTINGS, Settings
from recoup.sources.warehouse import Source, Warehouse

# A HyperLogLog sketch with 2**13 registers has a standard error of about 1.2%.
EARNERS_SKETCH = "hll_sketch_agg(install_pk, 13)"

QUANTILE_DAYS = (7, 30, 90, 270)
PERCENTILES = (50, 75, 90, 99)

# Accuracy of percentile_approx: the relative rank error is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000

# Each input split produces one sketch per month. Spread the merge over this many tasks so no task receives them all.
MERGE_PARTITIONS = 256


def approx_cohort_earners(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate distinct revenue-generating installs per app, network and month, with deduplicated rollup totals."""
    rollup_keys = ("app_name", "source", "revenue_month")
    return (
        paid_revenue(
            Warehouse.open(spark, source),
            settings,
            rows="revenue > 0 AND date IS NOT NULL",
        )
        .groupBy("app_name", "source", *alias_exprs(revenue_month=month_start("date")))
        .agg(*alias_exprs(revenue="sum(revenue)", sketch=EARNERS_SKETCH))
        .rollup(*rollup_keys)
        .agg(
            *alias_exprs(
                level=rollup_level(rollup_keys),
                revenue=sum_money("revenue"),
                sketch="hll_union_agg(sketch)",
            )
        )
        .selectExpr(
            "level", *rollup_keys, "revenue", "hll_sketch_estimate(sketch) AS earners"
        )
    )


def approx_rolling_earners(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate distinct installs with revenue in the trailing 1, 7 and 28 days, per app, platform and date."""
    keys = ("app_name", "platform")

    def earners_expr(days: int) -> str:
        return f"hll_sketch_estimate(hll_union_agg(sketch) {trailing_days_window(keys, 'date', days)}) AS earners_{days}"

    start_date = date_literal(settings.history_start - timedelta(27))
    end_date = date_literal(settings.last_finished_date)
    return (
        paid_revenue(
            Warehouse.open(spark, source),
            settings,
            rows=f"revenue > 0 AND date BETWEEN {start_date} AND {end_date}",
        )
        .groupBy(*keys, "date")
        .agg(*alias_exprs(sketch=EARNERS_SKETCH))
        .selectExpr(
            *keys,
            "date",
            "hll_sketch_estimate(sketch) AS earners_1",
            earners_expr(7),
            earners_expr(28),
        )
        .filter(f"date >= {date_literal(settings.history_start)}")
    )


def approx_install_value_quantiles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate install value percentiles at four ages per app, platform and network, including zero-revenue installs."""
    tables = Warehouse.open(spark, source)
    installs_df = paid_installs(tables["installs"], settings).selectExpr(
        "install_pk", *NETWORK_COHORT_KEYS
    )
    revenue_aggs = {f"through_{day}": revenue_through(day) for day in QUANTILE_DAYS}
    stack_args = ", ".join(f"{day}, through_{day}" for day in QUANTILE_DAYS)
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in PERCENTILES)
    percentile_pairs = f"arrays_zip(array({sql_int_list(PERCENTILES)}), quantiles)"
    keys = ("app_name", "platform", "source", "day")
    return (
        aggregate_per_install(installs_df, tables["user_revenue"], **revenue_aggs)
        .selectExpr(
            *NETWORK_COHORT_KEYS,
            f"stack({len(QUANTILE_DAYS)}, {stack_args}) AS (day, value)",
        )
        .filter(is_observed("day", settings.run_date))
        .groupBy(*keys)
        .agg(
            *alias_exprs(
                installs="count(*)",
                quantiles=f"percentile_approx(value, array({probabilities}), {RANK_ACCURACY})",
            )
        )
        .selectExpr("*", f"inline({percentile_pairs}) AS (percentile, install_value)")
        .selectExpr(*keys, "percentile", "installs", "install_value")
    )


def approx_heavy_installs(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    share: float = 0.002,
) -> DataFrame:
    """Find skewed install keys, such as catch-all IDs, that account for a large share of a month's revenue rows.

    Returns every key above ``share`` of the month's rows and none below half of ``share``. The frequent-items sketch
    is sized to keep the count error below a quarter of ``share``, and the threshold is midway between the two bounds.
    """
    max_tracked = math.ceil(12 / share)
    top_k = math.ceil(2 / share)
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    start_date = date_literal(settings.history_start)
    end_date = date_literal(settings.last_finished_date)
    return (
        Warehouse.open(spark, source)["user_revenue"]
        .filter(f"install_pk IS NOT NULL AND date BETWEEN {start_date} AND {end_date}")
        .select(
            "install_pk",
            *alias_exprs(
                revenue_month=month_start("date"),
                merger=f"spark_partition_id() % {MERGE_PARTITIONS}",
            ),
        )
        .groupBy("revenue_month", "merger")
        .agg(
            *alias_exprs(
                month_rows="count(*)",
                sketch=f"approx_top_k_accumulate(install_pk, {max_tracked})",
            )
        )
        .groupBy("revenue_month")
        .agg(*alias_exprs(month_rows="sum(month_rows)", heaviest=top_k_expr))
        .selectExpr("*", "inline(heaviest) AS (install_pk, estimated_rows)")
        .filter(f"estimated_rows > {0.75 * share}D * month_rows")
        .selectExpr("revenue_month", "install_pk", "month_rows", "estimated_rows")
    )
