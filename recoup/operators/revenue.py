"""Joins between revenue rows and their installs, the pipeline's only large join.

The join key can be heavily skewed: a single install, such as a catch-all ID, may account for a large share of all
revenue rows. Rows for these hot keys are always spread across multiple tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, trunc

from recoup.functions import alias_exprs
from recoup.functions.amounts import sum_money
from recoup.functions.dates import cohort_age
from recoup.operators.joins import (
    FEW_ROWS,
    KeySet,
    broadcast_limit,
    estimated_bytes,
    hash_join,
    estimate_salt_buckets,
    in_ranges_sql,
    build_key_prefilter,
    filter_by_keys,
    salt_hot_keys,
    min_tasks_for_rows,
)
from recoup.operators.lookups import with_tier

COHORT_AGE_SQL = f"{cohort_age()} AS day"

# Assumed size of one install field, used to compare a row count with a limit in bytes.
BYTES_PER_FIELD = 16

# Minimum ratio of the installs' in-memory size to their compressed file size, on which size estimates are based.
DECOMPRESSION_FACTOR = 10

# Maximum number of key ranges pushed down to the revenue scan.
MAX_KEY_RANGES = 3


def join_installs(
    revenue: DataFrame,
    installs: DataFrame,
    how: str = "inner",
    country_tier: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join revenue rows to their installs in at most one shuffle.

    No shuffle is needed if one side is within the broadcast threshold, by size estimate or row count. Otherwise, only
    hot keys are salted, and rows that cannot match any install are dropped at the scan. Revenue is not sorted, and
    the task count scales with the number of installs. Filter the revenue first, as later filters are not pushed down
    to the scan. Pass ``country_tier`` to add the tier.
    """

    def with_optional_tier(df: DataFrame) -> DataFrame:
        return df if country_tier is None else with_tier(df, country_tier)

    threshold = broadcast_limit(revenue.sparkSession)
    if estimated_bytes(installs) * DECOMPRESSION_FACTOR <= threshold or (
        how == "inner" and estimated_bytes(revenue) <= threshold
    ):
        return with_optional_tier(revenue.join(installs, "install_pk", how))
    is_incremental_load = estimated_bytes(revenue) < estimated_bytes(installs)
    if how == "inner":
        if is_incremental_load:
            return with_optional_tier(_join_incremental_load(revenue, installs))
        install_count, key_ranges = _install_count_and_key_ranges(installs)
        revenue = revenue.filter(in_ranges_sql("install_pk", key_ranges))
    else:
        install_count = installs.count()
    if install_count * len(installs.columns) * BYTES_PER_FIELD <= threshold:
        return with_optional_tier(revenue.join(broadcast(installs), "install_pk", how))
    tasks = min_tasks_for_rows(install_count)
    # No broadcast size limit applies here, so look up the tier once per install instead of once per revenue row.
    salted_df, replicated_df, salt_cols = salt_hot_keys(
        revenue, with_optional_tier(installs), "install_pk", "date", tasks=tasks
    )
    if is_incremental_load:
        return salted_df.join(replicated_df, ["install_pk", *salt_cols], how).drop(
            *salt_cols
        )
    if how == "inner":
        salted_df = salted_df.join(*build_key_prefilter(installs, "install_pk"), "semi")
    return hash_join(
        salted_df, replicated_df, ["install_pk", *salt_cols], how, tasks
    ).drop(*salt_cols)


def join_bucketed(
    bucketed_revenue_df: DataFrame,
    hot_revenue_df: DataFrame,
    hot_keys: KeySet,
    installs: DataFrame,
) -> DataFrame:
    """Inner-join installs to both the co-bucketed revenue and the separately stored hot-key revenue.

    No shuffle is needed if the hot installs are small enough to broadcast. Otherwise, their rows are salted.
    """
    _, key_ranges = _install_count_and_key_ranges(installs)
    non_hot_df = bucketed_revenue_df.filter(
        in_ranges_sql("install_pk", key_ranges)
    ).join(installs, "install_pk")
    hot_installs_df = filter_by_keys(installs, hot_keys)
    if hot_keys.values.count() <= FEW_ROWS:
        return non_hot_df.unionByName(
            hot_revenue_df.join(broadcast(hot_installs_df), "install_pk")
        )
    return non_hot_df.unionByName(join_installs(hot_revenue_df, hot_installs_df))


def _join_incremental_load(batch_df: DataFrame, installs: DataFrame) -> DataFrame:
    """Join a revenue batch that is smaller than the installs. Installs bucketed by the join key are not shuffled.

    Salting would prevent a bucketed join, so the few hot keys are handled in a separate broadcast join.
    """
    hot_keys = [
        key for key in estimate_salt_buckets(batch_df, "install_pk") if key is not None
    ]
    is_hot = col("install_pk").isin(hot_keys)
    non_hot_df = batch_df.filter(~is_hot).join(installs, "install_pk")
    return non_hot_df.unionByName(
        batch_df.filter(is_hot).join(broadcast(installs.filter(is_hot)), "install_pk")
    )


def _install_count_and_key_ranges(
    installs: DataFrame,
) -> tuple[int, list[tuple[int, int]]]:
    """Return the install count and up to ``MAX_KEY_RANGES`` ranges that cover all install keys.

    Keys are usually assigned chronologically, so filtering by install date leaves wide gaps between them. If they
    are not, the ranges simply cover the whole key space.
    """
    agg_exprs = alias_exprs(
        installs="count(*)", low="min(install_pk)", high="max(install_pk)"
    )
    monthly_stats = (
        installs.filter("install_pk IS NOT NULL")
        .groupBy(trunc("install_date", "month"))
        .agg(*agg_exprs)
        .collect()
    )
    return sum(row.installs for row in monthly_stats), merge_ranges(
        [(row.low, row.high) for row in monthly_stats], MAX_KEY_RANGES
    )


def merge_ranges(
    ranges: list[tuple[int, int]], max_ranges: int
) -> list[tuple[int, int]]:
    """Merge ``ranges`` into at most ``max_ranges`` covering ranges, split at the widest gaps."""
    if not ranges:
        return []
    lows, highs = (sorted(bounds) for bounds in zip(*ranges, strict=True))
    gaps = [
        (high, low)
        for high, low in zip(highs, lows[1:], strict=False)
        if high + 1 < low
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    bounds = sorted(
        [lows[0], *(bound for gap in widest_gaps for bound in gap), highs[-1]]
    )
    return list(zip(bounds[::2], bounds[1::2], strict=True))


def revenue_through(day: int) -> str:
    """Return a SQL aggregate over ``install_revenue`` that sums net revenue for cohort ages 0 through ``day``."""
    return sum_money("revenue", f"day BETWEEN 0 AND {day:d}")


def install_revenue(
    installs: DataFrame, user_revenue: DataFrame, country_tier: DataFrame | None = None
) -> DataFrame:
    """Return the revenue rows of the given installs, with the install columns and the cohort age as ``day``."""
    return join_installs(user_revenue, installs, country_tier=country_tier).selectExpr(
        "*", COHORT_AGE_SQL
    )


def installs_and_revenue(installs: DataFrame, user_revenue: DataFrame) -> DataFrame:
    """Union ``install_revenue`` with one row per install, which has ``installs`` set to 1 and a null ``day``.

    A single aggregation can then count installs, including those without revenue, and sum their revenue.
    """
    install_counts_df = installs.selectExpr("*", "1 AS installs")
    return install_revenue(installs, user_revenue).unionByName(
        install_counts_df, allowMissingColumns=True
    )


def aggregate_per_install(
    installs: DataFrame, user_revenue: DataFrame, **measures: str
) -> DataFrame:
    """Aggregate ``installs_and_revenue`` to one row per install, including installs without revenue."""
    return (
        installs_and_revenue(installs, user_revenue)
        .groupBy(*installs.columns)
        .agg(*alias_exprs(**measures))
    )


def daily_revenue(user_revenue: DataFrame, **extras: str) -> DataFrame:
    """Sum net ``revenue`` to one row per install and date, dropping rows where either key is null."""
    valid_df = user_revenue.filter("install_pk IS NOT NULL AND date IS NOT NULL")
    return valid_df.groupBy("install_pk", "date").agg(
        *alias_exprs(**extras, revenue=sum_money("revenue"))
    )
