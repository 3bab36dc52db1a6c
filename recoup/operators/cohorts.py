"""Aggregate row-level tables to cohort totals. Downstream row counts scale with the date range and the
number of campaigns rather than the number of installs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from recoup.functions import alias_exprs
from recoup.functions.amounts import cast_money, sum_money, infer_money_type
from recoup.functions.dates import date_literal, week_start
from recoup.keys import BUY_KEYS, COHORT_KEYS, LABELLED_BUY_KEYS
from recoup.operators.joins import preaggregate_hot_keys, has_many_rows, null_safe_join
from recoup.operators.lookups import with_campaign_label, with_tier
from recoup.operators.scope import is_recent_campaign, on_days, paid_attribution
from recoup.settings import Settings

INSTALL_WEEK_SQL = f"{week_start('install_date')} AS install_week"


def cohort_revenue(tiered_revenue: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum ``revenue_on_day`` per daily cohort, ``day`` and any ``by`` columns; null if all amounts are null."""
    return (
        tiered_revenue.groupBy(*COHORT_KEYS, "day", *by)
        .agg(
            *alias_exprs(
                revenue_on_day=cast_money(
                    "sum(revenue)", infer_money_type(tiered_revenue, "revenue")
                )
            )
        )
        .selectExpr(*COHORT_KEYS, "day", *by, INSTALL_WEEK_SQL, "revenue_on_day")
    )


def cohort_sizes(
    attribution: DataFrame, country_tier: DataFrame, settings: Settings
) -> DataFrame:
    """Return ``installs`` per paid daily cohort, as reported by the attribution provider at age 0."""
    day_0_rows = paid_attribution(attribution, settings).filter(
        f"day = 0 AND install_date >= {date_literal(settings.history_start)}"
    )
    return (
        with_tier(day_0_rows, country_tier)
        .groupBy(*COHORT_KEYS)
        .agg(*alias_exprs(installs="sum(users)"))
    )


def with_cohort_size(revenue: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add each cohort's ``installs``. The join is null-safe, so cohorts with a null tier still match."""
    return null_safe_join(revenue, sizes, COHORT_KEYS, "left")


def filter_large_cohorts(
    revenue: DataFrame, sizes: DataFrame, settings: Settings
) -> DataFrame:
    """Add each cohort's ``installs`` and drop cohorts of small or unknown size, whose revenue is noisy."""
    return with_cohort_size(revenue, sizes).filter(
        f"installs > {settings.min_installs:d}"
    )


def recent_checkpoint_rows(
    attribution: DataFrame, country_tier: DataFrame, settings: Settings
) -> DataFrame:
    """Return the report's input: paid attribution rows for recent campaigns at each checkpoint, with their tier."""
    report_filter = is_recent_campaign(settings) & on_days(settings.checkpoints)
    return with_tier(
        paid_attribution(attribution, settings).filter(report_filter), country_tier
    )


def buy_actuals(
    attribution: DataFrame, country_tier: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate ``cost``, ``installs`` and ``revenue_cumulative`` per recent buy and checkpoint.

    Large inputs are repartitioned by the buy keys alone, so collecting a buy's checkpoints later needs no second
    shuffle.
    """
    rows = recent_checkpoint_rows(attribution, country_tier, settings)
    if not has_many_rows(attribution):
        return buy_totals(rows)
    columns = (*BUY_KEYS, "day", "cost", "users", "revenue")
    buy_hash = f"xxhash64({', '.join(BUY_KEYS)})"
    preaggregated = preaggregate_hot_keys(
        rows.select(*columns),
        buy_hash,
        lambda hot_rows: buy_totals(hot_rows).toDF(*columns),
    )
    return buy_totals(preaggregated.repartition(*BUY_KEYS))


def buy_totals(tiered_rows: DataFrame) -> DataFrame:
    """Aggregate tiered paid attribution rows to ``cost``, ``installs`` and ``revenue_cumulative`` per buy and age."""
    cost, revenue = (
        sum_money(column, kind=infer_money_type(tiered_rows, column))
        for column in ("cost", "revenue")
    )
    return tiered_rows.groupBy(*BUY_KEYS, "day").agg(
        *alias_exprs(cost=cost, installs="sum(users)", revenue_cumulative=revenue)
    )


def label_actuals(
    actuals: DataFrame, campaign_type: DataFrame, network_groups: DataFrame
) -> DataFrame:
    """Add ``campaign_type``, ``network_group`` and ``install_week`` to the output of ``buy_actuals``."""
    measures = ("cost", "installs", "revenue_cumulative")
    with_campaign_type = with_campaign_label(
        actuals, campaign_type, "campaign_type", measures
    )
    with_network_group = with_campaign_label(
        with_campaign_type, network_groups, "network_group", measures
    )
    return with_network_group.selectExpr(
        *LABELLED_BUY_KEYS, "day", INSTALL_WEEK_SQL, *measures
    )


def cohort_cost(
    attribution: DataFrame, keys: Sequence[str], settings: Settings
) -> DataFrame:
    """Sum paid ``cost`` per key, keeping positive totals. The provider repeats cost at every age, so age 0 is used."""
    return (
        paid_attribution(attribution, settings)
        .filter("day = 0 AND install_date IS NOT NULL")
        .groupBy(*keys)
        .agg(*alias_exprs(cost=sum_money("cost")))
        .filter("cost > 0")
    )
