"""Install-level revenue, cost allocation and revenue concentration."""

from pyspark.sql import DataFrame, SparkSession

from recoup.functions import alias_exprs
from recoup.functions.amounts import (
    clip,
    from_minor_units,
    to_minor_units,
    cast_money,
    sum_money,
    safe_divide,
)
from recoup.functions.dates import (
    MAX_BLOCK_DAYS,
    date_block_index,
    count_distinct_dates_in_block,
    is_observed,
)
from recoup.keys import NETWORK_COHORT_KEYS
from recoup.operators.cohorts import cohort_cost
from recoup.operators.ordered import (
    ranges_by_magnitude,
    ranges_by_quantile,
    running_totals,
)
from recoup.operators.revenue import (
    installs_and_revenue,
    aggregate_per_install,
    revenue_through,
)
from recoup.operators.scope import is_before_run_date, paid_installs
from recoup.runtime import output_folder
from recoup.settings import DEFAULT_SETTINGS, Settings
from recoup.sources.tables import publish
from recoup.sources.warehouse import Source, Warehouse

VALUE_DAYS = (1, 7, 30, 90, 180, 270)


def install_checkpoint_values(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Publish and return each paid install's cumulative revenue at ``VALUE_DAYS``; null for ages not yet reached."""
    tables = Warehouse.open(spark, source)
    installs = paid_installs(tables["installs"], settings).filter(
        "install_date IS NOT NULL"
    )
    install_keys = ("install_pk", *NETWORK_COHORT_KEYS)
    is_earning_day = "day >= 0 AND revenue > 0"
    block_aggs = alias_exprs(
        **{f"revenue_{day}": revenue_through(day) for day in VALUE_DAYS},
        earning_days=count_distinct_dates_in_block("date", where=is_earning_day),
        last_earning_day=f"max(day) FILTER (WHERE {is_earning_day})",
    )
    revenue_exprs = {
        f"revenue_{day}": f"IF({is_observed(day, settings.run_date)}, {sum_money(f'revenue_{day}')}, NULL)"
        for day in VALUE_DAYS
    }
    install_values = (
        installs_and_revenue(
            installs.selectExpr(*install_keys),
            tables["user_revenue"].filter(is_before_run_date(settings)),
        )
        .groupBy(
            *install_keys, *alias_exprs(block=date_block_index("date", MAX_BLOCK_DAYS))
        )
        .agg(*block_aggs)
        .groupBy(*install_keys)
        .agg(
            *alias_exprs(
                **revenue_exprs,
                earning_days="sum(earning_days)",
                last_earning_day="max(last_earning_day)",
            )
        )
    )
    return publish(install_values, output_folder(spark, output), "install_values")


def install_cost_allocation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Allocate each cohort's spend across its installs with no rounding loss, and flag those that have paid back.

    The remainder of the even split is distributed, one minor unit each, to the installs with the lowest keys.
    """
    tables = Warehouse.open(spark, source)
    cohort_keys = [*NETWORK_COHORT_KEYS, "country_code"]
    installs = paid_installs(tables["installs"], settings).dropna(subset=cohort_keys)
    spend = cohort_cost(tables["attribution"], cohort_keys, settings)
    spend = spend.selectExpr(*cohort_keys, f"{to_minor_units('cost')} AS units")
    ranked_installs = running_totals(
        ranges_by_quantile(installs, "install_pk"),
        cohort_keys,
        "install_pk",
        per_group=spend,
        place="1",
    )
    allocated_units = (
        "units DIV place_overall + IF(place <= units % place_overall, 1, 0)"
    )
    install_revenue = aggregate_per_install(
        installs.selectExpr("install_pk", "install_date"),
        tables["user_revenue"].filter(is_before_run_date(settings)),
        revenue=revenue_through(settings.horizon),
    )
    return (
        ranked_installs.selectExpr(
            "install_pk", f"{from_minor_units(allocated_units)} AS allocated_cost"
        )
        .join(install_revenue, "install_pk")
        .selectExpr(
            "install_pk",
            "allocated_cost",
            "revenue",
            "revenue >= allocated_cost AS paid_back",
        )
    )


def revenue_concentration(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the exact revenue share of the top install, top 1% and top 10%, and the Gini coefficient.

    Tied installs, notably the many with zero revenue, are aggregated into one row before ranking.
    """
    tables = Warehouse.open(spark, source)
    group_keys = ("app_name", "platform")
    installs = paid_installs(tables["installs"], settings).selectExpr(
        "install_pk", "install_date", *group_keys
    )
    install_values = aggregate_per_install(
        installs, tables["user_revenue"], value=f"greatest({sum_money('revenue')}, 0)"
    )
    value_counts = install_values.groupBy(*group_keys, "value").agg(
        *alias_exprs(ties="count(*)")
    )
    ranked_values = running_totals(
        ranges_by_magnitude(value_counts, "value"),
        group_keys,
        "value",
        last_place="ties",
    )
    total_revenue = sum_money(cast_money("value * ties"))

    def top_share(divisor: int) -> str:
        cutoff_rank = f"(installs - (installs + {divisor - 1}) DIV {divisor})"
        return safe_divide(
            f"sum(value * {clip(f'last_place - {cutoff_rank}', 0, 'ties')})",
            total_revenue,
        )

    # Summing 2i - n - 1 over the ranks i of a tie group gives ties * (2 * last_place - ties - n).
    gini_numerator = "sum(double(value) * ties * (2 * last_place - ties - installs))"
    return (
        ranked_values.withColumnRenamed("last_place_overall", "installs")
        .groupBy(*group_keys, "installs")
        .agg(
            *alias_exprs(
                revenue=total_revenue,
                top_install_share=safe_divide("max(value)", total_revenue),
                top_1_share=top_share(100),
                top_10_share=top_share(10),
                gini=safe_divide(f"{gini_numerator} / installs", total_revenue),
            )
        )
    )
