"""Revenue feed checks: invalid rows, late-arriving data, daily anomalies and reconciliation with the provider."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from recoup.functions import alias_exprs
from recoup.functions.amounts import sum_money, safe_divide, total
from recoup.functions.dates import (
    cohort_age,
    date_literal,
    sql_int_list,
    is_observed,
    month_start,
    next_checkpoint,
    utc_date,
)
from recoup.functions.windows import cumulative_window, partition_window
from recoup.keys import NETWORK_COHORT_KEYS
from recoup.operators.curves import densify
from recoup.operators.joins import num_shuffle_partitions
from recoup.operators.reshape import pack_curves, unpack_days
from recoup.operators.revenue import installs_and_revenue, join_installs
from recoup.operators.scope import paid_attribution, paid_installs
from recoup.plans.extracts import paid_revenue
from recoup.runtime import output_folder
from recoup.settings import DEFAULT_SETTINGS, Settings
from recoup.sources.schemas import USER_REVENUE
from recoup.sources.tables import publish
from recoup.sources.warehouse import Source, Warehouse

MARKET_KEYS = ("app_name", "platform", "country_code")
RECONCILED_DAYS = (0, 7, 30, 90, 180)


def with_rejection_reason(user_revenue: DataFrame, installs: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first validation rule each revenue row fails, or null if it is valid.

    Refunds, zero amounts, duplicates and late-arriving rows are considered valid.
    """
    reason = f"""
        CASE WHEN install_pk IS NULL THEN 'no_key'
             WHEN is_known IS NULL THEN 'unknown_install'
             WHEN date IS NULL OR install_date IS NULL THEN 'no_date'
             WHEN revenue IS NULL THEN 'no_amount'
             WHEN date < install_date THEN 'before_install'
             WHEN date > {utc_date("loaded_at")} THEN 'future_date' END"""
    known_installs = installs.selectExpr(
        "install_pk", "install_date", "true AS is_known"
    )
    return join_installs(user_revenue, known_installs, "left").selectExpr(
        *USER_REVENUE, f"{reason} AS reason"
    )


def revenue_quarantine(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Split revenue into clean and quarantine partitions, and return the published quarantine rows.

    ``checked_revenue/verdict=clean`` and ``checked_revenue/verdict=quarantine`` are written in a single pass,
    so they always come from the same run.
    """
    tables = Warehouse.open(spark, source)
    checked_df = with_rejection_reason(tables["user_revenue"], tables["installs"])
    checked_df = checked_df.selectExpr(
        "*", "IF(reason IS NULL, 'clean', 'quarantine') AS verdict"
    )
    published_df = publish(
        checked_df,
        output_folder(spark, output),
        "checked_revenue",
        partition_by=["verdict"],
    )
    return published_df.filter("verdict = 'quarantine'").drop("verdict")


def late_revenue_profile(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the cumulative share of each month's revenue by load delay in days, to gauge how complete recent actuals are."""
    month_keys = ["revenue_month"]

    def cumulative_share(column: str) -> str:
        return safe_divide(
            f"sum({column}) {cumulative_window(month_keys, 'delay_days')}",
            f"sum({column}) {partition_window(month_keys)}",
        )

    return (
        Warehouse.open(spark, source)["user_revenue"]
        .filter("date IS NOT NULL")
        .groupBy(
            *alias_exprs(
                revenue_month=month_start("date"),
                delay_days=f"datediff({utc_date('loaded_at')}, date)",
            )
        )
        .agg(*alias_exprs(revenue_rows="count(*)", revenue=sum_money("revenue")))
        .select(
            "*",
            *alias_exprs(
                rows_known_share=cumulative_share("revenue_rows"),
                revenue_known_share=cumulative_share("revenue"),
            ),
        )
    )


def daily_revenue_anomalies(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    first_date: date | None = None,
    usual_days: int = 28,
) -> DataFrame:
    """Return days when a market's revenue is more than twice, or less than half, its trailing ``usual_days`` median.

    Days without rows count as 0, so an outage appears as a drop. Days with a trailing median below 1 are
    skipped. ``first_date`` defaults to 30 days after the start of the history.
    """
    first_date = first_date or settings.history_start + timedelta(30)
    if first_date >= settings.run_date:
        raise ValueError(f"no finished day from {first_date} on")
    lookback_start = first_date - timedelta(usual_days)
    date_filter = f"date BETWEEN {date_literal(lookback_start)} AND {date_literal(settings.last_finished_date)}"
    revenue = paid_revenue(Warehouse.open(spark, source), settings, rows=date_filter)
    daily_totals = revenue.groupBy(
        *MARKET_KEYS, *alias_exprs(day=cohort_age("date", date_literal(lookback_start)))
    ).agg(*alias_exprs(revenue_on_day=sum_money("revenue")))
    last_day = (settings.last_finished_date - lookback_start).days
    # The row count grows after this shuffle, so set the partition count explicitly to stop AQE from coalescing it.
    dense_df = densify(
        daily_totals.repartition(num_shuffle_partitions(daily_totals), *MARKET_KEYS),
        MARKET_KEYS,
        last_day,
    )
    middle_values_sum = (
        f"(earlier[{(usual_days - 1) // 2}] + earlier[{usual_days // 2}])"
    )
    windowed_df = unpack_days(
        pack_curves(dense_df, MARKET_KEYS, "revenue_on_day").filter(
            "array_max(curve) >= 1"
        ),
        MARKET_KEYS,
        range(usual_days, last_day + 1),
        revenue="curve[day]",
        earlier=f"sort_array(slice(curve, day - {usual_days - 1:d}, {usual_days:d}))",
    )
    return (
        windowed_df.selectExpr("*", f"{middle_values_sum} * 0.5 AS usual")
        .filter("usual >= 1 AND (revenue > 2 * usual OR 2 * revenue < usual)")
        .selectExpr(
            *MARKET_KEYS,
            f"date_add({date_literal(lookback_start)}, day) AS date",
            "revenue",
            "double(usual) AS usual_revenue",
            "IF(revenue > usual, 'spike', 'drop') AS direction",
        )
    )


def source_reconciliation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile the provider's installs and cumulative revenue with the publisher's first-party tracking.

    The forecast multiplies revenue from one source by growth from the other, so they should agree. Values
    are flagged when they differ by more than 10% of the larger absolute value.
    """
    exceeds_tolerance = "10 * abs(own_{0} - provider_{0}) > greatest(abs(own_{0}), abs(provider_{0}))".format
    status = f"""
        CASE WHEN provider_rows = 0 THEN 'provider_missing'
             WHEN own_installs = 0 THEN 'own_missing'
             WHEN {exceeds_tolerance("installs")} THEN 'installs_differ'
             WHEN {exceeds_tolerance("revenue")} THEN 'revenue_differs'
             ELSE 'agree' END"""
    measures = {
        "own_installs": total("installs"),
        "provider_installs": total("users", "age = day"),
        "own_revenue": sum_money("revenue", "age <= day"),
        "provider_revenue": sum_money("reported_revenue", "age = day"),
    }
    return (
        _cohort_totals_by_source(Warehouse.open(spark, source), settings)
        .selectExpr("*", f"explode(array({sql_int_list(RECONCILED_DAYS)})) AS day")
        .filter(is_observed("day", settings.run_date))
        .groupBy(*NETWORK_COHORT_KEYS, "day")
        .agg(
            *alias_exprs(
                **measures,
                provider_rows="count(reported_revenue) FILTER (WHERE age = day)",
            )
        )
        .selectExpr(*NETWORK_COHORT_KEYS, "day", *measures, f"{status} AS status")
    )


def _cohort_totals_by_source(tables: Warehouse, settings: Settings) -> DataFrame:
    """Union both sources and sum by cohort and ``age`` bucket. First-party revenue is incremental, provider revenue cumulative."""
    first_party = installs_and_revenue(
        paid_installs(tables["installs"], settings), tables["user_revenue"]
    )
    first_party = first_party.selectExpr(
        *NETWORK_COHORT_KEYS,
        f"{next_checkpoint('day', RECONCILED_DAYS)} AS age",
        "installs",
        "revenue",
    )
    reconciled_age = f"IF(day IN ({sql_int_list(RECONCILED_DAYS)}), day, NULL)"
    provider = paid_attribution(tables["attribution"], settings).selectExpr(
        *NETWORK_COHORT_KEYS,
        f"{reconciled_age} AS age",
        "users",
        "revenue AS reported_revenue",
    )
    sums = {
        measure: f"sum({measure})"
        for measure in ("installs", "revenue", "users", "reported_revenue")
    }
    return (
        first_party.unionByName(provider, allowMissingColumns=True)
        .groupBy(*NETWORK_COHORT_KEYS, "age")
        .agg(*alias_exprs(**sums))
    )
