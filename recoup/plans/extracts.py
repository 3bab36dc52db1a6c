"""The four input extracts for the forecast and the two tables derived from them."""

from pyspark.sql import Column, DataFrame, SparkSession

from recoup.functions.labels import DAY_LABEL
from recoup.keys import CAMPAIGN_COHORT_KEYS
from recoup.operators.cohorts import (
    buy_actuals,
    cohort_revenue,
    cohort_sizes,
    label_actuals,
    filter_large_cohorts,
)
from recoup.operators.reshape import pivot_days
from recoup.operators.scope import is_mature, is_young, paid_installs
from recoup.settings import DEFAULT_SETTINGS, Settings
from recoup.sources.warehouse import Source, Warehouse


def paid_revenue(
    warehouse: Warehouse,
    settings: Settings,
    installs: Column | str = "true",
    rows: str = "true",
) -> DataFrame:
    """Return ``install_revenue`` for paid installs. ``installs`` filters the installs and ``rows`` the revenue."""
    paid_installs_df = paid_installs(warehouse["installs"], settings).filter(installs)
    return warehouse.revenue_of(paid_installs_df, rows)


def tiered_revenue(
    warehouse: Warehouse, settings: Settings, installs: Column, **derived_cols: str
) -> DataFrame:
    """Return ``paid_revenue`` with each install's tier and ``derived_cols`` computed from the revenue table."""
    warehouse.checked("installs", "user_revenue", "country_tier")
    paid_installs_df = paid_installs(warehouse["installs"], settings).filter(installs)
    return warehouse.revenue_of(
        paid_installs_df, country_tier=warehouse["country_tier"], **derived_cols
    )


def mature_cohort_revenue(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return revenue by daily cohort and age for the mature apps' fully observed paid installs."""
    return cohort_revenue(
        tiered_revenue(Warehouse.open(spark, source), settings, is_mature(settings))
    )


def young_cohort_revenue(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return revenue by daily cohort and age for the young app's paid installs within its lookback window."""
    return cohort_revenue(
        tiered_revenue(Warehouse.open(spark, source), settings, is_young(settings))
    )


def all_cohort_revenue(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Return the combined mature and young extracts in a single pass over the revenue table."""
    return cohort_revenue(
        tiered_revenue(warehouse, settings, is_mature(settings) | is_young(settings))
    )


def cohort_install_counts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the install count of each paid daily cohort, as reported by the attribution provider."""
    warehouse = Warehouse.open(spark, source)
    return cohort_sizes(warehouse["attribution"], warehouse["country_tier"], settings)


def sized_cohort_revenue(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return mature and young cohort revenue with cohort sizes, excluding small cohorts as too volatile."""
    warehouse = Warehouse.open(spark, source)
    sizes_df = cohort_install_counts(spark, warehouse, settings)
    return filter_large_cohorts(
        all_cohort_revenue(warehouse, settings), sizes_df, settings
    )


def campaign_checkpoint_actuals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return cost, installs, cumulative revenue and labels for recent paid campaigns at each checkpoint."""
    warehouse = Warehouse.open(spark, source)
    actuals_df = buy_actuals(
        warehouse["attribution"], warehouse["country_tier"], settings
    )
    return label_actuals(
        actuals_df, warehouse["campaign_type"], warehouse["network_groups"]
    )


def campaign_actuals_wide(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot actuals to one row per recent campaign cohort, with a cumulative revenue column per checkpoint."""
    actuals_df = campaign_checkpoint_actuals(spark, source, settings)
    keys = (*CAMPAIGN_COHORT_KEYS, "install_week")
    return pivot_days(
        actuals_df, keys, settings.checkpoints, "revenue_cumulative", DAY_LABEL
    )
