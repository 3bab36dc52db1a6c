"""Source row filters and enrichment steps that produce the forecast inputs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from recoup.functions import alias_exprs
from recoup.functions.amounts import sum_money
from recoup.functions.dates import align_year, seasonal_week_start, week_start
from recoup.keys import BUY_KEYS, SERIES_KEYS
from recoup.operators import scope
from recoup.operators.lookups import with_tier
from recoup.plans.extracts import campaign_checkpoint_actuals, paid_revenue
from recoup.settings import DEFAULT_SETTINGS, Settings
from recoup.sources.schemas import INSTALLS
from recoup.sources.warehouse import Source, Warehouse

CHECKPOINT_VOLUME_SQL = """
    SELECT date AS install_date, app AS app_name, day, count(*) AS attribution_rows, sum(users) AS installs
    FROM {attribution}
    WHERE date >= :first_date AND array_contains(:days, day)
    GROUP BY date, app, day
"""


def source_param_query(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count recent attribution rows and installs by date, app and checkpoint using a parameterized query."""
    first_date = settings.run_date - timedelta(settings.campaign_lookback)
    warehouse = Warehouse.open(spark, source)
    return warehouse.query(
        CHECKPOINT_VOLUME_SQL, first_date=first_date, days=list(settings.checkpoints)
    )


def filter_paid_scope(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the installs classified as paid."""
    return scope.paid_installs(Warehouse.open(spark, source)["installs"], settings)


def filter_mature_window(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the paid installs used to measure mature growth."""
    return filter_paid_scope(spark, source, settings).filter(scope.is_mature(settings))


def filter_trailing_window(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the paid attribution rows within the campaign lookback window."""
    return project_columns(spark, source, settings).filter(
        scope.is_recent_campaign(settings)
    )


def filter_checkpoint_days(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the paid attribution rows for checkpoint days."""
    return project_columns(spark, source, settings).filter(
        scope.on_days(settings.checkpoints)
    )


def project_columns(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return paid attribution rows in the jobs' schema: the publisher's column names and a single revenue column."""
    attribution_df = scope.paid_attribution(
        Warehouse.open(spark, source)["attribution"], settings
    )
    return attribution_df.select(attribution_df.colRegex("`(?!rev_).*`"))


def math_null_safe_total(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each paid attribution row's five revenue measures and their total, which treats nulls as 0."""
    series_df = scope.paid_series(
        Warehouse.open(spark, source)["attribution"], settings
    )
    return series_df.select(*SERIES_KEYS, "day", series_df.colRegex("`rev.*`"))


def join_country_tier(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join paid installs to country tiers. Unmatched countries get a null tier; duplicate lookup keys fan out rows."""
    warehouse = Warehouse.open(spark, source)
    return with_tier(
        filter_paid_scope(spark, warehouse, settings), warehouse["country_tier"]
    )


def join_revenue_installs(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join revenue rows to their paid installs and add the cohort age in days."""
    return paid_revenue(Warehouse.open(spark, source), settings).selectExpr(
        *INSTALLS, "date", "revenue", "day"
    )


def join_campaign_dims(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the campaign type and network group under which each recent media buy is reported."""
    actuals_df = campaign_checkpoint_actuals(spark, source, settings)
    return actuals_df.selectExpr(*BUY_KEYS, "campaign_type", "network_group").distinct()


def date_week_start(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the week start date of each paid install."""
    installs_df = filter_paid_scope(spark, source, settings)
    return installs_df.select(
        "install_pk",
        "install_date",
        *alias_exprs(install_week=week_start("install_date"))
    )


def date_cohort_age(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate paid revenue by app and cohort age, including the negative, late and null ages that curves exclude."""
    grouped = paid_revenue(Warehouse.open(spark, source), settings).groupBy(
        "app_name", "day"
    )
    return grouped.agg(
        *alias_exprs(revenue_rows="count(*)", revenue=sum_money("revenue"))
    )


def date_align_year(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Map each paid install date in the attribution report to its date and week in the season year."""
    year = settings.season_year
    season_cols = alias_exprs(
        season_date=align_year("install_date", year),
        season_week=seasonal_week_start("install_date", year),
    )
    grouped = project_columns(spark, source, settings).groupBy(
        "install_date", *season_cols
    )
    return grouped.agg(*alias_exprs(attribution_rows="count(*)"))
