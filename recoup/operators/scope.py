"""Row filters that define the job's scope. Every predicate compares a plain column with literals to allow pushdown."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from recoup.functions.amounts import add_amounts
from recoup.functions.dates import date_literal, sql_int_list
from recoup.settings import Settings
from recoup.sources.schemas import REVENUE_MEASURES

# Maps the attribution provider's column names to those used in the publisher's tables.
PROVIDER_COLUMN_MAPPING = {
    "date": "install_date",
    "app": "app_name",
    "geo": "country_code",
    "pid": "source",
    "c": "campaign",
}


def is_in_scope(settings: Settings, app: str = "app_name") -> Column:
    """Match rows for the configured apps and platforms, using exact string comparison."""
    return col(app).isin(*settings.apps) & col("platform").isin(*settings.platforms)


def is_paid(
    settings: Settings, app: str = "app_name", source: str = "source"
) -> Column:
    """Match in-scope rows with a non-null, non-organic source."""
    return is_in_scope(settings, app) & (col(source) != settings.organic_label)


def paid_installs(installs: DataFrame, settings: Settings) -> DataFrame:
    """Filter to in-scope installs from paid sources."""
    return installs.filter(is_paid(settings))


def paid_series(attribution: DataFrame, settings: Settings) -> DataFrame:
    """Return paid attribution rows with provider column names, summing the measures into ``revenue`` if missing."""
    paid_df = attribution.filter(is_paid(settings, app="app", source="pid"))
    return (
        paid_df
        if "revenue" in paid_df.columns
        else paid_df.selectExpr("*", f"{add_amounts(REVENUE_MEASURES)} AS revenue")
    )


def paid_attribution(attribution: DataFrame, settings: Settings) -> DataFrame:
    """Return ``paid_series`` with the publisher's column names."""
    return paid_series(attribution, settings).withColumnsRenamed(
        PROVIDER_COLUMN_MAPPING
    )


def installed_between(start_date: date, end_date: date) -> Column:
    """Match install dates from ``start_date`` through ``end_date``, inclusive."""
    return expr(
        f"install_date >= {date_literal(start_date)} AND install_date <= {date_literal(end_date)}"
    )


def installed_within(days: int, run_date: date) -> Column:
    """Match installs that are at most ``days`` days old on the run date."""
    return expr(f"install_date >= {date_literal(run_date - timedelta(days))}")


def is_mature_app(settings: Settings) -> Column:
    """Match rows for the mature apps."""
    return col("app_name").isin(*settings.mature_apps)


def is_mature(settings: Settings) -> Column:
    """Match installs of the mature apps that have been observed through the horizon."""
    return is_mature_app(settings) & installed_between(
        settings.history_start, settings.last_mature_install
    )


def is_young(settings: Settings) -> Column:
    """Match installs of the young app within its lookback window."""
    in_lookback = installed_within(settings.young_lookback - 1, settings.run_date)
    return (col("app_name") == settings.young_app) & in_lookback


def is_young_baseline(settings: Settings) -> Column:
    """Match installs of the young app in the baseline weeks, whose curves are extrapolated."""
    settings.check_young_baseline()
    baseline_weeks = settings.young_baseline
    return is_young(settings) & installed_between(
        baseline_weeks.first_day, baseline_weeks.last_day
    )


def is_recent_campaign(settings: Settings) -> Column:
    """Match install dates within the report's campaign lookback window."""
    return installed_within(settings.campaign_lookback, settings.run_date)


def is_before_run_date(settings: Settings) -> str:
    """Return a SQL predicate for revenue dated before the run date, as the run date's own data is incomplete."""
    return f"date < {date_literal(settings.run_date)}"


def on_days(days: Sequence[int]) -> Column:
    """Match rows whose cohort age is in ``days``."""
    return expr(f"day IN ({sql_int_list(days)})")
