"""Intermediate steps from campaign actuals and growth to report rows. No results are persisted."""

from pyspark.sql import DataFrame, SparkSession

from recoup.functions import alias_exprs
from recoup.keys import CAMPAIGN_COHORT_KEYS
from recoup.operators import reshape, scoring
from recoup.plans.report import matched_cohorts, recent_cohorts
from recoup.settings import DEFAULT_SETTINGS, Settings
from recoup.sources.warehouse import Source, Warehouse


def agg_latest_actual(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each campaign cohort's latest checkpoint and revenue, which form its forecast baseline."""
    cohorts_df = recent_cohorts(Warehouse.open(spark, source), settings)
    return cohorts_df.selectExpr(
        *CAMPAIGN_COHORT_KEYS, "latest_day", "actuals[latest_day] AS latest_revenue"
    )


def join_seasonal_targets(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the seasonal growth at every checkpoint for each season-matched cohort."""
    matched_df = matched_cohorts(spark, source, settings)
    return reshape.unpack_days(
        matched_df,
        (*CAMPAIGN_COHORT_KEYS, "season_week"),
        settings.checkpoints,
        growth="growth[day]",
    )


def filter_has_forecast(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the cohorts included in the report, with their predicted revenue at the forecast horizon."""
    cohorts_df = scoring.filter_forecastable(matched_cohorts(spark, source, settings))
    return cohorts_df.selectExpr(
        *CAMPAIGN_COHORT_KEYS, f"{scoring.HORIZON_FORECAST_SQL} AS predicted_revenue"
    )


def project_constants(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the report rows with the run date added, as a dry run of the load."""
    return scoring.report_rows(matched_cohorts(spark, source, settings), settings)


def forecast_revenue(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return actual and predicted revenue per season-matched cohort and report day."""
    return scoring.score_days(matched_cohorts(spark, source, settings), settings).drop(
        "target_cumulative_revenue"
    )


def break_even_targets(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the break-even revenue target per season-matched cohort and report day."""
    scores_df = scoring.score_days(matched_cohorts(spark, source, settings), settings)
    return scores_df.selectExpr(
        *CAMPAIGN_COHORT_KEYS, "day", "target_cumulative_revenue"
    )


def unpivot_measures(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Unpivot the wide scored snapshot to one row per cohort and measure column, keeping nulls."""
    wide_df = scoring.score_wide(matched_cohorts(spark, source, settings), settings)
    return reshape.melt(
        wide_df,
        CAMPAIGN_COHORT_KEYS,
        [name for name, dtype in wide_df.dtypes if dtype == "double"],
    )


def string_day_labels(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse each scored snapshot column label into day and measure, and count the cohorts with a non-null value."""
    long_df = unpivot_measures(spark, source, settings)
    return reshape.parse_day_labels(
        long_df.groupBy("label").agg(*alias_exprs(cohorts="count(value)"))
    )


def pivot_measures(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reshape the wide scored snapshot to one row per cohort and day, as the upload does."""
    return scoring.stack_scores(
        scoring.score_wide(matched_cohorts(spark, source, settings), settings), settings
    )
