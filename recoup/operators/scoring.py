"""Forecasts and break-even targets for campaign cohorts.

Actuals and growth are each packed into one row per key, as a map from checkpoint to value. This makes the season
join many-to-one, and every later step a projection.
"""

from pyspark.sql import DataFrame

from recoup.functions import alias_exprs
from recoup.functions.amounts import (
    MONEY_TYPE,
    infer_money_type,
    positive_or_null,
    safe_divide,
)
from recoup.functions.by_day import pivot_by_day
from recoup.functions.dates import date_literal, seasonal_week_start
from recoup.functions.labels import DAY_LABEL, MEASURE_LABELS
from recoup.keys import CAMPAIGN_COHORT_KEYS
from recoup.operators.reshape import stack_days, unpack_days
from recoup.settings import Settings
from recoup.sources.schemas import CAMPAIGN_COHORT_COLUMNS, Schema

SEASON_JOIN_KEYS = ["season_week", "app_name", "platform", "tier"]
HORIZON_FORECAST_SQL = "(actuals[latest_day] * growth[latest_day])"


def campaign_cohorts(actuals_df: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate to one row per campaign cohort, with ``actuals`` by checkpoint and the ``latest_day`` that has one.

    Cohorts are grouped by cost at the report's precision, so their keys stay unique in the report. If costs differ
    only beyond that precision, the cohort's ``cost`` is the unrounded value from its last checkpoint.
    """
    measures = {
        "actuals": pivot_by_day("double(revenue_cumulative)", settings.checkpoints),
        "latest_day": "max(day) FILTER (WHERE revenue_cumulative IS NOT NULL)",
    }
    if infer_money_type(actuals_df, "cost") == MONEY_TYPE:
        return actuals_df.groupBy(*CAMPAIGN_COHORT_KEYS).agg(*alias_exprs(**measures))
    rounded_df = _cast_cost_to_report_type(
        actuals_df.selectExpr("*", "cost AS exact_cost")
    )
    cohorts_df = rounded_df.groupBy(*CAMPAIGN_COHORT_KEYS).agg(
        *alias_exprs(**measures, exact_cost="max_by(exact_cost, day)")
    )
    return cohorts_df.withColumn("cost", cohorts_df["exact_cost"]).drop("exact_cost")


def season_growth(targets_df: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per season week, app, platform and tier, with ``growth`` by day. Growth is 1 at the horizon."""
    growth = f"map_concat(growth, map({settings.horizon:d}, 1D))"
    return targets_df.selectExpr(
        "install_week AS season_week", *SEASON_JOIN_KEYS[1:], f"{growth} AS growth"
    )


def join_season_growth(
    cohorts_df: DataFrame, growth: DataFrame, settings: Settings, how: str = "inner"
) -> DataFrame:
    """Derive ``season_week`` from each row's install date and join the matching ``season_growth`` row."""
    keyed_df = cohorts_df.selectExpr(
        "*",
        f"{seasonal_week_start('install_date', settings.season_year)} AS season_week",
    )
    return keyed_df.join(growth, SEASON_JOIN_KEYS, how)


def predicted_revenue(day: int | str) -> str:
    """Return SQL for the actual (if cost is positive) up to the latest checkpoint, and its extrapolation after it."""
    extrapolated = safe_divide(HORIZON_FORECAST_SQL, f"growth[{day}]")
    return f"CASE WHEN {day} > latest_day THEN {extrapolated} WHEN cost > 0 THEN actuals[{day}] END"


def target_revenue(day: int | str, horizon: int) -> str:
    """Return SQL for the revenue needed by ``day`` to break even at the horizon, given expected growth."""
    return f"IF({day} = {horizon:d}, double(cost), {safe_divide(positive_or_null('cost'), f'growth[{day}]')})"


def measures_for_day(day: int | str, horizon: int) -> dict[str, str]:
    """Return SQL for the actual, predicted and target revenue of a season-matched cohort on ``day``."""
    expressions = (
        f"actuals[{day}]",
        predicted_revenue(day),
        target_revenue(day, horizon),
    )
    return dict(zip(MEASURE_LABELS, expressions, strict=True))


def filter_forecastable(matched_df: DataFrame) -> DataFrame:
    """Keep the season-matched cohorts whose revenue at the horizon can be forecast."""
    return matched_df.filter(f"{HORIZON_FORECAST_SQL} IS NOT NULL")


def score_days(matched_df: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per season-matched cohort and report day, with actual, predicted and target revenue."""
    return unpack_days(
        matched_df,
        CAMPAIGN_COHORT_KEYS,
        settings.report_days,
        **measures_for_day("day", settings.horizon),
    )


def score_wide(matched_df: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per season-matched cohort, with a column per measure and day."""
    measures = (
        f"{expression} AS {label}"
        for label, expression in _wide_measures(settings).items()
    )
    return _cast_cost_to_report_type(
        matched_df.selectExpr(*CAMPAIGN_COHORT_KEYS, "season_week", *measures)
    )


def scored_schema(settings: Settings) -> Schema:
    """Return the output schema of ``score_wide``."""
    return {
        **CAMPAIGN_COHORT_COLUMNS,
        "season_week": "DATE",
        **dict.fromkeys(_wide_measures(settings), "DOUBLE"),
    }


def report_rows(matched_df: DataFrame, settings: Settings) -> DataFrame:
    """Build the payback report from season-matched cohorts."""
    return with_upload_date(
        _cast_cost_to_report_type(
            score_days(filter_forecastable(matched_df), settings)
        ),
        settings,
    )


def stack_scores(scored_df: DataFrame, settings: Settings) -> DataFrame:
    """Unpivot ``score_wide`` output into the ``score_days`` format. The actual at the horizon is always null."""
    padded_df = scored_df.selectExpr(
        "*", f"double(NULL) AS {DAY_LABEL.format(settings.horizon)}"
    )
    return stack_days(
        padded_df, CAMPAIGN_COHORT_KEYS, settings.report_days, MEASURE_LABELS
    )


def report_rows_from_wide(scored_df: DataFrame, settings: Settings) -> DataFrame:
    """Build the payback report from a table with the ``score_wide`` schema."""
    forecast_col = MEASURE_LABELS["predicted_cumulative_revenue"].format(
        settings.horizon
    )
    return with_upload_date(
        stack_scores(scored_df.filter(f"{forecast_col} IS NOT NULL"), settings),
        settings,
    )


def with_upload_date(df: DataFrame, settings: Settings) -> DataFrame:
    """Add the run date as ``upload_date``."""
    return df.selectExpr("*", f"{date_literal(settings.run_date)} AS upload_date")


def _cast_cost_to_report_type(df: DataFrame) -> DataFrame:
    """Cast ``cost`` to the report's money type. Measures should be computed from the unrounded cost."""
    return df.withColumn("cost", df["cost"].cast(MONEY_TYPE))


def _wide_measures(settings: Settings) -> dict[str, str]:
    columns = {
        label_template.format(day): measures_for_day(day, settings.horizon)[measure]
        for measure, label_template in MEASURE_LABELS.items()
        for day in settings.report_days
    }
    del columns[DAY_LABEL.format(settings.horizon)]
    return columns
