"""Backfill the report for past dates and compare report snapshots."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession

from recoup.functions import alias_exprs
from recoup.functions.dates import date_literal, is_observed, utc_date
from recoup.keys import CAMPAIGN_COHORT_KEYS
from recoup.operators.scope import is_mature, is_recent_campaign, is_young_baseline
from recoup.operators.scoring import campaign_cohorts, join_season_growth, report_rows
from recoup.plans.extracts import campaign_checkpoint_actuals
from recoup.plans.loading import ReportStore
from recoup.plans.targets import GrowthModel, growth_history
from recoup.runtime import materialize, output_folder, run_concurrently
from recoup.settings import DEFAULT_SETTINGS, Settings
from recoup.sources.schemas import REPORT, REPORT_INPUTS
from recoup.sources.warehouse import Source, Warehouse

WEEK = timedelta(7)


def tables_as_of(tables: Warehouse, run_date: date) -> Warehouse:
    """Filter the tables to revenue loaded on or before ``run_date`` (UTC) and attribution ages that ended before it."""
    return tables.replacing(
        user_revenue=tables["user_revenue"].filter(
            f"{utc_date('loaded_at')} <= {date_literal(run_date)}"
        ),
        attribution=tables["attribution"].filter(is_observed("day", run_date, "date")),
    )


def backfill(
    tables: Warehouse, run_dates: Sequence[date], store: ReportStore, settings: Settings
) -> None:
    """Build and store a point-in-time report for each run date.

    Each run sees the data that ``tables_as_of`` returns for its date and overwrites only its own snapshot. The large
    tables are aggregated once for all dates: each revenue row is assigned to the first run that can see it.
    """
    runs = [settings.on(run_date) for run_date in sorted(set(run_dates))]
    if not runs:
        return
    history, actuals = run_concurrently(
        tables.checked(*REPORT_INPUTS).spark,
        lambda: materialize(_history_by_first_run(tables, runs)),
        lambda: materialize(campaign_checkpoint_actuals(tables.spark, tables, runs[0])),
    )
    cohorts_by_run = run_concurrently(
        tables.spark,
        *(partial(_match_season_as_of, history, actuals, run) for run in runs),
    )
    for run, cohorts in zip(runs, cohorts_by_run, strict=True):
        store.reload(report_rows(cohorts, run), run)


def _history_by_first_run(tables: Warehouse, runs: Sequence[Settings]) -> DataFrame:
    date_literals = [date_literal(run.run_date) for run in runs]
    when_clauses = " ".join(
        f"WHEN {utc_date('loaded_at')} <= {run_date} THEN {run_date}"
        for run_date in date_literals
    )
    used_by_any_run = reduce(
        or_, (is_mature(run) | is_young_baseline(run) for run in runs)
    )
    return growth_history(
        tables, runs[-1], used_by_any_run, first_run=f"CASE {when_clauses} END"
    )


def _match_season_as_of(
    history: DataFrame, actuals: DataFrame, run: Settings
) -> DataFrame:
    run_date = date_literal(run.run_date)
    # A cohort's size is not known until the day after its install date.
    model = GrowthModel(
        history.filter(f"first_run <= {run_date} AND install_date < {run_date}"), run
    )
    cohorts = campaign_cohorts(
        actuals.filter(is_recent_campaign(run)).filter(
            is_observed("day", run.run_date)
        ),
        run,
    )
    return materialize(join_season_growth(cohorts, model.by_season(), run))


def compare_snapshots(
    report: DataFrame, previous_date: date, current_date: date, horizon: int
) -> DataFrame:
    """Return each cohort's horizon forecast in two snapshots and its ``movement`` relative to break-even."""
    previous_sql = date_literal(previous_date)
    current_sql = date_literal(current_date)
    forecast_sql = (
        "max(predicted_cumulative_revenue) FILTER (WHERE upload_date = {})".format
    )
    movement_sql = """
        CASE WHEN previous_forecast IS NULL THEN 'new'
             WHEN current_forecast IS NULL THEN 'gone'
             WHEN previous_forecast < cost AND current_forecast >= cost THEN 'recovered'
             WHEN previous_forecast >= cost AND current_forecast < cost THEN 'slipped'
             ELSE 'same_side' END"""
    return (
        report.filter(
            f"day = {horizon:d} AND upload_date IN ({previous_sql}, {current_sql})"
        )
        .groupBy(*CAMPAIGN_COHORT_KEYS)
        .agg(
            *alias_exprs(
                previous_forecast=forecast_sql(previous_sql),
                current_forecast=forecast_sql(current_sql),
            )
        )
        .selectExpr("*", f"{movement_sql} AS movement")
    )


def report_history_backfill(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Backfill the last three weekly snapshots, rerun last week's, and return the full report table."""
    tables = Warehouse.open(spark, source)
    store = ReportStore.in_folder(spark, output_folder(spark, output), settings)
    last_week = settings.run_date - WEEK
    backfill(tables, [last_week - WEEK, last_week, settings.run_date], store, settings)
    backfill(tables, [last_week], store, settings)
    return store.report.read().selectExpr(
        "upload_date", *(name for name in REPORT if name != "upload_date")
    )


def forecast_drift(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Compare last week's report with today's, flagging cohorts that were added, removed or crossed break-even."""
    store = ReportStore.in_folder(spark, output_folder(spark, output), settings)
    previous_date = settings.run_date - WEEK
    current_date = settings.run_date
    backfill(
        Warehouse.open(spark, source), [previous_date, current_date], store, settings
    )
    return compare_snapshots(
        store.report.read(), previous_date, current_date, settings.horizon
    )
