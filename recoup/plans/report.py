"""The payback report: actual, predicted and break-even revenue for every recent paid campaign cohort."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from recoup.operators import scoring
from recoup.operators.scope import is_mature, is_young_baseline
from recoup.plans.extracts import campaign_checkpoint_actuals
from recoup.plans.loading import Companion, ReportStore
from recoup.plans.targets import GROWTH_SNAPSHOTS, GrowthModel, growth_revenue
from recoup.runtime import materialize, output_folder, run_concurrently
from recoup.settings import DEFAULT_SETTINGS, Settings
from recoup.sources.schemas import REPORT_INPUTS
from recoup.sources.snapshots import read_csv, stage_csv, write_csv
from recoup.sources.warehouse import Source, Warehouse

SCORED_SNAPSHOT = "scored_campaigns"


def recent_cohorts(tables: Warehouse, settings: Settings) -> DataFrame:
    """Return one row per recent campaign cohort, as input for ``join_season_growth``."""
    return scoring.campaign_cohorts(
        campaign_checkpoint_actuals(tables.spark, tables, settings), settings
    )


def matched_cohorts(
    spark: SparkSession,
    source: Source,
    settings: Settings,
    how: str = "inner",
    cohort_revenue: DataFrame | None = None,
) -> DataFrame:
    """Join recent campaign cohorts to their season's growth; ``how="left"`` keeps unmatched cohorts.

    Passing ``cohort_revenue`` from ``materialize_cohort_revenue`` avoids scanning the installs and revenue tables.
    """
    tables = Warehouse.open(spark, source).checked(*REPORT_INPUTS)
    growth = GrowthModel.learn(spark, tables, settings, cohort_revenue).by_season()
    return scoring.join_season_growth(
        recent_cohorts(tables, settings), growth, settings, how
    )


def materialize_cohort_revenue(
    spark: SparkSession, source: Source, settings: Settings
) -> DataFrame:
    """Materialize ``cohort_revenue`` for reports with these settings. It does not depend on the attribution data."""
    cohort_filter = is_mature(settings) | is_young_baseline(settings)
    return materialize(
        growth_revenue(Warehouse.open(spark, source), settings, cohort_filter)
    )


class Report(NamedTuple):
    """The outputs of a run: the report ``rows`` and five ``snapshots`` keyed by name."""

    rows: DataFrame
    snapshots: Mapping[str, DataFrame]

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        source: Source,
        settings: Settings,
        cohort_revenue: DataFrame | None = None,
    ) -> Report:
        """Validate the inputs and aggregate the large tables. All six outputs are cheap views of those aggregates."""
        settings.check_young_baseline()
        skipped_tables = () if cohort_revenue is None else ("installs", "user_revenue")
        tables = Warehouse.open(spark, source).checked(
            *(name for name in REPORT_INPUTS if name not in skipped_tables)
        )
        fit_model = partial(GrowthModel.learn, spark, tables, settings, cohort_revenue)
        model, cohorts = run_concurrently(
            spark,
            lambda: fit_model().keep("shifts", "completed").keep("targets"),
            lambda: materialize(recent_cohorts(tables, settings)),
        )
        matched = scoring.join_season_growth(cohorts, model.by_season(), settings)
        growth_snapshots = {name: model.snapshot(name) for name in GROWTH_SNAPSHOTS}
        scored = scoring.score_wide(matched, settings)
        return cls(
            scoring.report_rows(matched, settings),
            {**growth_snapshots, SCORED_SNAPSHOT: scored},
        )

    def snapshot_writes(self, folder: str) -> list[Companion]:
        """Return callbacks that stage each snapshot as a CSV directory in ``folder``."""
        return [
            partial(stage_csv, df, folder, name) for name, df in self.snapshots.items()
        ]


def payback_report(
    spark: SparkSession,
    source: Source | Report,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    store: ReportStore | None = None,
    replace: bool = False,
    cohort_revenue: DataFrame | None = None,
) -> DataFrame:
    """Run the full job and return the rows stored for this run.

    Atomically publishes five CSV snapshots to ``output`` and appends the report to ``store``, by default a Parquet
    table in the same folder. The load is audited, and a load failure fails the job. Reruns for the same date are
    idempotent. A rerun that produces different rows is rejected and changes nothing, unless ``replace`` is set.

    Passing ``cohort_revenue``, from ``materialize_cohort_revenue`` or ``recoup.plans.incremental``, avoids reading the
    revenue table. ``source`` may also be a ``Report`` built with the same settings, which is used as is, so a rejected
    or failed load can be retried without reading any source table.
    """
    report = (
        source
        if isinstance(source, Report)
        else Report.build(spark, source, settings, cohort_revenue)
    )
    folder = output_folder(spark, output)
    store = store or ReportStore.in_folder(spark, folder, settings)
    load_report = store.reload if replace else store.load
    load_report(report.rows, settings, report.snapshot_writes(folder))
    return store.snapshot(settings)


def publish_scores(
    spark: SparkSession, source: Source, settings: Settings, folder: str
) -> str:
    """Write the wide snapshot of all season-matched cohorts and return its path."""
    scored = scoring.score_wide(matched_cohorts(spark, source, settings), settings)
    return write_csv(scored, folder, SCORED_SNAPSHOT)


def upload_snapshot(
    spark: SparkSession, snapshot: str, store: ReportStore, settings: Settings
) -> None:
    """Run only the upload step: unpivot a wide scored snapshot into report rows and load them all into ``store``."""
    scored = read_csv(spark, snapshot, scoring.scored_schema(settings))
    store.load(scoring.report_rows_from_wide(scored, settings), settings)


def scored_campaigns_export(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Publish actuals, forecasts and targets as the wide snapshot ``scored_campaigns``, and read it back."""
    snapshot_path = publish_scores(
        spark, source, settings, output_folder(spark, output)
    )
    return read_csv(spark, snapshot_path, scoring.scored_schema(settings))


def report_upload_from_snapshot(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Write the scored snapshot, load the report from it in a separate step, and return the report table."""
    folder = output_folder(spark, output)
    store = ReportStore.in_folder(spark, folder, settings)
    upload_snapshot(
        spark, publish_scores(spark, source, settings, folder), store, settings
    )
    return store.report.read()
