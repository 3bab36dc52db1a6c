"""Automated nightly release: publish a report only if its totals are within tolerance of the last release.

This keeps duplicated or incomplete loads from reaching consumers. The report is fully staged before it is validated
(write-audit-publish), so the outputs of a held run can be inspected in the staging directory.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from recoup.functions import alias_exprs
from recoup.functions.amounts import MONEY_TYPE, sum_money, total
from recoup.operators.scoring import scored_schema
from recoup.plans.loading import ReportStore, describe
from recoup.plans.report import SCORED_SNAPSHOT, Report
from recoup.settings import Settings
from recoup.sources.files import glob_paths
from recoup.sources.schemas import cast_to_schema, empty_frame
from recoup.sources.snapshots import read_csv
from recoup.sources.staging import Staging, UnresolvedCommitError
from recoup.sources.tables import ParquetTable
from recoup.sources.warehouse import Source

log = logging.getLogger(__name__)

MAX_RELATIVE_CHANGE = 0.5

RELEASE_LOG_SCHEMA = {
    "run": "INT",
    "upload_date": "DATE",
    "status": "STRING",
    "cohorts": "BIGINT",
    "cost": MONEY_TYPE,
    "predicted_revenue": "DOUBLE",
    "reason": "STRING",
}


class ReleaseHeld(RuntimeError):
    """Raised when a report's totals differ from the last release by more than the allowed change."""


class ReportTotals(NamedTuple):
    """Row count, total cost and total predicted revenue of a report at the horizon."""

    cohorts: int
    cost: Decimal
    predicted_revenue: float

    @classmethod
    def of(cls, rows: DataFrame, settings: Settings) -> ReportTotals:
        """Compute the totals from report rows. An empty report gives zeros."""
        aggregations = (
            "count(*)",
            sum_money("cost"),
            total("predicted_cumulative_revenue"),
        )
        return cls(
            *rows.filter(f"day = {settings.horizon:d}")
            .selectExpr(*aggregations)
            .first()
        )

    def departures(self, baseline: ReportTotals, tolerance: float) -> list[str]:
        """Return a message for each total whose relative change from ``baseline`` exceeds ``tolerance`` or is NaN."""
        tolerances = (
            {"cost": Decimal(str(tolerance)), "predicted_revenue": tolerance}
            if math.isfinite(tolerance)
            else {}
        )
        comparisons = (
            (name, getattr(baseline, name), getattr(self, name), rel_tol)
            for name, rel_tol in tolerances.items()
        )
        return [
            f"{name} went from {old} to {new}"
            for name, old, new, rel_tol in comparisons
            if not abs(new - old) <= rel_tol * abs(old)
        ]


@dataclass(frozen=True)
class ReleaseManager:
    """Validate reports and publish them to a store. Snapshots and ``release_log`` are written to the store's folder.

    Attributes:
        allowed_change: Maximum relative change from the last release, for each of total cost and total forecast.
            Use infinity to skip the check, e.g. to release a held report that has been verified as correct.
    """

    store: ReportStore
    allowed_change: float = MAX_RELATIVE_CHANGE

    def __post_init__(self) -> None:
        if not self.allowed_change >= 0:
            raise ValueError("the allowed change must not be negative")

    @property
    def log(self) -> ParquetTable:
        """The release log, with one row per run: ``released``, ``held`` or ``failed``. Totals are null if not computed."""
        return ParquetTable(
            self.store.spark, f"{self.store.folder}/release_log", RELEASE_LOG_SCHEMA
        )

    def last_released(self) -> ReportTotals | None:
        """Return the totals of the last release, if any, as the baseline for validating the next report."""
        latest_row = (
            self.log.read()
            .filter("status = 'released'")
            .orderBy(desc("run"))
            .select(*ReportTotals._fields)
            .first()
        )
        return latest_row and ReportTotals(*latest_row)

    def release(self, build_report: Callable[[], Report], settings: Settings) -> None:
        """Build and publish a report, overwriting any for the same date, or raise. The first report always passes.

        The rows, snapshots and ``released`` log entry are committed atomically, so the baseline is always a report that
        was actually published.
        """
        totals = None

        def validate_and_stage_log(staging: Staging) -> None:
            if (baseline := self.last_released()) and (
                violations := totals.departures(baseline, self.allowed_change)
            ):
                raise ReleaseHeld(
                    f"{' and '.join(violations)}; the outputs are in {staging.path('')}"
                )
            self.log.stage(self._entry(settings, "released", totals), staging)

        try:
            self.store.settle()
            report = build_report()
            totals = ReportTotals.of(report.rows, settings)
            self.store.reload(
                report.rows,
                settings,
                [*report.snapshot_writes(self.store.folder), validate_and_stage_log],
            )
        except UnresolvedCommitError:
            raise
        except Exception as error:
            status = "held" if isinstance(error, ReleaseHeld) else "failed"
            try:
                self.log.append(self._entry(settings, status, totals, describe(error)))
            except Exception:
                log.exception("the %s release could not be logged", status)
            raise

    def published(self, settings: Settings) -> DataFrame:
        """Summarize the published data in one row: ``stored_rows`` (all dates), ``snapshot_rows`` and ``snapshot_cost``."""
        spark = self.store.spark
        path = f"{self.store.folder}/{SCORED_SNAPSHOT}"
        schema = scored_schema(settings)
        scored = (
            read_csv(spark, path, schema)
            if glob_paths(spark, path, "")
            else empty_frame(spark, schema)
        )
        stored_row_count = (
            self.store.report.read()
            .selectExpr("count(*)")
            .scalar()
            .alias("stored_rows")
        )
        return scored.agg(
            *alias_exprs(snapshot_rows="count(*)", snapshot_cost=sum_money("cost"))
        ).select(stored_row_count, "*")

    def _entry(
        self,
        settings: Settings,
        status: str,
        totals: ReportTotals | None,
        reason: str | None = None,
    ) -> DataFrame:
        metrics = totals._asdict() if totals else dict.fromkeys(ReportTotals._fields)
        values = {
            "upload_date": settings.run_date,
            "status": status,
            **metrics,
            "reason": reason,
        }
        next_run = self.log.read().selectExpr("count(*) + 1 AS run")
        return cast_to_schema(
            next_run.withColumns({name: lit(value) for name, value in values.items()}),
            RELEASE_LOG_SCHEMA,
        )


def release_report(
    spark: SparkSession,
    source: Source,
    settings: Settings,
    output: str | ReportStore,
    allowed_change: float = MAX_RELATIVE_CHANGE,
    cohort_revenue: DataFrame | None = None,
) -> DataFrame:
    """Build, validate and publish the report to a folder or store, and return the release log. Raises if held or failed."""
    store = (
        output
        if isinstance(output, ReportStore)
        else ReportStore.in_folder(spark, output, settings)
    )
    manager = ReleaseManager(store, allowed_change)
    manager.release(
        lambda: Report.build(spark, source, settings, cohort_revenue), settings
    )
    return manager.log.read()
