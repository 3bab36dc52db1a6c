"""Read a consistent version of a run's published outputs and reconcile them with each other.

A run publishes all its outputs atomically, but they can diverge later if an export job rewrites a single snapshot, a
backup is restored, or a file is lost or manually edited. Each output is therefore recomputed from its published
upstream outputs and compared row by row. The comparison does not read any source tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit, struct, to_json

from recoup.functions import alias_exprs
from recoup.functions.amounts import sum_money
from recoup.functions.by_day import map_by_day
from recoup.functions.dates import date_literal
from recoup.functions.labels import DAY_LABEL, MEASURE_LABELS, growth_label_template
from recoup.keys import CAMPAIGN_COHORT_KEYS, CURVE_KEYS, TARGET_KEYS
from recoup.operators import scoring, seasonality
from recoup.operators.curves import with_growth
from recoup.operators.joins import broadcast_if_small
from recoup.operators.reshape import unpack_days
from recoup.plans.loading import ROW_KEY, ReportStore
from recoup.plans.report import SCORED_SNAPSHOT, payback_report
from recoup.plans.targets import snapshot_schemas
from recoup.runtime import materialize, output_folder, run_concurrently
from recoup.settings import DEFAULT_SETTINGS, Settings
from recoup.sources.snapshots import read_csv
from recoup.sources.staging import read_consistently
from recoup.sources.warehouse import Source

COMPARISON_OUTCOMES = ("agreeing", "differing", "missing", "unexpected", "repeated")

# Relative tolerance for numeric comparisons, since floating-point means depend on summation order.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class PublishedReport:
    """The report ``rows`` and ``audit`` for one run date, plus the five ``snapshots`` from the latest run."""

    rows: DataFrame
    audit: DataFrame
    snapshots: Mapping[str, DataFrame]
    settings: Settings

    @classmethod
    def read(cls, store: ReportStore, settings: Settings) -> PublishedReport:
        """Copy a single committed version of all outputs to the shared folder. Later runs do not affect the copy."""
        spark = store.spark
        run_date_filter = f"upload_date = {date_literal(settings.run_date)}"
        schemas = {
            SCORED_SNAPSHOT: scoring.scored_schema(settings),
            **snapshot_schemas(settings),
        }

        def copy_snapshot(name: str) -> DataFrame:
            return materialize(read_csv(spark, f"{store.folder}/{name}", schemas[name]))

        copy_tasks = (
            lambda: materialize(store.snapshot(settings)),
            lambda: materialize(store.audit.read().filter(run_date_filter)),
            *(partial(copy_snapshot, name) for name in schemas),
        )
        rows, audit, *snapshots = read_consistently(
            spark, store.folder, lambda: run_concurrently(spark, *copy_tasks)
        )
        return cls(rows, audit, dict(zip(schemas, snapshots, strict=True)), settings)

    def compared(self) -> DataFrame:
        """Return one row per ``output`` and ``key``, with the ``found`` and ``expected`` values and a ``finding``.

        The finding is one of ``COMPARISON_OUTCOMES``. The key is JSON. Keys and values use null-safe equality.
        """
        checks = (
            self._report,
            self._audit,
            self._scores,
            self._targets,
            self._baseline,
            self._young_growth,
        )
        combined_df = reduce(DataFrame.union, (check() for check in checks))
        paired_df = combined_df.groupBy("output", "derived_from", "key").agg(
            *alias_exprs(
                copies="count_if(is_found)",
                found="max(numbers) FILTER (WHERE is_found)",
                expected="max(numbers) FILTER (WHERE NOT is_found)",
            )
        )
        is_close = (
            f"(a <=> b OR abs(a - b) <= {TOLERANCE} * least(abs(a), abs(b))) IS TRUE"
        )
        outcome = f"""CASE WHEN copies = 0 THEN 'missing'
                           WHEN expected IS NULL THEN 'unexpected'
                           WHEN copies > 1 THEN 'repeated'
                           WHEN array_contains(zip_with(found, expected, (a, b) -> {is_close}), false) THEN 'differing'
                           ELSE 'agreeing' END"""
        return paired_df.withColumn("finding", expr(outcome)).drop("copies")

    def _report(self) -> DataFrame:
        expected = scoring.report_rows_from_wide(
            self.snapshots[SCORED_SNAPSHOT], self.settings
        )
        return _build_comparison_rows(
            "payback_report",
            self.rows,
            SCORED_SNAPSHOT,
            expected,
            ROW_KEY,
            *MEASURE_LABELS,
        )

    def _audit(self) -> DataFrame:
        totals = {
            "stored_rows": "count(*)",
            "stored_cost": sum_money("cost", f"day = {self.settings.horizon:d}"),
        }
        latest_totals = alias_exprs(
            **{name: f"max_by({name}, attempt)" for name in totals}
        )
        found = (
            self.audit.filter("status = 'success'")
            .groupBy("upload_date")
            .agg(*latest_totals)
            .filter("stored_rows > 0")
        )
        expected = self.rows.groupBy("upload_date").agg(*alias_exprs(**totals))
        return _build_comparison_rows(
            "load_audit", found, "payback_report", expected, ["upload_date"], *totals
        )

    def _scores(self) -> DataFrame:
        """Compare forecasts only, since break-even targets may use a higher-precision cost than the snapshot stores."""
        scored = self.snapshots[SCORED_SNAPSHOT]
        settings = self.settings
        latest_day = "array_max(map_keys(map_filter(actuals, (age, actual) -> actual IS NOT NULL))) AS latest_day"
        cohorts = self._packed(
            SCORED_SNAPSHOT, CAMPAIGN_COHORT_KEYS, "actuals", DAY_LABEL
        ).selectExpr("*", latest_day)
        growth = broadcast_if_small(
            scoring.season_growth(self._growth("growth_targets"), settings)
        )
        expected = scoring.score_days(
            scoring.join_season_growth(cohorts, growth, settings), settings
        )
        found = scoring.stack_scores(scored, settings)
        return _build_comparison_rows(
            SCORED_SNAPSHOT,
            found,
            "growth_targets",
            expected,
            ROW_KEY,
            "predicted_cumulative_revenue",
        )

    def _targets(self) -> DataFrame:
        mature = self._growth("baseline_join")
        settings = self.settings
        index = seasonality.seasonal_index(
            seasonality.seasonal_shift(mature, settings), settings
        )
        young_platform_growth = seasonality.platform_growth(
            self._growth("young_growth", CURVE_KEYS), settings
        )
        young = seasonality.transfer_growth(
            index, young_platform_growth, settings.young_app
        ).select(*TARGET_KEYS, "growth")
        found = self._growth("growth_targets")
        return self._growth_sides(
            "growth_targets",
            found,
            "baseline_join, young_growth",
            mature.union(young),
            TARGET_KEYS,
        )

    def _baseline(self) -> DataFrame:
        found = self._packed(
            "baseline_join",
            TARGET_KEYS,
            "growth",
            f"baseline_{growth_label_template(self.settings.horizon)}",
        )
        baseline_df = seasonality.with_baseline(
            self._growth("baseline_join"), self.settings
        )
        expected = baseline_df.selectExpr(*TARGET_KEYS, "baseline_growth AS growth")
        return self._growth_sides(
            "baseline_join", found, "baseline_join", expected, TARGET_KEYS
        )

    def _young_growth(self) -> DataFrame:
        curves = self._packed(
            "completed_curves",
            CURVE_KEYS,
            "curve",
            DAY_LABEL,
            self.settings.report_days,
        )
        found = self._growth("young_growth", CURVE_KEYS)
        expected = with_growth(curves, "curve", self.settings)
        return self._growth_sides(
            "young_growth", found, "completed_curves", expected, CURVE_KEYS
        )

    def _packed(
        self,
        name: str,
        key: Sequence[str],
        column: str,
        label: str,
        days: Sequence[int] = (),
    ) -> DataFrame:
        map_expr = map_by_day(days or self.settings.checkpoints, label.format)
        return self.snapshots[name].selectExpr(*key, f"{map_expr} AS {column}")

    def _growth(self, name: str, key: Sequence[str] = TARGET_KEYS) -> DataFrame:
        return self._packed(
            name, key, "growth", growth_label_template(self.settings.horizon)
        )

    def _growth_sides(
        self,
        output: str,
        found: DataFrame,
        derived_from: str,
        expected: DataFrame,
        key: Sequence[str],
    ) -> DataFrame:
        unpack_growth = partial(
            unpack_days, keys=key, days=self.settings.checkpoints, growth="growth[day]"
        )
        return _build_comparison_rows(
            output,
            unpack_growth(found),
            derived_from,
            unpack_growth(expected),
            [*key, "day"],
            "growth",
        )


def count_comparison_outcomes(comparison_df: DataFrame) -> DataFrame:
    """Count the keys with each of the ``COMPARISON_OUTCOMES``, per output that has found or expected rows."""
    counts = {
        outcome: f"count_if(finding = '{outcome}')" for outcome in COMPARISON_OUTCOMES
    }
    return comparison_df.groupBy("output", "derived_from").agg(*alias_exprs(**counts))


def published_report_check(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Run the report, read back its published outputs, and count their matching and mismatched rows."""
    store = ReportStore.in_folder(spark, output_folder(spark, output), settings)
    payback_report(spark, source, settings, store.folder, store)
    return count_comparison_outcomes(PublishedReport.read(store, settings).compared())


def _build_comparison_rows(
    output: str,
    found: DataFrame,
    derived_from: str,
    expected: DataFrame,
    key: Sequence[str],
    *value_columns: str,
) -> DataFrame:
    """Union the found and expected rows in a schema common to all checks, so that one aggregation can pair them."""
    projection = (
        lit(output).alias("output"),
        lit(derived_from).alias("derived_from"),
        to_json(struct(*key)).alias("key"),
        array(*(col(column).cast("double") for column in value_columns)).alias(
            "numbers"
        ),
    )
    return found.select(*projection, lit(True).alias("is_found")).union(
        expected.select(*projection, lit(False))
    )
