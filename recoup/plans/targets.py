"""Growth targets: the expected revenue multiplier from each checkpoint to the horizon.

For mature apps, growth is measured per install week. The young app has no cohort that has reached the horizon,
so its curves are extrapolated with geometric decay and adjusted by the mature apps' seasonal index.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, when

from recoup.functions.dates import next_checkpoint
from recoup.functions.labels import DAY_LABEL, growth_label_template
from recoup.functions.windows import partition_window
from recoup.keys import COHORT_KEYS, CURVE_KEYS, TARGET_KEYS
from recoup.operators import seasonality
from recoup.operators.cohorts import (
    INSTALL_WEEK_SQL,
    cohort_revenue,
    filter_large_cohorts,
)
from recoup.operators.completion import complete_curves
from recoup.operators.curves import (
    checkpoint_totals,
    daily_curves,
    weekly_curves,
    with_growth,
)
from recoup.operators.joins import FEW_ROWS
from recoup.operators.reshape import day_columns, pack_curves, unpack_days
from recoup.operators.scope import is_mature, is_young_baseline
from recoup.operators.scoring import season_growth
from recoup.plans.extracts import (
    cohort_install_counts,
    sized_cohort_revenue,
    tiered_revenue,
)
from recoup.runtime import materialize, output_folder, run_concurrently
from recoup.settings import DEFAULT_SETTINGS, Settings
from recoup.sources.schemas import Schema
from recoup.sources.snapshots import read_csv, stage_csv, write_csv
from recoup.sources.staging import Staging
from recoup.sources.warehouse import Source, Warehouse

YOUNG_CURVE_KEYS = ("install_week", "platform")

# The decay rate is pooled over all of the young app's curves, across platforms.
DECAY_POOL_KEYS = ("app_name",)

YOUNG_SNAPSHOTS = ("completed_curves", "young_growth", "baseline_join")
GROWTH_SNAPSHOTS = ("growth_targets", *YOUNG_SNAPSHOTS)


def growth_revenue(
    tables: Warehouse, settings: Settings, install_filter: Column, **extra_keys: str
) -> DataFrame:
    """Aggregate cohort revenue for the matching installs at the granularity the targets need.

    Only the young app needs daily granularity. Other ages are rounded up to the next report day before the
    shuffle, which leaves a dozen rows per cohort instead of hundreds. ``extra_keys`` adds grouping keys, given
    as named expressions over the revenue table's columns.
    """
    bucketed_day = expr(next_checkpoint("day", settings.report_days))
    exact_day = expr(f"IF(day BETWEEN 0 AND {settings.horizon:d}, day, NULL)")
    day = when(col("app_name") == settings.young_app, exact_day).otherwise(bucketed_day)
    revenue = tiered_revenue(tables, settings, install_filter, **extra_keys).withColumn(
        "day", day
    )
    return cohort_revenue(revenue, list(extra_keys))


def growth_history(
    tables: Warehouse, settings: Settings, install_filter: Column, **extra_keys: str
) -> DataFrame:
    """Return ``growth_revenue`` with cohort sizes, excluding small cohorts because they are volatile."""
    revenue = growth_revenue(tables, settings, install_filter, **extra_keys)
    return filter_large_cohorts(
        revenue, cohort_install_counts(tables.spark, tables, settings), settings
    )


class GrowthModel:
    """The stages that derive targets from a ``growth_history``, each a lazy DataFrame with one row per curve."""

    def __init__(self, history: DataFrame, settings: Settings) -> None:
        self.history = history
        self.settings = settings

    @classmethod
    def learn(
        cls,
        spark: SparkSession,
        source: Source,
        settings: Settings = DEFAULT_SETTINGS,
        summed: DataFrame | None = None,
    ) -> GrowthModel:
        """Build the full model, reading the large tables once into a history shared by the mature and young stages.

        If given, ``summed`` (paid ``revenue_on_day`` per daily cohort and age) is used instead of the revenue table.
        """
        tables = Warehouse.open(spark, source)
        install_filter = is_mature(settings) | is_young_baseline(settings)
        if summed is None:
            history = growth_history(tables, settings, install_filter)
        else:
            revenue = summed.filter(install_filter).selectExpr(
                *COHORT_KEYS, "day", INSTALL_WEEK_SQL, "revenue_on_day"
            )
            history = filter_large_cohorts(
                revenue, cohort_install_counts(spark, tables, settings), settings
            )
        return cls(materialize(history), settings)

    @classmethod
    def mature_half(
        cls, spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
    ) -> GrowthModel:
        """Build a model for ``mature`` and ``shifts`` only. The history is used once, so it stays lazy."""
        return cls(
            growth_history(
                Warehouse.open(spark, source), settings, is_mature(settings)
            ),
            settings,
        )

    @classmethod
    def young_half(
        cls, spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
    ) -> GrowthModel:
        """Build a model for ``young_curves`` and ``completed`` only. The history is used once, so it stays lazy."""
        return cls(
            growth_history(
                Warehouse.open(spark, source), settings, is_young_baseline(settings)
            ),
            settings,
        )

    @cached_property
    def mature(self) -> DataFrame:
        """Observed ``growth`` per install week, app, platform and non-null tier, as a ratio of weekly sums."""
        cohorts = self.history.filter(is_mature(self.settings)).filter(
            "tier IS NOT NULL"
        )
        totals = checkpoint_totals(cohorts, TARGET_KEYS, self.settings.report_days)
        return with_growth(totals, "curve", self.settings).drop("curve")

    @cached_property
    def shifts(self) -> DataFrame:
        """``mature`` with its ``baseline_growth`` and its seasonal ``shift`` relative to that baseline."""
        return seasonality.seasonal_shift(self.mature, self.settings)

    @cached_property
    def young_curves(self) -> DataFrame:
        """The young app's observed weekly curves for its baseline weeks, with one row per day."""
        return weekly_curves(
            self.history.filter(is_young_baseline(self.settings)),
            CURVE_KEYS,
            self.settings,
        )

    @cached_property
    def completed(self) -> DataFrame:
        """``young_curves`` with the columns added by ``complete_curves`` and the ``growth`` of the completed curves."""
        curves = pack_curves(self.young_curves, (*CURVE_KEYS, "installs"))
        return with_growth(
            complete_curves(curves, self.settings.decay_start, DECAY_POOL_KEYS),
            "completed",
            self.settings,
        )

    @cached_property
    def young(self) -> DataFrame:
        """The young app's ``growth`` for every week and tier in the mature apps' seasonal index."""
        index = seasonality.seasonal_index(self.shifts, self.settings)
        young_platform_growth = seasonality.platform_growth(
            self.completed, self.settings
        )
        return seasonality.transfer_growth(
            index, young_platform_growth, self.settings.young_app
        )

    @cached_property
    def targets(self) -> DataFrame:
        """The ``growth`` targets for all apps."""
        return self.shifts.selectExpr(*TARGET_KEYS, "growth").unionByName(
            self.young.selectExpr(*TARGET_KEYS, "growth")
        )

    def by_season(self) -> DataFrame:
        """Return ``targets`` in the format ``join_season_growth`` expects, with a broadcast hint if small enough.

        The settings bound the number of weeks, apps and platforms but not tiers, so the size is estimated
        from the number of curves in the history.
        """
        growth = season_growth(self.targets, self.settings)
        curve_count = self.history.selectExpr(
            f"approx_count_distinct(xxhash64({', '.join(TARGET_KEYS)}))"
        ).first()[0]
        return broadcast(growth) if curve_count <= FEW_ROWS else growth

    def keep(self, *stages: str) -> GrowthModel:
        """Materialize the named stages concurrently so that multiple outputs can reuse them."""

        def make_materialize_task(stage: str) -> Callable[[], None]:
            return lambda: setattr(self, stage, materialize(getattr(self, stage)))

        run_concurrently(self.history.sparkSession, *map(make_materialize_task, stages))
        return self

    def snapshot(self, name: str) -> DataFrame:
        """Return one of the ``GROWTH_SNAPSHOTS`` in wide format (one column per day) for manual inspection."""
        days = self.settings.checkpoints
        label = growth_label_template(self.settings.horizon)
        growth_columns = day_columns("growth", days, label)
        match name:
            case "growth_targets":
                return self.targets.selectExpr(*TARGET_KEYS, *growth_columns)
            case "completed_curves":
                curve_columns = day_columns(
                    "completed", self.settings.curve_days, DAY_LABEL
                )
                return self.completed.selectExpr(
                    *CURVE_KEYS, "installs", *curve_columns
                )
            case "young_growth":
                revenue_columns = day_columns(
                    "completed", self.settings.report_days, DAY_LABEL
                )
                return self.completed.selectExpr(
                    *CURVE_KEYS, *revenue_columns, *growth_columns
                )
            case "baseline_join":
                baseline_columns = day_columns(
                    "baseline_growth", days, f"baseline_{label}"
                )
                return self.shifts.selectExpr(
                    *TARGET_KEYS, *growth_columns, *baseline_columns
                )
        raise ValueError(f"unknown snapshot {name!r}; choose from {GROWTH_SNAPSHOTS}")

    def publish(self, output: str | None, *names: str) -> GrowthModel:
        """Atomically publish the named snapshots as CSV folders in ``output``."""
        spark = self.history.sparkSession
        folder = output_folder(spark, output)
        with Staging(spark, folder) as staging:
            run_concurrently(
                spark,
                *(
                    partial(stage_csv, self.snapshot(name), folder, name, staging)
                    for name in names
                ),
            )
        return self


def snapshot_schemas(settings: Settings) -> dict[str, Schema]:
    """Return the read schema for each of the ``GROWTH_SNAPSHOTS``."""

    def key_fields(keys: Sequence[str]) -> dict[str, str]:
        return {name: "DATE" if name == "install_week" else "STRING" for name in keys}

    def day_fields(
        label: str, days: Sequence[int] = settings.checkpoints
    ) -> dict[str, str]:
        return dict.fromkeys(map(label.format, days), "DOUBLE")

    growth_label = growth_label_template(settings.horizon)
    return {
        "growth_targets": key_fields(TARGET_KEYS) | day_fields(growth_label),
        "completed_curves": key_fields(CURVE_KEYS)
        | {"installs": "BIGINT"}
        | day_fields(DAY_LABEL, settings.curve_days),
        "young_growth": key_fields(CURVE_KEYS)
        | day_fields(DAY_LABEL, settings.report_days)
        | day_fields(growth_label),
        "baseline_join": key_fields(TARGET_KEYS)
        | day_fields(growth_label)
        | day_fields(f"baseline_{growth_label}"),
    }


def growth_rows(targets: DataFrame, settings: Settings) -> DataFrame:
    """Explode targets into one row per checkpoint."""
    return unpack_days(targets, TARGET_KEYS, settings.checkpoints, growth="growth[day]")


def daily_cohort_curves(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return gap-filled cumulative revenue for each daily cohort of known size, through its last complete day."""
    return daily_curves(sized_cohort_revenue(spark, source, settings), settings)


def mature_growth_targets(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the mature apps' growth from each checkpoint to the horizon, per install week, platform and tier."""
    return growth_rows(
        GrowthModel.mature_half(spark, source, settings).mature, settings
    )


def mature_seasonal_shift(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Compare weekly mature growth with the baseline and add the seasonal index. Publishes ``baseline_join``."""
    model = (
        GrowthModel.mature_half(spark, source, settings)
        .keep("shifts")
        .publish(output, "baseline_join")
    )
    value_exprs = {
        column: f"{column}[day]" for column in ("growth", "baseline_growth", "shift")
    }
    shifts_df = unpack_days(
        model.shifts, TARGET_KEYS, settings.checkpoints, **value_exprs
    )
    return shifts_df.selectExpr(
        "*",
        f"avg(shift) {partition_window((*seasonality.SEASON_KEYS, 'day'))} AS seasonal_index",
    )


def young_weekly_curves(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate the young app's variable-length daily curves by baseline week and platform."""
    curves = GrowthModel.young_half(spark, source, settings).young_curves
    return curves.selectExpr(
        *YOUNG_CURVE_KEYS, "day", "app_name", "installs", "revenue_cumulative"
    )


def curve_decay_diagnostics(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the increments, ratios and means used for the young app's decay rate, to help detect an unsafe rate.

    The rate is a mean of noisy ratios. If it exceeds 1, the extrapolated tail grows instead of decaying.
    """
    return unpack_days(
        GrowthModel.young_half(spark, source, settings).completed,
        YOUNG_CURVE_KEYS,
        settings.curve_days[1:],
        increment="increments[day]",
        ratio="ratios[day]",
        ratios_used="ratios_used",
        curve_decay="curve_decay",
        overall_decay="decay",
    )


def young_completed_curves(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Extrapolate the young app's weekly curves to the horizon. Publishes ``completed_curves``."""
    model = (
        GrowthModel.young_half(spark, source, settings)
        .keep("completed")
        .publish(output, "completed_curves")
    )
    value_exprs = {
        "app_name": "app_name",
        "installs": "installs",
        "revenue_cumulative": "completed[day]",
    }
    return unpack_days(
        model.completed, YOUNG_CURVE_KEYS, settings.curve_days, **value_exprs
    )


def young_baseline_growth(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Compute growth to the horizon from the young app's completed curves. Publishes ``young_growth``."""
    model = (
        GrowthModel.young_half(spark, source, settings)
        .keep("completed")
        .publish(output, "young_growth")
    )
    return unpack_days(
        model.completed,
        YOUNG_CURVE_KEYS,
        settings.checkpoints,
        app_name="app_name",
        revenue_cumulative="completed[day]",
        revenue_at_horizon=f"completed[{settings.horizon:d}]",
        growth="growth[day]",
    )


def young_growth_targets(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Apply the mature apps' seasonality to the young app's extrapolated growth. Publishes ``YOUNG_SNAPSHOTS``."""
    model = GrowthModel.learn(spark, source, settings).keep("shifts", "completed")
    return growth_rows(model.publish(output, *YOUNG_SNAPSHOTS).young, settings)


def growth_targets_export(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Publish the targets for all apps as the wide ``growth_targets`` snapshot, then read it back and return it."""
    wide_df = GrowthModel.learn(spark, source, settings).snapshot("growth_targets")
    return read_csv(
        spark,
        write_csv(wide_df, output_folder(spark, output), "growth_targets"),
        dict(wide_df.dtypes),
    )
