"""Trace queries for each step from sparse cohort revenue to growth targets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from recoup.functions.dates import is_observed, is_week_in
from recoup.keys import CURVE_KEYS, TARGET_KEYS
from recoup.operators import seasonality
from recoup.operators.cohorts import with_cohort_size
from recoup.operators.curves import SIZED_COHORT_KEYS, day_spine, densify
from recoup.operators.reshape import unpack_days
from recoup.plans.extracts import (
    all_cohort_revenue,
    cohort_install_counts,
    sized_cohort_revenue,
)
from recoup.plans.targets import (
    YOUNG_CURVE_KEYS,
    GrowthModel,
    growth_rows,
    mature_growth_targets,
)
from recoup.settings import DEFAULT_SETTINGS, Settings
from recoup.sources.warehouse import Source, Warehouse


def _unpack_completion_steps(
    spark: SparkSession, source: Source, settings: Settings, **values: str
) -> DataFrame:
    curves_df = GrowthModel.young_half(spark, source, settings).completed
    return unpack_days(
        curves_df,
        YOUNG_CURVE_KEYS,
        settings.curve_days,
        revenue_cumulative="curve[day]",
        **values,
    )


def _unpack_checkpoints(
    packed_df: DataFrame, keys: Sequence[str], settings: Settings, *columns: str
) -> DataFrame:
    return unpack_days(
        packed_df,
        keys,
        settings.checkpoints,
        **{column: f"{column}[day]" for column in columns},
    )


def join_cohort_installs(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return cohort revenue joined with cohort sizes, before small cohorts are filtered out."""
    warehouse = Warehouse.open(spark, source)
    return with_cohort_size(
        all_cohort_revenue(warehouse, settings),
        cohort_install_counts(spark, warehouse, settings),
    )


def agg_distinct_cohorts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the distinct daily cohorts that are large enough to train on."""
    return (
        sized_cohort_revenue(spark, source, settings)
        .selectExpr(*SIZED_COHORT_KEYS)
        .distinct()
    )


def join_day_spine(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per training cohort and day, up to the horizon."""
    return day_spine(agg_distinct_cohorts(spark, source, settings), settings.horizon)


def date_observed_cutoff(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the observed cohort days, meaning those that ended before the run date."""
    return join_day_spine(spark, source, settings).filter(
        is_observed("day", settings.run_date)
    )


def join_spine_revenue(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return revenue for every cohort day, with missing days filled with 0."""
    return window_cumulative_revenue(spark, source, settings).drop("revenue_cumulative")


def window_cumulative_revenue(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return daily and cumulative revenue for each cohort day."""
    return densify(
        sized_cohort_revenue(spark, source, settings),
        SIZED_COHORT_KEYS,
        settings.horizon,
    )


def window_increments(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the young app's weekly curves with the daily increments considered reliable."""
    return _unpack_completion_steps(
        spark, source, settings, increment="increments[day]"
    )


def window_decay_ratios(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the young app's daily increments and their day-over-day ratios."""
    return _unpack_completion_steps(
        spark, source, settings, increment="increments[day]", ratio="ratios[day]"
    )


def agg_curve_decay(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the mean decay rate of each of the young app's weekly curves."""
    return GrowthModel.young_half(spark, source, settings).completed.selectExpr(
        *CURVE_KEYS, "ratios_used", "curve_decay"
    )


def agg_global_decay(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the global decay rate used to extrapolate all of the young app's curves."""
    return (
        GrowthModel.young_half(spark, source, settings)
        .completed.selectExpr("app_name", "decay")
        .distinct()
    )


def window_decay_fill(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the young app's observed and imputed daily increments."""
    return _unpack_completion_steps(
        spark,
        source,
        settings,
        increment="increments[day]",
        filled_increment="filled[day]",
    )


def window_rebuild_curve(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the young app's observed curves and the curves rebuilt from the imputed increments."""
    return _unpack_completion_steps(
        spark, source, settings, completed_revenue="completed[day]"
    )


def agg_platform_growth(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the young app's growth per platform, before the seasonal index is applied."""
    platform_growth_df = seasonality.platform_growth(
        GrowthModel.young_half(spark, source, settings).completed, settings
    )
    return _unpack_checkpoints(
        platform_growth_df, ["platform"], settings, "platform_growth"
    )


def filter_baseline_weeks(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the mature growth targets that fall in the baseline weeks."""
    return mature_growth_targets(spark, source, settings).filter(
        is_week_in(settings.mature_baseline)
    )


def agg_baseline_growth(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return mean mature growth in the baseline weeks, per platform, tier and checkpoint."""
    baseline_df = join_baseline(spark, source, settings).filter(
        is_week_in(settings.mature_baseline)
    )
    return baseline_df.selectExpr(
        *seasonality.BASELINE_KEYS, "day", "baseline_growth"
    ).distinct()


def join_baseline(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each mature growth target with its baseline growth."""
    shifts_df = GrowthModel.mature_half(spark, source, settings).shifts
    return _unpack_checkpoints(
        shifts_df, TARGET_KEYS, settings, "growth", "baseline_growth"
    )


def agg_seasonal_index(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the seasonal index per week, platform, tier and checkpoint."""
    seasonal_index_df = seasonality.seasonal_index(
        GrowthModel.mature_half(spark, source, settings).shifts, settings
    )
    return _unpack_checkpoints(
        seasonal_index_df, seasonality.SEASON_KEYS, settings, "seasonal_index"
    )


def join_platform_growth(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the two factors of each young app target: the seasonal index and the app's platform growth."""
    young_targets_df = GrowthModel.learn(spark, source, settings).young
    return _unpack_checkpoints(
        young_targets_df,
        seasonality.SEASON_KEYS,
        settings,
        "seasonal_index",
        "platform_growth",
    )


def union_targets(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the growth targets of all apps, one row per checkpoint."""
    return growth_rows(GrowthModel.learn(spark, source, settings).targets, settings)
