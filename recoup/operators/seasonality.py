"""Seasonal adjustment of the young app's growth, using the mature apps' seasonality.

Growth and all values derived from it are maps keyed by checkpoint. All means are unweighted and ignore nulls.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from recoup.functions import alias_exprs
from recoup.functions.amounts import safe_divide
from recoup.functions.by_day import map_by_day
from recoup.functions.dates import is_week_in
from recoup.functions.windows import partition_window
from recoup.keys import TARGET_KEYS
from recoup.settings import Settings

BASELINE_KEYS = ("platform", "tier")
SEASON_KEYS = ("install_week", *BASELINE_KEYS)


def with_baseline(targets_df: DataFrame, settings: Settings) -> DataFrame:
    """Add ``baseline_growth``, the mean growth per platform and tier across the baseline weeks and all apps."""
    in_baseline = is_week_in(settings.mature_baseline)
    market_window = partition_window(BASELINE_KEYS)
    baseline = map_by_day(
        settings.checkpoints,
        lambda day: f"avg(IF({in_baseline}, growth[{day}], NULL)) {market_window}",
    )
    return targets_df.selectExpr("*", f"{baseline} AS baseline_growth")


def seasonal_shift(targets_df: DataFrame, settings: Settings) -> DataFrame:
    """Add ``baseline_growth`` and ``shift``, the ratio of growth to the baseline."""
    shift = f"transform_values(growth, (age, own) -> {safe_divide('own', 'baseline_growth[age]')})"
    return with_baseline(targets_df, settings).selectExpr("*", f"{shift} AS shift")


def seasonal_index(shifts_df: DataFrame, settings: Settings) -> DataFrame:
    """Compute the mean shift across apps for each week, platform and tier."""
    mean_shift = map_by_day(settings.checkpoints, lambda day: f"avg(shift[{day}])")
    return shifts_df.groupBy(*SEASON_KEYS).agg(*alias_exprs(seasonal_index=mean_shift))


def platform_growth(curves_df: DataFrame, settings: Settings) -> DataFrame:
    """Compute the mean growth across weeks for each app and platform."""
    mean_growth = map_by_day(settings.checkpoints, lambda day: f"avg(growth[{day}])")
    return curves_df.groupBy("app_name", "platform").agg(
        *alias_exprs(platform_growth=mean_growth)
    )


def transfer_growth(
    index_df: DataFrame, app_growth_df: DataFrame, app_name: str
) -> DataFrame:
    """Build targets for ``app_name`` by multiplying its ``platform_growth`` by each week and tier's seasonal index."""
    growth = "transform_values(seasonal_index, (age, season) -> season * platform_growth[age])"
    platform_growth_df = broadcast(app_growth_df.drop("app_name"))
    return (
        index_df.join(platform_growth_df, "platform", "left")
        .withColumn("app_name", lit(app_name))
        .selectExpr(
            *TARGET_KEYS, f"{growth} AS growth", "seasonal_index", "platform_growth"
        )
    )
