"""Backtests of the forecast's assumptions against observed revenue."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from recoup.functions import alias_exprs
from recoup.functions.amounts import (
    FLOAT_TOLERANCE,
    sum_money,
    positive_or_null,
    safe_divide,
)
from recoup.functions.by_day import array_mean, pivot_by_day
from recoup.functions.dates import sql_int_list, is_week_in, seasonal_week_start
from recoup.functions.windows import partition_window
from recoup.keys import APP_PLATFORM_KEYS, CAMPAIGN_COHORT_KEYS, CURVE_KEYS
from recoup.operators.completion import complete_curves
from recoup.operators.curves import densify, with_growth
from recoup.operators.lookups import with_tier
from recoup.operators.reshape import pack_curves, unpack_days
from recoup.operators.scope import (
    installed_between,
    is_mature,
    is_mature_app,
    on_days,
    paid_attribution,
)
from recoup.operators.scoring import join_season_growth
from recoup.operators.seasonality import SEASON_KEYS
from recoup.plans.extracts import campaign_checkpoint_actuals, sized_cohort_revenue
from recoup.plans.targets import DECAY_POOL_KEYS, GrowthModel, mature_growth_targets
from recoup.runtime import materialize
from recoup.settings import DEFAULT_SETTINGS, Settings
from recoup.sources.warehouse import Source, Warehouse


def forecast_backtest(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest the seasonal forecast from each checkpoint against the actuals at later checkpoints.

    ``forecast_ratio`` measures bias and ``error_share`` the cohort-level absolute error, both relative to actuals.
    """
    tables = Warehouse.open(spark, source)
    cohorts = (
        campaign_checkpoint_actuals(spark, tables, settings)
        .groupBy(*CAMPAIGN_COHORT_KEYS)
        .agg(
            *alias_exprs(
                actuals=pivot_by_day("revenue_cumulative", settings.checkpoints)
            )
        )
    )
    valid_days = f"filter(array({sql_int_list(settings.checkpoints)}), day -> actuals[day] IS NOT NULL AND growth[day] > 0)"
    forecasts = (
        join_season_growth(
            cohorts, GrowthModel.learn(spark, tables, settings).by_season(), settings
        )
        .selectExpr(
            "app_name", "platform", "actuals", "growth", f"{valid_days} AS days"
        )
        .selectExpr("*", "posexplode(days) AS (earlier_days, to_day)")
        .selectExpr("*", "explode(slice(days, 1, earlier_days)) AS from_day")
        .selectExpr(
            "*",
            "actuals[to_day] AS actual",
            "double(actuals[from_day]) * growth[from_day] / growth[to_day] AS forecast",
        )
    )
    error_share = safe_divide(
        "sum(abs(forecast - actual))", positive_or_null("sum(actual)")
    )
    return forecasts.groupBy("app_name", "platform", "from_day", "to_day").agg(
        *alias_exprs(
            cases="count(*)",
            forecast_revenue="sum(forecast)",
            actual_revenue=sum_money("actual"),
            forecast_ratio=safe_divide(
                "sum(forecast)", positive_or_null("sum(actual)")
            ),
            error_share=f"IF({error_share} < {FLOAT_TOLERANCE}, 0, {error_share})",
        )
    )


def year_over_year_growth(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    from_day: int = 7,
    to_day: int = 30,
) -> DataFrame:
    """Compare the mature apps' early growth in the run year with the same week of the season year.

    The forecast assumes that ``year_ratio`` is close to 1.
    """
    season_year = settings.season_year
    run_year = settings.run_date.year
    if season_year >= run_year:
        raise ValueError(f"the run's year must follow the season year {season_year}")
    tables = Warehouse.open(spark, source)
    is_fully_observed = installed_between(
        settings.history_start, settings.last_finished_date - timedelta(to_day)
    )
    attribution = paid_attribution(tables["attribution"], settings).filter(
        is_mature_app(settings) & is_fully_observed & on_days((from_day, to_day))
    )

    def sum_revenue(year: int, day: int) -> str:
        return positive_or_null(
            f"sum(revenue) FILTER (WHERE year(install_date) = {year:d} AND day = {day:d})"
        )

    growth_exprs = {
        f"growth_{year}": safe_divide(
            sum_revenue(year, to_day), sum_revenue(year, from_day)
        )
        for year in (season_year, run_year)
    }
    return (
        with_tier(attribution, tables["country_tier"])
        .filter("tier IS NOT NULL")
        .groupBy(
            *alias_exprs(season_week=seasonal_week_start("install_date", season_year)),
            "app_name",
            "platform",
            "tier",
        )
        .agg(*alias_exprs(**growth_exprs))
        .selectExpr(
            "*",
            f"{safe_divide(f'growth_{run_year}', f'growth_{season_year}')} AS year_ratio",
        )
    )


def seasonal_transfer_backtest(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest the young app's seasonality transfer by predicting each mature app's weekly growth from the other's.

    The transfer helps where ``transfer_error`` is below ``flat_error``, the error of baseline growth alone. Both are
    mean relative errors over non-baseline weeks. With more than two mature apps, the mean seasonal factor of the
    other apps is used.
    """
    group_keys = (*APP_PLATFORM_KEYS, "day")
    is_baseline = is_week_in(settings.mature_baseline)
    baseline_growth = f"avg(IF({is_baseline}, growth, NULL))"
    peer_seasonal_factor = array_mean(
        "filter(shifts, other -> other.app_name != app_name AND other.shift IS NOT NULL).shift"
    )

    def mean_relative_error(estimate: str) -> str:
        mean_error = f"avg(abs({estimate} - growth) / growth)"
        return f"IF({mean_error} < {FLOAT_TOLERANCE}, 0, {mean_error})"

    return (
        mature_growth_targets(spark, source, settings)
        .filter("growth > 0")
        .select(
            "*",
            *alias_exprs(
                flat=f"{baseline_growth} {partition_window(group_keys)}",
                shift=f"growth / {baseline_growth} {partition_window((*group_keys, 'tier'))}",
            ),
        )
        .select(
            "*",
            *alias_exprs(
                shifts=f"collect_list(struct(app_name, shift)) {partition_window((*SEASON_KEYS, 'day'))}"
            ),
        )
        .select("*", *alias_exprs(transferred=f"flat * {peer_seasonal_factor}"))
        .filter(f"NOT {is_baseline} AND transferred IS NOT NULL")
        .groupBy(*group_keys)
        .agg(
            *alias_exprs(
                cases="count(*)",
                transfer_error=mean_relative_error("transferred"),
                flat_error=mean_relative_error("flat"),
            )
        )
    )


def decay_start_sensitivity(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    starts: Sequence[int] = (0, 10, 20, 30, 40),
) -> DataFrame:
    """Compute the young app's decay and growth for several ``decay_start`` values in a single query plan."""
    curves = pack_curves(
        GrowthModel.young_half(spark, source, settings).young_curves, CURVE_KEYS
    )
    variants = curves.selectExpr(
        "*", f"explode(array({sql_int_list(starts)})) AS decay_start"
    )
    pool_keys = (*DECAY_POOL_KEYS, "decay_start")
    completed_curves = with_growth(
        complete_curves(variants, "decay_start", pool_keys), "completed", settings
    )
    return (
        unpack_days(
            completed_curves,
            (*pool_keys, "platform"),
            settings.checkpoints,
            decay="decay",
            growth="growth[day]",
        )
        .groupBy(*pool_keys, "platform", "day")
        .agg(*alias_exprs(decay="max(decay)", growth="avg(growth)"))
        .drop(*DECAY_POOL_KEYS)
    )


def decay_completion_backtest(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    known_days: int = 60,
) -> DataFrame:
    """Backtest the young app's extrapolation on mature weekly curves truncated after ``known_days``."""
    cohorts = (
        sized_cohort_revenue(spark, source, settings)
        .filter(is_mature(settings))
        .filter("tier IS NOT NULL")
    )
    weekly_cohorts = cohorts.groupBy(*CURVE_KEYS, "day").agg(
        *alias_exprs(revenue_on_day=sum_money("revenue_on_day"))
    )
    curves = materialize(
        pack_curves(densify(weekly_cohorts, CURVE_KEYS, settings.horizon), CURVE_KEYS)
    )
    truncated_curve = (
        f"transform(curve, (amount, age) -> IF(age <= {known_days:d}, amount, NULL))"
    )
    return unpack_days(
        complete_curves(
            curves.selectExpr(
                *CURVE_KEYS, "curve AS actual", f"{truncated_curve} AS curve"
            ),
            settings.decay_start,
        ),
        ("install_week", "app_name", "platform"),
        [day for day in settings.report_days if day > known_days],
        decay="decay",
        actual_revenue="actual[day]",
        completed_revenue="completed[day]",
    )
