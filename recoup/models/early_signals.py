"""Predict later install and campaign outcomes from first-week features.

Each model is trained on older installs and scores newer ones. The output includes the actual outcome where it is known.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from recoup.functions import alias_exprs
from recoup.functions.amounts import add_amounts, clip, sum_money, total
from recoup.functions.dates import date_literal, is_observed
from recoup.keys import SERIES_KEYS
from recoup.models.learning import GlmEstimator
from recoup.operators.lookups import with_tier
from recoup.operators.revenue import aggregate_per_install
from recoup.operators.scope import paid_installs, paid_series
from recoup.settings import DEFAULT_SETTINGS, Settings
from recoup.sources.warehouse import Source, Warehouse

FIRST_WEEK_DAYS = range(8)
CATEGORICAL_FEATURES = ("app_name", "platform", "source", "tier")
AD_MEASURES = ("rev_app_open", "rev_ads")

# Natural log of the largest monetary amount that can be stored.
MAX_LOG_REVENUE = 32


def _log_cents(amount: str) -> str:
    return f"log1p(100 * greatest(double({amount}), 0))"


def _first_week_features() -> list[str]:
    """Return SQL feature expressions for which days an install had revenue, the amounts, and the last such day."""
    revenue_cols = [f"earned_{day}" for day in FIRST_WEEK_DAYS]
    week_revenue = " + ".join(revenue_cols)
    recent_revenue = " + ".join(revenue_cols[-3:])
    return [
        *(f"{column} > 0" for column in revenue_cols),
        *(_log_cents(column) for column in revenue_cols),
        *(f"last_earning_day <=> {day}" for day in FIRST_WEEK_DAYS),
        _log_cents(week_revenue),
        _log_cents(recent_revenue),
        f"log1p({recent_revenue})",
        f"IF({recent_revenue} > 0, {_log_cents(week_revenue)}, 0)",
    ]


def _build_install_features(
    tables: Warehouse, settings: Settings, condition: str, **outcome: str
) -> DataFrame:
    """Return one row per paid install matching ``condition``, with its tier, first-week revenue and outcome label."""
    revenue_exprs = {
        f"earned_{day}": f"double({total('revenue', f'revenue > 0 AND day = {day}')})"
        for day in FIRST_WEEK_DAYS
    }
    last_day_expr = f"max(day) FILTER (WHERE revenue > 0 AND day BETWEEN 0 AND {FIRST_WEEK_DAYS[-1]})"
    installs_df = paid_installs(tables["installs"], settings).filter(condition)
    features_df = aggregate_per_install(
        installs_df,
        tables["user_revenue"],
        **revenue_exprs,
        last_earning_day=last_day_expr,
        **outcome,
    )
    deduplicated_tiers_df = (
        tables["country_tier"]
        .groupBy("country_code")
        .agg(*alias_exprs(tier="min(tier)"))
    )
    return with_tier(features_df, deduplicated_tiers_df)


def install_value_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    train_before: date = date(2022, 1, 1),
    score_from: date = date(2022, 4, 1),
    through_day: int = 90,
) -> DataFrame:
    """Return each install's predicted and actual revenue after its first week, through ``through_day``."""
    has_label = is_observed(through_day, settings.run_date)
    train_filter = f"install_date < {date_literal(train_before)} AND {has_label}"
    score_filter = f"install_date >= {date_literal(score_from)} AND {has_label}"
    label_expr = f"greatest({sum_money('revenue', f'day BETWEEN {len(FIRST_WEEK_DAYS)} AND {through_day:d}')}, 0)"
    features_df = _build_install_features(
        Warehouse.open(spark, source),
        settings,
        f"{train_filter} OR {score_filter}",
        later_revenue=label_expr,
    )
    estimator = GlmEstimator(
        "gaussian", "log1p(later_revenue)", _first_week_features(), CATEGORICAL_FEATURES
    )
    return estimator.predict(features_df, train_filter, score_filter).selectExpr(
        "install_pk",
        "later_revenue",
        f"expm1({clip('prediction', 0, MAX_LOG_REVENUE)}) AS predicted_revenue",
    )


def install_lapse_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    train_before: date = date(2022, 6, 1),
    score_from: date = date(2022, 7, 1),
    through_day: int = 30,
) -> DataFrame:
    """Predict the probability that an install with first-week revenue has no further revenue through ``through_day``."""
    has_label = is_observed(through_day, settings.run_date)
    train_filter = f"install_date < {date_literal(train_before)} AND {has_label}"
    score_filter = f"install_date >= {date_literal(score_from)} AND {has_label}"
    label_expr = f"count_if(revenue > 0 AND day BETWEEN {len(FIRST_WEEK_DAYS)} AND {through_day:d}) = 0"
    features_df = _build_install_features(
        Warehouse.open(spark, source),
        settings,
        f"{train_filter} OR {score_filter}",
        lapsed=label_expr,
    )
    estimator = GlmEstimator(
        "binomial", "lapsed", _first_week_features(), CATEGORICAL_FEATURES
    )
    scored_df = estimator.predict(
        features_df.filter("last_earning_day IS NOT NULL"), train_filter, score_filter
    )
    return scored_df.selectExpr(
        "install_pk", "lapsed", "prediction AS lapse_probability"
    )


def campaign_payback_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    train_before: date = date(2022, 1, 1),
    score_from: date = date(2022, 4, 1),
    by_day: int = 90,
) -> DataFrame:
    """Predict from first-week features the probability that an attribution series breaks even by ``by_day``."""
    series_df = (
        paid_series(Warehouse.open(spark, source)["attribution"], settings)
        .filter(f"day BETWEEN 0 AND 7 OR day = {by_day:d}")
        .groupBy(*SERIES_KEYS)
        .agg(
            *alias_exprs(
                cost=sum_money("cost", "day = 7"),
                users=total("users", "day = 7"),
                ads_7=sum_money(add_amounts(AD_MEASURES), "day = 7"),
                **{
                    f"revenue_{day}": sum_money("revenue", f"day = {day}")
                    for day in (1, 3, 7)
                },
                outcome=f"sum(revenue) FILTER (WHERE day = {by_day:d})",
            )
        )
        .filter("cost > 0")
        .selectExpr("*", "outcome >= cost AS paid_back")
    )
    revenue_exprs = (
        "revenue_1",
        "revenue_3",
        "revenue_7",
        "ads_7",
        "revenue_7 - revenue_3",
    )
    log_roas_exprs = [
        f"ln(0.01D + greatest(double({amount}), 0) / cost)" for amount in revenue_exprs
    ]
    feature_exprs = [
        *log_roas_exprs,
        "revenue_7 >= cost",
        "ln(cost)",
        "log1p(greatest(users, 0))",
    ]
    scored_df = GlmEstimator(
        "binomial", "paid_back", feature_exprs, ("app", "platform")
    ).predict(
        series_df,
        train_on=f"date < {date_literal(train_before)} AND paid_back IS NOT NULL",
        score=f"date >= {date_literal(score_from)}",
    )
    return scored_df.selectExpr(
        *SERIES_KEYS, "cost", "paid_back", "prediction AS payback_probability"
    )
