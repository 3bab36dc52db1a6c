"""Models of attribution curve shape, used to extrapolate immature curves and to cluster similar ones."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from recoup.functions import alias_exprs
from recoup.functions.amounts import clip, cast_money, sum_money, safe_divide, total
from recoup.functions.dates import date_literal, sql_int_list
from recoup.functions.pooling import pooled_ratio
from recoup.functions.windows import partition_window
from recoup.keys import SERIES_KEYS
from recoup.operators.scope import on_days, paid_series
from recoup.runtime import materialize, run_concurrently
from recoup.settings import DEFAULT_SETTINGS, Settings
from recoup.sources.warehouse import Source, Warehouse

NETWORK_CURVE_KEYS = ("date", "app", "platform", "pid")

# Prior strength: an app's own estimate outweighs the pooled one once it is based on more than this many average curves.
PRIOR_CURVES = 100

SHAPE_DAYS = (1, 3, 7, 14, 30, 60)
SHAPE_END_DAY = 90

# A single k-means run can converge to a poor local optimum, so keep the best of several restarts.
KMEANS_RESTARTS = 12
KMEANS_MAX_ITERATIONS = 200


def learned_curve_completion(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    hide_from: date = date(2022, 1, 1),
    momentum_days: tuple[int, int] = (14, 30),
) -> DataFrame:
    """Predict the later checkpoints of each network's daily curves dated on or after ``hide_from``.

    Each curve is extrapolated by a multiple of its revenue gain between the two ``momentum_days``. The multipliers
    are learned from older curves per checkpoint, platform and app; an app with no history falls back to its
    platform's. The holdout actuals are returned alongside the predictions but are not used to make them.
    """
    forecast_days = [day for day in settings.checkpoints if day > momentum_days[1]]
    if not forecast_days:
        raise ValueError(
            f"there is no checkpoint after day {momentum_days[1]} to fill in"
        )
    rows = paid_series(Warehouse.open(spark, source)["attribution"], settings).filter(
        "date IS NOT NULL AND day >= 0"
    )
    curves = materialize(_build_curve_features(rows, momentum_days, forecast_days))
    stack_args = ", ".join(f"{day:d}, actual_{day}" for day in forecast_days)
    unpivoted = curves.selectExpr(
        "*", f"stack({len(forecast_days)}, {stack_args}) AS (day, actual_revenue)"
    )
    is_training_row = f"date < {date_literal(hide_from)} AND actual_revenue IS NOT NULL"
    pool_keys = ("day", "platform", "app")
    prior = f"{PRIOR_CURVES} * " + safe_divide(
        f"sum(momentum) {partition_window(pool_keys[:1])}",
        f"sum(examples) {partition_window(pool_keys[:1])}",
    )
    # The settings bound the number of checkpoints, platforms and apps, so this is small enough to broadcast.
    multipliers = (
        unpivoted.groupBy(*pool_keys)
        .agg(
            *alias_exprs(
                gained=total("actual_revenue - reached", is_training_row),
                momentum=total("momentum", is_training_row),
                examples=f"count_if({is_training_row})",
            )
        )
        .selectExpr(
            *pool_keys,
            f"{pooled_ratio('gained', 'momentum', pool_keys, prior)} AS multiple",
        )
    )
    return (
        unpivoted.filter(f"date >= {date_literal(hide_from)}")
        .join(broadcast(multipliers), list(pool_keys))
        .selectExpr(
            *NETWORK_CURVE_KEYS,
            "day",
            "actual_revenue",
            "reached + greatest(multiple, 0) * momentum AS predicted_revenue",
        )
    )


def _build_curve_features(
    rows: DataFrame, momentum_days: tuple[int, int], forecast_days: list[int]
) -> DataFrame:
    """Compute each curve's revenue at the second momentum day (``reached``), its ``momentum`` and later actuals.

    A missing or duplicate row at one age would look like a drop or a spike, so each series is cleaned first:
    gaps are forward-filled, and revenue is rescaled to the series' average row count per age. A series observed
    at only one age contributes to ``reached`` but not to ``momentum``.
    """
    start_day, end_day = momentum_days
    feature_filter = f"FILTER (WHERE day <= {end_day:d})"
    level_exprs = {
        f"level_{day}": f"max_by(double(revenue) / copies, day) FILTER (WHERE day <= {day:d})"
        f" * round(avg(copies) {feature_filter})"
        for day in momentum_days
    }
    actual_exprs = {
        f"actual_{day}": f"max(revenue) FILTER (WHERE day = {day:d})"
        for day in (start_day, end_day, *forecast_days)
    }
    end_revenue, start_revenue = (
        total(f"level_{day}", "visible_ages > 1") for day in (end_day, start_day)
    )
    return (
        rows.groupBy(*SERIES_KEYS, "day")
        .agg(*alias_exprs(revenue=sum_money("revenue"), copies="count(*)"))
        .groupBy(*SERIES_KEYS)
        .agg(
            *alias_exprs(
                **level_exprs, **actual_exprs, visible_ages=f"count(*) {feature_filter}"
            )
        )
        .groupBy(*NETWORK_CURVE_KEYS)
        .agg(
            *alias_exprs(
                **{column: cast_money(f"sum({column})") for column in actual_exprs},
                reached=total(f"level_{end_day}"),
                momentum=f"greatest({end_revenue} - {start_revenue}, 0)",
            )
        )
        .filter(f"actual_{start_day} IS NOT NULL AND actual_{end_day} IS NOT NULL")
    )


def curve_shape_clusters(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    clusters: int = 4,
) -> DataFrame:
    """Cluster series with k-means on the share of day-90 revenue reached at each earlier checkpoint.

    Clusters are numbered in ascending order of their mean day-7 share.
    """
    days = (*SHAPE_DAYS, SHAPE_END_DAY)
    shares = {
        f"share_{day}": clip(
            safe_divide(f"revenue_{day}", f"revenue_{SHAPE_END_DAY}"), 0, 1
        )
        for day in SHAPE_DAYS
    }
    shapes = materialize(
        paid_series(Warehouse.open(spark, source)["attribution"], settings)
        .filter(on_days(days))
        .groupBy(*SERIES_KEYS)
        .agg(
            *alias_exprs(
                **{
                    f"revenue_{day}": f"sum(revenue) FILTER (WHERE day = {day})"
                    for day in days
                }
            )
        )
        .dropna(subset=["date", *(f"revenue_{day}" for day in days)])
        .filter(f"revenue_{SHAPE_END_DAY} > 0")
        .select(*SERIES_KEYS, *alias_exprs(**shares))
    )
    if shapes.isEmpty():
        return shapes.selectExpr("*", "1 AS cluster")
    vectors = VectorAssembler(inputCols=list(shares), outputCol="features").transform(
        shapes
    )
    clustered = _fit_best_kmeans(vectors, clusters).transform(vectors)
    mean_day_7_shares = (
        clustered.groupBy("prediction")
        .agg(*alias_exprs(speed="avg(share_7)"))
        .collect()
    )
    sorted_cluster_ids = [
        row.prediction for row in sorted(mean_day_7_shares, key=lambda row: row.speed)
    ]
    cluster_rank = (
        f"int(array_position(array({sql_int_list(sorted_cluster_ids)}), prediction))"
    )
    return clustered.selectExpr(*SERIES_KEYS, *shares, f"{cluster_rank} AS cluster")


def _fit_best_kmeans(vectors: DataFrame, clusters: int) -> KMeansModel:
    estimators = (
        KMeans(k=clusters, seed=seed, maxIter=KMEANS_MAX_ITERATIONS, tol=2e-3)
        for seed in range(KMEANS_RESTARTS)
    )
    models = run_concurrently(
        vectors.sparkSession,
        *(partial(estimator.fit, vectors) for estimator in estimators),
    )
    if not (
        converged := [
            model for model in models if model.summary.numIter < KMEANS_MAX_ITERATIONS
        ]
    ):
        raise ArithmeticError(
            f"no start of k-means converged in {KMEANS_MAX_ITERATIONS} steps"
        )
    return min(converged, key=lambda model: model.summary.trainingCost)
