"""Estimate a prediction interval for each campaign cohort's revenue at the horizon, and its payback probability.

The report scales a cohort's own revenue, so one early purchase can dominate a small cohort's forecast. This model
uses partial pooling instead:

1. Revenue per install and remaining growth are pooled over platform, app, tier, network and season.
2. A cohort's own revenue is credibility-weighted against its pool's. The credibility constant is chosen per
   checkpoint to minimise the prediction error on fully observed historical cohorts.
3. The interval comes from the actual-to-expected ratios of historical cohorts of the same age and similar size.

The young app has no history, so it falls back to the growth of the mature apps on its platform.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from recoup.functions import alias_exprs
from recoup.functions.amounts import safe_divide, total
from recoup.functions.dates import sql_int_list, next_checkpoint, seasonal_week_start
from recoup.functions.pooling import pooled_ratio
from recoup.functions.windows import partition_window
from recoup.keys import CAMPAIGN_COHORT_KEYS, COHORT_KEYS
from recoup.operators.curves import checkpoint_totals
from recoup.operators.joins import broadcast_if_small, null_safe_join
from recoup.operators.lookups import with_tier
from recoup.operators.reshape import unpack_days
from recoup.operators.revenue import installs_and_revenue
from recoup.operators.scope import is_mature, paid_installs
from recoup.plans.extracts import campaign_checkpoint_actuals
from recoup.runtime import materialize, materialize_concurrently
from recoup.settings import DEFAULT_SETTINGS, Settings
from recoup.sources.warehouse import Source, Warehouse

# Pooling hierarchy, from coarsest to finest.
POOL_KEYS = ("day", "platform", "app_name", "tier", "source", "season_week")

# Prior strength: a pool gets more weight than its parent once it has more installs than this.
POOL_PRIOR = 500

# Candidates for the credibility constant: the number of installs at which a cohort's own revenue gets 50% weight.
CREDIBILITY_CONSTANTS = (1, 4, 16, 64, 256, 1024)

# Cohorts are bucketed by installs (1-3, 4-15, 16-63, ...). Each bucket's multiplier distribution is shrunk towards
# the distribution over all sizes, and gets 50% weight at ``PRIOR_CASES`` historical cohorts.
SIZE_BUCKET_SQL = "int(log2(greatest(size, 1)) / 2)"
PRIOR_CASES = 50
NUM_SCENARIOS = 100


def pooled_payback_probability(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return expected revenue at the horizon, its P10/P50/P90 and payback probability per recent campaign cohort.

    The estimates are null only if there is no fully observed cohort to train on.
    """
    tables = Warehouse.open(spark, source)
    recent = campaign_checkpoint_actuals(spark, tables, settings).selectExpr(
        "*", "0D AS remaining", "false AS is_past"
    )
    history, recent = materialize_concurrently(
        *(
            _build_observations(df, settings)
            for df in (_historical_cohorts(tables, settings), recent)
        )
    )
    pools = broadcast_if_small(
        materialize(
            _aggregate_pools(history.unionByName(recent, allowMissingColumns=True))
        )
    )
    history = null_safe_join(history, pools, POOL_KEYS)
    latest = recent.selectExpr(
        "*", f"max(day) {partition_window(CAMPAIGN_COHORT_KEYS)} AS latest_day"
    ).filter("day = latest_day")
    # Both lookups have one row per checkpoint, so they are safe to broadcast.
    credibility = broadcast(materialize(_fit_credibility_constant(history)))
    multipliers = broadcast(
        multipliers_by_size_bucket(
            _with_expected_remaining_revenue(history.join(credibility, "day"))
        )
    )
    horizon_revenue = "revenue_cumulative + expected_rest * {}".format
    return (
        null_safe_join(latest, pools, POOL_KEYS)
        .join(credibility, "day", "left")
        .transform(_with_expected_remaining_revenue)
        .join(multipliers, "day", "left")
        .selectExpr("*", f"coalesce(spreads[{SIZE_BUCKET_SQL}], spreads[-1]) AS spread")
        .selectExpr(
            *CAMPAIGN_COHORT_KEYS,
            "latest_day",
            "revenue_cumulative AS latest_revenue",
            "own_weight",
            f"{horizon_revenue(1)} AS expected_revenue",
            *(
                f"{horizon_revenue(f'spread[{NUM_SCENARIOS * p // 100}]')} AS revenue_p{p}"
                for p in (10, 50, 90)
            ),
            f"array_size(filter(spread, luck -> {horizon_revenue('luck')} >= cost)) / {NUM_SCENARIOS} AS payback_probability",
        )
    )


def _historical_cohorts(tables: Warehouse, settings: Settings) -> DataFrame:
    """Return fully observed cohorts per network and checkpoint, with their remaining revenue up to the horizon."""
    keys = (*COHORT_KEYS, "source")
    installs = paid_installs(tables["installs"], settings).filter(is_mature(settings))
    checkpoint_revenue = (
        with_tier(
            installs_and_revenue(installs, tables["user_revenue"]),
            tables["country_tier"],
        )
        .groupBy(*keys, *alias_exprs(day=next_checkpoint("day", settings.report_days)))
        .agg(*alias_exprs(revenue_on_day="sum(revenue)", installs="sum(installs)"))
    )
    totals = checkpoint_totals(
        checkpoint_revenue, keys, settings.report_days, installs="sum(installs)"
    )
    remaining = f"double(greatest(curve[{settings.horizon:d}] - curve[day], 0))"
    value_exprs = {
        "revenue_cumulative": "curve[day]",
        "remaining": remaining,
        "is_past": "true",
    }
    return unpack_days(totals, (*keys, "installs"), settings.checkpoints, **value_exprs)


def _build_observations(cohorts: DataFrame, settings: Settings) -> DataFrame:
    return cohorts.selectExpr(
        "*",
        f"{seasonal_week_start('install_date', settings.season_year)} AS season_week",
        "double(greatest(installs, 1)) AS size",
        "double(greatest(revenue_cumulative, 0)) AS earned",
    )


def _aggregate_pools(observations: DataFrame) -> DataFrame:
    """Compute each pool's historical and recent revenue per install, and remaining-to-earned ratio (``to_come``)."""
    sums = alias_exprs(
        past_size=total("size", "is_past"),
        past_earned=total("earned", "is_past"),
        recent_size=total("size", "NOT is_past"),
        recent_earned=total("earned", "NOT is_past"),
        remaining=total("remaining"),
    )
    baseline_rate = pooled_ratio("past_earned", "past_size", POOL_KEYS[:1], 0)
    rates = alias_exprs(
        past_rate=pooled_ratio("past_earned", "past_size", POOL_KEYS, POOL_PRIOR),
        recent_rate=pooled_ratio("recent_earned", "recent_size", POOL_KEYS, POOL_PRIOR),
        to_come=pooled_ratio(
            "remaining", "past_earned", POOL_KEYS, f"{POOL_PRIOR} * {baseline_rate}"
        ),
    )
    return observations.groupBy(*POOL_KEYS).agg(*sums).select(*POOL_KEYS, *rates)


def _with_expected_remaining_revenue(cohorts: DataFrame) -> DataFrame:
    blended_revenue = "own_weight * earned + (1 - own_weight) * size * IF(is_past, past_rate, recent_rate)"
    weighted = cohorts.selectExpr("*", "size / (size + half_belief) AS own_weight")
    return weighted.selectExpr("*", f"to_come * ({blended_revenue}) AS expected_rest")


def _fit_credibility_constant(history: DataFrame) -> DataFrame:
    """Select each checkpoint's credibility constant (``half_belief``) by minimum Poisson deviance on the history."""
    candidates = history.selectExpr(
        "*", f"explode(array({sql_int_list(CREDIBILITY_CONSTANTS)})) AS half_belief"
    )
    return (
        _with_expected_remaining_revenue(candidates)
        .groupBy("day", "half_belief")
        .agg(
            *alias_exprs(
                loss=total(
                    "expected_rest - remaining * ln(expected_rest)", "expected_rest > 0"
                )
            )
        )
        .groupBy("day")
        .agg(*alias_exprs(half_belief="min_by(half_belief, struct(loss, half_belief))"))
    )


def multipliers_by_size_bucket(history: DataFrame) -> DataFrame:
    """Build a map per checkpoint from size bucket to equally likely multipliers of expected remaining revenue.

    Bucket -1 covers cohorts of all sizes.
    """
    quantile_levels = ", ".join(
        f"{(scenario + 0.5) / NUM_SCENARIOS}D" for scenario in range(NUM_SCENARIOS)
    )
    actual_to_expected = f"coalesce({safe_divide('remaining', 'expected_rest')}, 1)"
    blended_quantile = f"usual + (own - usual) * cases / (cases + {PRIOR_CASES})"
    return (
        history.selectExpr("*", f"explode(array(-1, {SIZE_BUCKET_SQL})) AS size_class")
        .groupBy("day", "size_class")
        .agg(
            *alias_exprs(
                cases="count(*)",
                spread=f"percentile_approx({actual_to_expected}, array({quantile_levels}), {10 * NUM_SCENARIOS})",
            )
        )
        .selectExpr(
            "*",
            f"max(IF(size_class = -1, spread, NULL)) {partition_window(['day'])} AS common",
        )
        .selectExpr(
            "day",
            "size_class",
            f"sort_array(zip_with(spread, common, (own, usual) -> {blended_quantile})) AS spread",
        )
        .groupBy("day")
        .agg(
            *alias_exprs(
                spreads="map_from_entries(collect_list(struct(size_class, spread)))"
            )
        )
    )
