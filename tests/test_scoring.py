import pytest
from pyspark.errors import SparkRuntimeException

from recoup import Settings
from recoup.functions.amounts import MONEY_TYPE
from recoup.operators import reshape, scoring
from recoup.sources.schemas import CAMPAIGN_COHORT_COLUMNS
from tests.samples import TARGETS_SCHEMA, make_df, collect_rows

WEEK_SETTINGS = Settings(checkpoints=(1, 3, 7))
ACTUALS_SCHEMA = {
    **CAMPAIGN_COHORT_COLUMNS,
    "day": "INT",
    "revenue_cumulative": MONEY_TYPE,
}

# Campaign -> (cost, actuals by checkpoint, expected predictions, expected targets).
# Expected values are for days 1, 3, 7 and 270.
CASES = {
    "usual": (200, {1: 8, 3: 20}, [8, 20, 40, 100], [20, 40, 80, 200]),
    "first checkpoint only": (200, {1: 8}, [8, 16, 32, 80], [20, 40, 80, 200]),
    "missing checkpoint": (200, {1: 8, 7: 30}, [8, None, 30, 75], [20, 40, 80, 200]),
    "zero is an actual": (200, {1: 8, 3: 0}, [8, 0, 0, 0], [20, 40, 80, 200]),
    "free": (0, {1: 8, 3: 20}, [None, None, 40, 100], [None, None, None, 0]),
    "credited": (-5, {1: 8}, [None, 16, 32, 80], [None, None, None, -5]),
}


def make_actuals_rows(campaign, cost, actuals, tier="T1"):
    cohort = (
        "2022-08-02",
        "alpha",
        "ios",
        tier,
        "net",
        campaign,
        None,
        None,
        cost,
        None,
    )
    return [(*cohort, *item) for item in actuals.items()]


def match(spark, rows):
    growth_by_tier = {"T1": {1: 10, 3: 5, 7: 2.5}, "T2": {1: None, 3: 5, 7: 0}}
    targets_df = make_df(
        spark,
        TARGETS_SCHEMA,
        [("2021-08-02", "alpha", "ios", *item) for item in growth_by_tier.items()],
    )
    cohorts_df = scoring.campaign_cohorts(
        make_df(spark, ACTUALS_SCHEMA, rows), WEEK_SETTINGS
    )
    return scoring.join_season_growth(
        cohorts_df, scoring.season_growth(targets_df, WEEK_SETTINGS), WEEK_SETTINGS
    )


@pytest.fixture(scope="module")
def matched(spark):
    return match(
        spark,
        [
            row
            for name, case in CASES.items()
            for row in make_actuals_rows(name, *case[:2])
        ],
    )


@pytest.fixture(scope="module")
def report(matched):
    return sorted(
        scoring.report_rows(matched, WEEK_SETTINGS).collect(), key=lambda row: row.day
    )


@pytest.mark.parametrize("campaign", CASES)
def test_forecast_and_targets(report, campaign):
    _, actuals, expected_predictions, expected_targets = CASES[campaign]
    rows = [row for row in report if row.campaign == campaign]
    assert [row.actual_cumulative_revenue for row in rows] == [
        actuals.get(age) for age in WEEK_SETTINGS.report_days
    ]
    assert [row.predicted_cumulative_revenue for row in rows] == expected_predictions
    assert [row.target_cumulative_revenue for row in rows] == expected_targets


def test_wide_format_produces_same_report(matched):
    from_wide_df = scoring.report_rows_from_wide(
        scoring.score_wide(matched, WEEK_SETTINGS), WEEK_SETTINGS
    )
    assert collect_rows(from_wide_df) == collect_rows(
        scoring.report_rows(matched, WEEK_SETTINGS)
    )


def test_drops_cohorts_without_growth_factor_at_latest_checkpoint(spark):
    rows = [
        *make_actuals_rows("no growth", 10, {1: 8}, "T2"),
        *make_actuals_rows("kept", 10, {3: 8}, "T2"),
        *make_actuals_rows("no season", 10, {3: 8}, "T3"),
        *make_actuals_rows("no tier", 10, {3: 8}, None),
    ]
    report_df = scoring.report_rows(match(spark, rows), WEEK_SETTINGS)
    assert collect_rows(
        report_df,
        "campaign",
        "day",
        "predicted_cumulative_revenue",
        "target_cumulative_revenue",
    ) == [
        ("kept", 1, None, None),
        ("kept", 3, 8, 2),
        ("kept", 7, None, None),
        ("kept", 270, 40, 10),
    ]


def test_cost_change_between_ages_splits_cohort(spark):
    cohorts_df = match(
        spark, make_actuals_rows("a", 10, {1: 8}) + make_actuals_rows("a", 11, {3: 9})
    )
    assert collect_rows(cohorts_df, "cost", "latest_day") == [(10, 1), (11, 3)]


def test_pivot_fails_on_duplicate_key_and_day(spark):
    duplicates_df = make_df(
        spark, ACTUALS_SCHEMA, make_actuals_rows("a", 10, {3: 8}) * 2
    )
    with pytest.raises(SparkRuntimeException, match="several rows claim day 3"):
        reshape.pivot_days(
            duplicates_df, ["campaign"], [1, 3], "revenue_cumulative", "day_{}"
        ).collect()
