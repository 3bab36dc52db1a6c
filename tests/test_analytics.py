"""Test analytics thresholds, tie-breaking and edge cases against hand-computed results."""

from decimal import Decimal

import pytest

from recoup.analytics import installs, lifecycle, payback, spend
from recoup.functions.amounts import MONEY_TYPE
from recoup.operators.buys import with_payback_status
from recoup.operators.scoring import season_growth
from recoup.sources.schemas import BUY_COLUMNS
from tests.samples import (
    SMALL_SETTINGS,
    TARGETS_SCHEMA,
    make_revenue_rows,
    make_df,
    install,
    make_attribution_row,
    collect_rows,
    make_small_dataset,
    warehouse,
)


def earners(spark, *revenue_histories, **tables):
    """Build a single-cohort warehouse with one install per revenue history (a mapping of age to revenue)."""
    cohort = [install(key) for key in range(len(revenue_histories))]
    revenue = [
        row
        for install_row, history in zip(cohort, revenue_histories, strict=True)
        for row in make_revenue_rows(install_row, history)
    ]
    return warehouse(spark, installs=cohort, user_revenue=revenue, **tables)


def test_payback_status_thresholds_are_inclusive(spark):
    cases = {
        "no_cost": ("T1", 0, 5),
        "paid_back": (None, 10, 10),
        "no_forecast": ("T2", 10, 9),
        "on_track": ("T1", 10, 5),
        "behind": ("T1", 10, 4.9999),
    }
    schema = {
        **BUY_COLUMNS,
        "latest_day": "INT",
        "cost": MONEY_TYPE,
        "latest_revenue": MONEY_TYPE,
    }
    buys = [
        ("2022-08-02", "alpha", "ios", tier, "net", name, 3, *amounts)
        for name, (tier, *amounts) in cases.items()
    ]
    growth = season_growth(
        make_df(
            spark, TARGETS_SCHEMA, [("2021-08-02", "alpha", "ios", "T1", {1: 4, 3: 2})]
        ),
        SMALL_SETTINGS,
    )
    status = with_payback_status(make_df(spark, schema, buys), growth, SMALL_SETTINGS)
    assert collect_rows(status, "campaign", "status") == sorted(
        (name, name) for name in cases
    )


def test_profit_ranking_breaks_ties_by_code_point_with_nulls_last(spark):
    dataset = make_small_dataset()
    names = ["B", "a", "\uffff", "🎯", None]
    dataset["attribution"][3:] = [
        make_attribution_row("2022-08-02", 1, c=name, cost=10, rev_ads=1)
        for name in names
    ]
    ranking = payback.campaign_profit_ranking(
        spark, warehouse(spark, **dataset), SMALL_SETTINGS, places=4
    )
    expected = [
        (side, rank, name)
        for side in ("best", "worst")
        for rank, name in enumerate(names[:4], start=1)
    ]
    assert collect_rows(ranking, "side", "place", "campaign") == expected


def test_later_refund_does_not_change_payback_day(spark):
    costs = [
        make_attribution_row("2021-08-02", 0, cost=10),
        make_attribution_row("2022-01-17", 0, cost=1),
        make_attribution_row("2022-01-18", 0, cost=1),
    ]
    tables = earners(spark, {-1: 99, 2: 12, 5: 1, 6: -8}, {2: -3}, attribution=costs)
    result = spend.cohort_payback_day(spark, tables)
    assert collect_rows(
        result,
        "string(install_date)",
        "revenue_to_date",
        "payback_day",
        "paid_by_horizon",
    ) == [
        ("2021-08-02", 2, 5, True),
        ("2022-01-17", 0, None, False),
        ("2022-01-18", 0, None, None),
    ]


def test_rolling_window_counts_days_without_spend(spark):
    daily_spend = [("2022-03-01", 8, 2), ("2022-03-07", 4, None), ("2022-03-08", 6, 0)]
    rows = [
        make_attribution_row(date, 0, cost=cost, users=users)
        for date, cost, users in daily_spend
    ]
    result = spend.rolling_campaign_spend(spark, warehouse(spark, attribution=rows))
    assert collect_rows(result, *result.columns[-3:]) == [
        (8, 4, 4),
        (12, 6, 6),
        (18, None, 9),
    ]


def test_cost_remainder_is_allocated_to_lowest_keys(spark):
    tables = earners(
        spark,
        {0: 0.3333},
        {0: 0.3333},
        {},
        attribution=[make_attribution_row("2021-08-02", 0, cost=1)],
    )
    assert collect_rows(
        installs.install_cost_allocation(spark, tables),
        "install_pk",
        "allocated_cost",
        "paid_back",
    ) == [
        (0, Decimal("0.3334"), False),
        (1, Decimal("0.3333"), True),
        (2, Decimal("0.3333"), False),
    ]


def test_concentration_counts_inactive_and_refunded_installs_as_zero(spark):
    [row] = installs.revenue_concentration(
        spark, earners(spark, {}, {0: -5}, {0: 2}, {400: 2}, {0: 6})
    ).collect()
    assert row[2:] == pytest.approx((5, 10, 0.6, 0.6, 0.6, 0.56))


def test_earning_spell_ends_after_gap_of_more_than_seven_days(spark):
    spells = lifecycle.install_earning_spells(
        spark, earners(spark, {0: 1, 7: 2, 10: 0, 11: -1, 15: 4})
    )
    assert collect_rows(spells, "spell", "earning_days", "revenue", "days_away") == [
        (1, 2, 3, None),
        (2, 1, 4, 8),
    ]


def test_survival_curves_censor_active_installs(spark):
    curves = lifecycle.earning_survival_curves(
        spark, earners(spark, {}, {3: 1}, {424: 1}, {425: 1}, {3: 1, 439: 1})
    )
    assert collect_rows(curves, *curves.columns[3:]) == [
        (3, 4, 2, 0, 0.5),
        (424, 2, 1, 0, 0.25),
        (425, 1, 0, 1, 0.25),
    ]
