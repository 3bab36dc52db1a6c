"""Check tier refitting against a brute-force search, and seasonal transfer against hand-computed values."""

from dataclasses import replace
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recoup.analytics.backtests import seasonal_transfer_backtest
from recoup.analytics.tiers import country_tier_refit, find_tier_thresholds
from tests.samples import (
    SMALL_SETTINGS,
    make_revenue_rows,
    install,
    make_attribution_row,
    collect_rows,
    warehouse,
)


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.integers(-8, 8).map(lambda n: Fraction(n, 3)),
        st.sampled_from([1, 1, 2, 50]),
        min_size=3,
    )
)
def test_tier_thresholds_match_first_optimal_split(installs_by_value):
    values = sorted(installs_by_value, reverse=True)

    def weighted_squared_error(tier):
        mean = sum(installs_by_value[value] * value for value in tier) / sum(
            map(installs_by_value.get, tier)
        )
        return sum(installs_by_value[value] * (value - mean) ** 2 for value in tier)

    candidate_splits = combinations(range(1, len(values)), 2)
    _, *best_split = min(
        (sum(map(weighted_squared_error, (values[:a], values[a:b], values[b:]))), a, b)
        for a, b in candidate_splits
    )
    assert find_tier_thresholds(installs_by_value) == [
        values[index - 1] for index in best_split
    ]


@pytest.mark.parametrize(
    ("earned", "tiers"),
    [
        ([4, 3, 2, 1], "T1 T2 T3 T3"),
        ([9, 9, 0, -1], "T1 T1 T2 T3"),
        ([5, 5, 1], "T1 T1 T2"),
        ([None, 0], "T1 T1"),
    ],
)
def test_tier_refit_handles_ties_duplicates_and_few_distinct_values(
    spark, earned, tiers
):
    country_codes = [*(f"C{index}" for index in range(len(earned))), None]
    installs = [
        install(10 * index + n, country_code=code)
        for index, code in enumerate(country_codes)
        for n in range(3)
    ]
    revenue = [
        row
        for n, amount in enumerate(earned)
        for row in make_revenue_rows(install(10 * n), {-1: 99, 6: amount, 7: 99})
    ]
    tables = warehouse(
        spark,
        installs=[
            *installs,
            install(98, country_code="small"),
            install(99, country_code="small"),
        ],
        user_revenue=revenue,
        country_tier=[("C0", "T3"), ("C0", "T2"), ("C0", None)],
    )
    refit_df = country_tier_refit(
        spark, tables, replace(SMALL_SETTINGS, min_installs=2)
    )
    expected = zip(
        country_codes, earned, ["T2", None, None, None], tiers.split(), strict=False
    )
    assert collect_rows(refit_df.drop("install_value")) == [
        (code, 3, amount or 0, *tier_pair) for code, amount, *tier_pair in expected
    ]


def test_seasonal_transfer_uses_seasonality_of_other_apps(spark):
    growth = {
        ("alpha", "2021-08-02"): 4,
        ("alpha", "2021-07-26"): 6,
        ("alpha", "2021-07-19"): 9,
    }
    growth |= {
        ("beta", "2021-08-02"): 2,
        ("beta", "2021-07-26"): 4,
        ("beta", "2021-07-19"): -1,
    }
    installs = [
        install(key, week, app_name=app) for key, (app, week) in enumerate(growth)
    ]
    revenue = [
        row
        for install_row, factor in zip(installs, growth.values(), strict=True)
        for row in make_revenue_rows(install_row, {0: 1, 6: factor - 1})
    ]
    attribution = [make_attribution_row(week, 0, app=app) for app, week in growth]
    tables = warehouse(
        spark, installs=installs, user_revenue=revenue, attribution=attribution
    )
    assert collect_rows(
        seasonal_transfer_backtest(spark, tables, SMALL_SETTINGS).filter("day = 1")
    ) == [
        ("alpha", "ios", 1, 1, (4 * 2 - 6) / 6, (6 - 4) / 6),
        ("beta", "ios", 1, 1, (4 - 2 * 1.5) / 4, (4 - 2) / 4),
    ]
