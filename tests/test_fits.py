"""Test that fitted and optimised values satisfy their defining conditions."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from recoup.analytics.budget import allocate_budget
from recoup.functions.amounts import MONEY_TYPE
from recoup.keys import CAMPAIGN_KEYS
from recoup.models import fits
from recoup.models.factors import age_calendar_factors
from recoup.models.uplift import organic_uplift_model
from tests.samples import (
    SMALL_SETTINGS,
    day,
    make_revenue_rows,
    make_df,
    install,
    make_attribution_row,
    collect_rows,
    warehouse,
)

CAMPAIGNS_SCHEMA = {
    **dict.fromkeys(CAMPAIGN_KEYS, "STRING"),
    "cost": MONEY_TYPE,
    "predicted_revenue": "DOUBLE",
}


def make_network_per_cohort_warehouse(spark, cohorts, **tables):
    installs = [install(key, source=name) for key, name in enumerate(cohorts)]
    revenue = [
        row
        for install_row in installs
        for row in make_revenue_rows(install_row, cohorts[install_row["source"]])
    ]
    return warehouse(spark, installs=installs, user_revenue=revenue, **tables)


def test_return_rate_makes_present_value_equal_cost(spark):
    cases = {
        "next day": (10, {0: 11}),
        "even": (10, {0: 4, 100: 6, 5: -3, 6: None, -1: 9, 271: 9}),
        "long": (50, dict.fromkeys(range(271), 0.3)),
        "ruin": (1e9, {0: 0.0001, 270: 0.0001}),
        "windfall": (0.0001, {1: 1e9, 270: 1e9}),
        "refunds only": (10, {0: -1}),
        "free": (0, {0: 1}),
    }
    costs = [
        make_attribution_row("2021-08-02", 0, pid=name, cost=cost)
        for name, (cost, _) in cases.items()
    ]
    tables = make_network_per_cohort_warehouse(
        spark,
        {name: cash_flows for name, (_, cash_flows) in cases.items()},
        attribution=costs,
    )
    factors = dict(
        collect_rows(fits.cohort_return_rate(spark, tables), "source", "daily_factor")
    )
    assert cases.keys() - factors.keys() == {"refunds only", "free"}
    assert (factors["next day"], factors["even"]) == pytest.approx((1.1, 1))
    for name, factor in factors.items():
        cost, cash_flows = cases[name]
        present_value = sum(
            amount * factor ** -(age + 1)
            for age, amount in cash_flows.items()
            if 0 <= age <= 270 and (amount or 0) > 0
        )
        assert present_value == pytest.approx(cost, rel=1e-10)


def test_geometric_tail_matches_total_and_mean_age(spark):
    tails = {
        "halving": {21 + k: 4096 / 2**k for k in range(17)},
        "flat": dict.fromkeys(range(21, 271), 2),
        "almost flat": {**dict.fromkeys(range(21, 271), 2), 21: 2.5},
        "rising": {20: 99, 266: 1, 267: 2, 268: 4, 269: 8, 270: 16, 271: 99},
        "spiky": {
            21: 1e6,
            22: 0.0001,
            23: -5,
            24: None,
            25: 0.0001,
            30: 0.0001,
            40: 0.0001,
        },
        "too few days": {21: 1, 22: 1, 23: 1, 24: 1, 25: 0},
    }
    fitted = {
        row.source: row
        for row in fits.geometric_decay_fit(
            spark, make_network_per_cohort_warehouse(spark, tails)
        ).collect()
    }
    assert tails.keys() - fitted.keys() == {"too few days"}
    assert (fitted["flat"].decay, fitted["flat"].first_amount) == pytest.approx((1, 2))
    ages = np.arange(21, 271)
    for name, row in fitted.items():
        observed = np.array([max(tails[name].get(age) or 0, 0) for age in ages])
        predicted = row.first_amount * row.decay ** (ages - 21)
        assert (predicted.sum(), predicted @ (ages - 21)) == pytest.approx(
            (observed.sum(), observed @ (ages - 21)), rel=1e-9
        )


def test_power_law_fit_matches_least_squares(spark):
    curves = {
        "noisy": {1: 2, 3: 5, 7: 6, 30: 20},
        None: {1: 3, 7: 3, 90: 3},
        "short": {0: 1, 1: 0, 2: 1, 3: 1, 7: 2},
    }
    rows = [
        make_attribution_row("2022-01-01", age, c=c, rev_ads=amount)
        for c in curves
        for age, amount in curves[c].items()
    ]
    fitted = fits.power_law_curve_fit(
        spark, warehouse(spark, attribution=rows)
    ).collect()
    assert {row.c for row in fitted} == {"noisy", None}
    for row in fitted:
        slope, intercept = np.polyfit(
            np.log(list(curves[row.c])), np.log(list(curves[row.c].values())), 1
        )
        assert row[-3:] == pytest.approx(
            (np.exp(intercept), 2**slope, np.exp(intercept) * 270**slope)
        )


def test_recovers_known_age_and_week_factors(spark):
    installs = [
        install(key, str(day("2022-07-25") + timedelta(key))) for key in range(16)
    ]
    revenue = []
    for key, install_row in enumerate(installs):
        revenue += make_revenue_rows(
            install_row,
            {age: (7 - age) * (1, 3, 0, 5)[(key + age) // 7] for age in range(7)},
        )
    tables = warehouse(
        spark,
        installs=[*installs, install(99, "2022-08-01", app_name="beta")],
        user_revenue=revenue,
    )
    cells = age_calendar_factors(spark, tables, SMALL_SETTINGS).toPandas()
    assert np.allclose(cells.fitted_revenue, cells.revenue.astype(float), rtol=1e-5)
    week_factors = (
        cells[cells.app_name == "alpha"]
        .groupby("calendar_week")
        .week_factor.first()
        .to_numpy()
    )
    assert week_factors / week_factors[0] == pytest.approx([1, 3, 0], rel=1e-5)


def test_age_and_week_factors_reproduce_marginal_totals(shuffling_spark, rough_dir):
    cells = (
        age_calendar_factors(shuffling_spark, rough_dir)
        .toPandas()
        .astype({"revenue": float})
    )
    for dimension in ("day", "calendar_week"):
        totals = cells.groupby(["app_name", dimension])[
            ["fitted_revenue", "revenue"]
        ].sum()
        assert np.allclose(totals.fitted_revenue, totals.revenue, rtol=1e-5)
    for _, app_cells in cells.groupby("app_name"):
        assert np.average(
            app_cells.week_factor, weights=app_cells.exposures
        ) == pytest.approx(1)


def compute_optimal_budgets(cost, revenue):
    low, high = -200.0, 200.0
    for _ in range(100):
        mid = (low + high) / 2
        budgets = cost * np.clip((revenue / cost) ** 2 * np.exp(mid), 0.5, 2)
        low, high = (low, mid) if budgets.sum() > cost.sum() else (mid, high)
    return budgets


def test_budget_allocation_matches_bisection_on_marginal_return(spark):
    rng = random.Random(1)
    apps = {
        "many": [(rng.randint(1, 900), rng.lognormvariate(5, 1)) for _ in range(300)],
        "alone": [(10, 3)],
        "alike": [(10, 20), (30, 60), (0.0001, 0.0002)],
        "both at a bound": [(1, 100), (2, 0.1)],
        "runaway forecasts": [(7, 3e30), (5, 2e30), (100, 90), (100, 110), (50, 1e-9)],
    }
    rows = [
        (app, "ios", None, str(n), *campaign)
        for app in apps
        for n, campaign in enumerate(apps[app])
    ]
    result = (
        allocate_budget(make_df(spark, CAMPAIGNS_SCHEMA, rows))
        .toPandas()
        .astype({"campaign": int})
    )
    for app, campaigns in apps.items():
        cost, revenue = np.array(campaigns, dtype=float).T
        actual = result[result.app_name == app].sort_values("campaign")
        optimal_budgets = compute_optimal_budgets(cost, revenue)
        assert list(actual.budget) == pytest.approx(optimal_budgets, rel=1e-9)
        assert list(actual.expected_revenue) == pytest.approx(
            revenue * np.sqrt(optimal_budgets / cost), rel=1e-9
        )


def test_recovers_known_uplift_controlling_for_country_size_and_seasonality(spark):
    rng = np.random.default_rng(1)
    country_sizes = rng.uniform(1, 8, 8)
    seasonal_factors = rng.uniform(0.5, 2, 25)
    installs = [install(0, app_name="gamma", source="Organic")]
    spend = [make_attribution_row("2021-08-02", 0, app="gamma", cost=5)]
    for app, effect in (("alpha", 0.2), ("beta", 0.0)):
        for country, size in zip([None, *"ABCDEFG"], country_sizes, strict=True):
            for week, seasonality in enumerate(seasonal_factors):
                week_start = str(day("2021-08-02") + timedelta(7 * week))
                cost = round(size * seasonality * rng.uniform(0, 40))
                spend.append(
                    make_attribution_row(week_start, 0, app=app, geo=country, cost=cost)
                )
                organic_fields = {
                    "app_name": app,
                    "country_code": country,
                    "source": "Organic",
                }
                for _ in range(rng.poisson(4 * size * seasonality + effect * cost)):
                    installs.append(
                        install(len(installs), week_start, **organic_fields)
                    )
    revenue = [
        row
        for install_row in installs
        for row in make_revenue_rows(install_row, {1: 0.5})
    ]
    result = organic_uplift_model(
        spark,
        warehouse(spark, installs=installs, user_revenue=revenue, attribution=spend),
    )
    alpha, beta, gamma = sorted(result.collect())
    assert (
        alpha.organic_installs == Counter(row["app_name"] for row in installs)["alpha"]
    )
    assert (
        alpha.installs_per_spend == pytest.approx(0.2, abs=0.03)
        and 0 < alpha.standard_error < 0.02
    )
    assert alpha.uplift_revenue == pytest.approx(
        0.5 * alpha.installs_per_spend * float(alpha.spend)
    )
    assert abs(beta.installs_per_spend) < 3 * beta.standard_error
    assert gamma.installs_per_spend is None and gamma.uplift_revenue is None
