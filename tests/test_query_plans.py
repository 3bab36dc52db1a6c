"""Tests for the physical plan properties that determine how the jobs scale."""

import pytest

from recoup import Warehouse
from recoup.catalog import QUERIES
from tests.compare import get_query_plan

LAZY_QUERIES = [
    "campaign_actuals_wide",
    "sized_cohort_revenue",
    "daily_cohort_curves",
    "mature_growth_targets",
    "curve_decay_diagnostics",
    "decay_start_sensitivity",
    "chained_growth_factors",
    "source_reconciliation",
    "growth_bootstrap_intervals",
    "cohort_return_rate",
    "approx_rolling_earners",
]


def find_table_scans(plan, table_name):
    return [
        node
        for node in plan.split("\n\n")
        if "Scan parquet" in node and f"{table_name}.parquet" in node
    ]


@pytest.fixture(scope="module")
def tables(shuffling_spark, tables_dir):
    return Warehouse.open(shuffling_spark, tables_dir)


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_avoids_unscalable_operators_and_scans_revenue_at_most_once(tables, name):
    plan = get_query_plan(QUERIES[name](tables.spark, tables))
    for forbidden in (
        "EvalPython",
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "SinglePartition",
    ):
        assert forbidden not in plan
    assert len(find_table_scans(plan, "user_revenue")) <= 1


def test_filters_and_projections_are_pushed_down(tables):
    plan = get_query_plan(QUERIES["mature_growth_targets"](tables.spark, tables))
    [installs_scan], [revenue_scan], [attribution_scan] = (
        find_table_scans(plan, t) for t in ("installs", "user_revenue", "attribution")
    )
    assert (
        "GreaterThanOrEqual(install_date,2021-04-01)" in installs_scan
        and "Not(EqualTo(source,Organic))" in installs_scan
    )
    assert (
        "LessThanOrEqual(install_pk," in revenue_scan
        and "loaded_at" not in revenue_scan
    )
    assert "EqualTo(day,0)" in attribution_scan and "rev_ads" not in attribution_scan


def test_revenue_is_shuffled_once_on_salted_install_key(tables):
    plan = get_query_plan(QUERIES["mature_growth_targets"](tables.spark, tables))
    install_shuffles = [
        line
        for line in plan.splitlines()
        if line.startswith("Arguments: hashpartitioning(install_pk")
    ]
    assert len(install_shuffles) == 2 and all(
        "_salt" in line for line in install_shuffles
    )
    assert "hashpartitioning(country_code" not in plan
