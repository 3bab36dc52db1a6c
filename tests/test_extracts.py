"""Test scope filter boundaries and the effect of lookup joins on aggregates."""

from datetime import timedelta

import pytest

from recoup.operators import scope
from recoup.plans import extracts
from recoup.settings import DEFAULT_SETTINGS
from recoup.sources.schemas import INSTALLS
from tests.samples import (
    make_revenue_rows,
    make_df,
    install,
    make_attribution_row,
    collect_rows,
    warehouse,
)


def young(key, install_date):
    return install(key, install_date, app_name="gamma")


def days_ago(days):
    return str(DEFAULT_SETTINGS.run_date - timedelta(days))


@pytest.mark.parametrize(
    ("predicate", "kept", "dropped"),
    [
        (scope.is_mature, install(1, days_ago(271)), install(2, days_ago(270))),
        (scope.is_mature, install(1, "2021-04-01"), install(2, "2021-03-31")),
        (scope.is_young, young(1, days_ago(273)), young(2, days_ago(274))),
        (scope.is_young_baseline, young(1, "2022-09-04"), young(2, "2022-09-05")),
        (
            scope.is_recent_campaign,
            install(1, days_ago(185)),
            install(2, days_ago(186)),
        ),
        (scope.is_paid, install(1, source="organic"), install(2, source="Organic")),
        (scope.is_paid, install(1, source="Organic "), install(2, source=None)),
        (scope.is_paid, install(1, source=""), install(2, platform="iOS")),
    ],
)
def test_scope_boundary(spark, predicate, kept, dropped):
    assert collect_rows(
        make_df(spark, INSTALLS, [kept, dropped]).filter(predicate(DEFAULT_SETTINGS)),
        "install_pk",
    ) == [(1,)]


def test_keeps_only_cohorts_above_min_size_and_matches_null_tiers(spark):
    installs = [install(key, f"2021-08-0{key}") for key in (1, 2, 3, 4)] + [
        install(5, "2021-08-05", country_code="??")
    ]
    cohort_sizes = [
        make_attribution_row(f"2021-08-0{key}", 0, users=users)
        for key, users in ((1, 50), (2, 51), (3, None))
    ]
    tables = warehouse(
        spark,
        installs=installs,
        user_revenue=[
            row
            for install_row in installs
            for row in make_revenue_rows(install_row, {0: 1})
        ],
        attribution=[
            *cohort_sizes,
            make_attribution_row("2021-08-05", 0, geo=None, users=70),
        ],
    )
    result = extracts.sized_cohort_revenue(spark, tables)
    assert collect_rows(result, "dayofmonth(install_date)", "tier", "installs") == [
        (2, "T1", 51),
        (5, None, 70),
    ]


def test_duplicate_lookup_keys_multiply_sums(spark):
    tables = warehouse(
        spark,
        attribution=[
            make_attribution_row("2022-08-02", 1, cost=10, rev_ads=1),
            make_attribution_row("2022-08-02", 1, c=None, users=None),
        ],
        campaign_type=[("spring", "net", "volume")] * 2
        + [("spring", "net", None), (None, "net", "never matches")],
        network_groups=[("spring", "net", "video")] * 3,
    )
    actuals = extracts.campaign_checkpoint_actuals(spark, tables)
    assert collect_rows(
        actuals, "campaign", "campaign_type", "cost", "installs", "revenue_cumulative"
    ) == [
        ("spring", "volume", 60, 360, 6),
        ("spring", None, 30, 180, 3),
        (None, None, 0, None, 0),
    ]
