"""Tests for the data quality checks, using deliberately invalid rows."""

from recoup.quality import attribution, revenue
from tests.samples import (
    SMALL_SETTINGS,
    make_revenue_rows,
    install,
    make_attribution_row,
    collect_rows,
    warehouse,
)


def test_revenue_splits_into_clean_and_quarantined_and_rerun_overwrites_both(
    spark, tmp_path
):
    loaded_at = "2021-08-03T23:59"
    invalid_rows = {
        "no_key": (None, None, None, loaded_at),
        "unknown_install": (9, None, 1, loaded_at),
        "no_date": (2, "2021-08-03", None, loaded_at),
        "no_amount": (1, "2021-08-01", None, loaded_at),
        "before_install": (1, "2021-08-01", 1, loaded_at),
        "future_date": (1, "2021-08-04", 1, loaded_at),
    }
    valid_rows = [(1, "2021-08-03", -1, loaded_at)] * 2
    installs = [install(1), install(2, None)]
    for rows, expected_reasons in (
        ([*valid_rows, *invalid_rows.values()], sorted(invalid_rows)),
        (valid_rows, []),
    ):
        tables = warehouse(spark, installs=installs, user_revenue=rows)
        quarantine_df = revenue.revenue_quarantine(spark, tables, output=str(tmp_path))
        assert collect_rows(quarantine_df, "reason") == [
            (reason,) for reason in expected_reasons
        ]
        assert (
            spark.read.parquet(f"{tmp_path}/checked_revenue/verdict=clean").count() == 2
        )


def test_outage_is_flagged_as_drop_and_spike_threshold_is_exclusive(spark):
    install_row = install(1, "2022-09-01")
    revenue_by_day = {**dict.fromkeys(range(44), 2), 30: 4, 31: 4.0001, 32: 1, 33: None}
    tables = warehouse(
        spark,
        installs=[install_row],
        user_revenue=make_revenue_rows(install_row, revenue_by_day),
    )
    anomalies_df = revenue.daily_revenue_anomalies(spark, tables)
    assert collect_rows(anomalies_df, "string(date)", "usual_revenue", "direction") == [
        ("2022-10-02", 2, "spike"),
        ("2022-10-04", 2, "drop"),
    ]


def test_series_checks_compare_against_previous_available_age(spark):
    rows = [
        make_attribution_row("2022-08-01", 0, c=None, cost=5, rev_ads=2),
        make_attribution_row("2022-08-01", 2, c=None, cost=9),
        make_attribution_row("2022-08-01", 3, c=None, cost=-1, users=None, rev_coins=1),
        make_attribution_row("2022-08-06", 1, c="both ends missing"),
        *(make_attribution_row("2022-08-07", age, c="day 3 not due") for age in (0, 1)),
    ]
    violations_df = attribution.find_series_violations(
        warehouse(spark, attribution=rows)["attribution"], SMALL_SETTINGS
    )
    assert collect_rows(violations_df, *violations_df.columns[5:]) == [
        ("both ends missing", 0, "missing_checkpoint", None, None),
        ("both ends missing", 3, "missing_checkpoint", None, None),
        (None, 1, "missing_checkpoint", None, None),
        (None, 3, "cost_changed", -1, 5),
        (None, 3, "negative_cost", -1, None),
        (None, 3, "revenue_fell", 1, 2),
        (None, 3, "users_changed", 0, 60),
    ]


def test_lookup_audit_classifies_each_problem_type(spark):
    tiers_by_country = {
        "US": ["T1"],
        "CO": [None],
        "DE": ["T1", "T1"],
        "MY": ["T2", None],
        None: ["T1"],
        "unused": [None],
    }
    tables = warehouse(
        spark,
        attribution=[
            make_attribution_row("2022-08-01", 0, geo=geo, cost=3)
            for geo in ("US", "CO", "DE", "MY", "us", None)
        ],
        country_tier=[
            (country, tier)
            for country, tiers in tiers_by_country.items()
            for tier in tiers
        ],
    )
    audit_df = attribution.lookup_key_audit(spark, tables).filter(
        "lookup = 'country_tier'"
    )
    assert collect_rows(
        audit_df, "key_value", "problem", "matches", "labels", "cost"
    ) == [
        ("CO", "blank", 1, 1, 3),
        ("DE", "repeated", 2, 1, 3),
        ("MY", "conflicting", 2, 2, 3),
        ("us", "missing", 0, 0, 3),
        (None, "missing", 0, 0, 3),
    ]
