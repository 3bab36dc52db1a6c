"""Tests that reusing materialized revenue or a built report gives the same results as reading the source tables."""

import pytest

from recoup.operators.scoring import score_wide
from recoup.plans.report import (
    Report,
    matched_cohorts,
    payback_report,
    materialize_cohort_revenue,
)
from recoup.sources.warehouse import Warehouse
from tests.samples import (
    SMALL_SETTINGS,
    make_revenue_rows,
    install,
    make_attribution_row,
    collect_rows,
    make_small_dataset,
    warehouse,
)


def make_edge_case_dataset() -> dict[str, list]:
    """Extend the small dataset with null keys and amounts, duplicate rows, and a cohort below the minimum size."""
    dataset = make_small_dataset()
    null_country_install = install(4, country_code=None)
    small_cohort_install = install(5, "2021-07-27")
    dataset["installs"] += [
        null_country_install,
        small_cohort_install,
        small_cohort_install,
        install(6, None),
    ]
    dataset["user_revenue"] += [
        *make_revenue_rows(null_country_install, {0: 3, 6: None}),
        *make_revenue_rows(small_cohort_install, {0: 5, 6: 50}) * 2,
        (None, "2021-08-03", 7, "2021-08-03T12:00"),
        (1, None, 7, "2021-08-03T12:00"),
        (6, "2021-08-03", 7, "2021-08-03T12:00"),
    ]
    dataset["attribution"] += [
        make_attribution_row("2021-08-02", 0, geo=None),
        make_attribution_row("2021-07-27", 0, users=30),
        *[make_attribution_row("2022-08-02", 1, c=None, cost=10, rev_ads=2)] * 2,
    ]
    return dataset


def collect_outputs(report: Report) -> dict[str, list[tuple]]:
    return {
        name: collect_rows(df)
        for name, df in {"rows": report.rows, **report.snapshots}.items()
    }


def test_materialized_revenue_is_reusable_after_attribution_correction(shuffling_spark):
    spark = shuffling_spark
    dataset = make_edge_case_dataset()
    tables = warehouse(spark, **dataset)
    revenue_df = materialize_cohort_revenue(spark, tables, SMALL_SETTINGS)
    # The correction pushes the small cohort over the minimum size, so the materialized revenue must already include it.
    dataset["attribution"].append(make_attribution_row("2021-07-27", 0, users=30))
    expected = collect_outputs(
        Report.build(spark, warehouse(spark, **dataset), SMALL_SETTINGS)
    )
    assert expected["growth_targets"] != collect_rows(
        Report.build(spark, tables, SMALL_SETTINGS, revenue_df).snapshots[
            "growth_targets"
        ]
    )
    tables_without_revenue = warehouse(
        spark, **dataset | {"installs": [], "user_revenue": []}
    )
    assert (
        collect_outputs(
            Report.build(spark, tables_without_revenue, SMALL_SETTINGS, revenue_df)
        )
        == expected
    )


@pytest.mark.parametrize(
    ("world", "how"),
    [
        (make_edge_case_dataset(), "inner"),
        (make_edge_case_dataset(), "left"),
        ({}, "inner"),
    ],
)
def test_materialized_revenue_matches_same_cohorts_without_revenue_table(
    shuffling_spark, world, how
):
    spark = shuffling_spark
    tables = warehouse(shuffling_spark, **world)
    expected = collect_rows(
        score_wide(matched_cohorts(spark, tables, SMALL_SETTINGS, how), SMALL_SETTINGS)
    )
    tables_without_revenue = warehouse(
        spark, **world | {"installs": [], "user_revenue": []}
    )
    matched_df = matched_cohorts(
        spark,
        tables_without_revenue,
        SMALL_SETTINGS,
        how,
        materialize_cohort_revenue(spark, tables, SMALL_SETTINGS),
    )
    assert (
        bool(expected) == bool(world)
        and collect_rows(score_wide(matched_df, SMALL_SETTINGS)) == expected
    )


def test_empty_tables_produce_empty_revenue_and_report(spark):
    tables = Warehouse.from_frames(spark)
    revenue_df = materialize_cohort_revenue(spark, tables, SMALL_SETTINGS)
    assert revenue_df.isEmpty() and not any(
        collect_outputs(
            Report.build(spark, tables, SMALL_SETTINGS, revenue_df)
        ).values()
    )
