from decimal import Decimal

import pytest

from recoup.functions import amounts, by_day, dates, labels, roots, windows
from recoup.functions.pooling import pooled_ratio
from tests.samples import day, make_df, collect_rows


def value(spark, expression):
    return spark.sql(f"SELECT {expression} FROM VALUES (1)").first()[0]


@pytest.mark.parametrize(
    ("installed", "week"),
    [
        ("2022-08-01", "2021-07-26"),
        ("2022-08-02", "2021-08-02"),
        ("2023-01-02", "2020-12-28"),
        ("2024-02-29", "2021-02-22"),
    ],
)
def test_seasonal_week_start_shifts_year_before_truncating_to_week(
    spark, installed, week
):
    assert value(
        spark, dates.seasonal_week_start(dates.date_literal(day(installed)), 2021)
    ) == day(week)


@pytest.mark.parametrize(
    "instant",
    ["2022-10-15 23:59:59.999999", "2022-10-15 00:00:00", "1969-12-31 23:59:59.5"],
)
def test_utc_date_ignores_session_time_zone(shuffling_spark, instant):
    assert value(shuffling_spark, dates.utc_date(f"TIMESTAMP '{instant}Z'")) == day(
        instant[:10]
    )


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (dates.next_checkpoint("-1", [1, 3]), None),
        (dates.next_checkpoint("0", [1, 3]), 1),
        (dates.next_checkpoint("3", [1, 3]), 3),
        (dates.next_checkpoint("4", [1, 3]), None),
        (amounts.safe_divide("1", "0"), None),
        (amounts.safe_divide("NULL", "2"), None),
        (amounts.safe_divide("1", amounts.positive_or_null("-2")), None),
        (amounts.add_amounts(["0.1", "NULL", "0.2"]), Decimal("0.3")),
        (labels.parse_label_day("'day_14_target_cumulative_revenue'"), 14),
        (labels.parse_label_day("'day_care'"), None),
        (labels.parse_label_measure("'day_14'"), "actual_cumulative_revenue"),
        (
            labels.parse_label_measure("'day_14_target_cumulative_revenue'"),
            "target_cumulative_revenue",
        ),
        (by_day.array_mean("CAST(array() AS ARRAY<DOUBLE>)"), None),
        (by_day.scan_by_day("array(9, 2, 3)", "1", "yesterday * today"), [1, 2, 6]),
    ],
)
def test_scalar_expression(spark, expression, expected):
    assert value(spark, expression) == expected


def test_bisection_finds_cube_root(spark):
    assert value(
        spark, roots.bisect("pow({}, 3)".format, "-27", 50.0)
    ) == pytest.approx(-3, abs=1e-12)


def test_cumulative_window_requires_partition_keys():
    with pytest.raises(ValueError, match="partition"):
        windows.cumulative_window([])


def test_pooled_ratio_shrinks_small_groups_towards_parent(spark):
    schema = {
        "app": "STRING",
        "tier": "STRING",
        "revenue": "DOUBLE",
        "installs": "DOUBLE",
    }
    groups = make_df(
        spark,
        schema,
        [("a", "big", 90, 90), ("a", "small", 110, 10), ("a", None, 0, 0)],
    )
    pooled = collect_rows(
        groups, "tier", pooled_ratio("revenue", "installs", ["app", "tier"], 10)
    )
    assert pooled == [("big", 1.1), ("small", 6.5), (None, 2.0)]
