"""Tests for the validation checks that run before the nightly release."""

import math
from decimal import Decimal

import pytest
from recoup.plans.release import ReportTotals
from tests.samples import day, warehouse

AUDIT_TABLES = ("load_audit", "release_log")


@pytest.mark.parametrize(
    ("last", "now", "share", "moved"),
    [
        (("100", 10), ("150", 5), 0.5, []),
        (("100", 10), ("150.0001", 4.999), 0.5, ["cost", "predicted_revenue"]),
        (("-100", -10), ("-50", -15.1), 0.5, ["predicted_revenue"]),
        (("0.3", 0), ("0.33", 0), 0.1, []),
        (("0", 0), ("0.0001", 0), 0.5, ["cost"]),
        (("1", 1), ("1", math.nan), 0.5, ["predicted_revenue"]),
        (("0", 0), ("9", math.inf), math.inf, []),
    ],
)
def test_flags_totals_only_when_relative_change_exceeds_threshold(
    last, now, share, moved
):
    last, now = (
        ReportTotals(1, Decimal(cost), forecast) for cost, forecast in (last, now)
    )
    assert [reason.split()[0] for reason in now.departures(last, share)] == moved
