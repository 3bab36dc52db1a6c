"""Payback status of each buy, based on the actuals at its latest checkpoint and its forecast revenue.

Unlike the report, this counts a buy once even if its cost or labels vary between rows.
"""

from pyspark.sql import DataFrame

from recoup.functions import alias_exprs
from recoup.functions.amounts import positive_or_null, safe_divide
from recoup.keys import BUY_KEYS
from recoup.operators.scoring import join_season_growth
from recoup.settings import Settings

PAYBACK_STATUS_SQL = """
    CASE WHEN cost <= 0 THEN 'no_cost'
         WHEN latest_revenue >= cost THEN 'paid_back'
         WHEN predicted_revenue IS NULL THEN 'no_forecast'
         WHEN predicted_revenue >= cost THEN 'on_track'
         ELSE 'behind' END"""


def latest_actuals(actuals: DataFrame) -> DataFrame:
    """Return each buy's latest checkpoint from ``buy_actuals``. Zero revenue counts as an actual."""
    return actuals.groupBy(*BUY_KEYS).agg(
        *alias_exprs(
            latest_day="max(day)",
            cost="max_by(cost, day)",
            installs="max_by(installs, day)",
            latest_revenue="max_by(revenue_cumulative, day)",
        )
    )


def with_payback_status(
    latest: DataFrame, growth: DataFrame, settings: Settings
) -> DataFrame:
    """Add ``season_week``, ``predicted_revenue`` at the horizon, ``target_revenue`` to date and payback ``status``."""
    return (
        join_season_growth(latest, growth, settings, how="left")
        .selectExpr(
            *latest.columns,
            "season_week",
            "double(latest_revenue) * growth[latest_day] AS predicted_revenue",
            f"{safe_divide(positive_or_null('cost'), 'growth[latest_day]')} AS target_revenue",
        )
        .selectExpr("*", f"{PAYBACK_STATUS_SQL} AS status")
    )
