"""Cohort revenue forecasts and marketing payback on Apache Spark."""

from recoup.settings import Settings, WeekRange
from recoup.sources.warehouse import Warehouse

__all__ = ["Settings", "Warehouse", "WeekRange"]
