"""Decompose revenue into age and calendar effects, so that seasonality is not mistaken for decay."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from recoup.functions import alias_exprs
from recoup.functions.amounts import sum_money
from recoup.functions.dates import is_observed, week_start
from recoup.operators.curves import day_spine
from recoup.operators.scope import is_before_run_date, paid_installs
from recoup.plans.extracts import paid_revenue
from recoup.settings import DEFAULT_SETTINGS, Settings
from recoup.sources.schemas import to_ddl
from recoup.sources.warehouse import Source, Warehouse

TOLERANCE = 1e-7
MAX_ITERATIONS = 100_000

# Looser tolerance accepted after MAX_ITERATIONS, since fits on very sparse data may converge only asymptotically.
FINAL_TOLERANCE = 1e-4

# Pickle this module by value so that executors can run the fit without having this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def age_calendar_factors(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Model each app's revenue as the product of install exposures, an age factor and a calendar week factor.

    Installs and revenue are aggregated to one cell per app, age and week. The number of cells per app is bounded
    by the horizon and the date range, regardless of install volume, so each app is fitted in a single task.
    """
    tables = Warehouse.open(spark, source)
    cohorts = paid_installs(tables["installs"], settings).groupBy(
        "app_name", "install_date"
    )
    exposures = (
        day_spine(cohorts.agg(*alias_exprs(exposures="count(*)")), settings.horizon)
        .filter(is_observed("day", settings.run_date))
        .selectExpr(
            "app_name", "day", "date_add(install_date, day) AS date", "exposures"
        )
    )
    revenue = (
        paid_revenue(
            tables, settings, rows=f"revenue > 0 AND {is_before_run_date(settings)}"
        )
        .filter(f"day BETWEEN 0 AND {settings.horizon:d}")
        .selectExpr("app_name", "day", "date", "revenue")
    )
    cells = (
        exposures.unionByName(revenue, allowMissingColumns=True)
        .groupBy("app_name", "day", *alias_exprs(calendar_week=week_start("date")))
        .agg(*alias_exprs(exposures="sum(exposures)", revenue=sum_money("revenue")))
    )
    schema = to_ddl(
        {**dict(cells.dtypes), "age_factor": "DOUBLE", "week_factor": "DOUBLE"}
    )
    fitted = cells.groupBy("app_name").applyInArrow(_fit_factors, schema)
    return fitted.selectExpr(
        "*", "exposures * age_factor * week_factor AS fitted_revenue"
    )


def _fit_factors(cells: pa.Table) -> pa.Table:
    """Fit one app's factors by iterative proportional fitting, alternately matching the week and age marginals."""
    ages, age_idx = np.unique(cells["day"].to_numpy(), return_inverse=True)
    weeks, week_idx = np.unique(cells["calendar_week"].to_numpy(), return_inverse=True)
    exposures = np.zeros((len(ages), len(weeks)))
    exposures[age_idx, week_idx] = cells["exposures"].to_numpy()
    revenue = cells["revenue"].cast(pa.float64()).to_numpy()
    age_totals = np.bincount(age_idx, revenue)
    week_totals = np.bincount(week_idx, revenue)

    age_factor = age_totals / exposures.sum(axis=1)
    week_factor = np.ones(len(weeks))
    for _ in range(MAX_ITERATIONS):
        weighted_exposures = age_factor @ exposures
        if np.all(
            np.abs(weighted_exposures * week_factor - week_totals)
            <= TOLERANCE * week_totals
        ):
            break
        week_factor = np.divide(
            week_totals,
            weighted_exposures,
            out=np.zeros(len(weeks)),
            where=week_totals > 0,
        )
        age_factor = np.divide(
            age_totals,
            exposures @ week_factor,
            out=np.zeros(len(ages)),
            where=age_totals > 0,
        )
    if np.any(
        np.abs(age_factor @ exposures * week_factor - week_totals)
        > FINAL_TOLERANCE * week_totals
    ):
        raise ArithmeticError(
            f"the factors of {cells['app_name'][0]} did not converge in {MAX_ITERATIONS} sweeps"
        )

    scale = np.average(week_factor, weights=exposures.sum(axis=0))
    cells = cells.append_column("age_factor", pa.array(age_factor[age_idx] * scale))
    return cells.append_column("week_factor", pa.array(week_factor[week_idx] / scale))
