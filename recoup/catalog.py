"""Registry of queries by name. Each query takes a Spark session, a source and optional settings."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from recoup.analytics import (
    backtests,
    bootstrap,
    budget,
    growth,
    installs,
    lifecycle,
    payback,
    sketches,
    spend,
    stops,
    tiers,
)
from recoup.models import (
    downloads,
    early_signals,
    factors,
    fits,
    payback_odds,
    shapes,
    uplift,
)
from recoup.plans import extracts, history, incremental, report, restatements, targets
from recoup.quality import attribution, coverage, publication, revenue
from recoup.settings import DEFAULT_SETTINGS
from recoup.trace import growth as growth_steps
from recoup.trace import inputs, scores

Query = Callable[..., DataFrame]

MODULES = (
    *(report, targets, extracts, history, incremental, restatements),
    *(revenue, attribution, coverage, publication),
    *(
        payback,
        budget,
        spend,
        stops,
        growth,
        bootstrap,
        backtests,
        tiers,
        installs,
        lifecycle,
        sketches,
    ),
    *(fits, factors, early_signals, shapes, payback_odds, uplift, downloads),
    *(inputs, growth_steps, scores),
)


def _discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the functions defined in the module whose signature starts with ``spark, source, settings=DEFAULT_SETTINGS``."""
    queries = {}
    for name, function in vars(module).items():
        if inspect.isfunction(function) and function.__module__ == module.__name__:
            parameters = inspect.signature(function).parameters
            if (
                list(parameters)[:3] == ["spark", "source", "settings"]
                and parameters["settings"].default is DEFAULT_SETTINGS
            ):
                queries[name] = function
    return queries


QUERIES = {
    name: query
    for module in MODULES
    for name, query in _discover_queries(module).items()
}


def summary(query: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def writes_output(query: Query) -> bool:
    """Return whether a query takes an ``output`` folder for writing its own tables or snapshots."""
    return "output" in inspect.signature(query).parameters
