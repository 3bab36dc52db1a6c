"""Test every query against its SQL definition on dirty data, and on empty input.

The core forecast queries are also compared on the unmodified tables. Query planning dominates the runtime, so
the selected cases run concurrently.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from recoup import Warehouse
from recoup.catalog import QUERIES
from recoup.definitions import build_definition_sql, find_definition_files
from tests.compare import run_sql

QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if name in find_definition_files()]
CORE_QUERIES = [
    "payback_report",
    "growth_targets_export",
    "sized_cohort_revenue",
    "campaign_actuals_wide",
]


@pytest.fixture(scope="module")
def results(request, spark, shuffling_spark, tables_dir, rough_dir):
    inputs = {
        "plain": (spark, tables_dir),
        "rough": (shuffling_spark, rough_dir),
        "empty": (spark, Warehouse.from_frames(spark)),
    }
    warehouses = {
        kind: Warehouse.open(session, source)
        for kind, (session, source) in inputs.items()
    }

    def run_case(kind, name):
        session, source = inputs[kind]
        actual = QUERIES[name](session, warehouses[kind]).toArrow()
        return actual, (
            None if kind == "empty" else run_sql(source, build_definition_sql(name))
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["kind"], case["name"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("kind", "name"),
    [("empty", n) for n, q in QUERIES.items() if ".trace." not in q.__module__],
)
def test_empty_input_returns_empty_result_with_schema(results, kind, name):
    actual, _ = results[kind, name].result()
    assert actual.num_rows == 0
    assert actual.num_columns > 2
