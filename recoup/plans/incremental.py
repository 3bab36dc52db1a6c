"""Update cohort revenue incrementally from newly loaded rows. Late-arriving rows update old cohorts.

The aggregate tables grow with the number of dates, not the number of installs. A report trained on them never needs to
rescan the revenue table. Tables in the same folder share an ``IncrementalInstallJoin``, so each load is joined once for
all of them, and they must use the same settings. Unmatched revenue is buffered in the join until its install arrives.

A merge detects new installs from the files added to the installs table. If that table is not a plain file-based table,
it must be scanned, and all installs for any changed date are reprocessed. To avoid this, pass ``new_installs``, the
rows that have arrived since the previous merge. A later merge without ``new_installs`` picks up any installs that were
omitted.
"""

import math
from collections.abc import Callable, Iterator
from datetime import UTC, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from recoup.functions import alias_exprs
from recoup.functions.amounts import MONEY_TYPE, sum_money, total
from recoup.functions.dates import date_literal, sql_int_list, next_checkpoint
from recoup.keys import COHORT_KEYS
from recoup.operators.lookups import with_tier
from recoup.operators.scope import is_paid
from recoup.plans.install_join import (
    TOTALS_AGGREGATIONS,
    TOTALS_SCHEMA,
    IncrementalInstallJoin,
)
from recoup.plans.report import payback_report
from recoup.runtime import materialize, output_folder
from recoup.settings import DEFAULT_SETTINGS, Settings
from recoup.sources.batches import BatchTable, KeyedTable
from recoup.sources.revenue_store import RevenueStore
from recoup.sources.schemas import COHORT_COLUMNS
from recoup.sources.warehouse import Source, Warehouse

COHORT_DAY_KEYS = (*COHORT_KEYS, "day")

# Grouping keys for revenue that has been matched to an install. Each distinct combination is one cell.
CELL_KEY_SCHEMA = {
    "install_date": "DATE",
    "app_name": "STRING",
    "platform": "STRING",
    "country_code": "STRING",
    "day": "INT",
}


def cohort_revenue_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of revenue, row count and latest load time per daily cohort and age."""
    measures = {
        "revenue_on_day": MONEY_TYPE,
        "revenue_rows": "BIGINT",
        "last_loaded_at": "TIMESTAMP",
    }
    return KeyedTable(
        spark,
        f"{folder}/cohort_revenue",
        {**COHORT_COLUMNS, "day": "INT", **measures},
        COHORT_DAY_KEYS,
    )


def checkpoint_revenue_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of cumulative revenue and row count per daily cohort and report day, including future days."""
    measures = {"revenue_cumulative": MONEY_TYPE, "revenue_rows": "BIGINT"}
    return KeyedTable(
        spark,
        f"{folder}/checkpoint_revenue",
        {**COHORT_COLUMNS, "day": "INT", **measures},
        COHORT_DAY_KEYS,
    )


def install_join(
    table: KeyedTable, settings: Settings = DEFAULT_SETTINGS
) -> IncrementalInstallJoin:
    """Return the join that feeds either table. It stores installs and unmatched revenue, and outputs cell totals."""
    folder = f"{table.path.rpartition('/')[0]}/install_join"
    cell_totals = BatchTable(
        table.spark,
        f"{folder}/cells",
        {**CELL_KEY_SCHEMA, **TOTALS_SCHEMA},
        compact_after=math.inf,
    )
    return IncrementalInstallJoin(folder, cell_totals, settings.buckets)


def merge_cohort_revenue(
    table: KeyedTable,
    name: str,
    load: DataFrame,
    tables: Warehouse,
    settings: Settings,
    new_installs: DataFrame | None = None,
) -> None:
    """Merge one load of revenue rows into the ``cohort_revenue_table``. Idempotent per load name."""

    def aggregate_by_age(cell_totals: DataFrame) -> DataFrame:
        return (
            cell_totals.groupBy(*COHORT_DAY_KEYS)
            .agg(*alias_exprs(**TOTALS_AGGREGATIONS))
            .withColumnRenamed("revenue", "revenue_on_day")
        )

    _merge(table, name, load, tables, settings, new_installs, aggregate_by_age)


def merge_checkpoint_revenue(
    table: KeyedTable,
    name: str,
    load: DataFrame,
    tables: Warehouse,
    settings: Settings,
    new_installs: DataFrame | None = None,
) -> None:
    """Merge one load of revenue rows into the ``checkpoint_revenue_table``. Idempotent per load name."""
    in_window = "counts_from <= day"
    aggregations = {
        "revenue_cumulative": sum_money("revenue", in_window),
        "revenue_rows": total("revenue_rows", in_window),
    }

    def aggregate_by_report_day(cell_totals: DataFrame) -> DataFrame:
        return (
            cell_totals.groupBy(
                *COHORT_KEYS,
                *alias_exprs(counts_from=next_checkpoint("day", settings.report_days)),
            )
            .agg(*alias_exprs(**TOTALS_AGGREGATIONS))
            .selectExpr(
                "*", f"explode(array({sql_int_list(settings.report_days)})) AS day"
            )
            .groupBy(*COHORT_DAY_KEYS)
            .agg(*alias_exprs(**aggregations))
        )

    _merge(table, name, load, tables, settings, new_installs, aggregate_by_report_day)


def _merge(
    table: KeyedTable,
    name: str,
    load: DataFrame,
    tables: Warehouse,
    settings: Settings,
    new_installs: DataFrame | None,
    summarise: Callable[[DataFrame], DataFrame],
) -> None:
    """Join the load, then upsert every joined load not yet merged. This recovers from a failure between the steps."""
    join = install_join(table, settings)
    merged_loads = table.applied()
    if unknown_loads := sorted(merged_loads - (joined_loads := join.matches.applied())):
        raise ValueError(
            f"{table.path} holds loads that the join beside it has not seen: {unknown_loads}"
        )
    is_whole_table = new_installs is None or not joined_loads
    join.apply(
        name,
        load,
        tables["installs"] if is_whole_table else new_installs,
        is_paid(settings) & col("day").between(0, settings.horizon),
        is_whole_table=is_whole_table,
        sum_by=tuple(CELL_KEY_SCHEMA),
    )
    for load_name in sorted({*joined_loads, name} - merged_loads):
        cell_totals = join.matches.read_batch(load_name)
        install_dates = [
            date_literal(row.install_date)
            for row in cell_totals.select("install_date").distinct().collect()
        ]
        stored_totals = table.read().filter(
            f"install_date IN ({', '.join(install_dates) or 'NULL'})"
        )
        table.apply(
            load_name,
            _add_stored_totals(
                summarise(with_tier(cell_totals, tables["country_tier"])), stored_totals
            ),
        )


def _add_stored_totals(new_totals: DataFrame, stored_totals: DataFrame) -> DataFrame:
    """Add the stored totals to each key in ``new_totals``, keeping the latest load time."""
    aggregations = {
        name: (
            f"max({name})" if dtype == "timestamp" else f"CAST(sum({name}) AS {dtype})"
        )
        for name, dtype in stored_totals.drop(*COHORT_DAY_KEYS).dtypes
    }
    combined = new_totals.selectExpr("*", "true AS is_new").unionByName(
        stored_totals, allowMissingColumns=True
    )
    return (
        combined.groupBy(*COHORT_DAY_KEYS)
        .agg(*alias_exprs(**aggregations, is_new="any(is_new)"))
        .filter("is_new")
    )


def split_into_monthly_loads(
    rows: DataFrame, settings: Settings
) -> list[tuple[str, DataFrame]]:
    """Split a table into three named loads by UTC load time: before last month, last month, and this month onward."""
    this_month = datetime.combine(settings.run_date.replace(day=1), time(), UTC)
    last_month = (this_month - timedelta(1)).replace(day=1)
    loaded_at = col("loaded_at")
    return [
        (f"before-{last_month:%Y-%m}", rows.filter(loaded_at < last_month)),
        (
            f"{last_month:%Y-%m}",
            rows.filter((loaded_at >= last_month) & (loaded_at < this_month)),
        ),
        (f"from-{this_month:%Y-%m}", rows.filter(loaded_at >= this_month)),
    ]


def loads_by_arrival(
    tables: Warehouse, settings: Settings
) -> Iterator[tuple[str, DataFrame, DataFrame]]:
    """Pair each revenue load from ``split_into_monthly_loads`` with the installs that first arrived in that period.

    Installs missing from the load log are assigned to the first load.
    """
    first_arrivals = (
        tables["install_arrivals"]
        .groupBy("install_pk")
        .agg(*alias_exprs(loaded_at="min(loaded_at)"))
    )
    arrival_time = expr("coalesce(loaded_at, timestamp_seconds(0))")
    installs = materialize(
        tables["installs"]
        .join(first_arrivals, "install_pk", "left")
        .withColumn("loaded_at", arrival_time)
    )
    installs_by_load = dict(split_into_monthly_loads(installs, settings))
    return (
        (name, load, installs_by_load[name])
        for name, load in split_into_monthly_loads(tables["user_revenue"], settings)
    )


def checkpoint_revenue_incremental(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Incrementally build and return a new table of cumulative checkpoint revenue.

    Last month's load is replayed at the end to simulate a scheduler retry, which is a no-op.
    """
    tables = Warehouse.open(spark, source)
    table = checkpoint_revenue_table(spark, output_folder(spark))
    historical, last_month, this_month = split_into_monthly_loads(
        tables["user_revenue"], settings
    )
    for name, load in (historical, last_month, this_month, last_month):
        merge_checkpoint_revenue(table, name, load, tables, settings)
    return table.read()


def checkpoint_revenue_by_arrival(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a new table of cumulative checkpoint revenue, loading both revenue and installs incrementally.

    Each load sees only the installs that have arrived by the end of its period, so revenue that precedes its install is
    buffered. The result equals a full recomputation.
    """
    tables = Warehouse.open(spark, source)
    table = checkpoint_revenue_table(spark, output_folder(spark))
    for name, load, installs in loads_by_arrival(tables, settings):
        merge_checkpoint_revenue(
            table, name, load, tables.replacing(installs=installs), settings, installs
        )
    return table.read()


def revenue_wait_by_load(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return how much of each load's revenue was matched to an install in the same load, in a later one, or not yet.

    This shows how far cohort totals lag behind the revenue feed. ``matched_in`` is null for unmatched revenue. Rows
    with a null install key or date can never contribute to a cohort and are excluded.
    """
    folder = output_folder(spark)
    load_columns = ("arrived_in", "matched_in")
    matches = BatchTable(
        spark,
        f"{folder}/matches",
        {**dict.fromkeys(load_columns, "STRING"), **TOTALS_SCHEMA},
    )
    join = IncrementalInstallJoin(folder, matches, settings.buckets)

    def aggregate_by_load(name: str | None, totals: DataFrame) -> DataFrame:
        return (
            totals.withColumn("matched_in", lit(name).cast("string"))
            .groupBy(*load_columns)
            .agg(*alias_exprs(**TOTALS_AGGREGATIONS))
        )

    for name, load, installs in loads_by_arrival(
        Warehouse.open(spark, source), settings
    ):
        join.apply(
            name,
            load,
            installs,
            lit(True),
            partial(aggregate_by_load, name),
            sum_by=["arrived_in"],
        )
    return (
        matches.read()
        .unionByName(aggregate_by_load(None, join.waiting()))
        .select(*load_columns, "revenue_rows", "revenue")
    )


def payback_report_incremental(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Incrementally build a new cohort revenue table and run the report from it instead of the raw revenue rows."""
    tables = Warehouse.open(spark, source)
    folder = output_folder(spark)
    table = cohort_revenue_table(spark, folder)
    for name, load in split_into_monthly_loads(tables["user_revenue"], settings):
        merge_cohort_revenue(table, name, load, tables, settings)
    return payback_report(spark, tables, settings, folder, cohort_revenue=table.read())


def payback_report_bucketed(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load installs and revenue into a new bucketed store in arrival order, then run the report without shuffling them."""
    tables = Warehouse.open(spark, source)
    folder = output_folder(spark)
    store = RevenueStore(spark, f"{folder}/revenue_store", settings.buckets)
    for name, load, installs in loads_by_arrival(tables, settings):
        store.add(name, load, installs)
    return payback_report(spark, store.beside(tables), settings, folder)
