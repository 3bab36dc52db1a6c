"""Tests for co-bucketed installs and revenue, and for increasing the bucket count."""

import pytest
from pyspark.sql.functions import lit

from recoup.sources.bucketed import resolve_bucket_layout, split_buckets
from recoup.sources.revenue_store import RevenueStore
from recoup.sources.schemas import INSTALLS
from tests.faults import SimulatedCrash, with_failing_task, inject_rename_failures
from tests.metrics import measure_io
from tests.samples import make_df, install, collect_rows, warehouse
from tests.test_install_join import reset_catalog, open_join, revenue

HOT, ROWS, INSTALL_COUNT = 7, 30_000, 5000


def installs(spark, keys, **overrides):
    return make_df(
        spark, INSTALLS, [install(key, **overrides) for key in keys]
    ).coalesce(1)


def count_rows_by_install(tables):
    return tables.revenue_of(tables["installs"]).groupBy("install_pk", "source").count()


@pytest.fixture(scope="module")
def skewed(shuffling_spark, tmp_path_factory):
    """Return a store and its revenue, where one hot key has a third of the rows and some keys are null or unmatched."""
    key_expr = f"CASE WHEN id % 3 = 0 THEN {HOT} WHEN id % 100 != 1 THEN id % {INSTALL_COUNT + 10} END AS install_pk"
    value_exprs = (
        "DATE '2021-08-02' AS date",
        "CAST(1 AS DECIMAL(18, 4)) AS revenue",
        "timestamp_seconds(id) AS loaded_at",
    )
    revenue_df = shuffling_spark.range(ROWS, numPartitions=4).selectExpr(
        key_expr, *value_exprs
    )
    store = RevenueStore(
        shuffling_spark, str(tmp_path_factory.mktemp("store")), buckets=4
    )
    store.add("all", revenue_df, installs(shuffling_spark, range(INSTALL_COUNT)))
    return store, revenue_df


def test_joins_full_history_without_shuffle_or_bucket_skew(skewed, tmp_path):
    (store, revenue_df), counts = skewed, []
    tables = store.beside(warehouse(store.spark))
    io_metrics = measure_io(
        store.spark,
        tmp_path,
        lambda: counts.append(tables.revenue_of(tables["installs"]).count()),
    )
    assert (
        counts == [revenue_df.filter(f"install_pk < {INSTALL_COUNT}").count()]
        and io_metrics.shuffled < 50
    )
    assert collect_rows(tables["user_revenue"]) == collect_rows(revenue_df)
    rows_per_file_df = (
        store.spark.read.parquet(f"{store.folder}/buckets-4/user_revenue")
        .groupBy("_metadata.file_path")
        .count()
    )
    assert max(collect_rows(rows_per_file_df, "count"))[0] < ROWS / 5


def test_join_result_is_unchanged_when_hot_keys_exceed_broadcast_limit(
    skewed, monkeypatch
):
    monkeypatch.setattr("recoup.operators.revenue.FEW_ROWS", 0)
    store, revenue_df = skewed
    tables = store.beside(warehouse(store.spark))
    late_filter = "loaded_at >= timestamp_seconds(20000)"
    joined_df = tables.revenue_of(
        tables["installs"].filter("install_pk < 100"),
        late_filter,
        tables["country_tier"],
    )
    expected = collect_rows(
        revenue_df.filter(f"install_pk < 100 AND {late_filter}"),
        "install_pk",
        "loaded_at",
        "'T1'",
        "0",
    )
    assert collect_rows(joined_df, "install_pk", "loaded_at", "tier", "day") == expected


def test_rows_are_stored_exactly_once_across_failures_retries_compaction_and_split(
    shuffling_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("recoup.sources.bucketed.MERGE_AT", 3)
    spark = shuffling_spark
    store = RevenueStore(shuffling_spark, str(tmp_path / "it's [odd]"), buckets=2)
    batches = {
        "a": ([1, 1, 2, None], [1, None]),
        "b": ([2, 3, 9], [1, 2, 2]),
        "c": ([1, 4], [3]),
        "d": ([], [4]),
    }

    def add_batch(name, inject_fault=lambda df: df):
        revenue_keys, install_keys = batches[name]
        store.add(
            name,
            revenue(spark, revenue_keys),
            inject_fault(installs(spark, install_keys, source=name)),
        )

    with pytest.raises(ValueError, match="no load"):
        store.beside(warehouse(spark))
    add_batch("a")
    with pytest.raises(Exception, match="broke off"):
        add_batch("c", lambda df: with_failing_task(df).fillna(0))
    assert store.beside(warehouse(spark))["user_revenue"].count() == 4
    split_buckets(spark, store.folder, 3)
    reset_catalog(spark)
    for name in batches:
        add_batch(name)

    tables = store.beside(warehouse(spark))
    assert collect_rows(count_rows_by_install(tables)) == [
        (1, "a", 3),
        (2, "b", 2),
        (3, "c", 1),
        (4, "d", 1),
    ]
    assert (
        tables["user_revenue"].count() == 9
        and resolve_bucket_layout(spark, store.folder)[1] == 6
    )


def test_join_resumes_after_bucket_split_and_failed_split_has_no_effect(
    shuffling_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("recoup.operators.joins.FEW_KEYS", 0)
    spark = shuffling_spark
    base_dir = str(tmp_path / "join")
    join = open_join(spark, base_dir, buckets=4)
    join.apply(
        "first", revenue(spark, range(200)), installs(spark, range(100)), lit(True)
    )
    inject_rename_failures(monkeypatch, [1], SimulatedCrash)
    with pytest.raises(SimulatedCrash):
        split_buckets(spark, base_dir, 3)
    assert resolve_bucket_layout(spark, base_dir)[1] == 4

    assert measure_io(spark, tmp_path, lambda: split_buckets(spark, base_dir, 3)) == (
        200,
        0,
        200,
    )
    assert resolve_bucket_layout(spark, base_dir)[1] == 12
    join = open_join(spark, base_dir)
    join.apply(
        "second", revenue(spark, range(50)), installs(spark, range(50, 190)), lit(True)
    )
    assert collect_rows(join.matches.read(), "install_pk") == sorted(
        (key,) for key in (*range(190), *range(50))
    )
    assert join.installs().count() == 190 and join.waiting().count() == 10


@pytest.mark.parametrize(
    ("factor", "message"),
    [(1, "cannot be split"), (10**6, "cannot be split"), (2, "holds no")],
)
def test_split_rejects_invalid_factor_or_empty_directory(
    spark, tmp_path, factor, message
):
    with pytest.raises(ValueError, match=message):
        split_buckets(spark, str(tmp_path), factor)
