"""Tests for bucketed tables and the incremental install join built on them."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from recoup.operators.revenue import join_installs
from recoup.plans import incremental
from recoup.plans.install_join import DAILY_TOTALS_SCHEMA, IncrementalInstallJoin
from recoup.sources.batches import BatchTable
from recoup.sources.bucketed import BucketedTable
from recoup.sources.files import escape_glob
from recoup.sources.schemas import INSTALLS, USER_REVENUE
from tests.faults import SimulatedCrash, inject_rename_failures
from tests.metrics import measure_io
from tests.samples import (
    SMALL_SETTINGS,
    make_arrow_table,
    make_revenue_rows,
    make_df,
    install,
    collect_rows,
    make_small_dataset,
    warehouse,
)


def open_join(spark, base_dir, buckets=2):
    matches = BatchTable(
        spark, f"{base_dir}/matches", {**DAILY_TOTALS_SCHEMA, "source": "STRING"}
    )
    return IncrementalInstallJoin(str(base_dir), matches, buckets)


def revenue(spark, keys):
    return make_df(
        spark,
        USER_REVENUE,
        [row for key in keys for row in make_revenue_rows(install(key), {0: 1})],
    ).coalesce(1)


def ingest_installs(join, batch_name, installs_df):
    join.apply(
        batch_name, revenue(join.spark, []), installs_df, lit(True), is_whole_table=True
    )


def reset_catalog(spark):
    """Simulate a new process with an in-memory catalog. The tables are external, so dropping them keeps their files."""
    for table in spark.sql("SHOW TABLES LIKE 'recoup_*'").collect():
        spark.sql(f"DROP TABLE {table.tableName}")


def test_rows_are_matched_exactly_once_across_failures_retries_and_compaction(
    shuffling_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("recoup.sources.bucketed.MERGE_AT", 3)
    monkeypatch.setattr("recoup.operators.joins.FEW_KEYS", 8)
    spark = shuffling_spark
    base_dir = tmp_path / "it's [odd]"
    rng = random.Random(0)
    batches = {
        f"load-{n}": (
            rng.choices(range(40), k=25),
            [None, *rng.choices(range(35), k=9)],
        )
        for n in range(5)
    }

    def raise_failure(matched_df):
        raise RuntimeError("planned stop")

    def apply_batch(name, **options):
        revenue_keys, install_keys = batches[name]
        installs_df = make_df(
            spark, INSTALLS, [install(key, source=name) for key in install_keys]
        ).coalesce(1)
        join = open_join(spark, base_dir, buckets=rng.randint(2, 4))
        join.apply(
            name, revenue(spark, revenue_keys), installs_df, lit(True), **options
        )

    apply_batch("load-0")
    with pytest.raises(RuntimeError, match="planned stop"):
        apply_batch("load-3", summarise=raise_failure)
    reset_catalog(spark)
    for name in batches:
        apply_batch(name)

    first_batch = {
        key: name
        for name in reversed(batches)
        for key in batches[name][1]
        if key is not None
    }
    row_counts = Counter((key, name) for name in batches for key in batches[name][0])
    join = open_join(spark, base_dir)
    columns = ("install_pk", "arrived_in", "revenue_rows")
    assert collect_rows(join.installs(), "install_pk", "source") == sorted(
        first_batch.items()
    )
    expected_matches = [
        (key, name, count, first_batch[key])
        for (key, name), count in row_counts.items()
        if key in first_batch
    ]
    assert collect_rows(join.matches.read(), *columns, "source") == sorted(
        expected_matches
    )
    assert collect_rows(join.waiting(), *columns) == sorted(
        (*group, n) for group, n in row_counts.items() if group[0] not in first_batch
    )
    assert len(list(base_dir.glob("buckets-*"))) == 1 and len(
        list(base_dir.glob("buckets-*/installs/load=*"))
    ) < len(batches)


def test_reads_only_new_or_modified_install_files(spark, tmp_path):
    (source_dir := tmp_path / "installs 100% [new]").mkdir()
    join = open_join(spark, tmp_path / "join")

    def ingest_file(batch_name, file_stem, keys):
        pq.write_table(
            make_arrow_table(INSTALLS, map(install, keys)),
            source_dir / f"{file_stem}.parquet",
        )
        installs_df = warehouse(spark).replacing(
            installs=spark.read.parquet(escape_glob(str(source_dir)))
        )["installs"]
        return measure_io(
            spark, tmp_path, lambda: ingest_installs(join, batch_name, installs_df)
        ).read

    assert ingest_file("first", "large", range(5000)) >= 5000
    assert (
        ingest_file("second", "small", [-1]) < 50
        and ingest_file("third", "small", [-1, -2]) < 50
    )
    assert join.installs().count() == 5002


def test_ingests_only_changed_dates_from_filtered_table(
    shuffling_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("recoup.operators.joins.FEW_KEYS", 0)
    rows = [*map(install, range(5000)), install(-1, "2022-08-01"), install(-2, None)]
    pq.write_table(make_arrow_table(INSTALLS, rows), tmp_path / "installs.parquet")
    installs_df = shuffling_spark.read.parquet(f"{tmp_path}/installs.parquet")
    join = open_join(shuffling_spark, tmp_path)
    ingest_installs(join, "first", installs_df.filter("install_pk >= 0"))
    io_metrics = measure_io(
        shuffling_spark,
        tmp_path,
        lambda: ingest_installs(join, "second", installs_df.filter("install_pk >= -2")),
    )
    assert io_metrics.shuffled < 50 and join.installs().count() == 5002


def test_other_joins_do_not_shuffle_bucketed_installs(shuffling_spark, tmp_path):
    spark = shuffling_spark
    join = open_join(shuffling_spark, tmp_path, buckets=8)
    join.apply(
        "all",
        revenue(spark, []),
        make_df(spark, INSTALLS, map(install, range(5000))),
        lit(True),
    )
    joined_df = join_installs(revenue(spark, range(4990, 5010)), join.installs())
    assert (
        measure_io(spark, tmp_path, joined_df.collect).shuffled <= 20
        and joined_df.count() == 10
    )


def test_small_partition_compaction_avoids_shuffle_and_is_crash_safe(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("recoup.sources.bucketed.MERGE_AT", 4)
    table = BucketedTable(spark, str(tmp_path / "table"), {"id": "BIGINT"}, 2, key="id")
    batches = {"history": (0, 50_000), "a": (-10, 0), "b": (-20, -10), "c": (-30, -20)}
    for name, key_range in {**batches, "unfinished": (0, 5)}.items():
        table.write(name, spark.range(*key_range))
    inject_rename_failures(monkeypatch, [3], SimulatedCrash)
    with pytest.raises(SimulatedCrash):
        table.compact(batches, lambda df: df.distinct())
    assert measure_io(
        spark, tmp_path, lambda: table.compact(batches, lambda df: df.distinct())
    ) == (30, 0, 30)
    assert collect_rows(table.read(batches).groupBy("load").count(), "count") == [
        (30,),
        (50_000,),
    ]
    with pytest.raises(ValueError, match="name may hold"):
        table.write("../elsewhere", spark.range(1))


def test_second_table_backfills_from_shared_join_without_source_batches(
    spark, tmp_path
):
    tables = warehouse(spark, **make_small_dataset())
    base_dir = str(tmp_path)
    cohort_table = incremental.cohort_revenue_table(spark, base_dir)
    open_checkpoint_table = incremental.checkpoint_revenue_table
    incremental.merge_checkpoint_revenue(
        open_checkpoint_table(spark, base_dir),
        "all",
        tables["user_revenue"],
        tables,
        SMALL_SETTINGS,
    )
    incremental.merge_cohort_revenue(
        cohort_table, "none", revenue(spark, []), tables, SMALL_SETTINGS
    )
    assert collect_rows(cohort_table.read(), "sum(revenue_on_day)") == [(221,)]


def test_rejects_table_populated_outside_its_join(spark, tmp_path):
    table = incremental.cohort_revenue_table(spark, str(tmp_path))
    table.apply("elsewhere", make_df(spark, table.schema, []))
    with pytest.raises(ValueError, match="has not seen"):
        incremental.merge_cohort_revenue(
            table, "next", revenue(spark, []), warehouse(spark), SMALL_SETTINGS
        )
