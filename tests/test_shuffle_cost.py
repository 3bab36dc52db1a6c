"""Large tables are shuffled once, with only the required columns and no sort. All test data is synthetic."""

from functools import partial

import pytest
from pyspark.sql.functions import array, broadcast, expr, lit

from recoup.operators.joins import estimated_bytes, null_safe_anti_join
from recoup.operators.revenue import join_installs
from recoup.plans.install_join import (
    DAILY_TOTALS_SCHEMA,
    TOTALS_SCHEMA,
    IncrementalInstallJoin,
)
from recoup.plans.report import recent_cohorts
from recoup.plans.targets import growth_history
from recoup.runtime import materialize
from recoup.sources.batches import BatchTable
from recoup.sources.bucketed import BucketedTable
from recoup.sources.schemas import USER_REVENUE
from recoup.sources.snapshots import read_csv, write_csv
from recoup.streaming.revenue import CohortRevenue, RevenueLanding
from tests.compare import assert_same_table, get_query_plan
from tests.metrics import measure_io
from tests.samples import SMALL_SETTINGS, collect_rows, make_small_dataset, warehouse

ROWS, INSTALLS = 20_000, 1000


def installs(spark, count=INSTALLS):
    dimensions = (
        "'alpha' AS app_name",
        "'ios' AS platform",
        "'US' AS country_code",
        "'network' AS source",
    )
    ids_df = spark.range(count, numPartitions=2)
    return ids_df.selectExpr(
        "id - 100 AS install_pk", "DATE '2021-08-02' AS install_date", *dimensions
    )


def revenue(spark):
    """Build revenue rows: 3 per install on each of its first 20 days, loaded on the same day."""
    date_expr = f"DATE '2021-08-02' + int(id DIV {INSTALLS})"
    revenue_expr = "CAST(3 AS DECIMAL(18, 4)) AS revenue"
    loaded_at_expr = f"timestamp({date_expr}) AS loaded_at"
    ids_df = spark.range(ROWS, numPartitions=2)
    return ids_df.selectExpr(
        f"id % {INSTALLS} - 100 AS install_pk",
        f"{date_expr} AS date",
        revenue_expr,
        loaded_at_expr,
    )


def with_skewed_key(df):
    """Append ``ROWS`` duplicates of the first row to create a hot key."""
    duplicates_df = df.sparkSession.range(ROWS, numPartitions=2).crossJoin(
        broadcast(df.coalesce(1).limit(1))
    )
    return df.unionByName(duplicates_df.drop("id"))


def treat_tables_as_large(monkeypatch):
    monkeypatch.setattr("recoup.operators.joins.FEW_BYTES", 0)
    monkeypatch.setattr("recoup.operators.joins.MANY_ROWS", 0)


def test_unmatched_revenue_is_filtered_before_shuffle(shuffling_spark, tmp_path):
    joined_df = join_installs(
        revenue(shuffling_spark), installs(shuffling_spark).filter("install_pk % 4 = 0")
    )
    assert (
        measure_io(shuffling_spark, tmp_path, joined_df.collect).shuffled < 0.3 * ROWS
    )
    assert joined_df.count() == ROWS // 4


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hash_join_partitions_scale_with_install_count(
    shuffling_spark, monkeypatch, how
):
    monkeypatch.setattr("recoup.operators.joins.ROWS_PER_TASK", 4)
    plan = get_query_plan(
        join_installs(revenue(shuffling_spark), installs(shuffling_spark), how)
    )
    assert (
        "ShuffledHashJoin" in plan
        and "Sort" not in plan
        and plan.count(f", {INSTALLS // 4}), REPARTITION") == 2
    )


def test_installs_are_not_broadcast_when_only_compressed_size_fits_threshold(
    spark, tmp_path
):
    installs(spark, 5000).write.parquet(path := str(tmp_path / "installs"))
    installs_df = (session := spark.newSession()).read.parquet(path)
    session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", 2 * estimated_bytes(installs_df)
    )
    assert "BroadcastHashJoin Inner" not in get_query_plan(
        join_installs(revenue(session), installs_df)
    )


def test_anti_join_result_is_reused_without_shuffle(shuffling_spark, tmp_path):
    remaining_df = null_safe_anti_join(
        revenue(shuffling_spark), installs(shuffling_spark, 100).select("install_pk")
    )
    assert (
        measure_io(shuffling_spark, tmp_path, remaining_df.toArrow).shuffled == 0
        and remaining_df.count() == 0.9 * ROWS
    )


def test_undersized_bloom_filter_does_not_change_results(shuffling_spark, monkeypatch):
    monkeypatch.setattr("recoup.operators.joins.SIEVE_WORDS", 1)
    revenue_df = revenue(shuffling_spark)
    installs_df = installs(shuffling_spark).filter("install_pk % 25 = 0")
    assert join_installs(revenue_df, installs_df).count() == ROWS // 25
    assert (
        null_safe_anti_join(revenue_df, installs_df.select("install_pk")).count()
        == ROWS - ROWS // 25
    )


def test_large_attribution_table_aggregates_to_cohorts_in_one_shuffle(
    spark, tmp_path, monkeypatch
):
    tables = warehouse(spark, **make_small_dataset())
    skewed_tables = tables.replacing(
        attribution=spark.range(5000).crossJoin(tables["attribution"].hint("broadcast"))
    )
    expected = [
        collect_rows(recent_cohorts(source, SMALL_SETTINGS))
        for source in (tables, skewed_tables)
    ]
    treat_tables_as_large(monkeypatch)
    baseline_df = recent_cohorts(tables, SMALL_SETTINGS)
    skewed_df = recent_cohorts(skewed_tables, SMALL_SETTINGS)
    assert get_query_plan(baseline_df).count("hashpartitioning(install_date") == 1
    assert measure_io(spark, tmp_path, skewed_df.collect).shuffled < 200
    assert (
        all(expected)
        and [collect_rows(baseline_df), collect_rows(skewed_df)] == expected
    )


def test_loaded_at_is_pruned_before_shuffle_when_only_used_to_flag_late_rows(
    shuffling_spark,
):
    spark = shuffling_spark
    tables = warehouse(spark, **make_small_dataset()).replacing(
        installs=installs(spark), user_revenue=revenue(spark)
    )
    plan = get_query_plan(
        growth_history(
            tables,
            SMALL_SETTINGS,
            lit(True),
            is_late="loaded_at > TIMESTAMP '2021-08-05'",
        )
    )
    shuffles = [
        node for node in plan.split("\n\n") if "hashpartitioning(install_pk" in node
    ]
    assert len(shuffles) == 2 and not any("loaded_at" in node for node in shuffles)


def test_compressed_export_is_smaller_and_lossless(spark, tmp_path):
    labels = array(*map(lit, [None, "", "NULL", ' "é🎯", \\ ', "two\nlines"]))
    df = revenue(spark).withColumn("label", labels[expr("int(pmod(install_pk, 5))")])
    write_csv(df, str(tmp_path), "plain")
    compressed_path = write_csv(df, str(tmp_path), "packed", compress=True)
    sizes = [
        sum(file.stat().st_size for file in tmp_path.glob(f"{name}/part-*"))
        for name in ("packed", "plain")
    ]
    assert 0 < 4 * sizes[0] < sizes[1]
    assert_same_table(
        read_csv(spark, compressed_path, {**USER_REVENUE, "label": "STRING"}).toArrow(),
        df.toArrow(),
    )


def test_landing_shuffles_rows_once_and_summary_shuffles_few_rows(
    shuffling_spark, tmp_path
):
    spark = shuffling_spark
    job = RevenueLanding(shuffling_spark, str(tmp_path / "landing"))
    job.apply("first", job.prepare(revenue(spark).filter("install_pk % 100 = 0")))
    batch_df = job.prepare(with_skewed_key(revenue(spark)))
    assert (
        measure_io(spark, tmp_path, lambda: job.apply("second", batch_df)).shuffled
        < 1.1 * ROWS
    )
    assert (
        measure_io(spark, tmp_path, job.daily_summary().collect).shuffled < 0.1 * ROWS
    )
    assert (
        collect_rows(job.daily_summary().drop("date"))
        == [(INSTALLS, INSTALLS, 3 * INSTALLS)] * 20
    )


@pytest.mark.parametrize(
    ("sum_by", "schema"),
    [((), DAILY_TOTALS_SCHEMA), (["day"], {"day": "INT", **TOTALS_SCHEMA})],
)
def test_large_batch_join_shuffles_once_and_matches_small_batch_result(
    spark, tmp_path, monkeypatch, sum_by, schema
):
    batch_df = with_skewed_key(revenue(spark)).withColumn(
        "revenue", expr("IF(install_pk % 7 = 0, NULL, revenue)")
    )
    batch_df = batch_df.union(revenue(spark).filter("install_pk IN (5, 899)"))

    def run_join(name):
        join = IncrementalInstallJoin(
            f"{tmp_path}/{name}",
            BatchTable(spark, f"{tmp_path}/{name}/matches", schema),
            2,
        )
        apply_batch = partial(join.apply, is_wanted=expr("day < 15"), sum_by=sum_by)
        io_metrics = measure_io(
            spark,
            tmp_path,
            lambda: apply_batch("first", batch_df, installs(spark, INSTALLS - 10)),
        )
        apply_batch("second", batch_df.limit(0), installs(spark, INSTALLS - 5))
        return (
            io_metrics.shuffled,
            collect_rows(join.matches.read()),
            collect_rows(join.waiting()),
        )

    _, *expected = run_join("small")
    treat_tables_as_large(monkeypatch)
    shuffled_rows, *actual = run_join("large")
    assert shuffled_rows < 1.2 * ROWS and all(expected) and actual == expected


def capture_frames_persisted_by_large_merge(spark, output_dir, monkeypatch):
    """Merge one large batch into a new table and return the DataFrames materialized by its join."""
    treat_tables_as_large(monkeypatch)
    persisted_dfs = []
    monkeypatch.setattr(
        "recoup.plans.install_join.materialize",
        lambda df: persisted_dfs.append(df) or materialize(df),
    )
    job = CohortRevenue(
        spark,
        str(output_dir),
        warehouse(spark).replacing(installs=installs(spark)),
        SMALL_SETTINGS,
    )
    job.apply("large", revenue(spark))
    assert collect_rows(job.read(), "day", "revenue_on_day") == [
        (day, 3 * INSTALLS) for day in range(SMALL_SETTINGS.horizon + 1)
    ]
    return persisted_dfs


def test_large_merge_persists_only_aggregated_rows(spark, tmp_path, monkeypatch):
    assert [
        df.count()
        for df in capture_frames_persisted_by_large_merge(spark, tmp_path, monkeypatch)
    ] == [SMALL_SETTINGS.horizon + 1]


def test_initial_bucketed_write_shuffles_once(spark, tmp_path):
    table = BucketedTable(
        spark, str(tmp_path / "installs"), dict(installs(spark).dtypes), 3
    )
    assert (
        measure_io(
            spark, tmp_path, lambda: table.write_unseen("first", installs(spark), [])
        ).shuffled
        == INSTALLS
    )


def test_initial_merge_sizes_buckets_for_hash_join(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("recoup.operators.joins.ROWS_PER_TASK", INSTALLS // 10)
    [persisted_df] = capture_frames_persisted_by_large_merge(
        spark, tmp_path, monkeypatch
    )
    assert "ShuffledHashJoin LeftOuter" in get_query_plan(persisted_df)
    assert [path.name for path in tmp_path.glob("install_join/buckets-*")] == [
        "buckets-10"
    ]


def test_oversized_buckets_fall_back_to_sort_merge_join(
    shuffling_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("recoup.operators.joins.ROWS_PER_TASK", INSTALLS // 10)
    table = BucketedTable(
        shuffling_spark, str(tmp_path / "installs"), {"install_pk": "BIGINT"}, 2
    )
    table.write("first", installs(shuffling_spark))
    assert "SortMergeJoin" in get_query_plan(
        revenue(shuffling_spark).join(table.lookup(["first"]), "install_pk")
    )
