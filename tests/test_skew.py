"""Skew handling distributes hot keys across partitions without changing results."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recoup.operators.joins import (
    FEW_ROWS,
    broadcast_if_small,
    estimate_salt_buckets,
    null_safe_anti_join,
)
from recoup.operators.ordered import (
    ranges_by_magnitude,
    ranges_by_quantile,
    running_totals,
)
from recoup.operators.revenue import merge_ranges, join_installs
from tests.compare import get_query_plan
from tests.samples import collect_rows


@pytest.fixture(scope="module")
def uncoalesced(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def revenue(session, rows=60_000):
    """Build skewed revenue: a third of the rows are identical, a sixth have a null key, and some match no install."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 5000000007 WHEN id % 6 = 1 THEN NULL ELSE 5000000000 + id % 1201 END"
    date_expr = "date_from_unix_date(int(IF(id % 3 = 0, 0, id % 500)))"
    return session.range(0, rows, numPartitions=64).selectExpr(
        f"{key_expr} AS install_pk", f"{date_expr} AS date"
    )


def installs(ids_df):
    return ids_df.selectExpr(
        "5000000000 + id AS install_pk",
        "date_from_unix_date(int(id % 9999)) AS install_date",
    )


def test_only_skewed_keys_are_salted(uncoalesced):
    assert set(estimate_salt_buckets(revenue(uncoalesced), "install_pk")) == {
        5000000007,
        None,
    }


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_is_balanced_and_correct(uncoalesced, how):
    installs_df = installs(
        uncoalesced.range(3, 1100).where("id NOT BETWEEN 400 AND 500")
    )
    actual = (
        join_installs(revenue(uncoalesced), installs_df, how)
        .selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
    )
    assert actual.pop("task").value_counts(normalize=True).max() < 0.25
    expected = revenue(uncoalesced).join(installs_df, "install_pk", how).toPandas()
    assert (
        actual.value_counts(dropna=False)
        .sort_index()
        .equals(expected.value_counts(dropna=False).sort_index())
    )


def test_salted_anti_join_is_balanced_and_correct(uncoalesced):
    keys_df = uncoalesced.sql(
        "VALUES (NULL), (5000000001), (5000000001) AS removed(install_pk)"
    )
    remaining = (
        null_safe_anti_join(revenue(uncoalesced), keys_df)
        .selectExpr("spark_partition_id() AS task")
        .toPandas()
    )
    assert remaining.task.value_counts(normalize=True).max() < 0.25
    assert (
        len(remaining) == revenue(uncoalesced).where("install_pk != 5000000001").count()
    )


def test_join_with_empty_installs_returns_no_rows(uncoalesced):
    assert (
        join_installs(
            revenue(uncoalesced), installs(uncoalesced.range(5).where("id > 9"))
        ).count()
        == 0
    )


def test_installs_are_broadcast_when_small_after_filtering(spark):
    filtered_df = installs(spark.range(5_000_000).where("id % 1000000 = 7"))
    plan = get_query_plan(join_installs(revenue(spark, rows=10**9), filtered_df))
    assert "BroadcastHashJoin Inner BuildRight" in plan and "_salt" not in plan


def test_small_batch_is_broadcast_to_avoid_shuffling_installs(spark):
    plan = get_query_plan(join_installs(revenue(spark), installs(spark.range(10**12))))
    assert (
        "BroadcastHashJoin Inner BuildLeft" in plan and "hashpartitioning" not in plan
    )


def test_join_does_not_shuffle_bucketed_installs_or_hot_keys(uncoalesced):
    installs_df = installs(uncoalesced.range(200_000)).selectExpr(
        "*", "xxhash64(install_pk) AS label"
    )
    installs_df.coalesce(1).write.bucketBy(8, "install_pk").saveAsTable(
        "bucketed_installs"
    )
    joined_df = join_installs(
        revenue(uncoalesced), uncoalesced.table("bucketed_installs")
    )
    assert get_query_plan(joined_df).count("hashpartitioning") == 1
    actual = joined_df.selectExpr(
        "install_pk", "spark_partition_id() AS task"
    ).toPandas()
    assert (
        len(actual) == 50_000 and actual.task.value_counts(normalize=True).max() < 0.1
    )


def test_merge_ranges_splits_at_widest_gaps():
    assert merge_ranges([(50, 60), (1, 30), (5, 9), (33, 33), (90, 90)], 3) == [
        (1, 33),
        (50, 60),
        (90, 90),
    ]


@settings(database=None)
@given(st.lists(st.tuples(st.integers(-30, 30), st.integers(0, 9))), st.integers(1, 4))
def test_merge_ranges_covers_every_key(starts_and_lengths, max_ranges):
    input_ranges = [(start, start + length) for start, length in starts_and_lengths]
    merged_ranges = merge_ranges(input_ranges, max_ranges)
    assert len(merged_ranges) <= max_ranges
    assert all(
        any(low <= start and end <= high for low, high in merged_ranges)
        for start, end in input_ranges
    )


@pytest.mark.parametrize(
    ("rows", "is_broadcast"), [(FEW_ROWS, True), (FEW_ROWS + 1, False)]
)
def test_broadcast_if_small_respects_row_threshold(uncoalesced, rows, is_broadcast):
    joined_df = uncoalesced.range(10**9).join(
        broadcast_if_small(uncoalesced.range(rows)), "id"
    )
    assert ("BroadcastHashJoin" in get_query_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize("cut", [ranges_by_magnitude, ranges_by_quantile])
def test_range_partitioned_running_totals_match_window_function(spark, cut):
    skewed_key_expr = "nullif(least(id % 7, 2), 1) AS key"
    df = spark.range(3000).selectExpr(
        skewed_key_expr, "id * id AS place", "id % 5 - 1 AS amount"
    )
    ranged_df = cut(df, "place")
    assert (
        ranged_df.groupBy("key", "order_range")
        .count()
        .selectExpr("max(count)")
        .first()[0]
        < 200
    )
    totals_df = running_totals(ranged_df, ["key"], "place", so_far="amount")
    window_exprs = (
        "sum(amount) OVER (PARTITION BY key ORDER BY place)",
        "sum(amount) OVER (PARTITION BY key)",
    )
    assert collect_rows(totals_df, "place", "so_far", "so_far_overall") == collect_rows(
        df, "place", *window_exprs
    )
