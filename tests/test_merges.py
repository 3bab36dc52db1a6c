"""Tests for batch tables, keyed tables and the incremental merges built on them."""

from itertools import permutations

import pyarrow.parquet as pq
import pytest

from recoup.operators.joins import build_key_set
from recoup.plans.incremental import (
    checkpoint_revenue_table,
    install_join,
    merge_checkpoint_revenue,
)
from recoup.plans.restatements import RestatedAttribution
from recoup.sources.batches import BatchTable, KeyedTable
from recoup.sources.schemas import ATTRIBUTION, RESTATEMENTS, USER_REVENUE
from tests.compare import get_query_plan
from tests.samples import (
    SMALL_SETTINGS,
    make_restatement_row,
    make_revenue_rows,
    make_df,
    install,
    make_attribution_row,
    collect_rows,
    warehouse,
)

KEY_VALUE_SCHEMA = {"key": "STRING", "value": "BIGINT"}
CHANGE_SCHEMA = {**KEY_VALUE_SCHEMA, "deleted": "BOOLEAN"}


def test_batch_apply_is_idempotent_even_after_compaction(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path / "odd [name]"), KEY_VALUE_SCHEMA, compact_after=2
    )
    for name in ("a-1", "b", "a-1", "c", "b"):
        table.apply(name, make_df(spark, KEY_VALUE_SCHEMA, [(name, 1)]))
    assert collect_rows(table.read(), "key") == [("a-1",), ("b",), ("c",)]
    assert table.applied() == {"a-1", "b", "c"}
    assert len(table.superseded()) == 2
    with pytest.raises(ValueError, match="batch name"):
        table.apply("../elsewhere", make_df(spark, KEY_VALUE_SCHEMA, []))


@pytest.mark.parametrize("compact_after", [2, 20])
def test_upserts_update_delete_and_reinsert_keys(spark, tmp_path, compact_after):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after)
    table.start_from(
        "first",
        make_df(
            spark,
            KEY_VALUE_SCHEMA,
            [("kept", 1), ("kept", 1), (None, 1), (None, 2), ("gone", 1)],
        ),
    )
    table.apply(
        "one",
        make_df(
            spark,
            CHANGE_SCHEMA,
            [(None, 5, False), ("gone", None, True), ("back", 1, False)],
        ),
    )
    table.apply("two", make_df(spark, CHANGE_SCHEMA, [("back", None, True)]))
    table.apply("three", make_df(spark, KEY_VALUE_SCHEMA, [("back", 3)]))
    assert collect_rows(table.read()) == [
        ("back", 3),
        ("kept", 1),
        ("kept", 1),
        (None, 5),
    ]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.apply("one", make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    failing_df = spark.range(8).selectExpr(
        "string(id) AS key", "IF(id < 7, id, raise_error('stopped')) AS value"
    )
    with pytest.raises(Exception, match="stopped"):
        table.apply("two", failing_df)
    no_marker_writer = make_df(spark, KEY_VALUE_SCHEMA, [("a", 99)]).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    no_marker_writer.parquet(str(tmp_path / "00000002-batch-deadbeef-two"))
    assert collect_rows(table.read()) == [("a", 1)]
    table.apply("two", make_df(spark, KEY_VALUE_SCHEMA, [("a", 3), ("b", 4)]))
    assert collect_rows(table.read()) == [("a", 3), ("b", 4)]


@pytest.mark.parametrize("order", list(permutations(range(2))))
def test_restatement_merge_is_order_independent(spark, tmp_path, order):
    batches = [
        [
            make_restatement_row(9, 1, None, 5),
            make_restatement_row(2, 2, "tie", 6),
            make_restatement_row(3, 1, "withdrawn", 7),
        ]
        * 2,
        [
            make_restatement_row(1, 2, None),
            make_restatement_row(4, 2, "tie", 8),
            make_restatement_row(5, 2, "withdrawn", withdrawn=True),
        ],
    ]
    base_rows = [
        make_attribution_row("2022-08-01", 1, c=campaign, cost=1)
        for campaign in (None, None, "same", "same", "withdrawn")
    ]
    table = RestatedAttribution(spark, str(tmp_path))
    for batch_index in (*order, order[0]):
        table.start_from(make_df(spark, ATTRIBUTION, base_rows))
        table.merge(make_df(spark, RESTATEMENTS, batches[batch_index]))
    assert collect_rows(table.read(), "c", "cost") == [
        ("same", 1),
        ("same", 1),
        ("tie", 8),
        (None, None),
    ]


def test_late_arriving_revenue_updates_old_cohorts_exactly_once(spark, tmp_path):
    install_row = install(1, country_code=None)
    tables = warehouse(spark, installs=[install_row])
    table = checkpoint_revenue_table(spark, str(tmp_path))
    batches = {"august": {3: 2, 7: 50}, "late": {-1: 50, 0: None, 4: 1}}
    for name in ("august", "late", "late", "august"):
        batch_df = make_df(
            spark, USER_REVENUE, make_revenue_rows(install_row, batches[name])
        )
        merge_checkpoint_revenue(table, name, batch_df, tables, SMALL_SETTINGS)
    assert collect_rows(
        table.read(), "tier", "day", "revenue_cumulative", "revenue_rows"
    ) == [
        (None, 1, 0, 1),
        (None, 3, 2, 2),
        (None, 6, 3, 3),
    ]


@pytest.mark.parametrize("stopped_write", ["cells", "checkpoint_revenue"])
def test_unmatched_revenue_stays_pending_until_install_arrives_despite_failure(
    shuffling_spark, tmp_path, monkeypatch, stopped_write
):
    spark = shuffling_spark
    original_apply = BatchTable.apply
    table = checkpoint_revenue_table(spark, str(tmp_path))
    installs = [
        install(1),
        install(2),
        install(3, source="Organic"),
        install(4),
        install(5),
    ]

    def merge_batch(name, num_installs, amount):
        rows = [
            row
            for install_row in installs
            for row in make_revenue_rows(
                install_row, {2: amount * 10 ** install_row["install_pk"]}
            )
            if amount
        ]
        tables = warehouse(spark, installs=installs[:num_installs])
        merge_checkpoint_revenue(
            table, name, make_df(spark, USER_REVENUE, rows), tables, SMALL_SETTINGS
        )

    def apply_or_fail(target_table, name, df):
        if target_table.path.endswith(stopped_write):
            raise RuntimeError("planned stop")
        original_apply(target_table, name, df)

    merge_batch("first", num_installs=1, amount=1)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="planned stop"
    ):
        patch.setattr(BatchTable, "apply", apply_or_fail)
        merge_batch("second", num_installs=3, amount=2)
    merge_batch("third", num_installs=4, amount=0)
    merge_batch("second", num_installs=4, amount=2)
    assert collect_rows(
        table.read().filter("day = 6"), "revenue_cumulative", "revenue_rows"
    ) == [(30330, 6)]
    assert collect_rows(install_join(table).waiting(), "install_pk", "arrived_in") == [
        (5, "first"),
        (5, "second"),
    ]


def test_explicit_installs_match_pending_revenue_and_default_merge_matches_the_rest(
    spark, tmp_path
):
    table = checkpoint_revenue_table(spark, str(tmp_path))
    installs = [install(1), install(2)]
    early_revenue_df = make_df(
        spark,
        USER_REVENUE,
        [
            *make_revenue_rows(installs[0], {2: 1}),
            *make_revenue_rows(installs[1], {2: 10}),
        ],
    )
    merge_checkpoint_revenue(
        table, "early", early_revenue_df, warehouse(spark), SMALL_SETTINGS
    )
    tables = warehouse(spark, installs=installs)
    empty_df = make_df(spark, USER_REVENUE, [])
    merge_checkpoint_revenue(
        table,
        "named",
        empty_df,
        tables,
        SMALL_SETTINGS,
        tables["installs"].filter("install_pk = 1"),
    )
    assert collect_rows(table.read().filter("day = 6"), "revenue_cumulative") == [(1,)]
    assert collect_rows(install_join(table).waiting(), "install_pk") == [(2,)]
    merge_checkpoint_revenue(table, "plain", empty_df, tables, SMALL_SETTINGS)
    assert collect_rows(table.read().filter("day = 6"), "revenue_cumulative") == [(11,)]
    assert collect_rows(install_join(table).waiting()) == []


def test_compacts_small_batches_without_rewriting_base(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=2)
    table.start_from(
        "base", spark.range(1000).selectExpr("string(id) AS key", "0L AS value")
    )
    for batch_index in range(5):
        table.apply(
            f"change-{batch_index}",
            make_df(spark, CHANGE_SCHEMA, [(str(batch_index), 1, batch_index == 0)]),
        )
    assert collect_rows(table.read().groupBy("value").count()) == [(0, 995), (1, 4)]
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 1000 + 5 + 2 * 2 + 4
    )


@pytest.mark.parametrize(("few_keys", "is_shuffled"), [(10, False), (1, True)])
def test_small_key_set_filters_table_without_shuffle(
    shuffling_spark, tmp_path, monkeypatch, few_keys, is_shuffled
):
    monkeypatch.setattr("recoup.operators.joins.FEW_KEYS", few_keys)
    table = BatchTable(shuffling_spark, str(tmp_path), {"id": "BIGINT"})
    table.apply("history", shuffling_spark.range(1000))
    filtered_df = table.read(among=build_key_set(shuffling_spark.range(998, 1003)))
    assert (
        "SortMergeJoin" in get_query_plan(filtered_df)
    ) == is_shuffled and collect_rows(filtered_df) == [(998,), (999,)]
