"""Test that the I/O cost of a batch is independent of the amount of stored history."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import expr

from recoup import Warehouse
from recoup.operators.joins import build_key_set, filter_by_keys
from recoup.plans.incremental import checkpoint_revenue_table, merge_checkpoint_revenue
from recoup.streaming.installs import FirstWeekRevenue, ValueMilestones
from recoup.streaming.revenue import CohortRevenue
from tests.metrics import measure_io
from tests.samples import SMALL_SETTINGS, collect_rows, warehouse

HISTORY_SIZES = (10_000, 100_000)
PAGE_ROWS = 100


@pytest.fixture(scope="module")
def session(spark):
    """Create a session with small Parquet pages, so test tables have as many pages to skip as large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("parquet.page.row.count.limit", PAGE_ROWS)
    return session


def make_installs_df(keys):
    dimensions = (
        "'alpha' AS app_name",
        "'ios' AS platform",
        "'US' AS country_code",
        "'network' AS source",
    )
    return keys.selectExpr(
        "id AS install_pk", "DATE '2022-08-01' AS install_date", *dimensions
    )


def revenue_of(keys):
    amount = "CAST(3 AS DECIMAL(18,4)) AS revenue"
    loaded_at = "TIMESTAMP '2022-08-03' AS loaded_at"
    return keys.selectExpr(
        "id AS install_pk", "DATE '2022-08-02' AS date", amount, loaded_at
    )


def make_oldest_and_newest_keys(session, history_size):
    return session.range(200, numPartitions=1).selectExpr(
        f"pmod(id - 100, {history_size}) AS id"
    )


def assert_same_cost(small_history_io, large_history_io):
    assert (
        0 < large_history_io.shuffled == small_history_io.shuffled
        and 0 < large_history_io.written == small_history_io.written
    )
    assert (
        0
        < large_history_io.read
        <= small_history_io.read + 4 * PAGE_ROWS
        < HISTORY_SIZES[0]
    )


def test_milestones_read_only_ledger_pages_matching_batch_keys(session, tmp_path):
    def measure_batch(history_size):
        job = ValueMilestones(session, str(tmp_path / str(history_size)))
        job.apply("history", revenue_of(session.range(history_size, numPartitions=1)))
        batch = revenue_of(make_oldest_and_newest_keys(session, history_size))
        metrics = measure_io(session, tmp_path, lambda: job.apply("small", batch))
        assert collect_rows(job.read().groupBy("milestone").count()) == [
            (1, history_size),
            (5, 200),
        ]
        return metrics

    assert_same_cost(*map(measure_batch, HISTORY_SIZES))


def test_first_week_revenue_reads_only_install_pages_matching_batch_keys(
    session, tmp_path
):
    def measure_batch(history_size):
        job = FirstWeekRevenue(session, str(tmp_path / str(history_size)))
        empty_keys = session.range(0)
        unsorted_keys = session.range(history_size, numPartitions=1).selectExpr(
            f"id * 7919 % {history_size} AS id"
        )
        job.apply(
            "history",
            job.prepare(make_installs_df(unsorted_keys), revenue_of(empty_keys)),
        )
        batch = job.prepare(
            make_installs_df(empty_keys),
            revenue_of(make_oldest_and_newest_keys(session, history_size)),
        )
        metrics = measure_io(session, tmp_path, lambda: job.apply("small", batch))
        assert job.read().count() == 200
        return metrics

    assert_same_cost(*map(measure_batch, HISTORY_SIZES))


def test_merge_reads_only_install_pages_matching_batch_keys(session, tmp_path):
    def measure_batch(history_size):
        base_dir = f"{tmp_path}/{history_size}"
        make_installs_df(session.range(history_size, numPartitions=1)).write.parquet(
            f"{base_dir}/installs"
        )
        tables = warehouse(session).replacing(
            installs=session.read.parquet(f"{base_dir}/installs")
        )
        table = checkpoint_revenue_table(session, base_dir)
        batch = revenue_of(make_oldest_and_newest_keys(session, history_size))
        merge_checkpoint_revenue(
            table, "history", batch.limit(0), tables, SMALL_SETTINGS
        )
        metrics = measure_io(
            session,
            tmp_path,
            lambda: merge_checkpoint_revenue(
                table, "small", batch, tables, SMALL_SETTINGS
            ),
        )
        assert collect_rows(table.read().filter("day = 6"), "revenue_rows") == [(200,)]
        return metrics

    assert_same_cost(*map(measure_batch, HISTORY_SIZES))


class CheckpointMergeJob(CohortRevenue):
    """Adapter that exposes the checkpoint revenue merge through the streaming job interface."""

    table = property(lambda self: checkpoint_revenue_table(self.spark, self.folder))

    def apply(self, name, batch):
        merge_checkpoint_revenue(self.table, name, batch, self.static, self.settings)


@pytest.mark.parametrize(
    ("job_type", "earnings"),
    [
        (CheckpointMergeJob, "max(revenue_rows)"),
        (CohortRevenue, "sum(revenue_rows)"),
        (FirstWeekRevenue, "sum(revenue_rows)"),
        (ValueMilestones, "count(*)"),
    ],
)
def test_batch_too_large_to_broadcast_does_not_shuffle_stored_data(
    shuffling_spark, tmp_path, monkeypatch, job_type, earnings
):
    spark = shuffling_spark
    monkeypatch.setattr("recoup.operators.joins.FEW_KEYS", 0)

    def measure_batch(history_size):
        base_dir = tmp_path / str(history_size)
        job = job_type(
            spark,
            str(base_dir / "job"),
            Warehouse.open(spark, base_dir),
            replace(SMALL_SETTINGS, buckets=3),
        )
        warehouse(spark)["country_tier"].write.parquet(
            f"{base_dir}/country_tier.parquet"
        )

        def prepare_batch(install_keys, revenue_keys):
            make_installs_df(install_keys).write.parquet(
                f"{base_dir}/installs.parquet", mode="append"
            )
            return job.prepare(
                *[make_installs_df(install_keys), revenue_of(revenue_keys)][
                    -len(job.feeds) :
                ]
            )

        # The history includes 10% extra revenue rows whose installs have not arrived yet.
        # The batch delivers 50 of those installs and duplicates 50 existing ones.
        job.apply(
            "history",
            prepare_batch(
                spark.range(0, history_size, 1, 2),
                spark.range(0, history_size * 11 // 10, 1, 2),
            ),
        )
        batch = prepare_batch(
            spark.range(history_size - 50, history_size + 50, 1, 1),
            make_oldest_and_newest_keys(spark, history_size),
        )
        metrics = measure_io(spark, tmp_path, lambda: job.apply("large", batch))
        extra_rows = history_size // 10 if job_type is ValueMilestones else 50
        assert collect_rows(job.read(), earnings) == [
            (history_size + extra_rows + 200,)
        ]
        return metrics

    small_history_io, large_history_io = map(measure_batch, HISTORY_SIZES)
    assert (
        0 < large_history_io.shuffled == small_history_io.shuffled < 2000
        and large_history_io.written == small_history_io.written <= 3 * 200
    )


def test_merge_shuffles_only_stored_aggregates_for_affected_install_dates(
    session, tmp_path
):
    def measure_batch(num_dates):
        install_date = expr("date_sub(DATE '2022-08-01', int(install_pk))")
        keys = session.range(num_dates, numPartitions=1)
        tables = warehouse(session).replacing(
            installs=make_installs_df(keys).withColumn("install_date", install_date)
        )
        table = checkpoint_revenue_table(session, f"{tmp_path}/{num_dates}")
        history = revenue_of(keys)
        merge_checkpoint_revenue(
            table,
            "history",
            history.withColumn("date", install_date),
            tables,
            SMALL_SETTINGS,
        )
        merge_args = (
            history.filter("install_pk = 0"),
            tables,
            SMALL_SETTINGS,
            tables["installs"].limit(0),
        )
        metrics = measure_io(
            session,
            tmp_path,
            lambda: merge_checkpoint_revenue(table, "small", *merge_args),
        )
        assert collect_rows(table.read().filter("day = 6"), "sum(revenue_rows)") == [
            (num_dates + 1,)
        ]
        return metrics.shuffled, metrics.written

    assert measure_batch(100) == measure_batch(1000)


def test_merge_scans_batch_once_and_aggregates_before_shuffle(session, tmp_path):
    num_rows = 50_000
    batch_dir = str(tmp_path / "load")
    revenue_of(
        session.range(num_rows, numPartitions=2).selectExpr("id % 10 AS id")
    ).write.parquet(batch_dir)
    tables = warehouse(session).replacing(installs=make_installs_df(session.range(10)))
    table = checkpoint_revenue_table(session, str(tmp_path))
    batch = session.read.parquet(batch_dir)
    metrics = measure_io(
        session,
        tmp_path,
        lambda: merge_checkpoint_revenue(table, "large", batch, tables, SMALL_SETTINGS),
    )
    assert num_rows <= metrics.read < 1.01 * num_rows and metrics.shuffled < 100


@pytest.mark.parametrize(
    "wanted",
    [[], [None], [7, 7, None], [-(2**63), 2**63 - 1, *(n**3 for n in range(-60, 60))]],
)
def test_filter_by_keys_returns_exactly_the_matching_rows(session, wanted):
    stored = [None, -(2**63), 2**63 - 1, *range(-1000, 1000)]
    keys, stored_df = (
        session.createDataFrame([(key,) for key in values], "id long").coalesce(1)
        for values in (wanted, stored)
    )
    assert collect_rows(filter_by_keys(stored_df, build_key_set(keys))) == [
        (key,) for key in sorted(set(wanted) & set(stored) - {None})
    ]
