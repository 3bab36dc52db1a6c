"""Each delivery is processed by a new job instance, so every step also tests restarting from a checkpoint."""

import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from recoup import Warehouse
from recoup.sources.batches import BatchTable
from recoup.sources.schemas import SOURCE_TABLES
from recoup.streaming.attribution import CurrentRestatements, PaybackAlerts
from recoup.streaming.installs import FirstWeekRevenue, ValueMilestones
from recoup.streaming.job import read_feed
from recoup.streaming.revenue import CohortRevenue, LoadMonitor, RevenueLanding
from tests.samples import (
    SMALL_SETTINGS,
    make_arrow_table,
    make_restatement_row,
    make_revenue_rows,
    make_df,
    install,
    make_attribution_row,
    collect_rows,
    make_small_dataset,
    warehouse,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Write rows to the feeds and run the job. With ``stop``, first crash between the write and the checkpoint."""
    static_tables = warehouse(spark, **make_small_dataset())

    def run_job(job_cls):
        job = job_cls(spark, str(tmp_path / "job"), static_tables, SMALL_SETTINGS)
        return job.catch_up(
            *(read_feed(spark, table, str(tmp_path / table)) for table in job.feeds)
        )

    def deliver_rows(job_cls, stop=False, **tables):
        class CrashingJob(job_cls):
            def apply(self, name, batch):
                super().apply(name, batch)
                raise RuntimeError("planned stop")

        for table in job_cls.feeds:
            (tmp_path / table).mkdir(exist_ok=True)
        for table, rows in tables.items():
            pq.write_table(
                make_arrow_table(SOURCE_TABLES[table], rows),
                tmp_path / table / f"{uuid.uuid4()}.parquet",
            )
        if stop:
            with pytest.raises(StreamingQueryException, match="planned stop"):
                run_job(CrashingJob)
        return run_job(job_cls)

    return deliver_rows


def fail_next_write(monkeypatch, table_name):
    """Make the next write to ``table_name`` fail without affecting the job's other tables."""
    original_apply = BatchTable.apply

    def apply_or_fail(table, name, rows):
        if table.path.endswith(table_name):
            monkeypatch.undo()
            raise RuntimeError("planned stop")
        original_apply(table, name, rows)

    monkeypatch.setattr(BatchTable, "apply", apply_or_fail)


def test_cohort_revenue_counts_late_rows_exactly_once(deliver):
    deliver(
        CohortRevenue,
        user_revenue=make_revenue_rows(install(1), {0: 2, 1: None, 7: 9})
        + make_revenue_rows(install(404), {0: 9}),
    )
    result_df = deliver(
        CohortRevenue,
        stop=True,
        user_revenue=[(1, "2021-08-02", 3, "2021-08-02T01:00")] * 2,
    )
    columns = ("day", "revenue_on_day", "revenue_rows", "hour(last_loaded_at)")
    assert collect_rows(result_df, *columns) == [(0, 8, 3, 12), (1, 0, 1, 12)]


def test_running_job_picks_up_new_installs(spark, tmp_path):
    def append_rows(table, *rows):
        make_df(spark, SOURCE_TABLES[table], rows).write.parquet(
            f"{tmp_path}/{table}.parquet", mode="append"
        )

    append_rows("country_tier", ("US", "T1"))
    job = CohortRevenue(spark, str(tmp_path / "job"), Warehouse.open(spark, tmp_path))
    for key in (1, 2):
        append_rows("installs", install(key))
        job.apply(
            f"batch-{key}",
            make_df(
                spark,
                SOURCE_TABLES["user_revenue"],
                make_revenue_rows(install(key), {0: key}),
            ),
        )
    assert collect_rows(job.read(), "revenue_on_day") == [(3,)]


def test_landing_deduplicates_identical_rows(deliver):
    row = (1, "2022-01-31", 2, "2022-01-31T23:59")
    resent_row = (1, "2022-01-31", 2, "2022-02-01")
    null_fields = (None,) * 3
    deliver(RevenueLanding, user_revenue=[row, row, (*null_fields, "2022-03-01")])
    second_batch = [
        row,
        resent_row,
        (*null_fields, "2022-03-01"),
        (*null_fields, "2001-01-01"),
    ]
    landed_df = deliver(RevenueLanding, stop=True, user_revenue=second_batch)
    assert collect_rows(landed_df, "install_pk", "string(date(loaded_at))") == [
        (1, "2022-01-31"),
        (1, "2022-02-01"),
        (None, "2001-01-01"),
        (None, "2022-03-01"),
    ]


def test_load_monitor_windows_include_out_of_order_rows(deliver):
    deliver(
        LoadMonitor,
        user_revenue=[
            (1, "2022-01-02", 1, "2022-01-03T06:00"),
            (1, "2022-06-01", 1, "2022-06-01"),
        ],
    )
    windows_df = deliver(
        LoadMonitor,
        stop=True,
        user_revenue=[(None, "2022-01-01", 2, "2022-01-03T05:59")],
    )
    assert collect_rows(
        windows_df.filter("month(window_start) = 1"),
        "string(window_start)",
        *windows_df.columns[1:],
    ) == [
        ("2022-01-02 06:00:00", 1, 1, 1, 2),
        ("2022-01-02 12:00:00", 2, 1, 1, 3),
        ("2022-01-02 18:00:00", 2, 1, 1, 3),
        ("2022-01-03 00:00:00", 2, 1, 1, 3),
        ("2022-01-03 06:00:00", 1, 0, 0, 1),
    ]


def test_only_newer_restatements_overwrite_or_restore_rows(deliver):
    first_batch = [
        make_restatement_row(5, 2, None, 1),
        make_restatement_row(8, 2, "dropped", 1),
    ]
    first_batch += [
        make_restatement_row(6, 2, "dead", withdrawn=True),
        make_restatement_row(7, 2, "back", withdrawn=True),
    ]
    second_batch = [
        make_restatement_row(9, 1, None, 2),
        make_restatement_row(10, 2, "dropped", withdrawn=True),
    ]
    second_batch += [
        make_restatement_row(1, 2, "dead", 2),
        make_restatement_row(2, 3, "back", 2),
    ]
    deliver(CurrentRestatements, attribution_restatements=first_batch)
    result_df = deliver(CurrentRestatements, attribution_restatements=second_batch)
    assert collect_rows(result_df, "c", "cost") == [("back", 2), (None, 1)]


def test_first_week_revenue_joins_regardless_of_arrival_order(
    spark, tmp_path, deliver, monkeypatch
):
    early = install(1)
    late = install(2)
    organic = install(3, source="Organic")
    unknown = install(4)
    pending_revenue = (
        make_revenue_rows(late, {-1: 9, 1: 1, 7: 2, 8: 9})
        + make_revenue_rows(organic, {0: 9})
        + make_revenue_rows(unknown, {0: 9})
    )
    deliver(FirstWeekRevenue, installs=[early], user_revenue=pending_revenue)
    fail_next_write(monkeypatch, "matches")
    with pytest.raises(StreamingQueryException, match="planned stop"):
        deliver(
            FirstWeekRevenue,
            installs=[late, organic],
            user_revenue=make_revenue_rows(early, {2: None}),
        )
    result_df = deliver(FirstWeekRevenue, user_revenue=make_revenue_rows(late, {1: 4}))
    assert collect_rows(result_df, "install_pk", *result_df.columns[4:]) == [
        (1, 1, 0, 0, 0),
        (2, 3, 5, 5, 7),
    ]
    assert collect_rows(
        FirstWeekRevenue(spark, str(tmp_path / "job")).join.waiting(), "install_pk"
    ) == [(4,)]


def test_late_rows_update_and_retract_milestones(deliver, monkeypatch):
    updated = install(1)
    retracted = install(2)
    unchanged = install(3)
    deliver(
        ValueMilestones,
        user_revenue=make_revenue_rows(updated, {5: 1})
        + make_revenue_rows(retracted, {5: 6})
        + make_revenue_rows(unchanged, {0: 1}),
    )
    late_rows = (
        make_revenue_rows(updated, {1: 4})
        + make_revenue_rows(retracted, {5: -2})
        + make_revenue_rows(unchanged, {1: -1})
    )
    fail_next_write(monkeypatch, "milestones")
    with pytest.raises(StreamingQueryException, match="planned stop"):
        deliver(ValueMilestones, user_revenue=late_rows)
    assert collect_rows(
        deliver(ValueMilestones),
        "install_pk",
        "milestone",
        "string(reached_date)",
        "revenue_to_date",
    ) == [
        (1, 1, "2021-08-03", 4),
        (1, 5, "2021-08-07", 5),
        (2, 1, "2021-08-07", 4),
        (3, 1, "2021-08-02", 1),
    ]


def test_alerts_open_update_and_clear(deliver):
    def make_row(campaign, age, cost, revenue):
        return make_attribution_row(
            "2022-08-02", age, c=campaign, cost=cost, rev_ads=revenue
        )

    first_batch = [
        make_row("recovers", 1, 100, 1),
        make_row(None, 3, 100, 1),
        make_row("slips", 1, 8, 2),
    ]
    alerts_df = deliver(PaybackAlerts, attribution=first_batch)
    assert collect_rows(alerts_df, "campaign") == [("recovers",), (None,)]
    second_batch = [
        make_row("recovers", 3, 100, 50),
        make_row(None, 1, 0, 99),
        make_row(None, 3, 10, 2),
        make_row("slips", 3, 8, 3),
    ]
    assert collect_rows(
        deliver(PaybackAlerts, attribution=second_batch),
        "campaign",
        *alerts_df.columns[6:],
    ) == [
        ("slips", 3, 8, 3, 6, 4),
        (None, 3, 110, 3, 6, 55),
    ]
