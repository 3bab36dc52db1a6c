"""Outputs are committed atomically, even if a write fails, a rename fails or the process crashes."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import expr
from recoup.plans.report import Report
from recoup.sources.snapshots import read_csv, write_csv
from recoup.sources.staging import Staging, find_stale_folders, settle
from recoup.sources.tables import publish
from tests.faults import (
    SimulatedCrash,
    with_failing_task,
    inject_rename_failures,
    read_visible_files,
)
from tests.samples import SMALL_SETTINGS, collect_rows, make_small_dataset, warehouse

ID_SCHEMA = {"id": "BIGINT"}

# One rename to create the commit journal, six to move outputs, and one to finalize the journal.
RENAME_COUNT = 8


def write_file(path, text):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text(text)


@pytest.fixture
def outputs(tmp_path):
    output_dir = tmp_path / "odd [name]"
    for name in ("replaced", "emptied", "extended"):
        write_file(output_dir / name / "part-old", "old")
    return output_dir


def stage_and_commit(spark, output_dir):
    with Staging(spark, str(output_dir)) as staging:
        for name in ("replaced", "created", "extended"):
            write_file(f"{staging.path(name)}/part-new", "new")
        write_file(f"{staging.path('extended')}/day=1/part-new", "new")
        staging.replace(f"{output_dir}/replaced", staging.path("replaced"))
        staging.replace(f"{output_dir}/created", staging.path("created"))
        staging.replace(f"{output_dir}/emptied", None)
        staging.add(f"{output_dir}/extended", staging.path("extended"))


def is_commit_applied(output_dir):
    expected_files = "created/part-new extended/day=1/part-new extended/part-new extended/part-old replaced/part-new"
    return sorted(map(str, read_visible_files(output_dir))) == expected_files.split()


def test_commit_overwrites_creates_truncates_and_appends_without_deleting_files(
    spark, outputs
):
    stage_and_commit(spark, outputs)
    [staging_dir] = find_stale_folders(spark, str(outputs))
    assert (
        is_commit_applied(outputs)
        and len(list(Path(urlparse(staging_dir).path).rglob("part-old"))) == 2
    )


@pytest.mark.parametrize("rename", range(RENAME_COUNT - 1))
def test_failed_rename_rolls_back_earlier_renames(spark, outputs, monkeypatch, rename):
    files_before = read_visible_files(outputs)
    inject_rename_failures(monkeypatch, [rename], OSError)
    with pytest.raises(OSError, match="rename failed"):
        stage_and_commit(spark, outputs)
    assert read_visible_files(outputs) == files_before


def test_completed_commit_is_kept_when_journal_cannot_be_finalized(
    spark, outputs, monkeypatch
):
    inject_rename_failures(monkeypatch, [RENAME_COUNT - 1], OSError)
    stage_and_commit(spark, outputs)
    assert find_stale_folders(spark, str(outputs)) == []
    settle(spark, str(outputs), [f"{outputs}/replaced"])
    assert (
        is_commit_applied(outputs) and len(find_stale_folders(spark, str(outputs))) == 1
    )


@pytest.mark.parametrize(
    ("first", "second"),
    [(a, a + b) for a in range(1, RENAME_COUNT - 1) for b in range(1, a + 1)],
)
def test_crashed_commit_is_rolled_back_even_if_recovery_also_crashes(
    spark, outputs, monkeypatch, first, second
):
    files_before = read_visible_files(outputs)
    inject_rename_failures(monkeypatch, [first, second], SimulatedCrash)
    with pytest.raises(SimulatedCrash):
        stage_and_commit(spark, outputs)
    settle(spark, str(outputs), [f"{outputs}/replace"])
    with pytest.raises(SimulatedCrash):
        settle(spark, str(outputs), [f"{outputs}/replaced"])
    settle(spark, f"file://{outputs}", [f"{outputs}/extended"])
    assert read_visible_files(outputs) == files_before


def test_snapshot_survives_failed_write_and_can_be_overwritten_from_itself(
    spark, tmp_path
):
    path = write_csv(spark.range(3), str(tmp_path), "numbers")
    with pytest.raises(Exception, match="broke off"):
        write_csv(with_failing_task(spark.range(1000)), str(tmp_path), "numbers")
    write_csv(
        read_csv(spark, path, ID_SCHEMA).filter("id > 0"), str(tmp_path), "numbers"
    )
    assert collect_rows(read_csv(spark, path, ID_SCHEMA)) == [(1,), (2,)]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    published_df = publish(spark.range(2), str(tmp_path), "numbers")
    with pytest.raises(Exception, match="broke off"):
        publish(with_failing_task(spark.range(1000)), str(tmp_path), "numbers")
    assert collect_rows(published_df) == [(0,), (1,)]


@pytest.fixture(scope="module")
def reports(spark):
    """Return the report for the small dataset and a second report in which every output differs."""
    tables = warehouse(spark, **make_small_dataset())
    increased_revenue_df = tables["user_revenue"].withColumn(
        "revenue", expr("revenue + 1")
    )
    return Report.build(spark, tables, SMALL_SETTINGS), Report.build(
        spark, tables.replacing(user_revenue=increased_revenue_df), SMALL_SETTINGS
    )


def reload(store, report):
    store.reload(report.rows, SMALL_SETTINGS, report.snapshot_writes(store.folder))


def read_published_files(store):
    return read_visible_files(Path(store.folder), "load_audit")


def get_audit_statuses(store):
    return [
        status for _, status in collect_rows(store.audit.read(), "attempt", "status")
    ]
