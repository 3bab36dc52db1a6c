"""Tests for concurrent loads, reads during a commit, and outputs that have diverged since publication."""

from dataclasses import replace

import pytest
from recoup.plans.report import Report
from recoup.sources.staging import UnresolvedCommitError, read_consistently, settle
from tests.faults import SimulatedCrash, inject_rename_failures, read_visible_files
from tests.samples import SMALL_SETTINGS, make_small_dataset, warehouse
from tests.test_staging import write_file, stage_and_commit


@pytest.fixture
def folder(tmp_path, monkeypatch):
    monkeypatch.setattr("recoup.sources.staging.PAUSE_SECONDS", 0)
    for name in ("replaced", "emptied", "extended"):
        write_file(tmp_path / "odd [name]" / name / "part-old", "old")
    return tmp_path / "odd [name]"


@pytest.mark.parametrize("second_file", ["extended/part-old", "emptied/part-old"])
def test_read_overlapping_commit_is_retried_whether_or_not_it_failed(
    spark, folder, second_file
):
    def read_with_concurrent_commit():
        if (file_names := [path.name for path in (folder / "replaced").iterdir()]) == [
            "part-old"
        ]:
            stage_and_commit(spark, folder)
            (folder / second_file).read_text()
        return file_names

    assert read_consistently(spark, str(folder), read_with_concurrent_commit) == [
        "part-new"
    ]


def test_read_failure_without_concurrent_commit_is_not_retried(spark, folder):
    with pytest.raises(FileNotFoundError):
        read_consistently(spark, str(folder), (folder / "absent").read_text)


def test_partial_commit_is_never_read(spark, folder, monkeypatch):
    files_before = read_visible_files(folder)
    inject_rename_failures(monkeypatch, [3], SimulatedCrash)
    with pytest.raises(SimulatedCrash):
        stage_and_commit(spark, folder)
    with pytest.raises(UnresolvedCommitError, match="still being switched"):
        read_consistently(spark, str(folder), lambda: read_visible_files(folder))
    settle(spark, str(folder), [f"{folder}/replaced"])
    assert (
        read_consistently(spark, str(folder), lambda: read_visible_files(folder))
        == files_before
    )


@pytest.fixture(scope="module")
def report(spark):
    return Report.build(spark, warehouse(spark, **make_small_dataset()), SMALL_SETTINGS)
