from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from recoup import cli
from recoup.plans.incremental import checkpoint_revenue_table, install_join
from recoup.plans.release import ReleaseHeld
from recoup.sources.schemas import SOURCE_TABLES
from recoup.streaming.revenue import RevenueLanding
from tests.samples import (
    SMALL_SETTINGS,
    make_arrow_table,
    collect_rows,
    make_small_dataset,
)

CLI_OPTIONS = "--run-date 2022-08-10 --checkpoints 1 3 --horizon 6 --decay-start 0 --mature-baseline 2021-08-02 2021-08-03"


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("source")
    for name, rows in make_small_dataset().items():
        pq.write_table(
            make_arrow_table(SOURCE_TABLES[name], rows), source_dir / f"{name}.parquet"
        )
    return source_dir


def parse_settings(options):
    return cli.settings_from_args(
        cli.build_parser().parse_args(f"report --output out {options}".split())
    )


def test_options_are_parsed_into_settings():
    assert parse_settings(CLI_OPTIONS) == SMALL_SETTINGS
    assert parse_settings("--mature-apps one two --young-app three").apps == (
        "one",
        "two",
        "three",
    )
    assert abs((parse_settings("").run_date - datetime.now(UTC).date()).days) <= 1


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert lines[0].startswith("payback_report") and all(
        line.endswith(".") for line in lines
    )


def test_report_requires_source_option(spark, tmp_path):
    with pytest.raises(SystemExit, match="--source"):
        cli.main(f"report --output {tmp_path} {CLI_OPTIONS}".split())


def test_query(spark, source, tmp_path):
    cli.main(
        f"query mature_growth_targets --source {source} --output {tmp_path} {CLI_OPTIONS}".split()
    )
    output_df = spark.read.parquet(f"{tmp_path}/results/mature_growth_targets")
    assert collect_rows(output_df, "growth") == [(2,), (3,), (4,), (6,)]


def test_report_uses_merged_cohort_revenue(spark, source, tmp_path):
    common_args = f"--source {source} --output {tmp_path} {CLI_OPTIONS}"
    report_args = f"report --replace --cohort-revenue {tmp_path} {common_args}".split()
    with pytest.raises(SystemExit, match="no cohort revenue"):
        cli.main(report_args)
    cli.main(f"merge-revenue all {source}/user_revenue.parquet {common_args}".split())
    assert checkpoint_revenue_table(spark, str(tmp_path)).read().count() == 9
    cli.main(report_args)
    report_df = spark.read.parquet(f"{tmp_path}/payback_report/upload_date=2022-08-10")
    assert collect_rows(
        report_df.filter("day = 6"), "predicted_cumulative_revenue"
    ) == [(35.625,), (60,)]


def test_pending_revenue_is_merged_when_installs_arrive(spark, source, tmp_path):
    (early_source := tmp_path / "early").mkdir()
    for name, rows in (
        make_small_dataset() | {"installs": [], "user_revenue": []}
    ).items():
        pq.write_table(
            make_arrow_table(SOURCE_TABLES[name], rows),
            early_source / f"{name}.parquet",
        )
    table = checkpoint_revenue_table(spark, str(tmp_path))
    common_args = f"--output {tmp_path} {CLI_OPTIONS}"
    cli.main(
        f"merge-revenue first {source}/user_revenue.parquet --source {early_source} {common_args}".split()
    )
    assert table.read().isEmpty() and not install_join(table).waiting().isEmpty()
    new_installs_args = f"--source {source} --new-installs {source}/installs.parquet"
    cli.main(
        f"merge-revenue second {early_source}/user_revenue.parquet {new_installs_args} {common_args}".split()
    )
    assert table.read().count() == 9


def test_release_exceeding_allowed_change_is_held_and_keeps_outputs(
    spark, source, tmp_path, capsys
):
    release_command = f"release --source {source} --output {tmp_path} {CLI_OPTIONS}"
    cli.main(release_command.split())
    with pytest.raises(
        ReleaseHeld, match="cost went from 150.0000 to 100.0000"
    ) as exc_info:
        cli.main(
            f"{release_command} --campaign-lookback 8 --allowed-change 0.3".split()
        )
    capsys.readouterr()
    cli.main(f"settle --output {tmp_path}".split())
    assert sorted(
        path.removeprefix("file:") in str(exc_info.value)
        for path in capsys.readouterr().out.split()
    ) == [0, 1]


def test_report_from_bucketed_store_verifies_only_for_its_run_date(
    spark, source, tmp_path
):
    store_dir = tmp_path / "store"
    common_args = f"--output {tmp_path} {CLI_OPTIONS}"
    cli.main(
        f"store-revenue all {source}/user_revenue.parquet --source {source} --output {store_dir} --buckets 1".split()
    )
    cli.main(f"split-buckets 2 --output {store_dir}".split())
    cli.main(
        f"report --source {source} --revenue-store {store_dir} {common_args}".split()
    )
    report_df = spark.read.parquet(f"{tmp_path}/payback_report")
    assert collect_rows(
        report_df.filter("day = 6"), "predicted_cumulative_revenue"
    ) == [(35.625,), (60,)]
    cli.main(f"verify {common_args}".split())
    with pytest.raises(SystemExit, match="6 published rows disagree"):
        cli.main(f"verify {common_args} --run-date 2022-08-11".split())


def test_stream(spark, source, tmp_path):
    spark.read.parquet(f"{source}/user_revenue.parquet").write.parquet(
        f"{tmp_path}/feeds/user_revenue"
    )
    cli.main(
        f"stream revenue-landing --feeds {tmp_path}/feeds --output {tmp_path}".split()
    )
    assert RevenueLanding(spark, f"{tmp_path}/revenue-landing").read().count() == 13
