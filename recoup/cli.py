"""Command-line interface with one subcommand per job. A failed job exits with a traceback and a non-zero status."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from recoup.catalog import QUERIES, writes_output, summary
from recoup.plans import incremental
from recoup.plans.exchange import database_store, load_exports, report_tables
from recoup.plans.history import backfill
from recoup.plans.loading import ReportStore
from recoup.plans.release import MAX_RELATIVE_CHANGE, release_report
from recoup.plans.report import payback_report, upload_snapshot
from recoup.plans.restatements import RestatedAttribution
from recoup.quality.publication import PublishedReport, count_comparison_outcomes
from recoup.runtime import build_session, materialize
from recoup.settings import DEFAULT_SETTINGS, Settings, WeekRange
from recoup.sources.bucketed import split_buckets
from recoup.sources.database import Database
from recoup.sources.layout import Layout
from recoup.sources.revenue_store import RevenueStore
from recoup.sources.schemas import (
    INSTALLS,
    REVENUE_MEASURES,
    USER_REVENUE,
    conform_to_schema,
)
from recoup.sources.staging import find_stale_folders
from recoup.sources.tables import publish
from recoup.sources.warehouse import Warehouse
from recoup.streaming.attribution import CurrentRestatements, PaybackAlerts
from recoup.streaming.installs import FirstWeekRevenue, ValueMilestones
from recoup.streaming.job import read_feed
from recoup.streaming.revenue import CohortRevenue, LoadMonitor, RevenueLanding

Arguments = argparse.Namespace

NO_SOURCE_MESSAGE = (
    "recoup: this job needs one of --source, --catalog and --from-database"
)

STREAM_JOBS = {
    "cohort-revenue": CohortRevenue,
    "revenue-landing": RevenueLanding,
    "load-monitor": LoadMonitor,
    "first-week-revenue": FirstWeekRevenue,
    "value-milestones": ValueMilestones,
    "restatements": CurrentRestatements,
    "payback-alerts": PaybackAlerts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand named in ``argv``, which defaults to the process's command-line arguments."""
    arguments = build_parser().parse_args(argv)
    if arguments.command == "list":
        print(
            "\n".join(f"{name:32}{summary(query)}" for name, query in QUERIES.items())
        )
        return
    settings = settings_from_args(arguments)
    arguments.run(
        SparkSession.getActiveSession() or build_session(), arguments, settings
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="recoup", description="Cohort revenue forecasts and marketing payback."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(
        name: str, handler: Callable[..., None], reads_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="where the job keeps its tables",
        )
        if reads_warehouse:
            _add_source_args(subparser)
        _add_settings_args(subparser)
        return subparser

    db_write_kwargs = {
        "action": "store_true",
        "help": "load the report into the database at RECOUP_DB_URL",
    }
    db_verify_kwargs = {
        "action": "store_true",
        "help": "the report was loaded into the database at RECOUP_DB_URL",
    }
    report_cmd = add_command("report", _report)
    release_cmd = add_command("release", _run_release)
    query_cmd = add_command("query", _run_query)
    query_cmd.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see 'recoup list'"
    )
    for cmd in (report_cmd, release_cmd, query_cmd):
        cmd.add_argument(
            "--revenue-store",
            metavar="FOLDER",
            help="use the two tables that store-revenue keeps there",
        )
    for cmd in (report_cmd, release_cmd):
        cmd.add_argument(
            "--cohort-revenue",
            metavar="FOLDER",
            help="learn from the sums that merge-revenue or the stream keep there",
        )
        cmd.add_argument("--to-database", **db_write_kwargs)
        _add_layout_args(cmd)
    report_cmd.add_argument(
        "--replace",
        action="store_true",
        help="swap the run date's rows instead of appending",
    )
    release_cmd.add_argument(
        "--allowed-change",
        type=float,
        default=MAX_RELATIVE_CHANGE,
        metavar="SHARE",
        help=f"how far total cost and forecast may move; 'inf' releases any report (default: {MAX_RELATIVE_CHANGE})",
    )
    add_command("settle", _run_settle, reads_warehouse=False).add_argument(
        "--to-database", **db_write_kwargs
    )
    add_command("verify", _run_verify, reads_warehouse=False).add_argument(
        "--to-database", **db_verify_kwargs
    )
    upload_cmd = add_command("upload", _run_upload, reads_warehouse=False)
    upload_cmd.add_argument("snapshot", help="a scored_campaigns CSV folder")
    upload_cmd.add_argument("--to-database", **db_write_kwargs)
    add_command("backfill", _run_backfill).add_argument(
        "dates", nargs="+", type=date.fromisoformat, help="the run dates"
    )
    add_command("load-exports", _run_load_exports, reads_warehouse=False).add_argument(
        "exports", help="one folder per table"
    )
    add_command("merge-restatements", _run_merge_restatements)
    for load_cmd in (
        add_command("merge-revenue", _run_merge_revenue),
        add_command("store-revenue", _run_store_revenue),
    ):
        load_cmd.add_argument(
            "name", help="identifies the load; a name is applied only once"
        )
        load_cmd.add_argument("load", help="Parquet files of new user_revenue rows")
        load_cmd.add_argument(
            "--new-installs",
            metavar="FILES",
            help="Parquet files of all installs since the last load",
        )
    split_cmd = add_command("split-buckets", _run_split_buckets, reads_warehouse=False)
    split_cmd.add_argument(
        "factor", type=int, help="how many buckets each one in OUTPUT/buckets-N becomes"
    )
    stream_cmd = add_command("stream", _run_stream)
    stream_cmd.add_argument("name", choices=STREAM_JOBS)
    stream_cmd.add_argument(
        "--feeds",
        required=True,
        metavar="FOLDER",
        help="files arrive in FOLDER/<table>",
    )
    stream_cmd.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '5 minutes'; else stop when caught up",
    )
    stream_cmd.add_argument("--files-per-batch", type=int, default=1000, metavar="N")
    return parser


def settings_from_args(arguments: Arguments) -> Settings:
    """Build ``Settings`` from the command-line arguments. The run date defaults to today in UTC."""
    cli_values = {
        field.name: getattr(arguments, field.name) for field in fields(Settings)
    }
    overrides = {"run_date": datetime.now(UTC).date()}
    for name, value in cli_values.items():
        if isinstance(value, list):
            overrides[name] = (
                WeekRange(*value)
                if isinstance(getattr(DEFAULT_SETTINGS, name), WeekRange)
                else tuple(value)
            )
        elif value is not None:
            overrides[name] = value
    return Settings(**overrides)


def _add_settings_args(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("settings", "described in recoup.Settings")
    for field in fields(Settings):
        match default := getattr(DEFAULT_SETTINGS, field.name):
            case WeekRange():
                kwargs = {
                    "type": date.fromisoformat,
                    "nargs": 2,
                    "metavar": ("START", "END"),
                }
                default_label = f"{default.start} {default.end}"
            case tuple():
                kwargs = {"type": type(default[0]), "nargs": "+", "metavar": "X"}
                default_label = " ".join(map(str, default))
            case date():
                kwargs = {"type": date.fromisoformat, "metavar": "DATE"}
                default_label = default
            case _:
                kwargs = {"type": type(default), "metavar": "X"}
                default_label = default
        default_label = "today" if field.name == "run_date" else default_label
        group.add_argument(
            f"--{field.name.replace('_', '-')}",
            help=f"default: {default_label}",
            **kwargs,
        )


def _add_source_args(parser: argparse.ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--source", metavar="FOLDER", help="read the tables from FOLDER/<table>.parquet"
    )
    group.add_argument(
        "--catalog", metavar="DATABASE", help="read the tables from Spark's catalog"
    )
    group.add_argument(
        "--from-database",
        action="store_true",
        help="read the tables from RECOUP_DB_URL",
    )


def _add_layout_args(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group(
        "layout", "for a warehouse with its own names and types; see recoup.Layout"
    )
    list_kwargs = {"nargs": "+", "action": "extend", "default": []}
    group.add_argument(
        "--table",
        type=_parse_name_mapping,
        metavar="TABLE=NAME",
        help="what a table is called",
        **list_kwargs,
    )
    group.add_argument(
        "--column",
        type=_parse_name_mapping,
        metavar="TABLE.COLUMN=NAME",
        help="what a column is called",
        **list_kwargs,
    )
    group.add_argument(
        "--convert",
        metavar="TABLE.COLUMN",
        help="accept another type, such as double money",
        **list_kwargs,
    )
    group.add_argument(
        "--revenue-measures",
        nargs="+",
        default=REVENUE_MEASURES,
        metavar="NAME",
        help="what adds up to revenue",
    )


def _parse_name_mapping(text: str) -> tuple[str, str]:
    canonical_name, source_name = text.split("=", 1)
    return canonical_name, source_name


def _load_report_inputs(
    spark: SparkSession, arguments: Arguments, settings: Settings
) -> Warehouse:
    layout = Layout(
        dict(arguments.table),
        dict(arguments.column),
        arguments.revenue_measures,
        arguments.convert,
    )
    if arguments.source:
        return layout.open(
            spark, lambda name: spark.read.parquet(f"{arguments.source}/{name}.parquet")
        )
    if arguments.catalog:
        return layout.open(
            spark, lambda name: spark.table(f"{arguments.catalog}.{name}")
        )
    if arguments.from_database:
        return report_tables(spark, Database.from_environment(), settings, layout)
    raise SystemExit(NO_SOURCE_MESSAGE)


def _open_warehouse(spark: SparkSession, arguments: Arguments) -> Warehouse:
    if arguments.source:
        return Warehouse.open(spark, arguments.source)
    if arguments.catalog:
        return Warehouse.from_catalog(spark, arguments.catalog)
    if arguments.from_database:
        return Database.from_environment().warehouse(spark)
    raise SystemExit(NO_SOURCE_MESSAGE)


def _with_revenue_store(tables: Warehouse, arguments: Arguments) -> Warehouse:
    return (
        RevenueStore(tables.spark, arguments.revenue_store).beside(tables)
        if arguments.revenue_store
        else tables
    )


def _read_incremental_load(
    spark: SparkSession, arguments: Arguments
) -> tuple[DataFrame, DataFrame | None]:
    revenue_df = conform_to_schema(
        spark.read.parquet(arguments.load), USER_REVENUE, arguments.load
    )
    installs_path = arguments.new_installs
    return revenue_df, (
        conform_to_schema(spark.read.parquet(installs_path), INSTALLS, installs_path)
        if installs_path
        else None
    )


def _open_report_store(
    spark: SparkSession, arguments: Arguments, settings: Settings
) -> ReportStore:
    if arguments.to_database:
        return database_store(
            spark, Database.from_environment(), settings, arguments.output
        )
    return ReportStore.in_folder(spark, arguments.output, settings)


def _show_load_audit(store: ReportStore, *run_dates: date) -> None:
    audit_df = store.audit.read()
    audit_df.filter(audit_df.upload_date.isin(*run_dates)).orderBy(
        "upload_date", "attempt", ascending=False
    ).show()


def _read_cohort_revenue(spark: SparkSession, arguments: Arguments) -> DataFrame | None:
    if not arguments.cohort_revenue:
        return None
    table = incremental.cohort_revenue_table(spark, arguments.cohort_revenue)
    if not table.applied():
        raise SystemExit(
            f"recoup: no cohort revenue is stored in {arguments.cohort_revenue}"
        )
    return table.read()


def _report(spark: SparkSession, arguments: Arguments, settings: Settings) -> None:
    """Run the full forecast, publish its snapshots and load the report."""
    tables = _with_revenue_store(
        _load_report_inputs(spark, arguments, settings), arguments
    )
    store = _open_report_store(spark, arguments, settings)
    cohort_revenue_df = _read_cohort_revenue(spark, arguments)
    payback_report(
        spark,
        tables,
        settings,
        arguments.output,
        store,
        arguments.replace,
        cohort_revenue_df,
    )
    _show_load_audit(store, settings.run_date)


def _run_release(spark: SparkSession, arguments: Arguments, settings: Settings) -> None:
    """Run the full forecast and publish it only if its totals are within tolerance of the last release."""
    tables = _with_revenue_store(
        _load_report_inputs(spark, arguments, settings), arguments
    )
    store = _open_report_store(spark, arguments, settings)
    cohort_revenue_df = _read_cohort_revenue(spark, arguments)
    release_log_df = release_report(
        spark, tables, settings, store, arguments.allowed_change, cohort_revenue_df
    )
    release_log_df.orderBy("run", ascending=False).show()


def _run_settle(spark: SparkSession, arguments: Arguments, settings: Settings) -> None:
    """Roll back a load that crashed while publishing, and list stale staging folders."""
    _open_report_store(spark, arguments, settings).settle()
    print("\n".join(find_stale_folders(spark, arguments.output)))


def _run_verify(spark: SparkSession, arguments: Arguments, settings: Settings) -> None:
    """Reconcile the run date's report rows, the five snapshots and the audit table, and fail on any mismatch."""
    comparison_df = materialize(
        PublishedReport.read(
            _open_report_store(spark, arguments, settings), settings
        ).compared()
    )
    count_comparison_outcomes(comparison_df).orderBy("output").show(truncate=False)
    if mismatch_count := (
        mismatches_df := comparison_df.filter("finding != 'agreeing'")
    ).count():
        mismatches_df.show(truncate=200, vertical=True)
        raise SystemExit(f"recoup: {mismatch_count} published rows disagree")


def _run_upload(spark: SparkSession, arguments: Arguments, settings: Settings) -> None:
    """Load the report from a scored snapshot."""
    store = _open_report_store(spark, arguments, settings)
    upload_snapshot(spark, arguments.snapshot, store, settings)
    _show_load_audit(store, settings.run_date)


def _run_backfill(
    spark: SparkSession, arguments: Arguments, settings: Settings
) -> None:
    """Backfill the report for past run dates, using the data as of each date."""
    store = ReportStore.in_folder(spark, arguments.output, settings)
    backfill(_open_warehouse(spark, arguments), arguments.dates, store, settings)
    _show_load_audit(store, *arguments.dates)


def _run_query(spark: SparkSession, arguments: Arguments, settings: Settings) -> None:
    """Run one query and write its result as Parquet to OUTPUT/results/NAME."""
    query = QUERIES[arguments.name]
    output_kwargs = {"output": arguments.output} if writes_output(query) else {}
    result_df = query(
        spark,
        _with_revenue_store(_open_warehouse(spark, arguments), arguments),
        settings,
        **output_kwargs,
    )
    publish(result_df, f"{arguments.output}/results", arguments.name).show()


def _run_load_exports(
    spark: SparkSession, arguments: Arguments, settings: Settings
) -> None:
    """Convert CSV exports of the source tables to typed Parquet tables."""
    load_exports(spark, arguments.exports, arguments.output)


def _run_merge_restatements(
    spark: SparkSession, arguments: Arguments, settings: Settings
) -> None:
    """Merge the provider's restatements into the stored attribution table."""
    tables = _open_warehouse(spark, arguments)
    attribution = RestatedAttribution(spark, arguments.output)
    attribution.start_from(tables["attribution"])
    attribution.merge(tables["attribution_restatements"])


def _run_merge_revenue(
    spark: SparkSession, arguments: Arguments, settings: Settings
) -> None:
    """Merge one incremental revenue load into the cohort and checkpoint revenue tables."""
    revenue_df, new_installs_df = _read_incremental_load(spark, arguments)
    merge_args = (
        arguments.name,
        revenue_df,
        _open_warehouse(spark, arguments),
        settings,
        new_installs_df,
    )
    incremental.merge_cohort_revenue(
        incremental.cohort_revenue_table(spark, arguments.output), *merge_args
    )
    incremental.merge_checkpoint_revenue(
        incremental.checkpoint_revenue_table(spark, arguments.output), *merge_args
    )


def _run_store_revenue(
    spark: SparkSession, arguments: Arguments, settings: Settings
) -> None:
    """Add one incremental load of revenue and installs to the bucketed store, so jobs can join them without a shuffle."""
    store, (revenue_df, installs_df) = RevenueStore(
        spark, arguments.output, settings.buckets
    ), _read_incremental_load(spark, arguments)
    if installs_df is None or not store.loads():
        installs_df = _open_warehouse(spark, arguments)["installs"]
    store.add(arguments.name, revenue_df, installs_df)


def _run_split_buckets(
    spark: SparkSession, arguments: Arguments, settings: Settings
) -> None:
    """Increase a stopped job's bucket count and print the old bucket folder, which is no longer needed."""
    print(split_buckets(spark, arguments.output, arguments.factor))


def _run_stream(spark: SparkSession, arguments: Arguments, settings: Settings) -> None:
    """Run a streaming job on incoming files."""
    tables = Warehouse(spark, lambda table: _open_warehouse(spark, arguments)[table])
    job = STREAM_JOBS[arguments.name](
        spark, f"{arguments.output}/{arguments.name}", tables, settings
    )
    feeds = (
        read_feed(spark, table, f"{arguments.feeds}/{table}", arguments.files_per_batch)
        for table in job.feeds
    )
    job.start(*feeds, every=arguments.every).awaitTermination()
