"""Tests for running the report on a warehouse with custom table names, column names, measures and types."""

from decimal import Decimal

import pytest

from recoup import cli
from recoup.plans.report import payback_report
from recoup.sources.schemas import SchemaError
from tests.samples import collect_rows, make_small_dataset, warehouse
from tests.test_cli import CLI_OPTIONS

NAME_MAPPING_OPTIONS = """--table user_revenue=earnings --column user_revenue.revenue=Amount attribution.c=label
    --revenue-measures ads other"""
CONVERSION_OPTIONS = "--convert user_revenue.revenue attribution.cost attribution.other"


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Write the small dataset with a custom schema and return its directory.

    User revenue is scaled to millionths and includes NaNs. Each attribution row has an extra 0.000001 of revenue.
    """
    source_dir = tmp_path_factory.mktemp("own")
    tables = warehouse(spark, **make_small_dataset())
    amount_expr = (
        "explode(array(double(revenue) / 1e6 + 1e-8, double('nan'))) AS AMOUNT"
    )
    custom_tables = {
        **{
            name: tables[name]
            for name in ("installs", "country_tier", "campaign_type", "network_groups")
        },
        "earnings": tables["user_revenue"].selectExpr(
            "install_pk", "date", amount_expr
        ),
        "attribution": tables["attribution"].selectExpr(
            *(
                "date",
                "app",
                "platform",
                "geo",
                "pid",
                "c AS label",
                "day",
                "users",
                "rev_ads AS ads",
            ),
            "CAST(cost AS DECIMAL(20, 6)) AS cost",
            "coalesce(rev_store, rev_coins, 0) + 0.000001 AS other",
        ),
    }
    for name, df in custom_tables.items():
        df.coalesce(1).write.parquet(f"{source_dir}/{name}.parquet")
    return source_dir


def report(source_dir, output_dir, options):
    cli.main(
        f"report --source {source_dir} --output {output_dir} {CLI_OPTIONS} {options}".split()
    )


def test_high_precision_amounts_are_not_rounded_early(spark, source, tmp_path):
    report(source, tmp_path, f"{NAME_MAPPING_OPTIONS} {CONVERSION_OPTIONS}")
    report_df = spark.read.parquet(f"{tmp_path}/payback_report").filter("day = 6")
    assert dict(report_df.dtypes)["cost"] == "decimal(18,4)"
    assert collect_rows(
        report_df, "campaign", "cost", "predicted_cumulative_revenue"
    ) == [
        ("finance", Decimal(100), pytest.approx(30.000001 * 2, rel=1e-12)),
        ("it's", Decimal(50), pytest.approx(16.000001 * 35.625 / 16, rel=1e-12)),
    ]


@pytest.mark.parametrize(
    ("options", "error", "message"),
    [
        (NAME_MAPPING_OPTIONS, SchemaError, "earnings.amount is double"),
        (
            f"{NAME_MAPPING_OPTIONS} --convert user_revenue.revenue",
            SchemaError,
            r"attribution.cost is decimal\(20,6\)",
        ),
        (
            f"{NAME_MAPPING_OPTIONS} {CONVERSION_OPTIONS} --column installs.source=network",
            SchemaError,
            "installs lacks .*network",
        ),
        (
            f"{NAME_MAPPING_OPTIONS} {CONVERSION_OPTIONS} --table country_tier=markets",
            Exception,
            "markets",
        ),
    ],
)
def test_error_identifies_missing_or_unconverted_input(
    spark, source, tmp_path, options, error, message
):
    with pytest.raises(error, match=message):
        report(source, tmp_path, options)
    assert not any(tmp_path.iterdir())
