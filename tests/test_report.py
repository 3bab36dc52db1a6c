"""End-to-end tests of the report job and its outputs, on a dataset small enough to verify by hand."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from recoup.operators.scoring import report_rows
from recoup.plans.report import matched_cohorts, payback_report
from recoup.sources.schemas import REPORT, SchemaError
from tests.samples import (
    SMALL_SETTINGS,
    day,
    make_df,
    collect_rows,
    make_small_dataset,
    warehouse,
)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("report")
    return output_dir, payback_report(
        spark, warehouse(spark, **make_small_dataset()), SMALL_SETTINGS, str(output_dir)
    )


def make_report_df(spark, num_rows, run_date=SMALL_SETTINGS.run_date):
    rows = [
        {
            "campaign": f"c{n}" if n else None,
            "cost": 2,
            "day": 6,
            "upload_date": run_date,
        }
        for n in range(num_rows)
    ]
    return make_df(spark, REPORT, rows)


def test_report_values(finished):
    measures = [
        f"round({measure}_cumulative_revenue, 3)"
        for measure in ("actual", "predicted", "target")
    ]
    assert collect_rows(
        finished[1], "campaign", "campaign_type", "network_group", "day", *measures
    ) == [
        ("finance", "nan", None, 1, 10, 10, 25),
        ("finance", "nan", None, 3, 30, 30, 50),
        ("finance", "nan", None, 6, None, 60, 100),
        ("it's", None, "", 1, 16, 16, 22.456),
        ("it's", None, "", 3, None, 22, 30.877),
        ("it's", None, "", 6, None, 35.625, 50),
    ]


def test_names_in_settings_are_not_interpreted_as_sql(spark, finished):
    name_mapping = {"alpha": "o'ne", "gamma": "{two} -- \\", "ios": "`phone`"}
    dataset = make_small_dataset()
    for table in ("installs", "attribution"):
        dataset[table] = [
            {column: name_mapping.get(value, value) for column, value in row.items()}
            for row in dataset[table]
        ]
    settings = replace(
        SMALL_SETTINGS,
        mature_apps=(name_mapping["alpha"],),
        young_app=name_mapping["gamma"],
        platforms=(name_mapping["ios"],),
    )
    report_df = report_rows(
        matched_cohorts(spark, warehouse(spark, **dataset), settings), settings
    )
    assert collect_rows(report_df.drop("app_name", "platform")) == collect_rows(
        finished[1].drop("app_name", "platform")
    )


def test_writes_nothing_on_stale_baseline_or_schema_mismatch(spark, tmp_path):
    tables = warehouse(spark, **make_small_dataset())
    with pytest.raises(ValueError, match="young baseline"):
        payback_report(
            spark, tables, SMALL_SETTINGS.on(day("2024-01-01")), str(tmp_path)
        )
    with pytest.raises(SchemaError, match="network_groups"):
        payback_report(
            spark,
            tables.replacing(network_groups=tables["campaign_type"]),
            SMALL_SETTINGS,
            str(tmp_path),
        )
    assert not any(tmp_path.iterdir())
