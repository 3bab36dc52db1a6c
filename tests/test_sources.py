from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recoup import Warehouse
from recoup.functions.amounts import MONEY_TYPE
from recoup.quality.profile import column_profile
from recoup.sources.schemas import USER_REVENUE, SchemaError, conform_to_schema
from recoup.sources.snapshots import read_csv, write_csv
from tests.samples import make_df, collect_rows, make_small_dataset, warehouse

# Synthetic edge cases for CSV null handling, quoting and escaping.
NULL_LIKE_VALUES = [None, "", " ", "NULL", "nan", "NA"]
CSV_SPECIAL_VALUES = [
    " a ",
    "it's",
    '"',
    '""',
    '\\"',
    "\\",
    "a,b",
    "a\nb",
    "\r\n",
    "\t",
    "#",
    "é🎯",
]
TEXT_SCHEMA = {"a": "STRING", "b": "STRING"}


def write_csv_folder(tmp_path, *file_contents):
    for index, text in enumerate(file_contents):
        (tmp_path / f"{index}.csv").write_bytes(text.encode())
    return str(tmp_path)


def test_conform_to_schema_lowercases_upcasts_and_reorders_columns(spark):
    input_df = spark.sql(
        "VALUES (1.5, 7, 'x', now(), DATE '2022') t(Revenue, INSTALL_PK, extra, loaded_at, date)"
    )
    assert conform_to_schema(input_df, USER_REVENUE, "t").dtypes == [
        ("install_pk", "bigint"),
        ("date", "date"),
        ("revenue", "decimal(18,4)"),
        ("loaded_at", "timestamp"),
    ]


def test_timestamp_ntz_is_interpreted_as_utc(shuffling_spark):
    ntz_df = shuffling_spark.sql(
        "SELECT TIMESTAMP_NTZ '1970-01-01 00:00:01.000002' AS loaded_at"
    )
    assert collect_rows(
        conform_to_schema(ntz_df, {"loaded_at": "TIMESTAMP"}, "t"),
        "unix_micros(loaded_at)",
    ) == [(1_000_002,)]


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ("1 AS other", "lacks"),
        ("1 AS cost, 2 AS COST", "repeats"),
        ("'1' AS cost", "string"),
        ("0.00001 AS cost", "decimal"),
    ],
)
def test_incompatible_schema_is_rejected(spark, columns, complaint):
    with pytest.raises(SchemaError, match=complaint):
        conform_to_schema(spark.sql(f"SELECT {columns}"), {"cost": MONEY_TYPE}, "t")


def test_warehouse_reads_tables_from_catalog(spark):
    warehouse(spark)["country_tier"].write.saveAsTable("default.country_tier")
    assert collect_rows(Warehouse.from_catalog(spark, "default")["country_tier"]) == [
        ("US", "T1")
    ]


def test_query_parameters_are_bound_not_interpolated(spark):
    tables = warehouse(spark, **make_small_dataset())
    query = "SELECT day FROM {attribution} WHERE c = :campaign AND array_contains(:days, day)"
    assert collect_rows(tables.query(query, campaign="it's", days=[1, 3])) == [(1,)]
    assert (
        collect_rows(tables.query(query, campaign="' OR 'a' = 'a", days=[1, 3])) == []
    )


def test_csv_round_trip_preserves_special_values(spark, tmp_path):
    df = make_df(
        spark, TEXT_SCHEMA, product(NULL_LIKE_VALUES + CSV_SPECIAL_VALUES, repeat=2)
    )
    assert collect_rows(
        read_csv(spark, write_csv(df, str(tmp_path), "s"), TEXT_SCHEMA)
    ) == collect_rows(df)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.none() | st.text(), st.none() | st.text()),
        min_size=20,
        max_size=60,
    )
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, pairs):
    df = make_df(spark, TEXT_SCHEMA, pairs)
    assert collect_rows(
        read_csv(
            spark, write_csv(df, str(tmp_path_factory.mktemp("csv")), "s"), TEXT_SCHEMA
        )
    ) == collect_rows(df)


def test_csv_write_preserves_precision_and_overwrites_existing_data(
    shuffling_spark, tmp_path
):
    schema = {"money": MONEY_TYPE, "ratio": "DOUBLE", "instant": "TIMESTAMP"}
    values = [
        ("-99999999999999.9999", 1 / 3, "2022-04-02T14:30:00.000001"),
        ("0.0001", float("inf"), None),
    ]
    df = make_df(shuffling_spark, schema, values)
    for input_df in (df, df.limit(0)):
        assert collect_rows(
            read_csv(shuffling_spark, write_csv(input_df, str(tmp_path), "s"), schema)
        ) == collect_rows(input_df)


def test_read_csv_accepts_different_header_case_column_order_and_line_endings(
    spark, tmp_path
):
    csv_dir = write_csv_folder(
        tmp_path, '\ufeffNOTE,"B",A\r\nx,"two\r\nlines",\r\ny,"",1\r\n'
    )
    assert collect_rows(read_csv(spark, csv_dir, TEXT_SCHEMA)) == [
        ("1", ""),
        (None, "two\r\nlines"),
    ]


@pytest.mark.parametrize(
    ("files", "complaint"),
    [
        (["A,COST\n2022-01-01,cheap\n"], "FAILED_READ_FILE"),
        (["A,COST\n2022-01-01 or so,1\n"], "FAILED_READ_FILE"),
        (["A,COST\n2022-01-01\n"], "FAILED_READ_FILE"),
        (["A,COST\n,\n", "COST,A\n,\n"], "FAILED_READ_FILE"),
        (["A,COST\n2022-01-01,0.00001\n"], "more than four decimal places"),
        (["A\n2022-01-01\n"], "lacks the columns"),
    ],
    ids=[
        "not a number",
        "not a date",
        "short row",
        "mixed headers",
        "would be rounded",
        "missing column",
    ],
)
def test_read_csv_rejects_malformed_files(spark, tmp_path, files, complaint):
    with pytest.raises(Exception, match=complaint):
        read_csv(
            spark, write_csv_folder(tmp_path, *files), {"a": "DATE", "cost": MONEY_TYPE}
        ).collect()


def test_column_profile(spark):
    df = make_df(
        spark,
        {"label": "STRING", "n": "INT"},
        [("é🎯", 1), ("é🎯", None), ("", 1), (None, 2), ("A", 2)],
    )
    assert collect_rows(column_profile(df, "t")) == [
        ("t", "label", 5, 1, 3, 5),
        ("t", "n", 5, 1, 2, None),
    ]
    assert collect_rows(column_profile(df.limit(0), "t")) == [
        ("t", "label", 0, 0, 0, 0),
        ("t", "n", 0, 0, 0, None),
    ]
