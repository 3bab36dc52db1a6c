"""Small synthetic datasets and helpers for building test inputs."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from recoup import Settings, Warehouse, WeekRange
from recoup.functions.amounts import MONEY_TYPE
from recoup.sources.schemas import SOURCE_TABLES, Schema
from tests.compare import connect

ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    MONEY_TYPE: pa.decimal128(18, 4),
    f"ARRAY<{MONEY_TYPE}>": pa.list_(pa.decimal128(18, 4)),
    "MAP<INT, DOUBLE>": pa.map_(pa.int32(), pa.float64()),
}

TARGETS_SCHEMA = {
    "install_week": "DATE",
    "app_name": "STRING",
    "platform": "STRING",
    "tier": "STRING",
    "growth": "MAP<INT, DOUBLE>",
}


def day(text: str) -> date:
    return date.fromisoformat(text)


def make_arrow_table(schema: Schema, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing keys become null; dates and timestamps may be ISO strings."""

    def cast_value(value, dtype):
        if value is None:
            return None
        if dtype == MONEY_TYPE:
            return Decimal(str(value))
        if dtype == "DATE" and isinstance(value, str):
            return day(value)
        if dtype == "TIMESTAMP" and isinstance(value, str):
            return datetime.fromisoformat(value).replace(tzinfo=UTC)
        return value

    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    columns = {
        c: pa.array([cast_value(r.get(c), dtype) for r in records], ARROW_TYPES[dtype])
        for c, dtype in schema.items()
    }
    return pa.table(columns)


def make_df(
    spark: SparkSession, schema: Schema, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def warehouse(spark: SparkSession, **tables: Iterable[tuple | Mapping]) -> Warehouse:
    tables = {"country_tier": [("US", "T1")], **tables}
    return Warehouse.from_frames(
        spark,
        **{t: make_df(spark, SOURCE_TABLES[t], rows) for t, rows in tables.items()},
    )


def collect_rows(df: DataFrame, *expressions: str) -> list[tuple]:
    """Collect the DataFrame, or the given SQL expressions over it, as sorted tuples with nulls last."""
    rows = (df.selectExpr(*expressions) if expressions else df).collect()
    return sorted(
        map(tuple, rows),
        key=lambda row: [
            (value is None, 0 if value is None else value) for value in row
        ],
    )


def install(key: int, installed: str | None = "2021-08-02", **changes) -> dict:
    defaults = {
        "app_name": "alpha",
        "platform": "ios",
        "country_code": "US",
        "source": "net",
    }
    return {"install_pk": key, "install_date": installed, **defaults, **changes}


def make_revenue_rows(
    install_row: Mapping, revenue_by_age: Mapping[int, float | None]
) -> list[tuple]:
    """Build the revenue rows for an install, each loaded at noon on its revenue date."""
    dates = {
        age: day(install_row["install_date"]) + timedelta(age) for age in revenue_by_age
    }
    return [
        (install_row["install_pk"], dates[age], amount, f"{dates[age]}T12:00")
        for age, amount in revenue_by_age.items()
    ]


def make_attribution_row(installed: str | None, age: int | None, **changes) -> dict:
    defaults = {
        "app": "alpha",
        "platform": "ios",
        "geo": "US",
        "pid": "net",
        "c": "spring",
        "users": 60,
    }
    return {"date": installed, "day": age, **defaults, **changes}


def make_restatement_row(
    restatement_id: int,
    pull_day: int,
    campaign: str | None,
    cost=None,
    withdrawn: bool = False,
) -> dict:
    row = make_attribution_row("2022-08-01", 1, c=campaign, cost=cost)
    return {
        **row,
        "restatement_id": restatement_id,
        "pulled_at": f"2022-09-0{pull_day}T06:00",
        "withdrawn": withdrawn,
    }


# A dataset small enough to verify by hand. Alpha grows 4x from day 1 and 2x from day 3 in the baseline week,
# and 1.5 times as much in the week before. Gamma earns 8, 8, 4, 2 and is then cut off by the run date.
SMALL_SETTINGS = Settings(
    run_date=day("2022-08-10"),
    checkpoints=(1, 3),
    horizon=6,
    decay_start=0,
    mature_baseline=WeekRange(day("2021-08-02"), day("2021-08-03")),
)


def make_small_dataset() -> dict[str, list]:
    baseline = install(1)
    earlier = install(2, "2021-07-26")
    young = install(3, "2022-08-06", app_name="gamma")
    return {
        "installs": [baseline, earlier, young],
        "user_revenue": [
            *make_revenue_rows(baseline, {0: 10, 3: 10, 6: 20, 7: 99}),
            *make_revenue_rows(earlier, {-1: 99, 0: 10, 3: 10, 6: 40}),
            *make_revenue_rows(young, {0: 8, 1: 8, 2: 4, 3: 2, 4: 99}),
        ],
        "attribution": [
            make_attribution_row("2021-08-02", 0),
            make_attribution_row("2021-07-26", 0),
            make_attribution_row("2022-08-06", 0, app="gamma"),
            make_attribution_row("2022-08-02", 1, c="finance", cost=100, rev_ads=10),
            make_attribution_row(
                "2022-08-02", 3, c="finance", cost=100, rev_ads=25, rev_coins=5
            ),
            make_attribution_row(
                "2022-08-01", 1, c="it's", cost=50, rev_store=16, app="gamma"
            ),
        ],
        "country_tier": [("US", "T1")],
        "campaign_type": [("finance", "net", "nan")],
        "network_groups": [("it's", "net", "")],
        "attribution_restatements": [],
    }


def write_dirty_copy(source: str, target: Path) -> None:
    """Copy the tables, injecting extra nulls, duplicate rows, a leap day and one heavily duplicated row."""
    non_nullable_columns = {"loaded_at", "restatement_id", "pulled_at", "withdrawn"}
    extra_rows = {
        "user_revenue": """
            SELECT min(install_pk), DATE '2021-08-20', 0.0001, TIMESTAMPTZ '2021-08-21 23:30:00+00',
                   unnest(range(60000))
            FROM installs WHERE app_name = 'alpha' AND source <> 'Organic' AND install_date = DATE '2021-08-10'""",
        "attribution": """
            SELECT * REPLACE (DATE '2024-02-29' AS date), 0 FROM attribution WHERE date = DATE '2022-08-10'""",
    }
    with connect(source) as connection:
        for table, schema in SOURCE_TABLES.items():
            preserved_columns = non_nullable_columns | (
                {"install_pk"} if table == "installs" else set()
            )
            columns = ", ".join(
                (
                    c
                    if c in preserved_columns
                    else f"if(hash(t, '{c}') % 61 = 0, NULL, t.{c}) AS {c}"
                )
                for c in schema
            )
            copies = "1" if table == "installs" else "if(hash(t) % 19 = 0, 2, 1)"
            query = f"SELECT {columns}, unnest(range({copies})) AS copy FROM {table} t"
            query += f" UNION ALL {extra_rows[table]}" if table in extra_rows else ""
            connection.execute(
                f"COPY (SELECT * EXCLUDE (copy) FROM ({query})) TO '{target}/{table}.parquet'"
            )
