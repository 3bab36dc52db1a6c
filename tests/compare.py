"""Helpers for comparing Spark results with reference SQL and inspecting query plans."""

import contextlib
import io
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from recoup.sources.schemas import SOURCE_TABLES


def connect(directory: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table in ``directory``."""
    connection = duckdb.connect(config={"memory_limit": "4GB", "temp_directory": ""})
    for table in SOURCE_TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{directory}/{table}.parquet')"
        )
    return connection


def run_sql(directory: str | Path, query: str) -> pa.Table:
    with connect(directory) as connection:
        return connection.sql(query).to_arrow_table()


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_same_table(actual: pa.Table, expected: pa.Table, rel: float = 1e-9) -> None:
    """Assert equal schemas and rows, ignoring row order. Floats use relative tolerance ``rel``; other types are exact."""
    actual, expected = _canonicalize(actual), _canonicalize(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=rel,
                atol=1e-12,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(
                        actual_col.to_pylist(), expected_col.to_pylist(), strict=True
                    )
                ]
            )
        if not matches.all():
            row_idx = int(np.argmin(matches))
            raise AssertionError(
                f"{(~matches).sum()} rows differ in {field.name}, first:\n"
                f"  actual   {actual.slice(row_idx, 1).to_pylist()}\n  expected {expected.slice(row_idx, 1).to_pylist()}"
            )


def _canonicalize(table: pa.Table) -> pa.Table:
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    table = table.cast(pa.schema(fields))
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
