"""Exact column profiles for validating a copy of a table against the original."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from recoup.functions import alias_exprs
from recoup.functions.amounts import total
from recoup.sources.warehouse import Warehouse


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Return row, null and distinct counts per column, plus the total length in code points for string columns."""
    # Unpivot into one value column per data type, so that a single aggregation covers all columns without casting.
    distinct_types = list(dict.fromkeys(dtype for _, dtype in df.dtypes))
    value_columns = [f"value_{index}" for index in range(len(distinct_types))]
    stack_args = ", ".join(
        ", ".join(
            [
                str(position),
                *(
                    name if dtype == value_type else "NULL"
                    for value_type in distinct_types
                ),
            ]
        )
        for position, (name, dtype) in enumerate(df.dtypes)
    )
    value_counts = (
        df.selectExpr(
            f"stack({len(df.columns)}, {stack_args}) AS (position, {', '.join(value_columns)})"
        )
        .groupBy("position", *value_columns)
        .agg(*alias_exprs(copies="count(*)"))
    )

    def profile_struct(position: int, name: str, dtype: str) -> str:
        value = value_columns[distinct_types.index(dtype)]
        column_filter = f"position = {position}"
        length = (
            total(f"copies * char_length({value})", column_filter)
            if dtype == "string"
            else "bigint(NULL)"
        )
        return f"""struct(
            '{name}' AS column_name,
            {total("copies", column_filter)} AS row_count,
            {total("copies", f"{column_filter} AND {value} IS NULL")} AS null_count,
            count({value}) FILTER (WHERE {column_filter}) AS distinct_count,
            {length} AS total_length)"""

    profiles = ", ".join(
        profile_struct(position, *column) for position, column in enumerate(df.dtypes)
    )
    return value_counts.agg(*alias_exprs(profiles=f"array({profiles})")).selectExpr(
        f"'{table_name}' AS table_name", "inline(profiles)"
    )


def warehouse_profile(tables: Warehouse, table_names: Iterable[str]) -> DataFrame:
    """Return the union of ``column_profile`` results for the given tables."""
    return reduce(
        DataFrame.unionByName,
        (column_profile(tables[name], name) for name in table_names),
    )
