"""Scalar and aggregate expression builders.

Each takes and returns Spark SQL expression strings, so they compose freely and a whole expression is sent to the
JVM in one call. Only column names, numbers and dates are interpolated into the SQL; user-supplied labels are
compared through the Column API.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def alias_exprs(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for ``select``, ``groupBy`` or ``agg``, each aliased to its keyword."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]
