"""Exact decimal arithmetic for money, and safe division."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

MONEY_TYPE = "DECIMAL(18, 4)"

# Sums of doubles within this tolerance of 0 are treated as floating-point error.
FLOAT_TOLERANCE = 1e-9


def decimal_scale(kind: str, default: int) -> int:
    """Return the scale of a decimal or array-of-decimal type, or ``default`` for any other type."""
    match = re.search(r"decimal\(\d+, ?(\d+)\)", kind, re.IGNORECASE)
    return int(match[1]) if match else default


def money_type_with_scale(scale: int) -> str:
    """Return a decimal type with the range of ``MONEY_TYPE`` and at least ``scale`` decimal places."""
    scale = max(scale, 4)
    return f"DECIMAL({14 + scale}, {scale})"


def infer_money_type(df: DataFrame, column: str) -> str:
    """Return ``MONEY_TYPE``, or a higher-scale type if needed to keep sums of the column exact."""
    return money_type_with_scale(decimal_scale(dict(df.dtypes)[column], 0))


def cast_money(amount: str, kind: str = MONEY_TYPE) -> str:
    """Cast an amount, such as a sum that Spark has widened, to the stored money type."""
    return f"CAST({amount} AS {kind})"


def to_minor_units(amount: str) -> str:
    """Convert a money amount to an integer number of minor units (0.0001)."""
    return f"bigint({amount} * 10000)"


def from_minor_units(units: str) -> str:
    """Convert minor units to a money amount; the inverse of ``to_minor_units``."""
    return cast_money(f"({units}) * 0.0001")


def add_amounts(amounts: Iterable[str]) -> str:
    """Add amounts within a row, treating nulls as 0."""
    return "(" + " + ".join(f"coalesce({amount}, 0)" for amount in amounts) + ")"


def total(amount: str, where: str | None = None) -> str:
    """Sum over a group, optionally filtered by ``where``; 0 if there are no non-null values."""
    return (
        f"coalesce(sum({amount}) FILTER (WHERE {where}), 0)"
        if where
        else f"coalesce(sum({amount}), 0)"
    )


def sum_money(amount: str, where: str | None = None, kind: str = MONEY_TYPE) -> str:
    """Sum with ``total`` and cast the result to the stored money type."""
    return cast_money(total(amount, where), kind)


def positive_or_null(amount: str) -> str:
    """Return the amount if it is positive, otherwise null."""
    return f"IF({amount} > 0, {amount}, NULL)"


def safe_divide(dividend: str, divisor: str) -> str:
    """Divide as doubles; null if either operand is null or the divisor is 0."""
    return f"try_divide(double({dividend}), double({divisor}))"


def clip(amount: str, low: float | str, high: float | str) -> str:
    """Clamp a non-null amount to the range ``[low, high]``."""
    return f"least(greatest({amount}, {low}), {high})"
