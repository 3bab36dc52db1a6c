"""Conversions between long (one row per day), packed (one row per curve) and wide (one column per day) formats.

Days are always passed explicitly, so the output schema never depends on the data and no job is needed to infer it.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from recoup.functions import alias_exprs
from recoup.functions.by_day import value_at_day
from recoup.functions.dates import sql_int_list
from recoup.functions.labels import parse_label_day, parse_label_measure


def pack_curves(
    dense_df: DataFrame, keys: Sequence[str], value_col: str = "revenue_cumulative"
) -> DataFrame:
    """Collect each dense curve into one row, with ``value_col`` in a ``curve`` array indexed from day 0."""
    return dense_df.groupBy(*keys).agg(
        *alias_exprs(
            curve=f"sort_array(collect_list(struct(day, {value_col}))).{value_col}"
        )
    )


def unpack_days(
    packed: DataFrame, keys: Sequence[str], days: Sequence[int], **values: str
) -> DataFrame:
    """Explode each row by ``day``, selecting the keys, the day and named expressions such as ``growth[day]``."""
    if days and isinstance(days, range):
        days_array = f"sequence({sql_int_list([days[0], days[-1], days.step])})"
    else:
        days_array = f"CAST(array({sql_int_list(days)}) AS ARRAY<INT>)"
    exploded_df = packed.selectExpr("*", f"explode({days_array}) AS day")
    return exploded_df.selectExpr(
        *keys, "day", *(f"{value} AS {name}" for name, value in values.items())
    )


def day_columns(curve_col: str, days: Sequence[int], label_template: str) -> list[str]:
    """Return expressions that expand a packed column into one column per day, named by ``label_template``."""
    return [f"{curve_col}[{day:d}] AS {label_template.format(day)}" for day in days]


def pivot_days(
    long_df: DataFrame,
    keys: Sequence[str],
    days: Sequence[int],
    value_col: str,
    label_template: str,
) -> DataFrame:
    """Pivot ``value_col`` into one row per key and one column per day. Fails on duplicate rows for a key and day."""
    return long_df.groupBy(*keys).agg(
        *alias_exprs(
            **{label_template.format(day): value_at_day(value_col, day) for day in days}
        )
    )


def stack_days(
    wide_df: DataFrame,
    keys: Sequence[str],
    days: Sequence[int],
    label_templates: Mapping[str, str],
) -> DataFrame:
    """Unpivot per-day columns into one row per key and day, preserving nulls, without a shuffle.

    ``label_templates`` maps each output column to the name template of its per-day input columns.
    """
    stack_args = ", ".join(
        ", ".join(
            [
                f"{day:d}",
                *(template.format(day) for template in label_templates.values()),
            ]
        )
        for day in days
    )
    return wide_df.selectExpr(
        *keys,
        f"stack({len(days)}, {stack_args}) AS (day, {', '.join(label_templates)})",
    )


def melt(wide_df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into one ``label`` and ``value`` row per key and column, preserving nulls."""
    return wide_df.unpivot(list(keys), list(columns), "label", "value")


def parse_day_labels(melted_df: DataFrame) -> DataFrame:
    """Add the ``day`` and ``measure`` parsed from each per-day ``label``."""
    return melted_df.select(
        "*",
        *alias_exprs(
            day=parse_label_day("label"), measure=parse_label_measure("label")
        ),
    )
