"""Expressions for labelling rollup subtotal rows."""

from collections.abc import Sequence


def rollup_level(columns: Sequence[str]) -> str:
    """Return the number of rollup columns a row is grouped by: all of them for detail rows, 0 for the grand total."""
    return f"int({len(columns)} - bit_count(grouping_id()))"
