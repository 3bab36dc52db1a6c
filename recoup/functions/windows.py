"""Builders for SQL ``OVER`` clauses. Partition keys are required, so a window can never be unpartitioned."""

from collections.abc import Sequence


def partition_window(keys: Sequence[str]) -> str:
    """Return an unordered window partitioned by ``keys``."""
    return f"OVER ({_partition(keys)})"


def ordered_window(keys: Sequence[str], order_by: str = "day", frame: str = "") -> str:
    """Return an ordered window partitioned by ``keys``, for ``lag``, ``lead``, ranking or an explicit ``frame``."""
    return f"OVER ({_partition(keys)} ORDER BY {order_by} {frame})"


def cumulative_window(keys: Sequence[str], order_by: str = "day") -> str:
    """Return a window from the first row of the partition through the current row."""
    return ordered_window(keys, order_by, "ROWS UNBOUNDED PRECEDING")


def trailing_days_window(keys: Sequence[str], date_col: str, days: int) -> str:
    """Return a window over the ``days`` calendar days ending on the current row's date."""
    return ordered_window(
        keys, f"unix_date({date_col})", f"RANGE {days - 1:d} PRECEDING"
    )


def _partition(keys: Sequence[str]) -> str:
    if not keys:
        raise ValueError(
            "a window needs partition keys, or it would run in a single task"
        )
    return f"PARTITION BY {', '.join(keys)}"
