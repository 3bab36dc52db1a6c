"""Expressions for curves stored in a single column: an array indexed by day, or a map from checkpoint to value.

Both are accessed as ``column[day]``. With one row per curve, arithmetic across days needs no shuffle or sort.
"""

from collections.abc import Callable, Iterable

from recoup.functions.amounts import safe_divide


def map_by_day(days: Iterable[int], value_fn: Callable[[int], str]) -> str:
    """Build a map from each day to ``value_fn(day)``, which may be an aggregate or window expression."""
    return "map(" + ", ".join(f"{day:d}, {value_fn(day)}" for day in days) + ")"


def value_at_day(value: str, day: int) -> str:
    """Aggregate a group to its ``value`` at ``day``, or null if absent. Duplicate rows for that day fail the job."""
    day_filter = f"FILTER (WHERE day = {day:d})"
    duplicate_error = f"raise_error('several rows claim day {day:d} of one key')"
    return (
        f"IF(count(*) {day_filter} > 1, {duplicate_error}, max({value}) {day_filter})"
    )


def pivot_by_day(value: str, days: Iterable[int]) -> str:
    """Aggregate a group into a map from each day to its ``value_at_day``."""
    return map_by_day(days, lambda day: value_at_day(value, day))


def array_mean(array_expr: str) -> str:
    """Return the mean of an array that contains no nulls, or null if it is empty."""
    return safe_divide(
        f"aggregate({array_expr}, 0D, (so_far, number) -> so_far + number)",
        f"array_size({array_expr})",
    )


def scan_by_day(inputs: str, on_day_0: str, step: str) -> str:
    """Evaluate a recurrence over ``inputs``, starting from ``on_day_0``, as an array of doubles of the same length.

    ``step`` is a SQL expression over ``yesterday`` (the previous result) and ``today`` (the current day's input).
    """
    next_value = (
        f"transform(array(element_at(so_far, -1)), yesterday -> double({step}))"
    )
    remaining_inputs = f"slice({inputs}, 2, array_size({inputs}))"
    return f"aggregate({remaining_inputs}, array(double({on_day_0})), (so_far, today) -> concat(so_far, {next_value}))"
