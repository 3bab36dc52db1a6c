"""Date expressions for cohorts. Weeks start on Monday, and results are independent of the session time zone."""

from collections.abc import Iterable, Sequence
from datetime import date

from recoup.settings import WeekRange

SECONDS_PER_DAY = 86_400

# The longest block of dates that fits in a 64-bit bitmap, at one bit per date.
MAX_BLOCK_DAYS = 64


def date_literal(day: date) -> str:
    """Format a date as a SQL literal, which allows predicate pushdown."""
    return f"DATE '{day.isoformat()}'"


def sql_int_list(values: Iterable[int]) -> str:
    """Format integers as a comma-separated list for ``IN (...)`` or ``array(...)``."""
    return ", ".join(f"{value:d}" for value in values)


def week_start(day: str) -> str:
    """Return the Monday on or before a date."""
    return f"trunc({day}, 'week')"


def is_week_in(week_range: WeekRange, week_col: str = "install_week") -> str:
    """Check whether a week's Monday is within the range, excluding the end date."""
    return f"({week_col} >= {date_literal(week_range.start)} AND {week_col} < {date_literal(week_range.end)})"


def month_start(day: str) -> str:
    """Return the first day of a date's month."""
    return f"trunc({day}, 'month')"


def utc_date(timestamp: str) -> str:
    """Return the UTC calendar date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"


def cohort_age(as_of_date: str = "date", install_date: str = "install_date") -> str:
    """Return the number of days from the install to ``as_of_date``; negative for a date before the install."""
    return f"datediff({as_of_date}, {install_date})"


def last_observed_day(run_date: date, install_date: str = "install_date") -> str:
    """Return the cohort's age on the last complete day before the run date."""
    return f"({cohort_age(date_literal(run_date), install_date)} - 1)"


def is_observed(
    day: int | str, run_date: date, install_date: str = "install_date"
) -> str:
    """Check whether cohort day ``day`` ended before the run date."""
    return f"({day} <= {last_observed_day(run_date, install_date)})"


def align_year(day: str, year: int) -> str:
    """Shift a date to the same month and day in ``year``; 29 February becomes the 28th in non-leap years."""
    return f"add_months({day}, 12 * ({year:d} - year({day})))"


def seasonal_week_start(day: str, year: int) -> str:
    """Return the start of the seasonally equivalent week in ``year``. The date is shifted first, then truncated."""
    return week_start(align_year(day, year))


def next_checkpoint(day: str, checkpoints: Sequence[int]) -> str:
    """Return the first of the ascending checkpoints at or after ``day``; null if there is none or ``day`` is negative."""
    when_clauses = " ".join(
        f"WHEN {day} <= {checkpoint:d} THEN {checkpoint:d}"
        for checkpoint in checkpoints
    )
    return f"CASE WHEN {day} < 0 THEN NULL {when_clauses} END"


def date_block_index(day: str, block_days: int) -> str:
    """Return the index of the block of ``block_days`` consecutive dates that contains a date."""
    return f"floor(unix_date({day}) / {block_days:d})"


def count_distinct_dates_in_block(day: str, where: str = "true") -> str:
    """Count the distinct dates in a group whose rows share one ``date_block_index``.

    Uses a bitmap with one bit per date, so unlike ``count(DISTINCT ...)`` this shuffles one row per block.
    """
    bit_mask = f"shiftleft(1L, pmod(unix_date({day}), {MAX_BLOCK_DAYS}))"
    return f"coalesce(bit_count(bit_or({bit_mask}) FILTER (WHERE {where})), 0)"
