"""Partial pooling: shrink the estimates of small groups towards those of their parent groups."""

from collections.abc import Sequence

from recoup.functions.amounts import safe_divide
from recoup.functions.windows import partition_window


def pooled_ratio(
    dividend: str, divisor: str, levels: Sequence[str], prior_weight: float | str
) -> str:
    """Compute a partially pooled ratio of sums at the finest level of a hierarchy, over a table of group totals.

    ``levels`` lists the grouping columns from coarsest to finest. Each subgroup is smoothed with ``prior_weight``
    extra units of the divisor at its parent's ratio, so an empty group falls back to the parent's ratio.
    """
    top_level_window = partition_window(levels[:1])
    estimate = safe_divide(
        f"sum({dividend}) {top_level_window}", f"sum({divisor}) {top_level_window}"
    )
    for depth in range(2, len(levels) + 1):
        window = partition_window(levels[:depth])
        estimate = safe_divide(
            f"sum({dividend}) {window} + ({prior_weight}) * {estimate}",
            f"sum({divisor}) {window} + ({prior_weight})",
        )
    return estimate
