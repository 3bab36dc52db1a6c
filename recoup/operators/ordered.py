"""Running totals over groups too large for one task.

A window function sorts each group in a single task. This module range-partitions each group by its sort column
instead: each range is summed independently and then offset by the totals of the preceding ranges.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from recoup.functions import alias_exprs
from recoup.functions.windows import ordered_window, cumulative_window, partition_window
from recoup.operators.joins import null_safe_join, num_shuffle_partitions

RANGES_PER_DOUBLING = 256
RANGES_PER_PARTITION = 4
MAX_RANGES = 10_000
SAMPLES_PER_RANGE = 100


def ranges_by_magnitude(rows: DataFrame, order: str) -> DataFrame:
    """Add a log-scale ``order_range`` for a non-negative column spanning orders of magnitude. Triggers no job."""
    range_index = (
        f"floor(log2(greatest(double({order}), 1e-300D)) * {RANGES_PER_DOUBLING})"
    )
    return rows.selectExpr("*", f"{range_index} AS order_range")


def ranges_by_quantile(rows: DataFrame, order: str) -> DataFrame:
    """Add a quantile-based ``order_range`` for a non-null column with any distribution.

    As in Spark's own range partitioning, the bounds come from a sample; they affect load balancing, not results.
    """
    num_ranges = min(RANGES_PER_PARTITION * num_shuffle_partitions(rows), MAX_RANGES)
    sample_df = rows.select(order).sample(
        min(SAMPLES_PER_RANGE * num_ranges / max(rows.count(), 1), 1.0), seed=0
    )
    bounds = sample_df.approxQuantile(
        order, [i / num_ranges for i in range(1, num_ranges)], 0.25 / num_ranges
    )
    splits = [-math.inf, *sorted(set(bounds) or {0.0}), math.inf]
    return Bucketizer(splits=splits, inputCol=order, outputCol="order_range").transform(
        rows
    )


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    per_group: DataFrame | None = None,
    **amounts: str,
) -> DataFrame:
    """For each non-null amount, add its running total as ``<name>`` and its group total as ``<name>_overall``.

    ``rows`` must have an ``order_range`` column that is non-decreasing in ``order``. ``per_group``, with one row per
    key, is inner-joined to the per-range offsets rather than to the rows, where a large group would be a hot key.
    """
    range_keys = (*keys, "order_range")
    preceding_window = ordered_window(
        keys, "order_range", "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    offsets_df = (
        rows.groupBy(*range_keys)
        .agg(
            *alias_exprs(**{name: f"sum({amount})" for name, amount in amounts.items()})
        )
        .selectExpr(
            *range_keys,
            *(
                f"coalesce(sum({name}) {preceding_window}, 0) AS {name}_offset"
                for name in amounts
            ),
            *(
                f"sum({name}) {partition_window(keys)} AS {name}_overall"
                for name in amounts
            ),
        )
    )
    per_group_cols = (
        []
        if per_group is None
        else [column for column in per_group.columns if column not in keys]
    )
    if per_group is not None:
        offsets_df = offsets_df.join(per_group, list(keys))
    return null_safe_join(rows, offsets_df, range_keys).selectExpr(
        *(column for column in rows.columns if column != "order_range"),
        *(
            f"{name}_offset + sum({amount}) {cumulative_window(range_keys, order)} AS {name}"
            for name, amount in amounts.items()
        ),
        *(f"{name}_overall" for name in amounts),
        *per_group_cols,
    )
