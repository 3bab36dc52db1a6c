"""Skew-resistant lookup joins and row numbering."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    explode,
    expr,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from recoup.llm.columns import scratch_name
from recoup.operators.joins import num_shuffle_partitions
from recoup.runtime import materialize

BROADCAST_BYTES = 64 << 20
SALTS_PER_PARTITION = 8
MAX_COPIES_PER_CHUNK = 1 << 16

# ``monotonically_increasing_id`` stores the row index in this many low bits, and the partition id above them.
ROW_BITS = 33


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the size of ``df``, estimated from its row count, is within ``BROADCAST_BYTES``.

    The estimate assumes that all columns are numeric. Broadcasting avoids shuffling the wide rows on the other side
    of the join. Above the threshold the join shuffles as usual.
    """
    return (
        broadcast(df)
        if df.count() * 8 * (len(df.columns) + 2) <= BROADCAST_BYTES
        else df
    )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    table_bytes: int | None = None,
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, which must have one row per ``key``.

    ``lookup_df`` is broadcast if its measured size, ``table_bytes``, is within ``BROADCAST_BYTES``. Otherwise the join
    key is salted with a hash of ``salt_cols``, and each lookup row is replicated only for the salts that occur: once
    for a rare key, to every partition for a hot key. The salted join reads ``key`` and ``salt_cols`` of ``df`` twice.
    """
    if table_bytes is not None and table_bytes <= BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), key, "left")
    salt = scratch_name("salt")
    salted_df = df.withColumn(
        salt,
        pmod(xxhash64(*salt_cols), SALTS_PER_PARTITION * num_shuffle_partitions(df)),
    )
    salts_by_key = salted_df.groupBy(key).agg(collect_set(salt).alias(salt))
    salted_lookup_df = salts_by_key.join(lookup_df, key).withColumn(salt, explode(salt))
    return salted_df.join(salted_lookup_df, [key, salt], "left").drop(salt)


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column.

    Counts must be positive. Rows are exploded in chunks to avoid building large arrays.
    """
    offset = scratch_name("done")
    copy_index = scratch_name("copy")
    chunks = df.withColumn(
        offset, expr(f"explode(sequence(0, `{count_col}` - 1, {MAX_COPIES_PER_CHUNK}))")
    )
    replicated = chunks.withColumn(
        copy_index,
        expr(
            f"explode(sequence(1, least(`{count_col}` - {offset}, {MAX_COPIES_PER_CHUNK})))"
        ),
    )
    return replicated.drop(count_col, offset, copy_index)


def with_global_position(
    df: DataFrame, *order_by: Column | str
) -> tuple[DataFrame, int]:
    """Add a zero-based row number, ``position``, in ``order_by`` order, and return the result with its row count.

    Each range partition is sorted and numbered by its own task; only the partition sizes are collected.
    """
    return compact_positions(
        materialize(
            df.orderBy(*order_by).withColumn("position", monotonically_increasing_id())
        )
    )


def compact_positions(sorted_df: DataFrame) -> tuple[DataFrame, int]:
    """Convert a materialized ``position`` from ``monotonically_increasing_id`` to a global row number.

    Also returns the number of positions originally assigned. Rows may have been filtered out since then, as long as
    the last row of each partition remains.
    """
    partition_id = f"int(shiftright(position, {ROW_BITS}))"
    row_index = f"position % {1 << ROW_BITS}L"
    sizes = dict(
        sorted_df.groupBy(expr(partition_id))
        .agg(expr(f"max({row_index}) + 1"))
        .collect()
    )
    offsets = list(
        accumulate(
            (sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)), initial=0
        )
    )
    position = f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}] + {row_index}"
    return sorted_df.withColumn("position", expr(position)), offsets[-1]
