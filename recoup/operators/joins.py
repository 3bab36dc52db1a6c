"""Join helpers for null, duplicate or skewed join keys. Tables are only broadcast when their size is known."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from recoup.functions import alias_exprs
from recoup.functions.bits import bitmap_bit_mask, bitmap_word_index
from recoup.runtime import materialize

# A narrow table of labels or growth targets is always broadcast if it is within either of these limits.
FEW_BYTES = 256 * 1024
FEW_ROWS = 50_000

# Maximum number of integer keys to broadcast. A single column of this many keys stays under 100 MB.
FEW_KEYS = 2_000_000

# Row count above which an extra pass over a table is worthwhile if it avoids a shuffle.
MANY_ROWS = 2_000_000

# Number of narrow rows that fit in a task's hash table of about 100 MB.
ROWS_PER_TASK = 800_000

# Maximum number of 64-bit words in a prefilter bitmap, regardless of the number of keys.
SIEVE_WORDS = 2_000_000

# Maximum number of key ranges pushed down to the scan for a small key set.
MAX_SCAN_RANGES = 32

# Fraction of rows sampled to detect hot keys. The estimate only affects load balancing; no rows are dropped.
SAMPLE_FRACTION = 0.01
MIN_SAMPLE_COUNT = 10

# Approximate upper bound on the number of files sampled, regardless of table size.
PROBE_FILES = 4096

# Caps the number of hot keys at 1,000. Spark's adaptive skew join handles any remaining skew.
MIN_HOT_SHARE = 0.001

# Salt buckets are this many times smaller than a partition, so that hash partitioning distributes them evenly.
SALT_BUCKETS_PER_PARTITION = 16


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and ignores filters. Triggers no job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are switched off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def num_shuffle_partitions(df: DataFrame) -> int:
    """Return the configured initial number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def has_many_rows(df: DataFrame) -> bool:
    """Return whether ``df`` has more than ``MANY_ROWS`` rows. Skips the count if the size estimate is small."""
    return estimated_bytes(df) > FEW_BYTES and df.count() > MANY_ROWS


def min_tasks_for_rows(row_count: int) -> int:
    """Return the minimum number of tasks needed to hold ``row_count`` narrow rows in memory."""
    return math.ceil(row_count / ROWS_PER_TASK)


def hash_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, tasks: int
) -> DataFrame:
    """Shuffle hash join to a smaller lookup in at least ``tasks`` partitions. Facts are not sorted, so never spill."""
    if tasks > num_shuffle_partitions(fact_df):
        fact_df = fact_df.repartition(tasks, *keys)
        lookup_df = lookup_df.repartition(tasks, *keys)
    return fact_df.join(lookup_df.hint("shuffle_hash"), list(keys), how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if it is confirmed to be small; otherwise return it unchanged.

    Spark cannot estimate the size of a database table or checkpoint, and would shuffle the other side on a
    low-cardinality key.
    """
    is_small = estimated_bytes(df) <= FEW_BYTES or df.count() <= FEW_ROWS
    return broadcast(df) if is_small else df


class KeySet(NamedTuple):
    """A single column of distinct ``values`` and a pushdown ``condition`` that all of them satisfy."""

    values: DataFrame
    condition: str
    is_few: bool


def build_key_set(keys: DataFrame) -> KeySet:
    """Deduplicate, materialize and count a single integer key column for use with ``filter_by_keys``."""
    [key_col], distinct_df = keys.columns, materialize(keys.dropna().distinct())
    if distinct_df.count() > FEW_KEYS:
        return KeySet(distinct_df, "true", is_few=False)
    ranges = _covering_key_ranges(distinct_df.toArrow()[key_col].to_numpy())
    return KeySet(broadcast(distinct_df), in_ranges_sql(key_col, ranges), is_few=True)


def filter_by_keys(df: DataFrame, keys: KeySet | None) -> DataFrame:
    """Return the rows whose key is in ``keys``, or all rows if ``keys`` is None.

    Up to ``FEW_KEYS`` keys, no shuffle is needed, and files sorted by the key are only read within the key ranges.
    """
    if keys is None:
        return df
    return (
        df.filter(keys.condition)
        .join(keys.values, keys.values.columns, "semi")
        .selectExpr(*df.columns)
    )


def build_key_prefilter(keys: DataFrame, key_expr: str) -> tuple[DataFrame, Column]:
    """Build a bounded-size broadcast bitmap and a condition for a semi or anti join on the integer ``key_expr``.

    Like a Bloom filter, it allows false positives but no false negatives, so it must be followed by an exact join.
    """
    word_index = f"pmod({bitmap_word_index(key_expr)}, {SIEVE_WORDS:d})"
    bitmap_df = materialize(
        keys.groupBy(*alias_exprs(_word=word_index)).agg(
            *alias_exprs(_bits=f"bit_or({bitmap_bit_mask(key_expr)})")
        )
    )
    return broadcast(bitmap_df), expr(
        f"_word = {word_index} AND (_bits & {bitmap_bit_mask(key_expr)}) != 0"
    )


def in_ranges_sql(key_col: str, ranges: Sequence[tuple[int, int]]) -> str:
    """Return a SQL predicate, eligible for pushdown, that checks if ``key_col`` is in any of the inclusive ranges."""
    return (
        " OR ".join(f"`{key_col}` BETWEEN {low:d} AND {high:d}" for low, high in ranges)
        or "false"
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal. Only the left side's key columns are returned."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def null_safe_anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``df`` to ``keys`` on all columns of ``keys``, treating nulls as equal. Handles skewed keys.

    The key columns must have the same types on both sides. If both sides are large, only the candidate matches from
    ``build_key_prefilter`` are shuffled, and they are materialized so that reusing the result does not shuffle again.
    """
    key_cols = keys.columns
    if min(estimated_bytes(df), estimated_bytes(keys)) <= max(
        broadcast_limit(df.sparkSession), 0
    ):
        return null_safe_join(df, keys, key_cols, "anti")
    prefilter = build_key_prefilter(
        keys, key_hash := f"xxhash64({', '.join(key_cols)})"
    )
    salted_df, replicated_df, salt_cols = salt_hot_keys(
        df, keys.distinct(), key_hash, *df.columns
    )
    false_positives_df = null_safe_join(
        salted_df.join(*prefilter, "semi"),
        replicated_df,
        [*key_cols, *salt_cols],
        "anti",
    ).drop(*salt_cols)
    return df.join(*prefilter, "anti").unionByName(materialize(false_positives_df))


def salt_hot_keys(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key_expr: str,
    *hash_cols: str,
    tasks: int = 0,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of a join on the integer ``key_expr``. Return both sides and any salt column to join on."""
    if not (buckets_by_key := estimate_salt_buckets(fact_df, key_expr, tasks)):
        return fact_df, lookup_df, []
    num_buckets = _salt_bucket_count(expr(key_expr), buckets_by_key)
    # Hashing the partition ID spreads even exact duplicates and, unlike a random salt, is stable across task retries.
    salted_df = fact_df.withColumn(
        "_salt", pmod(F.hash(*hash_cols, spark_partition_id()), num_buckets)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df, replicated_df, ["_salt"]


def preaggregate_hot_keys(
    df: DataFrame,
    key_expr: str,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    tasks: int = 0,
) -> DataFrame:
    """Pre-aggregate hot-key rows with ``aggregate_fn``, so the result can be shuffled by ``key_expr`` without skew."""
    if not (buckets_by_key := estimate_salt_buckets(df, key_expr, tasks)):
        return df
    is_hot = _salt_bucket_count(expr(key_expr), buckets_by_key) > 1
    return df.filter(~is_hot).unionByName(aggregate_fn(df.filter(is_hot)))


def estimate_salt_buckets(
    fact_df: DataFrame, key_expr: str, tasks: int = 0
) -> dict[int | None, int]:
    """Estimate the salt bucket count for each key, including null, that would fill at least half a partition."""
    num_partitions = max(num_shuffle_partitions(fact_df), tasks)
    sample_df = _sample_keys_by_file(fact_df, key_expr).sample(SAMPLE_FRACTION, seed=0)
    key_counts_df = sample_df.groupBy("key").agg(
        F.count("*").alias("count"), F.sum("weight").alias("weight")
    )
    # Reference both aggregates so the subquery reuses the shuffle; a column-pruned plan would rescan the files.
    total_weight = key_counts_df.selectExpr(
        "sum(weight) FILTER (WHERE count > 0)"
    ).scalar()
    shares_df = key_counts_df.withColumn("share", col("weight") / total_weight)
    hot_keys_df = shares_df.filter(
        f"share >= {max(0.5 / num_partitions, MIN_HOT_SHARE)}D AND count >= {MIN_SAMPLE_COUNT}"
    )
    return {
        row.key: math.ceil(row.share * num_partitions * SALT_BUCKETS_PER_PARTITION)
        for row in hot_keys_df.collect()
    }


def _sample_keys_by_file(fact_df: DataFrame, key_expr: str) -> DataFrame:
    """Return the ``key`` and sampling ``weight`` of each row in a sample of about ``PROBE_FILES`` files.

    Files are sampled with probability proportional to size, so a file inflated by a hot key is not missed. Unsampled
    files are never opened. If the input is not read directly from a single file-based table, all rows are returned.
    """
    plan = fact_df._jdf.queryExecution().analyzed()
    if (
        plan.collectLeaves().size() > 1
        or plan.getMetadataAttributeByNameOpt("_metadata").isEmpty()
    ):
        return fact_df.selectExpr(f"{key_expr} AS key", "1D AS weight")
    stride_bytes = max(
        plan.collectLeaves().head().stats().sizeInBytes() // PROBE_FILES, 1
    )
    file_metadata = fact_df.metadataColumn("_metadata")
    keys_df = fact_df.select(
        expr(key_expr).alias("key"),
        file_metadata["file_path"].alias("path"),
        file_metadata["file_size"].alias("size"),
    )
    sample_df = keys_df.filter(f"pmod(xxhash64(path), {stride_bytes}L) < size")
    return sample_df.selectExpr(
        "key", f"greatest({stride_bytes}L / size, 1D) AS weight"
    )


def _covering_key_ranges(keys: np.ndarray) -> list[tuple[int, int]]:
    """Return at most ``MAX_SCAN_RANGES`` ranges that cover all keys, split at the widest gaps."""
    keys = np.sort(keys).astype(np.int64)
    gaps = np.diff(keys).view(np.uint64)
    widest_gap_indices = np.argsort(gaps)[::-1][: MAX_SCAN_RANGES - 1]
    segments = np.split(
        keys, np.sort(widest_gap_indices[gaps[widest_gap_indices] > 1]) + 1
    )
    return [
        (segment[0].item(), segment[-1].item()) for segment in segments if len(segment)
    ]


def _salt_bucket_count(key: Column, buckets_by_key: dict[int | None, int]) -> Column:
    num_buckets = when(key.isNull(), buckets_by_key.get(None, 1))
    if non_null_buckets := {
        value: count for value, count in buckets_by_key.items() if value is not None
    }:
        bucket_map = map_from_arrays(
            lit(list(non_null_buckets)).cast("array<bigint>"),
            lit(list(non_null_buckets.values())),
        )
        num_buckets = num_buckets.when(
            key.isin(list(non_null_buckets)), bucket_map[key]
        )
    return num_buckets.otherwise(1)
