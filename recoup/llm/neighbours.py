"""Compare each document's fingerprint with those of its revised version and of the next document.

The two similarity scores help choose a near-duplicate threshold. Texts are shuffled once, into key ranges. Each range
also gets a copy of the document that follows it (flagged ``is_guest``), so every later step stays within a range.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lead, lit, pmod, xxhash64

from recoup.llm.columns import sanitize_text
from recoup.llm.imatch import (
    Lexicon,
    format_fingerprint,
    fingerprint_texts,
    fingerprint_similarity,
)
from recoup.operators.joins import num_shuffle_partitions

# Exploded into rows, the terms of both versions take about 30x the memory of the text, so use more partitions.
SPREAD = 3

RANGES_PER_PARTITION = 32
MAX_RANGES = 1 << 16


def compare_revisions(
    docs: DataFrame,
    lexicon: Lexicon,
    revise: Callable[[Column, Column], Column],
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Fingerprint each full text and its revision, ``revise(text, next_text)``, in descending ``key`` order.

    Returns ``key``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and the similarity scores
    ``near_edited`` and ``near_next``. The last row wraps around to the first. Null texts are treated as empty, and null
    keys sort last. Rows that share a key are ordered by a hash of their text, so duplicate rows are adjacent.
    Other columns are ignored, and empty input produces an empty result.
    """
    texts = docs.select(
        col(key).cast("long").alias("id"), sanitize_text(text).alias("text")
    )
    revised = _with_next_text(texts).withColumn(
        "edited", revise(col("text"), col("next_text"))
    )
    versions = revised.selectExpr(
        *("range", "id", "is_guest", "place * 2 AS place"),
        "posexplode(array(text, edited)) AS (is_edited, text)",
    ).withColumns(
        {
            "place": expr("place + is_edited"),
            "n_chars": expr("bigint(length(text))"),
            "edited_sha256": expr("if(is_edited = 1, sha2(text, 256), NULL)"),
        }
    )
    passthrough_cols = ("id", "is_guest", "n_chars", "edited_sha256")
    fingerprinted = fingerprint_texts(
        versions, lexicon, ("range", "place"), carried=passthrough_cols
    )

    def lead_in_range(column: str, offset: int) -> Column:
        return lead(column, offset).over(Window.partitionBy("range").orderBy("place"))

    lead_cols = {
        "edit": lead_in_range("edited_sha256", 1),
        "edited": lead_in_range("signatures", 1),
        "next": lead_in_range("signatures", 2),
    }
    paired = fingerprinted.withColumns(lead_cols)
    signatures = col("signatures")
    return paired.filter("place % 2 = 0 AND NOT is_guest").select(
        col("id").alias(key),
        "n_chars",
        col("edit").alias("edited_sha256"),
        format_fingerprint(signatures).alias("fingerprint"),
        format_fingerprint(col("edited")).alias("edited_fingerprint"),
        fingerprint_similarity(signatures, col("edited")).alias("near_edited"),
        fingerprint_similarity(signatures, col("next")).alias("near_next"),
    )


def _with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``range``, ``place`` (row number in the range) and ``next_text``, plus boundary rows flagged ``is_guest``."""
    ranked = docs.withColumn("rank", coalesce("id", lit(-(2**63))))
    num_partitions = SPREAD * num_shuffle_partitions(docs)
    bounds = _sample_range_bounds(
        ranked, min(RANGES_PER_PARTITION * num_partitions, MAX_RANGES)
    )
    bounds_sql = (
        f"CAST(array({', '.join(f'{bound}L' for bound in bounds)}) AS array<long>)"
    )
    with_overlap = ranked.withColumn(
        "home", _bisect_left(bounds_sql, len(bounds))
    ).selectExpr(
        "*",
        f"explode(if(rank = get({bounds_sql}, home), array(false, true), array(false))) AS is_guest",
    )
    with_range = with_overlap.selectExpr(
        "id",
        "text",
        "is_guest",
        f"(home + int(is_guest)) % {max(len(bounds), 1)} AS range",
    )
    window = Window.partitionBy("range").orderBy(
        "is_guest", desc("id"), xxhash64("text")
    )
    row_number = F.row_number().over(window).cast("long")
    next_text = lead("text", 1, "").over(window)
    return with_range.repartition(num_partitions, "range").withColumns(
        {"place": row_number, "next_text": next_text}
    )


def _sample_range_bounds(ranked: DataFrame, num_buckets: int) -> list[int]:
    """Return the sorted upper bounds of the ranges: one rank sampled per hash bucket, plus the maximum rank."""
    buckets = ranked.groupBy(pmod(xxhash64("rank"), num_buckets))
    samples = buckets.agg(
        expr("min_by(rank, xxhash64(rank)) AS drawn"), F.max("rank").alias("largest")
    ).collect()
    return (
        sorted({*(row.drawn for row in samples), max(row.largest for row in samples)})
        if samples
        else []
    )


def _bisect_left(array_sql: str, size: int) -> Column:
    """Count the elements of a sorted array that are less than ``rank``, using binary search."""
    strides = ", ".join(str(1 << bit) for bit in reversed(range(size.bit_length() + 1)))
    step_sql = f"(count, stride) -> if(get({array_sql}, count + stride - 1) < rank, count + stride, count)"
    return expr(f"aggregate(array({strides}), 0, {step_sql})")
