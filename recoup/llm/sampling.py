"""Bounded, stratified sampling of labelled texts for training a classifier."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, octet_length, xxhash64

from recoup.operators.ordered import running_totals
from recoup.runtime import materialize

MAX_LABELS = 1000
SAMPLE_RANKS_PER_RANGE = 64


@dataclass(frozen=True)
class SampleLimit:
    """Per-label limits on distinct texts and total bytes. The last text sampled may overrun the byte limit."""

    texts: int
    bytes: int


def digest_and_size_columns(text: Column) -> list[Column]:
    """Return the ``digest`` and ``size`` columns used in place of the full text while selecting the sample."""
    return [xxhash64(text).alias("digest"), octet_length(text).alias("size")]


def sample_texts(
    docs: DataFrame, text: Column, examples: DataFrame, limit: SampleLimit
) -> DataFrame:
    """Sample full texts from ``docs`` as ``label``, ``text`` and ``population`` (the label's distinct text count).

    ``examples`` must have a ``label`` column and the columns from ``digest_and_size_columns``. Texts are deduplicated
    and selected in hash order within each label, so the sample does not depend on partitioning. Null labels and
    empty texts are excluded. More than ``MAX_LABELS`` labels raise ``ValueError``, which bounds the total sample size.
    """
    valid_examples = examples.filter("label IS NOT NULL AND size > 0").select(
        "label", "digest", "size"
    )
    deduplicated = materialize(valid_examples.distinct())
    label_counts = materialize(
        deduplicated.groupBy("label").agg(count("*").alias("population"))
    )
    if label_counts.count() > MAX_LABELS:
        raise ValueError(f"cannot learn more than {MAX_LABELS} labels")

    # A text's hash approximates its rank, so only about twice the limit needs to be sorted exactly.
    max_rank = 2 * limit.texts + 50
    is_oversized = f"size > {limit.bytes}"
    candidates = (
        deduplicated.join(broadcast(label_counts), "label")
        .withColumn("rough_turn", (col("digest") / 2.0**64 + 0.5) * col("population"))
        .filter(f"rough_turn <= {max_rank}")
        .selectExpr(
            "*",
            f"floor(rough_turn / {SAMPLE_RANKS_PER_RANGE}) + if({is_oversized}, {max_rank}, 0) AS order_range",
        )
    )
    ranked = running_totals(
        candidates, ["label"], f"{is_oversized}, digest", turn="1", bytes_so_far="size"
    )
    sampled = ranked.filter(
        f"turn <= {limit.texts} AND bytes_so_far - size < {limit.bytes}"
    )
    texts = docs.select(text.alias("text")).withColumn("digest", xxhash64("text"))
    return (
        texts.join(broadcast(sampled), "digest")
        .select("label", "text", "population")
        .distinct()
    )
