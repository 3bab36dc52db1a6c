"""Near-duplicate text detection with SimHash (Charikar 2002), using a grid join on per-segment bit counts.

Each fingerprint is split into segments, and each segment's popcount is one coordinate of its grid cell. Flipping a
bit moves the cell by one step, so the Manhattan distance between two cells never exceeds the Hamming distance between
their fingerprints. Each fingerprint is replicated to the cells within half the maximum distance. Fingerprints that
share a cell form candidate pairs, which are verified by exact Hamming distance. There are no false negatives.

Fingerprints are deduplicated before the join, so any number of exact duplicates becomes a single row.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64
from xxhash import xxh64_intdigest

from recoup.llm.balanced import lookup
from recoup.llm.columns import apply_arrow_udf, scratch_name, sanitize_text
from recoup.llm.components import connected_components
from recoup.runtime import materialize

HASH_SEED = 42
HASH_BATCH_SIZE = 1 << 15


def simhash(text_col: str = "text", shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a long.

    The text is split on ASCII whitespace, with A-Z lowercased. Each shingle of ``shingle_words`` words (or all words,
    if there are fewer) is joined with spaces and hashed with XXH64. A bit is set if it is set in more than half the
    hashes, so ties give 0. A text that is null or has no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def compute_fingerprints(texts: pa.Array) -> tuple:
        return (
            [
                _majority_bits(_shingle_hashes(text, shingle_words))
                for text in texts.cast(pa.binary()).to_pylist()
            ],
        )

    return apply_arrow_udf(
        sanitize_text(text_col), "fingerprint long", compute_fingerprints
    )["fingerprint"]


def near_duplicate_texts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return each row's ID, ``fingerprint`` and ``component_id``, the smallest ID in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and empty texts have
    fingerprint 0 and are matched like any other. Rows with a null ID are also matched, but ``component_id`` is null
    only if every ID in the component is null. Duplicate rows are preserved, other columns are ignored, and empty
    input gives empty output.
    """
    fingerprints = docs.select(
        col(id_col).alias("member"),
        simhash(text_col, shingle_words).alias("fingerprint"),
    )
    clustered = _with_component_min_member(materialize(fingerprints), max_distance)
    return clustered.select(
        col("member").alias(id_col), "fingerprint", col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep exactly one row, unchanged, per ``near_duplicate_texts`` component: the one with the smallest ID.

    Null IDs sort last, and ties between equal IDs are broken by the hash of the text.
    """
    sort_key = struct(
        col(id_col).isNull().alias("lacks_key"),
        col(id_col).alias("key"),
        xxhash64(sanitize_text(text_col)).alias("digest"),
    )
    fingerprints = materialize(
        docs.select(
            sort_key.alias("member"),
            simhash(text_col, shingle_words).alias("fingerprint"),
        )
    )
    member_col = scratch_name("member")
    min_members = (
        _fingerprint_components(fingerprints, max_distance)
        .groupBy("root")
        .agg(F.min("member").alias(member_col))
        .select(member_col)
    )
    return (
        docs.withColumn(member_col, sort_key)
        .dropDuplicates([member_col])
        .join(min_members, member_col, "semi")
        .drop(member_col)
    )


def find_similar_fingerprint_pairs(
    fingerprints: DataFrame, max_distance: int = 2, num_segments: int = 32
) -> DataFrame:
    """Find the pairs ``low`` < ``high`` within Hamming distance ``max_distance`` in a column of distinct fingerprints.

    A pair appears once per shared cell. A higher ``num_segments`` means more replication but fewer false candidates:
    at distance 2, 32 segments replicate each fingerprint to about 49 cells, and two unrelated fingerprints collide
    with a probability of about 1 in 5e10.
    """
    if num_segments not in (2, 4, 8, 16, 32) or max_distance < 0:
        raise ValueError(
            "segments must be a power of two from 2 to 32, and max_distance not negative"
        )
    width = 64 // num_segments
    popcount_exprs = (
        f"shiftleft(bigint(bit_count({_bit_segment_sql('fingerprint', str(shift), width)})), {shift})"
        for shift in range(0, 64, width)
    )
    cells = fingerprints.toDF("fingerprint").selectExpr(
        "fingerprint", f"{' | '.join(popcount_exprs)} AS cell"
    )
    low = _expand_to_neighbour_cells(cells, max_distance // 2, width).toDF(
        "low", "cell"
    )
    high = _expand_to_neighbour_cells(
        cells, max_distance - max_distance // 2, width
    ).toDF("high", "cell")
    # Force a sort-merge join: Spark's size estimates ignore the cell expansion, so it might broadcast one side.
    candidates = low.hint("merge").join(high, "cell")
    return candidates.filter(
        f"low < high AND bit_count(low ^ high) <= {max_distance}"
    ).select("low", "high")


def _fingerprint_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest ``member`` and its component's ``root`` fingerprint."""
    deduplicated = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("member").alias("member"))
    )
    roots = connected_components(
        find_similar_fingerprint_pairs(deduplicated.select("fingerprint"), max_distance)
    )
    with_roots = deduplicated.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return with_roots.withColumn("root", coalesce("root", "fingerprint"))


def _with_component_min_member(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    components = materialize(_fingerprint_components(fingerprints, max_distance))
    min_members = components.groupBy("root").agg(F.min("member").alias("first"))
    by_fingerprint = lookup(components, min_members, "root", ["fingerprint"]).select(
        "fingerprint", "first"
    )
    return lookup(fingerprints, by_fingerprint, "fingerprint", ["member"])


def _expand_to_neighbour_cells(cells: DataFrame, radius: int, width: int) -> DataFrame:
    """Replicate each fingerprint to every cell within Manhattan distance ``radius`` of its own."""
    moves = [
        (0, 0),
        *((shift, delta) for shift in range(0, 64, width) for delta in (-1, 1)),
    ]
    moves_sql = ", ".join(
        f"struct({i}, {shift}, {delta})" for i, (shift, delta) in enumerate(moves)
    )
    count_sql = _bit_segment_sql("cell", "shift", width)
    cells = cells.withColumn("last_move", lit(0))
    for _ in range(radius):
        cells = (
            cells.selectExpr(
                "*", f"inline(array({moves_sql})) AS (move, shift, change)"
            )
            .filter(f"move >= last_move AND {count_sql} + change BETWEEN 0 AND {width}")
            .selectExpr(
                "fingerprint",
                f"cell ^ shiftleft({count_sql} ^ ({count_sql} + change), shift) AS cell",
                "move AS last_move",
            )
        )
    return cells.drop("last_move")


def _bit_segment_sql(value_sql: str, shift_sql: str, width: int) -> str:
    return f"(shiftrightunsigned({value_sql}, {shift_sql}) & {(1 << width) - 1}L)"


def _shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(words[start:] for start in range(min(shingle_words, len(words)))),
        strict=False,
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )


def _majority_bits(hashes: np.ndarray) -> int:
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()
