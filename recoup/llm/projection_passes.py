"""Link similar vectors using sorted random-projection passes (Charikar 2002; Ravichandran, Pantel and Hovy 2005).

Each pass sorts all vectors by a 64-bit random-hyperplane LSH key and compares each with the next ``window`` vectors.
Ties are broken by hash, so a large cluster of similar vectors is spread across as many tasks as its size requires.

The passes shuffle one-byte quantized codes instead of full vectors, and their error bounds resolve nearly every pair.
Only vectors in an unresolved pair or at a partition boundary are fetched in full to compute exact cosine similarity.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, size, xxhash64

from recoup.llm.balanced import broadcast_if_small, compact_positions
from recoup.llm.columns import apply_arrow_udf, lengths_to_offsets
from recoup.llm.components import EDGE_SCHEMA, find_component_roots, to_star_edges
from recoup.llm.vector_codes import decode, encode, find_candidate_pairs, unit_vectors
from recoup.runtime import materialize

KEY_BITS = 64
WINDOWS_PER_BLOCK = 8

# One entry per vector per pass.
ENTRY_SCHEMA = "node long, length int, code binary, error float, pass long, key long"

# A candidate is a confirmed edge from node to root or, if root is null, the position of a node to verify exactly.
POSITION_COLUMNS = ["node", "length", "pass", "position"]
CANDIDATE_SCHEMA = "node long, length int, pass long, position long, root long"


def required_passes(
    num_vectors: int, threshold: float, window: int, recall: float
) -> int:
    """Return the passes needed to find a pair at ``threshold`` with ``recall``, assuming uniformly distributed vectors.

    A pair falls in the same window if it agrees on enough leading bits to narrow all vectors down to one window.
    """
    bit_match_prob = 1 - math.acos(threshold) / math.pi
    collision_prob = bit_match_prob ** math.log2(max(num_vectors / window, 1))
    return (
        1
        if collision_prob >= recall
        else math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
    )


def compute_lsh_keys(directions: np.ndarray, seed: list[int]) -> np.ndarray:
    """Return each row's LSH key: one sign bit for each of ``KEY_BITS`` random hyperplanes."""
    planes = np.random.default_rng(seed).standard_normal(
        (directions.shape[1], KEY_BITS)
    )
    return (
        np.packbits(directions @ planes > 0, axis=1).view(">i8")[:, 0].astype(np.int64)
    )


def build_pass_entries(vectors: DataFrame, passes: int, seed: int) -> DataFrame:
    """Return an ``ENTRY_SCHEMA`` row per pass for each ``node`` and ``vector``. Codes and keys are computed once."""
    sketch_fn = partial(_compute_sketches, passes=passes, seed=seed)
    sketch_col = apply_arrow_udf(
        col("vector"), "keys array<long>, code binary, error float", sketch_fn
    )
    sketches = materialize(
        vectors.select("node", size("vector").alias("length"), sketch_col.alias("own"))
    )
    entries = sketches.selectExpr(
        "node", "length", "own.code", "own.error", "posexplode(own.keys) AS (pass, key)"
    )
    return entries.withColumn("pass", col("pass").cast("long"))


def find_window_edges(
    entries: DataFrame, vectors: DataFrame, threshold: float, window: int
) -> DataFrame:
    """Return edges connecting the nodes matched within a window in any pass. ``vectors`` has ``node`` and ``vector``."""
    ordered = entries.orderBy(
        "length", "pass", "key", xxhash64("code", "error", "pass")
    )
    screen_fn = partial(_screen_partition, threshold=threshold, window=window)
    candidates = materialize(
        ordered.withColumn("position", monotonically_increasing_id()).mapInArrow(
            screen_fn, CANDIDATE_SCHEMA
        )
    )

    unresolved, _ = compact_positions(
        candidates.filter("root IS NULL").select(POSITION_COLUMNS)
    )
    verified_edges = _verify_candidates(
        vectors.select("node", "vector").join(broadcast_if_small(unresolved), "node"),
        threshold,
        window,
    )
    return (
        candidates.filter("root IS NOT NULL")
        .select("node", "root")
        .union(verified_edges)
    )


def _compute_sketches(vectors: pa.Array, passes: int, seed: int) -> tuple:
    """Return each vector's per-pass sort keys, quantized code and quantization error."""
    lengths = pc.list_value_length(vectors).to_numpy()
    keys = np.zeros((len(vectors), passes), np.int64)
    codes = np.empty(len(vectors), object)
    errors = np.zeros(len(vectors), np.float32)
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        normalized = unit_vectors(vectors.take(indices))
        group_codes, errors[indices] = encode(normalized)
        codes[indices] = group_codes.to_numpy(zero_copy_only=False)
        for pass_index in range(passes):
            keys[indices, pass_index] = compute_lsh_keys(normalized, [seed, pass_index])
    return (
        pa.ListArray.from_arrays(
            lengths_to_offsets([passes] * len(keys)), keys.ravel()
        ),
        codes,
        errors,
    )


def _screen_partition(
    batches: Iterator[pa.RecordBatch], threshold: float, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield one sorted partition's candidates, including boundary rows, which have neighbours in other partitions."""
    tail = None
    for batch in filter(len, batches):
        if tail is None:
            head_end = batch["position"][0].as_py() + window
        yield _build_candidate_batch(batch.filter(pc.less(batch["position"], head_end)))
        rows = batch if tail is None else pa.concat_batches([tail, batch])
        changes = np.diff(rows["length"].to_numpy()) | np.diff(rows["pass"].to_numpy())
        for start, stop in pairwise([0, *np.flatnonzero(changes) + 1, len(rows)]):
            yield from _screen_run(rows[start:stop], threshold, window)
        tail = rows[-window:]
    if tail is not None:
        yield _build_candidate_batch(
            tail.filter(pc.greater_equal(tail["position"], head_end))
        )


def _screen_run(
    rows: pa.RecordBatch, threshold: float, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield candidates for consecutive rows of one pass. Pairs already connected by confirmed edges skip verification."""
    directions = decode(rows["code"])
    errors = rows["error"].to_numpy().astype(float)
    is_unresolved = np.zeros(len(rows), bool)
    leaves = []
    roots = []
    for start in range(0, len(rows), window):
        span = slice(start, start + 2 * window)
        left, right, is_confirmed = find_candidate_pairs(
            directions[span], errors[span], threshold, window
        )
        component_roots = find_component_roots(
            len(errors[span]), left[is_confirmed], right[is_confirmed]
        )
        is_disconnected = component_roots[left] != component_roots[right]
        is_unresolved[start + left[is_disconnected]] = is_unresolved[
            start + right[is_disconnected]
        ] = True
        leaf_indices = np.flatnonzero(
            component_roots != np.arange(len(component_roots))
        )
        leaves.append(start + leaf_indices)
        roots.append(start + component_roots[leaf_indices])
    yield _build_candidate_batch(
        rows.take(np.concatenate(leaves)), rows["node"].take(np.concatenate(roots))
    )
    yield _build_candidate_batch(rows.filter(is_unresolved))


def _build_candidate_batch(
    rows: pa.RecordBatch, roots: pa.Array | None = None
) -> pa.RecordBatch:
    return rows.select(POSITION_COLUMNS).append_column(
        "root", pa.nulls(len(rows), pa.int64()) if roots is None else roots
    )


def _verify_candidates(
    candidates: DataFrame, threshold: float, window: int
) -> DataFrame:
    """Return edges for pairs at most ``window`` positions apart whose float64 cosine similarity is at least ``threshold``."""

    def compare_neighbours(block: pa.Table) -> pa.Table:
        positions, indices = np.unique(block["position"].to_numpy(), return_index=True)
        normalized = unit_vectors(block["vector"])[indices]
        nodes = block["node"].to_numpy()[indices]
        edges = []
        for start in range(0, len(nodes), window):
            is_similar = (
                normalized[start : start + window]
                @ normalized[start : start + 2 * window].T
                >= threshold
            )
            left, right = np.add(np.nonzero(is_similar), start)
            is_neighbour = (left < right) & (
                positions[right] <= positions[left] + window
            )
            edges.append(
                to_star_edges(nodes[left[is_neighbour]], nodes[right[is_neighbour]])
            )
        return pa.Table.from_batches(edges)

    # Blocks overlap: the first window of each block is also copied to the end of the previous block.
    block_size = WINDOWS_PER_BLOCK * window
    blocks_sql = f"explode(sequence(greatest(position - {window}, 0) div {block_size}, position div {block_size})) AS block"
    return (
        candidates.selectExpr("*", blocks_sql)
        .groupBy("length", "pass", "block")
        .applyInArrow(compare_neighbours, EDGE_SCHEMA)
    )
