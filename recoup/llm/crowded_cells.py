"""Find the similar pairs that the sliding windows of the projection passes miss in oversized cells.

A cell is an LSH bucket: the entries of one pass whose keys share a prefix. The probability that a pair shares a cell
depends only on its angle, not on the data distribution, but a window only covers cells up to its own size. A larger
cell holds a cluster, which hyperplanes through the origin rarely split. It is therefore rehashed with new hyperplanes
through its mean, and its vectors are compared within the same bounded window in each of the new passes.

Brute-force comparison of all vectors in oversized cells is available as an exact option, at quadratic cost.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode

from recoup.functions import alias_exprs
from recoup.llm.balanced import broadcast_if_small, lookup
from recoup.llm.components import EDGE_SCHEMA, to_star_edges
from recoup.llm.projection_passes import (
    ENTRY_SCHEMA,
    KEY_BITS,
    find_window_edges,
    required_passes,
    compute_lsh_keys,
)
from recoup.llm.tasks import Batches, map_arrow_batches
from recoup.llm.vector_codes import decode, unit_vectors
from recoup.runtime import materialize

# Target recall within one rehashed cell for a pair at the threshold. The pair shares cells in many passes, so a miss
# rate of 1 in 10,000 from those passes alone becomes about 1 in 100 overall.
CELL_RECALL = 0.5

# In a cell so dense that most pairs match, the passes only need to connect its few outliers to the cluster.
DENSE_CELL_PASSES = 4

TILE_ROWS = 4096
ROWS_PER_CHUNK = 256
BYTES_PER_CELL = 96


def cell_prefix_bits(count: int, window: int) -> int:
    """Return the key prefix length of a cell. Uniform vectors fill at most half a window, so few cells overflow."""
    return 0 if count <= window else math.ceil(math.log2(2 * count / window))


def find_oversized_cell_entries(
    entries: DataFrame, window: int, prefix_bits: int
) -> DataFrame | None:
    """Return the entries in cells larger than ``window``, with ``cell`` and ``size``, or None if there are none."""
    if not prefix_bits:
        return None
    bucketed = entries.selectExpr(
        "*",
        f"xxhash64(length, pass, shiftright(key, {KEY_BITS - prefix_bits})) AS cell",
    )
    oversized_cells = materialize(
        bucketed.groupBy("cell")
        .agg(*alias_exprs(size="count(*)"))
        .filter(f"size > {window}")
    )
    if not (num_cells := oversized_cells.count()):
        return None
    return (
        lookup(bucketed, oversized_cells, "cell", ["node"], num_cells * BYTES_PER_CELL)
        .filter("size IS NOT NULL")
        .drop("pass", "key")
    )


def rehash_cell_entries(
    cell_entries: DataFrame, threshold: float, window: int, seed: int
) -> DataFrame:
    """Return an ``ENTRY_SCHEMA`` row for each vector in each rehash of its cell. Each rehash is a separate pass."""
    partial_means = map_arrow_batches(
        cell_entries.select("cell", "size", "code"),
        _partial_cell_means,
        "cell long, share array<double>",
    )
    by_axis = partial_means.select(
        "cell", posexplode("share").alias("axis", "x")
    ).groupBy("cell", "axis")
    means = by_axis.agg(*alias_exprs(x="float(sum(x))")).groupBy("cell")
    means = materialize(
        means.agg(*alias_exprs(mean="sort_array(collect_list(struct(axis, x))).x"))
    )
    size_bytes = means.selectExpr(f"sum(4 * size(mean) + {BYTES_PER_CELL})").first()[0]
    rehash = partial(_rehash_cells, threshold=threshold, window=window, seed=seed)
    return map_arrow_batches(
        lookup(cell_entries, means, "cell", ["node"], size_bytes), rehash, ENTRY_SCHEMA
    )


def find_rehashed_edges(
    cell_entries: DataFrame,
    vectors: DataFrame,
    threshold: float,
    window: int,
    seed: int,
) -> DataFrame:
    """Rehash the oversized cells and return edges for the verified pairs in the resulting windows."""
    return find_window_edges(
        rehash_cell_entries(cell_entries, threshold, window, seed),
        vectors,
        threshold,
        window,
    )


def find_brute_force_edges(
    cell_entries: DataFrame, vectors: DataFrame, edges: DataFrame, threshold: float
) -> DataFrame:
    """Return edges for all similar pairs among the vectors in oversized cells, comparing each pair once.

    ``edges`` holds the connected components found so far. Pairs within the largest component are skipped, so the cost
    for a cluster of near duplicates is linear in its size.
    """
    members = vectors.join(cell_entries, "node", "semi").join(
        broadcast_if_small(edges), "node", "left"
    )
    members = materialize(
        members.select(
            "node",
            "vector",
            *alias_exprs(root="coalesce(root, node)", length="size(vector)"),
        )
    )
    component_sizes = members.groupBy("length", "root").agg(
        *alias_exprs(size="count(*)")
    )
    tile_counts = component_sizes.groupBy("length").agg(
        *alias_exprs(
            main_root="max(struct(size, root)).root",
            main_tiles=f"ceil(max(size) / {TILE_ROWS})",
            side_tiles=f"ceil((sum(size) - max(size)) / {TILE_ROWS})",
        )
    )
    tile_expr = "if(root = main_root, side_tiles + pmod(xxhash64(node), main_tiles), pmod(xxhash64(node), side_tiles))"
    partners_expr = "side_tiles + if(root = main_root, 0, main_tiles)"
    tiled = lookup(members, tile_counts, "length", ["node"]).filter("side_tiles > 0")
    return _find_tile_edges(
        tiled.select(
            "length",
            "root",
            "vector",
            *alias_exprs(tile=tile_expr, partners=partners_expr),
        ),
        threshold,
    )


def _group_by_cell(batches: Batches) -> Batches:
    for batch in batches:
        sorted_batch = batch.sort_by("cell")
        _, starts, counts = np.unique(
            sorted_batch["cell"].to_numpy(), return_index=True, return_counts=True
        )
        yield from map(sorted_batch.slice, starts, counts)


def _partial_cell_means(batches: Batches) -> Batches:
    for rows in _group_by_cell(batches):
        partial_mean = (
            decode(rows["code"]).sum(axis=0, dtype=float) / rows["size"][0].as_py()
        )
        yield pa.record_batch({"cell": rows["cell"][:1], "share": [partial_mean]})


def _rehash_cells(
    batches: Batches, threshold: float, window: int, seed: int
) -> Batches:
    for rows in _group_by_cell(batches):
        cell = rows["cell"][0].as_py()
        size = rows["size"][0].as_py()
        mean = rows["mean"][0].values.to_numpy()
        centered = decode(rows["code"]) - mean
        for pass_index in range(
            _required_cell_passes(size, 1 - float(mean @ mean), threshold, window)
        ):
            keys = compute_lsh_keys(centered, [seed, cell % 2**64, pass_index])
            entries = rows.select(["node", "length", "code", "error"])
            yield entries.append_column(
                "pass", pa.repeat(cell ^ pass_index, len(rows))
            ).append_column("key", keys)


def _required_cell_passes(
    size: int, variance: float, threshold: float, window: int
) -> int:
    """Return a cell's pass count. Lower variance widens a similar pair's angle after centering, so it needs more."""
    if variance <= 1 - threshold:
        return DENSE_CELL_PASSES
    return required_passes(size, 1 - (1 - threshold) / variance, window, CELL_RECALL)


def _find_tile_edges(tiled: DataFrame, threshold: float) -> DataFrame:
    """Return edges between the roots of similar vectors.

    Each ``tile`` is compared with the first ``partners`` tiles of the same vector length.
    """

    def compare_tiles(tile_pair: pa.Table) -> pa.Table:
        normalized = unit_vectors(tile_pair["vector"])
        roots, tiles, low, high = (
            tile_pair[name].to_numpy() for name in ("root", "tile", "low", "high")
        )
        probes = np.flatnonzero(tiles == low)
        targets = normalized[tiles == high]
        target_roots = roots[tiles == high]
        edges = []
        for chunk in np.array_split(probes, len(probes) // ROWS_PER_CHUNK + 1):
            probe_idx, target_idx = np.divmod(
                np.flatnonzero(normalized[chunk] @ targets.T >= threshold), len(targets)
            )
            edges.append(
                to_star_edges(roots[chunk[probe_idx]], target_roots[target_idx])
            )
        return pa.Table.from_batches(edges)

    tile_pairs = tiled.withColumn(
        "partner", expr("explode(sequence(0, partners - 1))")
    ).selectExpr(
        "length",
        "root",
        "vector",
        "tile",
        "least(tile, partner) AS low",
        "greatest(tile, partner) AS high",
    )
    return tile_pairs.groupBy("length", "low", "high").applyInArrow(
        compare_tiles, EDGE_SCHEMA
    )
