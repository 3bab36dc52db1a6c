"""Near-duplicate detection for embeddings: connected components over the verified pairs of all projection passes.

A window cannot hold all neighbors of a vector in a dense cluster, so links are then counted exactly within each
component, without materializing them. Vectors within half the threshold angle of the component's centroid (its core)
are all linked to each other, by the triangle inequality. Only the remaining vectors (its rim) are compared with the
whole component, tile by tile.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, posexplode

from recoup.functions import alias_exprs
from recoup.llm.balanced import broadcast_if_small, lookup
from recoup.llm.components import connected_components
from recoup.llm.crowded_cells import (
    find_brute_force_edges,
    cell_prefix_bits,
    find_oversized_cell_entries,
    find_rehashed_edges,
)
from recoup.llm.projection_passes import (
    find_window_edges,
    build_pass_entries,
    required_passes,
)
from recoup.llm.vector_codes import unit_vectors
from recoup.runtime import materialize

TILE_ROWS = 2048

# Prevents rounding errors from marking a borderline vector as core; it is compared explicitly instead.
CORE_MARGIN = 1e-9

IS_VALID_VECTOR = "forall(vector, x -> abs(double(x)) < double('inf')) AND exists(vector, x -> x != 0)"
VECTOR_HASH_EXPR = "struct(xxhash64(vector) AS low, xxhash64(1, vector) AS high)"


def find_near_duplicate_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    threshold: float = 0.95,
    window: int = 512,
    recall: float = 0.9999,
    seed: int = 0,
    exact_crowds: bool = False,
) -> DataFrame:
    """Cluster near-duplicate vectors and return ``key``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two rows are linked if their cosine similarity, in double precision, is at least ``threshold``. ``n_links`` counts
    the other directly linked rows, ``component_id`` is the smallest key in the connected component, and ``kept`` is
    true for rows with that key. The number of passes is chosen to find a pair exactly at the threshold with
    probability ``recall``. Dense clusters are rehashed around their own means, which raises their miss rate to about
    the square root of the normal rate. ``exact_crowds`` restores the normal rate by comparing all vectors in oversized
    cells with each other, at quadratic cost.

    Vectors that are null, empty, zero or contain a null or non-finite value have no links, and vectors of different
    lengths are never linked. Identical vectors and duplicate rows are linked to each other. A row with a null key can
    be linked but is never kept. Other columns are ignored, and empty input gives an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and window >= 1):
        raise ValueError(
            "threshold must be in (0, 1], recall in (0, 1) and window positive"
        )
    rows = vectors.select(col(key).alias("id"), col(vector).alias("vector"))
    deduplicated = (
        rows.filter(IS_VALID_VECTOR)
        .groupBy("vector")
        .agg(*alias_exprs(copies="count(*)", first_id="min(id)"))
    )
    nodes = materialize(
        deduplicated.selectExpr(
            "*",
            f"{VECTOR_HASH_EXPR} AS digest",
            "monotonically_increasing_id() AS node",
        )
    )

    prefix_bits = cell_prefix_bits(nodes.count(), window)
    num_passes = required_passes(window << prefix_bits, threshold, window, recall)
    entries = build_pass_entries(nodes, num_passes, seed)
    edges = find_window_edges(entries, nodes, threshold, window)
    oversized_entries = find_oversized_cell_entries(entries, window, prefix_bits)
    if oversized_entries is not None and exact_crowds:
        edges = connected_components(edges)
        edges = edges.union(
            find_brute_force_edges(oversized_entries, nodes, edges, threshold)
        )
    elif oversized_entries is not None:
        edges = edges.union(
            find_rehashed_edges(oversized_entries, nodes, threshold, window, seed)
        )
    components = connected_components(edges)
    roots = broadcast_if_small(
        components.union(components.selectExpr("root AS node", "root").distinct())
    )
    link_counts = _count_links(materialize(nodes.join(roots, "node")), threshold)
    exact_duplicates_only = nodes.filter("copies > 1").join(roots, "node", "anti")
    results = link_counts.union(
        exact_duplicates_only.selectExpr("digest", "copies - 1", "first_id")
    )

    row_digests = rows.selectExpr(
        "id", f"if({IS_VALID_VECTOR}, {VECTOR_HASH_EXPR}, NULL) AS digest"
    )
    component_id = coalesce("component_id", "id")
    return lookup(row_digests, results, "digest", ["id"]).select(
        col("id").alias(key),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("id") == component_id, lit(False)).alias("kept"),
    )


def _count_links(members: DataFrame, threshold: float) -> DataFrame:
    """Return ``digest``, ``n_links`` and ``component_id`` for each distinct vector that has a ``root``."""
    flagged = materialize(_with_core_flag(members, threshold))
    component_stats = flagged.groupBy("root").agg(
        *alias_exprs(
            component_id="min(first_id)",
            core_rows="sum(if(is_core, copies, 0))",
            rim_tiles=f"ceil(count_if(NOT is_core) / {TILE_ROWS})",
            all_tiles=f"ceil(count(*) / {TILE_ROWS})",
        )
    )
    enriched = materialize(lookup(flagged, component_stats, "root", ["node"]))

    def assign_tiles(
        df: DataFrame, is_probe: bool, hashed_side: str, replicated_side: str
    ) -> DataFrame:
        return df.selectExpr(
            *("root", "node", "vector", "copies", "is_core", f"{is_probe} AS is_probe"),
            f"pmod(xxhash64(node), {hashed_side}_tiles) AS {hashed_side}_tile",
            f"explode(sequence(0, {replicated_side}_tiles - 1)) AS {replicated_side}_tile",
        )

    def count_tile_matches(tile: pa.Table) -> pa.Table:
        normalized = unit_vectors(tile["vector"])
        nodes, copies, is_core, is_probe = (
            tile[name].to_numpy() for name in ("node", "copies", "is_core", "is_probe")
        )
        is_match = (normalized[is_probe] @ normalized[~is_probe].T >= threshold) | (
            nodes[is_probe, None] == nodes[~is_probe]
        )
        counts = np.zeros(len(tile), np.int64)
        counts[is_probe] = is_match @ copies[~is_probe]
        counts[~is_probe] = copies[is_probe] @ is_match * is_core[~is_probe]
        return pa.table({"node": nodes, "met": counts})

    probes = assign_tiles(
        enriched.filter("NOT is_core"), True, hashed_side="rim", replicated_side="all"
    )
    targets = assign_tiles(
        enriched.filter("rim_tiles > 0"),
        False,
        hashed_side="all",
        replicated_side="rim",
    )
    tiles = probes.unionByName(targets).groupBy("root", "rim_tile", "all_tile")
    match_counts = (
        tiles.applyInArrow(count_tile_matches, "node long, met long")
        .groupBy("node")
        .agg(F.sum("met").alias("met"))
    )
    return enriched.join(match_counts, "node", "left").selectExpr(
        "digest",
        "if(is_core, core_rows, 0) + coalesce(met, 0) - 1 AS n_links",
        "component_id",
    )


def _with_core_flag(members: DataFrame, threshold: float) -> DataFrame:
    """Add ``is_core``: whether a vector lies within half the threshold angle of its component's centroid."""
    coordinates = members.select(
        "root", posexplode(_l2_normalize("vector")).alias("axis", "x")
    )
    axis_sums = coordinates.groupBy("root", "axis").agg(*alias_exprs(x="sum(x)"))
    centroids = axis_sums.groupBy("root").agg(
        *alias_exprs(centre="sort_array(collect_list(struct(axis, x))).x")
    )
    with_centroid = lookup(
        members,
        centroids.withColumn("centre", _l2_normalize("centre")),
        "root",
        ["node"],
    )
    cosine = expr(
        "aggregate(zip_with(unit, centre, (x, y) -> x * y), 0D, (total, x) -> total + x)"
    )
    is_core = coalesce(
        cosine >= math.cos(math.acos(threshold) / 2) + CORE_MARGIN, lit(False)
    )
    return (
        with_centroid.withColumn("unit", _l2_normalize("vector"))
        .withColumn("is_core", is_core)
        .drop("unit", "centre")
    )


def _l2_normalize(vector: str) -> Column:
    divide_by_norm = f"norm -> transform({vector}, x -> try_divide(x, norm))"
    return expr(
        f"aggregate({vector}, 0D, (norm, x) -> hypot(norm, x), {divide_by_norm})"
    )
