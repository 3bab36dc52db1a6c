"""Distributed connected components for graphs that do not fit in a single task.

Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
Neither step adds edges, and long chains shrink geometrically. Between rounds each task also contracts its partition's
edges locally, so shallow near-duplicate graphs usually converge in one or two rounds.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoup.llm.balanced import lookup
from recoup.llm.columns import release_memory, add_package_to_worker_path
from recoup.runtime import materialize

EDGE_SCHEMA = "node long, root long"
MAX_BUFFERED_EDGES = 1 << 20


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column integer edge list to its ``root``, the smallest node in its component.

    Roots themselves have no output row. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    add_package_to_worker_path(input_edges.sparkSession)
    edges = _contract_edges(input_edges)
    while not _is_star_forest(edges):
        edges = _contract_edges(_small_star(_large_star(edges)))
    return edges.distinct()


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return edges with the same components as the input, each from a node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = nodes[
        find_component_roots(len(nodes), endpoints[: len(src)], endpoints[len(src) :])
    ]
    is_leaf = roots != nodes
    return pa.record_batch({"node": nodes[is_leaf], "root": roots[is_leaf]})


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """For each node in ``range(num_nodes)``, return the smallest node connected to it by the given edges."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _contract_edges(edges: DataFrame) -> DataFrame:
    oriented = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("bigint(greatest(a, b))", "bigint(least(a, b))")
    )
    return materialize(
        oriented.distinct().mapInArrow(_contract_partition_edges, EDGE_SCHEMA)
    )


def _contract_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = iter(batches)
    for first in batches:
        buffered = [first]
        while (
            sum(map(len, buffered)) < MAX_BUFFERED_EDGES
            and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
        yield to_star_edges(
            *(column.to_numpy() for column in pa.Table.from_batches(buffered).columns)
        )
    release_memory()


def _min_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root")).toDF(key, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it has a smaller one."""
    joined = lookup(edges, _min_neighbours(edges, "root"), "root", ["node"])
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = lookup(edges, _min_neighbours(edges, "node"), "node", ["root"])
    return joined.selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node maps to exactly one root, treating each root as mapped to itself."""
    assignments = edges.union(edges.selectExpr("root AS node", "root"))
    conflict_flags = assignments.groupBy("node").agg(
        (F.min("root") != F.max("root")).alias("is_disputed")
    )
    return conflict_flags.filter("is_disputed").count() == 0
