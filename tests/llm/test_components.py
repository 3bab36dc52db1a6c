import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from recoup.llm.balanced import lookup, with_global_position
from recoup.llm.components import connected_components, to_star_edges
from tests.llm.samples import reference_connected_components, collect_tuples


def expected_roots(edges):
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    return {node: root for node, root in roots.items() if node != root}


@given(st.lists(st.tuples(st.integers(-30, 30), st.integers(-30, 30))))
def test_star_edges_map_nodes_to_component_roots(edges):
    star_edges = to_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(*star_edges.to_pydict().values(), strict=True)) == expected_roots(
        edges
    )


def test_connects_chains_and_hubs_across_partitions(scattered_spark):
    chain = random.Random(1).sample(range(-100, 100), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((5000, leaf) for leaf in range(1000, 1300)),
        (7000, 7001),
    ] * 2
    edges_df = scattered_spark.createDataFrame(
        [*edges, (8000, 8000), (None, 9000)], "a long, b long"
    )
    assert sorted(collect_tuples(connected_components(edges_df))) == sorted(
        expected_roots(edges).items()
    )


def test_lookup_spreads_skewed_key_across_partitions(scattered_spark):
    skewed_df = scattered_spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = scattered_spark.range(0, 9000, 2).selectExpr(
        "id AS key", "id + 1 AS value"
    )
    actual = (
        lookup(skewed_df, lookup_df, "key", ["id"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row.id for row in actual) == list(range(9000))
    assert all(
        row.value == (None if row.key is None or row.key % 2 else row.key + 1)
        for row in actual
    )
    assert np.bincount([row.task for row in actual]).max() < 0.2 * len(actual)


def test_global_positions_are_contiguous_across_partitions(scattered_spark):
    indexed_df, count = with_global_position(
        scattered_spark.range(500), col("id").desc()
    )
    assert count == 500 and all(
        row.id + row.position == 499 for row in indexed_df.collect()
    )
