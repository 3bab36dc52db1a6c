import math

import numpy as np
import pyarrow as pa
import pytest

from recoup.llm.embeddings import find_near_duplicate_vectors
from recoup.llm.projection_passes import (
    KEY_BITS,
    find_window_edges,
    build_pass_entries,
    required_passes,
)
from recoup.llm.queries import embedding_near_duplicates
from recoup.llm.vector_codes import decode, encode, find_candidate_pairs, unit_vectors
from tests.llm.samples import (
    sort_rows,
    reference_connected_components,
    stored_rows,
    collect_tuples,
    with_clashing_columns,
)


def make_vectors_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(2)
    )


def brute_force_deduplicate(keys: list[int], matrix: np.ndarray) -> list[tuple]:
    unit_vecs = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    is_close = unit_vecs @ unit_vecs.T >= 0.95
    roots = reference_connected_components(
        keys, ((keys[i], keys[j]) for i, j in np.argwhere(is_close))
    )
    degrees = dict(zip(keys, (is_close.sum(axis=1) - 1).tolist(), strict=True))
    return sort_rows((key, degrees[key], roots[key], roots[key] == key) for key in keys)


def test_small_window_matches_brute_force(scattered_spark, monkeypatch):
    monkeypatch.setattr("recoup.llm.embeddings.TILE_ROWS", 64)
    rng = np.random.default_rng(0)
    random_vecs = rng.normal(size=(500, 24))
    near_threshold = random_vecs[:150] + rng.normal(size=(150, 24)) * 0.3
    cluster = rng.normal(size=24) + rng.normal(size=(400, 24)) * rng.uniform(
        0.01, 0.25, (400, 1)
    )
    angles = np.radians(np.arange(0, 360, 15))
    ring = np.column_stack(
        [np.cos(angles), np.sin(angles), np.zeros((len(angles), 22))]
    )
    matrix = np.vstack(
        [
            random_vecs,
            near_threshold,
            cluster,
            cluster[:30],
            ring,
            np.tile(random_vecs[-1], (200, 1)),
        ]
    )
    keys = rng.permutation(len(matrix)).tolist()
    result_df = find_near_duplicate_vectors(
        make_vectors_df(scattered_spark, list(zip(keys, matrix.tolist(), strict=True))),
        window=32,
    )
    assert collect_tuples(result_df) == brute_force_deduplicate(keys, matrix)


def make_pairs_with_cosines(
    cosines: np.ndarray, dim: int, rng: np.random.Generator
) -> np.ndarray:
    """Return random unit vectors, followed by a paired vector for each with the given cosine similarity."""
    bases = np.linalg.qr(rng.normal(size=(len(cosines), dim, 2))).Q * rng.choice(
        [-1, 1], (len(cosines), 1, 1)
    )
    anchors, orthogonal = bases[..., 0], bases[..., 1]
    return np.vstack(
        [
            anchors,
            anchors * cosines[:, None] + orthogonal * np.sqrt(1 - cosines**2)[:, None],
        ]
    )


def cluster_around_first_axis(unit_vecs: np.ndarray, cosine: float) -> np.ndarray:
    """Cluster random unit vectors around a new first axis so their pairwise cosine similarity is about ``cosine``."""
    return np.column_stack(
        [np.full(len(unit_vecs), math.sqrt(cosine)), unit_vecs * math.sqrt(1 - cosine)]
    )


@pytest.mark.parametrize(("exact_crowds", "least_recall"), [(True, 1), (False, 0.97)])
def test_finds_near_duplicates_in_cluster_just_below_threshold(
    scattered_spark, exact_crowds, least_recall
):
    rng = np.random.default_rng(0)
    cluster = cluster_around_first_axis(
        make_pairs_with_cosines(np.full(500, 0.51), 63, rng), 0.9
    )
    matrix = np.vstack([cluster, rng.normal(size=(2000, 64))])
    vectors_df = make_vectors_df(scattered_spark, list(enumerate(matrix.tolist())))
    actual = collect_tuples(
        find_near_duplicate_vectors(vectors_df, window=8, exact_crowds=exact_crowds)
    )
    expected = brute_force_deduplicate(list(range(len(matrix))), matrix)
    assert all(
        actual_row[1] <= expected_row[1]
        for actual_row, expected_row in zip(
            sorted(actual), sorted(expected), strict=True
        )
    )
    assert len(set(expected) - set(actual)) <= (1 - least_recall) * len(cluster)


@pytest.mark.parametrize("exact_crowds", [True, False])
def test_finds_single_edge_from_outlier_to_dense_cluster(
    scattered_spark, nothing_is_small, monkeypatch, exact_crowds
):
    monkeypatch.setattr("recoup.llm.crowded_cells.TILE_ROWS", 64)
    directions = unit_vectors(
        pa.array(np.random.default_rng(0).normal(size=(600, 63)).tolist())
    )
    cluster = cluster_around_first_axis(directions, math.cos(0.05) ** 2)
    outliers = cluster_around_first_axis(
        directions[:200], math.cos(0.05 + math.acos(0.951)) ** 2
    )
    matrix = np.vstack([cluster, outliers])
    vectors_df = make_vectors_df(scattered_spark, list(enumerate(matrix.tolist())))
    result_df = find_near_duplicate_vectors(
        vectors_df, window=8, exact_crowds=exact_crowds
    )
    assert collect_tuples(result_df) == brute_force_deduplicate(
        list(range(len(matrix))), matrix
    )


@pytest.mark.parametrize("length", [2, 64, 1536])
@pytest.mark.parametrize("threshold", [0.5, 0.95, 0.99999])
def test_quantization_misses_no_matches_and_confirms_no_false_positives(
    length, threshold
):
    rng = np.random.default_rng(length)
    margins = rng.choice([-1, 1], 200) * np.logspace(-10, 0, 200) * (1 - threshold)
    unit_vecs = unit_vectors(
        pa.array(make_pairs_with_cosines(threshold + margins, length, rng).tolist())
    )
    codes, errors = encode(unit_vecs)
    left, right, is_certain = find_candidate_pairs(
        decode(codes), errors, threshold, len(unit_vecs)
    )
    true_pairs = set(
        map(tuple, np.argwhere(np.triu(unit_vecs @ unit_vecs.T >= threshold, 1)))
    )
    assert (
        set(zip(left[is_certain], right[is_certain], strict=True))
        <= true_pairs
        <= set(zip(left, right, strict=True))
    )


def test_quantized_codes_resolve_pairs_far_from_threshold():
    codes, errors = encode(
        make_pairs_with_cosines(
            np.repeat([0.96, 0.94], 50), 64, np.random.default_rng(0)
        )
    )
    left, _, is_certain = find_candidate_pairs(decode(codes), errors, 0.95, len(errors))
    assert left.tolist() == list(range(50)) and is_certain.all()


@pytest.mark.parametrize(
    ("partitions", "batch_rows"), [(1, 10_000), (2, 7), (40, 10_000)]
)
def test_window_edges_match_reference_for_any_partitioning_and_batch_size(
    spark, partitions, batch_rows
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    unit_vecs = make_pairs_with_cosines(
        np.tile([0.95 + 1e-9, 0.95 - 1e-9, 0.97], 40), 32, np.random.default_rng(1)
    )
    nodes = list(range(len(unit_vecs)))
    is_close = unit_vecs @ unit_vecs.T >= 0.95
    window = 16
    edges = []
    for pass_idx in range(2):
        hyperplanes = np.random.default_rng([0, pass_idx]).standard_normal(
            (32, KEY_BITS)
        )
        order = (
            np.packbits(unit_vecs @ hyperplanes > 0, axis=1)
            .view(">i8")[:, 0]
            .argsort()
            .tolist()
        )
        edges += [
            (a, b)
            for i, a in enumerate(order)
            for b in order[i + 1 : i + 1 + window]
            if is_close[a, b]
        ]
    vectors_df = session.createDataFrame(
        list(enumerate(unit_vecs.tolist())), "node long, vector array<double>"
    ).coalesce(2)
    actual = find_window_edges(
        build_pass_entries(vectors_df, passes=2, seed=0), vectors_df, 0.95, window
    ).collect()
    assert edges and reference_connected_components(
        nodes, actual
    ) == reference_connected_components(nodes, edges)


def test_invalid_vectors_never_match_but_null_and_duplicate_keys_do(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    singletons = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 0.0, 0.0]),
        (21, [-1.0, 0.0]),
        (22, [0.94, 0.35]),
    ]
    duplicates = [
        (31, [1.0, 0.0]),
        (31, [1.0, 0.0]),
        (32, [1e300, 0.0]),
        (33, [1e-300, -1e-302]),
        (None, [2.0, 0.0]),
    ]
    assert collect_tuples(
        find_near_duplicate_vectors(make_vectors_df(spark, singletons + duplicates))
    ) == sort_rows(
        [
            *((key, 0, key, True) for key, _ in singletons),
            *((key, 4, 31, key == 31) for key, _ in duplicates),
        ]
    )


def test_empty_input_returns_no_groups(spark):
    assert collect_tuples(find_near_duplicate_vectors(make_vectors_df(spark, []))) == []


def test_required_passes_grow_slowly_with_row_count():
    assert [
        required_passes(count, 0.95, 512, 0.9999) for count in (0, 512, 50_000, 10**9)
    ] == [1, 1, 14, 81]


def test_embedding_near_duplicates_match_brute_force(spark, tables_dir):
    rows = stored_rows(tables_dir, "embeddings")
    expected = brute_force_deduplicate(
        [row["vec_id"] for row in rows], np.array([row["embedding"] for row in rows])
    )
    assert collect_tuples(embedding_near_duplicates(spark, tables_dir)) == expected
