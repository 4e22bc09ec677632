from collections import Counter
from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from layerloom.llm.embedding_dedup import find_near_duplicate_vectors
from layerloom.llm.quantizer import Quantizer
from tests.llm.corpora import find_connected_components, make_dataframe

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rotate_vectors(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def run_dedup(spark, rows, **options):
    return find_near_duplicate_vectors(
        make_dataframe(spark, rows, EMBEDDING_SCHEMA),
        0.93,
        group_col="label",
        **options
    ).collect()


def test_recall_against_brute_force_with_dense_cluster_and_borderline_pairs(spark):
    rng = np.random.default_rng(2)
    base = normalize_rows(rng.normal(size=(600, 30)))
    cluster = rotate_vectors(rng, base[[599] * 500], 0.99)
    vectors = np.vstack(
        [
            base,
            rotate_vectors(rng, base[:200], 0.9301),
            rotate_vectors(rng, base[200:400], 0.9299),
            cluster,
            cluster[:50],
        ]
    )
    labels = np.arange(len(vectors)) % 2
    adjacency = (
        (vectors @ vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    scaled = vectors * rng.uniform(0.5, 2, (len(vectors), 1)).round()
    rows = sorted(
        run_dedup(
            spark,
            zip(range(len(vectors)), scaled.tolist(), labels.tolist()),
            tile_rows=40,
        )
    )
    degrees = np.array([row.n_links for row in rows])
    true_degrees = adjacency.sum(axis=1)
    assert (
        (degrees <= true_degrees).all()
        and degrees[:200].mean() >= 0.97
        and (degrees[1000:] == true_degrees[1000:]).all()
    )
    for row in rows:
        assert row.component_id == (
            min(components[row.vec_id]) if row.n_links else row.vec_id
        )
        assert row.kept == (row.component_id == row.vec_id)


def test_edge_case_vectors_and_rows(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]]
    singletons = [
        (i, vector, 1) for i, vector in enumerate(invalid_vectors * 2, 20)
    ] + [(40, [1, 1], None), (41, [1, 1], None)]
    singletons += [(42, [1, 1], 2), (43, [-1, -1], 1)]
    duplicates = [
        (1, [1, 1], 1),
        (1, [1, 1], 1),
        (2, [1e300, 1e300], 1),
        (3, [1e-300, 1.1e-300], 1),
        (None, [2, 2], 1),
    ]
    higher_dim = [
        (7, [1, 1] + [0] * 9, 1),
        (8, [1, 1] + [0.01] * 9, 1),
        (9, [1, 1] + [0] * 8 + [9], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in singletons] + [
        (row[0], 4, 1, row[0] == 1) for row in duplicates
    ]
    expected += [(7, 1, 7, True), (8, 1, 7, False), (9, 0, 9, True)]
    assert Counter(
        map(tuple, run_dedup(spark, singletons + duplicates + higher_dim))
    ) == Counter(expected)


def test_lookup_table_distances_are_within_quantization_error():
    vectors = normalize_rows(np.random.default_rng(3).normal(size=(2000, 24)))
    quantizer = Quantizer.fit(vectors, 30, cosine=0.93, recall=0.99)
    points = quantizer.points(vectors)
    members = points[quantizer.nearest_lists(points)[:, 0] == 4]
    codes, errors = quantizer.encode(members, np.full(len(members), 4))
    exact_distances = np.linalg.norm(members[:, None] - points, axis=2)
    assert (
        codes.shape == (len(members), 3)
        and 1 < quantizer.probes < 10
        and errors.mean() < 0.6
    )
    assert (
        np.abs(quantizer.distances(points, 4, codes) - exact_distances)
        <= errors[:, None] + 1e-3
    ).all()
    assert quantizer.distances(members, 4, codes).diagonal() == pytest.approx(
        errors, abs=1e-3
    )


def test_empty_input(spark):
    assert run_dedup(spark, []) == []
