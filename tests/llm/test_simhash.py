import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from layerloom.llm import simhash
from tests.llm.corpora import (
    find_connected_components,
    make_dataframe,
    preserves_extra_columns,
    make_edge_case_documents,
    make_random_text,
    split_words,
)

NEAR_DUPLICATES = [
    (i, f"{make_random_text(i % 3, 300)} {make_random_text(f'end {i}', i % 7)}")
    for i in range(60)
]
DOCUMENTS = NEAR_DUPLICATES + make_edge_case_documents()


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_components(fingerprints, radius=3):
    return find_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(set(fingerprints), 2)
            if hamming_distance(*pair) <= radius
        ),
    )


def make_clustered_fingerprints(count, flip_probability):
    rng = np.random.default_rng(5)
    flip_masks = np.packbits(rng.random((count, 64)) < flip_probability, axis=1).view(
        np.int64
    )[:, 0]
    return rng.choice([0, -1, 0x1234_5678_9ABC_DEF0], count) ^ flip_masks


@pytest.fixture(scope="module")
def expected():
    fingerprints = [reference_fingerprint(text) for _, text in DOCUMENTS]
    components = reference_components(fingerprints)
    doc_fingerprints = [(row[0], value) for row, value in zip(DOCUMENTS, fingerprints)]

    def get_min_doc_id(component):
        return min(
            (
                doc_id
                for doc_id, value in doc_fingerprints
                if value in component and doc_id is not None
            ),
            default=None,
        )

    return [
        (doc_id, f"{value:016x}", get_min_doc_id(components[value]))
        for doc_id, value in doc_fingerprints
    ], components


def test_near_duplicate_groups_match_brute_force(spark, expected):
    rows = simhash.find_near_duplicate_groups(
        make_dataframe(spark, DOCUMENTS), tile_rows=16
    ).collect()
    assert Counter(row[:3] for row in rows) == Counter(expected[0])
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)
    assert len({row.fingerprint for row in rows if row.component_id == 0}) > 3


def test_keeps_exactly_one_row_per_group(spark, expected):
    rows = simhash.drop_near_duplicates(make_dataframe(spark, DOCUMENTS)).collect()
    assert len(rows) == len(
        {frozenset(group) for group in expected[1].values()}
    ) and preserves_extra_columns(rows)
    assert {row.doc_id for row in rows} == {
        component_id for _, _, component_id in expected[0]
    }


def test_tiling_hot_buckets_preserves_components(spark):
    fingerprints = make_clustered_fingerprints(500, 0.04).tolist()
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    assert find_connected_components(
        fingerprints, simhash.find_fingerprint_edges(df, 3, tile_rows=32).collect()
    ) == reference_components(fingerprints)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 31])
def test_bit_sliced_radius_search_matches_brute_force(radius):
    fingerprints = make_clustered_fingerprints(128, 0.03)
    query_indices, match_indices = simhash.find_within_radius(
        fingerprints.repeat(2),
        np.tile([0, 1], 128),
        simhash.to_bit_planes(fingerprints),
        radius,
    )
    expected_pairs = {
        (a, b)
        for a in range(128)
        for b in range(128)
        if hamming_distance(int(fingerprints[a]), int(fingerprints[b])) <= radius
    }
    assert (
        set(zip((query_indices // 2).tolist(), match_indices.tolist()))
        == expected_pairs
    )


@pytest.mark.parametrize("count, tables", [(10**6, 4), (10**9, 10), (10**11, 20)])
def test_bucket_masks_tolerate_any_three_bit_flips(count, tables):
    masks = simhash.bucket_masks(count, 3)
    assert len(masks) == tables
    for bits in combinations([1 << bit for bit in range(64)], 3):
        assert any(mask & sum(bits) == 0 for mask in masks)


def test_empty_input(spark):
    assert simhash.find_near_duplicate_groups(make_dataframe(spark, [])).collect() == []
