"""Test SimHash and embedding near-duplicate detection against brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import make_df, make_corpus_with_duplicates, min_component_ids
from tillhouse.llm.embeddings import near_duplicate_vectors, quantise_embeddings
from tillhouse.llm.simhash import (
    choose_families_per_cell,
    drop_near_duplicates,
    find_fingerprint_edges,
    near_duplicates,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[start : start + 3] for start in range(len(words) - 2)] or [words][
        : len(words)
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_pairs_within_hamming_distance(fingerprints, max_bits):
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (left, right)
        for left, right in pairs
        if ((fingerprints[left] ^ fingerprints[right]) % 2**64).bit_count() <= max_bits
    ]


def test_simhash_groups_match_brute_force(shuffling_spark):
    corpus = make_corpus_with_duplicates()
    ids = [doc_id for doc_id, _ in corpus]
    fingerprints = [reference_simhash(text) for _, text in corpus]
    assert any(
        fingerprints[left] != fingerprints[right]
        for left, right in find_pairs_within_hamming_distance(fingerprints, 2)
    )
    rows = near_duplicates(make_df(shuffling_spark, corpus)).collect()
    expected = zip(
        ids,
        fingerprints,
        min_component_ids(ids, find_pairs_within_hamming_distance(fingerprints, 2)),
        strict=True,
    )
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    ) == Counter(expected)


@pytest.mark.parametrize(
    ("bits", "block_rows", "agreeing"),
    [(2, 3, 2), (2, 512, 2), (0, 8, 2), (5, 8, 2), (2, 8, 3), (2, 8, 5)],
)
def test_pivot_search_preserves_connectivity_in_dense_cells(
    spark, bits, block_rows, agreeing
):
    rng, fingerprints = random.Random(bits), {0, 2**64 - 1, 2**63}
    for _ in range(400):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, bits + 2))
        )
        fingerprints.add(
            rng.choice(sorted(fingerprints)) ^ flip_mask
            if rng.random() < 0.9
            else rng.getrandbits(64)
        )
    fingerprints = sorted(
        value - 2**64 if value >= 2**63 else value for value in fingerprints
    )
    edges = find_fingerprint_edges(
        make_df(spark, zip(fingerprints), "fingerprint long"),
        bits,
        block_rows,
        agreeing,
    ).collect()
    actual = min_component_ids(
        fingerprints,
        [
            (fingerprints.index(left), fingerprints.index(right))
            for left, right in edges
        ],
    )
    assert actual == min_component_ids(
        fingerprints, find_pairs_within_hamming_distance(fingerprints, bits)
    )


def test_families_per_cell_increases_with_corpus_size():
    assert [
        choose_families_per_cell(n_rows, 2)
        for n_rows in (0, 10**8, 10**9, 3 * 10**10, 3 * 10**11)
    ] == [2, 2, 3, 4, 5]


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = [
        (2, "a b c"),
        (2, "a b c"),
        (2, "A B C"),
        (None, "a b c"),
        (9, "a b c"),
        (None, "d e"),
        (None, "d e"),
    ]
    rows += [(5, None), (4, " "), (2, "other words under one id")]
    deduplicated_rows = drop_near_duplicates(make_df(spark, rows)).collect()
    expected = [(2, "a b c"), (None, "d e"), (4, " "), (2, "other words under one id")]
    assert Counter(
        (row.doc_id, row.text.lower()) for row in deduplicated_rows
    ) == Counter(expected)


def make_clustered_vectors():
    """Generate clusters with cosine similarities above and below 0.98, a transitive chain, duplicates and edge cases."""
    rng = np.random.default_rng(0)
    vectors = [
        centre + rng.normal(0, 0.14, 24)
        for centre in rng.normal(size=(6, 24))
        for _ in range(25)
    ]
    vectors += [
        np.array([math.cos(0.19 * step), math.sin(0.19 * step)]) for step in range(12)
    ]
    boundary_angles = (0, math.acos(0.98 + 1e-9), -math.acos(0.98 - 1e-9))
    vectors += [
        np.array([math.cos(angle), math.sin(angle), 0]) for angle in boundary_angles
    ]
    vectors += [vectors[0]] * 5 + [vectors[1] * 1e200, vectors[1] * 1e-200]
    rows = [
        (i, [float(x) for x in vector], 1 if i % 7 or i > 149 else 2)
        for i, vector in enumerate(vectors)
    ]
    invalid_vectors = (
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    )
    rows += [(300 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    return [
        *rows,
        rows[3],
        (400, rows[3][1], None),
        (401, rows[3][1], None),
        (None, rows[3][1], 1),
        (None, [5.0], 1),
    ]


def cosine_similarity(left, right):
    if left is None or right is None or len(left) != len(right):
        return math.nan
    if not all(
        any(vector) and all(x is not None and math.isfinite(x) for x in vector)
        for vector in (left, right)
    ):
        return math.nan
    return math.fsum(
        x / math.hypot(*left) * (y / math.hypot(*right))
        for x, y in zip(left, right, strict=True)
    )


@pytest.mark.parametrize("block_rows", [16, 2048])
def test_embedding_groups_match_brute_force(shuffling_spark, block_rows):
    rows = make_clustered_vectors()
    ids, vectors, labels = zip(*rows, strict=True)
    candidate_pairs = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if labels[a] == labels[b] is not None
    ]
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if cosine_similarity(vectors[a], vectors[b]) >= 0.98
    ]
    degrees = Counter(row for edge in edges for row in edge)
    component_ids = min_component_ids(ids, edges)
    expected = [
        (ids[i], degrees[i], component_id, ids[i] == component_id)
        for i, component_id in enumerate(component_ids)
    ]
    result_df = near_duplicate_vectors(
        make_df(shuffling_spark, rows, VECTORS_SCHEMA), block_rows=block_rows
    )
    assert Counter(
        map(
            tuple,
            result_df.select("vec_id", "n_links", "component_id", "kept").collect(),
        )
    ) == Counter(expected)


def test_quantisation_error_bound_holds_for_all_pairs(spark):
    vectors = np.random.default_rng(1).standard_cauchy((60, 40))
    quantised = quantise_embeddings(
        make_df(
            spark,
            [(i, vector.tolist(), 0) for i, vector in enumerate(vectors)],
            VECTORS_SCHEMA,
        )
    )
    quantised = quantised.orderBy("vec_id").collect()
    dequantised = np.array([np.array(row.codes) * row.scale for row in quantised])
    errors = np.array([row.error for row in quantised])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert np.allclose(np.linalg.norm(unit_vectors - dequantised, axis=1), errors)
    assert (
        np.abs(unit_vectors @ unit_vectors.T - dequantised @ dequantised.T)
        <= np.outer(1 + errors, 1 + errors) - 1
    ).all()
