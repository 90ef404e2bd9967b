"""Tests for LSH embedding deduplication against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from orderlens.llm import embedding_dedup
from orderlens.llm.embedding_dedup import HashTables, embedding_components
from tests.llm.corpus import (
    sort_rows,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import collect_sorted


def embeddings(spark, rows, element_type="double"):
    schema = f"vec_id long, embedding array<{element_type}>"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vectors_with_cosine_similarity(vectors, cosine, rng):
    vectors, noise = l2_normalize(vectors), rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_matches_brute_force_with_dense_cluster_spanning_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_BLOCK_ROWS", 32)
    rng = np.random.default_rng(1)
    base = rng.standard_normal((120, 32))
    similar = vectors_with_cosine_similarity(base[:40], 0.901, rng)
    cluster = vectors_with_cosine_similarity(
        np.repeat(base[-1:], 130, axis=0), 0.96, rng
    )
    groups = [
        base,
        7 * similar,
        vectors_with_cosine_similarity(similar[:15], 0.92, rng),
        cluster,
        similar[:5],
        similar[:5],
    ]
    groups.append(vectors_with_cosine_similarity(base[40:80], 0.899, rng))
    vectors = rng.permutation(np.concatenate(groups)).astype(np.float32).astype(float)

    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    labels = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()), label, n == label) for n, label in labels.items()
    ]
    df = embeddings(spark, list(enumerate(vectors.tolist())), "float")
    assert collect_sorted(embedding_components(df, recall=0.999999)) == sort_rows(
        expected
    )


@pytest.mark.parametrize("table_size", [100, 10**5, 10**8])
def test_recall_at_threshold_is_independent_of_table_size(table_size):
    rng = np.random.default_rng(2)
    lsh = HashTables.for_search(table_size, 0.9, embedding_dedup.RECALL, seed=42)
    vectors = rng.standard_normal((3000, 64))
    buckets = lsh.buckets(vectors)
    similar = vectors_with_cosine_similarity(vectors, 0.9, rng)
    hamming_dist = np.bitwise_count(lsh.sketches(vectors) ^ lsh.sketches(similar)).sum(
        axis=1
    )
    is_candidate = (buckets == lsh.buckets(similar)).any(axis=1) & (
        hamming_dist <= lsh.max_flips
    )
    assert is_candidate.mean() > 0.985
    assert (buckets[1:] == buckets[:-1]).mean() * table_size < 1000
    assert (lsh.buckets(vectors[7:8]) == buckets[7]).all()


def test_candidates_include_near_duplicates_once_and_singletons_rarely(spark):
    rng = np.random.default_rng(3)
    singletons, paired = rng.standard_normal((2, 300, 64))
    vectors = np.concatenate(
        [singletons, paired, vectors_with_cosine_similarity(paired, 0.99, rng)]
    )
    df = spark.createDataFrame(
        enumerate(vectors.tolist()), "id long, vector array<double>"
    )
    lsh = HashTables.for_search(10**5, 0.9, embedding_dedup.RECALL, seed=42)
    candidate_ids = [
        row.id for row in embedding_dedup._find_candidates(df, lsh).collect()
    ]
    assert set(range(300, 900)) <= set(candidate_ids)
    assert lsh.tables > 20 and len(candidate_ids) < 630


def test_merges_edges_of_distinct_vectors_with_same_id(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [0.0, 0.0, 1.0]),
        (2, [1.0, 0.01]),
        (3, [0.0, 0.01, 1.0]),
    ]
    expected = [(1, 2, 1, True), (1, 2, 1, True), (2, 1, 1, False), (3, 1, 1, False)]
    assert collect_sorted(embedding_components(embeddings(spark, rows))) == sort_rows(
        expected
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    cases = [
        *[((n, vector), (0, n, True)) for n, vector in enumerate(invalid_vectors)],
        ((None, [1.0, 0.0]), (0, None, True)),
        ((20, [1.0, 0.0]), (3, 20, True)),
        ((20, [1.0, 0.0]), (3, 20, True)),
        ((21, [1e300, 1.0]), (3, 20, False)),
        ((22, [1e-300, -0.0]), (3, 20, False)),
        ((23, [1.0, 0.0, 0.0, 0.0]), (0, 23, True)),
        # The cosine similarity of this pair is exactly 0.9.
        ((24, [3.0, 1.0, 0.0]), (1, 24, True)),
        ((25, [3.0, 0.0, 1.0]), (1, 24, False)),
    ]
    actual = embedding_components(embeddings(spark, [row for row, _ in cases]))
    assert collect_sorted(actual) == sort_rows(
        (row[0], *expected) for row, expected in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_components(embeddings(spark, [])).isEmpty()
