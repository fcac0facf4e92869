"""Test that embedding deduplication with binary codes has high recall and no false positives."""

import numpy as np
import pytest

from adcadence.llm import embedding_dedup as module
from adcadence.llm.arrays import label_components
from adcadence.llm.binary_codes import fit_code_book, learn_rotation, normalize_rows
from adcadence.llm.embedding_dedup import embedding_near_duplicates
from tests.llm.corpus import make_corpus_df
from tests.support import collect_sorted_rows


def make_similar_vectors(vectors: np.ndarray, cosines: np.ndarray, rng) -> np.ndarray:
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def run_dedup_with_reference(
    spark, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the deduplication output and the brute-force adjacency matrix of similar pairs."""
    vectors = vectors.astype(np.float32)
    result_df = embedding_near_duplicates(
        make_corpus_df(spark, "embeddings", list(enumerate(vectors)))
    )
    is_similar = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9
    return np.array(collect_sorted_rows(result_df)), is_similar & ~np.eye(
        len(vectors), dtype=bool
    )


@pytest.mark.parametrize(("dimensions", "offset"), [(64, 0.0), (200, 0.7)])
def test_recall_just_above_threshold(spark, dimensions, offset):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.standard_normal((1500, dimensions)) + offset)
    neighbors = make_similar_vectors(base, rng.uniform(0.89, 0.92, len(base)), rng)
    result, adjacency = run_dedup_with_reference(
        spark, np.vstack([base, 7 * neighbors])
    )
    assert (result[:, 1] <= adjacency.sum(axis=1)).all()
    assert result[:, 1].sum() >= 0.95 * adjacency.sum() > 0


def test_dense_cluster_split_across_tiles_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(module, "PART_VECTORS", 64)
    rng = np.random.default_rng(2)
    cluster = 1 + rng.uniform(0, 0.25, (400, 1)) * rng.standard_normal((400, 32))
    vectors = rng.permutation(
        np.vstack([cluster, cluster[:50], rng.standard_normal((600, 32))])
    )
    result, adjacency = run_dedup_with_reference(spark, vectors)
    assert result[:, 1].tolist() == adjacency.sum(axis=1).tolist()
    assert (
        result[:, 2].tolist()
        == label_components(len(vectors), *adjacency.nonzero()).tolist()
    )
    assert result[:, 3].sum() == 601


def test_learned_rotation_reduces_quantization_error():
    rng = np.random.default_rng(3)
    points = rng.standard_normal((1000, 64)) * np.linspace(0.1, 2, 64)
    rotation = learn_rotation(points, rng)
    random_rotation = np.linalg.qr(rng.standard_normal((64, 64))).Q
    assert np.allclose(rotation @ rotation.T, np.eye(64))
    assert (
        np.abs(points @ rotation).sum() > 1.03 * np.abs(points @ random_rotation).sum()
    )
    assert np.abs((points @ rotation > 0).mean(axis=0) - 0.5).max() < 0.07


def test_key_length_scales_with_table_size_and_preserves_recall():
    rng = np.random.default_rng(4)
    train_vectors, held_out = (
        normalize_rows(rng.standard_normal((2000, 64))) for _ in range(2)
    )
    neighbors = make_similar_vectors(held_out, np.full(len(held_out), 0.9), rng)
    small_codebook, large_codebook = (
        fit_code_book(train_vectors, count, 0.9, 0.98) for count in (10**3, 10**6)
    )
    assert large_codebook.key_bits == small_codebook.key_bits + 10
    for codebook in small_codebook, large_codebook:
        keys, neighbor_keys = (
            codebook.encode(vectors, range(codebook.tables))[0]
            for vectors in (held_out, neighbors)
        )
        assert (keys == neighbor_keys).any(axis=1).mean() > 0.96


@pytest.mark.parametrize("offset", [2.5, 30])
def test_recall_on_anisotropic_vectors(offset):
    vectors = normalize_rows(
        np.random.default_rng(5).standard_normal((1000, 64)) + offset
    )
    codebook = fit_code_book(vectors, len(vectors), 0.9, 0.98)
    keys, signatures = codebook.encode(vectors, range(codebook.tables))
    left, right = np.nonzero(np.triu(vectors @ vectors.T >= 0.9, 1))
    hamming_distance = np.bitwise_count(
        (signatures[left] ^ signatures[right]).view(np.uint64)
    ).sum(axis=1)
    assert (
        (keys[left] == keys[right]).any(axis=1) & (hamming_distance <= codebook.radius)
    ).mean() > 0.95


@pytest.mark.parametrize("dimensions", [2, 3, 64])
@pytest.mark.parametrize("others", [0, 2, 10])
def test_finds_similar_pair_in_small_table(dimensions, others):
    rng = np.random.default_rng(others)
    base = normalize_rows(rng.standard_normal((1 + others, dimensions)))
    vectors = np.vstack([make_similar_vectors(base[:1], np.array([0.99]), rng), base])
    codebook = fit_code_book(vectors, len(vectors), 0.9, 0.98)
    keys, signatures = codebook.encode(vectors[:2], range(codebook.tables))
    assert codebook.tables <= 4 and (keys[0] == keys[1]).any()
    assert (
        np.bitwise_count((signatures[0] ^ signatures[1]).view(np.uint64)).sum()
        <= codebook.radius
    )


def test_handles_edge_case_rows(spark):
    vectors = [
        (1, [3, 1, 0]),
        (2, [3, 0, 1]),
        (3, [3e37, 1e37, 1e37]),
        (3, [3e37, 1e37, 1e37]),
        (4, [-1, 0, 0]),
        (5, None),
        (6, []),
        (7, [0, 0, 0]),
        (8, [0, 0, 0]),
        (9, [3, 1, None]),
        (10, [3, 1, float("nan")]),
        (11, [float("inf"), 1, 0]),
        (12, [3, 1]),
        (None, [3, 1, 0]),
    ]
    assert collect_sorted_rows(
        embedding_near_duplicates(make_corpus_df(spark, "embeddings", vectors))
    ) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(4, 13)),
        (None, 0, None, True),
    ]
