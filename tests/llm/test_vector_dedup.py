"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from shopwatch.llm.binary_codes import fit_codebook, learn_rotation, normalize_rows
from shopwatch.llm.vector_dedup import link_vectors
from tests.llm.support import reference_components
from tests.support import make_df, sort_rows, collect_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def link_with_ground_truth(
    spark, vectors: np.ndarray, labels: np.ndarray, schema: str = SCHEMA, **options
) -> tuple[list, np.ndarray]:
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    ground_truth = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(ground_truth, False)
    return (
        collect_rows(link_vectors(make_df(spark, schema, rows), **options)),
        ground_truth,
    )


@pytest.mark.parametrize(("dimension", "offset"), [(64, 0.0), (96, 1.0), (3, 0.0)])
def test_high_recall_and_no_false_positives_near_threshold(spark, dimension, offset):
    rng = np.random.default_rng(dimension)
    base = normalize_rows(rng.normal(size=(600, dimension)) + offset)
    vectors = np.vstack(
        [
            base,
            rotate_vectors(base[:400], 0.931, rng),
            rotate_vectors(base[400:], 0.929, rng),
        ]
    )
    actual, ground_truth = link_with_ground_truth(spark, vectors, np.arange(1200) % 2)
    n_links = np.array([row[1] for row in actual])
    assert (n_links <= ground_truth.sum(axis=1)).all()
    assert n_links.sum() >= 0.95 * ground_truth.sum() > 0


@pytest.mark.parametrize("component", ["float", "double"])
def test_multi_block_cluster_and_chain_match_brute_force(spark, component):
    rng = np.random.default_rng(1)
    centre, *chain = normalize_rows(rng.normal(size=(2, 1, 32)))
    for _ in range(20):
        chain.append(rotate_vectors(chain[-1], 0.96, rng))
    dense_cluster = rotate_vectors(np.repeat(centre, 90, axis=0), 0.999, rng)
    vectors = rng.permutation(
        np.vstack([dense_cluster, dense_cluster[:5], 3 * dense_cluster[:5], *chain])
    )
    labels = np.zeros(len(vectors), int)
    schema = SCHEMA.replace("double", component)
    actual, ground_truth = link_with_ground_truth(
        spark, vectors, labels, schema, block_size=16, recall=1.0
    )
    roots = reference_components(range(len(vectors)), zip(*np.nonzero(ground_truth)))
    assert actual == [
        (vec_id, n_links, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, n_links in enumerate(ground_truth.sum(axis=1))
    ]


def test_learned_rotation_reduces_quantization_error_and_balances_bits():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(2000, 16)) * np.geomspace(1, 0.05, 16)
    rotation = learn_rotation(points, rng)
    assert np.allclose(rotation @ rotation.T, np.eye(16))
    random_rotation = np.linalg.qr(rng.normal(size=(16, 16)))[0]
    assert (
        np.abs(points @ rotation).sum()
        > np.abs(points @ random_rotation).sum()
        > np.abs(points).sum()
    )
    sample = normalize_rows(points + 2)
    codebook = fit_codebook(sample, 0.999, 0.9, 12, 0)
    assert (
        np.abs(
            ((sample - codebook.mean) @ codebook.projection > 0).mean(axis=0) - 0.5
        ).max()
        < 0.1
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (1, [1.0, 2.0], 1),
        (1, [1.0, 2.0], 1),
        (2, [1e200, 2e200], 1),
        (None, [1.0, 2.0], 1),
    ]
    rows += [(3, [1.0, 2.0], None), (4, [1.0, 2.0], None), (5, [1.0, 2.0], 2)]
    rows += [(6, [1.0, 2.0, 0.0], 1), (7, [1.0] * 20_000, 1), (8, [2.0] * 20_000, 1)]
    vectors = make_df(spark, SCHEMA, rows).selectExpr(
        "*", "0 AS content", "0 AS n_links", "0 AS id"
    )
    expected = [
        (1, 2, 1, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (None, 0, None, True),
    ]
    expected += [(7, 1, 7, True), (8, 1, 7, False)]
    expected += [(vec_id, 0, vec_id, True) for vec_id in (3, 4, 5, 6, *range(100, 112))]
    assert collect_rows(link_vectors(vectors)) == sort_rows(expected)


def test_handles_empty_input(spark):
    assert link_vectors(make_df(spark, SCHEMA, [])).collect() == []
