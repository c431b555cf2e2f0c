"""Binary codes for unit vectors using iterative quantisation (ITQ; Gong and Lazebnik, 2011).

ITQ learns a rotation of the principal components that minimises the quantisation error of taking
signs, which also balances the bits. For multi-index hashing (Norouzi, Punjani and Fleet, 2012), the
code is split into substrings that each key one hash table: two codes whose Hamming distance is less
than the number of tables must collide in at least one.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np

MAX_TABLES = 96
_COMPONENTS = 64
_ITERATIONS = 30
_CALIBRATION_PAIRS = 4000


@dataclass(frozen=True)
class Codebook:
    mean: np.ndarray
    projection: np.ndarray
    """Projection matrix with one column per bit."""
    n_tables: int
    radius: int
    """Maximum Hamming distance at which two codes that collide in a table are a candidate pair."""

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's hash key for each table, in the smallest dtype that fits."""
        bits = (vectors - self.mean) @ self.projection > 0
        substrings = bits.reshape(len(vectors), self.n_tables, self.key_bits)
        return (substrings @ (1 << np.arange(self.key_bits))).astype(self.key_type)

    @property
    def key_bits(self) -> int:
        return self.projection.shape[1] // self.n_tables

    @property
    def key_type(self) -> np.dtype:
        return np.min_scalar_type((1 << self.key_bits) - 1)


def fit_codebook(
    sample: np.ndarray, threshold: float, recall: float, key_bits: int, seed: int
) -> Codebook:
    """Fit a codebook that reaches the target `recall` for pairs at cosine similarity `threshold`.

    Recall is the collision rate of pairs generated from the `sample` of unit vectors. Tables are
    added until the target is reached, with a new random initialisation for each rotation. If
    `MAX_TABLES` tables are not enough, the substrings are shortened below `key_bits`, ultimately to
    zero bits, where all vectors collide.
    """
    rng = np.random.default_rng(seed)
    mean = sample.mean(axis=0)
    centred = sample - mean
    components = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :_COMPONENTS]
    left, right = (
        vectors - mean for vectors in _sample_pairs_at_cosine(threshold, sample, rng)
    )

    @cache
    def fit_block(_: int) -> tuple[np.ndarray, np.ndarray]:
        projection = components @ learn_rotation(centred @ components, rng)
        return projection, (left @ projection > 0) != (right @ projection > 0)

    for n_bits in range(key_bits, 0, -1):
        columns = []
        collided = np.zeros(len(left), bool)
        distances = np.zeros(len(left), int)
        for table in range(MAX_TABLES):
            positions = [
                divmod(table * n_bits + bit, components.shape[1])
                for bit in range(n_bits)
            ]
            columns += [fit_block(block)[0][:, column] for block, column in positions]
            bit_flips = np.sum(
                [fit_block(block)[1][:, column] for block, column in positions], axis=0
            )
            collided |= bit_flips == 0
            distances += bit_flips
            if collided.mean() >= recall:
                return Codebook(
                    mean, np.stack(columns, axis=1), table + 1, int(distances.max())
                )
    return Codebook(mean, components[:, :0], 1, 0)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn the ITQ rotation by alternating binary quantisation and orthogonal Procrustes steps."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))[0]
    for _ in range(_ITERATIONS):
        codes = np.where(points @ rotation > 0, 1.0, -1.0)
        # A small regularisation term preserves directions that the sample does not constrain.
        u, _, vh = np.linalg.svd(points.T @ codes + 1e-9 * rotation)
        rotation = u @ vh
    return rotation


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale `vectors` to unit length, avoiding overflow and underflow for extreme values."""
    scaled = vectors / np.maximum(np.abs(vectors).max(axis=-1, keepdims=True), 5e-324)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=-1, keepdims=True), 1.0)


def _sample_pairs_at_cosine(
    cosine: float, sample: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with copies rotated to similarity `cosine` in directions the data vary in."""
    anchors, start, end = sample[
        rng.integers(len(sample), size=(3, _CALIBRATION_PAIRS))
    ]
    direction = end - start + 0.1 * normalize_rows(rng.normal(size=anchors.shape))
    orthogonal = normalize_rows(
        direction - anchors * (direction * anchors).sum(axis=1, keepdims=True)
    )
    return anchors, cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal
