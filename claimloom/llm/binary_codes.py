"""Binary codes for unit vectors via iterative quantization (Gong and Lazebnik, 2011), split into Hamming tables."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BITS_PER_ROTATION = 64
ITERATIONS = 20
MAX_KEY_BITS = 30

_CALIBRATION_PAIRS = 4096
# The key length is chosen to leave about this many unrelated vectors per bucket, if the recall target allows.
_FALSE_CANDIDATES_PER_BUCKET = 16


@dataclass(frozen=True)
class HammingIndex:
    """Two vectors are candidates if their keys match in any table and their codes differ in at most ``radius`` bits."""

    projection: np.ndarray
    cutoffs: np.ndarray
    n_tables: int
    radius: int

    @property
    def key_bits(self) -> int:
        return len(self.cutoffs) // self.n_tables

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's binary code as one key per table."""
        bits = (unit_vectors @ self.projection > self.cutoffs).reshape(
            len(unit_vectors), self.n_tables, self.key_bits
        )
        return (bits @ (1 << np.arange(self.key_bits))).astype(np.int32)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision. Rows must be finite and nonzero. Scaling first prevents overflow."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn_rotation(
    centered: np.ndarray, rng: np.random.Generator, iterations: int = ITERATIONS
) -> np.ndarray:
    """Learn a rotation that minimizes quantization error by alternating binary code updates and Procrustes fits."""
    rotation = np.linalg.qr(rng.normal(size=(BITS_PER_ROTATION, BITS_PER_ROTATION))).Q[
        : centered.shape[1]
    ]
    for _ in range(iterations):
        u, _, vt = np.linalg.svd(
            centered.T @ np.sign(centered @ rotation), full_matrices=False
        )
        rotation = u @ vt
    return rotation


def fit_index(
    sample: np.ndarray, n_vectors: int, threshold: float, recall: float, seed: int = 0
) -> HammingIndex:
    """Fit an index on a ``sample`` of ``n_vectors`` unit vectors, targeting ``recall`` for pairs at ``threshold``.

    The code concatenates several rotations of the principal components. Each bit is thresholded at its
    median, so it splits the vectors evenly. The numbers of bits and tables are calibrated on synthetic
    pairs whose cosine similarity equals the threshold; more similar pairs have higher recall.
    """
    rng = np.random.default_rng(seed)
    target_bits = min(
        (n_vectors // _FALSE_CANDIDATES_PER_BUCKET).bit_length(), MAX_KEY_BITS
    )
    # The rotations push their training vectors away from the cutoffs, so recall must be measured on held-out data.
    held_out = sample[::2]
    train = sample[1::2] if len(sample) > 1 else sample
    centered = train - train.mean(axis=0)
    components = np.linalg.eigh(centered.T @ centered).eigenvectors[
        :, -BITS_PER_ROTATION:
    ]
    reduced = centered @ components
    # Longer keys collide less often, so they need more tables.
    n_rotations = 2 + 2 * target_bits**2 // BITS_PER_ROTATION
    projection = components @ np.hstack(
        [learn_rotation(reduced, rng) for _ in range(n_rotations)]
    )
    cutoffs = np.median(sample @ projection, axis=0)

    anchors, neighbors = _make_calibration_pairs(held_out, threshold, rng)
    bit_mismatches = (anchors @ projection > cutoffs) != (
        neighbors @ projection > cutoffs
    )
    for key_bits in range(target_bits, 0, -1):
        table_mismatches = bit_mismatches[
            :, : len(cutoffs) // key_bits * key_bits
        ].reshape(_CALIBRATION_PAIRS, -1, key_bits)
        cumulative_recall = np.logical_or.accumulate(
            ~table_mismatches.any(axis=2), axis=1
        ).mean(axis=0)
        if cumulative_recall[-1] >= recall:
            n_tables = int(np.argmax(cumulative_recall >= recall)) + 1
            n_bits = n_tables * key_bits
            radius = int(bit_mismatches[:, :n_bits].sum(axis=1).max())
            return HammingIndex(
                projection[:, :n_bits], cutoffs[:n_bits], n_tables, radius
            )
    return HammingIndex(projection[:, :0], cutoffs[:0], n_tables=1, radius=0)


def _make_calibration_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate vector pairs with the given cosine similarity.

    Each sampled vector is rotated towards another, because real neighbors differ along the directions
    in which the data varies.
    """
    anchors = rng.choice(sample, _CALIBRATION_PAIRS)
    directions = rng.choice(sample, _CALIBRATION_PAIRS) + rng.normal(
        scale=1e-6, size=anchors.shape
    )
    orthogonal = directions - anchors * np.vecdot(anchors, directions)[:, None]
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-300)
    return anchors, cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal
