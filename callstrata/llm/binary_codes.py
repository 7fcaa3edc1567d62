"""Binary codes for unit vectors by iterative quantisation (Gong and Lazebnik, 2011)."""

import math
from dataclasses import dataclass

import numpy as np

ITQ_STEPS = 30
MAX_CODE_BITS = 256
MAX_TABLES = 256


@dataclass(frozen=True)
class BinaryEncoder:
    """Encodes vectors as ``tables`` keys of ``key_bits`` bits. Candidates share a key and are within Hamming ``radius``."""

    centre: np.ndarray
    projection: np.ndarray
    key_bits: int
    radius: int

    @property
    def tables(self) -> int:
        return self.projection.shape[1] // self.key_bits

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's code as one integer key per table. Uses random hyperplanes on a dimension mismatch."""
        dimension = vectors.shape[1]
        if dimension == len(self.centre):
            projected = (vectors - self.centre) @ self.projection
        else:
            projected = vectors @ np.random.default_rng(dimension).standard_normal(
                (dimension, self.projection.shape[1])
            )
        return (projected > 0).reshape(len(vectors), self.tables, self.key_bits) @ (
            1 << np.arange(self.key_bits)
        )


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row, first dividing by its largest absolute value to avoid overflow when squaring."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def learn_rotation(projected: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn the ITQ rotation that minimises the quantisation error of centred points, from a random initialisation."""
    rotation = np.linalg.qr(rng.standard_normal((projected.shape[1],) * 2))[0]
    for _ in range(ITQ_STEPS):
        codes = np.where(projected @ rotation > 0, 1.0, -1.0)
        # Regularise towards the previous rotation to stabilise zero-variance directions.
        u, _, vt = np.linalg.svd(projected.T @ codes + 1e-6 * rotation)
        rotation = u @ vt
    return rotation


def train_encoder(
    sample: np.ndarray, key_bits: int, min_cosine: float, recall: float
) -> BinaryEncoder:
    """Train an encoder with enough hash tables to reach ``recall`` on pairs with similarity exactly ``min_cosine``.

    Recall is estimated on the sampled unit vectors and copies rotated by that angle. The code is extended with
    independently initialised rotations. Keys are shortened if ``MAX_TABLES`` tables cannot reach the target.
    """
    rng = np.random.default_rng(0)
    sample = _drop_near_duplicates(sample, min_cosine)
    originals = np.resize(
        sample, (max(len(sample), math.ceil(4 / (1 - recall))), sample.shape[1])
    )
    pairs = np.stack([originals, _rotate_randomly(originals, min_cosine, rng)]) - (
        centre := sample.mean(axis=0)
    )
    pca_axes = np.linalg.eigh((sample - centre).T @ (sample - centre))[1][
        :, -MAX_CODE_BITS:
    ]
    projection = np.zeros((len(centre), 0))
    bit_flips = np.zeros((len(originals), 0), bool)
    for bits in range(key_bits, 0, -1):
        matched = np.zeros(len(originals), bool)
        for code_length in range(bits, bits * MAX_TABLES + 1, bits):
            while projection.shape[1] < code_length:
                hyperplanes = pca_axes @ learn_rotation(
                    (sample - centre) @ pca_axes, rng
                )
                projection = np.hstack([projection, hyperplanes])
                bit_flips = np.hstack(
                    [bit_flips, np.not_equal(*(pairs @ hyperplanes > 0))]
                )
            matched |= ~bit_flips[:, code_length - bits : code_length].any(axis=1)
            if matched.mean() >= recall:
                distances = bit_flips[:, :code_length].sum(axis=1)
                return BinaryEncoder(
                    centre,
                    projection[:, :code_length],
                    bits,
                    math.ceil(distances.max() + 2 * distances.std()),
                )
    raise ValueError(
        f"no index reaches a recall of {recall} at a cosine of {min_cosine}"
    )


def _drop_near_duplicates(
    sample: np.ndarray, min_cosine: float, batch_size: int = 256
) -> np.ndarray:
    """Drop near-duplicates of earlier rows. A large cluster would dominate the mean and be split across buckets."""
    is_duplicate = [
        np.tril(
            sample[start : start + batch_size] @ sample.T >= min_cosine, start - 1
        ).any(axis=1)
        for start in range(0, len(sample), batch_size)
    ]
    return sample[~np.concatenate(is_duplicate)]


def _rotate_randomly(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector in a random direction so that its cosine similarity to the original is ``cosine``."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal
