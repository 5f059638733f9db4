"""Encode vectors as binary codes using iterative quantisation (ITQ), for multi-index Hamming search.

See Gong and Lazebnik, "Iterative Quantization" (2011), and Norouzi et al., "Fast Search in Hamming Space with
Multi-Index Hashing" (2012). Unit vectors are centred and projected onto their principal components. A learned rotation
moves them close to the vertices of the binary hypercube, which balances the bits. If one rotation yields too few bits,
several are learned from different initialisations. Consecutive substrings of the code serve as hash table keys.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

_PROJECTION_DIMS = 64
_ITERATIONS = 25
_LEAST_CODE_BITS, _LEAST_KEY_BITS = 128, 6
_VECTORS_PER_BUCKET = 64
_CALIBRATION_PAIRS = 4096
_MIN_DENSE_SAMPLES = 3


@dataclass(frozen=True)
class Quantiser:
    """ITQ encoder. Candidate pairs share a key in at least one hash table and are within Hamming ``radius``."""

    centre: np.ndarray
    projection: np.ndarray
    key_bits: int
    tables: int
    radius: int

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of packed 64-bit words."""
        return np.packbits(
            (unit_vectors - self.centre) @ self.projection > 0, axis=1
        ).view(np.uint64)

    def keys(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's bucket key for every hash table."""
        bits = np.unpackbits(codes.view(np.uint8), axis=1)[
            :, : self.tables * self.key_bits
        ]
        return bits.reshape(len(codes), self.tables, self.key_bits) @ (
            1 << np.arange(self.key_bits)
        )


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow when squaring, preserving cosine similarity."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise the vectors, leaving zero vectors unchanged."""
    vectors = rescale_vectors(vectors)
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )


def fit_quantiser(
    sample: np.ndarray, num_vectors: int, threshold: float, recall: float
) -> Quantiser:
    """Fit a quantiser for searching ``num_vectors`` vectors, targeting ``recall`` for pairs at the cosine threshold.

    Key length grows with the vector count to keep bucket sizes stable. The number of hash tables is calibrated
    on synthetic pairs, generated by rotating sample vectors by the threshold angle in a random direction.
    """
    rng = np.random.default_rng(0)
    unit_vectors = normalise_vectors(sample)
    key_bits = max(
        math.ceil(math.log2(max(num_vectors / _VECTORS_PER_BUCKET, 1))), _LEAST_KEY_BITS
    )
    expected_tables = (
        -math.log(1 - recall) / (1 - math.acos(threshold) / math.pi) ** key_bits
    )
    code_bits = max(
        64 * math.ceil(1.5 * expected_tables * key_bits / 64), _LEAST_CODE_BITS
    )
    centre = unit_vectors.mean(axis=0)
    projection = _fit_projection(unit_vectors - centre, code_bits, rng)
    quantiser = Quantiser(centre, projection, key_bits=0, tables=1, radius=code_bits)

    anchors = unit_vectors[rng.integers(len(unit_vectors), size=_CALIBRATION_PAIRS)]
    noise = rng.normal(size=anchors.shape)
    noise = normalise_vectors(
        noise - anchors * (noise * anchors).sum(axis=1, keepdims=True)
    )
    diff_bits = quantiser.codes(anchors) ^ quantiser.codes(
        threshold * anchors + math.sqrt(1 - threshold**2) * noise
    )
    distances = np.bitwise_count(diff_bits).sum(axis=1)
    # Shorten the keys until the target recall is reached. The zero-bit fallback puts all vectors in one bucket.
    for num_bits in range(key_bits, 0, -1):
        candidate = replace(
            quantiser,
            key_bits=num_bits,
            tables=code_bits // num_bits,
            radius=int(distances.max()),
        )
        meets_recall = (
            np.logical_or.accumulate(candidate.keys(diff_bits) == 0, axis=1).mean(
                axis=0
            )
            >= recall
        )
        if meets_recall.any():
            return replace(candidate, tables=int(meets_recall.argmax()) + 1)
    return quantiser


def find_dense_centres(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    """Cluster the sample by cosine similarity and return the normalised centroids of dense clusters, densest first."""
    vectors, centres = normalise_vectors(sample), []
    neighbours = np.array([vectors @ vec >= min_cosine for vec in vectors])
    unassigned = np.ones(len(vectors), bool)
    for seed in np.argsort(-neighbours.sum(axis=1), kind="stable"):
        if (neighbours[seed] & unassigned).sum() >= _MIN_DENSE_SAMPLES:
            centres.append(vectors[neighbours[seed] & unassigned].mean(axis=0))
            unassigned &= ~neighbours[seed]
    return normalise_vectors(np.reshape(centres, (-1, vectors.shape[1])))


def learn_rotation(
    projected: np.ndarray, rng: np.random.Generator, iterations: int = _ITERATIONS
) -> np.ndarray:
    """Fit an ITQ rotation from a random initialisation, alternating binarisation and orthogonal Procrustes updates."""
    rotation, _ = np.linalg.qr(rng.normal(size=(projected.shape[1],) * 2))
    for _ in range(iterations):
        u, _, vh = np.linalg.svd(
            projected.T @ np.where(projected @ rotation > 0, 1.0, -1.0)
        )
        rotation = u @ vh
    return rotation


def _fit_projection(
    centred: np.ndarray, code_bits: int, rng: np.random.Generator
) -> np.ndarray:
    components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -_PROJECTION_DIMS:]
    projected = centred @ components
    rotations = [
        learn_rotation(projected, rng)
        for _ in range(math.ceil(code_bits / components.shape[1]))
    ]
    return components @ np.hstack(rotations)[:, :code_bits]
