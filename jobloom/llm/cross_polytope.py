"""Cross-polytope LSH: hash each vector to its nearest signed axis after a random rotation."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ROTATION_ROUNDS = 3


def hadamard(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in log(d) passes. d must be a power of two."""
    dimension, n_columns = matrix.shape
    result = np.ascontiguousarray(matrix * dimension**-0.5)
    stride = 1
    while stride < dimension:
        pairs = result.reshape(dimension // (2 * stride), 2, stride * n_columns)
        pairs[:, 0], pairs[:, 1] = pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]
        stride *= 2
    return result


def _top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest scores of each row in descending order, and their column indices."""
    if k == 1:
        indices = scores.argmax(axis=1, keepdims=True)
    else:
        indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(scores, indices, axis=1), indices


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Hashes vectors of length ``dimension`` into ``tables`` independent hash tables of ``2 ** bits`` buckets each.

    A bucket id concatenates the nearest axes of several polytopes; the last uses only as many axes as the remaining
    bits allow. Each polytope has its own pseudo-random rotation: three rounds of sign flips and a Hadamard transform.
    """

    dimension: int
    bits: int
    tables: int
    seed: int = 0

    def _closeness(self, unit_vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield the projection of every vector onto every signed axis, for each polytope of a table."""
        padded_dim = len(unit_vectors)
        for bit_offset in range(0, self.bits, padded_dim.bit_length()):
            rng = np.random.default_rng([self.seed, table, bit_offset])
            rotated = unit_vectors
            for signs in rng.choice(
                np.float32([-1, 1]), (_ROTATION_ROUNDS, padded_dim, 1)
            ):
                rotated = hadamard(rotated * signs)
            projections = rotated[: 2 ** (self.bits - bit_offset - 1)].T
            yield np.hstack([projections, -projections])

    def probes(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the ``n_probes`` buckets most likely to contain each vector's neighbours, its own bucket first.

        The result is indexed by ``[vector, table, probe]``. Vectors must be nonzero. Ids are unique across tables.
        """
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.zeros(
            (1 << (self.dimension - 1).bit_length(), len(vectors)), np.float32
        )
        unit_vectors[: self.dimension] = scaled.T / np.linalg.norm(scaled, axis=1)
        buckets_by_table = []
        for table in range(self.tables):
            scores = np.zeros((len(vectors), 1), np.float32)
            buckets = np.full((len(vectors), 1), table)
            for projections in self._closeness(unit_vectors, table):
                axis_scores, axes = _top_k(projections, n_probes)
                # Prune candidates: the i-th best prefix with the j-th best axis is dominated by i * j - 1 other pairs.
                ranks = np.outer(
                    np.arange(1, scores.shape[1] + 1),
                    np.arange(1, axis_scores.shape[1] + 1),
                )
                prefix, axis = np.nonzero(ranks <= n_probes)
                scores, best = _top_k(
                    scores[:, prefix] + axis_scores[:, axis], n_probes
                )
                buckets = np.take_along_axis(
                    buckets[:, prefix] * projections.shape[1] + axes[:, axis],
                    best,
                    axis=1,
                )
            buckets_by_table.append(buckets)
        return np.stack(buckets_by_table, axis=1)
