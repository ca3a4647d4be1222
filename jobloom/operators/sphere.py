"""Unit vector normalization, clustering and candidate pruning for bounded batches within a single task."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# This tolerance exceeds the error from single precision and score rounding, so ties are never dropped.
MARGIN = 1e-4
# Below this many pairs, clustering costs more than it saves.
PAIRS_WORTH_GROUPING = 30_000_000

_NUM_CLUSTERS = 16
_SAMPLE_ROWS = 2_048
_ITERATIONS = 8
_ROWS_PER_BATCH = 2_048
_MIN_BLOCK_QUERIES = 96
_MIN_BLOCK_PAIRS = 30_000


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of vectors of equal dimension to a matrix with L2-normalized rows."""
    matrix = np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize ``vectors``. Those with a near-zero norm stay shorter than unit length."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), MARGIN)


def find_nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centroid."""
    offsets = range(0, len(vectors), _ROWS_PER_BATCH)
    return np.concatenate(
        [
            (vectors[i : i + _ROWS_PER_BATCH] @ centroids.T).argmax(axis=1)
            for i in offsets
        ]
    )


def fit_centroids(sample: np.ndarray, k: int) -> np.ndarray:
    """Fit up to ``k`` centroids with spherical k-means, seeded from distinct vectors to avoid duplicate centroids."""
    centroids = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])[:k]]
    for _ in range(_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, find_nearest_centroid(sample, centroids), sample)
        centroids = _normalize_vectors(sums)
    return centroids


def iter_candidate_blocks(
    queries: np.ndarray, corpus: np.ndarray, thresholds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query and corpus index blocks that cover, exactly once, each pair meeting its query's cosine threshold.

    Both sides are clustered around a few centroids. Two vectors are no closer than their projections onto the axis
    between their centroids, and most within-cluster variance is orthogonal to that axis, so most pairs from distant
    clusters are pruned. Nearby clusters come first; the caller can raise ``thresholds`` in place to prune further.
    """
    centroids = _normalize_vectors(corpus.mean(axis=0, keepdims=True))
    if len(queries) * len(corpus) >= PAIRS_WORTH_GROUPING:
        sample = queries[:: math.ceil(len(queries) / _SAMPLE_ROWS)]
        centroids = np.vstack([centroids, fit_centroids(sample, _NUM_CLUSTERS)])
    query_labels = find_nearest_centroid(queries, centroids)
    corpus_labels = find_nearest_centroid(corpus, centroids)
    for cluster in np.unique(query_labels):
        query_idx = np.flatnonzero(query_labels == cluster)
        axes = _normalize_vectors(centroids[cluster] - centroids)
        query_proj = axes @ queries[query_idx].T
        corpus_proj = np.einsum("ij,ij->i", corpus, axes[corpus_labels])
        for corpus_cluster in np.argsort(-centroids @ centroids[cluster]):
            corpus_idx = np.flatnonzero(corpus_labels == corpus_cluster)
            corpus_idx = corpus_idx[np.argsort(corpus_proj[corpus_idx])]
            max_distances = np.sqrt(2 - 2 * (thresholds[query_idx] - MARGIN))
            offsets = np.searchsorted(
                corpus_proj[corpus_idx], query_proj[corpus_cluster] - max_distances
            )
            pending = np.argsort(offsets)[: np.count_nonzero(offsets < len(corpus_idx))]
            while len(pending):
                candidate_idx = corpus_idx[offsets[pending[0]] :]
                block, pending = np.split(
                    pending,
                    [max(_MIN_BLOCK_QUERIES, _MIN_BLOCK_PAIRS // len(candidate_idx))],
                )
                yield query_idx[block], candidate_idx
