"""Lloyd's k-means with custom initial assignments, which MLlib's DataFrame API does not support.

All sums use fixed-point integers. Unlike floating-point sums they do not depend on row order, so the clusters
are the same regardless of how the data is partitioned.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Centroids = dict[int, tuple[float, ...]]
FeatureReader = Callable[[pa.RecordBatch], np.ndarray]

# Each value is summed as an integer part and three 24-bit fractional digits, which allows 2^39 rows without overflow.
_DIGIT_BASE = 2**24
_NUM_DIGITS = 4


def _digit_sums(values: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the column sums of a matrix for each fixed-point digit, most significant first."""
    for _ in range(_NUM_DIGITS):
        digits = np.rint(values)
        yield digits.astype(np.int64).sum(axis=0)
        values = (values - digits) * _DIGIT_BASE


def _compute_cluster_means(
    points: DataFrame, get_values: FeatureReader, get_clusters: FeatureReader
) -> Centroids:
    """Compute each cluster's mean. Rows are pre-aggregated map-side, so only a few sums per cluster are shuffled."""
    digit_columns = [f"place_{position}" for position in range(_NUM_DIGITS)]
    column_names = ["cluster", "axis", "rows", *digit_columns]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = get_values(batch)
            clusters = get_clusters(batch)
            axes = np.arange(values.shape[1], dtype=np.int64)
            for cluster in np.unique(clusters):
                members = values[clusters == cluster]
                keys_and_counts = [
                    np.full_like(axes, cluster),
                    axes,
                    np.full_like(axes, len(members)),
                ]
                yield pa.record_batch(
                    [*keys_and_counts, *_digit_sums(members)], column_names
                )

    partial_sums = points.mapInArrow(
        compute_partial_sums, ", ".join(f"{name} long" for name in column_names)
    )
    centroids: Centroids = {}
    for cluster, _, count, *digits in sorted(
        partial_sums.groupBy("cluster", "axis").sum("rows", *digit_columns).collect()
    ):
        total = sum(
            digit * _DIGIT_BASE**position
            for position, digit in enumerate(reversed(digits))
        )
        centroids[cluster] = (
            *centroids.get(cluster, ()),
            total / (count * _DIGIT_BASE ** (_NUM_DIGITS - 1)),
        )
    return centroids


def _fit_standardizer(points: DataFrame, features: Sequence[str]) -> FeatureReader:
    """Return a reader that scales ``features`` to mean 0 and sample standard deviation 1. Constant features become 0."""

    def read_features(batch: pa.RecordBatch) -> np.ndarray:
        return np.column_stack(
            [batch[name].to_numpy().astype(float) for name in features]
        )

    def compute_mean(get_values: FeatureReader) -> np.ndarray:
        return np.array(
            _compute_cluster_means(
                points, get_values, lambda batch: np.zeros(len(batch), int)
            )[0]
        )

    count, *ranges = points.agg(
        F.count("*"), *(F.max(name) - F.min(name) for name in features)
    ).first()
    mean = compute_mean(read_features)
    has_variance = np.array(ranges) > 0
    # Dividing by the range first keeps the sum of squares small.
    scale = np.where(has_variance, ranges, 1.0)
    variance = (
        compute_mean(lambda batch: ((read_features(batch) - mean) / scale) ** 2)
        * count
        / max(count - 1, 1)
    )
    stddev = np.where(has_variance, scale * np.sqrt(variance), np.inf)
    return lambda batch: (read_features(batch) - mean) / stddev


def run_lloyd_kmeans(
    points: DataFrame, features: Sequence[str], max_iterations: int
) -> DataFrame:
    """Refine the ``cluster_id`` of materialized ``points``, and add the ``distance`` to the final centroid.

    Distances use standardized ``features``. Each iteration is one scan. Empty clusters are dropped, and ties go
    to the lowest cluster id. Unchanged centroids mean that the assignments have converged.
    """
    with_distance = points.withColumn("distance", F.lit(0.0))
    if points.isEmpty():
        return with_distance
    features_df = points.select("cluster_id", *features)
    standardize = _fit_standardizer(features_df, features)

    def compute_distances(centroids: Centroids, batch: pa.RecordBatch) -> np.ndarray:
        values = standardize(batch)
        return np.stack(
            [
                np.linalg.norm(values - centroid, axis=1)
                for centroid in centroids.values()
            ]
        )

    def assign_clusters(centroids: Centroids, batch: pa.RecordBatch) -> np.ndarray:
        return np.array(list(centroids), np.int32)[
            compute_distances(centroids, batch).argmin(axis=0)
        ]

    centroids = _compute_cluster_means(
        features_df, standardize, lambda batch: batch["cluster_id"].to_numpy()
    )
    for _ in range(max_iterations - 1):
        new_centroids = _compute_cluster_means(
            features_df, standardize, partial(assign_clusters, centroids)
        )
        if new_centroids == centroids:
            break
        centroids = new_centroids

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            predictions = {
                "cluster_id": assign_clusters(centroids, batch),
                "distance": compute_distances(centroids, batch).min(axis=0),
            }
            yield pa.record_batch(
                dict(zip(batch.schema.names, batch.columns)) | predictions
            )

    return points.mapInArrow(predict, with_distance.schema)
