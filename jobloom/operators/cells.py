"""Voronoi cells that partition the vector space for nearest-neighbour search."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.operators.sphere import (
    MARGIN,
    fit_centroids,
    find_nearest_centroid,
    to_unit_matrix,
)

SAMPLES_PER_CELL = 32

_ROWS_PER_CHUNK = 2_048


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def _centroid_projections(
    cosines: np.ndarray, assigned_cells: np.ndarray
) -> np.ndarray:
    """Compute ``dot(vector, centroid - assigned centroid)`` for every centroid from vector-to-centroid cosines."""
    return cosines - cosines[np.arange(len(cosines)), assigned_cells, None]


def chunked_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that calls it on chunks small enough to compare against all centroids."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        starts = range(0, len(columns[0]), _ROWS_PER_CHUNK)
        chunks = (
            [column.slice(start, _ROWS_PER_CHUNK) for column in columns]
            for start in starts
        )
        return pa.concat_arrays([func(*chunk) for chunk in chunks])

    return F.arrow_udf(apply_in_chunks, return_type)


@dataclass(frozen=True)
class Cells:
    """Cell centroids, fewer than the square root of the corpus size. Each vector is assigned to the nearest one."""

    centres: Broadcast

    @classmethod
    def fit(cls, corpus: DataFrame, corpus_rows: int, num_cells: int) -> "Cells":
        """Fit centroids with spherical k-means on a few sampled rows per cell. They only partition the work."""
        num_cells = max(1, num_cells)
        sample_size = num_cells * SAMPLES_PER_CELL
        sampled = corpus.filter(
            F.pmod(F.xxhash64("id"), F.lit(corpus_rows)) < sample_size
        )
        vectors = to_unit_matrix(
            sampled.select(F.hash("id").alias("lot"), "vector")
            .toArrow()
            .sort_by("lot")["vector"]
        )
        return cls(
            corpus.sparkSession.sparkContext.broadcast(
                fit_centroids(vectors, num_cells)
            )
        )

    def with_home(self, df: DataFrame) -> DataFrame:
        """Add each ``vector``'s nearest ``cell`` and its ``angle`` to that cell's centroid."""
        centroids = self.centres

        def assign_cell(column: pa.Array) -> pa.Array:
            vectors = to_unit_matrix(column)
            cell = find_nearest_centroid(vectors, centroids.value)
            angle = _angle(np.einsum("ij,ij->i", vectors, centroids.value[cell]))
            return pa.StructArray.from_arrays(
                [cell.astype(np.int32), angle], ["cell", "angle"]
            )

        assigned = df.withColumn(
            "_home", chunked_udf(assign_cell, "cell int, angle double")("vector")
        )
        return assigned.select(*df.columns, "_home.*")

    def clusters(self, avg_size: int) -> Column:
        """Cluster nearby cells, ``avg_size`` per cluster on average. Return an array of cluster ids indexed by cell."""
        centroids = self.centres.value
        return F.lit(
            find_nearest_centroid(
                centroids,
                fit_centroids(centroids, math.ceil(len(centroids) / avg_size)),
            ).tolist()
        )

    def borders(self, assigned: DataFrame) -> Broadcast:
        """Broadcast bounds on how far the rows of each ``cell`` extend towards every other cell.

        The bounds are two matrices indexed by ``[other, cell]``. The first holds the length of the line from the
        cell's centroid to the other centroid, and the second the minimum angle between that line and any row of
        the cell.
        """
        centroids = self.centres
        num_cells = len(self.centres.value)

        def compute_max_projections(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            projections = np.full((num_cells, num_cells), -np.inf)
            for batch in batches:
                for chunk in pa.table(batch).to_batches(_ROWS_PER_CHUNK):
                    cosines = to_unit_matrix(chunk["vector"]) @ centroids.value.T
                    cell_ids = chunk["cell"].to_numpy()
                    np.maximum.at(
                        projections, cell_ids, _centroid_projections(cosines, cell_ids)
                    )
            cell, other = np.nonzero(np.isfinite(projections))
            yield pa.record_batch(
                {"cell": cell, "other": other, "lean": projections[cell, other]}
            )

        per_task = assigned.select("cell", "vector").mapInArrow(
            compute_max_projections, "cell long, other long, lean double"
        )
        maxima = (
            per_task.groupBy("cell", "other").agg(F.max("lean").alias("lean")).toArrow()
        )
        projections = np.full((num_cells, num_cells), -np.inf)
        projections[maxima["other"].to_numpy(), maxima["cell"].to_numpy()] = maxima[
            "lean"
        ].to_numpy()
        distances = np.maximum(
            [
                np.linalg.norm(centroids.value - centroid, axis=1)
                for centroid in centroids.value
            ],
            MARGIN,
        )
        return assigned.sparkSession.sparkContext.broadcast(
            (distances, _angle(projections / distances))
        )

    def visits(
        self, radii: dict[int, float], num_probes: int, borders: Broadcast | None = None
    ) -> Column:
        """Return the cells, among a ``vector``'s ``num_probes`` nearest, that may hold a hit scoring at least ``floor``.

        By the triangle inequality, such a hit is at least ``min_radius`` from the centroid: the query's angle to
        the centroid minus the angle corresponding to ``floor``. Cells with a smaller radius are pruned.

        Radii prune little in high dimensions. ``borders`` apply the same inequality to the line from a cell's
        centroid to the query's nearest centroid, along which the cell's rows vary far less than they do overall.
        """
        centroids = self.centres
        cell_ids = np.array(list(radii), np.int32)
        cell_radii = np.array(list(radii.values()))

        def find_candidate_cells(column: pa.Array, min_score: pa.Array) -> pa.Array:
            cosines = to_unit_matrix(column) @ centroids.value[cell_ids].T
            angles = _angle(cosines)
            search_radius = _angle(min_score.to_numpy() - MARGIN)[:, None]
            min_radius = angles - search_radius
            is_candidate = min_radius <= cell_radii
            if borders is not None:
                nearest_idx = cosines.argmax(axis=1)
                distances, min_angles = (
                    matrix[np.ix_(cell_ids[nearest_idx], cell_ids)]
                    for matrix in borders.value
                )
                is_candidate &= (
                    _angle(-_centroid_projections(cosines, nearest_idx) / distances)
                    + search_radius
                    >= min_angles
                )
            if num_probes < len(cell_ids):
                is_candidate &= (
                    angles
                    <= np.partition(angles, num_probes - 1, axis=1)[
                        :, num_probes - 1, None
                    ]
                )
            offsets = np.r_[0, is_candidate.sum(axis=1).cumsum()].astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets, cell_ids[np.nonzero(is_candidate)[1]]
            )

        return chunked_udf(find_candidate_cells, "array<int>")("vector", "floor")

    def probes_to_reach(self, vector: Column | str, cell: Column | str) -> Column:
        """Return the number of cells a search for ``vector`` must probe, nearest first, to reach ``cell``."""
        centroids = self.centres

        def count_probes(column: pa.Array, target_cell: pa.Array) -> pa.Array:
            cosines = to_unit_matrix(column) @ centroids.value.T
            return pa.array(
                (
                    cosines
                    >= cosines[np.arange(len(cosines)), target_cell.to_numpy(), None]
                ).sum(axis=1)
            )

        return chunked_udf(count_probes, "long")(vector, cell)
