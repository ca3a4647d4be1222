"""A two-level partition of the vector space whose leaf size stays constant as the corpus grows.

The corpus is partitioned into sqrt(number of leaves) regions. Each region is split into leaves by a separate k-means
run in its own task. The leaf centroids are stored in a table, so finding a vector's nearest leaves is itself a small
nearest-neighbour search over the centroids in its nearest regions. If that table is small enough, it is broadcast to
avoid shuffling the vectors.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.operators.cells import SAMPLES_PER_CELL, Cells, chunked_udf
from jobloom.operators.cosine import NO_FLOOR, NO_HIT, SCORE_UNITS, score_in_tiles
from jobloom.operators.ranking import collect_ranked_list, top_per_group
from jobloom.operators.sphere import fit_centroids, to_unit_matrix
from jobloom.session import materialize

LEAF_ROWS = 1_024
MAX_BROADCAST_LEAVES = 8_192

# A small corpus gets smaller leaves: this factor times the square root of its row count.
_LEAF_ROWS_PER_ROOT = 4


def region_of(leaf: Column | str) -> Column:
    """Extract the region id from a leaf id."""
    return F.shiftright(leaf, 32)


def _fit_leaf_centroids(sample: pa.Table) -> pa.Table:
    vectors = to_unit_matrix(sample.sort_by("lot")["vector"])
    centroids = fit_centroids(vectors, math.ceil(len(vectors) / SAMPLES_PER_CELL))
    centroids = np.where(centroids.any(axis=1, keepdims=True), centroids, vectors[0])
    region = sample["cell"][0]
    leaf_ids = (region.as_py() << 32) + np.arange(len(centroids))
    return pa.table(
        {
            "cell": pa.repeat(region, len(leaf_ids)),
            "id": leaf_ids,
            "vector": list(centroids),
        }
    )


@dataclass(frozen=True)
class Leaves:
    """A two-level index: the ``regions`` in use, and the ``cell``, ``id`` and ``vector`` of every leaf centroid.

    ``few_centres`` holds the same three columns as arrays, sorted by descending id, if small enough to broadcast.
    """

    regions: Cells
    used_regions: list[int]
    centres: DataFrame
    few_centres: Broadcast | None = None

    @classmethod
    def fit(cls, corpus: DataFrame, corpus_rows: int) -> "Leaves":
        leaf_rows = min(
            LEAF_ROWS, math.ceil(_LEAF_ROWS_PER_ROOT * math.sqrt(corpus_rows))
        )
        regions = Cells.fit(
            corpus, corpus_rows, round(math.sqrt(corpus_rows / leaf_rows))
        )
        sampled = corpus.filter(
            F.pmod(F.xxhash64("id"), F.lit(leaf_rows)) < SAMPLES_PER_CELL
        )
        assigned = regions.with_home(
            sampled.select(F.hash("id").alias("lot"), "vector")
        )
        fitted = assigned.groupBy("cell").applyInArrow(
            _fit_leaf_centroids, "cell int, id long, vector array<double>"
        )
        centroids = materialize(fitted)
        collected = (
            centroids.limit(MAX_BROADCAST_LEAVES + 1)
            .toArrow()
            .sort_by([("id", "descending")])
        )
        if not 0 < len(collected) <= MAX_BROADCAST_LEAVES:
            return cls(
                regions,
                [cell for (cell,) in centroids.select("cell").distinct().collect()],
                centroids,
            )
        cells = collected["cell"].to_numpy()
        broadcast_centroids = corpus.sparkSession.sparkContext.broadcast(
            (cells, collected["id"].to_numpy(), to_unit_matrix(collected["vector"]))
        )
        return cls(regions, np.unique(cells).tolist(), centroids, broadcast_centroids)

    def _nearest_in_place(self, num_regions: int, num_leaves: int) -> Column:
        region_centroids = self.regions.centres
        used_regions = self.used_regions
        leaf_centroids = self.few_centres

        def find_nearest_leaves(column: pa.Array) -> pa.Array:
            vectors, (cells, leaf_ids, centroids) = (
                to_unit_matrix(column),
                leaf_centroids.value,
            )
            cosines = vectors @ region_centroids.value[used_regions].T
            is_probed = (
                cosines
                >= np.sort(cosines, axis=1)[
                    :, -min(num_regions, len(used_regions)), None
                ]
            )
            top_k = np.full((len(vectors), k := min(num_leaves, len(leaf_ids))), NO_HIT)
            for region, query_mask in zip(used_regions, is_probed.T):
                leaf_idx = np.flatnonzero(cells == region)
                scaled_scores = np.rint(
                    vectors[query_mask] @ centroids[leaf_idx].T * SCORE_UNITS
                ).astype(np.int64)
                top_k[query_mask] = np.sort(
                    np.hstack(
                        [top_k[query_mask], scaled_scores * len(leaf_ids) + leaf_idx]
                    ),
                    axis=1,
                )[:, ::-1][:, :k]
            offsets = np.r_[0, (top_k != NO_HIT).sum(axis=1).cumsum()].astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets, leaf_ids[top_k[top_k != NO_HIT] % len(leaf_ids)]
            )

        return chunked_udf(find_nearest_leaves, "array<long>")("vector")

    def with_nearest(
        self, df: DataFrame, num_regions: int, num_leaves: int
    ) -> DataFrame:
        """Add ``leaves`` to materialized ``df``: each row's nearest leaves within its ``num_regions`` nearest regions."""
        if self.few_centres:
            return df.withColumn(
                "leaves", self._nearest_in_place(num_regions, num_leaves)
            )
        nearest_regions = self.regions.visits(
            dict.fromkeys(self.used_regions, math.pi), num_regions
        )
        queries = df.withColumn("floor", F.lit(NO_FLOOR)).withColumn(
            "cell", F.explode(nearest_regions)
        )
        scored = score_in_tiles(queries, self.centres, ["cell"], num_leaves)
        top_leaves = top_per_group(
            scored, ["query_id"], [F.desc("score"), "id"], num_leaves
        )
        leaf_lists = top_leaves.groupBy("query_id").agg(
            collect_ranked_list("id")["id"].alias("leaves")
        )
        return df.join(leaf_lists.withColumnRenamed("query_id", "id"), "id")
