"""Approximate maximum inner product search using multiprobe cross-polytope LSH with exact reranking.

Each row is indexed in one bucket per hash table, and each query probes several buckets per table. Rows and queries
are equi-joined on the bucket, and each task scores its pairs and emits only the top k per query. The bucket count
scales with the row count, and the probe count is calibrated against brute-force search on a sample of the queries.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.llm.batches import to_list_array, run_bounds, rebatch_by_key
from jobloom.llm.columns import named
from jobloom.llm.cross_polytope import CrossPolytopeHash
from jobloom.llm.storage import stored
from jobloom.operators.joins import adaptive_lookup_join
from jobloom.operators.ranking import top_per_group
from jobloom.session import materialize

TILE_ROWS = 1024

_PROBE_BATCH_SIZE = 1 << 11
_TOP_K_SCHEMA = "query_id long, ids array<long>, scores array<double>"


@dataclass(frozen=True)
class SearchSettings:
    """LSH search parameters. ``recall`` is the target recall, measured on ``calibration_queries`` sampled queries."""

    tables: int = 16
    bucket_rows: int = 64
    recall: float = 0.95
    calibration_queries: int = 256
    seed: int = 0


class _Hits(NamedTuple):
    query_ids: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    def take(self, indices: np.ndarray) -> "_Hits":
        return _Hits(*(column[indices] for column in self))

    def as_lists(self) -> pa.RecordBatch:
        bounds = run_bounds(self.query_ids)
        columns = (
            self.query_ids[bounds[:-1]],
            to_list_array(self.ids, bounds),
            to_list_array(self.scores, bounds),
        )
        return pa.record_batch(list(columns), ["query_id", "ids", "scores"])


def _top_k_hits(partial_hits: Iterable[_Hits], k: int) -> _Hits:
    """Return the top ``k`` distinct ids per query, ordered by descending score and then ascending id."""
    hits = _Hits(*map(np.concatenate, zip(*partial_hits)))
    hits = hits.take(np.lexsort((-hits.scores, hits.ids, hits.query_ids)))
    hits = hits.take(np.union1d(run_bounds(hits.ids), run_bounds(hits.query_ids))[:-1])
    hits = hits.take(np.lexsort((-hits.scores, hits.query_ids)))
    bounds = run_bounds(hits.query_ids)
    return hits.take(
        np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds)) < k
    )


def _score_candidates(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> _Hits:
    """Return the pairs that may rank in the top ``k``. Unlike matmul, einsum is bitwise reproducible across batches."""
    scores = np.einsum("qd,vd->qv", queries, vectors)
    not_self = query_ids[:, None] != ids
    scores[~not_self | np.isnan(scores)] = -np.inf
    n_keep = k + len(ids) - len(set(ids.tolist()))
    cutoff = (
        np.partition(scores, -n_keep, axis=1)[:, [-n_keep]]
        if len(ids) > n_keep
        else -np.inf
    )
    rows, columns = np.nonzero(not_self & (scores >= cutoff))
    return _Hits(query_ids[rows], ids[columns], scores[rows, columns])


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors)
    )
    return matrix


def _filter_valid_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    values = F.col("vector")
    is_finite = F.forall(
        values, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    renamed = rows.select(
        named(vec_id).cast("long").alias("id"), named(vector).alias("vector")
    )
    return renamed.filter(
        F.col("id").isNotNull() & is_finite & F.exists(values, lambda value: value != 0)
    ).distinct()


def _assign_buckets(hasher: CrossPolytopeHash, n_probes: int) -> Column:
    def compute_buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        step = max(16, _PROBE_BATCH_SIZE // n_probes)
        for chunk in (
            batch[start : start + step]
            for batch in batches
            for start in range(0, len(batch), step)
        ):
            buckets = hasher.probes(_to_matrix(chunk, hasher.dimension), n_probes)
            yield to_list_array(
                buckets.ravel(), np.arange(len(buckets) + 1) * buckets[0].size
            )

    return F.arrow_udf(compute_buckets, "array<long>")("vector").alias("buckets")


def _merge_top_k(partial_top_k: DataFrame, k: int) -> DataFrame:
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "query_id"):
            query_ids = np.repeat(
                table["query_id"].to_numpy(),
                pc.list_value_length(table["ids"]).to_numpy(),
            )
            hits = _Hits(
                query_ids,
                *(pc.list_flatten(table[name]).to_numpy() for name in ("ids", "scores"))
            )
            yield _top_k_hits([hits], k).as_lists()

    return (
        partial_top_k.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge, _TOP_K_SCHEMA)
    )


def _calibrate_probes(
    index: DataFrame, sample: pa.Table, hasher: CrossPolytopeHash, k: int, recall: float
) -> int:
    """Return the minimum number of probes per table that achieves ``recall`` on the sampled queries."""
    query_ids = sample["id"].to_numpy()
    queries = _to_matrix(sample["vector"], hasher.dimension)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = []
        for batch in batches:
            ids = batch["id"].to_numpy()
            vectors = _to_matrix(batch["vector"], hasher.dimension)
            top_k = [
                _top_k_hits(
                    [*top_k, _score_candidates(query_ids, queries, ids, vectors, k)], k
                )
            ]
        yield from (hits.as_lists() for hits in top_k)

    ground_truth = _merge_top_k(
        index.select("id", "vector").mapInArrow(search_brute_force, _TOP_K_SCHEMA), k
    )
    # Safe to broadcast: at most k rows for each of a fixed number of queries.
    pairs = F.broadcast(ground_truth.select("query_id", F.explode("ids").alias("id")))
    neighbours = (
        index.join(pairs, "id")
        .dropDuplicates(["query_id", "id"])
        .select("query_id", "buckets")
        .toArrow()
    )
    if not len(neighbours):
        return 1
    query_indices = pc.index_in(neighbours["query_id"], sample["id"]).to_numpy()
    neighbour_buckets = (
        pc.list_flatten(neighbours["buckets"]).to_numpy().reshape(-1, hasher.tables, 1)
    )
    max_probes, required_probes = 1, math.inf
    while required_probes > max_probes:
        max_probes *= 4
        probes_to_first_hit = []
        for query_index, probed_buckets in enumerate(
            hasher.probes(queries, max_probes)
        ):
            is_hit = (
                neighbour_buckets[query_indices == query_index] == probed_buckets
            ).any(axis=1)
            probes_to_first_hit.extend(
                np.where(is_hit.any(axis=1), is_hit.argmax(axis=1), max_probes) + 1
            )
        required_probes = int(np.quantile(probes_to_first_hit, recall, method="higher"))
    return required_probes


def _search(
    index: DataFrame,
    queries: DataFrame,
    hasher: CrossPolytopeHash,
    n_probes: int,
    k: int,
) -> DataFrame:
    """Return the top ``k`` hits per query. Skewed buckets are salted on both sides and scored in separate tiles."""
    query_rows = stored(
        queries.select(
            "id", "vector", _assign_buckets(hasher, n_probes), F.lit(True).alias("asks")
        )
    )
    combined = query_rows.unionByName(index.withColumn("asks", F.lit(False)))
    exploded = combined.select(
        "id", "vector", "asks", F.explode("buckets").alias("bucket")
    )
    is_query = F.col("asks")
    salt_counts = [
        F.ceil(F.count_if(side) / TILE_ROWS).alias(name)
        for name, side in (("wide", is_query), ("high", ~is_query))
    ]
    skewed_buckets = materialize(
        exploded.groupBy("bucket").agg(*salt_counts).filter("wide * high > 1")
    )
    with_salt_counts = adaptive_lookup_join(
        exploded, skewed_buckets, ["bucket"], "left"
    ).fillna(1, ["wide", "high"])

    def explode_salts(count_col: str, is_split_side: Column) -> Column:
        all_salts = F.sequence(F.lit(0), F.col(count_col) - 1)
        return F.explode(
            F.when(
                is_split_side, F.array(F.pmod(F.xxhash64("id", "vector"), count_col))
            ).otherwise(all_salts)
        )

    def score_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "tile"):
            ids, vectors = table["id"].to_numpy(), _to_matrix(
                table["vector"], hasher.dimension
            )
            bounds = run_bounds(table["tile"].to_numpy())
            query_starts = bounds[1:] - np.add.reduceat(
                table["asks"].to_numpy(), bounds[:-1], dtype=np.int64
            )
            tile_hits = (
                _score_candidates(
                    ids[split:stop],
                    vectors[split:stop],
                    ids[start:split],
                    vectors[start:split],
                    k,
                )
                for start, split, stop in zip(bounds, query_starts, bounds[1:])
            )
            yield _top_k_hits(tile_hits, k).as_lists()

    salted = with_salt_counts.withColumn(
        "x", explode_salts("wide", is_query)
    ).withColumn("y", explode_salts("high", ~is_query))
    tiled = salted.select(
        F.xxhash64("bucket", "x", "y").alias("tile"), "asks", "id", "vector"
    )
    partial_top_k = (
        tiled.repartition("tile")
        .sortWithinPartitions("tile", "asks")
        .mapInArrow(score_tiles, _TOP_K_SCHEMA)
    )
    return stored(_merge_top_k(partial_top_k, k))


def find_nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Find each query's approximate top ``k`` rows by inner product, excluding rows with the query's own id.

    Returns ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``, the double-precision inner product of the
    original vectors. Ties are broken by ascending id. Queries with too few hits are retried with more probes, so a
    corpus of fewer than ``k`` rows is returned in full.

    Rows are ignored if their id is null, or their vector is null, all zeros, or contains a null or non-finite value.
    Shorter vectors are zero-padded. Rows are deduplicated, and an id with several vectors gets its highest score.
    Other columns are not read.
    """
    filter_valid = partial(_filter_valid_vectors, vec_id=vec_id, vector=vector)
    # Identical vectors tie, so only their k + 1 smallest ids can appear in a result and the rest can be dropped.
    rows = stored(
        top_per_group(filter_valid(corpus), ["vector"], ["id"], k + 1).drop("rank")
    )
    pending_queries = stored(filter_valid(queries))
    n_rows = rows.count()
    dimension = rows.union(pending_queries).agg(F.max(F.size("vector"))).first()[0]
    bits = round(math.log2(max(1, n_rows / settings.bucket_rows)))
    hasher = CrossPolytopeHash(
        dimension or 1, bits, settings.tables if bits else 1, settings.seed
    )
    index = stored(rows.select("id", "vector", _assign_buckets(hasher, 1)))

    sample = (
        pending_queries.orderBy(F.xxhash64("id", "vector"))
        .limit(settings.calibration_queries)
        .toArrow()
    )
    n_probes = _calibrate_probes(index, sample, hasher, k, settings.recall)
    top_k = _search(index, pending_queries, hasher, n_probes, k)
    while n_probes < 2**bits:
        complete = top_k.filter(F.size("ids") >= k)
        pending_queries = materialize(
            pending_queries.join(
                complete, F.col("id") == F.col("query_id"), "left_anti"
            )
        )
        if pending_queries.isEmpty():
            break
        n_probes *= 4
        top_k = complete.union(_search(index, pending_queries, hasher, n_probes, k))
    ranked = top_k.select(
        "query_id", "scores", F.posexplode("ids").alias("place", "vec_id")
    )
    score = F.col("scores")[F.col("place")]
    return ranked.select(
        "query_id", (F.col("place") + 1).alias("rank"), "vec_id", score.alias("score")
    )
