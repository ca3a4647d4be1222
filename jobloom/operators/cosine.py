"""Cosine similarity scoring of queries against a corpus inside Spark tasks, keeping each query's top-k hits."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.operators.sphere import MARGIN, iter_candidate_blocks, to_unit_matrix
from jobloom.operators.tiles import search_tiles

NO_FLOOR = -2.0
NO_HIT = np.iinfo(np.int64).min
SCORE_UNITS = 1_000_000
# Vectors are processed in chunks of this many components, regardless of row count and dimensionality.
VALUES_PER_STEP = 1_500_000

_STRIPES_PER_HIT = 8
_HIT_COLUMNS = ["query_id", "id", "score", "cosine"]

# Slices of corpus rows, each paired with the indices of the queries that search it.
_Sections = Iterable[tuple[slice, slice | np.ndarray]]
_ALL_PAIRS = ((slice(None), slice(None)),)


def _top_k_candidates(
    approx_scores: np.ndarray, min_scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the row indices of a corpus-by-query matrix of approximate cosines that may be in any query's top ``k``.

    The k-th highest of the maxima of a few stripes of rows is a lower bound on the k-th highest value. It is
    much cheaper than a partial sort, and only slightly more than ``k`` rows meet it.
    """
    num_stripes = min(len(approx_scores), k * _STRIPES_PER_HIT)
    if num_stripes >= k:
        maxima = (
            approx_scores[: len(approx_scores) // num_stripes * num_stripes]
            .reshape(-1, num_stripes, approx_scores.shape[1])
            .max(axis=0)
        )
        min_scores = np.maximum(min_scores, np.partition(maxima, -k, axis=0)[-k])
    is_candidate = approx_scores >= (min_scores - MARGIN).astype(np.float32)
    return np.unique(np.flatnonzero(is_candidate) // approx_scores.shape[1])


def _iter_normalized_chunks(
    vectors: pa.ChunkedArray,
) -> Iterator[tuple[slice, np.ndarray]]:
    """Split a non-empty vector column into even chunks, yielding each chunk's row slice and unit vectors."""
    chunk_size = math.ceil(
        len(vectors) / math.ceil(len(vectors) * len(vectors[0]) / VALUES_PER_STEP)
    )
    for start in range(0, len(vectors), chunk_size):
        yield slice(start, start + chunk_size), to_unit_matrix(
            vectors.slice(start, chunk_size)
        )


def _update_top_k(
    top_k: np.ndarray,
    min_scores: np.ndarray,
    queries: np.ndarray,
    vectors: np.ndarray,
    id_ranks: np.ndarray,
    size: int,
) -> None:
    """Merge better hits from ``vectors`` into ``top_k`` and raise ``min_scores`` to match, both in place.

    Candidate pairs are prefiltered in single precision, and only those that pass are rescored in double precision.
    Each hit is packed into one integer from its score and its vector's rank among ``size`` descending ids, so a
    partial sort breaks ties no matter how many scores are equal.
    """
    k = top_k.shape[1]
    queries_f32 = queries.astype(np.float32)
    vectors_f32 = vectors.astype(np.float32)
    for query_idx, corpus_idx in iter_candidate_blocks(
        queries_f32, vectors_f32, min_scores
    ):
        candidates = corpus_idx[
            _top_k_candidates(
                vectors_f32[corpus_idx] @ queries_f32[query_idx].T,
                min_scores[query_idx],
                k,
            )
        ]
        if len(candidates):
            scaled_scores = np.rint(
                queries[query_idx] @ vectors[candidates].T * SCORE_UNITS
            ).astype(np.int64)
            hits = np.hstack(
                [top_k[query_idx], scaled_scores * size + id_ranks[candidates]]
            )
            top_k[query_idx] = np.partition(hits, -k, axis=1)[:, -k:]
            min_scores[query_idx] = np.maximum(
                min_scores[query_idx], top_k[query_idx, 0] // size / SCORE_UNITS
            )


def _pairwise_cosines(
    queries: np.ndarray,
    query_idx: np.ndarray,
    corpus: pa.ChunkedArray,
    corpus_idx: np.ndarray,
) -> np.ndarray:
    """Compute the cosine similarity of each pair of rows given by ``query_idx`` and ``corpus_idx``."""
    cosines = np.empty(len(corpus_idx))
    for chunk, vectors in _iter_normalized_chunks(corpus):
        pairs = np.flatnonzero((corpus_idx >= chunk.start) & (corpus_idx < chunk.stop))
        for batch in np.array_split(
            pairs, 1 + 2 * len(pairs) * queries.shape[1] // VALUES_PER_STEP
        ):
            cosines[batch] = np.einsum(
                "ij,ij->i",
                queries[query_idx[batch]],
                vectors[corpus_idx[batch] - chunk.start],
            )
    return cosines


def _iter_key_slices(
    key_lists: pa.ChunkedArray, sorted_keys: pa.ChunkedArray
) -> _Sections:
    query_keys = pc.list_flatten(key_lists).to_numpy()
    query_idx = np.arange(len(key_lists)).repeat(pc.list_value_length(key_lists))
    for key, start, count in zip(
        *np.unique(sorted_keys, return_index=True, return_counts=True)
    ):
        if len(matching_idx := query_idx[query_keys == key]):
            yield slice(start, start + count), matching_idx


def _search_top_k(
    query_ids: pa.Array,
    queries: np.ndarray,
    min_scores: np.ndarray,
    corpus: pa.Table,
    k: int,
    sections: _Sections = _ALL_PAIRS,
) -> pa.Table:
    """Return each query's top ``k`` hits that meet its minimum score, raising ``min_scores`` in place to the k-th score."""
    size = len(corpus)
    id_order = (
        pc.sort_indices(corpus, [("id", "descending")]).to_numpy().astype(np.int64)
    )
    id_ranks = np.argsort(id_order)
    top_k = np.full((len(queries), k), NO_HIT)
    for section, query_rows in sections:
        section_top_k = top_k[query_rows]
        section_min_scores = min_scores[query_rows]
        for chunk, vectors in _iter_normalized_chunks(corpus["vector"][section]):
            _update_top_k(
                section_top_k,
                section_min_scores,
                queries[query_rows],
                vectors,
                id_ranks[section][chunk],
                size,
            )
        top_k[query_rows], min_scores[query_rows] = section_top_k, section_min_scores
    query_idx, hit_idx = np.nonzero(
        top_k // size >= np.rint(min_scores[:, None] * SCORE_UNITS)
    )
    scaled_scores = top_k[query_idx, hit_idx] // size
    corpus_idx = id_order[top_k[query_idx, hit_idx] % size]
    cosines = _pairwise_cosines(queries, query_idx, corpus["vector"], corpus_idx)
    return pa.table(
        [
            query_ids.take(query_idx),
            corpus["id"].take(corpus_idx),
            scaled_scores / SCORE_UNITS,
            cosines,
        ],
        _HIT_COLUMNS,
    )


def _hit_schema(queries: DataFrame, corpus: DataFrame) -> str:
    query_id_type, corpus_id_type = (
        df.schema["id"].dataType.simpleString() for df in (queries, corpus)
    )
    return f"query_id {query_id_type}, id {corpus_id_type}, score double, cosine double"


def score_in_tiles(
    queries: DataFrame, corpus: DataFrame, keys: list[str], k: int
) -> DataFrame:
    """Return each query's top ``k`` hits in every tile of its key, with the ``cosine`` and its rounded ``score``.

    Queries may include a ``floor`` column with the minimum score for a hit.

    A query that searches many values of a single key need not be shuffled once per value. Both sides may include
    the ``bundle`` that the value belongs to, with each query listing its values for that bundle in ``bundled``. The
    query is then shuffled once per bundle, is scored against the same rows, and gets its top hits across those values.
    """
    (section_key,) = keys if "bundled" in queries.columns else (None,)

    def search_tile(
        query_tile: pa.Table, corpus_tile: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        min_scores = query_tile["floor"].to_numpy().copy()
        for chunk, vectors in _iter_normalized_chunks(query_tile["vector"]):
            sections = (
                _iter_key_slices(query_tile["bundled"][chunk], corpus_tile[section_key])
                if section_key
                else _ALL_PAIRS
            )
            yield from _search_top_k(
                query_tile["id"][chunk],
                vectors,
                min_scores[chunk],
                corpus_tile,
                k,
                sections,
            ).to_batches()

    min_score = (
        "floor" if "floor" in queries.columns else F.lit(NO_FLOOR).alias("floor")
    )
    if section_key:
        bundle_queries = queries.where(F.col(section_key) == F.col("bundled")[0])
        left = bundle_queries.select("bundle", "bundled", "id", "vector", min_score)
        right = corpus.select("bundle", section_key, "id", "vector")
    else:
        left = queries.select(*keys, "id", "vector", min_score)
        right = corpus.select(*keys, "id", "vector")
    return search_tiles(
        left,
        right,
        ["bundle"] if section_key else keys,
        search_tile,
        _hit_schema(queries, corpus),
        section_key,
    )


def score_with_broadcast(query_table: pa.Table, corpus: DataFrame, k: int) -> DataFrame:
    """Score like ``score_in_tiles`` keyed on ``scope``, but broadcast a small query set to avoid a corpus shuffle."""
    spark = corpus.sparkSession
    query_scopes = spark.createDataFrame(query_table.select(["id", "scope"]))
    broadcast_queries = spark.sparkContext.broadcast(query_table)

    def group_indices_by_scope(table: pa.Table) -> dict[str, np.ndarray]:
        return table.select(["scope"]).to_pandas().groupby("scope").indices

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = broadcast_queries.value
        if not len(queries):
            return
        vectors = to_unit_matrix(queries["vector"])
        query_idx_by_scope = group_indices_by_scope(queries)
        min_scores = {
            scope: np.full(len(indices), NO_FLOOR)
            for scope, indices in query_idx_by_scope.items()
        }
        for batch in map(pa.table, batches):
            for scope, corpus_idx in group_indices_by_scope(batch).items():
                query_idx = query_idx_by_scope[scope]
                hits = _search_top_k(
                    queries["id"].take(query_idx),
                    vectors[query_idx],
                    min_scores[scope],
                    batch.take(corpus_idx),
                    k,
                )
                yield from hits.to_batches()

    filtered_corpus = corpus.join(
        F.broadcast(query_scopes.select("scope")), "scope", "left_semi"
    )
    return filtered_corpus.select("scope", "id", "vector").mapInArrow(
        search_partition, _hit_schema(query_scopes, corpus)
    )
