import math

import numpy as np
import pyarrow as pa
import pytest

from jobloom.llm.cross_polytope import CrossPolytopeHash, hadamard
from jobloom.llm.jobs import embedding_neighbours, read_table
from jobloom.llm.nearest import SearchSettings, find_nearest_neighbours
from tests.compare import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns


def embeddings(spark, rows):
    ids, vectors = zip(*rows) if rows else ((), ())
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def recall(hits, vectors, k):
    """Validate the scores and order of ``hits`` and return recall@k. IDs are row indices into ``vectors``."""
    vectors = np.float32(vectors).astype(float)
    true_positives = 0
    for start in range(0, len(hits), k):
        query_ids, ranks, neighbour_ids, scores = map(
            list, zip(*hits[start : start + k])
        )
        (query_id,) = set(query_ids)
        exact_scores = (vectors * vectors[query_id]).sum(axis=1)
        assert ranks == list(range(1, k + 1)) and query_id not in neighbour_ids
        assert scores == pytest.approx(exact_scores[neighbour_ids], rel=1e-12)
        assert neighbour_ids == sorted(
            set(neighbour_ids), key=lambda vec_id: (-exact_scores[vec_id], vec_id)
        )
        exact_scores[query_id] = -math.inf
        true_positives += len(
            set(neighbour_ids) & set(np.argsort(-exact_scores, kind="stable")[:k])
        )
    return true_positives / len(hits)


def test_transform_matches_hadamard_matrix():
    matrix = np.array(
        [
            [(-1) ** (row & column).bit_count() for column in range(8)]
            for row in range(8)
        ]
    )
    assert hadamard(np.eye(8)) == pytest.approx(matrix / math.sqrt(8))


def test_probe_sequence_has_stable_prefix_and_covers_all_buckets():
    hasher = CrossPolytopeHash(dimension=6, bits=9, tables=2)
    vectors = np.random.default_rng(0).normal(size=(30, 6))
    all_probes = hasher.probes(vectors, 1000)
    assert all(sorted(buckets.ravel()) == list(range(1024)) for buckets in all_probes)
    for n_probes in (1, 7, 40):
        assert (
            hasher.probes(vectors * 4, n_probes) == all_probes[:, :, :n_probes]
        ).all()


def test_recall_on_sample_data(spark, large_sample_dir):
    vectors = (
        read_table(spark, large_sample_dir, "embeddings")
        .toArrow()
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    hits = collect_sorted_rows(embedding_neighbours(spark, large_sample_dir))
    assert len(hits) == len(vectors)
    assert recall(hits, vectors, 20) >= 0.9


def test_recall_with_varying_norms_duplicates_and_skewed_bucket(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr("jobloom.llm.nearest.TILE_ROWS", 25)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 20)) * rng.lognormal(size=(1500, 1))
    vectors[:300] = vectors[0] * 30
    vectors[300:800] = vectors[300] + rng.normal(size=(500, 20)) / 100
    corpus = embeddings(spark, list(enumerate(vectors.tolist())))
    hits = collect_sorted_rows(
        find_nearest_neighbours(corpus, corpus.filter("vec_id % 5 = 0"), 10)
    )
    assert len(hits) == 3000
    assert recall(hits, vectors, 10) >= 0.9


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (9, [2, 1]),
        (8, [2, 1]),
        (7, [3]),
        (6, [-1, 0]),
        (6, [-5, 0]),
    ]
    invalid_rows = [
        (1, None),
        (2, []),
        (3, [0, 0]),
        (4, [None, 9]),
        (5, [math.nan, 9]),
        (10, [math.inf, 0]),
    ]
    corpus = embeddings(spark, [*valid_rows, *invalid_rows, (None, [9, 9])])
    hits = collect_sorted_rows(
        find_nearest_neighbours(corpus, corpus.filter("vec_id < 6"), 20)
    )
    assert hits == [(0, 1, 7, 3.0), (0, 2, 8, 2.0), (0, 3, 9, 2.0), (0, 4, 6, -1.0)]


def test_query_with_too_few_candidates_probes_more_buckets(spark):
    corpus = embeddings(
        spark, list(enumerate(np.random.default_rng(2).normal(size=(16, 4)).tolist()))
    )
    sparse_settings = SearchSettings(tables=1, bucket_rows=1, recall=0.1)
    assert (
        find_nearest_neighbours(
            corpus, corpus.filter("vec_id = 0"), 20, sparse_settings
        ).count()
        == 15
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_corpus_has_no_neighbours(spark, rows):
    corpus = embeddings(spark, rows)
    assert find_nearest_neighbours(corpus, corpus, 3).collect() == []
