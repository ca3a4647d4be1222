"""Tests that compare each nearest-neighbour search strategy with brute-force scoring of all pairs."""

import tracemalloc
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from jobloom.operators import cosine, neighbours
from jobloom.operators.cells import Cells
from jobloom.operators.leaves import Leaves
from jobloom.operators.neighbours import (
    nearest,
    nearest_approx,
    search_distinct_vectors,
)
from jobloom.operators.sphere import iter_candidate_blocks, to_unit_matrix
from jobloom.operators.tiles import count_rows_by_key, search_tiles
from jobloom.sources.outputs import create_small_dataframe
from tests.compare import collect_sorted_rows

SCHEMA = "id string, vector array<float>, region string"


def make_clustered_rows(num_rows: int, seed: int) -> list[tuple]:
    """Generate tight clusters and outliers of varying norm. A third of the rows repeat one vector, some rescaled."""
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(0).normal(size=(6, 16))
    vectors = (
        centroids[rng.integers(6, size=num_rows)]
        + rng.normal(size=(num_rows, 16)) * 0.2
    )
    vectors[1::17] = rng.normal(size=vectors[1::17].shape) * 100
    vectors[::3] = centroids[0]
    vectors[::9] *= rng.uniform(1, 9, size=(len(vectors[::9]), 1))
    regions = rng.choice(
        np.array(["north", "north", "north", "south", "", None]), num_rows
    )
    ids = [f"id{number}" for number in rng.integers(10**9, size=num_rows)]
    return list(zip(ids, vectors.astype(np.float32), regions))


def brute_force_top_k(queries, corpus, k, filtered=False, exclude_self=False):
    matrix = np.array([vector for _, vector, _ in corpus], np.float64)
    hits = []
    for query_id, vector, query_region in queries:
        scores = np.round(
            matrix
            @ vector
            / np.linalg.norm(matrix, axis=1)
            / np.linalg.norm(vector.astype(float)),
            6,
        )
        ranked = sorted(
            (-score, hit_id)
            for score, (hit_id, _, region) in zip(scores, corpus)
            if not (exclude_self and hit_id == query_id)
            and not (filtered and query_region and query_region != region)
        )
        hits += [
            (query_id, rank, hit_id, -neg_score)
            for rank, (neg_score, hit_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(hits)


@pytest.fixture(params=["scan", "tiles", "cells"])
def any_plan(spark, request, monkeypatch):
    if request.param != "scan":
        request.getfixturevalue("nothing_fits")
    if request.param == "cells":
        monkeypatch.setattr("jobloom.operators.neighbours.CROWDED_SCOPE_ROWS", 60)
        monkeypatch.setattr("jobloom.operators.neighbours.EXACT_CELLS_PER_ROOT", 0.4)
        monkeypatch.setattr("jobloom.operators.neighbours.CELLS_PER_CLUSTER", 2)
    monkeypatch.setattr("jobloom.operators.sphere.PAIRS_WORTH_GROUPING", 2_000)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_self_join_neighbours_match_brute_force(spark, any_plan):
    rows = make_clustered_rows(700, seed=1)
    vectors_df = create_small_dataframe(spark, rows, SCHEMA)
    result_df = nearest(vectors_df, vectors_df, 5, exclude_self=True)
    assert collect_sorted_rows(
        result_df, "query_id", "rank", "id", "score"
    ) == brute_force_top_k(rows, rows, 5, exclude_self=True)


def test_filters_apply_before_ranking(spark, any_plan):
    queries = make_clustered_rows(250, seed=2)
    corpus = make_clustered_rows(600, seed=3)
    queries += [("lonely", queries[1][1], "island"), ("lost", queries[1][1], "nowhere")]
    corpus.append(("only", -queries[1][1], "island"))
    result_df = nearest(
        create_small_dataframe(spark, queries, SCHEMA),
        create_small_dataframe(spark, corpus, SCHEMA),
        12,
        ["region"],
    )
    assert collect_sorted_rows(
        result_df, "query_id", "rank", "id", "score"
    ) == brute_force_top_k(queries, corpus, 12, filtered=True)


def test_duplicate_ids_share_one_ranking_and_null_ids_are_dropped(spark, any_plan):
    rows = [(f"id{i}", np.float32([1, i / 50]), None) for i in range(100)]
    rows += [rows[7], ("id20", np.float32([1, 1.01]), None)]
    vectors_df = create_small_dataframe(
        spark, [*rows, (None, np.float32([-1, 0]), None)], SCHEMA
    )
    hits_by_query = defaultdict(list)
    for query_id, _, hit_id, score in brute_force_top_k(rows, rows, 3):
        hits_by_query[query_id] += [(-score, hit_id)] if hit_id != query_id else []
    expected = [
        (query_id, rank, hit_id)
        for query_id, hits in hits_by_query.items()
        for rank, (_, hit_id) in enumerate(sorted(hits)[:2], 1)
    ]
    assert (
        collect_sorted_rows(
            nearest(vectors_df, vectors_df, 2, exclude_self=True),
            "query_id",
            "rank",
            "id",
        )
        == expected
    )


def test_deduplicates_query_vectors_and_returns_results_for_every_query(spark):
    queries = make_clustered_rows(90, seed=7)
    corpus = make_clustered_rows(60, seed=8)

    def search(distinct_df):
        assert (
            distinct_df.count()
            == len({vector.tobytes() for _, vector, _ in queries})
            < len(queries)
        )
        return nearest(distinct_df, create_small_dataframe(spark, corpus, SCHEMA), 4)

    result_df = search_distinct_vectors(
        create_small_dataframe(spark, queries, SCHEMA), search
    )
    assert collect_sorted_rows(
        result_df, "query_id", "rank", "id", "score"
    ) == brute_force_top_k(queries, corpus, 4)


def test_scoring_memory_overhead_is_less_than_tile_size():
    values = np.random.default_rng(3).standard_normal((40_000, 384), np.float32)
    values[[9_000, 20_000, 39_999]] = values[0]
    vectors = pa.ListArray.from_arrays(
        np.arange(0, values.size + 1, 384), values.ravel()
    )
    corpus = pa.table({"id": np.arange(len(values))[::-1], "vector": vectors})
    queries = to_unit_matrix(vectors[:20])
    tracemalloc.start()
    try:
        hits = cosine._search_top_k(
            pa.array(range(20)), queries, np.full(20, cosine.NO_FLOOR), corpus, 3
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < values.nbytes
    assert sorted(hits["id"][:3].to_pylist()) == [0, 19_999, 30_999]
    assert hits["cosine"].to_pylist() == pytest.approx(
        hits["score"].to_pylist(), abs=1e-6
    )


def test_left_side_of_tile_is_streamed_in_batches(spark):
    def emit_batch_sizes(left, right):
        yield pa.record_batch({"left": [len(left)], "right": [len(right)]})

    df = spark.range(25_000).select(
        "id", F.lit(0).alias("key"), F.repeat(F.lit("x"), 1000).alias("load")
    )
    batch_sizes = search_tiles(
        df, df.filter("id < 3"), ["key"], emit_batch_sizes, "left long, right long"
    ).collect()
    assert sum(left * right for left, right in batch_sizes) == 75_000
    assert max(left for left, _ in batch_sizes) <= 10_000


def test_each_task_reuses_one_right_partition_across_left_batches(spark, monkeypatch):
    monkeypatch.setattr("jobloom.operators.tiles.MIN_TILE_EDGE", 500)
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 4)

    def emit_batch_sizes(left, right):
        yield pa.record_batch(
            {
                "task": [TaskContext.get().partitionId()],
                "left": [len(left)],
                "right": [len(right)],
            }
        )

    df = spark.range(1800).select("id", F.lit(0).alias("key"))
    batch_sizes = search_tiles(
        df, df, ["key"], emit_batch_sizes, "task long, left long, right long"
    ).collect()
    assert sum(left * right for _, left, right in batch_sizes) == 1800**2
    task_right_sizes = {(task, right) for task, _, right in batch_sizes}
    assert len(task_right_sizes) == len(dict(task_right_sizes)) == 4
    assert all((left - 1) * right < 500**2 for _, left, right in batch_sizes)


def test_tile_rows_are_passed_to_python_without_null_lists(spark, monkeypatch):
    monkeypatch.setattr("jobloom.operators.tiles._columns_of", lambda side, rows: rows)

    def count_null_lists(left, right):
        list_columns = [
            column
            for column in left.columns + right.columns
            if pa.types.is_list(column.type)
        ]
        yield pa.record_batch({"nulls": [column.null_count for column in list_columns]})

    df = spark.range(5).select(
        "id", F.lit(0).alias("key"), F.array("id").alias("vector")
    )
    assert (
        collect_sorted_rows(
            search_tiles(df, df, ["key"], count_null_lists, "nulls long")
        )
        == [(0,)] * 4
    )


def test_high_score_threshold_prunes_distant_cells(spark):
    rows = [
        row for i, row in enumerate(make_clustered_rows(600, seed=4)) if i % 17 != 1
    ]
    corpus_df = create_small_dataframe(spark, rows, SCHEMA)
    cells = Cells.fit(corpus_df, len(rows), 18)
    radii = dict(
        cells.with_home(corpus_df).groupBy("cell").agg(F.max("angle")).collect()
    )
    avg_probed_cells = (
        corpus_df.withColumn("floor", F.lit(0.95))
        .agg(F.avg(F.size(cells.visits(radii, len(radii)))))
        .first()[0]
    )
    assert avg_probed_cells < len(radii) / 2


def test_queries_in_noisy_clusters_are_rarely_replicated_to_other_cells(
    spark, monkeypatch
):
    monkeypatch.setattr("jobloom.operators.neighbours.BROADCAST_QUERIES", 0)
    monkeypatch.setattr("jobloom.operators.neighbours.CROWDED_SCOPE_ROWS", 60)
    score_in_tiles = neighbours.score_in_tiles
    query_counts = []

    def spy_score_in_tiles(queries_df, *args):
        query_counts.append(queries_df.count())
        return score_in_tiles(queries_df, *args)

    monkeypatch.setattr(neighbours, "score_in_tiles", spy_score_in_tiles)
    rng = np.random.default_rng(9)
    values = (
        rng.normal(size=(5, 64))[rng.integers(5, size=1500)]
        + rng.normal(size=(1500, 64)) * 0.6
    )
    rows = [
        (f"id{i}", vector, None) for i, vector in enumerate(values.astype(np.float32))
    ]
    vectors_df = create_small_dataframe(spark, rows, SCHEMA)
    result_df = nearest(vectors_df, vectors_df, 5, exclude_self=True)
    assert collect_sorted_rows(
        result_df, "query_id", "rank", "id", "score"
    ) == brute_force_top_k(rows, rows, 5, exclude_self=True)
    assert sum(query_counts) < 1.25 * len(rows)


@pytest.mark.parametrize("floor", [cosine.NO_FLOOR, 0.0, 0.6, 1.0])
def test_boundary_pruning_keeps_every_cell_with_a_match(spark, floor):
    corpus_df = create_small_dataframe(
        spark, make_clustered_rows(600, seed=4), SCHEMA
    ).repartition(3)
    cells = Cells.fit(corpus_df, 600, 40)
    assigned_df = cells.with_home(corpus_df).withColumn("floor", F.lit(floor))
    radii = dict(assigned_df.groupBy("cell").agg(F.max("angle")).collect())
    result = assigned_df.withColumn(
        "visits", cells.visits(radii, len(radii), cells.borders(assigned_df))
    ).toArrow()
    vectors = to_unit_matrix(result["vector"])
    assigned_cells = result["cell"].to_numpy()
    for scores, probed_cells in zip(
        np.round(vectors @ vectors.T, 6), result["visits"].to_pylist()
    ):
        assert set(assigned_cells[scores >= floor]) <= set(probed_cells)


@pytest.mark.parametrize(
    "floor, most_covered", [(-2.0, 1), (0.0, 1), (0.75, 0.5), (1.0, 0.3)]
)
def test_candidate_blocks_cover_pairs_above_threshold_once_with_few_false_positives(
    monkeypatch, floor, most_covered
):
    monkeypatch.setattr("jobloom.operators.sphere.PAIRS_WORTH_GROUPING", 0)
    rng = np.random.default_rng(9)
    vectors = (
        rng.normal(size=(8, 64))[rng.integers(8, size=4000)]
        + rng.normal(size=(4000, 64)) * 0.8
    )
    vectors[::50] = vectors[1]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    coverage_counts = np.zeros((4000, 4000), int)
    vectors_f32 = vectors.astype(np.float32)
    for query_indices, candidate_indices in iter_candidate_blocks(
        vectors_f32, vectors_f32, np.full(4000, floor)
    ):
        coverage_counts[np.ix_(query_indices, candidate_indices)] += 1
    assert coverage_counts.max() == 1
    assert coverage_counts[np.round(vectors @ vectors.T, 6) >= floor].all()
    assert coverage_counts.mean() <= most_covered


def test_approximate_search_reaches_target_recall_with_exact_scores(spark):
    rng = np.random.default_rng(5)
    rows = [
        (f"id{i}", rng.normal(size=8).astype(np.float32), None) for i in range(2000)
    ]
    vectors_df = create_small_dataframe(spark, rows, SCHEMA)
    exact_hits = {
        (query_id, hit_id, score)
        for query_id, _, hit_id, score in brute_force_top_k(
            rows, rows, 5, exclude_self=True
        )
    }
    approx_hits = collect_sorted_rows(
        nearest_approx(vectors_df, vectors_df, 5, recall=0.9, exclude_self=True),
        "query_id",
        "id",
        "score",
    )
    assert len(approx_hits) == len(exact_hits)
    assert 0.88 <= len(exact_hits.intersection(approx_hits)) / len(exact_hits) < 1


def test_scored_pairs_per_query_grow_sublinearly_with_corpus_size(spark, monkeypatch):
    monkeypatch.setattr("jobloom.operators.leaves.LEAF_ROWS", 64)
    score_in_tiles = neighbours.score_in_tiles
    pair_counts = []

    def spy_score_in_tiles(queries_df, corpus_df, keys, k):
        pair_counts.append(
            count_rows_by_key(queries_df, corpus_df, keys)
            .selectExpr("sum(left_rows * right_rows)")
            .first()[0]
        )
        return score_in_tiles(queries_df, corpus_df, keys, k)

    monkeypatch.setattr(neighbours, "score_in_tiles", spy_score_in_tiles)
    rng = np.random.default_rng(5)
    rows = [
        (f"id{i}", rng.normal(size=6).astype(np.float32), None) for i in range(16_100)
    ]
    queries, corpus = rows[:100], rows[100:]
    for size in (1000, 16_000):
        result_df = nearest_approx(
            create_small_dataframe(spark, queries, SCHEMA),
            create_small_dataframe(spark, corpus[:size], SCHEMA),
            5,
        )
        exact_hits = {
            (query_id, hit_id)
            for query_id, _, hit_id, _ in brute_force_top_k(queries, corpus[:size], 5)
        }
        assert len(
            exact_hits.intersection(collect_sorted_rows(result_df, "query_id", "id"))
        ) >= 0.9 * len(exact_hits)
    assert pair_counts[1] < 2.5 * pair_counts[0]


def test_query_is_shuffled_once_per_region_and_gets_top_k_across_probed_leaves(
    spark, monkeypatch
):
    monkeypatch.setattr("jobloom.operators.leaves.LEAF_ROWS", 32)
    score_in_tiles = neighbours.score_in_tiles
    leaf_assignments = []
    shuffled_row_counts = []

    def spy_score_in_tiles(queries_df, corpus_df, keys, k):
        leaf_assignments.extend(
            collect_sorted_rows(df, "id", "leaf") for df in (queries_df, corpus_df)
        )
        return score_in_tiles(queries_df, corpus_df, keys, k)

    def spy_search_tiles(left_df, *args):
        shuffled_row_counts.append(left_df.count())
        return search_tiles(left_df, *args)

    monkeypatch.setattr(neighbours, "score_in_tiles", spy_score_in_tiles)
    monkeypatch.setattr(cosine, "search_tiles", spy_search_tiles)
    rng = np.random.default_rng(5)
    rows = [
        (f"id{i}", rng.normal(size=32).astype(np.float32), None) for i in range(840)
    ]
    queries, corpus = rows[:40], rows[40:]
    result_df = nearest_approx(
        create_small_dataframe(spark, queries, SCHEMA),
        create_small_dataframe(spark, corpus, SCHEMA),
        5,
        recall=0.8,
    )
    query_probes = set(leaf_assignments[0])
    leaf_by_id = dict(leaf_assignments[1])
    expected = []
    for query in queries:
        expected += brute_force_top_k(
            [query],
            [row for row in corpus if (query[0], leaf_by_id[row[0]]) in query_probes],
            5,
        )
    assert collect_sorted_rows(result_df, "query_id", "rank", "id", "score") == sorted(
        expected
    )
    assert (
        sum(shuffled_row_counts)
        == len({(query_id, leaf >> 32) for query_id, leaf in query_probes})
        < len(query_probes) / 2
    )


def test_broadcast_centroids_and_centroid_table_assign_same_leaves(spark):
    corpus_df = create_small_dataframe(spark, make_clustered_rows(600, seed=4), SCHEMA)
    leaves = Leaves.fit(corpus_df, 600)
    broadcast_result_df, table_result_df = (
        leaf_index.with_nearest(corpus_df, 2, 3)
        for leaf_index in (leaves, replace(leaves, few_centres=None))
    )
    assert leaves.few_centres
    assert dict(broadcast_result_df.select("id", "leaves").collect()) == dict(
        table_result_df.select("id", "leaves").collect()
    )


@pytest.mark.parametrize("search", [nearest, nearest_approx])
def test_returns_no_rows_without_queries_or_candidates(spark, search):
    single_row_df = create_small_dataframe(
        spark, make_clustered_rows(1, seed=6), SCHEMA
    )
    assert search(single_row_df, single_row_df.limit(0), 3).isEmpty()
    assert search(single_row_df.limit(0), single_row_df, 3).isEmpty()
    assert search(single_row_df, single_row_df, 3, exclude_self=True).isEmpty()
