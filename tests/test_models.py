from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobloom.errors import InputError
from jobloom.plans.behavior.expected_sql import USER_FEATURES_SQL
from jobloom.plans.behavior.features import USER_FEATURES, user_features
from jobloom.plans.models import popularity, segments
from jobloom.plans.models.text_vectors import (
    DIMENSIONS,
    TERM_TABLE,
    TermEncoder,
    posting_text_vectors,
)
from jobloom.sources.outputs import create_small_dataframe
from jobloom.sources.stored import StoredTable
from tests.compare import assert_matches_sql, collect_sorted_rows, run_sql
from tests.tables import (
    APPLY,
    VIEW,
    catalog_row,
    event,
    numbered,
    read_lines,
    write_tables,
)


def standardized_features(data_dir):
    users_pdf = run_sql(
        f"FROM ({USER_FEATURES_SQL}) ORDER BY apply_rate, user_id", data_dir
    ).to_pandas()
    features = users_pdf[list(USER_FEATURES)].astype(float)
    return (
        list(users_pdf["user_id"]),
        ((features - features.mean()) / features.std()).fillna(0).to_numpy(),
    )


def test_distinct_user_profiles_get_expected_segments(spark, make_data, out_dir):
    profiles = {
        segments.EAGER: (4, 4, False),
        segments.AI_FANS: (4, 0, True),
        segments.BROWSERS: (40, 0, False),
        segments.PASSIVE: (1, 0, False),
    }
    events = [
        event(
            event_type,
            None,
            user_id=f"{name}/{user_index}",
            is_ai_recommended=recommended,
        )
        for (name, (views, applies, recommended)), user_index in product(
            profiles.items(), range(5)
        )
        for event_type in [VIEW] * views + [APPLY] * applies
    ]
    segments_df = segments.user_segmentation(
        spark, make_data(behavior_events=events), out_dir
    )
    assert all(
        user_id.startswith(name)
        for user_id, name in collect_sorted_rows(segments_df, "user_id", "segment_name")
    )
    assert len(read_lines(f"{out_dir}/reports/user_segments")) == 20
    assert [
        cluster["user_count"]
        for cluster in read_lines(f"{out_dir}/reports/cluster_profiles")
    ] == [5] * 4
    dashboard_df = segments.segment_dashboard(spark, "no input is needed", out_dir)
    assert collect_sorted_rows(
        dashboard_df, "segment_name", "user_count", "avg_apply_rate", "avg_view_count"
    ) == sorted(
        (name, 5, applies / views, views)
        for name, (views, applies, _) in profiles.items()
    )


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_each_user_is_assigned_to_nearest_centroid(spark, request, data):
    data_dir = request.getfixturevalue(data)
    user_ids, points = standardized_features(data_dir)
    cluster_by_user = dict(
        collect_sorted_rows(
            segments.user_segmentation(spark, data_dir), "user_id", "cluster_id"
        )
    )
    labels = np.array([cluster_by_user[user_id] for user_id in user_ids])
    cluster_ids = np.unique(labels)
    distances = np.stack(
        [
            np.linalg.norm(points - points[labels == cluster_id].mean(axis=0), axis=1)
            for cluster_id in cluster_ids
        ]
    )
    assert list(cluster_ids[distances.argmin(axis=0)]) == list(labels)


def test_segmentation_rerun_overwrites_stored_segments(
    spark, odd_dir, sample_dir, out_dir
):
    segments.segment_dashboard(spark, odd_dir, out_dir)
    segments.user_segmentation(spark, sample_dir, out_dir, k=3)
    stored_df = StoredTable(spark, out_dir, segments.SEGMENT_TABLE).read()
    assert_matches_sql(
        stored_df.select("user_id", *USER_FEATURES), USER_FEATURES_SQL, sample_dir
    )
    assert collect_sorted_rows(stored_df.select("cluster_id").distinct()) == [
        (0,),
        (1,),
        (2,),
    ]


def test_cluster_leading_all_metrics_gets_only_first_segment_name(spark):
    schema = "cluster_id int, avg_apply_rate double, avg_ai_view_ratio double, avg_view_count double"
    clusters_df = create_small_dataframe(
        spark, [(2, 0.5, 0.9, 9.0), (1, 0.5, 0.9, 9.0), (0, 0.1, 0.8, 8.0)], schema
    )
    actual = collect_sorted_rows(
        segments.with_segment_names(clusters_df), "cluster_id", "segment_name"
    )
    assert actual == [(0, segments.PASSIVE), (1, segments.EAGER), (2, segments.PASSIVE)]


@pytest.mark.parametrize("data", ["large_sample_dir", "odd_dir"])
def test_reproducible_clusters_match_reference_lloyd_kmeans(spark, request, data):
    data_dir = request.getfixturevalue(data)
    user_ids, points = standardized_features(data_dir)
    labels = np.arange(len(user_ids)) * 4 // len(user_ids)
    for _ in range(20):
        cluster_ids = np.unique(labels)
        distances = np.stack(
            [
                np.linalg.norm(
                    points - points[labels == cluster_id].mean(axis=0), axis=1
                )
                for cluster_id in cluster_ids
            ]
        )
        labels = cluster_ids[distances.argmin(axis=0)]
    actual = {
        user_id: rest
        for user_id, *rest in collect_sorted_rows(
            segments.user_segments_reproducible(spark, data_dir)
        )
    }
    assert [actual[user_id][0] for user_id in user_ids] == list(labels)
    assert [actual[user_id][1] for user_id in user_ids] == pytest.approx(
        distances.min(axis=0), abs=1e-9
    )


def test_reproducible_clusters_are_independent_of_partitioning(
    spark, sample_dir, many_partitions
):
    features_df = user_features(spark, sample_dir)
    assert collect_sorted_rows(
        segments.assign_deterministic_clusters(features_df.coalesce(1))
    ) == collect_sorted_rows(
        segments.assign_deterministic_clusters(features_df.repartition(9))
    )


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    """Train a popularity model on a feed where the apply rate (20%, 10%, 5% or 0%) depends only on the category."""
    applies_by_category = {"A": 4, "B": 2, "C": 1, "D": 0}
    postings, events = [], []
    for (category, applies), i in product(applies_by_category.items(), range(50)):
        job_id = f"{category}-{i:02}"
        position = {"title": f"title {job_id}", "job_category": {"mid": category}}
        # Region is a noise feature whose cardinality exceeds the tree's bin count.
        work_condition = {"location": {"sido": f"region {i}"}}
        postings.append(
            {"job_id": job_id, "position": position, "work_condition": work_condition}
        )
        events += [
            event(VIEW, f"{job_id}/{view_index}", job_id=job_id)
            for view_index in range(20)
        ]
        events += [
            event(APPLY, f"{job_id}/{view_index}", job_id=job_id)
            for view_index in range(applies)
        ]
    tables = {"postings": numbered("feed_seq", postings), "behavior_events": events}
    data_dir = write_tables(tmp_path_factory.mktemp("feed"), **tables)
    out_dir = str(tmp_path_factory.mktemp("model"))
    return (
        data_dir,
        out_dir,
        popularity.job_popularity_train(spark, data_dir, out_dir).toArrow(),
    )


def test_model_predicts_held_out_postings(trained):
    _, out_dir, scores = trained
    assert all(
        category == grade
        for category, grade in collect_sorted_rows(
            scores, "job_category", "popularity_grade"
        )
    )
    holdout_metrics = next(
        row
        for row in read_lines(f"{out_dir}/reports/popularity_metrics")
        if row["split"] == "test"
    )
    assert holdout_metrics["r2"] > 0.99
    assert 20 <= holdout_metrics["posting_count"] <= 60


def test_saved_model_reproduces_scores_and_populates_dashboards(
    spark, trained, monkeypatch
):
    data_dir, out_dir, scores = trained
    monkeypatch.delattr(popularity, "fit_model")
    rescored_df = popularity.job_popularity_predict(spark, data_dir, out_dir)
    assert collect_sorted_rows(
        rescored_df, "job_id", "popularity_score"
    ) == collect_sorted_rows(scores, "job_id", "popularity_score")
    assert collect_sorted_rows(
        popularity.popularity_dashboard(spark, data_dir, out_dir)
    )[:2] == [
        ("A", 50, 20.0, 50, 0, 0, 0),
        ("B", 50, 10.0, 0, 50, 0, 0),
    ]
    assert len(read_lines(f"{out_dir}/reports/popularity_grades")) == 4
    top_postings_df = popularity.popularity_top_postings(spark, data_dir, out_dir)
    assert collect_sorted_rows(top_postings_df, "rank", "title") == [
        (i + 1, f"title A-{i:02}") for i in range(10)
    ]


def test_unseen_postings_without_any_events_are_scored(spark, trained, make_data):
    new_feed_dir = make_data(
        postings=[{"job_id": "new", "position": {"job_category": {"large": "unseen"}}}]
    )
    scored_df = popularity.job_popularity_predict(spark, new_feed_dir, trained[1])
    [(views, score)] = collect_sorted_rows(scored_df, "view_count", "popularity_score")
    assert views == 0
    assert np.isfinite(score)


def test_model_indexes_every_value_of_high_cardinality_feature(spark, make_data):
    postings = [
        {"job_id": str(i), "company": {"size": f"{i} people"}} for i in range(4000)
    ]
    features_df = popularity.popularity_features(spark, make_data(postings=postings))
    train_values = collect_sorted_rows(
        features_df.where(popularity.train_test_split_column() == "train"),
        "company_size",
    )
    assert len(train_values) > 3000
    assert (
        sorted(zip(popularity.fit_model(features_df).stages[0].labelsArray[2]))
        == train_values
    )


def test_scoring_requires_model_and_training_requires_postings(
    spark, odd_dir, make_data, out_dir
):
    with pytest.raises(InputError, match="No saved popularity model"):
        popularity.job_popularity_predict(spark, odd_dir, out_dir)
    with pytest.raises(InputError, match="no postings"):
        popularity.job_popularity_train(spark, make_data(postings=[]))


def test_holdout_metrics_cover_all_postings(spark, large_sample_dir):
    rates = np.array(
        collect_sorted_rows(
            popularity.popularity_features(spark, large_sample_dir), "apply_rate"
        )
    )
    test, train = (
        popularity.popularity_holdout_metrics(spark, large_sample_dir)
        .orderBy("split")
        .collect()
    )
    assert test.posting_count + train.posting_count == len(rates)
    assert 0.15 < test.posting_count / len(rates) < 0.25
    assert (
        test.label_mean * test.posting_count + train.label_mean * train.posting_count
        == pytest.approx(rates.sum())
    )
    assert (
        test.rmse**2 * test.posting_count + train.rmse**2 * train.posting_count
        < rates.var() * len(rates)
    )
    assert train.mae <= train.rmse


def test_grade_lower_bounds_are_inclusive(spark):
    scores_df = create_small_dataframe(
        spark, zip([-1.0, 2.99, 3.0, 7.99, 8.0, 14.99, 15.0]), "score double"
    )
    graded_rows = collect_sorted_rows(
        scores_df.withColumn("grade", popularity.grade(F.col("score")))
    )
    assert "".join(grade for _, grade in graded_rows) == "DDCCBBA"


def test_text_vectors_are_more_similar_within_job_type(spark, sample_dir):
    job_type_by_id = dict(
        collect_sorted_rows(run_sql("SELECT id, job_type FROM job_catalog", sample_dir))
    )
    job_ids, vectors = zip(
        *collect_sorted_rows(posting_text_vectors(spark, sample_dir), "id", "vector")
    )
    similarities = np.array(vectors) @ np.array(vectors).T
    job_types = np.array([job_type_by_id[job_id] for job_id in job_ids])
    assert np.diag(similarities) == pytest.approx(1, abs=1e-5)
    same_type = job_types[:, None] == job_types
    assert (
        similarities[np.triu(same_type, 1)].mean()
        > 1.5 * similarities[~same_type].mean()
    )


def test_saved_encoder_maps_new_texts_to_same_vector_space(spark, make_data, out_dir):
    catalog = [
        catalog_row(
            "a", title=" Straße", company="ignored", location="", description="가" * 400
        ),
        catalog_row("b", title="STRASSE", description="가" * 300),
        catalog_row("c", title="..."),
        catalog_row("d"),
    ]
    first, second, *rows_without_terms = collect_sorted_rows(
        posting_text_vectors(spark, make_data(job_catalog=catalog), out_dir)
    )
    assert (first[1], len(first[2]), first[2]) == (
        "Straße " + "가" * 300,
        DIMENSIONS,
        second[2],
    )
    assert rows_without_terms == [("c", "...", None), ("d", "", None)]
    encoder = TermEncoder(StoredTable(spark, out_dir, TERM_TABLE).read())
    assert collect_sorted_rows(
        spark.range(1).select(encoder.encode(F.lit(first[1])))
    ) == [(first[2],)]
    assert collect_sorted_rows(spark.range(1).select(encoder.encode(F.lit("")))) == [
        (None,)
    ]
