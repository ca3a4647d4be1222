"""Tests for text-based search and recommendations. The postings and resumes built here are synthetic."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from jobloom.plans.catalog.columns import POSTING_VECTOR_TABLE, SEARCH_TEXT_COLUMNS
from jobloom.plans.catalog.upkeep import embedding_coverage
from jobloom.plans.inference import embeddings
from jobloom.plans.people.profiles import merge_profiles
from jobloom.plans.search.ranked import keyword_search_relevance
from jobloom.sources.inputs import read_input
from jobloom.sources.stored import StoredTable
from tests.compare import collect_sorted_rows
from tests.tables import at, catalog_row, numbered, read_rows, read_summary


def terms(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def collect_lists_by_user(df):
    job_ids_by_user = defaultdict(list)
    for user_id, _, job_id in collect_sorted_rows(
        df.filter("method = 'vector'"), "user_id", "rank", "job_id"
    ):
        job_ids_by_user[user_id].append(job_id)
    return job_ids_by_user


@pytest.fixture(scope="module")
def catalog(large_sample_dir):
    return {row["id"]: row for row in read_rows(large_sample_dir, "job_catalog")}


@pytest.fixture(scope="module")
def space_dir(tmp_path_factory):
    """Return a shared output directory so the embedding model is fitted on the sample data only once."""
    return str(tmp_path_factory.mktemp("space"))


def test_uploaded_posting_is_embedded_and_returned_by_search_and_recommendations(
    spark, make_data
):
    base_resume = {"doc_type": "resume", "created_at": at()}
    data_dir = make_data(
        job_catalog=[
            catalog_row("a-1", title="baker"),
            catalog_row("b-2", 5, title="welder"),
            catalog_row("c-3"),
        ],
        postings=numbered(
            "feed_seq",
            [
                {"job_id": job_id, "position": {"title": title}}
                for job_id, title in (
                    ("b-2", "night welder"),
                    ("c-3", "baker"),
                    ("n-4", "glassblower"),
                )
            ],
        ),
        search_queries=[
            {"query_id": 1, "query_text": "Glassblower"},
            {"query_id": 2, "query_text": "zzqxv"},
        ],
        survey_submissions=numbered(
            "submission_id",
            [
                {"user_id": user_id, "submitted_at": at(), "occupation": user_id}
                for user_id in ("glassblower", "zzqxv")
            ],
        ),
        user_documents=[
            base_resume
            | {
                "document_id": user_id,
                "user_id": user_id,
                "original_text": "unknown " * 500 + user_id,
            }
            for user_id in ("glassblower", "zzqxv")
        ],
    )
    unchanged, updated, backfilled, inserted = collect_sorted_rows(
        embeddings.catalog_vector_refresh(spark, data_dir, data_dir)
    )
    assert [row[2] for row in (unchanged, updated, backfilled, inserted)] == [
        "kept",
        "updated",
        "updated",
        "inserted",
    ]
    assert (
        unchanged[3] == unchanged[4] == backfilled[4]
        and updated[3] != updated[4]
        and backfilled[3] is inserted[3] is None
    )
    assert (len(inserted[4]), np.linalg.norm(inserted[4])) == (
        384,
        pytest.approx(1, abs=1e-5),
    )
    assert read_summary(data_dir, "catalog_vector_refresh")["with_vector"] == 4
    assert collect_sorted_rows(
        embedding_coverage(spark, data_dir), "source", "coverage"
    ) == [(None, 1.0), ("dummy", 1.0)]

    vector_table = StoredTable(spark, data_dir, POSTING_VECTOR_TABLE)
    snapshot = vector_table.snapshot()
    assert (
        embeddings.catalog_vector_refresh(spark, data_dir, data_dir)
        .filter("old_vector != vector")
        .isEmpty()
    )
    assert collect_sorted_rows(
        embeddings.text_vector_search(spark, data_dir, data_dir, k=1),
        "query_id",
        "job_id",
    ) == [(1, "n-4")]
    columns = "user_id", "job_id", "method"
    recommendations_df = embeddings.survey_text_recommendations(
        spark, data_dir, data_dir, k=1
    )
    assert collect_sorted_rows(recommendations_df, *columns) == [
        ("glassblower", "n-4", "vector"),
        ("zzqxv", "n-4", "fallback"),
    ]
    candidates_df = embeddings.resume_text_candidates(spark, data_dir, data_dir, k=1)
    assert collect_sorted_rows(candidates_df, *columns) == [
        ("glassblower", "n-4", "vector"),
        ("zzqxv", "n-4", "newest"),
    ]
    assert vector_table.snapshot() == snapshot

    old_encoders = set(collect_sorted_rows(vector_table.read(), "encoder"))
    retrained_df = embeddings.posting_model_embedding(
        spark, data_dir, data_dir, relearn=True
    )
    (new_encoder,) = {
        *collect_sorted_rows(retrained_df, "encoder"),
        *collect_sorted_rows(vector_table.read(), "encoder"),
    }
    assert new_encoder not in old_encoders


def test_hybrid_search_finds_unembedded_posting_by_vector_and_company_by_keyword(
    spark, make_data
):
    data_dir = make_data(
        job_catalog=[
            catalog_row("a-1", title="baker", company="Crumbs"),
            catalog_row("b-2", title="welder"),
        ],
        search_queries=[
            {"query_id": query_id, "query_text": text}
            for query_id, text in enumerate(["Welder", "Crumbs", "zz", None])
        ],
    )
    hits_df = embeddings.text_hybrid_search(spark, data_dir, k=1)
    assert collect_sorted_rows(hits_df) == [
        (0, "b-2", 1, "neural"),
        (1, "a-1", 1, "keyword"),
    ]


def test_text_search_is_nearly_as_precise_as_keyword_search(
    spark, large_sample_dir, catalog, make_data, space_dir
):
    labelled_queries = {
        row["query_id"]: row
        for row in read_rows(large_sample_dir, "search_queries")
        if row["category"]
    }
    unfiltered_queries = [
        {"query_id": query_id, "query_text": row["query_text"]}
        for query_id, row in labelled_queries.items()
    ]
    data_dir = make_data(
        job_catalog=list(catalog.values()), search_queries=unfiltered_queries
    )

    def count_relevant_hits(hits_df):
        pairs = collect_sorted_rows(hits_df, "query_id", "job_id")
        return sum(
            catalog[job_id]["job_type"] == labelled_queries[query_id]["category"]
            for query_id, job_id in pairs
        )

    vector_hit_count = count_relevant_hits(
        embeddings.text_vector_search(spark, data_dir, space_dir, k=5)
    )
    assert vector_hit_count >= 0.85 * count_relevant_hits(
        keyword_search_relevance(spark, data_dir)
    )


def test_survey_recommendations_match_occupation_and_respect_filters(
    spark, large_sample_dir, catalog, space_dir
):
    job_ids_by_user = collect_lists_by_user(
        embeddings.survey_text_recommendations(spark, large_sample_dir, space_dir)
    )
    hit_count = max_hit_count = 0
    for profile in merge_profiles(
        read_input(spark, large_sample_dir, "survey_submissions")
    ).collect():
        filters = [
            (column, value)
            for column, value in (
                ("location", profile.region),
                ("career_type", profile.career_type),
            )
            if value
        ]
        eligible_postings = {
            job_id: row
            for job_id, row in catalog.items()
            if all(row[column] == value for column, value in filters)
        }
        assert len(job_ids_by_user[profile.user_id]) in (
            0,
            min(10, len(eligible_postings)),
        )
        job_types = [
            eligible_postings[job_id]["job_type"]
            for job_id in job_ids_by_user[profile.user_id]
        ]
        if profile.occupation:
            hit_count += job_types.count(profile.occupation)
            max_hit_count += min(
                10,
                [row["job_type"] for row in eligible_postings.values()].count(
                    profile.occupation
                ),
            )
    assert hit_count >= 0.9 * max_hit_count > 0


def test_resume_candidates_match_top_job_type_from_bm25_baseline(
    spark, large_sample_dir, catalog, space_dir
):
    candidates_df = embeddings.resume_text_candidates(
        spark, large_sample_dir, space_dir
    ).checkpoint()
    job_ids_by_user = collect_lists_by_user(candidates_df)
    selected_resumes = set(collect_sorted_rows(candidates_df, "user_id", "document_id"))
    posting_texts = {
        job_id: " ".join(row[column] or "" for column in SEARCH_TEXT_COLUMNS)
        for job_id, row in catalog.items()
    }
    term_counts_by_job = {
        job_id: Counter(terms(text)) for job_id, text in posting_texts.items()
    }
    avg_doc_length = np.mean(
        [term_counts.total() for term_counts in term_counts_by_job.values()]
    )
    inverted_index = defaultdict(dict)
    for job_id, term_counts in term_counts_by_job.items():
        length_norm = 1.2 * (0.25 + 0.75 * term_counts.total() / avg_doc_length)
        for term, count in term_counts.items():
            inverted_index[term][job_id] = 2.2 * count / (count + length_norm)

    hit_count = baseline_hit_count = 0
    for row in read_rows(large_sample_dir, "user_documents"):
        scores = Counter()
        for term in (
            terms(row["original_text"])
            if (row["user_id"], row["document_id"]) in selected_resumes
            else ()
        ):
            idf = math.log(
                1
                + (len(term_counts_by_job) - len(inverted_index[term]) + 0.5)
                / (len(inverted_index[term]) + 0.5)
            )
            scores.update(
                {
                    job_id: idf * weight
                    for job_id, weight in inverted_index[term].items()
                }
            )
        job_type_counts = Counter(
            sorted(
                filter(
                    None,
                    (
                        catalog[job_id]["job_type"]
                        for job_id, _ in scores.most_common(15)
                    ),
                )
            )
        )
        for top_job_type, count in job_type_counts.most_common(1):
            assert len(job_ids_by_user[row["user_id"]]) == 15
            baseline_hit_count += count
            hit_count += sum(
                catalog[job_id]["job_type"] == top_job_type
                for job_id in job_ids_by_user[row["user_id"]]
            )
    assert hit_count >= 0.9 * baseline_hit_count > 0
