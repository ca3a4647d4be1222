"""Tests for stored recommendations. All model replies are synthetic."""

import pytest

from jobloom.errors import InputError
from jobloom.plans.recommend import expected_sql, from_profiles, from_resumes, related
from jobloom.sources.stored import StoredTable
from tests.compare import collect_sorted_rows, run_sql
from tests.tables import at, catalog_row, make_embedding, numbered, read_lines

CATALOG = [
    catalog_row("a", location="north", embedding=make_embedding(1)),
    catalog_row("b", location="south", embedding=make_embedding(1, 1)),
    catalog_row("c", location="south", embedding=make_embedding(1, 2)),
]


def make_submissions(**regions):
    defaults = {"submitted_at": at(), "embedding": make_embedding(1)}
    rows = [
        defaults | {"user_id": user_id, "region": region}
        for user_id, region in regions.items()
    ]
    return numbered("submission_id", rows)


def test_job_relations_refresh_overwrites_entire_table(spark, make_data, out_dir):
    related.job_relations_refresh(spark, make_data(job_catalog=CATALOG), out_dir)
    related.job_relations_refresh(spark, make_data(job_catalog=CATALOG), out_dir, k=1)
    with pytest.raises(InputError, match="job_catalog has no rows"):
        related.job_relations_refresh(spark, make_data(job_catalog=[]), out_dir)
    stored_df = StoredTable(spark, out_dir, "job_relations").read()
    assert collect_sorted_rows(stored_df, "job_id", "related_job_id") == [
        ("a", "b"),
        ("b", "c"),
        ("c", "b"),
    ]


def test_empty_survey_input_preserves_existing_recommendations(
    spark, make_data, out_dir
):
    for surveys in (make_submissions(old="x"), make_submissions(new="x"), []):
        data_dir = make_data(job_catalog=CATALOG, survey_submissions=surveys)
        from_profiles.survey_recommendations_refresh(spark, data_dir, out_dir, k=1)
    stored_df = StoredTable(spark, out_dir, "survey_recommendations").read()
    assert collect_sorted_rows(stored_df, "user_id", "job_id", "reason") == [
        ("new", "a", "설문 기반 유사도 100.0%")
    ]


def test_general_recommendations_are_replaced_only_for_refreshed_users(
    spark, make_data, out_dir
):
    for surveys in (
        make_submissions(stays="north", moves="south", leaves="south"),
        make_submissions(moves="NOR", leaves="moon"),
    ):
        data_dir = make_data(job_catalog=CATALOG, survey_submissions=surveys)
        stored_df = from_profiles.general_recommendations_refresh(
            spark, data_dir, out_dir
        )
    assert collect_sorted_rows(stored_df) == [
        ("moves", "a", 1, "fallback"),
        ("stays", "a", 1, "vector"),
    ]


def test_ai_recommendations_are_replaced_only_for_refreshed_users(
    spark, make_data, out_dir
):
    for replies in (
        [("stays", "a", '{"match_score": 9}'), ("asks", "a", "{}")],
        [("asks", "b", "sorry")],
    ):
        rows = [
            {
                "user_id": user_id,
                "requested_at": at(),
                "candidate_no": 1,
                "job_id": job_id,
                "model_reply": reply,
            }
            for user_id, job_id, reply in replies
        ]
        data_dir = make_data(
            job_catalog=CATALOG, match_replies=numbered("reply_id", rows)
        )
        stored_df = from_resumes.ai_recommendations_refresh(spark, data_dir, out_dir)
    assert collect_sorted_rows(stored_df, "user_id", "job_id", "match_score") == [
        ("asks", "b", 0),
        ("stays", "a", 9),
    ]
    assert [
        row["model_reply"]
        for row in read_lines(f"{out_dir}/reports/unreadable_match_replies")
    ] == ["sorry"]


@pytest.mark.parametrize("data", ["large_sample_dir", "odd_dir"])
@pytest.mark.parametrize(
    "job, exact_sql",
    [
        (related.job_relations_approx, expected_sql.JOB_RELATIONS_REFRESH_SQL),
        (
            from_profiles.survey_recommendations_approx,
            expected_sql.SURVEY_RECOMMENDATIONS_REFRESH_SQL,
        ),
    ],
    ids=["postings", "users"],
)
def test_approximate_jobs_meet_recall_threshold(spark, request, data, job, exact_sql):
    data_dir = request.getfixturevalue(data)
    approx_df = job(spark, data_dir).drop("rank")
    approx_pairs = collect_sorted_rows(approx_df)
    exact_pairs = set(
        collect_sorted_rows(run_sql(exact_sql, data_dir), *approx_df.columns)
    )
    assert len(set(approx_pairs)) == len(approx_pairs) <= len(exact_pairs)
    assert len(exact_pairs.intersection(approx_pairs)) >= 0.93 * len(exact_pairs)
