"""Tests for stored profiles and documents. All model replies are synthetic."""

import json

from jobloom.plans.people.documents import document_analysis_load
from jobloom.plans.people.expected_sql import SURVEY_PROFILE_MERGE_SQL
from jobloom.plans.people.profiles import survey_profile_merge
from jobloom.sources.stored import StoredTable
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.tables import at, read_rows


def test_profile_merge_handles_overlapping_replayed_and_out_of_order_batches(
    spark, sample_dir, make_data, out_dir
):
    submissions = read_rows(sample_dir, "survey_submissions")
    for batch in (submissions[100:], submissions[:150], submissions[:150]):
        profiles = survey_profile_merge(
            spark, make_data(survey_submissions=batch), out_dir
        )
    assert_matches_sql(profiles, SURVEY_PROFILE_MERGE_SQL, sample_dir)
    assert collect_sorted_rows(
        StoredTable(spark, out_dir, "users").read(), "user_id"
    ) == collect_sorted_rows(profiles, "user_id")


def test_reloading_document_replaces_only_its_child_rows(spark, make_data, out_dir):
    def load_documents(**replies):
        rows = [
            dict(
                document_id=doc_id,
                user_id=f"owner of {doc_id}",
                doc_type="resume",
                created_at=at(),
                model_reply=reply,
            )
            for doc_id, reply in replies.items()
        ]
        document_analysis_load(spark, make_data(user_documents=rows), out_dir)

    def collect_table(name, *columns):
        return collect_sorted_rows(StoredTable(spark, out_dir, name).read(), *columns)

    analysis_reply = json.dumps(
        {
            "scores": [{}, {"category": "style", "score": 3, "max_score": 5}],
            "feedbacks": [{}],
        }
    )
    load_documents(a=analysis_reply, b=analysis_reply)
    load_documents(b="only prose")
    assert collect_table("documents", "document_id", "total_score", "ai_summary") == [
        ("a", 0.0, ""),
        ("b", None, "only prose"),
    ]
    scores = collect_table(
        "document_scores", "document_id", "category", "score", "max_score"
    )
    assert scores == [("a", "", 0, 100), ("a", "style", 3, 5)]
    feedbacks = collect_table(
        "document_feedbacks", "document_id", "feedback_type", "section", "content"
    )
    assert feedbacks == [("a", "overall", None, "")]
    assert collect_table("users", "user_id") == [("owner of a",), ("owner of b",)]
