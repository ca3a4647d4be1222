"""Tests for catalog, search and document jobs with hand-computed expected results, independent of their reference SQL.

All companies, chat turns and model responses are synthetic, and the malformed lines are intentional.
"""

import json
import uuid
from hashlib import md5

import pytest

from jobloom.cli import jobs
from tests.compare import collect_sorted_rows
from tests.tables import (
    APPLY,
    VIEW,
    at,
    catalog_row,
    make_embedding,
    event,
    numbered,
    write_tables,
)


def make_career_page(
    company_id,
    company_name,
    url,
    reply='{"job_title": "Cook"}',
    kind="detail",
    fetched=0,
):
    company = {"company_id": company_id, "company_name": company_name}
    return company | {
        "url": url,
        "model_reply": reply,
        "page_kind": kind,
        "fetched_at": at(fetched),
    }


def document(document_id, user_id, created_offset, doc_type="resume", **fields):
    return {
        "document_id": document_id,
        "user_id": user_id,
        "created_at": at(created_offset),
        "doc_type": doc_type,
    } | fields


def make_crawled_id(natural_key):
    return str(uuid.UUID(md5(f"scraper::{natural_key}".encode()).hexdigest()))


REVISED_POSTING = {
    "job_id": "a-1",
    "company": {"name": " Inn"},
    "position": {
        "title": "　Cook ",
        "job_category": {"mid": "", "large": "food"},
        "career": {"type": "new"},
    },
    "work_condition": {
        "location": {"sido": "north", "sigungu": ""},
        "salary": {"min": 30_009_999, "max": 40_000_000},
    },
    "skills": ["soup", "", "soup"],
    "detail": {
        "main_tasks": ["boil", None, "fry"],
        "requirements": ["taste"],
        "preferred": [""],
    },
    "recruitment_process": {"steps": [{"name": "call"}, {}, {"name": "trial"}]},
    "dates": {"deadline": "", "posted_at": "2026-03-01"},
}
GRADING = {
    "total_score": "7.5",
    "scores": [{"category": "style"}, 3, {"score": "x"}],
    "feedbacks": [{"content": "ok"}],
}
RECOMMENDED_JOBS = [
    {"job_id": "gone", "rank": 1},
    {"job_id": "c", "rank": 2, "match_score": 0.5},
    None,
    {"job_id": "c"},
]
TABLES = {
    "job_catalog": [
        catalog_row(
            "a",
            1,
            title="Baker",
            job_type="food",
            location="north",
            embedding=make_embedding(1, 0),
        ),
        catalog_row(
            "b",
            2,
            title="Clerk",
            location="south",
            company="",
            embedding=make_embedding(3, 4),
        ),
        catalog_row(
            "c",
            2,
            title="Cook",
            job_type="food",
            company="Inn",
            benefits="é" * 301,
            embedding=make_embedding(),
        ),
    ],
    "search_queries": numbered(
        "query_id",
        [
            {"query_text": "", "location": "", "embedding": make_embedding(0, -2)},
            {
                "query_text": "1 2 3 4 5 cook",
                "location": "south",
                "embedding": make_embedding(5, 0),
            },
            {"query_text": "COOK"},
        ],
    ),
    "user_documents": [
        document("d1", "u1", 1, embedding=make_embedding(1, 0)),
        document(
            "d2",
            "u1",
            1,
            embedding=make_embedding(0, 1),
            model_reply=f"Here: {json.dumps(GRADING)} Bye.",
        ),
        document("d3", "u2", 1, embedding=make_embedding(1, 0), model_reply="{}"),
        document(
            "d4", "u2", 2, model_reply=json.dumps(GRADING | {"total_score": None})
        ),
        document("d5", "u3", 3, "portfolio", embedding=make_embedding(1, 0)),
    ],
    "survey_submissions": [
        {
            "submission_id": 1,
            "user_id": "u1",
            "submitted_at": at(),
            "region": "south",
            "embedding": make_embedding(1, 0),
        }
    ],
    "conversations": [
        {
            "conv_id": 1,
            "turn": turn,
            "role": role,
            "text": f"t{turn}" if turn < 7 else None,
        }
        for turn, role in enumerate(
            ["user", "assistant", "user", "system", None, "User", "assistant", "user"]
        )
    ],
    "postings": numbered(
        "feed_seq",
        [
            {"job_id": "a-1", "company": {"name": "Inn"}, "skills": ["stew"]},
            REVISED_POSTING,
            {
                "job_id": "a-2",
                "skills": ["tea"],
                "work_condition": {"salary": {"type": "open", "min": 0, "max": 9}},
            },
        ],
    ),
    "posting_lines": numbered(
        "line_id",
        [
            {
                "file_name": "scraper-1",
                "line": '[7, {"job_title": " Cook", "company_name": null, "experience": "2"}]',
            },
            {
                "file_name": "manual",
                "line": '{"company_url": "", "url": "http://inn.example/1", "categories": "food"}',
            },
            {
                "file_name": "manual",
                "line": '[{"position": "Baker"}, {"position": {"title": " "}}]',
            },
            {"file_name": "manual", "line": "　"},
            {"file_name": "manual", "line": '{"position": "Baker"} and more'},
        ],
    ),
    "career_pages": numbered(
        "page_id",
        [
            make_career_page(1, "Renamed", "/1", fetched=9),
            make_career_page(1, "Inn", "/1"),
            make_career_page(2, "Inn", "/1"),
            make_career_page(3, "Mill", "/1"),
            make_career_page(3, "Mill", "/2", reply="{}"),
            make_career_page(3, "Mill", "/3", kind="listing"),
        ],
    ),
    "behavior_events": [
        *[event(VIEW, "v1", session_duration=4)] * 2,
        event(VIEW, "v2", timestamp="2026-03-08 09:00:05+09:00"),
        event(APPLY, "v2", timestamp="2026-02-30T00:00:00"),
    ],
    "session_events": [
        {
            "event_id": "e1",
            "event_type": "recommendation_shown",
            "model_version": "m",
            "recommended_jobs": RECOMMENDED_JOBS,
        },
        {
            "event_id": "e2",
            "session_id": "s",
            "region_sido": "north",
            "time_on_page_sec": 3,
        },
    ],
}

COOK_CONTEXT = (
    "[공고 1]\nID: c\n제목: Cook\n회사: Inn\n위치: None\n직무: food\n경력: None\n학력: None\n급여: None\n"
    f"자격요건: \n우대사항: \n복리후생: {'é' * 300}\n채용절차: \n마감일: None\n"
)

EXPECTED = {
    "vector_search_filtered": [(1, "a", 1, 0), (1, "b", 2, -0.8), (2, "b", 1, 0.6)],
    "hybrid_search_fallback": [
        (1, "a", 1, "neural"),
        (1, "b", 2, "neural"),
        (2, "a", 1, "neural"),
        (2, "b", 2, "neural"),
        (3, "c", 1, "keyword"),
    ],
    "similar_postings_with_fallback": [
        ("a", "b", 1, "vector", 0.6, "Clerk"),
        ("b", "a", 1, "vector", 0.6, "Baker"),
        ("c", "a", 1, "same_type", None, "Baker"),
    ],
    "resume_candidate_retrieval": [
        ("u1", "d2", "a", 2, 0, "vector"),
        ("u1", "d2", "b", 1, 0.8, "vector"),
        ("u2", "d4", "a", 3, None, "newest"),
        ("u2", "d4", "b", 1, None, "newest"),
        ("u2", "d4", "c", 2, None, "newest"),
    ],
    "chat_context_retrieval": [(2, [], ""), (3, ["c"], COOK_CONTEXT)],
    "chat_history_window": [
        (1, 1, 2, "user", "t2"),
        (1, 2, 6, "assistant", "t6"),
        (1, 3, 7, "user", None),
    ],
    "posting_import_summary": [
        ("manual", 4, 1, 1, 1, 0, 2),
        ("scraper-1", 1, 0, 0, 0, 1, 1),
    ],
    "posting_normalize": [
        (1, None, "Inn", *[None] * 6, "기술스택: stew", *[None] * 4),
        (
            *(
                2,
                "Cook",
                "Inn",
                "north",
                "food",
                "new",
                None,
                "3000~4000만원",
                "- boil\n- fry",
            ),
            *(
                "- taste\n\n기술스택: soup, soup",
                None,
                None,
                "call → trial",
                "2026-03-01",
            ),
        ),
        (3, *[None] * 6, "open", None, "기술스택: tea", *[None] * 4),
    ],
    "scraped_posting_normalize": [
        (1, 2, make_crawled_id(" CookNone"), "Cook", *[None] * 4, "2", *[None] * 4, ""),
        (
            2,
            1,
            make_crawled_id("http://inn.example/1"),
            *[None] * 3,
            "food",
            "food",
            *[None] * 5,
            "http://inn.example/1",
        ),
    ],
    "company_posting_counts": [("Inn", 2, 3), ("Mill", 1, 3)],
    "company_name_registry": [
        (" Inn", "feed", 1),
        ("Inn", "catalog", 3),
        ("Mill", "crawler", 1),
        ("Renamed", "crawler", 1),
    ],
    "posting_facet_counts": [
        (None, None, None, 2),
        (None, None, "soup", 1),
        (None, None, "tea", 1),
        (None, "new", None, 1),
        (None, "new", "soup", 1),
        ("north", None, None, 1),
        ("north", None, "soup", 1),
        ("north", "new", None, 1),
        ("north", "new", "soup", 1),
    ],
    "skill_conversion": [("soup", 1, 2, 1, 50), ("tea", 1, 0, 0, None)],
    "latest_document_detail": [
        (
            "u1",
            "resume",
            "d2",
            at(1),
            2,
            [("style", 0, 100), ("", None, 100)],
            [("overall", None, "ok")],
        ),
        ("u2", "resume", "d4", at(2), 2, [], []),
        ("u3", "portfolio", "d5", at(3), 1, [], []),
    ],
    "recommendation_impressions": [
        ("e1", None, "m", 2, 1, "c", 2, 0.5, "Cook", "Inn"),
        ("e1", None, "m", 4, 2, "c", None, None, "Cook", "Inn"),
    ],
}
EXPECTED_IN_COLUMNS = {
    (
        "event_schema_unify",
        "origin view_id session_id region session_duration event_time",
    ): [
        *[("behavior", "v1", None, None, 4, at())] * 2,
        ("behavior", "v2", None, None, None, None),
        ("behavior", "v2", None, None, None, at(5)),
        ("session", None, None, None, None, None),
        ("session", None, "s", "north", 3, None),
    ],
    ("document_history", "document_id position document_count total_score"): [
        ("d1", 2, 2, None),
        ("d2", 1, 2, 7.5),
        ("d3", 2, 2, 0),
        ("d4", 1, 2, None),
        ("d5", 1, 1, None),
    ],
    ("general_recommendation_details", "user_id job_id rank title"): [
        ("u1", "b", 1, "Clerk")
    ],
}


@pytest.fixture(scope="module")
def small_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("small"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, small_dir, name):
    assert collect_sorted_rows(jobs()[name](spark, small_dir)) == EXPECTED[name]


@pytest.mark.parametrize("name, columns", EXPECTED_IN_COLUMNS)
def test_job_returns_expected_values_in_selected_columns(
    spark, small_dir, name, columns
):
    assert (
        collect_sorted_rows(jobs()[name](spark, small_dir), *columns.split())
        == EXPECTED_IN_COLUMNS[name, columns]
    )
