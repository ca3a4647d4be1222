"""Small synthetic cases with hand-computed expected results, independent of each job's reference SQL."""

import math

import pytest

from jobloom.cli import jobs
from jobloom.plans.search import expected_sql as search_sql
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.tables import (
    APPLY,
    BOOKMARK,
    VIEW,
    at,
    catalog_row,
    event,
    message,
    numbered,
    write_tables,
)


def posting(
    category,
    career=None,
    size=None,
    region=None,
    salary=(None, None),
    skills=None,
    posted=None,
):
    return {
        "position": {
            "job_category": {"mid": category, "large": "unused"},
            "career": {"type": career},
        },
        "company": {"size": size},
        "work_condition": {
            "location": {"sido": region},
            "salary": dict(zip(("min", "max"), salary)),
        },
        "skills": skills,
        "dates": {"posted_at": posted},
    }


def make_session_event(session_id, event_type, **fields):
    return {"session_id": session_id, "event_type": event_type} | fields


RECOMMENDATION_FIELDS = {
    "model_version": "m",
    "recommended_jobs": [
        {"job_id": "a", "rank": 1},
        {"job_id": "b", "rank": 2},
        {"rank": 3},
    ],
}
TABLES = {
    "postings": [
        posting(
            "data",
            "new",
            "small",
            "north",
            (30_000_000, 40_000_000),
            ["go", "go", "", None],
            "2026-03-01T09:00",
        ),
        posting(
            "data",
            "new",
            "small",
            "north",
            (50_010_000, 40_000_000),
            ["Go", " "],
            "2026-03-01",
        ),
        posting("web", "", "large", "", (0, 40_000_000), [], "soon"),
        posting(None, "new", salary=(10_000, 30_000), posted=""),
        posting("Data"),
        {},
    ],
    "behavior_events": [
        *(
            event(VIEW, view_id, is_ai_recommended=True)
            for view_id in ("v1", "v1", "v2", "v3", "")
        ),
        event(BOOKMARK, "v1", is_ai_recommended=True),
        *(event(APPLY, view_id) for view_id in ("v1", "v1", "lost")),
        event(BOOKMARK, ""),
    ],
    "session_events": [
        make_session_event("s1", "search", utm_source="mail"),
        *[
            make_session_event(
                "s1", "recommendation_shown", utm_source="ad", **RECOMMENDATION_FIELDS
            )
        ]
        * 2,
        make_session_event("s1", VIEW, job_id="a", is_ai_recommended=True),
        make_session_event("s1", VIEW, job_id="b", is_ai_recommended=False),
        make_session_event(
            "s2", "recommendation_shown", utm_source="ad", **RECOMMENDATION_FIELDS
        ),
        make_session_event("s2", APPLY, job_id="b", is_ai_recommended=True),
        make_session_event("s3", BOOKMARK, device_type="phone"),
    ],
    "event_messages": [
        message(1, 150),
        *(message(sent, sent, received=185) for sent in (5, 70, 100, 120)),
    ],
    "job_catalog": [
        catalog_row("a", 1, title="Go developer", location="north"),
        catalog_row("b", 2, title="Google clerk", location="north east"),
        catalog_row("c", 2, title="Cook, go", company="Inn"),
    ],
    "search_queries": numbered(
        "query_id",
        [
            {"query_text": "go", "page_size": 2, "page_no": 2},
            {"query_text": "GO go", "location": "north"},
            {"query_text": "Inn"},
            {"query_text": "%"},
            {"query_text": "GOO", "location": "north"},
        ],
    ),
}

# All titles have the average length, so a term that occurs once scores its IDF times the field weight.
GO_IN_TITLE = 3 * math.log(1 + 1.5 / 2.5)
ONLY_COMPANY = 2 * math.log(1 + 0.5 / 1.5)
UNCHANGED_VALUES = "u1", "a-1", "2026-03-08T00:00:00"

EXPECTED = {
    "category_distribution_report": [(None, 2), ("Data", 1), ("data", 2), ("web", 1)],
    "top_skills_report": [(1, "go", 2), (2, " ", 1), (3, "Go", 1)],
    "salary_by_category_report": [(None, 1, 1, 3, 2), ("data", 2, 4001, 4000, 4000)],
    "region_share_report": [("", 1, 16.7), ("north", 2, 33.3)],
    "career_by_company_size_report": [("", "large", 1), ("new", "small", 2)],
    "daily_postings_report": [
        ("", None, 1),
        ("2026-03-01", "data", 2),
        ("soon", "web", 1),
    ],
    "ai_conversion_report": [
        ("AI 추천", 5, 1, 20, None, None),
        ("미분류", None, 1, None, 3, None),
    ],
    "daily_conversion_report": [
        ("2026-03-08", None, "일반", None, 3, None),
        ("2026-03-08", True, "AI추천", 5, None, None),
    ],
    "user_features": [("u1", 5, 2, 3, 0.6, 0.4, 1, 0)],
    "posting_event_stats": [("a-1", 4, 2, 2, 50)],
    "view_outcomes": [
        ("", at(), True, False, None),
        ("v1", at(), True, True, 0),
        ("v2", at(), False, False, None),
        ("v3", at(), False, False, None),
    ],
    "delivery_delay_summary": [(VIEW, 5, 89, 85, 180, 0, 180)],
    "event_invariant_checks": [
        ("no_orphans", 1, False),
        ("one_apply_per_view", 1, False),
        ("one_view_per_id", 1, False),
        ("view_id_present", 2, False),
    ],
    "orphan_events": [
        ("apply_click-lost", "lost", APPLY, *UNCHANGED_VALUES, "no_view"),
        ("bookmark-", "", BOOKMARK, *UNCHANGED_VALUES, "no_view_id"),
    ],
    "events_with_view": [
        (f"{event_type}-v1", "v1", event_type, *UNCHANGED_VALUES)
        for event_type in (APPLY, APPLY, BOOKMARK)
    ],
    "conversion_drift_check": [
        (False, 0, 0, 0, None, None, False, True),
        (True, 5, 1, 0, 0.2, 0, True, False),
    ],
    "attribution_fanout_audit": [
        ("user_job", 5, 15, 5, 3, 1),
        ("view_id", 5, 5, 2, 1, 0.4),
    ],
    "session_funnel": [
        (None, "phone", 1, 0, 0, 0, 1, 0, 0),
        ("ad", None, 2, 1, 2, 1, 0, 1, 0.5),
    ],
    "recommendation_click_through": [("m", 1, 2, 1, 0, 0.5), ("m", 2, 2, 0, 1, 0)],
    "watermark_loss_report": [(30, 5, 3, 0.6), (60, 5, 2, 0.4), (120, 5, 1, 0.2)],
    "posting_list_search": [
        (1, 3, "a", "Go developer", 3),
        (2, None, None, None, 0),
        (3, 1, "c", "Cook, go", 1),
        (4, None, None, None, 0),
        (5, 1, "b", "Google clerk", 1),
    ],
    "keyword_search_newest": [
        (1, None, None, None, 2),
        (2, 1, "a", "Go developer", 1),
        (3, 1, "c", "Cook, go", 1),
        (4, None, None, None, 0),
        (5, None, None, None, 0),
    ],
    "keyword_search_relevance": [
        (1, "a", 1, round(GO_IN_TITLE, 6)),
        (1, "c", 2, round(GO_IN_TITLE, 6)),
        (2, "a", 1, round(2 * GO_IN_TITLE, 6)),
        (2, "c", 2, round(2 * GO_IN_TITLE, 6)),
        (3, "c", 1, round(ONLY_COMPANY, 6)),
    ],
}


@pytest.fixture(scope="module")
def small_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("small"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, small_dir, name):
    assert collect_sorted_rows(jobs()[name](spark, small_dir)) == EXPECTED[name]


@pytest.mark.parametrize(
    "name", ["keyword_search_relevance", "keyword_search_newest", "posting_list_search"]
)
def test_salting_skewed_term_preserves_results(spark, make_data, nothing_fits, name):
    titles = ["job " + "rare " * (n % 200 == 0) + "x " * (n % 5) for n in range(3000)]
    catalog = [
        catalog_row(f"{n:04}", n % 7, title=title) for n, title in enumerate(titles)
    ]
    query_texts = ["job", "job rare", "rare job", "rare job job"]
    data_dir = make_data(
        job_catalog=catalog,
        search_queries=numbered("query_id", [{"query_text": t} for t in query_texts]),
    )
    assert_matches_sql(
        jobs()[name](spark, data_dir),
        getattr(search_sql, f"{name.upper()}_SQL"),
        data_dir,
    )
