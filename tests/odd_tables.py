"""Small edge-case input tables. All data is synthetic, including the corrupted text and the conversations."""

import json
from datetime import date
from itertools import product

from tests.tables import (
    APPLY,
    BOOKMARK,
    VIEW,
    at,
    catalog_row,
    make_embedding,
    event,
    message,
    numbered,
)

NAN, INFINITY = float("nan"), float("inf")
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"

_BEHAVIOR_EVENTS = [
    *(
        event(
            VIEW,
            f"score-{score}",
            is_ai_recommended=True,
            match_score=score,
            region=region,
            session_duration=duration,
        )
        for score, region, duration in [
            (0.69, "서울", 10),
            (0.7, "서울 ", 0),
            (0.79, "", -5),
            (1.0, None, 2**31 - 1),
            (NAN, "서울", None),
            (INFINITY, "서울", 3),
            (None, "서울", 4),
            (-0.05, "서울", 5),
            (-0.0, "서울", 6),
        ]
    ),
    *[event(APPLY, "score-0.7", is_ai_recommended=True, match_score=0.1, region="부산")]
    * 2,
    *[event(VIEW, "resent", is_ai_recommended=False, user_id="u2", session_duration=7)]
    * 3,
    event(
        VIEW,
        "resent",
        user_id="u2",
        timestamp="2026-03-08T09:00:30+09:00",
        session_duration=8,
    ),
    *(
        event(
            APPLY,
            "resent",
            event_id=f"after-{seconds}",
            user_id="u2",
            timestamp=at(seconds).isoformat(" ") + "Z",
        )
        for seconds in (-60.001, -60, 84_000, 86_400, 86_430.001)
    ),
    *(
        event(event_type, view_id, is_ai_recommended=True, job_id=None)
        for event_type in (VIEW, APPLY)
        for view_id in (None, "")
    ),
    *[event(BOOKMARK, "lost", user_id="never-views", job_id="unknown")] * 2,
    event(VIEW, "undated", timestamp="yesterday", job_id="b-2"),
    event(APPLY, "undated", timestamp="2026-02-30T00:00:00", job_id="b-2"),
    *(
        event(event_type, "unset clock", timestamp="1970-01-01T00:00:00")
        for event_type in (VIEW, APPLY)
    ),
    event("Bookmark", None, job_id="only-misspelt"),
]

_RECOMMENDED_JOBS = [
    {"job_id": "a-1", "rank": 1},
    None,
    {"job_id": "unknown", "rank": 2},
    {"job_id": "a-1"},
    {"rank": 4},
]
_SESSION_EVENTS = [
    {
        "event_id": "e",
        "session_id": "s1",
        "user_id": "u1",
        "timestamp": "2026-03-08T00:00Z",
    }
    | fields
    for fields in [
        *[
            {
                "event_type": "recommendation_shown",
                "recommended_jobs": _RECOMMENDED_JOBS,
                "model_version": "v1",
            }
        ]
        * 2,
        {
            "event_type": "recommendation_shown",
            "recommended_jobs": _RECOMMENDED_JOBS[::-1],
            "session_id": "s2",
        },
        {
            "event_type": "recommendation_shown",
            "recommended_jobs": [],
            "utm_source": "b",
            "device_type": " pc",
        },
        {"event_type": "recommendation_shown", "utm_source": "B"},
        {
            "event_type": VIEW,
            "job_id": "a-1",
            "is_ai_recommended": True,
            "time_on_page_sec": 3,
            "region_sido": "서울",
        },
        {"event_type": APPLY, "job_id": "a-1", "is_ai_recommended": False},
        {
            "event_type": APPLY,
            "job_id": "unknown",
            "is_ai_recommended": True,
            "session_id": "s2",
        },
        {"event_type": "search", "session_id": "s3", "timestamp": "2026-03-08"},
    ]
]

_VALID_PAYLOAD = message(0, 5)["payload"]
_EVENT_MESSAGES = [
    *(
        message(0, sent, received)
        for sent, received in [(0, 1), (29.999, 90), (30, 31), (1900, 1901), (10, 1902)]
    ),
    *(
        message(0, sent, received)
        for sent, received in [(3700, 3690), (20, 3701), (-90_000, 3702), (3750, 3750)]
    ),
    *(
        message(0, 40, timestamp=timestamp)
        for timestamp in [
            "2026-03-08",
            "2026-03-08T09:00+09:00",
            "2026-03-07 19:00:41.5-05:00",
            "2026-3-8T00:00:00",
            "2026",
            "",
            "2026-03-08T24:00:00",
            "2026-02-30",
            "2026-03-08T00:00:00\n",
            "2026/03/08 00:00:00",
            20260308,
            None,
            "1970-01-01T00:00:00+09:00",
        ]
    ),
    *(
        message(0, 50, **fields)
        for fields in [
            {"user_id": 7},
            {"user_id": ""},
            {"event_id": None},
            {"event_type": ["bookmark"]},
            {"event_type": "other"},
            {"is_ai_recommended": "true"},
            {"is_ai_recommended": True},
            {"is_ai_recommended": True},
            {"session_duration": 2**31},
            {"session_duration": 1.0},
            {"session_duration": -3},
            {"match_score": 1},
            {"match_score": "1"},
            {"match_score": True},
            {"meta": {}},
            {"meta": "{}"},
            {"session_id": None},
            {
                "reason": "mine",
                "log_date": "mine",
                "outcome": "mine",
                "_message_id": "mine",
            },
        ]
    ),
    *(
        message(0, 60) | {"payload": payload}
        for payload in [
            None,
            "",
            "null",
            "[]",
            "{}",
            "7",
            _VALID_PAYLOAD[:-1],
            _VALID_PAYLOAD + " x",
            _VALID_PAYLOAD * 2,
            _VALID_PAYLOAD + "]",
            f"[{_VALID_PAYLOAD}]",
            _VALID_PAYLOAD[:-1] + ",}",
            _VALID_PAYLOAD.replace('"', "'"),
            _VALID_PAYLOAD[:-1] + ', "match_score": NaN}',
            " " + _VALID_PAYLOAD.replace(", ", ",\r\n") + "\n",
        ]
    ),
]

_FULL_POSTING = {
    "job_id": "a-1",
    "company": {"id": "c-1", "name": f"{WIDE_SPACE}가나 ", "size": "대기업"},
    "position": {
        "title": " Dev\n",
        "job_category": {"mid": "", "large": " IT"},
        "career": {"type": "신입"},
    },
    "work_condition": {
        "location": {"sido": "서울", "sigungu": ""},
        "salary": {"min": 30_005_000, "max": 25_000},
    },
    "skills": ["Go", "Go", "", None, " "],
    "detail": {
        "main_tasks": ["a", "", None, " "],
        "requirements": ["r"],
        "preferred": [],
        "benefits": [""],
    },
    "recruitment_process": {
        "steps": [{"name": "one"}, None, {"name": ""}, {"name": "two"}]
    },
    "dates": {"posted_at": "2026-03-01T10:00", "deadline": ""},
    "stats": {"view_count": 9},
}
_POSTINGS = [
    {"job_id": "a-1", "position": {"title": "older"}, "skills": ["Old"]},
    _FULL_POSTING,
    {},
    {
        "job_id": " ",
        "position": {"title": "no id"},
        "skills": [None],
        "dates": {"posted_at": ""},
    },
    {
        "job_id": "b-2",
        "position": {"title": " "},
        "work_condition": {"salary": {"type": " 연봉", "min": -1, "max": 5}},
    },
    _FULL_POSTING
    | {
        "job_id": " new-1 ",
        "work_condition": {"location": {"sido": ""}, "salary": {"type": " ", "min": 0}},
    },
]

_CRAWLED_POSTING = {
    "job_title": "Crawled",
    "company_name": "Acme",
    "company_url": " https://acme.example/jobs/1 ",
}
_POSTING_LINES = [
    {
        "file_name": file_name,
        "line": line if isinstance(line, str) else json.dumps(line),
    }
    for file_name, line in [
        ("manual.jsonl", {"job_id": "a-1", "position": "From the later file"}),
        ("dummy-jobs-1.jsonl", _FULL_POSTING),
        (
            "dummy-jobs-1.jsonl",
            [
                {"id": "x", "position": "z"},
                3,
                None,
                [],
                {"job_id": "", "id": "x", "position": "a"},
            ],
        ),
        (
            "dummy-jobs-1.jsonl",
            {"job_id": 5, "position": {"title": "Numeric id"}, "company": "Plain"},
        ),
        ("dummy-jobs-1.jsonl", {"position": {"title": 5}}),
        ("dummy-jobs-1.jsonl", f"{WIDE_SPACE}{json.dumps(_CRAWLED_POSTING)}\r"),
        *(
            ("dummy-jobs-1.jsonl", line)
            for line in [
                '{"position": "cut',
                '{"position": "x"} y',
                "[]",
                '"x"',
                "null",
            ]
        ),
        ("dummy-jobs-blank.jsonl", WIDE_SPACE),
        (
            "manual.jsonl",
            {
                "scraped_at": None,
                "job_title": None,
                "title": "Other keys",
                "company": "B",
            },
        ),
        (
            "scraper-1.jsonl",
            {"job_title": " ", "title": "Hidden by a blank", "location": "부산"},
        ),
        ("scraper-1.jsonl", ["x", {"job_title": " T ", "company_name": None}]),
    ]
]

_JOB_CATALOG = [
    catalog_row(
        "a-1",
        5,
        title="100% Remote_dev",
        company="Acme",
        location="서울 중구",
        job_type="서버",
        source="dummy",
        career_type="신입",
        education="학사",
        description="go go GO",
        embedding=make_embedding(1),
        view_count=2**31 - 1,
    ),
    catalog_row(
        "b-2",
        5,
        title="Go 개발",
        company="go",
        location="서울",
        job_type="서버",
        career_type="신입·경력",
        requirements="가" * 700,
        source="dummy",
        embedding=make_embedding(3, 4),
    ),
    *(
        catalog_row(
            f"copy-{index}", 1, job_type="앱", title="copy", embedding=make_embedding(2)
        )
        for index in range(8)
    ),
    catalog_row(
        "opposite",
        2,
        source="scraper",
        company="",
        title="...",
        embedding=make_embedding(-1),
    ),
    catalog_row(
        "sideways",
        3,
        source="Dummy",
        preferred="remote",
        embedding=make_embedding(0, 0, 1),
    ),
    *(
        catalog_row(
            f"unusable-{index}",
            9,
            source="dummy",
            job_type=job_type,
            embedding=embedding,
        )
        for index, (job_type, embedding) in enumerate(
            [
                (None, None),
                (None, []),
                ("서버", make_embedding()),
                ("", make_embedding(NAN, 1)),
                ("앱", make_embedding(-INFINITY)),
                ("앱", make_embedding(None, 1)),
                ("앱", [1.0]),
            ]
        )
    ),
]

_CAREER_PAGES = [
    dict(
        company_id=company_id,
        company_name=company_name,
        page_kind=page_kind,
        url=url,
        fetched_at=at(seconds),
        model_reply=reply,
    )
    for company_id, company_name, page_kind, url, seconds, reply in [
        (1, "Acme", "listing", "list", 0, '{"job_title": "not a detail page"}'),
        (1, "Acme", "detail", "one", 9, '{"job_title": "later"}'),
        (
            1,
            "Old Acme",
            "detail",
            "one",
            5,
            'Sure: ```{"job_title": 5, "employment_deadline": "2026-02-28"}```',
        ),
        (1, "Acme", "detail", "one", 5, '{"job_title": "same time"}'),
        (1, "Acme", "detail", "one", 1, "{}"),
        (
            2,
            " ",
            "detail",
            "one",
            1,
            '{"employment_deadline": "2026-02-30", "region": " "}',
        ),
        (3, " ", "detail", "two", 1, '{"other": null}'),
        (3, "", "detail", "three", 1, '{"a": 1} or {"b": 2}'),
        (3, "", "detail", "three", 2, None),
    ]
]

_INDEX_RESPONSES = [
    {"run_date": date(2026, 3, day), "logged_at": at(day)}
    | {"job_id": job_id, "attempt": attempt, "status": status, "error_type": error_type}
    for day, job_id, attempt, status, error_type in [
        (1, "a-1", 1, 429, "busy"),
        (1, "a-1", 1, 429, "busy"),
        (1, "a-1", 2, 200, None),
        (1, "a-1", 2, 201, None),
        (2, "a-1", 1, 503, None),
        (2, None, 1, None, ""),
        (2, None, 2, 200, None),
        (5, "b-2", 1, 299, None),
        (6, "b-2", 1, 400, "busy"),
        (6, "opposite", 1, 200, None),
        (6, "gone", 1, 200, None),
    ]
]

_SURVEY_SUBMISSIONS = [
    {"user_id": user_id, "submitted_at": at(seconds)} | answers
    for user_id, seconds, answers in [
        ("changes", 9, {"region": "서울", "career_type": ""}),
        (
            "changes",
            1,
            {
                "region": "부산",
                "career_type": "신입",
                "job_type": "앱",
                "embedding": make_embedding(1, 1),
            },
        ),
        ("spoils", 1, {"job_type": "서", "embedding": make_embedding(1)}),
        ("spoils", 1, {"embedding": make_embedding()}),
        ("silent", 1, {"occupation": WIDE_SPACE, "embedding": make_embedding(-1, 2)}),
        (
            "district",
            1,
            {
                "region": "중구",
                "career_type": "경력",
                "embedding": make_embedding(1, 3),
            },
        ),
        ("unmatched", 1, {"region": "%"}),
        ("open", 1, {"education": "학사", "embedding": make_embedding(5, 1, 1)}),
    ]
]

_GRADING = {
    "total_score": "7.5",
    "ai_summary": 3,
    "scores": [{}, 4, {"category": 1, "score": "2", "max_score": None}],
}
_FEEDBACK = '{"total_score": 1e2, "scores": {}, "feedbacks": [{"section": "x"}, {"content": 1}]}'
_USER_DOCUMENTS = [
    {
        "document_id": f"d{index}",
        "user_id": user_id,
        "doc_type": doc_type,
        "created_at": at(seconds),
        "model_reply": reply,
        "embedding": embedding,
        "original_text": "text",
    }
    for index, (user_id, doc_type, seconds, reply, embedding) in enumerate(
        [
            ("u1", "resume", 1, "{}", make_embedding(1)),
            ("u1", "resume", 1, f"Here: {json.dumps(_GRADING)}.", []),
            (
                "u1",
                "Resume",
                2,
                '{"total_score": null, "scores": [{}]}',
                make_embedding(1),
            ),
            ("u2", "resume", 2, _FEEDBACK, make_embedding(0, 1)),
            ("u3", "portfolio", 2, '{"total_score": "85점"}', None),
            ("u4", "portfolio", 2, None, None),
        ]
    )
]

_MATCH_REPLIES = [
    {
        "user_id": user_id,
        "requested_at": at(seconds),
        "candidate_no": candidate_no,
        "job_id": job_id,
        "model_reply": reply,
    }
    for user_id, seconds, candidate_no, job_id, reply in [
        ("u1", 2, 1, "a-1", '{"match_score": 99}'),
        ("u1", 2, 7, "a-1", '{"match_score": "10.5", "reason": 1}'),
        ("u1", 2, 2, "unknown", '{"reason": "no score"}'),
        ("u1", 2, 3, "b-2", '{"match_score": null, "reason": "dropped"}'),
        ("u1", 2, 3, "copy-1", None),
        ("u1", 2, 4, "copy-2", '{"match_score": -1}'),
        ("u1", 2, 5, "copy-3", '{"match_score": true}'),
        ("u2", 2, 1, "a-1", "prose"),
        ("u2", 1, 1, "b-2", '{"match_score": 100}'),
        ("u2", 1, 2, "a-1", '{"match_score": 100}'),
    ]
]

_SEARCH_QUERIES = [
    *(
        {"query_text": text, "category": "서버"}
        for text in [
            None,
            "",
            " ",
            "go",
            "GO go 개발",
            "%",
            "e_d",
            "0% r",
            "Acme",
            "acme",
            "v w x y z go",
            "remote",
            "...",
        ]
    ),
    *(
        {"page_no": page, "page_size": size}
        for page, size in product([None, 0, 2, 2**31 - 1], [0, 3, 100, 101])
    ),
    *(
        {"embedding": make_embedding(1, 0.5), "category": category} | filters
        for category, filters in [
            ("앱", {"location": ""}),
            ("서버", {"location": "서울"}),
            ("none", {"job_type": "앱", "education": "x"}),
            (None, {"career_type": "신입", "job_type": "서버", "query_text": "go"}),
            ("", {"location": "nowhere"}),
        ]
    ),
]

_CONVERSATIONS = [
    {"conv_id": conv_id, "turn": turn, "role": role, "text": text}
    for conv_id, turn, role, text in [
        (1, None, "user", "undated"),
        (1, 0, "user", "first"),
        (1, 1, "system", "rules"),
        (1, 2, None, "nobody"),
        (1, 2, "assistant", None),
        (1, 3, "user", "again"),
        (1, 3, "user", "again"),
        (1, 4, "user", "go jobs?"),
        (2, 0, "system", "alone"),
    ]
]

EDGE_CASE_TABLES = {
    "behavior_events": _BEHAVIOR_EVENTS,
    "session_events": _SESSION_EVENTS,
    "event_messages": numbered("message_id", _EVENT_MESSAGES),
    "postings": numbered("feed_seq", _POSTINGS),
    "posting_lines": numbered("line_id", _POSTING_LINES),
    "job_catalog": _JOB_CATALOG,
    "career_pages": numbered("page_id", _CAREER_PAGES),
    "index_responses": numbered("response_id", _INDEX_RESPONSES),
    "survey_submissions": numbered("submission_id", _SURVEY_SUBMISSIONS),
    "user_documents": _USER_DOCUMENTS,
    "match_replies": numbered("reply_id", _MATCH_REPLIES),
    "search_queries": numbered("query_id", _SEARCH_QUERIES),
    "conversations": _CONVERSATIONS,
}
