"""DuckDB reference queries used to test the profile and document jobs."""

from jobloom.functions.expected_sql import (
    trim_to_null,
    concat_non_empty,
    number_at,
    or_default,
    extract_reply_json,
    extract_score,
    string_at,
)

_LATEST_ANSWERS = ", ".join(
    f"last({name} ORDER BY submitted_at, submission_id) FILTER ({name} IS NOT NULL) AS {name}"
    for name in (
        "job_type",
        "region",
        "occupation",
        "career_type",
        "education",
        "embedding",
    )
)

PROFILES = f"""
SELECT *, {trim_to_null(concat_non_empty("job_type", "occupation", "career_type", "education", "region"))} AS answers
FROM (SELECT user_id, {_LATEST_ANSWERS}, min(submitted_at) AS created_at, max(submitted_at) AS updated_at,
             count(*) AS submission_count
      FROM survey_submissions GROUP BY user_id)
"""

SURVEY_PROFILE_MERGE_SQL = f"""
SELECT * EXCLUDE (embedding, answers), coalesce(answers, 'IT 개발') AS profile_text FROM ({PROFILES})
"""


def _parse_entries(key: str, **field_specs: tuple) -> str:
    fields = ", ".join(
        f"'{name}': {or_default('entry', name, *spec)}"
        for name, spec in field_specs.items()
    )
    objects = f"list_filter(json_extract(reply, '$.{key}[*]'), lambda entry: json_type(entry) = 'OBJECT')"
    return f"if(total_score IS NULL, [], list_transform({objects}, lambda entry: {{{fields}}}))"


_SCORES = _parse_entries(
    "scores",
    category=(string_at, "''"),
    score=(number_at, "0"),
    max_score=(number_at, "100"),
)
_FEEDBACKS = _parse_entries(
    "feedbacks",
    feedback_type=(string_at, "'overall'"),
    section=(string_at, "NULL"),
    content=(string_at, "''"),
)

GRADED_DOCUMENTS = f"""
SELECT *, {_SCORES} AS scores, {_FEEDBACKS} AS feedbacks,
       if(total_score IS NULL, model_reply, {or_default("reply", "ai_summary", string_at, "''")}) AS ai_summary
FROM (SELECT *, {extract_score("reply", "total_score")} AS total_score
      FROM (SELECT *, {extract_reply_json("model_reply")} AS reply FROM user_documents))
"""

DOCUMENT_ANALYSIS_LOAD_SQL = f"""
SELECT document_id, user_id, doc_type, total_score IS NOT NULL AS parsed, total_score, ai_summary,
       len(scores)::INTEGER AS score_count, len(feedbacks)::INTEGER AS feedback_count
FROM ({GRADED_DOCUMENTS})
"""

LATEST_DOCUMENT_DETAIL_SQL = f"""
SELECT user_id, doc_type, document_id, created_at, count(*) OVER (PARTITION BY user_id, doc_type) AS document_count,
       scores, feedbacks
FROM ({GRADED_DOCUMENTS})
QUALIFY row_number() OVER (PARTITION BY user_id, doc_type ORDER BY created_at DESC, document_id DESC) = 1
"""

DOCUMENT_HISTORY_SQL = f"""
SELECT user_id, document_id, doc_type, title, total_score, created_at,
       row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, document_id DESC) AS position,
       count(*) OVER (PARTITION BY user_id) AS document_count
FROM ({GRADED_DOCUMENTS})
"""
