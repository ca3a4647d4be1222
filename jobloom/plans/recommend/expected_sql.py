"""Brute-force DuckDB reference queries used to test the recommendation jobs."""

from jobloom.functions.expected_sql import (
    cosine,
    extract_reply_json,
    stable_id,
    extract_score,
    string_at,
    is_valid_embedding,
)
from jobloom.plans.people.expected_sql import PROFILES


def _nearest_neighbours_sql(
    queries_sql: str, k: int, join_condition: str = "true"
) -> str:
    return f"""
    WITH q AS MATERIALIZED (FROM ({queries_sql}) WHERE {is_valid_embedding("embedding")}),
    c AS MATERIALIZED (FROM job_catalog WHERE {is_valid_embedding("embedding")})
    SELECT *, round(cosine, 6) AS score,
           row_number() OVER (PARTITION BY asker ORDER BY score DESC, found)::INTEGER AS rank
    FROM (SELECT asker, c.id AS found, {cosine("q.embedding", "c.embedding")} AS cosine FROM q JOIN c ON {join_condition})
    QUALIFY rank <= {k}
    """


def _newest_fallback_sql(queries_sql: str, k: int, join_condition: str = "true") -> str:
    return f"""
    SELECT asker, c.id AS found,
           row_number() OVER (PARTITION BY asker ORDER BY c.created_at DESC, c.id)::INTEGER AS rank
    FROM ({queries_sql}) AS q JOIN job_catalog AS c ON {join_condition}
    WHERE asker NOT IN (SELECT asker FROM near) QUALIFY rank <= {k}
    """


_POSTINGS = "SELECT id AS asker, job_type, embedding FROM job_catalog"
_USERS = f"SELECT user_id AS asker, * FROM ({PROFILES})"
_RESUMES = """
SELECT user_id AS asker, document_id, embedding FROM user_documents WHERE doc_type = 'resume'
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, document_id DESC) = 1
"""

JOB_RELATIONS_REFRESH_SQL = f"""
SELECT {stable_id("'rel::' || asker || '::' || found")} AS id, asker AS job_id, found AS related_job_id, rank,
       score AS similarity_score
FROM ({_nearest_neighbours_sql(_POSTINGS, 5, "asker <> c.id")}) WHERE score > 0
"""

SIMILAR_POSTINGS_WITH_FALLBACK_SQL = f"""
WITH near AS MATERIALIZED ({_nearest_neighbours_sql(_POSTINGS, 6, "asker <> c.id")}),
newest AS ({_newest_fallback_sql(_POSTINGS, 6, "asker <> c.id AND q.job_type IS NOT DISTINCT FROM c.job_type")})
SELECT asker AS job_id, found AS similar_job_id, rank, method, score, title
FROM (SELECT *, 'vector' AS method FROM near UNION ALL BY NAME SELECT *, 'same_type' AS method FROM newest)
JOIN job_catalog ON id = found
"""

SURVEY_RECOMMENDATIONS_REFRESH_SQL = f"""
SELECT {stable_id("'rec::' || asker || '::' || found")} AS id, asker AS user_id, found AS job_id, rank,
       score AS match_score, printf('설문 기반 유사도 %.1f%%', cosine * 100) AS reason
FROM ({_nearest_neighbours_sql(_USERS, 10)})
"""

_MATCHES_ALL_PREFERENCES = """
(coalesce(q.region, '') = '' OR q.region = c.location)
AND (coalesce(q.career_type, '') = '' OR q.career_type = c.career_type)
"""
_CONTAINS_ANY_PREFERENCE = (
    "concat(q.job_type, q.region, q.career_type) = '' OR "
    + " OR ".join(
        f"(q.{preference} <> '' AND contains(lower(c.{column}), lower(q.{preference})))"
        for preference, column in (
            ("job_type", "job_type"),
            ("region", "location"),
            ("career_type", "career_type"),
        )
    )
)

GENERAL_RECOMMENDATIONS_REFRESH_SQL = f"""
WITH near AS MATERIALIZED ({_nearest_neighbours_sql(f"{_USERS} WHERE answers IS NOT NULL", 10, _MATCHES_ALL_PREFERENCES)})
SELECT asker AS user_id, found AS job_id, rank, 'vector' AS method FROM near
UNION ALL
SELECT *, 'fallback' FROM ({_newest_fallback_sql(_USERS, 10, _CONTAINS_ANY_PREFERENCE)})
"""

RESUME_CANDIDATE_RETRIEVAL_SQL = f"""
WITH near AS MATERIALIZED ({_nearest_neighbours_sql(_RESUMES, 15)}), newest AS ({_newest_fallback_sql(_RESUMES, 15)})
SELECT asker AS user_id, document_id, found AS job_id, rank, score, method
FROM (SELECT *, 'vector' AS method FROM near UNION ALL BY NAME SELECT *, 'newest' AS method FROM newest)
JOIN ({_RESUMES}) USING (asker)
"""

AI_RECOMMENDATIONS_REFRESH_SQL = f"""
WITH latest AS (FROM match_replies QUALIFY requested_at = max(requested_at) OVER (PARTITION BY user_id)),
replies AS MATERIALIZED (
    SELECT *, {extract_reply_json("model_reply")} AS reply
    FROM latest QUALIFY reply_id = max(reply_id) OVER (PARTITION BY user_id, job_id)),
scored AS (
    SELECT *, {extract_score("reply", "match_score")} AS stated, coalesce(stated, 0) AS match_score,
           coalesce(if(stated IS NULL, NULL, {string_at("reply", "reason")}), '') AS reason
    FROM replies)
SELECT user_id, job_id,
       row_number() OVER (PARTITION BY user_id ORDER BY match_score DESC, candidate_no, job_id)::INTEGER AS rank,
       match_score, reason, title, company, location, job_type, career_type, salary, deadline
FROM scored LEFT JOIN job_catalog ON id = job_id QUALIFY rank <= 5
"""

GENERAL_RECOMMENDATION_DETAILS_SQL = f"""
SELECT user_id, job_id, rank, method, title, company, location, job_type, career_type, salary, deadline
FROM ({GENERAL_RECOMMENDATIONS_REFRESH_SQL}) JOIN job_catalog ON id = job_id
"""
