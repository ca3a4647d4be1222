"""DuckDB reference queries that give the expected output of the behavior jobs in tests."""

from jobloom.functions.expected_sql import (
    APPLY,
    BOOKMARK,
    VIEW,
    boolean_at,
    round_half_up,
    parse_timestamp,
    int_at,
    strict_json,
    string_at,
    count_if,
)
from jobloom.streaming.expected_sql import EVENT_LOG_INGEST_SQL

AI_CONVERSION_REPORT_SQL = f"""
SELECT CASE is_ai_recommended WHEN true THEN 'AI 추천' WHEN false THEN '일반 공고' ELSE '미분류' END AS label,
       nullif({count_if(VIEW)}, 0) AS views,
       nullif({count_if(BOOKMARK)}, 0) AS bookmarks, {round_half_up("bookmarks / views * 100", 1)} AS bookmark_pct,
       nullif({count_if(APPLY)}, 0) AS applies, {round_half_up("applies / views * 100", 1)} AS apply_pct
FROM behavior_events WHERE {VIEW} OR {BOOKMARK} OR {APPLY} GROUP BY is_ai_recommended
"""

REGION_CONVERSION_REPORT_SQL = f"""
SELECT region, nullif({count_if(VIEW)}, 0) AS ai_views, nullif({count_if(APPLY)}, 0) AS ai_applies,
       {round_half_up("ai_applies / ai_views * 100", 1)} AS apply_pct
FROM behavior_events WHERE is_ai_recommended AND ({VIEW} OR {APPLY}) GROUP BY region
"""

DWELL_TIME_REPORT_SQL = f"""
SELECT is_ai_recommended, if(is_ai_recommended, 'AI 추천', '일반 공고') AS label, count(*) AS views,
       {round_half_up("avg(session_duration)", 1)} AS avg_seconds,
       min(session_duration) AS min_seconds, max(session_duration) AS max_seconds
FROM behavior_events WHERE {VIEW} AND session_duration IS NOT NULL GROUP BY is_ai_recommended
"""

MATCH_SCORE_CONVERSION_REPORT_SQL = f"""
SELECT printf('%.1f~%.1f', band / 10, (band + 1) / 10) AS score_bucket, count(*) AS views,
       {count_if("applied")} AS applied_views, {round_half_up("applied_views / views * 100", 1)} AS apply_pct
FROM (SELECT CASE WHEN isfinite(match_score) THEN floor(match_score * 10)::BIGINT END AS band,
             view_id IN (SELECT view_id FROM behavior_events WHERE is_ai_recommended AND {APPLY}) AS applied
      FROM behavior_events WHERE is_ai_recommended AND {VIEW})
GROUP BY band
"""

DAILY_CONVERSION_REPORT_SQL = f"""
SELECT left(timestamp, 10) AS event_date, is_ai_recommended, if(is_ai_recommended, 'AI추천', '일반') AS label,
       nullif({count_if(VIEW)}, 0) AS views, nullif({count_if(APPLY)}, 0) AS applies,
       {round_half_up("applies / views * 100", 1)} AS apply_pct
FROM behavior_events WHERE {VIEW} OR {APPLY} GROUP BY event_date, is_ai_recommended
"""

REPORTS_BY_STEP = {
    1: (AI_CONVERSION_REPORT_SQL, "views"),
    2: (REGION_CONVERSION_REPORT_SQL, "ai_views"),
    3: (DWELL_TIME_REPORT_SQL, "views"),
    4: (MATCH_SCORE_CONVERSION_REPORT_SQL, "views"),
    5: (DAILY_CONVERSION_REPORT_SQL, "views"),
}

BEHAVIOR_REPORT_RUN_SQL = " UNION ALL ".join(f"""
    SELECT {step} AS step, 'ok' AS status, (SELECT count(*) FROM behavior_events) AS input_rows,
           count(*) AS report_rows, coalesce(sum({views_col}), 0)::BIGINT AS views
    FROM ({report_sql})
    """ for step, (report_sql, views_col) in REPORTS_BY_STEP.items())

COMBINED_LOG_REPORT_RUN_SQL = f"""
WITH collected AS MATERIALIZED (
    SELECT {strict_json("payload")} AS event FROM event_messages
    WHERE message_id IN (SELECT message_id FROM ({EVENT_LOG_INGEST_SQL}) WHERE accepted)
), combined AS (
    SELECT event_type, timestamp, region, is_ai_recommended, session_duration FROM behavior_events
    UNION ALL
    SELECT event_type, timestamp, region_sido, is_ai_recommended, time_on_page_sec FROM session_events
    UNION ALL
    SELECT {string_at("event", "event_type")}, {string_at("event", "timestamp")},
           coalesce({string_at("event", "region")}, {string_at("event", "region_sido")}),
           {boolean_at("event", "is_ai_recommended")},
           coalesce({int_at("event", "session_duration")}, {int_at("event", "time_on_page_sec")})
    FROM collected
)
SELECT left(timestamp, 10) AS event_date, region, is_ai_recommended,
       {count_if(VIEW)} AS views, {count_if(BOOKMARK)} AS bookmarks, {count_if(APPLY)} AS applies,
       applies / nullif(views, 0) * 100 AS apply_pct, avg(session_duration) FILTER ({VIEW}) AS avg_seconds
FROM combined WHERE {VIEW} OR {BOOKMARK} OR {APPLY} GROUP BY event_date, region, is_ai_recommended
"""

USER_FEATURES_SQL = f"""
SELECT user_id, {count_if(VIEW)} AS view_count, {count_if(BOOKMARK)} AS bookmark_count, {count_if(APPLY)} AS apply_count,
       apply_count / view_count AS apply_rate, bookmark_count / view_count AS bookmark_rate,
       {count_if(f"{VIEW} AND is_ai_recommended")} / view_count AS ai_view_ratio,
       coalesce(avg(session_duration) FILTER ({VIEW}), 0) AS avg_session_duration
FROM behavior_events GROUP BY user_id HAVING view_count > 0
"""

POSTING_EVENT_STATS_SQL = f"""
SELECT job_id, count(DISTINCT event_id) FILTER ({VIEW}) AS view_count,
       count(DISTINCT event_id) FILTER ({BOOKMARK}) AS bookmark_count,
       count(DISTINCT event_id) FILTER ({APPLY}) AS apply_count,
       if(view_count = 0, 0, apply_count / view_count * 100) AS apply_rate
FROM behavior_events GROUP BY job_id
"""

VIEW_OUTCOMES_SQL = f"""
SELECT view_id, min(event_time) FILTER ({VIEW}) AS viewed_at,
       bool_or({BOOKMARK}) AS bookmarked, bool_or({APPLY}) AS applied,
       (epoch_us(min(event_time) FILTER ({APPLY})) - epoch_us(viewed_at)) / 1e6 AS seconds_to_apply
FROM (SELECT *, {parse_timestamp("timestamp")} AS event_time FROM behavior_events WHERE view_id IS NOT NULL)
GROUP BY view_id HAVING bool_or({VIEW})
"""

ORPHAN_EVENTS_SQL = f"""
SELECT event_id, view_id, event_type, user_id, job_id, timestamp, if(view_id <> '', 'no_view', 'no_view_id') AS reason
FROM behavior_events AS follower
WHERE ({BOOKMARK} OR {APPLY})
  AND NOT EXISTS (FROM behavior_events WHERE {VIEW} AND view_id = follower.view_id AND view_id <> '')
"""

EVENTS_WITH_VIEW_SQL = f"""
SELECT event_id, view_id, event_type, user_id, job_id, timestamp FROM behavior_events
WHERE ({BOOKMARK} OR {APPLY}) AND view_id IN (SELECT view_id FROM behavior_events WHERE {VIEW} AND view_id <> '')
"""

EVENT_INVARIANT_CHECKS_SQL = f"""
SELECT *, violations = 0 AS passed FROM (
    SELECT 'view_id_present' AS check_name, count(*) AS violations FROM behavior_events WHERE coalesce(view_id, '') = ''
    UNION ALL
    SELECT 'one_view_per_id', count(*) - count(DISTINCT view_id) FROM behavior_events WHERE {VIEW} AND view_id <> ''
    UNION ALL
    SELECT 'no_orphans', count(*) FROM ({ORPHAN_EVENTS_SQL}) WHERE reason = 'no_view'
    UNION ALL
    SELECT 'one_apply_per_view', count(*)
    FROM (SELECT 1 FROM behavior_events WHERE {APPLY} AND view_id <> '' GROUP BY view_id HAVING count(*) > 1))
"""

CONVERSION_DRIFT_CHECK_SQL = f"""
SELECT flag AS is_ai_recommended, {count_if(VIEW)} AS views, {count_if(BOOKMARK)} AS bookmarks, {count_if(APPLY)} AS applies,
       bookmarks / nullif(views, 0) AS bookmark_rate, applies / nullif(bookmarks, 0) AS apply_given_bookmark,
       coalesce(abs(bookmark_rate - per_view) < 0.03, false) AS bookmark_ok,
       coalesce(abs(apply_given_bookmark - per_bookmark) < 0.05, true) AS apply_ok
FROM (VALUES (true, 0.20, 0.35), (false, 0.12, 0.20)) AS expected(flag, per_view, per_bookmark)
LEFT JOIN behavior_events AS events ON events.is_ai_recommended = flag
GROUP BY flag, per_view, per_bookmark
"""

_APPLIES_PER_VIEW = {
    "view_id": f"SELECT count(DISTINCT view_id) FROM behavior_events WHERE {APPLY} AND view_id = seen.view_id",
    "user_job": f"""SELECT count(*) FROM behavior_events
                    WHERE {APPLY} AND user_id = seen.user_id AND job_id = seen.job_id""",
}

ATTRIBUTION_FANOUT_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT '{join_key}' AS pairing, count(*) AS views, coalesce(sum(greatest(matches, 1)), 0)::BIGINT AS paired_rows,
           {count_if("matches > 0")} AS converted_views,
           paired_rows / nullif(views, 0) AS fanout, converted_views / nullif(views, 0) AS conversion_rate
    FROM (SELECT ({apply_count_sql}) AS matches FROM behavior_events AS seen WHERE {VIEW})
    """ for join_key, apply_count_sql in _APPLIES_PER_VIEW.items())

EVENT_SCHEMA_UNIFY_SQL = f"""
SELECT 'behavior' AS origin, event_id, event_type, user_id, NULL::VARCHAR AS session_id, view_id, job_id,
       is_ai_recommended, match_score, region, session_duration, {parse_timestamp("timestamp")} AS event_time
FROM behavior_events
UNION ALL
SELECT 'session', event_id, event_type, user_id, session_id, NULL, job_id,
       is_ai_recommended, match_score, region_sido, time_on_page_sec, {parse_timestamp("timestamp")}
FROM session_events
"""

_IMPRESSION_ENTRIES = """
SELECT *, unnest(recommended_jobs) AS entry, generate_subscripts(recommended_jobs, 1) AS list_no
FROM (SELECT *, row_number() OVER () AS list_id FROM session_events WHERE event_type = 'recommendation_shown')
"""

RECOMMENDATION_IMPRESSIONS_SQL = f"""
SELECT event_id, user_id, model_version, list_no::INTEGER AS list_no,
       row_number() OVER (PARTITION BY list_id ORDER BY list_no)::INTEGER AS served_no,
       entry.job_id AS job_id, entry.rank AS rank, entry.match_score AS match_score, title, company
FROM ({_IMPRESSION_ENTRIES}) JOIN job_catalog ON id = entry.job_id
"""

_IMPRESSION_EVENTS = "FROM session_events WHERE session_id = shown.session_id AND job_id = shown.job_id AND is_ai_recommended"

RECOMMENDATION_CLICK_THROUGH_SQL = f"""
SELECT model_version, rank, count(*) AS impressions,
       {count_if(f"EXISTS ({_IMPRESSION_EVENTS} AND {VIEW})")} AS clicked, {count_if(f"EXISTS ({_IMPRESSION_EVENTS} AND {APPLY})")} AS applied,
       {count_if(f"EXISTS ({_IMPRESSION_EVENTS} AND {VIEW})")} / count(*) AS click_rate
FROM (SELECT DISTINCT session_id, model_version, entry.rank AS rank, entry.job_id AS job_id
      FROM ({_IMPRESSION_ENTRIES}) WHERE entry.job_id IS NOT NULL) AS shown
GROUP BY model_version, rank
"""

SESSION_FUNNEL_SQL = f"""
SELECT utm_source, device_type, count(*) AS sessions, {count_if("'search' IN types")} AS searched,
       {count_if("'recommendation_shown' IN types")} AS shown, {count_if("'job_detail_view' IN types")} AS viewed,
       {count_if("'bookmark' IN types")} AS bookmarked, {count_if("'apply_click' IN types")} AS applied,
       applied / sessions AS apply_rate
FROM (SELECT min(utm_source) AS utm_source, min(device_type) AS device_type, list(event_type) AS types
      FROM session_events GROUP BY session_id)
GROUP BY utm_source, device_type
"""
