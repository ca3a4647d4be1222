"""DuckDB reference queries for the tests: the expected output of each streaming job after all input is processed."""

from jobloom.functions.expected_sql import (
    APPLY,
    VIEW,
    boolean_at,
    parse_timestamp,
    int_at,
    json_type,
    number_at,
    strict_json,
    string_at,
    count_if,
)

_PARSED_CTE = f"""
parsed AS MATERIALIZED (
    SELECT *, {string_at("event", "timestamp")} AS stamp
    FROM (SELECT *, {strict_json("payload")} AS event FROM event_messages))
"""

TIMED_EVENTS_CTE = f"""
{_PARSED_CTE},
timed AS MATERIALIZED (
    SELECT *, time_bucket(INTERVAL 30 SECONDS, event_time) AS window_start,
           window_start + INTERVAL 30 SECONDS AS window_end,
           (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay
    FROM (SELECT *, {parse_timestamp("stamp")} AS event_time, {string_at("event", "event_type")} AS event_type,
                 {boolean_at("event", "is_ai_recommended")} AS is_ai_recommended
          FROM parsed)
    WHERE event_time IS NOT NULL)
"""

_MISSING_KEY_CASES = " ".join(
    f"WHEN {string_at('event', key)} IS NULL THEN 'missing_{key}'"
    for key in ("event_id", "timestamp", "session_id", "user_id", "event_type")
)

EVENT_LOG_INGEST_SQL = f"""
WITH {_PARSED_CTE}
SELECT message_id, reason IS NULL AS accepted, reason, if(accepted, {string_at("event", "event_id")}, NULL) AS event_id,
       if(accepted, left(stamp, 10), NULL) AS log_date
FROM (SELECT *, CASE WHEN json_type(event) IS DISTINCT FROM 'OBJECT' THEN 'bad_json' {_MISSING_KEY_CASES}
                     WHEN {parse_timestamp("full_stamp")} IS NULL THEN 'bad_timestamp' END AS reason
      FROM (SELECT *, if(length(stamp) = 10, stamp || 'T00:00', stamp) AS full_stamp FROM parsed))
"""

_OPTIONAL_FIELDS = {
    "job_id": string_at,
    "is_ai_recommended": boolean_at,
    "match_score": number_at,
    "region_sido": string_at,
    "time_on_page_sec": int_at,
    "session_id": string_at,
    "session_duration": int_at,
    "target_type": string_at,
    "target_id": string_at,
    "meta": string_at,
}
_OPTIONAL_VALUES = ", ".join(
    f"{extract('event', name)} AS {name}" for name, extract in _OPTIONAL_FIELDS.items()
)
_VALID_TYPES_PREDICATE = " AND ".join(
    f"({name} IS NOT NULL OR coalesce({json_type('event', name)}, 'NULL') = 'NULL')"
    for name in _OPTIONAL_FIELDS
)

ACTIVITY_LOG_LOAD_SQL = f"""
WITH {_PARSED_CTE}
SELECT message_id, {string_at("event", "user_id")} AS user_id, {string_at("event", "event_type")} AS event_type,
       {_OPTIONAL_VALUES}, received_at AS created_at
FROM parsed
WHERE user_id <> '' AND {_VALID_TYPES_PREDICATE} AND event_type IN (
    'job_detail_view', 'bookmark', 'apply_click', 'search_job', 'analyze_document', 'view_feedback', 'submit_survey')
"""

STREAM_EVENT_DECODE_SQL = f"""
WITH {TIMED_EVENTS_CTE}
SELECT DISTINCT {string_at("event", "event_id")} AS event_id, event_type, {string_at("event", "user_id")} AS user_id,
       {string_at("event", "job_id")} AS job_id, is_ai_recommended,
       {int_at("event", "session_duration")} AS session_duration, event_time
FROM timed WHERE event_id IS NOT NULL
"""

_CLOSED_WINDOW_COUNTS_SQL = """
SELECT window_start, window_end, event_type, is_ai_recommended, count(*) AS event_count
FROM counted WHERE window_end <= (SELECT max(event_time) FROM timed) - INTERVAL 60 SECONDS GROUP BY ALL
"""

REALTIME_EVENT_STATS_SQL = (
    f"WITH {TIMED_EVENTS_CTE}, counted AS (FROM timed) {_CLOSED_WINDOW_COUNTS_SQL}"
)


def _build_max_event_time_sql(interval: str) -> str:
    """Build SQL that adds ``seen`` to each event: the maximum event time over all earlier arrival slots."""
    return f"""
    FROM (SELECT *, time_bucket(INTERVAL {interval}, received_at) AS slot FROM timed)
    JOIN (SELECT time_bucket(INTERVAL {interval}, received_at) AS slot,
                 max(max(event_time)) OVER (ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
          FROM timed GROUP BY slot) USING (slot)
    """


STREAM_LATE_EVENT_DROP_SQL = f"""
WITH {TIMED_EVENTS_CTE},
counted AS ({_build_max_event_time_sql("30 MINUTES")} WHERE seen IS NULL OR window_end > seen - INTERVAL 60 SECONDS)
{_CLOSED_WINDOW_COUNTS_SQL}
"""

WATERMARK_LOSS_REPORT_SQL = f"""
WITH {TIMED_EVENTS_CTE}, arrivals AS ({_build_max_event_time_sql("30 SECONDS")})
SELECT watermark_seconds, count(message_id) AS message_count,
       {count_if("window_end <= seen - to_seconds(watermark_seconds)")} AS late_count,
       late_count / nullif(message_count, 0) AS late_share
FROM unnest([30, 60, 120]) AS candidates(watermark_seconds) LEFT JOIN arrivals ON true GROUP BY watermark_seconds
"""

DELIVERY_DELAY_SUMMARY_SQL = f"""
WITH {TIMED_EVENTS_CTE}
SELECT event_type, count(*) AS message_count, avg(delay) AS mean_seconds,
       list(delay ORDER BY delay)[ceil(50 * count(*) / 100)::BIGINT] AS p50_seconds,
       list(delay ORDER BY delay)[ceil(95 * count(*) / 100)::BIGINT] AS p95_seconds,
       min(delay) AS min_seconds, max(delay) AS max_seconds
FROM timed GROUP BY event_type
"""

STREAM_VIEW_COUNTER_SQL = f"""
SELECT id, count(event_id) AS added_views, view_count + count(event_id) AS view_count
FROM job_catalog LEFT JOIN behavior_events ON job_id = id AND {VIEW} GROUP BY id, job_catalog.view_count
"""

STREAM_VIEW_APPLY_MATCH_SQL = f"""
WITH timed AS MATERIALIZED (SELECT *, {parse_timestamp("timestamp")} AS event_time FROM behavior_events)
SELECT DISTINCT view_id, viewed_at, apply_event_id, applied_at,
       (epoch_us(applied_at) - epoch_us(viewed_at)) / 1e6 AS seconds_to_apply
FROM (SELECT view_id, event_time AS viewed_at FROM timed WHERE {VIEW})
JOIN (SELECT view_id, event_id AS apply_event_id, event_time AS applied_at FROM timed WHERE {APPLY}) USING (view_id)
WHERE seconds_to_apply BETWEEN -60 AND 86400
"""
