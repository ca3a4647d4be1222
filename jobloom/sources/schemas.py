"""Explicit input schemas, which avoid a schema inference pass and prevent type drift."""

BEHAVIOR_EVENTS = """
    event_id string, view_id string, event_type string, user_id string, job_id string,
    is_ai_recommended boolean, match_score double, region string, category string,
    session_duration int, timestamp string
"""

SESSION_EVENTS = """
    event_id string, timestamp string, session_id string, user_id string, event_type string,
    device_type string, region_sido string, region_detail string, utm_source string,
    keyword string, result_count int,
    filters struct<location: string, career_level: string, salary_min: int>,
    recommended_jobs array<struct<job_id: string, match_score: double, rank: int>>,
    model_version string, recommendation_basis array<string>,
    job_id string, is_ai_recommended boolean, rank int, match_score double,
    time_on_page_sec int, apply_method string
"""

# Maps the web client's field names to those of the main event log.
CLIENT_FIELD_NAMES = {"region_sido": "region", "time_on_page_sec": "session_duration"}

EVENT_MESSAGES = "message_id bigint, received_at timestamp_ntz, payload string"

POSTINGS = """
    feed_seq bigint, job_id string, status string, always_open boolean,
    company struct<
        id: string, name: string, industry: struct<large: string, mid: string>,
        size: string, employee_count: int>,
    position struct<
        title: string,
        job_category: struct<large: string, mid: string, small: string>,
        career: struct<type: string, min_year: int, max_year: int>,
        education: struct<type: string, required: boolean>,
        headcount: int, work_type: string>,
    work_condition struct<
        location: struct<sido: string, sigungu: string, address: string>,
        salary: struct<type: string, min: bigint, max: bigint, negotiable: boolean, unit: string>,
        work_hours: string>,
    skills array<string>,
    detail struct<
        main_tasks: array<string>, requirements: array<string>, preferred: array<string>,
        talent: array<string>, benefits: array<string>>,
    apply struct<method: string, document: array<string>>,
    recruitment_process struct<
        total_steps: int,
        steps: array<struct<step: int, name: string, description: string, duration: string>>,
        notice: string>,
    dates struct<posted_at: string, deadline: string, updated_at: string>,
    ai_recommendation struct<is_recommended: boolean, match_score: double>,
    stats struct<view_count: int, apply_count: int, bookmark_count: int>
"""

POSTING_LINES = "line_id bigint, file_name string, line string"

JOB_CATALOG = """
    id string, title string, company string, location string, job_type string, occupation string,
    career_type string, education string, salary string, description string, requirements string,
    preferred string, benefits string, process string, deadline string, source string, url string,
    view_count int, created_at timestamp_ntz, updated_at timestamp_ntz, embedding array<float>
"""

CAREER_PAGES = """
    page_id bigint, company_id bigint, company_name string, page_kind string, url string,
    fetched_at timestamp_ntz, html string, model_reply string
"""

INDEX_RESPONSES = """
    response_id bigint, run_date date, job_id string, attempt int, status int, error_type string,
    logged_at timestamp_ntz
"""

SURVEY_SUBMISSIONS = """
    submission_id bigint, user_id string, submitted_at timestamp_ntz, job_type string, region string,
    occupation string, career_type string, education string, embedding array<float>
"""

USER_DOCUMENTS = """
    document_id string, user_id string, doc_type string, title string, original_text string,
    model_reply string, embedding array<float>, created_at timestamp_ntz
"""

MATCH_REPLIES = """
    reply_id bigint, user_id string, requested_at timestamp_ntz, candidate_no int, job_id string,
    model_reply string
"""

SEARCH_QUERIES = """
    query_id bigint, query_text string, category string, location string, job_type string,
    career_type string, education string, page_no int, page_size int, embedding array<float>
"""

CONVERSATIONS = "conv_id bigint, turn bigint, role string, text string"

INPUT_SCHEMAS = {
    "behavior_events": BEHAVIOR_EVENTS,
    "session_events": SESSION_EVENTS,
    "event_messages": EVENT_MESSAGES,
    "postings": POSTINGS,
    "posting_lines": POSTING_LINES,
    "job_catalog": JOB_CATALOG,
    "career_pages": CAREER_PAGES,
    "index_responses": INDEX_RESPONSES,
    "survey_submissions": SURVEY_SUBMISSIONS,
    "user_documents": USER_DOCUMENTS,
    "match_replies": MATCH_REPLIES,
    "search_queries": SEARCH_QUERIES,
    "conversations": CONVERSATIONS,
}
