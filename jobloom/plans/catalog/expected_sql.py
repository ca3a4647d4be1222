"""DuckDB reference queries that define the expected output of the catalog jobs in tests."""

from jobloom.functions.expected_sql import (
    trim_to_null,
    first_non_empty,
    concat_non_empty,
    json_type,
    stable_id,
    strict_json,
    string_at,
    count_if,
    trim_whitespace,
    is_valid_embedding,
)


def _join_entries(entries: str, separator: str) -> str:
    return f"coalesce(array_to_string(list_filter({entries}, lambda entry: entry <> ''), {separator}), '')"


def _format_bullets(entries: str) -> str:
    return "'- ' || nullif(" + _join_entries(entries, r"E'\n- '") + ", '')"


def _text(*paths: str) -> str:
    return trim_to_null(first_non_empty(*(string_at("record", path) for path in paths)))


def _raw_json_text(key: str) -> str:
    return f"if({json_type('record', key)} IS NULL, '', coalesce(json_extract_string(record, '$.{key}'), 'None'))"


_SALARY_RANGE = "concat(pay.type, ' ', floor(pay.min / 10000)::BIGINT, '~', floor(pay.max / 10000)::BIGINT, '만원')"
_CATEGORY = first_non_empty(
    *(f"position.job_category.{level}" for level in ("mid", "large", "small"))
)
_STEP_NAMES = "list_transform(recruitment_process.steps, lambda step: step.name)"

POSTING_NORMALIZE_SQL = f"""
SELECT feed_seq, {trim_to_null("position.title")} AS title, {trim_to_null("feed.company.name")} AS company,
       nullif({concat_non_empty("work_condition.location.sido", "work_condition.location.sigungu")}, '') AS location,
       {trim_to_null(_CATEGORY)} AS job_type, {trim_to_null("position.career.type")} AS career_type,
       {trim_to_null("position.education.type")} AS education,
       if(pay.min <> 0 AND pay.max <> 0, {trim_to_null(_SALARY_RANGE)}, nullif(pay.type, '')) AS salary,
       {_format_bullets("detail.main_tasks")} AS description,
       nullif(concat_ws(repeat(chr(10), 2), {_format_bullets("detail.requirements")},
                        if(len(skills) > 0, '기술스택: ' || {_join_entries("skills", "', '")}, NULL)), '') AS requirements,
       {_format_bullets("detail.preferred")} AS preferred, {_format_bullets("detail.benefits")} AS benefits,
       nullif({_join_entries(_STEP_NAMES, "' → '")}, '') AS process,
       {trim_to_null(first_non_empty("dates.deadline", "dates.posted_at"))} AS deadline
FROM (SELECT *, work_condition.salary AS pay FROM postings) AS feed
"""

_FEED_ID = stable_id("'dummy::' || title || coalesce(company, 'None')")
_ACTION = "CASE WHEN old.id IS NULL THEN 'inserted' WHEN new.id IS NULL THEN 'kept' ELSE 'updated' END"

POSTING_UPLOAD_SQL = f"""
WITH identified AS (
    SELECT *, coalesce({trim_to_null("job_id")}, {_FEED_ID}) AS id
    FROM ({POSTING_NORMALIZE_SQL}) JOIN (SELECT feed_seq, job_id, stats.view_count FROM postings) USING (feed_seq)
    WHERE title IS NOT NULL)
SELECT coalesce(old.id, new.id) AS id, if(new.id IS NULL, old.title, new.title) AS title,
       if(new.id IS NULL, old.company, new.company) AS company,
       if(old.id IS NULL, new.location, old.location) AS location,
       if(new.id IS NULL, old.description, new.description) AS description,
       coalesce(old.view_count, new.view_count, 0) AS view_count, {_ACTION} AS action
FROM job_catalog AS old
FULL JOIN (FROM identified QUALIFY feed_seq = max(feed_seq) OVER (PARTITION BY id)) AS new ON old.id = new.id
"""

_RECORDS = f"""
lines AS MATERIALIZED (
    SELECT *, {strict_json("content")} AS value FROM (SELECT *, {trim_whitespace("line")} AS content FROM posting_lines)),
elements AS MATERIALIZED (
    SELECT file_name, line_id, unnest(items) AS record, generate_subscripts(items, 1)::INTEGER AS record_no
    FROM (SELECT *, json_extract(if(value LIKE '[%', value, '[' || value || ']'), '$[*]') AS items FROM lines)),
records AS MATERIALIZED (
    SELECT *, json_type(record) = 'OBJECT' AS is_object,
           contains(file_name, 'job-postings') OR contains(file_name, 'scraper')
               OR json_exists(record, '$.company_url') OR json_exists(record, '$.scraped_at') AS crawled,
           if(crawled, {_text("job_title", "title")}, {_text("position.title", "position")}) AS title,
           if(crawled, {_text("company_name", "company")}, {_text("company.name", "company")}) AS company
    FROM elements)
"""

_CRAWLER_KEY = f"coalesce({_text('company_url', 'url')}, {_raw_json_text('job_title')} || {_raw_json_text('company_name')})"
_CRAWLER_ID = stable_id(f"'scraper::' || {_CRAWLER_KEY}")

POSTING_IMPORT_SQL = f"""
WITH {_RECORDS},
identified AS (
    SELECT *, if(crawled, {_CRAWLER_ID}, coalesce({_text("job_id", "id")}, {_FEED_ID})) AS id
    FROM records WHERE title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_id DESC, record_no DESC) = 1)
SELECT coalesce(old.id, new.id) AS id, if(new.id IS NULL, old.title, new.title) AS title,
       if(new.id IS NULL, old.company, new.company) AS company,
       if(old.id IS NULL, if(crawled, 'scraper', 'dummy'), old.source) AS source, {_ACTION} AS action
FROM job_catalog AS old FULL JOIN identified AS new ON old.id = new.id
"""

POSTING_IMPORT_SUMMARY_SQL = f"""
WITH {_RECORDS}
SELECT file_name, count(*) AS line_count, {count_if("content = ''")} AS blank_lines,
       {count_if("content <> '' AND value IS NULL")} AS broken_lines,
       (SELECT count(title) FROM records WHERE file_name = lines.file_name AND NOT crawled) AS dummy_records,
       (SELECT count(title) FROM records WHERE file_name = lines.file_name AND crawled) AS scraper_records,
       (SELECT count(*) FROM records WHERE file_name = lines.file_name AND title IS NULL) AS skipped_records
FROM lines GROUP BY file_name
"""

SCRAPED_POSTING_NORMALIZE_SQL = f"""
WITH {_RECORDS}
SELECT line_id, record_no, {_CRAWLER_ID} AS id, title, company, {_text("region", "location")} AS location,
       {_text("categories", "job_type")} AS job_type, {_text("categories")} AS occupation,
       {_text("employment_type", "experience", "career_type")} AS career_type, {_text("education")} AS education,
       {_text("job_description", "description")} AS description,
       {_text("requirements", "required_skills")} AS requirements,
       {_text("employment_deadline", "deadline")} AS deadline, coalesce({_text("company_url", "url")}, '') AS url
FROM records WHERE is_object AND crawled
"""

COMPANY_NAME_REGISTRY_SQL = """
SELECT company_name, ['catalog', 'feed', 'crawler'][min(place)] AS first_source,
       count(DISTINCT place)::INTEGER AS source_count
FROM (SELECT company AS company_name, 1 AS place FROM job_catalog
      UNION ALL SELECT company.name, 2 FROM postings
      UNION ALL SELECT company_name, 3 FROM career_pages)
WHERE company_name <> '' GROUP BY company_name
"""

EMBEDDING_COVERAGE_SQL = f"""
SELECT source, count(*) AS posting_count, count(embedding) AS embedded_count,
       {count_if(is_valid_embedding("embedding"))} AS usable_count, usable_count / posting_count AS coverage
FROM job_catalog GROUP BY source
"""

INDEX_FAILURE_TRIAGE_SQL = """
SELECT run_date, coalesce(error_type, 'unknown') AS reason,
       coalesce(status IN (429, 502, 503, 504), false) AS retryable,
       count(*) AS failure_count,
       count(*) FILTER (EXISTS (FROM index_responses WHERE run_date = failure.run_date AND job_id = failure.job_id
                                AND attempt > 1 AND status BETWEEN 200 AND 299)) AS recovered_count
FROM index_responses AS failure WHERE attempt = 1 AND coalesce(status, 0) NOT BETWEEN 200 AND 299
GROUP BY run_date, reason, retryable
"""

INDEX_CATALOG_RECONCILIATION_SQL = """
SELECT job_id,
       CASE WHEN indexed_at IS NULL THEN 'missing' WHEN updated_at IS NULL THEN 'orphan' ELSE 'stale' END AS problem,
       updated_at, indexed_at
FROM (SELECT id AS job_id, updated_at FROM job_catalog WHERE source = 'dummy')
FULL JOIN (SELECT job_id, max(logged_at) AS indexed_at FROM index_responses
           WHERE status BETWEEN 200 AND 299 AND job_id IS NOT NULL GROUP BY job_id) USING (job_id)
WHERE coalesce(updated_at > indexed_at, true)
"""
