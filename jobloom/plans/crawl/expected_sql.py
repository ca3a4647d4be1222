"""DuckDB reference queries used by the tests to verify the crawled openings table."""

from jobloom.functions.expected_sql import extract_reply_json, string_at


def _select_reply_strings(*keys: str) -> str:
    return ", ".join(f"{string_at('reply', key)} AS {key}" for key in keys)


_DEADLINE = string_at("reply", "employment_deadline")

SCRAPED_POSTING_STORE_SQL = rf"""
SELECT company_id, url AS company_url, company_name, {_select_reply_strings("job_title", "categories", "employment_type")},
       if(regexp_full_match({_DEADLINE}, '\d{{4}}-\d\d-\d\d'),
          try_cast({_DEADLINE} AS DATE), NULL) AS employment_deadline,
       {_select_reply_strings("region", "required_skills", "experience", "education", "job_description", "requirements")},
       fetched_at AS scraped_at, count(*) OVER (PARTITION BY company_id, url) - 1 AS skipped_count
FROM (SELECT *, {extract_reply_json("model_reply")} AS reply FROM career_pages WHERE page_kind = 'detail')
WHERE len(json_keys(reply)) > 0
QUALIFY row_number() OVER (PARTITION BY company_id, url ORDER BY fetched_at, page_id) = 1
"""

COMPANY_POSTING_COUNTS_SQL = f"""
SELECT company_name, count(*) AS posting_count, (sum(count(*)) OVER ())::BIGINT AS total_count
FROM ({SCRAPED_POSTING_STORE_SQL}) GROUP BY company_name
"""
