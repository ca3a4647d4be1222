"""DuckDB reference query that defines the expected training table in tests."""

from jobloom.plans.behavior.expected_sql import POSTING_EVENT_STATS_SQL
from jobloom.plans.market.expected_sql import LATEST_POSTINGS

POPULARITY_FEATURES_SQL = f"""
SELECT job_id, coalesce(position.job_category.mid, position.job_category.large, '기타') AS job_category,
       coalesce(position.career.type, '무관') AS career_type, coalesce(company.size, '중소기업') AS company_size,
       coalesce(work_condition.location.sido, '서울') AS region,
       coalesce((work_condition.salary.min + work_condition.salary.max) / 2 / 10000, 0) AS salary_mid,
       coalesce(len(skills), 0)::INTEGER AS skill_count, coalesce(view_count, 0) AS view_count,
       coalesce(bookmark_count, 0) AS bookmark_count, coalesce(apply_count, 0) AS apply_count,
       coalesce(apply_rate, 0) AS apply_rate
FROM ({LATEST_POSTINGS}) LEFT JOIN ({POSTING_EVENT_STATS_SQL}) USING (job_id)
"""
