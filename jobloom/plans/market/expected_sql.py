"""DuckDB reference queries that define the expected output of the market jobs in tests."""

from jobloom.functions.expected_sql import round_half_up
from jobloom.plans.behavior.expected_sql import POSTING_EVENT_STATS_SQL

LATEST_POSTINGS = """
FROM postings WHERE job_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY feed_seq DESC) = 1
"""

CATEGORY_DISTRIBUTION_REPORT_SQL = """
SELECT position.job_category.mid AS category, count(*) AS posting_count FROM postings GROUP BY category
"""

TOP_SKILLS_REPORT_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, skill)::INTEGER AS rank, skill, count(*) AS mention_count
FROM (SELECT unnest(skills) AS skill FROM postings) WHERE skill <> '' GROUP BY skill QUALIFY rank <= 20
"""

SALARY_BY_CATEGORY_REPORT_SQL = f"""
SELECT category, count(*) AS posting_count, {round_half_up("avg(low) / 10000", 0)} AS avg_min,
       {round_half_up("avg(high) / 10000", 0)} AS avg_max, {round_half_up("avg((low + high) / 2) / 10000", 0)} AS avg_mid
FROM (SELECT position.job_category.mid AS category, work_condition.salary.min AS low, work_condition.salary.max AS high
      FROM postings)
WHERE low > 0 AND high > 0 GROUP BY category
"""

REGION_SHARE_REPORT_SQL = f"""
SELECT work_condition.location.sido AS region, count(*) AS posting_count,
       {round_half_up("count(*) / (SELECT count(*) FROM postings) * 100", 1)} AS share_pct
FROM postings WHERE region IS NOT NULL GROUP BY region
"""

CAREER_BY_COMPANY_SIZE_REPORT_SQL = """
SELECT position.career.type AS career_type, company.size AS company_size, count(*) AS posting_count
FROM postings WHERE career_type IS NOT NULL AND company_size IS NOT NULL GROUP BY ALL
"""

DAILY_POSTINGS_REPORT_SQL = """
SELECT left(dates.posted_at, 10) AS posted_date, position.job_category.mid AS category, count(*) AS posting_count
FROM postings WHERE dates.posted_at IS NOT NULL GROUP BY ALL
"""

REPORTS_BY_STEP = {
    1: (CATEGORY_DISTRIBUTION_REPORT_SQL, "posting_count"),
    2: (TOP_SKILLS_REPORT_SQL, "mention_count"),
    3: (SALARY_BY_CATEGORY_REPORT_SQL, "posting_count"),
    4: (REGION_SHARE_REPORT_SQL, "posting_count"),
    5: (CAREER_BY_COMPANY_SIZE_REPORT_SQL, "posting_count"),
    6: (DAILY_POSTINGS_REPORT_SQL, "posting_count"),
}

POSTING_TREND_RUN_SQL = " UNION ALL ".join(f"""
    SELECT {step} AS step, 'ok' AS status, (SELECT count(*) FROM postings) AS input_rows,
           count(*) AS report_rows, coalesce(sum({count_column}), 0)::BIGINT AS counted
    FROM ({report_sql})
    """ for step, (report_sql, count_column) in REPORTS_BY_STEP.items())

POSTING_FACET_COUNTS_SQL = f"""
SELECT region, career_type, skill, count(DISTINCT job_id) AS posting_count
FROM ({LATEST_POSTINGS}) AS latest,
     unnest([NULL, nullif(latest.work_condition.location.sido, '')]) AS regions(region),
     unnest([NULL, nullif(latest.position.career.type, '')]) AS careers(career_type),
     unnest(list_append(list_filter(coalesce(skills, []), lambda entry: entry <> ''), NULL)) AS asked(skill)
GROUP BY ALL
"""

SKILL_CONVERSION_SQL = f"""
SELECT skill, count(*) AS posting_count, coalesce(sum(view_count), 0)::BIGINT AS views,
       coalesce(sum(apply_count), 0)::BIGINT AS applies, applies / nullif(views, 0) * 100 AS apply_pct
FROM (SELECT DISTINCT job_id, unnest(skills) AS skill FROM ({LATEST_POSTINGS}))
LEFT JOIN ({POSTING_EVENT_STATS_SQL}) USING (job_id)
WHERE skill <> '' GROUP BY skill
"""

POSTING_FEED_FILTER_SQL = """
FROM postings WHERE job_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY feed_seq DESC) = 1
"""
