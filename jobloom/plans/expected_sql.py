"""DuckDB reference queries used by the tests to verify the nightly run and its input validation."""

from jobloom.functions.expected_sql import trim_to_null
from jobloom.plans.behavior import expected_sql as behavior
from jobloom.plans.market import expected_sql as market

INPUT_GATE_SQL = f"""
SELECT *, row_count > 0 AS passed FROM (
    SELECT 'postings' AS input_name, count(DISTINCT file_name) AS file_count, count({trim_to_null("line")}) AS row_count
    FROM posting_lines WHERE starts_with(file_name, 'dummy-jobs-') AND ends_with(file_name, '.jsonl')
    UNION ALL
    SELECT 'events', count(DISTINCT left(timestamp, 10)), count(*) FROM behavior_events)
"""

_TASK_OUTPUTS = {
    **{
        f"behavior_{step}": report
        for step, (report, _) in behavior.REPORTS_BY_STEP.items()
    },
    **{f"trend_{step}": report for step, (report, _) in market.REPORTS_BY_STEP.items()},
    "user_segmentation": behavior.USER_FEATURES_SQL,
    "job_popularity": market.LATEST_POSTINGS,
}

DAILY_ANALYSIS_RUN_SQL = " UNION ALL ".join(
    f"SELECT '{task}' AS task, 'ok' AS status, count(*) AS output_rows FROM ({output})"
    for task, output in _TASK_OUTPUTS.items()
)
