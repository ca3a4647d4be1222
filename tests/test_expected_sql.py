"""Compare each job with its reference SQL, where one exists, on sample data and edge cases."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from jobloom.cli import jobs
from tests.compare import assert_matches_sql


def _find_expected_sql(job) -> str | None:
    module_name = f"{job.__module__.rpartition('.')[0]}.expected_sql"
    return (
        getattr(import_module(module_name), f"{job.__name__.upper()}_SQL", None)
        if find_spec(module_name)
        else None
    )


JOBS_WITH_EXPECTED_SQL = {
    name: (job, _find_expected_sql(job))
    for name, job in jobs().items()
    if _find_expected_sql(job)
}


@pytest.fixture(scope="module")
def results(spark, request, sample_dir, odd_dir):
    """Return a completed future per selected case. Jobs on small data mostly wait, so they run concurrently."""
    data_dirs = {"sample_dir": sample_dir, "odd_dir": odd_dir}
    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]

    def run_job(name, data):
        return JOBS_WITH_EXPECTED_SQL[name][0](spark, data_dirs[data]).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {
            (case["name"], case["data"]): pool.submit(run_job, **case) for case in cases
        }


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
def test_job_matches_expected_sql(results, request, name, data):
    assert_matches_sql(
        results[name, data].result(),
        JOBS_WITH_EXPECTED_SQL[name][1],
        request.getfixturevalue(data),
    )


@pytest.mark.parametrize(
    "name",
    [
        "posting_list_search",
        "keyword_search_newest",
        "keyword_search_relevance",
        "general_recommendations_refresh",
        "delivery_delay_summary",
        "orphan_events",
        "chat_context_retrieval",
    ],
)
def test_large_data_plan_matches_expected_sql(spark, sample_dir, nothing_fits, name):
    job, sql = JOBS_WITH_EXPECTED_SQL[name]
    assert_matches_sql(job(spark, sample_dir), sql, sample_dir)
