"""Check that jobs that write files or use randomness return the same rows when shuffle output is lost mid-run."""

import pytest

from jobloom.llm import jobs
from tests.compare import collect_sorted_rows
from tests.test_lost_executors import lost_shuffles

__all__ = ["lost_shuffles"]


@pytest.mark.parametrize(
    "job",
    [jobs.token_file_index, jobs.source_mix, jobs.simhash_groups, jobs.katz_scores],
)
def test_results_are_unchanged_after_shuffle_loss(spark, sample_dir, request, job):
    baseline = collect_sorted_rows(job(spark, sample_dir))
    request.getfixturevalue("lost_shuffles")
    assert collect_sorted_rows(job(spark, sample_dir)) == baseline
