"""Tests that simulate executor loss by unregistering all of the executor's shuffle output while a job runs."""

import threading

import pytest

from tests.compare import assert_matches_sql
from tests.test_expected_sql import JOBS_WITH_EXPECTED_SQL

# Spark aborts a stage after four consecutive failed attempts.
EXECUTOR_LOSS_COUNT = 3


@pytest.fixture
def lost_shuffles(spark):
    stop_event = threading.Event()
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()

    def drop_shuffle_output():
        for _ in range(EXECUTOR_LOSS_COUNT):
            if not stop_event.wait(0.7):
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )

    fault_thread = threading.Thread(target=drop_shuffle_output)
    fault_thread.start()
    yield
    stop_event.set()
    fault_thread.join()


@pytest.mark.parametrize(
    "name",
    [
        "recommendation_impressions",
        "document_history",
        "similar_postings_with_fallback",
    ],
)
def test_row_numbering_and_salting_jobs_recover_from_executor_loss(
    spark, sample_dir, nothing_fits, lost_shuffles, name
):
    job, sql = JOBS_WITH_EXPECTED_SQL[name]
    assert_matches_sql(job(spark, sample_dir), sql, sample_dir)
