"""Tests that jobs read upstream results when the input and output directories are the same."""

from jobloom.plans.behavior.reports import ai_conversion_report
from jobloom.plans.catalog.loading import posting_upload
from jobloom.plans.catalog.upkeep import embedding_coverage
from jobloom.plans.nightly import input_gate
from jobloom.plans.search.ranked import keyword_search_relevance
from jobloom.streaming.ingest import event_log_ingest
from jobloom.streaming.views import stream_view_counter
from tests.compare import collect_sorted_rows
from tests.tables import catalog_row, message


def test_downstream_jobs_read_ingested_events_and_uploaded_postings(spark, make_data):
    data_dir = make_data(
        event_messages=[
            message(1, 0, job_id="new-1"),
            message(2, 0, job_id="new-1", user_id=None),
        ],
        postings=[{"job_id": "new-1", "position": {"title": "Rust developer"}}],
        job_catalog=[],
        search_queries=[{"query_id": 1, "query_text": "rust"}],
    )
    event_log_ingest(spark, data_dir, data_dir)
    posting_upload(spark, data_dir, data_dir)
    validation_df = input_gate(spark, data_dir, data_dir, enforce=True)
    assert collect_sorted_rows(validation_df) == [
        ("events", 1, 1, True),
        ("postings", 1, 1, True),
    ]
    assert collect_sorted_rows(
        ai_conversion_report(spark, data_dir, data_dir), "views"
    ) == [(1,)]
    assert collect_sorted_rows(stream_view_counter(spark, data_dir, data_dir)) == [
        ("new-1", 1, 1)
    ]
    assert collect_sorted_rows(keyword_search_relevance(spark, data_dir), "job_id") == [
        ("new-1",)
    ]


def test_embedding_size_is_configurable(spark, make_data):
    data_dir = make_data(job_catalog=[catalog_row("a", embedding=[1.0] * 384)])
    assert collect_sorted_rows(embedding_coverage(spark, data_dir), "usable_count") == [
        (0,)
    ]
    spark.conf.set("spark.jobloom.embeddingSize", "384")
    try:
        assert collect_sorted_rows(
            embedding_coverage(spark, data_dir), "usable_count"
        ) == [(1,)]
    finally:
        spark.conf.unset("spark.jobloom.embeddingSize")
