"""Tests for physical plan properties that affect scalability but are not visible in query results."""

import re

import pytest

from jobloom.plans.behavior import features, quality, reports
from jobloom.plans.catalog.records import posting_import_summary
from jobloom.plans.crawl.pages import career_page_text
from jobloom.plans.market import trends
from jobloom.plans.market.demand import posting_facet_counts
from jobloom.plans.market.feed import posting_traits
from jobloom.plans.recommend.from_resumes import resume_candidate_retrieval
from jobloom.plans.search import chat, listing, ranked
from jobloom.sources.inputs import read_input
from jobloom.streaming import ingest, messages


def get_formatted_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def operators(df, operator_name: str) -> int:
    return len(
        re.findall(rf"^\(\d+\) {operator_name}\b", get_formatted_plan(df), re.MULTILINE)
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir):
    region_plan = get_formatted_plan(
        reports.conversion_by_region(read_input(spark, odd_dir, "behavior_events"))
    )
    assert "EqualTo(is_ai_recommended,true), In(event_type" in region_plan
    assert (
        "ReadSchema: struct<event_type:string,is_ai_recommended:boolean,region:string>"
        in region_plan
    )
    category_plan = get_formatted_plan(
        trends.postings_by_category(
            posting_traits(read_input(spark, odd_dir, "postings"))
        )
    )
    assert (
        "ReadSchema: struct<position:struct<job_category:struct<mid:string>>>"
        in category_plan
    )


@pytest.mark.parametrize(
    "job, shuffles",
    [
        (career_page_text, 0),
        (features.user_features, 1),
        (features.view_outcomes, 1),
        (ranked.vector_search_filtered, 1),
        (quality.orphan_events, 0),
    ],
)
def test_final_plan_has_expected_shuffle_count(spark, odd_dir, job, shuffles):
    assert operators(job(spark, odd_dir), "Exchange") == shuffles


def test_json_is_parsed_once_per_row(spark, odd_dir):
    messages_df = read_input(spark, odd_dir, "event_messages")
    dfs = [
        messages.decode_timed_events(messages_df),
        ingest.validate_for_activity_log(messages_df).filter("reason IS NULL"),
        posting_import_summary(spark, odd_dir),
    ]
    assert [get_formatted_plan(df).count("parseJson") for df in dfs] == [1, 1, 1]


@pytest.mark.parametrize(
    "job",
    [chat.chat_history_window, posting_facet_counts, ranked.keyword_search_relevance],
)
def test_top_k_applies_partial_limit_before_shuffle(spark, odd_dir, job):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_formatted_plan(job(spark, odd_dir))
    )


@pytest.mark.parametrize(
    "job",
    [
        listing.posting_list_search,
        chat.chat_context_retrieval,
        resume_candidate_retrieval,
    ],
)
def test_retrieval_avoids_cross_joins_nested_loop_joins_and_python_udfs(
    spark, odd_dir, job
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython",
        get_formatted_plan(job(spark, odd_dir)),
    )
