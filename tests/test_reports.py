"""Tests for report orchestration: reading inputs, overwriting output and handling failures."""

from dataclasses import replace
from pathlib import Path

import pytest

from jobloom.errors import InputError, TasksFailed
from jobloom.plans import nightly
from jobloom.plans.behavior import reports
from jobloom.plans.behavior.expected_sql import BEHAVIOR_REPORT_RUN_SQL
from jobloom.plans.market import demand, trends
from jobloom.plans.market.expected_sql import POSTING_TREND_RUN_SQL
from jobloom.sources.inputs import read_input
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.odd_tables import EDGE_CASE_TABLES
from tests.tables import (
    APPLY,
    BOOKMARK,
    VIEW,
    event,
    read_lines,
    read_summary,
    write_lines,
)


@pytest.fixture
def daily_files(tmp_path):
    events = EDGE_CASE_TABLES["behavior_events"]
    write_lines(tmp_path / "user-events-1.jsonl", events[:5])
    write_lines(tmp_path / "user-events-2.jsonl", events[5:])
    write_lines(tmp_path / "dummy-jobs-1.jsonl", EDGE_CASE_TABLES["postings"])
    return str(tmp_path)


def test_report_runs_on_json_lines_match_reference_sql(spark, daily_files, odd_dir):
    assert_matches_sql(
        reports.behavior_report_run(spark, daily_files),
        BEHAVIOR_REPORT_RUN_SQL,
        odd_dir,
    )
    assert_matches_sql(
        trends.posting_trend_run(spark, daily_files), POSTING_TREND_RUN_SQL, odd_dir
    )


def test_duplicate_apply_events_do_not_inflate_view_counts(spark, make_data):
    rows = [
        event(VIEW, "v1"),
        event(VIEW, "v2"),
        event(VIEW, "v3"),
        event(APPLY, "v3"),
        event(APPLY, "v3"),
    ]
    data_dir = make_data(
        behavior_events=[
            row | {"is_ai_recommended": True, "match_score": 0.7} for row in rows
        ]
    )
    assert collect_sorted_rows(
        reports.match_score_conversion_report(spark, data_dir)
    ) == [("0.7~0.8", 3, 1, 33.3)]


def test_region_report_overwrites_output_and_sorts_by_descending_rate(
    spark, odd_dir, sample_dir, out_dir
):
    reports.region_conversion_report(spark, odd_dir, out_dir)
    reports.region_conversion_report(spark, sample_dir, out_dir)
    output_rows = read_lines(f"{out_dir}/reports/region_conversion")
    rates = [row["apply_pct"] or -1 for row in output_rows]
    assert rates == sorted(rates, reverse=True)
    assert "부산" not in {row["region"] for row in output_rows}


def test_trend_run_executes_only_selected_step(spark, odd_dir, out_dir):
    assert trends.posting_trend_run(spark, odd_dir, out_dir, step="validate").isEmpty()
    expected_counts = {
        "input_rows": len(EDGE_CASE_TABLES["postings"]),
        "broken_lines": 0,
    }
    assert read_summary(out_dir, "posting_trend_run") == expected_counts | {
        "reports": {}
    }
    assert collect_sorted_rows(
        trends.posting_trend_run(spark, odd_dir, out_dir, step="2"), "step"
    ) == [(2,)]
    assert [report_dir.name for report_dir in Path(out_dir, "reports").iterdir()] == [
        "top_skills"
    ]
    with pytest.raises(ValueError, match="all, validate, 1"):
        trends.posting_trend_run(spark, odd_dir, out_dir, step="7")


def test_missing_view_id_field_fails_only_match_score_report(spark, tmp_path, out_dir):
    write_lines(
        tmp_path / "user-events-1.jsonl",
        [{"event_type": VIEW, "is_ai_recommended": True}],
    )
    with pytest.raises(
        TasksFailed, match="match_score_conversion failed.*no view_id field"
    ):
        reports.behavior_report_run(spark, str(tmp_path), out_dir)
    assert list(read_summary(out_dir, "behavior_report_run")["reports"].values()) == [
        "ok",
        "ok",
        "ok",
        "failed",
        "ok",
    ]


def test_feed_filter_uses_latest_revision(spark, odd_dir):
    assert collect_sorted_rows(
        demand.posting_feed_filter(spark, odd_dir, "서울", "신입", "Go"), "job_id"
    ) == [("a-1",)]
    assert demand.posting_feed_filter(spark, odd_dir, skill="Old").isEmpty()


def test_input_gate_records_counts_and_reports_empty_input(spark, daily_files, out_dir):
    Path(daily_files, "dummy-jobs-1.jsonl").write_text(" \n\n")
    event_count = len(EDGE_CASE_TABLES["behavior_events"])
    assert collect_sorted_rows(nightly.input_gate(spark, daily_files)) == [
        ("events", 2, event_count, True),
        ("postings", 1, 0, False),
    ]
    with pytest.raises(InputError, match="Empty input: postings$"):
        nightly.input_gate(spark, daily_files, out_dir, enforce=True)
    assert read_summary(out_dir, "input_gate")["events"] == {
        "files": 2,
        "rows": event_count,
    }


def test_nightly_run_fails_fast_on_empty_input(spark, make_data, out_dir):
    with pytest.raises(InputError, match="Empty input: events"):
        nightly.daily_analysis_run(
            spark, make_data(behavior_events=[], postings=[{}]), out_dir
        )
    expected_counts = {
        "input_rows": {"postings": 1, "events": 0},
        "broken_lines": {"postings": 0, "events": 0},
    }
    assert read_summary(out_dir, "daily_analysis_run") == expected_counts | {
        "tasks": {}
    }


def test_nightly_run_retries_failing_task_and_completes_other_tasks(
    spark, daily_files, out_dir, monkeypatch
):
    failing_report = replace(
        trends.TREND_REPORTS[3], build=lambda df: df.select("nothing")
    )
    monkeypatch.setitem(trends.TREND_REPORTS, 3, failing_report)
    with pytest.raises(TasksFailed, match="^trend_3 failed"):
        nightly.daily_analysis_run(spark, daily_files, out_dir)
    tasks = read_summary(out_dir, "daily_analysis_run")["tasks"]
    assert (tasks["trend_3"]["status"], tasks.pop("trend_3")["attempts"]) == (
        "failed",
        3,
    )
    assert [(task["status"], task["attempts"]) for task in tasks.values()] == [
        ("ok", 1)
    ] * 12


def test_nightly_run_scans_events_four_times_and_matches_standalone_reports(
    spark, daily_files, out_dir, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    original_analyses = nightly._analyses

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def instrumented_analyses(log, events, *args):
        return original_analyses(
            log, events.mapInArrow(count_rows, events.schema), *args
        )

    monkeypatch.setattr(nightly, "_analyses", instrumented_analyses)
    nightly.daily_analysis_run(spark, daily_files, f"{out_dir}/nightly")
    assert rows_read.value == 4 * len(EDGE_CASE_TABLES["behavior_events"])
    reports.behavior_report_run(spark, daily_files, f"{out_dir}/alone")
    for report_dir in Path(out_dir, "alone", "reports").iterdir():
        nightly_rows = read_lines(f"{out_dir}/nightly/reports/{report_dir.name}")
        standalone_rows = read_lines(report_dir)
        assert sorted(nightly_rows, key=str) == sorted(standalone_rows, key=str) != []


def test_shared_totals_failure_causes_single_report_retry(
    spark, odd_dir, out_dir, monkeypatch
):
    side_effects = iter([lambda events: events.select("nothing"), reports.daily_totals])
    monkeypatch.setattr(
        nightly, "daily_totals", lambda events: next(side_effects)(events)
    )
    nightly.daily_analysis_run(spark, odd_dir, out_dir)
    tasks = read_summary(out_dir, "daily_analysis_run")["tasks"]
    assert sorted((task["status"], task["attempts"]) for task in tasks.values()) == [
        ("ok", 1)
    ] * 12 + [("ok", 2)]


@pytest.mark.parametrize("summed_up", [False, True])
def test_reports_keep_null_keys_and_duplicate_events(spark, make_data, summed_up):
    duplicate_event = event(
        VIEW, "v1", is_ai_recommended=True, session_duration=2**31 - 1
    )
    rows = [
        *[duplicate_event] * 2,
        event(
            VIEW,
            None,
            is_ai_recommended=True,
            session_duration=0,
            region="",
            timestamp=None,
        ),
        event(VIEW, "v2", is_ai_recommended=False),
        event(BOOKMARK, "v1", is_ai_recommended=True, region="north", timestamp="soon"),
        event(APPLY, "v3", session_duration=9),
        event(None, "v4", is_ai_recommended=True),
    ]
    events = read_input(spark, make_data(behavior_events=rows), "behavior_events")
    events = reports.daily_totals(events) if summed_up else events
    assert set(
        collect_sorted_rows(
            reports.conversion_by_flag(events), "views", "bookmarks", "applies"
        )
    ) == {
        (3, 1, None),
        (1, None, None),
        (None, None, 1),
    }
    assert dict(
        collect_sorted_rows(reports.conversion_by_region(events), "region", "ai_views")
    ) == {None: 2, "": 1}
    assert collect_sorted_rows(reports.dwell_time_by_flag(events)) == [
        (True, reports.RECOMMENDED, 3, 1431655764.7, 0, 2**31 - 1)
    ]
    assert reports.conversion_by_day(events).select(
        "event_date", "views", "applies"
    ).collect() == [
        (None, 1, None),
        ("2026-03-08", None, 1),
        ("2026-03-08", 1, None),
        ("2026-03-08", 2, None),
    ]
