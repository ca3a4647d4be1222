"""Tests for inputs that mix several file layouts. The malformed lines are synthetic."""

from pathlib import Path

import pytest

from jobloom.errors import InputError
from jobloom.plans.behavior import reports
from jobloom.plans.behavior.combined import combined_log_report_run
from jobloom.plans.market.trends import region_share_report
from jobloom.sources.inputs import read_import_lines
from jobloom.streaming.ingest import event_log_ingest
from jobloom.streaming.views import stream_view_counter
from tests.compare import collect_sorted_rows
from tests.tables import (
    APPLY,
    VIEW,
    catalog_row,
    event,
    message,
    read_lines,
    read_summary,
    write_lines,
)

MALFORMED_LINES = 'not json\n{"event_id": "cut off\n[1]\n17\n'


def test_reads_plain_and_partitioned_import_files_together(spark, tmp_path):
    write_lines(tmp_path / "import/plain 1+1.jsonl", [{"n": 1}])
    write_lines(tmp_path / "import/file_name=big%3A 공고.jsonl/part-0", [{"n": 2}])
    lines = collect_sorted_rows(
        read_import_lines(spark, str(tmp_path)), "line", "file_name"
    )
    assert lines == [('{"n": 1}', "plain 1+1.jsonl"), ('{"n": 2}', "big: 공고.jsonl")]


def test_combines_daily_files_and_ingested_log_across_field_aliases(spark, make_data):
    alternate_fields = {
        "is_ai_recommended": True,
        "job_id": "a-1",
        "region_sido": "north",
        "time_on_page_sec": 30,
    }
    messages = [
        message(1, 0, **alternate_fields),
        message(2, 0, region=5, **alternate_fields),
    ]
    data_dir = make_data(event_messages=messages, job_catalog=[catalog_row("a-1")])
    event_log_ingest(spark, data_dir, data_dir)
    daily_event = event(
        VIEW, "v", is_ai_recommended=True, region="north", session_duration=60
    )
    write_lines(Path(data_dir, "user-events-1.jsonl"), [daily_event])
    assert collect_sorted_rows(
        reports.region_conversion_report(spark, data_dir), "region", "ai_views"
    ) == [("north", 3)]
    assert collect_sorted_rows(
        reports.dwell_time_report(spark, data_dir), "views", "avg_seconds"
    ) == [(3, 40.0)]
    assert collect_sorted_rows(stream_view_counter(spark, data_dir)) == [("a-1", 3, 3)]


@pytest.mark.parametrize(
    "job",
    [
        reports.behavior_report_run,
        reports.ai_conversion_report,
        combined_log_report_run,
    ],
)
def test_log_with_only_malformed_lines_raises_input_error(
    spark, tmp_path, out_dir, job
):
    (tmp_path / "user-events-1.jsonl").write_text(MALFORMED_LINES)
    with pytest.raises(InputError, match="has no rows"):
        job(spark, str(tmp_path), out_dir)
    assert not Path(out_dir, "reports").exists()


def test_truncated_posting_is_skipped(spark, tmp_path):
    write_lines(
        tmp_path / "dummy-jobs-1.jsonl",
        [{"work_condition": {"location": {"sido": "north"}}}],
    )
    (tmp_path / "dummy-jobs-2.jsonl").write_text('{"job_id": "cut')
    assert collect_sorted_rows(region_share_report(spark, str(tmp_path))) == [
        ("north", 1, 100.0)
    ]


def test_combined_log_counts_malformed_lines_and_keeps_rows_with_type_mismatches(
    spark, make_data, out_dir
):
    data_dir = make_data(
        event_messages=[
            message(1, 0, region="north", session_duration="9"),
            message(2, 0, user_id=None),
        ]
    )
    daily_events = [
        event(VIEW, "v", region="north", session_duration=-10),
        event(APPLY, "v", region="north"),
    ]
    write_lines(
        Path(data_dir, "user-events-1.jsonl"),
        [*daily_events, event(VIEW, "w", session_duration="x", region="north")],
    )
    write_lines(
        Path(data_dir, "session_events.jsonl"),
        [event(VIEW, None, region_sido="north", time_on_page_sec=40)],
    )
    Path(data_dir, "user-events-2.jsonl").write_text(MALFORMED_LINES)
    for _ in range(2):
        report_rows = collect_sorted_rows(
            combined_log_report_run(spark, data_dir, out_dir)
        )
        assert report_rows == [("2026-03-08", "north", None, 4, 0, 1, 25.0, 15.0)]
    assert read_summary(out_dir, "combined_log_report_run")["broken_lines"] == 4
    assert [row["views"] for row in read_lines(f"{out_dir}/reports/dwell_time")] == [2]


def test_combined_log_allows_no_messages_but_requires_at_least_one_event(
    spark, make_data
):
    data_dir = make_data(event_messages=[])
    Path(data_dir, "user-events-1.jsonl").touch()
    with pytest.raises(InputError, match="has no rows"):
        combined_log_report_run(spark, data_dir)
    write_lines(Path(data_dir, "user-events-2.jsonl"), [event(VIEW, "v")])
    assert collect_sorted_rows(combined_log_report_run(spark, data_dir), "views") == [
        (1,)
    ]
