"""Tests for streaming shutdown, restarts, replays and late data. Malformed payloads are synthetic."""

import json
import math
import threading
import time
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from jobloom.errors import InputError
from jobloom.sources import files
from jobloom.sources.inputs import read_input
from jobloom.streaming import ingest, replay, runtime, views, windows
from jobloom.streaming.messages import decode_timed_events
from jobloom.streaming.publishing import event_topic_publish
from jobloom.streaming.view_table import ViewTable
from jobloom.streaming.window_table import WindowTable
from tests.compare import collect_sorted_rows
from tests.tables import (
    APPLY,
    VIEW,
    at,
    catalog_row,
    event,
    message,
    read_lines,
    read_rows,
    read_summary,
    write_lines,
    write_tables,
)


def remove_last_commit(out_dir: str, query_name: str) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    commits_dir = Path(out_dir, "checkpoints", query_name, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


def collect_window_counts(df) -> list[tuple]:
    return [
        ((start - at()).total_seconds(), count)
        for start, count in collect_sorted_rows(df, "window_start", "event_count")
    ]


def test_event_log_resumes_without_data_loss_or_duplicates(spark, make_data, out_dir):
    valid_message = message(1, -1, extra={"kept": [1]})
    malformed_message = message(2, 0) | {"payload": "ping"}
    data_dir = make_data(event_messages=[valid_message, malformed_message])
    ingest.event_log_ingest(spark, data_dir, out_dir)
    remove_last_commit(out_dir, "event_log")
    write_tables(data_dir, event_messages=[message(3, 1, session_id=None)])
    result_df = ingest.event_log_ingest(
        spark, data_dir, out_dir, required_keys=["event_id"]
    )
    assert collect_sorted_rows(result_df, "message_id", "reason", "log_date") == [
        (1, None, "2026-03-07"),
        (2, "bad_json", None),
        (3, None, "2026-03-08"),
    ]
    stored_events = read_lines(
        f"{out_dir}/event_log/outcome=stored/log_date=2026-03-07"
    )
    assert stored_events == [json.loads(valid_message["payload"]) | {"_message_id": 1}]
    assert [
        row["payload"] for row in read_lines(f"{out_dir}/event_log/outcome=quarantined")
    ] == ["ping"]


def test_activity_log_assigns_unique_ids_and_rejection_reasons(
    spark, make_data, out_dir
):
    resent = message(1, 0)
    rejected = [
        message(3, 0, user_id=""),
        message(4, 0, event_type="search"),
        message(5, 0, time_on_page_sec="3"),
    ]
    ingest.activity_log_load(
        spark,
        make_data(event_messages=[resent, resent | {"message_id": 2}, *rejected]),
        out_dir,
    )
    rows = collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/activity_log"),
        "message_id",
        "reason",
        "payload",
        "id",
    )
    assert [row[1] for row in rows] == [
        None,
        None,
        "missing_user_id",
        "unknown_event_type",
        "bad_time_on_page_sec",
    ]
    assert [row[2] for row in rows[2:]] == [msg["payload"] for msg in rejected]
    assert len({row[3] for row in rows[:2]} - {None}) == 2


def test_decode_deduplicates_across_restarts_and_keeps_old_events(
    spark, make_data, out_dir
):
    data_dir = make_data(event_messages=[message(1, 0), message(2, 0, event_id=None)])
    for next_batch in (
        [message(1, 0, 3600) | {"message_id": 3}],
        [message(4, -90 * 86400, 3700)],
        [],
    ):
        stored_df = ingest.stream_event_decode(spark, data_dir, out_dir)
        write_tables(data_dir, event_messages=next_batch)
    assert collect_sorted_rows(stored_df, "event_id") == [("e1",), ("e4",)]
    quarantined_df = spark.read.parquet(f"{out_dir}/decoded_events").filter(
        "outcome = 'quarantined'"
    )
    assert collect_sorted_rows(quarantined_df, "message_id", "reason") == [
        (2, "missing_event_id")
    ]


def test_decode_stores_late_event_and_drops_late_duplicate(spark, make_data, out_dir):
    day = 86400
    data_dir = make_data(event_messages=[message(1, 0), message(2, 20 * day)])
    ingest.stream_event_decode(spark, data_dir, out_dir)
    remove_last_commit(out_dir, "decoded_events")
    write_tables(
        data_dir,
        event_messages=[
            message(3, 5 * day),
            message(1, 0, 21 * day) | {"message_id": 4},
        ],
    )
    assert collect_sorted_rows(
        ingest.stream_event_decode(spark, data_dir, out_dir), "event_id"
    ) == [("e1",), ("e2",), ("e3",)]


def test_file_topic_duplicates_get_unique_ids_in_size_limited_batches(
    spark, tmp_path, out_dir, monkeypatch
):
    monkeypatch.setattr(runtime, "BATCH_BYTES_PER_CORE", 1)
    for filename in "ab":
        write_lines(
            tmp_path / "topic" / filename, [json.loads(message(1, 0)["payload"])] * 3
        )
    ingest.activity_log_load(spark, "", out_dir, topic=str(tmp_path / "topic"))
    assert (
        len(
            set(
                collect_sorted_rows(spark.read.parquet(f"{out_dir}/activity_log"), "id")
            )
        )
        == 6
    )
    assert read_summary(out_dir, "stream_activity_log")["batches"] == 2


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_published_payloads_match_source_events(spark, request, out_dir, data):
    data_dir = request.getfixturevalue(data)
    returned_events = [
        json.loads(payload)
        for (payload,) in collect_sorted_rows(
            event_topic_publish(spark, data_dir, out_dir), "payload"
        )
    ]
    expected_events = [
        row if math.isfinite(row["match_score"] or 0) else row | {"match_score": None}
        for row in read_rows(data_dir, "behavior_events")
    ]
    for events in (returned_events, read_lines(f"{out_dir}/topics")):
        assert Counter(frozenset(row.items()) for row in events) == Counter(
            frozenset(row.items()) for row in expected_events
        )
    assert read_summary(out_dir, "event_topic_publish")["sent"] == len(expected_events)


def test_window_state_survives_restart_and_batch_retry(spark, make_data, out_dir):
    data_dir = make_data(event_messages=[message(1, 1), message(2, 300)])
    assert collect_window_counts(
        windows.realtime_event_stats(spark, data_dir, out_dir, watermark="2m")
    ) == [(0, 1)]
    remove_last_commit(out_dir, "realtime_event_stats")
    write_tables(
        data_dir,
        event_messages=[
            message(3, 2),
            message(4, 310),
            message(5, 449),
            message(6, 450),
        ],
    )
    assert collect_window_counts(
        windows.realtime_event_stats(spark, data_dir, out_dir, watermark="2m")
    ) == [(0, 1), (300, 2)]
    assert sorted(
        row["event_count"] for row in read_lines(f"{out_dir}/realtime_event_monitor")
    ) == [1, 2]
    assert read_summary(out_dir, "stream_realtime_event_stats")["late_rows"] == 1


def test_replay_without_checkpoint_adds_no_rows_and_removes_duplicates(
    spark, make_data, out_dir
):
    data_dir = make_data(
        event_messages=[message(1, -1), message(2, 1), message(3, 2), message(4, 300)]
    )
    closed_windows_df = windows.realtime_event_stats(spark, data_dir)
    for _ in range(2):
        WindowTable(spark, out_dir).append(closed_windows_df)
    assert collect_window_counts(
        windows.realtime_event_stats(spark, data_dir, out_dir)
    ) == [(-30, 1), (0, 2)]


def test_write_error_fails_batch_and_restart_retries_it(
    spark, make_data, out_dir, monkeypatch
):
    data_dir = make_data(event_messages=[message(1, 1), message(2, 300)])
    with monkeypatch.context() as patch:
        patch.delattr(WindowTable, "_replace_hours")
        with pytest.raises(StreamingQueryException):
            windows.realtime_event_stats(spark, data_dir, out_dir)
    assert collect_window_counts(
        windows.realtime_event_stats(spark, data_dir, out_dir)
    ) == [(0, 1)]


def test_live_job_consumes_topic_until_stopped(spark, make_data, out_dir, monkeypatch):
    monkeypatch.setattr("jobloom.streaming.runtime.TRIGGER_SECONDS", 1)
    topic = f"{out_dir}/topic"
    monitor_dir = Path(out_dir, "realtime_event_monitor")
    events = [event(VIEW, "v1"), event(VIEW, "v2", timestamp=at(300).isoformat())]
    event_topic_publish(spark, make_data(behavior_events=events), topic=topic)

    def stop_after_monitor_commit():
        deadline = time.monotonic() + 60
        while (
            not list(monitor_dir.glob("_spark_metadata/0"))
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        for query in spark.streams.active:
            query.processAllAvailable()
        spark.streams.active[0].stop()

    threading.Thread(target=stop_after_monitor_commit).start()
    assert collect_window_counts(
        windows.realtime_event_stats(spark, "", out_dir, topic=topic, live=True)
    ) == [(0, 1)]
    assert not spark.streams.active


def test_interrupted_replay_resumes_and_drops_late_events(
    spark, make_data, out_dir, monkeypatch
):
    arrivals = [
        (1, 1),
        (300, 300),
        (1900, 1900),
        (2, 3700),
        (1901, 3701),
        (3700, 3702),
        (9000, 9000),
    ]
    data_dir = make_data(
        event_messages=[
            message(message_id, *times) for message_id, times in enumerate(arrivals)
        ]
    )
    remaining_renames = [files.rename] * 2
    with monkeypatch.context() as patch:
        patch.setattr(files, "rename", lambda *args: remaining_renames.pop()(*args))
        with pytest.raises(IndexError):
            replay.stream_late_event_drop(spark, data_dir, out_dir)
    replayed_df = replay.stream_late_event_drop(spark, data_dir, out_dir)
    assert collect_window_counts(replayed_df) == [
        (0, 1),
        (300, 1),
        (1890, 2),
        (3690, 1),
    ]


def test_replay_uses_single_query_and_processes_newly_archived_messages(
    spark, make_data, out_dir, monkeypatch
):
    start_calls, original_start = [], runtime._start
    monkeypatch.setattr(
        runtime,
        "_start",
        lambda *args: start_calls.append(args) or original_start(*args),
    )
    data_dir = make_data(event_messages=[message(1, 1), message(2, 2000)])
    assert collect_window_counts(
        replay.stream_late_event_drop(spark, data_dir, out_dir)
    ) == [(0, 1)]
    assert len(start_calls) == 1
    write_tables(
        data_dir, event_messages=[message(3, 2001), message(4, 4000), message(5, 9000)]
    )
    assert collect_window_counts(
        replay.stream_late_event_drop(spark, data_dir, out_dir)
    ) == [(0, 1), (1980, 2), (3990, 1)]


def test_upsert_is_atomic_and_rewrites_only_affected_partitions(
    spark, make_data, out_dir, monkeypatch
):
    def build_window_counts(*event_seconds):
        data_dir = make_data(
            event_messages=[
                message(message_id, seconds)
                for message_id, seconds in enumerate(event_seconds)
            ]
        )
        return windows.count_events_by_window(
            decode_timed_events(read_input(spark, data_dir, "event_messages"))
        )

    table = WindowTable(spark, out_dir)
    table.upsert(build_window_counts(1, 3601))
    with monkeypatch.context() as patch:
        patch.delattr(files, "write_text")
        with pytest.raises(AttributeError):
            table.upsert(build_window_counts(1, 2, 3))
    assert collect_window_counts(table.read()) == [(0, 1), (3600, 1)]
    for _ in range(4):
        table.upsert(build_window_counts(3601, 3602))
    assert collect_window_counts(WindowTable(spark, out_dir).read()) == [
        (0, 1),
        (3600, 2),
    ]
    assert (
        len(list(max(Path(out_dir, "realtime_event_stats").iterdir()).glob("hour=*")))
        == 1
    )


def test_live_run_expires_old_change_log_batches(
    spark, make_data, out_dir, monkeypatch
):
    def run_stats_until_drained(session, writers, folder, live):
        runtime.run_streams(
            session, {"counts": writers["realtime_event_stats"]}, folder
        )

    monkeypatch.setattr(windows, "LOGGED_BATCHES", 1)
    monkeypatch.setattr(windows, "run_streams", run_stats_until_drained)
    data_dir = make_data(event_messages=[message(1, 1), message(2, 300)])
    assert collect_window_counts(
        windows.realtime_event_stats(spark, data_dir, out_dir, live=True)
    ) == [(0, 1)]
    assert read_summary(out_dir, "stream_counts")["batches"] == 2
    assert len(list(Path(out_dir, "realtime_event_changes").iterdir())) == 1


def test_only_live_run_starts_from_latest_offsets(spark, out_dir, monkeypatch):
    def failing_subscribe(_, topic, start, batch_bytes):
        raise ConnectionError(start)

    monkeypatch.setattr(runtime, "subscribe", failing_subscribe)
    for live, expected_offsets in ((False, "earliest"), (True, "latest")):
        with pytest.raises(ConnectionError, match=expected_offsets):
            windows.realtime_event_stats(
                spark, "", out_dir, topic="kafka://a:1/events", live=live
            )


def test_backfill_recounts_only_windows_with_late_messages(spark, make_data, out_dir):
    on_time_messages = [message(1, -5), message(2, 1), message(3, 2)]
    table = WindowTable(spark, out_dir)
    for batch in (on_time_messages + [message(9, -6)], on_time_messages):
        messages_df = read_input(
            spark, make_data(event_messages=batch), "event_messages"
        )
        table.append(windows.count_events_by_window(decode_timed_events(messages_df)))
    data_dir = make_data(
        event_messages=[
            *on_time_messages,
            message(4, 3, 900),
            message(5, 40, 900),
            message(6, 70, 130),
        ]
    )
    columns = ["window_start", "stored_rows", "old_count", "event_count", "action"]
    assert collect_sorted_rows(
        windows.window_stats_backfill(spark, data_dir, out_dir), *columns
    ) == [
        (at(-30), 2, 1, 1, "kept"),
        (at(0), 2, 2, 3, "updated"),
        (at(30), 0, None, 1, "inserted"),
    ]
    assert collect_window_counts(
        windows.window_stats_backfill(spark, data_dir, out_dir)
    ) == [(-30, 1), (0, 3), (30, 1)]


def test_views_are_counted_exactly_once_across_batches_and_crashes(
    spark, make_data, out_dir
):
    catalog = [catalog_row("a-1", view_count=10), catalog_row("b-2", view_count=5)]
    data_dir = make_data(
        job_catalog=catalog,
        behavior_events=[event(VIEW, "v"), event(VIEW, "v"), event(APPLY, "v")],
    )
    views.stream_view_counter(spark, data_dir, out_dir)
    remove_last_commit(out_dir, "view_counters")
    write_tables(
        data_dir, behavior_events=[event(VIEW, "w"), event(VIEW, "x", job_id="unknown")]
    )
    assert collect_sorted_rows(views.stream_view_counter(spark, data_dir, out_dir)) == [
        ("a-1", 3, 13),
        ("b-2", 0, 5),
    ]
    Path(out_dir, "checkpoints").rename(Path(out_dir, "mislaid"))
    with pytest.raises(
        (InputError, StreamingQueryException), match="another checkpoint"
    ):
        views.stream_view_counter(spark, data_dir, out_dir)


def test_batch_retries_are_idempotent_with_or_without_compaction(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr("jobloom.streaming.view_table.BATCHES_PER_TOTAL", 3)
    table = ViewTable(spark, out_dir)
    assert table.read().isEmpty()
    for batch_id in (0, 0, 1, 1, 2, 3, 3, 4):
        table.add(
            spark.range(10**batch_id).selectExpr("'a-1' AS job_id"), "stream", batch_id
        )
        assert collect_sorted_rows(table.read()) == [("a-1", int("1" * (batch_id + 1)))]
    assert len(list(Path(out_dir, "tables/view_counters").iterdir())) == 2


def test_view_apply_join_matches_in_either_order_and_evicts_expired_state(
    spark, make_data, out_dir
):
    def make_event_at(event_type, view_id, seconds):
        return event(event_type, view_id, timestamp=at(seconds).isoformat())

    data_dir = make_data(
        behavior_events=[
            make_event_at(VIEW, "view first", 0),
            make_event_at(APPLY, "apply first", 50),
        ]
    )
    assert views.stream_view_apply_match(spark, data_dir, out_dir).isEmpty()
    matching_events = [
        make_event_at(APPLY, "view first", 10.5),
        make_event_at(VIEW, "apply first", 20),
        make_event_at(VIEW, "view first", 0),
    ]
    month = 30 * 86400
    write_tables(
        data_dir,
        behavior_events=[
            *matching_events,
            make_event_at(VIEW, "recent", month),
            make_event_at(APPLY, "other", month),
        ],
    )
    matches_df = views.stream_view_apply_match(spark, data_dir, out_dir)
    assert collect_sorted_rows(matches_df, "view_id", "seconds_to_apply") == [
        ("apply first", 30.0),
        ("view first", 10.5),
    ]
    join_state_df = spark.read.load(
        f"{out_dir}/checkpoints/view_apply_matches",
        "statestore",
        operatorId=1,
        joinSide="left",
    )
    assert collect_sorted_rows(join_state_df.select("value.view_id")) == [("recent",)]


def test_on_time_apply_matches_view_far_behind_watermark(spark, make_data, out_dir):
    def make_event_at(event_type, view_id, hours):
        return event(event_type, view_id, timestamp=at(hours * 3600).isoformat())

    data_dir = make_data(
        behavior_events=[
            make_event_at(VIEW, "slow", 0),
            make_event_at(VIEW, "quick", 20),
            make_event_at(APPLY, "quick", 20),
        ]
    )
    views.stream_view_apply_match(spark, data_dir, out_dir, lateness="1m")
    write_tables(
        data_dir,
        behavior_events=[
            make_event_at(APPLY, "slow", 23),
            make_event_at(VIEW, "quick", 20),
        ],
    )
    matches_df = views.stream_view_apply_match(spark, data_dir, out_dir, lateness="1m")
    assert collect_sorted_rows(matches_df, "view_id", "seconds_to_apply") == [
        ("quick", 0),
        ("slow", 23 * 3600),
    ]


def test_skewed_view_id_is_salted_and_late_events_are_stored_separately(
    spark, make_data, out_dir
):
    view_events = [
        event(VIEW, "reused", timestamp=at(seconds).isoformat())
        for seconds in range(200)
    ]
    data_dir = make_data(
        behavior_events=[
            *view_events,
            event(APPLY, "reused", timestamp=at(300).isoformat()),
        ]
    )
    assert views.stream_view_apply_match(spark, data_dir, out_dir).count() == 200
    join_state_df = spark.read.load(
        f"{out_dir}/checkpoints/view_apply_matches",
        "statestore",
        operatorId=1,
        joinSide="left",
    )
    assert (
        max(Counter(collect_sorted_rows(join_state_df.select("value.lane"))).values())
        < 80
    )
    write_tables(
        data_dir,
        behavior_events=[
            event(APPLY, "old", timestamp=at(-9 * 86400).isoformat()),
            view_events[0],
        ],
    )
    views.stream_view_apply_match(spark, data_dir, out_dir)
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/late_events"), "view_id"
    ) == [("old",)]
