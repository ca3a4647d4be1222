"""Tests for inputs, stored tables and connectors. All hostnames are fake and no network requests are made."""

import io
import json
import urllib.error
import uuid
from datetime import UTC
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from jobloom.errors import InputError
from jobloom.session import materialize, get_shared_dir
from jobloom.sources import files
from jobloom.sources.chat_model import HttpChatModel
from jobloom.sources.index import Answer, BulkHttpIndex, Document
from jobloom.sources.inputs import find_input, read_input
from jobloom.sources.outputs import create_small_dataframe
from jobloom.sources.stored import StoredTable
from jobloom.sources.topics import parse_kafka_records, build_kafka_options
from tests.compare import collect_sorted_rows
from tests.tables import VIEW, at, event, write_lines


def test_materialize_checkpoints_to_configured_directory(spark):
    materialize(spark.range(3))
    assert get_shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert list(Path(get_shared_dir(spark)).rglob("rdd-*"))


def test_cluster_requires_explicit_checkpoint_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


@pytest.mark.parametrize(
    "file",
    [
        "user-events-2026-03-08.jsonl",
        "behavior_events.jsonl",
        "behavior_events/a.jsonl",
    ],
)
def test_json_lines_are_read_with_declared_schema(spark, tmp_path, file):
    write_lines(tmp_path / file, [event(VIEW, "v", match_score=1, extra="ignored")])
    events = read_input(spark, str(tmp_path), "behavior_events")
    assert "extra" not in events.columns
    assert collect_sorted_rows(events, "view_id", "match_score", "region") == [
        ("v", 1.0, None)
    ]


def test_missing_or_empty_input_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="No file of behavior_events"):
        read_input(spark, str(tmp_path), "behavior_events")
    (tmp_path / "user-events-1.jsonl").write_text("\n")
    with pytest.raises(InputError, match="has no rows"):
        find_input(spark, str(tmp_path), "behavior_events").read_required()


def test_failed_write_leaves_stored_table_unchanged(spark, out_dir):
    table = StoredTable(spark, out_dir, "numbers")
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).filter("assert_true(id < 8) IS NULL"))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    table.replace(table.read().selectExpr("id + 1 AS id"), tag="second_try")
    assert (collect_sorted_rows(table.read()), table.tag()) == (
        [(1,), (2,)],
        "second_try",
    )


def test_writer_expires_only_its_own_snapshots(spark, out_dir):
    StoredTable(spark, out_dir, "numbers").replace(spark.range(1))
    table = StoredTable(spark, out_dir, "numbers")
    for _ in range(5):
        table.replace(spark.range(1))
    assert sorted(
        int(snapshot_dir.name[1:]) for snapshot_dir in Path(table.path).iterdir()
    ) == [1, 4, 5, 6]


def test_small_updates_write_deltas_and_large_updates_rewrite_table(spark, out_dir):
    def upsert_range(start, stop, value):
        table = StoredTable(spark, out_dir, "numbers")
        updated_df = table.update(
            spark.range(start, stop).selectExpr("id", f"{value} AS value"), "id"
        )
        return (
            dict(collect_sorted_rows(updated_df)),
            spark.read.parquet(f"{table.path}/{table.snapshot()}").count(),
        )

    expected = dict.fromkeys(range(100), 0)
    assert upsert_range(0, 100, 0) == (expected, 100)
    assert upsert_range(99, 101, 1) == (expected := expected | {99: 1, 100: 1}, 2)
    assert upsert_range(100, 102, 2) == (expected := expected | {100: 2, 101: 2}, 3)
    assert len(StoredTable(spark, out_dir, "numbers").outdated()) == 1
    assert upsert_range(0, 30, 3) == (expected | dict.fromkeys(range(30), 3), 102)


def test_parses_kafka_records_and_builds_options(spark):
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    records = create_small_dataframe(
        spark, [(1, 5, at(3 * 3600).replace(tzinfo=UTC), "공고".encode())], schema
    )
    assert collect_sorted_rows(parse_kafka_records(records)) == [
        (2**48 + 5, at(3 * 3600), "공고")
    ]
    assert build_kafka_options("kafka://a:1,b:2/events", "topic") == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "topic": "events",
    }
    assert (
        build_kafka_options("kafka://a:1/events?startingOffsets=latest", "subscribe")[
            "startingOffsets"
        ]
        == "latest"
    )
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        build_kafka_options("kafka://a:1", "topic")


def stub_http_response(monkeypatch, body) -> list:
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        if isinstance(body, Exception):
            raise body
        return io.BytesIO(json.dumps(body).encode())

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    return requests


def test_bulk_index_sends_document_ids_and_returns_per_document_status(monkeypatch):
    index = BulkHttpIndex("http://search.example/jobs")
    documents = [Document("a", b"{}"), Document("b", b"{}")]
    items = [
        {"index": {"status": 201}},
        {"index": {"status": 400, "error": {"type": "mapping"}}},
    ]
    requests = stub_http_response(monkeypatch, {"items": items})
    assert index.send("batch", documents) == [Answer(201), Answer(400, "mapping")]
    assert (
        requests[0].data
        == b'{"index": {"_id": "a"}}\n{}\n{"index": {"_id": "b"}}\n{}\n'
    )
    stub_http_response(
        monkeypatch, urllib.error.HTTPError(index.url, 429, "busy", {}, None)
    )
    assert index.send("batch", documents) == [Answer(429, "http_429")] * 2


def test_chat_request_includes_model_name(monkeypatch):
    requests = stub_http_response(
        monkeypatch, {"choices": [{"message": {"content": "hello"}}]}
    )
    assert (
        HttpChatModel.at("http://models.example/chat#small").reply([], 0.2) == "hello"
    )
    assert json.loads(requests[0].data) == {
        "model": "small",
        "messages": [],
        "temperature": 0.2,
    }


def test_staged_log_is_compressed_below_raw_id_size(spark, tmp_path):
    event_ids = sorted(str(uuid.uuid5(uuid.NAMESPACE_OID, str(i))) for i in range(5000))
    (tmp_path / "behavior_events.jsonl").write_text(
        "".join(f'{{"event_id": "{event_id}"}}\n' for event_id in event_ids)
    )
    with find_input(spark, str(tmp_path), "behavior_events").shared(
        lambda df: df.select("event_id")
    ) as log:
        assert sorted(row.event_id for row in log.rows.collect()) == event_ids
        assert sum(
            files.get_total_bytes(spark, path) for path in log.rows.inputFiles()
        ) < 0.7 * len("".join(event_ids))
