"""Database tests. Upserts run against an SQLite file; Spark's JDBC calls are mocked and use a placeholder host."""

import sqlite3
from contextlib import closing

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader, DataFrameWriter

from jobloom.sources.database import (
    Database,
    build_uuid_range_predicates,
    table_export,
    table_import,
)
from jobloom.sources.inputs import read_input
from jobloom.sources.outputs import create_small_dataframe
from jobloom.sources.stored import StoredTable
from jobloom.streaming.windows import realtime_event_stats
from tests.compare import collect_sorted_rows
from tests.tables import VIEW, message

JDBC_URL = "jdbc:postgresql://db.example/board"


@pytest.fixture
def database(tmp_path):
    return Database.at(f"sqlite://{tmp_path}/board.db")


def execute(database: Database, statement: str) -> list[tuple]:
    with closing(sqlite3.connect(database.address)) as connection, connection:
        return connection.execute(statement).fetchall()


def test_upsert_replaces_all_matching_rows_including_null_keys(spark, database):
    execute(database, "CREATE TABLE counts (a, b, value)")
    execute(
        database,
        "INSERT INTO counts VALUES (1, NULL, 'old'), (1, NULL, 'twice'), (1, 1, 'kept'), (2, 1, 'old')",
    )
    updates_df = create_small_dataframe(
        spark,
        [(1, None, "new"), (2, 1, None), (None, None, "new")],
        "a int, b int, value string",
    )
    for _ in range(2):
        database.upsert(updates_df, "counts", ["a", "b"])
        stored_rows = execute(database, "SELECT * FROM counts ORDER BY a, b")
        assert stored_rows == [
            (None, None, "new"),
            (1, None, "new"),
            (1, 1, "kept"),
            (2, 1, None),
        ]


def test_closed_windows_are_written_on_restart_after_database_failure(
    spark, make_data, out_dir, database
):
    data_dir = make_data(event_messages=[message(1, 1), message(2, 2), message(3, 300)])
    with pytest.raises(StreamingQueryException, match="no such table"):
        realtime_event_stats(spark, data_dir, out_dir, database=database)
    columns = "window_start, window_end, event_type, is_ai_recommended, event_count"
    execute(database, f"CREATE TABLE realtime_event_stats ({columns})")
    realtime_event_stats(spark, data_dir, out_dir, database=database)
    stored_rows = execute(database, "SELECT * FROM realtime_event_stats")
    assert stored_rows == [
        ("2026-03-08 00:00:00", "2026-03-08 00:00:30", VIEW, None, 2)
    ]


def test_database_accepts_only_supported_url_schemes():
    assert Database.at("postgresql://db.example/board") == Database(
        "psycopg", "postgresql://db.example/board"
    )
    with pytest.raises(ValueError, match="postgresql, sqlite"):
        Database.at(JDBC_URL)


def test_every_id_matches_exactly_one_range_predicate(spark):
    ids_df = create_small_dataframe(
        spark,
        zip([None, "", "0a", "1", "9z", "A", "a", "f0", "job_1", "공고"]),
        "id string",
    )
    match_count_expr = " + ".join(
        f"int(({predicate}) IS TRUE)" for predicate in build_uuid_range_predicates("id")
    )
    assert collect_sorted_rows(ids_df.selectExpr(match_count_expr).distinct()) == [(1,)]


def test_imported_table_is_readable_as_input(spark, out_dir, monkeypatch):
    source_df = create_small_dataframe(
        spark,
        [("a", 7, "[0.5, 1]", "x")],
        "id string, view_count long, embedding string, more string",
    )
    monkeypatch.setattr(
        DataFrameReader, "jdbc", lambda *_, predicates, properties: source_df
    )
    table_import(spark, out_dir, "jobs", JDBC_URL, "job_catalog")
    catalog_df = read_input(spark, out_dir, "job_catalog")
    assert collect_sorted_rows(
        catalog_df, "id", "title", "view_count", "embedding"
    ) == [("a", None, 7, [0.5, 1.0])]


def test_export_truncates_target_table(spark, out_dir, monkeypatch):
    StoredTable(spark, out_dir, "user_segments").replace(spark.range(1))
    captured_options = {}
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda _, **options: captured_options.update(options)
    )
    table_export(spark, out_dir, "user_segments", JDBC_URL)
    expected = {
        "format": "jdbc",
        "mode": "overwrite",
        "truncate": True,
        "dbtable": "user_segments",
    }
    assert captured_options.items() >= expected.items()
