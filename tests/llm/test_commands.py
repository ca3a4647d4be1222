"""Tests for the LLM command-line interface. All pages and messages are synthetic."""

import pytest

from jobloom import cli
from jobloom.llm.__main__ import main
from tests.compare import collect_sorted_rows


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_page_archive_round_trips_with_or_without_manifest(spark, out_dir):
    pages = [
        (1, "http://a.example/", "x" * 2000),
        (2, "http://b.example/", "x" * 2000),
        (3, "http://c.example/", "é"),
    ]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(
        f"{out_dir}/pages.parquet"
    )
    assert (
        main(["page_archive_records", "--data-dir", out_dir, "--out-dir", out_dir]) == 0
    )
    for i, subdir in enumerate(["archives", "archives/data"]):
        assert (
            main(
                [
                    "archived_pages",
                    "--data-dir",
                    f"{out_dir}/{subdir}",
                    "--save",
                    f"{out_dir}/{i}",
                ]
            )
            == 0
        )
        assert collect_sorted_rows(spark.read.parquet(f"{out_dir}/{i}")) == pages


def test_mail_messages_are_grouped_into_conversation(spark, out_dir):
    rows = [(1, 1, "user", "Ping"), (2, 2, "assistant", "Pong\n> Ping")]
    messages = spark.createDataFrame(
        rows, "message_id long, sent_at long, role string, text string"
    )
    messages.write.parquet(f"{out_dir}/messages.parquet")
    assert (
        main(
            ["mail_conversations", "--data-dir", out_dir, "--save", f"{out_dir}/chats"]
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/chats"), "thread_id", "n_turns"
    ) == [(1, 2)]


def test_unset_tokenizer_dir_exits_with_bad_option(out_dir, monkeypatch, capsys):
    monkeypatch.delenv("TOKENIZER_DIR")
    assert main(["bpe_round_trip", "--data-dir", out_dir]) == cli.EXIT_BAD_OPTION
    assert "TOKENIZER_DIR" in capsys.readouterr().err
