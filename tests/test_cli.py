import inspect

from jobloom import cli
from jobloom.sources.chat_model import HttpChatModel
from jobloom.sources.index import BulkHttpIndex
from tests.compare import collect_sorted_rows


def parse_cli_args(*args):
    return cli.build_parser().parse_args([*args, "--data-dir", "data"])


def test_every_job_has_docstring_and_directory_parameter():
    for job in cli.jobs().values():
        assert inspect.getdoc(job)
        assert list(inspect.signature(job).parameters)[1] in ("data_dir", "out_dir")


def test_cli_options_match_job_parameters():
    assert parse_cli_args(
        "scraped_posting_store", "--company-ids", "1", "2"
    ).company_ids == [1, 2]
    assert parse_cli_args("job_relations_approx", "--recall", "0.8").recall == 0.8
    assert (
        parse_cli_args("realtime_event_stats").live,
        parse_cli_args("realtime_event_stats", "--live").live,
    ) == (False, True)
    # Placeholder host used only for testing.
    url = "http://a.example/api"
    assert parse_cli_args("search_index_load", "--index", url).index == BulkHttpIndex(
        url
    )
    assert parse_cli_args(
        "page_field_extraction", "--model", f"{url}#small"
    ).model == HttpChatModel(url, "small")


def test_main_saves_result_or_reports_error(
    spark, odd_dir, out_dir, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    assert (
        cli.main(
            [
                "behavior_report_run",
                "--data-dir",
                odd_dir,
                "--step",
                "3",
                "--save",
                out_dir,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(out_dir), "step", "status") == [
        (3, "ok")
    ]
    assert (
        cli.main(["input_gate", "--data-dir", out_dir, "--enforce"])
        == cli.EXIT_UNFIT_INPUT
    )
    assert "Empty input: postings, events" in capsys.readouterr().err
    assert (
        cli.main(["realtime_event_stats", "--data-dir", odd_dir, "--watermark", "soon"])
        == cli.EXIT_BAD_OPTION
    )
    assert "'soon' is not a duration" in capsys.readouterr().err


def test_option_help_keys_match_job_parameters():
    parameters = {
        name
        for job in cli.jobs().values()
        for name in inspect.signature(job).parameters
    }
    assert set(cli.OPTION_HELP) == parameters - {"spark"}
