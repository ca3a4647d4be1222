"""Command-line interface: ``python -m jobloom <job> --data-dir DIR [--out-dir DIR] [options]``.

Each job is exposed as a subcommand, with options generated from its parameters.
"""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Mapping, Sequence

from jobloom.errors import InputError, OptionError, TasksFailed
from jobloom.plans import nightly
from jobloom.plans.behavior import (
    audience,
    combined,
    features,
    quality,
    reports,
    sessions,
)
from jobloom.plans.catalog import indexing, loading, normalize, records, upkeep
from jobloom.plans.crawl import openings, pages
from jobloom.plans.inference import embeddings, prompts
from jobloom.plans.market import demand, trends
from jobloom.plans.models import popularity, segments, text_vectors
from jobloom.plans.people import documents, profiles
from jobloom.plans.recommend import from_profiles, from_resumes, related
from jobloom.plans.search import chat, evaluation, listing, ranked
from jobloom.session import build_session
from jobloom.sources import database
from jobloom.sources.chat_model import ChatModel, HttpChatModel
from jobloom.sources.index import IndexSink, index_at
from jobloom.streaming import delays, ingest, publishing, replay, views, windows

EXIT_TASKS_FAILED = 1
EXIT_BAD_OPTION = 2
EXIT_UNFIT_INPUT = 3

# Keyed by parameter name, which has the same meaning across all jobs.
OPTION_HELP = {
    "data_dir": "the folder with the inputs",
    "out_dir": "the folder for reports, tables, models and checkpoints; without it the run is a one-off",
    "step": "the part of the job to run",
    "enforce": "fail if an input is empty",
    "k": "the number of hits per list, or of clusters",
    "limit": "the number of postings to list",
    "related": "the number of related postings per posting",
    "recommended": "the number of postings per user",
    "recall": "the share of the exact neighbours to find",
    "mode": "keyword, neural, hybrid or all",
    "metric": "recall, ndcg or mrr",
    "region": "only postings in this region",
    "career_type": "only postings of this career type",
    "skill": "only postings that ask for this skill",
    "doc_type": "only documents of this type",
    "company_ids": "only the pages of these companies",
    "sentence_model": "a folder with model.onnx and tokenizer.json",
    "relearn": "learn the text space anew from the current catalog, which makes all vectors anew",
    "model": "a chat-completions address, as http://host/v1/chat/completions#model-name",
    "index": "the http(s) URL of a search index, or the URI of a folder in its place",
    "topic": "kafka://host:port/topic, or a folder in its place",
    "live": "keep running instead of stopping once all that has arrived is done",
    "console": "show closed windows on the console instead of in JSON files",
    "required_keys": "the keys that every event must have",
    "watermark": "how long a window waits for late events, such as 60s or 2m",
    "lateness": "how late an event may be and still find its partner",
    "batch": "how much clock time is replayed at once",
    "database": "postgresql://user@host/name",
    "url": "the JDBC address of the database",
    "table": "the name of the table in the database",
    "name": "the input that the table becomes",
    "key": "the UUID column by which the table is split between tasks",
}

_JOB_MODULES = (
    *(
        reports,
        combined,
        features,
        quality,
        sessions,
        audience,
        trends,
        demand,
        nightly,
    ),
    *(segments, popularity, text_vectors, embeddings, prompts),
    *(
        normalize,
        records,
        loading,
        upkeep,
        indexing,
        pages,
        openings,
        profiles,
        documents,
    ),
    *(listing, ranked, evaluation, chat, related, from_profiles, from_resumes),
    *(ingest, publishing, windows, replay, delays, views, database),
)
_EXIT_STATUSES = {
    TasksFailed: EXIT_TASKS_FAILED,
    OptionError: EXIT_BAD_OPTION,
    InputError: EXIT_UNFIT_INPUT,
}
_CONVERTERS = {
    IndexSink: index_at,
    ChatModel: HttpChatModel.at,
    database.Database: database.Database.at,
}


def jobs() -> dict[str, Callable]:
    """Return all jobs by name. A job is a public function in a job module whose first parameter is ``spark``."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


def _argparse_kwargs(parameter: inspect.Parameter, text: str) -> dict:
    """Build the ``add_argument`` keyword arguments for a job parameter."""
    arg_type = parameter.annotation
    default = parameter.default
    if type(None) in typing.get_args(arg_type):
        arg_type = typing.get_args(arg_type)[0]
    if arg_type is bool:
        return {"help": text, "action": "store_true"}
    if typing.get_origin(arg_type) is list:
        return {"help": text, "type": typing.get_args(arg_type)[0], "nargs": "+"}
    if default is parameter.empty or default is None:
        return {
            "help": text,
            "type": _CONVERTERS.get(arg_type, arg_type),
            "required": default is not None,
        }
    return {
        "help": f"{text} (default: {default})",
        "type": arg_type,
        "default": default,
    }


def build_jobs_parser(
    jobs_by_name: Mapping[str, Callable],
    option_help: Mapping[str, str],
    **parser_kwargs: str,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(**parser_kwargs)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in jobs_by_name.items():
        description = inspect.getdoc(job).replace("``", "")
        first_line = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=first_line, description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_argparse_kwargs(parameter, option_help[parameter.name]),
            )
        subparser.add_argument(
            "--save",
            metavar="NEW_FOLDER",
            help="write the result as Parquet instead of showing it",
        )
    return parser


def build_parser() -> argparse.ArgumentParser:
    return build_jobs_parser(
        jobs(), OPTION_HELP, prog="jobloom", description="Spark jobs for a job board."
    )


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    """Run one job and return an exit status that tells a scheduler whether a failure is retryable."""
    options = vars((parser or build_parser()).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("jobloom").setLevel(logging.INFO)
    try:
        result = job(build_session(), **options)
    except tuple(_EXIT_STATUSES) as error:
        print(f"{job.__name__}: {error}", file=sys.stderr)
        return _EXIT_STATUSES[type(error)]
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=40)
    return 0
