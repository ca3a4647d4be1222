"""CLI for the corpus jobs: ``python -m jobloom.llm <job> --data-dir DIR [--save NEW_FOLDER] [options]``."""

import sys
from collections.abc import Sequence

from jobloom import cli
from jobloom.llm import jobs

COMMANDS = (
    jobs.line_quality,
    jobs.simhash_groups,
    jobs.personal_data_spans,
    jobs.source_mix,
    jobs.katz_scores,
    jobs.embedding_neighbours,
    jobs.mail_conversations,
    jobs.page_archive_records,
    jobs.archived_pages,
    jobs.bpe_round_trip,
    jobs.token_file_index,
)
OPTION_HELP = {
    "data_dir": "the folder with the input",
    "out_dir": "a new folder for archives, token files and models; without it the run is a one-off",
    "tokenizer_dir": "the folder with the vocabulary files; by default the one that TOKENIZER_DIR names",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one corpus job, using the same exit statuses as ``jobloom.cli``."""
    jobs_by_name = {job.__name__: job for job in COMMANDS}
    parser = cli.build_jobs_parser(
        jobs_by_name,
        OPTION_HELP,
        prog="jobloom.llm",
        description="Spark jobs for a training corpus.",
    )
    return cli.main(argv, parser)


if __name__ == "__main__":
    sys.exit(main())
