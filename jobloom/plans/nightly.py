"""The nightly analysis pipeline and its input validation."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.errors import InputError
from jobloom.functions.numeric import total
from jobloom.functions.text import date_prefix, trim_whitespace
from jobloom.operators.tasks import (
    TaskOutcome,
    memoize_step,
    raise_on_failures,
    run_tasks,
)
from jobloom.plans.behavior.reports import (
    STEPS_FROM_TOTALS,
    build_behavior_reports,
    daily_totals,
)
from jobloom.plans.market.feed import ANALYZED_COLUMNS, posting_traits
from jobloom.plans.market.trends import TREND_REPORTS
from jobloom.plans.models.popularity import train_and_score, build_training_table
from jobloom.plans.models.segments import store_segments
from jobloom.session import materialize, resolve_output_dir
from jobloom.sources.inputs import (
    DAILY_FILE_PREFIXES,
    DAILY_FILE_SUFFIX,
    JSON,
    Input,
    Source,
    find_input,
    find_sources,
)
from jobloom.sources.outputs import create_small_dataframe, write_summary

TASK_RETRIES = 2


def require_rows(row_counts: dict[str, int]) -> None:
    """Raise a non-retryable ``InputError`` listing the empty inputs, if there are any."""
    empty_inputs = [name for name, row_count in row_counts.items() if not row_count]
    if empty_inputs:
        raise InputError(f"Empty input: {', '.join(empty_inputs)}")


def _count_files_and_records(
    rows: DataFrame, file: Column, is_record: Column
) -> tuple[int, int]:
    counts_per_file = rows.groupBy(file).agg(F.count_if(is_record).alias("records"))
    return tuple(counts_per_file.agg(F.count("*"), total("records")).first())


def _count_lines(spark: SparkSession, name: str, source: Source) -> tuple[int, int]:
    """Count a source's files and non-blank lines. For a table, count the files it was loaded from."""
    rows = Input(spark, name, (source,)).read()
    if name == "posting_lines":
        file = F.col("file_name")
        is_feed = file.startswith(DAILY_FILE_PREFIXES["postings"]) & file.endswith(
            DAILY_FILE_SUFFIX
        )
        return _count_files_and_records(
            rows.filter(is_feed), file, trim_whitespace("line") != ""
        )
    if source.kind == JSON:
        lines = spark.read.text(source.path)
        return (
            len(lines.inputFiles()),
            lines.filter(trim_whitespace("value") != "").count(),
        )
    day = date_prefix("timestamp" if name == "behavior_events" else "dates.posted_at")
    return _count_files_and_records(rows, day, F.lit(True))


def _count_first_available_input(
    spark: SparkSession, data_dir: str, *names: str
) -> tuple[int, int]:
    for name in names:
        if counts := [
            _count_lines(spark, name, source)
            for source in find_sources(spark, data_dir, name)
        ]:
            return tuple(map(sum, zip(*counts)))
    return 0, 0


def input_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Write a summary of file and record counts for both inputs. With ``enforce``, fail if either is empty."""
    counts = {
        "postings": _count_first_available_input(
            spark, data_dir, "posting_lines", "postings"
        ),
        "events": _count_first_available_input(spark, data_dir, "behavior_events"),
    }
    metrics = {
        name: {"files": file_count, "rows": row_count}
        for name, (file_count, row_count) in counts.items()
    }
    write_summary(spark, resolve_output_dir(spark, out_dir), "input_gate", metrics)
    if enforce:
        require_rows({name: row_count for name, (_, row_count) in counts.items()})
    return create_small_dataframe(
        spark,
        [
            (name, file_count, row_count, row_count > 0)
            for name, (file_count, row_count) in counts.items()
        ],
        "input_name string, file_count bigint, row_count bigint, passed boolean",
    )


def _analyses(
    log: Input, events: DataFrame, postings: DataFrame, out_dir: str
) -> dict[str, Callable[[], DataFrame]]:
    """Build the 13 analysis tasks, each returning its saved output. The two models are slowest, so they go first."""
    behavior_reports = build_behavior_reports(log)
    posting_features = posting_traits(postings)
    get_daily_totals = memoize_step(lambda: materialize(daily_totals(events)))

    def write_behavior_report(step: int) -> DataFrame:
        return behavior_reports[step].write(
            get_daily_totals() if step in STEPS_FROM_TOTALS else events, out_dir
        )

    return {
        "job_popularity": lambda: train_and_score(
            build_training_table(postings, events), out_dir
        ),
        "user_segmentation": partial(store_segments, events, out_dir),
        **{
            f"behavior_{step}": partial(write_behavior_report, step)
            for step in behavior_reports
        },
        **{
            f"trend_{step}": partial(report.write, posting_features, out_dir)
            for step, report in TREND_REPORTS.items()
        },
    }


def _count_output_rows(analysis: Callable[[], DataFrame]) -> int:
    return analysis().count()


def daily_analysis_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the inputs, then run the 11 reports, the segmentation and the popularity model concurrently.

    Inputs are parsed once and shared by all tasks. A failed task is retried twice and does not block the others.
    The summary is always written; if any tasks failed, the run then raises an error listing them.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    input_row_counts: dict[str, int] = {}
    malformed_line_counts: dict[str, int] = {}
    outcomes: dict[str, TaskOutcome] = {}
    try:
        events_input = find_input(spark, data_dir, "behavior_events")
        postings_input = find_input(spark, data_dir, "postings")
        with (
            events_input.shared(lambda rows: rows.drop("category")) as events,
            postings_input.shared(
                lambda rows: rows.select(*ANALYZED_COLUMNS)
            ) as postings,
        ):
            input_row_counts = {
                "postings": postings.row_count,
                "events": events.row_count,
            }
            malformed_line_counts = {
                "postings": postings.broken_lines,
                "events": events.broken_lines,
            }
            require_rows(input_row_counts)
            analyses = _analyses(events_input, events.rows, postings.rows, out_dir)
            tasks = {
                name: partial(_count_output_rows, analysis)
                for name, analysis in analyses.items()
            }
            outcomes = run_tasks(spark, tasks, TASK_RETRIES)
    finally:
        task_details = {
            name: {"status": outcome.status, **vars(outcome)}
            for name, outcome in outcomes.items()
        }
        metrics = {
            "input_rows": input_row_counts,
            "broken_lines": malformed_line_counts,
            "tasks": task_details,
        }
        write_summary(spark, out_dir, "daily_analysis_run", metrics)
    raise_on_failures(outcomes)
    rows = [
        (name, outcome.status, outcome.result) for name, outcome in outcomes.items()
    ]
    return create_small_dataframe(
        spark, rows, "task string, status string, output_rows bigint"
    )
