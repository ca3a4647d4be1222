"""Run a set of numbered reports over a shared input."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.errors import validate_choice
from jobloom.functions.numeric import total
from jobloom.operators.tasks import raise_on_failures, run_tasks
from jobloom.sources.inputs import SharedInput
from jobloom.sources.outputs import create_small_dataframe, write_report, write_summary


@dataclass(frozen=True)
class Report:
    """A report definition: output directory name, build function, and the column summed to measure input coverage."""

    name: str
    build: Callable[[DataFrame], DataFrame]
    counted: str

    def write(self, df: DataFrame, out_dir: str) -> DataFrame:
        return write_report(self.build(df), out_dir, self.name)

    def write_and_measure(self, df: DataFrame, out_dir: str) -> tuple[int, int]:
        """Write the report, then read back its row count and the sum of its ``counted`` column."""
        return tuple(
            self.write(df, out_dir).agg(F.count("*"), total(self.counted)).first()
        )


def resolve_steps(reports: dict[int, Report], step: str) -> list[int]:
    """Resolve ``step`` (``all``, ``validate`` or a single number) to the report numbers to run."""
    choices = {
        "all": list(reports),
        "validate": [],
        **{str(number): [number] for number in reports},
    }
    validate_choice("step", str(step), choices)
    return choices[str(step)]


def run_reports(
    job: str,
    reports: dict[int, Report],
    step: str,
    shared_input: SharedInput,
    out_dir: str,
    counted_as: str,
) -> DataFrame:
    """Write the selected reports concurrently and return one status row per report.

    A failed report does not stop the others. The run summary is always written, after which an error is raised
    naming any reports that failed.
    """
    df, input_count, corrupt_count = shared_input
    spark = df.sparkSession
    steps = resolve_steps(reports, step)
    tasks = {
        reports[number].name: partial(reports[number].write_and_measure, df, out_dir)
        for number in steps
    }
    outcomes = run_tasks(spark, tasks)
    statuses = {name: outcome.status for name, outcome in outcomes.items()}
    write_summary(
        spark,
        out_dir,
        job,
        {"input_rows": input_count, "broken_lines": corrupt_count, "reports": statuses},
    )
    raise_on_failures(outcomes)
    return create_small_dataframe(
        spark,
        [
            (number, outcome.status, input_count, *outcome.result)
            for number, outcome in zip(steps, outcomes.values())
        ],
        f"step int, status string, input_rows bigint, report_rows bigint, {counted_as} bigint",
    )
