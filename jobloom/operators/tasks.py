"""Run independent Spark jobs concurrently in one session."""

import logging
import threading
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache, partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from jobloom.errors import InputError, TasksFailed

log = logging.getLogger(__name__)

MAX_CONCURRENT_TASKS = 4
FIRST_PAUSE_SECONDS = 10


@dataclass(frozen=True)
class TaskOutcome:
    """A task's result or error, with its attempt count and duration."""

    attempts: int
    seconds: float
    result: Any = None
    error: str | None = None

    @property
    def status(self) -> str:
        return "ok" if self.error is None else "failed"


def _run_with_retries(name: str, task: Callable[[], Any], retries: int) -> TaskOutcome:
    attempts, start = 0, time.monotonic()

    def make_outcome(**kwargs: Any) -> TaskOutcome:
        return TaskOutcome(attempts, round(time.monotonic() - start, 3), **kwargs)

    while True:
        time.sleep(FIRST_PAUSE_SECONDS * attempts)
        attempts += 1
        try:
            return make_outcome(result=task())
        except Exception as error:
            log.exception("Attempt %d of %s failed", attempts, name)
            if attempts > retries or isinstance(error, InputError):
                return make_outcome(error=f"{type(error).__name__}: {error}")


def memoize_step(step: Callable[[], Any]) -> Callable[[], Any]:
    """Memoize ``step`` under a lock so tasks share one result. Failures are not cached, so the next call retries."""
    lock, cached_step = threading.Lock(), cache(step)

    def get_result() -> Any:
        with lock:
            return cached_step()

    return get_result


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Return the results of independent steps, run concurrently to use idle cores. Raise only after all finish."""
    with ThreadPoolExecutor(MAX_CONCURRENT_TASKS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def run_tasks(
    spark: SparkSession, tasks: dict[str, Callable[[], Any]], retries: int = 0
) -> dict[str, TaskOutcome]:
    """Run every task to completion, even if others fail. An ``InputError`` is never retried."""
    retrying_tasks = [
        partial(_run_with_retries, name, task, retries) for name, task in tasks.items()
    ]
    return dict(zip(tasks, run_concurrently(spark, *retrying_tasks)))


def raise_on_failures(outcomes: dict[str, TaskOutcome]) -> None:
    """Raise ``TasksFailed`` listing the failed tasks, if there are any."""
    errors = {
        name: outcome.error for name, outcome in outcomes.items() if outcome.error
    }
    if errors:
        raise TasksFailed(errors)
