"""Exception types that let a scheduler distinguish failure modes."""

from collections.abc import Collection


class OptionError(ValueError):
    """Raised when a job receives an invalid option."""


class InputError(Exception):
    """Raised when an input is missing, empty or invalid for the job. Not retryable."""


class TasksFailed(Exception):
    """Raised when some tasks in a run fail. The remaining tasks have completed and written their output."""

    def __init__(self, errors: dict[str, str]):
        super().__init__(
            "; ".join(f"{task} failed: {error}" for task, error in errors.items())
        )
        self.errors = errors


def validate_choice(option: str, value: str, choices: Collection[str]) -> None:
    """Raise ``OptionError`` if ``value`` is not one of ``choices``."""
    if value not in choices:
        raise OptionError(
            f"{option} must be one of {', '.join(choices)}, not {value!r}"
        )
