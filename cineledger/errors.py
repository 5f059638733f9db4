"""Exit codes and exceptions used by the jobs."""

from enum import IntEnum


class ExitCode(IntEnum):
    """Process exit code of a job."""

    OK = 0
    ERROR = 1
    BAD_DATA = 2


class DataQualityError(RuntimeError):
    """The data failed validation and cannot be loaded or exported, so the run must stop."""


class ConstraintViolationError(RuntimeError):
    """A write would violate a store constraint; no changes were committed."""


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first; this write was not committed and is safe to retry."""
