"""Exceptions for failures that must abort a job rather than just be logged."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column
from pyspark.sql import functions as F

_REJECTION_PREFIX = "batch refused: "


class CabcartError(Exception):
    """Base class for all errors raised by this package."""


class BatchRejected(CabcartError):
    """A batch failed validation for its target table. No rows were committed."""


class KeyViolation(BatchRejected):
    """A batch contains a null or duplicate primary key."""


class UnreadableFile(BatchRejected):
    """An input file is not valid Parquet. ``file`` is its URL if known, otherwise its path.

    ``reason`` is Spark's error message, which includes the file's location.
    """

    def __init__(self, file: str, reason: str):
        super().__init__(f"{file} is not a readable Parquet file: {reason}")
        self.file, self.reason = file, reason


class CountMismatch(CabcartError):
    """The number of rows written does not match the number read."""


class ConcurrentWrite(CabcartError):
    """Another writer committed to the table first. Reopen the table and retry."""


class CatalogNameConflict(CabcartError):
    """A catalog name is already used by another object, which was left unchanged."""


class NoInputFound(CabcartError):
    """No input was found, so the existing data was left unchanged."""


def reject_batch(reason: Column) -> Column:
    """Return an expression that fails the job when evaluated, avoiding an extra validation pass."""
    return F.raise_error(F.concat(F.lit(_REJECTION_PREFIX), reason))


@contextmanager
def refusals() -> Iterator[None]:
    """Re-raise Spark errors triggered by ``reject_batch`` as ``BatchRejected``."""
    try:
        yield
    except SparkRuntimeException as error:
        message = (error.getMessageParameters() or {}).get("errorMessage", "")
        if message.startswith(_REJECTION_PREFIX):
            raise BatchRejected(message.removeprefix(_REJECTION_PREFIX)) from error
        raise
