"""Exceptions that a run can report."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# Spark failures surface in Python as one of these exception types.
SPARK_ERRORS = (Py4JJavaError, PySparkException)


class SourceError(RuntimeError):
    """A source table is missing, is unreadable or doesn't match its declared schema."""


class EmptyTrainingSetError(RuntimeError):
    """No training rows remain after cleaning and the hold-out split."""


class PublishError(RuntimeError):
    """The capacity report couldn't be written; the previous report is still in place."""


def get_failure_reason(error: Exception) -> str:
    """Return the first line of the error message, without the JVM stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0] or type(error).__name__
