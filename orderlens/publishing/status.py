"""The ``STATUS`` marker file, which records whether a folder's tables are from a completed run."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from orderlens import files
from orderlens.workspace import scratch_scope

_RUNNING, _COMPLETE = "running", "complete"


class UnfinishedReportError(RuntimeError):
    """Raised when a folder has no published tables or its latest run has not completed."""


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[None]:
    """Mark a folder as ``running`` during the block, and as ``complete`` if the block succeeds."""
    files.write_text(spark, f"{folder}/STATUS", _RUNNING)
    with scratch_scope(spark):
        yield
    files.write_text(spark, f"{folder}/STATUS", _COMPLETE)


def require_complete(spark: SparkSession, folder: str) -> None:
    """Raise ``UnfinishedReportError`` unless the latest publish to ``folder`` completed."""
    status_path = f"{folder}/STATUS"
    if (
        not files.exists(spark, status_path)
        or files.read_text(spark, status_path) != _COMPLETE
    ):
        raise UnfinishedReportError(f"There is no finished report in {folder}")
