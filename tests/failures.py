"""Fault injection helpers that simulate job crashes and task failures."""

from collections.abc import Iterator
from contextlib import AbstractContextManager
from unittest.mock import patch

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from hireloom.locations import Location


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def stopping_before_commit() -> AbstractContextManager:
    """Simulate a crash after a commit's data is written but before it becomes visible."""
    return patch.object(Location, "create_text", side_effect=Stopped)


def stopping_after_commit() -> AbstractContextManager:
    """Simulate a crash after a commit becomes visible but before it is acknowledged to the caller."""
    original_create_text = Location.create_text

    def create_and_crash(location: Location, text: str) -> None:
        original_create_text(location, text)
        raise Stopped

    return patch.object(Location, "create_text", create_and_crash)


def fail_first_task_attempts() -> AbstractContextManager:
    """Fail the first attempt of every write task after its last row, simulating executor loss."""
    df_class = type(SparkSession.active().range(0))
    get_original_writer = df_class.write.fget

    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    def get_flaky_writer(df: DataFrame) -> DataFrameWriter:
        return get_original_writer(df.mapInArrow(fail_first_attempt, df.schema))

    return patch.object(df_class, "write", property(get_flaky_writer))
