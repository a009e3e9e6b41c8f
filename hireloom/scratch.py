"""Intermediate results, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from hireloom.locations import Location, join_path, require_path_absent
from hireloom.session import is_local_mode

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def _get_application_folder(spark: SparkSession) -> str:
    parent = get_checkpoint_folder(spark)
    cache_key = (spark.sparkContext.applicationId, parent)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = Location(spark, parent).child_until_exit(
            "hireloom"
        )
    return _application_folders[cache_key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the application's scratch folder, which is deleted when the application exits."""
    return join_path(
        _scope_folder.get() or _get_application_folder(spark),
        f"{label}-{uuid4().hex[:12]}",
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block on exit. DataFrames created in the block must not be used afterwards."""
    with Location(spark, _get_application_folder(spark)).temporary_child(
        "scope"
    ) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def output_path(spark: SparkSession, output: str | None, label: str) -> str:
    """Return a job's export folder: ``output`` if given, which must not exist yet, or else a scratch path."""
    return require_path_absent(spark, output) if output else scratch_path(spark, label)


def stage(frame: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as Parquet, enabling column pruning and accurate size estimates for join planning."""
    path = scratch_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def stage_with_metric(
    frame: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Like :func:`stage`, but also compute an aggregate metric over all rows in the same pass."""
    observation = Observation()
    staged_df = stage(frame.observe(observation, metric.alias("measure")), label)
    return staged_df, observation.get["measure"]


def stage_with_count(frame: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like :func:`stage`, but also count the rows in the same pass."""
    return stage_with_metric(frame, label, count("*"))


@contextmanager
def cached_on_disk(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame on disk for the duration of the block.

    This preserves partitioning, whereas :func:`stage` would coalesce a small filtered result into fewer, larger tasks.
    """
    try:
        yield frame.persist(StorageLevel.DISK_ONLY)
    finally:
        frame.unpersist()


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, preserving its partitions and the row order within them."""
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(_get_application_folder(frame.sparkSession))
    return frame.checkpoint()
