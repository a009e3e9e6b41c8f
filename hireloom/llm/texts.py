"""Helpers for passing texts to Python workers, and for batching and converting them there."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_BYTES_PER_BATCH = 2_000_000
_ROWS_PER_SLICE = 128
# Unicode has neither case nor punctuation beyond its first two planes.
_CASED_CODE_POINTS = 0x20000
_CODE_POINTS = 0x110000


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to binary, treating null as empty. Unlike a string, binary reaches Python even with invalid UTF-8."""
    return coalesce(text, lit("")).cast("binary")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to about 2 MB for actions run in this context, unless the session already sets a size.

    Spark's default is 64 MB. Executors hold several off-heap copies of each batch, and Python workers retain their
    peak memory for as long as they are reused.
    """
    was_unset = spark.conf.get(BATCH_BYTES_SETTING, None) is None
    if was_unset:
        spark.conf.set(BATCH_BYTES_SETTING, _BYTES_PER_BATCH)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(BATCH_BYTES_SETTING)


def each(values: pa.Array) -> Iterator:
    """Iterate over an Arrow array as Python objects, converting large values in slices to limit memory use."""
    if pa.types.is_integer(values.type) and not values.null_count:
        return iter(values.to_numpy().tolist())
    slices = (
        values.slice(start, _ROWS_PER_SLICE)
        for start in range(0, len(values), _ROWS_PER_SLICE)
    )
    return chain.from_iterable(array_slice.to_pylist() for array_slice in slices)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of a partition as tuples."""
    for batch in batches:
        yield from zip(*map(each, batch.columns), strict=True)


def iter_chunks[T](
    items: Iterable[T], target_size: int, size_fn: Callable[[T], int] = len
) -> Iterator[list[T]]:
    """Group consecutive items into lists, yielding each once its total size reaches ``target_size``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item) + 1
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def map_texts(
    make_batch_fn: Callable[[], Callable[..., Iterable]],
    return_type: str,
    *columns: Column | str,
) -> Column:
    """Apply a Python function to ``columns`` as a batched Arrow UDF with the given DDL ``return_type``.

    ``make_batch_fn`` is called once per task. It must return a function that takes one iterator per column and
    produces one value per row.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            yield pa.array(batch_fn(*map(each, batch.flatten())), arrow_type)

    # Mark the UDF as nondeterministic so the optimizer does not inline it into filters and evaluate it twice.
    return arrow_udf(evaluate, spark_type).asNondeterministic()(struct(*columns))


def case_folding_table() -> np.ndarray:
    """Build a lookup table mapping alphanumeric code points to lowercase and all others to 0."""
    table = np.arange(_CODE_POINTS, dtype=np.uint32)
    characters = map(chr, range(_CASED_CODE_POINTS))
    table[:_CASED_CODE_POINTS] = [
        ord(character.lower()[0]) if character.isalnum() else 0
        for character in characters
    ]
    return table


def code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
