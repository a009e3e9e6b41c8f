"""Exact counts per distinct row, with memory usage independent of cardinality."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

BYTES_PER_TASK = 16 << 20
BYTES_PER_CHUNK = 8 << 20


def count_row_occurrences(df: DataFrame, size_bytes: int) -> DataFrame:
    """Return each distinct row with its ``count``, treating nulls as equal. ``size_bytes`` estimates the data size.

    A plain ``groupBy`` holds all distinct rows of an input split in one hash table and uses the same number of tasks
    regardless of input size. This pre-aggregates bounded-size chunks, so a frequent row is shuffled only once per
    chunk, and scales the partition count for the final aggregation with the input size.
    """
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // BYTES_PER_TASK + 1,
    )
    partial_counts = df.mapInArrow(
        _count_chunks, df.withColumn("count", lit(None).cast("bigint")).schema
    )
    return (
        partial_counts.repartition(num_partitions, *df.columns)
        .groupBy(*df.columns)
        .agg(F.sum("count").alias("count"))
    )


def _count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches):
        columns = chunk.column_names
        counts = chunk.group_by(columns, use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield from counts.select([*columns, "count_all"]).rename_columns(
            [*columns, "count"]
        ).to_batches()


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffer_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffer_bytes += batch.nbytes
        if buffer_bytes >= BYTES_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
