"""Run streaming queries with exactly-once semantics for every row and micro-batch.

No stream sets a watermark: records can arrive years late and must still be counted, so late data cannot be dropped.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from hireloom.locations import join_path
from hireloom.scratch import scratch_scope
from hireloom.session import force_evaluation
from hireloom.sinks.warehouse import Change, Upsert, Warehouse

BatchHandler = Callable[[DataFrame, Warehouse], Mapping[str, Change]]

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def write_sorted_copy(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Return a table of static data sorted by id, writing it only once. Sorting lets a batch scan just part of it."""
    if name not in warehouse.names:
        warehouse.replace({name: df.orderBy("id")})
    return warehouse.read(name)


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_handler: BatchHandler,
    interval: str | None = None,
    large_state: bool = False,
) -> Warehouse:
    """Commit the changes that ``batch_handler`` returns for each micro-batch, and return the updated warehouse.

    Without ``interval`` the stream processes all available input and stops; with one, such as ``"1 minute"``, it runs
    until stopped. The batch id is committed with the changes, so a batch that Spark replays after a failure is skipped.
    Set ``large_state`` for per-id or per-message state, to keep it in RocksDB instead of on the heap.
    """
    progress_key = f"{name}_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = Warehouse(batch_df.sparkSession, warehouse.root)
        if batch_id <= snapshot.progress.get(progress_key, -1):
            # Stateful operators only advance their state when the batch is consumed.
            force_evaluation(batch_df)
            return
        with scratch_scope(batch_df.sparkSession):
            if changes := batch_handler(batch_df, snapshot):
                snapshot.commit(changes, {progress_key: batch_id})

    writer = stream_df.writeStream.outputMode("update").foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with (
        _use_rocksdb_state_store(stream_df.sparkSession)
        if large_state
        else nullcontext()
    ):
        query = writer.option(
            "checkpointLocation", join_path(warehouse.root, "_streams", name)
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return Warehouse(warehouse.spark, warehouse.root)


def upsert_stream(
    stream_df: DataFrame,
    key_columns: Sequence[str],
    warehouse: Warehouse,
    table: str,
    interval: str | None = None,
    large_state: bool = False,
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregation into a table, and return that table."""
    final_snapshot = run_stream(
        stream_df,
        warehouse,
        table,
        lambda batch_df, _: {table: Upsert(batch_df, key_columns)},
        interval,
        large_state,
    )
    return final_snapshot.read_or_empty(table, stream_df.schema)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this context, without overriding existing session settings."""
    unset_keys = [
        name for name in _ROCKSDB_STATE_CONF if spark.conf.get(name, None) is None
    ]
    for name in unset_keys:
        spark.conf.set(name, _ROCKSDB_STATE_CONF[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
