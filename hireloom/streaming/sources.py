"""Structured Streaming sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from hireloom.errors import TableNotFoundError
from hireloom.schema import (
    BIGINT,
    DECLARED_SCHEMAS,
    FEED_TABLE,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from hireloom.sources.tables import list_parquet_tables, table_path

FILES_PER_BATCH = 10_000
NUM_SALT_BUCKETS = 1024


def read_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``<name>.parquet`` as a stream, picking up new files as they appear."""
    table_names = list_parquet_tables(spark, folder)
    if name not in table_names:
        raise TableNotFoundError(name, table_names)
    reader = spark.readStream.schema(DECLARED_SCHEMAS[name]).option(
        "maxFilesPerTrigger", FILES_PER_BATCH
    )
    # A literal path must be a directory, whereas a glob pattern can also match a single file.
    return reader.parquet(table_path(folder, f"{{{name}}}"))


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the hire feed with a ``lane`` salt, hashed from file path and row index, for :func:`deduplicate_messages`."""
    salt = pmod(
        F.hash("_metadata.file_path", "_metadata.row_index"), lit(NUM_SALT_BUCKETS)
    )
    return read_stream(spark, folder, FEED_TABLE).withColumn("lane", salt)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id``, no matter how often or how late a message is redelivered.

    Spark's streaming deduplication has no map-side combine, so all duplicates of a hot key would go to one task. An
    aggregation has one, but cannot be followed by another in update mode, so deduplicate within each salt bucket first.
    """
    return (
        messages.dropDuplicates(["message_id", "lane"])
        .drop("lane")
        .dropDuplicates(["message_id"])
    )


def read_upload_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the Parquet files in a folder as a stream of upload events, such as object store notifications."""
    schema = build_schema(object_key=TEXT, last_modified=TIMESTAMP, size_bytes=BIGINT)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .parquet(folder)
    )


def create_trigger_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row per trigger, for jobs that poll for their own input."""
    return spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
