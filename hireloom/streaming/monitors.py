"""Streaming monitors for the hire feed. Redelivered messages are deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, datediff, greatest

from hireloom.functions.dates import quarter_end
from hireloom.operators.hires import (
    filter_dated_hires,
    flag_known_references,
    add_hire_time,
)
from hireloom.sinks.warehouse import Append, open_target_warehouse
from hireloom.sources.tables import StoredTables
from hireloom.streaming.runner import upsert_stream, run_stream
from hireloom.streaming.sources import deduplicate_messages, read_feed

FEED_QUALITY = "feed_quality"
ALERTS = "closed_quarter_alerts"


def stream_feed_quality(
    spark: SparkSession,
    tables: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count data quality violations per office and day in ``feed_quality``. A message may fail several checks."""
    stored = StoredTables(spark, tables)
    messages = add_hire_time(read_feed(spark, tables))
    violations = {
        "null_ids": col("id").isNull(),
        "undated": col("hire_time").isNull(),
        "bad_departments": ~col("department_id_known"),
        "bad_jobs": ~col("job_id_known"),
    }
    key_columns = ["received_day", "sender"]
    flagged = flag_known_references(
        messages, department_id=stored.departments, job_id=stored.jobs
    )
    flagged = flagged.withColumns(
        {"received_day": col("received_at").cast("date"), **violations}
    )
    counts = (
        deduplicate_messages(
            flagged.select("message_id", "lane", *key_columns, *violations)
        )
        .groupBy(*key_columns)
        .agg(
            count("*").alias("message_count"),
            *(count_if(violation).alias(violation) for violation in violations),
            count_if(~greatest(*violations)).alias("clean"),
        )
    )
    return upsert_stream(
        counts,
        key_columns,
        open_target_warehouse(spark, target),
        FEED_QUALITY,
        interval,
        large_state=True,
    )


def stream_closed_quarter_alerts(
    spark: SparkSession,
    tables: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append one alert to ``closed_quarter_alerts`` for each message received after its hire quarter ended."""
    days_late = datediff(
        col("received_at").cast("date"), quarter_end(col("hire_day"))
    ).alias("days_late")
    messages = filter_dated_hires(read_feed(spark, tables))
    delays = messages.select(
        "message_id", "lane", "id", "hire_year", "hire_quarter", days_late
    )
    alerts = deduplicate_messages(delays.filter(col("days_late") > 0))
    warehouse = open_target_warehouse(spark, target)
    final_snapshot = run_stream(
        alerts,
        warehouse,
        ALERTS,
        lambda batch_df, _: {ALERTS: Append(batch_df)},
        interval,
        large_state=True,
    )
    return final_snapshot.read_or_empty(ALERTS, alerts.schema)
