"""Streaming ingestion of the hire feed. Results depend on event time, never on arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct, when
from pyspark.sql.types import StructType

from hireloom.operators.feed import MESSAGE_ORDER
from hireloom.operators.keys import prune_by_id_ranges
from hireloom.operators.shaping import union_by_name
from hireloom.operators.skew import (
    GROUP_SIZE,
    join_groups,
    filter_by_matching_keys,
    stage_groups,
)
from hireloom.schema import FEED_SCHEMA, FEED_TABLE, HIRES, TEXT, build_schema
from hireloom.scratch import stage
from hireloom.sinks.warehouse import Change, Upsert, Warehouse, open_target_warehouse
from hireloom.sources.tables import StoredTables
from hireloom.streaming.runner import upsert_stream, run_stream, write_sorted_copy
from hireloom.streaming.sources import deduplicate_messages, read_feed, read_stream

CURRENT_HIRES = "current_hires"
ACCEPTED_HIRES = "accepted_hires"
REJECTED_MESSAGES = "refused_messages"
STORED_IDS = "stored_hire_ids"

_ACCEPTED = "accepted"
_VALIDATED_SCHEMA = StructType([*FEED_SCHEMA, *build_schema(verdict=TEXT)])


def stream_upsert_hires(
    spark: SparkSession,
    tables: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert feed messages into ``current_hires``, which is initialized from the stored hires.

    The latest message per id supplies the whole row, and a late-arriving older message never overwrites it. Each row
    records the id of its latest message and the number of distinct messages received for that hire.
    """
    warehouse = open_target_warehouse(spark, target)
    if CURRENT_HIRES not in warehouse.names:
        default_columns = {
            "last_message_id": lit(None).cast("bigint"),
            "message_count": lit(0).cast("bigint"),
        }
        warehouse.replace(
            {
                CURRENT_HIRES: StoredTables(spark, tables).hires.withColumns(
                    default_columns
                )
            }
        )

    messages = deduplicate_messages(
        read_feed(spark, tables).filter(col("id").isNotNull())
    )
    latest = F.max(struct(*MESSAGE_ORDER, *HIRES.value_columns))
    updates = messages.groupBy("id").agg(
        *(latest[name].alias(name) for name in HIRES.value_columns),
        latest["message_id"].alias("last_message_id"),
        count("*").alias("message_count"),
    )
    return upsert_stream(
        updates, ["id"], warehouse, CURRENT_HIRES, interval, large_state=True
    )


def validate_messages(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Add a primary key ``verdict`` to each distinct message, accepting only the earliest message for a new id."""
    first_message = min_by("message_id", struct(*MESSAGE_ORDER)).alias("first_message")
    id_groups = messages.groupBy("id").agg(count("*").alias(GROUP_SIZE), first_message)
    existing_ids = filter_by_matching_keys(stored, messages, "id").select(
        "id", lit(True).alias("is_stored")
    )
    id_groups = stage_groups(id_groups.join(existing_ids, "id", "left"), ["id"])
    verdict = (
        when(col("id").isNull(), "null_id")
        .when(col("is_stored"), "already_stored")
        .when(col("message_id") != col("first_message"), "repeated_id")
        .otherwise(_ACCEPTED)
    )
    return join_groups(messages, id_groups, spread_by=["message_id"]).select(
        *messages.columns, verdict.alias("verdict")
    )


def stream_enforce_hire_key(
    spark: SparkSession,
    tables: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest streamed hires, enforcing the primary key constraint, and return each message's verdict.

    The earliest message for an id not already stored goes to ``accepted_hires``, all others to ``refused_messages``.
    If an earlier message arrives late, it replaces the accepted one, which is rejected in the same commit.
    """
    warehouse = open_target_warehouse(spark, target)
    stored_ids = write_sorted_copy(
        warehouse, STORED_IDS, StoredTables(spark, tables).hires.select("id")
    )

    def process_batch(batch: DataFrame, current: Warehouse) -> dict[str, Change]:
        previously_accepted = filter_by_matching_keys(
            current.read_or_empty(ACCEPTED_HIRES, FEED_SCHEMA), batch, "id"
        )
        messages = stage(
            union_by_name([batch, previously_accepted]).distinct(), "messages"
        )
        validated = validate_messages(
            messages, prune_by_id_ranges(stored_ids, messages)
        )
        is_accepted = col("verdict") == _ACCEPTED
        return {
            ACCEPTED_HIRES: Upsert(
                validated.filter(is_accepted).drop("verdict"), ["id"]
            ),
            REJECTED_MESSAGES: Upsert(validated.filter(~is_accepted), ["message_id"]),
        }

    feed = read_stream(spark, tables, FEED_TABLE)
    final_warehouse = run_stream(
        feed, warehouse, ACCEPTED_HIRES, process_batch, interval
    )
    accepted = final_warehouse.read_or_empty(ACCEPTED_HIRES, FEED_SCHEMA).withColumn(
        "verdict", lit(_ACCEPTED)
    )
    rejected = final_warehouse.read_or_empty(REJECTED_MESSAGES, _VALIDATED_SCHEMA)
    return union_by_name([accepted, rejected]).select("message_id", "id", "verdict")
