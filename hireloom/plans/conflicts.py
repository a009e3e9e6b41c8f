"""Report key conflicts between the records of a delivery and their effect on its files, without loading any data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    min_by,
    struct,
)

from hireloom.operators.batch_rule import validate_delivery
from hireloom.operators.components import connected_components
from hireloom.operators.keys import (
    find_key_conflict_candidates,
    filter_duplicate_candidates,
)
from hireloom.operators.records import (
    LOAD_ORDER,
    count_per_file,
    is_well_typed,
    parse_records,
    stage_records,
    type_records,
    unique_label,
)
from hireloom.operators.shaping import add_columns_without_pushdown
from hireloom.operators.skew import GROUP_SIZE, join_skewed, add_group_summary
from hireloom.schema import HIRING_TABLES, LOOKUPS, merge_column_types
from hireloom.scratch import stage
from hireloom.sources.delivery import read_data_files


def repeated_ids(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate ids among each table's well-typed records. A ``version_count`` of 1 means exact duplicates."""
    records = stage_records(read_data_files(spark, source)).filter(is_well_typed())
    candidates = filter_duplicate_candidates(records, ["table_name"])
    key_columns = ["table_name", "id"]
    counts_per_file = candidates.groupBy(*key_columns, "object_key").agg(
        count("*").alias("uses"), F.min("record_no").alias("record_no")
    )
    id_stats = counts_per_file.groupBy(*key_columns).agg(
        F.sum("uses").alias("record_count"),
        count("*").alias("file_count"),
        F.min(struct(*LOAD_ORDER)).alias("at"),
    )
    distinct_records = candidates.select(
        "table_name", *merge_column_types(HIRING_TABLES)
    ).distinct()
    version_counts = distinct_records.groupBy(*key_columns).agg(
        count("*").alias("version_count")
    )
    first_seen_columns = [col("at")[name].alias(f"first_{name}") for name in LOAD_ORDER]
    duplicates = id_stats.filter(col("record_count") > 1).join(
        version_counts, key_columns
    )
    return duplicates.select(
        *key_columns, "record_count", "file_count", "version_count", *first_seen_columns
    )


def repeated_lookup_labels(spark: SparkSession, source: str) -> DataFrame:
    """Find department names and job titles that violate label uniqueness among well-typed records."""
    parsed = parse_records(read_data_files(spark, source, LOOKUPS), LOOKUPS)
    records = type_records(parsed, LOOKUPS).filter(is_well_typed())
    labelled = add_columns_without_pushdown(
        records, {"label": unique_label(LOOKUPS)}
    ).dropna(subset="label")
    label_stats = labelled.groupBy("table_name", "label").agg(
        count("*").alias("record_count"),
        count_distinct("id").alias("id_count"),
        min_by("id", struct(*LOAD_ORDER)).alias("first_id"),
    )
    return label_stats.filter(col("record_count") > 1)


def find_file_conflict_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group readable files that share ids or labels, directly or transitively, and so must be fixed together.

    Each file is linked only to the first file containing a shared key, so the edge count per key is linear in the
    number of files.
    """
    records = stage_records(read_data_files(spark, source), keys_only=True)
    first_file = F.min("object_key").alias("first_file")
    shared_keys = add_group_summary(
        find_key_conflict_candidates(records),
        ["claim"],
        first_file,
        spread_by=LOAD_ORDER,
        min_size=2,
    )
    components = connected_components(
        shared_keys.select("first_file", "object_key").toDF("a", "b")
    )
    groups = add_group_summary(
        components, ["component"], F.min("node").alias("group_key"), spread_by=["node"]
    )

    readable_files = count_per_file(records).filter(col("file_fault").isNull())
    return readable_files.join(groups, col("object_key") == col("node"), "left").select(
        "object_key",
        "table_name",
        coalesce("group_key", "object_key").alias("group_key"),
        coalesce(GROUP_SIZE, lit(1)).alias("group_size"),
    )


def blocking_files(spark: SparkSession, source: str) -> DataFrame:
    """For each file whose import fails, list the earlier files whose keys conflict with its first rejected batch.

    These are the uploads to withdraw or fix if the blocked file is correct. ``clashing_keys`` counts the conflicting
    ids and labels in that batch, and ``example`` shows one of them.
    """
    validation = validate_delivery(read_data_files(spark, source), keys_only=True)
    batch_keys = ["object_key", "batch_no"]
    first_rejected_batch = col("lost_from")
    conflict_keys = validation.lost_batches.add_to(
        validation.contested, batch_keys, "lost_from"
    ).select(*batch_keys, "claim", first_rejected_batch)
    conflict_keys = stage(
        conflict_keys.filter(
            first_rejected_batch.isNull() | (first_rejected_batch == col("batch_no"))
        ),
        "claims",
    )

    accepted_keys = conflict_keys.filter(first_rejected_batch.isNull()).select(
        "claim", col("object_key").alias("blocking_file")
    )
    conflicts = join_skewed(
        conflict_keys.filter(first_rejected_batch.isNotNull()).distinct(),
        accepted_keys,
        ["claim"],
        spread_by=batch_keys,
    )
    return (
        conflicts.filter(col("blocking_file") < col("object_key"))
        .groupBy(*batch_keys, "blocking_file")
        .agg(count("*").alias("clashing_keys"), F.min("claim").alias("example"))
    )
