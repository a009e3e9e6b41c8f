"""Intermediate results of an import, for debugging where a file or record fails. No data is loaded.

Each job stops at one step of :mod:`hireloom.plans.imports` and uses the same operators.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, posexplode, size, when

from hireloom.functions.csv_text import unquote
from hireloom.functions.paths import is_csv
from hireloom.functions.values import null_if_marker
from hireloom.operators.batch_rule import validate_delivery
from hireloom.operators.record_rule import (
    REPEATED_ID,
    flag_duplicate_ids,
    find_duplicate_labels,
)
from hireloom.operators.records import (
    FILE_COLUMNS,
    LOAD_ORDER,
    NULL_ID,
    inspect_files,
    is_record,
    number_records,
    parse_records,
    stage_records,
    text_of,
    type_records,
)
from hireloom.operators.shaping import union_by_name
from hireloom.schema import HIRING_TABLES, LOOKUPS, merge_column_types
from hireloom.sources.delivery import (
    csv_only,
    list_objects,
    read_csv_files,
    read_data_files,
)


def object_stems(spark: SparkSession, source: str) -> DataFrame:
    """Return whether each object is a CSV file and, if so, its filename stem."""
    return list_objects(spark, source).select(
        "object_key", is_csv(col("object_key")).alias("is_csv"), "stem"
    )


def list_csv_files(spark: SparkSession, source: str) -> DataFrame:
    """Recursively list the CSV files of a delivery with their upload times and sizes."""
    return csv_only(list_objects(spark, source)).select(
        "object_key", "last_modified", "size_bytes"
    )


def route_csv_files(spark: SparkSession, source: str) -> DataFrame:
    """Return the target table of each CSV file, or null if its name matches no table."""
    return csv_only(list_objects(spark, source)).select("object_key", "table_name")


def file_readability(spark: SparkSession, source: str) -> DataFrame:
    """Return each CSV file's record count and read error, if any. An unreadable file does not affect the others."""
    return _summarise_files(read_csv_files(spark, source)).select(
        "object_key", "file_fault", "record_count"
    )


def records_per_table(spark: SparkSession, source: str) -> DataFrame:
    """Count the readable files and their total records per target table, across all directories."""
    readable_files = _summarise_files(read_data_files(spark, source)).filter(
        col("file_fault").isNull()
    )
    return readable_files.groupBy("table_name").agg(
        count("*").alias("file_count"), F.sum("record_count").alias("record_count")
    )


def _summarise_files(files: DataFrame) -> DataFrame:
    record_count = when(col("file_fault").isNull(), size("records")).otherwise(0)
    return (
        inspect_files(files)
        .groupBy(*FILE_COLUMNS)
        .agg(F.sum(record_count).alias("record_count"))
    )


def file_fields(spark: SparkSession, source: str) -> DataFrame:
    """Read each data file into its table's declared columns as strings. Columns of the other tables are null."""
    records = parse_records(read_data_files(spark, source)).filter(is_record())
    return records.select(
        *LOAD_ORDER, "table_name", *map(text_of, merge_column_types(HIRING_TABLES))
    )


def null_marker_usage(spark: SparkSession, source: str) -> DataFrame:
    """Count the fields that load as null, grouped by table, field position and null marker."""
    fields = number_records(read_data_files(spark, source)).select(
        "table_name", posexplode("fields")
    )
    unquoted_fields = fields.select(
        "table_name",
        (col("pos") + 1).alias("field_no"),
        unquote(col("col")).alias("marker"),
    )
    markers = unquoted_fields.filter(null_if_marker(col("marker")).isNull())
    return markers.groupBy("table_name", "field_no", "marker").agg(
        count("*").alias("field_count")
    )


def typed_records(spark: SparkSession, source: str) -> DataFrame:
    """Return every record cast to its declared types, with its validation error, if any."""
    records = type_records(parse_records(read_data_files(spark, source))).filter(
        is_record()
    )
    return records.select(
        *LOAD_ORDER, "table_name", *merge_column_types(HIRING_TABLES), "fault"
    )


def primary_key_violations(spark: SparkSession, source: str) -> DataFrame:
    """List the records whose id is null or duplicates that of an earlier well-typed record in the same table."""
    records = stage_records(read_data_files(spark, source), keys_only=True)
    violations = union_by_name(
        [
            records.filter(col("fault") == NULL_ID),
            flag_duplicate_ids(records).filter(REPEATED_ID),
        ]
    )
    violation = coalesce("fault", lit(REPEATED_ID)).alias("violation")
    return violations.select(*LOAD_ORDER, "table_name", "id", violation)


def unique_label_violations(spark: SparkSession, source: str) -> DataFrame:
    """List the well-typed lookup records whose non-null label duplicates an earlier one in the same table."""
    records = stage_records(
        read_data_files(spark, source, LOOKUPS), LOOKUPS, keys_only=True
    )
    return find_duplicate_labels(records).select(
        *LOAD_ORDER, "table_name", "id", col("unique_label").alias("label")
    )


def batch_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Return the record count of each batch in each readable file, and whether an import would accept the batch."""
    records = validate_delivery(
        read_data_files(spark, source), keys_only=True
    ).judged_records()
    return records.groupBy("object_key", "batch_no", "kept").agg(
        count("*").alias("record_count")
    )


def preview_load_report(spark: SparkSession, source: str) -> DataFrame:
    """Return the load report from a dry-run import of the delivery."""
    return validate_delivery(read_csv_files(spark, source), keys_only=True).report()
