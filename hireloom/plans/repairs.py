"""Recovery of data dropped during import: valid records from partially loaded files, and files that fail entirely."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    sort_array,
    struct,
    when,
)

from hireloom.functions.encodings import UTF_8
from hireloom.functions.values import differing_fields
from hireloom.operators.batch_rule import validate_delivery
from hireloom.operators.hires import add_lenient_hire_time
from hireloom.operators.record_rule import LOADED, find_rejected_records, add_verdict
from hireloom.operators.records import (
    LOAD_ORDER,
    bind_fields,
    value_by_table,
    is_record,
    is_well_typed,
    parse_records,
    text_of,
    type_records,
    unique_label,
)
from hireloom.operators.salvage import failed_files, recover_records
from hireloom.operators.shaping import union_by_name
from hireloom.operators.skew import get_first_per_key, get_last_per_key
from hireloom.schema import HIRES, HIRING_TABLES, UPLOADS_TABLE
from hireloom.scratch import output_path, stage
from hireloom.sinks.csv_files import format_csv_record, rewrite_files, write_data_files
from hireloom.sinks.warehouse import open_target_warehouse
from hireloom.sources.delivery import (
    PART_BYTES,
    data_files_only,
    read_data_files,
    read_line_blocks,
    read_objects,
)

REPAIR_LOG = "repair_log"
UPLOAD_QUARANTINE = "upload_quarantine"


def recover_lost_hire_records(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Recover valid hires that an import drops only because of another record, and write them as new data files.

    Ids loaded from another file are excluded. Only the first well-typed record per id is kept, so the output files
    load in full, even on top of the data already loaded from the delivery.
    """
    output_dir = output_path(spark, output, "lost_hires")
    records = validate_delivery(
        read_data_files(spark, source, [HIRES]), [HIRES]
    ).judged_records()
    dropped = records.filter(~col("kept") & is_well_typed()).select(
        "id", *LOAD_ORDER, *HIRES.value_columns
    )
    deduplicated = get_first_per_key(dropped, ["id"], LOAD_ORDER)
    recovered = stage(
        deduplicated.join(records.filter("kept").select("id"), "id", "left_anti"),
        "lost",
    )
    write_data_files(spark, {HIRES.name: recovered.select(*HIRES.columns)}, output_dir)
    return recovered


def lost_corrections(spark: SparkSession, source: str) -> DataFrame:
    """Find hires that load with stale values because a later correction is rejected as a duplicate.

    Each row includes the location of the hire's most recently uploaded well-typed record and the changed columns.
    """
    load_result = validate_delivery(read_data_files(spark, source, [HIRES]), [HIRES])
    dropped = load_result.judged_records().filter(~col("kept") & is_well_typed())
    latest = stage(
        get_last_per_key(dropped, ["id"], ["last_modified", *LOAD_ORDER]), "latest"
    )
    values = struct(*HIRES.value_columns)
    loaded = load_result.kept_records().select(
        "id", "object_key", "last_modified", values
    )
    joined = latest.join(
        loaded.toDF("id", "loaded_from", "loaded_upload", "loaded"), "id"
    )
    outdated = joined.filter(
        (col("last_modified") > col("loaded_upload")) & (values != col("loaded"))
    )
    changed_columns = differing_fields(
        col("loaded"), values, HIRES.value_columns
    ).alias("changed_columns")
    return outdated.select("id", "loaded_from", *LOAD_ORDER, changed_columns)


def repair_failed_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    target: str | None = None,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Repair files that fail to load entirely, and return a summary of the repairs per file.

    A file qualifies if it is unreadable or does not appear to start with data. It is converted to comma-delimited
    UTF-8, line by line if encodings are mixed. Names split by an unquoted comma are rejoined, and extra trailing
    fields are dropped. Header lines, truncated records and records that would still abort the load are rejected; the
    last record counts as truncated if it has too few fields and no line terminator. No values are imputed: the
    ``repair_log`` table in ``target`` stores the raw text of every repaired or rejected record. Files keep their object
    keys under ``output``. Files larger than ``part_bytes`` are split across tasks, with the same result.
    """
    output_dir = output_path(spark, output, "repaired")
    typed = type_records(
        bind_fields(
            recover_records(read_line_blocks(spark, source, failed_files, part_bytes))
        )
    )
    csv_line = value_by_table(
        HIRING_TABLES,
        lambda spec: format_csv_record([col(name) for name in spec.columns]),
    ).alias("line")
    file_columns = ["object_key", "table_name", "failure", "encoding", "delimiter"]
    record_columns = [
        "record_no",
        "record",
        "defect",
        "fault",
        "id",
        unique_label().alias("unique_label"),
        csv_line,
    ]
    recovered = stage(typed.select(*file_columns, *record_columns), "salvaged")
    validated = add_verdict(
        recovered, find_rejected_records(recovered, within="object_key")
    )
    records = stage(
        union_by_name([validated, recovered.filter(~is_record())]), "judged"
    )
    defect = col("defect")
    is_accepted = col("verdict") == LOADED

    rewrite_files(records.filter(is_accepted), col("line"), output_dir)
    affected = records.filter(defect.isNotNull() | ~is_accepted)
    repair_log = affected.select(
        *LOAD_ORDER,
        coalesce(defect, "verdict").alias("problem"),
        is_accepted.alias("kept"),
        "record"
    )
    open_target_warehouse(spark, target).replace({REPAIR_LOG: repair_log})

    format_repairs = [
        when(col("encoding") != UTF_8, "encoding"),
        when(col("delimiter") != ",", "delimiter"),
    ]
    return records.groupBy(*file_columns).agg(
        concat_ws(",", *format_repairs, sort_array(collect_set(defect))).alias(
            "repairs"
        ),
        count_if(is_accepted).alias("records_rescued"),
        count_if(~is_accepted).alias("records_set_aside"),
    )


def standardize_upload_dates(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Rewrite manually created hire files with ISO dates so reports count their hires; return each record's outcome.

    The input is a directory of files, or files packed as ``hand_uploads.parquet``. Records whose date is
    ``standardized`` or ``missing`` are written to their file's object key under ``output``. Those that are ``bad``
    (not well-typed) or have an ``unreadable`` date go to the ``upload_quarantine`` table in ``target``, with their
    source location and raw field values.
    """
    output_dir = output_path(spark, output, "standardized")
    outcome = col("outcome")
    files = read_objects(
        spark, source, [HIRES], data_files_only, packed_as=UPLOADS_TABLE
    )
    parsed = add_lenient_hire_time(
        type_records(parse_records(files, [HIRES]), [HIRES]).filter(is_record())
    )
    outcome_expr = (
        when(~is_well_typed(), "bad")
        .when(col("datetime").isNull(), "missing")
        .when(col("hire_time").isNotNull(), "standardized")
        .otherwise("unreadable")
    )
    hire_time = when(outcome == "standardized", col("hire_time"))
    is_valid = outcome.isin("standardized", "missing")
    csv_line = format_csv_record(
        [hire_time if name == "datetime" else col(name) for name in HIRES.columns]
    )
    raw_fields = [
        when(~is_valid, col(raw_column)).alias(raw_column)
        for raw_column in map(text_of, HIRES.columns)
    ]
    classified = parsed.withColumn("outcome", outcome_expr).select(
        *LOAD_ORDER,
        outcome,
        hire_time.alias("hire_time"),
        when(is_valid, csv_line).alias("line"),
        *raw_fields
    )
    records = stage(classified, "uploads")
    rewrite_files(records.filter(is_valid), col("line"), output_dir)
    open_target_warehouse(spark, target).replace(
        {UPLOAD_QUARANTINE: records.filter(~is_valid).drop("hire_time", "line")}
    )
    return records.select(*LOAD_ORDER, outcome, "hire_time")
