"""Import jobs that load a delivery of CSV files into stored tables.

``source`` is a delivery as described in :func:`hireloom.sources.delivery.read_objects`. All input is listed, parsed
and validated before the target is modified, so an unreadable source leaves the existing tables unchanged.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from hireloom.functions.dates import timestamp_ntz_literal
from hireloom.operators.batch_rule import FILE_STATUSES, Load, validate_delivery
from hireloom.operators.keys import (
    find_duplicate_candidates,
    flag_duplicate_candidates,
    split_records_to_validate,
)
from hireloom.operators.record_rule import (
    LOADED,
    LINEAGE_COLUMNS,
    find_rejected_records,
    add_verdict,
)
from hireloom.operators.records import (
    count_per_file,
    is_well_typed,
    parse_records,
    split_by_table,
    text_of,
    type_records,
    unique_label,
)
from hireloom.operators.shaping import union_by_name
from hireloom.operators.sparse_join import SparseSide
from hireloom.plans.reports import (
    ROW_POSITION,
    departments_above_mean,
    hires_by_quarter,
)
from hireloom.schema import (
    BATCH_SIZE,
    HIRES,
    HIRING_TABLES,
    JOBS,
    REPORT_YEAR,
    TableSpec,
    merge_column_types,
)
from hireloom.scratch import (
    cached_on_disk,
    output_path,
    scratch_scope,
    stage,
    stage_with_metric,
)
from hireloom.sinks.database import declare_keys, replace_database_tables
from hireloom.sinks.warehouse import Append, Replace, Warehouse, open_target_warehouse
from hireloom.sources.database import Database, create_embedded_database
from hireloom.sources.delivery import (
    data_files_only,
    list_objects,
    read_csv_files,
    read_data_files,
    read_objects,
)

LOAD_REPORT = "load_report"
BATCH_LOG = "batch_log"
DATABASE_REPORT = "database_report"
QUARANTINE = "quarantine"
UNREADABLE_FILES = "unreadable_files"
APPLIED_MESSAGES = "applied_messages"

BACKFILL_UNTIL = datetime(REPORT_YEAR + 1, 1, 1)

_RUN_COLUMN = "import_run"

_log = logging.getLogger(__name__)


def reload_tables(
    warehouse: Warehouse,
    source: str,
    specs: Sequence[TableSpec] = HIRING_TABLES,
    batch_size: int = BATCH_SIZE,
) -> None:
    """Overwrite every declared table and ``load_report`` from a delivery in a single commit."""
    with scratch_scope(warehouse.spark):
        load = validate_delivery(
            read_csv_files(warehouse.spark, source, specs), specs, batch_size=batch_size
        )
        commit_load(warehouse, load)


def reset_tables(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> None:
    """Overwrite the given tables and truncate the audit tables from earlier loads in the same commit."""
    audit_tables = warehouse.names & {
        LOAD_REPORT,
        QUARANTINE,
        UNREADABLE_FILES,
        APPLIED_MESSAGES,
    }
    replacements = {
        **{name: warehouse.read(name).limit(0) for name in audit_tables},
        **tables,
    }
    warehouse.commit(
        {name: Replace(df) for name, df in replacements.items()},
        {_RUN_COLUMN: int(LOAD_REPORT in tables)},
    )


def commit_load(
    warehouse: Warehouse,
    load: Load,
    added_by_run: int | None = None,
    **extra_tables: DataFrame,
) -> None:
    """Commit a load's rows, its report and any ``extra_tables``. Append if ``added_by_run`` is set, else overwrite."""
    observation = Observation()
    metrics = [
        count_if(col("status") == status).alias(f"{status}_files")
        for status in FILE_STATUSES
    ]
    metrics += [F.sum(name).alias(name) for name in ("rows_read", "rows_loaded")]
    report = (
        load.report()
        .withColumn("run_no", lit(added_by_run or 1))
        .observe(observation, *metrics)
    )
    tables = {**load.tables(), LOAD_REPORT: report, **extra_tables}
    if added_by_run:
        warehouse.commit(
            {name: Append(df) for name, df in tables.items()},
            {_RUN_COLUMN: added_by_run},
        )
    else:
        reset_tables(warehouse, tables)
    _log.info("import run %d: %s", added_by_run or 1, observation.get)


def import_csv_folder(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batch_size: int = BATCH_SIZE,
    specs: Sequence[TableSpec] = HIRING_TABLES,
) -> DataFrame:
    """Fully reload all tables from the CSV files of a delivery, and return the per-file load report.

    See :mod:`hireloom.operators.batch_rule` for the load rule. A file's ``status`` is ``loaded``, ``partial`` (some
    batches rejected), ``rejected`` (all rejected), ``unreadable`` or ``unknown_table``. Tables without files end up empty.
    """
    warehouse = open_target_warehouse(spark, target)
    reload_tables(warehouse, source, specs, batch_size)
    return warehouse.read(LOAD_REPORT).drop("run_no")


def dump_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the hiring tables into one DataFrame with the hire columns. Job titles go in the ``name`` column."""
    tagged_dfs = [df.withColumn("table_name", lit(name)) for name, df in tables.items()]
    return union_by_name(
        df.withColumnRenamed(JOBS.label, "name") for df in tagged_dfs
    ).select("table_name", *HIRES.columns)


def import_and_dump_tables(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the three tables from a delivery and return all of their rows."""
    warehouse = open_target_warehouse(spark, target)
    reload_tables(warehouse, source)
    return dump_tables({spec.name: warehouse.read(spec.name) for spec in HIRING_TABLES})


def files_to_quarter_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    output: str | None = None,
    year: int = REPORT_YEAR,
    strict: bool = False,
    hand_typed: bool = False,
) -> DataFrame:
    """Reload the tables from a delivery, then write ``hires_by_quarter`` from them as JSON records."""
    output_dir = output_path(spark, output, "hires_by_quarter")
    warehouse = open_target_warehouse(spark, target)
    reload_tables(warehouse, source)
    return hires_by_quarter(
        spark, warehouse.root, output_dir, year, strict, hand_typed
    ).drop(ROW_POSITION)


def files_to_departments_above_mean(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    output: str | None = None,
    year: int = REPORT_YEAR,
    strict: bool = False,
    hand_typed: bool = False,
) -> DataFrame:
    """Reload the tables from a delivery, then write ``departments_above_mean`` from them as JSON records."""
    output_dir = output_path(spark, output, "departments_above_mean")
    warehouse = open_target_warehouse(spark, target)
    reload_tables(warehouse, source)
    return departments_above_mean(
        spark, warehouse.root, output_dir, year, strict, hand_typed
    ).drop(ROW_POSITION)


def import_into_database(
    spark: SparkSession,
    source: str,
    database: Database | None = None,
    target: str | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Reload a relational database from a delivery, and log every inserted batch.

    Validation runs first, so rows from rejected batches never reach the database. The tables are dropped and recreated
    with their key constraints. The log is stored in ``target`` as ``batch_log``, and the per-file load report as
    ``database_report``. If ``database`` is omitted, a local session uses an embedded database.
    """
    database = database or create_embedded_database(spark)
    warehouse = open_target_warehouse(spark, target)
    with scratch_scope(spark):
        load = validate_delivery(read_csv_files(spark, source), batch_size=batch_size)
        accepted_records = load.kept_records()
        replace_database_tables(database, load.tables(), batch_size)
        declare_keys(spark, database, HIRING_TABLES)
        batches = accepted_records.groupBy("object_key", "batch_no", "table_name").agg(
            count("*").alias("rows_inserted"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
        warehouse.replace({BATCH_LOG: batches, DATABASE_REPORT: load.report()})
    return warehouse.read(BATCH_LOG)


def import_with_quarantine(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reload the tables, quarantining invalid records instead of rejecting their batches; return each record's verdict.

    The ``quarantine`` table stores rejected records with their lineage, raw field values and verdict.
    ``unreadable_files`` lists the files that could not be read, and ``load_report`` lists all data files so that
    :func:`import_new_files` can continue incrementally.
    """
    raw_columns = [text_of(column) for column in merge_column_types(HIRING_TABLES)]
    # Raw text is redundant for well-typed records, so stage it only for the others.
    raw_if_invalid = {name: when(~is_well_typed(), col(name)) for name in raw_columns}
    typed_records = type_records(parse_records(read_data_files(spark, source)))
    records = stage(
        typed_records.withColumns({"unique_label": unique_label(), **raw_if_invalid}),
        "records",
    )

    fields = [
        coalesce(text_of(name), col(name).cast("string"))
        for name in merge_column_types(HIRING_TABLES)
    ]
    duplicate_candidates = find_duplicate_candidates(
        records.filter(is_well_typed()), ["table_name"]
    )
    to_validate, valid_records = split_records_to_validate(
        flag_duplicate_candidates(
            records, ["table_name"], suspects=duplicate_candidates
        )
    )
    with cached_on_disk(to_validate):
        rejected_records = find_rejected_records(
            to_validate, suspects=duplicate_candidates
        ).select(*LINEAGE_COLUMNS, *fields, "verdict")
        quarantine = stage(
            rejected_records.toDF(*LINEAGE_COLUMNS, *raw_columns, "verdict"), "refused"
        )
        if duplicate_candidates.are_few:
            validated_subset = stage(add_verdict(to_validate, quarantine), "settled")
            records_with_verdict = union_by_name(
                [validated_subset, valid_records.withColumn("verdict", lit(LOADED))]
            )
        else:
            # Recomputing valid_records could shuffle all of them once per table.
            records_with_verdict = add_verdict(records, quarantine)

        tables = split_by_table(records_with_verdict.filter(col("verdict") == LOADED))
        file_errors = to_validate.select(
            "object_key", "table_name", col("file_fault").alias("reason")
        )
        reports = {
            QUARANTINE: quarantine,
            UNREADABLE_FILES: file_errors.dropna().distinct(),
            LOAD_REPORT: _build_quarantine_load_report(to_validate, quarantine),
        }
        reset_tables(open_target_warehouse(spark, target), tables | reports)
    return records_with_verdict.select(*LINEAGE_COLUMNS, "id", "verdict")


def _build_quarantine_load_report(
    records: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Build the ``load_report`` for a quarantine import, which does not use batches."""
    files = count_per_file(records).join(
        quarantine.groupBy("object_key").count(), "object_key", "left"
    )
    rejected_count = col("count")
    rows_loaded = col("record_count") - zeroifnull(rejected_count)
    status = (
        when(col("file_fault").isNotNull(), "unreadable")
        .when(rejected_count.isNull(), "loaded")
        .when(rows_loaded > 0, "partial")
        .otherwise("rejected")
    )
    return files.select(
        "object_key",
        "table_name",
        status.alias("status"),
        col("record_count").alias("rows_read"),
        rows_loaded.alias("rows_loaded"),
        lit(None).cast("bigint").alias("batches_loaded"),
        coalesce(
            "file_fault", concat(rejected_count.cast("string"), lit(" in quarantine"))
        ).alias("error"),
        lit(1).alias("run_no"),
    )


def append_new_files(
    warehouse: Warehouse, source: str, uploaded_before: datetime | None = None
) -> None:
    """Run one incremental load, appending the data files not yet listed in ``load_report``.

    New records are checked against the stored keys. Rows and report entries are committed atomically, so an
    interrupted run leaves no partial writes. A run that finds no new files is a no-op.
    """
    spark = warehouse.spark
    run_no = warehouse.progress.get(_RUN_COLUMN, 0) + 1
    pending_files = data_files_only(list_objects(spark, source))
    if uploaded_before is not None:
        pending_files = pending_files.filter(
            col("last_modified") < timestamp_ntz_literal(uploaded_before)
        )
    if LOAD_REPORT in warehouse.names:
        pending_files = pending_files.join(
            warehouse.read(LOAD_REPORT), "object_key", "left_anti"
        )
    file_stats = struct(F.min("last_modified").cast("string"), count("*"))
    pending_files, (min_modified, file_count) = stage_with_metric(
        pending_files.select("object_key", "last_modified"), "new_files", file_stats
    )
    new_files = SparseSide(pending_files.withColumn("is_new", lit(True)), file_count)
    if min_modified is None and run_no > 1:
        return

    def filter_new_files(objects: DataFrame) -> DataFrame:
        # The timestamp predicate is pushed down to the scan, which skips older data in a packed delivery.
        recent_objects = objects.filter(
            col("last_modified") >= lit(min_modified).cast("timestamp_ntz")
        )
        return (
            new_files.add_to(recent_objects, ["object_key"], "is_new")
            .filter("is_new")
            .drop("is_new")
        )

    stored = {
        spec.name: warehouse.read(spec.name)
        for spec in HIRING_TABLES
        if spec.name in warehouse.names
    }
    with scratch_scope(spark):
        load = validate_delivery(
            read_objects(spark, source, select=filter_new_files), stored=stored
        )
        commit_load(warehouse, load, added_by_run=run_no)


def import_new_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    backfill_until: datetime | None = BACKFILL_UNTIL,
) -> DataFrame:
    """Load the files that arrived since the last import, and list which run processed each data file.

    A target with no previous import first gets a separate backfill run for files uploaded before ``backfill_until``, so
    that a closed year's records win key conflicts with later uploads. Failed files count as processed and are not retried.
    """
    warehouse = open_target_warehouse(spark, target)
    if backfill_until is not None and not warehouse.progress.get(_RUN_COLUMN):
        append_new_files(warehouse, source, backfill_until)
    append_new_files(warehouse, source)
    data_files = warehouse.read(LOAD_REPORT).filter(col("table_name").isNotNull())
    return data_files.select("object_key", "run_no", "table_name", "rows_loaded")
