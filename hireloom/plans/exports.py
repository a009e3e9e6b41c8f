"""Exports of the stored tables: JSON records, CSV backups, a typed fact table and a roster."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_extract,
    when,
)

from hireloom.locations import join_path, require_path_absent
from hireloom.operators.hires import (
    count_by_quarter,
    filter_dated_hires,
    drop_reason,
    flag_known_references,
    filter_known_references,
    add_hire_time,
    join_labels,
)
from hireloom.operators.ordering import with_group_position, with_position
from hireloom.operators.records import is_record, parse_records, type_records
from hireloom.operators.shaping import union_by_name
from hireloom.plans.reports import sort_by_labels, publish_report
from hireloom.schema import HIRES, HIRING_TABLES, REPORT_YEAR
from hireloom.scratch import output_path, scratch_path
from hireloom.session import run_concurrently
from hireloom.sinks.csv_files import RECORDS_PER_FILE, write_data_files
from hireloom.sinks.json_records import write_json_records
from hireloom.sinks.warehouse import Replace, open_target_warehouse
from hireloom.sources.delivery import read_data_files
from hireloom.sources.tables import StoredTables

HIRE_FACTS = "hire_facts"
EXCLUDED_HIRES = "hires_set_aside"

_TABLE_NAMES = tuple(spec.name for spec in HIRING_TABLES)
_LEADING_ID_PATTERN = r'^\{"id":(-?\d+)'


def export_table_json(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    names: Sequence[str] = _TABLE_NAMES,
) -> DataFrame:
    """Export each named table as JSON Lines to a new directory under ``output``, and return the exported lines.

    Names are case-sensitive. If any is unknown, the job raises ``TableNotFoundError`` and writes nothing.
    """
    stored = StoredTables(spark, tables)
    tables_by_name = {
        name: stored.read(name)
        for name in ([names] if isinstance(names, str) else names)
    }
    base_dir = output or scratch_path(spark, "json")
    output_dirs = {
        name: require_path_absent(spark, join_path(base_dir, name))
        for name in tables_by_name
    }
    run_concurrently(
        spark,
        [
            partial(write_json_records, tables_by_name[name], path)
            for name, path in output_dirs.items()
        ],
    )
    return union_by_name(
        spark.read.text(path).select(
            lit(name).alias("table_name"),
            regexp_extract("value", _LEADING_ID_PATTERN, 1)
            .try_cast("bigint")
            .alias("id"),
            col("value").alias("json_record"),
        )
        for name, path in output_dirs.items()
    )


def restore_backup(spark: SparkSession, backup: str) -> DataFrame:
    """Read all data files in a backup as typed rows, with job titles in the ``name`` column.

    Keys are not revalidated. A corrupt file or record fails the job, since a restore must not silently drop rows.
    """
    records = type_records(parse_records(read_data_files(spark, backup)))
    error_reason = coalesce("file_fault", "fault")
    raise_error_expr = raise_error(
        concat(lit("damaged backup file "), "object_key", lit(": "), error_reason)
    )
    valid_records = records.filter(
        when(error_reason.isNull(), is_record()).otherwise(raise_error_expr)
    )
    return valid_records.withColumn("name", coalesce("name", "title")).select(
        "table_name", *HIRES.columns
    )


def backup_and_restore_csv(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    records_per_file: int = RECORDS_PER_FILE,
) -> DataFrame:
    """Back up the three tables as importable CSV files, and return the rows restored from those files.

    All values round-trip unchanged, except strings equal to a null marker, which are read back as null.
    """
    backup_dir = output_path(spark, output, "backup")
    stored = StoredTables(spark, tables)
    write_data_files(
        spark,
        {name: stored.read(name) for name in _TABLE_NAMES},
        backup_dir,
        records_per_file,
    )
    return restore_backup(spark, backup_dir)


def publish_hire_facts(
    spark: SparkSession, tables: str, target: str | None = None
) -> DataFrame:
    """Publish the hires with typed dates and lookup labels as ``hire_facts``, partitioned by year.

    Reports on that table scan a single partition and need no parsing or joins. Hires missing a hire time, a known
    department or a known job go to ``hires_set_aside`` with the reason. A rerun replaces both tables atomically.
    """
    stored = StoredTables(spark, tables)
    columns = [
        "id",
        "name",
        "hire_time",
        "hire_year",
        "hire_quarter",
        "department_id",
        "department",
        "job_id",
        "job",
    ]
    facts = join_labels(
        filter_dated_hires(stored.hires), stored.departments, stored.jobs
    ).select(*columns)
    flagged_hires = flag_known_references(
        add_hire_time(stored.hires),
        department_id=stored.departments,
        job_id=stored.jobs,
    )
    reason = drop_reason(col("datetime").isNotNull(), col("hire_time").isNotNull())
    excluded_hires = flagged_hires.filter(reason.isNotNull()).select(
        *HIRES.columns, reason.alias("reason")
    )

    warehouse = open_target_warehouse(spark, target)
    warehouse.commit(
        {
            HIRE_FACTS: Replace(facts, partition_by=["hire_year"]),
            EXCLUDED_HIRES: Replace(excluded_hires),
        }
    )
    return warehouse.read(HIRE_FACTS).select(*columns)


def export_quarter_report_from_facts(
    spark: SparkSession, tables: str, output: str | None = None, year: int = REPORT_YEAR
) -> DataFrame:
    """Write the ``hires_by_quarter`` report from the published ``hire_facts``, scanning only the year's partition."""
    output_dir = output_path(spark, output, "hires_by_quarter")
    facts = (
        StoredTables(spark, tables).read(HIRE_FACTS).filter(col("hire_year") == year)
    )
    return publish_report(
        sort_by_labels(count_by_quarter(facts, "department", "job")), output_dir
    )


def export_seniority_roster(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write hires with a hire time and a known department as JSON records, earliest hire first.

    Each hire is ranked company-wide and within its department. Ties on hire time are broken by ascending id.
    """
    output_dir = output_path(spark, output, "roster")
    stored = StoredTables(spark, tables)
    hires = filter_known_references(
        filter_dated_hires(stored.hires), department_id=stored.departments
    ).select("id", "department_id", "hire_time")
    company_ranked = with_position(hires, ["hire_time", "id"], "company_position")
    roster = with_group_position(
        company_ranked, "company_position", "department_id", "department_position"
    )
    return write_json_records(roster, output_dir)
