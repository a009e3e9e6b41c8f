"""Parse raw CSV bytes into numbered, typed records. Parsing uses only narrow transformations, so there is no shuffle."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    get,
    is_valid_utf8,
    lit,
    posexplode_outer,
    size,
    when,
)

from hireloom.functions.csv_text import (
    ends_with_malformed_record,
    quotes_are_closed,
    split_fields,
    split_until_malformed,
    unquote,
    strip_byte_order_mark,
)
from hireloom.functions.paths import csv_stem
from hireloom.functions.values import null_if_marker, to_integer
from hireloom.operators.shaping import add_columns_without_pushdown
from hireloom.schema import (
    BATCH_SIZE,
    BIGINT,
    HIRING_TABLES,
    TableSpec,
    merge_column_types,
)
from hireloom.scratch import stage

LOAD_ORDER = ("object_key", "record_no")
FILE_COLUMNS = ("object_key", "last_modified", "table_name", "file_fault")

# File-level errors, in order of precedence. A file with any of these yields no records.
UNKNOWN_TABLE = "unknown_table"
CANNOT_OPEN = "cannot_open"
RECORD_TOO_LONG = "record_too_long"
INVALID_UTF8 = "invalid_utf8"
UNCLOSED_QUOTE = "unclosed_quote"
TOO_MANY_FIELDS = "too_many_fields"
FILE_FAULTS = (
    UNKNOWN_TABLE,
    CANNOT_OPEN,
    RECORD_TOO_LONG,
    INVALID_UTF8,
    UNCLOSED_QUOTE,
    TOO_MANY_FIELDS,
)

# Record-level validation errors.
MALFORMED = "malformed"
NULL_ID = "null_id"


def value_by_table(
    specs: Sequence[TableSpec], value_fn: Callable[[TableSpec], Column | int | None]
) -> Column:
    """Return ``value_fn(spec)`` for the spec matching each row's ``table_name``, or null if there is no value."""
    table_name = col("table_name")
    case_expr = lit(None)
    for spec in specs:
        if (value := value_fn(spec)) is not None:
            case_expr = when(table_name == spec.name, value).otherwise(case_expr)
    return case_expr


def table_column_count(specs: Sequence[TableSpec] = HIRING_TABLES) -> Column:
    """Return the number of columns in each row's target table."""
    return value_by_table(specs, lambda spec: len(spec.columns))


def text_of(column: str) -> str:
    """Return the name of the raw text column that accompanies a typed column."""
    return f"{column}_text"


def route_objects(
    objects: DataFrame, specs: Sequence[TableSpec] = HIRING_TABLES
) -> DataFrame:
    """Add each object's file ``stem`` and the matching ``table_name``, if any. The folder path is ignored."""
    with_stem = objects.withColumn("stem", csv_stem(col("object_key")))
    return with_stem.withColumn(
        "table_name", when(col("stem").isin([spec.name for spec in specs]), col("stem"))
    )


def mark_whole_files(files: DataFrame) -> DataFrame:
    """Mark rows as whole, unvalidated files, as opposed to file parts from :mod:`hireloom.sources.large_files`."""
    zero = lit(0).cast("bigint")
    no_fault = lit(None).cast("string")
    return files.withColumns(
        {"records_before": zero, "checked": lit(False), "file_fault": no_fault}
    )


def file_text() -> Column:
    """Cast a file's ``content`` to a string without validating it as UTF-8."""
    return col("content").cast("string")


def inspect_files(
    files: DataFrame, specs: Sequence[TableSpec] = HIRING_TABLES
) -> DataFrame:
    """Split each routed file into ``records`` and set ``file_fault`` for invalid files not already ``checked``.

    ``records`` is incomplete for files that fail validation.
    """
    text = file_text()
    num_columns = table_column_count(specs)
    with_records = files.withColumn(
        "records",
        when(num_columns.isNotNull(), split_until_malformed(text, num_columns)),
    )
    fault = (
        when(col("checked") | col("file_fault").isNotNull(), col("file_fault"))
        .when(col("table_name").isNull(), UNKNOWN_TABLE)
        .when(text.isNull(), CANNOT_OPEN)
        .when(~is_valid_utf8(text), INVALID_UTF8)
        .when(~ends_with_malformed_record(col("records")), None)
        .when(quotes_are_closed(strip_byte_order_mark(text)), TOO_MANY_FIELDS)
        .otherwise(UNCLOSED_QUOTE)
    )
    return add_columns_without_pushdown(with_records, {"file_fault": fault})


def number_records(
    files: DataFrame,
    specs: Sequence[TableSpec] = HIRING_TABLES,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Explode routed files into one row per record, with its ``record_no``, ``batch_no`` and raw ``fields``.

    A file that is empty or has a ``file_fault`` yields a placeholder row with a null ``record_no``, so a single pass
    over the delivery covers every file. The ``last_in_part`` rows are enough to list the files and their record counts.
    """
    records = when(col("file_fault").isNull(), col("records"))
    index = col("index")
    record_offset = col("records_before") + index
    return (
        inspect_files(files, specs)
        .withColumn("last_index", size("records") - 1)
        .select("*", posexplode_outer(records).alias("index", "record"))
        .filter(index.isNotNull() | (col("records_before") == 0))
        .select(
            *FILE_COLUMNS,
            (record_offset + 1).alias("record_no"),
            (floor(record_offset / batch_size) + 1).alias("batch_no"),
            (index.isNull() | (index == col("last_index"))).alias("last_in_part"),
            split_fields(col("record")).alias("fields"),
        )
    )


def count_per_file(records: DataFrame, **conditions: Column) -> DataFrame:
    """Aggregate numbered records into one row per file, with its ``FILE_COLUMNS`` and ``record_count``.

    Each named condition adds a column holding the file's first matching ``record_no``, or null if none match.
    """
    record_count = coalesce(F.max("record_no"), lit(0))
    first_matches = [
        F.min(when(condition, col("record_no"))).alias(name)
        for name, condition in conditions.items()
    ]
    row_filter = reduce(or_, conditions.values(), col("last_in_part"))
    return (
        records.filter(row_filter)
        .groupBy(*FILE_COLUMNS)
        .agg(record_count.alias("record_count"), *first_matches)
    )


def bind_fields(
    records: DataFrame, specs: Sequence[TableSpec] = HIRING_TABLES
) -> DataFrame:
    """Map the ``fields`` array by position to text columns named by :func:`text_of`.

    Values are unquoted. Null markers, missing fields and columns outside the record's table schema become null.
    """
    passthrough_cols = [name for name in records.columns if name != "fields"]
    field_cols = [
        f"_field_{position}"
        for position in range(max(len(spec.columns) for spec in specs))
    ]

    def get_field_text(column: str) -> Column:
        matching_specs = [spec for spec in specs if column in spec.columns]
        return value_by_table(
            matching_specs, lambda spec: col(field_cols[spec.columns.index(column)])
        )

    return (
        records.withColumns(
            {
                name: unquote(get("fields", position))
                for position, name in enumerate(field_cols)
            }
        )
        .withColumns({name: null_if_marker(col(name)) for name in field_cols})
        .select(
            *passthrough_cols,
            *(
                get_field_text(column).alias(text_of(column))
                for column in merge_column_types(specs)
            ),
        )
    )


def parse_records(
    files: DataFrame,
    specs: Sequence[TableSpec] = HIRING_TABLES,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Parse routed files into numbered records with one text column per field."""
    return bind_fields(number_records(files, specs, batch_size), specs)


def type_records(
    records: DataFrame, specs: Sequence[TableSpec] = HIRING_TABLES
) -> DataFrame:
    """Add the typed columns and a ``fault`` column, which is null for well-typed records."""
    text_cols = {name: col(text_of(name)) for name in merge_column_types(specs)}
    int_cols = {
        name: to_integer(text_cols[name])
        for name, dtype in merge_column_types(specs).items()
        if dtype == BIGINT
    }
    any_malformed = reduce(or_, map(is_malformed, int_cols))
    fault = when(any_malformed, MALFORMED).when(
        is_record() & col("id").isNull(), NULL_ID
    )
    return add_columns_without_pushdown(
        records.withColumns(text_cols | int_cols), {"fault": fault}
    )


def stage_records(
    files: DataFrame,
    specs: Sequence[TableSpec] = HIRING_TABLES,
    batch_size: int = BATCH_SIZE,
    keys_only: bool = False,
) -> DataFrame:
    """Parse routed files once and stage the typed records for jobs that scan them repeatedly.

    Each record also gets a ``unique_label``. With ``keys_only``, that and ``id`` are the only data columns staged.
    """
    typed_records = type_records(parse_records(files, specs, batch_size), specs)
    data_cols = ["id"] if keys_only else merge_column_types(specs)
    output_cols = [
        *FILE_COLUMNS,
        "batch_no",
        "record_no",
        "last_in_part",
        "fault",
        *data_cols,
    ]
    return stage(
        typed_records.select(*output_cols, unique_label(specs).alias("unique_label")),
        "records",
    )


def is_malformed(column: str) -> Column:
    """Check whether a field has non-null text that failed to parse as its column's type."""
    return col(text_of(column)).isNotNull() & col(column).isNull()


def is_record() -> Column:
    """Check whether a row is a record rather than the placeholder for a file with no records."""
    return col("record_no").isNotNull()


def is_well_typed() -> Column:
    """Check whether a row is a record with a non-null id and no malformed integers."""
    return is_record() & col("fault").isNull()


def unique_label(specs: Sequence[TableSpec] = HIRING_TABLES) -> Column:
    """Return the record's value for its table's unique label column, or null if the table has none."""
    return value_by_table(
        specs, lambda spec: col(spec.label) if spec.label else None
    ).cast("string")


def split_by_table(
    records: DataFrame, specs: Sequence[TableSpec] = HIRING_TABLES
) -> dict[str, DataFrame]:
    """Split typed records into one DataFrame per table. Tables with no records map to an empty DataFrame."""
    return {
        spec.name: records.filter(col("table_name") == spec.name).select(*spec.columns)
        for spec in specs
    }
