"""Data quality audits that report the problems an import would encounter, without importing the delivery."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    datediff,
    inline,
    left,
    length,
    levenshtein,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    substring_index,
    when,
)

from hireloom.functions.csv_text import split_fields, split_records
from hireloom.functions.dates import quarter_end
from hireloom.functions.paths import CSV_SUFFIX, file_name
from hireloom.functions.values import differing_fields, looks_like_integer, to_integer
from hireloom.operators.batch_rule import FILE_STATUSES, validate_delivery
from hireloom.operators.hires import filter_dated_hires
from hireloom.operators.ordering import with_position
from hireloom.operators.records import (
    LOAD_ORDER,
    NULL_ID,
    TOO_MANY_FIELDS,
    value_by_table,
    file_text,
    inspect_files,
    is_malformed,
    is_record,
    parse_records,
    table_column_count,
    text_of,
    type_records,
)
from hireloom.operators.shaping import union_by_name
from hireloom.operators.skew import GROUP_SIZE, add_group_summary
from hireloom.operators.tally import count_row_occurrences
from hireloom.schema import HIRES, HIRING_TABLES, TableSpec
from hireloom.scratch import stage
from hireloom.sinks.warehouse import open_target_warehouse
from hireloom.sources.delivery import (
    data_files_only,
    list_objects,
    read_csv_files,
    read_data_files,
    read_objects,
)
from hireloom.sources.tables import StoredTables

RAW_RECORDS = "raw_records"


def bucket_manifest(spark: SparkSession, source: str) -> DataFrame:
    """List every object with its import handling, its position in the load order and the file it duplicates, if any.

    A file is a duplicate if an earlier, non-empty file for the same table has identical content according to SHA-256.
    Large files are hashed in parts, so only one short digest per part is aggregated.
    """
    is_data_file = col("table_name").isNotNull()
    size = col("size_bytes")
    handling = (
        when(is_data_file, "load")
        .when(col("stem").isNotNull(), "unknown_table")
        .otherwise("ignored")
    )
    part_digest = when(
        is_data_file & (size > 0),
        concat(col("records_before").cast("string"), sha2("content", 256)),
    )
    digest = when(
        F.count("digest") > 0,
        sha2(array_join(sort_array(collect_list("digest")), ","), 256),
    )
    parts = read_objects(spark, source, balance=False).withColumns(
        {"handling": handling, "digest": part_digest}
    )
    parts_by_object = parts.groupBy(
        "object_key", "stem", "table_name", "handling", "size_bytes"
    )
    objects = stage(parts_by_object.agg(digest.alias("digest")), "objects")

    original = F.min("object_key").alias("original")
    files = add_group_summary(
        objects.filter(is_data_file),
        ["table_name", "digest"],
        original,
        spread_by=["object_key"],
        min_size=2,
        how="left",
    )
    copy_of = when(
        col("digest").isNotNull() & (col("original") != col("object_key")),
        col("original"),
    )
    ranked_files = with_position(files, ["object_key"], "load_position").withColumn(
        "copy_of", copy_of
    )
    return union_by_name([ranked_files, objects.filter(~is_data_file)]).drop(
        "digest", "original", GROUP_SIZE
    )


def misnamed_files(spark: SparkSession, source: str) -> DataFrame:
    """Find objects an import would skip whose name nearly matches a table name, and suggest a corrected key.

    Matching ignores case, extensions and non-letters, as in ``Jobs (2).CSV``, and allows a Levenshtein distance of 1.
    """

    def normalise(name: Column) -> Column:
        return regexp_replace(lower(substring_index(name, ".", 1)), "[^a-z]", "")

    key = col("object_key")
    distances = {
        spec.name: levenshtein(normalise(file_name(key)), normalise(lit(spec.name)))
        for spec in HIRING_TABLES
    }
    matched_table = coalesce(
        *(when(distance <= 1, name) for name, distance in distances.items())
    )
    folder = left(key, length(key) - length(file_name(key)))
    misnamed = list_objects(spark, source).filter(
        col("table_name").isNull() & matched_table.isNotNull()
    )
    return misnamed.select(
        "object_key",
        matched_table.alias("table_name"),
        concat(folder, matched_table, lit(CSV_SUFFIX)).alias("suggested_key"),
    )


def land_csv_records(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse all readable data files into ``raw_records``, unvalidated, with each record's source file and position."""
    records = parse_records(read_data_files(spark, source)).filter(is_record())
    raw_records = records.select(
        *LOAD_ORDER,
        "batch_no",
        "table_name",
        "id_text",
        coalesce("name_text", "title_text").alias("name_text"),
        "datetime_text",
        col("department_id_text").alias("department_text"),
        col("job_id_text").alias("job_text"),
    )
    warehouse = open_target_warehouse(spark, target)
    warehouse.replace({RAW_RECORDS: raw_records})
    return warehouse.read(RAW_RECORDS)


def unreadable_files(spark: SparkSession, source: str) -> DataFrame:
    """List unparseable data files and the reason, plus the count and first position of records with too many fields."""
    files = inspect_files(
        read_objects(spark, source, select=data_files_only, balance=False)
    )
    records_to_check = when(
        col("file_fault") == TOO_MANY_FIELDS, split_records(file_text())
    )
    records = files.filter(col("file_fault").isNotNull()).select(
        "*", posexplode_outer(records_to_check)
    )

    has_extra_fields = F.size(split_fields(col("col"))) > table_column_count()
    file_stats = records.groupBy("object_key", "table_name", "file_fault").agg(
        F.sum(when(has_extra_fields, 1)).alias("wide_records"),
        F.min(when(has_extra_fields, col("records_before") + col("pos") + 1)).alias(
            "first_wide_record"
        ),
    )
    return file_stats.withColumnRenamed("file_fault", "reason")


def malformed_fields(spark: SparkSession, source: str) -> DataFrame:
    """List every null id and every integer field that is not a valid 64-bit integer, not just the first per file."""
    invalid_records = type_records(
        parse_records(read_data_files(spark, source))
    ).filter(col("fault").isNotNull())

    def validate_field(column: str) -> Column:
        text = col(text_of(column))
        error_type = when(looks_like_integer(text), "out_of_range").otherwise(
            "not_integer"
        )
        problem = when(is_malformed(column), error_type).when(
            text.isNull() & lit(column == "id"), NULL_ID
        )
        return struct(
            lit(column).alias("column_name"),
            problem.alias("problem"),
            text.alias("raw_text"),
        )

    validation_results = inline(array(*map(validate_field, HIRES.integer_columns)))
    return invalid_records.select(*LOAD_ORDER, validation_results).filter(
        col("problem").isNotNull()
    )


def raw_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the raw text of each schema column: record, null, malformed and distinct counts, and maximum length."""
    columns = [(spec, name) for spec in HIRING_TABLES for name in spec.columns]

    def build_text_array(spec: TableSpec) -> Column:
        return array(*(col(text_of(column)) for column in spec.columns))

    records = parse_records(read_data_files(spark, source)).filter(is_record())
    first_column = value_by_table(
        HIRING_TABLES, lambda spec: columns.index((spec, spec.columns[0]))
    ).alias("first_column")
    fields = records.select(
        first_column,
        posexplode(value_by_table(HIRING_TABLES, build_text_array)).alias(
            "position", "text"
        ),
    )
    fields = fields.select(
        (col("first_column") + col("position")).alias("column_no"), "text"
    )
    (size_bytes,) = (
        data_files_only(list_objects(spark, source)).agg(F.sum("size_bytes")).first()
    )

    text, count = col("text"), col("count")
    int_col_indices = [
        index
        for index, (spec, name) in enumerate(columns)
        if name in spec.integer_columns
    ]
    malformed = (
        col("column_no").isin(int_col_indices)
        & text.isNotNull()
        & to_integer(text).isNull()
    )
    profile = (
        count_row_occurrences(fields, size_bytes or 0)
        .groupBy("column_no")
        .agg(
            F.sum(count).alias("record_count"),
            F.sum(when(text.isNull(), count)).alias("null_count"),
            F.sum(when(malformed, count)).alias("malformed_count"),
            F.count(text).alias("distinct_count"),
            F.max(length(text)).cast("bigint").alias("max_length"),
        )
    )
    schema_columns = spark.range(1, numPartitions=1).select(
        inline(
            array(
                *(
                    struct(*map(lit, (index, spec.name, name)))
                    for index, (spec, name) in enumerate(columns)
                )
            )
        ).alias("column_no", "table_name", "column_name")
    )
    count_cols = ["record_count", "null_count", "malformed_count", "distinct_count"]
    return (
        schema_columns.join(profile, "column_no", "left")
        .drop("column_no")
        .fillna(0, count_cols)
    )


def delivery_scorecard(spark: SparkSession, source: str, depth: int = 2) -> DataFrame:
    """Summarise a dry-run import by source folder, ``depth`` levels deep, to show which senders lose the most rows."""
    report = validate_delivery(read_csv_files(spark, source), keys_only=True).report()
    folder = regexp_extract("object_key", f"^(?:[^/]*/){{0,{depth}}}", 0).alias(
        "folder"
    )
    return report.groupBy(folder).agg(
        F.count("*").alias("file_count"),
        *(
            count_if(col("status") == status).alias(f"{status}_files")
            for status in FILE_STATUSES
        ),
        F.sum("rows_read").alias("rows_read"),
        F.sum(col("rows_read") - col("rows_loaded")).alias("rows_lost"),
    )


def quarter_completeness(spark: SparkSession, source: str) -> DataFrame:
    """Count each quarter's hires uploaded by quarter end, and by 30 and 90 days later.

    Only hires an import would load are counted. The result shows how long reports should wait for late-arriving data.
    """
    hires = filter_dated_hires(
        validate_delivery(
            read_data_files(spark, source, [HIRES]), [HIRES]
        ).kept_records()
    )
    days_late = datediff(
        col("last_modified").cast("date"), quarter_end(col("hire_day"))
    )
    return hires.groupBy("hire_year", "hire_quarter").agg(
        F.count("*").alias("hires"),
        count_if(days_late <= 0).alias("by_quarter_end"),
        *(
            count_if(days_late <= days).alias(f"within_{days}_days")
            for days in (30, 90)
        ),
        F.max("last_modified").alias("last_upload"),
    )


def diff_table_snapshots(
    old_df: DataFrame, new_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the ids added, removed or changed between two table snapshots, along with the changed columns."""
    joined = old_df.select("id", struct(*spec.value_columns).alias("old")).join(
        new_df.select("id", struct(*spec.value_columns).alias("new")), "id", "full"
    )
    before, after = col("old"), col("new")
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changed_cols = differing_fields(before, after, spec.value_columns)
    return joined.filter(~before.eqNullSafe(after)).select(
        lit(spec.name).alias("table_name"),
        "id",
        change_type.alias("change_type"),
        when(change_type == "changed", changed_cols).alias("changed_columns"),
    )


def reload_changes(
    spark: SparkSession, source: str, tables: str | None = None
) -> DataFrame:
    """Preview which stored rows a reload would add, remove or change. ``tables`` defaults to the source folder."""
    stored = StoredTables(spark, tables or source)
    reloaded = validate_delivery(read_data_files(spark, source)).tables()
    return union_by_name(
        diff_table_snapshots(stored.read(spec.name), reloaded[spec.name], spec)
        for spec in HIRING_TABLES
    )
