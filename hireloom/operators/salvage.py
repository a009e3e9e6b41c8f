"""Recover records from nonconforming files: other encodings or delimiters, header rows and ragged records.

Files are read as blocks of lines. The format is detected across all blocks before parsing, and records that span blocks
are reassembled, so the result is independent of block boundaries.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    floor,
    get,
    greatest,
    lit,
    max_by,
    nullif,
    posexplode_outer,
    regexp_count,
    right,
    rtrim,
    size,
    sort_array,
    startswith,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from hireloom.functions.csv_text import (
    BYTE_ORDER_MARK,
    quote_field,
    quotes_are_closed,
    split_fields,
    split_lines,
    split_until_unclosed_quote,
    unquote,
    strip_byte_order_mark,
)
from hireloom.functions.dates import has_iso_format
from hireloom.functions.encodings import (
    UTF_8,
    WINDOWS_1252,
    decode_lines,
    ends_with_truncated_character,
    count_non_utf8_lines,
)
from hireloom.functions.values import looks_like_integer, null_if_marker
from hireloom.operators.quote_state import add_quote_state
from hireloom.operators.records import value_by_table, file_text, inspect_files
from hireloom.operators.shaping import add_columns_without_pushdown
from hireloom.schema import BATCH_SIZE, HIRING_TABLES, TableSpec
from hireloom.scratch import stage
from hireloom.session import get_shuffle_partitions

DELIMITERS = (",", ";", "\t", "|")

# Failure reason for a file that is readable but still needs repair.
INVALID_FIRST_RECORD = "bad_first_record"

# Record-level defects. The first two are repaired; the others are excluded as unusable data.
STRAY_COMMA = "stray_comma"
EXTRA_FIELDS = "extra_fields"
HEADER, CUT_OFF = "header", "cut_off"

_BLOCK_KEYS = ["object_key", "start"]
_FILE_COLUMNS = ["object_key", "table_name", "failure", "encoding", "delimiter"]
_LEADING_ID_PATTERN = r'"? *[+-]?\d+(?:\.0*)? *"?'
_ID_HEADER_PATTERN = r'"? *(?:\w+[ _])?(?i:id|no|number)\.? *"?'


def _has_valid_start(text: Column) -> Column:
    """Check whether a file is blank or its first comma-delimited field is an integer, as expected of a valid file."""
    return text.rlike(
        rf"\A{BYTE_ORDER_MARK}?+\s*+(?:\z|{_LEADING_ID_PATTERN}(?![^,\r\n]))"
    )


def failed_files(files: DataFrame) -> DataFrame:
    """Return the first part and ``failure`` reason of each data file that is unreadable or has a bad first record."""
    first_parts = inspect_files(files.filter(col("records_before") == 0)).drop(
        "records"
    )
    failure = coalesce(
        "file_fault", when(~_has_valid_start(file_text()), INVALID_FIRST_RECORD)
    )
    return first_parts.withColumn("failure", failure).dropna(subset="failure")


def recover_records(blocks: DataFrame) -> DataFrame:
    """Return each record of the failed files with its ``encoding``, ``delimiter``, repaired ``fields`` and ``defect``.

    ``blocks`` holds the line blocks of :func:`failed_files`. If a record has a quote that is never closed, every line
    from that record onward is treated as a separate record. A file with no records yields one placeholder row.
    """
    record = col("record")
    decoded = stage(_decode_blocks(blocks), "decoded")
    records = _parse_blocks(
        decoded.select(*_BLOCK_KEYS, "text").join(
            _plan_block_reads(decoded), _BLOCK_KEYS
        )
    )
    quotes_closed = _value_by_delimiter(lambda sep: quotes_are_closed(record, sep))
    fields = _value_by_delimiter(lambda sep: split_fields(record, sep))
    with_fields = add_columns_without_pushdown(
        records, {"closed": quotes_closed, "fields": fields}
    )
    classified = add_columns_without_pushdown(
        with_fields, {"defect": value_by_table(HIRING_TABLES, _classify_defect)}
    )
    return classified.withColumn(
        "fields", value_by_table(HIRING_TABLES, _repair_fields)
    ).drop("closed", "unended", "torn")


def _decode_blocks(blocks: DataFrame) -> DataFrame:
    """Decode each block to ``text`` and compute the statistics used to detect its file's format."""
    content = col("content")
    encoding = col("encoding")
    text = col("text")
    is_first = col("start") == 0
    has_bom = is_first & startswith(content, lit(BYTE_ORDER_MARK.encode()))
    without_bom = when(has_bom, substr(content, lit(4))).otherwise(
        coalesce(content, lit(b""))
    )
    decoded = add_columns_without_pushdown(
        blocks.withColumn("content", without_bom),
        {"text": decode_lines(content, encoding)},
    )
    first_field = rf"(?<![^\r\n])(?:{_LEADING_ID_PATTERN}|{_ID_HEADER_PATTERN})"
    return decoded.withColumn(
        "text", when(is_first, strip_byte_order_mark(text)).otherwise(text)
    ).select(
        *_BLOCK_KEYS,
        *("table_name", "failure", "file_fault", "encoding", "text"),
        array(
            *(regexp_count(text, lit(f"{first_field}[{sep}]")) for sep in DELIMITERS)
        ).alias("votes"),
        when(encoding == UTF_8, count_non_utf8_lines(content))
        .otherwise(0)
        .alias("foreign_lines"),
        ends_with_truncated_character(content, encoding).alias("torn"),
        (~right(rtrim(text, lit(" \t")), lit(1)).isin("\r", "\n")).alias("unended"),
    )


def _detect_formats(decoded: DataFrame) -> DataFrame:
    """Detect each file's encoding, delimiter (the most frequent one after a leading id) and signs of truncation."""
    delimiter_counts = (
        struct(
            F.sum(col("votes")[rank]).alias("votes"),
            lit(-rank).alias("rank"),
            lit(sep).alias("sign"),
        )
        for rank, sep in enumerate(DELIMITERS)
    )
    # A trailing Windows-1252 letter looks like truncated UTF-8. Assume truncation only if all other lines are valid.
    is_truncated = max_by("torn", "start") & (F.sum("foreign_lines") <= 1)
    encoding = when(
        F.sum("foreign_lines") > is_truncated.cast("int"), WINDOWS_1252
    ).otherwise(F.min("encoding"))
    return decoded.groupBy("object_key", "table_name").agg(
        coalesce(F.min("file_fault"), F.min("failure")).alias("failure"),
        encoding.alias("encoding"),
        when(count("file_fault") == 0, greatest(*delimiter_counts)["sign"]).alias(
            "delimiter"
        ),
        is_truncated.alias("torn"),
        max_by("unended", "start").alias("unended"),
    )


def _split_fragments(text: Column) -> Column:
    return _value_by_delimiter(lambda sep: split_until_unclosed_quote(text, sep))


def _last_fragment(fragments: Column) -> Column:
    return try_element_at(fragments, lit(-1))


def _plan_block_reads(decoded: DataFrame) -> DataFrame:
    """Determine each block's file format, whether it ``continues`` a record, and its record offset (``before``)."""

    def has_open_quote(column: str) -> Column:
        return _value_by_delimiter(
            lambda sep: quotes_are_closed(_last_fragment(col(column)), sep)
        ).eqNullSafe(False)

    text = col("text")
    starts_inside = col("starts_inside")
    candidate_parses = {
        "outside": _split_fragments(text),
        "inside": _split_fragments(concat(lit('"'), text)),
    }
    # Join the text on the block keys; joining on object_key alone would shuffle an entire file into one task.
    formats = decoded.select(*_BLOCK_KEYS).join(_detect_formats(decoded), "object_key")
    parsed = add_columns_without_pushdown(
        decoded.select(*_BLOCK_KEYS, "text").join(formats, _BLOCK_KEYS),
        candidate_parses,
    )
    unclosed_tail = when(size("inside") > 1, _last_fragment(col("inside"))).otherwise(
        text
    )
    summaries = parsed.select(
        *(*_FILE_COLUMNS, "start", "torn", "unended"),
        has_open_quote("outside").alias("opens"),
        has_open_quote("inside").alias("stays_open"),
        array(size("outside"), size(split_lines(_last_fragment(col("outside"))))).alias(
            "outside"
        ),
        array(size("inside"), size(split_lines(unclosed_tail))).alias("inside"),
    )

    num_fragments, num_tail_lines = (
        when(starts_inside, col("inside")).otherwise(col("outside"))[i] for i in (0, 1)
    )
    closes_record = starts_inside & ((num_fragments > 1) | ~col("stays_open"))
    remaining_closes = count_if(closes_record).over(
        Window.partitionBy("object_key").orderBy(desc("start"))
    )
    never_closed = col("never_closed")
    continues = col("continues")
    num_started = col("begun")
    file_window = Window.partitionBy("object_key")
    return (
        add_quote_state(summaries)
        .withColumn(
            "never_closed",
            col("ends_inside") & (remaining_closes == closes_record.cast("int")),
        )
        .withColumn("continues", closes_record | starts_inside & ~never_closed)
        .withColumn(
            "begun",
            num_fragments
            - continues.cast("int")
            + when(never_closed, num_tail_lines - 1).otherwise(0),
        )
        .withColumn(
            "before",
            F.sum(num_started).over(file_window.orderBy("start"))
            - num_started
            - continues.cast("int"),
        )
        .withColumn("last_record", F.sum(num_started).over(file_window))
    )


def _parse_blocks(blocks: DataFrame) -> DataFrame:
    """Split planned blocks into numbered records and reassemble records that span multiple blocks."""
    fragments = col("pieces")
    starts_inside = col("starts_inside")
    all_but_last = F.slice(fragments, 1, size(fragments) - 1)
    without_added_quote = array_prepend(
        F.slice(fragments, 2, size(fragments)), substr(fragments[0], lit(2))
    )
    for step in (
        _split_fragments(concat(when(starts_inside, '"').otherwise(""), "text")),
        when(starts_inside, without_added_quote).otherwise(fragments),
        when(
            col("never_closed"),
            concat(all_but_last, split_lines(_last_fragment(fragments))),
        ).otherwise(fragments),
    ):
        blocks = add_columns_without_pushdown(blocks, {"pieces": step})

    record_no = (col("before") + col("pos") + 1).alias("record_no")
    eof_flags = [
        (col(name) & (record_no == col("last_record"))).alias(name)
        for name in ("torn", "unended")
    ]
    numbered = blocks.select("*", posexplode_outer(fragments)).select(
        *_FILE_COLUMNS, record_no, *eof_flags, "start", "col"
    )
    batched = numbered.withColumn("batch", floor(col("record_no") / BATCH_SIZE))
    record_text = array_join(
        sort_array(collect_list(struct("start", "col")))["col"], ""
    )
    return (
        batched.repartition(
            get_shuffle_partitions(blocks.sparkSession), "object_key", "batch"
        )
        .groupBy(*_FILE_COLUMNS, "batch", "record_no", "torn", "unended")
        .agg(nullif(record_text, lit("")).alias("record"))
        .drop("batch")
    )


def _value_by_delimiter(value_fn: Callable[[str], Column]) -> Column:
    return coalesce(
        *(when(col("delimiter") == sep, value_fn(sep)) for sep in DELIMITERS)
    )


def _classify_defect(spec: TableSpec) -> Column:
    """Classify a record's defect. Treat extra fields as trailing or as a split name, whichever best fits the schema."""
    num_columns = len(spec.columns)
    num_extra = size("fields") - num_columns
    extras_are_blank = array_join(
        F.slice("fields", num_columns + 1, num_extra), ""
    ).rlike(r'^[ "]*\z')
    return (
        when(~col("closed"), CUT_OFF)
        .when(get("fields", 0).rlike(rf"^{_ID_HEADER_PATTERN}\z"), HEADER)
        .when(col("torn") | col("unended") & (num_extra < 0), CUT_OFF)
        .when(coalesce(num_extra, lit(0)) <= 0, None)
        .when(
            _alignment_score(spec, lit(0)) + extras_are_blank.cast("int") / 2
            > _alignment_score(spec, num_extra),
            EXTRA_FIELDS,
        )
        .otherwise(STRAY_COMMA)
    )


def _alignment_score(spec: TableSpec, offset: Column) -> Column:
    """Count the columns after the name that are null or correctly formatted when read ``offset`` fields later."""
    score = lit(0)
    for position, column in list(enumerate(spec.columns))[2:]:
        text = null_if_marker(btrim(get("fields", offset + position), lit('"')))
        matches_format = (
            looks_like_integer(text)
            if column in spec.integer_columns
            else has_iso_format(text)
        )
        score += coalesce(matches_format, lit(True)).cast("int")
    return score


def _repair_fields(spec: TableSpec) -> Column:
    num_columns = len(spec.columns)
    defect = col("defect")
    num_extra = size("fields") - num_columns
    name_parts = transform(
        F.slice("fields", 2, num_extra + 1), lambda part: unquote(part)
    )
    name = quote_field(call_function("array_join", name_parts, col("delimiter")))
    repaired = concat(
        F.slice("fields", 1, 1),
        array(name),
        F.slice("fields", num_extra + 3, num_columns),
    )
    return (
        when(defect.isin(HEADER, CUT_OFF), None)
        .when(defect == STRAY_COMMA, repaired)
        .otherwise(col("fields"))
    )
