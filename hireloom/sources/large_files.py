"""Split large CSV files into parts that can be parsed in parallel.

Each part contains only complete records. It is marked ``checked`` and carries metadata that cannot be derived from the
part alone: the number of preceding records (``records_before``) and the file-level error (``file_fault``).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    count,
    decode,
    desc,
    explode,
    first,
    greatest,
    is_valid_utf8,
    lead,
    lit,
    min_by,
    octet_length,
    posexplode,
    regexp_replace,
    sequence,
    size,
    when,
)

from hireloom.functions.csv_text import (
    ends_with_malformed_record,
    first_record_length,
    quotes_are_closed,
    split_into_chunks,
)
from hireloom.operators.quote_state import add_quote_state
from hireloom.operators.records import (
    FILE_FAULTS,
    mark_whole_files,
    file_text,
    inspect_files,
    table_column_count,
)
from hireloom.schema import TableSpec
from hireloom.scratch import stage
from hireloom.session import get_shuffle_partitions
from hireloom.sources.files import with_content

LARGE_VALUE_BYTES = 2 << 20
RECORDS_PER_PART = 10_000


def balance_files(
    files_df: DataFrame, num_input_partitions: int, specs: Sequence[TableSpec]
) -> DataFrame:
    """Rebalance routed files, with their content already loaded, across partitions.

    Large files are always split and repartitioned. Small files are shuffled only if the scan has fewer input
    partitions than there are cores, which happens only when the input is at most a few megabytes per core.
    """
    whole_files_df = mark_whole_files(files_df)
    spark = files_df.sparkSession
    is_large = (
        (octet_length("content") > LARGE_VALUE_BYTES) & col("table_name").isNotNull()
    ).eqNullSafe(True)
    num_cores = spark.sparkContext.defaultParallelism

    def split_and_repartition(frame: DataFrame, num_partitions: int) -> DataFrame:
        text = file_text()
        chunks = when(
            is_large & is_valid_utf8(text),
            split_into_chunks(text, table_column_count(specs), RECORDS_PER_PART),
        )
        is_splittable = col("runs").isNotNull() & ~ends_with_malformed_record(
            col("runs")
        )
        parts = when(col("checked"), col("runs").cast("array<binary>")).otherwise(
            array("content")
        )
        return (
            frame.withColumn("runs", chunks)
            .withColumn("checked", is_splittable)
            .select("*", posexplode(parts))
            .withColumns(
                {
                    "content": col("col"),
                    "records_before": col("pos").cast("bigint") * RECORDS_PER_PART,
                }
            )
            .select(*whole_files_df.columns)
            .repartition(num_partitions, "object_key", "records_before")
        )

    if num_input_partitions < num_cores:
        return split_and_repartition(whole_files_df, num_cores)
    return whole_files_df.filter(~is_large).union(
        split_and_repartition(
            whole_files_df.filter(is_large),
            max(num_cores, get_shuffle_partitions(spark)),
        )
    )


def split_into_byte_ranges(
    files_df: DataFrame, folder: str, specs: Sequence[TableSpec], part_bytes: int
) -> DataFrame:
    """Split the files in a routed listing into record-aligned ranges (``start`` to ``end``) of about ``part_bytes``."""
    file_window = Window.partitionBy("object_key")
    ordered_window = file_window.orderBy("start")
    boundaries_df = _find_record_boundaries(files_df, folder, part_bytes)
    parts_df = boundaries_df.withColumn(
        "end", coalesce(lead("start").over(ordered_window), "size_bytes")
    )

    checked_df = inspect_files(with_content(parts_df, folder), specs)
    checked_df = checked_df.select(
        *parts_df.columns, greatest(size("records"), lit(0)).alias("records")
    )
    fault_precedence = array_position(lit(list(FILE_FAULTS)), col("file_fault"))
    metadata_columns = {
        "records_before": F.sum("records").over(ordered_window) - col("records"),
        "checked": lit(True),
        "file_fault": min_by("file_fault", fault_precedence).over(file_window),
    }
    return stage(
        checked_df.withColumns(metadata_columns).select(*parts_df.columns), "parts"
    )


def _find_record_boundaries(
    files_df: DataFrame, folder: str, part_bytes: int
) -> DataFrame:
    """Return one row per block that contains a record boundary or the start of the file, with its offset as ``start``.

    There are no record boundaries after an unclosed quote, so the remainder stays split by block to bound part size.
    """
    block_starts = explode(sequence(lit(0), col("size_bytes") - 1, lit(part_bytes)))
    blocks_df = (
        mark_whole_files(files_df)
        .withColumn("start", block_starts)
        .withColumn("end", col("start") + part_bytes)
    )

    # Latin-1 has one character per byte, so lengths equal byte offsets. Quotes, commas and line breaks are unaffected.
    raw_text = decode("content", "ISO-8859-1")
    text = when(
        col("start") == 0, regexp_replace(raw_text, r"\A\xEF\xBB\xBF", "")
    ).otherwise(raw_text)
    text_with_open_quote = concat(lit('"'), raw_text)
    quote_transitions_df = (
        with_content(blocks_df, folder)
        .filter((col("start") == 0) | ~octet_length("content").eqNullSafe(0))
        .select(
            *blocks_df.columns,
            (~quotes_are_closed(text)).alias("opens"),
            (~quotes_are_closed(text_with_open_quote)).alias("stays_open"),
            (first_record_length(text_with_open_quote) - 1).alias("rest_of_record"),
        )
    )

    boundary = col("start") + when(
        col("starts_inside"), col("rest_of_record")
    ).otherwise(0)
    reverse_window = Window.partitionBy("object_key").orderBy(desc("start"))
    in_unclosed_quote = first("ends_inside").over(reverse_window) & (
        count("boundary").over(reverse_window) == 0
    )
    read_failed = col("file_fault").isNotNull()
    return (
        add_quote_state(quote_transitions_df)
        .withColumn("boundary", boundary)
        .withColumn(
            "start",
            when(in_unclosed_quote | read_failed, col("start")).otherwise(
                col("boundary")
            ),
        )
        .filter(col("start").isNotNull())
        .select(*blocks_df.columns)
    )
