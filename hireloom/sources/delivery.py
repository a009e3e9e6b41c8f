"""Read a delivery, the set of input files for an import.

A delivery is a folder of files. If it contains a packed table ``bucket_objects.parquet`` with one row per file, that
table is read instead, as it is far cheaper to scan than many small files. A folder that contains both the packed table
and data files is rejected.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    octet_length,
    posexplode,
    sequence,
)

from hireloom.errors import AmbiguousDeliveryError
from hireloom.functions.encodings import detect_encoding, split_at_line_breaks
from hireloom.functions.paths import CSV_SUFFIX, is_csv
from hireloom.locations import Location
from hireloom.operators.records import mark_whole_files, route_objects
from hireloom.operators.shaping import union_by_name
from hireloom.schema import HIRING_TABLES, OBJECTS_SCHEMA, OBJECTS_TABLE, TableSpec
from hireloom.session import get_shuffle_partitions
from hireloom.sources.files import list_files, with_content
from hireloom.sources.large_files import balance_files, split_into_byte_ranges
from hireloom.sources.tables import table_path

Selection = Callable[[DataFrame], DataFrame]

PART_BYTES = 8 << 20


def everything(objects: DataFrame) -> DataFrame:
    """Return all objects unfiltered."""
    return objects


def csv_only(objects: DataFrame) -> DataFrame:
    """Filter to objects whose key ends in ``.csv``, whether or not they map to a table."""
    return objects.filter(is_csv(col("object_key")))


def data_files_only(objects: DataFrame) -> DataFrame:
    """Filter to objects that map to a table."""
    return objects.filter(col("table_name").isNotNull())


def is_packed(
    spark: SparkSession,
    source: str,
    specs: Sequence[TableSpec] = HIRING_TABLES,
    packed_as: str = OBJECTS_TABLE,
) -> bool:
    """Return whether a delivery is a packed table rather than individual files. Raise if it contains both."""
    if not Location(spark, table_path(source, packed_as)).exists():
        return False
    for name in Location(spark, source).file_names_below(skipped_suffix=".parquet"):
        if name.endswith(CSV_SUFFIX) and any(
            name.replace(CSV_SUFFIX, "") == spec.name for spec in specs
        ):
            raise AmbiguousDeliveryError(
                f"{source} holds both the table {packed_as} and data files, such as {name}"
            )
    return True


def _read_packed_objects(
    spark: SparkSession, source: str, packed_as: str = OBJECTS_TABLE
) -> DataFrame:
    objects_df = spark.read.schema(OBJECTS_SCHEMA).parquet(
        table_path(source, packed_as)
    )
    return objects_df.withColumn("size_bytes", octet_length("content").cast("bigint"))


def list_objects(
    spark: SparkSession, source: str, specs: Sequence[TableSpec] = HIRING_TABLES
) -> DataFrame:
    """Return one row per object: ``object_key``, ``last_modified``, ``size_bytes``, ``stem`` and ``table_name``."""
    objects_df = (
        _read_packed_objects(spark, source)
        if is_packed(spark, source, specs)
        else list_files(spark, source)
    )
    return route_objects(objects_df.drop("content"), specs)


def read_objects(
    spark: SparkSession,
    source: str,
    specs: Sequence[TableSpec] = HIRING_TABLES,
    select: Selection = everything,
    part_bytes: int = PART_BYTES,
    balance: bool = True,
    packed_as: str = OBJECTS_TABLE,
) -> DataFrame:
    """Return the rows of :func:`list_objects` filtered by ``select``, with their ``content`` ready for parsing.

    Only selected files that map to a table are opened. Large files are split into multiple rows at record boundaries.
    Jobs with no per-record work should disable ``balance`` to skip splitting and repartitioning packed files.
    """
    if is_packed(spark, source, specs, packed_as):
        objects_df = _read_packed_objects(spark, source, packed_as)
        files_df = select(route_objects(objects_df, specs))
        return (
            balance_files(files_df, objects_df.rdd.getNumPartitions(), specs)
            if balance
            else mark_whole_files(files_df)
        )
    return read_listed_files(
        select(route_objects(list_files(spark, source), specs)),
        source,
        specs,
        part_bytes,
    )


def read_line_blocks(
    spark: SparkSession, source: str, select: Selection, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Read selected data files as line-aligned blocks distributed across partitions, ignoring quotes and delimiters.

    ``select`` receives the data files with their content and must keep at least one row of each file to read. Each
    block has that row's columns, its own ``content``, a ``start`` sort key and the file's ``encoding``.
    """
    block_bytes = part_bytes + part_bytes % 2
    candidates_df = read_objects(
        spark, source, select=data_files_only, part_bytes=part_bytes, balance=False
    )
    files_df = mark_whole_files(select(candidates_df))
    if is_packed(spark, source):
        encoding = detect_encoding(col("content"))
        blocks = posexplode(
            split_at_line_breaks(col("content"), encoding, block_bytes)
        ).alias("start", "content")
        exploded_df = files_df.select(
            *files_df.drop("content").columns, encoding.alias("encoding"), blocks
        )
        return exploded_df.repartition(
            get_shuffle_partitions(spark), "object_key", "start"
        )
    block_starts = explode(
        sequence(lit(0), greatest(col("size_bytes") - 1, lit(0)), lit(block_bytes))
    )
    ranges_df = (
        files_df.drop("content")
        .dropDuplicates(["object_key"])
        .withColumn("start", block_starts)
    )
    blocks = with_content(
        ranges_df.withColumn("end", col("start") + block_bytes),
        source,
        any_encoding=True,
    )
    return blocks.filter(~octet_length("content").eqNullSafe(0))


def read_listed_files(
    listing_df: DataFrame,
    source: str,
    specs: Sequence[TableSpec],
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add ``content`` to the routed file listing of an unpacked delivery, splitting large files into parts."""
    has_table = col("table_name").isNotNull()
    is_small = col("size_bytes") <= part_bytes
    full_range = {"start": lit(0).cast("bigint"), "end": col("size_bytes")}
    ranges_df = mark_whole_files(listing_df.filter(has_table & is_small)).withColumns(
        full_range
    )
    if not (large_files_df := listing_df.filter(has_table & ~is_small)).isEmpty():
        ranges_df = union_by_name(
            [
                ranges_df,
                split_into_byte_ranges(large_files_df, source, specs, part_bytes),
            ]
        )
    return union_by_name(
        [
            with_content(ranges_df, source).drop("start", "end"),
            mark_whole_files(listing_df.filter(~has_table)),
        ]
    )


def read_csv_files(
    spark: SparkSession, source: str, specs: Sequence[TableSpec] = HIRING_TABLES
) -> DataFrame:
    """Return a delivery's CSV files, whether or not they map to a table."""
    return read_objects(spark, source, specs, csv_only)


def read_data_files(
    spark: SparkSession,
    source: str,
    specs: Sequence[TableSpec] = HIRING_TABLES,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Read the CSV files in a delivery that map to one of the given tables."""
    return read_objects(spark, source, specs, data_files_only, part_bytes)
