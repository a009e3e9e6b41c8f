"""Write CSV files in the format and layout that an import expects."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    floor,
    format_string,
    lit,
    regexp_replace,
    when,
)

from hireloom.functions.csv_text import quote_field
from hireloom.functions.paths import CSV_SUFFIX
from hireloom.locations import Location, join_path, require_path_absent
from hireloom.session import force_evaluation, run_concurrently, get_shuffle_partitions
from hireloom.sources.files import list_files, resolve_filesystem

RECORDS_PER_FILE = 200_000

_PART_SUFFIX = ".txt"
_LINES_PER_WRITE = 1000


def format_csv_record(values: Sequence[Column]) -> Column:
    """Format values as a CSV record without a line terminator."""
    return concat_ws(",", *(quote_field(value.cast("string")) for value in values))


def write_data_files(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    folder: str,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write tables to a new folder as headerless UTF-8 files named ``<table>/<part>/<table>.csv``.

    After Spark commits the part files, executors rename them so that an import can route each one to its table.
    """
    require_path_absent(spark, folder)

    def write_part_files(table_name: str, frame: DataFrame) -> None:
        lines_df = frame.select(
            format_csv_record([col(column) for column in frame.columns])
        )
        lines_df.write.options(
            maxRecordsPerFile=records_per_file, compression="none"
        ).text(join_path(folder, table_name))

    run_concurrently(
        spark,
        [
            partial(write_part_files, table_name, frame)
            for table_name, frame in tables.items()
        ],
    )
    parts_df = (
        list_files(spark, folder)
        .filter(col("object_key").endswith(_PART_SUFFIX))
        .select("object_key")
    )
    _run_per_partition(
        parts_df.repartition(get_shuffle_partitions(spark), "object_key"),
        folder,
        _rename_part_files,
    )


def _rename_part_files(
    filesystem: FileSystem, root: str, parts: Iterable[tuple[str]]
) -> None:
    for (object_key,) in parts:
        target_folder = root + object_key.removesuffix(_PART_SUFFIX)
        target_path = f"{target_folder}/{object_key.split('/')[0]}{CSV_SUFFIX}"
        # Keep task retries idempotent: an earlier attempt may have renamed some part files already.
        if not filesystem.get_file_info(target_path).is_file:
            filesystem.create_dir(target_folder)
            filesystem.move(root + object_key, target_path)


def rewrite_files(records_df: DataFrame, line: Column, folder: str) -> None:
    """Write each record's ``line`` to a new folder under its ``object_key``, ordered by ``record_no``.

    Large files are split, with additional parts in numbered subfolders next to the first. Each file is written
    atomically, and its lines are streamed so that no task holds the whole file in memory.
    """
    Location(
        records_df.sparkSession, require_path_absent(records_df.sparkSession, folder)
    ).make_folder()
    part_index = floor((col("record_no") - 1) / RECORDS_PER_FILE)
    part_key = regexp_replace(
        "object_key", lit(r"[^/]+\z"), format_string("part-%05d/$0", part_index)
    )
    key = when(part_index == 0, col("object_key")).otherwise(part_key)
    lines_df = records_df.select(
        key, "record_no", concat(line, lit("\n")).cast("binary")
    ).toDF("key", "place", "line")
    _run_per_partition(
        lines_df.repartition("key").sortWithinPartitions("key", "place").drop("place"),
        folder,
        _write_files,
    )


def _write_files(
    filesystem: FileSystem, root: str, lines: Iterable[tuple[str, bytes]]
) -> None:
    for key, file_lines in groupby(lines, itemgetter(0)):
        # Escape segments that are valid in object keys but would be normalized away or allow path traversal.
        *folders, file_name = (
            f"%{segment}" if segment in ("", ".", "..") else segment
            for segment in key.split("/")
        )
        target_folder = root + "".join(f"{segment}/" for segment in folders)
        temp_path = f"{target_folder}.draft-{uuid4().hex}"
        filesystem.create_dir(target_folder)
        with filesystem.open_output_stream(temp_path) as file:
            for batch in batched(file_lines, _LINES_PER_WRITE):
                file.write(b"".join(line for _, line in batch))
        filesystem.move(temp_path, target_folder + file_name)


def _run_per_partition(
    frame: DataFrame,
    folder: str,
    action: Callable[[FileSystem, str, Iterable[tuple]], None],
) -> None:
    """Call ``action`` on each partition with the folder's file system, its root path and the partition's rows."""
    uri = Location(frame.sparkSession, folder).uri

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        action(
            *resolve_filesystem(uri),
            (
                row
                for batch in batches
                for row in zip(*batch.to_pydict().values(), strict=True)
            ),
        )
        return iter(())

    force_evaluation(frame.mapInArrow(process_partition, frame.schema))
