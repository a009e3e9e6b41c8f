"""Distributed listing and reading of the files under a folder.

Spark's built-in file sources skip empty files and names starting with ``_`` or ``.``, and keep the entire listing on
the driver. A delivery must account for every file and may contain millions, so the listing is a DataFrame.
"""

import re
import time
from collections import deque
from collections.abc import Iterator
from concurrent.futures import Executor, ThreadPoolExecutor
from functools import partial
from itertools import batched, chain, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from hireloom.functions.encodings import REST_OF_LINE, UTF_8, UTF_16_START_PATTERNS
from hireloom.locations import Location
from hireloom.operators.records import CANNOT_OPEN, RECORD_TOO_LONG
from hireloom.operators.shaping import union_by_name
from hireloom.scratch import stage
from hireloom.session import get_shuffle_partitions

FOLDERS_PER_TASK = 1000
# Most files are small, so request latency dominates task time on an object store.
REQUESTS_PER_TASK = 16
MAX_VALUE_BYTES = 1 << 30
RETRY_DELAYS = (0.2, 1.0)

_LISTING_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "last_modified": pa.timestamp("us"),
        "size_bytes": pa.int64(),
        "is_folder": pa.bool_(),
    }
)
_ROWS_PER_BATCH = 10_000
_BYTES_PER_BATCH = 16 << 20
_PROBE_BYTES = 64 << 10
_URI_PATTERN = re.compile(r"(\w+):(?://([^/]*))?(.*)", re.DOTALL)
# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow file system and a root path prefix."""
    scheme, authority, path = _URI_PATTERN.fullmatch(uri).groups("")
    filesystem, root = FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"
    )
    return filesystem, root.rstrip("/") + "/"


def list_files(
    spark: SparkSession, folder: str, folders_per_task: int = FOLDERS_PER_TASK
) -> DataFrame:
    """List files recursively as ``object_key`` (relative to ``folder``), ``last_modified`` (UTC) and ``size_bytes``.

    Each task traverses at most ``folders_per_task`` subfolders; the rest are repartitioned for another pass. Invalid
    UTF-8 bytes in a name are escaped, e.g. as ``\\xe9``; such files are listed but cannot be opened.
    """
    location = Location(spark, folder)
    if not location.exists():
        raise FileNotFoundError(f"cannot list {folder}: no such folder")
    walk = partial(_walk, location.uri, folders_per_task)
    schema = from_arrow_schema(_LISTING_SCHEMA, prefer_timestamp_ntz=True)

    listings = []
    pending_df = spark.range(1, numPartitions=1).select(lit("").alias("object_key"))
    while True:
        listings.append(stage(pending_df.mapInArrow(walk, schema), "listing"))
        unvisited_df = listings[-1].where("is_folder").select("object_key")
        if unvisited_df.isEmpty():
            return union_by_name(listings).where(~col("is_folder")).drop("is_folder")
        pending_df = unvisited_df.repartition(
            get_shuffle_partitions(spark), "object_key"
        )


def _get_path_bytes(entry: FileInfo) -> bytes:
    try:
        return entry.path.encode()
    except UnicodeDecodeError as error:
        return error.object


def _walk(
    uri: str, budget: int, folders: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_filesystem(uri)
    queue = deque(
        (root + key).rstrip("/")
        for batch in folders
        for key in batch["object_key"].to_pylist()
    )

    def iter_entries(pool: Executor) -> Iterator[tuple]:
        subfolder_count = 0
        while queue:
            selectors = [
                FileSelector(queue.popleft())
                for _ in range(min(len(queue), REQUESTS_PER_TASK))
            ]
            for entry in chain.from_iterable(
                pool.map(filesystem.get_file_info, selectors)
            ):
                path_bytes = _get_path_bytes(entry)
                key = path_bytes.decode(errors="backslashreplace").removeprefix(root)
                if entry.type == FileType.File:
                    yield key, entry.mtime_ns // 1000, entry.size, False
                elif entry.type == FileType.Directory and (
                    subfolder_count < budget or (root + key).encode() != path_bytes
                ):
                    subfolder_count += 1
                    queue.append(path_bytes)
                elif entry.type == FileType.Directory:
                    yield key, None, None, True

    with ThreadPoolExecutor(REQUESTS_PER_TASK) as pool:
        for rows in batched(iter_entries(pool), _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=_LISTING_SCHEMA)


def with_content(
    ranges: DataFrame, folder: str, any_encoding: bool = False
) -> DataFrame:
    """Add a ``content`` column with the bytes of each row's file from ``start`` up to ``end``.

    Offsets inside the file advance to the next line break, and ``start`` is updated to match. Contiguous ranges
    therefore stay contiguous and never split a line or character. With ``any_encoding``, this also holds for UTF-16
    ranges with even offsets, and an ``encoding`` column detected from the file's first bytes is added.

    If a read still fails after retries, or an oversized record pushes a range over the value size limit, ``content``
    is null and ``file_fault`` gives the reason. The job fails instead if the whole folder is unreachable, or if a
    previously ``checked`` part is no longer readable.
    """
    spark = ranges.sparkSession
    schema = (
        StructType(list(ranges.schema))
        .add("content", "binary")
        .add("encoding", "string")
        .add("failed", "string")
    )
    repartitioned_df = ranges.repartition(
        get_shuffle_partitions(spark), "object_key", "start"
    )
    fetched_df = repartitioned_df.mapInArrow(
        partial(_fetch_ranges, Location(spark, folder).uri, any_encoding), schema
    )
    result_df = fetched_df.withColumn(
        "file_fault", coalesce("file_fault", "failed")
    ).drop("failed")
    return result_df if any_encoding else result_df.drop("encoding")


def _fetch_ranges(
    uri: str, any_encoding: bool, ranges: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_filesystem(uri)

    def read_range(row: dict) -> tuple[int, bytes | None, str, str | None]:
        for retry_delay in (*RETRY_DELAYS, None):
            try:
                with filesystem.open_input_file(root + row["object_key"]) as file:
                    encoding = _detect_encoding(file) if any_encoding else UTF_8
                    start, content = _read_lines(
                        file, encoding, row["start"], row["end"]
                    )
                    return (
                        start,
                        content,
                        encoding,
                        RECORD_TOO_LONG if content is None else None,
                    )
            except OSError:
                if retry_delay is not None:
                    time.sleep(retry_delay)
                elif (
                    row["checked"]
                    and not row["file_fault"]
                    or not _is_folder(filesystem, root)
                ):
                    raise
        return row["start"], None, UTF_8, CANNOT_OPEN

    with ThreadPoolExecutor(REQUESTS_PER_TASK) as pool:
        for batch in chain.from_iterable(map(_split_batch_by_size, ranges)):
            requests = batch.select(
                ["object_key", "start", "end", "checked", "file_fault"]
            ).to_pylist()
            starts, contents, encodings, failures = zip(
                *pool.map(read_range, requests), strict=True
            )
            yield (
                batch.set_column(
                    batch.schema.get_field_index("start"),
                    "start",
                    pa.array(starts, pa.int64()),
                )
                .append_column("content", pa.array(contents, pa.binary()))
                .append_column("encoding", pa.array(encodings, pa.string()))
                .append_column("failed", pa.array(failures, pa.string()))
            )


def _is_folder(filesystem: FileSystem, path: str) -> bool:
    return filesystem.get_file_info(path.rstrip("/")).type == FileType.Directory


def _split_batch_by_size(ranges: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch of byte ranges into consecutive slices whose content fits in memory."""
    batch_ids = (
        np.cumsum(ranges["end"].to_numpy() - ranges["start"].to_numpy())
        // _BYTES_PER_BATCH
    )
    batch_starts = np.unique(batch_ids, return_index=True)[1].tolist()
    return (ranges[start:end] for start, end in pairwise([*batch_starts, len(ranges)]))


def _detect_encoding(file: pa.NativeFile) -> str:
    prefix = file.read_at(2, 0)
    return next(
        (
            name
            for name, pattern in UTF_16_START_PATTERNS.items()
            if re.match(pattern.encode(), prefix)
        ),
        UTF_8,
    )


def _read_lines(
    file: pa.NativeFile, encoding: str, start: int, end: int
) -> tuple[int, bytes | None]:
    aligned_start = _find_next_line_break(file, encoding, start, end) if start else 0
    if aligned_start >= end:
        return aligned_start, b""
    length = (
        _find_next_line_break(file, encoding, end, aligned_start + MAX_VALUE_BYTES)
        - aligned_start
    )
    return aligned_start, (
        file.read_at(length, aligned_start) if length < MAX_VALUE_BYTES else None
    )


def _find_next_line_break(
    file: pa.NativeFile, encoding: str, offset: int, limit: int
) -> int:
    """Return the position of the first line break at or after ``offset``, capped at ``limit`` and the file size."""
    limit = min(limit, file.size())
    for probe_offset in range(offset, limit, _PROBE_BYTES):
        match_length = re.match(
            REST_OF_LINE[encoding].encode(), file.read_at(_PROBE_BYTES, probe_offset)
        ).end()
        if match_length < _PROBE_BYTES:
            return min(probe_offset + match_length, limit)
    return limit
