"""Test helpers for writing small tables and deliveries and reading back job output."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hireloom.schema import DECLARED_SCHEMAS

UPLOADED_AT = datetime(2021, 6, 1)


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Append one Parquet file with the given rows to each named table in a folder."""
    for name, rows in tables.items():
        schema = to_arrow_schema(DECLARED_SCHEMAS[name])
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        part_file = f"part-{len(list(table_dir.iterdir())):04d}.parquet"
        # A running stream must not see the file before it is complete.
        pq.write_table(table, table_dir / f"_{part_file}")
        (table_dir / f"_{part_file}").rename(table_dir / part_file)
    return str(folder)


def as_bytes(content: str | bytes) -> bytes:
    return content.encode() if isinstance(content, str) else content


def write_files(folder: Path, files: Mapping[str, str | bytes]) -> str:
    """Write a delivery as individual files on disk."""
    folder.mkdir(parents=True, exist_ok=True)
    for key, content in files.items():
        (folder / key).parent.mkdir(parents=True, exist_ok=True)
        (folder / key).write_bytes(as_bytes(content))
    return str(folder)


def write_packed(folder: Path, files: Mapping[str, str | bytes]) -> str:
    """Write a delivery as a table with one row per file."""
    return write_tables(
        folder,
        bucket_objects=[
            (key, UPLOADED_AT, as_bytes(content)) for key, content in files.items()
        ],
    )


def make_hires_csv(ids: Iterable[object]) -> str:
    """Build the CSV content of a hire file with the given ids."""
    return "".join(f"{hire_id},Ana,2021-05-05T10:00:00Z,1,1\n" for hire_id in ids)


def read_files(folder: Path) -> dict[str, bytes]:
    """Read all CSV files under a folder, keyed by relative path."""
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*.csv")
        if path.is_file()
    }


def read_json_records(folder: Path) -> list[dict]:
    """Read the JSON records from a folder's part files, in filename order."""
    return [
        json.loads(line)
        for path in sorted(folder.glob("part-*"))
        for line in path.read_bytes().splitlines()
    ]
