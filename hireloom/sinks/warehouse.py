"""Parquet tables with atomic multi-table commits.

Overwriting three Parquet folders in sequence leaves a mix of old and new tables if the job fails midway. Instead, each
change goes to a new folder, and a small commit file, written last, lists the folders that make up each table.
Nothing is overwritten or deleted, so active readers keep a consistent snapshot.

This is the minimum needed to support reruns and streaming on plain Spark. All jobs go through ``read`` and ``commit``,
so those are the two methods to change when adopting a transactional table format.
"""

import json
import logging
import re
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from hireloom.locations import Location, join_path
from hireloom.operators.shaping import union_by_name
from hireloom.operators.skew import join_null_safe, get_last_per_key
from hireloom.scratch import scratch_path
from hireloom.session import run_concurrently

LAYERS_PER_MERGE = 16

_COMMITS_FOLDER = "_commits"
_VERSION = "_version"
_DATA_FOLDER_PATTERN = re.compile(r"/v\d+-[0-9a-f]{12}$")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with ``rows``."""

    rows: DataFrame
    partition_by: Sequence[str] = ()


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Upsert ``rows``, which must be unique by ``key``, without rewriting the whole table."""

    rows: DataFrame
    key: Sequence[str]


Change = Replace | Append | Upsert


@dataclass(frozen=True)
class _Table:
    """Table metadata: a ``base`` folder plus delta ``layers``. ``changes`` counts appends and upserts since the base."""

    schema: dict
    base: str
    layers: Sequence[str] = ()
    changes: int = 0
    key: Sequence[str] = ()


class Warehouse:
    """The tables under a root folder, as of the latest commit. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.version = self._latest_version()
        manifest = (
            json.loads(self._commit_file(self.version).read_text())
            if self.version
            else {}
        )
        self._tables = {
            name: _Table(**table) for name, table in manifest.get("tables", {}).items()
        }
        self.progress: dict[str, int] = manifest.get("progress", {})

    @property
    def names(self) -> set[str]:
        return set(self._tables)

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table, merging its base with any delta layers."""
        table = self._tables[name]
        base_df = self._scan([table.base], StructType.fromJson(table.schema))
        if not table.layers:
            return base_df
        delta_df = self._scan_layers(table, table.layers)
        if table.key:
            delta_df = (
                get_last_per_key(delta_df, table.key, [_VERSION])
                if len(table.layers) > 1
                else delta_df
            )
            base_df = join_null_safe(
                base_df, delta_df.select(*table.key), table.key, "left_anti"
            )
        return union_by_name([base_df, delta_df.drop(_VERSION)])

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame for a missing table. Spark optimizes away joins with it."""
        return (
            self.read(name)
            if name in self._tables
            else self.spark.createDataFrame([], schema).limit(0)
        )

    def commit(
        self, changes: Mapping[str, Change], progress: Mapping[str, int] | None = None
    ) -> None:
        """Apply changes to multiple tables atomically.

        ``progress`` holds counters, such as a stream's last batch ID, that must be committed together with the data.
        """
        updated_tables = run_concurrently(
            self.spark,
            [partial(self._write, name, change) for name, change in changes.items()],
        )
        tables = {**self._tables, **dict(zip(changes, updated_tables, strict=True))}
        progress = {**self.progress, **(progress or {})}
        manifest = {
            "tables": {name: asdict(table) for name, table in tables.items()},
            "progress": progress,
        }
        self._commit_file(self.version + 1).create_text(json.dumps(manifest, indent=1))
        self.version, self._tables, self.progress = self.version + 1, tables, progress
        _log.info(
            "committed version %d of %s: %s",
            self.version,
            self.root,
            ", ".join(changes),
        )

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the given tables in a single commit."""
        self.commit({name: Replace(frame) for name, frame in tables.items()})

    def compact(self) -> None:
        """Compact each table that has delta layers into a single folder."""
        if tables_to_compact := {
            name: self.read(name)
            for name, table in self._tables.items()
            if table.layers
        }:
            self.replace(tables_to_compact)

    def superseded_folders(self) -> list[str]:
        """List data folders that are no longer referenced. They are safe to delete while no job uses this warehouse."""
        referenced = {
            folder
            for table in self._tables.values()
            for folder in (table.base, *table.layers)
        }
        locations = {
            name: Location(self.spark, join_path(self.root, name))
            for name in self._tables
        }
        existing = {
            f"{name}/{child}"
            for name, location in locations.items()
            for child in location.child_names()
        }
        return [
            join_path(self.root, folder)
            for folder in sorted(existing - referenced)
            if _DATA_FOLDER_PATTERN.search(folder)
        ]

    def _write(self, name: str, change: Change) -> _Table:
        folder = f"{name}/v{self.version + 1}-{uuid4().hex[:12]}"
        path = join_path(self.root, folder)
        if isinstance(change, Replace) or name not in self._tables:
            change.rows.write.partitionBy(*getattr(change, "partition_by", ())).parquet(
                path
            )
            return _Table(change.rows.schema.jsonValue(), folder)

        table = self._tables[name]
        key = change.key if isinstance(change, Upsert) else table.key
        delta_df = change.rows.withColumn(
            _VERSION, lit(self.version + 1).cast("bigint")
        )
        merge_start = len(table.layers) - _count_layers_to_merge(table.changes + 1)
        if layers_to_merge := table.layers[merge_start:]:
            delta_df = union_by_name(
                [self._scan_layers(table, layers_to_merge), delta_df]
            )
            delta_df = get_last_per_key(delta_df, key, [_VERSION]) if key else delta_df
        delta_df.write.parquet(path)
        return replace(
            table,
            layers=[*table.layers[:merge_start], folder],
            changes=table.changes + 1,
            key=key,
        )

    def _scan_layers(self, table: _Table, layers: Sequence[str]) -> DataFrame:
        return self._scan(
            layers, StructType.fromJson(table.schema).add(_VERSION, "long")
        )

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(join_path(self.root, folder) for folder in folders)
        )

    def _latest_version(self) -> int:
        """Find the latest version by binary search, avoiding a folder listing. Versions are consecutive from 1."""
        upper_bound = 1
        while self._commit_file(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._commit_file(version).exists(),
        )

    def _commit_file(self, version: int) -> Location:
        return Location(
            self.spark, join_path(self.root, _COMMITS_FOLDER, f"{version:010d}.json")
        )


def _count_layers_to_merge(change_no: int) -> int:
    """Return how many layers to merge. Tiered compaction keeps layer count and write amplification logarithmic."""
    quotient, remainder = divmod(change_no, LAYERS_PER_MERGE)
    return 0 if remainder else LAYERS_PER_MERGE - 1 + _count_layers_to_merge(quotient)


def open_target_warehouse(spark: SparkSession, target: str | None) -> Warehouse:
    """Open the warehouse at ``target``, or an empty one in scratch space for a dry run."""
    return Warehouse(spark, target or scratch_path(spark, "warehouse"))
