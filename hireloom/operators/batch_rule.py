"""Batch validation rules for loading CSV files.

Files load in byte order of their object keys, in batches of records. A record is invalid if it fails type validation,
or if its id or unique label is already loaded or appears earlier in the same file. The first invalid record causes its
batch and the rest of its file to be rejected. Earlier batches are kept, other files continue loading, and rejected
records do not conflict with later ones.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    explode,
    lit,
    sequence,
    when,
)

from hireloom.operators.disputes import (
    CLAIMS_PER_TASK,
    resolve_key_conflicts,
    with_occurrence_number,
)
from hireloom.operators.keys import find_key_conflict_candidates, get_stored_keys
from hireloom.operators.records import (
    MALFORMED,
    NULL_ID,
    UNKNOWN_TABLE,
    count_per_file,
    is_record,
    split_by_table,
    stage_records,
)
from hireloom.operators.shaping import union_by_name
from hireloom.operators.skew import get_first_per_key
from hireloom.operators.sparse_join import SparseSide
from hireloom.schema import BATCH_SIZE, HIRING_TABLES, TableSpec
from hireloom.scratch import stage

FILE_STATUSES = ("loaded", "partial", "rejected", "unreadable", UNKNOWN_TABLE)

_BATCH_KEY = ["object_key", "batch_no"]
_RECORD_KEY = [*_BATCH_KEY, "record_no"]


@dataclass(frozen=True)
class Load:
    """The result of validating a delivery, before anything is written.

    ``records`` holds the typed records, and ``contested`` their claims on potentially duplicate keys. ``lost_batches``
    has one row per rejected batch, with its file's first rejected batch (``lost_from``) and the ``bad_record`` and
    ``cause`` of the rejection. Joining by batch avoids skew even with one very large file. ``file_counts`` has one row
    per file, so reports do not need to scan the records.
    """

    records: DataFrame
    file_counts: DataFrame
    contested: DataFrame
    lost_batches: SparseSide
    specs: Sequence[TableSpec]
    batch_size: int

    def judged_records(self) -> DataFrame:
        """Return all records with a ``kept`` flag marking those that are accepted."""
        joined = self.lost_batches.add_to(
            self.records.filter(is_record()), _BATCH_KEY, "lost_from"
        )
        return joined.withColumn("kept", col("lost_from").isNull()).drop("lost_from")

    def kept_records(self) -> DataFrame:
        """Return the accepted records."""
        return self.judged_records().filter("kept").drop("kept")

    def tables(self) -> dict[str, DataFrame]:
        """Return the accepted rows, split by table."""
        return split_by_table(self.kept_records(), self.specs)

    def report(self) -> DataFrame:
        """Return one row per file with its load status, row and batch counts, and error."""
        first_rejected_batch = col("lost_from")
        file_error = col("file_fault")
        cause = col("cause")
        status = (
            when(file_error == UNKNOWN_TABLE, UNKNOWN_TABLE)
            .when(file_error.isNotNull(), "unreadable")
            .when(first_rejected_batch.isNull(), "loaded")
            .when(first_rejected_batch > 1, "partial")
            .otherwise("rejected")
        )
        record_error = when(cause.isin(MALFORMED, NULL_ID), cause).otherwise(
            concat(lit("repeated "), cause)
        )
        rows_loaded = coalesce(
            (first_rejected_batch - 1) * self.batch_size, "record_count"
        )
        first_failures = self.lost_batches.rows.filter(
            col("batch_no") == first_rejected_batch
        )
        files = self.file_counts.join(first_failures, "object_key", "left")
        return files.select(
            "object_key",
            "table_name",
            status.alias("status"),
            col("record_count").alias("rows_read"),
            rows_loaded.alias("rows_loaded"),
            ceil(rows_loaded / self.batch_size).alias("batches_loaded"),
            coalesce(
                file_error,
                concat(lit("record "), "bad_record", lit(": "), record_error),
            ).alias("error"),
        )


def validate_delivery(
    files: DataFrame,
    specs: Sequence[TableSpec] = HIRING_TABLES,
    stored: Mapping[str, DataFrame] | None = None,
    batch_size: int = BATCH_SIZE,
    keys_only: bool = False,
    claims_per_task: int = CLAIMS_PER_TASK,
) -> Load:
    """Apply batch validation to routed files. Keys in the ``stored`` tables count as already loaded.

    Duplicate keys are detected without shuffling the records, and only records with those keys are rechecked.
    ``keys_only`` is for dry runs: it is cheaper, but the result does not support :meth:`Load.tables`.
    """
    records = stage_records(files, specs, batch_size, keys_only)
    file_counts = _stage_file_counts(records)
    conflict_candidates = find_key_conflict_candidates(
        records, get_stored_keys(stored, specs, records) if stored else None
    )
    first_failures = resolve_key_conflicts(
        union_by_name(
            [conflict_candidates, _invalid_record_claims(file_counts, batch_size)]
        ),
        claims_per_task,
    )
    return Load(
        records,
        file_counts,
        conflict_candidates,
        _stage_rejected_batches(file_counts, first_failures, batch_size),
        specs,
        batch_size,
    )


def validate_files_independently(
    records: DataFrame,
    specs: Sequence[TableSpec] = HIRING_TABLES,
    batch_size: int = BATCH_SIZE,
) -> Load:
    """Apply batch validation to each file in isolation. Keys may repeat across files.

    ``records`` can be the files' staged records or just their shortlist; both give the same rejected batches and report.
    """
    file_counts = _stage_file_counts(records)
    conflict_candidates = find_key_conflict_candidates(records, per_file=True)
    duplicates = with_occurrence_number(conflict_candidates, up_to=2).filter(
        col("use_no") > 1
    )
    first_failures = get_first_per_key(
        union_by_name([duplicates, _invalid_record_claims(file_counts, batch_size)]),
        ["object_key"],
        ["record_no"],
    )
    return Load(
        records,
        file_counts,
        conflict_candidates,
        _stage_rejected_batches(file_counts, first_failures, batch_size),
        specs,
        batch_size,
    )


def _stage_file_counts(records: DataFrame) -> DataFrame:
    """Stage each file's record count and first invalid and malformed record numbers, computed in a single pass."""
    error = col("fault")
    return stage(
        count_per_file(
            records, first_faulty=error.isNotNull(), first_malformed=error == MALFORMED
        ),
        "files",
    )


def _invalid_record_claims(file_counts: DataFrame, batch_size: int) -> DataFrame:
    """Return each file's first malformed or null-id record as an always-rejected claim. Nothing after it can load."""
    first_invalid = col("first_faulty")
    return file_counts.filter(first_invalid.isNotNull()).select(
        "object_key",
        ceil(first_invalid / batch_size).alias("batch_no"),
        first_invalid.alias("record_no"),
        when(first_invalid == col("first_malformed"), MALFORMED)
        .otherwise(NULL_ID)
        .alias("claim"),
        lit(True).alias("refused"),
    )


def _stage_rejected_batches(
    file_counts: DataFrame, first_failures: DataFrame, batch_size: int
) -> SparseSide:
    first_failures = first_failures.select(*_RECORD_KEY, "claim").toDF(
        "object_key", "lost_from", "bad_record", "cause"
    )
    batch_numbers = explode(
        sequence("lost_from", ceil(col("record_count") / batch_size))
    )
    # Files without a failure yield no rows. An inner join might broadcast all files instead of the few failures.
    rejected_batches = file_counts.join(first_failures, "object_key", "left").select(
        *first_failures.columns, batch_numbers.alias("batch_no")
    )
    return SparseSide.stage(rejected_batches, "lost_batches")
