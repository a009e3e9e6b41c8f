"""Detection of rare duplicate keys in large datasets without shuffling every key.

Ids are aggregated into a bitmap, with 64 consecutive ids per word. Ids within a file are mostly sequential, so a task
shuffles about one row per 64 records, and at most one row per record.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    shiftright,
    when,
)

from hireloom.operators.records import LOAD_ORDER, is_well_typed, unique_label
from hireloom.operators.shaping import union_by_name
from hireloom.operators.skew import (
    GROUP_SIZE,
    Groups,
    join_groups,
    join_null_safe,
    stage_groups,
)
from hireloom.operators.sparse_join import MAX_BROADCAST_ROWS
from hireloom.schema import TableSpec

MAX_ID_RANGES = 64
MAX_LISTED_IDS = 10_000
# Materializing candidates to avoid full scans only pays off when they are a small fraction of the records.
MAX_CANDIDATE_FRACTION = 1 / 3

_ID_RANGE_BITS = 26


@dataclass(frozen=True)
class DuplicateCandidates:
    """Staged bitmap ``words`` that contain potentially duplicated ids.

    If ``are_few`` is true, the words are broadcast and most records are not candidates.
    """

    words: Groups
    are_few: bool


def find_duplicate_candidates(
    records: DataFrame, within: Sequence[str], taken: DataFrame | None = None
) -> DuplicateCandidates:
    """Build the candidate id bitmap for :func:`flag_duplicate_candidates` in one pass over the records."""
    word_key = [*within, "_word"]
    id_bits = _add_bitmap_columns(records).select(
        *word_key, "_bit", lit(0).alias("_taken")
    )
    if taken is not None:
        existing_bits = join_null_safe(
            _add_bitmap_columns(taken),
            id_bits.select(*word_key).distinct(),
            word_key,
            "left_semi",
        )
        id_bits = union_by_name(
            [
                id_bits,
                existing_bits.select(*word_key, "_bit", col("_bit").alias("_taken")),
            ]
        )

    # Ids that cancel out under XOR occur an even number of times. If one extra occurrence of each accounts for the
    # row count, no other id is duplicated.
    row_count = count("*")
    seen_mask = bit_or("_bit")
    even_mask = seen_mask.bitwiseXOR(bit_xor("_bit"))
    candidate_mask = when(
        row_count == bit_count(seen_mask) + bit_count(even_mask), even_mask
    ).otherwise(seen_mask)
    words = id_bits.groupBy(*word_key).agg(
        row_count.alias(GROUP_SIZE),
        candidate_mask.alias("_suspects"),
        bit_or("_taken").alias("_taken"),
        (bit_count(seen_mask) - bit_count(candidate_mask)).alias("_clear"),
    )

    observation = Observation()
    has_candidates = col("_suspects") != 0
    mostly_unique = F.sum("_clear") >= (1 - MAX_CANDIDATE_FRACTION) * F.sum(GROUP_SIZE)
    should_broadcast = (
        mostly_unique & (count_if(has_candidates) <= MAX_BROADCAST_ROWS)
    ).alias("are_few")
    staged = stage_groups(
        words.observe(observation, should_broadcast)
        .filter(has_candidates)
        .drop("_clear"),
        word_key,
    )
    if observation.get["are_few"]:
        return DuplicateCandidates(
            replace(staged, summaries=broadcast(staged.summaries)), are_few=True
        )
    return DuplicateCandidates(staged, are_few=False)


def filter_duplicate_candidates(
    records: DataFrame,
    within: Sequence[str],
    taken: DataFrame | None = None,
    suspects: DuplicateCandidates | None = None,
) -> DataFrame:
    """Return the records flagged by :func:`flag_duplicate_candidates`, keeping their ``is_taken`` flag."""
    return (
        flag_duplicate_candidates(records, within, taken, suspects)
        .filter("is_suspect")
        .drop("is_suspect")
    )


def flag_duplicate_candidates(
    records: DataFrame,
    within: Sequence[str],
    taken: DataFrame | None = None,
    suspects: DuplicateCandidates | None = None,
) -> DataFrame:
    """Set ``is_suspect`` on records whose non-null ``id`` is duplicated in the group defined by ``within``.

    An id that occurs three or more times can cause false positives in its bitmap word, so an exact check must follow.
    Records whose id exists in ``taken`` are also candidates, and only those are flagged ``is_taken``.
    To skip the aggregation, pass ``suspects`` precomputed from these records or a superset of them.
    """
    suspects = suspects or find_duplicate_candidates(records, within, taken)
    return (
        join_groups(_add_bitmap_columns(records), suspects.words, LOAD_ORDER, "left")
        .withColumns(
            {"is_suspect": _has_bit("_suspects"), "is_taken": _has_bit("_taken")}
        )
        .drop("_word", "_bit", "_suspects", "_taken", GROUP_SIZE)
    )


def split_records_to_validate(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of :func:`flag_duplicate_candidates` into records that need validation and the rest.

    Validation covers duplicate candidates, records with a fault or a label, and those that determine each file's
    length. The rest are well-typed and have unique keys, so they only need to be read again for the write.
    """
    has_fault_or_label = col("fault").isNotNull() | col("unique_label").isNotNull()
    needs_validation = col("is_suspect") | has_fault_or_label | col("last_in_part")
    return flagged.filter(needs_validation).drop("is_suspect"), flagged.filter(
        ~needs_validation
    ).drop("is_suspect")


def _add_bitmap_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "_word": shiftright("id", 6),
            "_bit": expr("shiftleft(1L, CAST(id & 63 AS INT))"),
        }
    )


def _has_bit(mask: str) -> Column:
    return col(mask).bitwiseAND(col("_bit")).eqNullSafe(col("_bit"))


def prune_by_id_buckets(table: DataFrame, records: DataFrame) -> DataFrame:
    """Filter ``table`` to the id ranges covered by ``records``, unless there are more than ``MAX_ID_RANGES``.

    Imported tables are roughly sorted by id, so the scan for a small batch skips nearly all row groups.
    """
    buckets = (
        records.dropna(subset="id")
        .groupBy(shiftright("id", _ID_RANGE_BITS))
        .agg(F.min("id"), F.max("id"))
    )
    id_ranges = buckets.take(MAX_ID_RANGES + 1)
    if len(id_ranges) > MAX_ID_RANGES:
        return table
    return table.filter(
        reduce(
            or_,
            (col("id").between(low, high) for _, low, high in id_ranges),
            lit(False),
        )
    )


def prune_by_id_ranges(table: DataFrame, records: DataFrame) -> DataFrame:
    """Like :func:`prune_by_id_buckets`, but for a few sparse ids, which are split into ranges at the widest gaps."""
    ids = sorted(
        row.id
        for row in records.select("id").dropna().distinct().take(MAX_LISTED_IDS + 1)
    )
    if not 0 < len(ids) <= MAX_LISTED_IDS:
        return prune_by_id_buckets(table, records)
    widest_gaps = sorted(pairwise(ids), key=lambda gap: gap[0] - gap[1])[
        : MAX_ID_RANGES - 1
    ]
    bounds = sorted([ids[0], ids[-1], *(bound for gap in widest_gaps for bound in gap)])
    return table.filter(
        reduce(
            or_,
            (
                col("id").between(low, high)
                for low, high in zip(bounds[::2], bounds[1::2])
            ),
        )
    )


def get_stored_keys(
    tables: Mapping[str, DataFrame], specs: Sequence[TableSpec], records: DataFrame
) -> DataFrame:
    """Return ``table_name``, ``id`` and ``unique_label`` for stored rows that may conflict with staged records."""

    def select_keys(spec: TableSpec) -> DataFrame:
        df = tables[spec.name].withColumn("table_name", lit(spec.name))
        if spec.label is None:
            df = prune_by_id_buckets(df, records.filter(col("table_name") == spec.name))
        return df.select("table_name", "id", unique_label([spec]).alias("unique_label"))

    return union_by_name(select_keys(spec) for spec in specs if spec.name in tables)


def find_key_conflict_candidates(
    records: DataFrame, stored: DataFrame | None = None, per_file: bool = False
) -> DataFrame:
    """Return potentially conflicting ids and labels of staged, well-typed records, with each record's position.

    ``claim`` is the key formatted for error messages. ``refused`` is true if the key already exists in ``stored``.
    With ``per_file``, keys only conflict within the same file.
    """
    within = ["table_name", "unique_label", *(["object_key"] if per_file else [])]
    existing_keys = None if stored is None else _explode_keys(stored)
    candidates = filter_duplicate_candidates(
        _explode_keys(records.filter(is_well_typed())), within, existing_keys
    )
    key = coalesce(
        concat(lit(" label "), "unique_label"),
        concat(lit(" id "), col("id").cast("string")),
    )
    qualified_key = concat("table_name", key).alias("claim")
    return candidates.select(
        "object_key",
        "batch_no",
        "record_no",
        qualified_key,
        col("is_taken").alias("refused"),
    )


def _explode_keys(df: DataFrame) -> DataFrame:
    """Emit one row per key: one for the id (with a null label) and one for the label, if present (with id 0)."""
    label = col("unique_label")
    null_label = lit(None).cast("string")
    labels = when(label.isNull(), array(null_label)).otherwise(array(null_label, label))
    exploded = df.withColumn("unique_label", explode(labels))
    return exploded.withColumn("id", when(label.isNull(), col("id")).otherwise(0))
