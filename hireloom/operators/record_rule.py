"""Record-level key validation for imports that reject invalid records individually and load the rest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from hireloom.operators.keys import DuplicateCandidates, filter_duplicate_candidates
from hireloom.operators.records import LOAD_ORDER, is_record, is_well_typed
from hireloom.operators.shaping import union_by_name
from hireloom.operators.skew import join_groups, summarise_groups
from hireloom.operators.sparse_join import SparseSide

LOADED = "loaded"
REPEATED_ID = "repeated_id"
REPEATED_LABEL = "repeated_label"

LINEAGE_COLUMNS = (*LOAD_ORDER, "table_name")


def _flag_duplicates(
    records: DataFrame, candidates: DataFrame, key_columns: list[str], flag_column: str
) -> DataFrame:
    """Flag every occurrence of a key after the first. ``candidates`` must include all records with a duplicated key."""
    position = struct(*LOAD_ORDER)
    first_occurrences = summarise_groups(
        candidates, key_columns, F.min(position).alias("_first"), min_size=2
    )
    is_duplicate = coalesce(position > col("_first"), lit(False))
    return join_groups(records, first_occurrences, LOAD_ORDER, "left").select(
        *records.columns, is_duplicate.alias(flag_column)
    )


def flag_duplicate_ids(
    records: DataFrame,
    within: str = "table_name",
    suspects: DuplicateCandidates | None = None,
) -> DataFrame:
    """Return staged, well-typed records, flagging those that duplicate an earlier id ``within`` their table or file."""
    well_typed = records.filter(is_well_typed())
    candidates = filter_duplicate_candidates(well_typed, [within], suspects=suspects)
    return _flag_duplicates(well_typed, candidates, [within, "id"], REPEATED_ID)


def find_duplicate_labels(records: DataFrame, within: str = "table_name") -> DataFrame:
    """Return staged, well-typed records that duplicate an earlier label ``within`` their table or file."""
    labelled = records.filter(is_well_typed() & col("unique_label").isNotNull())
    return _flag_duplicates(
        labelled, labelled, [within, "unique_label"], REPEATED_LABEL
    ).filter(REPEATED_LABEL)


def find_rejected_records(
    records: DataFrame,
    within: str = "table_name",
    suspects: DuplicateCandidates | None = None,
) -> DataFrame:
    """Return rejected staged records with a ``verdict``: their fault, ``repeated_id`` or ``repeated_label``.

    Ids are checked against all earlier well-typed records, but labels only against earlier loaded records. If
    ``suspects`` is precomputed, ``records`` can be limited to the subset that needs validation.
    """
    id_checked = flag_duplicate_ids(records, within, suspects)
    rejections = [
        (records.filter(col("fault").isNotNull()), col("fault")),
        (id_checked.filter(REPEATED_ID), lit(REPEATED_ID)),
        (
            find_duplicate_labels(id_checked.filter(~col(REPEATED_ID)), within),
            lit(REPEATED_LABEL),
        ),
    ]
    return union_by_name(
        df.select(*records.columns, reason.alias("verdict"))
        for df, reason in rejections
    )


def add_verdict(records: DataFrame, rejected: DataFrame) -> DataFrame:
    """Add a ``verdict`` to every record, defaulting to ``loaded`` for records not in ``rejected``."""
    verdicts = SparseSide.stage(rejected.select(*LOAD_ORDER, "verdict"), "verdicts")
    return verdicts.add_to(records.filter(is_record()), LOAD_ORDER, "verdict").fillna(
        {"verdict": LOADED}
    )
