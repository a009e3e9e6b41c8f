"""Apply the hire change feed. Each message carries a full record and may be duplicated or arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from hireloom.operators.shaping import union_by_name
from hireloom.operators.skew import get_last_per_key, filter_by_matching_keys
from hireloom.schema import HIRES

MESSAGE_ORDER = ("received_at", "message_id")


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest message per non-null hire id, with the hire columns, ``received_at`` and ``message_id``."""
    keyed_messages = feed.filter(col("id").isNotNull()).select(
        *HIRES.columns, *MESSAGE_ORDER
    )
    return get_last_per_key(keyed_messages, ["id"], MESSAGE_ORDER)


def filter_unapplied_messages(latest: DataFrame, applied: DataFrame) -> DataFrame:
    """Return messages that are newer than the one already applied to their id, or whose id has none applied."""
    order_key = struct(*MESSAGE_ORDER)
    joined = latest.join(
        filter_by_matching_keys(applied, latest, "id").select(
            "id", order_key.alias("_applied")
        ),
        "id",
        "left",
    )
    return joined.filter(col("_applied").isNull() | (order_key > col("_applied"))).drop(
        "_applied"
    )


def signed_changes(
    corrections: DataFrame, stored: DataFrame, applied: DataFrame
) -> DataFrame:
    """Return corrections as deltas to hire counts: ``weight`` 1 for each new row and -1 for each row it replaces.

    The replaced row is the id's ``applied`` correction, falling back to its ``stored`` row. Summing the weights updates
    a report incrementally, processing only the corrected ids. ``stored`` needs only the rows and columns that the
    report counts.
    """
    corrected_ids = corrections.select("id")
    newly_corrected_ids = corrected_ids.join(applied, "id", "left_anti")
    replaced = union_by_name(
        [
            stored.join(newly_corrected_ids, "id", "left_semi"),
            applied.join(corrected_ids, "id", "left_semi"),
        ]
    )
    weighted_dfs = ((corrections, 1), (replaced, -1))
    return union_by_name(
        df.select(*stored.columns, lit(weight).alias("weight"))
        for df, weight in weighted_dfs
    )
