"""Per-key aggregations and joins that stay parallel under data skew.

A window or a regular join shuffles all rows for a key into one task. These operators aggregate first, using Spark's
map-side partial aggregation, and salt hot keys when joining the result back to the input rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from hireloom.scratch import stage_with_metric
from hireloom.session import get_shuffle_partitions

GROUP_SIZE = "group_size"
ROWS_PER_SLICE = 10_000
# Maximum number of hot keys to broadcast. Any key beyond this limit holds less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``."""
    return _pick_per_key(df, keys, order_by, F.min)


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``."""
    return _pick_per_key(df, keys, order_by, F.max)


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_fn
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(struct(*order_by, *value_cols)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*df.columns)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns using null-safe equality. Supports inner joins and all left join types."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        and_,
        (col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()),
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def filter_by_matching_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join a large table to the keys in ``keys_df``. With few keys, the table is scanned but not shuffled."""
    return df.join(keys_df.select(key).distinct(), key, "left_semi")


@dataclass(frozen=True)
class Groups:
    """Staged per-key aggregates (``summaries``, including ``group_size``) and the size of the ``largest`` group."""

    summaries: DataFrame
    keys: Sequence[str]
    largest: int

    @property
    def has_hot_keys(self) -> bool:
        return self.largest > ROWS_PER_SLICE

    def hot_keys(self) -> DataFrame:
        """Return the keys and sizes of the largest groups, capped at ``MAX_HOT_KEYS`` so they can be broadcast."""
        hot_groups = self.summaries.filter(col(GROUP_SIZE) > ROWS_PER_SLICE).select(
            *self.keys, GROUP_SIZE
        )
        return broadcast(
            hot_groups.orderBy(desc(GROUP_SIZE), *self.keys).limit(MAX_HOT_KEYS)
        )

    def keyed_as(self, *names: str) -> "Groups":
        """Return a copy with the key columns renamed to ``names``."""
        renamed = self.summaries.withColumnsRenamed(
            dict(zip(self.keys, names, strict=True))
        )
        return replace(self, summaries=renamed, keys=names)


def stage_groups(summaries: DataFrame, keys: Sequence[str]) -> Groups:
    """Stage a DataFrame that has one row per key and a ``group_size`` column."""
    staged, max_group_size = stage_with_metric(summaries, "groups", F.max(GROUP_SIZE))
    return Groups(staged, keys, max_group_size or 0)


def summarise_groups(
    df: DataFrame, keys: Sequence[str], *summaries: Column, min_size: int = 1
) -> Groups:
    """Compute the row count and the given aggregates for each key with at least ``min_size`` rows."""
    aggregated = df.groupBy(*keys).agg(count("*").alias(GROUP_SIZE), *summaries)
    return stage_groups(aggregated.filter(col(GROUP_SIZE) >= min_size), keys)


def join_groups(
    df: DataFrame, groups: Groups, spread_by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's summary, salting hot keys.

    Rows with a hot key are salted by a hash of ``spread_by``, which should have high cardinality within the group, and
    the summary is replicated once per salt value. Falls back to an unsalted join when there are no hot keys.
    """
    summaries, keys = groups.summaries, groups.keys
    if not groups.has_hot_keys:
        return join_null_safe(df, summaries, keys, how)

    num_salts = least(
        ceil(col(GROUP_SIZE) / ROWS_PER_SLICE),
        lit(4 * get_shuffle_partitions(df.sparkSession)),
    )
    hot_keys = groups.hot_keys().select(*keys, num_salts.alias("_slices"))
    salt = coalesce(pmod(xxhash64(*spread_by), "_slices"), lit(0))
    salted_rows = join_null_safe(df, hot_keys, keys, "left").withColumn("_slice", salt)
    salted_summaries = summaries.withColumn(
        "_slice", explode(sequence(lit(0), num_salts - 1))
    )
    return join_null_safe(salted_rows, salted_summaries, [*keys, "_slice"], how).drop(
        "_slice", "_slices"
    )


def add_group_summary(
    df: DataFrame,
    keys: Sequence[str],
    *summaries: Column,
    spread_by: Sequence[str],
    min_size: int = 1,
    how: str = "inner",
) -> DataFrame:
    """Add ``group_size`` and per-key aggregates to each row, as a skew-resistant alternative to an unordered window.

    Rows in groups smaller than ``min_size`` are dropped, or kept with null aggregates when ``how="left"``.
    """
    return join_groups(
        df, summarise_groups(df, keys, *summaries, min_size=min_size), spread_by, how
    )


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table of any size that has one row per key."""
    key_counts = df.groupBy(*keys).agg(count("*").alias(GROUP_SIZE))
    return join_groups(
        df, stage_groups(join_null_safe(key_counts, lookup, keys, how), keys), spread_by
    ).drop(GROUP_SIZE)
