"""Join a large DataFrame to a lookup that matches few of its rows, avoiding a shuffle for most unmatched rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from hireloom.operators.shaping import union_by_name
from hireloom.scratch import stage_with_count

MAX_BROADCAST_ROWS = 200_000
# 134 million bits. With 10 million keys, about 1 in 14 unmatched rows is a false positive and is still shuffled.
MAX_BLOOM_FILTER_WORDS = 1 << 21


@dataclass(frozen=True)
class SparseSide:
    """The lookup side of a sparse join: staged, narrow ``rows`` and their ``count``."""

    rows: DataFrame
    count: int

    @classmethod
    def stage(cls, df: DataFrame, label: str) -> "SparseSide":
        return cls(*stage_with_count(df, label))

    def add_to(self, df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
        """Left-join this side's ``column`` onto ``df`` by ``keys``. Unmatched rows get null.

        If this side is too large to broadcast, a bounded-size Bloom filter with one bit set per key is broadcast
        instead. Only rows that pass the filter take part in the sort-merge join.
        """
        lookup = self.rows.select(*keys, column)
        if self.count <= MAX_BROADCAST_ROWS:
            return df.join(broadcast(lookup), list(keys), "left")
        joined = self.sift(df, keys).join(lookup.hint("merge"), list(keys), "left")
        return union_by_name([self.sift(df, keys, caught=False), joined])

    def sift(
        self, df: DataFrame, keys: Sequence[str], caught: bool = True
    ) -> DataFrame:
        """Return the rows that pass this side's Bloom filter (no false negatives), or the rest if ``caught=False``."""
        key_hash = xxhash64(*keys)
        word_index = pmod(
            shiftright(key_hash, 6),
            lit(min(self.count // 2 + 1, MAX_BLOOM_FILTER_WORDS)),
        )
        mask = call_function(
            "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
        )
        word_col = f"_{keys[0]}_word"
        bits_col = f"_{keys[0]}_bits"
        bloom_filter = self.rows.groupBy(word_index.alias(word_col)).agg(
            bit_or(mask).alias(bits_col)
        )
        probed = df.join(broadcast(bloom_filter), word_index == col(word_col), "left")
        return probed.filter(
            col(bits_col).bitwiseAND(mask).eqNullSafe(mask) == caught
        ).drop(word_col, bits_col)
