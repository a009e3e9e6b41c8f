"""A Bloom filter stored as a table, so its size is not limited by a single process or broadcast.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): all bits for a key are in one 64-bit word. Building
it takes one aggregation, and a lookup takes one equi-join.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# Four keys per word and six bits per key give a false positive rate of about 0.4%.
KEYS_PER_WORD = 4
BITS_PER_KEY = 6


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter backed by a DataFrame.

    ``words`` has the columns ``word`` (an index less than ``word_count``) and ``bits``. All-zero words are omitted.
    """

    words: DataFrame
    word_count: int

    @classmethod
    def build(cls, df: DataFrame, key: str) -> "BloomFilter":
        """Build a filter over the ``key`` column, sized for the row count."""
        word_count = df.count() // KEYS_PER_WORD + 1
        words = df.groupBy(_word_index(key, word_count)).agg(
            bit_or(_bit_mask(key)).alias("bits")
        )
        return cls(words.sortWithinPartitions("word"), word_count)

    def screen(self, df: DataFrame, key: str, flag_column: str) -> DataFrame:
        """Add a membership flag that is true for every key in the filter, with rare false positives."""
        joined = df.select("*", _word_index(key, self.word_count)).join(
            self.words, "word", "left"
        )
        return joined.select(
            *df.columns,
            col("bits")
            .bitwiseAND(_bit_mask(key))
            .eqNullSafe(_bit_mask(key))
            .alias(flag_column)
        )


def _word_index(key: str, word_count: int) -> Column:
    return pmod(xxhash64(key), lit(word_count)).alias("word")


def _bit_mask(key: str) -> Column:
    key_hash = xxhash64(lit("bits"), key)
    one = lit(1).cast("bigint")
    positions = (
        shiftrightunsigned(key_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(BITS_PER_KEY)
    )
    return reduce(
        lambda mask, bit: mask.bitwiseOR(bit),
        (call_function("shiftleft", one, position) for position in positions),
    )
