"""Group near-duplicate labelled examples so that heavily duplicated text counts only once in training.

Uses MinHash LSH because a few edits per hundred words are enough to exceed the SimHash Hamming distance threshold,
even though the edited text still shares nearly all its words with the original.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode
from xxhash import xxh3_64_intdigest

from hireloom.llm.texts import map_texts
from hireloom.operators.components import connected_components

_SHINGLE_WORDS = 3
# Texts sharing 90% of their shingles almost always collide in at least one band; those sharing a third rarely do.
_BANDS, _HASHES_PER_BAND = 16, 8
_MULTIPLIERS = np.array(
    [xxh3_64_intdigest(b"", seed) | 1 for seed in range(_BANDS * _HASHES_PER_BAND)],
    np.uint64,
)
_SHINGLES_PER_STEP = 512


def with_near_duplicate_groups(examples: DataFrame, label: str) -> DataFrame:
    """Add a ``group`` id shared by near-duplicates with the same ``label``, a small non-negative integer.

    Expects a training sample with a binary ``text`` column and a unique, non-negative ``example`` id.
    """
    bands = map_texts(
        lambda: partial(map, _compute_band_hashes), "array<bigint>", "text", label
    )
    components = connected_components(
        examples.select(col("example").alias("a"), explode(bands).alias("b"))
    )
    return examples.join(
        broadcast(components.toDF("example", "group").filter("example >= 0")), "example"
    )


def _compute_band_hashes(text: bytes, label: int) -> list[int]:
    """Return one hash per MinHash band. Hashes are negative so they cannot collide with example ids."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(_SHINGLE_WORDS, len(words))))),
    )
    hashes = np.fromiter(map(xxh3_64_intdigest, shingles), np.uint64)
    signature = np.full_like(_MULTIPLIERS, np.iinfo(np.uint64).max)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        signature = np.minimum(
            signature,
            np.outer(hashes[start : start + _SHINGLES_PER_STEP], _MULTIPLIERS).min(
                axis=0
            ),
        )
    return [
        ~(xxh3_64_intdigest(band.tobytes(), label) >> 1)
        for band in signature.reshape(_BANDS, -1)
    ]
