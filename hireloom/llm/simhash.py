"""Group near-duplicate documents by their SimHash fingerprints."""

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, struct, to_json, xxhash64
from xxhash import xxh64_intdigest

from hireloom.llm.corpus import DOCUMENT_KEY, Corpus, unique_column_name
from hireloom.llm.hamming import ROWS_PER_BUCKET, find_near_duplicate_edges
from hireloom.llm.texts import map_texts, to_utf8_bytes
from hireloom.operators.components import connected_components
from hireloom.operators.skew import (
    join_groups,
    stage_groups,
    summarise_groups,
    add_group_summary,
)
from hireloom.scratch import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_SHINGLES_PER_COUNT = 2**16 - 1


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    Shingles are ``shingle_words`` consecutive ASCII-lowercased words, including duplicates; a shorter text forms one
    shingle. A bit is set if it is set in more than half of the shingles' XXH64 hashes. Text with no words hashes to 0.
    """
    return map_texts(
        lambda: partial(map, partial(_simhash, width=shingle_words)),
        "bigint",
        to_utf8_bytes(text),
    )


def _simhash(text: bytes, width: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[shift:] for shift in range(min(width, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_COUNT):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_COUNT].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def group_fingerprints(
    df: DataFrame,
    leader: Column,
    max_distance: int = MAX_DISTANCE,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Label each row with the minimum ``leader`` in the connected component of its ``fingerprint``.

    Edges connect fingerprints within Hamming distance ``max_distance``. Identical fingerprints are deduplicated
    first, so any number of duplicates adds only one node to the graph.
    """
    df = stage(df, "fingerprints")
    distinct_df = summarise_groups(
        df, ["fingerprint"], F.min(leader).alias("leader")
    ).summaries
    components = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance, rows_per_bucket)
    )
    linked_df = distinct_df.select("fingerprint", "leader").join(
        components.toDF("fingerprint", "component"), "fingerprint"
    )
    component_leaders = add_group_summary(
        stage(linked_df, "linked"),
        ["component"],
        F.min("leader").alias("reached"),
        spread_by=["fingerprint"],
    )
    relabelled_df = distinct_df.join(
        component_leaders.select("fingerprint", "reached"), "fingerprint", "left"
    )
    leaders = relabelled_df.withColumn("leader", coalesce("reached", "leader")).drop(
        "reached"
    )
    return join_groups(
        df, stage_groups(leaders, ["fingerprint"]), spread_by=df.columns
    ).drop("group_size")


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its component).

    Documents are grouped transitively when their fingerprints differ in at most ``max_distance`` bits. Null and empty
    texts have fingerprint 0 and are grouped normally; long texts are not truncated. Rows with null or duplicate ids
    are preserved, and ``component_id`` is null only if every id in the group is null. Other input columns are ignored.
    """
    fingerprints = documents.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(
        fingerprints, col("doc_id"), max_distance
    ).withColumnRenamed("leader", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`near_duplicate_groups` group, with its columns unchanged.

    Null ids sort last. Ties between rows with the same id are broken by a hash of their values.
    """
    corpus = Corpus.measure(documents)
    fingerprints = corpus.texts().select(
        *DOCUMENT_KEY, fingerprint("text", shingle_words).alias("fingerprint")
    )
    grouped_df = group_fingerprints(fingerprints, struct(*DOCUMENT_KEY), max_distance)
    deduplicated_df = corpus.without(
        grouped_df.filter(col("leader") != struct(*DOCUMENT_KEY))
    )
    if corpus.ids_are_unique:
        return deduplicated_df
    row_col = unique_column_name(deduplicated_df, "row")
    row_struct = struct("*")
    rows = deduplicated_df.select("doc_id", "text", row_struct.alias(row_col))
    return (
        rows.groupBy("doc_id", "text")
        .agg(min_by(row_col, xxhash64(to_json(row_col))).alias(row_col))
        .select(f"{row_col}.*")
    )
