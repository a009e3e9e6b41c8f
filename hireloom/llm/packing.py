"""Pack document pieces into training sequences using first-fit decreasing bin packing."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
)

from hireloom.llm.texts import map_texts

DOCUMENTS_PER_GROUP = 4096

# The low bits of a sequence id hold its index within the group; the remaining high bits hold the group id.
_SEQUENCE_ID_BITS = 32


class TournamentTree:
    """A binary tree over equal-capacity bins, where each node stores the maximum free space in its subtree."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._bins = 1
        self._room = [0, capacity]

    def place(self, size: int) -> tuple[int, int]:
        """Insert an item into the first bin that fits it. Return the bin index and the item's offset in that bin."""
        if size is None or not 0 < size <= self._capacity:
            raise ValueError(
                f"a piece's length must be 1 to {self._capacity}, not {size}"
            )
        if self._room[1] < size:
            self._double()
        free_space, node = self._room, 1
        while node < self._bins:
            node = 2 * node + (free_space[2 * node] < size)
        placement = node - self._bins, self._capacity - free_space[node]
        free_space[node] -= size
        while node > 1 and free_space[node // 2] != (
            max_free := max(free_space[node], free_space[node ^ 1])
        ):
            node //= 2
            free_space[node] = max_free
        return placement

    def _double(self) -> None:
        leaves = self._room[self._bins :] + [self._capacity] * self._bins
        self._bins *= 2
        self._room = free_space = [0] * self._bins + leaves
        for node in range(self._bins - 1, 0, -1):
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])


def choose_group_count(
    documents: DataFrame, documents_per_group: int = DOCUMENTS_PER_GROUP
) -> int:
    """Return the number of packing groups. A few thousand documents per group are enough to keep padding low."""
    return max(1, -(-documents.count() // documents_per_group))


def pack_pieces(
    pieces: DataFrame, capacity: int, groups: int, seed: int = 0
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` so that no sequence exceeds ``capacity``.

    Pieces need a ``doc_id``, a ``start`` and a ``length`` of 1 to ``capacity``. A seeded hash partitions them into
    ``groups``, so input order, sources and duplicates cannot cause skew. Spark sorts each group by descending
    length and streams its pieces through a tournament tree; only that tree is held in memory.

    Input columns are preserved, except that ``sequence_id`` and ``offset`` are overwritten. Ties are broken by
    ascending id (nulls first), then by a hash of the other columns, so task retries are deterministic. Duplicate rows
    are packed separately. Sequence ids are unique but not consecutive.
    """
    group = pmod(xxhash64(lit(seed), "doc_id", "start"), lit(groups))
    grouped_df = pieces.drop("sequence_id", "offset").select(
        group.alias("group"), struct("*").alias("piece")
    )
    fields = grouped_df.schema["piece"].dataType
    hashable_columns = [
        col("piece")[field.name]
        for field in fields
        if "map<" not in field.simpleString()
    ]
    sort_keys = [
        "group",
        desc("piece.length"),
        "piece.doc_id",
        "piece.start",
        xxhash64(*hashable_columns),
    ]
    # Send only group ids and lengths to Python. The pieces stay in the JVM, which can spill them to disk.
    placement = map_texts(
        lambda: _FirstFitPacker(capacity).places,
        "sequence_id bigint, offset bigint",
        "group",
        "piece.length",
    )
    return (
        grouped_df.repartition("group")
        .sortWithinPartitions(*sort_keys)
        .withColumn("at", placement)
        .select("piece.*", "at.*")
    )


class _FirstFitPacker:
    """Packs a task's sorted pieces one group at a time."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._group = None
        self._tree = None

    def places(
        self, groups: Iterable[int], lengths: Iterable[int]
    ) -> Iterator[tuple[int, int]]:
        for group, length in zip(groups, lengths, strict=True):
            if group != self._group:
                self._group, self._tree = group, TournamentTree(self._capacity)
            sequence, offset = self._tree.place(length)
            yield group << _SEQUENCE_ID_BITS | sequence, offset


def assemble_sequences(
    packed_df: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence: ``sequence_id``, ``n_tokens``, piece ``offsets`` and ``ids``.

    Token ids are padded to ``capacity`` unless the token count is a power of two.
    """
    pieces = array_sort(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    padded = rpad(ids, 4 * padded_length, lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )
