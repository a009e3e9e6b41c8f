"""Determine whether a block of lines starts inside a quoted field, without scanning the file from the beginning.

Each block is parsed for both possible initial states: inside and outside quotes. Chaining these state transitions in
file order, with one small row per block, resolves the actual state (see Ge et al., SIGMOD 2019).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, lag


def add_quote_state(blocks: DataFrame) -> DataFrame:
    """Add ``starts_inside`` and ``ends_inside`` to the blocks of each ``object_key``, ordered by ``start``.

    ``opens`` is true if a block ends inside quotes when it starts outside them. ``stays_open`` is true if it ends
    inside quotes when it starts inside them.
    """
    # A block with the same end state for both initial states resets the state. Later blocks keep or toggle it.
    file_window = Window.partitionBy("object_key").orderBy("start")
    segment_id = count_if(col("opens") == col("stays_open")).over(file_window)
    toggle_count = count_if("opens").over(
        Window.partitionBy("object_key", "stretch").orderBy("start")
    )
    return (
        blocks.withColumn("stretch", segment_id)
        .withColumn("ends_inside", toggle_count % 2 == 1)
        .withColumn(
            "starts_inside", lag("ends_inside", default=False).over(file_window)
        )
        .drop("stretch")
    )
