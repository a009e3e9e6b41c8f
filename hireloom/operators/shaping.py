"""DataFrame reshaping helpers shared across jobs."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def add_columns_without_pushdown(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add or replace expensive columns, blocking predicate pushdown so downstream filters do not recompute them.

    Spark pushes a filter below a projection by inlining the projected expressions, so parsing would be repeated for
    every reference. A generator acts as a pushdown barrier, and this one emits exactly one row per input row.
    """
    projected = df.withColumns(dict(columns))
    passthrough_cols = [name for name in df.columns if name not in columns]
    return projected.select(*passthrough_cols, inline(array(struct(*columns))))
