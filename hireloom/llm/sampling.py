"""Bounded-size sampling for model fitting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64


def bounded_sample(df: DataFrame, key: str, size: int, population: int) -> DataFrame:
    """Deterministically sample at most ``size`` of roughly ``population`` rows by hashing ``key``.

    Returns all rows if there are at most ``size``. The pre-filter avoids sending a full sample from every task.
    """
    hash_bucket = pmod(xxhash64(key), lit(max(population, 1)))
    return (
        df.filter(hash_bucket < 2 * size).orderBy(hash_bucket, *df.columns).limit(size)
    )
