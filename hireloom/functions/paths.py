"""Column expressions for parsing object storage keys."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, substring_index, when

CSV_SUFFIX = ".csv"


def is_csv(object_key: Column) -> Column:
    """Check whether the key ends in ``.csv`` (case-sensitive)."""
    return object_key.endswith(CSV_SUFFIX)


def file_name(object_key: Column) -> Column:
    """Return the key's last path segment."""
    return substring_index(object_key, "/", -1)


def csv_stem(object_key: Column) -> Column:
    """Return the file name with every ``.csv`` removed, or null if the key does not end in ``.csv``."""
    return when(is_csv(object_key), replace(file_name(object_key), lit(CSV_SUFFIX)))
