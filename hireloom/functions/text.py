"""Normalization and sorting of names and labels."""

from pyspark.sql import Column
from pyspark.sql.functions import col, collate, lower, regexp_replace, trim


def folded(text: Column) -> Column:
    """Lowercase, trim and collapse repeated spaces. Accents and other whitespace are preserved."""
    return regexp_replace(trim(lower(text)), "  +", " ")


def dictionary_sort_keys(*columns: str) -> list[Column]:
    """Build sort keys using English collation ('apple' before 'Banana'), with nulls last.

    Collation ties are broken by byte order, so rows with identical values stay together.
    """
    return [
        key.asc_nulls_last()
        for name in columns
        for key in (collate(name, "en_USA"), col(name))
    ]
