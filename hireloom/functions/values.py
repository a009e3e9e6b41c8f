"""Column expressions for parsing CSV fields and comparing values."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, from_json, lit, substring_index, when

# Strings treated as null; these match the default NA values in pandas.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_INTEGER = r"^ *[+-]?\d+(?:\.0*)? *\z"


def null_if_marker(text: Column) -> Column:
    """Replace null markers with null, leaving other text unchanged. Text is not trimmed before matching."""
    return when(~text.isin(*NULL_MARKERS), text)


def looks_like_integer(text: Column) -> Column:
    """Check whether the text represents an integer of any size, such as ``7``, `` 7``, ``007`` or ``7.0``."""
    return text.rlike(_INTEGER)


def to_integer(text: Column) -> Column:
    """Parse the text as a 64-bit integer, or return null if it is not one."""
    return when(
        looks_like_integer(text), substring_index(text, ".", 1).try_cast("bigint")
    )


def differing_fields(
    before: Column, after: Column, field_names: Sequence[str]
) -> Column:
    """Return the comma-separated names of the fields that differ between two structs, using null-safe equality."""
    return concat_ws(
        ",",
        *(when(~before[name].eqNullSafe(after[name]), name) for name in field_names)
    )


def large_array_literal(values: Sequence, data_type: str) -> Column:
    """Build an array literal from a single JSON string. ``F.lit`` would make one JVM call per element."""
    return from_json(lit(json.dumps(values)), data_type)
