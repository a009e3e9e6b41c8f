"""Regex-based parsing of the CSV dialect used in deliveries.

A field that starts with a quote may contain delimiters and line breaks, a doubled quote in it is an escaped quote, and
text after its closing quote is appended. Other quotes and all backslashes are literal, and nothing is trimmed.
Spark's CSV reader differs on several of these points, cannot number records, and hides invalid UTF-8 and unclosed
quotes. Every repeated group below is possessive, so matching takes linear time and constant stack at any file size.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    substr,
    try_element_at,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

_QUOTED_CONTENT = r'(?>[^"]*)(?:""[^"]*)*+'
_OPTIONAL_BOM = rf"(?:\A{BYTE_ORDER_MARK})?+"
_BLANK_LINES = r"(?:[ \t]*+[\r\n])*+(?![ \t]*+\z)"
_RECORD_END = r"(?![^\r\n])"


def _field_pattern(delimiter: str) -> str:
    """Build the regex for a field: an optional quoted section, then literal text up to a delimiter or line break."""
    return rf'(?>(?:(?!")|"{_QUOTED_CONTENT}")[^{delimiter}\r\n]*)'


def _record_pattern(delimiter: str, quantifier: str = "*") -> str:
    """Build the regex for a record: one field, plus as many more as ``quantifier`` allows."""
    return f"{_field_pattern(delimiter)}(?:[{delimiter}]{_field_pattern(delimiter)}){quantifier}+"


# Regex template for a complete record; %d is the maximum number of delimiters.
_BOUNDED_RECORD = _record_pattern(",", "{0,%d}") + _RECORD_END


def strip_byte_order_mark(text: Column) -> Column:
    """Remove one leading byte order mark, if present."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def quotes_are_closed(text: Column, delimiter: str = ",") -> Column:
    """Check whether every quoted field in the text is closed."""
    record_pattern = _record_pattern(delimiter)
    return text.rlike(rf"\A{record_pattern}(?:[\r\n]{record_pattern})*+\z")


def split_records(text: Column, delimiter: str = ",") -> Column:
    """Split a file's text into records, in order. LF, CRLF and CR end a record, and blank lines are skipped.

    A record with an unclosed quote stops at the end of its line.
    """
    record_pattern = rf"{_record_pattern(delimiter)}{_RECORD_END}|[^\r\n]+"
    return regexp_extract_all(
        text, lit(rf"\G{_OPTIONAL_BOM}{_BLANK_LINES}({record_pattern})"), 1
    )


def split_until_unclosed_quote(text: Column, delimiter: str) -> Column:
    """Split a block of lines into records. A record with an unclosed quote consumes all remaining text."""
    return regexp_extract_all(
        text,
        lit(rf"\G{_BLANK_LINES}({_record_pattern(delimiter)}{_RECORD_END}|(?s:.+))"),
        1,
    )


def split_lines(text: Column) -> Column:
    """Split text into non-blank lines, ignoring quoting."""
    return regexp_extract_all(text, lit(rf"\G{_BLANK_LINES}([^\r\n]+)"), 1)


def split_until_malformed(text: Column, max_fields: Column) -> Column:
    """Split a file's text into records and validate them in the same pass.

    Stops at a record with an unclosed quote or more than ``max_fields`` fields; see :func:`ends_with_malformed_record`.
    """
    return _extract_until_malformed(
        text, max_fields, f"{_OPTIONAL_BOM}{_BLANK_LINES}({_BOUNDED_RECORD})"
    )


def split_into_chunks(
    text: Column, max_fields: Column, records_per_chunk: int
) -> Column:
    """Like :func:`split_until_malformed`, but return chunks of records that concatenate to the original text."""
    chunk_pattern = (
        f"{_OPTIONAL_BOM}(?:{_BLANK_LINES}{_BOUNDED_RECORD}){{1,{records_per_chunk}}}+"
    )
    blank_tail_pattern = rf"(?!\z){_OPTIONAL_BOM}[ \t\r\n]*+\z"
    return _extract_until_malformed(
        text, max_fields, f"({chunk_pattern}|{blank_tail_pattern})"
    )


def _extract_until_malformed(text: Column, max_fields: Column, pattern: str) -> Column:
    malformed_tail_pattern = f"{_OPTIONAL_BOM}{_BLANK_LINES}(?s:.+)"
    return regexp_extract_all(
        text,
        format_string(rf"\G(?:{pattern}|{malformed_tail_pattern})", max_fields - 1),
        1,
    )


def ends_with_malformed_record(parts: Column) -> Column:
    """Check whether a split stopped early. The sentinel is a trailing empty string, which is never a valid record."""
    return try_element_at(parts, lit(-1)).eqNullSafe("")


def first_record_length(text: Column) -> Column:
    """Return the length of the first record in characters, or null if it has an unclosed quote."""
    return length(regexp_substr(text, lit(rf"\A{_record_pattern(',')}{_RECORD_END}")))


def split_fields(record: Column, delimiter: str = ",") -> Column:
    """Split a record into fields without unquoting them."""
    field_pattern = lit(f"\\G[{delimiter}]({_field_pattern(delimiter)})")
    quote_aware_split = regexp_extract_all(
        concat(lit(delimiter), record), field_pattern, 1
    )
    return when(record.contains('"'), quote_aware_split).otherwise(
        split(record, f"\\{delimiter}")
    )


def unquote(field: Column) -> Column:
    """Remove a quoted field's enclosing quotes and unescape its doubled quotes."""
    # Each match is one segment inside the quotes, up to a doubled quote (unescaped) or the closing quote (dropped).
    segment_pattern = r'(?:\A"|\G(?<!\A)")([^"]*+)(?:(")(?=")|")'
    return when(
        field.startswith('"'), regexp_replace(field, segment_pattern, "$1$2")
    ).otherwise(field)


def quote_field(text: Column) -> Column:
    """Format text as a CSV field, quoting only when needed. Null becomes an empty field."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(f'[",\r\n{BYTE_ORDER_MARK}]'), quoted).otherwise(
        coalesce(text, lit(""))
    )
