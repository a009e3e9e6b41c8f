"""Decode bytes that may be UTF-8, UTF-16 or Windows-1252, without raising on any input.

Bytes are decoded as Latin-1 for regex matching, which maps each byte to one character.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    decode,
    encode,
    is_valid_utf8,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    substring,
    transform,
    translate,
    try_validate_utf8,
    when,
)

UTF_8 = "utf-8"
UTF_16LE = "utf-16le"
UTF_16BE = "utf-16be"
WINDOWS_1252 = "windows-1252"

# A UTF-16 file starts with a byte order mark, or with an ASCII character, which includes a zero byte.
UTF_16_START_PATTERNS = {
    UTF_16LE: r"(?s)\A(?:\xFF\xFE|.\x00)",
    UTF_16BE: r"\A(?:\xFE\xFF|\x00)",
}
# Matches up to the next line break. In UTF-16, the CR and LF bytes can also occur inside other code units.
REST_OF_LINE = {
    UTF_8: r"[^\r\n]*+",
    UTF_16LE: r"(?s:(?![\r\n]\x00)..?)*+",
    UTF_16BE: r"(?s:(?!\x00[\r\n])..?)*+",
}

_LATIN_1 = "ISO-8859-1"
_CONTROL_RANGE = bytes(
    byte for byte in range(0x80, 0xA0) if bytes([byte]).decode(WINDOWS_1252, "ignore")
)


def detect_encoding(content: Column) -> Column:
    """Detect UTF-16LE or UTF-16BE from the first two bytes, defaulting to UTF-8."""
    prefix = decode(substring(content, 1, 2), _LATIN_1)
    return coalesce(
        *(
            when(prefix.rlike(pattern), name)
            for name, pattern in UTF_16_START_PATTERNS.items()
        ),
        lit(UTF_8),
    )


def split_at_line_breaks(content: Column, encoding: Column, block_bytes: int) -> Column:
    """Split bytes into blocks of ``block_bytes`` (must be even), extending each to the end of its last line."""
    block_pattern = rf"(?s:.{{1,{block_bytes}}}+)"
    pattern = coalesce(
        *(
            when(encoding == name, block_pattern + rest)
            for name, rest in REST_OF_LINE.items()
        )
    )
    blocks = regexp_extract_all(decode(content, _LATIN_1), pattern, 0)
    return transform(blocks, lambda text: encode(text, _LATIN_1))


def decode_lines(content: Column, encoding: Column) -> Column:
    """Decode complete lines. For UTF-8 input, only the invalid lines fall back to Windows-1252."""

    def decode_with_fallback(line: Column) -> Column:
        as_windows_1252 = translate(
            line, _CONTROL_RANGE.decode(_LATIN_1), _CONTROL_RANGE.decode(WINDOWS_1252)
        )
        return coalesce(try_validate_utf8(_as_utf8(line)), as_windows_1252)

    return (
        when(encoding == UTF_16LE, _decode_utf16(content, UTF_16LE))
        .when(encoding == UTF_16BE, _decode_utf16(content, UTF_16BE))
        .when(is_valid_utf8(content.cast("string")), content.cast("string"))
        .otherwise(
            array_join(
                transform(_split_lines_and_breaks(content), decode_with_fallback), ""
            )
        )
    )


def count_non_utf8_lines(content: Column) -> Column:
    """Count the lines that are not valid UTF-8."""
    invalid_lines = F.filter(
        _split_lines_and_breaks(content), lambda line: ~is_valid_utf8(_as_utf8(line))
    )
    return when(is_valid_utf8(content.cast("string")), 0).otherwise(size(invalid_lines))


def ends_with_truncated_character(content: Column, encoding: Column) -> Column:
    """Check whether the content ends with an incomplete multi-byte character."""
    truncated_pattern = (
        r"(?:[\xC2-\xF4]|[\xE0-\xF4][\x80-\xBF]|[\xF0-\xF4][\x80-\xBF]{2})\z"
    )
    last_bytes = decode(
        substring(content, -least(length(content), lit(3)), 3), _LATIN_1
    )
    return when(encoding == UTF_8, last_bytes.rlike(truncated_pattern)).otherwise(
        length(content) % 2 == 1
    )


def _split_lines_and_breaks(content: Column) -> Column:
    return regexp_extract_all(decode(content, _LATIN_1), lit(r"[^\r\n]++|[\r\n]++"), 0)


def _as_utf8(latin1_text: Column) -> Column:
    return encode(latin1_text, _LATIN_1).cast("string")


def _decode_utf16(content: Column, encoding: str) -> Column:
    """Decode UTF-16, first replacing lone surrogates and partial code units with U+FFFD, as Spark fails on them."""
    code_unit = ".[{}]" if encoding == UTF_16LE else "[{}]."
    non_surrogate, high_surrogate, low_surrogate = map(
        code_unit.format, (r"^\xD8-\xDF", r"\xD8-\xDB", r"\xDC-\xDF")
    )
    repair_pattern = (
        rf"(?s)\G((?:{non_surrogate}|{high_surrogate}{low_surrogate})*+)..?"
    )
    replacement = "$1" + "\ufffd".encode(encoding).decode(_LATIN_1)
    sanitized = regexp_replace(decode(content, _LATIN_1), repair_pattern, replacement)
    return decode(encode(sanitized, _LATIN_1), encoding)
