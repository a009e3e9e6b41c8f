"""Parse hire timestamps as wall-clock time, ignoring both their UTC offset and the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    concat_ws,
    floor,
    format_string,
    last_day,
    lit,
    lower,
    lpad,
    ltrim,
    make_dt_interval,
    quarter,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    split,
    substring_index,
    trim,
    trunc,
    try_make_timestamp_ntz,
    when,
)

_DATE = r"\d{4}-\d\d-\d\d"
_CLOCK = r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"
_ISO_FORMAT = rf"^ *{_DATE}(?:{_CLOCK}{_ZONE}?)? *\z"
_WALL_CLOCK = rf"^(?!0000){_DATE}(?:{_CLOCK}(?={_ZONE}? *\z)|(?= *\z))"
_NUMERIC_ZONE = r"([+-])(\d\d):(\d\d) *\z"

_MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]
_MONTH_FIRST = r"^\d\d?/\d\d?/\d{4}\z"
_COMPACT = r"^\d{8}\z"
_MONTH_NAME = r"^[A-Za-z]{3} \d\d?, \d{4}\z"
_END_OF_DAY = rf"^{_DATE}[T ]24:00:00\z"
_EPOCH = r"(?i)^epoch\z"

# (pattern, replacement) pairs that normalize common date prefixes to year-month-day.
_LENIENT_DATE_REWRITES = (
    (_EPOCH, "1970-1-1"),
    (r"(?i)^(\d{4}-\d\d?-\d\d?)t", "$1 "),
    (r"^(\d{4})/(\d\d?)/", "$1-$2-"),
    (r"^(\d\d?)/(\d\d?)/(\d{4})(?!\d)", "$3-$1-$2"),
    (r"^(\d{4})(\d\d)(\d\d)", "$1-$2-$3"),
)
_LENIENT_CLOCK = r" (\d\d?):([0-5]\d)(?::([0-5]\d(?:\.\d{1,6})?))?(?: ([ap])m)?"
_LENIENT_ZONE = r" ?(?:z|utc|[+-](?:0\d|1[0-5])(?::?[0-5]\d)?)"
_LENIENT_TIMESTAMP = rf"(?i)^(?!0000)(\d{{4}})-(\d\d?)-(\d\d?)(?:{_LENIENT_CLOCK}(?:{_LENIENT_ZONE})?)?\z"


def hire_time(text: Column) -> Column:
    """Parse an ISO date or timestamp as ``timestamp_ntz``, ignoring its offset. Return null for any other text."""
    return regexp_substr(ltrim(text), lit(_WALL_CLOCK)).try_cast("timestamp_ntz")


def contains_year(text: Column, year: int) -> Column:
    """Prefilter on the year with no false negatives. Pushed down to the scan, so other years skip parsing."""
    return text.contains(f"{year:04d}-")


def is_in_year(text: Column, year: int) -> Column:
    """Check whether the text parses to a hire timestamp in the given year."""
    return contains_year(text, year) & (F.year(hire_time(text)) == year)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. A plain literal would be shifted by the process and session time zones."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def has_iso_format(text: Column) -> Column:
    """Check whether the text matches the ISO format, even if the date or time is out of range."""
    return text.rlike(_ISO_FORMAT)


def zone_minutes(text: Column) -> Column:
    """Return a trailing ``+HH:MM`` or ``-HH:MM`` UTC offset in signed minutes, or null if there is none."""
    sign, hours, minutes = (
        regexp_extract(text, _NUMERIC_ZONE, group) for group in (1, 2, 3)
    )
    total_minutes = hours.cast("int") * 60 + minutes.cast("int")
    return when(
        text.rlike(_NUMERIC_ZONE), when(sign == "-", -1).otherwise(1) * total_minutes
    )


def quarter_index(timestamp: Column) -> Column:
    """Return a calendar quarter index that is consecutive across years."""
    return F.year(timestamp) * 4 + quarter(timestamp) - 1


def quarter_end(day: Column) -> Column:
    """Return the last date of the calendar quarter containing ``day``."""
    return last_day(add_months(trunc(day, "quarter"), 2))


def year_and_quarter(index: Column) -> list[Column]:
    """Convert a :func:`quarter_index` to ``hire_year`` and ``hire_quarter`` columns."""
    return [
        floor(index / 4).cast("int").alias("hire_year"),
        (index % 4 + 1).alias("hire_quarter"),
    ]


def detect_date_format(text: Column) -> Column:
    """Return the name of the date format that trimmed text matches, or null. The date itself is not validated."""
    return (
        when(text.rlike(_END_OF_DAY), "end_of_day")
        .when(has_iso_format(text), "iso")
        .when(text.rlike(_MONTH_FIRST), "month_first")
        .when(text.rlike(_COMPACT), "compact")
        .when(text.rlike(_MONTH_NAME), "month_name")
        .when(text.rlike(_EPOCH), "epoch")
    )


def parse_timestamp_by_format(text: Column, fmt: Column) -> Column:
    """Parse trimmed text as wall-clock time using a format from :func:`detect_date_format`; null if invalid."""

    def build_iso_date(month: Column, day: Column, year: Column) -> Column:
        return concat_ws("-", year, lpad(month, 2, "0"), lpad(day, 2, "0"))

    year_part = text.substr(-4, 4)
    month_part, day_part = (
        substring_index(substring_index(text, "/", n), "/", -1) for n in (1, 2)
    )
    month_number = array_position(lit(_MONTHS), lower(text.substr(1, 3))).cast("string")
    iso_text = (
        when(fmt == "iso", text)
        .when(fmt == "month_first", build_iso_date(month_part, day_part, year_part))
        .when(
            fmt == "compact",
            build_iso_date(text.substr(5, 2), text.substr(7, 2), text.substr(1, 4)),
        )
        .when(
            fmt == "month_name",
            build_iso_date(
                month_number, substring_index(text.substr(5, 2), ",", 1), year_part
            ),
        )
        .when(fmt == "end_of_day", text.substr(1, 10))
        .when(fmt == "epoch", "1970-01-01")
    )
    return hire_time(iso_text) + make_dt_interval((fmt == "end_of_day").cast("int"))


def extract_timestamp_fields(text: Column) -> Column:
    """Extract fields from common timestamp formats for :func:`timestamp_from_fields`; null for any other text.

    Accepts ``epoch``, or a date like ``2021-7-4``, ``2021/7/4``, ``7/4/2021``, ``20210704`` or ``Jul 4, 2021``. A time
    like ``9:05`` or ``9:05:00.25 PM`` may follow, and then ``Z``, ``UTC`` or an offset like ``+05`` or ``+0530``.
    """
    text = trim(text)
    month = array_position(lit(_MONTHS), lower(text.substr(1, 3)))
    normalized = regexp_replace(
        text,
        lit(r"^[A-Za-z]{3} (\d\d?), (\d{4})(?![^ ])"),
        format_string("$2-%d-$1", month),
    )
    for pattern, replacement in _LENIENT_DATE_REWRITES:
        normalized = regexp_replace(normalized, pattern, replacement)
    matched = regexp_substr(normalized, lit(_LENIENT_TIMESTAMP))
    return split(
        regexp_replace(matched, _LENIENT_TIMESTAMP, "$1,$2,$3,0$4,0$5,0$6,$7"), ","
    )


def timestamp_from_fields(fields: Column) -> Column:
    """Build a wall-clock time from :func:`extract_timestamp_fields`; null if invalid. 24:00 is the next midnight."""
    year, month, day, hour, minute = (fields[i].cast("int") for i in range(5))
    second = fields[5].cast("decimal(8,6)")
    am_pm = lower(fields[6])
    hour_from_24h = when(
        (hour < 24) | (hour == 24) & (minute == 0) & (second == 0), hour
    )
    hour_from_12h = when(hour <= 12, hour % 12 + when(am_pm == "p", 12).otherwise(0))
    zero = lit(0)
    midnight = try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    hours = when(am_pm == "", hour_from_24h).otherwise(hour_from_12h)
    timestamp = midnight + make_dt_interval(zero, hours, minute, second)
    return when(F.year(timestamp) <= 9999, timestamp)
