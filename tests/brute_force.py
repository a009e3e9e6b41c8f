"""Sequential pure-Python reference implementation of the import rule, used to verify the Spark jobs."""

import re
from collections.abc import Mapping
from itertools import batched

from hireloom.functions.values import NULL_MARKERS
from tests.builders import as_bytes

COLUMN_COUNTS = {"departments": 2, "jobs": 2, "hired_employees": 5}
MALFORMED = object()


def table_of(key: str) -> str | None:
    stem = key.rpartition("/")[2].replace(".csv", "")
    return stem if key.endswith(".csv") and stem in COLUMN_COUNTS else None


def parse_csv(content: bytes, width: int) -> list[list[str | None]] | str:
    """Parse CSV content into lists of fields, or return an error code if the file is unreadable."""
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return "invalid_utf8"
    records, fields, line, state = [], [""], "", "start"
    for char in text + "\n":
        if state == "quoted":
            state = "closed" if char == '"' else "quoted"
            fields[-1] += "" if char == '"' else char
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char in "\r\n":
            records += [fields] if line.strip(" \t") else []
            fields, line, state = [""], "", "start"
            continue
        else:
            fields[-1] += char
            state = "plain"
        line += char
    if state == "quoted":
        return "unclosed_quote"
    if any(len(record) > width for record in records):
        return "too_many_fields"
    return [
        [
            None if text in NULL_MARKERS else text
            for text in [*record, *[""] * width][:width]
        ]
        for record in records
    ]


def parse_integer(text: str | None) -> int | object | None:
    if text is None:
        return None
    match = re.fullmatch(r" *([+-]?[0-9]+)(\.0*)? *", text)
    return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else MALFORMED


def load(
    files: Mapping[str, str | bytes], batch_size: int = 1000
) -> tuple[dict[str, list[tuple]], dict, dict]:
    """Import the files and return the rows per table, the loaded row count per data file, and each file's first bad record."""
    tables = {name: [] for name in COLUMN_COUNTS}
    committed_keys, rows_loaded, errors = set(), {}, {}
    for key in sorted(filter(table_of, files), key=str.encode):
        table, rows_loaded[key] = table_of(key), 0
        records = parse_csv(as_bytes(files[key]), COLUMN_COUNTS[table])
        for batch in batched([] if isinstance(records, str) else records, batch_size):
            rows = [
                tuple(
                    text if index in (1, 2) else parse_integer(text)
                    for index, text in enumerate(r)
                )
                for r in batch
            ]
            batch_keys = set()
            for record_no, row in enumerate(rows, rows_loaded[key] + 1):
                unique_keys = [f"{table} id {row[0]}"] + [f"{table} label {row[1]}"] * (
                    len(row) == 2 and row[1] is not None
                )
                violations = ["malformed"] * (MALFORMED in row) + ["null_id"] * (
                    row[0] is None
                )
                violations += [
                    f"repeated {unique_key}"
                    for unique_key in unique_keys
                    if unique_key in committed_keys or unique_key in batch_keys
                ]
                if violations:
                    errors.setdefault(key, f"record {record_no}: {violations[0]}")
                batch_keys.update(unique_keys)
            if key in errors:
                break
            committed_keys |= batch_keys
            tables[table] += rows
            rows_loaded[key] += len(rows)
    return tables, rows_loaded, errors
