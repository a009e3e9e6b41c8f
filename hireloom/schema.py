"""Table definitions: schemas, keys and unique label columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()

# Metadata columns added to each record during import.
_RESERVED_COLUMNS = {
    *(
        "object_key",
        "last_modified",
        "table_name",
        "file_fault",
        "batch_no",
        "record_no",
    ),
    *("last_in_part", "fault", "unique_label", "lost_from", "kept"),
}


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema from the given column names and types, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """Definition of a target table for CSV imports.

    CSV fields map to ``schema`` by position. The integer column ``id`` is the primary key. ``label``, if set, names a
    string column whose non-null values must be unique.
    """

    name: str
    schema: StructType
    label: str | None = None

    def __post_init__(self) -> None:
        if any(field.dataType not in (BIGINT, TEXT) for field in self.schema):
            raise ValueError(f"{self.name}: columns must be bigint or string")
        if reserved := sorted(_RESERVED_COLUMNS.intersection(self.columns)):
            raise ValueError(
                f"{self.name}: an import needs the column names {reserved} for itself"
            )
        if "id" not in self.integer_columns:
            raise ValueError(f"{self.name}: a bigint column 'id' is required")
        if self.label is not None and (
            self.label not in self.columns or self.label in self.integer_columns
        ):
            raise ValueError(
                f"{self.name}: label {self.label!r} is not a string column"
            )

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.columns if name != "id"]

    @property
    def integer_columns(self) -> list[str]:
        return [field.name for field in self.schema if field.dataType == BIGINT]


def merge_column_types(specs: Sequence[TableSpec]) -> dict[str, DataType]:
    """Merge the column types of all tables by name, so one DataFrame can hold the records of an entire delivery."""
    merged: dict[str, DataType] = {}
    for spec in specs:
        for field in spec.schema:
            if merged.setdefault(field.name, field.dataType) != field.dataType:
                raise ValueError(
                    f"column {field.name!r} has different types in different tables"
                )
    return merged


DEPARTMENTS = TableSpec("departments", build_schema(id=BIGINT, name=TEXT), label="name")
JOBS = TableSpec("jobs", build_schema(id=BIGINT, title=TEXT), label="title")
HIRES = TableSpec(
    "hired_employees",
    build_schema(
        id=BIGINT, name=TEXT, datetime=TEXT, department_id=BIGINT, job_id=BIGINT
    ),
)

LOOKUPS = (DEPARTMENTS, JOBS)
HIRING_TABLES = (DEPARTMENTS, JOBS, HIRES)

# Maps each foreign key column in the hires table to its lookup table. Referential integrity is not enforced.
LOOKUP_BY_FOREIGN_KEY = {"department_id": DEPARTMENTS, "job_id": JOBS}

FEED_TABLE = "hire_feed"
FEED_SCHEMA = StructType(
    build_schema(message_id=BIGINT, received_at=TIMESTAMP, sender=TEXT).fields
    + HIRES.schema.fields
)

OBJECTS_TABLE = "bucket_objects"
UPLOADS_TABLE = "hand_uploads"
OBJECTS_SCHEMA = build_schema(
    object_key=TEXT, last_modified=TIMESTAMP, content=BinaryType()
)

DECLARED_SCHEMAS = {
    **{spec.name: spec.schema for spec in HIRING_TABLES},
    FEED_TABLE: FEED_SCHEMA,
    OBJECTS_TABLE: OBJECTS_SCHEMA,
    UPLOADS_TABLE: OBJECTS_SCHEMA,
}

BATCH_SIZE = 1000
REPORT_YEAR = 2021
