"""Read relational database tables over JDBC."""

import os
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from hireloom.errors import TableNotFoundError
from hireloom.session import is_local_mode

JDBC_PREFIX = "jdbc:"
MIN_ROWS_PER_CONNECTION = 10_000

_PARTITION_COLUMN_TYPES = ("smallint", "int", "bigint", "timestamp_ntz")
# Read credentials from environment variables to keep them out of process lists and shell histories.
_CREDENTIAL_ENV_VARS = {"user": "HIRELOOM_DB_USER", "password": "HIRELOOM_DB_PASSWORD"}


@dataclass(frozen=True)
class Database:
    """A JDBC URL, connection properties such as ``user``, and the maximum number of concurrent connections."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16


def database_at(url: str) -> Database:
    """Return a :class:`Database` for a JDBC URL, with credentials from environment variables."""
    return Database(
        url,
        {
            name: os.environ[env_var]
            for name, env_var in _CREDENTIAL_ENV_VARS.items()
            if env_var in os.environ
        },
    )


def create_embedded_database(spark: SparkSession) -> Database:
    """Create an in-memory Derby database for dry runs. It opens no port, so it only works in local mode."""
    if not is_local_mode(spark):
        raise ValueError("on a cluster, pass a database that all executors can reach")
    # Prevent Derby from writing a log file to the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database(
        f"jdbc:derby:memory:hireloom{uuid4().hex};create=true", connections=4
    )


@contextmanager
def connect(spark: SparkSession, database: Database) -> Iterator[JavaObject]:
    """Open a JDBC connection for metadata calls and statements that Spark's reader and writer do not support."""
    properties = spark._jvm.java.util.Properties()
    for name, value in database.properties.items():
        properties.setProperty(name, value)
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(database.url, properties)
    ) as connection:
        yield connection


def quote_identifier(connection: JavaObject, column: str) -> str:
    """Quote a column name the same way Spark does for this database."""
    quote_char = connection.getMetaData().getIdentifierQuoteString()
    return f"{quote_char}{column}{quote_char}"


def read_database_table(
    spark: SparkSession, database: Database, name: str
) -> DataFrame:
    """Read a table in parallel, in range partitions with equal row counts. ``name`` must match exactly.

    The partition column is ``id``, falling back to the first integer or timestamp column. No primary key is required.
    """
    properties = {**database.properties, "preferTimestampNTZ": "true"}
    with connect(spark, database) as connection:
        if name not in (table_names := list_table_names(connection)):
            raise TableNotFoundError(name, table_names)
        dtypes = spark.read.jdbc(database.url, name, properties=properties).dtypes
        candidates = sorted(
            (column for column, dtype in dtypes if dtype in _PARTITION_COLUMN_TYPES),
            key=lambda column: column != "id",
        )
        predicates = (
            _build_partition_predicates(
                connection, name, candidates[0], database.connections
            )
            if candidates
            else None
        )
    return spark.read.jdbc(
        database.url, name, predicates=predicates, properties=properties
    )


def list_table_names(connection: JavaObject) -> set[str]:
    """List table names in the current schema, lowercased if the database stores identifiers in upper case."""
    metadata = connection.getMetaData()
    result_set = metadata.getTables(
        connection.getCatalog(), connection.getSchema(), "%", None
    )
    names = set()
    while result_set.next():
        if result_set.getString("TABLE_TYPE") == "TABLE":
            names.add(result_set.getString("TABLE_NAME"))
    return (
        {name.lower() for name in names}
        if metadata.storesUpperCaseIdentifiers()
        else names
    )


def _build_partition_predicates(
    connection: JavaObject, table: str, column: str, max_partitions: int
) -> list[str] | None:
    """Build predicates that partition a table evenly by paging through ``column``. Return None for a small table.

    Spark's built-in partitioning uses a fixed stride, so a large gap in the IDs would skew nearly all rows to one task.
    """
    key = quote_identifier(connection, column)
    partition_size = max(
        int(_fetch_sql_literal(connection, f"SELECT COUNT(*) FROM {table}"))
        // max_partitions
        + 1,
        MIN_ROWS_PER_CONNECTION,
    )
    bounds, tail_predicate = [], f"{key} IS NOT NULL"
    offset_clause = (
        f"ORDER BY {key} OFFSET {partition_size} ROWS FETCH FIRST 1 ROW ONLY"
    )
    while (
        bound := _fetch_sql_literal(
            connection,
            f"SELECT {key} FROM {table} WHERE {tail_predicate} {offset_clause}",
        )
    ) not in (None, *bounds):
        bounds.append(bound)
        tail_predicate = f"{key} >= {bound}"
    inner_predicates = [
        f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
    ]
    return (
        [f"{key} < {bounds[0]} OR {key} IS NULL", *inner_predicates, tail_predicate]
        if bounds
        else None
    )


def _fetch_sql_literal(connection: JavaObject, query: str) -> str | None:
    """Run a query and return its first value, an integer or timestamp, as a SQL literal."""
    with closing(connection.createStatement()) as statement:
        result_set = statement.executeQuery(query)
        value = result_set.getString(1) if result_set.next() else None
    return value if value is None or value.lstrip("-").isdigit() else f"'{value}'"
