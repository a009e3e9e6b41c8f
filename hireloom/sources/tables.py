"""Read stored tables by name."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from hireloom.errors import TableNotFoundError
from hireloom.locations import Location, join_path
from hireloom.schema import DECLARED_SCHEMAS, DEPARTMENTS, FEED_TABLE, HIRES, JOBS
from hireloom.sinks.warehouse import Warehouse
from hireloom.sources.database import JDBC_PREFIX, database_at, read_database_table

CATALOG_PREFIX = "catalog:"

_SUFFIX = ".parquet"


def table_path(folder: str, name: str) -> str:
    """Return the path of a plain Parquet table in a folder."""
    return join_path(folder, name + _SUFFIX)


def list_parquet_tables(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of the plain Parquet tables in a folder."""
    return {
        child.removesuffix(_SUFFIX)
        for child in Location(spark, folder).child_names()
        if child.endswith(_SUFFIX)
    }


def read_catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read a table from the session catalog, matching its name exactly even though the catalog is case-insensitive."""
    tables_df = spark.sql("SHOW TABLES IN IDENTIFIER(?)", [database]).filter(
        ~col("isTemporary")
    )
    if name not in (table_names := {row.tableName for row in tables_df.collect()}):
        raise TableNotFoundError(name, table_names)
    return spark.table(f"{database}.`{name}`")


class StoredTables:
    """Reader for the tables stored at one location.

    The location is a JDBC URL, ``catalog:<database>``, or a folder. A folder exposes the warehouse tables that jobs
    committed there, plus any ``<name>.parquet`` file or directory.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location

    def read(self, name: str) -> DataFrame:
        """Read a full table. The name is validated before it is used in a path or SQL statement."""
        spark = self._spark
        location = self._location
        schema = DECLARED_SCHEMAS.get(name)
        if location.startswith(JDBC_PREFIX):
            return _conform_to_schema(
                read_database_table(spark, database_at(location), name), schema
            )
        if location.startswith(CATALOG_PREFIX):
            return _conform_to_schema(
                read_catalog_table(spark, location.removeprefix(CATALOG_PREFIX), name),
                schema,
            )
        if name in self._warehouse.names:
            return self._warehouse.read(name)
        if name not in self._plain_names:
            raise TableNotFoundError(name, self._plain_names | self._warehouse.names)
        return (spark.read.schema(schema) if schema else spark.read).parquet(
            table_path(location, name)
        )

    @cached_property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self._spark, self._location)

    @cached_property
    def _plain_names(self) -> set[str]:
        return list_parquet_tables(self._spark, self._location)

    @cached_property
    def hires(self) -> DataFrame:
        return self.read(HIRES.name)

    @cached_property
    def departments(self) -> DataFrame:
        return self.read(DEPARTMENTS.name)

    @cached_property
    def jobs(self) -> DataFrame:
        return self.read(JOBS.name)

    @cached_property
    def feed(self) -> DataFrame:
        return self.read(FEED_TABLE)


def _conform_to_schema(df: DataFrame, schema: StructType | None) -> DataFrame:
    """Widen the column types of an externally created table, such as 32-bit ids, to match the declared schema."""
    return df.to(schema) if schema else df
