"""Registration of Parquet directories as external tables in the Spark catalog."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillflow.paths import SharedPath
from tillflow.workspace import make_unique_path


class Namespace:
    """A database in the session catalog."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    def create(self, path: str) -> None:
        """Create the database at ``path`` if it does not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.name)} {self._location(path)}"
        )

    def create_table(
        self,
        table: str,
        schema: StructType,
        path: str,
        partition_column: str | None = None,
    ) -> None:
        """Create an external table at ``path``, or add missing columns if it already exists."""
        name = _quote_identifier(self.name, table)
        if self.spark.catalog.tableExists(name):
            existing_columns = self.spark.table(name).columns
            if missing_fields := [
                field for field in schema if field.name not in existing_columns
            ]:
                self.spark.sql(
                    f"ALTER TABLE {name} ADD COLUMNS ({StructType(missing_fields).toDDL()})"
                )
            return
        partition_clause = (
            f"PARTITIONED BY ({_quote_identifier(partition_column)})"
            if partition_column
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) "
            f"USING parquet {partition_clause} {self._location(path)}"
        )
        if partition_column and SharedPath(self.spark, path).children():
            self.spark.catalog.recoverPartitions(name)

    def add_partitions(self, table: str, partitions: Sequence[str]) -> None:
        """Register partitions by their folder names, such as ``event_month=202501``."""
        partition_specs = " ".join(
            f"PARTITION ({partition})" for partition in partitions
        )
        self.spark.sql(
            f"ALTER TABLE {_quote_identifier(self.name, table)} ADD IF NOT EXISTS {partition_specs}"
        )

    def tables(self) -> list[str]:
        """Return sorted table names, or an empty list if the namespace does not exist."""
        if not self.spark.catalog.databaseExists(_quote_identifier(self.name)):
            return []
        tables = self.spark.sql(
            f"SHOW TABLES IN {_quote_identifier(self.name)}"
        ).collect()
        return sorted(table.tableName for table in tables if not table.isTemporary)

    def partition_columns(self, table: str) -> list[str]:
        """Return a table's partition columns as recorded in the catalog."""
        metadata_df = self.spark.sql(
            f"DESCRIBE EXTENDED {_quote_identifier(self.name, table)} AS JSON"
        )
        return json.loads(metadata_df.head()[0]).get("partition_columns", [])

    def read(self, table: str) -> DataFrame:
        """Refresh and read a table, so that files added by other jobs are included."""
        name = _quote_identifier(self.name, table)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def _location(self, path: str) -> str:
        escaped_uri = (
            SharedPath(self.spark, path).uri.replace("\\", "\\\\").replace("'", "\\'")
        )
        return f"LOCATION '{escaped_uri}'"


@contextmanager
def temporary_namespace(spark: SparkSession) -> Iterator[Namespace]:
    """Yield an empty namespace and drop it on exit. External table files are not deleted."""
    namespace = Namespace(spark, f"tillflow_{uuid4().hex}")
    namespace.create(make_unique_path(spark, "namespace"))
    try:
        yield namespace
    finally:
        spark.sql(f"DROP DATABASE {_quote_identifier(namespace.name)} CASCADE")


def _quote_identifier(*names: str) -> str:
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)
