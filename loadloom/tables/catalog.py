"""Register tables and views in the Spark catalog for access from SQL."""

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from loadloom.functions.columns import quoted
from loadloom.scratch import materialize, new_scratch_path


def create_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register a temporary view. It is recomputed from the same files on every read.

    For a view that reflects later writes to its tables, see ``Warehouse.create_view``.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def create_session_table(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as a temporary view that does not reflect later source changes."""
    return create_temp_view(materialize(df), name)


class Database:
    """A catalog database, created at ``location`` if it does not exist.

    Each table is written to a new Parquet directory, so replacing a table deletes no files.
    """

    def __init__(self, spark: SparkSession, name: str, location: str) -> None:
        self.spark = spark
        self.name = name
        self._location = location
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION :location",
            {"location": location},
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty database for a single run in the cluster's shared scratch directory."""
        return cls(
            spark, f"scratch_{uuid.uuid4().hex}", new_scratch_path(spark, "database")
        )

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"{quoted(self.name)}.{quoted(name)}"

    def read(self, name: str) -> DataFrame:
        """Read a table or view."""
        return self.spark.table(self.qualified(name))

    def create_table(self, name: str, schema: str) -> None:
        """Create an empty table if absent. ``schema`` is DDL and may include column defaults."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({schema})"
            " USING parquet LOCATION :folder",
            {"folder": self._new_folder()},
        )

    def insert(self, name: str, df: DataFrame) -> None:
        """Append rows by column name, cast to the table's types. Missing columns get defaults."""
        self.spark.sql(
            f"INSERT INTO {self.qualified(name)} BY NAME TABLE {{rows}}", rows=df
        )

    def store(self, name: str, df: DataFrame, replace: bool) -> None:
        """Save ``df`` as a table. An existing table is left unchanged unless ``replace`` is true.

        Data is written before the catalog is updated, so ``df`` may read the table it replaces.
        """
        table_name = self.qualified(name)
        path = self._new_folder()
        if replace or not self.spark.catalog.tableExists(table_name):
            df.write.parquet(path)
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
            self.spark.catalog.createTable(table_name, path, "parquet", df.schema)

    def create_view(self, name: str, query: str) -> None:
        """Create or replace a persistent view, which reflects its tables' state at read time."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def _new_folder(self) -> str:
        return f"{self._location}/table-{uuid.uuid4().hex}"
