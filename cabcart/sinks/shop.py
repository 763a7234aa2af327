"""Shop tables stored in a Spark catalog database so that SQL queries and views can use them."""

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cabcart import filesystem
from cabcart.functions.text import quote_name
from cabcart.schemas import TableSchema
from cabcart.workspace import new_scratch_path, write_and_read


class ShopDatabase:
    """A catalog database of Parquet tables under ``location``, created if it does not exist.

    The tables persist across sessions only with a persistent catalog, such as a metastore.
    """

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        # The catalog would resolve a relative path against the warehouse, unlike the writers.
        self.folder = filesystem.qualify_path(spark, location)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_name(database)} LOCATION ?",
            [self.folder],
        )

    @classmethod
    def in_workspace(cls, spark: SparkSession) -> Self:
        """Create an empty, uniquely named shop database in a scratch directory."""
        return cls(spark, f"shop_{uuid.uuid4().hex}", new_scratch_path(spark, "shop"))

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"{quote_name(self.database)}.{quote_name(name)}"

    def create(self, table: TableSchema) -> str:
        """Create the table from its schema if it does not exist, and return its qualified name."""
        name = self.qualified(table.name)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({table.ddl}) USING parquet")
        return name

    def read(self, table: TableSchema) -> DataFrame:
        """Read a table, creating an empty one if it does not exist."""
        return self.spark.table(self.create(table))

    def insert(
        self, table: TableSchema, df: DataFrame, overwrite: bool = False
    ) -> None:
        """Insert rows by column name. Omitted columns use their defaults; unknown columns fail."""
        mode = "OVERWRITE" if overwrite else "INTO"
        statement = f"INSERT {mode} {self.create(table)} BY NAME SELECT * FROM {{rows}}"
        self.spark.sql(statement, rows=df)

    def swap(self, table: TableSchema, df: DataFrame) -> DataFrame:
        """Atomically replace a table's data by writing to a new location and repointing the table.

        ``df`` may be derived from the table itself. Columns outside the declared schema are not
        exposed by the table, but are included in the returned DataFrame.
        """
        location = f"{self.folder}/{table.name}-{uuid.uuid4().hex}"
        written_df = write_and_read(df, location)
        self.spark.sql(f"ALTER TABLE {self.create(table)} SET LOCATION ?", [location])
        return written_df
