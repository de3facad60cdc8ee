"""The warehouse as a Spark catalog database.

Each warehouse is one database whose managed tables hold the star schema and the dashboard
snapshots. Readers name the tables through SQL or ``spark.table``; writers go through
``DataFrameWriter.saveAsTable``. Dropping goes through ``DROP TABLE``/``DROP VIEW`` of that
database only.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strongroom.schemas import WAREHOUSE_SCHEMAS

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ident(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


class Warehouse:
    """A catalog database holding warehouse tables, snapshots and views."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = _ident(database)
        self.location = location.rstrip("/") if location else None
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}{where}")

    def qualified(self, name: str) -> str:
        return f"{self.database}.{_ident(name)}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def is_view(self, name: str) -> bool:
        if not self.exists(name):
            return False
        return self.spark.catalog.getTable(self.qualified(name)).tableType == "VIEW"

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """A stored table; with ``schema``, its stored types must equal the declared ones."""
        df = self.table(name)
        if schema is not None:
            stored = {f.name: f.dataType for f in df.schema.fields}
            bad = [f.name for f in schema.fields if stored.get(f.name) != f.dataType]
            if bad:
                raise ValueError(f"{self.qualified(name)} disagrees with its schema in {bad}")
            df = df.select(*schema.fieldNames())
        return df

    def overwrite(self, df: DataFrame, name: str) -> None:
        """Replace the table's rows entirely (or create it)."""
        df.write.mode("overwrite").format("parquet").option("compression", "zstd").saveAsTable(self.qualified(name))

    def append(self, df: DataFrame, name: str) -> None:
        """Add rows to the table, matching columns by name."""
        if self.exists(name):
            target = self.table(name).columns
            df.select(*target).write.mode("append").format("parquet").saveAsTable(self.qualified(name))
        else:
            self.overwrite(df, name)

    def create_empty(self, name: str, schema: T.StructType) -> None:
        self.overwrite(self.spark.createDataFrame([], schema), name)

    def drop(self, name: str) -> bool:
        """Drop a table or view if present; returns whether it existed."""
        if not self.exists(name):
            return False
        if self.is_view(name):
            self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(name)}")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        return True

    def create_view(self, name: str, sql: str) -> None:
        """A view evaluated on every read."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {sql}")

    def count(self, name: str) -> int:
        return self.table(name).count()

    def declared(self, name: str) -> T.StructType:
        return WAREHOUSE_SCHEMAS[name]


def column_listing(spark: SparkSession, tables: dict[str, T.StructType]) -> DataFrame:
    """One row per column of each table: table_name, position (from 1), column_name, data_type."""
    rows = [
        (table, i + 1, f.name, f.dataType.simpleString())
        for table, schema in tables.items()
        for i, f in enumerate(schema.fields)
    ]
    schema = "table_name string, position int, column_name string, data_type string"
    return spark.createDataFrame(rows, schema).withColumn("position", F.col("position").cast("int"))
