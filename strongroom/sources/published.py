"""Tables that change together.

A change writes Parquet folders of its own and then one small row that names the folders of every
table. Readers follow the newest such row. A run that stops before it is written leaves all tables
as they were, and after it there is nothing left to do. One run at a time may change the tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_STATE = "number long, label string, tables map<string, array<string>>"


class PublishedTables:
    """Tables under one folder, each made of Parquet folders that hold its rows."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        spark.createDataFrame([], _STATE).write.mode("append").parquet(f"{self.root}/published")

    def _states(self) -> DataFrame:
        return self.spark.read.schema(_STATE).parquet(f"{self.root}/published")

    def folders(self) -> dict[str, list[str]]:
        """Where the rows of every table lie."""
        newest = self._states().orderBy(F.desc("number")).first()
        return dict(newest["tables"]) if newest else {}

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(*self.folders()[name])

    def done(self, label: str) -> bool:
        """Whether a change of this label was published."""
        return self._states().where(F.col("label") == label).first() is not None

    def write(self, df: DataFrame, partition_by: str | None = None) -> str:
        """Stores rows in a folder that no table has yet."""
        path = f"{self.root}/rows/{uuid.uuid4().hex}"
        writer = df.write if partition_by is None else df.write.partitionBy(partition_by)
        writer.parquet(path, compression="zstd")
        return path

    def publish(self, label: str, tables: dict[str, list[str]]) -> None:
        """Makes the named tables consist of the given folders; the others stay as they are."""
        number = self._states().agg(F.coalesce(F.max("number"), F.lit(0))).first()[0] + 1
        row = (number, label, {**self.folders(), **tables})
        self.spark.createDataFrame([row], _STATE).coalesce(1).write.mode("append").parquet(f"{self.root}/published")
