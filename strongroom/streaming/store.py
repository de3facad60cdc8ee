"""Per-epoch output folders for idempotent stream sinks."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class EpochStore:
    """Tables written one epoch folder at a time under ``root/<name>/epoch=<n>``.

    Writing an epoch replaces that epoch's folder only, so a replayed micro-batch is idempotent;
    reading unions every epoch (or those before a given one), with ``epoch`` as a column. Running
    state is kept as one snapshot per epoch, each built from the one before, so a micro-batch reads
    a single earlier epoch however long the stream has run.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(name)}/epoch={int(epoch)}")

    def read_epoch(self, name: str, schema: T.StructType, epoch: int) -> DataFrame:
        """Rows that one epoch stored, without the ``epoch`` column; none before the first epoch. A
        missing epoch is an error, as going on without its state would give wrong totals."""
        if epoch < 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path(name)}/epoch={int(epoch)}")

    def read(self, name: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        """Rows of every stored epoch (``before``: only earlier epochs), with their ``epoch``."""
        full = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType(), True)])
        try:
            df = self.spark.read.schema(full).option("basePath", self.path(name)).parquet(self.path(name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], full)
        if before is not None:
            df = df.where(F.col("epoch") < F.lit(int(before)))
        return df
