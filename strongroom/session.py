"""Session settings and the shared work folder.

Jobs that write (snapshots, loads, checkpoints, stream state) put their files under the folder
the cluster names in ``spark.checkpoint.dir``, which must be shared storage on a cluster. Each
run takes a fresh sub-folder, so runs never overwrite one another.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}
"""Settings the jobs are written for: adaptive execution re-plans joins by measured size and
splits skewed join partitions (the settlement account holds a large share of the ledger);
stream state lives in RocksDB, so keyed state can outgrow executor memory."""


HASHES_TO_SEND = 5_000_000
"""Longest list of hashes that is broadcast, 40 MB."""


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "strongroom",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; used by the command line and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if master.startswith("local"):
        conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when the cluster names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints and job output"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/strongroom/{label}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the shared checkpoint folder and read it
    back: the lineage is cut, and a lost executor re-reads the files instead of recomputing."""
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def repeated_hashes(hashed: DataFrame, repeats: Column) -> DataFrame:
    """The values of ``_hash`` whose rows meet the aggregate condition ``repeats``, as a stored list.

    Rows are shuffled as hashes only. A list of ordinary length is sent to every task, so that whole
    rows need no shuffle to meet it.
    """
    found = staged(hashed.groupBy("_hash").agg(repeats.alias("_repeats")).where("_repeats").select("_hash"), "repeated-hashes")
    return F.broadcast(found) if found.count() <= HASHES_TO_SEND else found
