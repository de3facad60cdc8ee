"""The feed as a stream, and running a stream until it has caught up with its source."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strongroom.schemas import LANDING_SCHEMAS


def feed_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1000) -> DataFrame:
    """The transaction feed arriving as Parquet files in ``source_dir``, read with its declared
    schema, oldest files first, up to ``files_per_trigger`` per micro-batch. Rows of one instant
    should arrive in files of one micro-batch."""
    return (
        spark.readStream.schema(LANDING_SCHEMAS["transaction_feed"])
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(source_dir)
    )


def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint_dir: str,
                  name: str, output_mode: str = "append") -> None:
    """Process everything available in the source, one micro-batch at a time, then stop.

    Progress is kept in ``checkpoint_dir``; running again with the same folder continues after
    the last committed batch.
    """
    query = (
        stream.writeStream.queryName(name)
        .outputMode(output_mode)
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {name} failed: {error}")
