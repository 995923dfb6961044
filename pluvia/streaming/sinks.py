"""Exactly-once file sinks for ``foreachBatch``.

Structured Streaming replays a micro-batch with the same id after a failure.
Each batch therefore writes into its own ``batch_id=<n>`` folder in overwrite
mode: a replay replaces its own output, and readers of the table root see
every committed batch once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvia.session import path_exists


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing any earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch_id={int(batch_id)}")


def read_batches(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    """All committed batches of a table, with their ``batch_id``; None before the first batch."""
    if not path_exists(spark, table_dir):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_dir)


def drop_folders(spark: SparkSession, paths: list[str]) -> None:
    """Remove folders that the caller wrote itself and nobody reads any more."""
    for folder in paths:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def run_query(writer, continuous: bool, interval: str):
    """Start a stream: until caught up (``availableNow``), or continuously every ``interval``.

    Returns None once a catch-up run has finished, or the running query handle.
    """
    if continuous:
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return None
