"""Continuous load of export CSV files into typed readings, once per file.

Files land under a folder partitioned by ``source_file`` and are read with a
declared all-text schema, whole files at a time. Typed rows go to a
per-batch folder; the streaming checkpoint records which files are done, so
a restart resumes after the last committed files. No median fill happens in
the stream: filling needs the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvia.sources.exports import TYPED_READING_COLUMNS, type_exports
from pluvia.sources.tables import RAW_READINGS
from pluvia.streaming.sinks import run_query, write_batch

#: A batch takes up to so many waiting files; its fixed costs are the same for one file.
FILES_PER_BATCH = 1024
CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"'}


def run_export_stream(spark: SparkSession, landing_dir: str, store_dir: str, checkpoint_dir: str,
                      files_per_trigger: int = FILES_PER_BATCH, continuous: bool = False, interval: str = "1 minute"):
    """Type the export files under ``landing_dir``: until caught up, or continuously."""
    reader = spark.readStream.schema(RAW_READINGS).option("maxFilesPerTrigger", files_per_trigger)
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, v)
    stream = reader.csv(landing_dir)

    def commit(batch: DataFrame, batch_id: int) -> None:
        write_batch(type_exports(batch), f"{store_dir}/readings", batch_id)

    writer = stream.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint_dir)
    return run_query(writer, continuous, interval)


def streamed_readings(spark: SparkSession, store_dir: str) -> DataFrame:
    """Typed readings of every committed file."""
    return spark.read.parquet(f"{store_dir}/readings").select(*TYPED_READING_COLUMNS)
