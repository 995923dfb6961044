"""Continuous ingest of CSV uploads: valid readings appended, rejects quarantined.

Uploads land as Parquet files with the ``csv_uploads`` schema. Each
micro-batch skips upload ids already committed by an earlier batch, validates
every data line, and writes lines, valid observations, quarantined rejects and
the committed upload ids into per-batch folders. Progress lives in the
streaming checkpoint, so a restart resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvia.sources import uploads
from pluvia.sources.tables import CSV_UPLOADS, OBSERVATIONS, ROW_BITS
from pluvia.streaming.sinks import read_batches, run_query, write_batch

BATCH_BITS = 24
PARTITION_BITS = 12


def _committed_ids(spark: SparkSession, store_dir: str, batch_id: int) -> DataFrame:
    done = read_batches(spark, f"{store_dir}/progress")
    if done is None:
        return spark.createDataFrame([], T.StructType([T.StructField("upload_id", T.LongType())]))
    return done.where(F.col("batch_id") < batch_id).select("upload_id")


def _stream_id(batch_id: int) -> Column:
    """Ids above 2**62 from the batch and a row's place in it, whatever the upload ids are.

    They hold for 2**24 batches of up to 2**12 partitions of 2**26 rows each.
    """
    place = F.monotonically_increasing_id()
    partition, row = F.shiftright(place, 33), place.bitwiseAND(F.lit((1 << 33) - 1))
    fits = (partition < 1 << PARTITION_BITS) & (row < 1 << ROW_BITS) & F.lit(batch_id < 1 << BATCH_BITS)
    new = F.lit((1 << 62) + ((batch_id % (1 << BATCH_BITS)) << (PARTITION_BITS + ROW_BITS))) + F.shiftleft(partition, ROW_BITS) + row
    return F.coalesce(F.when(fits, new), F.raise_error(F.lit("too many batches, or rows in a batch, for the stream's ids")).cast("long"))


def process_upload_batch(batch: DataFrame, batch_id: int, store_dir: str) -> None:
    """Validate one micro-batch of uploads and write its outputs exactly once."""
    spark = batch.sparkSession
    fresh = batch.join(_committed_ids(spark, store_dir, batch_id), "upload_id", "left_anti")
    lines = uploads.validate_uploads(fresh)
    write_batch(lines, f"{store_dir}/lines", batch_id)
    stored = spark.read.parquet(f"{store_dir}/lines/batch_id={batch_id}")
    valid = stored.where(F.col("reason").isNull())
    obs = valid.select(
        _stream_id(batch_id).alias("id"),
        *[c for c in OBSERVATIONS.fieldNames() if c != "id"], "upload_id", "line",
    )
    write_batch(obs, f"{store_dir}/observations", batch_id)
    rejects = stored.where(F.col("reason").isNotNull()).select(
        "upload_id", "file_name", "line", "raw_line", "reason")
    write_batch(rejects, f"{store_dir}/quarantine", batch_id)
    write_batch(fresh.select("upload_id"), f"{store_dir}/progress", batch_id)


def run_upload_stream(spark: SparkSession, source_dir: str, store_dir: str, checkpoint_dir: str,
                      files_per_trigger: int = 1, continuous: bool = False, interval: str = "1 minute"):
    """Process the upload files under ``source_dir``: until caught up, or continuously.

    Calling it again with the same ``checkpoint_dir`` and ``store_dir``
    processes only files that arrived since; nothing is processed twice.
    With ``continuous`` the running query is returned.
    """
    stream = (spark.readStream.schema(CSV_UPLOADS)
              .option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir))
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: process_upload_batch(df, bid, store_dir))
              .option("checkpointLocation", checkpoint_dir))
    return run_query(writer, continuous, interval)


def streamed_lines(spark: SparkSession, store_dir: str) -> DataFrame:
    """Validated lines of every committed batch, in the validated-ingest layout."""
    return spark.read.parquet(f"{store_dir}/lines").select(*uploads.VALIDATED_COLUMNS)
