"""Global row positions without a single-task window.

``with_position`` numbers rows 1..n in a total order. Rows are range
partitioned on the order, sorted within each partition, and numbered locally
by ``monotonically_increasing_id`` (partition index in the high bits, row index
in the low 33 bits). The numbered rows are written once to the shared folder:
range boundaries come from a sample, so counting and numbering from two
evaluations could see different partitions. Per-partition counts form a table with one row per
partition; their running sum is the offset of each partition and joins back
as a broadcast of that bounded table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvia.session import new_run_dir

_LOW_BITS = (1 << 33) - 1


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``name`` column following ``order`` (which must be total)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33)).withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
    path = new_run_dir(spark, "positions")
    tagged.write.parquet(path)
    tagged = spark.read.schema(tagged.schema).parquet(path)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    out = tagged.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint")).drop("_mid", "_part", "_local", "_offset")
