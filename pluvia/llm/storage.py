"""Intermediate tables in the shared folder, so that lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pluvia.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to the cluster's shared folder and read it back.

    Later steps start from the files: they neither repeat the work above nor
    depend on the executors that did it.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
