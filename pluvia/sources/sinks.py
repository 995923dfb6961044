"""Writers: forecast CSV exports, per-city report files and model run records."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvia.functions import format_date_iso, format_fixed, report_slug
from pluvia.session import new_run_dir
from pluvia.sources.tables import FORECASTS, MODEL_RUNS, OBSERVATIONS, TRAINING_HISTORY, Tables, conform

# Header of the forecast CSV export.
EXPORT_HEADER = ["City", "Date", "Temperature (°C)", "Rainfall (mm)", "Confidence"]


def forecast_export_rows(forecasts: DataFrame) -> DataFrame:
    """Export text: city, ISO date, one-decimal measures, whole-percent confidence (null as 0%)."""
    return forecasts.select(
        F.col("city_name").alias(EXPORT_HEADER[0]),
        format_date_iso("date").alias(EXPORT_HEADER[1]),
        format_fixed("temperature", 1).alias(EXPORT_HEADER[2]),
        format_fixed("rainfall", 1).alias(EXPORT_HEADER[3]),
        F.concat(format_fixed(F.coalesce(F.col("confidence"), F.lit(0.0)) * 100, 0), F.lit("%")).alias(EXPORT_HEADER[4]),
    )


def write_forecast_csv(forecasts: DataFrame, path: str) -> None:
    """Write the forecast export as CSV with a header; fields are quoted when needed."""
    forecast_export_rows(forecasts).write.option("header", True).option("escape", '"').csv(path)


def write_city_forecast_csvs(forecasts: DataFrame, path: str) -> None:
    """One CSV per city, ``<path>/<slug>/<city>.csv``, with columns date, city, temp, rain.

    Cities whose names share a slug share its folder, each with its own file.
    Characters that a path cannot hold are written as ``%XX``. Spark writes
    the files into a staging folder; only their names pass through the driver.
    """
    spark = forecasts.sparkSession
    rows = forecasts.select(
        report_slug("city_name").alias("slug"), F.col("city_name").alias("file"),
        format_date_iso("date").alias("date"), F.col("city_name").alias("city"),
        F.col("temperature").alias("temp"), F.col("rainfall").alias("rain"),
    )
    staging = new_run_dir(spark, "city-csv")
    (rows.repartition("slug", "file").sortWithinPartitions("slug", "file", "date")
     .write.partitionBy("slug", "file").option("header", True).option("escape", '"').csv(staging))
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    fs = hadoop.Path(staging).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    made = set()
    for status in fs.globStatus(hadoop.Path(f"{staging}/slug=*/file=*/part-*.csv")):
        file = status.getPath().getParent()
        folder = hadoop.Path(path, file.getParent().getName().removeprefix("slug="))
        if folder.toString() not in made:
            fs.mkdirs(folder)
            made.add(folder.toString())
        target = hadoop.Path(folder, file.getName().removeprefix("file=") + ".csv")
        if not fs.rename(status.getPath(), target):
            raise OSError(f"cannot write {target.toString()}")


def model_run_row(tables: Tables, model_id: str, created_at: _dt.datetime, cities: int | None,
                  data_points: int | None, accuracy: float | None = None, loss: float | None = None,
                  val_loss: float | None = None, history: dict | None = None) -> DataFrame:
    """A one-row model_runs frame with a new id."""
    spark = tables.spark
    hist = None
    if history is not None:
        hist = (list(map(int, history["epochs"])), list(map(float, history["trainLoss"])),
                list(map(float, history["valLoss"])))
    row = [(tables.reserve_ids("model_runs"), model_id, accuracy, loss, val_loss, hist, cities, data_points, created_at)]
    schema = MODEL_RUNS
    df = spark.createDataFrame(row, schema)
    return df.withColumn("training_history", F.col("training_history").cast(TRAINING_HISTORY))


def append_observations(tables: Tables, readings: DataFrame,
                        keep: tuple[str, ...] = ("upload_id", "line")) -> DataFrame:
    """Append readings to the observations table with new unique ids; returns this run's rows.

    Columns absent from the readings are stored as null; provenance columns
    listed in ``keep`` (when present) are stored beside the observation columns.
    """
    extra = [c for c in keep if c in readings.columns]
    rows = tables.with_new_ids("observations", readings)
    return tables.add_run("observations", conform(rows, T.StructType([*OBSERVATIONS, *(readings.schema[c] for c in extra)])))


def append_forecasts(tables: Tables, forecasts: DataFrame, created_at: _dt.datetime) -> DataFrame:
    """Append one run's forecast rows with new ids and one created_at, partitioned by date.

    Date partitions let later date-range lookups skip whole folders. Returns
    this run's stored rows.
    """
    stamped = tables.with_new_ids("forecasts", forecasts).withColumn("created_at", F.lit(created_at).cast("timestamp_ntz"))
    return tables.add_run("forecasts", conform(stamped, FORECASTS).hint("rebalance", "date"), partition_by=("date",))
