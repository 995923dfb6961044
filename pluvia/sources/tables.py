"""Table schemas, readers and append writers.

A stored table is a Parquet dataset. ``Tables`` reads a folder of base tables
(``<dir>/<name>.parquet``) and can layer an append folder on top, so a job can
append to a read-only snapshot: readers see base rows plus appended rows.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvia.session import claim_file, move_folder, names_in, path_exists

#: An append numbers up to 2**20 partitions of up to 2**26 rows each, within a block of ids of its own.
ROW_BITS = 26
PARTITION_BITS = 20
ID_BLOCK = 1 << (ROW_BITS + PARTITION_BITS)

OBSERVATIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("rainfall", T.DoubleType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("pressure", T.DoubleType()),
    T.StructField("visibility", T.DoubleType()),
    T.StructField("clouds_all", T.DoubleType()),
])

FORECASTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("rainfall", T.DoubleType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

TRAINING_HISTORY = T.StructType([
    T.StructField("epochs", T.ArrayType(T.IntegerType())),
    T.StructField("trainLoss", T.ArrayType(T.DoubleType())),
    T.StructField("valLoss", T.ArrayType(T.DoubleType())),
])

MODEL_RUNS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("model_id", T.StringType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("val_loss", T.DoubleType()),
    T.StructField("training_history", TRAINING_HISTORY),
    T.StructField("cities_count", T.LongType()),
    T.StructField("data_points_count", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

CSV_UPLOADS = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
])

RAW_READING_COLUMNS = [
    "city_name", "datetime", "main_temp", "main_humidity", "main_pressure", "rain_1h",
    "wind_speed", "wind_gust", "visibility", "clouds_all", "sys_sunrise", "sys_sunset",
    "weather_description",
]
RAW_READINGS = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_READING_COLUMNS]
    + [T.StructField("source_file", T.StringType())]
)

CITY_COORDS = T.StructType([
    T.StructField("city_name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

CITY_NORMALS = T.StructType([
    T.StructField("city_name", T.StringType()),
    T.StructField("base_temp", T.DoubleType()),
    T.StructField("base_rain", T.DoubleType()),
])

DAILY = T.StructType([
    T.StructField("city_name", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("rainfall", T.DoubleType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("clouds_all", T.DoubleType()),
    T.StructField("visibility", T.DoubleType()),
])

SCHEMAS = {
    "observations": OBSERVATIONS,
    "forecasts": FORECASTS,
    "model_runs": MODEL_RUNS,
    "csv_uploads": CSV_UPLOADS,
    "raw_readings": RAW_READINGS,
    "city_coords": CITY_COORDS,
    "city_normals": CITY_NORMALS,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, casting, with absent ones as null."""
    present = set(df.columns)
    return df.select([
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def new_run_id() -> str:
    """A name for one run; the leading letter keeps Spark from reading it as a number."""
    return f"r{uuid.uuid4().hex}"


@dataclass
class Tables:
    """A folder of base tables plus an optional folder of appended rows.

    ``base_dir`` holds ``<name>.parquet`` datasets and is only read.
    ``append_dir`` (if given) holds ``<name>/`` datasets that jobs append to;
    ``read`` returns the union of both. Any number of jobs may append at once:
    each run writes a folder of its own, which joins the table when it is
    complete, and takes its ids from a block that no other run can get.
    """

    spark: SparkSession
    base_dir: str
    append_dir: str | None = None

    def base_path(self, name: str) -> str:
        return f"{self.base_dir.rstrip('/')}/{name}.parquet"

    def append_path(self, name: str) -> str:
        if self.append_dir is None:
            raise ValueError("this table set has no append folder")
        return f"{self.append_dir.rstrip('/')}/{name}"

    def read(self, name: str) -> DataFrame:
        schema = SCHEMAS.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.base_path(name))
        if self.append_dir is not None and path_exists(self.spark, self.append_path(name)):
            stored = self.spark.read if schema is None else self.spark.read.schema(schema)
            df = df.unionByName(conform(stored.parquet(self.append_path(name)), df.schema))
        return df

    def add_run(self, name: str, df: DataFrame, run_id: str | None = None, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Append rows as one run and return them as stored."""
        run_id = run_id or new_run_id()
        writing, final = (f"{self.append_path(name)}/{x}{run_id}" for x in ("_writing-", "run_id="))
        df.write.partitionBy(*partition_by).parquet(writing)
        move_folder(self.spark, writing, final)
        return self.spark.read.schema(df.schema).parquet(final)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows, conformed to the table's schema when it has one."""
        schema = SCHEMAS.get(name)
        return self.add_run(name, conform(df, schema) if schema is not None else df)

    def reserve_ids(self, name: str) -> int:
        """First of ID_BLOCK ids for one append.

        Blocks are claimed by creating a file named by their number. The first
        lies above all stored ids; a job that fails leaves its block unused.
        """
        log = f"{self.append_path('_ids')}/{name}"
        taken = [int(x) for x in names_in(self.spark, log) if x.isdigit()]
        if taken:
            block = max(taken) + 1
        else:
            block = (self.read(name).agg(F.max("id")).first()[0] or 0) // ID_BLOCK + 1
        while not claim_file(self.spark, f"{log}/{block}"):
            block += 1
        return block * ID_BLOCK

    def with_new_ids(self, name: str, df: DataFrame) -> DataFrame:
        """Rows with an ``id`` that no stored row has, without a shuffle or a count.

        A row's id follows from its partition and its place there, so a retried
        task gives the same ids again. They need not be dense.
        """
        place = F.monotonically_increasing_id()
        partition, row = F.shiftright(place, 33), place.bitwiseAND(F.lit((1 << 33) - 1))
        fits = (partition < 1 << PARTITION_BITS) & (row < 1 << ROW_BITS)
        new = F.when(fits, F.lit(self.reserve_ids(name)) + F.shiftleft(partition, ROW_BITS) + row)
        return df.withColumn("id", F.coalesce(new, F.raise_error(F.lit("too many rows in a partition, or partitions, for one append")).cast("long")))

    def result_path(self, name: str) -> str:
        """A new folder for one run's result; earlier results stay."""
        return f"{self.append_path(name)}/run_id={new_run_id()}"

    def write_result(self, name: str, df: DataFrame) -> DataFrame:
        """Write a derived table into a new folder and return it as stored."""
        path = self.result_path(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    return Tables(spark, base_dir).read(name)
