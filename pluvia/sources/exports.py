"""Text export rows (all-string CSV columns) to typed readings, as the training script loads them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvia.functions import clean_field, parse_datetime, parse_measure

# Export column -> reading column, for the measures.
EXPORT_MEASURES = {
    "main_temp": "temperature",
    "rain_1h": "rainfall",
    "wind_speed": "wind_speed",
    "wind_gust": "wind_gust",
    "main_humidity": "humidity",
    "main_pressure": "pressure",
    "visibility": "visibility",
    "clouds_all": "clouds_all",
}
# Export columns the script drops after loading.
UNUSED_EXPORT_COLUMNS = ["sys_sunrise", "sys_sunset", "weather_description"]

TYPED_READING_COLUMNS = [
    "source_file", "city_name", "datetime", "temperature", "rainfall", "wind_speed",
    "wind_gust", "humidity", "pressure", "visibility", "clouds_all",
]


def type_exports(raw: DataFrame) -> DataFrame:
    """Clean and type export rows; one output row per kept input row.

    Fields lose their double quotes and surrounding spaces. Rows without a
    city, or with a datetime outside the four styles (or impossible), are
    dropped; a reading without a temperature still has its other measures and
    stays. Zone suffixes are dropped and the written wall time kept. Measures
    take the leading decimal number of the text, else null; missing rain
    becomes 0. Absent export columns (older files lack gust and the last
    three) count as null.
    """
    present = set(raw.columns)

    def text(name: str):
        return clean_field(F.col(name)) if name in present else F.lit(None).cast("string")

    city = text("city_name")
    measures = [parse_measure(text(src)).alias(dst) for src, dst in EXPORT_MEASURES.items()]
    typed = raw.select(
        F.col("source_file"),
        city.alias("city_name"),
        parse_datetime(text("datetime"), offsets="keep").alias("datetime"),
        *measures,
    )
    kept = typed.where(
        F.col("city_name").isNotNull() & (F.col("city_name") != "")
        & F.col("datetime").isNotNull()
    )
    return kept.withColumn("rainfall", F.coalesce("rainfall", F.lit(0.0))).select(*TYPED_READING_COLUMNS)
