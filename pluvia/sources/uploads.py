"""Whole-file CSV uploads: split, bind by header name, and type in three modes.

An upload row carries one CSV file in ``content``. Each file is split into
lines inside its own row (a file is bounded in size), the header is bound by
name, and data lines are numbered from 1 among non-blank lines before the
explode, so numbering needs no shuffle or window.

Modes, for the optional measures wind, humidity, pressure, visibility, clouds:

* ``zero_fill``  empty -> 0, unparsable -> null; empty temperature -> 0.
* ``sparse``     empty, absent, unparsable or exactly 0 -> null; empty temperature -> 0.
* ``validated``  lines are rejected with the first failing reason; valid lines
  are typed as in ``sparse`` (rain empty or unparsable -> 0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvia.functions import clean_field, default_missing, parse_datetime, parse_measure

# Source header names bound to the stored observation columns.
FIELD_NAMES = {
    "city_name": "city_name",
    "datetime": "datetime",
    "temperature": "main.temp",
    "rainfall": "rain.1h",
    "wind_speed": "wind.speed",
    "humidity": "main.humidity",
    "pressure": "main.pressure",
    "visibility": "visibility",
    "clouds_all": "clouds.all",
}
OPTIONAL_MEASURES = ["wind_speed", "humidity", "pressure", "visibility", "clouds_all"]

# One CSV field after a comma: a quoted field (doubled quotes inside) that ends
# at a comma or the line end, or else any run of non-commas. Matching fields
# left to right after prefixing the line with a comma is linear in its length.
_CSV_FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'

# One CSV record: fields up to a line end outside quotes.
_RECORD_FIELD = r'(?:"(?:[^"]++|"")*+"(?=,|\r?\n|\r?\z)|[^,\n]*+)'
_CSV_RECORD = f"({_RECORD_FIELD}(?:,{_RECORD_FIELD})*+)"

REASON_MISSING = "Missing required fields"
REASON_TEMPERATURE = "Invalid temperature value"
REASON_DATETIME = "Invalid datetime format"

UPLOAD_READING_COLUMNS = [
    "upload_id", "line", "city_name", "datetime", "temperature", "rainfall",
    "wind_speed", "humidity", "pressure", "visibility", "clouds_all",
]
VALIDATED_COLUMNS = [
    "upload_id", "line", "reason", "city_name", "datetime", "temperature", "rainfall",
    "wind_speed", "humidity", "pressure", "visibility", "clouds_all",
]


def _header_names(header: Column) -> Column:
    names = F.regexp_extract_all(F.concat(F.lit(","), header), F.lit(_CSV_FIELD), 1)
    return F.transform(names, lambda n: clean_field(n))


def upload_lines(uploads: DataFrame) -> DataFrame:
    """One row per non-blank data line: upload_id, file_name, line, raw text and bound fields.

    Bound fields are cleaned text (quotes removed, trimmed); a column the
    header lacks, or a short line, gives an empty string. Header positions are
    resolved once per file, before the lines are exploded.
    """
    records = F.regexp_extract_all(F.regexp_replace("content", "^\ufeff", ""), F.lit(_CSV_RECORD), 1)
    records = F.transform(F.filter(records, lambda l: F.trim(F.rtrim(l, F.lit("\r"))) != ""), lambda l: F.rtrim(l, F.lit("\r")))
    header = _header_names(F.get("_records", F.lit(0)))
    # A stored file holds few but large uploads, and parsing costs far more than moving them.
    files = uploads.repartition("upload_id").withColumn("_records", records).select(
        "upload_id", "file_name",
        F.size(header).alias("header_fields"),
        *[F.array_position(header, src).cast("int").alias("_i_" + out) for out, src in FIELD_NAMES.items()],
        F.slice("_records", F.lit(2), F.greatest(F.size("_records") - 1, F.lit(0))).alias("_data"),
    )
    # An inner explode would add a filter that splits every file once more, before the files are dealt out.
    exploded = files.select(
        "*", F.posexplode_outer("_data").alias("_pos", "raw_line"),
    ).where(F.col("_pos").isNotNull()).drop("_data").withColumn("line", (F.col("_pos") + 1).cast("bigint"))
    with_fields = exploded.withColumn(
        "_fields", F.regexp_extract_all(F.concat(F.lit(","), F.col("raw_line")), F.lit(_CSV_FIELD), 1))
    bound = []
    for out_name in FIELD_NAMES:
        idx = F.col("_i_" + out_name)
        value = F.when(idx > 0, F.try_element_at(F.col("_fields"), idx))
        bound.append(F.coalesce(clean_field(value), F.lit("")).alias("f_" + out_name))
    return with_fields.select(
        "upload_id", "file_name", "line", "raw_line",
        "header_fields", F.size("_fields").alias("line_fields"), *bound,
    )


def _measure(name: str) -> Column:
    return parse_measure(F.col("f_" + name))


def _empty(name: str) -> Column:
    return F.col("f_" + name) == ""


def _rain_zero_default() -> Column:
    return F.coalesce(F.when(~_empty("rainfall"), _measure("rainfall")), F.lit(0.0))


def _sparse_optional(name: str) -> Column:
    return default_missing(_measure(name), mode="null")


def parse_uploads(uploads: DataFrame, mode: str = "zero_fill") -> DataFrame:
    """Typed readings of every upload in ``zero_fill`` or ``sparse`` mode.

    Keeps lines with a non-empty city, a numeric (or empty, meaning 0)
    temperature and a parsable datetime. Zoned datetimes become UTC wall time.
    """
    if mode not in ("zero_fill", "sparse"):
        raise ValueError("mode must be 'zero_fill' or 'sparse'")
    lines = upload_lines(uploads)
    temperature = default_missing(_measure("temperature"), F.col("f_temperature"))
    if mode == "zero_fill":
        optional = [default_missing(_measure(m), F.col("f_" + m)).alias(m) for m in OPTIONAL_MEASURES]
    else:
        optional = [_sparse_optional(m).alias(m) for m in OPTIONAL_MEASURES]
    typed = lines.select(
        "upload_id", "line",
        F.col("f_city_name").alias("city_name"),
        parse_datetime(F.col("f_datetime"), offsets="utc").alias("datetime"),
        temperature.alias("temperature"),
        _rain_zero_default().alias("rainfall"),
        *optional,
    )
    return filter_valid_rows(typed)


def _computed_once(rows: DataFrame) -> DataFrame:
    """The same rows; a filter on them reads their columns instead of parsing the text again for each condition."""
    return rows.select(F.inline(F.array(F.struct(*rows.columns))))


def filter_valid_rows(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-empty city, a numeric temperature and a parsed datetime."""
    return _computed_once(readings).where(F.col("city_name").isNotNull() & (F.col("city_name") != "")
                          & F.col("temperature").isNotNull() & F.col("datetime").isNotNull())


def validate_upload_lines(lines: DataFrame) -> DataFrame:
    """Reason and typed values for bound upload lines (see ``upload_lines``)."""
    dt = parse_datetime(F.col("f_datetime"), offsets="utc")
    reason = (
        F.when(_empty("city_name") | _empty("datetime") | _empty("temperature"), F.lit(REASON_MISSING))
        .when(_measure("temperature").isNull(), F.lit(REASON_TEMPERATURE))
        .when(dt.isNull(), F.lit(REASON_DATETIME))
    )
    with_reason = lines.withColumn("reason", reason).withColumn("_dt", dt)
    ok = F.col("reason").isNull()
    return with_reason.select(
        "upload_id", "file_name", "line", "raw_line", "reason",
        "header_fields", "line_fields",
        F.when(~_empty("city_name"), F.col("f_city_name")).alias("city_name"),
        F.when(ok, F.col("_dt")).alias("datetime"),
        F.when(ok, _measure("temperature")).alias("temperature"),
        F.when(ok, _rain_zero_default()).alias("rainfall"),
        *[F.when(ok, _sparse_optional(m)).alias(m) for m in OPTIONAL_MEASURES],
        *[F.col("f_" + k) for k in FIELD_NAMES],
    )


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Every non-blank data line with its first failing reason (null when valid)."""
    return validate_upload_lines(upload_lines(uploads))


def upload_summary(uploads: DataFrame) -> DataFrame:
    """Per upload: data lines, valid lines and the sorted distinct cities of valid lines.

    Uploads without data lines report zeros; the per-line aggregate is a
    partial/final aggregation keyed by upload_id, and the city set of one
    file is bounded by its size.
    """
    checked = validate_uploads(uploads)
    per_upload = checked.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("reason").isNull()).alias("valid_rows"),
        F.array_sort(F.collect_set(F.when(F.col("reason").isNull(), F.col("city_name")))).alias("cities"),
    )
    return (
        uploads.select("upload_id", "file_name")
        .join(per_upload, "upload_id", "left")
        .select(
            "upload_id", "file_name",
            F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
            F.coalesce("valid_rows", F.lit(0)).cast("bigint").alias("valid_rows"),
            F.coalesce(F.size("cities"), F.lit(0)).cast("bigint").alias("city_count"),
            F.coalesce("cities", F.array().cast("array<string>")).alias("cities"),
        )
    )


def parser_complaints(lines: DataFrame) -> DataFrame:
    """Bound or validated lines whose field count differs from the header's: reported, never dropped."""
    return lines.where(F.col("line_fields") != F.col("header_fields")).select(
        "upload_id", "file_name", "line", "header_fields", "line_fields",
        F.format_string("Row %d: expected %d fields, found %d", "line", "header_fields", "line_fields").alias("complaint"),
    )


def mark_stored(readings: DataFrame, observations: DataFrame) -> DataFrame:
    """Upload readings with ``stored``: whether the observations hold an equal one, and ``first``: whether
    no earlier upload or line gives an equal one.

    Readings are equal if city, datetime and all measures are; null equals
    null and NaN equals NaN. The stored table is only filtered by the new
    readings, so it isn't shuffled while these are small enough to broadcast.
    """
    reading = F.struct("city_name", "datetime", "temperature", "rainfall", *OPTIONAL_MEASURES).alias("reading")
    readings = readings.select("*", reading)
    new = readings.groupBy("reading").agg(F.min(F.struct("upload_id", "line")).alias("first"))
    held = observations.select(reading).intersect(new.select("reading")).withColumn("stored", F.lit(True))
    return readings.join(new.join(held, "reading", "left"), "reading").select(
        *(c for c in readings.columns if c != "reading"), F.coalesce("stored", F.lit(False)).alias("stored"),
        (F.struct("upload_id", "line") == F.col("first")).alias("first"))
