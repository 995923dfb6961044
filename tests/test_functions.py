"""Column functions on hand-derived cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pluvia.functions import (
    clamp, clean_field, confidence_badge, default_missing, format_date_long, format_fixed, parse_datetime,
    parse_measure, rainfall_band, report_slug, temperature_band,
)
from pluvia.operators.reports import sort_forecasts


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def col_values(df, expr):
    return [r[0] for r in df.select(expr.alias("r")).collect()]


def test_temperature_and_rain_bands(spark):
    t = one_col(spark, [20.0, 25.0, 30.0, 35.0, 35.1], "double")
    assert col_values(t, temperature_band("v")) == ["Cold", "Cool", "Mild", "Warm", "Hot"]
    r = one_col(spark, [1.0, 5.0, 10.0, 20.0, 20.1], "double")
    assert col_values(r, rainfall_band("v")) == ["None", "Very Light", "Light", "Moderate", "Heavy"]


def test_confidence_badge_rounds_first(spark):
    c = one_col(spark, [None, 0.0, 0.744, 0.746, 0.896], "double")
    assert col_values(c, confidence_badge("v")) == ["N/A", "N/A", "Low", "Medium", "High"]


def test_one_decimal_rounds_the_binary_value(spark):
    x = one_col(spark, [0.15, 0.25, 1.45, 1234.56, -0.25, 2.0, None], "double")
    assert col_values(x, format_fixed("v", 1)) == ["0.1", "0.3", "1.4", "1234.6", "-0.3", "2.0", None]
    p = one_col(spark, [74.5, 74.49999, 0.5, 99.6], "double")
    assert col_values(p, format_fixed("v", 0)) == ["75", "74", "1", "100"]


def test_parse_measure_reads_leading_number(spark):
    s = one_col(spark, ["28.5C", "hot", "n/a", "NaN", "", None, " 12", "-3.5e1x", ".5", "Infinity"], "string")
    assert col_values(s, parse_measure("v")) == [28.5, None, None, None, None, None, 12.0, -35.0, 0.5, None]


def test_clean_field_strips_quotes_then_spaces(spark):
    s = one_col(spark, ['"Gamma, North"', '  Alpha ', '"a ""b"" c"', None], "string")
    assert col_values(s, clean_field("v")) == ["Gamma, North", "Alpha", "a b c", None]


def test_parse_datetime_styles(spark):
    s = one_col(spark, ["2026-03-05 06:00:00", "2026-03-05T06:00:00Z", "2026-03-05T06:00:00+08:00",
                        "03/05/2026 06:00", "2026-02-30 10:00:00", "not-a-date", "2026-03-05T06:00:00-01:30"], "string")
    utc = col_values(s, parse_datetime("v", "utc"))
    keep = col_values(s, parse_datetime("v", "keep"))
    d = dt.datetime
    assert utc == [d(2026, 3, 5, 6), d(2026, 3, 5, 6), d(2026, 3, 4, 22), d(2026, 3, 5, 6), None, None,
                   d(2026, 3, 5, 7, 30)]
    assert keep == [d(2026, 3, 5, 6), d(2026, 3, 5, 6), d(2026, 3, 5, 6), d(2026, 3, 5, 6), None, None,
                    d(2026, 3, 5, 6)]


def test_clamp_keeps_null(spark):
    x = one_col(spark, [None, 10.0, 20.0, 50.0], "double")
    assert col_values(x, clamp("v", 15, 40)) == [None, 15.0, 20.0, 40.0]


def test_slug_and_dates(spark):
    s = one_col(spark, ["New Lakaso City"], "string")
    assert col_values(s, report_slug("v")) == ["report_new_lakaso_city"]
    d = one_col(spark, [dt.date(2026, 5, 1)], "date")
    assert col_values(d, format_date_long("v")) == ["May 1, 2026"]


def test_table_order_uses_root_collation(spark):
    rows = [(1, "Bislig", dt.date(2026, 5, 1)), (2, "Biñan", dt.date(2026, 5, 1)), (3, "bago", dt.date(2026, 5, 1))]
    df = spark.createDataFrame(rows, "id long, city_name string, date date")
    out = sort_forecasts(df).orderBy("position").select("city_name").collect()
    assert [r[0] for r in out] == ["bago", "Biñan", "Bislig"]


def test_default_missing_modes(spark):
    df = spark.createDataFrame([("", None), ("0", 0.0), ("3", 3.0), ("x", None)], "t string, v double")
    assert col_values(df, default_missing("v", "t")) == [0.0, 0.0, 3.0, None]
    assert col_values(df, default_missing("v", mode="null")) == [None, None, 3.0, None]
