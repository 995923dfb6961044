"""Upload parsing: the hand-checked dirty file, and a plain-Python parser over the stored uploads."""

from __future__ import annotations

import csv
import datetime as dt
import re

import pytest
from datasets import data_dir
from pyspark.sql import functions as F

from pluvia.functions.scalar import MEASURE_PATTERN
from pluvia.sources import uploads
from pluvia.sources.tables import CSV_UPLOADS, read_table

# A deliberately dirty upload, made up for the test: empty and non-numeric
# temperatures, a bad date, an empty city, a blank line and a quoted comma.
DIRTY = (
    "city_name,datetime,main.temp,rain.1h,wind.speed,visibility\n"
    "Alpha,2025-03-01 06:00:00,28.5,,0,10000\n"
    "Alpha,2025-03-01 12:00:00,,1.5,3,\n"
    ",2025-03-01 06:00:00,27,0,2,9000\n"
    "Beta,2025-03-02 06:00:00,hot,0,2,9000\n"
    "Beta,not-a-date,26,0,2,9000\n"
    "\n"
    "Beta,2025-03-09 06:00:00,25.5C,n/a,2,9000\n"
    "\"Gamma, North\",2025-03-09 06:00:00,0,0,1,8000\n"
)


def dirty_frame(spark):
    return spark.createDataFrame([(1, "dirty.csv", dt.datetime(2025, 3, 10), DIRTY)], CSV_UPLOADS)


def test_zero_fill_mode(spark):
    rows = {r.line: r for r in uploads.parse_uploads(dirty_frame(spark), "zero_fill").collect()}
    assert sorted(rows) == [1, 2, 6, 7]
    assert (rows[1].rainfall, rows[1].wind_speed) == (0.0, 0.0)
    assert (rows[2].temperature, rows[2].visibility) == (0.0, 0.0)
    assert (rows[6].temperature, rows[6].rainfall) == (25.5, 0.0)
    assert (rows[7].city_name, rows[7].temperature) == ("Gamma, North", 0.0)
    assert rows[1].humidity == 0.0


def test_sparse_mode(spark):
    rows = {r.line: r for r in uploads.parse_uploads(dirty_frame(spark), "sparse").collect()}
    assert sorted(rows) == [1, 2, 6, 7]
    assert (rows[1].rainfall, rows[1].wind_speed) == (0.0, None)
    assert (rows[2].temperature, rows[2].visibility) == (0.0, None)
    assert rows[7].temperature == 0.0 and rows[7].rainfall == 0.0


def test_validated_mode_reasons(spark):
    rows = {r.line: r for r in uploads.validate_uploads(dirty_frame(spark)).collect()}
    assert len(rows) == 7
    assert rows[1].reason is None and rows[1].wind_speed is None and rows[1].rainfall == 0.0
    assert rows[2].reason == uploads.REASON_MISSING
    assert rows[3].reason == uploads.REASON_MISSING and rows[3].city_name is None
    assert rows[4].reason == uploads.REASON_TEMPERATURE and rows[4].temperature is None
    assert rows[5].reason == uploads.REASON_DATETIME and rows[5].city_name == "Beta"
    assert rows[6].reason is None and rows[6].temperature == 25.5
    assert rows[7].reason is None and rows[7].temperature == 0.0


def test_summary_counts(spark):
    s = uploads.upload_summary(dirty_frame(spark)).first()
    assert (s.total_rows, s.valid_rows, s.city_count) == (7, 3, 3)
    assert s.cities == ["Alpha", "Beta", "Gamma, North"]
    empty = spark.createDataFrame([(2, "empty.csv", dt.datetime(2025, 3, 10), "city_name,datetime\n")], CSV_UPLOADS)
    e = uploads.upload_summary(empty).first()
    assert (e.total_rows, e.valid_rows, e.city_count, e.cities) == (0, 0, 0, [])


def test_header_with_bom_crlf_and_reordered_columns(spark):
    content = "\ufeff\"main.temp\",\"city_name\",datetime\r\n25,\"Delta\",2026-03-01T06:00:00+08:00\r\n\r\n26,Eps,2026-03-01 07:00:00"
    df = spark.createDataFrame([(3, "x.csv", dt.datetime(2026, 3, 2), content)], CSV_UPLOADS)
    rows = sorted(uploads.parse_uploads(df, "zero_fill").collect(), key=lambda r: r.line)
    assert [(r.line, r.city_name, r.temperature, r.datetime) for r in rows] == [
        (1, "Delta", 25.0, dt.datetime(2026, 2, 28, 22)), (2, "Eps", 26.0, dt.datetime(2026, 3, 1, 7))]
    assert rows[0].rainfall == 0.0 and rows[0].humidity == 0.0


# ----------------------------------------------------------------- plain-Python parser

_STYLES = [
    (re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"), "plain"),
    (re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})$"), "zoned"),
    (re.compile(r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$"), "slashed"),
]


def py_datetime(s):
    for pat, kind in _STYLES:
        m = pat.match(s)
        if not m:
            continue
        g = m.groups()
        try:
            if kind == "slashed":
                return dt.datetime(int(g[2]), int(g[0]), int(g[1]), int(g[3]), int(g[4]))
            t = dt.datetime(*map(int, g[:6]))
        except ValueError:
            return None
        if kind == "zoned" and g[6] != "Z":
            sign = -1 if g[6][0] == "-" else 1
            t -= sign * dt.timedelta(hours=int(g[6][1:3]), minutes=int(g[6][4:6]))
        return t
    return None


def py_measure(s):
    m = re.match(MEASURE_PATTERN, s)
    return float(m.group(1)) if m else None


def py_parse(upload_id, content, mode):
    lines = re.split(r"\r?\n", content)
    header = [h.replace('"', "").strip() for h in lines[0].lstrip("\ufeff").split(",")]
    out = []
    data = [ln for ln in lines[1:] if ln.strip() != ""]
    for k, ln in enumerate(data, 1):
        fields = [f.replace('"', "").strip() for f in next(csv.reader([ln]))]
        rec = {}
        for name, src in uploads.FIELD_NAMES.items():
            idx = header.index(src) if src in header else -1
            rec[name] = fields[idx] if 0 <= idx < len(fields) else ""
        temp = 0.0 if rec["temperature"] == "" else py_measure(rec["temperature"])
        when = py_datetime(rec["datetime"])
        if rec["city_name"] == "" or temp is None or when is None:
            continue
        rain = py_measure(rec["rainfall"]) if rec["rainfall"] != "" else 0.0
        row = [upload_id, k, rec["city_name"], when, temp, 0.0 if rain is None else rain]
        for m in uploads.OPTIONAL_MEASURES:
            if mode == "zero_fill":
                row.append(0.0 if rec[m] == "" else py_measure(rec[m]))
            else:
                v = py_measure(rec[m]) if rec[m] != "" else None
                row.append(None if v == 0 else v)
        out.append(tuple(row))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("mode", ["zero_fill", "sparse"])
def test_parse_matches_python_csv_reader(spark, folder, mode):
    table = read_table(spark, data_dir(folder), "csv_uploads")
    expected = []
    for r in table.collect():
        expected.extend(py_parse(r.upload_id, r.content, mode))
    got = [tuple(r) for r in uploads.parse_uploads(table, mode).select(*uploads.UPLOAD_READING_COLUMNS).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def _lines(spark, content):
    from pluvia.sources.uploads import upload_lines

    uploads = spark.createDataFrame([(1, "made-up.csv", content)], "upload_id long, file_name string, content string")
    return [(r.line, r.f_city_name, r.f_temperature) for r in upload_lines(uploads).orderBy("line").collect()]


def test_quoted_fields_of_any_length_and_content(spark):
    """Made-up uploads with shapes that standard CSV allows."""
    long = "x" * 100_000
    assert _lines(spark, f'city_name,note,main.temp\nA,"{long}",20\nB,,21\n') == [(1, "A", "20"), (2, "B", "21")]
    assert _lines(spark, 'city_name,note,main.temp\r\nA,"two\nlines",20\r\nB,"a ""b""",21') == [(1, "A", "20"), (2, "B", "21")]
    assert _lines(spark, '"note, long",city_name,main.temp\nn,A,20\n') == [(1, "A", "20")]
    assert _lines(spark, "\n\ncity_name,main.temp\n\nA,20\n") == [(1, "A", "20")]
    assert _lines(spark, "") == []


def test_filters_do_not_split_the_text_again(spark):
    """Filters must not repeat the splitting of files and lines, least of all before the files are dealt out."""
    readings = uploads.parse_uploads(dirty_frame(spark).unionAll(dirty_frame(spark).withColumn("content", F.lit(""))), "zero_fill")
    plan = readings._jdf.queryExecution().optimizedPlan()
    filters = [plan.apply(i).condition().toString() for i in range(40) if plan.apply(i) is not None and plan.apply(i).nodeName() == "Filter"]
    assert filters and not any("regexp_extract" in f for f in filters)
    assert readings.count() == 4
