"""Property tests: formatting, number parsing and line accounting on generated inputs."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from pluvia.functions import format_fixed, parse_measure
from pluvia.functions.scalar import MEASURE_PATTERN
from pluvia.sources import uploads
from pluvia.sources.tables import CSV_UPLOADS

SETTINGS = settings(max_examples=5, deadline=None)


def to_fixed(x: float, d: int) -> str:
    """Fixed-point text of the exact binary value, ties away from zero."""
    q = Decimal(x).quantize(Decimal(1).scaleb(-d), rounding=ROUND_HALF_UP)
    return f"{q:f}"


@SETTINGS
@given(st.lists(st.one_of(
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
    st.integers(min_value=-4000, max_value=4000).map(lambda k: k / 4),
    st.integers(min_value=-100000, max_value=100000).map(lambda k: k / 100),
), min_size=1, max_size=200))
def test_format_fixed_matches_exact_rounding(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = df.select(format_fixed("v", 1).alias("a"), format_fixed("v", 0).alias("b")).collect()
    assert len(rows) == len(values)
    for v, r in zip(values, rows):
        assert r.a == to_fixed(v, 1), (v, r.a)
        assert r.b == to_fixed(v, 0), (v, r.b)


@SETTINGS
@given(st.lists(st.text(alphabet="0123456789.-+eEC xn/a", max_size=8), min_size=1, max_size=200))
def test_parse_measure_matches_python_regex(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_measure("t")).collect()]
    for t, g in zip(texts, got):
        m = re.match(MEASURE_PATTERN, t)
        assert g == (float(m.group(1)) if m else None), (t, g)


_field = st.one_of(st.just(""), st.just("hot"), st.just("n/a"), st.just("28.5C"),
                   st.floats(min_value=-5, max_value=45, allow_nan=False).map(lambda x: f"{x:.2f}"))
_city = st.one_of(st.just(""), st.just("Alpha"), st.just('"Gamma, North"'), st.just(" beta "))
_when = st.one_of(st.just("2026-03-01 06:00:00"), st.just("not-a-date"), st.just("2026-02-30 10:00:00"),
                  st.just("2026-03-05T06:00:00+08:00"), st.just(""))


@SETTINGS
@given(st.lists(st.tuples(_city, _when, _field, _field, _field), min_size=0, max_size=40),
       st.booleans())
def test_valid_plus_rejected_is_every_data_line(spark, rows, crlf):
    # made-up upload content for the test, with blank lines mixed in
    newline = "\r\n" if crlf else "\n"
    body = newline.join([",".join(r) for r in rows] + [""])
    content = "city_name,datetime,main.temp,rain.1h,visibility" + newline + newline + body
    df = spark.createDataFrame([(1, "gen.csv", dt.datetime(2026, 3, 1), content)], CSV_UPLOADS)
    checked = uploads.validate_uploads(df).collect()
    data_lines = [ln for ln in body.split(newline) if ln.strip() != ""]
    assert len(checked) == len(data_lines)
    valid = [r for r in checked if r.reason is None]
    summary = uploads.upload_summary(df).first()
    assert summary.total_rows == len(data_lines) and summary.valid_rows == len(valid)
    kept = uploads.parse_uploads(df, "sparse").collect()
    assert {r.line for r in kept} >= {r.line for r in valid}
