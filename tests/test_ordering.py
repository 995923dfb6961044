"""Global positions match a plain sort, whatever the partitioning."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pluvia.operators import reports
from pluvia.operators.ordering import with_position


def test_positions_follow_total_order(spark):
    rng = random.Random(11)
    rows = [(i, rng.choice(["a", "b", "c", None]), rng.randint(0, 50)) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, k string, v int").repartition(13)
    out = with_position(df, [F.col("k").asc_nulls_last(), F.col("v").desc(), F.col("id").asc()], partitions=6).collect()
    expected = sorted(rows, key=lambda r: (r[1] is None, r[1] or "", -r[2], r[0]))
    got = sorted(out, key=lambda r: r.position)
    assert [r.position for r in got] == list(range(1, 5001))
    assert [r.id for r in got] == [r[0] for r in expected]


def test_positions_of_empty_frame(spark):
    df = spark.createDataFrame([], "id long")
    assert with_position(df, [F.col("id")]).count() == 0


def test_positions_beyond_the_range_sample_with_other_columns(spark):
    df = spark.range(400_000).select("id", F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 20).alias("other"))
    out = with_position(df, [F.col("key"), F.col("id")])
    found = out.agg(F.countDistinct("position").alias("n"), F.min("position").alias("low"), F.max("position").alias("high")).first()
    assert tuple(found) == (400_000, 1, 400_000)


def test_pages_follow_each_other_through_the_table(spark):
    """Made-up forecasts on a few uneven days, one of them unknown."""
    days = [None] * 3 + ["2026-05-01"] * 25 + ["2026-05-02"] * 2 + ["2026-05-03"] * 2 + ["2026-05-09"] * 11
    rows = [(i * 7 % 43, f"City {i * 5 % 9}", day) for i, day in enumerate(days)]
    fc = spark.createDataFrame(rows, "id long, city_name string, date string").withColumn("date", F.to_date("date"))
    whole = [(r.position, r.id) for r in reports.sort_forecasts(fc).orderBy("position").collect()]
    pages = [reports.forecast_page(fc, page=k, page_size=6).orderBy("position").collect() for k in range(1, 10)]
    assert [(r.position, r.id) for page in pages for r in page] == whole
    assert [len(page) for page in pages] == [6] * 7 + [1, 0]
    assert {(r.total_rows, r.total_pages) for page in pages for r in page} == {(43, 8)}
