"""Completed histories, one-time loads, and scores and ranges of forecasts, on small rows."""

from __future__ import annotations

import datetime as dt
import tempfile

from datasets import data_dir
from pyspark.sql import functions as F

from pluvia.operators import forecast, series
from pluvia.plans import jobs
from pluvia.sources.uploads import mark_stored

READING = ("city_name string, datetime timestamp_ntz, temperature double, rainfall double, wind_speed double, "
           "humidity double, pressure double, visibility double, clouds_all double")


def _day(n: int) -> dt.date:
    return dt.date(2026, 3, n)


def test_gaps_are_filled_from_the_days_around_them(spark):
    rows = [("A", _day(2), 10.0, None), ("A", _day(5), 16.0, None), ("A", _day(6), None, 3.0), ("A", _day(9), 99.0, 99.0), ("B", _day(9), 1.0, 1.0)]
    daily = spark.createDataFrame(rows, "city_name string, date date, temperature double, rainfall double")
    got = series.complete_days(daily, _day(1), _day(7), ["temperature", "rainfall"]).orderBy("date").collect()
    assert [r.date.day for r in got] == list(range(1, 8)) and {r.city_name for r in got} == {"A"}
    assert [r.observed for r in got] == [False, True, False, False, True, True, False]
    assert [r.temperature for r in got] == [10.0, 10.0, 12.0, 14.0, 16.0, 16.0, 16.0]
    assert [r.rainfall for r in got] == [3.0] * 7


def test_a_measure_never_seen_stays_null(spark):
    daily = spark.createDataFrame([("A", _day(1), None)], "city_name string, date date, temperature double")
    assert [r.temperature for r in series.complete_days(daily, _day(1), _day(2), ["temperature"]).collect()] == [None, None]
    assert series.complete_days(daily.limit(0), _day(1), _day(2), ["temperature"]).count() == 0


def test_readings_are_equal_despite_nulls_nans_and_signed_zeros(spark):
    at, nan = dt.datetime(2026, 3, 1, 6), float("nan")
    held = [("A", at, 0.0, nan, None, 1.0, 1.0, 1.0, 1.0)] * 2
    new = [(2, 1, "A", at, -0.0, nan, None, 1.0, 1.0, 1.0, 1.0), (1, 2, "A", at, 5.0, nan, None, 1.0, 1.0, 1.0, 1.0),
           (1, 1, "A", at, 5.0, nan, None, 1.0, 1.0, 1.0, 1.0), (2, 2, "A", at, 5.0, nan, 0.0, 1.0, 1.0, 1.0, 1.0)]
    marked = mark_stored(spark.createDataFrame(new, f"upload_id long, line long, {READING}"), spark.createDataFrame(held, READING))
    got = {(r.upload_id, r.line): (r.stored, r.first) for r in marked.collect()}
    assert got == {(2, 1): (True, True), (1, 1): (False, True), (1, 2): (False, False), (2, 2): (False, True)}


def test_loading_again_adds_nothing(spark):
    store, base = tempfile.mkdtemp(prefix="pluvia-store-test-"), data_dir("sf0.001")
    first, again = (jobs.load_uploads_once(spark, base, store_dir=store).collect() for _ in range(2))
    inserted = sum(r.inserted for r in first)
    assert inserted > 0 and sum(r.inserted + r.repeated for r in again) == 0
    assert all(r.readings == r.already_stored + r.inserted + r.repeated for r in first + again)
    rows = lambda **kw: jobs.dataset_summary(spark, base, **kw).first().row_count
    assert rows(store_dir=store) == rows() + inserted


def test_stored_runs_are_scored_on_their_first_rows(spark):
    run = dt.datetime(2026, 3, 1)
    rows = [(1, "A", _day(2), 20.0, 1.0, run), (9, "A", _day(2), 50.0, 1.0, run), (2, "A", _day(3), 20.0, 1.0, run), (3, "B", _day(2), 0.0, 0.0, run),
            (4, "A", _day(2), 0.0, 0.0, None), (5, "C", _day(2), 0.0, 0.0, dt.datetime(2026, 3, 2))]
    fc = spark.createDataFrame(rows, "id long, city_name string, date date, temperature double, rainfall double, created_at timestamp_ntz")
    daily = spark.createDataFrame([("A", _day(2), 17.0, 1.0), ("A", _day(3), 21.0, 3.0)], "city_name string, date date, temperature double, rainfall double")
    scored, unseen = forecast.score_runs(fc, daily).orderBy("created_at").collect()
    assert tuple(scored)[1:6] == (3, 2, 1, 1.0, 2.0) and abs(scored.temperature_rmse - 5 ** 0.5) < 1e-12
    assert (scored.rainfall_bias, scored.rainfall_mae) == (-1.0, 1.0)
    assert tuple(unseen)[1:] == (1, 0, 0) + (None,) * 6


def test_ranges_come_from_errors_at_the_same_distance(spark):
    cols = "city_name string, date date, temperature double, rainfall double"
    past = spark.createDataFrame([(f"C{i}", _day(1), 20.0, 5.0) for i in range(10)], cols)
    seen = spark.createDataFrame([(f"C{i}", _day(1), 21.0 + i, 5.0 - i) for i in range(10)], cols)
    fc = spark.createDataFrame([("X", _day(11), 30.0, 2.0), ("X", _day(12), 30.0, 2.0)], cols)
    near, far = forecast.error_ranges(fc, past, seen, _day(11), _day(1)).orderBy("date").collect()
    assert (near.temperature_low, near.temperature_high, near.rainfall_low, near.rainfall_high, near.errors) == (31.0, 39.0, 0.0, 1.0, 10)
    assert (far.temperature_low, far.temperature_high, far.rainfall_low, far.rainfall_high, far.errors) == (None, None, None, None, 0)


def test_each_city_gets_the_forecaster_with_the_smallest_error(spark):
    rows = [("b", "A", 20.0), ("a", "A", 22.0), ("c", "A", 30.0), ("a", "B", 1.0), ("a", "C", 1.0)]
    fc = spark.createDataFrame(rows, "forecaster string, city_name string, temperature double").withColumn("date", F.lit(_day(1)))
    daily = spark.createDataFrame([("A", 21.0), ("B", None)], "city_name string, temperature double").withColumn("date", F.lit(_day(1)))
    assert [tuple(r) for r in forecast.best_forecasters(fc, daily).collect()] == [("A", "a", 1.0)]
