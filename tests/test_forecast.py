"""Mean and baseline forecasters against hand-derived values and a plain-Python recurrence."""

from __future__ import annotations

import datetime as dt
import math
import os

from datasets import data_dir

from pluvia.operators import forecast
from pluvia.sources.tables import read_table

OBS = ("id long, city_name string, datetime timestamp_ntz, temperature double, rainfall double, "
       "wind_speed double, humidity double, pressure double, visibility double, clouds_all double")


def five_rows(spark, temps, city="A"):
    t0 = dt.datetime(2026, 4, 1)
    rows = [(k + 1, city, t0 + dt.timedelta(hours=k), float(t), 0.0, None, None, None, None, None) for k, t in enumerate(temps)]
    return spark.createDataFrame(rows, OBS)


def test_seasonal_mean_values(spark):
    out = forecast.seasonal_mean_forecast(five_rows(spark, [20, 22, 24, 26, 28]), "2026-05-01").orderBy("date").collect()
    assert len(out) == 30
    assert abs(out[0].temperature - 24) < 1e-9
    assert abs(out[5].temperature - 25.732051) < 1e-6
    assert abs(out[15].temperature - 24) < 1e-9
    assert all(r.confidence == 0.9 and r.model_version == "1.0" for r in out)


def test_recursive_mean_values(spark):
    out = forecast.recursive_mean_forecast(five_rows(spark, [20, 22, 24, 26, 28]), "2026-05-01").orderBy("date").collect()
    assert [round(r.temperature, 6) for r in out[:3]] == [24.0, 24.8, 25.36]
    assert [round(r.confidence, 6) for r in out[:3]] == [0.717157, 0.796039, 0.849056]


def test_cities_with_fewer_than_five_rows_are_not_forecast(spark):
    assert forecast.seasonal_mean_forecast(five_rows(spark, [20, 22, 24, 26]), "2026-05-01").count() == 0


def _python_recursive(queue_t, queue_r, days=30):
    out = []
    qt, qr = list(queue_t), list(queue_r)
    for _ in range(days):
        m = sum(qt) / len(qt)
        sd = math.sqrt(sum((x - m) ** 2 for x in qt) / len(qt))
        conf = min(0.95, max(0.6, 1 - sd / 10))
        t = min(40.0, max(15.0, m))
        r = max(0.0, sum(qr) / len(qr))
        out.append((t, r, conf))
        qt, qr = qt[1:] + [t], qr[1:] + [r]
    return out


def test_recursive_mean_matches_python_on_stored_observations(spark):
    base = data_dir("sf0.001")
    obs = read_table(spark, base, "observations")
    got = forecast.recursive_mean_forecast(obs, "2026-05-01").collect()
    rows = obs.collect()
    by_city = {}
    for r in rows:
        by_city.setdefault(r.city_name, []).append(r)
    expected = {}
    for city, rs in by_city.items():
        rs = sorted(rs, key=lambda r: (r.datetime, r.id), reverse=True)[:5]
        if len(rs) < 5:
            continue
        rs = rs[::-1]
        rain = [0.0 if (r.rainfall is None or r.rainfall != r.rainfall) else r.rainfall for r in rs]
        for d, (t, rr, c) in enumerate(_python_recursive([r.temperature for r in rs], rain)):
            expected[(city, dt.date(2026, 5, 1) + dt.timedelta(days=d))] = (t, rr, c)
    assert len(got) == len(expected)
    for r in got:
        t, rr, c = expected[(r.city_name, r.date)]
        assert abs(r.temperature - t) < 1e-9 and abs(r.rainfall - rr) < 1e-9 and abs(r.confidence - c) < 1e-9


def test_baseline_defaults_and_bounds(spark):
    cities = spark.createDataFrame([("A",), ("B",), ("C",)], "city_name string")
    normals = spark.createDataFrame([("A", 45.0, 3.0), ("B", 27.5, 1.0), ("Z", 20.0, 1.0)],
                                    "city_name string, base_temp double, base_rain double")
    out = {(r.city_name, r.date): r for r in forecast.baseline_forecast(cities, normals, "2026-05-01").collect()}
    assert len(out) == 90
    first = dt.date(2026, 5, 1)
    assert (out[("A", first)].temperature, out[("A", first)].rainfall) == (40.0, 1.5)
    assert (out[("C", first)].temperature, out[("C", first)].rainfall, out[("C", first)].confidence) == (28.0, 2.0, 0.85)
    assert out[("B", first + dt.timedelta(days=29))].model_version == "v1.0"


def test_calendar_covers_every_city_and_step(spark):
    cities = spark.createDataFrame([("A",), ("B",)], "city_name string")
    cal = forecast.forecast_calendar(cities, "2026-05-01", 30).collect()
    assert len(cal) == 60
    assert max(r.date for r in cal) == dt.date(2026, 5, 30)


def test_data_dir_is_configured():
    assert os.path.isdir(data_dir("sf0.001"))


def test_noise_draws_shift_forecasts(spark):
    obs = five_rows(spark, [20, 22, 24, 26, 28])
    noise = spark.createDataFrame([("A", 0, 1.0, 1.0), ("A", 1, 0.0, 0.5)], "city_name string, step int, u1 double, u2 double")
    seasonal = forecast.seasonal_mean_forecast(obs, "2026-05-01", noise=noise).orderBy("date").collect()
    assert abs(seasonal[0].temperature - 25.5) < 1e-9 and abs(seasonal[0].confidence - 0.75) < 1e-9
    assert abs(seasonal[2].temperature - (24 + 2 * math.sin(2 * math.pi * 2 / 30))) < 1e-9
    recursive = forecast.recursive_mean_forecast(obs, "2026-05-01", noise=noise).orderBy("date").collect()
    assert abs(recursive[0].temperature - 25.5) < 1e-9
    assert abs(recursive[1].temperature - ((22 + 24 + 26 + 28 + 25.5) / 5 - 1.5)) < 1e-9
    plain = forecast.recursive_mean_forecast(obs, "2026-05-01").orderBy("date").collect()
    assert [round(r.temperature, 6) for r in plain[:3]] == [24.0, 24.8, 25.36]


def test_upload_job_twice_on_one_store_counts_twice(spark):
    import tempfile

    from pluvia.plans import jobs

    base = data_dir("sf0.001")
    store = tempfile.mkdtemp(prefix="pluvia-store-test-")
    first = jobs.upload_and_summarize(spark, base, store_dir=store).first()
    second = jobs.upload_and_summarize(spark, base, store_dir=store).first()
    assert second.rows_inserted == first.rows_inserted > 0
    assert second.row_count == first.row_count + first.rows_inserted
    fresh = jobs.upload_and_summarize(spark, base).first()
    assert fresh.row_count == first.row_count
    ids = spark.read.parquet(store + "/observations").select("id")
    assert ids.count() == ids.distinct().count() == 2 * first.rows_inserted
