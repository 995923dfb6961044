"""Jobs that share a store: what one appends, the others read."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from datasets import data_dir
from pyspark.sql import functions as F

from pluvia.operators import cleaning, features, forecast, lstm, lstm_net, series
from pluvia.plans import jobs
from pluvia.session import claim_file
from pluvia.sources.sinks import write_city_forecast_csvs
from pluvia.sources.tables import Tables


@pytest.fixture()
def store():
    return tempfile.mkdtemp(prefix="pluvia-store-test-")


def _save_fixed_model(spark, store):
    tables = Tables(spark, data_dir("sf0.001"), store)
    daily = series.daily_rollup(cleaning.preprocess_observations(tables.read("observations")))
    model = lstm.TrainedModel(params=lstm_net.flatten(lstm_net.init_params(3)))
    lstm.save_model(tables, model, features.minmax_fit(daily), dt.datetime(2026, 5, 1))
    return daily, model.params


def test_reports_see_the_run_a_job_stored(spark, store):
    base = data_dir("sf0.001")
    written = jobs.generate_baseline_forecast(spark, base, store_dir=store)
    latest = jobs.latest_run_forecasts(spark, base, store_dir=store)
    assert latest.count() == written.count() > 0
    run = jobs.latest_model_run(spark, base, store_dir=store).first()
    assert run.model_id == "baseline-v1.0" and abs(run.accuracy - 85) < 1e-9
    assert jobs.latest_model_run(spark, base).first().model_id != "baseline-v1.0"


def test_dashboard_counts_what_it_appended(spark, store):
    base = data_dir("sf0.001")
    first = jobs.upload_to_dashboard(spark, base, store_dir=store).first()
    second = jobs.upload_to_dashboard(spark, base, store_dir=store).first()
    assert first.forecasts_generated == second.forecasts_generated == 30 * first.cities
    assert first.readings_inserted == second.readings_inserted > 0
    rows = jobs.dataset_summary(spark, base, store_dir=store).first().row_count
    assert rows == jobs.dataset_summary(spark, base).first().row_count + 2 * first.readings_inserted


def test_jobs_append_to_one_store_at_the_same_time(spark, store):
    base = data_dir("sf0.001")
    work = [jobs.ingest_uploads_zero_fill, jobs.generate_baseline_forecast, jobs.ingest_uploads_sparse, jobs.generate_baseline_forecast]
    with ThreadPoolExecutor(len(work)) as pool:
        written = [f.result().count() for f in [pool.submit(job, spark, base, store_dir=store) for job in work]]
    tables, before = Tables(spark, base, store), Tables(spark, base)
    for name, rows in {"observations": written[0] + written[2], "forecasts": written[1] + written[3], "model_runs": 2}.items():
        ids = tables.read(name).select("id")
        assert ids.count() == ids.distinct().count() == before.read(name).count() + rows
    assert jobs.latest_run_forecasts(spark, base, store_dir=store).count() == written[1]
    inserted, = spark.read.parquet(f"{store}/inserted").collect()
    assert inserted.rows_inserted == written[0]


def test_a_file_is_claimed_once(spark, store):
    with ThreadPoolExecutor(8) as pool:
        got = list(pool.map(lambda i: claim_file(spark, f"{store}/claims/{i // 8}"), range(80)))
    assert [sum(got[i : i + 8]) for i in range(0, 80, 8)] == [1] * 10


def test_saved_weights_score_the_day_after_the_newest_window(spark, store):
    daily, params = _save_fixed_model(spark, store)
    got = jobs.lstm_predict(spark, data_dir("sf0.001"), store_dir=store).collect()
    assert not os.path.exists(f"{store}/model_runs"), "nothing is trained while a model is saved"
    bounds = {r.feature: (r.min, r.max) for r in features.minmax_fit(daily).collect()}
    rows = {}
    for r in daily.orderBy("date").collect():
        rows.setdefault(r.city_name, []).append(r)
    city = next(c for c, days in rows.items() if len(days) >= 5 and all(None not in r for r in days[-5:]))
    last = rows[city][-5:]
    x = np.array([[(r[f] - bounds[f][0]) / (bounds[f][1] - bounds[f][0]) for f in features.FEATURES] for r in last])
    out = lstm_net.predict(lstm_net.unflatten(params), x[None])[0]
    lo, hi = bounds["temperature"]
    newest = {r.date: r.temperature for r in got if r.city_name == city}[last[-1].date + dt.timedelta(days=1)]
    assert abs(newest - np.clip(out[0] * (hi - lo) + lo, 0, 50)) < 1e-9


def test_cities_with_new_readings_are_forecast_again(spark, store):
    _save_fixed_model(spark, store)
    base = data_dir("sf0.001")
    fc = jobs.reforecast_after_upload(spark, base, store_dir=store)
    uploaded = {r[0] for r in jobs.ingest_uploads_zero_fill(spark, base).select("city_name").distinct().collect()}
    per_city = {r[0]: r[1] for r in fc.groupBy("city_name").count().collect()}
    assert set(per_city) <= uploaded and set(per_city.values()) <= {30}
    assert not os.path.exists(f"{store}/model_runs")


def test_each_city_gets_one_csv_in_the_folder_of_its_slug(spark, store):
    rows = [("San Jose", "2026-05-02", 2.0), ("San Jose", "2026-05-01", 1.0), ("SAN JOSE", "2026-05-01", 3.0), ("A/B", "2026-05-01", 4.0)]
    fc = spark.createDataFrame(rows, "city_name string, date string, temperature double").select(
        "city_name", F.to_date("date").alias("date"), "temperature", F.lit(0.5).alias("rainfall"))
    write_city_forecast_csvs(fc, f"{store}/reports")
    files = {os.path.join(d.removeprefix(f"{store}/reports/"), f) for d, _, fs in os.walk(f"{store}/reports") for f in fs if f.endswith(".csv")}
    assert files == {"report_san_jose/San Jose.csv", "report_san_jose/SAN JOSE.csv", "report_a%2Fb/A%2FB.csv"}
    with open(f"{store}/reports/report_san_jose/San Jose.csv", encoding="utf-8") as fh:
        assert fh.read().split() == ["date,city,temp,rain", "2026-05-01,San", "Jose,1.0,0.5", "2026-05-02,San", "Jose,2.0,0.5"]


def test_model_accuracy_per_city(spark):
    cols = "city_name string, date string, temperature double, rainfall double"
    fc = spark.createDataFrame([("A", "d1", 20.0, 1.0), ("A", "d2", 20.0, 1.0), ("A", "d3", 9.0, 9.0), ("B", "d1", 1.0, 1.0)], cols)
    seen = spark.createDataFrame([("A", "d1", 21.0, 0.0), ("A", "d2", 17.0, 1.0)], cols)
    row, = lstm.forecast_accuracy(fc, seen).collect()
    assert (row.city_name, row.days, row.observed_temperature, row.forecast_temperature) == ("A", 2, 19.0, 20.0)
    assert row.temperature_mae == 2.0 and abs(row.temperature_rmse - 5 ** 0.5) < 1e-12 and row.rainfall_mae == 0.5


def test_forecasters_are_compared_on_the_same_city_days(spark):
    fc = spark.createDataFrame([("x", "A", 20.0), ("y", "A", 24.0), ("x", "B", 10.0)], "forecaster string, city_name string, temperature double") \
        .withColumn("date", F.to_date(F.lit("2026-04-02")))
    daily = spark.createDataFrame([("A", 21.0), ("B", 99.0)], "city_name string, temperature double").withColumn("date", F.to_date(F.lit("2026-04-02")))
    got = {r.forecaster: (r.step, r.cities, r.bias, r.mae, r.rmse) for r in forecast.forecast_errors(fc, daily, "2026-04-01", 2).collect()}
    assert got == {"x": (1, 1, -1.0, 1.0, 1.0), "y": (1, 1, 3.0, 3.0, 3.0)}


def test_exact_median_of_wide_and_repeated_values(spark):
    for values in ([3.0], [1.0, 2.0], [5.0] * 9 + [1e300, -1e300], [1.0, 1.0, 1.0000000000000002, 7.0], [-1.7e308, 1.7e308, 3.0, 4.0]):
        df = spark.createDataFrame([(v,) for v in values] + [(None,), (float("nan"),)], "v double")
        assert cleaning.exact_median(df, "v") == float(np.median(values))
    assert cleaning.exact_median(spark.createDataFrame([(1.0,), (2.0,), (float("inf"),)], "v double"), "v") == 2.0


@pytest.mark.parametrize("counted", [1 << 20, 50])
def test_medians_of_several_columns_at_once(spark, monkeypatch, counted):
    """With few values allowed to be counted, brackets are narrowed first."""
    monkeypatch.setattr(cleaning, "COUNTED_VALUES", counted)
    rng = np.random.default_rng(6)
    rows = [(float(a), float(b), float(c) if c > 0 else None, None) for a, b, c in zip(rng.normal(size=30_001), rng.integers(0, 4, 30_001), rng.normal(size=30_001))]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(9)
    want = {name: float(np.median([r[i] for r in rows if r[i] is not None])) for i, name in enumerate("abc")}
    assert cleaning.exact_medians(df, list("abcd")) == want | {"d": None}
