"""Jobs that train and use the forecasting model, end to end with two epochs of training."""

from __future__ import annotations

import os
import tempfile
from functools import partial

import pytest
from datasets import data_dir

from pluvia.operators import lstm
from pluvia.plans import jobs
from pluvia.sources.tables import Tables


@pytest.fixture()
def store(monkeypatch):
    monkeypatch.setattr(lstm, "train_model", partial(lstm.train_model, max_epochs=2))
    return tempfile.mkdtemp(prefix="pluvia-store-test-")


def test_a_trained_model_is_recorded_and_forecasts_every_seeded_city(spark, store):
    base = data_dir("sf0.001")
    curve = jobs.train_forecast_model(spark, base, store_dir=store).orderBy("epoch").collect()
    assert [r.epoch for r in curve] == [1, 2] and all(r.train_loss > 0 and r.val_loss > 0 for r in curve)
    run = jobs.latest_model_run(spark, base, store_dir=store).first()
    assert run.val_loss == min(r.val_loss for r in curve)
    rows = jobs.lstm_forecast_run(spark, base, store_dir=store)
    seeds = jobs.forecast_seeds(spark, base)
    assert {(r[0], r[1]) for r in rows.groupBy("city_name").count().collect()} == {(r[0], 30) for r in seeds.select("city_name").distinct().collect()}
    tables = Tables(spark, base, store)
    assert tables.read("forecasts").count() == Tables(spark, base).read("forecasts").count() + rows.count()
    assert tables.read("model_runs").count() == Tables(spark, base).read("model_runs").count() + 1, "forecasting trains nothing more"


def test_ranges_and_accuracy_come_from_a_held_out_month(spark, store):
    base = data_dir("sf0.001")
    accuracy = jobs.lstm_forecast_accuracy(spark, base, store_dir=store).collect()
    assert accuracy and all(0 < r.days <= 30 and r.temperature_mae <= r.temperature_rmse + 1e-9 for r in accuracy)
    assert not os.path.exists(f"{store}/model"), "the trial model stays out of the store"
    rows = jobs.model_forecast_ranges(spark, base, store_dir=store).collect()
    widths: dict = {}
    for r in rows:
        assert 0 < r.errors <= len(accuracy)
        assert r.temperature_low <= r.temperature_high and 0 <= r.rainfall_low <= r.rainfall_high
        widths.setdefault(r.date, set()).add(round(r.temperature_high - r.temperature_low, 9))
    assert len(widths) == 30 and all(len(w) == 1 for w in widths.values())


def test_the_batch_run_leaves_all_its_results(spark, store):
    rows = jobs.script_batch_run(spark, data_dir("sf0.01"), store_dir=store)
    cities = {r[0] for r in rows.select("city_name").distinct().collect()}
    assert rows.count() == 30 * len(cities) > 0
    read = lambda name: spark.read.parquet(f"{store}/{name}")
    assert read("surface").count() == 10_000
    assert read("contours").count() == read("surface").where("temperature is not null").count() > 0
    assert read("daily_surfaces").select("surface").distinct().count() == 5
    assert {r[0] for r in read("report_spans").where("forecast_rows = 30").select("city_name").collect()} == cities
    assert sum(f.endswith(".csv") for _, _, files in os.walk(f"{store}/reports") for f in files) == len(cities)


def test_daily_rows_stored_for_training_are_not_rolled_up_again(spark, store, monkeypatch):
    rolled_up = []
    roll_up = jobs.series.daily_rollup
    monkeypatch.setattr(jobs.series, "daily_rollup", lambda obs: rolled_up.append(1) or roll_up(obs))
    trained = jobs.lstm_predict(spark, data_dir("sf0.001"), store_dir=store)
    assert len(rolled_up) == 1
    again = jobs.lstm_predict(spark, data_dir("sf0.001"), store_dir=store)
    assert len(rolled_up) == 2, "with a saved model the stored observations are rolled up"
    keys = lambda rows: sorted((r.city_name, r.date) for r in rows.collect())
    assert keys(trained) == keys(again) != []
