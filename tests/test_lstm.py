"""The NumPy LSTM: gradients, learning, early stopping and the Spark training loop."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pyarrow as pa

from pluvia.operators import features, lstm, lstm_net


def test_gradients_match_finite_differences():
    p = lstm_net.init_params(5, n_features=3, hidden=4, n_outputs=2)
    rng = np.random.default_rng(5)
    x, y = rng.normal(size=(6, 5, 3)), rng.normal(size=(6, 2))
    _, g = lstm_net.loss_and_grads(p, x, y)
    for k in lstm_net.PARAM_NAMES:
        a = p[k]
        num = np.zeros_like(a)
        for ix in np.ndindex(a.shape):
            old = a[ix]
            a[ix] = old + 1e-6
            lp, _ = lstm_net.loss_and_grads(p, x, y)
            a[ix] = old - 1e-6
            lm, _ = lstm_net.loss_and_grads(p, x, y)
            a[ix] = old
            num[ix] = (lp - lm) / 2e-6
        assert np.abs(num - g[k]).max() <= 1e-5 * max(1.0, np.abs(num).max()), k


def test_weight_count():
    assert lstm_net.n_params() == 31502


def _series_daily(spark, cities=6, days=40):
    rows = []
    start = dt.date(2026, 3, 1)
    for c in range(cities):
        for d in range(days):
            t = 26 + 4 * math.sin(2 * math.pi * (d + 3 * c) / 12)
            rows.append((f"C{c}", start + dt.timedelta(days=d), t, max(0.0, 2 + math.cos(d / 3 + c)),
                         2.0 + 0.1 * c, 50.0 + d % 7, 9000.0 + 100 * (d % 3)))
    return spark.createDataFrame(rows, "city_name string, date date, temperature double, rainfall double, "
                                       "wind_speed double, clouds_all double, visibility double")


def test_training_beats_mean_predictor_and_stops(spark):
    daily = _series_daily(spark)
    fit = features.minmax_fit(daily)
    samples = features.train_val_split(features.training_sequences(features.minmax_scale(daily, fit)))
    model = lstm.train_model(samples, max_epochs=40, patience=5, seed=1)
    h = model.history
    assert h["epochs"] == list(range(1, len(h["epochs"]) + 1))
    assert len(h["epochs"]) <= 40
    assert h["trainLoss"][-1] < h["trainLoss"][0]
    rows = samples.collect()
    train_y = np.array([r.y for r in rows if r.split == "train"])
    val_y = np.array([r.y for r in rows if r.split == "val"])
    baseline = float(np.mean((val_y - train_y.mean(axis=0)) ** 2))
    assert min(h["valLoss"]) < baseline


def test_sharded_training_is_repeatable(spark):
    daily = _series_daily(spark, cities=3, days=20)
    fit = features.minmax_fit(daily)
    samples = features.train_val_split(features.training_sequences(features.minmax_scale(daily, fit)))
    a = lstm.train_model(samples, max_epochs=3, seed=4, shards=2)
    b = lstm.train_model(samples.repartition(5), max_epochs=3, seed=4, shards=2)
    assert np.allclose(a.params, b.params)


def test_forecast_rows_within_clamps(spark):
    daily = _series_daily(spark, cities=3, days=20)
    fit = features.minmax_fit(daily)
    params = lstm_net.flatten(lstm_net.init_params(0))
    seeds = daily.where("date > '2026-03-15'").selectExpr(
        "city_name", "cast(datediff(date, date'2026-03-15') as int) as step",
        "temperature", "rainfall", "wind_speed", "clouds_all", "visibility")
    out = lstm.forecast_cities(seeds, params, fit, "2026-03-21", 30).collect()
    assert len(out) == 90
    assert all(0.0 <= r.temperature <= 50.0 and r.rainfall >= 0.0 and math.isfinite(r.temperature) for r in out)
    assert {r.date for r in out} == {dt.date(2026, 3, 21) + dt.timedelta(days=k) for k in range(30)}


def test_many_shards_are_summed_on_the_executors(spark, monkeypatch):
    daily = _series_daily(spark, cities=12, days=30)
    fit = features.minmax_fit(daily)
    samples = features.train_val_split(features.training_sequences(features.minmax_scale(daily, fit)))
    in_tree = lstm.train_model(samples, max_epochs=3, seed=4, shards=70)
    assert np.array_equal(in_tree.params, lstm.train_model(samples.repartition(7), max_epochs=3, seed=4, shards=70).params)
    assert in_tree.n_train == samples.where("split = 'train'").count()
    assert in_tree.history["valLoss"] == sorted(in_tree.history["valLoss"], reverse=True)
    monkeypatch.setattr(lstm, "SUMMED_AT_ONCE", 100)
    assert np.allclose(in_tree.params, lstm.train_model(samples, max_epochs=3, seed=4, shards=70).params)


def test_samples_are_stored_as_blocks_in_their_order():
    xf = np.arange(100, dtype=np.float32).reshape(4, 25)
    batch = pa.RecordBatch.from_pydict({
        "shard": pa.array([3, 7, 3, 3], pa.int32()), "is_train": [True, False, False, True],
        "xf": pa.array(xf.tolist(), pa.list_(pa.float32())), "y": pa.array(xf[:, :2].tolist(), pa.list_(pa.float32()))})
    (block,) = lstm._blocks([batch.slice(0, 0), batch.slice(1)])
    rows = {r["shard"]: r for r in block.to_pylist()}
    assert rows.keys() == {3, 7}
    assert np.frombuffer(rows[3]["is_train"], bool).tolist() == [False, True]
    assert np.array_equal(np.frombuffer(rows[3]["x"], np.float32).reshape(-1, 25), xf[2:])
    assert np.array_equal(np.frombuffer(rows[7]["y"], np.float32), xf[1, :2])


def test_shards_of_large_tables_grow_in_number_and_size():
    assert [lstm.shard_count(n) for n in (0, 2048, 2049, 12_000, 16 * 2048)] == [1, 1, 2, 6, 16]
    assert lstm.shard_count(100 * 16 * 2048) == 160


def test_the_driver_gets_one_row_of_weights(spark):
    rows = spark.range(40).selectExpr("cast(id as int) as shard", "id as n_train", "array(cast(id as double), 1D) as params")
    summed = lstm.summed_on_executors(rows, 40).collect()
    assert [(r.n_train, list(r.params)) for r in summed] == [(780, [780.0, 40.0])]


def test_single_precision_weights_stay_single():
    rng = np.random.default_rng(0)
    flat = lstm_net.flatten(lstm_net.init_params(0)).astype(np.float32)
    x, y = rng.random((40, 5, 5), np.float32), rng.random((40, 2), np.float32)
    out = lstm_net.train_epoch(flat, np.zeros_like(flat), np.zeros_like(flat), 0, x, y, seed=1)
    assert [a.dtype for a in out[:3]] == [np.float32] * 3
    assert np.allclose(lstm_net.predict(lstm_net.unflatten(flat), x),
                       lstm_net.predict(lstm_net.unflatten(flat.astype(float)), x.astype(float)), atol=1e-5)


def test_cities_with_samples_are_those_of_the_training_windows(spark):
    start = dt.date(2026, 3, 1)
    rows = [(city, start + dt.timedelta(days=d), 1.0) for city, days in (("A", 4), ("B", 5), ("C", 6), ("D", 9)) for d in range(days)]
    daily = spark.createDataFrame(rows, "city_name string, date date, temperature double")
    sampled = features.training_sequences(daily, ["temperature"], ["temperature"]).select("city_name").distinct()
    assert {r[0] for r in features.cities_with_samples(daily).collect()} == {r[0] for r in sampled.collect()} == {"C", "D"}


def test_many_rows_are_predicted_as_each_alone():
    p = lstm_net.init_params(3)
    x = np.random.default_rng(3).normal(size=(300, 5, 5))
    assert np.allclose(lstm_net.predict(p, x), np.concatenate([lstm_net.predict(p, row[None]) for row in x]))


def test_moments_stay_numbers_that_a_cpu_handles_fast():
    flat, m, v = np.zeros(3, np.float32), np.full(3, 1e-3, np.float32), np.full(3, 1e-36, np.float32)
    for t in range(1, 5001):
        lstm_net.Adam().step(flat, np.zeros(3, np.float32), m, v, t)
    assert min(m.min(), v.min()) >= np.finfo(np.float32).tiny and np.isfinite(flat).all()
