"""Cleaning, roll-up and window operators on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from compare import spark_rows
from pyspark.sql import functions as F

from pluvia.operators import cleaning, features, series

OBS = ("id long, city_name string, datetime timestamp_ntz, temperature double, rainfall double, "
       "wind_speed double, humidity double, pressure double, visibility double, clouds_all double")


def obs_rows(spark, rows):
    full = [r + (None,) * (10 - len(r)) for r in rows]
    return spark.createDataFrame(full, OBS)


def test_daily_rollup_means_and_rain_sum(spark):
    t = dt.datetime(2025, 3, 1, 6)
    df = obs_rows(spark, [(1, "A", t, 20.0, 1.5), (2, "A", t.replace(hour=12), 30.0, float("nan")),
                          (3, "A ", t, 10.0, 2.0), (4, None, t, 5.0, 1.0)])
    out = {(r.city_name, r.date): r for r in series.daily_rollup(df).collect()}
    assert set(out) == {("A", dt.date(2025, 3, 1)), ("A ", dt.date(2025, 3, 1))}
    assert out[("A", dt.date(2025, 3, 1))].temperature == 25.0
    assert out[("A", dt.date(2025, 3, 1))].rainfall == 1.5
    assert out[("A", dt.date(2025, 3, 1))].wind_speed is None


def test_exact_median_even_and_odd(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    assert cleaning.exact_median(df, "v") == 2.5
    filled = cleaning.impute_median(df, ["v"]).collect()
    assert sorted(r.v for r in filled) == [1.0, 2.0, 2.5, 3.0, 10.0]


def test_exact_median_matches_numpy_on_large_skewed_column(spark):
    rng = random.Random(7)
    values = [rng.choice([10000.0, 9000.0]) if rng.random() < 0.6 else rng.uniform(-50, 50) for _ in range(30001)]
    values += [float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(7)
    clean = [v for v in values if v is not None and v == v]
    assert cleaning.exact_median(df, "v") == float(np.median(clean))
    assert cleaning.exact_median(df.limit(0), "v") is None


def test_summary_uses_true_min_and_max(spark):
    rows = [(i, "A", dt.datetime(2025, 3, d, 9), 20.0, 0.0) for i, d in enumerate(range(1, 32), 1)]
    s = series.dataset_summary(obs_rows(spark, rows)).first()
    assert (s.cities, s.row_count, s.first_ts, s.last_ts) == (1, 31, dt.datetime(2025, 3, 1, 9), dt.datetime(2025, 3, 31, 9))
    empty = series.dataset_summary(obs_rows(spark, rows).limit(0)).first()
    assert (empty.cities, empty.row_count, empty.first_ts) == (0, 0, None)


def test_dataset_checks_messages(spark):
    rows = [(i, c, dt.datetime(2025, 3, d, 9), 20.0, 0.0) for i, (c, d) in
            enumerate([(c, d) for c in "AB" for d in range(1, 8)], 1)]
    msgs = [r.message for r in series.dataset_checks(obs_rows(spark, rows)).collect()]
    assert msgs == [series.MSG_SPAN]
    one_city = [r for r in rows if r[1] == "A"]
    assert len(series.dataset_checks(obs_rows(spark, one_city)).collect()) == 2
    assert [r.message for r in series.dataset_checks(obs_rows(spark, rows).limit(0)).collect()] == [series.MSG_EMPTY]


def _daily(spark, spec):
    """spec: city -> list of dates."""
    rows = [(c, d, 20.0 + k, 0.1 * k, 2.0, 50.0, 9000.0) for c, ds in spec.items() for k, d in enumerate(ds)]
    return spark.createDataFrame(rows, "city_name string, date date, temperature double, rainfall double, "
                                       "wind_speed double, clouds_all double, visibility double")


def test_sequences_and_seeds_per_city_length(spark):
    end = dt.date(2025, 3, 20)
    spec = {c: [end - dt.timedelta(days=k) for k in range(n)][::-1] for c, n in (("A", 7), ("B", 5), ("C", 4))}
    daily = _daily(spark, spec)
    samples = features.training_sequences(daily)
    counts = {r.city_name: r["count"] for r in samples.groupBy("city_name").count().collect()}
    assert counts == {"A": 2}
    seeds = series.forecast_seeds(daily, end)
    assert sorted({r.city_name for r in seeds.collect()}) == ["A", "B"]
    gap = {"A": [end - dt.timedelta(days=k) for k in range(20) if k != 1]}
    assert series.forecast_seeds(_daily(spark, gap), end).count() == 0


def test_train_val_split_by_city_order(spark):
    end = dt.date(2025, 3, 20)
    spec = {"A": [end - dt.timedelta(days=k) for k in range(11)], "B": [end - dt.timedelta(days=k) for k in range(8)]}
    split = features.train_val_split(features.training_sequences(_daily(spark, spec)))
    got = sorted((r.city_name, r.target_date, r.split) for r in split.collect())
    assert [s for c, _, s in got if c == "A"] == ["train"] * 6
    assert [s for c, _, s in got if c == "B"] == ["train", "val", "val"]


def test_minmax_scale_and_inverse(spark):
    df = spark.createDataFrame([(10.0, 5.0), (20.0, 5.0), (30.0, 5.0)], "a double, b double")
    fit = features.minmax_fit(df, ["a", "b"])
    scaled = features.minmax_scale(df, fit, ["a", "b"]).collect()
    assert sorted((r.a, r.b) for r in scaled) == [(0.0, 0.0), (0.5, 0.0), (1.0, 0.0)]
    later = spark.createDataFrame([(40.0, 5.0)], "a double, b double")
    assert features.minmax_scale(later, fit, ["a", "b"]).first().a == 1.5
    back = features.minmax_inverse(features.minmax_scale(df, fit, ["a", "b"]), fit, ["a", "b"]).collect()
    assert sorted(r.a for r in back) == [10.0, 20.0, 30.0]


def test_last_n_per_city_ties_by_id(spark):
    t = dt.datetime(2026, 4, 1)
    rows = [(i, "A", t, float(i), 0.0) for i in range(1, 8)]
    ranks = {r.id: r["rank"] for r in series.last_n_per_city(obs_rows(spark, rows), 5).collect()}
    assert ranks == {7: 1, 6: 2, 5: 3, 4: 4, 3: 5}


def test_city_history_picks_smallest_spelling(spark):
    daily = _daily(spark, {"MALINAWON CITY": [dt.date(2026, 3, 1)], "Malinawon City": [dt.date(2026, 3, 2)],
                           "Malinawon City ": [dt.date(2026, 3, 3)]})
    got = series.city_history(daily, "  malinawon CITY ").collect()
    assert [(r.city_name, r.date) for r in got] == [("MALINAWON CITY", dt.date(2026, 3, 1))]


def test_approx_median_fill_bracket(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, rng.uniform(0, 100)]), None) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, visibility double, wind_speed double")
    out = cleaning.approx_median_fill(df, ["visibility", "wind_speed"]).collect()
    vals = sorted(r[1] for r in rows if r[1] is not None)
    m = out[0].visibility_fill
    below = sum(v < m for v in vals)
    at_or_below = sum(v <= m for v in vals)
    n = len(vals)
    assert below - 0.01 * n <= n / 2 <= at_or_below + 0.01 * n
    assert out[0].wind_speed_fill is None
    assert all(r.visibility is not None for r in out)


def test_eligible_cities_thresholds(spark):
    t = dt.datetime(2026, 4, 1, 8)
    rows = [(i, "A", t + dt.timedelta(days=i % 6), 20.0, 0.0) for i in range(12)]
    rows += [(100 + i, "B", t, 20.0, 0.0) for i in range(4)]
    got = {r.city_name: r for r in series.eligible_cities(obs_rows(spark, rows)).collect()}
    assert (got["A"].n_rows, got["A"].n_days, got["A"].can_train, got["A"].can_seed) == (12, 6, True, True)
    assert (got["B"].n_rows, got["B"].n_days, got["B"].can_average) == (4, 1, False)


def test_approx_city_count_within_five_percent(spark):
    from datasets import data_dir

    from pluvia.sources.tables import read_table

    obs = read_table(spark, data_dir("sf0.01"), "observations")
    exact = series.dataset_summary(obs).first()
    approx = series.approx_dataset_summary(obs).first()
    assert abs(approx.cities - exact.cities) <= 0.05 * exact.cities
    assert (approx.row_count, approx.first_ts, approx.last_ts) == (exact.row_count, exact.first_ts, exact.last_ts)


def test_seeds_need_only_the_readings_of_their_days(spark):
    times = [f"2026-04-{d:02d} {t}" for d in range(24, 31) for t in ("00:00:00", "23:59:59.999999")] + ["2026-05-01 00:00:00"]
    obs = spark.createDataFrame([(c, t, float(i)) for c in "AB" for i, t in enumerate(times) if c == "A" or "04-28" not in t], "city_name string, t string, temperature double").select(
        "city_name", F.col("t").cast("timestamp_ntz").alias("datetime"), *(F.col("temperature").alias(m) for m in series.DAILY_MEASURES))
    recent = series.seed_readings(obs, "2026-04-30")
    assert recent.where("city_name = 'A'").count() == 10
    seeds = [spark_rows(series.forecast_seeds(series.daily_rollup(rows), "2026-04-30")) for rows in (obs, recent)]
    assert seeds[0] == seeds[1] and len(seeds[0]) == 5
