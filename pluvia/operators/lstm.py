"""Distributed training and scoring of the shared LSTM forecaster.

Training is data-parallel federated averaging (McMahan et al., 2017): samples
are hashed into shards, partitioned by shard and checkpointed once. Each epoch
reads them in place: every shard runs a shuffled mini-batch pass from the
broadcast weights and Adam state, and the returned weights and moments are
added up on the executors, weighted by sample count, so that the driver gets
one row. With one shard this is plain Adam. Of large tables both the number of
shards and their size grow: averaging after few steps would take more epochs.
Every epoch reads a shard's samples as a few blocks of bytes, not row by row.
The same job measures train and validation MSE of the epoch's starting
weights, so each epoch costs one pass. Early stopping keeps the best weights.

Scoring and the 30-step forecast run in ``mapInPandas`` with broadcast
weights; the forecast steps a whole batch of cities together.
"""

from __future__ import annotations

import datetime as _dt
import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvia.operators import lstm_net as net
from pluvia.operators.features import FEATURES, TARGETS
from pluvia.session import path_exists, ship_package
from pluvia.sources.tables import Tables

CITY = "city_name"
MAX_EPOCHS = 50
PATIENCE = 5
BATCH_SIZE = 32
SAMPLES_PER_SHARD = 2048
#: Up to so many shards have that size; beyond, their size grows as fast as their number.
SMALL_SHARDS = 16
#: One task adds up the weights of so many shards.
SUMMED_AT_ONCE = 16
# Forecast bounds of the model: temperature in [0, 50] °C, rain at least 0.
TEMP_RANGE = (0.0, 50.0)
RAIN_MIN = 0.0

_BLOCKS = "shard int, is_train binary, x binary, y binary"

_SHARD_RESULT = T.StructType([
    T.StructField("shard", T.IntegerType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("n_val", T.LongType()),
    T.StructField("sse_train", T.DoubleType()),
    T.StructField("sse_val", T.DoubleType()),
    T.StructField("steps", T.LongType()),
    T.StructField("params", T.ArrayType(T.DoubleType())),
    T.StructField("m", T.ArrayType(T.DoubleType())),
    T.StructField("v", T.ArrayType(T.DoubleType())),
])


SAVED_MODELS = ("saved_at timestamp_ntz, weights array<struct<name string, shape array<int>, values array<double>>>, "
                "bounds array<struct<feature string, min double, max double>>")


@dataclass
class TrainedModel:
    params: np.ndarray
    history: dict = field(default_factory=dict)
    best_epoch: int = 0
    n_train: int = 0
    n_val: int = 0

    @property
    def loss(self) -> float | None:
        e = self.best_epoch
        return self.history["trainLoss"][e - 1] if e else None

    @property
    def val_loss(self) -> float | None:
        e = self.best_epoch
        return self.history["valLoss"][e - 1] if e else None


def _matrix(values: pd.Series, width: int) -> np.ndarray:
    if len(values) == 0:
        return np.zeros((0, width))
    return np.stack([np.asarray(v, dtype=np.float64) for v in values]).reshape(len(values), width)


def shard_count(samples: int) -> int:
    """Shards for so many samples; it depends on nothing else, so the same data trains the same model on any cluster."""
    small = samples / SAMPLES_PER_SHARD
    return max(1, math.ceil(min(small, math.sqrt(SMALL_SHARDS * small))))


def prepare_samples(split_samples: DataFrame, shards: int | None = None) -> tuple[DataFrame, int]:
    """One partition per shard, in key order, of the samples without gaps; shards follow from a hash of the key."""
    clean = split_samples.where(
        F.forall(F.flatten("x"), lambda v: v.isNotNull() & ~F.isnan(v))
        & F.forall("y", lambda v: v.isNotNull() & ~F.isnan(v))
    )
    if shards is None:
        shards = shard_count(clean.count())
    key_hash = F.xxhash64(CITY, "target_date")
    placed = clean.withColumn("shard", F.pmod(key_hash, F.lit(shards)).cast("int"))
    prepared = placed.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", CITY, "target_date").select(
        "shard", (F.col("split") == "train").alias("is_train"),
        F.flatten("x").cast("array<float>").alias("xf"), F.col("y").cast("array<float>").alias("y"))
    return prepared, shards


def _blocks(batches):
    """Pack the samples of every batch into one row per shard, in their order."""
    for batch in (b for b in batches if b.num_rows):
        shards, is_train = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("shard", "is_train"))
        x, y = (batch.column(c).flatten().to_numpy().reshape(len(shards), -1) for c in ("xf", "y"))
        found = [(int(s), shards == s) for s in np.unique(shards)]
        yield pa.RecordBatch.from_pydict({"shard": pa.array([s for s, _ in found], pa.int32())} | {
            name: pa.array([values[here].tobytes() for _, here in found], pa.binary())
            for name, values in (("is_train", is_train), ("x", x), ("y", y))})


def _epoch_function(bc_state, epoch: int, seed: int, steps_shape: tuple, train: bool):
    """Per-partition epoch: every shard found in the partition trains from the broadcast state."""
    seq, nfeat = steps_shape

    def one_shard(pdf: pd.DataFrame, state: dict) -> dict:
        flat, m, v, t0 = state["params"], state["m"], state["v"], state["t"]
        shard = int(pdf["shard"].iloc[0])
        is_train = np.frombuffer(b"".join(pdf["is_train"]), bool)
        x = np.frombuffer(b"".join(pdf["x"]), np.float32).reshape(-1, seq, nfeat)
        y = np.frombuffer(b"".join(pdf["y"]), np.float32).reshape(-1, 2)
        err = (net.predict(net.unflatten(flat), x) - y).astype(np.float64) ** 2
        steps = 0
        if train and is_train.any():
            flat, m, v, steps = net.train_epoch(flat, m, v, t0, x[is_train], y[is_train],
                                                seed=hash((seed, epoch, shard)) % (2 ** 32),
                                                batch_size=BATCH_SIZE)
        return {"shard": shard, "n_train": int(is_train.sum()), "n_val": int((~is_train).sum()),
                "sse_train": float(err[is_train].sum()), "sse_val": float(err[~is_train].sum()),
                "steps": steps * int(is_train.sum()), **{k: is_train.sum() * a.astype(np.float64) for k, a in (("params", flat), ("m", m), ("v", v))}}

    def run(batches):
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        state = bc_state.value
        part = pd.concat(frames, ignore_index=True)
        rows = [one_shard(g, state) for _, g in part.groupby("shard", sort=True)]
        yield pd.DataFrame(rows)

    return run


def _sum_rows(batches):
    """One row with the sums of a partition's few rows, added in the order of their shards."""
    rows = sorted((row for batch in batches for row in batch.to_dict("records")), key=lambda row: row["shard"])
    if rows:
        total = {k: sum((row[k] for row in rows[1:]), start=rows[0][k]) for k in rows[0]}
        yield pd.DataFrame([total | {"shard": rows[0]["shard"] // SUMMED_AT_ONCE}])


def summed_on_executors(rows: DataFrame, count: int) -> DataFrame:
    """Add up the rows of shards 0 to ``count`` - 1 in a tree of tasks until one is left.

    Neighbouring shards meet in one task, so rounding doesn't depend on which
    task ends first.
    """
    while count > 1:
        count = math.ceil(count / SUMMED_AT_ONCE)
        rows = rows.repartitionById(count, F.floor(F.col("shard") / SUMMED_AT_ONCE).cast("int")).mapInPandas(_sum_rows, rows.schema)
    return rows


def train_model(samples: DataFrame, max_epochs: int = MAX_EPOCHS, patience: int = PATIENCE,
                seed: int = 0, shards: int | None = None) -> TrainedModel:
    """Train on ``train`` samples with early stopping on the ``val`` samples' MSE.

    ``samples`` has ``city_name, target_date, x, y, split`` as produced by
    ``train_val_split``. Returns the best weights and the per-epoch history.
    """
    spark = samples.sparkSession
    ship_package(spark)
    prepared, shards = prepare_samples(samples, shards)
    # Every epoch rereads the samples: cut the lineage into the shared
    # checkpoint folder so a lost executor rereads them instead of recomputing.
    prepared = prepared.mapInArrow(_blocks, _BLOCKS).checkpoint(eager=True).cache()
    try:
        # single precision, as is usual for networks; sums over shards are double
        flat = net.flatten(net.init_params(seed)).astype(np.float32)
        m = np.zeros_like(flat)
        v = np.zeros_like(flat)
        t = 0
        history = {"epochs": [], "trainLoss": [], "valLoss": []}
        best = (math.inf, 0, flat)
        wait = 0
        epoch = 0
        n_train = n_val = 0
        stopped = False
        for epoch in range(1, max_epochs + 2):
            train = epoch <= max_epochs
            bc = spark.sparkContext.broadcast({"params": flat, "m": m, "v": v, "t": t})
            fn = _epoch_function(bc, epoch, seed, (5, len(FEATURES)), train)
            rows = sorted(summed_on_executors(prepared.mapInPandas(fn, _SHARD_RESULT), shards).collect(), key=lambda r: r["shard"])
            bc.unpersist()
            n_train = sum(r["n_train"] for r in rows)
            n_val = sum(r["n_val"] for r in rows)
            if n_train == 0:
                raise ValueError("no training samples")
            if epoch > 1:
                done = epoch - 1
                tr = sum(r["sse_train"] for r in rows) / (2 * n_train)
                va = sum(r["sse_val"] for r in rows) / (2 * n_val) if n_val else tr
                history["epochs"].append(done)
                history["trainLoss"].append(tr)
                history["valLoss"].append(va)
                if va < best[0]:
                    best = (va, done, flat)
                    wait = 0
                else:
                    wait += 1
                if wait >= patience:
                    stopped = True
            if stopped or not train:
                break
            # shards count by their training samples
            flat, m, v = ((sum(np.asarray(r[name]) for r in rows) / n_train).astype(np.float32) for name in ("params", "m", "v"))
            t += round(sum(r["steps"] for r in rows) / n_train)
        if not best[1]:
            raise ValueError("training gave no finite loss")
        return TrainedModel(params=best[2].astype(np.float64), history=history, best_epoch=best[1], n_train=n_train, n_val=n_val)
    finally:
        prepared.unpersist()


@dataclass
class SavedModel:
    """Weights and scaler bounds (``feature, min, max``) as read back from a store."""

    params: np.ndarray
    bounds: DataFrame


def save_model(tables: Tables, model: TrainedModel, bounds: DataFrame, saved_at: _dt.datetime) -> None:
    """Append one row holding weights and scaler bounds to the store's ``saved_models``."""
    p = net.unflatten(model.params)
    weights = [(k, list(map(int, p[k].shape)), p[k].ravel().astype(float).tolist()) for k in net.PARAM_NAMES]
    row = (saved_at, weights, [tuple(r) for r in bounds.select("feature", "min", "max").collect()])
    tables.append("saved_models", tables.spark.createDataFrame([row], SAVED_MODELS))


def saved_model(tables: Tables) -> SavedModel | None:
    """The newest saved model, or None if the store holds none."""
    if tables.append_dir is None or not path_exists(tables.spark, tables.append_path("saved_models")):
        return None
    rows = tables.spark.read.schema(SAVED_MODELS).parquet(tables.append_path("saved_models"))
    row = rows.orderBy(F.col("saved_at").desc()).first()
    if row is None:
        return None
    by_name = {w["name"]: np.asarray(w["values"], dtype=np.float64) for w in row["weights"]}
    bounds = tables.spark.createDataFrame([tuple(b) for b in row["bounds"]], "feature string, min double, max double")
    return SavedModel(np.concatenate([by_name[k] for k in net.PARAM_NAMES]), bounds)


def forecast_accuracy(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """Per city: daily means and errors of temperature and rain over the forecast days that were observed."""
    pairs = forecasts.select(CITY, "date", *[F.col(m).alias(f"f_{m}") for m in TARGETS]).join(
        daily.select(CITY, "date", *TARGETS), [CITY, "date"])
    figures = []
    for m in TARGETS:
        error = F.col(f"f_{m}") - F.col(m)
        figures += [F.avg(m).alias(f"observed_{m}"), F.avg(f"f_{m}").alias(f"forecast_{m}"),
                    F.avg(F.abs(error)).alias(f"{m}_mae"), F.sqrt(F.avg(error * error)).alias(f"{m}_rmse")]
    return pairs.groupBy(CITY).agg(F.count(F.lit(1)).alias("days"), *figures)


def _bounds(fit: DataFrame) -> dict[str, tuple[float, float]]:
    return {r["feature"]: (float(r["min"]), float(r["max"])) for r in fit.collect()}


def _unscale(values: np.ndarray, lo: float, hi: float) -> np.ndarray:
    rng = hi - lo
    return values * (rng if rng != 0 else 1.0) + lo


def _rescale(values: np.ndarray, lo: float, hi: float) -> np.ndarray:
    rng = hi - lo
    return (values - lo) / rng if rng != 0 else values - lo


def predict_windows(windows: DataFrame, params: np.ndarray, fit: DataFrame) -> DataFrame:
    """Next-day temperature and rain for each scaled window, unscaled and clamped."""
    spark = windows.sparkSession
    ship_package(spark)
    bounds = _bounds(fit)
    bc = spark.sparkContext.broadcast({"params": params, "bounds": bounds})
    keys = [c for c in windows.columns if c not in ("x", "y", "xf", "split")]

    def score(batches):
        state = bc.value
        p = net.unflatten(state["params"])
        (tlo, thi), (rlo, rhi) = state["bounds"][TARGETS[0]], state["bounds"][TARGETS[1]]
        for pdf in batches:
            x = _matrix(pdf["xf"], 5 * len(FEATURES)).reshape(-1, 5, len(FEATURES))
            out = net.predict(p, x) if len(x) else np.zeros((0, 2))
            res = pdf[keys].copy()
            res["temperature"] = np.clip(_unscale(out[:, 0], tlo, thi), *TEMP_RANGE)
            res["rainfall"] = np.maximum(_unscale(out[:, 1], rlo, rhi), RAIN_MIN)
            yield res

    schema = T.StructType([windows.schema[k] for k in keys]
                          + [T.StructField("temperature", T.DoubleType()), T.StructField("rainfall", T.DoubleType())])
    clean = windows.where(F.forall(F.flatten("x"), lambda v: v.isNotNull()))
    return clean.withColumn("xf", F.flatten("x")).mapInPandas(score, schema)


def forecast_cities(seeds: DataFrame, params: np.ndarray, fit: DataFrame, start: _dt.date | str,
                    days: int = 30) -> DataFrame:
    """Autoregressive forecast: each step predicts from the last five rows and feeds back.

    ``seeds`` holds unscaled daily rows ``city_name, step (1..5), <features>``.
    The clamped prediction is rescaled and appended with wind, clouds and
    visibility held at the mean of the seed days; the oldest row drops out.
    """
    spark = seeds.sparkSession
    ship_package(spark)
    bounds = _bounds(fit)
    bc = spark.sparkContext.broadcast({"params": params, "bounds": bounds})
    packed = seeds.groupBy(CITY).agg(F.array_sort(F.collect_list(F.struct(
        "step", *[F.col(f).cast("double").alias(f) for f in FEATURES]))).alias("rows"))
    packed = packed.select(CITY, F.flatten(F.transform("rows", lambda r: F.array(*[r[f] for f in FEATURES]))).alias("xf"))
    nfeat = len(FEATURES)

    def run(batches):
        state = bc.value
        p = net.unflatten(state["params"])
        b = state["bounds"]
        for pdf in batches:
            if pdf.empty:
                continue
            raw = _matrix(pdf["xf"], 5 * nfeat).reshape(-1, 5, nfeat)
            x = np.empty_like(raw)
            for k, f in enumerate(FEATURES):
                x[:, :, k] = _rescale(raw[:, :, k], *b[f])
            held = x[:, :, 2:].mean(axis=1)
            temps, rains = [], []
            for _ in range(days):
                out = net.predict(p, x)
                t = np.clip(_unscale(out[:, 0], *b[FEATURES[0]]), *TEMP_RANGE)
                r = np.maximum(_unscale(out[:, 1], *b[FEATURES[1]]), RAIN_MIN)
                temps.append(t)
                rains.append(r)
                nxt = np.concatenate([_rescale(t, *b[FEATURES[0]])[:, None],
                                      _rescale(r, *b[FEATURES[1]])[:, None], held], axis=1)
                x = np.concatenate([x[:, 1:], nxt[:, None, :]], axis=1)
            n = len(pdf)
            yield pd.DataFrame({
                CITY: np.repeat(pdf[CITY].to_numpy(), days),
                "step": np.tile(np.arange(days, dtype=np.int32), n),
                "temperature": np.stack(temps, axis=1).ravel(),
                "rainfall": np.stack(rains, axis=1).ravel(),
            })

    schema = "city_name string, step int, temperature double, rainfall double"
    steps = packed.mapInPandas(run, schema)
    return steps.select(
        CITY, F.date_add(F.lit(str(start)).cast("date"), F.col("step")).alias("date"),
        "temperature", "rainfall",
        F.lit(None).cast("double").alias("confidence"), F.lit(None).cast("string").alias("model_version"),
    )
