"""Model features: min-max scaling, five-day training windows and the train/validation split."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvia.operators.ordering import with_position

CITY = "city_name"
FEATURES = ["temperature", "rainfall", "wind_speed", "clouds_all", "visibility"]
TARGETS = ["temperature", "rainfall"]
SEQ_LENGTH = 5
TRAIN_FRACTION = 0.8


def minmax_fit(daily: DataFrame, features: list[str] | None = None) -> DataFrame:
    """One row per feature with its minimum and maximum over all rows (null if no value)."""
    features = features or FEATURES
    wide = daily.agg(*[F.min(f).alias(f"{f}__min") for f in features],
                     *[F.max(f).alias(f"{f}__max") for f in features])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"{f}__min").cast("double").alias("min"),
                 F.col(f"{f}__max").cast("double").alias("max"))
        for f in features
    ]))
    return wide.select(stacked.alias("s")).select("s.feature", "s.min", "s.max")


def _bounds_row(fit: DataFrame, features: list[str]) -> DataFrame:
    """The fitted bounds as one wide row (a bounded frame: one row)."""
    return fit.groupBy().agg(*[
        F.max(F.when(F.col("feature") == f, F.col("min"))).alias(f"{f}__min") for f in features
    ], *[
        F.max(F.when(F.col("feature") == f, F.col("max"))).alias(f"{f}__max") for f in features
    ])


def _scale(x: F.Column, lo: F.Column, hi: F.Column) -> F.Column:
    rng = hi - lo
    return F.when(rng == 0, x - lo).otherwise((x - lo) / rng)


def minmax_scale(daily: DataFrame, fit: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Scale each feature to (x - min) / (max - min); a zero range leaves x - min. No clipping."""
    features = features or FEATURES
    bounds = _bounds_row(fit, features)
    joined = daily.crossJoin(F.broadcast(bounds))
    for f in features:
        joined = joined.withColumn(f, _scale(F.col(f), F.col(f"{f}__min"), F.col(f"{f}__max")))
    return joined.drop(*[c for c in bounds.columns])


def minmax_inverse(scaled: DataFrame, fit: DataFrame, features: list[str]) -> DataFrame:
    """Undo ``minmax_scale``: x' * range + min (range 0 counts as 1)."""
    bounds = _bounds_row(fit, features)
    joined = scaled.crossJoin(F.broadcast(bounds))
    for f in features:
        lo, hi = F.col(f"{f}__min"), F.col(f"{f}__max")
        rng = F.when(hi - lo == 0, F.lit(1.0)).otherwise(hi - lo)
        joined = joined.withColumn(f, F.col(f) * rng + lo)
    return joined.drop(*[c for c in bounds.columns])


def training_sequences(scaled: DataFrame, features: list[str] | None = None,
                       targets: list[str] | None = None, seq_length: int = SEQ_LENGTH) -> DataFrame:
    """Windows of ``seq_length`` consecutive daily rows and the next row's targets.

    Per city in date order (calendar gaps ignored), a city with n rows gives
    max(n - seq_length, 0) samples. ``x`` holds the window oldest first,
    each row as the feature list; ``y`` the targets of the following row.
    """
    features = features or FEATURES
    targets = targets or TARGETS
    missing = [c for c in set(features) | set(targets) if c not in scaled.columns]
    if missing:
        raise ValueError(f"missing feature columns: {sorted(missing)}")
    w = Window.partitionBy(CITY).orderBy("date").rowsBetween(-seq_length, -1)
    windows = scaled.select(
        CITY, F.col("date").alias("target_date"),
        F.collect_list(F.array(*[F.col(f).cast("double") for f in features])).over(w).alias("x"),
        F.array(*[F.col(t).cast("double") for t in targets]).alias("y"),
    )
    return windows.where(F.size("x") == seq_length)


def cities_with_samples(daily: DataFrame, seq_length: int = SEQ_LENGTH) -> DataFrame:
    """The cities that ``training_sequences`` gives samples of, told by their number of daily rows."""
    return daily.groupBy(CITY).agg(F.count(F.lit(1)).alias("_days")).where(F.col("_days") > seq_length).select(CITY)


def scoring_windows(scaled: DataFrame, features: list[str] | None = None, seq_length: int = SEQ_LENGTH) -> DataFrame:
    """Every window of ``seq_length`` consecutive daily rows, with the day after its last row as ``date``."""
    features = features or FEATURES
    w = Window.partitionBy(CITY).orderBy("date").rowsBetween(1 - seq_length, 0)
    windows = scaled.select(CITY, F.date_add("date", 1).alias("date"), F.collect_list(
        F.array(*[F.col(f).cast("double") for f in features])).over(w).alias("x"))
    return windows.where(F.size("x") == seq_length)


def train_val_split(samples: DataFrame, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Mark the first floor(fraction * N) samples, in (city, target_date) order, as train.

    Positions come from range partitions and their counts, so no task orders all samples.
    """
    numbered = with_position(samples, [F.col(CITY), F.col("target_date")], "_position")
    cut = numbered.agg(F.floor(F.count(F.lit(1)) * F.lit(train_fraction)).alias("_cut"))
    split = F.when(F.col("_position") <= F.col("_cut"), F.lit("train")).otherwise(F.lit("val"))
    return numbered.crossJoin(F.broadcast(cut)).withColumn("split", split).drop("_position", "_cut")
