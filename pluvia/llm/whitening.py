"""Whiten vectors: rotate them to their principal components and give each unit variance.

The eigendecomposition of the covariance matrix is built incrementally. Every
partition starts from nothing and takes in its vectors as centred rank-one
updates (see ``spectra``). The partitions' spectra are then merged, some at a
time, again by rank-one updates. A last pass over all vectors refines the
result: it projects the covariance matrix onto the basis found (Rayleigh-Ritz)
and solves that small, nearly diagonal problem in full precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvia.llm.spectra import EPSILON, Spectrum
from pluvia.llm.storage import stored
from pluvia.llm.vectors import matrix, usable
from pluvia.session import ship_package

#: So many spectra are merged by one task.
MERGED_AT_ONCE = 16
COMPONENTS = 8

_SPECTRA = "slot long, n long, mean array<double>, values array<double>, vectors array<double>"


@dataclass
class Whitening:
    """Count and mean of the vectors; eigenvalues, falling, and unit eigenvectors (as columns) of their covariance."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Share of the whole variance by component; NaN if there is none."""
        total = self.values.sum()
        return self.values / total if total > 0 else np.full(len(self.values), np.nan)

    @property
    def rank(self) -> int:
        """Components with a variance beyond rounding."""
        return int((self.values > 64 * EPSILON * len(self.values) * self.values.max(initial=0.0)).sum())


def comparable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has only finite numbers, and as many as most vectors have (the more on a tie)."""
    fit = vectors.where(usable(column))
    size = fit.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return fit if size is None else fit.where(F.size(column) == size["size"])


def _row(slot: int, s: Spectrum) -> pa.RecordBatch:
    lists = [pa.array([x.ravel().tolist()], pa.list_(pa.float64())) for x in (s.mean, s.values, s.vectors)]
    return pa.RecordBatch.from_arrays([pa.array([slot]), pa.array([s.n]), *lists], names=["slot", "n", "mean", "values", "vectors"])


def _take_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spectrum, slot = None, 0
    for batch in batches:
        if batch.num_rows:
            rows, slot = matrix(batch.column("vector")), batch.column("slot")[0].as_py()
            spectrum = spectrum or Spectrum.empty(rows.shape[1])
            for row in rows:
                spectrum.add(row)
    if spectrum:
        yield _row(slot, spectrum)


def _merge(key: tuple, spectra: pa.Table) -> pa.Table:
    merged = None
    for row in sorted(spectra.to_pylist(), key=lambda row: row["slot"]):
        mean, values = np.array(row["mean"]), np.array(row["values"])
        spectrum = Spectrum(row["n"], mean, values, np.array(row["vectors"]).reshape(len(mean), -1))
        if merged:
            merged.merge(spectrum)
        else:
            merged = spectrum
    return pa.Table.from_batches([_row(key[0].as_py(), merged)])


def _refine(vectors: DataFrame, found: Spectrum) -> Whitening:
    """Rayleigh-Ritz: the covariance in the basis found, summed over all vectors, and its exact rotation."""
    size = len(found.mean)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, products = np.zeros(size), np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                turned = (matrix(batch.column("vector")) - found.mean) @ found.vectors
                total += turned.sum(axis=0)
                products += turned.T @ turned
        sums = np.append(total, products.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], names=["at", "part"])

    parts = vectors.select("vector").mapInArrow(project, "at long, part double").groupBy("at").agg(F.sum("part").alias("whole"))
    sums = np.array([row["whole"] for row in parts.orderBy("at").collect()]) / found.n
    shift = sums[:size]
    values, turn = np.linalg.eigh(sums[size:].reshape(size, size) - np.outer(shift, shift))
    return Whitening(found.n, found.mean + found.vectors @ shift, np.maximum(values[::-1], 0.0), (found.vectors @ turn)[:, ::-1])


def fit_whitening(vectors: DataFrame, column: str) -> Whitening | None:
    """Principal components of all ``comparable`` vectors; None if there are none.

    The driver gets one spectrum and one square matrix of the vectors' size,
    however many vectors there are.
    """
    ship_package(vectors.sparkSession)
    rows = comparable(vectors, column).select(F.col(column).alias("vector"))
    spectra = stored(rows.withColumn("slot", F.spark_partition_id().cast("long")).mapInArrow(_take_in, _SPECTRA), "spectra")
    while (last := spectra.agg(F.max("slot")).first()[0] or 0) > 0:
        spectra = stored(spectra.groupBy(F.floor(F.col("slot") / MERGED_AT_ONCE).alias("group")).applyInArrow(_merge, _SPECTRA), "merged-spectra")
    found = spectra.first()
    if found is None:
        return None
    mean = np.array(found["mean"])
    return _refine(rows, Spectrum(found["n"], mean, np.array(found["values"]), np.array(found["vectors"]).reshape(len(mean), -1)))


def whiten(vectors: DataFrame, column: str, model: Whitening, components: int = COMPONENTS) -> DataFrame:
    """Add ``whitened``, the vector's first components with unit variance.

    Rows whose vector ``comparable`` leaves out are left out here too. A
    component without variance is null. An input column ``whitened`` is replaced.
    """
    ship_package(vectors.sparkSession)
    used = min(components, len(model.mean))
    scale = np.zeros(used)
    scale[: model.rank] = 1 / np.sqrt(model.values[: min(used, model.rank)])
    basis, flat = model.vectors[:, :used] * scale, scale == 0
    fit = vectors.drop("whitened").where(usable(column) & (F.size(column) == len(model.mean)))

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = (matrix(batch.column(column)) - model.mean) @ basis if batch.num_rows else np.zeros((0, used))
            flags = np.broadcast_to(flat, turned.shape).ravel()
            whole = pa.ListArray.from_arrays(np.arange(0, turned.size + 1, used, dtype=np.int32), pa.array(turned.ravel(), mask=flags))
            yield pa.RecordBatch.from_arrays([*batch.columns, whole], names=[*batch.schema.names, "whitened"])

    return fit.mapInArrow(turn, T.StructType([*fit.schema, T.StructField("whitened", T.ArrayType(T.DoubleType()))]))


def identity_error(whitened: DataFrame, components: int) -> float | None:
    """Largest difference between the covariance matrix of ``whitened`` and the identity, measured over all rows."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    part = lambda i: F.get("whitened", F.lit(i))
    row = whitened.agg(*(F.covar_pop(part(i), part(j)) for i, j in pairs)).first()
    return max((abs(x - (i == j)) for x, (i, j) in zip(row, pairs, strict=True) if x is not None), default=None)


def whitened_embeddings(spark, folder: str) -> DataFrame:
    """Whitened components of all stored vectors on a grid of 1024 steps, with how well they fit.

    ``deviation`` is the exact squared distance from the mean, times the squared
    number of vectors; it is null where that exceeds a long number.
    """
    # Spark may compute this before it drops infinite components, whose sum overflows
    on_grid = F.transform("embedding", lambda c: F.try_add(F.floor(1024 * c.cast("double")), F.lit(100_000)))
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet").where(usable("embedding"))
    vectors = comparable(embeddings.select("vec_id", on_grid.alias("steps")), "steps")
    model = fit_whitening(vectors, "steps")
    if model is None:
        return vectors.select("vec_id", *(F.lit(None).cast(kind).alias(name) for name, kind in {
            "component": "int", "n": "long", "deviation": "long", "whitened": "double", "explained": "double", "identity_error": "double"}.items()))
    used = min(COMPONENTS, len(model.mean))
    sums = vectors.select(F.posexplode("steps").alias("at", "step")).groupBy("at").agg(F.sum("step").alias("sum")).orderBy("at").collect()
    away = F.zip_with("steps", F.lit([row["sum"] for row in sums]), lambda step, total: model.n * step - total)
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    rows = stored(whiten(vectors, "steps", model).select("vec_id", deviation.alias("deviation"), "whitened"), "whitened")
    error, explained = identity_error(rows, used), F.lit(model.explained.tolist())
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "at").alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )
