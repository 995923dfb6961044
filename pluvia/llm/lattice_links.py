"""Near-duplicate vectors by lattice hashing.

Vectors are compared within their label, by cosine in double precision. Random
projections onto eight dimensions are decoded to the nearest point of the E8
lattice, in several tables. A vector stands in its own cell and in the nearest
cell of the lattice's other coset, so a pair near a boundary still meets. Every
pair that shares a cell is verified.

Equal vectors collapse to one row with a count first. A crowded cell is dealt
into tiles of bounded size whose pairs of tiles are compared in separate steps.
Links are counted where they are found and never listed: a pair that shares
several cells counts only in the first of them. For the components each cell
passes on a tree over its linked vectors, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvia.llm import words as W
from pluvia.llm.components import connected_components
from pluvia.llm.storage import stored
from pluvia.llm.vectors import matrix, usable
from pluvia.session import ship_package

LEAST_COSINE = 0.98
TABLES = 6
#: Lattice cells along a unit vector's projection; finer cells hold fewer strangers and miss more pairs.
FINENESS = 5.0
TILE_ROWS = 1024

_FOUND = "id long, links long, other long"


@cache
def _projections(size: int) -> np.ndarray:
    random = np.random.Generator(np.random.PCG64(size))
    return np.concatenate([np.linalg.qr(random.normal(size=(max(size, 8), 8)))[0][:size] for _ in range(TABLES)], axis=1) * np.sqrt(size) * FINENESS / 8


def _even(x: np.ndarray) -> np.ndarray:
    """Nearest whole points whose coordinates have an even sum."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    error = (x - near)[odd]
    worst = np.abs(error).argmax(axis=1)
    near[odd, worst] += np.where(error[np.arange(len(odd)), worst] >= 0, 1, -1)
    return near


def lattice_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 points to rows of eight numbers, and the nearest of the other coset."""
    whole, half = _even(x), _even(x - 0.5) + 0.5
    first = (((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1))[:, None]
    return np.where(first, whole, half), np.where(first, half, whole)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The numbers of every vector's cells, two for each table."""
    for batch in batches:
        sizes = np.diff(batch.column("embedding").offsets.to_numpy())
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            x = matrix(part.column("embedding"))
            projected = x / np.linalg.norm(x, axis=1, keepdims=True) @ _projections(int(size))
            label = part.column("label").to_numpy().astype(np.int64).astype(np.uint64)
            cells = np.zeros((len(x), TABLES, 2), np.uint64)
            for table in range(TABLES):
                for place, point in enumerate(lattice_points(projected[:, 8 * table : 8 * table + 8])):
                    number = W.mix(label * np.uint64(2 * TABLES) + np.uint64(table) + np.uint64(int(size) << 40))
                    for coordinate in (2 * point).astype(np.int64).astype(np.uint64).T:
                        number = W.mix(number * np.uint64(31) + coordinate)
                    cells[:, table, place] = number
            flat = pa.array(cells.view(np.int64).ravel())
            offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * 2 * TABLES)
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("copies"), part.column("embedding"), pa.ListArray.from_arrays(offsets, flat)], names=["id", "copies", "embedding", "cells"])


def _first_shared(cells: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The first cell that two vectors have in common."""
    top = np.iinfo(np.int64).max
    a, b = cells[i], cells[j]
    shared = np.where((a == b[:, :, :1]) | (a == b[:, :, 1:]), a, top).min(axis=2)
    return shared[np.arange(len(i)), (shared != top).argmax(axis=1)]


def _linked(ids: np.ndarray, copies: np.ndarray, x: np.ndarray, cells: np.ndarray, tile: np.ndarray, cell: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links counted in one cell, or between two of its tiles, and a tree over each linked group."""
    close = x @ x.T >= LEAST_COSINE
    np.fill_diagonal(close, False)
    if tile[0] != tile[-1]:
        close &= tile[:, None] != tile[None]
    links = np.zeros(len(ids), np.int64)
    i, j = np.nonzero(np.triu(close))
    for k in range(0, len(i), 1 << 16):
        a, b = i[k : k + (1 << 16)], j[k : k + (1 << 16)]
        here = _first_shared(cells, a, b) == cell
        links += np.bincount(a[here], copies[b[here]], len(ids)).astype(np.int64) + np.bincount(b[here], copies[a[here]], len(ids)).astype(np.int64)
    label = np.arange(len(ids))
    while True:
        lower = np.minimum(label, np.where(close, label, len(ids)).min(axis=1, initial=len(ids)))
        if (lower == label).all():
            break
        label = lower
    order = np.argsort(label, kind="stable")
    begin = np.searchsorted(label[order], label[order])
    place = np.arange(len(ids)) - begin
    child = np.flatnonzero(place)
    return links, ids[order[child]], ids[order[begin[child] + (place[child] - 1) // 8]]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Go through rows sorted by cell and pair of tiles."""
    held: list[pa.RecordBatch] = []

    def finish(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        ids, copies, cell, low, high, tile = (rows.column(c).to_numpy() for c in ("id", "copies", "cell", "low", "high", "tile"))
        change = np.flatnonzero((np.diff(cell) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)) + 1
        vectors, cells = rows.column("embedding").combine_chunks(), np.stack(rows.column("cells").to_numpy()).reshape(-1, TABLES, 2)
        out: tuple[list, list, list] = ([], [], [])
        for a, b in zip([0, *change], [*change, len(ids)], strict=True):
            if b - a > 1:
                x = matrix(vectors.slice(a, b - a))
                order = np.argsort(tile[a:b], kind="stable")
                x = x[order] / np.linalg.norm(x[order], axis=1, keepdims=True)
                links, child, parent = _linked(ids[a:b][order], copies[a:b][order], x, cells[a:b][order], tile[a:b][order], cell[a])
                some = np.flatnonzero(links)
                out[0].extend([ids[a:b][order][some], child])
                out[1].extend([links[some], np.zeros(len(child), np.int64)])
                out[2].extend([np.full(len(some), -1), parent])
        found, links, other = (np.concatenate([np.zeros(0, np.int64), *x]) for x in out)
        return pa.RecordBatch.from_arrays([pa.array(found), pa.array(links), pa.array(other, mask=links > 0)], names=["id", "links", "other"])

    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in ("cell", "low", "high")])
        last = int(np.flatnonzero((keys != keys[:, -1:]).any(axis=0)).max(initial=-1)) + 1 if batch.num_rows else 0
        same = bool(held) and batch.num_rows > 0 and all(held[-1].column(c)[-1].as_py() == batch.column(c)[0].as_py() for c in ("cell", "low", "high"))
        if held and (last or not same) and batch.num_rows:
            yield finish(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held, batch = [], batch.slice(last)
        held.append(batch)
    if held:
        yield finish(pa.Table.from_batches(held))


def link_vectors(vectors: DataFrame) -> DataFrame:
    """Link the rows of ``vectors`` (``vec_id``, ``label``, ``embedding``) that are nearly parallel.

    Returns per row ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest vec_id reachable) and ``kept`` (it is that one).
    Null labels, and vectors that are null, empty, zero or hold null or
    non-finite components, link with nothing; so do vectors of different sizes.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<float>").alias("embedding"))
    fit = usable("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    # two hashes of label and components stand for the vector itself
    keys = vectors.select("vec_id", *(F.when(fit, F.xxhash64(F.lit(seed), "label", "embedding")).alias(f"key{seed}") for seed in (1, 2)))
    keys = stored(keys, "vector-keys")
    same = ["key1", "key2"]
    groups = stored(keys.where("key1 is not null").groupBy(same).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vector-groups")

    lattice = vectors.withColumnRenamed("vec_id", "id").join(groups.select("id", "copies"), "id").select("id", "copies", "label", "embedding")
    lattice = stored(lattice.mapInArrow(_cells, "id long, copies long, embedding array<float>, cells array<long>"), "lattice")
    members = lattice.select("id", F.explode("cells").alias("cell"))
    crowded = members.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1").select("cell", F.ceil(F.col("n") / TILE_ROWS).cast("int").alias("tiles"))
    placed = members.join(crowded, "cell").withColumn("tile", F.pmod(F.xxhash64("id"), "tiles").cast("int"))
    placed = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    pairs = placed.select("id", "cell", "tile", F.least("tile", "with").alias("low"), F.greatest("tile", "with").alias("high")).join(lattice, "id")
    order = ["cell", "low", "high"]
    found = stored(pairs.repartition(*order).sortWithinPartitions(*order).mapInArrow(_compare, _FOUND), "vector-links")

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")))
    groups = groups.join(links, "id", "left").join(components, "id", "left")
    return keys.join(groups, same, "left").select(
        "vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def vector_groups(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
