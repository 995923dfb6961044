"""Exact top-k search by inner product over an impact-ordered index.

Vectors become whole numbers, so scores are exact. Rows are indexed in blocks.
For each component a block keeps its rows in order of value. A query turns
these into postings whose impact is what the row's component adds to its score
beyond the least that component adds in the block, and goes through them in
segments of descending impact, component by component within a segment.

After a segment a row's score is known up to the components not yet seen, each
of which adds less than the segment's least impact. The search stops only when
this proves that few rows can still be among the best; these get exact scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvia.llm.storage import stored
from pluvia.llm.vectors import matrix, usable
from pluvia.session import ship_package

BLOCK_ROWS, BLOCK_QUERIES = 8192, 512
SEGMENTS = 16
#: Rows in question that are cheaper to score exactly than to tell apart by more segments.
FEW_ROWS = 256

_BEST = "query_id long, vec_id long, score long"


class ImpactIndex:
    """Rows of a block in order of each component's value."""

    def __init__(self, rows: np.ndarray) -> None:
        self.rows = rows
        self.order = np.argsort(rows, axis=0, kind="stable").T.copy()
        self.values = np.sort(rows, axis=0).T.copy()

    def candidates(self, query: np.ndarray, k: int, itself: int = -1) -> np.ndarray:
        """Rows that may be among the k best; none that is can be missing."""
        n, size = self.rows.shape
        low, high = query * self.values[:, 0], query * self.values[:, -1]
        least, most = np.minimum(low, high), np.abs(high - low)
        # seen from its best end, every component's impacts descend
        taken = np.zeros(size, np.int64)
        score, seen = np.zeros(n), np.zeros(n)
        top = int(most.max(initial=0))
        for step in range(1, SEGMENTS + 1):
            floor = top - top * step // SEGMENTS
            rows, gains = [], []
            for d in range(size):
                q = query[d]
                if q > 0:
                    stop = n - int(np.searchsorted(self.values[d], -(-(floor + least[d]) // q)))
                    part = slice(n - stop, n - taken[d])
                elif q < 0:
                    stop = int(np.searchsorted(self.values[d], (floor + least[d]) // q, side="right"))
                    part = slice(taken[d], stop)
                else:
                    stop, part = n, slice(taken[d], n)
                if stop > taken[d]:
                    rows.append(self.order[d, part])
                    gains.append(q * self.values[d, part] - least[d])
                    taken[d] = stop
            if rows:
                at = np.concatenate(rows)
                score += np.bincount(at, np.concatenate(gains), n)
                seen += np.bincount(at, minlength=n)
            known = score if itself < 0 else np.delete(score, itself)
            if len(known) <= k:
                return np.arange(n)
            bound = np.partition(known, len(known) - k)[len(known) - k]
            possible = np.flatnonzero(score + (size - seen) * floor >= bound)
            if len(possible) <= max(FEW_ROWS, k) or not floor:
                return possible
        return possible


def _best_of_block(key: tuple, queries: pa.Table, rows: pa.Table) -> pa.Table:
    out: dict[str, list[np.ndarray]] = {"query_id": [], "vec_id": [], "score": []}
    if queries.num_rows and rows.num_rows:
        x, asked = (matrix(t.combine_chunks().column("parts").chunk(0)).astype(np.int64) for t in (rows, queries))
        ids, k, index = rows.column("vec_id").to_numpy(), queries.column("k")[0].as_py(), ImpactIndex(x)
        for query_id, query in zip(queries.column("query_id").to_numpy(), asked, strict=True):
            itself = np.flatnonzero(ids == query_id)
            found = index.candidates(query, k, int(itself[0]) if len(itself) else -1)
            found = found[ids[found] != query_id]
            score = x[found] @ query
            best = np.lexsort((ids[found], -score))[:k]
            for column, values in zip(out.values(), (np.full(len(best), query_id), ids[found][best], score[best]), strict=True):
                column.append(values)
    return pa.table({name: np.concatenate([np.zeros(0, np.int64), *values]) for name, values in out.items()})


def top_products(queries: DataFrame, vectors: DataFrame, k: int, scale: int = 1024) -> DataFrame:
    """The k rows of ``vectors`` with the highest products for every row of ``queries``.

    Both have ``vec_id`` and ``embedding``; a component x counts as the whole
    number below scale * x. A query does not find its own vec_id. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller vec_id. Vectors with a null id, or that are null, empty or hold null
    or non-finite components, take no part; a query meets vectors of its own
    size only.
    """
    ship_package(vectors.sparkSession)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    shape = lambda df: df.where(usable("embedding") & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("parts"), F.size("embedding").alias("size"))
    rows, asked = stored(shape(vectors), "whole-vectors"), shape(queries)
    counts = rows.agg(F.count("*").alias("n")).first()["n"], asked.agg(F.count("*").alias("n")).first()["n"]
    blocks, groups = -(-counts[0] // BLOCK_ROWS) or 1, -(-counts[1] // BLOCK_QUERIES) or 1
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.select(F.col("vec_id").alias("query_id"), "parts", "size", F.lit(k).alias("k"), deal(groups).alias("group")).withColumn("block", every(blocks))
    right = rows.withColumn("block", deal(blocks)).withColumn("group", every(groups))
    key = ["size", "group", "block"]
    best = left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(_best_of_block, _BEST)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_products(spark, folder: str) -> DataFrame:
    """The ten best products for every hundredth embedding among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_products(vectors.where("vec_id % 100 = 0"), vectors, 10)
