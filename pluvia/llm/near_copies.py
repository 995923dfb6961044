"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is the set of its distinct five-word shingles (ASCII letters lower
case, words split at ASCII white space; a shorter text is one shingle). Two
documents are linked when their sets have a Jaccard similarity of 0.75 or more.

1. Texts with equal sets collapse to one representative before any comparison,
   so a group of exact copies costs one row however large it is.
2. Each representative stands in several sorted orders of its signature, each
   order starting with other hash functions. Its candidates are its neighbours
   there, which share the longest prefixes: a dense region is told apart by
   deep prefixes, a sparse one by shallow ones. Orders are range-partitioned on
   the whole prefix, so no region has to fit one task.
3. Candidates are confirmed on the full sets. First each document's most
   similar candidates are, which joins most groups; then only candidates that
   still lie in different groups, since others can't change the outcome.
4. Where more documents share a prefix than have been neighbours there, and they
   still lie in different groups, every pair across groups is compared on the
   full sets. Such a region is dealt into tiles of bounded size, and each pair of
   tiles passes on a tree over what it linked, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvia.llm import words as W
from pluvia.llm.components import connected_components
from pluvia.llm.storage import stored
from pluvia.session import ship_package

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
HASHES = 64
ORDERS = 16
PREFIX = 4
NEIGHBOURS = 8
#: Documents that share so many hashes of an order's prefix are a region. Of pairs right at the threshold, one in 6,000 shares none.
REGION_HASHES = 3
#: A tile holds about so many documents, and so many shingles, at most.
TILE_ROWS, TILE_SHINGLES = 1024, 1 << 20
TILE_COLUMNS = 2048
#: Candidates below this estimate are dropped: over five standard errors under the threshold.
LEAST_ESTIMATE = 0.47

_rng = np.random.Generator(np.random.PCG64(9))
_FACTORS = _rng.integers(1, 2**62, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ORDER_HASHES = np.stack([_rng.permutation(np.roll(np.arange(HASHES), -PREFIX * t)[:PREFIX]) for t in range(ORDERS)])

_SKETCH = "doc_id long, n_shingles long, key1 long, key2 long, signature binary"
_SORTED = "tree int, prefix binary, doc_id long, n_shingles long, sketch binary"


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 48-bit shingle hashes of every row, and the offset of each row."""
    data, offsets = W.text_buffer(texts)
    found = W.split_words(W.LOWER[data], offsets)
    hashes = W.hash_words(found)
    starts = W.word_windows(found, SHINGLE_WORDS)
    short = np.flatnonzero((found.counts > 0) & (found.counts < SHINGLE_WORDS))
    starts, ends = np.concatenate([starts, found.first[short]]), np.concatenate([starts + SHINGLE_WORDS, found.first[short + 1]])
    keys = (found.row[starts].astype(np.uint64) << np.uint64(48)) | (W.hash_grams(hashes, starts, ends) >> np.uint64(16))
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    rows = np.searchsorted(keys >> np.uint64(48), np.arange(len(texts) + 1, dtype=np.uint64))
    return keys & np.uint64(2**48 - 1), rows


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.row_slices(batch, "text"):
            sets, at = shingle_sets(part.column("text"))
            filled = np.flatnonzero(np.diff(at))
            signature = np.zeros((part.num_rows, HASHES), np.uint32)
            keys = np.zeros((2, part.num_rows), np.uint64)
            if len(filled):
                for i, factor in enumerate(_FACTORS):
                    signature[filled, i] = np.minimum.reduceat(((sets * factor) >> np.uint64(32)).astype(np.uint32), at[filled])
                spread = W.mix(sets)
                keys[0, filled] = np.add.reduceat(spread, at[filled])
                keys[1, filled] = np.add.reduceat(W.mix(spread + np.uint64(1)), at[filled])
            rows = np.arange(part.num_rows + 1) * HASHES
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(at)), pa.array(keys[0].view(np.int64)), pa.array(keys[1].view(np.int64)), W.binary_column(signature.ravel(), rows)],
                names=["doc_id", "n_shingles", "key1", "key2", "signature"],
            )


def _orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and sorted order: big-endian prefix, and a byte of every hash."""
    for batch in batches:
        n = batch.num_rows
        values = W.binary_values(batch.column("signature"), np.uint32)[0].reshape(n, HASHES)
        sketch = W.binary_column((values & 255).astype(np.uint8).ravel(), np.arange(n + 1) * HASHES)
        for tree, chosen in enumerate(_ORDER_HASHES):
            prefix = np.ascontiguousarray(values[:, chosen]).astype(">u4")
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, tree, np.int32)), W.binary_column(prefix.view(np.uint8).ravel(), np.arange(n + 1) * PREFIX * 4), batch.column("doc_id"), batch.column("n_shingles"), sketch],
                names=["tree", "prefix", "doc_id", "n_shingles", "sketch"],
            )


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Similar neighbours in a sorted partition; the last rows of a batch are kept for the next."""
    kept = None
    for batch in batches:
        n = batch.num_rows
        first = np.frombuffer(W.binary_values(batch.column("prefix"), np.uint8)[0].tobytes(), ">u4").reshape(n, PREFIX)[:, 0].astype(np.int64)
        region = first + (batch.column("tree").to_numpy().astype(np.int64) << 32)
        now = [region, batch.column("doc_id").to_numpy(), batch.column("n_shingles").to_numpy(), W.binary_values(batch.column("sketch"), np.uint8)[0].reshape(n, HASHES)]
        held = 0 if kept is None else len(kept[0])
        region, ids, sizes, sketch = now if kept is None else [np.concatenate(x) for x in zip(kept, now, strict=True)]
        for step in range(1, min(NEIGHBOURS, len(ids) - 1) + 1):
            later = np.arange(max(step, held), len(ids))
            later = later[region[later] == region[later - step]]
            a, b = sizes[later], sizes[later - step]
            later = later[100 * np.minimum(a, b) >= SIMILAR_PERCENT * np.maximum(a, b)]
            estimate = (sketch[later] == sketch[later - step]).mean(axis=1) if len(later) else np.zeros(0)
            likely = estimate >= LEAST_ESTIMATE
            later, estimate = later[likely], estimate[likely]
            a, b = ids[later], ids[later - step]
            if len(later):
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(estimate)], names=["a", "b", "estimate"])
        kept = [x[-NEIGHBOURS:] for x in (region, ids, sizes, sketch)]


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.row_slices(batch, "text"):
            sets, at = shingle_sets(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), W.binary_column(sets, at)], names=["doc_id", "shingles"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (a, at_a), (b, at_b) = (W.binary_values(batch.column(x), np.uint64) for x in ("set_a", "set_b"))
        linked = np.zeros(batch.num_rows, bool)
        for i in range(batch.num_rows):
            x, y = a[at_a[i] : at_a[i + 1]], b[at_b[i] : at_b[i + 1]]
            both = np.sort(np.concatenate([x, y]))
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            linked[i] = 100 * common >= SIMILAR_PERCENT * (len(both) - common)
        yield batch.select(["a", "b"]).filter(pa.array(linked))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    return pairs.select("a", "b").join(a, "a").join(b, "b").mapInArrow(_confirm, "a long, b long")


def _regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of every document's region in each order."""
    for batch in batches:
        n = batch.num_rows
        values = W.binary_values(batch.column("signature"), np.uint32)[0].reshape(n, HASHES)
        regions = np.zeros((n, ORDERS), np.uint64)
        for tree, chosen in enumerate(_ORDER_HASHES):
            regions[:, tree] = tree + 1
            for i in chosen[:REGION_HASHES]:
                regions[:, tree] = W.mix(regions[:, tree] * np.uint64(31) + values[:, i])
        offsets = pa.array(np.arange(n + 1, dtype=np.int32) * ORDERS)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_shingles"), batch.column("component_id"), pa.ListArray.from_arrays(offsets, pa.array(regions.view(np.int64).ravel()))],
            names=["doc_id", "n_shingles", "component_id", "regions"],
        )


def _common(keys: np.ndarray, owner: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many shingles each document of ``a`` shares with each of ``b``."""
    order = np.argsort(keys, kind="stable")
    keys, owner = keys[order], owner[order]
    begin = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    count = np.diff(np.append(begin, len(keys)))
    # shingles that stand in the same documents form one column with a weight
    owners = np.add.reduceat(W.mix(owner.astype(np.uint64) + np.uint64(1)), begin)
    shared = np.flatnonzero(count > 1)
    _, first, weight = np.unique(owners[shared], return_index=True, return_counts=True)
    columns, common = shared[first], np.zeros((len(a), len(b)), np.float32)
    for k in range(0, len(columns), TILE_COLUMNS):
        some = columns[k : k + TILE_COLUMNS]
        size = count[some]
        column = np.repeat(np.arange(len(some)), size)
        x = np.zeros((int(owner.max()) + 1, len(some)), np.float32)
        x[owner[np.arange(len(column)) + (begin[some] - np.cumsum(size) + size)[column]], column] = 1
        common += (x[a] * weight[k : k + TILE_COLUMNS].astype(np.float32)) @ x[b].T
    return common


def _tile_links(rows: pa.Table) -> pa.Table:
    """A tree over each group that links of one pair of tiles join."""
    rows = rows.combine_chunks()
    ids, component, tile = (rows.column(x).to_numpy() for x in ("doc_id", "component_id", "tile"))
    keys, at = W.binary_values(rows.column("shingles").chunk(0), np.uint64)
    n, size = len(ids), np.diff(at)
    a, b = np.flatnonzero(tile == tile.min()), np.flatnonzero(tile == tile.max())
    common = _common(keys, np.repeat(np.arange(n), size), a, b)
    linked = (100 * common >= SIMILAR_PERCENT * (size[a][:, None] + size[b] - common)) & (component[a][:, None] != component[b])
    close = np.zeros((n, n), bool)
    close[np.ix_(a, b)] = linked
    close |= close.T
    label = np.arange(n)
    while True:
        lower = np.minimum(label, np.where(close, label, n).min(axis=1))
        if (lower == label).all():
            break
        label = lower
    order = np.argsort(label, kind="stable")
    begin = np.searchsorted(label[order], label[order])
    place = np.arange(n) - begin
    child = np.flatnonzero(place)
    return pa.table({"a": ids[order[child]], "b": ids[order[begin[child] + (place[child] - 1) // 8]]})


def _crowded_links(docs: DataFrame, sketches: DataFrame, members: DataFrame) -> DataFrame:
    """Links between groups in regions that hold more documents than were neighbours."""
    found = sketches.join(members.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    found = found.select("doc_id", "n_shingles", "component_id", "signature").mapInArrow(_regions, "doc_id long, n_shingles long, component_id long, regions array<long>")
    rows = stored(found, "regions").withColumn("region", F.explode("regions")).drop("regions")
    # pairs within a group can't change the outcome, so a region's largest group meets only the others
    groups = rows.groupBy("region", "component_id").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    crowded = groups.groupBy("region").agg(F.sum("n").alias("n"), F.sum("size").alias("size"), F.max(F.struct("n", "component_id", "size")).alias("main"))
    tiles = lambda n, size: F.ceil(F.greatest(n / TILE_ROWS, size / TILE_SHINGLES)).cast("int")
    crowded = crowded.where((F.col("n") > NEIGHBOURS + 1) & (F.col("main.n") < F.col("n"))).select(
        "region", F.col("main.component_id").alias("main"), tiles(F.col("main.n"), F.col("main.size")).alias("own"),
        tiles(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")).alias("others"),
    )
    of_main, last = F.col("component_id") == F.col("main"), F.col("own") + F.col("others") - 1
    place = F.xxhash64("doc_id")
    placed = rows.join(crowded, "region").select(
        "region", "doc_id", "component_id",
        F.when(of_main, F.pmod(place, "own")).otherwise(F.col("own") + F.pmod(place, "others")).cast("int").alias("tile"),
        F.explode(F.sequence(F.when(of_main, F.col("own")).otherwise(0), last)).alias("with"),
    )
    placed = stored(placed, "tiles")
    sets = docs.join(placed.select("doc_id").distinct().hint("merge"), "doc_id").mapInArrow(_full_sets, "doc_id long, shingles binary")
    pairs = placed.select("region", "doc_id", "component_id", "tile", F.least("tile", "with").alias("low"), F.greatest("tile", "with").alias("high"))
    return pairs.join(stored(sets, "shingle-sets").hint("merge"), "doc_id").groupBy("region", "low", "high").applyInArrow(_tile_links, "a long, b long")


def near_copies(docs: DataFrame) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored. Returns one row per document: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest doc_id reachable by links) and ``kept`` (it is
    that smallest one). Null, empty and blank texts have no shingles, link with
    nothing and are kept. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(docs.mapInArrow(_sketches, _SKETCH), "sketches")
    same_set = ["n_shingles", "key1", "key2"]
    groups = stored(sketches.where("n_shingles > 0").groupBy(same_set).agg(F.min("doc_id").alias("first_id")), "equal-sets")
    first = groups.select(F.col("first_id").alias("doc_id"))

    distinct = sketches.select("doc_id", "n_shingles", "signature").join(first, "doc_id")
    ordered = distinct.mapInArrow(_orders, _SORTED)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = ordered.repartitionByRange(parts, "tree", "prefix", "doc_id").sortWithinPartitions("tree", "prefix", "doc_id")
    candidates = ordered.mapInArrow(_neighbours, "a long, b long, estimate double").groupBy("a", "b").agg(F.max("estimate").alias("estimate"))
    candidates = stored(candidates, "candidates")

    involved = candidates.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # the ids grow with the corpus, so they are never broadcast
    sets = stored(docs.join(involved.hint("merge"), "doc_id").mapInArrow(_full_sets, "doc_id long, shingles binary"), "shingle-sets")
    ends = candidates.select("a", "b", "estimate", F.explode(F.array("a", "b")).alias("end"))
    best = Window.partitionBy("end").orderBy(F.desc("estimate"), "a", "b")
    nearest = ends.withColumn("place", F.row_number().over(best)).where("place <= 2").select("a", "b").distinct()
    links = stored(_confirmed(nearest, sets), "links")
    so_far = connected_components(links)
    apart = _apart(candidates, so_far).join(nearest, ["a", "b"], "left_anti")
    links = links.union(stored(_confirmed(apart, sets), "links"))
    members = connected_components(links)
    crowded = stored(_crowded_links(docs, distinct, members), "links")
    if not crowded.isEmpty():
        members = connected_components(links.union(crowded))
    members = members.withColumnRenamed("id", "first_id")

    return (
        sketches.select("doc_id", *same_set).join(groups, same_set, "left").join(members, "first_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "first_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def _apart(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """The pairs whose ends are not yet in one component."""
    a = members.select(F.col("id").alias("a"), F.col("component_id").alias("of_a"))
    b = members.select(F.col("id").alias("b"), F.col("component_id").alias("of_b"))
    return pairs.join(a, "a", "left").join(b, "b", "left").where("of_a is null or of_b is null or of_a <> of_b").select("a", "b")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of every group of near copies, the one with the smallest ``doc_id``, with all its columns."""
    others = stored(near_copies(docs).where(~F.col("kept")).select("doc_id"), "near-copies")
    return docs.join(others, "doc_id", "left_anti")


def near_copy_groups(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents in a folder of tables."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
