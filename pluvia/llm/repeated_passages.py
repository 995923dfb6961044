"""Removal of passages that occur more than once in a collection of texts.

A window is 35 consecutive words of one document. Every word covered by a
window whose word sequence also starts anywhere else, in the same document or
another, is removed.

Windows meet by super-k-mer partitioning. The minimiser of a window is the
smallest hash among its runs of 16 words, so equal windows have equal
minimisers, and neighbouring windows mostly share one. Consecutive windows with
one minimiser travel as one packed string to the minimiser's bucket: six bytes
for each window, which together with the eight bytes of the minimiser tell
windows apart. Sorting a bucket then counts every window.

A window that repeats within a task's slice of texts is sent once, marked as
repeated; its other places are known at once. So a window in a third of all
documents costs its bucket one string per slice, not per document.

Windows across the edge of such a passage differ in every document but share its
minimiser. Minimisers are therefore counted first, and the windows of crowded
ones travel singly to buckets of their own fingerprints: equal windows still
meet, and the rest spread over all tasks. A bucket with very many strings is
counted piece by piece, and only one string for each window is held on to.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvia.llm import words as W
from pluvia.llm.storage import stored
from pluvia.session import ship_package

WINDOW_WORDS = 35
MINIMISER_WORDS = 16
SLICE_BYTES = 8 << 20
BUCKET_ROWS = 50_000
#: Rows counted at once: BUCKET_ROWS and one batch, whose minimisers 16 bits can number.
BATCH_ROWS = 10_000

_PACKED = "minimiser long, doc_id long, start int, length int, known boolean, windows binary"
_SPANS = "doc_id long, start int, stop int"


def _window_keys(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Row, first word, fingerprint and minimiser of every window."""
    data, offsets = W.text_buffer(texts)
    found = W.split_words(data, offsets)
    starts = W.word_windows(found, WINDOW_WORDS)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    hashes = W.hash_words(found)
    runs = np.arange(len(hashes) - MINIMISER_WORDS + 1)
    least, width, wanted = W.hash_grams(hashes, runs, runs + MINIMISER_WORDS), 1, WINDOW_WORDS - MINIMISER_WORDS + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    rows = found.row[starts]
    return rows, starts - found.first[rows], W.hash_grams(hashes, starts, starts + WINDOW_WORDS), least[starts]


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs more than once, and whether this is its first place."""
    order = np.argsort(keys, kind="stable")
    new = np.concatenate([[True], keys[order[1:]] != keys[order[:-1]]])
    alone = new & np.concatenate([new[1:], [True]])
    repeated, first = np.empty(len(keys), bool), np.empty(len(keys), bool)
    repeated[order], first[order] = ~alone, new
    return repeated, first


def _minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many runs of windows each minimiser has."""
    for batch in batches:
        for part in W.row_slices(batch, "text"):
            rows, _, _, least = _window_keys(part.column("text"))
            new = np.ones(len(rows), bool)
            new[1:] = (rows[1:] != rows[:-1]) | (least[1:] != least[:-1])
            found, runs = np.unique(least[new], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(runs)], names=["minimiser", "runs"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Super-k-mers of every slice; places known to repeat carry a length but no windows."""
    for batch in batches:
        for group in W.row_slices(batch, "text", SLICE_BYTES):
            parts, before = [], 0
            for part in W.row_slices(group, "text"):
                rows, starts, prints, least = _window_keys(part.column("text"))
                parts.append((rows + before, starts, prints, least))
                before += part.num_rows
            rows, starts, prints, least = (np.concatenate(x) for x in zip(*parts, strict=True))
            if not len(rows):
                continue
            repeated, first = _repeats(prints)
            new = np.ones(len(rows), bool)
            new[1:] = (rows[1:] != rows[:-1]) | (least[1:] != least[:-1]) | (repeated[1:] != repeated[:-1]) | (first[1:] != first[:-1])
            begin = np.flatnonzero(new)
            length = np.diff(np.append(begin, len(rows)))
            sent = first[begin]
            packed = prints.astype("<u8").view(np.uint8).reshape(-1, 8)[first, :6]
            at = np.concatenate([[0], np.cumsum(np.where(sent, length, 0))]) * 6
            # a place without windows needs no bucket of its own, so it goes to a random one
            key = np.where(sent, least[begin], W.mix(prints[begin] + rows[begin].astype(np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), group.column("doc_id").take(pa.array(rows[begin])), pa.array(starts[begin].astype(np.int32)), pa.array(length.astype(np.int32)), pa.array(repeated[begin]), W.binary_column(packed.reshape(-1), at)],
                names=["minimiser", "doc_id", "start", "length", "known", "windows"],
            )


def _spans(bucket: pa.Table) -> pa.RecordBatch:
    """Word spans covered by repeated windows, for whole buckets."""
    bucket = bucket.combine_chunks()
    minimiser, start, length, known = (bucket.column(x).to_numpy() for x in ("minimiser", "start", "length", "known"))
    raw, at = W.binary_values(bucket.column("windows").chunk(0), np.uint8)
    owner = np.repeat(np.arange(len(start)), np.diff(at) // 6)
    number = np.concatenate([[0], np.cumsum(minimiser[1:] != minimiser[:-1])]).astype("<u2")
    keys = np.zeros((len(owner), 8), np.uint8)
    keys[:, :6] = raw.reshape(-1, 6)
    keys[:, 6:] = number[owner].view(np.uint8).reshape(-1, 2)
    again = (_repeats(keys.view("<u8").ravel())[0] if len(keys) else np.zeros(0, bool)) | known[owner]
    place = start[owner] + np.arange(len(owner)) - (at[:-1] // 6)[owner]
    owner, place = owner[again], place[again]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1)
    begin = np.flatnonzero(new)
    last = np.append(begin[1:], len(owner))[: len(begin)] - 1
    told = np.flatnonzero(np.diff(at) == 0)
    rows = np.concatenate([owner[begin], told])
    first = np.concatenate([place[begin], start[told]])
    final = np.concatenate([place[last], start[told] + length[told] - 1])
    ids = bucket.column("doc_id").combine_chunks().take(pa.array(rows))
    return pa.RecordBatch.from_arrays([ids, pa.array(first.astype(np.int32)), pa.array((final + WINDOW_WORDS).astype(np.int32))], names=["doc_id", "start", "stop"])


def _one_of_each(bucket: pa.Table) -> pa.Table:
    """One row for each window of a bucket of single windows, enough to tell that a later one repeats."""
    windows = bucket.column("windows").combine_chunks().dictionary_encode()
    _, first = np.unique(windows.indices.to_numpy(), return_index=True)
    return bucket.take(pa.array(first))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Go through buckets sorted by minimiser, a run of whole buckets at a time."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in (whole.slice(i, BATCH_ROWS) for whole in batches for i in range(0, whole.num_rows, BATCH_ROWS)):
        minimiser = batch.column("minimiser").to_numpy()
        last = int(np.searchsorted(minimiser, minimiser[-1]))
        if rows + last >= BUCKET_ROWS:
            if last or minimiser[0] != held[-1].column("minimiser")[-1].as_py():
                yield _spans(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held, rows, batch = [], 0, batch.slice(last)
            else:
                bucket = pa.Table.from_batches(held)
                first = int(np.searchsorted(bucket.column("minimiser").to_numpy(), minimiser[0]))
                if first:
                    yield _spans(bucket.slice(0, first))
                    bucket = bucket.slice(first)
                if pc.max(bucket.column("length")).as_py() == 1:
                    yield _spans(bucket)
                    bucket = _one_of_each(bucket)
                held, rows = bucket.combine_chunks().to_batches(), bucket.num_rows
        held.append(batch)
        rows += batch.num_rows
    if rows:
        yield _spans(pa.Table.from_batches(held))


def _packed(docs: DataFrame) -> DataFrame:
    """All windows with the minimiser, or for crowded ones the fingerprint, by which they meet."""
    runs = docs.select("text").mapInArrow(_minimisers, "minimiser long, runs long").groupBy("minimiser").agg(F.sum("runs").alias("runs"))
    # a stored table has a known size, so Spark broadcasts it while it is small and merges it otherwise
    crowded = stored(runs.where(F.col("runs") > BUCKET_ROWS).select("minimiser", F.lit(True).alias("crowded")), "crowded-minimisers")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = texts.mapInArrow(_pack, _PACKED).join(crowded, "minimiser", "left")

    def single(i: Column) -> Column:
        window = F.substring("windows", i * 6 + 1, 6)
        return F.struct(F.xxhash64("minimiser", window).alias("minimiser"), (F.col("start") + i).alias("start"), F.lit(1).alias("length"), window.alias("windows"))

    apart = F.col("crowded") & (F.octet_length("windows") > 0)
    parts = F.when(apart, F.transform(F.sequence(F.lit(0), F.col("length") - 1), single)).otherwise(F.array(F.struct("minimiser", "start", "length", "windows")))
    return rows.select("doc_id", "known", F.inline(parts))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Word spans [start, stop) of each document covered by repeated windows.

    One row per document that has any: ``doc_id`` and ``spans``, an array of
    start and stop. Spans may touch or overlap.
    """
    spans = _packed(docs).repartition("minimiser").sortWithinPartitions("minimiser").mapInArrow(_count, _SPANS)
    return spans.where("doc_id is not null").groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def _with_spans(docs: DataFrame) -> DataFrame:
    """The documents with their spans as the last column, under a name that no other column has."""
    ship_package(docs.sparkSession)
    name = "spans" + "_" * max(map(len, docs.columns))
    spans = stored(repeated_spans(docs), "spans").select(F.col("doc_id").alias("of" + name), F.col("spans").alias(name))
    return docs.join(spans, F.col("doc_id") == F.col("of" + name), "left").select(*docs.columns, name)


def _kept(count: int, spans: list[dict] | None) -> list[tuple[int, int]]:
    """The runs of words left of ``count`` words."""
    left, at = [], 0
    for start, stop in sorted((x["start"], x["stop"]) for x in spans or ()):
        if start > at:
            left.append((at, start))
        at = max(at, stop)
    return [*left, (at, count)] if at < count else left


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their repeated words; what stays keeps its own white space."""
    for batch in batches:
        spans = batch.column(-1).to_pylist()
        texts = batch.column("text").to_pylist()
        for i, found in enumerate(spans):
            if found:
                data, offsets = W.text_buffer(pa.array([texts[i]], pa.string()))
                words = W.split_words(data, offsets)
                begins = np.append(words.starts, len(data))
                texts[i] = b"".join(data[begins[a] : begins[b]].tobytes() for a, b in _kept(len(words.starts), found)).decode()
        names = batch.schema.names[:-1]
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if x == "text" else batch.column(x) for x in names], names=names)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents with every repeated passage cut out of ``text``.

    All columns and rows stay; ``n_chars``, if there, is counted anew. Null
    texts stay null, and a text may become empty. Rows with a null ``doc_id``
    count as other places of a passage but keep their own text.
    """
    cut = _with_spans(docs).mapInArrow(_cut, docs.schema)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, digests = [], [], []
        for text, spans in zip(batch.column("text"), batch.column(-1), strict=True):
            words = (text.as_py() or "").encode().split()
            kept = [words[a:b] for a, b in _kept(len(words), spans.as_py())]
            counts.append(len(words))
            removed.append(len(words) - sum(map(len, kept)))
            digests.append(hashlib.sha256(b" ".join(b" ".join(x) for x in kept)).hexdigest())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests)], names=["doc_id", "n_words", "n_removed", "kept_sha256"])


def repeated_passages(spark, folder: str) -> DataFrame:
    """How many words of every document repeat elsewhere, with a digest of the words that stay."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return _with_spans(docs).mapInArrow(_digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")
