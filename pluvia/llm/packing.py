"""Pack token sequences of fixed length in target proportions of their sources.

Documents are dealt at random into shards of a few million tokens. Within a
shard every source is a queue, and each sequence is filled by deficit
round-robin: a source earns its share of every sequence, and the one that is
owed most is served what it is owed, if that is not too short a piece. So every
sequence has the sources' proportions but for such a piece of each. What is
still owed carries over to the next sequence, and a shard starts with what the
shards before it left owing.

Repeated documents lie far apart: a queue holds each of its documents once
before any comes again.

All tokens are placed, and nearly none are padding: a shard's last, shorter
sequence is cut into lengths that are powers of two.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvia.llm import words as W
from pluvia.llm.storage import stored
from pluvia.session import ship_package

SEQUENCE_TOKENS = 1024
SHARD_TOKENS = 4 << 20
END_OF_TEXT = 0
#: A source gets so many tokens at least, if its document and the sequence have room.
LEAST_PIECE = 64

#: A text that the vocabulary encodes as one token, numbered after all others.
MARKER = "<|endoftext|>"
#: How the vocabulary's texts are split before pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_TOKENS = "doc_id long, source string, n_tokens long, tokens binary"
_PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@cache
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={MARKER: len(ranks)})


def _encode(encoding, text: str) -> list[int]:
    return encoding.encode(text, allowed_special="all", disallowed_special=())


#: First bytes of the white space characters beyond ASCII.
_WIDE_SPACE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
#: So many distinct chunks a worker remembers before it starts afresh.
KNOWN_CHUNKS = 1_000_000


def _chunks(data: np.ndarray, offsets: np.ndarray) -> W.Words:
    """Cut texts before every single white space between two words, where no token can reach across."""
    n = len(data)
    cut = np.zeros(n, bool)
    if n > 4:
        space, wide = W.WHITE_SPACE[data], _WIDE_SPACE[data]
        cut[1:-1] = space[1:-1] & ~space[:-2] & ~space[2:] & ~wide[2:]
        cut[2:] &= ~wide[:-2]
        cut[3:] &= ~wide[:-3]
        last = offsets[1:][(offsets[1:] > 0)] - 1
        cut[last] = False
    cut[offsets[:-1][offsets[:-1] < n]] = True
    starts = np.flatnonzero(cut)
    return W.Words(data, starts, np.append(starts[1:], n) if len(starts) else starts, np.searchsorted(starts, offsets))


@cache
def _token_bytes(path: str) -> np.ndarray:
    encoding = _encoding(path)
    return np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)])


@dataclass
class _Chunks:
    """Token ids of the chunks met so far, by the hash of their bytes in ascending order."""

    keys: np.ndarray
    start: np.ndarray
    size: np.ndarray
    ids: np.ndarray

    def add(self, keys: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        if len(self.keys) > KNOWN_CHUNKS:
            self.keys, self.start, self.size, self.ids = self.keys[:0], self.start[:0], self.size[:0], self.ids[:0]
        keys, start = np.append(self.keys, keys), np.append(self.start, len(self.ids) + np.cumsum(sizes) - sizes)
        order = np.argsort(keys)
        self.keys, self.start, self.size, self.ids = keys[order], start[order], np.append(self.size, sizes)[order], np.append(self.ids, ids)


@cache
def _known(path: str) -> _Chunks:
    none = np.zeros(0, np.int64)
    return _Chunks(none.astype(np.uint64), none, none, none.astype("<u2" if _encoding(path).n_vocab <= 1 << 16 else "<u4"))


def _spans(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions of the spans, one span after another."""
    before = np.cumsum(size) - size
    return np.arange(int(size.sum())) + np.repeat(start - before, size)


def encode_texts(texts: pa.Array, vocabulary: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of every text followed by the end token, and the offset of each row.

    Words repeat, so every distinct chunk is encoded once and looked up for its
    other places; the result is that of encoding each whole text. New chunks
    that begin with a white space and end in a word are encoded as one text: no
    token reaches across them, and the tokens' lengths tell where each ends.
    """
    encoding, known = _encoding(vocabulary), _known(vocabulary)
    data, offsets = W.text_buffer(texts)
    chunks = _chunks(data, offsets)
    n = len(chunks.starts)
    edge = np.zeros(n + 1, bool)
    edge[chunks.first] = edge[chunks.first[1:] - 1] = True
    inner = np.flatnonzero(~edge[:n])
    keys, place, which = np.unique(W.hash_words(chunks)[inner], return_index=True, return_inverse=True)
    at = np.searchsorted(known.keys, keys)
    new = np.append(known.keys, np.uint64(0))[at] != keys if len(known.keys) else np.ones(len(keys), bool)
    if new.any():
        if len(known.keys) > KNOWN_CHUNKS:
            new[:] = True
        source = inner[place[new]]
        size = chunks.ends[source] - chunks.starts[source]
        ids = np.array(_encode(encoding, data[_spans(chunks.starts[source], size)].tobytes().decode()), known.ids.dtype)
        stops = np.searchsorted(np.cumsum(_token_bytes(vocabulary)[ids]), np.cumsum(size)) + 1
        known.add(keys[new], np.diff(stops, prepend=0), ids)
        at = np.searchsorted(known.keys, keys)
    # the first and last chunk of a text may border on anything
    ends = np.flatnonzero(edge[:n])
    own = [_encode(encoding, data[a:b].tobytes().decode()) for a, b in zip(chunks.starts[ends], chunks.ends[ends], strict=True)]
    start, size = np.zeros(n, np.int64), np.zeros(n, np.int64)
    size[ends] = list(map(len, own))
    start[ends] = len(known.ids) + np.cumsum(size[ends]) - size[ends]
    start[inner], size[inner] = known.start[at][which], known.size[at][which]
    ids = np.append(known.ids, np.array([x for row in own for x in row], known.ids.dtype))[_spans(start, size)]
    rows = np.append(0, np.cumsum(size))[chunks.first]
    return np.insert(ids, rows[1:], END_OF_TEXT), rows + np.arange(len(rows))


def tokenize(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``source``, ``n_tokens`` and ``tokens`` (little-endian numbers) of every whole text.

    Every text ends with the end token, which is all there is of a null or empty one.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.row_slices(batch, "text", 4 * W.SLICE_BYTES):
                ids, at = encode_texts(part.column("text"), vocabulary)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("source"), pa.array(np.diff(at)), W.binary_column(ids, at)], names=["doc_id", "source", "n_tokens", "tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "text").mapInArrow(encode, _TOKENS)


def fill_sequences(queues: dict[str, list[int]], share: dict[str, float], owed: dict[str, float]) -> Iterator[tuple[str, int, int, int, int, int]]:
    """Deficit round-robin over queues of document lengths.

    Yields source, place in its queue, start in the document, length, sequence
    and offset of every piece. ``owed`` holds what each source is owed at first.
    """
    rest = sum(map(sum, queues.values()))
    at = {source: [0, 0] for source, sizes in queues.items() if sizes}
    owed = {source: owed.get(source, 0.0) for source in at}
    sequence = 0
    while rest:
        size = SEQUENCE_TOKENS if rest >= SEQUENCE_TOKENS else 1 << (rest.bit_length() - 1)
        for source in owed:
            owed[source] += share[source] * size
        offset = 0
        while offset < size:
            source = max(owed, key=owed.__getitem__)
            place, start = at[source]
            length = min(size - offset, queues[source][place] - start, max(LEAST_PIECE, ceil(owed[source])))
            yield source, place, start, length, sequence, offset
            owed[source] -= length
            offset += length
            at[source] = [place, start + length] if start + length < queues[source][place] else [place + 1, 0]
            if at[source][0] == len(queues[source]):
                del owed[source]
        rest -= size
        sequence += 1


def _pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
    shard = shard.combine_chunks()
    ids, source = shard.column("doc_id").to_pylist(), shard.column("source").to_pylist()
    share, owed = shard.column("share").to_pylist(), shard.column("owed").to_pylist()
    size, order = shard.column("n_tokens").to_pylist(), shard.column("place").to_pylist()
    tokens = shard.column("tokens")
    shares = {source[i]: share[i] for i in range(len(ids)) if share[i] is not None}
    debts = {source[i]: owed[i] for i in range(len(ids)) if share[i] is not None}
    queues: dict[str, list[int]] = {x: [] for x in sorted(shares, key=lambda x: (x is None, x))}
    seen: Counter = Counter()
    turns = []
    for i in sorted((i for i in range(len(ids)) if share[i] is None), key=lambda i: (order[i], ids[i] is None, ids[i])):
        turns.append((seen[source[i], ids[i]], len(turns), i))
        seen[source[i], ids[i]] += 1
    for _, _, i in sorted(turns):
        queues[source[i]].append(i)
    out: dict[str, list] = {x: [] for x in ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")}
    held, current = None, -1
    for name, place, start, length, sequence, offset in fill_sequences({x: [size[i] for i in q] for x, q in queues.items()}, shares, debts):
        row = queues[name][place]
        raw = tokens[row].as_buffer()
        width = raw.size // size[row]
        piece = np.frombuffer(raw, f"<u{width}", length, start * width).astype("<u4").tobytes()
        for column, value in zip(out.values(), (ids[row], start, length, piece, size[row], (key[0].as_py() << 32) + sequence, offset), strict=True):
            column.append(value)
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return pa.table({x: pa.array(v, kind) for (x, v), kind in zip(out.items(), kinds, strict=True)})


def pack_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Pack all tokens of ``docs`` (``doc_id``, ``source``, ``text``) into sequences of at most SEQUENCE_TOKENS.

    Sources are mixed in proportion to their tokens; a null source is one of its
    own. Returns a row per piece: ``doc_id``, ``start`` in the document,
    ``length``, ``ids`` (little-endian 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Rows with the same or a null
    ``doc_id`` are packed like any others. An empty table gives no pieces.
    """
    ship_package(docs.sparkSession)
    tokens = stored(tokenize(docs, vocabulary).withColumn("row", F.monotonically_increasing_id()), "tokens")
    total = tokens.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("n")).first()["n"]
    shards = max(1, round(total / SHARD_TOKENS))
    # rows of one document may be many; their numbers, fixed once they are stored, deal them over all shards
    seeded = F.xxhash64("doc_id", "n_tokens", F.lit(5))
    tokens = tokens.withColumns({"shard": F.pmod(F.xxhash64("row", seeded), F.lit(shards)), "place": F.xxhash64(seeded)}).drop("row")

    earlier = Window.partitionBy("source").orderBy("shard")
    whole = Window.partitionBy("source")
    counts = tokens.groupBy("shard", "source").agg(F.sum("n_tokens").alias("n"))
    share = F.sum("n").over(whole) / F.lit(max(total, 1))
    given = F.sum("n").over(earlier) - F.col("n")
    debts = counts.select("shard", "source", share.alias("share"), (share * F.lit(total / shards) * F.col("shard") - given).alias("owed"))
    rows = tokens.unionByName(debts, allowMissingColumns=True)
    return rows.groupBy("shard").applyInArrow(_pack_shard, _PIECES)


def packed_sequences(spark, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
