"""Language identification by prediction by partial matching over bytes.

Every language has a tree of byte contexts up to three bytes long with the
counts of the bytes that follow. A byte's probability comes from the longest
context; one never seen there costs an escape, whose probability is the share
of new bytes among all met in that context, and is looked up one byte shorter.
The language under whose frozen statistics a text has the shortest code wins.

All trees share one set of contexts, flattened into tables: the last three
bytes give a node, node and next byte give the code lengths in all languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvia.llm import words as W
from pluvia.session import ship_package

#: Learning reads at most so many texts of each language, and of longer ones so many characters from the middle.
SAMPLE_TEXTS, SAMPLE_CHARS = 250, 8192
SYMBOLS = 64
#: A context gets a node of its own when it was met so often.
LEAST_PAIR, LEAST_TRIPLE = 20, 60
UNDETERMINED = "und"

_LETTERS = np.array([chr(x).isascii() and chr(x).isalpha() for x in range(256)])


def _contexts(data: np.ndarray, offsets: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte's symbol and the number of its three predecessors in the same text."""
    now = symbols[data].astype(np.int32)
    begins = offsets[:-1][offsets[:-1] < len(data)]
    last, context = now, np.zeros(len(data), np.int32)
    for place in (1, SYMBOLS, SYMBOLS**2):
        last = np.concatenate([[0], last[:-1]]).astype(np.int32) if len(last) else last
        last[begins] = 0
        context += last * place
    return now, context


@dataclass
class LanguageModel:
    """``nodes`` maps three symbols to a context, ``bits`` a context and a symbol to code lengths."""

    languages: list[str]
    symbols: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits of every text in every language."""
        data, offsets = W.text_buffer(texts)
        total = np.zeros((len(texts), len(self.languages)))
        now, context = _contexts(W.lower_latin(data), offsets, self.symbols)
        filled = np.flatnonzero(np.diff(offsets))
        if len(filled):
            total[filled] = np.add.reduceat(self.bits[self.nodes[context] * SYMBOLS + now], offsets[filled], axis=0, dtype=np.float64)
        return total

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and its probability among the known ones."""
        lengths = self.code_lengths(texts) if self.languages else np.zeros((len(texts), 1))
        best = lengths.argmin(axis=1)
        score = 1 / np.exp2(-np.minimum(lengths - lengths.min(axis=1, keepdims=True), 1000)).sum(axis=1)
        data, offsets = W.text_buffer(texts)
        letters = np.concatenate([[0], np.cumsum(_LETTERS[data])])[offsets]
        found = []
        for i, some in enumerate(np.diff(letters) > 0):
            known = self.languages and (some or any(map(str.isalpha, texts[i].as_py() or "")))
            found.append(self.languages[best[i]] if known else UNDETERMINED)
        return found, np.where([x == UNDETERMINED for x in found], 0.0, score)


def _escaped(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities of all symbols in each context, given those of the context one byte shorter."""
    total, new = counts.sum(axis=-1, keepdims=True), (counts > 0).sum(axis=-1, keepdims=True)
    whole = np.maximum(total + new, 1)
    return np.where(total == 0, shorter, np.where(counts > 0, counts / whole, new / whole * shorter))


def train_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of a sample of a few hundred rows per language."""
    begin = F.greatest(F.lit(1), F.floor((F.length("text") - SAMPLE_CHARS) / 2)).cast("int")
    excerpts = labelled.where("text is not null and lang is not null").select("lang", F.substring("text", begin, F.lit(SAMPLE_CHARS)).alias("text"))
    sample = excerpts.orderBy("lang", "text").toPandas()
    languages = sorted(sample["lang"].unique())
    symbols = np.zeros(256, np.int16)
    buffers = {x: W.text_buffer(pa.array(sample.loc[sample["lang"] == x, "text"], pa.string())) for x in languages}
    seen = sum((np.bincount(W.lower_latin(data), minlength=256) for data, _ in buffers.values()), np.zeros(256, np.int64))
    common = np.argsort(-seen, kind="stable")[: SYMBOLS - 1]
    symbols[common] = np.arange(1, SYMBOLS)

    triples = {}
    for language, (data, offsets) in buffers.items():
        now, context = _contexts(W.lower_latin(data), offsets, symbols)
        triples[language] = np.unique(context.astype(np.int64) * SYMBOLS + now, return_counts=True)
    met = np.zeros(SYMBOLS**3, np.int64)
    for keys, counts in triples.values():
        np.add.at(met, keys // SYMBOLS, counts)
    pairs = met.reshape(SYMBOLS, -1).sum(axis=0)
    kept2, kept3 = np.flatnonzero(pairs >= LEAST_PAIR), np.flatnonzero(met >= LEAST_TRIPLE)
    # numbering: a context of the last byte, then of the last two, then of three
    nodes = np.tile(np.arange(SYMBOLS, dtype=np.int32), SYMBOLS**2)
    by_pair = nodes[: SYMBOLS**2].copy()
    by_pair[kept2] = SYMBOLS + np.arange(len(kept2))
    nodes = np.tile(by_pair, SYMBOLS)
    nodes[kept3] = SYMBOLS + len(kept2) + np.arange(len(kept3))

    bits = []
    for language in languages:
        keys, counts = triples[language]
        context, symbol = keys // SYMBOLS, keys % SYMBOLS
        three = np.zeros((len(kept3), SYMBOLS))
        place = np.searchsorted(kept3, context)
        own = (place < len(kept3)) & (kept3[np.minimum(place, len(kept3) - 1)] == context) if len(kept3) else np.zeros(len(keys), bool)
        three[place[own], symbol[own]] = counts[own]
        two = np.bincount(context % SYMBOLS**2 * SYMBOLS + symbol, counts, SYMBOLS**3).reshape(-1, SYMBOLS)
        one = two.reshape(SYMBOLS, SYMBOLS, SYMBOLS).sum(axis=0)
        p0 = _escaped(one.sum(axis=0), np.full(SYMBOLS, 1 / SYMBOLS))
        p1 = _escaped(one, p0)
        p2 = _escaped(two, np.tile(p1, (SYMBOLS, 1)))
        p3 = _escaped(three, p2[kept3 % SYMBOLS**2])
        bits.append(-np.log2(np.concatenate([p1, p2[kept2], p3])).ravel())
    return LanguageModel(languages, symbols, nodes, np.stack(bits, axis=1).astype(np.float32) if bits else np.zeros((0, 0), np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every whole text; ``und`` without any letter."""
    ship_package(docs.sparkSession)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.row_slices(batch, "text", W.SLICE_BYTES // 2):
                found, score = model.predict(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def labelled_sample(docs: DataFrame) -> DataFrame:
    """Texts for learning: a repeatable choice per language among four fifths of the documents.

    The rest, where the id's CRC-32 is divisible by 5, is held out. Ids are chosen before texts are read.
    """
    usable = docs.select("doc_id", "lang").where("lang is not null and crc32(cast(doc_id as string)) % 5 <> 0")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = usable.withColumn("place", place).where(F.col("place") <= SAMPLE_TEXTS).select("doc_id", "lang")
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "lang")


def document_languages(spark, folder: str) -> DataFrame:
    """Predicted language of all documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.expr("crc32(cast(doc_id as string)) % 5 = 0"), F.lit(False))
    found = identify_languages(docs, train_languages(labelled_sample(docs)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
