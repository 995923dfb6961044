"""Toxicity scores from a learned lexicon, with misspelled terms and quotations told apart.

Learning: words, and beginnings of words that stand for inflected forms, enter
the lexicon when they occur almost only in texts labelled toxic.

Matching: the lexicon's trie is intersected with Levenshtein automata, which
gives one table-driven automaton for all terms and their misspellings. It reads
the words of many texts at once, and most words leave it after a few letters.
A misspelling keeps the first letter and has one edit, counted in UTF-8 bytes.
A misspelled beginning may have any ending if its own last letter is right.

Scoring: the words around a match decide whether it is quoted or reported, which
weighs less than abuse. A logistic model turns the evidence into a score.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvia.llm import words as W
from pluvia.llm.logistic import fit_logistic
from pluvia.session import ship_package

#: Learning reads at most so many labelled texts, of at most so many bytes each.
SAMPLE_TEXTS, SAMPLE_BYTES = 6000, 32_768
TOXIC_SCORE = 0.7

#: A term occurs in so many toxic texts, and in this share of them, at least.
LEAST_TEXTS, LEAST_SHARE = 4, 0.02
LONGEST = 16
LEAST_ODDS = 3.0
MISSPELLED_LENGTH = 5
MISSPELLED_WEIGHT, QUOTED_WEIGHT = 0.7, 0.25
CONTEXT_WORDS = 6
#: Words that report what somebody else said, in English, German, French and Spanish.
REPORTING = {b"said", b"says", b"wrote", b"quote", b"quoted", b"called", b"sagte", b"schrieb", b"nannte", b"dit", b"disait", b"dijo", b"escribi\xc3\xb3"}
QUOTES = ('"', "“", "”", "„", "«", "»")

_END = b"\0"
_DEAD = 1


@dataclass
class Automaton:
    """States read a word byte by byte; 0 is the start and 1 fails. ``weight`` counts at the word's end."""

    classes: np.ndarray
    table: np.ndarray
    weight: np.ndarray
    term: np.ndarray
    done: np.ndarray

    def states(self, words: W.Words) -> np.ndarray:
        """The state in which each word ends."""
        state = np.zeros(len(words.starts), np.int32)
        length = words.ends - words.starts
        alive, at = np.arange(len(state)), 0
        symbols = self.classes[words.data]
        while len(alive):
            state[alive] = self.table[state[alive], symbols[words.starts[alive] + at]]
            at += 1
            alive = alive[~self.done[state[alive]] & (length[alive] > at)]
        return state


def build_automaton(terms: dict[bytes, float], misspelled: set[bytes]) -> Automaton:
    """Intersect the trie of the terms with Levenshtein automata.

    A term that ends in a zero byte is a whole word, any other is the beginning
    of words. ``misspelled`` names the terms of which one edit is tolerated.
    States hold trie nodes with 0 or 1 edits, or 2 for a misspelled beginning
    that is complete, so that any ending may follow.
    """
    children: list[dict[int, int]] = [{}]
    ends: dict[int, bytes] = {}
    tolerant: set[int] = set()
    for term in sorted(terms):
        node = 0
        for byte in term.removesuffix(_END):
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
            node = children[node][byte]
            if term in misspelled:
                tolerant.add(node)
        ends.setdefault(node, term)
    beginnings = {node for node, term in ends.items() if term in misspelled and not term.endswith(_END)}

    def closed(items: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        missed = {(child, 1) for node, edits in items if node and not edits for child in children[node].values() if child in tolerant}
        return frozenset(x for x in items | missed if x[1] == 0 or (x[0], 0) not in items)

    def read(items: frozenset[tuple[int, int]], byte: int) -> frozenset[tuple[int, int]]:
        out = {(node, edits) for node, edits in items if edits == 2}
        for node, edits in items - out:
            child = children[node].get(byte)
            if child is not None and (not edits or child in tolerant):
                out.add((child, 2 if edits and child in beginnings else edits))
        for node, edits in items:
            if node in tolerant and not edits:
                out |= {(node, 1)} | {(child, 1) for child in children[node].values() if child in tolerant}
        return closed(out)

    used = sorted({byte for term in terms for byte in term.removesuffix(_END)})
    classes = np.zeros(256, np.int16)
    classes[used] = np.arange(1, len(used) + 1)
    start = frozenset({(0, 0)})
    number, queue, rows = {start: 0, frozenset(): _DEAD}, [start, frozenset()], []
    for items in queue:
        begun = any(not edits and node in ends and not ends[node].endswith(_END) for node, edits in items)
        row = []
        for byte in [-1, *used]:
            after = items if begun else read(items, byte)
            if after not in number:
                number[after] = len(queue)
                queue.append(after)
            row.append(number[after])
        rows.append(row)
    weight, term_of, done = np.zeros(len(queue)), np.full(len(queue), -1), np.zeros(len(queue), bool)
    order = {term: i for i, term in enumerate(terms)}
    for i, items in enumerate(queue):
        done[i] = rows[i] == [i] * len(rows[i])
        for node, edits in items:
            term = ends.get(node)
            if term and (not edits or term in misspelled):
                value = terms[term] * (MISSPELLED_WEIGHT if edits else 1)
                if value > weight[i]:
                    weight[i], term_of[i] = value, order[term] * 2 + bool(edits)
    return Automaton(classes, np.array(rows, np.int32), weight, term_of, done)


def _quoted(words: W.Words, row: int, at: int) -> bool:
    """Whether the context window of a word marks it as quoted or reported."""
    low, high = max(words.first[row], at - CONTEXT_WORDS), min(words.first[row + 1], at + CONTEXT_WORDS + 1)
    before = words.data[words.starts[low] : words.starts[at]].tobytes()
    after = words.data[words.ends[at] : words.ends[high - 1]].tobytes() if high > at + 1 else b""
    tail = words.data[words.ends[high - 1] : words.ends[high - 1] + 4].tobytes()
    marks = [q.encode() for q in QUOTES]
    if any(q in before for q in marks) and any(q in after + tail for q in marks):
        return True
    near = {words.data[words.starts[i] : words.ends[i]].tobytes() for i in range(low, high)}
    return bool(near & REPORTING)


def evidence(texts: pa.Array, automaton: Automaton) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per text: weighted evidence, matched terms, quoted ones among them, and words."""
    data, offsets = W.text_buffer(texts)
    words = W.split_words(W.lower_latin(data), offsets, W.PUNCTUATION)
    weight = automaton.weight[automaton.states(words)] if len(words.starts) else np.zeros(0)
    hits = np.flatnonzero(weight)
    rows = words.row[hits]
    quoted = np.fromiter((_quoted(words, r, i) for r, i in zip(rows, hits, strict=True)), bool, len(hits))
    n = len(texts)
    total = np.bincount(rows, weight[hits] * np.where(quoted, QUOTED_WEIGHT, 1), n)
    return total, np.bincount(rows, minlength=n), np.bincount(rows, quoted, n).astype(np.int64), words.counts


@dataclass
class ToxicityModel:
    """A lexicon as an automaton and the logistic model over its evidence."""

    terms: dict[bytes, float]
    automaton: Automaton
    coefficients: np.ndarray

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        total, found, quoted, counts = evidence(texts, self.automaton)
        return 1 / (1 + np.exp(-_features(total, counts) @ self.coefficients)), found, quoted


def _features(total: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(total)), np.log1p(total), np.sqrt(total / np.maximum(counts, 1))], axis=1)


def _lexicon(texts: pa.Array, toxic: np.ndarray) -> dict[bytes, float]:
    """Words and beginnings of words with their log odds of standing in a toxic text."""
    data, offsets = W.text_buffer(texts)
    words = W.split_words(W.lower_latin(data), offsets, W.PUNCTUATION)
    raw = words.data.tobytes()
    own = [{raw[a:b] + _END for a, b in zip(words.starts[i:j], words.ends[i:j], strict=True)} for i, j in zip(words.first[:-1], words.first[1:], strict=True)]
    sizes = np.bincount(toxic.astype(int), minlength=2)
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    for row in np.flatnonzero(toxic):
        seen[1].update({w[:k] for w in own[row] for k in range(3, min(len(w), LONGEST) + 1)})
    common = {t for t, n in seen[1].items() if n >= max(LEAST_TEXTS, LEAST_SHARE * sizes[1])}
    for row in np.flatnonzero(~toxic):
        found = set()
        for w in own[row]:
            k = 3
            while k <= len(w) and w[:k] in common:
                found.add(w[:k])
                k += 1
        seen[0].update(found)
    odds = {t: float(np.log((seen[1][t] + 0.5) / (sizes[1] + 1)) - np.log((seen[0][t] + 0.5) / (sizes[0] + 1))) for t in common}
    telling = {t for t, value in odds.items() if value >= LEAST_ODDS}
    longer = defaultdict(list)
    for t in telling:
        longer[t[:-1]].append(t)
    chosen = {}
    for t in sorted(telling):
        if t[:-1] in telling:
            continue
        while after := [x for x in longer[t] if seen[1][x] >= 0.95 * seen[1][t]]:
            t = after[0]
        chosen[t] = odds[t]
    return chosen


def _ordinary(found: np.ndarray, rows: np.ndarray, toxic: np.ndarray) -> set[int]:
    """Numbers of misspelled terms in ``found`` whose odds of standing in a toxic text are too low."""
    sizes = np.bincount(toxic.astype(int), minlength=2)
    pairs = np.unique(np.stack([found, rows])[:, (found >= 0) & (found % 2 == 1)], axis=1)
    seen = [Counter((pairs[0][toxic[pairs[1]] == kind] // 2).tolist()) for kind in (False, True)]
    odds = lambda i: np.log((seen[1][i] + 0.5) / (sizes[1] + 1)) - np.log((seen[0][i] + 0.5) / (sizes[0] + 1))
    return {i for i in seen[0] if odds(i) < LEAST_ODDS * MISSPELLED_WEIGHT}


def train_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from ``text`` and ``toxic`` (0 or 1) of at most SAMPLE_TEXTS rows.

    Rows with a null in either column are left out. Without labelled texts of
    both kinds the model knows no terms and scores every text alike.
    """
    usable = labelled.where(f"text is not null and toxic is not null and octet_length(text) <= {SAMPLE_BYTES}")
    sample = usable.select("text", F.col("toxic").cast("int").alias("toxic")).distinct().limit(SAMPLE_TEXTS).toArrow()
    texts, toxic = sample.column("text").combine_chunks(), sample.column("toxic").to_numpy().astype(bool)
    texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
    terms = _lexicon(texts, toxic) if toxic.any() and not toxic.all() else {}
    misspelled = {t for t in terms if len(t.removesuffix(_END)) >= MISSPELLED_LENGTH}
    automaton = build_automaton(terms, misspelled)
    if terms:
        data, offsets = W.text_buffer(texts)
        words = W.split_words(W.lower_latin(data), offsets, W.PUNCTUATION)
        term = automaton.term[automaton.states(words)]
        # a term whose misspellings are ordinary words elsewhere is matched exactly
        ordinary = _ordinary(term, words.row, toxic)
        misspelled -= {t for i, t in enumerate(terms) if i in ordinary}
        automaton = build_automaton(terms, misspelled)
    total, _, _, counts = evidence(texts, automaton)
    prior = np.array([-5.0, 0, 0])
    return ToxicityModel(terms, automaton, fit_logistic(_features(total, counts), toxic, penalty=0.02) if terms else prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text: ``doc_id``, ``score`` from 0 to 1, ``n_terms`` matched and ``n_quoted`` among them.

    Null and empty texts hold no evidence and get the model's lowest score.
    """
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.row_slices(batch, "text"):
                values, found, quoted = model.score(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(values), pa.array(found), pa.array(quoted)], names=["doc_id", "score", "n_terms", "n_quoted"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double, n_terms long, n_quoted long")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` whose text scores below TOXIC_SCORE, with all their columns."""
    ship_package(docs.sparkSession)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.row_slices(batch, "text"):
                yield part.filter(pa.array(model.score(part.column("text"))[0] < TOXIC_SCORE))

    return docs.mapInArrow(clean, docs.schema)


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts and labels for learning: a repeatable choice among two thirds of the labelled documents.

    The rest, where the id's CRC-32 leaves remainder 1 by 3, is held out. The
    ids are chosen before any text is read.
    """
    chosen = (
        labels.where("toxic is not null and crc32(cast(doc_id as string)) % 3 <> 1")
        .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_TEXTS)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def toxic_documents(spark, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the table of labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train_toxicity(labelled_sample(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    held_out = F.coalesce(F.expr("crc32(cast(doc_id as string)) % 3 = 1"), F.lit(False))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "n_terms", "n_quoted",
    )
