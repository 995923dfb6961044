"""Quality rules that look at lines first, with DataFrame functions only.

Every line of a text is judged by itself. A line fails by its punctuation (too
many stray marks, or a few words that no sentence mark ends), as navigation
(separators between a few words each), or as boilerplate (a notice that sites
put on every page). Failing lines are removed, and a document that loses too
much of its text with them is rejected. Counts over the whole text reject very
short documents and those that mostly repeat themselves before that.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]++"
SYMBOLS = "#*$%&|<>"
REPEATED_WORDS = 8

#: A document needs so many words, and at most such a share of them in repeated runs.
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: A document may lose such a share of its characters with its failing lines.
MOST_REMOVED = 0.4

#: More than one stray mark for every so many characters fails a line.
CHARS_PER_MARK = 30
#: A shorter line must end as a sentence does.
SENTENCE_CHARS = 24
#: A separator for every so many characters makes a line a menu.
CHARS_PER_SEPARATOR = 36

#: Marks that prose hardly has: symbols, brackets of markup, doubled exclamation and question marks.
STRAY_MARK = r"[#*$%&<>=\\^~{}_@]++|[!?]{2,}+"
SEPARATOR = r"[|»›•·]++"
#: Sentence marks of several scripts, and what may follow them.
SENTENCE_END = r"[.!?:;…。！？؟।][\"'»“”’)\]]*+[\x20\x09-\x0D]*+$"
#: Notices that sites repeat on their pages, in lower case.
BOILERPLATE = [
    "accept cookies", "we use cookies", "this site uses cookies", "cookie policy", "privacy policy", "terms of service", "terms of use",
    "all rights reserved", "enable javascript", "subscribe to our newsletter", "sign up for our newsletter", "click here to", "log in to comment",
    "share on facebook", "follow us on", "skip to content", "back to top", "lorem ipsum",
]


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def _lines(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def repeated_words(words: Column, length: int = REPEATED_WORDS) -> Column:
    """Words within runs of ``length`` words that occur twice or more in the same text, the first place included."""

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda at, i: F.least(F.lit(length), F.coalesce(F.get(places, i + 1) - at, F.lit(length))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeats(runs: Column) -> Column:
        same = lambda run, other: F.coalesce(run["key"] == other["key"], F.lit(False))
        found = F.filter(runs, lambda run, i: same(run, F.get(runs, i + 1)) | ((i > 0) & same(run, F.get(runs, F.greatest(i - 1, F.lit(0))))))
        return _bound(F.sort_array(F.transform(found, lambda run: run["at"])), covered)

    def count(keys: Column) -> Column:
        runs = F.sort_array(F.transform(keys, lambda key, at: F.struct(key.alias("key"), at.alias("at"))))
        return F.when(F.size(F.array_distinct(keys)) < F.size(keys), _bound(runs, repeats)).otherwise(0)

    def keys(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - length)
        return F.transform(starts, lambda at: F.xxhash64(*(F.get(hashes, at + step) for step in range(length))))

    hashed = _bound(F.transform(words, lambda word: F.xxhash64(word)), lambda hashes: F.when(F.size(hashes) > length, _bound(keys(hashes), count)).otherwise(0))
    return hashed.cast("long")


def line_fails(line: Column) -> Column:
    """Whether a line breaks the punctuation, navigation or boilerplate rule."""

    size = F.length(line)
    dense = lambda pattern, chars: F.regexp_count(line, F.lit(pattern)) * chars > size
    unended = (size < SENTENCE_CHARS) & ~line.rlike(SENTENCE_END)
    # prose has hardly any of these marks, so one look at both kinds settles most lines
    marked = dense(f"{STRAY_MARK}|{SEPARATOR}", CHARS_PER_SEPARATOR) & (dense(STRAY_MARK, CHARS_PER_MARK) | dense(SEPARATOR, CHARS_PER_SEPARATOR))
    notice = _bound(F.lower(line), lambda lower: reduce(or_, (lower.contains(phrase) for phrase in BOILERPLATE)))
    return unended | marked | notice


def judge_documents(docs: DataFrame) -> DataFrame:
    """Counts, cleaned text and verdict of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``; ``n_words``, runs without ASCII white space;
    ``word_chars``, their characters; ``n_symbols`` of SYMBOLS; ``n_dup_lines``,
    lines equal to an earlier one; ``n_repeat_words``, see ``repeated_words``;
    ``base_failed`` for too few words or too many repeated; ``clean_text``, the
    lines that hold a word and pass their rules; and ``kept``. A null or empty
    text has no words and fails. Repeated and null ids are rows like others,
    and other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lines = texts.select("doc_id", "text", split_words(F.col("text")).alias("words"), _lines(F.col("text")).alias("lines"))
    counted = lines.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]++", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), repeated_words(F.col("words")).alias("n_repeat_words"),
        F.filter("lines", lambda line: ~line_fails(line)).alias("passed"), F.length(F.array_join("lines", "")).alias("line_chars"),
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    enough = F.length(F.array_join("passed", "")) >= (1 - MOST_REMOVED) * F.col("line_chars")
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & enough).alias("kept"), F.array_join("passed", "\n").alias("clean_text"),
    )


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their failing lines removed: ``doc_id`` and ``text``."""
    return judge_documents(docs).where("kept").select("doc_id", F.col("clean_text").alias("text"))


def document_quality(spark, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge_documents(spark.read.parquet(f"{folder}/documents.parquet")).drop("clean_text")
