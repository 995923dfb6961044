"""License notices in texts, found with DataFrame functions only.

Two searches complement each other:

* Phrases: places where the words of a known phrase stand consecutively.
* Notices: an exact set-similarity join of word windows with license templates,
  wherever lines break. A template matches where a window somewhat longer than
  itself holds at least CONTAINMENT of its distinct words. Words are ordered from
  rare to frequent over all texts. A match must share one of the template's
  first, rarest words (prefix filter), so only the blocks of text around these
  are looked at; and from that word on, block and template must share enough
  words (length and positional filters). Only blocks that pass are compared
  window by window, and none that match can fail to pass.
"""

from __future__ import annotations

import re
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvia.llm.storage import stored

CONTAINMENT = 0.8

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

TEMPLATES = {
    "gpl": [
        "This work is licensed under the GNU General Public License version",
        "This program is free software you can redistribute it and or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ],
    "lgpl": ["This library is free software you can redistribute it and or modify it under the terms of the GNU Lesser General Public License"],
    "apache": ["Licensed under the Apache License Version 2 0", "You may not use this file except in compliance with the License"],
    "mit": ["Released under the MIT License", "Permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"],
    "bsd": ["Redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"],
    "cc-by": ["This work is licensed under a Creative Commons Attribution International License"],
    "cc-by-nc": ["Licensed under CC BY NC 4 0"],
    "mozilla": ["This Source Code Form is subject to the terms of the Mozilla Public License"],
    "public-domain": ["This work has been released into the public domain"],
    "all-rights-reserved": ["All rights reserved"],
}

_OTHER = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
GAP = f"[{_OTHER}]++"


def _words(text: Column) -> Column:
    """Runs of characters that aren't gaps; splitting takes a fraction of the time of matching them."""
    return F.array_remove(F.split(text, GAP), "")


def _template_words(text: str) -> set[str]:
    return set(re.findall("[a-z0-9]+", text.lower()))


def _window_length(text: str) -> int:
    """Words in which a notice must lie: those of its template and a quarter more, at least two."""
    n = len(re.findall("[a-z0-9]+", text.lower()))
    return n + max(2, n // 4)


def _phrase_places(phrase: str) -> Column:
    """Numbers of the words in ``_words`` at which a phrase begins."""
    parts = phrase.split()
    last = F.size("_words") - len(parts)

    def begins(at: Column) -> Column:
        here = F.get("_words", at) == parts[0]
        for step, part in enumerate(parts[1:], 1):
            here &= F.get("_words", at + step) == part
        return here

    # a phrase's longest word tells cheaply where there is none
    hopeful = (last >= 0) & F.array_contains("_words", max(parts, key=len))
    return F.when(hopeful, F.filter(F.sequence(F.lit(0), last), begins)).otherwise(F.array().cast("array<int>"))


def _match_notices(docs: DataFrame, known: DataFrame, templates: dict[str, list[str]], containment: float) -> DataFrame:
    """``doc_id``, ``label`` and ``share`` for every block and template that match.

    ``known`` holds the template words of every document. The driver handles as
    many word counts as the templates have words.
    """
    sets = [(label, _template_words(text), _window_length(text)) for label, texts in templates.items() for text in texts]
    counts = {row["word"]: row["count"] for row in known.select(F.explode("known").alias("word")).groupBy("word").count().collect()}
    vocabulary = sorted(set().union(*(words for _, words, _ in sets)), key=lambda word: (counts.get(word, 0), word))
    prefixes = []
    for label, words, length in sets:
        ordered, needed = sorted(words, key=vocabulary.index), ceil(len(words) * containment - 1e-9)
        prefixes += [(word, label, ordered, ordered[place:], needed, length) for place, word in enumerate(ordered[: len(ordered) - needed + 1])]
    index = docs.sparkSession.createDataFrame(prefixes, "word string, label string, template array<string>, rest array<string>, needed int, length int")
    rare, reach = sorted({word for word, *_ in prefixes}), max((length for *_, length in sets), default=1)

    # a document without any prefix word has no notice; testing the texts again spares shuffling them
    texts = docs.where("doc_id is not null").select("doc_id", _words(F.lower("text")).alias("_words"))
    texts = texts.where(F.arrays_overlap("_words", F.array(*map(F.lit, rare))))
    places = F.filter(F.sequence(F.lit(0), F.size("_words") - 1), lambda at: F.get("_words", at).isin(rare))
    around = lambda at: F.slice("_words", F.greatest(at - reach + 2, F.lit(1)), F.least(at + 1, F.lit(reach)) + reach - 1)
    blocks = texts.select("doc_id", F.explode(F.transform(places, lambda at: F.struct(F.get("_words", at).alias("word"), around(at).alias("words")))).alias("block"))
    shared = blocks.select("doc_id", "block.*").join(F.broadcast(index), "word")
    # the rarest word that a match shares is the one its block lies around, so all others follow it in the template
    possible = shared.where(F.size(F.array_intersect("rest", "words")) >= F.col("needed"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - F.col("length") + 1, F.lit(1)))
    overlap = F.array_max(F.transform(starts, lambda at: F.size(F.array_intersect("template", F.slice("words", at, F.col("length"))))))
    found = possible.select("doc_id", "label", "needed", F.size("template").alias("size"), overlap.alias("overlap"))
    return found.where("overlap >= needed").select("doc_id", "label", (F.col("overlap") / F.col("size")).alias("share"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, list[str]] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """Licenses named in each whole text, by phrases and by notices that match a template.

    Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII, in lower case. One row per row of ``docs``: ``doc_id``,
    ``n_words``; ``n_places`` of phrases, ``first_word`` and ``last_word`` where
    the first and the last begin (null without any); ``found`` and ``matched``,
    labels of phrases and templates; ``score``, 1 with a phrase, else the best
    template's share, else 0. Null and empty texts name none.
    """
    vocabulary = sorted({word for texts in templates.values() for text in texts for word in _template_words(text)})
    words = docs.select("doc_id", _words(F.lower(F.coalesce("text", F.lit("")))).alias("_words"))
    places = {f"_at{i}": _phrase_places(phrase) for i, phrase in enumerate(phrases)}
    known = F.array_intersect(F.array(*map(F.lit, vocabulary)), "_words")
    facts = words.select("doc_id", F.size("_words").cast("long").alias("n_words"), known.alias("known"), *(c.alias(name) for name, c in places.items()))
    facts = stored(facts, "license-words")

    matches = _match_notices(docs, facts, templates, containment)
    matches = matches.groupBy("doc_id").agg(F.collect_set("label").alias("matched"), F.max("share").alias("share"))
    every = F.concat(*places)
    labels = [F.when(F.size(name) > 0, F.lit(label)) for name, label in zip(places, phrases.values(), strict=True)]
    return facts.join(matches, "doc_id", "left").select(
        "doc_id", "n_words", F.size(every).cast("long").alias("n_places"), F.array_min(every).cast("long").alias("first_word"), F.array_max(every).cast("long").alias("last_word"),
        F.array_compact(F.array(*labels)).alias("found"), F.coalesce("matched", F.array().cast("array<string>")).alias("matched"),
        F.when(F.size(every) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark, folder: str) -> DataFrame:
    """License labels of all documents."""
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", F.col("n_places").alias("n_base"), "first_word", "last_word",
        joined(F.col("found")).alias("base_labels"), joined(F.concat("found", "matched")).alias("labels"), "score",
    )
