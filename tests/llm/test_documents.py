"""Operators on documents against brute force, exact round trips and held-out labels."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pluvia.llm import languages, licenses, mixing, near_copies, packing, repeated_passages, toxicity

SPACE = r"[^\x20\x09-\x0D]+"


def _texts(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def _save(docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def test_near_copies_match_brute_force(odd_docs):
    sets = {}
    for i, text in _texts(odd_docs).items():
        words = re.findall(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies.near_copies(odd_docs).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    kept = near_copies.drop_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in sets if group[i] == i}


def test_near_copies_of_one_text_that_differ_among_themselves(spark):
    """Made-up reposts of one text, each with its own addition: only the original links them."""
    base = " ".join(f"w{k}" for k in range(200))
    rows = [(i, base if i == 300 else f"{base} " + " ".join(f"x{i}y{k}" for k in range(48))) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.component_id for r in near_copies.near_copies(docs).collect()} == {0}


def test_repeated_passages_match_brute_force(spark, odd_docs, tmp_path):
    words = {i: re.findall(SPACE, t) for i, t in _texts(odd_docs).items()}
    seen = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    left = {}
    for i, w in words.items():
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for j in range(k, k + 35)}
        left[i] = [x for j, x in enumerate(w) if j not in gone]
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages.repeated_passages(spark, _save(odd_docs, tmp_path)).collect()}
    assert got == {i: (len(w), len(w) - len(left[i]), hashlib.sha256(" ".join(left[i]).encode()).hexdigest()) for i, w in words.items()}
    cut = _texts(repeated_passages.remove_repeated_passages(odd_docs))
    assert {i: re.findall(SPACE, t) for i, t in cut.items()} == left


def test_edges_of_a_common_passage_spread_over_buckets(spark, monkeypatch):
    """Made-up documents that share 30 words, each among words of its own, and two that are equal."""
    monkeypatch.setattr(repeated_passages, "BUCKET_ROWS", 50)
    own = lambda i, x: " ".join(f"{x}{i}y{k}" for k in range(40))
    shared = " ".join(f"w{k}" for k in range(30))
    docs = spark.createDataFrame([(i, f"{own(i % 299, 'a')} {shared} {own(i % 299, 'b')}") for i in range(300)], "doc_id long, text string").repartition(4)
    assert repeated_passages._packed(docs).groupBy("minimiser").count().agg(F.max("count")).first()[0] <= 50
    assert {r.doc_id: sorted(r.spans)[0].start for r in repeated_passages.repeated_spans(docs).collect()} == {0: 0, 299: 0}


def test_a_window_in_very_many_slices_is_counted_piece_by_piece(monkeypatch):
    """Made-up buckets: one holds a window a thousand times and another one twice, far apart."""
    monkeypatch.setattr(repeated_passages, "BUCKET_ROWS", 50)
    monkeypatch.setattr(repeated_passages, "BATCH_ROWS", 20)
    sizes, spans = [], repeated_passages._spans
    monkeypatch.setattr(repeated_passages, "_spans", lambda bucket: (sizes.append(bucket.num_rows), spans(bucket))[1])
    windows = [b"others", b"single", *[b"window"] * 1000, b"single", b"window"]
    n = len(windows)
    rows = pa.table({"minimiser": [3, *[5] * 1002, 8], "doc_id": range(n), "start": pa.array([0] * n, pa.int32()), "length": pa.array([1] * n, pa.int32()),
                     "known": [False] * n, "windows": windows})
    found = {i for batch in repeated_passages._count(rows.to_batches(max_chunksize=300)) for i in batch.column("doc_id").to_pylist()}
    assert found == set(range(1, 1003)) and max(sizes) <= 90


def test_packing_places_every_token_once(odd_docs):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.pack_documents(odd_docs, vocabulary).collect()
    encode = lambda text: Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    for i, text in _texts(odd_docs).items():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert b"".join(p.ids for p in own) == np.array([*encode(text), 0], "<u4").tobytes()
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset)
        size = sum(p.length for p in own)
        assert [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert size <= 1024 and size & (size - 1) == 0


def test_ids_equal_the_tokenizers_library(spark):
    """Random made-up texts, with the vocabulary's own marker among their words."""
    rng = random.Random(2)
    parts = ["a", " b", "  c", "\n", "\n\nd ", packing.MARKER, f" {packing.MARKER}", "<|end", "it's", "12,5", "€", "\t", "日本", "\u3000", "\xa0x", " é", "!?"]
    texts = ["", None, packing.MARKER, *("".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(500))]
    ids, at = packing.encode_texts(pa.array(texts, pa.string()), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        assert ids[at[i] : at[i + 1]].tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 0], text


def test_sequences_keep_proportions_and_part_copies(spark):
    """Made-up documents of two sources, each given three times."""
    rows = [(i, f"s{i % 3 == 0}", f"w{i} " * 150) for i in range(300)] * 3
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(4), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).collect()
    sequences: dict = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        sequences.setdefault(p.sequence_id, []).append(p)
    total = sum(p.length for p in pieces)
    share = sum(p.length for p in pieces if p.doc_id % 3 == 0) / total
    full = [own for own in sequences.values() if sum(p.length for p in own) == 1024]
    assert len(full) > 100
    for own in full[:-20]:  # near the end one source may have run out
        assert abs(sum(p.length for p in own if p.doc_id % 3 == 0) - 1024 * share) <= 2 * packing.LEAST_PIECE
        assert all(a.doc_id != b.doc_id or b.start == a.start + a.length for a, b in zip(own, own[1:], strict=False))


def test_source_mix_meets_capped_targets(spark, odd_docs, tmp_path):
    rows = mixing.source_mix(spark, _save(odd_docs, tmp_path)).collect()
    sizes = {i: len(re.findall(SPACE, t)) for i, t in _texts(odd_docs).items()}
    assert {r.doc_id: r.size for r in rows} == sizes
    sources = sorted({r.source for r in rows}, key=lambda x: (x is None, x))
    whole = {s: sum(r.size for r in rows if r.source == s) for s in sources}
    weight = {s: i % 3 + 1 for i, s in enumerate(sources)}
    target, free = {}, set(sources)
    while True:  # hand out the rest by weight until no source is above its limit
        rest = sum(whole.values()) - sum(target.values())
        over = [s for s in free if rest * weight[s] / sum(weight[x] for x in free) > 3 * whole[s]]
        if not over:
            break
        target |= {s: 3 * whole[s] for s in over}
        free -= set(over)
    target |= {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
    for s in sources:
        own = [r for r in rows if r.source == s]
        assert abs(own[0].target - target[s]) < 1e-6 * sum(whole.values())
        assert abs(sum(r.taken for r in own) - target[s]) <= 1
        assert all(r.taken <= 3 * r.size for r in own)
        assert sum(r.size > 0 and r.taken % r.size > 0 for r in own) <= 1, "one document at most is cut"
    clashing = odd_docs.withColumns({"_size": F.col("doc_id"), "target": F.lit("clash")})
    mixed = mixing.mix_sources(clashing)
    assert mixed.columns == clashing.columns
    assert all((r._size, r.target) == (r.doc_id, "clash") for r in mixed.collect())
    assert sum(len(re.findall(SPACE, r.text or "")) for r in mixed.collect()) == sum(r.taken for r in rows)


def test_licenses_by_phrase_and_template(spark):
    texts = ["x (Apache\nLicense) and MIT license, apache license", None, "", "apachelicense éapache license", "All rights reserved.", "CC-BY 4", "permission is hereby granted, free of charge, to any person obtaining a copy of this software and documentation files"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, label string")
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert (got[0].n_words, got[0].n_places, got[0].first_word, got[0].last_word, sorted(got[0].found)) == (8, 3, 1, 6, ["apache", "mit"])
    assert [(got[i].n_places, got[i].matched, got[i].score) for i in (1, 2, 3)] == [(0, [], 0.0)] * 3
    assert got[4].matched == ["all-rights-reserved"] and got[5].found == ["cc-by"]
    assert got[6].matched == ["mit"] and 0.8 <= got[6].score < 1


def test_license_notices_across_lines(spark):
    """A wrapped header is found; its words scattered over one long line are none."""
    bsd = "/* Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following conditions\n * are met:\n */"
    filler = " and so the story of the town goes on and on "
    docs = spark.createDataFrame([(1, filler * 9 + bsd + filler * 9), (2, f"all{filler}rights{filler}reserved"), (3, bsd)], "doc_id long, text string")
    assert {r.doc_id: (r.matched, r.score) for r in licenses.scan_licenses(docs).collect()} == {1: (["bsd"], 1.0), 2: ([], 0.0), 3: (["bsd"], 1.0)}


def _labelled(spark):
    """Made-up texts: insults stand only in those labelled toxic."""
    plain = "the river runs past a quiet town where people meet in the market every morning".split()
    rows = [(" ".join(plain[(i + k) % len(plain)] for k in range(9)) + (f" you {('dreckskerl', 'blockhead')[i % 2]} {i}" if i % 3 == 0 else f" {i}"), int(i % 3 == 0)) for i in range(120)]
    return spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, toxic int")


def test_toxicity_finds_misspellings_and_spares_quotations(spark):
    model = toxicity.train_toxicity(_labelled(spark))
    score = lambda *texts: model.score(pa.array(texts, pa.string()))[0]
    insult, misspelled, quoted, clean, empty, none = score("what a blockhead", "what a blokhead", 'he said "blockhead" to me', "a quiet town", "", None)
    assert insult >= toxicity.TOXIC_SCORE > clean and misspelled > clean and insult > quoted
    assert empty == none == clean
    docs = spark.createDataFrame([(1, "you blockhead", "a"), (2, None, "b"), (3, "a town", "c")], "doc_id long, text string, score string")
    assert [r.doc_id for r in toxicity.drop_toxic(docs, model).orderBy("doc_id").collect()] == [2, 3]
    unlearned = toxicity.train_toxicity(spark.createDataFrame([], "text string, toxic int"))
    assert unlearned.score(pa.array(["blockhead"]))[0][0] < 0.5


def test_toxicity_finds_misspelled_inflected_terms(spark):
    """Made-up insults in two forms; one text with a misspelled insult has the wrong label."""
    rows = [(f"you {('blockhead', 'blockheads')[i % 2]} {i}", 1) for i in range(400)] + [(f"you blokhead {i}", 1) for i in range(12)]
    rows += [(f"you live in a quiet town {i}", 0) for i in range(900)] + [("a blokhead in the market", 0)]
    model = toxicity.train_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert b"blockhead" in model.terms
    clean, *found = model.score(pa.array(["what a town", "what a blokhead", "what bloockheads", "what blockheeds", "what blockhaeds"]))[0]
    assert [x > clean for x in found] == [True, True, True, False]  # the last has two edits


def test_languages_on_held_out_texts(spark):
    """Made-up sentences from the commonest words of two languages."""
    words = {"en": "the of and to in is that it was for with as his on be at by this had not".split(), "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split()}
    text = lambda lang, i: " ".join(words[lang][(i * 7 + k * k) % 20] for k in range(12))
    model = languages.train_languages(spark.createDataFrame([(text(x, i), x) for x in words for i in range(40)] + [(None, "en"), ("x", None)], "text string, lang string"))
    docs = spark.createDataFrame([(1, text("en", 99)), (2, text("de", 99)), (3, None), (4, "12 !?"), (5, "")], "doc_id long, text string")
    assert [r.lang_pred for r in languages.identify_languages(docs, model).orderBy("doc_id").collect()] == ["en", "de", "und", "und", "und"]


def test_languages_of_long_texts_and_other_scripts(spark):
    """Made-up texts from common words of languages in four scripts; one language has only very long texts."""
    words = {"el": "και το να του η που με για δεν είναι", "he": "של את על לא זה הוא היא עם כי גם", "ru": "и в не на что он с как это по", "uk": "і в не на що він з як це до", "en": "the of and to in is that it was for"}
    text = lambda lang, i, n=12: " ".join(words[lang].split()[(i * 7 + k * k + k * i) % 10] for k in range(n))
    rows = [(text(x, i, 6_000 if x == "el" else 40), x) for x in words for i in range(20)]
    docs = spark.createDataFrame([(i, text(x, 77)) for i, x in enumerate(words)], "doc_id long, text string")
    found = languages.identify_languages(docs, languages.train_languages(spark.createDataFrame(rows, "text string, lang string")))
    assert [r.lang_pred for r in found.orderBy("doc_id").collect()] == list(words)


def test_empty_tables(spark, odd_docs, tmp_path):
    folder = _save(odd_docs.where(F.lit(False)), tmp_path)
    for query in (near_copies.near_copy_groups, repeated_passages.repeated_passages, mixing.source_mix, packing.packed_sequences, licenses.document_licenses, languages.document_languages):
        assert query(spark, folder).count() == 0
