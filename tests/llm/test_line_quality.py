"""Quality counts against plain Python, and the line rules on made-up pages."""

from __future__ import annotations

import random
import re
from collections import Counter

from pluvia.llm import line_quality

DOCS = "doc_id long, text string, words string, lines string"
PROSE = "The river runs past a quiet town where people meet in the market. Every morning the boats bring fish and news from the coast."


def _counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(runs)
    repeated = {j for i, run in enumerate(runs) if times[run] > 1 for j in range(i, i + 8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_counts_match_plain_python(spark):
    rng = random.Random(8)
    random_text = lambda n, size: "".join(rng.choice("a b c\n\t# é\r").replace(" ", rng.choice(" \n ")) for _ in range(n * size))
    texts = [None, "", " \n\t", "a " * 8, "a " * 9, PROSE, f"{PROSE}\n{PROSE}", f"{PROSE}\n" * 900, "日本 語\x0b\x0c<b> $5 & 10% | #*", *(random_text(n, 3) for n in range(5, 90, 5))]
    docs = spark.createDataFrame([(i if i else None, t, "clash", "clash") for i, t in enumerate(texts)], DOCS).repartition(3)
    got = {r.doc_id: tuple(r)[1:7] for r in line_quality.judge_documents(docs).collect()}
    assert got == {i if i else None: _counts(t) for i, t in enumerate(texts)}


def test_failing_lines_go_and_documents_that_lose_too_much(spark):
    """Made-up pages: prose, prose under a menu, a menu, shouting, and a page of notices."""
    menu = "Home | News | Weather | Sport | Contact | About"
    other = "Later the fog lifts, and the lamps along the harbour go out one by one; the old men fold their nets and walk home to eat."
    texts = [PROSE, f"{menu}\n{PROSE}\n{other}\nRead more\nWe use cookies to improve this site. Accept cookies to go on.", "\n".join([menu] + [f"{x} | City {x} | Map {x} | List {x} | Offers {x}" for x in range(9)]), PROSE.replace(" ", "!! ").upper(), PROSE.replace(" ", "*** ")]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in line_quality.judge_documents(docs).collect()}
    assert [got[i].kept for i in range(5)] == [True, True, False, False, False]
    assert not any(got[i].base_failed for i in range(5))
    assert {r.doc_id: r.text for r in line_quality.clean_documents(docs).collect()} == {0: PROSE, 1: f"{PROSE}\n{other}"}


def test_empty_table(spark):
    assert line_quality.judge_documents(spark.createDataFrame([], DOCS)).count() == 0
