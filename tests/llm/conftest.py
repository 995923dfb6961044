"""A session for the tests of this folder, and texts made up for them."""

from __future__ import annotations

import random

import pytest

from pluvia.session import build_session

DOCS = "doc_id long, text string, lang string, source string, n_chars long, spans string"


@pytest.fixture(scope="session")
def spark():
    yield build_session("local[4]", shuffle_partitions=4, app="pluvia-llm-tests")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: copies, near copies, shared passages, nulls, blanks and a long text."""
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "karo mila tesu vano réli".split() for b in "n s t lo ra mi dé".split()]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared, base = prose(60), prose(200)
    near = base.split()
    near[100] = "changed"
    texts = [base, base, " ".join(near), base.upper(), None, "", " \t\n", "one two", "one  two", prose(20_000), f"{prose(30)}\n{shared}", f"{shared} {prose(50)}", prose(34), *[prose(rng.randint(5, 300)) for _ in range(25)]]
    rows = [(i, t, None if i % 7 == 0 else "xx", None if i % 5 == 0 else f"s{i % 3}", None if t is None else len(t), "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)
