"""Vector operators against brute force; article texts on pages of known layout."""

from __future__ import annotations

import time

import numpy as np

from pluvia.llm import article_text, lattice_links, top_products


def _vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    x = np.concatenate([base, base[:25] + 0.05 * rng.normal(size=(25, 16)), base[:5], np.zeros((1, 16))]).astype(np.float32)
    rows = [(i, i % 2 if i < 40 else i % 40 % 2, v.tolist()) for i, v in enumerate(x)]
    odd = [(100, 0, None), (101, 0, []), (102, 0, [None] + [1.0] * 15), (103, 1, [float("nan")] * 16), (104, None, x[0].tolist()), (105, 0, [1.0, 2.0])]
    return spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<float>"), x, [r[1] for r in rows]


def test_links_match_brute_force(spark):
    df, x, label = _vectors(spark)
    unit = x.astype(float) / np.maximum(np.linalg.norm(x.astype(float), axis=1, keepdims=True), 1e-300)
    close = (unit @ unit.T >= 0.98) & np.equal.outer(label, label)
    np.fill_diagonal(close, False)
    group = np.arange(len(x))
    for _ in x:
        group = np.minimum(group, np.where(close, group, len(x)).min(axis=1))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in lattice_links.link_vectors(df).collect()}
    assert got == {i: (int(close[i].sum()), int(group[i]), bool(group[i] == i)) for i in range(len(x))} | {i: (0, i, True) for i in range(100, 106)}
    assert lattice_links.link_vectors(df.limit(0)).count() == 0


def test_top_products_match_brute_force(spark):
    df, x, _ = _vectors(spark)
    whole = np.floor(1024 * x.astype(float)).astype(int)
    whole, ids = np.concatenate([whole, whole[:1]]), np.array([*range(len(x)), 104])
    want = []
    for q in range(0, 66, 11):
        score = whole @ whole[q]
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != q][:10]
        want += [(q, place, int(ids[i]), int(score[i])) for place, i in enumerate(order, 1)]
    got = top_products.top_products(df.where("vec_id % 11 = 0 and vec_id < 66"), df, 10)
    assert sorted(map(tuple, got.collect())) == want


def test_articles_of_known_layouts(spark):
    """Made-up pages."""
    around = '<nav><a href="/">Home</a></nav><div class="sidebar"><p>Read more of our stories here</p></div>'
    main = "<article><h1>A &amp; B</h1><p>First <b>par</b>agraph\n of the story.<p>Second<br>one.</article>"
    pages = [
        f"<html><head><title>t</title><script>if (a<b) '</p>'</script></head><body>{around}{main}<section class='comments'><p>I do not agree with any of this at all</p></section><footer>&copy; us",
        None, "", "<<<", f"<body><div class=cookie-notice>We use cookies</div>{main}<form><p>Subscribe to our letter</p></form>",
    ]
    df = spark.createDataFrame([(i, p, "clash") for i, p in enumerate(pages)], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in article_text.extract_articles(df).collect()}
    want = "A & B First paragraph of the story. Second one."
    assert (got[0], got[1], got[2], got[4]) == (want, "", "", want)


def test_broken_pages_take_time_in_proportion_to_their_length():
    """Made-up pages that never end what they begin."""
    for part in ("<a ", '<p x="', "<a \">\"", "<div>", "<!--", "<li><div>", "</x>"):
        page = part * (1_000_000 // len(part))
        began = time.process_time()
        article_text.parse_page(page)
        article_text.parse_page(f"{page}>")
        assert time.process_time() - began < 10
    page = article_text.parse_page('<p class="a>b">one</p><p x=">two</p><!-- no end <p>three')
    assert list(page.texts.values()) == ["one", "two"]
