"""The main text of web pages by a tree-structured graphical model.

A page becomes a tree of its block elements with runs of text as leaves. Every
node is part of the article or not. Potentials of a node come from its tag, its
class and id words, or its text's length and links; a potential of every edge
says how much more often labels of parent and child meet than by chance. Both
are learned from labelled pages. Sum-product messages, upward from the leaves
and back down, then give every run of text its exact marginal, and those above
one half are kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from html import unescape
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvia.llm.example_pages import example_pages
from pluvia.llm.logistic import fit_logistic
from pluvia.session import ship_package

#: A comment's begin, a tag (whole if no quoted value hides a ``>``), or another mark up to its ``>``.
_TAG = re.compile(r"""<(?:(!--)|(/?)([a-zA-Z][a-zA-Z0-9:-]*+)(?:((?:[^"'>]++|"[^">]*+"|'[^'>]*+')*+)>)?|[!?/])""")
_QUOTE_OR_END = re.compile("[\"'>]")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_MARK = re.compile(r'data-main="(\d)"')
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements without text of their own, skipped to their end tag.
SILENT = {"script", "style", "title", "noscript", "template", "textarea", "select", "svg", "iframe", "object"}
#: Elements within a line; a line break alone still parts words.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr input button".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag ends an open element of these kinds, if no element named second lies between.
CLOSES = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
CLOSES = {tag: (set(ends.split()), set(within.split())) for tag, (ends, within) in CLOSES.items()}


@dataclass
class Page:
    """Nodes in page order: parent, kind (tag and attributes, or a text's class), and text of leaves."""

    parents: list[int]
    kinds: list[str]
    texts: dict[int, str]


def _text_kind(text: str, linked: int) -> str:
    size = len(text)
    return f"text {min(size.bit_length() // 2, 5)} {0 if not linked else 1 if 2 * linked < size else 2}"


class _Tags:
    """Finds where tags end, in time proportional to the page however it is broken."""

    def __init__(self, html: str) -> None:
        self.html = html
        #: No tag ends behind this place.
        self.last = html.rfind(">") + 1
        #: Quotes from which a tag never ends; what leads to one of them needn't be read again.
        self._endless: set[int] = set()

    def end(self, at: int) -> int:
        """The first ``>`` outside quotes, or the very first one if quotes hide all of them."""
        html, start, met = self.html, at, []
        while mark := _QUOTE_OR_END.search(html, at, self.last):
            quote = mark.start()
            if html[quote] == ">":
                return quote
            if quote in self._endless:
                break
            met.append(quote)
            at = html.find(html[quote], quote + 1, self.last) + 1
            if not at:
                break
        self._endless.update(met)
        return html.index(">", start)


def parse_page(html: str) -> Page:
    """The tree of block elements and runs of text; tolerates missing and stray end tags."""
    parents, kinds, texts = [-1], ["root"], {}
    stack = [("", 0)]
    opened: Counter[str] = Counter()
    run: list[str] = []
    links = linked = at = 0
    find, end, tags = _TAG.search, len(html), _Tags(html)

    def close(depth: int) -> None:
        opened.subtract(name for name, _ in stack[depth:])
        del stack[depth:]

    def close_run() -> None:
        nonlocal linked
        text = " ".join("".join(run).split())
        run.clear()
        if text:
            texts[len(parents)] = text
            parents.append(stack[-1][1])
            kinds.append(_text_kind(text, linked))
        linked = 0

    while at < end:
        tag = find(html, at, tags.last)
        piece = html[at : tag.start()] if tag else html[at:].partition("<!--")[0]
        if piece:
            piece = unescape(piece) if "&" in piece else piece
            run.append(piece)
            linked += len(piece) if links else 0
        if not tag:
            break
        if tag[1]:
            at = html.find("-->", tag.end()) + 3
            if at < 3:
                break
            continue
        if not tag[3]:
            at = html.index(">", tag.end()) + 1
            continue
        name, closing, attributes, at = tag[3].lower(), tag[2], tag[4], tag.end()
        if attributes is None:
            at = tags.end(at) + 1
            attributes = html[tag.end() : at - 1]
        if name in INLINE:
            if name == "a":
                links = 0 if closing else 1
            continue
        if name == "br":
            run.append(" ")
            continue
        close_run()
        if closing:
            if opened[name]:
                close(next(depth for depth in range(len(stack) - 1, 0, -1) if stack[depth][0] == name))
            continue
        if name in SILENT:
            stop = re.compile(f"</{name}", re.IGNORECASE).search(html, at)
            at = stop.start() if stop else end
            continue
        if stack[-1][0] == "p":
            close(len(stack) - 1)
        if name in CLOSES:
            ends, within = CLOSES[name]
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] in within:
                    break
                if stack[depth][0] in ends:
                    close(depth)
                    break
        if name not in VOID:
            opened[name] += 1
            stack.append((name, len(parents)))
            parents.append(stack[-2][1])
            kinds.append(f"{name} {attributes}" if attributes else name)
    close_run()
    return Page(parents, kinds, texts)


def features(kind: str) -> list[str]:
    """A text's class, or an element's tag and the words of its class, id and role."""
    name, _, attributes = kind.partition(" ")
    if name == "text":
        return [kind]
    found = {word.lower() for names in _NAMES.findall(attributes) for word in _WORD.findall(names)}
    return [f"<{name}>", *sorted(found)]


@dataclass
class ArticleModel:
    """Log odds of features, and edge potentials by the labels of parent and child (00, 01, 10, 11)."""

    weights: dict[str, float]
    bias: float
    edges: tuple[float, float, float, float]

    def __post_init__(self) -> None:
        self._odds: dict[str, float] = {}

    def odds(self, kind: str) -> float:
        found = self._odds.get(kind)
        if found is None:
            if len(self._odds) > 100_000:
                self._odds.clear()
            found = self._odds[kind] = exp(max(-20.0, min(20.0, self.bias + sum(self.weights.get(x, 0.0) for x in features(kind)))))
        return found

    def marginals(self, page: Page) -> list[float]:
        """Probability of each node to be part of the article."""
        (e00, e01, e10, e11), parents = self.edges, page.parents
        belief = [self.odds(kind) for kind in page.kinds]
        told = [1.0] * len(parents)
        for node in range(len(parents) - 1, 0, -1):
            own = belief[node]
            told[node] = message = (e10 + e11 * own) / (e00 + e01 * own)
            parent = parents[node]
            belief[parent] = min(1e30, max(1e-30, belief[parent] * message))
        for node in range(1, len(parents)):
            above = belief[parents[node]] / told[node]
            belief[node] = min(1e30, max(1e-30, belief[node] * (e01 + e11 * above) / (e00 + e10 * above)))
        return [x / (1 + x) for x in belief]

    def text(self, html: str | None) -> str:
        page = parse_page(html or "")
        marginals = self.marginals(page) if page.texts else []
        return " ".join(text for node, text in page.texts.items() if marginals[node] >= 0.5)


def train_article_model(pages: list[str]) -> ArticleModel:
    """Learn from pages whose elements are marked with ``data-main``.

    Potentials are learned piece by piece: those of nodes by logistic
    regression, those of edges from the counts of label pairs.
    """
    rows, labels, pairs = [], [], np.ones((2, 2))
    for html in pages:
        page = parse_page(html)
        label = [0] * len(page.parents)
        for node in range(1, len(label)):
            mark = _MARK.search(page.kinds[node])
            label[node] = int(mark[1]) if mark else label[page.parents[node]]
            pairs[label[page.parents[node]], label[node]] += 1
        rows += [features(kind) for kind in page.kinds]
        labels += label
    place = {name: i + 1 for i, name in enumerate(sorted({x for row in rows for x in row}))}
    x = np.zeros((len(rows), len(place) + 1))
    x[:, 0] = 1
    for i, row in enumerate(rows):
        x[i, [place[name] for name in row]] = 1
    learned = fit_logistic(x, np.array(labels), penalty=0.1)
    share = pairs / pairs.sum()
    edges = share / np.outer(share.sum(axis=1), share.sum(axis=0))
    return ArticleModel(dict(zip(place, learned[1:].tolist(), strict=True)), float(learned[0]), tuple(edges.ravel().tolist()))


@cache
def default_model() -> ArticleModel:
    """The model learned from the example pages."""
    return train_article_model(example_pages())


def extract_articles(pages: DataFrame, model: ArticleModel | None = None) -> DataFrame:
    """Replace ``html`` by the article's ``text``; other columns stay.

    Character references are decoded, white space within a block becomes one
    space and blocks are joined by one. Null and empty pages give an empty text.
    """
    ship_package(pages.sparkSession)
    model = model or default_model()
    kept = [c for c in pages.columns if c not in ("html", "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((model.text(html.as_py()) for html in batch.column("html")), pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), texts], names=[*kept, "text"])

    schema = pages.select(*kept).schema.add("text", "string")
    return pages.select(*kept, "html").mapInArrow(extract, schema)


def page_articles(spark, folder: str) -> DataFrame:
    """The article of every web page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_articles(pages).withColumn("n_chars", F.length("text").cast("long"))
