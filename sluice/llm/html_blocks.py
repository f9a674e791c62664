"""Main text of web pages: flat text blocks classified by a decision tree.

A page is cut into blocks at block-level tags. What stands in menus, notices,
adverts, comments and other furniture is left out by its section. Any other block is
described by its words and link density, those of its neighbours, and whether an
article holds it; a small tree learned from ``LABELLED_BLOCKS`` tells text from the
links and labels around it. Time grows in proportion to the page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.batches import raw_texts, sliced

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|button|iframe|title)\b[^<>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:\"[^\"]*\"|'[^']*'|[^<>\"'])*+)>|<[!?/][^<>]*+>",  # a tag that never closes is text
    re.S | re.I,
)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr br".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SECTIONS = frozenset("article aside body div dl figure footer form header main nav ol section table ul".split())
FURNITURE_TAGS = frozenset("aside footer nav".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# A whole name made of these words is furniture; any other word in it, as in "has-sidebar", says something about the page.
_FURNITURE = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|nav\w*|menu|breadcrumbs?|sidebar|widgets?|footer|header"
    r"|masthead|comments?|disqus|replies|respond|share|sharing|social|related|recommend\w*|newsletter|subscribe|signup|login|search|pagination|complementary|contentinfo)"
)
_PLACE = r"(?:site|page|main|global|top|bottom|left|right|primary|secondary|post|posts|entry|articles?|stories|box|bar|block|area|slot|unit|container|wrapper|section|list|items?|links?|icons?|buttons?|form|text|\d+)"
FURNITURE_NAMES = re.compile(rf"(?<!\S)(?!(?:page|post|entry|article)[_-]+header)(?:{_PLACE}[_-]+)*{_FURNITURE}(?:[_-]+(?:{_FURNITURE}|{_PLACE}))*(?!\S)", re.I)

# Blocks labelled by hand. Words and link density (percent) of the block, the
# one before and the one after; whether an article holds it; whether it
# belongs to the main text.
LABELLED_BLOCKS = """
1 100 1 100 1 100 neither 0  | 2 100 1 100 9 0 neither 0    | 4 100 3 100 2 100 neither 0  | 6 90 4 100 30 0 neither 0    | 8 0 9 0 60 0 article 1
1 0 40 0 50 0 article 1      | 3 0 90 0 0 0 article 1       | 45 0 8 0 70 0 article 1      | 120 2 45 0 33 0 article 1    | 300 0 9 0 12 0 article 1
20 40 60 0 50 0 article 1    | 6 100 80 0 70 0 article 1    | 12 0 300 0 12 0 article 1    | 2 0 2 0 2 0 article 1        | 70 0 7 0 90 0 neither 1
35 4 60 0 80 0 neither 1     | 110 8 30 0 3 0 neither 1     | 28 0 9 0 60 10 neither 1     | 55 0 55 0 4 100 neither 1    | 3 0 0 0 40 0 neither 1
5 0 4 100 55 0 neither 1     | 6 0 70 0 80 0 neither 1      | 8 0 45 0 60 0 neither 1      | 14 0 60 0 50 0 neither 1     | 18 0 6 0 70 0 neither 1
22 0 90 0 12 0 neither 1     | 12 0 22 0 18 0 neither 1     | 10 0 12 0 9 0 neither 1      | 7 0 10 0 8 0 neither 1       | 4 0 30 0 11 0 neither 1
9 0 8 0 0 0 neither 1        | 15 0 50 0 3 100 neither 1    | 16 10 40 0 35 5 neither 1    | 12 0 14 0 2 100 neither 1    | 2 100 3 100 2 100 neither 0
3 100 2 100 1 100 neither 0  | 1 100 60 0 2 100 neither 0   | 4 100 2 100 40 0 neither 0   | 8 100 9 100 7 100 neither 0  | 3 0 2 100 4 100 neither 0
2 0 40 0 3 100 neither 0     | 6 0 3 100 0 0 neither 0      | 30 95 28 90 33 95 neither 0  | 45 80 5 100 40 85 neither 0  | 2 100 3 100 2 100 article 0
1 100 2 100 1 100 article 0  | 3 100 1 100 4 100 article 0  | 5 100 6 100 4 100 article 0  | 9 100 8 100 11 100 article 0 | 3 0 3 100 29 0 neither 1
4 0 2 100 30 0 neither 1     | 9 0 2 100 25 0 neither 1     | 28 0 2 100 6 0 neither 1     | 40 0 1 100 35 0 neither 1    | 2 100 1 100 50 0 neither 0
9 100 3 100 35 0 neither 0   | 60 3 4 100 8 0 neither 1     | 5 0 60 100 40 0 article 1    | 8 0 5 100 30 0 article 1     | 6 0 40 0 0 0 article 1
3 0 12 0 0 0 article 1       | 4 0 30 0 2 0 article 1       | 5 0 20 0 3 100 article 1     | 1 0 30 0 0 0 article 1       | 4 0 29 0 3 0 neither 1
3 0 4 0 29 0 neither 1       | 6 0 25 0 0 0 neither 1       | 5 0 33 0 5 0 neither 1       | 2 0 6 0 3 0 article 1        | 2 0 0 0 1 0 article 1
7 0 2 100 4 100 article 1    | 4 0 9 100 3 0 article 1      | 8 0 3 0 2 0 article 1        | 1 0 0 0 0 0 article 1        | 4 100 40 0 3 100 article 0
3 100 4 100 0 0 article 0    | 7 100 9 100 60 0 article 0   | 5 0 40 0 60 0 article 1      | 30 10 5 0 4 100 article 1    | 7 0 3 100 4 100 neither 0
5 0 60 0 2 100 neither 0     | 9 60 20 0 1 100 neither 0    | 4 0 1 100 5 0 neither 0      | 11 70 6 100 6 100 neither 0  | 80 0 2 0 0 0 neither 1
90 0 3 0 3 0 article 1       | 60 0 0 0 0 0 neither 1       | 120 0 1 0 2 100 neither 1    | 75 5 2 0 1 0 article 1       | 45 0 2 0 4 0 neither 1
150 2 3 100 2 0 neither 1    | 33 0 2 0 2 0 article 1       | 24 0 1 0 0 0 neither 1       | 19 0 3 0 2 100 article 1     | 26 0 2 0 1 100 neither 1
88 0 3 0 4 100 article 1     | 5 0 50 0 3 100 article 1     | 7 0 9 0 2 100 article 1      | 13 0 40 0 3 100 neither 1    | 8 0 7 0 3 100 neither 1
"""
SECTION_CODES = {"furniture": 0, "neither": 1, "article": 2}
LEAST_ROWS = 3  # labelled blocks on each side of a split


@dataclass(frozen=True)
class Node:
    """A split: rows with ``feature`` at most ``limit`` go to ``low``; a leaf has only ``label``."""

    label: int
    feature: int = -1
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None

    def predict(self, row: tuple) -> int:
        node = self
        while node.low is not None and node.high is not None:
            node = node.low if row[node.feature] <= node.limit else node.high
        return node.label


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 5) -> Node:
    """Decision tree by Gini impurity; of equally good splits the first feature's lowest one."""
    label = int(labels.mean() >= 0.5)
    if depth == 0 or labels.min() == labels.max():
        return Node(label)

    def impurity(part: np.ndarray) -> float:
        return len(part) * part.mean() * (1 - part.mean())

    splits = []
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[:-1] + values[1:]) / 2:
            low = rows[:, feature] <= limit
            if min(low.sum(), (~low).sum()) < LEAST_ROWS:
                continue
            splits.append((round(impurity(labels[low]) + impurity(labels[~low]), 9), feature, float(limit)))
    if not splits:
        return Node(label)
    _, feature, limit = min(splits)
    low = rows[:, feature] <= limit
    return Node(label, feature, limit, grow(rows[low], labels[low], depth - 1), grow(rows[~low], labels[~low], depth - 1))


@lru_cache(maxsize=1)
def trained_tree() -> Node:
    table = [x.split() for line in LABELLED_BLOCKS.strip().splitlines() for x in line.split("|")]
    rows = np.array([[*map(float, x[:6]), SECTION_CODES[x[6]]] for x in table])
    return grow(rows, np.array([int(x[7]) for x in table]))


def blocks(html: str) -> list[tuple[str, int, float, int]]:
    """Text, words, link density in percent and section code of each block that has text.

    A link around a heading leads to the text itself, so it doesn't count as one. A form
    is furniture unless it holds most of the page's text, as some sites wrap whole pages.
    """
    found: list[tuple[str, int, float, int]] = []
    parts: list[str] = []
    linked: list[str] = []
    open_: list[tuple[str, int, int]] = []  # tag, section code, number of the outermost form around it (0: none)
    opened: Counter[str] = Counter()
    forms: list[int] = []  # of each block
    n_forms = 0
    in_link = heading = False

    def close() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            links = 0 if heading else min(len(unescape(" ".join(linked)).split()), words)
            _, section, form = open_[-1] if open_ else OUTSIDE
            found.append((text, words, 100 * links / words, section))
            forms.append(form)
        parts.clear()
        linked.clear()

    at = 0
    for token in TOKEN.finditer(html):
        if token.start() > at:
            parts.append(html[at : token.start()])
            if in_link:
                linked.append(parts[-1])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "a":
            in_link = not token[2]
        elif tag == "br":
            parts.append(" ")
        if not tag or tag in INLINE:
            continue
        close()
        heading = tag in HEADINGS and not token[2]
        if tag in SECTIONS:
            if not token[2]:
                _, around, form = open_[-1] if open_ else OUTSIDE
                if tag == "form":
                    n_forms += 1
                    form = form or n_forms
                open_.append((tag, _section(tag, token[4], around), form))
                opened[tag] += 1
            elif opened[tag]:
                last = ""
                while last != tag:
                    last = open_.pop()[0]
                    opened[last] -= 1
    parts.append(html[at:])
    close()
    words = Counter[int]()
    for (_, n, _, section), form in zip(found, forms):
        words[form] += n * (section != SECTION_CODES["furniture"])
    return [
        (text, n, links, SECTION_CODES["furniture"] if form and 2 * words[form] <= words.total() else section)
        for (text, n, links, section), form in zip(found, forms)
    ]


OUTSIDE = ("", SECTION_CODES["neither"], 0)


def _section(tag: str, attributes: str, around: int) -> int:
    # Classes of these tags tell what else is on the page.
    names = " ".join("".join(x) for x in NAMES.findall(attributes)) if attributes and tag not in ("body", "main", "article") else ""
    if around == SECTION_CODES["furniture"] or tag in FURNITURE_TAGS or FURNITURE_NAMES.search(names):
        return SECTION_CODES["furniture"]
    if tag == "header" and around != SECTION_CODES["article"]:
        return SECTION_CODES["furniture"]
    return SECTION_CODES["article"] if tag in ("article", "main") else around


def main_text(html: str, tree: Node) -> str:
    """The blocks outside furniture that the tree takes for main text, one a line."""
    found = blocks(html)
    sizes = [(0, 0.0), *((words, links) for _, words, links, _ in found), (0, 0.0)]
    rows = ((*sizes[i + 1], *sizes[i], *sizes[i + 2], block[3]) for i, block in enumerate(found))
    return "\n".join(block[0] for block, row in zip(found, rows) if block[3] != SECTION_CODES["furniture"] and tree.predict(row))


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """All columns but the html, and ``text``, the page's main text; empty for null, empty or pure furniture pages."""
    rest = [c for c in pages.columns if c not in (html_col, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = trained_tree()
        for batch in sliced(batches, html_col):
            texts = [main_text(x.decode(), tree) for x in raw_texts(batch, html_col)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(texts, pa.string())], [*rest, "text"])

    schema = pages.select(*rest, F.lit("").alias("text")).schema
    return pages.select(*rest, html_col).mapInArrow(run, schema)
