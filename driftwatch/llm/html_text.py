"""Main text of web pages: flat text blocks, judged by a decision tree on word counts and link densities.

A page is cut into blocks of text at every block-level tag. Parts that the markup itself sets apart
from the article are no candidates: menus, footers, forms, adverts, comments, and
what lies outside the article element of a page that has one. They still count as neighbours.
Every other block is described by its number of words and the share of them in links, by the
same two figures of the blocks before and after it, and by whether it is in an article
element. A small decision tree, trained on the labelled table below, says which are main
text: it drops lists of links, buttons and stray lines, and keeps headings and short paragraphs.

A null or empty page has an empty text. Broken markup is read as far as it goes. Pages are
judged one by one, so repeated rows and very long pages need nothing special.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

PAGES_AT_ONCE = 256

# Elements without a place in running text, and those that never have an end tag.
SILENT = frozenset("head script style noscript template svg math iframe object select textarea button canvas".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
FURNITURE_TAGS = frozenset("nav footer aside form dialog menu".split())
# Elements that hold the article, whatever they are called.
WHOLE = frozenset("html body main article".split())
# Names in class, id and role of site furniture. A compound name counts if all its parts do, or are neutral.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disqus footer login menu modal nav navbar navigation newsletter "
    "notice popup promo recommended related replies respond search share sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
NEUTRAL_NAMES = frozenset(
    "area article bar block bottom box button buttons container content entry form item items left links list main page "
    "panel post posts right section site slot top unit wrap wrapper".split()
)

# Labelled blocks. Words and percentage of words in links of the block before, the block itself and the block
# after; whether the block is in an article element; whether it is main text.
LABELLED = """
9 0 8 0 60 0 1 1
8 0 60 0 2 0 1 1
60 0 2 0 75 0 1 1
2 0 75 5 1 0 1 1
75 0 1 0 1 0 1 1
1 0 1 0 9 0 1 1
40 0 30 60 50 0 1 1
1 0 14 0 9 10 1 1
50 0 5 0 4 100 1 1
5 0 4 100 30 40 1 1
4 100 30 40 2 50 1 1
30 40 2 50 3 0 1 1
2 50 3 0 6 100 1 1
12 100 18 0 20 35 1 1
12 0 3 0 0 0 1 1
6 0 4 0 2 0 1 1
2 0 2 0 1 0 1 1
20 0 7 0 1 100 1 1
9 0 1 0 0 0 1 1
0 0 6 0 2 0 1 1
1 100 7 0 3 100 1 1
3 100 2 0 8 60 1 1
0 0 3 0 2 100 0 0
2 100 2 100 3 100 0 0
3 100 4 80 7 0 0 0
3 100 7 0 55 0 0 1
7 0 55 0 48 4 0 1
55 0 48 4 6 0 0 1
48 4 6 0 70 0 0 1
6 0 70 0 22 0 0 1
70 0 22 0 3 100 0 1
22 0 3 100 4 100 0 0
3 100 30 90 5 50 0 0
30 90 6 0 0 0 0 0
4 100 9 0 2 100 0 0
65 0 40 75 3 100 0 0
4 100 24 0 3 0 0 1
24 0 3 0 21 0 0 1
3 0 21 0 3 0 0 1
21 0 3 0 0 0 0 0
2 100 5 0 2 100 0 0
5 0 3 100 26 0 0 0
2 100 26 0 16 0 0 1
26 0 16 0 28 0 0 1
16 0 28 0 35 10 0 1
28 0 35 10 12 0 0 1
35 10 12 0 44 0 0 1
12 0 44 0 19 0 0 1
44 0 19 0 5 0 0 1
19 0 5 0 2 100 0 0
0 0 38 0 0 0 0 1
0 0 50 10 0 0 0 1
60 0 3 100 4 100 1 0
3 100 4 100 2 100 1 0
4 100 2 100 70 0 1 0
45 0 8 100 6 100 1 0
6 100 9 100 5 100 1 0
9 100 5 100 0 0 1 0
1 100 1 100 30 0 1 0
0 0 7 100 60 0 1 1
30 0 6 100 45 0 1 1
50 0 9 90 40 20 1 1
12 0 4 100 15 0 1 1
20 0 3 100 18 0 1 1
9 0 5 100 21 0 1 1
40 100 30 100 35 100 1 0
3 100 5 100 28 100 1 0
60 0 12 100 30 95 1 0
3 100 5 100 80 0 0 0
5 100 2 100 45 0 0 0
2 100 14 100 60 0 0 0
70 0 3 100 2 100 0 0
55 0 12 100 9 100 0 0
60 0 7 100 50 0 0 1
"""


def fit_tree(x: np.ndarray, y: np.ndarray, depth: int = 6):
    """A tree of (feature, limit, tree up to the limit, tree above it) with shares of positives as leaves."""
    if depth == 0 or y.min() == y.max():
        return float(y.mean())
    best = None
    for f in range(x.shape[1]):
        for limit in np.unique(x[:, f])[:-1]:
            low = x[:, f] <= limit
            impurity = sum(part.sum() * (1 - part.mean()) for part in (y[low], y[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, f, float(limit), low
    if best is None:
        return float(y.mean())
    _, f, limit, low = best
    return f, limit, fit_tree(x[low], y[low], depth - 1), fit_tree(x[~low], y[~low], depth - 1)


def judge(tree, features: tuple) -> bool:
    while isinstance(tree, tuple):
        feature, limit, low, high = tree
        tree = low if features[feature] <= limit else high
    return tree >= 0.5


@lru_cache(maxsize=1)
def trained_tree():
    table = np.array([[float(v) for v in line.split()] for line in LABELLED.split("\n") if line])
    return fit_tree(table[:, :-1], table[:, -1])


def names_furniture(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether an element's tag or one of its names says that it isn't part of an article."""
    if tag in WHOLE:
        return False
    for name in (n for k, v in attrs if k in ("class", "id", "role") and v for n in v.lower().split()):
        parts = [part for part in re.split(r"[-_0-9]+", name) if part]
        known = [part in FURNITURE_NAMES for part in parts]
        if any(known) and all(k or part in NEUTRAL_NAMES for k, part in zip(known, parts, strict=True)):
            return True
    return tag in FURNITURE_TAGS


class BlockParser(HTMLParser):
    """Collects (text, words, percentage in links, in article, furniture) of each block of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, float, bool, bool]] = []
        self._open: list[tuple[str, bool, bool, bool, bool]] = []  # tag, silent, link, article, furniture
        self._count: Counter[str] = Counter()
        self._state = (False, False, False, False)
        self._parts: list[str] = []
        self._linked = 0

    def flush(self) -> None:
        words = "".join(self._parts).split()
        if words:
            _, _, article, furniture = self._state
            share = min(100.0, 100.0 * self._linked / len(words))
            self.blocks.append((" ".join(words), len(words), share, article, furniture))
        self._parts, self._linked = [], 0

    def _pop(self, tag: str) -> None:
        while self._open:
            name = self._open.pop()[0]
            self._count[name] -= 1
            if name == tag:
                break
        self._state = self._open[-1][1:] if self._open else (False, False, False, False)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.flush()
            if tag in ("p", "li") and self._open and self._open[-1][0] == tag:
                self._pop(tag)  # its end tag may be left out
        elif tag == "br":
            self._parts.append(" ")
        if tag in VOID:
            return
        silent, link, article, furniture = self._state
        named = names_furniture(tag, attrs)
        if named and tag in INLINE:
            silent = True  # an advert inside a paragraph
        furniture = furniture or named
        if not article and (tag == "header" or ("class", "header") in attrs or ("id", "header") in attrs):
            furniture = True
        article = article or tag in ("article", "main") or ("role", "main") in attrs
        self._state = (silent or tag in SILENT, link or tag == "a", article, furniture)
        self._open.append((tag, *self._state))
        self._count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        if self._count[tag]:
            self._pop(tag)

    def handle_data(self, data: str) -> None:
        silent, link, _, _ = self._state
        if not silent:
            self._parts.append(data)
            if link:
                self._linked += len(data.split())


def main_text(html: str | None) -> str:
    """The page's main text, one block a line."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    blocks = parser.blocks
    has_article = any(b[3] for b in blocks)
    around = [(0, 0.0), *((b[1], b[2]) for b in blocks), (0, 0.0)]
    tree = trained_tree()
    kept = []
    for i, (text, _, _, article, furniture) in enumerate(blocks):
        candidate = not furniture and article == has_article
        if candidate and judge(tree, (*around[i], *around[i + 1], *around[i + 2], article)):
            kept.append(text)
    return "\n".join(kept)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """page_id, url, the main text of the page, and its length in characters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PAGES_AT_ONCE):
                part = batch.slice(at, PAGES_AT_ONCE)
                texts = [main_text(page) for page in part[2].to_pylist()]
                columns = [part[0], part[1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    return pages.select(pages["page_id"].cast("long"), "url", html).mapInArrow(
        run, "page_id long, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
