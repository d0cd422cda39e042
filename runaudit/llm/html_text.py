"""Main text of HTML pages from flat text blocks and a decision tree.

A page is cut into a flat row of text blocks at its block-level tags. Each
block is described by its word count and link density, those of the blocks
before and after it, and by whether it belongs to page furniture or to the
article. A decision tree, trained on the small labelled table below, keeps a
block or drops it. The kept blocks are joined in page order.

The innermost element that is marked as furniture or article decides, so an
article survives a wrapper named for the sidebar next to it. Some furniture
holds articles of its own, such as comments and teasers, or boxes with a
"content"; these stay furniture unless the page has no other article and they
hold most of its text.

Scripts, styles, comments and markup never count as text. Character references
are decoded; white space inside a block becomes one space. NULL, empty and
text-free pages have the empty text. Unclosed elements, pages that break off
and stray tags are read as far as they go; nothing is cut or capped.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is no text of the page.
RAW = ("script", "style", "template", "noscript", "svg", "iframe", "object", "canvas", "textarea", "select", "title")
#: Elements that stand inside a line; all others start a new block.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp small span "
             "strike strong sub sup time tt u var wbr img br".split())
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements and names in class, id or role that mark what surrounds an article, and those that hold other articles.
FURNITURE = set("nav header footer aside form button menu dialog".split())
FURNITURE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation "
    "menu breadcrumb breadcrumbs header masthead footer sidebar aside widget related recommended share sharing social "
    "cookie cookies consent notice alert popup modal newsletter subscribe signup login search form comment comments "
    "respond reply replies disqus pagination pager copyright legal toolbar".split())
OTHERS = set("comment comments respond reply replies disqus related recommended sponsored".split())
ARTICLE = {"article", "main"}
ARTICLE_NAMES = set("article main content post entry story".split())

#: The rest of a tag. A quoted value may hold ">"; a quote that never closes is a character like any other, so a tag
#: is read once from start to end whatever follows.
_REST = r"(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>" + "|".join(RAW) + rf")\b{_REST}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>{_REST})(?:>|\Z)|<[!?][^>]*(?:>|\Z)|<\Z",
    re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
#: Parts of a name; what follows "has" or "with" stands beside the text, not around it.
_PART = re.compile(r"\b(?:has|with|without|no)[-_][^\s]*|([a-z]+)")
#: What an element makes of the text in it; nothing within closed furniture is an article.
PLAIN, IN_ARTICLE, IN_FURNITURE, CLOSED = range(4)

#: Labelled blocks: words, link density, words and link density of the block before and of the one after, whether
#: it belongs to furniture or to an article, and whether it is main text.
LABELLED = [
    (120, 0.00, 80, 0.00, 95, 0.00, 0, 1, 1), (45, 0.05, 120, 0.00, 60, 0.02, 0, 1, 1), (1, 0.00, 8, 0.00, 90, 0.00, 0, 1, 1),
    (8, 0.00, 6, 0.00, 120, 0.00, 0, 1, 1), (3, 0.00, 40, 0.00, 12, 0.00, 0, 1, 1), (2, 1.00, 50, 0.00, 70, 0.00, 0, 1, 1),
    (12, 0.90, 35, 0.10, 44, 0.00, 0, 1, 1), (70, 0.00, 1, 1.00, 9, 0.30, 0, 1, 1), (5, 0.00, 0, 0.00, 0, 0.00, 0, 1, 1),
    (90, 0.02, 75, 0.00, 60, 0.00, 0, 0, 1), (35, 0.00, 90, 0.02, 40, 0.00, 0, 0, 1), (25, 0.10, 60, 0.00, 30, 0.05, 0, 0, 1),
    (18, 0.00, 44, 0.00, 52, 0.00, 0, 0, 1), (9, 0.00, 55, 0.00, 61, 0.00, 0, 0, 1), (7, 0.00, 3, 1.00, 80, 0.00, 0, 0, 1),
    (60, 0.00, 0, 0.00, 0, 0.00, 0, 0, 1), (22, 0.00, 4, 1.00, 3, 1.00, 0, 0, 1), (16, 0.05, 2, 0.00, 30, 0.00, 0, 0, 1),
    (2, 1.00, 1, 1.00, 1, 1.00, 0, 0, 0), (1, 1.00, 2, 1.00, 90, 0.00, 0, 0, 0), (4, 0.80, 60, 0.00, 3, 1.00, 0, 0, 0),
    (12, 0.85, 8, 0.90, 10, 0.70, 0, 0, 0), (30, 0.75, 12, 0.90, 25, 0.80, 0, 0, 0), (3, 0.00, 2, 1.00, 2, 1.00, 0, 0, 0),
    (4, 0.00, 3, 1.00, 2, 0.50, 0, 0, 0), (6, 0.00, 5, 1.00, 0, 0.00, 0, 0, 0), (2, 0.00, 0, 0.00, 0, 0.00, 0, 0, 1),
    (1, 1.00, 1, 1.00, 1, 1.00, 1, 0, 0), (14, 0.00, 3, 1.00, 110, 0.00, 1, 0, 0), (45, 0.00, 90, 0.00, 20, 0.00, 1, 0, 0),
    (9, 0.10, 75, 0.00, 0, 0.00, 1, 0, 0), (150, 0.00, 60, 0.00, 80, 0.00, 1, 0, 0), (25, 0.00, 30, 0.00, 28, 0.00, 1, 0, 0),
    (4, 1.00, 100, 0.00, 3, 1.00, 1, 0, 0), (60, 0.00, 45, 0.00, 90, 0.00, 1, 0, 0), (3, 0.00, 20, 0.00, 70, 0.00, 1, 0, 0),
    # text before links: the end of an article before a footer or menu, and paragraphs before a list of links
    (3, 0.00, 80, 0.00, 2, 1.00, 0, 1, 1), (9, 0.00, 60, 0.00, 1, 1.00, 0, 1, 1), (14, 0.10, 45, 0.00, 5, 0.80, 0, 1, 1),
    (40, 0.00, 70, 0.00, 3, 1.00, 0, 1, 1), (110, 0.02, 25, 0.00, 6, 0.60, 0, 1, 1), (30, 0.00, 4, 1.00, 4, 1.00, 0, 1, 1),
    (12, 0.00, 64, 0.00, 2, 1.00, 0, 0, 1), (28, 0.00, 50, 0.00, 1, 1.00, 0, 0, 1), (45, 0.05, 3, 1.00, 4, 1.00, 0, 0, 1),
    (130, 0.00, 85, 0.00, 7, 0.90, 0, 0, 1), (70, 0.10, 0, 0.00, 2, 1.00, 0, 0, 1), (9, 0.00, 38, 0.02, 3, 0.70, 0, 0, 1),
    # lists of links: those of an article are its sources, others lead away
    (4, 1.00, 60, 0.00, 5, 1.00, 0, 1, 1), (5, 1.00, 4, 1.00, 3, 1.00, 0, 1, 1), (9, 1.00, 7, 1.00, 8, 1.00, 0, 1, 1),
    (4, 1.00, 5, 1.00, 0, 0.00, 0, 1, 1), (3, 1.00, 40, 0.00, 4, 1.00, 0, 0, 0), (8, 1.00, 9, 1.00, 6, 1.00, 0, 0, 0),
    (2, 1.00, 0, 0.00, 8, 0.00, 0, 0, 0), (3, 1.00, 70, 0.00, 0, 0.00, 0, 0, 0), (1, 1.00, 40, 0.00, 30, 0.00, 0, 0, 0),
    (6, 1.00, 4, 1.00, 55, 0.00, 0, 1, 1), (2, 1.00, 3, 1.00, 18, 0.00, 0, 1, 1), (2, 1.00, 3, 1.00, 70, 0.00, 0, 0, 0),
    (2, 1.00, 2, 1.00, 90, 0.00, 1, 0, 0), (3, 1.00, 1, 1.00, 60, 0.00, 1, 0, 0), (7, 1.00, 50, 0.00, 75, 0.00, 1, 0, 0),
    (5, 1.00, 30, 0.00, 45, 0.00, 1, 0, 0), (2, 1.00, 6, 0.00, 120, 0.00, 1, 0, 0), (40, 0.60, 20, 0.00, 50, 0.00, 1, 0, 0),
    # short paragraphs on pages that mark no article
    (1, 0.00, 40, 0.00, 30, 0.00, 0, 0, 1), (2, 0.00, 25, 0.00, 0, 0.00, 0, 0, 1), (3, 0.00, 1, 0.00, 45, 0.00, 0, 0, 1),
    (1, 0.00, 60, 0.00, 2, 0.00, 0, 0, 1), (4, 0.00, 0, 0.00, 50, 0.00, 0, 0, 1), (2, 0.00, 90, 0.00, 1, 0.00, 0, 0, 1),
    (1, 0.00, 2, 0.00, 3, 0.00, 0, 0, 1), (2, 0.00, 3, 0.00, 0, 0.00, 0, 0, 1), (3, 0.00, 0, 0.00, 2, 0.00, 0, 0, 1),
    (2, 0.00, 70, 0.00, 3, 1.00, 0, 0, 1), (1, 0.00, 35, 0.00, 2, 1.00, 0, 0, 1), (3, 0.00, 4, 1.00, 60, 0.00, 0, 0, 1),
    # text between links and the end of the page, or other links
    (30, 0.00, 1, 1.00, 0, 0.00, 0, 0, 1), (12, 0.00, 2, 1.00, 0, 0.00, 0, 0, 1), (70, 0.00, 3, 1.00, 1, 1.00, 0, 0, 1),
    (15, 0.00, 2, 1.00, 1, 1.00, 0, 0, 1), (400, 0.00, 1, 1.00, 1, 1.00, 0, 0, 1), (11, 0.00, 1, 1.00, 1, 1.00, 0, 0, 1),
    (30, 0.00, 1, 1.00, 0, 0.00, 0, 1, 1), (5, 0.00, 2, 1.00, 1, 1.00, 0, 1, 1), (2, 0.00, 3, 1.00, 0, 0.00, 0, 1, 1),
    (1, 0.00, 1, 1.00, 1, 1.00, 0, 1, 1), (4, 0.00, 2, 1.00, 2, 1.00, 0, 0, 0), (7, 0.00, 3, 1.00, 1, 1.00, 0, 0, 0),
    # single linked lines and paragraphs full of links within an article
    (5, 1.00, 30, 0.00, 12, 0.00, 0, 1, 1), (3, 1.00, 8, 0.00, 25, 0.00, 0, 1, 1), (1, 1.00, 70, 0.00, 4, 0.00, 0, 1, 1),
    (9, 0.60, 20, 0.00, 3, 0.00, 0, 1, 1), (6, 1.00, 0, 0.00, 0, 0.00, 0, 1, 1), (45, 0.55, 40, 0.00, 60, 0.10, 0, 1, 1),
    (30, 0.70, 55, 0.20, 9, 1.00, 0, 1, 1), (60, 0.50, 12, 1.00, 30, 0.00, 0, 1, 1), (25, 0.60, 3, 1.00, 4, 1.00, 0, 1, 1),
]


def grow(rows: np.ndarray, depth: int = 6):
    """A decision tree over rows whose last column is the label: nested (feature, cut, below, above) or a label."""
    labels = rows[:, -1]
    if depth == 0 or labels.min() == labels.max():
        return bool(labels.mean() >= 0.5)
    best = None
    for k in range(rows.shape[1] - 1):
        values = np.unique(rows[:, k])
        for cut in (values[1:] + values[:-1]) / 2:
            below = rows[:, k] < cut
            impurity = sum(side.sum() * labels[side].mean() * (1 - labels[side].mean()) for side in (below, ~below))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, k, float(cut), below
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, k, cut, below = best
    return k, cut, grow(rows[below], depth - 1), grow(rows[~below], depth - 1)


@cache
def tree():
    return grow(np.array(LABELLED, float))


def keeps(node, block: tuple) -> bool:
    while not isinstance(node, bool):
        k, cut, below, above = node
        node = below if block[k] < cut else above
    return node


def _inside(name: str, attributes: str, around: int, innermost: bool, first: bool) -> int:
    """What an element makes of its text, given what surrounds it and whether it starts before all text."""
    if around == CLOSED or name in FURNITURE and name != "form":
        return CLOSED
    if name in ARTICLE:
        return IN_ARTICLE
    named = {w: kind.lower() for kind, *found in _NAMES.findall(attributes) for w in _PART.findall("".join(found).lower())} \
        if "=" in attributes and name not in ("html", "body") else {}
    if name == "form":
        named.pop("form", None)
        if not first:  # a form that starts before all text holds the page
            return IN_FURNITURE
    article = ARTICLE_NAMES.intersection(named)
    if not FURNITURE_NAMES.isdisjoint(named):
        return IN_FURNITURE if innermost or article or OTHERS.isdisjoint(named) else CLOSED
    if article and (innermost or around != IN_FURNITURE or any(named[w] != "class" for w in article)):
        return IN_ARTICLE
    return around


def blocks(page: str, innermost: bool = False) -> list[tuple[str, int, float, int, int]]:
    """The flat text blocks: text, words, link density, of furniture, of an article.

    With ``innermost``, furniture known by its name never keeps an article from counting.
    """
    out, text, linked = [], [], []
    stack: list[tuple[str, int]] = [("", PLAIN)]  # open elements and what they make of their text
    opened: Counter[str] = Counter()
    in_link, at = 0, 0

    def close_block() -> None:
        words = entities.unescape("".join(text)).split()
        if words:
            share = len(entities.unescape(" ".join(linked)).split()) / len(words)
            inside = stack[-1][1]
            out.append((" ".join(words), len(words), min(share, 1.0), int(inside >= IN_FURNITURE), int(inside == IN_ARTICLE)))
        text.clear()
        linked.clear()

    def add(piece: str) -> None:
        if piece:
            text.append(piece)
            if in_link:
                linked.append(piece)

    for token in _TOKEN.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name == "br":
            text.append("\n")
        if name == "a":
            in_link = 0 if token["end"] else 1
        if name in INLINE:
            continue
        close_block()
        in_link = 0
        if token["end"]:
            while opened[name]:
                inner = stack.pop()[0]
                opened[inner] -= 1
                if inner == name:
                    break
        elif name not in VOID and not token["attributes"].endswith("/"):
            if name in ("p", "li") and stack[-1][0] == name:  # these end where the next begins
                stack.pop()
                opened[name] -= 1
            opened[name] += 1
            stack.append((name, _inside(name, token["attributes"], stack[-1][1], innermost, not out)))
    add(page[at:])
    close_block()
    return out


def _kept(found: list[tuple[str, int, float, int, int]]) -> str:
    none = ("", 0, 0.0, 0, 0)
    around = [none, *found, none]
    return " ".join(
        b[0] for before, b, after in zip(around, found, around[2:], strict=False)
        if keeps(tree(), (b[1], b[2], before[1], before[2], after[1], after[2], b[3], b[4])))


def main_text(page: str | None) -> str:
    """The kept blocks of a page in order, joined by a space."""
    found = blocks(page or "")
    text = _kept(found)
    if any(b[3] for b in found) and not any(b[4] for b in found):
        wrapped = _kept(blocks(page, innermost=True))
        if len(wrapped) > 2 * len(text):
            return wrapped
    return text


def extract(pages: DataFrame, html: str = "html", out: str = "main_text") -> DataFrame:
    """Add the main text of each page; a column named ``out`` is replaced."""
    @F.pandas_udf("string")
    def texts(column: pd.Series) -> pd.Series:
        return column.map(main_text)

    return pages.withColumn(out, texts(F.col(html)))
