"""Main text of web pages: flat text blocks, told apart by a small decision tree.

A page is cut at its block elements into a flat list of texts. Each is described by its number of
words and share of linked words, the same of its neighbours, and whether it lies in an article or in
page furniture. The tree is trained on the labelled blocks below.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is never text of the page, then any tag, then declarations. A quote opens a
# value only right after the equals sign; anywhere else it is a character like others.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|svg|math|title|textarea|select|iframe|object|canvas)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*'|[^\s\"'>][^\s>]*+)|=)*+)>"
    r"|</?[a-zA-Z][^>]*+(?:>|\Z)"
    r"|<[!?][^>]*+>",
    re.S | re.I,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter "
    "progress q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ARTICLE = frozenset(["article", "main"])
FURNITURE = frozenset("nav header footer aside menu dialog button".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ATTRIBUTE = re.compile(r"([^\s=/>]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]*))")
NAMING = frozenset("class id role".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disclaimer footer header login masthead menu modal navbar navigation nav "
    "newsletter notice notices notification pagination popup promo promotion related search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
# Names that say what a page has or allows, not what the element is.
STATES = re.compile(r"(?:with|without|has|no)[_-].*|comments?[_-](?:open|closed)")
# Names of lists whose entries are often articles themselves.
LISTS_OF_ARTICLES = frozenset("comment comments related".split())
# Elements that end an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
# Elements that end open ones before them in the same list or table.
ENDS_BEFORE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
LISTS = frozenset("ul ol menu dir dl table".split())

# What an element holds: an article, the page's main element or first article, a page's heading or navigation.
ANY_ARTICLE, MAIN_ARTICLE, PAGE_PARTS = 1, 2, 4


@dataclass
class Block:
    text: str
    words: int
    linked: float
    article: bool
    furniture: bool


# Labelled blocks, made up for training: words and linked share of the block, of the one before and
# of the one after; in an article; in page furniture; and whether it is main text.
LABELLED = np.array([
    # Paragraphs, headings and short lines of articles.
    [80, 0.0, 9, 0.0, 60, 0.0, 1, 0, 1],
    [9, 0.0, 6, 1.0, 80, 0.0, 1, 0, 1],
    [3, 0.0, 70, 0.0, 90, 0.0, 1, 0, 1],
    [2, 0.0, 40, 0.0, 5, 0.4, 1, 0, 1],
    [45, 0.3, 30, 0.0, 50, 0.1, 1, 0, 1],
    [6, 1.0, 55, 0.0, 70, 0.0, 1, 0, 1],
    [1, 0.0, 1, 0.0, 1, 0.0, 1, 0, 1],
    [120, 0.0, 0, 0.0, 0, 0.0, 1, 0, 1],
    # The same at the end of a page, right before links and as the only text.
    [40, 0.0, 60, 0.0, 0, 0.0, 1, 0, 1],
    [12, 0.0, 50, 0.0, 0, 0.0, 1, 0, 1],
    [4, 0.0, 3, 1.0, 0, 0.0, 1, 0, 1],
    [18, 0.0, 60, 0.0, 3, 1.0, 1, 0, 1],
    [5, 0.0, 4, 1.0, 2, 1.0, 1, 0, 1],
    [25, 0.7, 60, 0.0, 50, 0.0, 1, 0, 1],
    [3, 1.0, 3, 1.0, 3, 1.0, 1, 0, 1],
    [6, 0.0, 4, 0.0, 2, 1.0, 1, 0, 1],
    [30, 0.9, 4, 1.0, 20, 0.9, 1, 0, 1],
    # Menus, notices, adverts, forms, comments and footers, inside articles and outside.
    [1, 1.0, 1, 1.0, 1, 1.0, 0, 1, 0],
    [8, 0.0, 1, 1.0, 9, 0.0, 0, 1, 0],
    [60, 0.0, 1, 1.0, 9, 0.0, 0, 1, 0],
    [12, 0.2, 80, 0.0, 0, 0.0, 0, 1, 0],
    [30, 0.0, 60, 0.0, 25, 0.0, 0, 1, 0],
    [25, 0.0, 90, 0.0, 80, 0.0, 1, 1, 0],
    [4, 1.0, 90, 0.0, 80, 0.0, 1, 1, 0],
    [70, 0.0, 30, 0.0, 30, 0.0, 1, 1, 0],
    # Pages that mark neither: long texts with few links are main text, and so are short lines
    # between them; lists of links and stray short lines are not.
    [50, 0.0, 8, 0.0, 40, 0.0, 0, 0, 1],
    [35, 0.1, 50, 0.0, 3, 1.0, 0, 0, 1],
    [90, 0.0, 1, 1.0, 0, 0.0, 0, 0, 1],
    [22, 0.0, 3, 1.0, 25, 0.0, 0, 0, 1],
    [8, 0.0, 2, 1.0, 50, 0.0, 0, 0, 1],
    [6, 0.0, 40, 0.0, 60, 0.0, 0, 0, 1],
    [7, 0.0, 35, 0.0, 45, 0.0, 0, 0, 1],
    [40, 0.0, 60, 0.0, 0, 0.0, 0, 0, 1],
    [30, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1],
    [15, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1],
    [4, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1],
    [14, 0.0, 50, 0.0, 0, 0.0, 0, 0, 1],
    [18, 0.0, 60, 0.0, 3, 1.0, 0, 0, 1],
    [2, 1.0, 2, 1.0, 2, 1.0, 0, 0, 0],
    [3, 1.0, 3, 1.0, 50, 0.0, 0, 0, 0],
    [5, 0.8, 60, 0.0, 4, 1.0, 0, 0, 0],
    [30, 0.9, 4, 1.0, 20, 0.9, 0, 0, 0],
    [25, 0.7, 60, 0.0, 50, 0.0, 0, 0, 0],
    [4, 0.0, 2, 1.0, 3, 1.0, 0, 0, 0],
    [5, 0.0, 3, 1.0, 0, 0.0, 0, 0, 0],
    [6, 0.0, 4, 0.0, 2, 1.0, 0, 0, 0],
])


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6):
    """Decision tree by Gini impurity: a label, or (column, limit, tree up to it, tree above)."""
    if depth == 0 or len(set(labels.tolist())) < 2:
        return bool(labels.mean() >= 0.5)
    best = None
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, column] <= limit
            impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, column, float(limit), low
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, column, limit, low = best
    return column, limit, grow_tree(rows[low], labels[low], depth - 1), grow_tree(rows[~low], labels[~low], depth - 1)


@cache
def block_tree():
    return grow_tree(LABELLED[:, :-1], LABELLED[:, -1])


def is_main_text(features: tuple[float, ...]) -> bool:
    node = block_tree()
    while not isinstance(node, bool):
        column, limit, low, high = node
        node = low if features[column] <= limit else high
    return node


@dataclass
class Region:
    """An element that may mark an article or page furniture, with the number of the one around it."""

    around: int
    article: bool
    #: Furniture whatever it holds, or lying in such an element.
    fixed: bool
    #: What it must not hold to be furniture by its names or as a form; 0 if it is neither.
    unless: int
    holds: int
    header: bool = False


def _names(attributes: str) -> set[str]:
    """Parts of an element's classes, id and role."""
    values = ("".join(value) for attribute, *value in ATTRIBUTE.findall(attributes) if attribute.lower() in NAMING)
    names = (name for value in values for name in value.lower().split())
    return {part for name in names if not STATES.fullmatch(name) for part in re.split(r"[_-]+", name)}


def _settle(regions: list[Region]) -> list[tuple[bool, bool]]:
    """Whether each region lies in an article and whether it lies in furniture."""
    furniture = [False] * len(regions)
    # Inner regions come later. What lies in furniture says nothing about the elements around it.
    for i in range(len(regions) - 1, -1, -1):
        region = regions[i]
        furniture[i] = region.fixed or bool(region.unless and not region.holds & region.unless)
        if region.around >= 0 and not furniture[i]:
            regions[region.around].holds |= region.holds
    settled: list[tuple[bool, bool]] = []
    for region, own in zip(regions, furniture):
        article, inside = settled[region.around] if region.around >= 0 else (False, False)
        settled.append((article or region.article, inside or own))
    return settled


def text_blocks(page: str | None) -> list[Block]:
    """Texts between block elements in page order, with white space reduced to single spaces.

    Names and forms mark furniture only where they do not enclose the page's articles.
    """
    page = page or ""
    blocks: list[Block] = []
    places: list[int] = []
    regions: list[Region] = []
    # Open elements, each with the number of the innermost region it is or lies in, or -1.
    opened: list[tuple[str, int]] = []
    count: Counter[str] = Counter()
    pieces: list[str] = []
    links, linked_words, at = 0, 0, 0
    first_article = True

    def finish():
        nonlocal linked_words
        words = html.unescape("".join(pieces)).split()
        if words:
            blocks.append(Block(" ".join(words), len(words), min(1.0, linked_words / len(words)), False, False))
            places.append(opened[-1][1] if opened else -1)
        pieces.clear()
        linked_words = 0

    def close(start: int):
        for tag, _ in opened[start:]:
            count[tag] -= 1
        del opened[start:]

    def close_before(tag: str):
        """End the elements whose end tags may be left out before ``tag``."""
        if tag in ENDS_PARAGRAPH and opened and opened[-1][0] == "p":
            close(len(opened) - 1)
        ended = ENDS_BEFORE.get(tag)
        if ended and any(count[own] for own in ended):
            start = len(opened)
            for i in range(len(opened) - 1, -1, -1):
                if opened[i][0] in LISTS:
                    break
                if opened[i][0] in ended:
                    start = i
            close(start)

    def close_named(tag: str):
        if not count[tag]:
            return
        start = next(i for i in range(len(opened) - 1, -1, -1) if opened[i][0] == tag)
        around = opened[start - 1][1] if start else -1
        # A stray end tag of a plain element does not end an article inside it.
        if opened[start][1] != around or not any(own in ARTICLE for own, _ in opened[start:]):
            close(start)

    for match in MARKUP.finditer(page):
        text = page[at : match.start()]
        at = match.end()
        if text:
            pieces.append(text)
            if links:
                linked_words += len(text.split())
        _, closing, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if closing else 1
        if tag in INLINE:
            pieces.append(" " if tag == "br" else "")
            continue
        finish()
        links = 0
        if closing:
            close_named(tag)
            continue
        close_before(tag)
        if tag in VOID or attributes.endswith("/"):
            continue
        around = opened[-1][1] if opened else -1
        if around >= 0 and tag in ("h1", "nav"):
            regions[around].holds |= PAGE_PARTS
        if tag in HEADINGS and around >= 0 and regions[around].header and (count["article"] or count["main"]):
            # An article's own heading stands in its header but belongs to the article.
            outer = regions[around].around
            regions.append(Region(outer, False, outer >= 0 and regions[outer].fixed, 0, 0))
            opened.append((tag, len(regions) - 1))
            count[tag] += 1
            continue
        names = _names(attributes) if attributes and tag not in ("html", "body") else set()
        unless = ANY_ARTICLE | MAIN_ARTICLE | PAGE_PARTS if tag == "form" else 0
        if names & FURNITURE_NAMES:
            unless = MAIN_ARTICLE if names & LISTS_OF_ARTICLES else ANY_ARTICLE | MAIN_ARTICLE
        fixed = tag in FURNITURE or (around >= 0 and regions[around].fixed)
        holds = 0
        if tag in ARTICLE:
            holds = ANY_ARTICLE
            if tag == "main" or (first_article and not fixed and "comment" not in names):
                holds |= MAIN_ARTICLE
                first_article = first_article and tag == "main"
        if tag in ARTICLE or tag in FURNITURE or unless:
            regions.append(Region(around, tag in ARTICLE, fixed, unless, holds, tag == "header"))
            around = len(regions) - 1
        opened.append((tag, around))
        count[tag] += 1
    pieces.append(page[at:])
    finish()
    settled = _settle(regions)
    for block, place in zip(blocks, places):
        if place >= 0:
            block.article, block.furniture = settled[place]
    return blocks


def main_text(page: str | None) -> str:
    """Main text of a page, one line per block; empty if there is none."""
    blocks = text_blocks(page)
    sizes = [(0, 0.0), *((block.words, block.linked) for block in blocks), (0, 0.0)]
    return "\n".join(
        block.text for i, block in enumerate(blocks, 1)
        if is_main_text((*sizes[i], *sizes[i - 1], *sizes[i + 1], block.article, block.furniture))
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; a null or empty page has an empty text.

    Pages are handled one by one where they lie, repeated rows like any others.
    """
    def extract(batches):
        for batch in batches:
            texts = [main_text(page) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), "html").mapInArrow(
        extract, "page_id bigint, url string, text string")
