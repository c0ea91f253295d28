"""Main text of web pages by tag-path ratios.

An article's paragraphs hang from the page's root by the same few tag paths,
and they are long and punctuated; menus and notices are neither. For every tag
path of a page, text length and punctuation per text node are summed up. The
values are smoothed along the page, multiplied, and compared with a share of
their spread. The smallest container of all nodes that pass is the article, or
the `article` or `main` element around it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordfolio.llm import words as w

# What may follow "<". A tag's attributes come apart, as their quotes decide where it ends.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|template|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)"
    r"|<(?P<other>[!?/])",
    re.IGNORECASE | re.DOTALL,
)
REST = re.compile(r"(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+>")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
PUNCTUATION = re.compile(r"[,.;:!?，。；：！？、]")

EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
CONTAINERS = frozenset("html body main article section div td center".split())
ASIDE = frozenset("head nav footer aside form button select dialog menu svg object".split())

#: Words that mark an element as something beside the article, if its class, id or role has
#: one of them and nothing else but words of layout.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer menu modal "
    "nav navbar navigation newsletter notice notices pagination popup promo related reply replies share sidebar social "
    "sponsor sponsored subscribe toolbar".split()
)
LAYOUT_NAMES = frozenset(
    "article articles area bar block bottom box button buttons container content form global header inner item items left link "
    "links list main outer page panel post posts right section signup site slot text top unit widget wrap wrapper".split()
)

#: A node passes if its fused ratio is at least this share of the page's standard deviation.
LEAST_SPREAD = 0.5

#: Elements that hold a whole article; a part of one is never taken for all of it.
ARTICLES = frozenset(("article", "main"))


@dataclass(slots=True, eq=False)
class Element:
    """An element, with a number for its tag path and its nearest container.

    `open` counts the tags open in a container, up to the next container in it.
    """

    tag: str
    path: int
    parent: Element | None
    aside: bool
    in_article: bool = False
    scope: Element | None = None
    open: dict[str, int] | None = None
    passed: int = 0


def _is_aside(rest: str) -> bool:
    """Whether a class, id or role says that the element isn't part of the article."""
    for found in NAMES.findall(rest):
        for name in " ".join(found).split():
            parts = {x for x in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()) if x}
            if parts & ASIDE_NAMES and parts <= ASIDE_NAMES | LAYOUT_NAMES:
                return True
    return False


class Page:
    """A page's elements in order, and its text nodes; a node of one space stands where a block begins or ends.

    Time and memory grow with the length of the page, whatever its markup.
    """

    def __init__(self, html: str) -> None:
        root = Element("", 0, None, False)
        root.scope = root
        self.elements, self.nodes = [root], []
        self._paths: dict[tuple[int, str], int] = {}
        self._open: dict[str, int] = {}
        self._read(html, root)

    def _read(self, html: str, open_: Element) -> None:
        at, last, quoted = 0, html.rfind(">"), True
        while found := MARKUP.search(html, at):
            tag, end = (found["tag"] or "").lower(), found.end()
            stop = end
            if tag or found["other"]:
                if end > last:
                    break
                rest = REST.match(html, end) if tag and quoted else None
                if rest is None:
                    # Where a quote is open to the end of the page, quotes no longer tell anything.
                    quoted = quoted and not tag
                    stop = html.index(">", end) + 1
                else:
                    stop = rest.end()
            if found.start() > at and not open_.aside:
                self.nodes.append((open_, unescape(html[at : found.start()])))
            at = stop
            if not tag:
                continue
            if tag not in INLINE:
                self.nodes.append((open_, " "))
            if found["end"]:
                open_ = self._closed(open_, tag)
            elif tag not in EMPTY:
                if tag == "p" or (tag == "li" and open_.tag == "li"):
                    open_ = self._closed(open_, tag)
                open_ = self._opened(tag, html[end : at - 1], open_)
        if at < len(html) and not open_.aside:
            self.nodes.append((open_, unescape(html[at:])))

    def _opened(self, tag: str, rest: str, parent: Element) -> Element:
        own = tag in ("html", "body", "main", "article")
        # A header within an article is its headline; elsewhere it is the site's.
        site_header = tag == "header" and not parent.in_article
        aside = parent.aside or tag in ASIDE or site_header or (not own and rest != "" and _is_aside(rest))
        path = self._paths.setdefault((parent.path, tag), len(self._paths) + 1)
        element = Element(tag, path, parent, aside, parent.in_article or tag in ARTICLES)
        element.scope = element if tag in CONTAINERS else parent.scope
        self.elements.append(element)
        self._open[tag] = self._open.get(tag, 0) + 1
        if element.scope is not element:
            element.scope.open = element.scope.open or {}
            element.scope.open[tag] = element.scope.open.get(tag, 0) + 1
        return element

    def _closed(self, open_: Element, tag: str) -> Element:
        """The open element once `tag` has ended, or `open_` where no such tag is open."""
        counts = open_.scope.open if tag in INLINE or tag == "p" else self._open
        if not counts or not counts.get(tag):
            return open_
        at, ended = open_, False
        while not ended:
            ended = at.tag == tag
            self._open[at.tag] -= 1
            if at.scope is not at:
                at.scope.open[at.tag] -= 1
            at = at.parent
        return at


def _smooth(values: np.ndarray) -> np.ndarray:
    wide = np.pad(values, 1, mode="edge")
    return (wide[:-2] + 2 * wide[1:-1] + wide[2:]) / 4


def main_text(html: str) -> str:
    """The article of a page as one line of text; empty if there is none."""
    page = Page(html)
    texts = [(element, text) for element, text in page.nodes if text.strip()]
    if not texts:
        return ""
    totals: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0])
    for element, text in texts:
        total = totals[element.path]
        total[0] += 1
        total[1] += len(text)
        total[2] += len(PUNCTUATION.findall(text))
    count, length, marks = np.array([totals[element.path] for element, _ in texts], float).T
    fused = _smooth(length / count) * _smooth((marks + 0.1) / count)
    for value, (element, text) in zip(fused >= LEAST_SPREAD * fused.std(), texts, strict=True):
        element.passed += len(text) if value else 0
    for element in reversed(page.elements[1:]):
        element.parent.passed += element.passed
    article = root = page.elements[0]
    for element in page.elements:
        if element.parent is article and element.tag in CONTAINERS and element.passed == root.passed:
            article = element
            if article.tag in ARTICLES:
                break
    within = {id(article)}
    for element in page.elements:
        if id(element.parent) in within:
            within.add(id(element))
    return " ".join("".join(text for element, text in page.nodes if id(element) in within).split())


def page_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page (page_id, url, html): page_id, url, text and n_chars, its code points.

    Character references are decoded and white space, within and between
    blocks, is one space. A page without text, NULL among them, gives an empty
    text. Other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in w.chunks(batch, "html"):
                texts = [main_text(html or "") for html in rows.column("html").to_pylist()]
                yield pa.record_batch(
                    {
                        "page_id": rows.column("page_id"),
                        "url": rows.column("url"),
                        "text": pa.array(texts, pa.string()),
                        "n_chars": pa.array([len(text) for text in texts], pa.int64()),
                    }
                )

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
