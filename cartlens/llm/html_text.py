"""Main text of web pages by tag-path ratios.

Every block of text hangs on a path of elements from the root. Blocks of an article share few
paths that hold much text and punctuation each; menus and notices have little. Length and
punctuation per path are fused into one ratio, smoothed over neighbouring blocks and held against
its spread over the page. The element that holds most of the text so selected is the article; all
its blocks count, short ones too, except parts whose element or name says that they are not text.
Names and forms are weak signs, as wrappers of whole pages carry them too: they do not exclude what
holds the page's article element or, on a page without one, most of its prose.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of an article.
ASIDE = frozenset(
    "aside audio button canvas dialog footer head iframe menu nav noscript object select svg template video".split()
)
#: Words in an element's class, id or role that name such parts.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments complementary"
    " contentinfo consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice"
    " popup promo promoted promotion related search share sharing sidebar skip social sponsor sponsored subscribe toolbar"
    " widget".split()
)
#: Those that still name such a part within an article element.
INNER_WORDS = frozenset("ad ads advert advertisement adverts advertising comment comments disqus promoted sponsor sponsored".split())
#: Share of a page's prose above which an element is no such part, if half is not enough: comments can
#: outweigh the article beside them, and consent notices can be all the prose there is.
SHARES = dict.fromkeys("comment comments disqus".split(), 0.999) | dict.fromkeys("consent cookie cookies gdpr".split(), 1.0)
#: Least characters of a block of prose.
PROSE = 60
#: Elements that can hold an article.
HOLDERS = frozenset("article body center div html main section table tbody td tr".split())
#: An element of these kinds ends an open one of the same group.
SELF_CLOSING = {t: g for g in (("p",), ("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for t in g}

# Quotes matter only right after an equals sign, as they do for browsers.
_TOKEN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|(script|style|textarea|title|xmp)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)|[!?][^>]*(?:>|\Z))",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_ARTICLE_NAME = re.compile("entry|post|article|title|content", re.IGNORECASE)
_MARKS = re.compile(r"[.,;:!?…。，、！？]")


@dataclass(slots=True)
class Element:
    tag: str
    #: Numbers of the element and of its tag path within the page.
    number: int
    path: int
    parent: Element | None
    aside: bool = False
    #: Whether its name, or being a form or header, speaks against it, and the share of prose that clears it.
    doubtful: bool = False
    share: float = 0.5
    #: Whether it is, or lies in, an article element, and an article or main element.
    in_article: bool = False
    in_main: bool = False


@dataclass(slots=True)
class Block:
    element: Element
    text: str


class Page:
    """Elements and text blocks of a page, both in page order, so that parents come before their children.

    Blocks in elements that never hold an article are left out.
    """

    def __init__(self, page: str) -> None:
        self.top = Element("html", 0, 0, None)
        self.elements = [self.top]
        self.blocks: list[Block] = []
        self.paths: dict[tuple[int, str, str], int] = {}
        self.open: Counter[str] = Counter()
        text: list[str] = []
        at = 0
        for token in _TOKEN.finditer(page):
            text.append(page[at : token.start()])
            at = token.end()
            tag = (token[3] or "").lower()
            if tag == "br":
                text.append(" ")
            if not tag or tag in INLINE:
                continue
            self._end_block(text)
            if token[2]:
                while self.open[tag] and self._close() != tag:
                    pass
            elif tag not in VOID:
                if tag in SELF_CLOSING and self.top.tag in SELF_CLOSING[tag]:
                    self._close()
                self._enter(tag, token[4])
        text.append(page[at:])
        self._end_block(text)

    def _end_block(self, text: list[str]) -> None:
        if not self.top.aside:
            joined = " ".join(html.unescape("".join(text)).split())
            if joined:
                self.blocks.append(Block(self.top, joined))
        text.clear()

    def _close(self) -> str:
        tag = self.top.tag
        self.open[tag] -= 1
        self.top = self.top.parent
        return tag

    def _enter(self, tag: str, rest: str) -> None:
        parent = self.top
        names = " ".join("".join(m) for m in _NAMES.findall(rest)) if rest else ""
        words = {w.lower() for w in _NAME_WORD.findall(names)} & (INNER_WORDS if parent.in_article else ASIDE_WORDS)
        doubtful = (
            tag == "form"
            or (tag not in ("html", "body", "main") and bool(words))
            or ((tag == "header" or "header" in names.lower()) and not _ARTICLE_NAME.search(names) and not parent.in_main)
        )
        path = self.paths.setdefault((parent.path, tag, names), len(self.paths) + 1)
        share = max((SHARES.get(w, 0.5) for w in words), default=0.5)
        in_article, in_main = parent.in_article or tag == "article", parent.in_main or tag in ("article", "main")
        self.top = Element(tag, len(self.elements), path, parent, parent.aside or tag in ASIDE, doubtful, share, in_article, in_main)
        self.elements.append(self.top)
        self.open[tag] += 1

    def totals(self, sizes: list[int]) -> list[int]:
        """For each element the sum of ``sizes``, one for each block, over the blocks in it."""
        sums = [0] * len(self.elements)
        for block, size in zip(self.blocks, sizes):
            sums[block.element.number] += size
        for element in reversed(self.elements[1:]):
            sums[element.parent.number] += sums[element.number]
        return sums

    def below(self, chosen: Callable[[Element], bool]) -> list[bool]:
        """For each element whether it or one around it is chosen."""
        found: list[bool] = []
        for element in self.elements:
            found.append(chosen(element) or (element.parent is not None and found[element.parent.number]))
        return found


def selected(found: list[Block]) -> list[bool]:
    """Which blocks lie on paths rich in text and punctuation."""
    sums: dict[int, list[int]] = {}
    for block in found:
        own = sums.setdefault(block.element.path, [0, 0, 0])
        own[0] += 1
        own[1] += len(block.text)
        own[2] += len(_MARKS.findall(block.text))
    fused = np.array([
        math.log1p(length / n) * math.log1p(length / n) * (1 + math.log1p(marks / n))
        for n, length, marks in (sums[b.element.path] for b in found)
    ])
    padded = np.pad(fused, 1, mode="edge")
    smooth = 0.25 * padded[:-2] + 0.5 * fused + 0.25 * padded[2:]
    return (smooth >= min(smooth.std(), smooth.max())).tolist()


def _upwards(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def drop_asides(page: Page) -> None:
    """Leave out the blocks in doubtful elements, but for those that hold the article."""
    if not any(e.doubtful for e in page.elements):
        return
    lengths = [len(b.text) for b in page.blocks]
    rich = [n if r and n >= PROSE and _MARKS.search(b.text) else 0 for b, r, n in zip(page.blocks, selected(page.blocks), lengths)]
    held, doubted = page.totals(lengths), page.below(lambda e: e.doubtful)
    articles = [e for e in page.elements if e.tag in ("article", "main") and not e.doubtful and held[e.number]]
    if articles:
        article = max(articles, key=lambda e: (not doubted[e.number], held[e.number]))
        holders = {e.number for e in _upwards(article)}
    else:
        prose = page.totals(rich)
        holders = {e.number for e in page.elements if prose[e.number] > e.share * sum(rich)}
    out = page.below(lambda e: e.doubtful and e.number not in holders)
    page.blocks = [b for b in page.blocks if not out[b.element.number]]


def main_text(source: str | None) -> str:
    """The article of a page, one line per block; empty if the page has none."""
    page = Page(source or "")
    if page.blocks:
        drop_asides(page)
    found = page.blocks
    if not found:
        return ""
    sizes = [len(b.text) if rich else 0 for b, rich in zip(found, selected(found))]
    held = page.totals(sizes)
    # From the block of most text upwards: the article element, else the first holder of most text.
    start = max(found, key=lambda b: (held[b.element.number], len(b.text))).element
    holders = [e for e in _upwards(start) if e.tag in HOLDERS and 2 * held[e.number] > sum(sizes)]
    article = next((e for e in holders if e.tag in ("article", "main")), holders[0] if holders else None)
    inside = page.below(lambda e: e is article)
    kept = [inside[b.element.number] for b in found]
    # A title right before an article that is no element of its own kind belongs to it.
    first = kept.index(True) if True in kept else 0
    while article and article.tag not in ("article", "main") and first and found[first - 1].element.tag == "h1":
        first -= 1
        kept[first] = True
    return "\n".join(b.text for b, k in zip(found, kept) if k)


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html).

    Returns one row per input row: ``page_id``, ``url`` and ``text``. A null or empty page, and one
    of menus only, has an empty text. Character references are decoded, white space inside a block
    becomes one space, and blocks are joined by a line break. Repeated rows give repeated results;
    other columns are ignored. Memory is bounded by the longest single page.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [main_text(page.as_py()) for page in part.column(2)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"]
                )

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id bigint, url string, text string")
