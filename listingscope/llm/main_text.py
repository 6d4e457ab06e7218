"""The main text of web pages.

The standard library's parser streams tags and text; no document tree is built.
Menus, adverts, hidden parts and the like are left out by their tags and names.
Each other block of text (paragraph, heading, list item, ...) is a line with a ratio
of characters to tags.  The ratios are smoothed with a Gaussian, so that a short
paragraph between long ones counts as content, and lines above a threshold form
the content cluster.  It chooses the regions: the <article> elements that hold
some of it, or else the smallest region that holds all of it.  All of their blocks
are returned.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingscope.llm.shared import table

#: Elements whose content is never article text.
SKIPPED = {"head", "script", "style", "noscript", "template", "iframe", "object", "svg", "canvas", "nav", "aside", "footer",
           "form", "button", "select", "textarea", "dialog", "menu"}
REGIONS = {"article", "main", "section", "div", "body", "td"}
BLOCKS = REGIONS | SKIPPED | {
    "html", "header", "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "blockquote", "pre",
    "figure", "figcaption", "table", "thead", "tbody", "tfoot", "tr", "th", "caption", "address", "details", "summary", "hr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Words that mark such parts in any element's class, id or role, if the other words of the name are general ones.
SKIPPED_NAMES = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|dialog|overlay|"
    r"comments?|respond|reply|replies|disqus|sidebar|complementary|menu|nav|navbar|navigation|breadcrumbs?|pagination|"
    r"footer|contentinfo|masthead|share|sharing|social|related|recommended|newsletter|subscribe|search|login|signup", re.IGNORECASE)
GENERAL_NAMES = re.compile(
    r"\d*|site|page|blog|post|posts|article|articles|story|stories|entry|reader|user|main|global|primary|secondary|top|bottom|left|"
    r"right|inner|outer|box|wrap|wrapper|container|content|area|block|section|list|items?|widget|panel|bar|buttons?|links?|form|"
    r"slot|unit|row|group|header|title|text|thread|results", re.IGNORECASE)
#: Where a name is cut into words: cookie-notice, cookie_notice, cookieNotice.
NAME_PARTS = re.compile(r"[_-]+|(?<=[a-z])(?=[A-Z])")
#: First words that tell what an element goes with, not what it is: with-sidebar, has-comments.
MODIFIERS = {"with", "has", "no", "without"}
HEAD_CONTENT = {"base", "link", "meta", "title", "script", "style", "noscript", "template"}
SMOOTHING_LINES = 1.0


class Skip(IntEnum):
    """How sure it is that an element is no part of the article."""
    NO = 0
    PARTLY_NAMED = 1  # kept if most of the page's text is in it
    FORM = 2  # kept if most of the text is in it and the page marks no article
    NAMED = 3
    ALWAYS = 4


@dataclass
class Part:
    """An element that is a region or may be skipped; parts are numbered in page order, the whole page is 0."""
    parent: int
    tag: str
    skip: Skip


def _named(name: str) -> Skip:
    words = NAME_PARTS.split(name)
    telling = [w for w in words if SKIPPED_NAMES.fullmatch(w)]
    if not telling or words[0].lower() in MODIFIERS or not all(w in telling or GENERAL_NAMES.fullmatch(w) for w in words):
        return Skip.NO
    return Skip.NAMED if len(telling) == len(words) else Skip.PARTLY_NAMED


class _Lines(HTMLParser):
    """Collects (text, tags, innermost part) for each block, and the parts."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.parts = [Part(0, "", Skip.NO)]
        self._open: list[tuple[str, int]] = [("", 0)]  # tag and innermost part
        self._counts: Counter[str] = Counter()  # open elements by tag
        self._text: list[str] = []
        self._tags = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.lines.append((text, self._tags, self._open[-1][1]))
        self._text, self._tags = [], 0

    def _skips(self, tag: str, attrs: dict[str, str | None]) -> Skip:
        if tag in SKIPPED or "hidden" in attrs or attrs.get("aria-hidden") == "true":
            return Skip.FORM if tag == "form" else Skip.ALWAYS
        if tag == "header" and not self._counts["article"] and not self._counts["main"]:
            return Skip.ALWAYS
        if re.search(r"display\s*:\s*none", attrs.get("style") or "", re.IGNORECASE):
            return Skip.ALWAYS
        if tag in ("html", "body", "article", "main"):
            return Skip.NO
        return max((_named(n) for key in ("class", "id", "role") for n in (attrs.get(key) or "").split()), default=Skip.NO)

    def _close_last(self) -> None:
        self._counts[self._open.pop()[0]] -= 1

    def parse_marked_section(self, i, report=1):
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:  # an unknown kind of section, which browsers read as a comment
            end = self.rawdata.find(">", i)
            return end + 1 if end >= 0 else i + 3

    def handle_starttag(self, tag, attrs):
        if self._open[-1][0] == "head" and tag not in HEAD_CONTENT:  # </head> may be left out
            self._end_line()
            self._close_last()
        if tag in BLOCKS:
            self._end_line()
            if self._open[-1][0] == "p":
                self._close_last()
        elif tag == "br":
            self._text.append(" ")
        self._tags += 1
        skip = self._skips(tag, dict(attrs))
        if tag not in VOID and (tag in BLOCKS or skip):
            if skip:
                self._end_line()
            part = self._open[-1][1]
            if tag in REGIONS or skip:
                self.parts.append(Part(part, tag, skip))
                part = len(self.parts) - 1
            self._open.append((tag, part))
            self._counts[tag] += 1

    def handle_endtag(self, tag):
        self._tags += 1
        if tag in BLOCKS or self._counts[tag]:
            self._end_line()
        if self._counts[tag]:
            while self._open[-1][0] != tag:
                self._close_last()
            self._close_last()

    def handle_data(self, data):
        self._text.append(data)

    def close(self):
        super().close()
        self._end_line()


def _with_inner(amounts: list[int], parts: list[Part]) -> list[int]:
    """Amounts of all parts, each with those of the parts inside it."""
    total = list(amounts)
    for i in range(len(parts) - 1, 0, -1):
        total[parts[i].parent] += total[i]
    return total


def _inside(marked: set[int], parts: list[Part]) -> list[bool]:
    """Whether each part is marked or inside a marked one."""
    found = [0 in marked]
    for i, part in enumerate(parts[1:], 1):
        found.append(i in marked or found[part.parent])
    return found


def _skipped_parts(parser: _Lines) -> list[bool]:
    """Whether each part is skipped or inside a skipped one.

    A form, or a part named like a menu or sidebar, is kept if it holds the page's first article.
    """
    parts = parser.parts
    hidden = _inside({i for i, p in enumerate(parts) if p.skip == Skip.ALWAYS}, parts)
    held = [0] * len(parts)
    for text, _, part in parser.lines:
        if not hidden[part]:
            held[part] += len(text)
    held = _with_inner(held, parts)
    around, at = set(), next((i for i, p in enumerate(parts) if p.tag in ("article", "main") and not hidden[i]), 0)
    marked = at > 0
    while at:
        around.add(at)
        at = parts[at].parent
    kept = lambda i, skip: i in around or 2 * held[i] > held[0] and (skip == Skip.PARTLY_NAMED or skip == Skip.FORM and not marked)
    return _inside({i for i, p in enumerate(parts) if p.skip == Skip.ALWAYS or p.skip and not kept(i, p.skip)}, parts)


def _content_lines(lines: list[tuple[str, int, int]]) -> np.ndarray:
    """Lines whose smoothed text-to-tag ratio reaches the threshold."""
    ratio = np.array([len(text) / max(1, tags) for text, tags, _ in lines], dtype=float)
    reach = np.arange(-3, 4)
    weights = np.exp(-0.5 * (reach / SMOOTHING_LINES) ** 2)
    smooth = np.convolve(np.pad(ratio, 3, mode="edge"), weights / weights.sum(), mode="valid")
    return smooth >= min(smooth.std(), smooth.mean()) - 1e-9


def main_text(html: str | None) -> str:
    """The article's blocks, white space inside each made one space, joined by empty lines; '' if there is none."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parts, skipped = parser.parts, _skipped_parts(parser)
    lines = [line for line in parser.lines if not skipped[line[2]]]
    if not lines:
        return ""
    weight = [0] * len(parts)
    for (text, _, part), good in zip(lines, _content_lines(lines)):
        weight[part] += len(text) * bool(good)
    weight = _with_inner(weight, parts)
    chosen, outermost = {}, [0] * len(parts)
    for i, part in enumerate(parts):
        named = part.tag in ("article", "main")
        outermost[i] = outermost[part.parent] or i * named
        if named and weight[i] and weight[i] == weight[outermost[i]]:
            chosen[outermost[i]] = i  # every outermost article with content, or the one inside that holds all of it
    if not chosen:  # the innermost region with the whole cluster
        chosen[0] = max(i for i, p in enumerate(parts) if weight[i] == weight[0] and (i == 0 or p.tag in REGIONS)) if weight[0] else 0
    inside = _inside(set(chosen.values()), parts)
    return "\n\n".join(text for text, _, part in lines if inside[part])


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [main_text(html) for html in batch["html"]]
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts,
                            "n_chars": [len(t) for t in texts]})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page; other columns are ignored.

    NULL, empty and text-free html gives an empty text.  Repeated rows give
    repeated results.
    """
    return pages.select("page_id", "url", "html").mapInPandas(_extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page in the table."""
    pages = table(spark, data_dir, "pages")
    return extract_main_text(pages.withColumn("page_id", F.col("page_id").cast("long")))
