"""Extract the main text of web pages by composite text density.

Every element gets the characters per tag below it, lowered by the share of
link text.  The element whose children's densities add up to the most holds the
article; its ancestors are taken in as long as they are denser than the whole
body, so a heading beside the paragraphs is not lost.  Parts that are never
article text (menus, forms, adverts, comments and the like) are left out first.
Where only part of a class name tells so, as in ``related-story``, the element
stays if it holds most of the page's text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import ship_package

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var".split())
LEFT_OUT = frozenset("head nav footer aside form script style noscript template iframe object svg math canvas button "
                     "select textarea dialog menu audio video".split())
LEFT_OUT_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
# Words in class and id attributes of parts that are not article text.
LEFT_OUT_WORDS = (
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|"
    r"menu|nav|navbar|navigation|breadcrumbs?|sidebar|side|widget|footer|header|masthead|comments?|respond|disqus|"
    r"replies|related|recommended|share|sharing|social|newsletter|subscribe|signup|login|search|pagination|pager)")
# A whole name is certain; a part of one is a hint, unless it only says what stands beside the element.
LEFT_OUT_NAMES = re.compile(rf"(?:^|\s){LEFT_OUT_WORDS}(?:$|\s)", re.IGNORECASE)
LEFT_OUT_HINTS = re.compile(rf"(?:^|[\s_-])(?<!with[_-])(?<!without[_-])(?<!no[_-])(?<!has[_-]){LEFT_OUT_WORDS}(?:$|[\s_-])", re.IGNORECASE)
ARTICLE = frozenset(("article", "main", "body", "html"))
# Elements that a start tag closes when they are still open, up to the given container.
CLOSED_BY = {"li": ("li", "ul ol"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"),
             "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}


class _Page(HTMLParser):
    """Elements in page order, each with its parent, and the text between them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.out = ["html"], [-1], [False]
        self.hinted, self.in_article = [False], [False]
        self.open, self.count = [0], Counter()  # open elements, and how many there are of each tag
        self.pieces: list[tuple[int, str | None]] = []  # element and text; None starts a new block

    def _leave(self, depth: int) -> None:
        self.count.subtract(self.tags[i] for i in self.open[depth:])
        del self.open[depth:]

    def _close(self, names: str, within: str) -> None:
        if not any(self.count[name] > 0 for name in names.split()):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in names.split():
                self._leave(depth)
                return
            if tag in within.split():
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.pieces.append((self.open[-1], " "))
        if tag not in INLINE and tag != "br":
            self._close("p", "article section div td th li blockquote body")
            self.pieces.append((self.open[-1], None))
        if tag in CLOSED_BY:
            self._close(*CLOSED_BY[tag])
        if tag in VOID:
            return
        named = dict(attrs)
        up = self.open[-1]
        out = self.out[up] or tag in LEFT_OUT or "hidden" in named
        out = out or tag == "header" and not self.in_article[up]
        out = out or (named.get("role") or "").lower() in LEFT_OUT_ROLES
        names = [named.get(k) or "" for k in ("class", "id")] if tag not in ARTICLE else []
        self.out.append(bool(out or any(map(LEFT_OUT_NAMES.search, names))))
        self.hinted.append(any(map(LEFT_OUT_HINTS.search, names)))
        self.in_article.append(self.in_article[up] or tag in ("article", "main"))
        self.tags.append(tag)
        self.parents.append(up)
        self.open.append(len(self.tags) - 1)
        self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.count[tag] > 0:
            self._leave(next(d for d in range(len(self.open) - 1, 0, -1) if self.tags[self.open[d]] == tag))
        if tag not in INLINE and tag not in VOID:
            self.pieces.append((self.open[-1], None))

    def handle_data(self, data: str) -> None:
        self.pieces.append((self.open[-1], data))


def _heed_hints(page: _Page) -> None:
    """Leave out elements whose names hint at other content, but for those that hold most of the text."""
    sizes = [0] * len(page.tags)
    for at, data in page.pieces:
        if data and not page.out[at]:
            sizes[at] += len(data.strip())
    for i in range(len(page.tags) - 1, 0, -1):
        sizes[page.parents[i]] += sizes[i]
    for i in range(1, len(page.tags)):
        page.out[i] = page.out[i] or page.out[page.parents[i]] or page.hinted[i] and 2 * sizes[i] <= sizes[0]


def _densities(page: _Page) -> tuple[list[float], list[float]]:
    """Composite density of every element, and the sum over its children."""
    n = len(page.tags)
    chars, links, tags, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
    for at, data in page.pieces:
        if data and not page.out[at]:
            chars[at] += len(data) - data.count(" ") - data.count("\n")
    for i in range(n - 1, 0, -1):
        if page.out[i]:
            continue
        up = page.parents[i]
        if page.tags[i] == "a":
            links[i], link_tags[i] = chars[i], link_tags[i] + 1
        chars[up] += chars[i]
        links[up] += links[i]
        tags[up] += tags[i] + 1
        link_tags[up] += link_tags[i]
    page_share = links[0] / max(1, chars[0])
    density, total = [0.0] * n, [0.0] * n
    for i in range(n):
        if chars[i]:
            c, lc, t, lt = chars[i], links[i], max(1, tags[i]), max(1, link_tags[i])
            base = math.log(c / max(1, c - lc) * lc + page_share * c + math.e)
            density[i] = c / t * max(0.0, math.log(c / max(1, lc) * t / lt)) / max(1e-9, math.log(base + 1))
        if i:
            total[page.parents[i]] += density[i]
    return density, total


def main_text(html: str | None) -> str:
    """The article of a page: one line per block, white space inside a block as one space."""
    page = _Page()
    page.feed(html or "")
    page.close()
    _heed_hints(page)
    density, total = _densities(page)
    best = max(range(len(total)), key=lambda i: (total[i] or density[i] * 1e-6, i))
    body = page.tags.index("body") if "body" in page.tags else 0
    while best not in (0, body) and page.parents[best] not in (0, body) and density[page.parents[best]] >= density[body]:
        best = page.parents[best]
    inside = [False] * len(page.tags)
    for i in range(len(page.tags)):
        inside[i] = not page.out[i] and (i == best or i > 0 and inside[page.parents[i]])
    blocks: list[list[str]] = [[]]
    for at, data in page.pieces:
        if data is None:
            blocks.append([])
        elif inside[at]:
            blocks[-1].append(data)
    return "\n".join(line for line in (" ".join("".join(b).split()) for b in blocks) if line)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` per page; a page without an article has an empty text."""

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = batch.pop("html").map(main_text).astype(object)
            yield batch.assign(text=text)

    kept = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    return kept.mapInPandas(extract, schema).withColumn("n_chars", F.length("text").cast("long"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    ship_package(spark)
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
