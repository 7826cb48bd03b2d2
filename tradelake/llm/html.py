"""Main-text extraction from web pages by composite text density.

Every element's density is its characters per tag, adjusted for links: text
without links makes it grow, link text makes it shrink. The densities of an
element's children add up to its density sum, which is largest for the element
that holds the article's paragraphs. The smallest density on the way from that
element up to the body is the threshold for whatever stands beside it: of every other
element that reaches it, the part with the largest density sum stays as well. Short blocks
are thin: headings stay where kept text follows them, and an ``article`` or ``main`` element
around the paragraphs keeps all blocks that are not mostly links. Elements that announce themselves
as menus, notices, adverts and the like are removed beforehand, unless they hold the
page's article or most of its text: a wrapper may be named after the sidebar beside the
text. Elements named as readers' comments always go.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Elements without content, elements that do not interrupt a line of text, and
# elements whose content is never part of an article.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
OUTSIDE = set(
    "head script style noscript template title nav aside footer button select textarea dialog menu iframe object "
    "svg canvas audio video".split()
)
# Words in a class, id or role that name such content.
NAMES = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs footer cookie cookies consent notice popup modal newsletter subscribe subscription share "
    "sharing social related recommended comment comments reply replies disqus complementary contentinfo search".split()
)
# What the class or id of readers' comments begins with; a page "with-comments" is none.
COMMENTS = re.compile(r"(?:^|\s)(?:comments?|replies|reply|respond|disqus)(?![a-z])")
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Elements that a new element of the given kinds ends.
ENDS = {
    "p": "p",
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "tr": "tr td th",
    "td": "td th",
    "th": "td th",
    "option": "option",
}
_ENDS_PARAGRAPH = set(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "main menu nav ol p pre section table ul".split()
)
_SCOPES = set("table ul ol dl div section article main body td th".split())
_NAME = re.compile(r"[a-z]+")


class _Page(HTMLParser):
    """Collects a page's elements, in page order, and its pieces of text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.outside, self.named = [0], ["body"], [False], [False]
        self.open: list[int] = [0]
        # How deep the open elements of every tag lie.
        self.depths: dict[str, list[int]] = {}
        self.texts: list[tuple[int, int, str]] = []
        self.block = 0
        self.in_article = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.block += 1
        if tag in ("html", "body"):
            return
        if tag == "br":
            self.handle_data(" ")
        if tag in _ENDS_PARAGRAPH:
            self._close({"p"}, _SCOPES)
        elif tag in ENDS:
            self._close(set(ENDS[tag].split()), _SCOPES - {"td", "th"} if tag == "tr" else _SCOPES - set(ENDS[tag].split()))
        number = len(self.tags)
        self.parents.append(self.open[-1])
        self.tags.append(tag)
        named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
        outside = tag in OUTSIDE or (tag == "header" and not self.in_article) or COMMENTS.search(named) is not None
        self.outside.append(self.outside[self.open[-1]] or outside)
        self.named.append(not NAMES.isdisjoint(_NAME.findall(named)))
        if tag not in VOID:
            self.depths.setdefault(tag, []).append(len(self.open))
            self.open.append(number)
            self.in_article += tag in ("article", "main")

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.block += 1
        self._close({tag}, set())

    def handle_data(self, data: str) -> None:
        if not self.outside[self.open[-1]]:
            self.texts.append((self.open[-1], self.block, data))

    def discard_named(self) -> None:
        """Take forms and elements with telling names for no part of the article, unless they hold it.

        The article is the longest ``article`` or ``main`` element without such a
        name. If there is none with a tenth of the page's text, an element that
        holds most of the text stays. Link text does not count.
        """
        count = len(self.tags)
        doubtful = [t == "form" or (n and t not in ("article", "main")) for t, n in zip(self.tags, self.named, strict=True)]
        if not any(doubtful):
            return
        linked, sizes = self.within({"a"}), [0] * count
        for n, _, data in self.texts:
            if not linked[n]:
                sizes[n] += len("".join(data.split()))
        for n in range(count - 1, 0, -1):
            sizes[self.parents[n]] += sizes[n]
        articles = [n for n in range(count) if self.tags[n] in ("article", "main") and not self.named[n] and not self.outside[n]]
        article = max(articles, key=sizes.__getitem__, default=0)
        if sizes[article] * 10 < sizes[0]:
            article = 0
        holding, n = set(), article
        while n:
            n = self.parents[n]
            holding.add(n)
        for n in range(1, count):
            stays = n in holding or (not article and sizes[n] * 2 > sizes[0])
            self.outside[n] = self.outside[n] or self.outside[self.parents[n]] or (doubtful[n] and not stays)
        self.texts = [text for text in self.texts if not self.outside[text[0]]]

    def within(self, tags: set[str]) -> list[bool]:
        """Whether every element is one of ``tags`` or within one."""
        found = [tag in tags for tag in self.tags]
        for n in range(1, len(found)):
            found[n] = found[n] or found[self.parents[n]]
        return found

    def _close(self, tags: set[str], scopes: set[str]) -> None:
        """End the innermost open element with one of ``tags``, and those within it, up to a scope."""
        depth = self._innermost(tags)
        if depth and depth >= self._innermost(scopes):
            for number in self.open[depth:]:
                self.depths[self.tags[number]].pop()
                self.in_article -= self.tags[number] in ("article", "main")
            del self.open[depth:]

    def _innermost(self, tags: set[str]) -> int:
        return max((self.depths[tag][-1] for tag in tags if self.depths.get(tag)), default=0)


def densities(page: _Page) -> tuple[np.ndarray, np.ndarray]:
    """The composite text density and the density sum of every element."""
    count = len(page.tags)
    chars, link_chars, tags, link_tags = (np.zeros(count) for _ in range(4))
    linked = page.within({"a"})
    for n, _, data in page.texts:
        size = len(data) if data.isalnum() else len("".join(data.split()))
        chars[n] += size
        link_chars[n] += size * linked[n]
    for n in range(count - 1, 0, -1):
        if not page.outside[n]:
            up = page.parents[n]
            chars[up] += chars[n]
            link_chars[up] += link_chars[n]
            tags[up] += tags[n] + 1
            link_tags[up] += link_tags[n] + (page.tags[n] == "a")
    plain = np.maximum(chars - link_chars, 1)
    base = np.log(chars / plain * link_chars + link_chars[0] / max(chars[0], 1) * chars + np.e)
    ratio = chars / np.maximum(link_chars, 1) * np.maximum(tags, 1) / np.maximum(link_tags, 1)
    # Without any link text the base is one and the adjustment has no meaning.
    adjusted = np.log(np.maximum(ratio, 1)) / np.maximum(np.log(base), 1e-9)
    density = chars / np.maximum(tags, 1) * np.where(base > 1 + 1e-6, adjusted, 1)
    # Elements within a line are part of their block's text, not children with a density of their own.
    blocks = np.array([n for n in range(1, count) if page.tags[n] not in INLINE], dtype=np.int64)
    sums = np.zeros(count)
    np.add.at(sums, np.array(page.parents)[blocks], density[blocks])
    return density, sums


def kept_elements(page: _Page) -> tuple[list[bool], list[bool]]:
    """Which elements belong to the article by their densities, and which lie in an element that declares it.

    Within the whole page and within every element that reaches the threshold, the
    part with the largest density sum is kept with all it holds.
    """
    density, sums = densities(page)
    count = len(page.tags)
    # The element with the largest density sum within every element, itself included.
    largest = list(range(count))
    for n in range(count - 1, 0, -1):
        up = page.parents[n]
        if page.tags[n] not in INLINE and sums[largest[n]] > sums[largest[up]]:
            largest[up] = largest[n]
    threshold, n, article = density[largest[0]], largest[0], 0
    while n:
        article = n if page.tags[n] in ("article", "main") else article
        n = page.parents[n]
        threshold = min(threshold, density[n])
    kept, thin = [False] * count, INLINE | HEADINGS
    for n in range(count):
        if n == 0 or (page.tags[n] not in thin and density[n] >= threshold):
            kept[largest[n]] = True
    declared = [n == article and n > 0 for n in range(count)]
    for n in range(1, count):
        kept[n] = kept[n] or kept[page.parents[n]]
        declared[n] = declared[n] or declared[page.parents[n]]
    return kept, declared


def main_text(html: str | None) -> str:
    """The article of a page: its blocks of text, each on one line, with an empty line between them."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page.discard_named()
    if not page.texts:
        return ""
    kept, declared = kept_elements(page)
    headed, linked = page.within(HEADINGS), page.within({"a"})
    blocks: dict[int, list[tuple[int, str]]] = {}
    for n, block, data in page.texts:
        blocks.setdefault(block, []).append((n, data))
    lines, follows = [], False
    for parts in reversed(blocks.values()):
        line = " ".join("".join(data for _, data in parts).split())
        if line:
            plain = sum(len(data) * (-1 if linked[n] else 1) for n, data in parts) >= 0
            stays = any(kept[n] or (declared[n] and plain) for n, _ in parts)
            follows = stays or (follows and any(headed[n] for n, _ in parts))
            if follows:
                lines.append(line)
    return "\n\n".join(reversed(lines))


def extract_text(html: Column | str) -> Column:
    """``main_text`` of a column; a null page has an empty text."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return extract(F.col(html) if isinstance(html, str) else html)


def text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    texts = pages.select("page_id", "url", extract_text("html").alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
