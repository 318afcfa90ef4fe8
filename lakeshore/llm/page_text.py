"""The main text of web pages, found by the ratios of their tag paths.

Every piece of text hangs on a path of tags from the root of its page.  Paths that carry an article
have long texts with punctuation; menus and the like have many short ones.  So text length and
punctuation are added up per path, and each block of text gets what its paths have for each piece.
These values are smoothed over neighbouring blocks, and both are fused.  Blocks that reach the page's
standard deviation are content, and bring in what stands in the same container, such as headings and
short paragraphs.  What the markup calls a menu, a notice or the like never counts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from statistics import pstdev
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements that hold no text of their own, and need no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stand within a line; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
                   "strike strong sub sup time tt u var wbr img".split())
# Start tags that end an open element: the elements they end, and those that keep it open.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
# Elements that may hold an article, and those that say so.
CONTAINERS = frozenset("article body center div main section td".split())
ARTICLES = frozenset(["article", "main"])
# Never part of an article: by tag, by role, and by the words of a class or id.
OTHER_TAGS = frozenset("applet aside audio button canvas datalist dialog fieldset footer form frameset head iframe input menu nav noscript "
                       "object script select style svg template textarea title video".split())
OTHER_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
OTHER_WORDS = frozenset("ad ads advert adverts advertisement advertisements advertising adsense banner breadcrumb breadcrumbs comment "
                        "commentlist comments consent cookie cookies disclaimer disqus footer gdpr masthead menu modal nav navbar navigation "
                        "newsletter notice notices notification pager pagination popup promo promotion related replies respond share sharing "
                        "sidebar signup skip social sponsor sponsored subscribe toolbar widget widgets".split())

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A tag or comment that never ends, which hides what follows.
_CUT_TAG = re.compile("<[A-Za-z/!?]")
_PUNCTUATION = re.compile("[,.;:!?…、。！，：；？؟،।]")


class Element(NamedTuple):
    """An open element: its tag path by number, its container, and whether its text can't be content."""

    tag: str
    path: int
    container: int
    article: bool
    other: bool


class Block(NamedTuple):
    """A run of text between the edges of blocks, and the paths of its pieces."""

    text: str
    paths: set[int]
    container: int
    article: bool
    heading: bool


def is_other(tag: str, attributes: dict[str, str | None], in_article: bool) -> bool:
    """Whether the markup tells that an element isn't part of the article."""
    if tag in OTHER_TAGS or "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    if tag == "header":  # that of an article has its headline
        return not in_article
    if (attributes.get("role") or "").lower() in OTHER_ROLES:
        return True
    if tag in ("html", "body") or tag in ARTICLES and not in_article:
        return False  # such classes describe the page
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    return any(word.lower() in OTHER_WORDS for word in _WORD.findall(names))


class PageReader(HTMLParser):
    """Reads a page into its blocks of text, whether or not its tags are closed."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.ratios: dict[int, list[int]] = {}  # per path: length, punctuation, pieces
        self.numbers: dict[tuple[int, str], int] = {}
        self.open = [Element("", 0, 0, False, False)]
        self.count = Counter()
        self.containers = 0
        self.pieces: list[str] = []
        self.paths: set[int] = set()

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            last = self.open[-1]
            heading = any(element.tag == "h1" for element in self.open[-3:])
            self.blocks.append(Block(text, self.paths, last.container, last.article, heading))
        self.pieces, self.paths = [], set()

    def _close(self, at: int) -> None:
        self.count.subtract(element.tag for element in self.open[at:])
        del self.open[at:]

    def _close_implied(self, tag: str) -> None:
        ended, kept = ENDS.get(tag, ({"p"}, CONTAINERS))
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in ended:
                return self._close(at)
            if self.open[at].tag in kept:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.pieces.append(" ")
        if tag not in INLINE and tag != "br":
            self.end_block()
            if any(self.count[ended] > 0 for ended in ENDS.get(tag, ({"p"},))[0]):
                self._close_implied(tag)
        if tag in VOID:
            return
        above = self.open[-1]
        attributes = dict(attrs)
        article = above.article or tag in ARTICLES or attributes.get("role") in ARTICLES
        container = above.container
        if tag in CONTAINERS and not above.article:
            self.containers += 1
            container = self.containers
        path = self.numbers.setdefault((above.path, tag), len(self.numbers) + 1)
        self.open.append(Element(tag, path, container, article, above.other or is_other(tag, attributes, above.article)))
        self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash closes void elements only

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.count[tag] <= 0:
            return
        at = next(k for k in range(len(self.open) - 1, 0, -1) if self.open[k].tag == tag)
        if tag in INLINE:  # doesn't end the blocks within
            self.count[tag] -= 1
            del self.open[at]
        else:
            self._close(at)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)  # as browsers read it

    def handle_data(self, data: str) -> None:
        last = self.open[-1]
        if last.other:
            return
        self.pieces.append(data)
        length = len(data.strip())
        if length:
            self.paths.add(last.path)
            ratio = self.ratios.setdefault(last.path, [0, 0, 0])
            ratio[0] += length
            ratio[1] += len(_PUNCTUATION.findall(data))
            ratio[2] += 1


def content_blocks(blocks: list[Block], ratios: dict[int, list[int]]) -> list[Block]:
    """The blocks of the main text, in page order."""
    if any(block.article for block in blocks):
        blocks = [block for block in blocks if block.article]
    value = {path: length / pieces * (1 + marks / pieces) for path, (length, marks, pieces) in ratios.items()}
    own = [max(value[path] for path in block.paths) for block in blocks]
    smooth = [(before + 2 * x + after) / 4 for before, x, after in zip(own[:1] + own, own, own[1:] + own[-1:])]
    scores = [math.sqrt(x * near) for x, near in zip(own, smooth)]
    least = pstdev(scores) if scores else 0
    chosen = {block.container for block, score in zip(blocks, scores) if score >= least}
    return [block for block in blocks if block.container in chosen or block.heading]


def main_text(html: str | None) -> str:
    """The blocks of a page's article, with single spaces, one a line.  Null or no text gives ''."""
    reader = PageReader()
    reader.feed(html or "")
    if not _CUT_TAG.match(reader.rawdata):
        reader.close()
    reader.end_block()
    return "\n".join(block.text for block in content_blocks(reader.blocks, reader.ratios))


def page_text(html: Column | str) -> Column:
    """The main text of a column of pages."""
    def extract(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for page in pages:
            yield pa.array((main_text(value.as_py()) for value in page), pa.string())
    return F.arrow_udf(extract, "string")(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points of the text) of every row of ``pages``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are left out.
    The columns page_id, url and html count; an empty table gives no rows.
    """
    found = pages.select("page_id", "url", page_text("html").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
