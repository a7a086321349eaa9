"""The main text of web pages.

Markup tells most of it: what stands in an article is its text, except for parts that are
marked as something else, and menus, forms or footers are never text. Text that markup leaves
open (a page without an article) is compared with the other pages of its host. The token streams
of all text outside articles form one sequence per host; its suffixes are ordered by their
first words, so that those which begin alike on different pages meet. What they share is the
host's boilerplate and goes; what is unique to the page stays. Variants of one page, such as its
print view, count as one page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskline.llm.components import connected_components
from riskline.llm.shared import read, written
from riskline.llm.urls import host_of
from riskline.session import checkpointed

REPEATED_WORDS = 6  # the least length of a substring that counts as repeated
COVERED_SHARE = 0.5  # of a block's words under repeated substrings that makes it boilerplate
VARIANT_SHARE = 0.5  # of a page's suffixes, weighted by rarity, that it shares with a variant of itself

# Elements whose text is never part of an article, and those whose content is no text at all.
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "textarea", "fieldset", "noscript"}
SILENT = {"script", "style", "template", "svg", "iframe", "object", "audio", "video", "canvas", "head", "title"}
# Words in a class, id or role that name something beside the article. Other words in the same name mean another thing
# ("related-work", "comments-open", "with-sidebar"), except for those that only say which part it is or what it holds.
ASIDE_WORDS = set("""ad ads advert adverts advertisement advertisements advertising sponsor sponsors sponsored promo promos promotion banner
    banners cookie cookies consent gdpr popup popups modal newsletter newsletters subscribe subscription paywall login signup nav navbar
    navigation subnav topnav menu menus submenu breadcrumb breadcrumbs pagination toolbar sidebar sidebars complementary widget widgets
    footer contentinfo copyright disclaimer notice notices alert alerts related
    recommended recommendations social share sharing form search skip""".split())
COMMENT_WORDS = set("comment comments kommentar kommentare comentario comentarios commentaire commentaires disqus reply replies".split())
PART_WORDS = set("""area bar block bottom box button buttons container entries entry footer group header icons inner item items left link links
    list main message article articles post posts stories news primary recent right secondary section site slot social thread title top
    unit wrap wrapper""".split())
ASIDE_OUTSIDE = {"header", "masthead"}  # within an article, its own header belongs to it
HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}  # all that a head can hold
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr",
          "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th",
          "thead", "title", "tr", "ul"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

# Where text stands.
ARTICLE, MAIN, OPEN, BESIDE, NOWHERE = range(5)

_hint_words = re.compile(r"[A-Z]?[^\W\d_A-Z]+|[A-Z]+").findall
_words = re.compile(r"\w+").findall


def _marks(hints: str, aside: set[str]) -> bool:
    """Whether a class, id or role names its element by one of the words ``aside``."""
    for name in hints.split():
        words = {word.lower() for word in _hint_words(name) if len(word) > 1}
        if words & aside and words <= aside | PART_WORDS:
            return True
    return False


class _Blocks(HTMLParser):
    """Splits a page into blocks of text and notes where each stands."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str]] = []
        self.parts: list[str] = []
        self.stack: list[tuple[str, int]] = []  # open elements with the place of their text
        self.open: Counter[str] = Counter()  # how many elements of each name are open
        self.place = OPEN
        self.articles = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.place, text))
        self.parts.clear()

    def _leave(self, position: int) -> None:
        place = self.stack[position - 1][1] if position else OPEN
        if place != self.place:
            self.end_block()
        self.open.subtract(tag for tag, _ in self.stack[position:])
        del self.stack[position:]
        self.place = place

    def _leave_head(self) -> None:
        """A head may lack its end tag; what can't stand in it ends it."""
        if self.stack and self.stack[-1][0] == "head":
            self._leave(len(self.stack) - 1)

    def _place_of(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        outside, known = self.place not in (ARTICLE, MAIN), dict(attrs)
        if tag in SILENT or self.place == NOWHERE or "hidden" in known:
            return NOWHERE
        if tag in ASIDE or self.place == BESIDE or tag == "header" and outside:
            return BESIDE
        aside = ASIDE_WORDS | COMMENT_WORDS | (ASIDE_OUTSIDE if outside else set())
        if tag in ("html", "body", "main") or tag in HEADINGS:
            aside = set()
        elif tag == "article" and self.place != ARTICLE:
            aside = COMMENT_WORDS if self.articles else set()  # an article behind another one can be a comment on it
        if aside and any(_marks(known.get(name) or "", aside) for name in ("class", "id", "role")):
            return BESIDE
        if tag == "article":
            self.articles += 1
            return ARTICLE
        return MAIN if (tag == "main" or known.get("role") == "main") and outside else self.place

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Browsers take ``<![...`` for a comment that ends at the next ``>``."""
        return self.rawdata.find(">", i) + 1 or -1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD:
            self._leave_head()
        if tag in BLOCKS:
            self.end_block()
            if self.stack and self.stack[-1][0] == "p":  # a new block ends a paragraph
                self._leave(len(self.stack) - 1)
        elif tag == "br":
            self.parts.append(" ")
        if tag not in VOID:
            place = self._place_of(tag, attrs)
            if place != self.place:
                self.end_block()
                self.blocks.append((place, ""))  # an empty article is one, too
            self.stack.append((tag, place))
            self.open[tag] += 1
            self.place = place

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        if self.open[tag] > 0:
            self._leave(next(position for position in range(len(self.stack) - 1, -1, -1) if self.stack[position][0] == tag))

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._leave_head()
        if self.place != NOWHERE:
            self.parts.append(data)


def blocks(html: str | None) -> list[tuple[int, str]]:
    """The page's blocks of text in order, white space reduced, each with its place."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


def suffixes(texts: list[str]) -> np.ndarray:
    """The first words of every suffix of the token stream, as hashes."""
    words = [w.lower() for text in texts for w in _words(text)]
    runs = zip(*(words[i:] for i in range(REPEATED_WORDS)))
    return np.fromiter((xxhash.xxh64_intdigest(" ".join(run)) for run in runs), np.uint64).view(np.int64)


def main_text(found: list[tuple[int, str]], repeated: np.ndarray) -> str:
    """Join the blocks of the article, else of the main element, else the open blocks that
    are not covered by ``repeated`` beginnings of suffixes."""
    for place in (ARTICLE, MAIN):
        if any(p == place for p, _ in found):
            return "\n".join(text for p, text in found if text and p == place)
    outside = [text for _, text in found]
    starts = np.flatnonzero(np.isin(suffixes(outside), repeated)) if len(repeated) else np.empty(0, int)
    lengths = np.array([len(_words(text)) for text in outside], int)
    change = np.zeros(lengths.sum() + 1, int)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + REPEATED_WORDS, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change)[:-1] > 0)])
    ends = np.cumsum(lengths)
    shares = (covered[ends] - covered[ends - lengths]) / np.maximum(lengths, 1)
    return "\n".join(text for (place, text), share in zip(found, shares) if text and place == OPEN and share < COVERED_SHARE)


def _outside_streams(pages: DataFrame) -> DataFrame:
    """Per page with text outside articles: its different suffixes, and whether markup leaves it open."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page, html in zip(*(batch.column(i) for i in range(3))):
                found = blocks(html.as_py())
                beginnings = np.unique(suffixes([text for place, text in found if place not in (ARTICLE, MAIN)]))
                if len(beginnings):
                    rows.append((host.as_py(), page.as_py(), not any(p in (ARTICLE, MAIN) for p, _ in found), beginnings))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64()),
                                              pa.array([r[2] for r in rows], pa.bool_()),
                                              pa.array([r[3] for r in rows], pa.list_(pa.int64()))], ["host", "page", "open", "suffixes"])

    return pages.select("host", "page", "html").mapInArrow(run, "host string, page long, open boolean, suffixes array<long>")


def _boilerplate(streams: DataFrame) -> DataFrame:
    """Per page that markup leaves open: the suffixes that different pages of its host share.

    Pages are variants of each other if they share most of their suffixes. A suffix counts the
    less, the more of the host's pages have it, so menus make no variants of short pages.
    """
    streams = checkpointed(streams.dropDuplicates(["host", "page"]))
    hosts = streams.groupBy("host").agg(F.count("*").alias("host_pages"))
    found = streams.select("host", "page", "open", F.explode("suffixes").alias("suffix"))
    repeated = found.groupBy("host", "suffix").agg(
        F.count("*").alias("pages"), F.count_if(~F.col("open")).alias("others"),
        F.min(F.when(F.col("open"), F.col("page"))).alias("first")).where("pages > 1 and first is not null")
    shared = checkpointed(found.where("open").drop("open").join(repeated, ["host", "suffix"]))

    rarity = F.log1p(F.col("host_pages") / F.col("pages"))
    by_first = shared.join(hosts, "host").groupBy("host", "page", "first").agg(
        F.sum(rarity).alias("weight"), F.count("*").alias("number"))
    pages = by_first.groupBy("host", "page").agg(
        F.max_by("first", F.when(F.col("first") != F.col("page"), F.col("weight"))).alias("first"),
        F.max(F.when(F.col("first") != F.col("page"), F.col("weight"))).alias("most"),
        F.sum("weight").alias("weight"), F.sum("number").alias("number"))
    sizes = streams.where("open").select("host", "page", F.size("suffixes").alias("size"))
    whole = F.col("weight") + (F.col("size") - F.col("number")) * F.log1p("host_pages")
    node = F.xxhash64("host", "page")
    links = pages.join(sizes, ["host", "page"]).join(hosts, "host").where(F.col("most") >= VARIANT_SHARE * whole).select(
        F.least(node, F.xxhash64("host", "first")).alias("a"), F.greatest(node, F.xxhash64("host", "first")).alias("b"))
    variants = written(connected_components(links).select("node", "component"))
    shared = shared.withColumn("node", node).join(variants, "node", "left").withColumn("content", F.coalesce("component", "node"))
    different = shared.groupBy("host", "suffix").agg(
        F.min("content").alias("a"), F.max("content").alias("b"), F.max("others").alias("others")).where("a != b or others > 0")
    return shared.join(different.select("host", "suffix"), ["host", "suffix"]).groupBy("host", "page").agg(
        F.collect_set("suffix").alias("repeated"))


@F.arrow_udf(StringType())
def _extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for pages, repeated in batches:
        yield pa.array([main_text(blocks(html.as_py()), np.array(found.as_py() or [], np.int64)) for html, found in zip(pages, repeated)],
                       pa.string())


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by line feeds. A page without text, or null, gives an empty string. Pages with
    equal html, or with mostly the same text, count as one when repeats are sought. Rows stay as they are; other columns are
    ignored.
    """
    pages = pages.select("page_id", "url", F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")).withColumns(
        {"host": host_of(F.col("url")), "page": F.xxhash64("html")})
    return pages.join(written(_boilerplate(_outside_streams(pages))), ["host", "page"], "left").select("page_id", "url", _extract("html", "repeated").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page with its length."""
    return extract(read(spark, data_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
