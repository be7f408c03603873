"""Main text of web pages, by removing what a site repeats.

Elements that occur with the same content on many pages of a host are its
template: menus, notices, adverts. So are elements whose content changes but whose
shape does not: the tags and classes of the subtree without its text, beside the
part of a page that holds most of it. Every page reports a hash of each element's
subtree and of its shape, Spark counts them per host, and extraction deletes the
repeated ones. Copies of one article count as one page, so they do not turn the
article into template. What shows by its tag or class that it is no article text goes too,
also on hosts with few pages; where a page marks its article, only that counts,
whatever the classes of the elements around it say.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import stored

# A subtree is template from this many different pages of a host, however many the host has.
LEAST_PAGES = 5
# A shape is template only if it holds no more than this share of the text of the host's pages that have it.
LARGEST_SHARE = 0.1

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^>]*+(?:>|\Z))",
    re.DOTALL,
)
CLASS = re.compile(r"""\bclass\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
HINTS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
# Elements whose content is not markup.
RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "xmp"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr img br".split()
)
INLINE_VOID = INLINE & VOID
# Elements that are never article text, and words that say the same as a class, id or role.
OUTSIDE = set("head nav header footer aside form button select dialog menu template svg object".split()) | RAW
OUTSIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice notices "
    "newsletter subscribe popup modal overlay sidebar menu nav navbar navigation breadcrumb breadcrumbs header footer masthead "
    "comment comments disqus respond share sharing social related recommended widget search".split()
)
# Words that such a name may have besides: "site-footer" is a footer, but "no-sidebar" and "entry-header" are something else.
BESIDE_WORDS = set(
    "site top bottom left right primary secondary area bar box block list item items link links button buttons icons form "
    "text posts articles stories signup message slot unit".split()
)
ARTICLE = {"article", "main"}
# How an element is outside the article: not at all, by its class, id or role, or by its tag.
INSIDE, HINTED, TAGGED = range(3)
# The article that a block is in: none, or a marked one; higher numbers count those within hinted elements.
UNMARKED, MARKED = range(2)
# An element of these closes an open one of the same group.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
# Text elements: repeated ones are passages that articles share, not template.
TEXT = set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre blockquote figcaption html body".split()) | ARTICLE


class _Open:
    """An element that is open while a page is read."""

    __slots__ = ("tag", "outside", "article", "first", "parts", "shape")

    def __init__(self, tag: str, outside: int, article: int, first: int, attributes: str = ""):
        self.tag, self.outside, self.article, self.first, self.parts = tag, outside, article, first, [tag]
        named = CLASS.search(attributes)
        # Numbers in class names tell elements apart, not kinds of elements.
        self.shape = [f"{tag} {re.sub('[0-9]+', '', named[1]) if named else ''}"]


def _says_outside(name: str) -> bool:
    words = set(re.split(r"[^a-z]+", name)) - {""}
    return not OUTSIDE_WORDS.isdisjoint(words) and words <= OUTSIDE_WORDS | BESIDE_WORDS


def _marked_outside(tag: str, attributes: str, in_article: int) -> int:
    if tag in ("html", "body") or (tag == "header" and in_article):
        return INSIDE
    if tag in OUTSIDE:
        return TAGGED
    names = (name for m in HINTS.findall(attributes) for name in m.strip("\"'").lower().split())
    return HINTED if any(map(_says_outside, names)) else INSIDE


class Page(NamedTuple):
    """The blocks of a page (text, how it is outside, its article) and its subtrees (hash, first block, end, hash of the shape)."""

    blocks: list[tuple[str, int, int]]
    subtrees: list[tuple[int, int, int, int]]
    # Blocks of the smallest element that holds most of the page's text: from the first until before the end.
    body: tuple[int, int]


def _body(blocks: list, elements: list[tuple[int, int]]) -> tuple[int, int]:
    ends = [0, *accumulate(len(text) for text, _, _ in blocks)]
    most = [(ends[end] - ends[first], first, end) for first, end in elements if 2 * (ends[end] - ends[first]) > ends[-1]]
    return min(most, default=(0, 0, len(blocks)))[1:]


def read_page(html: str | None, marks: bool = True) -> Page:
    """A page's blocks and subtrees. Without ``marks``, nothing is read from what tags and classes say of the article.

    A block's text is decoded, with single spaces. Unclosed and stray tags are
    read as browsers do for the elements that matter here.
    """
    html = html or ""
    blocks: list[tuple[str, int, int]] = []
    subtrees: list[tuple[int, int, int, int]] = []
    elements: list[tuple[int, int]] = []
    stack = [_Open("", INSIDE, UNMARKED, 0)]
    hinted_articles = 0
    text: list[str] = []

    def end_block() -> None:
        words = " ".join("".join(text).split())
        text.clear()
        if words:
            blocks.append((words, stack[-1].outside, stack[-1].article))
            stack[-1].parts.append(words)

    def close(depth: int) -> None:
        while len(stack) > depth:
            end_block()
            done = stack.pop()
            digest = xxhash.xxh64_intdigest("\0".join(done.parts)) - (1 << 63)
            stack[-1].parts.append(str(digest))
            shape = xxhash.xxh64_intdigest("\0".join(done.shape)) - (1 << 63)
            # A list of five entries has the shape of one of six.
            if stack[-1].shape[-1] != str(shape):
                stack[-1].shape.append(str(shape))
            if len(blocks) > done.first:
                if done.tag not in TEXT:
                    subtrees.append((digest, done.first, len(blocks), shape))
                if done.tag not in TEXT - ARTICLE:
                    elements.append((done.first, len(blocks)))

    at = 0
    while token := TOKEN.search(html, at):
        text.append(unescape(html[at : token.start()]))
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "br":
            text.append(" ")
        if not tag or tag in INLINE_VOID:
            continue
        if tag in INLINE:
            # Only an inline element that is no article text stands on the stack; others leave a block whole.
            if token["close"] and all(o.tag != tag for o in stack):
                continue
            if not token["close"] and not (marks and _marked_outside(tag, token["attributes"], stack[-1].article)):
                continue
        if token["close"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            end_block()
            if depth:
                close(depth)
            continue
        end_block()
        if tag in VOID:
            continue
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in CLOSES.get(tag, ()):
                close(i)
            if stack[i if i < len(stack) else -1].tag not in INLINE:
                break
        article = stack[-1].article
        outside = max(stack[-1].outside, _marked_outside(tag, token["attributes"], article)) if marks else INSIDE
        if marks and tag in ARTICLE and not article and outside != TAGGED:
            article = MARKED
            if tag == "article" and outside == HINTED:
                hinted_articles += 1
                article += hinted_articles
            outside = INSIDE
        stack.append(_Open(tag, outside, article, len(blocks), token["attributes"]))
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            stack.pop()
    text.append(unescape(html[at:]))
    close(1)
    end_block()
    return Page(blocks, subtrees, _body(blocks, elements))


def main_text(html: str | None, template: set[int] | frozenset[int] = frozenset(), marks: bool = True) -> str:
    """The article's blocks, joined by line breaks; ``template`` holds hashes of subtrees and shapes to delete."""
    return _article(read_page(html, marks), template)


def _beside(body: tuple[int, int], first: int, end: int) -> bool:
    return end <= body[0] or first >= body[1]


def _article(page: Page, template: set[int] | frozenset[int] = frozenset()) -> str:
    deleted: set[int] = set()
    for digest, first, end, shape in page.subtrees:
        if digest in template or (shape in template and _beside(page.body, first, end)):
            deleted.update(range(first, end))
    sizes: dict[int, int] = {}
    for text, outside, article in page.blocks:
        if not outside:
            sizes[article] = sizes.get(article, 0) + len(text)
    # An article within a hinted element is the page's own unless there is another, or more text without a mark: then it is a teaser.
    hinted = max((size for article, size in sizes.items() if article > MARKED), default=0)
    if MARKED in sizes:
        of_page = {MARKED}
    elif hinted > sizes.get(UNMARKED, 0):
        of_page = sizes.keys() - {UNMARKED}
    else:
        of_page = {UNMARKED}
    return "\n".join(b[0] for i, b in enumerate(page.blocks) if i not in deleted and not b[1] and b[2] in of_page)


def _repeatable(page: Page) -> tuple[int, dict[int, int]]:
    """The size of a page's text, and what may be template in it: subtrees (0) and shapes, with the text that these hold."""
    ends = [0, *accumulate(len(text) for text, _, _ in page.blocks)]
    found = {digest: 0 for digest, *_ in page.subtrees}
    beside = {shape for _, first, end, shape in page.subtrees if _beside(page.body, first, end)}
    for _, first, end, shape in page.subtrees:
        if shape in beside:
            found[shape] = found.get(shape, 0) + ends[end] - ends[first]
    return ends[-1], found


def page_templates(pages: DataFrame, marks: bool = True) -> DataFrame:
    """What each page has of its host's template: ``host``, ``page`` and ``template``, an array of hashes.

    ``pages`` has ``host``, ``page`` (a hash of the html) and ``html``. Pages
    without any are absent. An array holds no more than its page does, however
    much the host repeats.
    """

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each page's subtrees and shapes, once each, with a hash of its article."""
        for batch in batches:
            rows = []
            for host, page, html in zip(batch.host, batch.page, batch.html, strict=True):
                read = read_page(html, marks)
                article = xxhash.xxh64_intdigest(_article(read)) - (1 << 63)
                size, found = _repeatable(read)
                rows.append((host, page, article, size, sorted(found), [found[k] for k in sorted(found)]))
            yield pd.DataFrame(rows, columns=["host", "page", "article", "size", "subtrees", "held"])

    found = pages.mapInPandas(report, "host string, page long, article long, size long, subtrees array<long>, held array<long>")
    found = stored(found.where(F.size("subtrees") > 0).distinct(), "subtrees")
    each = F.inline(F.arrays_zip(F.col("subtrees").alias("subtree"), "held"))
    subtrees = found.select("host", "page", "article", "size", each)
    articles = subtrees.groupBy("host", "subtree", "article").agg(F.max("held").alias("held"), F.max("size").alias("size"))
    counts = articles.groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("pages"), F.sum("held").alias("held"), F.sum("size").alias("size"))
    template = (F.col("pages") >= LEAST_PAGES) & (F.col("held") <= LARGEST_SHARE * F.col("size"))
    repeated = stored(counts.where(template).select("host", "subtree"), "repeated")
    return subtrees.join(repeated, ["host", "subtree"]).groupBy("host", "page").agg(F.collect_list("subtree").alias("template"))


def extract_text(
    pages: DataFrame, id_columns: list[str], url_column: str, html_column: str, marks: bool = True
) -> DataFrame:
    """``id_columns`` and the main ``text`` of every page; empty for null, empty and textless pages.

    Repeated rows stay; columns not named are ignored. Pages without a host
    share one template. Without ``marks``, only what a host repeats is removed,
    for sites whose tags and classes mislead.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_column), F.lit("")), r"://([^/?#]*)", 1))
    html = F.col(html_column)
    rows = pages.select(*id_columns, host.alias("_host"), F.xxhash64(html).alias("_page"), html.alias("_html"))
    templates = page_templates(rows.select(F.col("_host").alias("host"), F.col("_page").alias("page"), F.col("_html").alias("html")), marks)
    templates = stored(templates.toDF("_host", "_page", "_template"), "page-templates")

    @F.pandas_udf("string")
    def extracted(html: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, set(() if t is None else t), marks) for h, t in zip(html, template, strict=True)], dtype=object)

    return rows.join(templates, ["_host", "_page"], "left").select(*id_columns, extracted("_html", "_template").alias("text"))
