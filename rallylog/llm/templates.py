"""Main text of web pages, found by deducing each host's page template.

The tokens of a page are its elements, and its elements together with their whole
text.  Tokens that occur equally often on every page of a host form an equivalence
class: the template wrote them together.  Where an element and one text of it are in the
same class, the text belongs to the template, such as a legal notice.  Such elements
nest in the pages' other ones and leave slots.  The article is the text in the slots
that remain; names of elements only decide which slots are menus, adverts and the like.

Two tokens have the same occurrence vector when the combined hashes of (page, count)
are equal, so the vectors are compared without ever being gathered.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylog.llm.corpus import small_batches, table, written

START = re.compile(r"<!--|<[!?]|<(?P<end>/?)(?P<tag>[a-z][a-z0-9-]*)", re.IGNORECASE)
# The rest of a tag, in which quotes may hold a '>'.  It never backtracks.
REST = re.compile(r"""(?:[^>"']|"[^"]*"|'[^']*')*+>""")
# After so many tags whose quotes don't end, a page's quotes are taken for ordinary signs.
MOST_OPEN_QUOTES = 8
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# Elements whose content is no text of the page, and those without content.
RAW = {"script", "style", "noscript", "template", "iframe", "svg", "textarea", "select", "title"}
VOID = {"area", "base", "col", "embed", "hr", "input", "link", "meta", "param", "source", "track"}
# Elements that only format text within a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
# Elements that hold the article, that never belong to it, and words in the
# class, id or role of others that don't, unless one of NEGATIONS comes before.
ARTICLE = {"article", "main"}
OUTSIDE = {"nav", "footer", "aside", "form", "button", "dialog", "menu", "head"}
OUTSIDE_WORDS = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|modal|nav|navigation"
    r"|newsletter|notices?|popup|promo|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget")
NEGATIONS = {"no", "has", "with", "without"}
# A text that so many pages of a host share, all that have its element, belongs to the template.
LEAST_PAGES = 5


def pieces(html: str) -> Iterator[tuple[str, str, str]]:
    """Text before each markup token, the token's end mark, and its name with its labels.

    Takes a time in proportion to the page, however broken it is."""
    start = at = open_quotes = 0
    while found := START.search(html, at):
        tag, names = (found["tag"] or "").lower(), []
        if found[0] == "<!--":
            end = html.find("-->", found.end())
            after = end + 3 if end >= 0 else len(html)
        else:
            rest = REST.match(html, found.end()) if tag and open_quotes < MOST_OPEN_QUOTES else None
            open_quotes += rest is None and bool(tag)
            after = rest.end() if rest else html.find(">", found.end()) + 1
            if not after:  # no later tag has an end either
                break
            if tag and not found["end"]:
                names = NAMES.findall(html, found.end(), after)
        if tag in RAW and not found["end"]:
            closing = re.compile(f"</{tag}\\s*>", re.IGNORECASE).search(html, after)
            after, tag = closing.end() if closing else len(html), ""
        labels = " ".join(filter(None, (x for found_names in names for x in found_names))) if tag else ""
        yield html[start:found.start()], found["end"] or "", f"{tag} {labels}" if labels else tag
        start = at = after
    yield html[start:], "", ""


@dataclass
class Element:
    """An element of a page and the range of text blocks in it."""
    name: str
    parent: Element | None
    first: int
    last: int = -1
    closed: bool = False
    outside: int = 0
    inside: bool = False

    @property
    def tag(self) -> str:
        return self.name.partition(" ")[0]


@dataclass
class Page:
    """The elements of a page and its blocks of text, each with its innermost element."""
    elements: list[Element] = field(default_factory=list)
    blocks: list[tuple[Element | None, str]] = field(default_factory=list)

    @classmethod
    def parse(cls, html: str) -> Page:
        """Elements end with their own end tag or with the element around them."""
        page, parts, stack, opened = cls(), [], [], Counter()

        def end_block() -> None:
            if block := " ".join(unescape("".join(parts)).split()):
                page.blocks.append((stack[-1] if stack else None, block))
            parts.clear()

        for text, end, name in pieces(html):
            parts.append(text)
            tag = name.partition(" ")[0]
            if not tag or tag in INLINE:
                parts.append(" " if tag == "br" else "")
                continue
            end_block()
            if not end and tag not in VOID:
                stack.append(Element(name, stack[-1] if stack else None, len(page.blocks)))
                opened[tag] += 1
                page.elements.append(stack[-1])
            while end and opened[tag]:
                element = stack.pop()
                opened[element.tag] -= 1
                element.last, element.closed = len(page.blocks), element.tag == tag
                if element.closed:
                    break
        end_block()
        for element in stack:
            element.last = len(page.blocks)
        return page


def names_other(name: str, inside: bool) -> bool:
    """Whether an element's name tells that it holds something other than the article."""
    tag, _, labels = name.partition(" ")
    if tag in ("html", "body"):
        return False
    found = set()
    for label in labels.lower().split():
        words = re.findall(r"[^\W_]+", label)
        found.update(itertools.takewhile(lambda word: word not in NEGATIONS, words))
    if tag in ARTICLE:
        return not found.isdisjoint({"comment", "comments"})
    # Headers within the article hold its title.
    return tag in OUTSIDE or not inside and "header" in {tag, *found} or any(map(OUTSIDE_WORDS.fullmatch, found))


def article(html: str | None, template: list[str] | None) -> str:
    """The text in the page's article slots, block by block.

    On a page without an article element, these are all slots that nothing else takes."""
    page, fixed = Page.parse(html or ""), set(template or ())
    # How surely an element lies outside: 2, or 1 if it does so only for want of an end tag.
    for element in page.elements:
        around = element.parent
        element.inside = element.tag in ARTICLE or around is not None and around.inside
        element.outside = around.outside if around else 0
        if element.tag in ARTICLE and element.outside == 1 and not around.inside:
            element.outside = 0
        if element.name in fixed or names_other(element.name, element.inside):
            element.outside = max(element.outside, 1 + element.closed)
    held = any(element.inside and not element.outside for element in page.elements)
    return "\n\n".join(block for element, block in page.blocks
                       if (element is None and not held) or element and not element.outside and element.inside >= held)


def tokens(html: str) -> list[dict]:
    """Each labelled element of a page, once as such and once with its text, and how often it occurs.

    Leaves out those that hold half of the page's text or more, such as the article itself."""
    page, found = Page.parse(html), Counter()
    ends = [0, *itertools.accumulate(len(block) for _, block in page.blocks)]
    whole = xxhash.xxh3_64_intdigest("\n".join(block for _, block in page.blocks)) >> 1
    for element in page.elements:
        length = ends[element.last] - ends[element.first]
        if " " in element.name and element.tag not in ARTICLE and 0 < 2 * length < ends[-1]:
            text = "\n".join(block for _, block in page.blocks[element.first:element.last])
            found[element.name, None] += 1
            found[element.name, xxhash.xxh3_64_intdigest(text) >> 1] += 1
    return [{"name": name, "text": text, "count": n, "page": whole} for (name, text), n in found.items()]


def host(url: Column) -> Column:
    """The host of an address, in lower case; empty where there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, "^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def host_templates(pages: DataFrame) -> DataFrame:
    """``host`` and its ``template``: the elements whose text is part of the template.

    Copies of one page tell nothing about their template, so an element counts only if
    the pages around it differ."""
    kind = "array<struct<name:string,text:long,count:int,page:long>>"

    @F.arrow_udf(kind)
    def count(html: pa.Array) -> pa.Array:
        return pa.array([tokens(h.as_py() or "") for h in html], pa.list_(pa.struct(
            [("name", pa.string()), ("text", pa.int64()), ("count", pa.int32()), ("page", pa.int64())])))

    found = pages.select(host(F.col("url")).alias("host"), "page_id", F.inline(count("html")))
    vectors = found.groupBy("host", "name", "text").agg(
        F.bit_xor(F.xxhash64("page_id", "count")).alias("vector"), F.count("*").alias("pages"),
        (F.min("page") != F.max("page")).alias("differ"))
    classes = vectors.where("differ").groupBy("host", "name", "vector", "pages").agg(F.count("*").alias("tokens"))
    return classes.where((F.col("tokens") > 1) & (F.col("pages") >= LEAST_PAGES)) \
        .groupBy("host").agg(F.collect_set("name").alias("template"))


def main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the article of each page; empty where there is none.

    Reads ``page_id``, ``url`` and ``html``; null html counts as empty, and pages
    without a host share one template.  Templates are small, so Spark sends them
    to the pages as long as the table's measured size allows.
    """
    templates = written(host_templates(pages), "templates")

    @F.arrow_udf("string")
    def extract(html: pa.Array, template: pa.Array) -> pa.Array:
        return pa.array([article(h.as_py(), t.as_py()) for h, t in zip(html, template)], pa.string())

    keyed = pages.withColumn("_host", host(F.col("url")))
    joined = keyed.join(templates.select(F.col("host").alias("_host"), F.col("template").alias("_template")),
                        "_host", "left")
    return joined.withColumn("text", extract("html", "_template")).drop("_host", "_template")


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    small_batches(spark)
    texts = main_text(table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
