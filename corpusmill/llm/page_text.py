"""Extracts the main text of web pages with wrappers learned per host.

Pages of a host come from the same templates.  Every page's element tree is aligned with that
of a reference page of its host by simple tree matching, which finds the largest common
ordered tree.  Text that stands in the same place of the template on most pages of the host is
part of it; places whose text varies are content.  Of those, parts that are named as something
else than an article (menus, footers, adverts, comments and so on) are left out.

White space inside a block becomes one space, and blocks are joined by an empty line.

Null, empty and broken pages give the text that can be read, or none, and teach nothing.  Pages
without a host are treated as one host.  Copies of a page are read alike and count once towards a
template.  Where elements could be matched in several ways with the same score, the earliest is taken.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.llm.columns import stored
from corpusmill.session import spread
from corpusmill.sources.tables import read_table

MIN_PAGES = 5
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea)\b.*?(?:</\1\s*>|\Z)"
                   r"|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "dfn", "em", "font", "i", "img", "kbd", "label",
          "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var", "wbr"}
#: An opening tag ends an open element of these.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
NOT_CONTENT = {"head", "nav", "footer", "aside", "form", "button", "select", "iframe", "dialog", "menu", "object"}
ROLES = re.compile(r"(?:^|[\s_-])(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|side-?bar|menu|nav\w*|bread-?crumbs?"
                   r"|footer|masthead|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|signup|share|sharing"
                   r"|social|related|recommend\w*|comments?|respond|replies|disqus|complementary|contentinfo|search)"
                   r"(?=$|[\s_-])", re.I)


class Element:
    """A node of the element tree; ``text`` parts and elements are its ``kids`` in order."""

    __slots__ = ("tag", "names", "kids", "weight", "number", "outline", "height")

    def __init__(self, tag: str, names: str = ""):
        self.tag, self.names, self.kids, self.weight, self.number = tag, names, [], 1, 0
        self.outline, self.height = 0, 1

    def elements(self) -> list[Element]:
        return [k for k in self.kids if isinstance(k, Element)]


def parse(html: str) -> Element:
    """The tree of block elements of a page; inline elements leave only their text."""
    root = Element("html")
    open_ = [root]
    at = 0
    for m in TOKEN.finditer(html):
        if m.start() > at:
            open_[-1].kids.append(html[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag or tag == "html":
            continue
        if tag in INLINE and not ROLES.search(names := _names(m[4])):
            if tag == "br":
                open_[-1].kids.append(" ")
            continue
        if m[2]:
            for k in range(len(open_) - 1, 0, -1):
                if open_[k].tag == tag:
                    del open_[k:]
                    break
            continue
        closed = CLOSES.get(tag, set()) | ({"p"} if tag not in INLINE else set())
        while len(open_) > 1 and open_[-1].tag in closed:
            open_.pop()
        element = Element(tag, _names(m[4]))
        open_[-1].kids.append(element)
        if tag not in VOID:
            open_.append(element)
    if at < len(html):
        open_[-1].kids.append(html[at:])
    return _numbered(root)


def _names(attributes: str) -> str:
    return " ".join(a or b or c for a, b, c in ATTRIBUTE.findall(attributes)) if attributes else ""


def _numbered(root: Element) -> Element:
    stack, order = [root], []
    while stack:
        order.append(stack.pop())
        stack += reversed(order[-1].elements())
    for number, e in enumerate(order):
        e.number = number
    for e in reversed(order):
        kids = e.elements()
        e.weight = 1 + sum(k.weight for k in kids)
        e.height = 1 + max((k.height for k in kids), default=0)
        # Equal for elements whose trees are built alike, whatever their text.
        e.outline = hash((e.tag, e.names, *(k.outline for k in kids)))
    return root


def _ends(a: list[Element], b: list[Element]) -> tuple[int, int]:
    """How many elements are built alike at the heads of both lists, and then at their tails."""
    shorter = min(len(a), len(b))
    head = next((i for i in range(shorter) if a[i].outline != b[i].outline), shorter)
    tail = next((i for i in range(shorter - head) if a[-1 - i].outline != b[-1 - i].outline), shorter - head)
    return head, tail


def align(page: Element, reference: Element) -> dict[int, int]:
    """Simple tree matching: numbers of the page's elements with those of the reference that they match.

    Heads and tails of two lists that are built alike match as they stand, so that long lists of like
    items take no longer than their length.  The score of two elements only depends on how they are built.
    """
    scores: dict[tuple[int, int], int] = {}

    def middle(a: Element, b: Element) -> tuple[list[Element], list[Element], list[tuple[Element, Element]]]:
        x, y = a.elements(), b.elements()
        head, tail = _ends(x, y)
        alike = [*zip(x[:head], y[:head]), *zip(x[len(x) - tail:], y[len(y) - tail:])]
        return x[head:len(x) - tail], y[head:len(y) - tail], alike

    def same(a: Element, b: Element) -> bool:
        return a.tag == b.tag and a.names == b.names

    def score(a: Element, b: Element) -> int:
        if a.outline == b.outline:
            return a.weight
        return 1 if a.weight == 1 or b.weight == 1 else scores[a.outline, b.outline]

    def table(a: list[Element], b: list[Element]) -> list[list[int]]:
        best = [[0] * (len(b) + 1)]
        for x in a:
            row, above = [0], best[-1]
            for j, y in enumerate(b):
                row.append(max(row[j], above[j + 1], above[j] + score(x, y) if same(x, y) else 0))
            best.append(row)
        return best

    # Pairs are listed from the top and scored from the bottom, which needs no recursion.
    pairs, listed = [(page, reference)], set()
    for a, b in pairs:
        x, y, _ = middle(a, b)
        kinds = {k.outline: k for k in y if k.weight > 1}
        for k in {k.outline: k for k in x if k.weight > 1}.values():
            for other in kinds.values():
                key = (k.outline, other.outline)
                if key[0] != key[1] and key not in listed and same(k, other):
                    listed.add(key)
                    pairs.append((k, other))
    for a, b in sorted(pairs, key=lambda p: p[0].height):
        x, y, alike = middle(a, b)
        scores[a.outline, b.outline] = 1 + sum(k.weight for k, _ in alike) + table(x, y)[-1][-1]

    matched, stack = {}, [(page, reference)]
    while stack:
        a, b = stack.pop()
        if a.outline == b.outline:
            # Numbers run through both trees in the same order.
            matched.update(zip(range(a.number, a.number + a.weight), range(b.number, b.number + b.weight)))
            continue
        matched[a.number] = b.number
        x, y, alike = middle(a, b)
        stack += alike
        best, i, j = table(x, y), len(x), len(y)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                stack.append((x[i], y[j]))
    return matched


def blocks(root: Element) -> list[tuple[int, bool, str]]:
    """(element number, inside an article, text) for each block of text that may be content."""
    out, parts = [], []

    def flush(e: Element, article: bool) -> None:
        if text := " ".join(unescape("".join(parts)).split()):
            out.append((e.number, article, text))
        parts.clear()

    def walk(e: Element, article: bool) -> Iterator[tuple[Element, bool]]:
        if e.tag in NOT_CONTENT or (e.tag == "header" and not article) or (
                e.tag not in ("html", "body", "article", "main") and ROLES.search(e.names)):
            return
        article = article or e.tag in ("article", "main") or "main" in e.names.split()
        for k in e.kids:
            if isinstance(k, str):
                parts.append(k)
            else:
                flush(e, article)
                yield k, article
        flush(e, article)

    # Walks without recursion, so that deeply nested pages cannot exhaust the stack.
    stack = [walk(root, False)]
    while stack:
        if (step := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(walk(*step))
    return out


def _placed_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[list[tuple[str, str]]]]]:
    """With each batch, for every page its blocks as (place and hash, text).

    A place is the element of the reference page that the block's element matches, and the number of
    the block in it; blocks without a match have an empty one.
    """
    references: dict[str, Element] = {}
    for b in batches:
        pages = []
        for host, html, reference in zip(b["host"], b["html"], b["reference"], strict=True):
            if host not in references:
                if len(references) > 1000:
                    references.clear()
                references[host] = parse(reference or "")
            root = parse(html or "")
            found = blocks(root)
            if any(article for _, article, _ in found):
                found = [x for x in found if x[1]]
            matched = align(root, references[host]) if found else {}
            seen, placed = Counter(), []
            for number, _, text in found:
                slot = matched.get(number)
                seen[slot] += 1
                placed.append(("" if slot is None else f"{slot}.{seen[slot]}:{xxhash.xxh3_128_hexdigest(text)}", text))
            pages.append(placed)
        yield b, pages


def _places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many pages of a batch hold each text in each place; each of n copies of a page is 1/n of one."""
    for b, pages in _placed_blocks(batches):
        counts = defaultdict(float)
        for host, copies, page in zip(b["host"], b["copies"], pages, strict=True):
            for place, _ in page:
                if place:
                    counts[host, place] += 1 / copies
        yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["host", "place", "n"])


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b, pages in _placed_blocks(batches):
        template = [set(() if t is None else t) for t in b["template"]]
        yield b[["id", "url"]].assign(text=[
            "\n\n".join(text for place, text in page if place not in t) for page, t in zip(pages, template, strict=True)])


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per row of ``pages``: its id, url and ``text``, empty if there is none.

    Pages are parsed twice, first to learn the templates, so that no page text is ever shuffled for it.
    """
    host = F.coalesce(F.regexp_extract(F.lower(url_col), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit(""))
    rows = spread(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
                  .withColumn("host", host))
    # Templates are learned from pages that hold anything, each counted once however often it was stored.
    filled = rows.filter(F.trim("html") != "").withColumn("content", F.xxhash64("html"))
    contents = stored(filled.groupBy("host", "content").agg(F.count("*").alias("copies")), "page-contents")
    # Stored for its size: only where very many pages are repeated does the join below shuffle any.
    repeated = stored(contents.filter("copies > 1").withColumnsRenamed({"host": "_host", "content": "_content"}), "repeated-pages")
    references = stored(filled.groupBy("host").agg(F.min_by("html", F.xxhash64("url", "html")).alias("reference")).join(
        contents.groupBy("host").agg(F.count("*").alias("pages")), "host"), "reference-pages")
    places = (filled.join(repeated, (F.col("host") == F.col("_host")) & (F.col("content") == F.col("_content")), "left")
              .select("host", "html", F.coalesce("copies", F.lit(1)).alias("copies")).join(references.drop("pages"), "host")
              .mapInPandas(_places, "host string, place string, n double").groupBy("host", "place").agg(F.sum("n").alias("n"))
              .filter(F.col("n") > MIN_PAGES - 0.5))
    # A text on more than half of the pages is fixed, so a template is no longer than two pages.
    template = (places.join(references.select("host", "pages"), "host").filter(2 * F.col("n") > F.col("pages") + 0.01)
                .groupBy("host").agg(F.collect_list("place").alias("template")))
    wrappers = stored(references.drop("pages").join(template, "host", "left"), "page-wrappers")
    schema = f"id {pages.schema[id_col].dataType.simpleString()}, url string, text string"
    return rows.join(wrappers, "host", "left").select("id", "url", "host", "html", "reference", "template").mapInPandas(
        _texts, schema).withColumnsRenamed({"id": id_col, "url": url_col})


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
