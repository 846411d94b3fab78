"""Main text of web pages: remove what a site repeats and what isn't the article.

Every block's subtree gets a hash. Spark counts, for each host, on how many different
pages a subtree occurs outside the element marked as the article; subtrees that recur
across many of them are the site's template and are deleted. Words and phrases recur
in articles too, so inline elements stay with the block that holds them. Elements whose name, role or class marks them as
navigation, advertising, forms or reader comments are deleted on every page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.execution import lookup_side, materialize
from ledgerline.llm.common import text_or_empty

MAX_BROADCAST_HOSTS = 100_000

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre section "
    "summary table tbody td tfoot th thead title tr ul".split()
)
TEMPLATE_BLOCKS = BLOCKS - {"html", "body"}
# Elements that hold no article text.
DROPPED = frozenset(
    "head title nav header footer aside form script style noscript template iframe object svg canvas math button select "
    "textarea input label dialog menu audio video map".split()
)
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar toolbar".split())
# Words in class or id names that mark other parts of a page.
DROPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|adbox|banner|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumbs?|header|masthead|footer|"
    r"side-?bar|widget\w*|related|recommend\w*|share|sharing|social\w*|comments?|comment-?list|disqus\w*|respon(?:d|ses)|replies|"
    r"cookies?|consent|gdpr|notice|popup|modal|overlay|newsletter|subscribe|signup|login|search\w*|pagination|pager|toolbar)"
    r"(?=$|[\s_-])",
    re.I,
)
# These end an open element of the same group when they begin.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
SCOPES = frozenset("ul ol dl table article section div body html main nav aside header footer form".split())
ENDS_P = BLOCKS - {"head", "title", "body", "html", "td", "th", "tr", "tbody", "thead", "tfoot", "caption", "option", "legend"}
TAG = re.compile(
    r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*(?:>|$)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>",
    re.S,
)
ATTRIBUTE = re.compile(r"(class|id|role|hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
RAW = {t: re.compile(rf"</{t}\s*>", re.I) for t in ("script", "style", "textarea", "title", "noscript", "iframe", "template", "svg")}


@dataclass
class Element:
    """An open or finished element: its children are elements and strings."""

    name: str
    dropped: bool = False
    parts: list = field(default_factory=list)
    digest: int = 0


def _unwanted(name: str, attributes: str, in_article: bool) -> bool:
    if name in DROPPED:
        return not (name == "header" and in_article)  # an article's own header holds its headline
    if not attributes or name in ("html", "body", "main", "article"):
        return False
    for key, *values in ATTRIBUTE.findall(attributes):
        value = values[0] or values[1] or values[2]
        if key.lower() == "role" and value.lower() in DROPPED_ROLES:
            return True
        if key.lower() in ("class", "id") and DROPPED_NAMES.search(value):
            return not (in_article and name == "header")
    return False


def parse(html: str) -> Element:
    """A forgiving parse: unknown ends are ignored, open elements end with their parent."""
    root = Element("")
    stack, at = [root], 0
    while at < len(html):
        start = html.find("<", at)
        if start != at:
            stack[-1].parts.append(unescape(html[at : start if start >= 0 else len(html)]))
        if start < 0:
            break
        found = TAG.match(html, start)
        if not found:  # a bare "<" is text
            stack[-1].parts.append("<")
            at = start + 1
            continue
        at = found.end()
        closing, name, attributes = found.groups()
        if not name:
            continue
        name = name.lower()
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), 0)
            crossed = any(e.name in SCOPES for e in stack[depth + 1 :]) and name not in SCOPES
            if depth and not crossed:
                del stack[depth:]
            continue
        if name in ENDS_P:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].name == "p":
                    del stack[i:]
                    break
                if stack[i].name in SCOPES:
                    break
        if name in CLOSES:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].name in CLOSES[name]:
                    del stack[i:]
                    break
                if stack[i].name in SCOPES:
                    break
        element = Element(name, _unwanted(name, attributes, any(e.name == "article" for e in stack)))
        stack[-1].parts.append(element)
        if name == "svg" and attributes.endswith("/"):
            continue  # HTML honours this form for svg, but not for the other raw elements
        if name in RAW:
            end = RAW[name].search(html, at)
            at = end.end() if end else len(html)
        elif name not in VOID and not attributes.endswith("/"):
            stack.append(element)
    return root


def _elements(element: Element) -> list[Element]:
    """An element and all below it, parents first, without recursion."""
    order, todo = [], [element]
    while todo:
        e = todo.pop()
        order.append(e)
        todo.extend(p for p in e.parts if isinstance(p, Element))
    return order


def _hash(element: Element) -> list[Element]:
    """Set the digests of all subtrees, children first; returns the elements."""
    order = _elements(element)
    for e in reversed(order):
        inner = [e.name, *(str(p.digest) if isinstance(p, Element) else " ".join(p.split()) for p in e.parts)]
        e.digest = xxhash.xxh3_64_intdigest("\0".join(inner)) - (1 << 63)
    return order


def _article(element: Element) -> Element:
    """The part of the page that holds the article: the only <article> or <main>, else all."""
    for name in ("article", "main"):
        found, todo = [], [element]
        while todo:
            e = todo.pop()
            if e.dropped:
                continue
            if e.name == name:
                found.append(e)
            else:
                todo.extend(p for p in e.parts if isinstance(p, Element))
        if len(found) == 1:
            return found[0]
    return element


def subtrees(html: str) -> tuple[int, list[int]]:
    """The headline's hash, and the hashes of the blocks outside the article that may be template."""
    root = parse(html)
    order = _hash(root)
    article = _article(root)
    inside = set() if article is root else {id(e) for e in _elements(article)}
    headline = next((e.digest for e in order if e.name == "h1"), None)
    if headline is None:
        headline = root.digest
    blocks = (e for e in order[1:] if e.name in TEMPLATE_BLOCKS and id(e) not in inside)
    return headline, sorted({e.digest for e in blocks if not e.dropped and e.parts})


def main_text(html: str, template: frozenset[int] = frozenset()) -> str:
    """The article's blocks, one per line, without template subtrees."""
    root = parse(html)
    article = _article(root)
    if article is not root:
        template = frozenset()
    if template:
        _hash(root)
    blocks, line = [], []

    def end_block() -> None:
        if text := " ".join("".join(line).split()):
            blocks.append(text)
        line.clear()

    todo: list = [article]
    while todo:
        part = todo.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            line.append(part)
        elif part.name == "br":
            line.append(" ")
        elif not (part.dropped or (part.name in TEMPLATE_BLOCKS and part.digest in template)):
            if part.name in BLOCKS:
                end_block()
                todo.append(None)
            todo.extend(reversed(part.parts))
    end_block()
    return "\n".join(blocks)


def template_subtrees(pages: DataFrame, min_pages: int = 4, min_share: float = 0.5) -> DataFrame:
    """Block subtrees that recur on a host: host and subtree.

    Pages with the same headline count once, so an article that a site shows many
    times isn't taken for its template. A subtree is template when it occurs under at
    least ``min_pages`` headlines and ``min_share`` of the host's.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, heads, trees = [], [], []
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                headline, found = subtrees(html.as_py())
                for digest in [0, *found]:  # 0 stands for the page itself
                    hosts.append(host)
                    heads.append(headline)
                    trees.append(digest)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(heads, pa.int64()), pa.array(trees, pa.int64())],
                ["host", "headline", "subtree"],
            )

    seen = pages.select("host", "html").mapInArrow(walk, "host string, headline long, subtree long")
    counts = seen.distinct().groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("n"))
    often = counts.filter(F.col("n") >= min_pages)
    whole = often.filter("subtree = 0").select(F.col("host").alias("h"), F.col("n").alias("all"))
    return often.filter("subtree != 0").join(whole, F.col("host") == F.col("h")).filter(
        F.col("n") >= min_share * F.col("all")
    ).select("host", "subtree")


def extract_pages(pages: DataFrame, id_col: str = "page_id", min_pages: int = 4, min_share: float = 0.5) -> DataFrame:
    """One row per page: the id, url and text (the article, one block per line).

    A null or empty page has an empty text. Pages without a host in their url are taken
    as one site. Repeated rows each get a row; other columns are ignored.
    """
    host = F.lower(F.regexp_extract(text_or_empty("url"), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1))
    rows = pages.select(F.col(id_col), "url", host.alias("host"), text_or_empty("html").alias("html"))
    # A host has few template subtrees: each lies on a set share of its pages.
    known = template_subtrees(rows, min_pages, min_share).groupBy("host").agg(F.collect_list("subtree").alias("template"))
    known = lookup_side(materialize(known, "templates"), MAX_BROADCAST_HOSTS)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                main_text(html.as_py(), frozenset(template.as_py() or ()))
                for html, template in zip(batch.column(2), batch.column(3), strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string())], [id_col, "url", "text"]
            )

    joined = rows.join(known, "host", "left").select(id_col, "url", "html", "template")
    schema = StructType([joined.schema[id_col], joined.schema["url"], StructField("text", StringType())])
    return joined.mapInArrow(extract, schema)
