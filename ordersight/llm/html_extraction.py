"""Main text of web pages, with the help of a style tree for each site.

The element trees of a host's pages are merged by style: an element's path of tags and classes.
A container whose layout and text hardly differ between the host's distinct pages belongs to the
template. Its importance is the entropy of both over all these pages, relative to the most it could
be. A branch of low importance is cut from the pages that show what is repeated there; a page with
a text of its own at the same place keeps it. What elements say about themselves comes first:
menus, adverts, comments and the like go by tag and name on any host, and nothing within an article
or a page's main part is judged by what other pages show.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.tables import small_batches, stored
from ordersight.operators.joins import bounded_broadcast

#: entropy below which a container is part of the template, and distinct pages that a host must have
UNIMPORTANT = 0.2
LEAST_PAGES = 4

#: elements that never hold an article's text
FURNITURE = set("aside audio button canvas datalist dialog footer form head header iframe menu nav noscript object script "
                "select style svg template textarea title video".split())
#: words in class names, ids and roles that mark page furniture
FURNITURE_NAMES = set("ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments complementary consent "
                      "contentinfo cookie cookies disqus gdpr menu modal nav navbar navigation newsletter notice notices pager pagination "
                      "popup promo promoted promotion related reply replies respond share sharing sidebar social sponsor sponsored subscribe "
                      "toolbar widget widgets".split())
#: names that mark furniture only if they are the whole name
WHOLE_NAMES = {"alert", "footer", "header", "masthead", "page-footer", "page-header", "site-footer", "site-header", "top-bar"}
BLOCKS = set("address article blockquote body br caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html "
             "legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
CONTAINERS = {"div", "section", "table", "ul", "ol", "dl", "article", "main", "center", "details"}
#: elements that hold the main text, the surest first
MAIN_PARTS = ("article", "main")
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: elements that a new one of the same kind closes, up to the enclosing container
CLOSED_BY_SIBLING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                     "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Element:
    """An element of a page: its style, a digest of the styles on the way to it, and its children in order.

    ``hinted`` marks furniture that only a part of a name speaks for.
    """

    __slots__ = ("children", "furniture", "hinted", "path", "style", "tag")

    def __init__(self, tag: str, style: str, above: str, furniture: bool = False, hinted: bool = False):
        self.tag, self.style, self.path = tag, style, hashlib.blake2b(f"{above}>{style}".encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()
        self.furniture, self.hinted, self.children = furniture or hinted, hinted, []


def _furniture(tag: str, attributes: dict[str, str | None]) -> tuple[bool, bool]:
    """Whether an element is furniture for sure, and whether a part of a name hints at it.

    Blogs put such parts into names of all kinds (``category-social``, ``has-sidebar``), so a hint
    says nothing about an article, nor about an element that turns out to hold one.
    """
    if tag in FURNITURE or "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True, False
    names = " ".join(attributes.get(a) or "" for a in ("class", "id", "role")).lower().split()
    if tag in ("html", "body", "main") or not names:
        return False, False
    sure = not FURNITURE_NAMES.isdisjoint(names) or not WHOLE_NAMES.isdisjoint(names)
    return sure, not sure and tag != "article" and any(not FURNITURE_NAMES.isdisjoint(re.split(r"[^a-z]+", name)) for name in names)


class _Page(HTMLParser):
    """Builds the element tree; elements left open end with their parent."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("", "", "")
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        if tag == "body":
            del self.open[1:]
        for k in range(len(self.open) - 1, 0, -1) if tag in CLOSED_BY_SIBLING else ():
            if self.open[k].tag in CLOSED_BY_SIBLING[tag]:
                del self.open[k:]
            elif self.open[k].tag in CONTAINERS:
                break
        attributes = dict(attrs)
        style = ".".join([tag, *sorted((attributes.get("class") or "").lower().split())])
        node = Element(tag, style, self.open[-1].path, *_furniture(tag, attributes))
        if tag in MAIN_PARTS:
            for above in self.open:
                above.furniture, above.hinted = above.furniture and not above.hinted, False
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in ("div", "p", "span"):  # browsers ignore the slash there
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                del self.open[k:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse(html: str | None) -> Element:
    page = _Page()
    page.feed(html or "")
    page.close()
    return page.root


def _walk(node: Element, without: tuple[str, ...] = ()) -> Iterator[Element]:
    """The element and all below it that aren't furniture nor in an element with a tag of ``without``, in page order."""
    todo = [node]
    while todo:
        node = todo.pop()
        yield node
        todo += [c for c in reversed(node.children) if isinstance(c, Element) and not c.furniture and c.tag not in without]


def text_of(node: Element, cut: frozenset[str] | set[str] = frozenset()) -> str:
    """Text below an element without furniture and without branches whose path is in ``cut``."""
    out, todo = [], [node]
    while todo:
        node = todo.pop()
        if isinstance(node, str):
            out.append(node)
        elif not node.furniture and node.path not in cut:
            edge = [" "] if node.tag in BLOCKS else []
            todo += [*edge, *reversed(node.children), *edge]
    return " ".join("".join(out).split())


def _digest(*parts: str) -> int:
    return int.from_bytes(hashlib.blake2b("\0".join(parts).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def container_looks(page: Element, among: set[str] | None = None) -> dict[str, int]:
    """Digest of layout and text of the containers at each path (of ``among``), outside of articles and main parts."""
    seen = {}
    for node in _walk(page, MAIN_PARTS):
        if node.tag in CONTAINERS and (among is None or node.path in among):
            layout = ",".join(c.style for c in node.children if isinstance(c, Element))
            seen.setdefault(node.path, []).extend((layout, text_of(node)))
    return {path: _digest(*parts) for path, parts in seen.items()}


def main_text(html: str | None, template: frozenset[tuple[str, int]] = frozenset()) -> str:
    """Text of the page's articles, or of its main part, or else of all that is left of it.

    What is left is the page without furniture and without the containers whose path and look are in ``template``.
    """
    page = parse(html)
    for tag in MAIN_PARTS:
        found, inside = [], set()
        for node in _walk(page):
            if node.tag == tag and id(node) not in inside:
                found.append(node)
                inside |= {id(x) for x in _walk(node)}
        if found:
            return " ".join(filter(None, map(text_of, found)))
    looks = container_looks(page, {path for path, _ in template}) if template else {}
    return text_of(page, {path for path, look in looks.items() if (path, look) in template})


def site_styles(pages: DataFrame) -> DataFrame:
    """A row for each page, with an empty path, and one for each path of its containers: host, path, page, look.

    A page's digest is that of all its text, so that copies of a page can count once.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                page = parse(html)
                whole = _digest(text_of(page))
                out += [(host, path, whole, look) for path, look in {"": 0, **container_looks(page)}.items()]
            columns = zip(*out, strict=True) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.int64()), strict=True)],
                                             names=["host", "path", "page", "look"])

    return pages.select("host", "html").mapInArrow(read, "host string, path string, page long, look long")


def template_branches(styles: DataFrame) -> DataFrame:
    """Containers of low importance by host: host and template (array of path and look).

    Entropy is taken over all distinct pages of the host. One that lacks a container differs from
    all others there, just as one that shows something of its own.
    """
    repeated = stored(styles.distinct().groupBy("host", "path", "look").agg(F.count("*").alias("n")).where("n > 1"))
    sites = repeated.where((F.col("path") == "") & (F.col("n") >= LEAST_PAGES)).select("host", F.col("n").alias("pages"))
    common = F.log("n") / F.log("pages")
    branches = repeated.where("path != ''").join(sites, "host").groupBy("host", "path").agg(
        (1 - F.sum(F.col("n") / F.col("pages") * common)).alias("importance"),
        F.collect_list(F.when(1 - common < UNIMPORTANT, F.struct("path", "look"))).alias("looks"))
    return branches.where(F.col("importance") < UNIMPORTANT).groupBy("host").agg(F.flatten(F.collect_list("looks")).alias("template"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    ``pages`` has page_id, url and html; other columns are ignored. Character references are
    decoded, white space within a block becomes one space, and blocks follow each other in page
    order with one space between. A null or empty page has an empty text; pages without a host in
    their url form a site of their own.

    Returns page_id, url and text.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    small_batches(pages.sparkSession)
    pages = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"), host.alias("host"))
    templates = bounded_broadcast(stored(template_branches(site_styles(pages))), max_rows=100_000)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html, frozenset((x["path"], x["look"]) for x in template or ())) for html, template in
                     zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.join(templates, "host", "left").select("page_id", "url", "html", "template").mapInArrow(extract, f"page_id {kind}, url string, text string")


def html_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of all pages with its length in code points."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet")).withColumn("n_chars", F.char_length("text").cast("long"))
