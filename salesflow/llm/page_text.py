"""Main text of web pages, with site templates removed.

Menus, footers, adverts and the like mostly say what they are, by their tag or their
class. Those that don't are told by repetition: every container element of a page is
hashed with all that it holds, Spark counts each hash per host, and one that recurs
with a good share of the host's articles belongs to the site's template, unless it
holds most of what a page says. Copies of one article
count once, so an article published at many addresses is not taken for a template.
"""

from __future__ import annotations

import html as markup
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.session import written

#: Different articles of a host that an element must appear with to count as template.
MIN_ARTICLES = 5
#: Share of a host's different articles that it must appear with as well.
ARTICLE_SHARE = 0.1
#: Share of a page's text above which an element is the article, however often it recurs.
MOST_TEXT = 0.8
#: Pages with template elements whose list is sent to all executors; with more, Spark joins by page.
SENT_PAGES = 200_000

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr script style noscript template".split()
)
CONTAINERS = frozenset("div section ul ol dl table nav header footer aside form details fieldset".split())
NOT_TEXT = frozenset(
    "head script style noscript template nav footer aside form button select textarea iframe object svg canvas "
    "audio video dialog menu".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
RAW_TEXT = {tag: re.compile(f"</{tag}(?![a-z0-9])", re.I) for tag in ("script", "style", "textarea", "title", "iframe", "noscript")}
#: Parts of a class, id or role that mark an element as something beside the article.
BESIDE = frozenset(
    "ad ads advert adverts advertisement adsense sponsor sponsored promo promotion banner sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs cookie cookies consent gdpr notice comment comments disqus replies respond "
    "footer masthead related recommended share sharing social newsletter subscribe signup popup modal overlay "
    "pagination pager toolbar search login complementary contentinfo".split()
)
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]{0,4000}"|'[^']{0,4000}'|[^>"'])*+|[^>]*)>""", re.S)
#: Text beside a wrapper that may be left for each character in it.
LEFT_BESIDE = 0.1
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)


@dataclass(slots=True)
class Element:
    tag: str
    attributes: str
    start: int  # in the page
    first: int  # text pieces from here
    end: int = -1
    last: int = -1


def parse_page(page: str) -> tuple[list[Element], list[str]]:
    """The elements of a page in order, and its text pieces with references decoded.

    Missing and stray end tags are put up with. A space piece stands wherever a block
    begins or ends.
    """
    elements: list[Element] = []
    pieces: list[str] = []
    open_: list[Element] = []
    at = 0

    def close(element: Element, end: int) -> None:
        while open_:
            top = open_.pop()
            top.end, top.last = end, len(pieces)
            if top is element:
                return

    while at < len(page):
        tag = _TAG.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        if text:
            pieces.append(markup.unescape(text) if "&" in text else text)
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            match = next((e for e in reversed(open_) if e.tag == name), None)
            if match:
                close(match, at)
        else:
            if name not in INLINE:
                pieces.append(" ")
                if name in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and open_ and open_[-1].tag == name:
                    close(open_[-1], tag.start())
            element = Element(name, tag[3], tag.start(), len(pieces))
            elements.append(element)
            if name in VOID:
                element.end, element.last = at, len(pieces)
                continue
            open_.append(element)
            if name in RAW_TEXT:
                ending = RAW_TEXT[name].search(page, at)
                at = ending.start() if ending else len(page)
        if name not in INLINE:
            pieces.append(" ")
    if open_:
        close(open_[0], len(page))
    return elements, pieces


def _beside(element: Element, in_article: bool) -> bool:
    """Whether an element says that it is not part of the article."""
    if element.tag in NOT_TEXT or (element.tag == "header" and not in_article):
        return True
    if not element.attributes or element.tag in ("html", "body", "main"):
        return False
    names = [(kind.lower(), name) for kind, value in _NAMES.findall(element.attributes) for name in re.split(r"[\s\"']+", value.lower())]
    is_section = element.tag == "section" or ("class", "section") in names
    for kind, name in names:
        parts = set() if re.match("(?:no|has|with)[-_]", name) else set(re.split("[-_]", name))
        said = parts & BESIDE
        if in_article and kind == "id" and (is_section or element.tag in HEADINGS):
            # such ids repeat the words of a heading, which may be about anything
            if len(said) > 1 or (said == parts and element.tag not in HEADINGS):
                return True
        elif said:
            return True
    return bool(_HIDDEN.search(element.attributes))


def _text_sums(pieces: list[str], keep: bytearray) -> list[int]:
    """Characters of the kept text before each piece, and of all at the end."""
    return [0, *accumulate(len(piece.strip()) if kept else 0 for piece, kept in zip(pieces, keep))]


def _wrappers(beside: list[Element], pieces: list[str], keep: bytearray) -> set[int]:
    """Starts of the elements of ``beside`` that hold the whole page text, as a form around a page does.

    Those that hold over half of the text are nested in each other. Once the others are
    taken out, hardly anything is left next to a wrapper.
    """
    total = _text_sums(pieces, keep)
    large = [e for e in beside if e.tag not in NOT_TEXT - {"form"} and e.tag != "header" and not _HIDDEN.search(e.attributes) and 2 * (total[e.last] - total[e.first]) > total[-1]]
    if not large:
        return set()
    starts, rest = {e.start for e in large}, bytearray(keep)
    for e in beside:
        if e.start not in starts:
            rest[e.first : e.last] = bytes(e.last - e.first)
    left, found = _text_sums(pieces, rest), set()
    for e in large:
        inside = left[e.last] - left[e.first]
        if left[-1] - inside > LEFT_BESIDE * inside:
            break
        found.add(e.start)
    return found


def main_text(page: str, templates: frozenset[int] = frozenset()) -> str:
    """The article's text: its blocks in page order, joined by single spaces.

    If a page marks no article (or main part), all text that is not set beside it counts.
    """
    elements, pieces = parse_page(page)
    for tag in ("article", "main", "body"):
        roots, end = [], -1
        for e in elements:
            if e.tag == tag and e.start >= end and not _beside(e, True):
                roots.append(e)
                end = e.end
        if roots:
            break
    keep = bytearray(len(pieces)) if roots else bytearray(b"\1") * len(pieces)
    for e in roots:
        keep[e.first : e.last] = b"\1" * (e.last - e.first)
    in_article = bool(roots) and roots[0].tag != "body"
    beside = []
    for e in elements:
        if in_article and any(e.start < r.start < e.end for r in roots[:1] + roots[-1:]):
            continue  # encloses the article
        inside = in_article and any(r.start < e.start < r.end for r in roots[:1] + roots[-1:])
        if _beside(e, inside):
            beside.append(e)
    wrappers = set() if in_article else _wrappers(beside, pieces, keep)
    for e in beside:
        if e.start not in wrappers:
            keep[e.first : e.last] = bytes(e.last - e.first)
    if templates:
        said = _text_sums(pieces, keep)
        for e in elements:
            if e.tag in CONTAINERS and said[e.last] - said[e.first] <= MOST_TEXT * said[-1] and _hash(page[e.start : e.end]) in templates:
                keep[e.first : e.last] = bytes(e.last - e.first)
    return " ".join("".join(piece for piece, kept in zip(pieces, keep) if kept).split())


def _hash(text: str) -> int:
    value = xxhash.xxh64_intdigest(text.encode("utf-8", "replace"))
    return value - (value >> 63 << 64)


def _containers(page: str) -> set[int]:
    """Hashes of the container elements of a page that hold text but not the article itself."""
    elements, pieces = parse_page(page)
    articles = [e.start for e in elements if e.tag in ("article", "main")]
    return {
        _hash(page[e.start : e.end]) for e in elements
        if e.tag in CONTAINERS and not any(e.start < a < e.end for a in articles) and any(map(str.strip, pieces[e.first : e.last]))
    }


def site_templates(pages: DataFrame, min_articles: int = MIN_ARTICLES) -> tuple[DataFrame, DataFrame]:
    """From rows of ``page_key, host, html``: the elements that recur, and where.

    Returns ``host, element`` for elements found with ``min_articles`` different
    articles of their host and a tenth of them all, and ``page_key, elements`` for the pages that hold any.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, hosts, articles, found = [], [], [], []
            for key, host, page in zip(*(c.to_pylist() for c in batch.columns)):
                if host and page:
                    containers = [None, *_containers(page)]  # the first stands for the page
                    keys += [key] * len(containers)
                    hosts += [host] * len(containers)
                    articles += [_hash(main_text(page))] * len(containers)
                    found += containers
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(hosts, pa.string()), pa.array(articles, pa.int64()), pa.array(found, pa.int64())],
                ["page_key", "host", "article", "element"],
            )

    found = written(pages.select("page_key", "host", "html").mapInArrow(run, "page_key long, host string, article long, element long"), "page-elements")
    counts = written(found.select("host", "element", "article").distinct().groupBy("host", "element").count().where(F.col("count") >= min_articles), "element-counts")
    hosts = counts.where(F.col("element").isNull()).select("host", F.col("count").alias("articles"))
    recurring = counts.where(F.col("element").isNotNull()).join(hosts, "host").where(F.col("count") >= ARTICLE_SHARE * F.col("articles"))
    recurring = written(recurring.select("host", "element"), "site-templates")
    held = found.join(recurring, ["host", "element"], "left_semi").groupBy("page_key").agg(F.collect_set("element").alias("elements"))
    return recurring, held


def page_texts(pages: DataFrame, min_articles: int = MIN_ARTICLES) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    A null or empty page, and one without an article, has an empty text. Pages with a
    null address take no part in the search for templates. Repeated rows each give a
    row; other columns are ignored.
    """
    rows = pages.select("page_id", "url", "html").withColumns({
        "page_key": F.xxhash64("url", "html"), "host": F.lower(F.regexp_extract("url", r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]+)", 1)),
    })
    _, held = site_templates(rows, min_articles)
    held = written(held, "page-templates")
    if held.count() <= SENT_PAGES:
        held = F.broadcast(held)
    joined = rows.join(held, "page_key", "left").select("page_id", "url", "html", "elements")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", frozenset(found or ())) for page, found in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return joined.mapInArrow(run, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")
