"""Main text of web pages by differencing pages with near URLs.

Pages of a host are ordered by URL path and each is compared with the nearest
page that is no copy of it: lines of text that both share in the same order (a
longest common subsequence) belong to the site and go. Markup then corrects both errors of the
comparison: lines inside an article element stay although two articles share
them, and menus, notices and the like go although no neighbour repeats them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from html import unescape
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|title|textarea|iframe|object|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>"
    r"|(?P<text>[^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
_BLOCKS = set(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tr ul".split()
)
_INLINE_BREAKS = {"br", "td", "th", "option", "img", "wbr"}
_FURNITURE = {"nav", "aside", "footer", "form", "menu", "dialog", "head", "button", "select"}
#: Parts of class names, ids and roles that mark what is not the article.
_HINTS = set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies dialog disqus footer login menu modal nav navbar navigation newsletter"
    " notice popup promo promotion recommended related replies search share sharing sidebar signup social"
    " sponsored subscribe widget".split()
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)
_VOID = set("area base br col embed hr img input link meta source track wbr".split())


class Line(NamedTuple):
    text: str
    article: bool
    furniture: bool


class Place(NamedTuple):
    """Where a page stands and ``marks``, the hashes of its lines, 8 bytes each."""

    host: str
    path: str
    marks: bytes


class Page(NamedTuple):
    page_id: int | None
    url: str | None
    lines: list[Line]
    place: Place


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _FURNITURE or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    names = " ".join(_NAMED.findall(attributes)).lower()
    return not _HINTS.isdisjoint(re.split(r"[^a-z]+", names)) or bool(_HIDDEN.search(attributes))


def lines_of(html: str | None) -> list[Line]:
    """Blocks of visible text in page order, white space as single spaces."""
    lines, pieces = [], []
    articles, skipped, depth = 0, None, 0

    def flush() -> None:
        if text := " ".join("".join(pieces).split()):
            lines.append(Line(text, articles > 0, skipped is not None))
        pieces.clear()

    for token in _TOKEN.finditer(html or ""):
        if text := token["text"]:
            pieces.append(unescape(text))
            continue
        tag = (token["tag"] or "").lower()
        if tag in _INLINE_BREAKS:
            pieces.append(" ")
        if tag in _BLOCKS:
            flush()
        if not tag or tag in _VOID:
            continue
        body = tag in ("article", "main")
        if token["close"]:
            if tag == skipped:
                depth -= 1
                if not depth:
                    flush()
                    skipped = None
            elif body:
                articles = max(0, articles - 1)
        elif tag == skipped:
            depth += 1
        elif skipped is None and _is_furniture(tag, token["attributes"], articles > 0):
            flush()
            skipped, depth = tag, 1
        elif body:
            # The article ends a menu or notice that was never closed.
            if not articles:
                skipped = None
            articles += 1
    flush()
    return lines


def shared_lines(a: list, b: list) -> set[int]:
    """Places in ``a`` of a longest common subsequence of ``a`` and ``b``."""
    head = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        head += 1
    tail = 0
    while tail < min(len(a), len(b)) - head and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    places = defaultdict(list)
    for j in range(len(b) - tail - 1, head - 1, -1):
        places[b[j]].append(j)
    # The longest rising run of matching places, kept by its smallest ends.
    ends: list[int] = []
    chains: list[tuple | None] = []
    for i in range(head, len(a) - tail):
        for j in places.get(a[i], ()):
            n = bisect_left(ends, j)
            chain = (i, chains[n - 1] if n else None)
            if n == len(ends):
                ends.append(j)
                chains.append(chain)
            else:
                ends[n], chains[n] = j, chain
    found = {*range(head), *range(len(a) - tail, len(a))}
    chain = chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def _marks(lines: list[Line]) -> bytes:
    return b"".join(blake2b(x.text.encode(), digest_size=8).digest() for x in lines)


def main_text(page: Page, other: Place | None) -> str:
    """The lines that ``other`` does not share, corrected by the page's markup."""
    if any(x.article and not x.furniture for x in page.lines):
        return "\n\n".join(x.text for x in page.lines if x.article and not x.furniture)
    own, others = (
        [marks[i : i + 8] for i in range(0, len(marks), 8)] for marks in (page.place.marks, other.marks if other else b"")
    )
    shared = shared_lines(own, others)
    return "\n\n".join(x.text for i, x in enumerate(page.lines) if not x.furniture and i not in shared)


def _common(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _nearest(place: Place, others: tuple[Place | None, ...]) -> Place | None:
    """The one of ``others`` on the same host whose path agrees longest."""
    near = [x for x in others if x and x.host == place.host]
    return max(near, key=lambda x: _common(x.path, place.path), default=None)


def ends_of(places: Iterable[Place]) -> tuple[list[Place], list[Place]]:
    """The first and the last two places in order that are no copies of each other.

    The last two come last one first.
    """
    first: list[Place] = []
    last: list[Place] = []
    for place in places:
        if not place.marks:
            continue
        new = not last or (place.host, place.marks) != (last[0].host, last[0].marks)
        if new and len(first) < 2:
            first.append(place)
        last = [place, *(last[:1] if new else last[1:])]
    return first, last


def _beyond(place: Place, others: Iterable[Place]) -> Place | None:
    """The first of ``others`` that is no copy of ``place``, if on its host."""
    other = next((x for x in others if (x.host, x.marks) != (place.host, place.marks)), None)
    return other if other and other.host == place.host else None


def outer_neighbours(ends: dict[int, tuple[list[Place], list[Place]]]) -> dict[int, tuple[Place | None, Place | None]]:
    """The pages next to each part of a table, before and after it, from the ``ends`` of all parts."""
    parts = sorted(part for part, (first, _) in ends.items() if first)
    return {
        part: (
            _beyond(ends[part][0][0], (x for p in reversed(parts[:at]) for x in ends[p][1])),
            _beyond(ends[part][1][0], (x for p in islice(parts, at + 1, None) for x in ends[p][0])),
        )
        for at, part in enumerate(parts)
    }


def texts_of(pages: Iterator[Page], before: Place | None = None, after: Place | None = None) -> Iterator[tuple]:
    """page_id, url and text of pages that come in order, between ``before`` and ``after``.

    Copies in a row wait for the next other page; they share one list of lines.
    Pages without lines tell nothing about their neighbours.
    """
    copies: list[Page] = []
    for page in chain(pages, [None]):
        if page and not page.lines:
            yield page.page_id, page.url, ""
            continue
        place = page.place if page else after
        first = copies[0] if copies else None
        if first and page and (place.host, place.marks) == (first.place.host, first.place.marks):
            same = first.lines if page.lines == first.lines else page.lines
            copies.append(page._replace(lines=same, place=place._replace(marks=first.place.marks)))
            continue
        for copy in copies:
            yield copy.page_id, copy.url, main_text(copy, _nearest(copy.place, (before, place)))
        if copies:
            before = copies[-1].place
        copies = [page]


def _fixed(df: DataFrame) -> DataFrame:
    """``df`` with its partitions settled: all jobs on it read one and the same shuffle."""
    spark = df.sparkSession
    return DataFrame(spark._jsparkSession.createDataFrame(df._jdf.toJavaRDD(), df._jdf.schema()), spark)


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page.

    ``pages`` has page_id, url and html. Pages travel once, in order of host and
    path, so a large host spreads over many tasks. A first job reads the pages at
    the ends of each partition, as hashes of their lines, for the partitions next
    to it; the result so does not depend on where partitions end. Null html gives an empty text, pages
    without a usable URL form one host.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    path = F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[^:/?#]+://[^/?#]*)?([^?#]*)", 1)
    order = ["host", "path", "page_id"]
    # Both jobs must meet the same rows in the same order.
    ordered = _fixed(
        pages.select("page_id", "url", "html", host.alias("host"), path.alias("path"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order, "url", "html")
    ).withColumn("part", F.spark_partition_id())

    def read(batch: pa.RecordBatch) -> Iterator[Page]:
        columns = [batch.column(i) for i in range(5)]
        for i in range(batch.num_rows):
            page_id, url, html, host, path = (c[i].as_py() for c in columns)
            lines = lines_of(html)
            yield Page(page_id, url, lines, Place(host, path, _marks(lines)))

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = None

        def places() -> Iterator[Place]:
            nonlocal part
            for batch in batches:
                if batch.num_rows:
                    part = batch.column(5)[0].as_py()
                yield from (page.place for page in read(batch))

        first, last = ends_of(places())
        rows = [(part, side, *place) for side, found in enumerate((first, last)) for place in found]
        if rows:
            types = [pa.int32(), pa.int32(), pa.string(), pa.string(), pa.binary()]
            columns = ["part", "side", "host", "path", "marks"]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], columns)

    found = defaultdict(lambda: ([], []))
    # At most four rows per partition, in order.
    for row in ordered.mapInArrow(ends, "part int, side int, host string, path string, marks binary").collect():
        found[row["part"]][row["side"]].append(Place(row["host"], row["path"], bytes(row["marks"])))
    outer = outer_neighbours(found)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full = (x for x in batches if x.num_rows)
        head = next(full, None)
        if head is None:
            return
        found = texts_of(
            (page for batch in chain([head], full) for page in read(batch)),
            *outer.get(head.column(5)[0].as_py(), (None, None)),
        )
        while out := [(*x, len(x[2])) for x in islice(found, 500)]:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), kinds)], names)

    names = ["page_id", "url", "text", "n_chars"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64()]
    return ordered.mapInArrow(texts, "page_id long, url string, text string, n_chars long")
