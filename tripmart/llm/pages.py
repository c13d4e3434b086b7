"""Main text of web pages, from what neighbouring pages share and from their markup.

A page is read into lines, one for each block of text. Every page is compared
with a page of the same host: of the nearest pages with other lines before and
after it in the order of URL paths, the one with which it has the longer path
beginning in common. Both pages' lines are aligned by their longest common
subsequence, and shared lines are deleted. Pages of a host with the same lines
are copies: the first is compared, and all lose the lines that it loses.

Markup then corrects the comparison. Lines inside menus, footers, adverts and
the like go, even if no other page has them. Where a page has an ``article`` or
``main`` element, its lines are the text, even those that other pages repeat.
"""

from __future__ import annotations

import html
import re
from array import array
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.frames import checkpointed, with_text_columns

# A tag has at most 500 quoted values with up to 2,000 characters between them, so that unclosed tags are given up early.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]{0,2000}+>|<(/?)([a-zA-Z][a-zA-Z0-9:-]{0,99}+)((?:[^>\"']{0,2000}+(?:\"[^\"]*+\"|'[^']*+')){0,500}+[^>\"']{0,2000}+)>", re.S
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements whose content is never shown as text.
UNSEEN = {"script", "style", "template", "noscript", "textarea", "title", "svg", "iframe", "select", "button", "object"}
# Elements that start a new line.
BLOCKS = set("address blockquote body dd details div dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre table tbody td tfoot th thead tr ul".split())
MAIN = {"article", "main"}
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "head"}
SECTIONS = MAIN | ASIDE | {"section", "div", "ul", "ol", "table", "figure", "blockquote", "details"}
# Elements that may also stand around the whole page, article included.
AROUND = {"header", "form"}
# Words in class, id and role names of parts that are not the article.
ASIDE_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies consent disqus"
    " footer header menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsored subscribe toolbar".split()
)

# Deleted lines up to this size are sent to all tasks; beyond it, pages are shuffled to meet them.
BROADCAST_BYTES = 16 << 20


class Line(NamedTuple):
    """Text of one block; ``article`` is None where markup does not settle it."""

    text: str
    article: bool | None


# Names of parts that hold small articles of their own, such as reader comments.
OTHER_ARTICLES = set("ad ads advert advertisement comment comments disqus promo related sponsored".split())


def _beside(name: str, attributes: str) -> str:
    """Whether an element is beside the article: "all" of it, all "but" an article inside it, or "" if it isn't."""
    if name in ASIDE:
        return "but" if name in AROUND else "all"
    if "=" not in attributes:
        return ""
    words = set(re.split(r"[^a-z]+", " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower()))
    if not OTHER_ARTICLES.isdisjoint(words):
        return "all"
    return "" if name in MAIN or ASIDE_NAMES.isdisjoint(words) else "but"


def page_lines(page: str) -> list[Line]:
    """Lines of a page, without those that are never shown. Character references are decoded, white space is single."""
    lines: list[Line] = []
    pieces: list[str] = []
    # Sections around this place, each with the state outside it: within a main element, within parts beside the article.
    open_: list[tuple[str, bool, str]] = []
    depth: Counter[str] = Counter()
    main, beside, note = False, "", ""
    at = 0

    def end_line() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            lines.append(Line(text, False if beside or note else True if main else None))

    while tag := _TAG.search(page, at):
        pieces.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if name in UNSEEN and not tag[1]:
            if not tag[3].endswith("/"):
                end = re.compile(f"</{name}\\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
        elif name == "br":
            pieces.append(" ")
        elif name in SECTIONS:
            end_line()
            note = ""
            if not tag[1]:
                open_.append((name, main, beside))
                depth[name] += 1
                if name in MAIN:
                    main, beside = True, "all" if beside == "all" else ""
                beside = max(beside, _beside(name, tag[3]), key=["", "but", "all"].index)
            while tag[1] and depth[name]:
                closed, main, beside = open_.pop()
                depth[closed] -= 1
                if closed == name:
                    break
        elif name in BLOCKS:
            end_line()
            note = "" if tag[1] else _beside(name, tag[3])
    pieces.append(page[at:])
    end_line()
    return lines


def shared_positions(own: list[int], other: list[int]) -> list[int]:
    """Positions in ``own`` of a longest common subsequence of both lists."""
    start = len(commonprefix([own, other]))
    end = len(commonprefix([own[start:][::-1], other[start:][::-1]]))
    places = defaultdict(list)
    for j in range(len(other) - end - 1, start - 1, -1):
        places[other[j]].append(j)
    # Ends of the best subsequences by length, each with a link to the match before it.
    ends: list[int] = []
    links: list[tuple] = []
    for i in range(start, len(own) - end):
        for j in places.get(own[i], ()):
            k = bisect_left(ends, j)
            link = (i, links[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                links.append(link)
            else:
                ends[k], links[k] = j, link
    middle, link = [], links[-1] if links else None
    while link:
        middle.append(link[0])
        link = link[1]
    return [*range(start), *reversed(middle), *range(len(own) - end, len(own))]


def deleted_lines(path: str, lines: list[int], neighbours: list[tuple[str, list[int]]]) -> list[int]:
    """Positions of the lines that a page shares with its nearest neighbour; none if it shares them all."""
    if not neighbours:
        return []
    nearest = max(neighbours, key=lambda n: len(commonprefix([path, n[0]])))
    shared = shared_positions(lines, nearest[1])
    return shared if len(shared) < len(lines) else []


_ROW = "host string, path string, page_hash long, lines array<long>, lines_hash long"


class Page(NamedTuple):
    """A page in the order of host and path, its lines as hashes."""

    host: str
    path: str
    lines_hash: int
    lines: list[int]

    def copies(self, other: Page) -> bool:
        return self.host == other.host and self.lines_hash == other.lines_hash


class Ends(NamedTuple):
    """First and last page of a range, and the pages nearest to them inside it that are no copies of them, if any."""

    first: Page
    after_first: Page | None
    before_last: Page | None
    last: Page


def pages_beside(ranges: list[Ends]) -> list[tuple[Page | None, Page | None]]:
    """For each range, the nearest page before it that is no copy of its first page, and the nearest after it for its last page."""

    def nearest(ranges: list[Ends]) -> list[Page | None]:
        found: list[Page | None] = [None] * len(ranges)
        for i in range(1, len(ranges)):
            near = ranges[i - 1]
            # A range of nothing but copies has the same nearest page before it.
            found[i] = near.last if not near.last.copies(ranges[i].first) else near.before_last or found[i - 1]
        return found

    backwards = [Ends(*reversed(r)) for r in reversed(ranges)]
    return list(zip(nearest(ranges), reversed(nearest(backwards))))


def shared_page_lines(pages: DataFrame) -> DataFrame:
    """(page_hash, deleted): positions of the lines that a page shares with its nearest neighbour, for pages with any.

    Pages are put in the order of host and path, in ranges that may split a host
    or a run of copies. A few pages from the ends of each range reach all tasks
    as the neighbours of the ranges beside it.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lines = [page_lines(p or "") for p in b.column(3).to_pylist()]
            hashes = [[xxhash.xxh3_64_intdigest(x.text) - 2**63 for x in own] for own in lines]
            whole = [xxhash.xxh3_64_intdigest(array("q", own).tobytes()) - 2**63 for own in hashes]
            columns = [*b.columns[:3], pa.array(hashes, pa.list_(pa.int64())), pa.array(whole, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["host", "path", "page_hash", "lines", "lines_hash"])

    address = F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?(?://)?([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?(?://)?([^/?#]*)([^?#]*)", 2)
    rows = pages.select(F.lower(address).alias("host"), path.alias("path"), _page_hash().alias("page_hash"), "html").mapInArrow(read, _ROW)
    order = ["host", "path", "page_hash"]
    ranges = checkpointed(rows.repartitionByRange(*order).sortWithinPartitions(*order)).withColumn("part", F.spark_partition_id())

    def outer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = after_first = before_last = last = None  # each a copy's key and its row
        for b in batches:
            for i, key in enumerate(zip(b.column("host").to_pylist(), b.column("lines_hash").to_pylist())):
                row = (key, b, i)
                first = first or row
                if key != first[0]:
                    after_first = after_first or row
                if last and key != last[0]:
                    before_last = last
                last = row
        for place, row in enumerate((first, after_first, before_last, last)):
            if row:
                page = row[1].slice(row[2], 1).select(["part", *Page._fields])
                yield pa.RecordBatch.from_arrays([pa.array([place], pa.int32()), *page.columns], names=["place", *page.schema.names])

    ends: dict[int, list[Page | None]] = defaultdict(lambda: [None] * 4)
    for place, part, *page in ranges.mapInArrow(outer, "place int, part int, host string, path string, lines_hash long, lines array<long>").collect():
        ends[part][place] = Page(*page)
    parts = sorted(ends)
    beside = dict(zip(parts, pages_beside([Ends(*ends[p]) for p in parts])))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        # The page before this one, the last page before its run of copies, and the first page of the run to judge.
        previous = earlier = judged = part = None

        def judge(following: Page | None) -> None:
            if judged:
                page, page_hash = judged
                near = [(n.path, n.lines) for n in (earlier, following) if n and n.host == page.host]
                found.append((page.host, page.lines_hash, page.path, page_hash, deleted_lines(page.path, page.lines, near)))

        for b in batches:
            for *fields, page_hash, part in zip(*(b.column(n).to_pylist() for n in (*Page._fields, "page_hash", "part"))):
                page = Page(*fields)
                if previous is None:
                    earlier = beside[part][0]
                elif not page.copies(previous):
                    judge(page)
                    earlier, judged = previous, None
                if page.lines and not judged:
                    judged = page, page_hash
                previous = page
        if previous:
            judge(beside[part][1])
        types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.list_(pa.int32())]
        columns = [pa.array([f[i] for f in found], t) for i, t in enumerate(types)]
        yield pa.RecordBatch.from_arrays(columns, names=["host", "lines_hash", "path", "page_hash", "deleted"])

    runs = ranges.mapInArrow(compare, "host string, lines_hash long, path string, page_hash long, deleted array<int>")
    copies = ["host", "lines_hash"]
    deleted = runs.groupBy(*copies).agg(F.min_by("deleted", F.struct("path", "page_hash")).alias("deleted")).where(F.size("deleted") > 0)
    return ranges.select("page_hash", *copies).dropDuplicates(["page_hash"]).join(deleted, copies).select("page_hash", "deleted")


def _page_hash():
    return F.xxhash64("page_id", "url", "html")


def main_texts(pages: DataFrame, trust_markup: bool = True) -> DataFrame:
    """Main text of every page: page_id, url, ``text`` (lines joined by an empty line), ``n_chars``,
    and ``n_shared``, the number of lines that the page shares with its nearest neighbour.

    A page without lines, a null one too, has the empty text. Repeated rows each
    give a row; other columns are ignored. With ``trust_markup`` off, the
    comparison with neighbouring pages is not corrected by markup.
    """
    own = pages.select("page_id", "url", "html")
    deleted = checkpointed(shared_page_lines(own))
    if (deleted.agg(F.sum(16 + 4 * F.size("deleted"))).first()[0] or 0) <= BROADCAST_BYTES:
        deleted = F.broadcast(deleted)
    judged = own.withColumn("page_hash", _page_hash()).join(deleted, "page_hash", "left").drop("page_hash")
    packed = judged.withColumn("html", F.concat(F.coalesce(F.array_join("deleted", " "), F.lit("")), F.lit("\n"), F.coalesce("html", F.lit(""))))

    def make():
        def compute(texts):
            out, counts = [], []
            for text in texts:
                shared, _, page = text.decode("utf-8", "replace").partition("\n")
                gone = set(map(int, shared.split()))
                lines = page_lines(page)
                kept = [i not in gone for i in range(len(lines))]
                if trust_markup:
                    marked = any(x.article for x in lines)
                    kept = [bool(x.article) if marked else stays and x.article is not False for stays, x in zip(kept, lines)]
                out.append("\n\n".join(x.text for stays, x in zip(kept, lines) if stays))
                counts.append(len(gone))
            return out, list(map(len, out)), counts

        return compute

    outputs = [("text", T.StringType()), ("n_chars", T.LongType()), ("n_shared", T.LongType())]
    return with_text_columns(packed, "html", outputs, make, drop=["html", "deleted"])
