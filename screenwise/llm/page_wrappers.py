"""Extract the main text of web pages with wrappers inferred per host.

A page becomes a stream of text blocks, each named by the elements it lies in.
The streams of a host are aligned one after the other into a wrapper, a regular
expression without unions: blocks that come again become repeated ones, blocks
that some pages lack become optional, and texts that differ become slots. Each
task folds the pages it reads into one wrapper per host; these partial wrappers
are then merged in two steps, so a popular host's pages never meet in one task.

The wrapper shows which element holds the host's own writing. From there every
block is taken but those in menus, headers, footers, sidebars, notices,
adverts, forms, scripts, styles and reader comments; only elements inside the
article's own count for that, not those around it. Character references are
decoded, white space within a block becomes one space, and blocks are joined
by an empty line.

Defined cases: null and empty pages have no text; pages without a host share
one wrapper; a page that lacks its host's main element is read by a wrapper of
its own; unclosed tags end with what surrounds them; repeated rows are read
alike; other columns pass through, but for the page's markup and one that ``into`` names.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenwise.context import materialize
from screenwise.llm.text_arrays import slices
from screenwise.operators.joins import salted_join

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>""", re.S | re.I)
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
#: Elements that sit inside a line of text; every other element's tags end the block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q ruby rt rp s samp small span strike "
             "strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements, roles, and words in a class or id, that hold no part of an article.
ASIDE_TAGS = set("head nav footer aside form button select datalist fieldset dialog menu object audio video canvas".split())
ASIDE_ROLES = set("navigation contentinfo complementary search form dialog alertdialog alert menu menubar toolbar".split())
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertisements advertising sponsor sponsored promo promotion nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar footer cookie cookies consent notice notices alert popup modal overlay newsletter subscribe "
    "signup login share sharing social related recommended comment comments respond reply replies disqus widget widgets pagination "
    "pager toolbar".split())
#: Of these words, the ones that name writing of its own, so that an article element inside is not the page's.
OTHER_WRITING = set("advertisement advertisements sponsor sponsored promo promotion related recommended comment comments respond "
                    "reply replies disqus cookie cookies consent".split())
#: These frame a page, but title an article when they lie inside it.
HEADS = {"header", "masthead", "banner"}


@lru_cache(65536)
def element_name(tag: str, attributes: str) -> str:
    """The tag with what its attributes say about its part: ``-`` set aside, ``^`` a header, ``+`` the article; then class words."""
    found = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes)} if attributes.strip() else {}
    role, names = found.get("role", "").lower(), f"{found.get('class', '')} {found.get('id', '')}"
    words = [w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", re.sub(r"\b(?:with|has|no)-\w+", "", names))]
    if tag in ("html", "body"):
        return tag
    mark = ""
    if tag in ASIDE_TAGS or role in ASIDE_ROLES or not ASIDE_WORDS.isdisjoint(words) or "hidden" in found or re.search(
            r"display\s*:\s*none", found.get("style", "")):
        mark = "-"
    elif tag in HEADS or role in HEADS or not HEADS.isdisjoint(words):
        mark = "^"
    elif tag in ("article", "main") or role in ("article", "main") or found.get("itemprop") == "articleBody":
        mark = "+"
    return ".".join([mark + tag, *sorted(set(words))])


def blocks(page: str) -> Iterator[tuple[str, str, bool]]:
    """Path, text and whether all of it is links, for every text block of a page."""
    tags, names, text, linked = [], [], [], 0
    at, link = 0, 0

    def closed() -> Iterator[tuple[str, str, bool]]:
        nonlocal text, linked
        if text:
            words = " ".join(html.unescape("".join(text)).split())
            if words:
                plain = "".join(text)
                yield "/".join(names), words, linked >= len(plain.strip()) > 0
            text, linked = [], 0

    for m in MARKUP.finditer(page):
        if m.start() > at:
            text.append(page[at: m.start()])
            linked += (m.start() - at) * bool(link)
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            elif tag == "a":
                link = not m[2]
            continue
        yield from closed()
        link = 0
        if m[2]:
            if tag in tags:
                keep = len(tags) - 1 - tags[::-1].index(tag)
                del tags[keep:], names[keep:]
        elif tag not in VOID and not m[4].endswith("/"):
            ends = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
            if tags and tags[-1] in ends.get(tag, ()) or tags and tags[-1] == "p":
                del tags[-1], names[-1]
            tags.append(tag)
            names.append(element_name(tag, m[4]))
    if at < len(page):
        text.append(page[at:])
        linked += (len(page) - at) * bool(link)
    yield from closed()


@dataclass
class Node:
    """A block of the wrapper: its share of the pages' texts in thousandths, added up over the pages, and ``text``, a
    hash while all pages agree and None for a slot."""

    path: str
    pages: int
    share: int
    repeated: bool
    text: int | None


@dataclass
class Wrapper:
    pages: int = 0
    nodes: list[Node] = field(default_factory=list)

    @classmethod
    def of_page(cls, page: str) -> Wrapper:
        found = list(blocks(page))
        total = max(1, sum(len(text) for _, text, links in found if not links))
        return cls(1, folded([Node(path, 1, 0 if links else 1000 * len(text) // total, False, zlib.crc32(text.encode()))
                              for path, text, links in found]))

    @classmethod
    def from_json(cls, stored: str) -> Wrapper:
        pages, nodes = json.loads(stored)
        return cls(pages, [Node(*n) for n in nodes])

    def to_json(self) -> str:
        return json.dumps([self.pages, [[n.path, n.pages, n.share, n.repeated, n.text] for n in self.nodes]])

    def expression(self) -> str:
        """The wrapper as a regular expression over paths: ``#`` slots, ``?`` optional and ``+`` repeated blocks."""
        return " ".join(n.path + "#" * (n.text is None) + "+" * n.repeated + "?" * (n.pages < self.pages) for n in self.nodes)

    def merged(self, other: Wrapper) -> Wrapper:
        """Align two wrappers: shared blocks merge, the others become optional."""
        a, b = self.nodes, other.nodes
        if [n.path for n in a] == [n.path for n in b]:
            return Wrapper(self.pages + other.pages, [joined(x, y) for x, y in zip(a, b)])
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i in range(len(a) - 1, -1, -1):
            for j in range(len(b) - 1, -1, -1):
                best[i][j] = best[i + 1][j + 1] + 1 if a[i].path == b[j].path else max(best[i + 1][j], best[i][j + 1])
        out, i, j = [], 0, 0
        while i < len(a) and j < len(b):
            if a[i].path == b[j].path:
                out.append(joined(a[i], b[j]))
                i, j = i + 1, j + 1
            elif best[i + 1][j] >= best[i][j + 1]:
                out.append(a[i])
                i += 1
            else:
                out.append(b[j])
                j += 1
        return Wrapper(self.pages + other.pages, folded([*out, *a[i:], *b[j:]]))

    def main_element(self) -> str:
        """Path of the element that holds the article: a marked one, else the smallest that keeps most of the text.

        What is set aside counts for nothing, unless it encloses the article itself, as a form around the whole page does.
        """
        frame = ""
        while True:
            held, total = self._held(frame)
            for tag in ("+article", "+"):
                marked = {p: c for p, c in held.items() if p.rpartition("/")[2].startswith(tag) and c * 4 >= total}
                if marked:
                    return max(marked, key=lambda p: (marked[p], -len(p)))
            inner = self._frame(frame, total)
            if inner is None:
                break
            frame = inner
        path = frame
        while True:
            inner = [p for p in held if p.rpartition("/")[0] == path and p != path and held[p] * 10 >= total * 7
                     and re.match(r"(html|body|div|section|td|tr|table|tbody|center)\b", p.rpartition("/")[2])]
            if not inner or not total:
                return path
            path = max(inner, key=held.get)

    def _held(self, frame: str) -> tuple[dict[str, int], int]:
        """Text share of every element from ``frame`` on, without what is set aside below it, and their sum."""
        held: dict[str, int] = defaultdict(int)
        total, depth = 0, frame.count("/") + 1 if frame else 0
        for node in self.nodes:
            names = node.path.split("/")
            if not within(node.path, frame) or any(n[:1] == "-" for n in names[depth:]):
                continue
            inside = next((k for k, n in enumerate(names) if k >= depth and n[:1] == "+"), len(names))
            if any(n[:1] == "^" for n in names[depth:inside]):
                continue
            total += node.share
            for k in range(depth, len(names) + 1):
                held["/".join(names[:k])] += node.share
        return held, total

    def _frame(self, frame: str, total: int) -> str | None:
        """The outermost set-aside element below ``frame`` that encloses the article, if one does.

        It has an article element with more text than ``total``, the text outside such elements, or four times as
        much text that varies from page to page.
        """
        marked: dict[str, int] = defaultdict(int)
        varying: dict[str, int] = defaultdict(int)
        depth = frame.count("/") + 1 if frame else 0
        for node in self.nodes:
            names = node.path.split("/")
            first = next((k for k, n in enumerate(names) if k >= depth and n[:1] == "-"), None)
            if first is None or not within(node.path, frame):
                continue
            outer = "/".join(names[:first + 1])
            article = next((k for k, n in enumerate(names) if k > first and n[:1] == "+"), None)
            around = names[first:article]
            if article is not None and names[article].startswith("+main"):
                marked[outer] += node.share
            elif any(n[:1] == "-" and not OTHER_WRITING.isdisjoint(n.split(".")[1:]) for n in around):
                continue
            elif article is not None:
                marked[outer] += node.share
            if re.match(r"-(form|div|section|td|tr|table|tbody|center|fieldset)\b", names[first]) and (node.text is None or node.pages == 1):
                varying[outer] += node.share
        found = [(c, p) for p, c in marked.items() if c > total] or [(c, p) for p, c in varying.items() if c > total * 4]
        return max(found)[1] if found else None


def within(path: str, element: str) -> bool:
    return element == "" or path == element or path.startswith(element + "/")


def joined(a: Node, b: Node) -> Node:
    return Node(a.path, a.pages + b.pages, a.share + b.share, a.repeated or b.repeated, a.text if a.text == b.text else None)


def folded(nodes: list[Node]) -> list[Node]:
    """Blocks that come again, at once or after others of their group, as one repeated block at their first place."""
    out: dict[str, Node] = {}
    for node in nodes:
        old = out.get(node.path)
        out[node.path] = node if old is None else Node(
            node.path, max(old.pages, node.pages), old.share + node.share, True, old.text if old.text == node.text else None)
    return list(out.values())


def main_text(page: str, main: str | None) -> str:
    """The page's blocks inside the main element, without what is set aside there."""
    found = list(blocks(page))
    if main is None or not any(within(path, main) for path, _, _ in found):
        main = Wrapper.of_page(page).main_element()
    element = main.rpartition("/")[2]
    marked, framed = element[:1] == "+", element in ("", "html", "body")
    out = []
    for path, text, links in found:
        if not within(path, main):
            continue
        inside = path[len(main):].strip("/").split("/")
        aside = any(n[:1] == "-" or n[:1] == "^" and framed for n in inside)
        if not aside and (marked or not links):
            out.append(text)
    return "\n\n".join(out)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``(host, main)`` from all pages ``(host, html)``."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Wrapper] = {}
        for batch in batches:
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                known[host] = known.get(host, Wrapper()).merged(Wrapper.of_page(page))
        yield pa.RecordBatch.from_arrays([pa.array(list(known), pa.string()), pa.array([w.to_json() for w in known.values()], pa.string())],
                                         names=["host", "wrapper"])

    def merge(rows: pa.Table) -> pa.Table:
        whole = Wrapper()
        for stored in sorted(rows.column("wrapper").to_pylist()):
            whole = whole.merged(Wrapper.from_json(stored))
        return pa.table({"host": rows.column("host")[:1], "wrapper": [whole.to_json()], "main": [whole.main_element()]})

    kind = "host string, wrapper string, main string"
    parts = pages.filter("html is not null").mapInArrow(partial, "host string, wrapper string")
    parts = parts.withColumn("share", F.pmod(F.xxhash64("wrapper"), F.lit(64)))
    return parts.groupBy("host", "share").applyInArrow(merge, kind).groupBy("host").applyInArrow(merge, kind)


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", into: str = "text") -> DataFrame:
    """Append the main text of every page."""
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    mains = materialize(infer_wrappers(pages.select(host.alias("host"), F.col(html_col).alias("html"))).select("host", "main"))
    row = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c not in (html_col, into)]).alias("row")
    read = salted_join(pages.select(host.alias("host"), F.col(html_col).alias("html"), row), mains, ["host"], how="left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = [main_text(page or "", main) for page, main in zip(part.column("html").to_pylist(), part.column("main").to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    kept = read.schema["row"].dataType
    out = read.select("html", "main", "row").mapInArrow(run, T.StructType([T.StructField("row", kept), T.StructField("text", T.StringType())]))
    return out.select("row.*", F.col("text").alias(into))
