"""Main text of web pages by wrappers inferred per host.

Pages of one host come from few templates.  Each page becomes a stream of slots: the
text blocks of one element, with repeated groups folded into one.  The distinct streams
of a host are aligned pair by pair into a union-free expression: what only some
pages have becomes an optional group, what recurs a repeated one, and texts that differ
become data.  Text that every page of a host has alike belongs to its template.

The main region is the lowest element that holds all data; slots that hold only links do
not widen it, as they are mostly unnamed menus.  On pages with a main element or
articles, these are the main region.  Everything in it is main text but for menus, headers,
footers, forms, adverts and comments, and elements with nothing but template text.

Odd rows: a null or empty page has an empty text; a host with fewer than
``LEAST_PAGES`` different pages has no template; repeated rows give equal texts.  Time and
memory grow in proportion to a page's length, also if its elements are never closed.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import lru_cache, reduce
from hashlib import blake2b
from html import unescape
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_PAGES = 3
STREAMS_AT_ONCE = 32
LONGEST_GROUP = 8

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)>|<[!?][^>]*>|[^<]+|<", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr img input link meta param source track".split())
FRAME = frozenset("html head body".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose text belongs to the element around them.
PARTS = HEADINGS | frozenset("p li dt dd tr td th thead tbody tfoot".split())
# What a start tag ends, if the page left out the end tag.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
LISTS = ("ul", "ol", "dl", "menu", "table")
CELLS = ("td", "th", "table")
TABLE_PARTS = frozenset("table thead tbody tfoot tr td th".split())
ASIDE_TAGS = frozenset("nav header footer aside form button dialog menu noscript template svg math select datalist label".split())
MAIN_TAGS = frozenset(["article", "main"])
# Words of class, id and role names that mark an element as no main text.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer "
    "header menu nav navbar navigation newsletter notice popup promo related share sidebar social sponsor sponsored "
    "subscribe toolbar widget".split())
# Words that may stand beside them: "site-footer" is a footer, but "has-sidebar" and "article-header" name other things.
PLACE_NAMES = frozenset(
    "area bar block body bottom box container global inner item left links list main outer primary right secondary section "
    "site slot top wrap wrapper".split())


def _names_aside(name: str) -> bool:
    words = {word for word in re.split(r"[^a-z]+", name) if len(word) > 1}
    return not words.isdisjoint(ASIDE_NAMES) and words <= ASIDE_NAMES | PLACE_NAMES


@lru_cache(2**12)
def _is_aside(tag: str, names: str, inside_main: bool) -> bool:
    if tag == "header" and inside_main:  # the heading of an article
        return False
    if tag in MAIN_TAGS:
        return False
    return tag in ASIDE_TAGS or any(map(_names_aside, names.lower().split()))


@dataclass(slots=True, eq=False)
class Element:
    """An element of a page; ``key`` stands for the tags and names on the way to it."""
    tag: str
    parent: Element | None = None
    key: int = 0
    depth: int = 0
    aside: bool = False
    in_main: bool = False
    in_comments: bool = False
    holds_main: bool = False
    article: Element | None = None  # the nearest one, at or above
    own_text: bool = False
    is_teaser: bool | None = None
    region: Element = field(init=False)  # the element that its text belongs to

    def __post_init__(self):
        self.region = self.parent.region if self.tag in PARTS and self.parent else self


class Block(NamedTuple):
    element: Element
    text: str
    plain: bool  # has text outside links


def _child(parent: Element, tag: str, names: str) -> Element:
    key = parent.key if tag in PARTS else crc32(re.sub(r"\d+", "", f"{tag}.{names}").encode("utf-8", "replace"), parent.key)
    new = Element(tag, parent, key, parent.depth + 1, _is_aside(tag, names, parent.in_main), parent.in_main or tag in MAIN_TAGS,
                  parent.in_comments or "comment" in names.lower(), article=parent.article)
    if tag == "article":
        new.article = new
    return new


def _parsed(html: str) -> tuple[list[Element], list[Block]]:
    """All elements, outer ones first, and all text blocks in order."""
    root = Element("")
    elements, stack, found, text = [root], [root], [], []
    opened: dict[str, list[int]] = defaultdict(list)  # places in the stack
    in_link = plain = main_seen = False

    def close_block() -> None:
        nonlocal in_link, plain
        if text:
            joined = " ".join(unescape("".join(text)).split())
            text.clear()
            if joined:
                found.append(Block(stack[-1], joined, plain))
        in_link = plain = False

    def last(tags: Iterable[str]) -> int:
        return max((opened[tag][-1] for tag in tags if opened[tag]), default=0)

    def end(tags: Iterable[str], within: Iterable[str]) -> None:
        start = last(tags)
        if start > last(within):
            while len(stack) > start:
                opened[stack.pop().tag].pop()

    for m in _TOKEN.finditer(html):
        tag = (m[3] or "").lower()
        if not tag:
            if m[0][0] != "<" or m[0] == "<":
                text.append(m[0])
                plain = plain or not in_link and not m[0].isspace()
            continue
        if tag == "br":
            text.append(" ")
        elif tag == "a":
            in_link = not m[2]
        if tag == "br" or tag in INLINE:
            continue
        close_block()
        if tag in VOID or tag in FRAME:
            continue
        if m[2] and stack[-1].tag == tag:
            stack.pop()
            opened[tag].pop()
            continue
        if m[2]:
            end((tag,), () if tag == "table" else ("table",) if tag in TABLE_PARTS else CELLS)
            continue
        if stack[-1].tag == "p" or tag in HEADINGS and stack[-1].tag in HEADINGS:
            end((stack[-1].tag,), ())
        if tag in ENDED_BY:
            end(ENDED_BY[tag], LISTS)
        new = _child(stack[-1], tag, " ".join(a or b or c for a, b, c in _NAMES.findall(m[4])) if m[4] else "")
        if tag == "main" or tag == "article" and not main_seen and not new.in_comments:
            main_seen = True
            around = new.parent
            while around and not around.holds_main:  # what holds the main region is no aside
                around.holds_main = True
                around.aside = around.aside and around.tag in ASIDE_TAGS and around.tag != "form"
                around = around.parent
        if tag == "h1" and opened["form"]:  # a form around the whole page
            stack[opened["form"][-1]].aside = False
        elements.append(new)
        if not m[4].endswith("/"):
            opened[tag].append(len(stack))
            stack.append(new)
    close_block()
    return elements, found


def _hand_down(elements: list[Element]) -> None:
    for element in elements[1:]:
        element.aside = element.aside or element.parent.aside


def blocks(html: str) -> list[Block]:
    """Text blocks of a page in order, without those in asides.

    An article inside another that has text of its own is a comment or points elsewhere.
    So do articles that begin with a link and have no main heading, beside others.
    """
    elements, found = _parsed(html)
    _hand_down(elements)
    if all(b.element.aside for b in found) and any(e.tag == "form" for e in elements):  # the form is the page
        elements, found = _parsed(html)
        for element in elements:
            element.aside = element.aside and element.tag != "form"
        _hand_down(elements)
    for block in found:
        article = block.element.article
        if article and not block.element.aside:
            article.own_text = article.own_text or block.element.tag not in HEADINGS
            if article.is_teaser is None or block.element.tag == "h1":
                article.is_teaser = not block.plain and block.element.tag != "h1"
    articles = [e for e in elements if e.tag == "article" and not e.aside]
    some_main = any(e.is_teaser is False and e.parent.article is None for e in articles)
    for article in articles:
        outer = article.parent.article
        article.aside = outer.own_text if outer else some_main and bool(article.is_teaser)
    _hand_down(elements)
    return [block for block in found if not block.element.aside]


class Slot(NamedTuple):
    """The texts of one element; ``text`` is their hash, or ``DATA`` where pages differ."""
    path: int
    text: int
    optional: bool = False
    repeated: bool = False


DATA = 0
_SLOT = np.dtype([("path", "<u4"), ("text", "<u8"), ("optional", "?"), ("repeated", "?")])


def _mixed(a: int, b: int) -> int:
    return a and b and (a * 31 + b) % (2**64 - 59) + 1


def stream(found: list[Block]) -> tuple[list[Slot], list[int]]:
    """The slots of a page, with repeated groups folded, and the slot of each block.  Main headings are always data."""
    slots: list[Slot] = []
    place: list[int] = []
    for element, text, _ in found:
        digest = DATA if element.tag == "h1" else int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=7).digest(), "little") + 1
        slots.append(Slot(element.region.key, digest))
        place.append(len(slots) - 1)
        for n in range(1, min(LONGEST_GROUP, len(slots) // 2) + 1):
            if slots[-1].path == slots[-1 - n].path and [s.path for s in slots[-n:]] == [s.path for s in slots[-2 * n:-n]]:
                slots[-2 * n:] = [Slot(a.path, _mixed(a.text, b.text), repeated=True) for a, b in zip(slots[-2 * n:-n], slots[-n:], strict=True)]
                at = len(place) - 1
                while at >= 0 and place[at] >= len(slots):
                    place[at] -= n
                    at -= 1
                break
    return slots, place


def aligned(wrapper: list[Slot], other: list[Slot]) -> list[Slot]:
    """One expression for both: slots that only one has become optional, texts that differ become data."""
    result = []
    paths = [[slot.path for slot in slots] for slots in (wrapper, other)]
    for kind, a, b, c, d in SequenceMatcher(None, *paths, autojunk=False).get_opcodes():
        if kind == "equal":
            result += [Slot(x.path, x.text if x.text == y.text else DATA, x.optional or y.optional, x.repeated or y.repeated)
                       for x, y in zip(wrapper[a:b], other[c:d], strict=True)]
        else:
            result += [slot._replace(optional=True) for slot in wrapper[a:b] + other[c:d]]
    return result


def _packed(slots: list[Slot]) -> bytes:
    return np.array(slots, _SLOT).tobytes()


def _unpacked(slots: bytes) -> list[Slot]:
    return [Slot(*slot) for slot in np.frombuffer(slots, _SLOT).tolist()]


@lru_cache(256)
def template_texts(wrapper: bytes | None) -> frozenset[tuple[int, int]]:
    """Path and text of the slots that are alike on every page, if others are not."""
    slots = _unpacked(wrapper or b"")
    fixed = frozenset((s.path, s.text) for s in slots if s.text != DATA and not s.optional)
    return fixed if len(fixed) < len(slots) else frozenset()


def _around(regions: Iterable[Element]) -> set[Element]:
    """The elements and all that hold them."""
    found: set[Element] = set()
    for element in regions:
        while element and element not in found:
            found.add(element)
            element = element.parent
    return found


def _lowest_common(regions: list[Element]) -> Element:
    """The lowest element that holds all."""
    held = Counter(regions)
    for element in sorted(_around(regions), key=lambda e: e.depth, reverse=True):
        if held[element] == len(regions):
            return element
        held[element.parent] += held[element]
    raise ValueError("the elements are of different pages")


def main_text(html: str | None, template: frozenset[tuple[int, int]] = frozenset()) -> str:
    """The text blocks of the main region, without elements that hold only texts of the ``template``."""
    found = blocks(html or "")
    marked = [b for b in found if b.element.in_main]
    inside = data = marked or found
    if template:
        slots, place = stream(found)
        fixed = {b for b, at in zip(found, place, strict=True) if slots[at][:2] in template}
        data = [b for b in inside if b not in fixed] or inside
        holding_data = _around(b.element.region for b in data)
        inside = [b for b in inside if b.element.region in holding_data]
    if not marked and data:
        root = _lowest_common([b.element.region for b in data if b.plain] or [b.element.region for b in data])
        below = {root: True, None: False}
        inside = [b for b in inside if _is_below(b.element.region, below)]
    return "\n\n".join(b.text for b in inside)


def _is_below(element: Element, below: dict[Element | None, bool]) -> bool:
    way = []
    while element not in below:
        way.append(element)
        element = element.parent
    below.update(dict.fromkeys(way, below[element]))
    return below[element]


def _streams(pages: pa.Array) -> pa.Array:
    rows = []
    for page in pages.to_pylist():
        found = blocks(page or "")
        slots, place = stream(found)
        data = "\n".join(b.text for b, at in zip(found, place, strict=True) if slots[at].text == DATA)
        rows.append({"wrapper": _packed(slots), "data": blake2b(data.encode("utf-8", "replace"), digest_size=8).digest()})
    return pa.array(rows, pa.struct([("wrapper", pa.binary()), ("data", pa.binary())]))


def _wrappers(groups: pa.Array) -> pa.Array:
    return pa.array([_packed(reduce(aligned, map(_unpacked, sorted(streams)))) for streams in groups.to_pylist()], pa.binary())


def host_wrappers(streams: DataFrame) -> DataFrame:
    """``host``, its ``wrapper`` and the number of different ``pages`` from those of single layouts.

    Each round aligns about ``STREAMS_AT_ONCE`` streams of a host in one task, so no task sees all pages of a host.
    """
    wrappers, groups = streams, streams.count()
    while groups > 1:
        groups //= STREAMS_AT_ONCE
        part = F.pmod(F.xxhash64("wrapper"), F.lit(max(groups, 1))).alias("part")
        wrappers = wrappers.groupBy("host", part).agg(F.collect_list("wrapper").alias("streams"), F.sum("pages").alias("pages")).select(
            "host", F.arrow_udf(_wrappers, "binary")("streams").alias("wrapper"), "pages")
    return wrappers


def _texts(pages: pa.Array, wrappers: pa.Array) -> pa.Array:
    return pa.array([main_text(p, template_texts(w)) for p, w in zip(pages.to_pylist(), wrappers.to_pylist(), strict=True)], pa.string())


def extracted_pages(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Per page: ``page_id``, ``url``, the main ``text`` and its length ``n_chars``."""
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^(?:\w+:)?//([^/?#:]+)", 1)), F.lit(""))
    page = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"), host.alias("host"))
    streams = (page.select("host", F.arrow_udf(_streams, "wrapper binary, data binary")("html").alias("stream")).select("host", "stream.*")
               .where("length(wrapper) > 0").distinct().groupBy("host", "wrapper").agg(F.count("*").alias("pages")).checkpoint())
    has_template = F.arrow_udf(lambda ws: pa.array([bool(template_texts(w)) for w in ws.to_pylist()], pa.bool_()), "boolean")
    templates = host_wrappers(streams).where(F.col("pages") >= LEAST_PAGES).select("host", "wrapper").where(has_template("wrapper"))
    text = F.arrow_udf(_texts, "string")("html", "wrapper")
    return page.join(templates, "host", "left").select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint"))
