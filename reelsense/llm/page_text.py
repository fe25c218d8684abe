"""Main text of web pages by wrappers inferred from the pages of each host.

A page is read as a stream of block elements and text slots, each with its place among the
elements around it. Runs of equal parts are folded into repeated groups. The streams of a host
are then aligned one after another: what agrees stays, what only some pages have becomes
optional, and what occurs once here and often there becomes repeated. The result is a pattern
without alternatives, the host's wrapper.

The main text is all text in the page's article or main elements, whatever other pages hold.
Where a page has none, its host's wrapper tells the region: text that all pages with a slot have
there belongs to the template, such as menus and notices. What stands before and after the page's
own text is left out if it is template text only. Text between or beside own text always stays,
such as headings that recur on every page.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from reelsense.llm.stored import stored

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b(?:"[^"]*"|'[^']*'|[^'">])*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

# Elements that stand within a line of text and end no block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s "
             "samp small span strike strong sub sup time tt u var wbr".split())
# Elements without an end tag.
EMPTY = set("area base br col embed hr link meta param source track wbr img input".split())
# Elements that end where the next of their kind begins.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
MAIN = {"article", "main"}
# Elements, and whole classes, ids and roles, of what surrounds the main text.
AROUND = set("aside button dialog footer form head header menu nav select".split())
AROUND_NAMES = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary "
                   "contentinfo cookie cookies disqus footer header menu nav navbar navigation newsletter notice notices "
                   "popup promo promoted related replies reply search share sharing sidebar social sponsor sponsored "
                   "subscribe toolbar widget comment-list comments-area cookie-banner cookie-notice main-nav main-menu "
                   "related-posts share-buttons site-footer site-header site-nav social-share user-comments".split())
# What a slot holds, by the elements around it: main text, main text if there is no other, text
# that no element tells about, or surroundings.
MAIN_TEXT, DOUBTFUL, UNTOLD, SURROUNDINGS = "main", "doubt", "text", "aside"
# Elements that hold lines of text; all others can hold whole regions of a page.
LINES = set("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption tr td th ul ol dl tbody thead".split())
SLOT = "#"
LONGEST_REPEAT = 12
# Patterns that are aligned in one go.
FAN_IN = 32
# Different pages that a slot needs before a text that they all have there counts as template.
EVIDENCE = 4
ROWS_AT_ONCE = 50_000
PLACE_DEPTH = 5
OUTLINE = StructType().add("pattern", StringType()).add("items", ArrayType(IntegerType())).add("texts", ArrayType(LongType()))


class Path:
    """The elements around a point of a page."""

    def __init__(self) -> None:
        self.open: list[tuple[str, str, str, bool, int]] = []
        self.regions = 0

    def begin(self, name: str, label: str, names: set[str]) -> None:
        """Enter an element with its classes, ids and roles.

        Names tell surroundings apart only below the innermost article or main element. On such
        an element or around it, they often describe the page, so its text is merely doubtful.
        """
        _, _, kind, named, region = self.open[-1] if self.open else ("", "", UNTOLD, False, 0)
        named = named or (name not in ("html", "body") and not AROUND_NAMES.isdisjoint(names))
        if name in AROUND:
            kind = SURROUNDINGS
        elif name in MAIN and kind != SURROUNDINGS:
            kind, named = DOUBTFUL if named or kind == DOUBTFUL else MAIN_TEXT, False
        if name not in LINES:
            self.regions = region = self.regions + 1
        self.open.append((name, label, kind, named, region))

    def region(self) -> int:
        """The innermost element around the point that can hold a region of the page."""
        return self.open[-1][4] if self.open else 0

    def end(self, name: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == name:
                del self.open[at:]
                return

    def place(self) -> str:
        """What the point holds and the innermost elements around it."""
        if not self.open:
            return UNTOLD
        _, _, kind, named, _ = self.open[-1]
        return "/".join([SURROUNDINGS if named else kind, *[label for _, label, *_ in self.open[-PLACE_DEPTH:]]])


Stream = list[tuple[str, str, int]]


def blocks(page: str) -> Stream:
    """The stream of a page: place, text and region per text slot, and without text per element that begins."""
    stream: Stream = []
    path, text, at = Path(), [], 0

    def end_block() -> None:
        words = " ".join(unescape("".join(text)).split())
        text.clear()
        if words:
            stream.append((path.place() + SLOT, words, path.region()))

    for mark in MARKUP.finditer(page):
        text.append(page[at : mark.start()])
        at = mark.end()
        name = (mark[3] or "").lower()
        if name == "br":
            text.append(" ")
        if not name or name == "br" or name in INLINE:
            continue
        end_block()
        if name in EMPTY:
            continue
        if mark[2]:
            path.end(name)
            continue
        if path.open and path.open[-1][0] in ("p", name if name in SELF_CLOSING else "p"):
            path.open.pop()
        names = {n for groups in NAMES.findall(mark[4]) for n in "".join(groups).lower().split()}
        path.begin(name, ".".join([name, *sorted({w for n in names for w in re.findall(r"[a-z]+", n)})]), names)
        stream.append((path.place(), "", path.region()))
    text.append(page[at:])
    end_block()
    return stream


def folded(items: list[str], sizes: list[int] | None = None) -> list[str]:
    """Replace each run of equal parts by one repeated group, short parts first.

    ``sizes`` tells how many entries of a page each item covers and is kept in step.
    """
    for width in range(1, LONGEST_REPEAT + 1):
        out, ends, at = [], [], 0
        while at < len(items):
            part, end = items[at : at + width], at + width
            while len(part) == width and items[end : end + width] == part:
                end += width
            if end > at + width:
                out.append(part[0] if width == 1 and part[0].startswith("(") else f"( {' '.join(part)} )+")
                at = end
            else:
                out.append(items[at])
                at += 1
            ends.append(at)
        items = out
        join_sizes(sizes, ends)
    return items


def join_sizes(sizes: list[int] | None, ends: list[int]) -> None:
    """Add up the sizes of the items that became one, given where each new item ends."""
    if sizes is not None and len(ends) < len(sizes):
        sizes[:] = [sum(sizes[a:b]) for a, b in zip([0, *ends], ends, strict=False)]


def lifted(items: list[str], groups: set[str], sizes: list[int] | None = None) -> list[str]:
    """Write a single occurrence of a part as the repeated group that it is elsewhere."""
    for group in sorted(groups, key=lambda g: (len(g), g)):
        part = group[2:-3].split(" ")
        if len(part) > LONGEST_REPEAT or "(" in part:
            continue
        out, ends, at = [], [], 0
        while at < len(items):
            if items[at : at + len(part)] == part:
                out.append(group)
                at += len(part)
            else:
                out.append(items[at])
                at += 1
            ends.append(at)
        items = out
        join_sizes(sizes, ends)
    return items


Wrapper = list[tuple[str, bool]]


def aligned(wrapper: Wrapper, other: Wrapper) -> Wrapper:
    """The pattern that covers two patterns; each item is a part and whether it may be absent."""
    groups = {item for item, _ in wrapper + other if item.startswith("(")}
    sides = []
    for side in (wrapper, other):
        absent = {item for item, optional in side if optional}
        items = folded(lifted([item for item, _ in side], groups))
        sides.append([(item, item in absent or any(part in absent for part in item.split(" "))) for item in items])
    left, right = sides
    out: Wrapper = []
    matcher = SequenceMatcher(None, [i for i, _ in left], [i for i, _ in right], autojunk=False)
    for kind, a, b, c, d in matcher.get_opcodes():
        if kind == "equal":
            out += [(item, one or two) for (item, one), (_, two) in zip(left[a:b], right[c:d], strict=True)]
        else:
            out += [(item, True) for item, _ in left[a:b] + right[c:d]]
    return out


def kind_of(place: str) -> str:
    return place.removesuffix(SLOT).split("/", 1)[0]


def pattern_of(stream: Stream) -> tuple[str, list[int]]:
    """The pattern of a page, and for each entry of its stream the item that covers it."""
    sizes = [1] * len(stream)
    items = folded([place for place, *_ in stream], sizes)
    return json.dumps([(item, False) for item in items]), [at for at, size in enumerate(sizes) for _ in range(size)]


@lru_cache(maxsize=4096)
def matched(pattern: str, wrapper: str) -> list[int]:
    """For each item of a page's pattern the item of the wrapper that it is, or -1."""
    whole = [item for item, _ in json.loads(wrapper)]
    items = [item for item, _ in json.loads(pattern)]
    sizes = [1] * len(items)
    items = folded(lifted(items, {item for item in whole if item.startswith("(")}, sizes), sizes)
    first = {item: at for at, item in reversed(list(enumerate(whole)))}
    found = [first.get(item, -1) for item in items]
    for a, b, size in SequenceMatcher(None, items, whole, autojunk=False).get_matching_blocks():
        found[a : a + size] = range(b, b + size)
    return [at for at, size in zip(found, sizes, strict=True) for _ in range(size)]


def digest(text: str) -> int:
    """A 64-bit digest of a text, never 0."""
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True) | 1


@lru_cache(maxsize=1024)
def template_texts(constant: str) -> frozenset[str]:
    return frozenset(constant.split())


def main_text(stream: Stream, wrapper: str, constant: str) -> str:
    """The text of the page's main region.

    Only slots within an article or main element count if the page has text there, and then all of
    them. Each page decides for itself, as the pages of a host may follow several templates.
    """
    found = [(at, kind_of(place), text) for at, (place, text, _) in enumerate(stream) if text]
    best = next((kind for kind in (MAIN_TEXT, DOUBTFUL) if any(k == kind for _, k, _ in found)), UNTOLD)
    texts = [(at, text) for at, kind, text in found if kind == best]
    if constant and texts and best == UNTOLD:
        pattern, items = pattern_of(stream)
        slots, template = matched(pattern, wrapper), template_texts(constant)
        own = [at for at, text in texts if f"{slots[items[at]]}:{digest(text)}" not in template]
        regions = {stream[at][2] for at in own}
        texts = [(at, text) for at, text in texts if not own or own[0] < at < own[-1] or stream[at][2] in regions]
    return "\n".join(text for _, text in texts)


def fold_streams(batch: pd.DataFrame) -> pd.DataFrame:
    """One wrapper for all patterns of a group."""
    wrapper: Wrapper = []
    for number, pattern in enumerate(sorted(set(batch["pattern"]))):
        other = [tuple(item) for item in json.loads(pattern)]
        wrapper = aligned(wrapper, other) if number else other
    return pd.DataFrame({"host": [batch["host"].iloc[0]], "pattern": [json.dumps(wrapper)]})


@F.pandas_udf(OUTLINE)
def outline(pages: pd.Series) -> pd.DataFrame:
    """The pattern of each page, and item and digest of each text outside the surroundings."""
    rows = []
    for page in pages:
        stream = blocks(page)
        pattern, items = pattern_of(stream)
        texts = [(item, digest(text)) for item, (place, text, _) in zip(items, stream, strict=True) if text and kind_of(place) != SURROUNDINGS]
        rows.append((pattern, [item for item, _ in texts], [text for _, text in texts]))
    return pd.DataFrame(rows, columns=["pattern", "items", "texts"])


def slot_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per page, slot and different text there, and one with text 0 per page and slot."""
    columns = ["host", "slot", "text"]
    for batch in batches:
        rows: list[tuple[str, int, int]] = []
        for host, pattern, items, texts, wrapper in batch.itertuples(index=False):
            slots = matched(pattern, wrapper)
            pairs = {(slots[item], text) for item, text in zip(items, texts, strict=True) if slots[item] >= 0}
            rows += [(host, *pair) for pair in pairs | {(slot, 0) for slot, _ in pairs}]
            if len(rows) > ROWS_AT_ONCE:
                yield pd.DataFrame(rows, columns=columns)
                rows = []
        yield pd.DataFrame(rows, columns=columns)


def host_of(url: Column) -> Column:
    """Host of an address in lower case; empty where there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))


def in_parts(patterns: DataFrame) -> DataFrame:
    """Deal the patterns of each host into a ``part`` for every ``FAN_IN`` of them."""
    sizes = patterns.groupBy("host").agg(F.count("*").alias("n"))
    return patterns.join(sizes, "host").withColumn("part", F.pmod(F.xxhash64("pattern"), F.ceil(F.col("n") / FAN_IN)))


def infer_wrappers(spark: SparkSession, pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per host: ``host``, its wrapper and the ``constant`` texts of the wrapper's slots.

    Pages with the same pattern count once. The patterns of a host are aligned in rounds, each
    over parts of about ``FAN_IN`` patterns, so no task gets more of them on a larger host.
    """
    # copies of a page count once
    outlines = stored(spark, pages.select(host_of(F.col(url_col)).alias("host"), outline(F.coalesce(html_col, F.lit(""))).alias("page"))
                      .select("host", "page.*").distinct(), "outlines")
    patterns = outlines.select("host", "pattern").distinct()
    while True:
        parts = in_parts(patterns)
        last = parts.where(F.col("n") > FAN_IN).isEmpty()
        patterns = stored(spark, parts.groupBy("host", "part").applyInPandas(fold_streams, "host string, pattern string").distinct(), "wrappers")
        if last:
            break
    wrappers = patterns.withColumnRenamed("pattern", "wrapper")
    seen = (outlines.join(wrappers, "host").select("host", "pattern", "items", "texts", "wrapper")
            .mapInPandas(slot_texts, "host string, slot int, text bigint").groupBy("host", "slot", "text").agg(F.count("*").alias("n")))
    seen = stored(spark, seen.where(F.col("n") >= EVIDENCE), "slot-texts")
    everywhere = seen.where("text <> 0").join(seen.where("text = 0").drop("text"), ["host", "slot", "n"])
    constant = everywhere.groupBy("host").agg(F.array_join(F.collect_list(F.concat_ws(":", "slot", "text")), " ").alias("constant"))
    return stored(spark, wrappers.join(constant, "host", "left").fillna("", ["constant"]), "templates")


def extract_text(spark: SparkSession, pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """One row per page: id, address, main ``text`` and its ``n_chars``.

    Character references are decoded, white space inside a block becomes one blank, and blocks
    are joined by line ends in page order. A null, empty or wordless page has an empty text.
    Pages without an address share one wrapper. Repeated rows stay.
    """
    @F.pandas_udf("string")
    def read(column: pd.Series, wrappers: pd.Series, constants: pd.Series) -> pd.Series:
        return pd.Series([main_text(blocks(page), *rest) for page, *rest in zip(column, wrappers, constants, strict=True)], dtype=object)

    wrappers = infer_wrappers(spark, pages, url_col, html_col)
    rows = pages.select(F.col(id_col), F.col(url_col), F.coalesce(F.col(html_col), F.lit("")).alias("_html"),
                        host_of(F.col(url_col)).alias("host"))
    return (rows.join(wrappers, "host").select(id_col, url_col, read("_html", "wrapper", "constant").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
