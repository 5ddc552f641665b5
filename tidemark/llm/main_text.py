"""The main text of web pages, separated from boilerplate by a minimum cut.

A page becomes a row of text blocks. Each block has costs for being called content or
boilerplate, from its sections, tag, length and links; neighbours and blocks of one parent are
tied together, since both kinds come in stretches. The labelling with the least total cost is the
minimum cut of a small flow network: costs are capacities from the source and to the sink, ties
are capacities between blocks.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/>])(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    r"|<(script|style|noscript|template|title|textarea|svg|iframe|select)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z][^>]*>|<[!?][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Tags that hold no article text, and those that hold it.
ASIDE_TAGS = set("nav footer aside menu button dialog".split())
ARTICLE_TAGS = {"article", "main"}
# A form with fields holds no article text if it has at most so many characters, and so many more
# for each field. Longer ones may enclose a whole page.
FIELD_TAGS = {"input", "select", "textarea", "button"}
FORM_TEXT, FIELD_TEXT = 200, 40
_HIDDEN = re.compile(r"\btype\s*=\s*[\"']?hidden\b", re.I)
# Words in class, id and role names: reader comments, other boilerplate, and page furniture that
# may also name parts of an article.
COMMENT_WORDS = set("comment comments commentlist respond disqus replies".split())
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice popup modal overlay newsletter subscribe signup share sharing social related recommended sidebar "
    "widget breadcrumb breadcrumbs menu nav navbar navigation masthead topbar toolbar pagination pager login search".split()
)
FURNITURE_WORDS = {"header", "footer"}
# A name with one of these tells what a section has or does, not what it is: has-sidebar, no-ads.
STATE_WORDS = set("has no not with without is enabled disabled open closed results".split())
CONTENT_WORDS = set("article content entry post story main".split())

# A section that holds more than this share of a page's text is more than what its name says.
MOST_TEXT = 0.5

# How a section is judged: never content, probably not, unknown, probably content.
NEVER, DOUBTFUL, OPEN, LIKELY = -2, -1, 0, 1
SECTION_COST = {NEVER: -8.0, DOUBTFUL: -4.0, OPEN: 0.0, LIKELY: 3.0}
TAG_COST = {"p": 1.0, "h1": 1.0, "h2": 0.5, "h3": 0.5, "blockquote": 0.5, "pre": 0.5, "li": -0.3, "td": -0.3}
NEIGHBOURS, SIBLINGS = 0.6, 0.9
# Cost of a block that is mostly a link: between other text, and in a row of links or alone.
LINK_COST, LINKS_COST = 1.0, 2.5


@dataclass
class Block:
    text: str
    parent: int
    cost: float
    is_link: bool


def _section(tag: str, names: str, outer: int) -> int:
    if outer == NEVER:
        return NEVER
    if tag in ASIDE_TAGS:
        return NEVER
    words = set()
    for m in _NAMES.finditer(names):
        for name in (m[1] or m[2] or m[3] or "").lower().split():
            pieces = set(re.split(r"[^a-z]+", name))
            words |= set() if pieces & STATE_WORDS else pieces
    if tag not in ("html", "body"):
        if words & COMMENT_WORDS:
            return NEVER
        if words & ASIDE_WORDS:
            return DOUBTFUL
        if outer != LIKELY and (tag == "header" or words & FURNITURE_WORDS):
            return DOUBTFUL
        if words & CONTENT_WORDS:
            return LIKELY
    return LIKELY if tag in ARTICLE_TAGS else outer


def page_blocks(html: str, unnamed: frozenset[int] = frozenset()) -> list[Block]:
    """Text blocks of a page in order. Tags may be left open or cross each other. The names of the
    sections ``unnamed``, numbered as they open, are not looked at."""
    blocks: list[Block] = []
    # Sections that their names call boilerplate, with the number of blocks before them.
    named: dict[int, tuple[int, int]] = {}
    stack = [("", OPEN, 0, 0)]
    # For each block its form, if any, and what it costs more if that form holds no article.
    inside: list[tuple[int, float]] = []
    fields: Counter[int] = Counter()
    parts: list[str] = []
    linked = in_link = made = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            tag, section, _, form = stack[-1]
            parent = stack[-2][2] if len(stack) > 1 and tag in TAG_COST else stack[-1][2]
            cost = SECTION_COST[section] + TAG_COST.get(tag, 0.0) + min(len(text) / 100, 2.0) - 0.4
            blocks.append(Block(text, parent, cost, linked > len(text) / 2))
            inside.append((form, SECTION_COST[NEVER] - SECTION_COST[section]))
        parts.clear()
        linked = 0

    def close_sections(k: int) -> None:
        for _, _, number, _ in stack[k:]:
            if number in named:
                named[number] = (named[number][0], len(blocks))
        del stack[k:]

    at = 0
    for m in _TOKEN.finditer(html):
        if m.start() > at:
            parts.append(html[at : m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        tag = (m[3] or "").lower()
        if not m[2] and (tag or (m[1] or "").lower()) in FIELD_TAGS and not _HIDDEN.search(m[4] or ""):
            fields[stack[-1][3]] += 1
        if tag == "a":
            in_link = int(not m[2])
        if not tag or tag in INLINE:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        close_block()
        in_link = 0
        if m[2]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == tag:
                    close_sections(k)
                    break
        elif tag not in VOID:
            if tag in TAG_COST and stack[-1][0] == tag:
                close_sections(len(stack) - 1)
            made += 1
            form = made if tag == "form" else 0 if tag in ARTICLE_TAGS else stack[-1][3]
            outer = stack[-1][1]
            plain = _section(tag, "", outer)
            section = plain if made in unnamed else _section(tag, m[4] or "", outer)
            if section < min(plain, OPEN):
                named[made] = (len(blocks), -1)
            stack.append((tag, section, made, form))
    parts.append(html[at:])
    close_block()
    close_sections(1)
    before = [0, *accumulate(len(b.text) for b in blocks)]
    wide = {k for k, (first, end) in named.items() if before[end] - before[first] > MOST_TEXT * before[-1]}
    if wide:
        return page_blocks(html, unnamed | wide)
    for i, block in enumerate(blocks):
        if block.is_link:
            beside = [b for b in blocks[max(i - 1, 0) : i + 2] if b is not block and b.parent == block.parent]
            block.cost -= LINKS_COST if not beside or any(b.is_link for b in beside) else LINK_COST
    length: Counter[int] = Counter()
    for block, (form, _) in zip(blocks, inside):
        length[form] += len(block.text)
    for block, (form, more) in zip(blocks, inside):
        if form and fields[form] and length[form] <= FORM_TEXT + FIELD_TEXT * fields[form]:
            block.cost += more
    return blocks


def minimum_cut(gain: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Labels that maximise the gains of chosen nodes minus the ties between chosen and other.

    A source feeds the nodes with positive gain, those with negative gain drain into a sink. Each
    round measures the distances from the source once and then fills all shortest ways; what the
    source still reaches when no way is left is its side of the minimum cut.
    """
    source, sink = len(gain), len(gain) + 1
    heads: list[int] = []
    room: list[float] = []
    leaving: list[list[int]] = [[] for _ in range(len(gain) + 2)]

    def connect(a: int, b: int, there: float, back: float) -> None:
        leaving[a].append(len(heads))
        leaving[b].append(len(heads) + 1)
        heads.extend((b, a))
        room.extend((there, back))

    for i, x in enumerate(gain):
        if x:
            connect(*((source, i) if x > 0 else (i, sink)), abs(x), 0.0)
    for a, b, weight in ties:
        connect(a, b, weight, weight)
    while True:
        distance = {source: 0}
        queue = deque(distance)
        while queue:
            node = queue.popleft()
            for edge in leaving[node]:
                if room[edge] > 1e-9 and heads[edge] not in distance:
                    distance[heads[edge]] = distance[node] + 1
                    queue.append(heads[edge])
        if sink not in distance:
            return [i in distance for i in range(len(gain))]
        untried = [list(edges) for edges in leaving]
        way: list[int] = []
        while True:
            node = heads[way[-1]] if way else source
            if node == sink:
                flow = min(room[edge] for edge in way)
                for edge in way:
                    room[edge] -= flow
                    room[edge ^ 1] += flow
                way = way[: next(k for k, edge in enumerate(way) if room[edge] <= 1e-9)]
                continue
            edges = untried[node]
            while edges and not (room[edges[-1]] > 1e-9 and distance.get(heads[edges[-1]]) == distance[node] + 1):
                edges.pop()
            if edges:
                way.append(edges[-1])
            elif way:
                untried[heads[way.pop() ^ 1]].pop()
            else:
                break


def main_text(html: str | None) -> str:
    """The article of a page as one line; empty for an empty page or one without an article."""
    blocks = page_blocks(html or "")
    ties, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            ties.append((i - 1, i, NEIGHBOURS))
        if block.parent in last:
            ties.append((last[block.parent], i, SIBLINGS))
        last[block.parent] = i
    content = minimum_cut([b.cost for b in blocks], ties)
    return " ".join(b.text for b, keep in zip(blocks, content) if keep)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(html.as_py()) for html in batch.column(2)], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])


def extracted(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    A null page is empty. Rows are independent of each other, so repeated ones give equal texts.
    Other columns are ignored.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(_extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every row of ``pages`` and its number of characters."""
    return extracted(spark.read.parquet(f"{tables}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
