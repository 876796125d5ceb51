"""Main text of web pages by minimum-cut labelling of their blocks.

A page becomes a row of text blocks.  A linear classifier gives each block a
cost for being called boilerplate and one for being called content; these are
the capacities to the two terminals of a flow network.  Neighbouring blocks
and blocks that share a container are joined by edges, so that giving them
different labels costs something.  The minimum cut is the cheapest labelling
of the whole page, and the blocks on the source's side are its main text.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Set
from dataclasses import dataclass
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from staffline.llm.arrow import map_rows

#: Elements whose content is never text of the page.
HIDDEN = "script style noscript template textarea title iframe svg select button object annotation-xml annotation"
#: Elements that do not end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time "
                   "tt u var wbr img "
                   "math semantics mrow mi mn mo ms mtext mspace msub msup msubsup munder mover munderover mfrac msqrt mroot mstyle mfenced".split())
#: Elements that contain blocks; other ends of elements only end a block.
CONTAINERS = frozenset("html body main article section div nav header footer aside form ul ol dl table blockquote figure details dialog menu "
                       "fieldset".split())
#: Containers whose blocks are short by nature.
TABLES = frozenset("table dl".split())
#: What names of elements, classes, ids and roles say about their blocks.
BOILERPLATE_NAMES = frozenset("""
    nav navigation navbar menu header masthead footer aside sidebar form dialog ad ads advert adverts advertisement advertising banner
    sponsor sponsored promo promotion comment comments respond reply replies disqus notice notices cookie cookies consent gdpr alert
    popup modal overlay newsletter subscribe subscription signup login share sharing social breadcrumb breadcrumbs pagination pager
    related recommended widget toolbar contentinfo complementary search""".split())
CONTENT_NAMES = frozenset("article main post entry story content maincontent articlebody".split())

TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN.replace(' ', '|')})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-zA-Z!?][^>]*+>|([^<]++|<)""", re.DOTALL | re.IGNORECASE)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
#: Words that make a class speak of a page's state ("has-sidebar", "comments-open"), not of what its element is.
STATES = frozenset("has no not with without open opened closed enabled disabled active visible".split())
#: Elements and names that never wrap a page's article; other boilerplate names also stand on wrappers, for their layout.
NEVER_WRAPPERS = frozenset("nav header footer aside dialog cookie cookies consent gdpr newsletter popup modal".split())
#: What `evidence` says of boilerplate that can't be a wrapper.
CERTAIN = -2


@dataclass(frozen=True)
class Costs:
    """Weights of the classifier and of the edges between blocks."""

    boilerplate_name: float = 9.0
    content_name: float = 4.0
    per_sentence: float = 1.0
    link_share: float = 3.0
    short_block: float = 0.3
    neighbours: float = 0.4
    same_container: float = 0.6
    #: Speaks for every block of a page on which nothing else speaks for content, such as a price list or a poem.
    no_evidence: float = 1.0


class Block:
    """One run of text with the containers around it."""

    __slots__ = ("pieces", "path", "linked", "text")

    def __init__(self, path: tuple):
        self.pieces: list[str] = []
        self.path, self.linked, self.text = path, 0, ""


def evidence(name: str, attributes: str) -> int:
    """Below 0 if an element's names speak of boilerplate or it is hidden, 1 if they speak of content, else 0."""
    words = {name}
    if attributes and name not in ("html", "body", "main"):
        for key, *values in ATTRIBUTE.findall(attributes):
            key, value = key.lower(), "".join(values)
            if name == "article":
                # Comments are articles of their own; other classes of articles tell their topics.
                if key == "class" and re.search(r"(?i)(?<![\w-])(?:comment|reply)(?:-body)?(?![\w-])", value):
                    return -1
            elif (key == "hidden" and value.lower() != "false" or key == "aria-hidden" and value.lower() == "true"
                  or key == "style" and re.search(r"(?i)display\s*:\s*none", value)):
                return CERTAIN
            elif key in ("class", "id", "role"):
                for token in value.split():
                    said = set(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", token).lower()))
                    words |= said if said.isdisjoint(STATES) else set()
    if words & BOILERPLATE_NAMES:
        return CERTAIN if words & NEVER_WRAPPERS and not words & {"main", "article"} else -1
    return int(bool(words & CONTENT_NAMES))


def blocks_of(html: str) -> list[Block]:
    """The page's text blocks in order; unclosed and stray tags are tolerated."""
    stack: list[tuple[str, int, int]] = []
    path: tuple = ()
    links, made = 0, 0
    block, out = Block(path), []
    for match in TOKEN.finditer(html):
        _, closing, name, attributes, text = match.groups()
        if text is not None:
            text = unescape(text)
            block.pieces.append(text)
            block.linked += len(text) if links else 0
            continue
        if name is None:
            continue
        name = name.lower()
        if name == "a":
            links = 0 if closing else 1
        if name in INLINE:
            continue
        if name in CONTAINERS:
            if not closing:
                made += 1
                stack.append((name, made, evidence(name, attributes)))
            elif name in (n for n, _, _ in stack):
                while stack.pop()[0] != name:
                    pass
            path = tuple(stack)
            links = 0
        if block.pieces:
            out.append(block)
        block = Block(path)
    out.append(block)
    for block in out:
        block.text = " ".join("".join(block.pieces).split())
    return [b for b in out if b.text]


def sentences_of(text: str) -> int:
    return len(re.findall(r"[.!?。](?:\s|$)", text))


def wrappers(blocks: list[Block]) -> set[int]:
    """Containers around the page's article, whose boilerplate names only tell its layout.

    Only a page without an article elsewhere has them: they hold the most text
    that stands in a content container.
    """
    held: Counter[tuple] = Counter()
    free = 0
    for block in blocks:
        named = False
        for depth in range(len(block.path), 0, -1):
            said = block.path[depth - 1][2]
            if said < 0:
                if named and all(e != CERTAIN for _, _, e in block.path[:depth]):
                    held[block.path[:depth]] += len(block.text)
                break
            named |= said > 0
        else:
            if sentences_of(block.text):
                if named:
                    return set()
                free += len(block.text)
    around, size = max(held.items(), key=lambda x: x[1], default=((), 0))
    return {at for _, at, said in around if said < 0} if size > free else set()


def score(block: Block, costs: Costs, around: Set[int] = frozenset()) -> float:
    """Positive for content: names around the block, its sentences, its links; names of the containers `around` don't count."""
    names = [e for _, at, e in block.path if at not in around]
    value = costs.content_name * (1 in names) - costs.boilerplate_name * any(e < 0 for e in names)
    sentences = sentences_of(block.text)
    in_table = any(name in TABLES for name, _, _ in block.path)
    value += costs.per_sentence * min(sentences, 5) - costs.short_block * (len(block.text) < 40 and not in_table)
    return value - costs.link_share * min(1.0, block.linked / len(block.text))


def source_side(to_source: list[float], to_sink: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut.

    Each round measures every node's distance from the source and then fills all
    shortest ways to the sink at once.  Flows between blocks are short, so a few
    rounds serve a page of any length."""
    n = len(to_source)
    source, sink = n, n + 1
    arcs: list[list[int]] = [[] for _ in range(n + 2)]
    to: list[int] = []
    room: list[float] = []

    def join(i: int, j: int, there: float, back: float) -> None:
        # An arc and its way back have neighbouring numbers.
        for start, end, capacity in ((i, j, there), (j, i, back)):
            arcs[start].append(len(to))
            to.append(end)
            room.append(capacity)

    for i, (a, b) in enumerate(zip(to_source, to_sink)):
        join(source, i, a - min(a, b), 0.0)
        join(i, sink, b - min(a, b), 0.0)
    for (i, j), capacity in edges.items():
        join(i, j, capacity, capacity)
    while True:
        distance = [-1] * (n + 2)
        distance[source] = 0
        queue = deque([source])
        while queue:
            at = queue.popleft()
            for arc in arcs[at]:
                if room[arc] > 1e-9 and distance[to[arc]] < 0:
                    distance[to[arc]] = distance[at] + 1
                    queue.append(to[arc])
        if distance[sink] < 0:
            return [d >= 0 for d in distance[:n]]
        tried = [0] * (n + 2)
        way: list[int] = []
        at = source
        while at != source or tried[source] < len(arcs[source]):
            if at == sink:
                flow = min(room[arc] for arc in way)
                for arc in way:
                    room[arc] -= flow
                    room[arc ^ 1] += flow
                full = next(k for k, arc in enumerate(way) if room[arc] <= 1e-9)
                at = to[way[full] ^ 1]
                del way[full:]
            elif tried[at] == len(arcs[at]):
                at = to[way.pop() ^ 1]
                tried[at] += 1
            elif room[arc := arcs[at][tried[at]]] > 1e-9 and distance[to[arc]] == distance[at] + 1:
                way.append(arc)
                at = to[arc]
            else:
                tried[at] += 1


def main_text(html: str, costs: Costs = Costs()) -> str:
    """The content blocks of a page, joined by one blank."""
    blocks = blocks_of(html)
    around = wrappers(blocks)
    scores = [score(b, costs, around) for b in blocks]
    if not any(s > 0 for s in scores):
        scores = [s + costs.no_evidence for s in scores]
    edges: dict[tuple[int, int], float] = {}
    last_in: dict[tuple, int] = {}
    for i, block in enumerate(blocks):
        if i:
            edges[i - 1, i] = costs.neighbours
        if block.path in last_in:
            pair = last_in[block.path], i
            edges[pair] = edges.get(pair, 0.0) + costs.same_container
        last_in[block.path] = i
    kept = source_side([max(s, 0.0) for s in scores], [max(-s, 0.0) for s in scores], edges)
    return " ".join(b.text for b, k in zip(blocks, kept) if k)


def extract_main_text(df: DataFrame, id_column: str = "page_id", html_column: str = "html", carried: tuple[str, ...] = (),
                      costs: Costs = Costs()) -> DataFrame:
    """The main text of every page: (id, carried columns, text).

    Character references are decoded and white space inside a block becomes
    one blank.  Null and empty pages, and pages without content, give an empty
    text; repeated rows are each extracted; pages are read whole.
    """
    def step(rows: Iterator[tuple]) -> Iterable[tuple]:
        for *kept, html in rows:
            yield *kept, main_text(html or "", costs)

    kept = [StructField(n, df.schema[n].dataType) for n in (id_column, *carried)]
    return map_rows(df.select(id_column, *carried, html_column), step, StructType([*kept, StructField("text", StringType())]))
