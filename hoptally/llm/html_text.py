"""Main text of web pages by minimum cut.

A page becomes a row of text blocks. A small classifier judges each block
by its surroundings in the page and by its text, and its verdict becomes the block's
capacity towards "content" or "boilerplate". Neighbouring blocks, and blocks
of one parent element, are tied to each other. The cheapest cut between the
two sides labels all blocks at once: a doubtful block goes with its
neighbours, a clear one stands against them.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that begin and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption"
    " figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre"
    " section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose text is never read as part of a page.
HIDDEN_TAGS = frozenset(
    "button datalist head iframe noscript object option script select style svg template textarea title".split()
)
# Elements that a new element of the same kind ends, if no element of the second kind lies between.
CLOSED_BY_NEXT = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "td": {"table"}, "th": {"table"}, "tr": {"table"}, "option": {"select"}}

CONTENT_TAGS = frozenset({"article", "main"})
MARGIN_TAGS = frozenset({"nav", "aside", "footer", "form", "dialog", "menu"})
CONTENT_NAMES = frozenset("article content entry main post story text".split())
MARGIN_NAMES = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs complementary consent contentinfo"
    " cookie cookies copyright disclaimer footer gdpr header login masthead menu modal nav navbar navigation"
    " newsletter notice pagination popup promo promotion search share sharing sidebar signup social"
    " sponsor sponsored subscribe toolbar widget".split()
)
# Nothing inside these is the page's own article, not even an article element.
CLOSED_NAMES = frozenset("comment comments discussion disqus recommended related replies respond".split())

# A name with one of these says what state an element is in or what it has, not what it is.
STATE_WORDS = frozenset("closed disabled enabled has hidden is no not off on open ready visible with without".split())

INSIDE, OUTSIDE, CLOSED = 4.0, -5.0, -14.0
# What a block of a text's own adds: the more so, the longer it is, and the less of it is links.
LINKED, LONG_TEXT = -6.0, 2.0
# So many characters of plain text in one element outweigh a name that speaks against it.
MUCH_TEXT, MUCH = 6.0, 2000
NEXT_TO, SAME_PARENT = 0.6, 0.6


def _names(said: list[str]) -> set[str]:
    """The words that name an element in its class, id and role."""
    words = (re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()) for name in said)
    return {word for name in words if not STATE_WORDS.intersection(name) for word in name}


class _Blocks(HTMLParser):
    """Collects ``(text, verdict, parent)`` for each text block of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, float, int]] = []
        # Characters outside links, by parent.
        self.plain: dict[int, int] = {}
        # Tag, verdict so far, whether closed to content, hidden, in a link, number.
        self.open = [("", 0.0, False, False, False, 0)]
        self.parts: list[str] = []
        self.linked = self.elements = 0
        self.place = self.open[0]

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, verdict, _, _, _, parent = self.place
            verdict += LONG_TEXT * min(1.0, len(text) / 200) - 0.5 + LINKED * min(1.0, self.linked / len(text))
            self.blocks.append((text, verdict, parent))
            self.plain[parent] = self.plain.get(parent, 0) + len(text) - self.linked
        self.parts, self.linked = [], 0

    def close(self) -> None:
        super().close()
        self.end_block()

    def _leave(self, tag: str, unless: set[str] = frozenset()) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return
            if self.open[at][0] in unless:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            self._leave("p", {"button", "table", "td", "th"})
        elif tag == "br":
            self.parts.append(" ")
        if tag in CLOSED_BY_NEXT:
            self._leave(tag, CLOSED_BY_NEXT[tag])
        if tag == "body":
            self._leave("head")
        if tag in VOID_TAGS:
            return
        _, verdict, closed, hidden, link, parent = self.open[-1]
        names = set()
        if tag not in ("html", "body"):
            names = _names([name for k, v in attrs if v and k in ("class", "id", "role") for name in v.split()])
        if names & CLOSED_NAMES or tag in ("nav", "aside", "footer"):
            closed = True
        against, favour = names & MARGIN_NAMES, names & CONTENT_NAMES
        if closed or tag in MARGIN_TAGS or tag == "header" and verdict <= 0:
            verdict = CLOSED
        elif against and tag not in CONTENT_TAGS and verdict > CLOSED:
            # A name that speaks for both sides leaves the text to decide.
            verdict = (INSIDE + OUTSIDE) / 2 if favour and verdict >= 0 else OUTSIDE
        elif tag in CONTENT_TAGS or favour and verdict >= 0:
            verdict = INSIDE
        if tag in BLOCK_TAGS:
            self.elements += 1
        number = self.elements if tag in BLOCK_TAGS and tag != "p" and tag[0] != "h" else parent
        self.open.append((tag, verdict, closed, hidden or tag in HIDDEN_TAGS, link or tag == "a", number))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        self._leave(tag)

    def handle_data(self, data: str) -> None:
        if self.open[-1][3]:
            return
        if not self.parts or not self.place[5]:
            self.place = self.open[-1]
        self.parts.append(data)
        if self.open[-1][4]:
            self.linked += len(data.strip())


def minimum_cut(verdicts: list[float], ties: dict[tuple[int, int], float]) -> list[bool]:
    """Whether each node lies on the content side of the cheapest cut.

    A node is tied to the content side by a positive verdict and to the other
    by a negative one, with that capacity; ``ties`` has the capacities
    between nodes. Where two cuts cost the same, more is content.
    """
    supply = list(verdicts)
    spare: list[dict[int, float]] = [{} for _ in verdicts]
    for (a, b), capacity in ties.items():
        spare[a][b] = spare[b][a] = spare[a].get(b, 0.0) + capacity
    # Each node sends what it can to the nearest demand. Where none is left in reach, none comes into reach again.
    closed: set[int] = set()
    for source in range(len(supply)):
        while supply[source] > 1e-9 and source not in closed:
            came_from, queue, end = {source: source}, deque([source]), None
            while queue and end is None:
                node = queue.popleft()
                for other, capacity in spare[node].items():
                    if capacity > 1e-9 and other not in came_from and other not in closed:
                        came_from[other] = node
                        if supply[other] < -1e-9:
                            end = other
                            break
                        queue.append(other)
            if end is None:
                closed.update(came_from)
                break
            path = [end]
            while path[-1] != source:
                path.append(came_from[path[-1]])
            steps = list(zip(path[1:], path))
            flow = min(supply[source], -supply[end], *(spare[a][b] for a, b in steps))
            supply[source] -= flow
            supply[end] += flow
            for a, b in steps:
                spare[a][b] -= flow
                spare[b][a] += flow
    # Boilerplate is what can still pass flow on to a node with unmet demand.
    margin = [i for i, s in enumerate(supply) if s < -1e-9]
    outside = set(margin)
    while margin:
        node = margin.pop()
        for other in spare[node]:
            if spare[other][node] > 1e-9 and other not in outside:
                outside.add(other)
                margin.append(other)
    return [i not in outside for i in range(len(supply))]


def main_text(html: str) -> str:
    """The blocks of a page's main text, one a line; empty where a page has none."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    ties: dict[tuple[int, int], float] = {}
    latest: dict[int, int] = {}
    for at, (_, _, parent) in enumerate(parser.blocks):
        if at:
            ties[at - 1, at] = NEXT_TO
        if parent in latest:
            pair = latest[parent], at
            ties[pair] = ties.get(pair, 0.0) + SAME_PARENT
        latest[parent] = at
    verdicts = [verdict + MUCH_TEXT * min(1.0, parser.plain[parent] / MUCH) for _, verdict, parent in parser.blocks]
    content = minimum_cut(verdicts, ties)
    return "\n".join(text for (text, _, _), keep in zip(parser.blocks, content) if keep)


def add_main_text(df: DataFrame, html: str, text: str = "text") -> DataFrame:
    """``df`` with the main text of ``html`` in ``text``, which is replaced if it exists; null pages have none."""

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "") for p in pages], pa.string())

    return df.withColumn(text, F.arrow_udf(extract, "string")(html))
