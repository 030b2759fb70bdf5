"""Main text of web pages by a minimum cut between content and boilerplate.

A page is read as blocks of text. A linear classifier weighs what is known of
each block (elements and class names around it, share of link text, length),
and its score becomes the capacity of an edge to the content or to the
boilerplate terminal. Blocks that follow each other, and blocks in the same part
of the document tree, are tied by smoothness edges. The minimum cut separates
the two kinds at the least total cost, so a short line inside an article stays
with it and an advert between its paragraphs does not.
"""

from __future__ import annotations

import re
from collections import deque
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from givelens.sources.tables import read_table

#: Elements without text for readers.
UNREAD = set("head script style noscript template svg math iframe object canvas audio video select option datalist".split())
#: Elements that have no end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a block of text.
BLOCKS = set(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot "
    "thead tr ul".split()
)
#: An opening tag on the left ends an open element on the right.
CLOSES = {
    **{tag: {"p"} for tag in BLOCKS if tag not in ("body", "html")},
    "li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "tr": {"p", "tr"},
}
#: Elements that a search for an element to end does not leave.
FENCES = set("article aside body div footer form header main nav ol section table ul dl blockquote td th".split())

#: Weights of the classifier: positive for content.
ELEMENT_WEIGHTS = {
    "article": 4.0, "main": 3.0, "p": 1.0, "blockquote": 1.0, "pre": 1.0, "h1": 1.0, "h2": 0.5, "h3": 0.5,
    "nav": -12.0, "footer": -12.0, "aside": -12.0, "form": -12.0, "menu": -12.0, "button": -12.0, "dialog": -12.0,
    "header": -3.5,
}
NAME_WEIGHTS = {
    **dict.fromkeys("article post entry story content text".split(), 1.5),
    **dict.fromkeys(
        "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu "
        "sidebar footer header masthead breadcrumb breadcrumbs cookie cookies consent gdpr notice notices alert popup "
        "modal overlay comment comments reply replies disqus share sharing social related recommended newsletter "
        "subscribe signup login search pagination pager widget toolbar copyright".split(), -12.0,
    ),
}
ROLE_WEIGHTS = {
    "main": 3.0, "article": 4.0,
    **dict.fromkeys("navigation banner contentinfo complementary search form dialog alert".split(), -12.0),
}
LINK_WEIGHT = -4.0
WORD_WEIGHT, MOST_WORDS = 0.05, 40
BIAS = -0.5
#: Smoothness of neighbours in reading order, and of the nearest blocks below the same element.
NEXT_WEIGHT, SAME_PARENT_WEIGHT = 0.5, 1.0

UNIT = 1000  # capacities are whole thousandths


class Blocks(HTMLParser):
    """The blocks of a page: text, classifier score and place in the document tree."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, float, int, bool]] = []  # element, weight with those around it, number, unread
        self.count = self.unread = self.links = 0
        self.parts: list[str] = []
        self.link_chars = 0
        self.found: list[tuple[str, float, int]] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            weight = self.open[-1][1] if self.open else 0.0
            parent = next((number for tag, _, number, _ in reversed(self.open) if tag in FENCES), 0)
            share = min(1.0, self.link_chars / len(text))
            score = BIAS + weight + LINK_WEIGHT * share + WORD_WEIGHT * min(text.count(" ") + 1, MOST_WORDS)
            self.found.append((text, score, parent))
        self.parts, self.link_chars = [], 0

    def close(self) -> None:
        super().close()
        self.end_block()

    def leave(self, depth: int) -> None:
        for tag, _, _, unread in self.open[depth:]:
            self.unread -= unread
            self.links -= tag == "a"
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
        ended = CLOSES.get(tag, ())
        for depth in range(len(self.open) - 1, -1, -1) if ended else ():
            if self.open[depth][0] in ended:
                self.leave(depth)
                break
            if self.open[depth][0] in FENCES:
                break
        if tag in VOID:
            if tag == "br":
                self.parts.append(" ")
            return
        if tag in ("td", "th"):
            self.parts.append(" ")
        given = dict(attrs)
        names = set(re.findall(r"[a-z]+", f"{given.get('class') or ''} {given.get('id') or ''}".lower()))
        own = ELEMENT_WEIGHTS.get(tag, 0.0) + ROLE_WEIGHTS.get(given.get("role") or "", 0.0)
        if tag not in ("html", "body"):
            own += min((NAME_WEIGHTS[n] for n in names if n in NAME_WEIGHTS), default=0.0)
        unread = tag in UNREAD or "hidden" in given
        self.count += 1
        self.open.append((tag, own + (self.open[-1][1] if self.open else 0.0), self.count, unread))
        self.unread += unread
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self.leave(depth)
                break
            if self.open[depth][0] in FENCES and tag not in BLOCKS:
                break

    def handle_data(self, data: str) -> None:
        if not self.unread:
            self.parts.append(data)
            if self.links:
                self.link_chars += len(data)


class FlowNetwork:
    """Maximum flow by shortest free paths, searched in layers."""

    def __init__(self, nodes: int):
        self.edges: list[list[int]] = [[] for _ in range(nodes)]
        self.to: list[int] = []
        self.free: list[int] = []

    def connect(self, a: int, b: int, capacity: int, back: int = 0) -> None:
        self.edges[a].append(len(self.to))
        self.edges[b].append(len(self.to) + 1)
        self.to += [b, a]
        self.free += [capacity, back]

    def layers(self, source: int) -> list[int]:
        layer = [-1] * len(self.edges)
        layer[source], queue = 0, deque([source])
        while queue:
            a = queue.popleft()
            for e in self.edges[a]:
                if self.free[e] and layer[self.to[e]] < 0:
                    layer[self.to[e]] = layer[a] + 1
                    queue.append(self.to[e])
        return layer

    def source_side(self, source: int, sink: int) -> list[bool]:
        """Fill the network; true for nodes on the source's side of the minimum cut."""
        while (layer := self.layers(source))[sink] >= 0:
            tried, path, at = [0] * len(self.edges), [], source
            while True:
                if at == sink:
                    flow = min(self.free[e] for e in path)
                    for e in path:
                        self.free[e] -= flow
                        self.free[e ^ 1] += flow
                    path = path[: next(i for i, e in enumerate(path) if not self.free[e])]
                    at = self.to[path[-1]] if path else source
                    continue
                while tried[at] < len(self.edges[at]):
                    e = self.edges[at][tried[at]]
                    if self.free[e] and layer[self.to[e]] == layer[at] + 1:
                        break
                    tried[at] += 1
                else:
                    if not path:
                        break
                    at = self.to[path.pop() ^ 1]
                    tried[at] += 1
                    continue
                path.append(e)
                at = self.to[e]
        return [x >= 0 for x in layer]


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order with an empty line between them."""
    parser = Blocks()
    parser.feed(html)
    parser.close()
    blocks = parser.found
    source, sink = len(blocks), len(blocks) + 1
    network, nearest = FlowNetwork(len(blocks) + 2), {}
    for i, (_, score, parent) in enumerate(blocks):
        capacity = round(abs(score) * UNIT)
        network.connect(*((source, i) if score > 0 else (i, sink)), capacity)
        if i:
            network.connect(i - 1, i, round(NEXT_WEIGHT * UNIT), round(NEXT_WEIGHT * UNIT))
        if parent in nearest:
            network.connect(nearest[parent], i, round(SAME_PARENT_WEIGHT * UNIT), round(SAME_PARENT_WEIGHT * UNIT))
        nearest[parent] = i
    content = network.source_side(source, sink)
    return "\n\n".join(text for i, (text, _, _) in enumerate(blocks) if content[i])


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text`` and ``n_chars`` (code points) with the main text of each page.

    White space inside a block becomes one blank; nothing else is dropped or
    capped. A null or empty page, or one without an article, has an empty text.
    Rows are read one by one, so ties and repeated rows don't matter; columns
    of ``pages`` with these names are replaced.
    """

    @F.arrow_udf("string")
    def extract(values: pa.Array) -> pa.Array:
        return pa.array([main_text(v.as_py() or "") for v in values], pa.string())

    return pages.withColumn("text", extract(F.col(html))).withColumn("n_chars", F.length("text").cast("long"))


def page_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")
