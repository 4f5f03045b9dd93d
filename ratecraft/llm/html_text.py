"""Main text of web pages by minimum-cut labelling.

A page is read into blocks of text. A classifier gives each block a cost for being called
content and one for being called boilerplate; they become its capacities to the two
terminals of a flow network. Blocks that follow each other, and blocks under the same
parent element, are tied by smoothness edges. The minimum cut, found by maximum flow, is
the cheapest labelling in total, so a short paragraph between two long ones stays and a
lone chatty link in a menu goes.

The classifier is a logistic model over link share, length and punctuation. It learns from
the pages themselves: text inside ``article`` or ``main`` counts as content, text inside
menus, asides and footers as boilerplate. Elements that say what they are add fixed costs.
Layout wrappers and forms around a whole page can look like boilerplate, so the articles with
the fewest such elements around them are content, and only what they contain can speak
against a part of them.

Edge cases: NULL and empty pages, and pages without text, give the empty text; unclosed,
misnested and truncated markup is read as far as it goes; page length is unbounded.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_PAGES = 2000  # pages the classifier learns from
HIDDEN = {"script", "style", "noscript", "template", "svg", "iframe", "object", "canvas", "head", "title", "select", "button", "textarea"}
HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}  # all that a head can hold
BOILERPLATE = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
CONTENT = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Words in class names, ids and roles that announce something other than the article.
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|commentary|consent|cookies?|disqus|footer|header|masthead|menu|modal|nav\w*|newsletter"
    r"|notices?|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
# A comment, declaration or tag, up to the end of the page if it is never closed. A quote
# encloses a value only after an equals sign; elsewhere it is a character like any other.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|[^>])*+)(?:>|\Z)""", re.DOTALL
)
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN_ATTRIBUTE = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)""", re.IGNORECASE)
RAW = {"script", "style", "textarea", "title", "iframe", "noscript"}  # no tags inside
FOLLOWS, SIBLINGS = 0.6, 0.3  # smoothness: next block, and next block under the same parent
ANNOUNCED = 12.0  # cost of contradicting an element that says what it is


@dataclass
class Block:
    """One block of text with the evidence about it."""

    parts: list[str] = field(default_factory=list)
    linked: int = 0
    parent: int = 0
    boilerplate: bool = False
    content: bool = False
    around: int = 0  # boilerplate elements around the article
    text: str = ""


class BlockReader:
    """Splits a page into blocks at every element that is not inline."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        # Open elements: name, id, and counts of hidden, boilerplate, content and link ancestors,
        # and of boilerplate around the outermost content element, which starts anew inside.
        self.open: list[tuple[str, int, int, int, int, int, int]] = [("", 0, 0, 0, 0, 0, 0)]
        self.named: Counter[str] = Counter()  # open elements by name
        self.seen = 0
        self.fresh = True

    def read(self, html: str) -> list[Block]:
        at = 0
        while (found := MARKUP.search(html, at)) is not None:
            if found.start() > at:
                self.add_text(html[at:found.start()])
            at = found.end()
            closing, tag, attributes = found.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if closing:
                self.close(tag)
                continue
            self.start(tag, attributes)
            if tag in RAW and (end := re.compile(f"</{tag}(?=[\\s/>])", re.IGNORECASE).search(html, at)) is not None:
                at = end.start()
            elif tag in RAW:
                at = len(html)
        self.add_text(html[at:])
        return self.blocks

    def start(self, tag: str, attributes: str) -> None:
        if tag not in HEAD and self.open[-1][0] == "head":
            self.close("head")  # its end tag may be left out
        if tag == "br":
            self.add_text(" ")
        elif tag not in INLINE:
            self.fresh = True
        if tag in VOID:
            return
        if tag == self.open[-1][0] and tag in ("p", "li", "td", "tr", "option", "dd", "dt"):
            self.named[self.open.pop()[0]] -= 1
        self.seen += 1
        _, _, hidden, boilerplate, content, link, around = self.open[-1]
        if tag in HIDDEN:
            hidden += 1
        elif tag in BOILERPLATE:
            # A header inside the article holds its headline, not the site's.
            boilerplate += not (tag == "header" and content)
        elif tag in CONTENT:
            if not content:
                around, boilerplate = boilerplate, 0
            content += 1
        if attributes and tag not in ("html", "body", "main"):
            # Headings of an article give their sections ids like "related-work".
            names = " ".join(a or b or c for kind, a, b, c in NAMES.findall(attributes) if not content or kind.lower() != "id")
            boilerplate += bool(names) and BOILERPLATE_NAMES.search(names) is not None
            hidden += HIDDEN_ATTRIBUTE.search(attributes) is not None
        self.named[tag] += 1
        self.open.append((tag, self.seen, hidden, boilerplate, content, link + (tag == "a"), around))

    def close(self, tag: str) -> None:
        if tag not in INLINE:
            self.fresh = True
        for at in range(len(self.open) - 1, 0, -1) if self.named[tag] else ():
            name = self.open[at][0]
            if name == tag:
                self.named.subtract(name for name, *_ in self.open[at:])
                del self.open[at:]
                return
            if tag in INLINE and name not in INLINE:
                return

    def add_text(self, text: str) -> None:
        if self.open[-1][0] == "head" and text and not text.isspace():
            self.close("head")
        _, _, hidden, boilerplate, content, link, around = self.open[-1]
        if hidden:
            return
        if self.fresh and not text.isspace() and text:
            parent = next((self.open[at][1] for at in range(len(self.open) - 2, -1, -1) if self.open[at][0] not in INLINE), 0)
            self.blocks.append(Block(parent=parent, boilerplate=boilerplate > 0, content=content > 0, around=around))
            self.fresh = False
        if not self.fresh:
            self.blocks[-1].parts.append(text)
            self.blocks[-1].linked += len(text) if link else 0


def read_blocks(html: str) -> list[Block]:
    """The visible blocks of a page in order, white space reduced to single spaces."""
    blocks = BlockReader().read(html)
    for block in blocks:
        text = "".join(block.parts)
        block.text = " ".join((unescape(text) if "&" in text else text).split())
    blocks = [b for b in blocks if b.text]
    least = min((b.around for b in blocks if b.content and not b.boilerplate), default=0)
    for block in blocks:
        block.boilerplate |= block.around > least
    return blocks


def describe(block: Block) -> list[float]:
    """Classifier features of one block: constant, length, link share, sentence marks."""
    n = len(block.text)
    marks = sum(map(block.text.count, ".,!?;"))
    return [1.0, math.log1p(n) - 4, min(1.0, block.linked / n), min(1.0, 20 * marks / n)]


class FlowNetwork:
    """Minimum cut between two terminals over blocks tied to near blocks."""

    def __init__(self, n: int):
        self.heads: list[int] = []
        self.room: list[float] = []
        self.edges: list[list[int]] = [[] for _ in range(n + 2)]

    def tie(self, a: int, b: int, there: float, back: float = 0.0) -> None:
        for start, end, room in ((a, b, there), (b, a, back)):
            self.edges[start].append(len(self.heads))
            self.heads.append(end)
            self.room.append(room)

    def _levels(self, source: int) -> list[int]:
        level = [-1] * len(self.edges)
        level[source] = 0
        queue = [source]
        for node in queue:
            for e in self.edges[node]:
                if self.room[e] > 1e-9 and level[self.heads[e]] < 0:
                    level[self.heads[e]] = level[node] + 1
                    queue.append(self.heads[e])
        return level

    def source_side(self, source: int, sink: int) -> list[bool]:
        """Nodes that stay with the source once the flow is largest."""
        while (level := self._levels(source))[sink] >= 0:
            following = [iter(e) for e in self.edges]
            path: list[int] = []
            node = source
            while True:
                if node == sink:
                    least = min(self.room[e] for e in path)
                    for e in path:
                        self.room[e] -= least
                        self.room[e ^ 1] += least
                    full = next(i for i, e in enumerate(path) if self.room[e] <= 1e-9)
                    node = self.heads[path[full] ^ 1]
                    following[node] = iter(self.edges[node])
                    del path[full:]
                edge = next((e for e in following[node] if self.room[e] > 1e-9 and level[self.heads[e]] == level[node] + 1), None)
                if edge is not None:
                    path.append(edge)
                    node = self.heads[edge]
                elif path:
                    level[node] = -1
                    node = self.heads[path.pop() ^ 1]
                else:
                    break
        return [x >= 0 for x in level]


def content_blocks(blocks: list[Block], weights: np.ndarray) -> list[Block]:
    """The blocks on the content side of the minimum cut."""
    n = len(blocks)
    source, sink = n, n + 1
    network = FlowNetwork(n)
    last_under: dict[int, int] = {}
    for i, block in enumerate(blocks):
        odds = float(np.dot(describe(block), weights))
        odds = max(-4.0, min(4.0, odds)) + (-ANNOUNCED if block.boilerplate else ANNOUNCED if block.content else 0.0)
        if odds > 0:
            network.tie(source, i, odds)
        else:
            network.tie(i, sink, -odds)
        # No tie where an element says that one kind ends and the other begins.
        if i and blocks[i - 1].boilerplate == block.boilerplate:
            network.tie(i - 1, i, FOLLOWS, FOLLOWS)
        near = last_under.get(block.parent)
        if near is not None and near != i - 1:
            network.tie(near, i, SIBLINGS, SIBLINGS)
        last_under[block.parent] = i
    kept = network.source_side(source, sink)
    return [b for i, b in enumerate(blocks) if kept[i]]


def main_text(html: str, weights: np.ndarray) -> str:
    """Content blocks of a page, one per line."""
    return "\n".join(b.text for b in content_blocks(read_blocks(html), weights))


# Where no page names its parts: text counts as content unless most of it is links.
UNTRAINED = np.array([3.5, 1.0, -9.0, 1.0])


def train(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> np.ndarray:
    """Classifier weights from the blocks of about ``sample_pages`` pages.

    Pages are drawn by a hash of their id. Each page contributes the mean features of its
    content and of its boilerplate, so a few rows per page are gathered.
    """
    total = pages.count()
    buckets = 1 << 20
    drawn = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(buckets)) < int(buckets * min(1.0, sample_pages / max(1, total))))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for html in batch.column(0):
                blocks = read_blocks(html.as_py() or "")
                for label, own in ((1.0, [b for b in blocks if b.content and not b.boilerplate]), (0.0, [b for b in blocks if b.boilerplate])):
                    if own:
                        rows.append([label, *np.mean([describe(b) for b in own], axis=0).tolist()])
            yield pa.record_batch([pa.array(rows, pa.list_(pa.float64()))], ["row"])

    rows = np.array([r[0] for r in drawn.select(F.col("html").cast("string")).mapInArrow(extract, "row array<double>").collect()]).reshape(-1, 5)
    x, y = rows[:, 1:], rows[:, 0]
    if len(set(y.tolist())) < 2:
        return UNTRAINED
    x, y = x[np.lexsort(rows.T)], y[np.lexsort(rows.T)]
    weights = UNTRAINED.copy()
    hold = 2 * len(x)
    for _ in range(20):  # Newton steps, held near the untrained weights
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + hold * np.eye(4)
        weights += np.linalg.solve(bend, x.T @ (y - p) - hold * (weights - UNTRAINED))
    return weights


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` (main text, empty if none) for every row of ``pages``."""
    weights = train(pages)

    @F.arrow_udf("string")
    def text(html: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py() or "", weights) for h in html], pa.string())

    return pages.select("page_id", "url", text(F.col("html").cast("string")).alias("text"))
