"""Main text of web pages by a probabilistic model over the element tree.

Every block element and every run of text is a node that either belongs to the main
content or does not. A parent's state makes its children's more or less likely, and tag,
names, links and length of a node speak for one state or the other. Messages passed up
from the leaves and down from the root give the exact probability of every node, so a
paragraph profits from all that is around it. All numbers are learned from labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from turnstile.llm.page_layouts import LABEL, labelled_pages

# Elements that never hold text to read. An annotation repeats its formula in another notation.
DROPPED = frozenset("script style noscript template title svg canvas iframe object audio video "
                    "select option datalist button textarea annotation annotation-xml".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements inside a line; their text belongs to the block around them.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rp rt "
                   "s samp small span strike strong sub sup time tt u var "
                   # formulas
                   "math semantics maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom "
                   "mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder "
                   "munderover none".split())
# Elements that a slash ends; in all others but void ones it means nothing.
ENDED_BY_SLASH = frozenset("svg annotation annotation-xml".split())
# Opening one of these ends an open one of the group, unless a container in between is open.
SIBLINGS = [frozenset({"li"}), frozenset({"dt", "dd"}), frozenset({"tr"}), frozenset({"td", "th"})]
CONTAINERS = frozenset("ul ol dl table".split())
WORDS = re.compile(r"[a-z]+")
ROOT = "root"
PAGE = frozenset({ROOT, "html", "body"})
# Plain nodes next to each other mostly share their state, so each of them tells less than alone.
PLAIN_WEIGHT = 0.2
LIKELY, POSSIBLE = 0.5, 0.1
# Tags that name the part of a page that they hold.
NAMED = frozenset("article aside dialog footer form header main nav".split())


class Node:
    __slots__ = ("children", "clues", "label", "linked", "parent", "tag", "text")

    def __init__(self, tag: str, parent: int, clues: list[str], label: str | None):
        self.tag, self.parent, self.clues, self.label = tag, parent, clues, label
        self.text, self.linked, self.children = "", 0, 0


class PageTree(HTMLParser):
    """The nodes of a page, parents first; runs of text are nodes with the tag ``text``."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(ROOT, -1, [], None)]
        self.open = [(ROOT, 0)]
        self.skipped: str | None = None
        self.depth = self.links = self.linked = 0
        self.parts: list[str] = []
        self.feed(html)
        self.close()
        self.end_text()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections are unknown to HTML, which reads them as comments."""
        return self.parse_bogus_comment(i)

    def end_text(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            parent = self.open[-1][1]
            node = Node("text", parent, [], None)
            node.text, node.linked = text, self.linked
            self.nodes[parent].children += 1
            self.nodes.append(node)
        self.parts, self.linked = [], 0

    def close_to(self, at: int) -> None:
        self.end_text()
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.skipped:
            self.depth += tag == self.skipped
            return
        if tag in DROPPED:
            self.skipped, self.depth = tag, 1
            return
        if tag == "head":  # its end tag may be missing, and what it holds is dropped or has no text
            return
        if tag in VOID:
            self.parts.append(" ")
            if tag == "hr":
                self.end_text()
            return
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "mn" and self.parts and self.parts[-1][-1:].isdigit():
                self.parts.append(" ")  # numbers of a fraction or a matrix
            return
        self.end_text()
        if self.open[-1][0] == "p":
            self.open.pop()
        for group in SIBLINGS:
            if tag in group:
                for at in range(len(self.open) - 1, 0, -1):
                    if self.open[at][0] in group:
                        del self.open[at:]
                        break
                    if self.open[at][0] in CONTAINERS:
                        break
        named = dict(attrs)
        names = " ".join(named.get(k) or "" for k in ("class", "id", "role", "aria-label")).lower()
        hidden = "hidden" in named or "display:none" in (named.get("style") or "").replace(" ", "").lower()
        parent = self.open[-1][1]
        clues = [f"name={w}" for w in dict.fromkeys(WORDS.findall(names))] + ["hidden"] * hidden
        self.nodes.append(Node(tag, parent, clues, named.get(LABEL)))
        self.nodes[parent].children += 1
        self.open.append((tag, len(self.nodes) - 1))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag not in ENDED_BY_SLASH:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            self.depth -= tag == self.skipped
            if not self.depth:
                self.skipped = None
            return
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self.links = 0
                self.close_to(at)
                return

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def clues_of(node: Node) -> list[str]:
    """What speaks for the state of a node, apart from its parent."""
    if node.tag != "text":
        return [f"tag={node.tag}", *node.clues]
    share = node.linked / len(node.text)
    return [f"links={min(3, math.ceil(3 * share))}", f"length={min(5, len(node.text).bit_length() // 2)}"]


def bond(parent: Node, child: Node) -> int:
    """The sort of tie between two nodes. Children with names of their own part from their
    parent more often than plain ones, and the top of a page holds anything."""
    return 2 * (parent.tag in PAGE) + bool(child.clues or child.tag in NAMED)


class ContentModel:
    """Log-odds of clues, and for each bond how the state of a parent bears on its child."""

    def __init__(self, pages: Iterable[str]):
        """Learn from pages whose elements carry the attribute ``LABEL``: ``yes`` or ``no``.
        Nodes without it have the label of the element around them."""
        seen: tuple[Counter, Counter] = Counter(), Counter()
        moves: dict[tuple[int, int], Counter] = defaultdict(Counter)
        total = [0, 0]
        for page in pages:
            nodes, states = PageTree(page).nodes, []
            for node in nodes:
                state = int(node.label == "yes") if node.label else states[node.parent] if node.parent >= 0 else 0
                states.append(state)
                if node.parent >= 0:
                    moves[bond(nodes[node.parent], node), states[node.parent]][state] += 1
                    total[state] += 1
                    seen[state].update(clues_of(node))
        self.odds = {c: math.log((seen[1][c] + 0.5) / (total[1] + 1)) - math.log((seen[0][c] + 0.5) / (total[0] + 1))
                     for c in seen[0] | seen[1]}
        self.move = [[(moves[k, a][b] + 1) / (sum(moves[k, a].values()) + 2) for a in (0, 1) for b in (0, 1)] for k in range(4)]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """The probability of each node to be content, by messages to the root and back."""
        odds = self.odds
        ties = [self.move[bond(nodes[n.parent], n)] for n in nodes]
        own = [1e-6]  # the page as a whole is not content
        for node in nodes[1:]:
            clues = sum(odds.get(c, 0.0) for c in clues_of(node))
            weight = 1.0 if node.clues or node.tag in NAMED else PLAIN_WEIGHT
            own.append(math.exp(max(-30.0, min(30.0, weight * clues))))  # within what floats can hold
        up = [1.0] * len(nodes)  # odds that a node sends to its parent
        below = own[:]
        for i in range(len(nodes) - 1, 0, -1):
            x, (stay, enter, leave, keep) = below[i], ties[i]
            up[i] = (leave + keep * x) / (stay + enter * x)
            below[nodes[i].parent] = min(1e200, max(1e-200, below[nodes[i].parent] * up[i]))
        belief = below[:]
        for i in range(1, len(nodes)):
            stay, enter, leave, keep = ties[i]
            rest = belief[nodes[i].parent] / up[i]  # the parent's odds without this node
            belief[i] = min(1e200, max(1e-200, below[i] * (enter + keep * rest) / (stay + leave * rest)))
        return [x / (1 + x) for x in belief]

    def text(self, html: str) -> str:
        """The blocks of the main content in page order, with an empty line between them.

        Where no block is more likely content than not, those that may well be are taken, since
        content that nothing is wrapped around has little that speaks for it.
        """
        nodes = PageTree(html).nodes
        texts = [(n.text, p) for n, p in zip(nodes, self.marginals(nodes)) if n.tag == "text"]
        least = LIKELY if any(p > LIKELY for _, p in texts) else POSSIBLE
        return "\n\n".join(text for text, p in texts if p > least)


@lru_cache(maxsize=1)
def default_model() -> ContentModel:
    return ContentModel(labelled_pages())


def extract_text(pages: DataFrame, model: ContentModel | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    A null or empty page, or one without main content, has an empty text. ``model``
    is a small table of numbers and goes to the workers with the code.
    """
    model = model or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = model.text
        for batch in batches:
            texts = [read(h) if h else "" for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.selectExpr("cast(page_id as long) page_id", "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
