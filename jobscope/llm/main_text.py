"""Main text of web pages, by classifying the nodes of the page's element tree.

Gradient-boosted trees grade every element from its own text and links, its
subtree, its attributes, its depth and its siblings. The grades are decoded from
the root down: an element inherits what its ancestors were found to be unless
its own grade clearly says otherwise, and nothing inside a rejected element
comes back, so the choices never contradict each other.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.sources.tables import read_table

TRAINING_PAGES = 1500   # pages that the trees learn from, at most about
TREES = 30
DEPTH = 3
RATE = 0.3
BINS = 32
PURPOSE = [11, 12]      # features that count the words for main text and for other parts

# A quote in a tag opens a value only straight after an equals sign.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>?"
                   r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]*))*)>?|[^<]+|<", re.S)
ATTRIBUTE = re.compile(r"(?:class|id|role|itemprop|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
HIDDEN = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "select", "option", "button"}
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in ("script", "style", "textarea", "title")}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "dd", "details", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li",
          "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
INLINE = {"a", "abbr", "b", "cite", "code", "em", "font", "i", "mark", "q", "s", "small", "strong", "sub", "sup", "u"}
CLOSES_ITSELF = {"p", "li", "dd", "dt", "tr", "td", "th", "option"}
# Parts of element names and attributes that tell what an element is for.
CONTENT_WORDS = re.compile(r"article|content|main|post|entry|story|body|text")
OTHER_WORDS = re.compile(r"nav|menu|foot|header|banner|side|aside|widget|cookie|consent|notice|alert|popup|modal|advert"
                         r"|promo|sponsor|\bads?\b|form|search|login|subscri|newsletter|comment|reply|discuss|respond"
                         r"|share|social|related|recommend|breadcrumb|pagination|toolbar|copyright|legal")
# Elements whose name states what they hold; they label the training pages.
CONTENT_TAGS = {"article", "main"}
OTHER_TAGS = {"nav", "footer", "header", "aside", "form", "dialog", "menu"}


@dataclass(slots=True)
class Node:
    """An element with its pieces of text and its children, in page order."""

    tag: str
    about: str
    parent: Node | None
    depth: int
    parts: list = field(default_factory=list)  # strings and nodes
    chars: int = 0
    linked: int = 0
    stops: int = 0
    inside: int = 0
    number: int = 0


def parse(page: str) -> list[Node]:
    """The elements of a page in page order, the root first. Any text gives some tree.

    Text that stands directly in the body, with the inline elements in it, gets
    a paragraph of its own, so that it is graded like any other.
    """
    root = Node("html", "", None, 0)
    nodes, here = [root], root

    def paragraph() -> Node:
        node = Node("p", "body", root, 1, number=len(nodes))  # the body is what names its purpose
        root.parts.append(node)
        nodes.append(node)
        return node

    tokens = TOKEN.finditer(page)
    while m := next(tokens, None):
        slash, tag, attributes = m.groups()
        if tag is None:
            piece = m.group()
            if piece[0] != "<" or piece == "<":
                if here is root and not piece.isspace():
                    here = paragraph()
                here.parts.append(html.unescape(piece))
            continue
        tag = tag.lower()
        if slash:
            at = here
            while at is not root and at.tag != tag and not (tag not in BLOCKS and at.tag in BLOCKS):
                at = at.parent
            if at is not root and at.tag == tag:
                here = at.parent
            continue
        if tag == "br":
            here.parts.append(" ")
            continue
        if tag in VOID or tag in ("html", "body", "head"):
            continue
        if tag in BLOCKS:  # a new block ends an open paragraph, and an item the one before it
            at = here
            while at is not root and at.tag not in BLOCKS:
                at = at.parent
            if at.tag == "p" or at.tag == tag and tag in CLOSES_ITSELF:
                here = at.parent
        if here is root and tag in INLINE:
            here = paragraph()
        about = " ".join(x for a in ATTRIBUTE.findall(attributes) for x in a if x).lower() if attributes else ""
        node = Node(tag, about, here, here.depth + 1, number=len(nodes))
        here.parts.append(node)
        nodes.append(node)
        if tag in RAW:  # what it holds is no markup, up to its closing tag
            end = RAW[tag].search(page, m.end())
            tokens = TOKEN.finditer(page, end.start() if end else len(page))
        if not attributes.endswith("/"):
            here = node
    return nodes


def measured(nodes: list[Node]) -> np.ndarray:
    """Features of each element; subtree sums are added up from the last element to the first."""
    for node in reversed(nodes):
        if node.tag not in HIDDEN:
            for part in node.parts:
                if isinstance(part, str):
                    node.chars += len(part)
                    node.stops += part.count(".") + part.count(",") + part.count("。")
            if node.tag == "a":
                node.linked = node.chars
            if node.parent:
                up = node.parent
                up.chars += node.chars
                up.linked += node.linked
                up.stops += node.stops
                up.inside += node.inside + 1
    whole = max(nodes[0].chars, 1)
    rows = np.zeros((len(nodes), 13), np.float32)
    for row, node in zip(rows, nodes):
        up = node.parent or node
        siblings = len(up.parts)
        name = f"{node.tag} {node.about}"
        purpose = len(CONTENT_WORDS.findall(name)), len(OTHER_WORDS.findall(name))
        if not any(purpose):  # then that of the nearest element around it that names one
            purpose = rows[up.number, PURPOSE]
        row[:] = (node.chars, node.chars / whole, node.linked / max(node.chars, 1), node.stops / max(node.chars, 1),
                  node.chars / (node.inside + 1), node.depth, node.inside, siblings, node.chars / max(up.chars, 1),
                  (node.number - up.number) / max(up.inside, 1), node.tag in BLOCKS,
                  *purpose)
    return rows


def stated(nodes: list[Node]) -> np.ndarray:
    """What the page's own markup says: 1 main text, 0 other, -1 nothing."""
    labels = np.full(len(nodes), -1, np.int8)
    for node in nodes[1:]:
        above = labels[node.parent.number]
        if node.tag in OTHER_TAGS or node.tag in HIDDEN or (node.tag == "div" and OTHER_WORDS.search(node.about)):
            labels[node.number] = 0
        elif node.tag in CONTENT_TAGS and above != 0:
            labels[node.number] = 1
        else:
            labels[node.number] = above
    return labels


class BoostedTrees:
    """Gradient boosting for two classes, with complete trees over binned features."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH):
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T] if len(x) else []
        self.depth, self.trees = depth, []
        share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
        self.start = float(np.log(share / (1 - share)))
        total = np.full(len(x), self.start)
        binned = self.binned(x)
        for _ in range(trees if len(x) else 0):
            chance = 1 / (1 + np.exp(-total))
            tree, grown = self.grow(binned, y - chance, chance * (1 - chance))
            self.trees.append(tree)
            total += grown

    def binned(self, x: np.ndarray) -> np.ndarray:
        columns = [np.searchsorted(e, c, "left") for e, c in zip(self.edges, x.T)]
        return np.stack(columns, axis=1) if columns else np.zeros((len(x), 0), np.int64)

    def grow(self, x: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[tuple, np.ndarray]:
        leaf = np.zeros(len(x), np.int64)
        splits = []
        for level in range(self.depth):
            leaves = 1 << level
            best, rule = np.zeros(leaves), np.zeros((leaves, 2), np.int64)
            rule[:, 1] = BINS
            for f in range(x.shape[1]):
                cell = leaf * (BINS + 1) + x[:, f]
                g, h = (np.bincount(cell, w, leaves * (BINS + 1)).reshape(leaves, -1).cumsum(1) for w in (slope, curve))
                gain = g ** 2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                at = gain.argmax(1)
                top = gain[np.arange(leaves), at]
                better = top > best + 1e-9
                best[better], rule[better] = top[better], np.stack([np.full(leaves, f), at], 1)[better]
            splits.append(rule)
            leaf = 2 * leaf + (x[np.arange(len(x)), rule[leaf, 0]] > rule[leaf, 1])
        g, h = (np.bincount(leaf, w, 1 << self.depth) for w in (slope, curve))
        values = RATE * g / (h + 1)
        return (splits, values), values[leaf]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Log-odds that each row is of the second class."""
        binned, rows = self.binned(x), np.arange(len(x))
        total = np.full(len(x), self.start)
        for splits, values in self.trees:
            leaf = np.zeros(len(x), np.int64)
            for rule in splits:
                leaf = 2 * leaf + (binned[rows, rule[leaf, 0]] > rule[leaf, 1])
            total += values[leaf]
        return total


def chosen(nodes: list[Node], scores: np.ndarray) -> np.ndarray:
    """Which elements are main text, decided from the root down.

    Small elements inside the main text, such as emphasised words and short
    paragraphs, say little about themselves, so they follow their parent unless
    their own grade is clearly against it. A rejected element keeps its
    whole subtree out; one that is undecided leaves the choice to its children.
    A paragraph directly in the body that holds all text of the page is its main text.
    """
    state = np.zeros(len(nodes), np.int8)  # 1 main text, -1 rejected, 0 undecided
    for node in nodes[1:]:
        above, score = state[node.parent.number], scores[node.number]
        if above < 0 or node.tag in HIDDEN:
            state[node.number] = -1
        elif above > 0:
            state[node.number] = -1 if score < -2 and node.tag in BLOCKS else 1
        else:
            alone = node.tag == "p" and node.depth == 1 and node.linked < node.chars == nodes[0].chars
            state[node.number] = 1 if score > 0 or alone else -1 if score < -2 and node.tag in BLOCKS and node.inside < 1 else 0
    return state > 0


def blocks_of(nodes: list[Node], keep: np.ndarray) -> str:
    """The text of the kept elements: white space as one space, blocks apart by an empty line."""
    found, line = [], []

    def end() -> None:
        text = " ".join("".join(line).split())
        line.clear()
        if text:
            found.append(text)

    stack = [(nodes[0], iter(nodes[0].parts))]
    while stack:
        node, parts = stack[-1]
        part = next(parts, None)
        if part is None:
            stack.pop()
            if node.tag in BLOCKS:
                end()
        elif isinstance(part, str):
            if keep[node.number]:
                line.append(part)
        else:
            if part.tag in BLOCKS:
                end()
            stack.append((part, iter(part.parts)))
    end()
    return "\n\n".join(found)


def learn_pages(pages: DataFrame, rows: int = TRAINING_PAGES) -> BoostedTrees:
    """Fit the trees on about ``rows`` pages, chosen by a hash of their text.

    Labels come from pages that say what their parts are for, by elements such
    as ``article``, ``nav`` or ``footer``; the element's name itself is no
    feature but for the words in it, so that the trees also serve other pages.
    Every example of main text is also given as one of other text under a name
    that says so: long comments read like an article, and only names tell them apart.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch["html"]:
                nodes = parse(page.as_py())
                labels = stated(nodes)
                if (labels == 1).any():
                    known = labels >= 0
                    yield pa.RecordBatch.from_arrays([pa.array(list(measured(nodes)[known]), pa.list_(pa.float32())),
                                                      pa.array(labels[known].astype(np.int32))], ["features", "label"])

    usable = pages.where("html is not null").select("html")
    share = rows / max(usable.count(), 1)
    table = (usable.where(F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < share * (1 << 20))
             .mapInArrow(label, "features array<float>, label int").toPandas())
    x = np.stack(table["features"].to_numpy()) if len(table) else np.zeros((0, 13), np.float32)
    y = table["label"].to_numpy(np.float64)
    other = x[y == 1].copy()
    other[:, PURPOSE] = (0, 1)
    return BoostedTrees(np.vstack([x, other]), np.concatenate([y, np.zeros(len(other))]))


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page, from its whole html.

    Null html counts as empty; a page without main text gives an empty string.
    Character references are decoded. Repeated rows stay; other columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                trees = [parse(page or "") for page in batch["html"].to_pylist()]
                scores = shared.value.scores(np.vstack([measured(nodes) for nodes in trees]))
                ends = np.cumsum([len(nodes) for nodes in trees])
                texts = [blocks_of(nodes, chosen(nodes, scores[end - len(nodes):end])) for nodes, end in zip(trees, ends)]
                yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()),
                                                  pa.array([len(t) for t in texts], pa.int64())],
                                                 ["page_id", "url", "text", "n_chars"])

    rows = pages.select("page_id", "url", "html")
    return rows.mapInArrow(run, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from a sample of the pages table and extract the main text of all of it."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(pages, learn_pages(pages))
