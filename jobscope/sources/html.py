"""Reading fetched HTML pages inside Spark tasks.

Pages are parsed with the standard-library ``html.parser`` (tolerant of
unclosed tags and truncated input) into a light element tree, and queried
with a small CSS subset: tag names, ``.class``, ``#id`` and ``[attr]``
combined in one step, steps separated by spaces (descendant). That is all the
site layouts need; everything else about a site lives in its layout
description (:mod:`jobscope.sources.layouts`).
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
             "source", "track", "wbr"}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []  # Node or str
        self.parent = parent

    @property
    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def walk(self, skip=()):
        """Descendant elements and text pieces in document order, each with its
        parent; a stack instead of recursion, as broken pages nest without end."""
        stack = [(child, self) for child in reversed(self.children)]
        while stack:
            item, parent = stack.pop()
            if isinstance(item, Node):
                if item.tag in skip:
                    continue
                stack.extend((child, item) for child in reversed(item.children))
            yield item, parent

    def elements(self):
        """Descendant elements in document order."""
        return (item for item, _ in self.walk() if isinstance(item, Node))

    def texts(self):
        """Descendant text pieces in document order, with their parent element."""
        return ((item, parent) for item, parent in self.walk() if not isinstance(item, Node))

    def text(self, skip=("script", "style")) -> str:
        return "".join(item for item, _ in self.walk(skip) if not isinstance(item, Node))

    def next_element_sibling(self) -> "Node | None":
        if self.parent is None:
            return None
        seen = False
        for child in self.parent.children:
            if child is self:
                seen = True
            elif seen and isinstance(child, Node):
                return child
        return None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.current = self.root

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(node)
        if tag not in VOID_TAGS:
            self.current = node

    def handle_startendtag(self, tag, attrs):
        self.current.children.append(Node(tag, {k: (v or "") for k, v in attrs}, self.current))

    def handle_endtag(self, tag):
        node = self.current
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.current = node.parent

    def handle_data(self, data):
        self.current.children.append(data)


def parse_html(html: str | None) -> Node | None:
    """Element tree of a page; ``None`` for NULL or empty input."""
    if not html:
        return None
    builder = _TreeBuilder()
    try:
        builder.feed(html)
        builder.close()
    except Exception:  # malformed tail: keep what was parsed
        pass
    return builder.root


_STEP = re.compile(r"^(?P<tag>[a-zA-Z][\w-]*)?(?P<rest>(?:[.#][\w-]+|\[[\w-]+\])*)$")


def _compile_step(step: str):
    m = _STEP.match(step)
    if not m:
        raise ValueError(f"unsupported selector step: {step}")
    tag = (m.group("tag") or "").lower() or None
    classes = re.findall(r"\.([\w-]+)", m.group("rest"))
    ids = re.findall(r"#([\w-]+)", m.group("rest"))
    attrs = re.findall(r"\[([\w-]+)\]", m.group("rest"))

    def matches(node: Node) -> bool:
        if tag and node.tag != tag:
            return False
        if classes and not all(c in node.classes for c in classes):
            return False
        if ids and node.attrs.get("id") not in ids:
            return False
        return all(a in node.attrs for a in attrs)
    return matches


def select(node: Node | None, selector: str) -> list[Node]:
    """Elements under ``node`` matching a descendant chain of simple steps."""
    if node is None:
        return []
    steps = [_compile_step(s) for s in selector.split()]
    current = [node]
    for i, step in enumerate(steps):
        found, seen = [], set()
        for base in current:
            for el in base.elements():
                if step(el) and id(el) not in seen:
                    seen.add(id(el))
                    found.append(el)
        current = found
    if len(steps) > 1:  # keep document order across branches
        order = {id(el): i for i, el in enumerate(node.elements())}
        current.sort(key=lambda el: order.get(id(el), 0))
    return current


def select_one(node: Node | None, selector: str) -> Node | None:
    found = select(node, selector)
    return found[0] if found else None


def squash(text: str | None) -> str | None:
    """Whitespace runs to one space, ends trimmed."""
    if text is None:
        return None
    return " ".join(text.split())


def site_root(url: str) -> str:
    parts = urlsplit(url or "")
    return f"{parts.scheme}://{parts.netloc}/" if parts.scheme else ""


def absolute(href: str | None, page_url: str, base: str = "page") -> str | None:
    """Absolute url of a link, against the page url or the site root."""
    if href is None:
        return None
    if href.startswith("http"):
        return href
    return urljoin(site_root(page_url) if base == "root" else page_url, href)


def first_number(text: str | None) -> int | None:
    m = re.search(r"\d+", text or "")
    return int(m.group(0)) if m else None
