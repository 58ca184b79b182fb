"""A small, forgiving HTML element tree for extraction inside Spark tasks.

Built on the standard library's ``html.parser``.  Unclosed tags stay open until
an ancestor closes (the parser never fails on broken markup), entities are
decoded, comments are dropped and the text of ``script`` and ``style`` elements
is kept out of ``text()``.  Only the few lookups the page extractors need are
provided: by tag, by class, by attribute and by ancestor.
"""

from __future__ import annotations

from html.parser import HTMLParser
from bidscope.sources import ship_with_tasks

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(["script", "style"])


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def get(self, name: str, default=None):
        return self.attrs.get(name, default)

    def has_class(self, cls: str) -> bool:
        return cls in (self.attrs.get("class") or "").split()

    def iter(self):
        """Descendant elements in document order (self excluded)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            el = stack.pop()
            yield el
            stack.extend(reversed([c for c in el.children if isinstance(c, Element)]))

    def find_all(self, pred):
        return [el for el in self.iter() if pred(el)]

    def find(self, pred):
        for el in self.iter():
            if pred(el):
                return el
        return None

    def strings(self):
        """Text nodes in document order, skipping script and style content."""
        stack = [iter(self.children)]
        while stack:
            try:
                node = next(stack[-1])
            except StopIteration:
                stack.pop()
                continue
            if isinstance(node, Element):
                if node.tag not in RAW_TEXT_TAGS:
                    stack.append(iter(node.children))
            else:
                yield node

    def text(self, sep: str = " ") -> str:
        """Stripped, non-empty text nodes joined by ``sep``."""
        return sep.join(s.strip() for s in self.strings() if s.strip())

    def has_ancestor(self, pred, stop: "Element | None" = None) -> bool:
        p = self.parent
        while p is not None and p is not stop:
            if pred(p):
                return True
            p = p.parent
        return False


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(el)
        if tag not in VOID_TAGS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(el)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(text: str) -> Element:
    b = _Builder()
    try:
        b.feed(text or "")
        b.close()
    except Exception:
        pass
    return b.root


def by_tag(tag: str):
    return lambda el: el.tag == tag


def by_tag_class(tag: str | None, cls: str):
    return lambda el: (tag is None or el.tag == tag) and el.has_class(cls)


ship_with_tasks(__name__)
