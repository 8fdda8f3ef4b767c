"""Lenient HTML reading for article pages: a per-page helper.

Article pages are real-world HTML, not XML, and comments nest (replies sit in
``ul.children`` inside their parent), so neither XPath nor regular
expressions can select them. This module builds a small element tree with the
standard library's ``html.parser`` and offers the two lookups the jobs need:
the page's section from its breadcrumb and its list of reader comments.

Tree rules: an end tag closes the most recent open element of that name
(and everything opened inside it); an end tag with no open element of that
name is ignored; void elements such as ``br`` never hold children. Classes
match any one white-space separated token of the ``class`` attribute. Text is
all descendant text joined without separators, entities decoded.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID_ELEMENTS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
})


@dataclass
class Element:
    tag: str
    attrs: dict[str, str]
    children: list = field(default_factory=list)

    def has_class(self, token: str) -> bool:
        return token in self.attrs.get("class", "").split()

    def iter(self):
        """Descendant elements in document order (not including self)."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                yield node
                stack.extend(reversed(node.children))

    def find_all(self, tag: str, cls: str | None = None):
        for el in self.iter():
            if el.tag == tag and (cls is None or el.has_class(cls)):
                yield el

    def find(self, tag: str, cls: str | None = None) -> Element | None:
        return next(self.find_all(tag, cls), None)

    def text(self) -> str:
        parts: list[str] = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.stack = [self.root]

    def _element(self, tag, attrs) -> Element:
        values = {}
        for name, value in attrs:
            values[name] = "" if value is None else value
        el = Element(tag, values)
        self.stack[-1].children.append(el)
        return el

    def handle_starttag(self, tag, attrs):
        el = self._element(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self._element(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def parse_whole_number(text: str | None) -> int:
    """A reaction count as Python's int() reads it, else 0.

    Accepts an optional sign, any Unicode decimal digits (Arabic-Indic too)
    and single underscores between digits. Values outside the 64-bit range
    count as unreadable.
    """
    if text is None:
        return 0
    try:
        value = int(text.strip())
    except ValueError:
        return 0
    if -(2 ** 63) <= value < 2 ** 63:
        return value
    return 0


def page_topic(root: Element, list_class: str = "breadcrumb") -> str:
    """Stripped text of the second ``li`` of the first breadcrumb list.

    'unknown' when there is no such list or it has fewer than two items; an
    empty item stays ''.
    """
    crumbs = root.find("ol", list_class)
    if crumbs is None:
        return "unknown"
    items = crumbs.find_all("li")
    next(items, None)
    second = next(items, None)
    if second is None:
        return "unknown"
    return second.text().strip()


def page_comments(root: Element, list_class: str = "comment-list",
                  item_class: str = "comment", text_class: str = "comment-text",
                  score_class: str = "comment-recat-number") -> list[dict]:
    """Every comment item of the first comment list, replies included.

    Items are numbered in document order from 1; an item without a text
    element is skipped but keeps its number. Lookups inside an item descend
    into its replies and take the first match.
    """
    listing = root.find("ul", list_class)
    if listing is None:
        return []
    out = []
    for position, item in enumerate(listing.find_all("li", item_class), start=1):
        body = item.find("div", text_class)
        if body is None:
            continue
        score_el = item.find("span", score_class)
        out.append({
            "position": position,
            "id": item.attrs.get("id", "").replace("comment-", ""),
            "user_comment": body.text().strip(),
            "score": parse_whole_number(score_el.text()) if score_el is not None else 0,
        })
    return out
