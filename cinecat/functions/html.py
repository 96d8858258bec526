"""A small HTML tree and CSS selector matcher for page extraction.

Runs inside Arrow batches on the executors (see cinecat.operators.extract); it depends on
the standard library only. It supports exactly what the site rules use:

- selectors made of tag names, .class, #id, :first-child and :last-child, joined by the
  descendant (space) or child (>) combinator;
- the direct text nodes of matched elements, with character references decoded;
- an element's outer HTML, re-serialized so that <br />, <BR> and <br> all read <br>;
- href attributes of matched elements.

Tree building follows the HTML rules that matter for broken markup: void elements never
hold children, a new <p>, <li>, <dt>/<dd>, <tr>, <td>/<th> or <option> closes the open one
it cannot nest in, an end tag closes every element opened after its match, stray end tags
are ignored, and script/style content is raw text (a "</p>" in a script stays text).
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr basefont bgsound frame".split()
)
RAW_TEXT = frozenset(("script", "style"))
# Start tags that close an open <p>.
CLOSES_P = frozenset(
    (
        "address article aside blockquote center details dialog dir div dl fieldset figcaption figure "
        "footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul li dd dt"
    ).split()
)
P_SCOPE = frozenset("applet caption html table td th marquee object template button".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class Element:
    __slots__ = ("tag", "attrs", "children", "kids", "parent", "_classes")

    def __init__(self, tag: str, attrs: list[tuple[str, str | None]], parent: Element | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.kids: list[Element] = []
        self.parent = parent
        self._classes = None

    def get(self, name: str) -> str | None:
        for k, v in self.attrs:
            if k == name:
                return v or ""  # an attribute without a value holds an empty one
        return None

    def classes(self) -> frozenset[str]:
        if self._classes is None:
            value = self.get("class")
            self._classes = frozenset(value.split()) if value else frozenset()
        return self._classes

    def element_children(self) -> list[Element]:
        return self.kids


class Text(str):
    """A text node."""


class Comment(str):
    """A comment node; it separates text nodes and is kept in outer HTML."""


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", [], None)
        self.stack: list[Element] = [self.root]

    @property
    def current(self) -> Element:
        return self.stack[-1]

    def _close_to(self, index: int) -> None:
        del self.stack[index:]

    def _find_open(self, names: frozenset | set, boundary: frozenset | set) -> int | None:
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in names:
                return i
            if tag in boundary:
                return None
        return None

    def _implied_closes(self, tag: str) -> None:
        if tag in CLOSES_P:
            i = self._find_open({"p"}, P_SCOPE)
            if i is not None:
                self._close_to(i)
        if tag == "li":
            i = self._find_open({"li"}, {"ul", "ol", "table", "td", "th"})
            if i is not None:
                self._close_to(i)
        elif tag in ("dt", "dd"):
            i = self._find_open({"dt", "dd"}, {"dl", "table", "td", "th"})
            if i is not None:
                self._close_to(i)
        elif tag == "tr":
            i = self._find_open({"tr"}, {"table"})
            if i is not None:
                self._close_to(i)
        elif tag in ("td", "th"):
            i = self._find_open({"td", "th"}, {"tr", "table"})
            if i is not None:
                self._close_to(i)
        elif tag == "option":
            i = self._find_open({"option"}, {"select", "datalist"})
            if i is not None:
                self._close_to(i)
        elif tag in HEADINGS and self.current.tag in HEADINGS:
            self.stack.pop()
        elif tag == "a":
            i = self._find_open({"a"}, {"table", "td", "th", "button"})
            if i is not None:
                self._close_to(i)

    def handle_starttag(self, tag, attrs):
        self._implied_closes(tag)
        el = Element(tag, attrs, self.current)
        self.current.children.append(el)
        self.current.kids.append(el)
        if tag not in VOID:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        # A trailing slash means nothing in HTML: void elements are empty anyway and other
        # elements stay open, as browsers and libxml2 treat them.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in VOID:
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._close_to(i)
                return

    def handle_data(self, data):
        children = self.current.children
        if children and type(children[-1]) is Text:
            children[-1] = Text(children[-1] + data)
        else:
            children.append(Text(data))

    def handle_comment(self, data):
        self.current.children.append(Comment(data))


def parse(html: str) -> Element:
    """Build the element tree of a page; never raises on malformed markup."""
    b = _Builder()
    b.feed(html)
    b.close()
    return b.root


# ---- selectors -------------------------------------------------------------------------

_TOKEN = re.compile(r"\s*(>)\s*|\s+|([^\s>]+)")
_SIMPLE = re.compile(r"([.#]?)([\w\-*]+)|(:first-child|:last-child)")


class Compound:
    __slots__ = ("tag", "classes", "ident", "first", "last")

    def __init__(self, text: str):
        self.tag = None
        self.classes: list[str] = []
        self.ident = None
        self.first = self.last = False
        pos = 0
        while pos < len(text):
            m = _SIMPLE.match(text, pos)
            if not m:
                raise ValueError(f"unsupported selector part: {text[pos:]!r}")
            if m.group(3) == ":first-child":
                self.first = True
            elif m.group(3) == ":last-child":
                self.last = True
            elif m.group(1) == ".":
                self.classes.append(m.group(2))
            elif m.group(1) == "#":
                self.ident = m.group(2)
            elif m.group(2) != "*":
                self.tag = m.group(2).lower()
            pos = m.end()

    def matches(self, el: Element) -> bool:
        if self.tag is not None and el.tag != self.tag:
            return False
        if self.ident is not None and el.get("id") != self.ident:
            return False
        if self.classes:
            have = el.classes()
            if any(c not in have for c in self.classes):
                return False
        if self.first or self.last:
            siblings = el.parent.kids if el.parent is not None else [el]
            if self.first and siblings[0] is not el:
                return False
            if self.last and siblings[-1] is not el:
                return False
        return True


class Selector:
    """A parsed selector: compounds joined by descendant or child combinators."""

    def __init__(self, text: str):
        self.text = text
        parts: list[tuple[str, Compound]] = []
        combinator = " "
        for m in _TOKEN.finditer(text.strip()):
            if m.group(1):
                combinator = ">"
            elif m.group(2):
                parts.append((combinator, Compound(m.group(2))))
                combinator = " "
        if not parts:
            raise ValueError(f"empty selector: {text!r}")
        self.parts = parts

    def matches(self, el: Element) -> bool:
        return self._match_from(el, len(self.parts) - 1)

    def _match_from(self, el: Element, i: int) -> bool:
        comb, comp = self.parts[i]
        if not comp.matches(el):
            return False
        if i == 0:
            return True
        parent = el.parent
        if comb == ">":
            return parent is not None and parent.tag != "#document" and self._match_from(parent, i - 1)
        while parent is not None and parent.tag != "#document":
            if self._match_from(parent, i - 1):
                return True
            parent = parent.parent
        return False


def iter_elements(root: Element):
    """All elements in document order."""
    stack = root.kids[::-1]
    while stack:
        el = stack.pop()
        yield el
        if el.kids:
            stack.extend(el.kids[::-1])


def select(root: Element, selector: Selector) -> list[Element]:
    return [el for el in iter_elements(root) if selector.matches(el)]


def select_many(root: Element, selectors: list[Selector]) -> list[list[Element]]:
    """The matches of several selectors, each in document order, in one pass over the tree."""
    found: list[list[Element]] = [[] for _ in selectors]
    for el in iter_elements(root):
        for i, sel in enumerate(selectors):
            if sel.matches(el):
                found[i].append(el)
    return found


def direct_texts(elements: list[Element]) -> list[str]:
    """The direct child text nodes of each element, in document order."""
    return [str(c) for el in elements for c in el.children if type(c) is Text]


# ---- serialization ---------------------------------------------------------------------


def _escape_text(s: str) -> str:
    return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def _escape_attr(s: str) -> str:
    return s.replace("&", "&amp;").replace('"', "&quot;")


def outer_html(el: Element) -> str:
    """The element as HTML; a stack of its own serves markup nested to any depth."""
    out: list[str] = []
    todo: list = [el]
    while todo:
        item = todo.pop()
        if isinstance(item, Element):
            attrs = "".join(f" {k}" if v is None else f' {k}="{_escape_attr(v)}"' for k, v in item.attrs)
            out.append(f"<{item.tag}{attrs}>")
            if item.tag in VOID:
                continue
            raw = item.tag in RAW_TEXT
            todo.append(_Written(f"</{item.tag}>"))
            todo += [_Written(c) if raw and type(c) is Text else c for c in reversed(item.children)]
        elif type(item) is _Written:
            out.append(item)
        elif type(item) is Comment:
            out.append(f"<!--{item}-->")
        else:
            out.append(_escape_text(item))
    return "".join(out)


class _Written(str):
    """Text that goes out as it is."""

    __slots__ = ()
