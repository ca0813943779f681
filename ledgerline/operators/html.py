"""Per-page helper: a tolerant element tree, a small selector subset and visible text.

Stored pages are not well-formed XML (unclosed ``p``/``b``/``body``, ``</p>``
inside scripts, entities), so Spark's ``xpath`` functions cannot read them.
This module is the per-row part of the extraction jobs; it runs inside Arrow
batches on the executors (see ``operators.extract``).

Tree rules: tags are lower-cased; void elements have no content; an end tag
closes the nearest open element of that name and everything opened inside
it; an end tag with no open element of its name is ignored; elements left
open close at their parent's end.  Script and style content is raw text.

Selectors: compound steps ``tag``, ``tag.class``, ``tag#id`` (``*`` or an
omitted tag matches any tag; a class with spaces is written in braces,
``div.{a b}``), joined by ``>`` (child) or whitespace (descendant).  A class
test compares the whole ``class`` attribute.

Visible text: character data of the element, skipping script, style,
comments and elements whose style holds ``display:none``; entities decoded;
runs of spaces, tabs and line feeds become one space; block elements and
``br`` break lines; lines are trimmed of Unicode whitespace, empty lines
dropped, and the rest joined with line feeds.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that never have content.
VOID_ELEMENTS = frozenset(
    ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"]
)

# Elements whose text starts on a new line.
BLOCK_ELEMENTS = frozenset(
    ["p", "div", "li", "ul", "ol", "dl", "dt", "dd", "tr", "table", "h1", "h2", "h3", "h4", "h5", "h6",
     "article", "section", "header", "footer", "br"]
)

# Elements whose content is never visible text.
SKIPPED_ELEMENTS = frozenset(["script", "style"])

_SPACE_RUN = re.compile(r"[ \t\n]+")
_HIDDEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str | None, attrs: dict[str, str | None], parent: Element | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []
        self.parent = parent

    def get(self, name: str) -> str | None:
        return self.attrs.get(name)

    def iter(self):
        """Descendant elements in document order (the element itself excluded)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element(None, {}, None)
        self.stack = [self.root]

    def _element(self, tag: str, attrs) -> Element:
        kept: dict[str, str | None] = {}
        for name, value in attrs:
            kept.setdefault(name, value)  # the first of repeated attributes wins
        node = Element(tag, kept, self.stack[-1])
        self.stack[-1].children.append(node)
        return node

    def handle_starttag(self, tag, attrs):
        node = self._element(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self._element(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def parse_marked_section(self, i, report=1):
        """Skip a section of any keyword up to the next ``>``, as browsers do."""
        return self.parse_bogus_comment(i, report)

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(html: str) -> Element:
    """The document's element tree under a nameless root."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def discard(root: Element) -> None:
    """Cut the links from elements to their parents: memory of a tree without cycles is free at once."""
    for node in root.iter():
        node.parent = None


# ---------------------------------------------------------------------------
# Selectors
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class Step:
    combinator: str  # "" for the first step, ">" child, " " descendant
    tag: str | None
    cls: str | None
    id: str | None


_COMPOUND = re.compile(r"^(?P<tag>[A-Za-z0-9_*-]*)(?:\.\{(?P<bcls>[^}]*)\}|\.(?P<cls>[A-Za-z0-9_-]+)|#(?P<id>[A-Za-z0-9_-]+))?$")


def parse_selector(selector: str) -> tuple[Step, ...]:
    """Split a selector into compound steps with their combinators."""
    tokens: list[str] = []
    i, n = 0, len(selector)
    while i < n:
        ch = selector[i]
        if ch.isspace():
            i += 1
            continue
        if ch == ">":
            tokens.append(">")
            i += 1
            continue
        j = i
        while j < n and not selector[j].isspace() and selector[j] != ">":
            if selector[j] == "{":
                j = selector.index("}", j)
            j += 1
        tokens.append(selector[i:j])
        i = j
    steps: list[Step] = []
    pending = ""
    for tok in tokens:
        if tok == ">":
            pending = ">"
            continue
        m = _COMPOUND.match(tok)
        if not m:
            raise ValueError(f"unsupported selector step {tok!r} in {selector!r}")
        tag = m.group("tag") or None
        if tag == "*":
            tag = None
        comb = "" if not steps else (pending or " ")
        steps.append(Step(comb, tag.lower() if tag else None, m.group("bcls") or m.group("cls"), m.group("id")))
        pending = ""
    if not steps:
        raise ValueError(f"empty selector {selector!r}")
    return tuple(steps)


def _compound_matches(node: Element, step: Step) -> bool:
    if node.tag is None:
        return False
    if step.tag is not None and node.tag != step.tag:
        return False
    if step.cls is not None and node.attrs.get("class") != step.cls:
        return False
    if step.id is not None and node.attrs.get("id") != step.id:
        return False
    return True


def _matches(node: Element, steps: tuple[Step, ...], i: int) -> bool:
    if not _compound_matches(node, steps[i]):
        return False
    if i == 0:
        return True
    parent = node.parent
    if steps[i].combinator == ">":
        return parent is not None and _matches(parent, steps, i - 1)
    while parent is not None:
        if _matches(parent, steps, i - 1):
            return True
        parent = parent.parent
    return False


def select_all(scope: Element, selector: str | tuple[Step, ...]) -> list[Element]:
    """Descendants of ``scope`` matching ``selector``, in document order."""
    steps = parse_selector(selector) if isinstance(selector, str) else selector
    last = len(steps) - 1
    return [node for node in scope.iter() if _matches(node, steps, last)]


def select_first(scope: Element, selector: str | tuple[Step, ...]) -> Element | None:
    steps = parse_selector(selector) if isinstance(selector, str) else selector
    last = len(steps) - 1
    for node in scope.iter():
        if _matches(node, steps, last):
            return node
    return None


def ancestor(node: Element, tag: str) -> Element | None:
    """Nearest enclosing element named ``tag``."""
    p = node.parent
    while p is not None and p.tag != tag:
        p = p.parent
    return p


# ---------------------------------------------------------------------------
# Visible text
# ---------------------------------------------------------------------------

_BREAK = object()


def _hidden(node: Element) -> bool:
    style = node.attrs.get("style")
    return bool(style) and _HIDDEN.search(style) is not None


def visible_text(node: Element) -> str:
    """The element's visible text by the static rules in the module docstring."""
    parts: list = []
    stack: list = list(reversed(node.children))
    while stack:
        item = stack.pop()
        if item is _BREAK:
            parts.append(_BREAK)
        elif isinstance(item, str):
            parts.append(item)
        elif item.tag in SKIPPED_ELEMENTS or _hidden(item):
            continue
        elif item.tag == "br":
            parts.append(_BREAK)
        else:
            block = item.tag in BLOCK_ELEMENTS
            if block:
                parts.append(_BREAK)
                stack.append(_BREAK)
            stack.extend(reversed(item.children))
    lines: list[str] = []
    current: list[str] = []
    for p in parts + [_BREAK]:
        if p is _BREAK:
            line = _SPACE_RUN.sub(" ", "".join(current)).strip()
            if line:
                lines.append(line)
            current = []
        else:
            current.append(p)
    return "\n".join(lines)
