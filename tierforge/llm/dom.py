"""Parse HTML into a tree of block elements and their text. Malformed markup is repaired rather than rejected."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Text in elements nested deeper than this is attached to their ancestor, as in browsers.
MAX_DEPTH = 100

# Element categories, based on the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre section summary table td th tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps each start tag to the open tags it implicitly closes and the ancestor tags that limit that scope.
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

# Boilerplate indicators: tag names, ARIA roles, and keywords in a class or id.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disqus footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sharing sidebar signup social sponsor sponsored subscribe widget""".split()
)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PAGE_MODIFIER_PREFIX = re.compile(r"(has|with|no|tag|category)[-_]", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_NUMERIC_CHARREF = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")
_SERIAL_NUMBER = re.compile(r"[-_]\d+|\d{3,}")


@dataclass(frozen=True)
class Block:
    """Text between block boundaries, with its position in the page and the number of characters inside links."""

    position: int
    text: str
    link_chars: int


@dataclass(eq=False)
class Node:
    """A block element. ``names`` holds its classes and id.

    ``declared`` flags explicit boilerplate (by tag or ARIA role), and ``hinted`` flags likely boilerplate.
    """

    tag: str
    names: frozenset[str] = frozenset()
    declared: bool = False
    hinted: bool = False
    repeats: bool = False
    children: list[Node] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)

    def walk(self) -> Iterator[Node]:
        yield self
        for child in self.children:
            yield from child.walk()


@dataclass(frozen=True)
class Page:
    title: str
    root: Node


def parse_page(html: str) -> Page:
    builder = _TreeBuilder()
    # HTMLParser may fail on marked sections, which browsers treat as comments, and on very long numeric references.
    html = _LONG_NUMERIC_CHARREF.sub(r"&#\1", html.replace("<![", "<!-["))
    builder.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    builder.close()
    return Page(" ".join("".join(builder.title).split()), builder.root)


@dataclass(frozen=True)
class _OpenElement:
    """An element that has not been closed yet. ``node`` receives its text, or is None if the text is ignored."""

    tag: str
    node: Node | None
    depth: int


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root, self.title = Node("body"), []
        self._open = [_OpenElement("", self.root, 0)]
        self._open_tags = Counter()
        self._text, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self._end_implied(tag)
            if self._open[-1].node:
                self._end_block()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        attributes = {name: value or "" for name, value in attrs}
        node = self._open[-1].node
        depth = self._open[-1].depth
        if (
            tag in IGNORED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        ):
            node = None
        elif node and tag in BLOCK_TAGS and depth < MAX_DEPTH:
            node.children.append(_new_node(tag, attributes))
            node, depth = node.children[-1], depth + 1
        self._open.append(_OpenElement(tag, node, depth))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close an element and its open descendants. Inline end tags other than ``</a>`` do not close blocks."""
        crosses_blocks = tag in BLOCK_TAGS or tag in IGNORED_TAGS or tag == "a"
        while self._open_tags[tag] and (
            crosses_blocks or self._open[-1].tag not in BLOCK_TAGS
        ):
            if self._open[-1].tag in BLOCK_TAGS and self._open[-1].node:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if self._open[-1].node:
            self._text.append(data)
            self._link_chars += len(data.strip()) if self._open_tags["a"] else 0
        elif self._open[-1].tag == "title":
            self.title.append(data)

    def close(self) -> None:
        """Finish parsing, discarding a truncated trailing tag or comment instead of treating it as text."""
        if not re.match(r"<[a-zA-Z/!?]", self.rawdata):
            super().close()
        while not self._open[-1].node:
            self._open.pop()
        self._end_block()

    def _end_implied(self, tag: str) -> None:
        if (
            tag != "br"
            and self._open_tags["p"]
            and (self._open[-1].node or self._open[-1].tag == "p")
        ):
            self.handle_endtag("p")
        if tag in IMPLIED_END_TAGS:
            to_close, scope = IMPLIED_END_TAGS[tag]
            nearest = next(
                (
                    el.tag
                    for el in self._open[:-MAX_DEPTH:-1]
                    if el.tag in to_close or el.tag in scope
                ),
                "",
            )
            if nearest in to_close:
                self.handle_endtag(nearest)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self._open[-1].node.blocks.append(
                Block(self._position(), text, min(self._link_chars, len(text)))
            )
        self._text, self._link_chars = [], 0

    def _position(self) -> int:
        line, offset = self.getpos()
        return line << 32 | offset


def _new_node(tag: str, attributes: dict[str, str]) -> Node:
    # Ignore heading ids: they are anchors generated from the heading text and do not indicate a role.
    node_id = "" if tag in HEADINGS else attributes.get("id", "")
    names = [
        name
        for name in f"{attributes.get('class', '')} {node_id}".split()
        if not _PAGE_MODIFIER_PREFIX.match(name)
    ]
    words = {word.lower() for name in names for word in _NAME_WORD.findall(name)}
    return Node(
        tag,
        frozenset(_SERIAL_NUMBER.sub("", name) for name in names),
        declared=tag in BOILERPLATE_TAGS
        or attributes.get("role", "").lower() in BOILERPLATE_ROLES,
        hinted=tag == "form" or not BOILERPLATE_WORDS.isdisjoint(words),
    )
