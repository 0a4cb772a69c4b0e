"""Parse HTML into text blocks and their enclosing elements. Malformed markup is handled much as browsers handle it."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level elements, split into those that structure content and those that lay out the page.
CONTENT_TAGS = HEADINGS | frozenset(
    "p ul ol li dl dt dd blockquote pre figure figcaption table caption thead tbody tfoot tr td th hgroup address"
    " details summary".split()
)
_LAYOUT_TAGS = frozenset(
    "div section article main header footer nav aside form fieldset menu dialog center".split()
)

# Void elements (no end tag), raw text elements (content isn't markup), and elements not rendered as prose.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TAGS = frozenset(
    "script style title textarea iframe noscript noembed noframes".split()
)
_SKIPPED_TAGS = frozenset(
    "template svg canvas object audio video select button datalist".split()
)

# Elements with optional end tags, mapped to the start tags that implicitly close them.
_CELL_STARTS = frozenset("td th tr thead tbody tfoot".split())
_IMPLICITLY_CLOSED_BY = {
    "p": CONTENT_TAGS | _LAYOUT_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": _CELL_STARTS,
    "th": _CELL_STARTS,
    "tr": _CELL_STARTS - {"td", "th"},
}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``n_chars`` is its subtree's text length; ``tags_within`` holds its descendants' tags."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None
    tags_within: set[str]
    n_chars: int = 0


class Block(NamedTuple):
    element: Element
    text: str
    n_link_chars: int


def parse(page: str) -> tuple[list[Element], list[Block]]:
    """Return the block-level elements, starting with a synthetic root, and visible text blocks in document order."""
    parser, position = _BlockParser(), 0
    while markup := _MARKUP.search(page, position):
        parser.text(page[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in ("br", "hr"):
            parser.text(" ")
        elif is_end_tag:
            parser.end(tag)
        elif tag in _RAW_TAGS:
            end_tag = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                page, position
            )
            position = (
                end_tag.start()
                if end_tag
                else position if attributes.endswith("/") else len(page)
            )
        elif tag not in _VOID_TAGS:
            parser.start(tag, attributes)
    parser.text(page[position:])
    parser.end_block()
    for element in reversed(parser.elements[1:]):
        element.parent.n_chars += element.n_chars
        element.parent.tags_within |= element.tags_within | {element.tag}
    return parser.elements, parser.blocks


class _OpenElement(NamedTuple):
    """An entry on the stack of open elements. ``element`` is the nearest block-level ancestor-or-self."""

    tag: str
    element: Element
    is_unseen: bool
    is_link: bool


class _BlockParser:
    def __init__(self) -> None:
        self.elements = [Element("body", {}, None, set())]
        self.blocks: list[Block] = []
        self._stack = [_OpenElement("", self.elements[0], False, False)]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._n_link_chars = 0

    def text(self, raw: str) -> None:
        if raw and not self._stack[-1].is_unseen:
            self._parts.append(
                html.unescape(_OVERLONG_REFERENCE.sub("�", raw)) if "&" in raw else raw
            )
            self._n_link_chars += (
                len(self._parts[-1].strip()) if self._stack[-1].is_link else 0
            )

    def start(self, tag: str, raw_attributes: str) -> None:
        is_block = tag in CONTENT_TAGS or tag in _LAYOUT_TAGS
        if tag in ("html", "head", "body") or (
            tag in _SKIPPED_TAGS and raw_attributes.endswith("/")
        ):
            return
        while tag in _IMPLICITLY_CLOSED_BY.get(
            open_tag := self._stack[-1].element.tag, ()
        ):
            self.end(open_tag)
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        _, element, is_hidden, is_link = self._stack[-1]
        if is_block:
            self.end_block()
            self.elements.append(element := Element(tag, attributes, element, set()))
        is_hidden = is_hidden or tag in _SKIPPED_TAGS or _is_hidden(attributes)
        self._stack.append(
            _OpenElement(
                tag,
                element,
                is_hidden,
                is_link or (tag == "a" and "href" in attributes),
            )
        )
        self._n_open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in CONTENT_TAGS or tag in _LAYOUT_TAGS:
            self.end_block()
        elif (
            self._stack[-1].tag == self._stack[-1].element.tag
            and tag not in _SKIPPED_TAGS
            and tag != "a"
        ):
            # An inline element's end tag doesn't close a block that was opened inside it.
            return
        n_remaining = self._n_open[tag] - 1
        while self._n_open[tag] > n_remaining >= 0:
            if self._stack[-1].tag == self._stack[-1].element.tag:
                self.end_block()
            self._n_open[self._stack.pop().tag] -= 1

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._stack[-1].element
            element.n_chars += len(text)
            self.blocks.append(Block(element, text, min(self._n_link_chars, len(text))))
        self._parts, self._n_link_chars = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _INVISIBLE_STYLE.search(attributes.get("style", ""))
    )
