"""A lenient single-pass HTML parser that keeps only elements and their text runs."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

# From the HTML standard: void elements, inline formatting elements, block-level elements, and the
# open elements that certain start tags implicitly close.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small span strike strong tt u".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_AUTO_CLOSED_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# These tags are optional in HTML, so they must not affect the parsed tree.
_IMPLIED_TAGS = frozenset(["html", "head", "body"])

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<unseen>script|style|title|textarea|noscript|iframe)(?=[\s/>])
        .*?(?:</(?P=unseen)(?=[\s/>])[^>]*>?|\Z)
      | (?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)

# Truncate long numeric character references, since Python rejects integer strings with thousands
# of digits. Eight digits are already outside the Unicode range.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with its raw ``attributes`` string and the index of its ``parent``."""

    tag: str
    attributes: str
    parent: int


class HtmlTree:
    """A parsed page: ``elements`` in document order (body first) and their text ``runs``.

    Each run is an ``(element index, text)`` pair, and a block boundary is a single-space run.
    Unclosed elements are closed with their parent, and unmatched end tags are ignored.
    """

    def __init__(self, source: str) -> None:
        self.elements = [Element("body", "", 0)]
        self.runs: list[tuple[int, str]] = []
        self._open = [0]
        self._open_blocks = [0]
        self._open_tags: Counter[str] = Counter()

        position = 1 if source.startswith("﻿") else 0
        for match in _MARKUP.finditer(source):
            if match.start() > position:
                self._add_text(source[position : match.start()])
            position = match.end()
            _, closing_slash, tag, attributes = match.groups()
            if tag and (tag := tag.lower()) not in _IMPLIED_TAGS:
                if closing_slash:
                    self._end(tag)
                else:
                    self._start(tag, attributes)
        self._add_text(source[position:])

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_LONG_REFERENCE.sub(r"&#\1", text))
        self.runs.append((self._open[-1], text))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            tags_to_close = _AUTO_CLOSED_TAGS.get(tag, ())
            while (
                open_tag := self.elements[self._open_blocks[-1]].tag
            ) == "p" or open_tag in tags_to_close:
                self._end(open_tag)
        self._break_at(tag)
        if tag in _VOID_TAGS or (tag in ("svg", "math") and attributes.endswith("/")):
            return
        self.elements.append(Element(tag, attributes, self._open[-1]))
        self._open.append(len(self.elements) - 1)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(self._open[-1])

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag``. A formatting end tag never closes a block element."""
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            if self._open[-1] == self._open_blocks[-1]:
                if tag in _FORMATTING_TAGS:
                    break
                self._open_blocks.pop()
            closed_tag = self.elements[self._open.pop()].tag
            self._open_tags[closed_tag] -= 1
        self._break_at(tag)

    def _break_at(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self.runs.append((self._open[-1], " "))
