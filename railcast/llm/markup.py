"""Fault-tolerant HTML parser that extracts a page's elements and text in linear time."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level tags that contain text, and those that contain other blocks. All other elements are inline.
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption legend li p pre summary th".split()
)
CONTAINER_TAGS = frozenset(
    "article aside blockquote center details dialog div dl fieldset figure footer form header hgroup main menu nav "
    "ol section table tbody td tfoot thead tr ul".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS

# Void elements and document structure tags.
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)

# End tag patterns for raw text elements, whose content is neither rendered nor parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}

# Open blocks that each start tag implicitly closes, innermost first. Any block also closes a paragraph or heading.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Matches a comment, tag or declaration, any of which may be truncated by the end of the input.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
    |(?P<closing>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
    |[!?/][^>]*+>?|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)


@dataclass(slots=True, eq=False)
class Element:
    """A node in the element tree.

    ``block`` and ``link`` are the nearest enclosing block and link, which may be the element itself. ``number`` is
    the index in document order, so a parent's is always smaller than its children's.
    """

    number: int
    tag: str
    attributes: dict[str, str]
    parent: Element | None = None
    block: Element | None = None
    link: Element | None = None
    has_end_tag: bool = False

    @property
    def in_link(self) -> bool:
        """Whether the element's text is inside a link. An unclosed link does not extend into other blocks."""
        return self.link is not None and (
            self.link.has_end_tag or self.link.block is self.block
        )

    @property
    def names(self) -> str:
        """The tag, class, id, role and itemprop as a lowercase, space-separated string."""
        return " ".join(
            [
                self.tag,
                *filter(
                    None, map(self.attributes.get, ("class", "id", "role", "itemprop"))
                ),
            ]
        )

    def is_called(self, pattern: str) -> bool:
        """Return whether the regex alternation ``pattern`` matches a whole word in ``names``."""
        return bool(re.search(rf"(?<![a-z])(?:{pattern})(?![a-z])", self.names))


class Page:
    """A parsed HTML page.

    ``elements`` is in document order, root first. ``runs`` holds the decoded text runs, with None marking block
    boundaries.
    """

    def __init__(self, html: str):
        root = Element(0, "body", {})
        root.block = root
        self.elements = [root]
        self.runs: list[tuple[Element, str] | None] = []
        self._current = root
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._after_line_break = False
        self._read(html)

    def sums(self, element_values: Iterable[tuple[Element, int]]) -> list[int]:
        """Return the sum of the values in each element's subtree, indexed by element number."""
        subtree_sums = [0] * len(self.elements)
        for element, value in element_values:
            subtree_sums[element.number] += value
        for element in self.elements[:0:-1]:
            subtree_sums[element.parent.number] += subtree_sums[element.number]
        return subtree_sums

    def within(self, ancestors: Iterable[Element]) -> set[Element]:
        """Return ``ancestors`` and all their descendants."""
        subtree_elements = set(ancestors)
        for element in self.elements if subtree_elements else ():
            if element.parent in subtree_elements:
                subtree_elements.add(element)
        return subtree_elements

    def _read(self, html: str) -> None:
        position = 0
        while match := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : match.start()])
            position = match.end()
            if not match["tag"]:
                continue
            tag = match["tag"].lower()
            raw_attributes = match["attributes"]
            if tag in ("br", "hr"):
                self._break_line(tag)
            elif match["closing"]:
                self._read_end_tag(tag)
            elif (
                tag in _IGNORED_TAGS
                or raw_attributes.endswith("/")
                and tag not in _BLOCK_TAGS
                and tag != "a"
            ):
                continue
            elif tag in _RAW_TEXT_END_PATTERNS:
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            else:
                self._start(tag, raw_attributes)
        self._add_text(html[position:])
        self.runs.append(None)

    def _add_text(self, text: str) -> None:
        if text:
            self.runs.append((self._current, _decode_entities(text)))
            self._after_line_break &= text.isspace()

    def _break_line(self, tag: str) -> None:
        """Treat a single ``<br>`` as whitespace, and two in a row or an ``<hr>`` as a block boundary."""
        self.runs.append(
            None if self._after_line_break or tag == "hr" else (self._current, " ")
        )
        self._after_line_break = True

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            if (
                self._current.block.tag == "p"
                or self._current.block.tag in HEADING_TAGS
            ):
                self._close(self._current.block)
            for implied_end_tag in _IMPLIED_END_TAGS.get(tag, ()):
                if self._current.block.tag == implied_end_tag:
                    self._close(self._current.block)
            self.runs.append(None)
        elif tag == "a":
            self._end(tag)
        attrs = {
            name.lower(): "".join(value).lower()
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        parent = self._current
        element = Element(
            len(self.elements), tag, attrs, parent, parent.block, parent.link
        )
        if tag in _BLOCK_TAGS:
            element.block = element
        if "href" in attrs:
            element.link = element
        self.elements.append(element)
        self._open[tag].append(element)
        self._current = element

    def _read_end_tag(self, tag: str) -> None:
        """Handle an end tag.

        As in browsers, an end tag of any heading level closes a heading, and an unmatched ``</p>`` still creates a
        block boundary.
        """
        if tag in HEADING_TAGS and self._current.block.tag in HEADING_TAGS:
            tag = self._current.block.tag
        if stack := self._open.get(tag):
            stack[-1].has_end_tag = True
        elif tag == "p":
            self.runs.append(None)
        self._end(tag)

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any. An inline tag never closes a block."""
        if (stack := self._open.get(tag)) and (
            tag in _BLOCK_TAGS or stack[-1].block is self._current.block
        ):
            self._close(stack[-1])

    def _close(self, element: Element) -> None:
        while self._current is not element.parent:
            self._open[self._current.tag].pop()
            self._current = self._current.parent
        if element.block is element:
            self.runs.append(None)


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python refuses to parse integers with thousands of digits. Such numbers are not valid code points anyway.
        return unescape(re.sub(r"&#[0-9]{100,};?", "�", text))
