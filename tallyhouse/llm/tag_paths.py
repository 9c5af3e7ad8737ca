"""Parse a web page into text blocks, each labeled with its tag path.

Only block-level elements add a path segment, so emphasis and links stay within their paragraph. A
segment is a tag plus its classes. Siblings with the same segment, such as an article's paragraphs,
share one path. Paths are stored as a tree, so their size does not depend on nesting depth.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple


def names(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Elements whose content is never rendered as body text.
SKIPPED_TAGS = names(
    """audio button canvas datalist dialog iframe noscript object script select style svg template
    textarea title video"""
)

# Block-level elements, void elements, and the void elements that end a text block.
HEADING_TAGS = names("h1 h2 h3 h4 h5 h6")
BLOCK_TAGS = HEADING_TAGS | names(
    """address article aside blockquote caption center dd details div dl dt fieldset figcaption
    figure footer form header hgroup legend li main menu nav ol p pre section summary table td th
    tr ul"""
)
VOID_TAGS = names(
    "area base br col embed hr img input link meta param source track wbr"
)
BREAK_TAGS = names("br hr")

# Open elements that each start tag implicitly closes, because their end tags are optional.
CLOSED_BY = {
    "li": names("li"),
    "dd": names("dd dt"),
    "dt": names("dd dt"),
    "td": names("td th"),
    "th": names("td th"),
    "tr": names("td th tr"),
}

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Python refuses to parse integers with thousands of digits. Eight already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Path(NamedTuple):
    """A path's last segment: parent path index, tag, and the words in its class, id and role."""

    parent: int
    tag: str
    words: frozenset[str]


class TextBlock(NamedTuple):
    path: int
    text: str
    link_length: int


class _Element(NamedTuple):
    """An open element. `path` is None for skipped or hidden elements and their descendants."""

    tag: str
    path: int | None


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.paths = {Path(-1, "body", frozenset()): 0}
        self.blocks: list[TextBlock] = []
        self._open = [_Element("", 0)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        # Depth of the open-element stack when the current link started, or zero outside a link.
        self._link_depth = 0
        self._link_length = 0

    def _end_block(self) -> None:
        if self._pieces and self._open[-1].path is not None:
            if text := " ".join("".join(self._pieces).split()):
                link_length = min(self._link_length, len(text))
                self.blocks.append(TextBlock(self._open[-1].path, text, link_length))
            self._pieces, self._link_length = [], 0

    def _enter(self, tag: str, path_id: int | None) -> None:
        self._open.append(_Element(tag, path_id))
        self._open_tags[tag] += 1

    def _leave(self) -> str:
        self._end_block()
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BREAK_TAGS:
            self._end_block()
        if tag in VOID_TAGS or tag in ("html", "body"):
            return
        if tag in BLOCK_TAGS:
            while self._open[-1].tag == "p" or self._open[-1].tag in CLOSED_BY.get(
                tag, ()
            ):
                self._leave()
        attributes = {name: value or "" for name, value in attrs}
        parent_id = self._open[-1].path
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        if parent_id is None or is_hidden or tag in SKIPPED_TAGS:
            self._enter(tag, None)
        elif tag in BLOCK_TAGS:
            self._end_block()
            attribute_text = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role")
            )
            path = Path(
                parent_id,
                tag,
                frozenset(map(str.lower, _NAME_WORD.findall(attribute_text))),
            )
            self._enter(tag, self.paths.setdefault(path, len(self.paths)))
        elif tag == "a" and "href" in attributes:
            self._link_depth = len(self._open)

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            self._leave()
        elif self._open_tags[tag]:
            while self._leave() != tag:
                pass
        elif tag == "a":
            self._link_depth = 0

    def handle_data(self, data: str) -> None:
        if self._open[-1].path is not None:
            self._pieces.append(data)
            if self._link_depth:
                self._link_length += len(data.strip())

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Treat "<![...]>" as a comment, as browsers do. Some Python versions otherwise raise."""
        return self.parse_bogus_comment(i, report)

    def read(self, html: str) -> None:
        # The space terminates any trailing character reference. Truncated markup is discarded.
        self.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html) + " ")
        while self._open:
            self._leave()


def parse_blocks(html: str) -> tuple[list[Path], list[TextBlock]]:
    """Return a page's tag paths (parents before children) and its text blocks in document order.

    Character references are decoded and whitespace is collapsed. Malformed markup is handled much
    as in a browser: unclosed elements end with their parent, and unmatched end tags are ignored.
    """
    parser = _BlockParser()
    parser.read(html)
    return list(parser.paths), parser.blocks
