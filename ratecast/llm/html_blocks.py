"""Parse a web page into blocks of visible text, each linked to its position in the element tree."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags, grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)

# Start tag -> (tags it implicitly closes, scope tags). An open element is not closed if a scope tag lies in between.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}

# Tags, ARIA roles and class/id tokens that mark an element as boilerplate or content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTENT_TAGS = frozenset(["article", "main"])
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment commentlist comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr header
    legal login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended
    related replies reply respond responses search share sharing side sidebar signup social sponsor sponsored
    subscribe tags toolbar topbar trending widget""".split()
)
_CONTENT_NAMES = frozenset("article content entry main post story".split())

# A class such as "has-sidebar" describes the page layout, not the element itself.
_LAYOUT_CLASS = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S+")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. Its own markup may flag it as content, boilerplate (``called_furniture``) or both.

    ``container`` is the nearest block-level element.
    """

    tag: str
    parent: Element | None = None
    depth: int = 0
    called_content: bool = False
    called_furniture: bool = False
    hidden: bool = False
    in_link: bool = False
    container: Element | None = None


@dataclass(slots=True)
class Block:
    """Text between two block boundaries, with character references decoded and whitespace collapsed."""

    text: str
    link_share: float
    element: Element


def parse_page(html: str) -> tuple[list[Block], list[Element]]:
    """Return a page's blocks and elements in document order (parents before children). Tolerates malformed HTML."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    return parser.blocks, parser.elements


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        root = Element("")
        root.container = root
        self.blocks: list[Block] = []
        self.elements = [root]
        self._current = root
        self._open_depths: dict[str, list[int]] = {}
        self._pieces: list[str] = []
        self._chars = self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._break_line()
        elif tag in _BLOCK_TAGS:
            self._end_block()
            self._close_to(self._innermost("p"))
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(map(self._innermost, tags), default=0)
                for tags in _IMPLIED_END_TAGS[tag]
            )
            self._close_to(close_depth if close_depth > scope_depth else 0)
        if tag not in _VOID_TAGS:
            self._open(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        depth = self._innermost(tag)
        # As in browsers, a misnested inline end tag does not close its enclosing block.
        if (
            tag in _BLOCK_TAGS
            or tag == "a"
            or self._current.hidden
            or depth > self._current.container.depth
        ):
            self._close_to(depth)

    def handle_data(self, data: str) -> None:
        if not self._current.hidden:
            self._pieces.append(data)
            if n_chars := len(data.strip()):
                self._chars += n_chars
                self._link_chars += n_chars * self._current.in_link
                self._after_break = False

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Skip unparsed input that starts like markup: it is a truncated tag or comment.
        if not re.match("<[!/?a-zA-Z]", self.rawdata):
            super().close()
        self._end_block()

    def _open(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._current
        hidden = (
            parent.hidden
            or tag in _NON_TEXT_TAGS
            or bool(attributes)
            and _is_hidden(attributes)
        )
        in_link = parent.in_link or tag == "a" and "href" in attributes
        element = Element(
            tag,
            parent,
            parent.depth + 1,
            *_classify_element(tag, attributes),
            hidden,
            in_link,
            parent.container,
        )
        if tag in _BLOCK_TAGS:
            element.container = element
        self.elements.append(element)
        self._open_depths.setdefault(tag, []).append(element.depth)
        self._current = element

    def _innermost(self, tag: str) -> int:
        """Return the depth of the innermost open element with this tag, or 0 if there is none."""
        depths = self._open_depths.get(tag)
        return depths[-1] if depths else 0

    def _close_to(self, depth: int) -> None:
        while 0 < depth <= self._current.depth:
            if self._current.tag in _BLOCK_TAGS:
                self._end_block()
            self._open_depths[self._current.tag].pop()
            self._current = self._current.parent

    def _break_line(self) -> None:
        """Treat a single line break as whitespace and two consecutive ones as the end of a block."""
        if self._after_break:
            self._end_block()
        self._pieces.append(" ")
        self._after_break = True

    def _end_block(self) -> None:
        if self._chars:
            text = " ".join("".join(self._pieces).split())
            self.blocks.append(
                Block(text, self._link_chars / self._chars, self._current.container)
            )
        self._pieces.clear()
        self._chars = self._link_chars = 0


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style_match = _HIDDEN_STYLE.search(attributes.get("style") or "")
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or style_match is not None
    )


def _classify_element(tag: str, attributes: dict[str, str | None]) -> tuple[bool, bool]:
    """Return ``(is_content, is_boilerplate)`` based on an element's tag and attributes."""
    tokens: set[str] = set()
    if attributes and tag not in ("html", "body", "a"):
        attribute_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
        )
        tokens = {
            part.lower()
            for part in _NAME_PART.findall(_LAYOUT_CLASS.sub("", attribute_text))
        }
    is_content = tag in _CONTENT_TAGS or bool(tokens & _CONTENT_NAMES)
    return is_content, tag in _BOILERPLATE_TAGS or bool(tokens & _BOILERPLATE_NAMES)
