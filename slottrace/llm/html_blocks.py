"""Parse an HTML page into blocks of visible text, each with its ancestor elements."""

from __future__ import annotations

import re
from collections.abc import Container
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Maximum characters in a block that may be a label, such as a comment's author and date.
LABEL_LENGTH = 60

# HTML tags grouped by how browsers render them.
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre search section "
    "summary table td th tr ul".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_WRAPPER_TAGS = frozenset("html head body thead tbody tfoot".split())

# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, _BLOCK_TAGS),
}

# As in browsers, elements beyond this depth are flattened. Their text is preserved.
_MAX_DEPTH = 256

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_HIDDEN_CLASSES = frozenset(
    "screen-reader-text sr-only visually-hidden visuallyhidden".split()
)
_ADVERT_ATTRIBUTES = frozenset(
    "data-ad data-ad-client data-ad-slot data-ad-unit".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# CSS classes that describe an element's topic or state rather than its purpose.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)((category|tag|has|with|no)-\S+|\S+-(closed|disabled|enabled|free|open)(?!\S))"
)


@dataclass(eq=False)
class Element:
    """An HTML element with its name tokens and raw CSS ``classes``.

    ``enclosing`` is the path from the page root to this element, and ``place`` contains only the
    block-level elements on that path. ``link`` and ``hidden`` are inherited from the parent.
    """

    tag: str
    role: str = ""
    names: frozenset[str] = frozenset()
    classes: frozenset[str] = frozenset()
    link: bool = False
    hidden: bool = False
    place: tuple[Element, ...] = ()
    enclosing: tuple[Element, ...] = ()


@dataclass
class Block:
    """A block of text, such as a paragraph, heading, list item or table cell.

    ``unlinked`` is the number of characters outside links. ``enclosing`` holds the ancestors that
    contain all of the text, and ``place`` holds the block-level ancestors.
    """

    text: str
    unlinked: int
    place: tuple[Element, ...]
    enclosing: tuple[Element, ...]

    @property
    def tag(self) -> str:
        """The tag of the block-level element that contains the text."""
        return self.place[-1].tag

    def innermost(self, tag_or_role: str) -> Element | None:
        """Return the nearest block-level ancestor with the given tag or role, if any."""
        for element in reversed(self.place):
            if tag_or_role in (element.tag, element.role):
                return element
        return None


def extract_text_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Treat marked sections as comments, as browsers do; HTMLParser may otherwise raise on them.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    return parser.blocks


def _names(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    """Extract an element's name tokens. Long ARIA labels are descriptions, so they are skipped."""
    labels = [attributes.get(name, "") for name in ("class", "id", "role", "itemprop")]
    labels += _ADVERT_ATTRIBUTES.intersection(attributes)
    if "-" in tag:
        labels.append(tag)
    if (aria_label := attributes.get("aria-label", "")).count(" ") < 2:
        labels.append(aria_label)
    tokens = _NAME_TOKEN_PATTERN.findall(
        _MODIFIER_CLASS_PATTERN.sub("", " ".join(labels))
    )
    return frozenset(map(str.lower, tokens))


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        root = Element("page")
        root.place = root.enclosing = (root,)
        self.open = [root]
        self.pieces: list[str] = []
        self.linked = 0
        self.around: tuple[Element, ...] = ()
        self.blocks: list[Block] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._end_block()
        if tag in _VOID_TAGS or tag in _WRAPPER_TAGS:
            return
        if tag in _BLOCK_TAGS and self.open[-1].place[-1].tag == "p":
            self._close({"p"}, _NON_TEXT_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        parent = self.open[-1]
        if len(self.open) >= _MAX_DEPTH and (
            parent.hidden or tag not in _NON_TEXT_TAGS
        ):
            return
        element = Element(
            tag, link=parent.link, hidden=parent.hidden or tag in _NON_TEXT_TAGS
        )
        element.place = (*parent.place, element) if tag in _BLOCK_TAGS else parent.place
        element.enclosing = (*parent.enclosing, element)
        if attrs or "-" in tag:
            attributes = {name: value or "" for name, value in attrs}
            element.role, element.names = attributes.get("role", ""), _names(
                tag, attributes
            )
            element.classes = frozenset(attributes.get("class", "").split())
            element.link |= tag == "a" and "href" in attributes
            style = attributes.get("style", "")
            element.hidden |= "hidden" in attributes or bool(
                _HIDDEN_STYLE_PATTERN.search(style)
            )
            element.hidden |= bool(element.classes & _HIDDEN_CLASSES)
        self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._close(HEADINGS if tag in HEADINGS else {tag}, ())
        else:
            self._close(
                {tag}, () if tag in _NON_TEXT_TAGS or tag == "a" else _BLOCK_TAGS
            )

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        if not element.hidden:
            self.pieces.append(data)
            self.linked += len(" ".join(data.split())) if element.link else 0
            if data.strip():
                self.around = self.around or element.enclosing
                while self.around[-1] not in element.enclosing:
                    self.around = self.around[:-1]

    def _end_block(self) -> None:
        """Flush the current block, unless the parser is inside a hidden element."""
        if self.pieces and not self.open[-1].hidden:
            self._flush()

    def close(self) -> None:
        super().close()
        self._flush()

    def _flush(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            visible_element = next(
                element for element in reversed(self.open) if not element.hidden
            )
            non_link_length = max(len(text) - self.linked, 0)
            self.blocks.append(
                Block(text, non_link_length, visible_element.place, self.around)
            )
        self.pieces, self.linked, self.around = [], 0, ()

    def _close(self, tags: Container[str], boundary_tags: Container[str]) -> None:
        """Close the innermost open element matching ``tags``, along with its open descendants."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                closes_block = self.open[depth - 1].place is not self.open[-1].place
                if closes_block and not self.open[depth].hidden:
                    self._flush()
                del self.open[depth:]
                return
            if self.open[depth].tag in boundary_tags:
                return
