"""Remove boilerplate that a page's own markup identifies as non-article content.

Boilerplate is detected from tags, element names and headings such as "3 comments". The same tags
and names can also appear on elements that wrap the article, where they must be ignored.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Container, Iterable, Iterator

from slottrace.llm.html_blocks import HEADINGS, LABEL_LENGTH, Block, Element

# Tags, and tokens in classes, ids and roles, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_NAMES = (
    "ad ads adsbygoogle adsense advert advertisement advertising adverts alert alertdialog banner "
    "breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "copyright dialog disclaimer discussion disqus footer gdpr header login masthead menu modal "
    "nav navigation newsletter notice pager pagination paywall popup promo recommended related "
    "replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget"
).split()
_ARTICLE_NAMES = frozenset("article entry post story".split())
_HEADER_FOOTER_NAMES = frozenset("banner contentinfo footer header masthead".split())

# A name may have a prefix or suffix with no separator, as in "usercomments" or "adbox".
_BOILERPLATE_NAME_PATTERN = re.compile(
    rf"(?:main|page|reader|site|top|user)?({'|'.join(_BOILERPLATE_NAMES)})"
    r"(?:area|banner|bar|box|form|links|list|notice|section|slot|unit)?"
)

# Headings that introduce comments, adverts and teasers, in English, German, French and Spanish.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"[\W\d]*((readers?'?|user)? ?comments|leave a (comment|reply)|advertisement"
    r"|related (articles|posts|stories)|kommentare|commentaires|comentarios)[\W\d]*"
    r"|\d+ (comment|replies|responses)",
    re.IGNORECASE,
)


def remove_boilerplate(blocks: list[Block]) -> list[Block]:
    """Drop blocks marked as boilerplate and blocks outside an explicit article or main element.

    Headings in an article's own header are kept as part of the article.
    """
    elements = dict.fromkeys(element for block in blocks for element in block.enclosing)
    markers = {
        element: matched
        for element in elements
        if (matched := _get_boilerplate_markers(element))
    }
    for wrapper in _find_content_wrappers(blocks, markers):
        markers.pop(wrapper, None)

    def is_content(block: Block) -> bool:
        ancestors = block.place if block.tag in HEADINGS else block.enclosing
        block_markers = set().union(
            *(markers.get(element, ()) for element in ancestors)
        )
        if block_markers == {"header"} and block.tag in HEADINGS:
            has_article_name = any(
                element.names & _ARTICLE_NAMES for element in ancestors
            )
            return has_article_name or bool(
                block.innermost("article") or block.innermost("main")
            )
        return not block_markers

    content_blocks = list(_drop_boilerplate_sections(filter(is_content, blocks)))
    return _select_titled_article(
        _filter_by_container(_filter_by_container(content_blocks, "main"), "article")
    )


def _get_boilerplate_markers(element: Element) -> set[str]:
    if element.tag in HEADINGS:
        return set()
    name_markers = {
        match[1]
        for match in map(_BOILERPLATE_NAME_PATTERN.fullmatch, element.names)
        if match
    }
    return name_markers | ({element.tag} & _BOILERPLATE_TAGS)


def _find_content_wrappers(
    blocks: list[Block], markers: dict[Element, set[str]]
) -> set[Element]:
    """Return the elements that wrap the main element, the title and most of the text, or an
    article that would be lost if their boilerplate markers were applied."""
    text_lengths: Counter[Element] = Counter()
    blocks_by_marked_ancestor: dict[Element | None, list[Block]] = defaultdict(list)
    for block in blocks:
        for element in block.enclosing:
            text_lengths[element] += block.unlinked
        blocks_by_marked_ancestor[
            next(filter(markers.get, reversed(block.enclosing)), None)
        ].append(block)

    wrappers = set()
    total_length = _non_link_length(blocks)
    for block in blocks:
        if main := block.innermost("main"):
            wrappers.update(main.enclosing)
        if block.tag == "h1":
            threshold = text_lengths[block.place[-1]] + total_length / 2
            wrappers.update(
                ancestor
                for ancestor in block.enclosing
                if text_lengths[ancestor] > threshold
            )

    unmarked_blocks = blocks_by_marked_ancestor.pop(None, [])
    unmarked_length = _non_link_length(unmarked_blocks)
    title_missing = not _has_any_tag(unmarked_blocks, {"h1"})
    for element, marked_blocks in blocks_by_marked_ancestor.items():
        if markers[
            element
        ] & _HEADER_FOOTER_NAMES or element.tag in _BOILERPLATE_TAGS - {"form"}:
            continue
        has_title = title_missing and _has_any_tag(marked_blocks, {"h1"})
        wraps_page = (
            text_lengths[element] == total_length
            and len(marked_blocks) < len(blocks)
            and _has_any_tag(marked_blocks, HEADINGS)
        )
        body_length = _non_link_length(
            block for block in marked_blocks if block.tag not in HEADINGS
        )
        if (has_title or wraps_page) and body_length > max(
            unmarked_length, LABEL_LENGTH
        ):
            wrappers.update(element.enclosing)
    return wrappers


def _drop_boilerplate_sections(blocks: Iterable[Block]) -> Iterator[Block]:
    """Drop each section that starts with a boilerplate heading, up to the end of the heading's
    parent or the next heading of the same or higher rank."""
    boilerplate_heading = None
    for block in blocks:
        is_heading = block.tag in HEADINGS
        if boilerplate_heading and boilerplate_heading.place[-2] in block.place:
            if not is_heading or block.tag > boilerplate_heading.tag:
                continue
        is_label = is_heading and block.tag != "h1" and len(block.text) <= LABEL_LENGTH
        boilerplate_heading = (
            block
            if is_label and _BOILERPLATE_HEADING_PATTERN.fullmatch(block.text)
            else None
        )
        if not boilerplate_heading:
            yield block


def _filter_by_container(blocks: list[Block], tag_or_role: str) -> list[Block]:
    """Keep only blocks in ``tag_or_role`` elements if they hold the title or over 25% of non-link text."""
    contained = [block for block in blocks if block.innermost(tag_or_role)]
    has_single_container = (
        len({block.innermost(tag_or_role) for block in contained}) == 1
    )
    has_all_headings = all(
        block.innermost(tag_or_role) for block in blocks if block.tag in HEADINGS
    )
    title_tags = (
        HEADINGS
        if has_single_container and has_all_headings and len(contained) > 2
        else {"h1"}
    )
    has_title = len(contained) > 1 and _has_any_tag(contained, title_tags)
    return (
        contained
        if has_title or 4 * _non_link_length(contained) > _non_link_length(blocks)
        else blocks
    )


def _select_titled_article(blocks: list[Block]) -> list[Block]:
    """If exactly one article has the title and it has a body, keep only that article's blocks.

    Nested and sibling articles are assumed to be comments or teasers.
    """
    titled_articles = {
        block.innermost("article") for block in blocks if block.tag == "h1"
    }
    article_blocks = [
        block for block in blocks if block.innermost("article") in titled_articles
    ]
    num_paragraphs = sum(
        block.tag not in HEADINGS and block.unlinked > LABEL_LENGTH
        for block in article_blocks
    )
    return (
        article_blocks
        if len(titled_articles) == 1
        and None not in titled_articles
        and num_paragraphs > 1
        else blocks
    )


def _has_any_tag(blocks: Iterable[Block], tags: Container[str]) -> bool:
    return any(block.tag in tags for block in blocks)


def _non_link_length(blocks: Iterable[Block]) -> int:
    return sum(block.unlinked for block in blocks)
