"""Main content extraction from web pages using tag-path ratios (Wu et al., 2013).

An article's paragraphs share a tag path and contain more text and punctuation than the blocks on
any other path. For each page:

1. Sum the non-link text length and punctuation count for each root-to-block path.
2. Normalize both by the path's block and parent counts. An article has a few long blocks under one
   parent, whereas menus have many short blocks and comments each have a separate parent.
3. Upweight paths inside the title's container. Downweight paths outside it that have high link
   density (sidebars) or whose parents each start with a short label (comments).
4. Smooth the ratios over the path tree, so that headings, lists and quotations inherit from
   neighbouring paragraphs.
5. Combine the two ratios into a score, and keep paths with at least ``threshold`` times the maximum.

Boilerplate identified by the markup itself is removed first. Paths that are mostly links are always
excluded, except for the page title.

Null and empty pages produce an empty string. Malformed HTML is parsed on a best-effort basis, and
pages are never truncated. Rows are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from slottrace.llm.furniture import remove_boilerplate
from slottrace.llm.html_blocks import (
    HEADINGS,
    LABEL_LENGTH,
    Block,
    Element,
    extract_text_blocks,
)
from slottrace.llm.words import map_text_batches

_PROSE_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre table tr ul".split()
)
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？؟،।]")

# Multiplier applied to a ratio when it propagates across a container boundary.
_DECAY_FACTOR = 0.2

# Weight applied to text in the same container as the page title.
_TITLE_PROXIMITY_WEIGHT = 3


class PathSegment(NamedTuple):
    """One element of a tag path. ``position`` is set only for unnamed multi-block containers."""

    tag: str
    names: frozenset[str]
    position: int | None


Path = tuple[PathSegment, ...]


def extract_main_text(pages: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Add a ``text`` column with the content blocks of ``html``, one per line in document order."""

    def extract_batch(htmls: pa.StringArray) -> pa.Array:
        return pa.array(
            [main_text(html, threshold) for html in htmls.to_pylist()], pa.string()
        )

    return pages.withColumn("text", map_text_batches(extract_batch, "string", "html"))


def main_text(html: str, threshold: float = 0.4) -> str:
    """Extract the main text of a single page. See :func:`extract_main_text`."""
    blocks = remove_boilerplate(extract_text_blocks(html))
    paths = _build_tag_paths(blocks)
    ratios = _compute_path_ratios(blocks, paths)
    weights = _compute_path_weights(blocks, paths, ratios[0])
    text_ratios, punctuation_ratios = (
        _smooth_ratios({path: weights[path] * ratio for path, ratio in metric.items()})
        for metric in ratios
    )
    scores = {
        path: math.sqrt(text_ratios[path] * punctuation_ratios[path])
        for path in text_ratios
    }
    min_score = threshold * max(scores.values(), default=0)
    selected = [i for i, path in enumerate(paths) if scores.get(path, -1) >= min_score]
    return "\n".join(blocks[i].text for i in _prepend_title(selected, blocks, paths))


def _build_tag_paths(blocks: list[Block]) -> list[Path]:
    """Build the tag path of each block. Containers are identified by name, falling back to their
    position in the page. Styling on prose elements is ignored."""
    block_counts = Counter(element for block in blocks for element in block.place)
    segments = {}
    for position, (element, count) in enumerate(block_counts.items()):
        names = (
            frozenset()
            if element.tag in _PROSE_TAGS
            else element.names | element.classes
        )
        segments[element] = PathSegment(
            element.tag, names, position if count > 1 and not names else None
        )
    return [tuple(map(segments.get, block.place)) for block in blocks]


def _compute_path_ratios(
    blocks: list[Block], paths: list[Path]
) -> tuple[dict[Path, float], dict[Path, float]]:
    """Compute text-to-node and punctuation-to-node ratios, skipping paths that are mostly links."""
    blocks_by_path: dict[Path, list[Block]] = defaultdict(list)
    for path, block in zip(paths, blocks):
        blocks_by_path[path].append(block)
    text_ratios, punctuation_ratios = {}, {}
    for path, path_blocks in blocks_by_path.items():
        text = "".join(block.text for block in path_blocks)
        non_link_length = sum(block.unlinked for block in path_blocks)
        if 3 * non_link_length >= len(text) or path[-1].tag == "h1":
            weight = 1 / math.sqrt(
                len(path_blocks) * len(set(map(_parent, path_blocks)))
            )
            n_punctuation = (
                len(_PUNCTUATION.findall(text)) * non_link_length / len(text)
            )
            text_ratios[path], punctuation_ratios[path] = (
                weight * non_link_length,
                weight * (n_punctuation + 1),
            )
    return text_ratios, punctuation_ratios


def _parent(block: Block) -> Element:
    return block.place[-2:][0]


def _compute_path_weights(
    blocks: list[Block], paths: list[Path], text_ratios: dict[Path, float]
) -> dict[Path, float]:
    """Weight each path according to whether it is inside the title's container."""
    discounts = _compute_path_discounts(blocks, paths)
    title_container = _find_title_container(paths, text_ratios, discounts)
    return {
        path: (
            _TITLE_PROXIMITY_WEIGHT
            if path[: len(title_container)] == title_container
            else discounts[path]
        )
        for path in text_ratios
    }


def _compute_path_discounts(
    blocks: list[Block], paths: list[Path]
) -> dict[Path, float]:
    """Compute a factor in [0, 1] per path, lower when its parents resemble sidebars or comments."""
    text_lengths: Counter[Element] = Counter()
    non_link_lengths: Counter[Element] = Counter()
    first_blocks: dict[Element, Block] = {}
    parents: dict[Path, set[Element]] = defaultdict(set)
    for path, block in zip(paths, blocks):
        parents[path].add(_parent(block))
        for element in block.place:
            text_lengths[element] += len(block.text)
            non_link_lengths[element] += block.unlinked
            first_blocks.setdefault(element, block)

    def is_label(block: Block) -> bool:
        return len(block.text) <= LABEL_LENGTH and block.tag not in HEADINGS

    def compute_discount(elements: set[Element]) -> float:
        n_labelled = sum(is_label(first_blocks[element]) for element in elements)
        non_link_ratio = sum(map(non_link_lengths.get, elements)) / sum(
            map(text_lengths.get, elements)
        )
        return non_link_ratio / math.sqrt(n_labelled or 1)

    return {path: compute_discount(elements) for path, elements in parents.items()}


def _find_title_container(
    paths: list[Path], text_ratios: dict[Path, float], discounts: dict[Path, float]
) -> Path:
    """Find the innermost container with an ``h1`` and text that would rank first once upweighted.

    A single block next to the title may be just a summary, so it must rank first without the extra
    weight. If no container qualifies, return the empty path, which is a prefix of every path.
    """
    titles = (path for path in text_ratios if path[-1].tag == "h1")
    max_ratios = {
        title[:depth]: 0.0 for title in titles for depth in range(1, len(title))
    }
    block_counts: Counter[Path] = Counter()
    for path, count in Counter(paths).items():
        if path in text_ratios and path[-1].tag != "h1":
            for container in max_ratios.keys() & (
                path[:depth] for depth in range(1, len(path) + 1)
            ):
                max_ratios[container] = max(max_ratios[container], text_ratios[path])
                block_counts[container] += count
    page_max_ratio = max(
        (ratio * discounts[path] for path, ratio in text_ratios.items()), default=0
    )
    candidates = (
        container
        for container, ratio in max_ratios.items()
        if ratio * (_TITLE_PROXIMITY_WEIGHT if block_counts[container] > 1 else 1)
        >= page_max_ratio
    )
    return max(
        candidates,
        key=lambda container: (len(container), max_ratios[container]),
        default=(),
    )


def _smooth_ratios(ratios: dict[Path, float]) -> dict[Path, float]:
    """Propagate ratios up and down the path tree, keeping the maximum at each path.

    Ratios propagate without decay between prose elements and up to an enclosing article. They decay
    at other containers, which separate the columns and panels of a page layout.
    """
    smoothed: dict[Path, float] = defaultdict(float)
    for path, ratio in ratios.items():
        for depth in range(len(path), 0, -1):
            smoothed[path[:depth]] = max(smoothed[path[:depth]], ratio)
            ratio *= 1 if _continues_parent_text(path[:depth]) else _DECAY_FACTOR
    for path in sorted(smoothed, key=len):
        inherited = smoothed.get(path[:-1], 0.0) * (
            1 if _continues_parent_text(path) else _DECAY_FACTOR
        )
        smoothed[path] = max(smoothed[path], inherited)
    return {path: smoothed[path] for path in ratios}


def _continues_parent_text(path: Path) -> bool:
    """Check whether the last element of ``path`` belongs to the same text flow as its parent."""
    tag, names, position = path[-1]
    if tag in _PROSE_TAGS or (tag == "section" and not names):
        return True
    if tag in ("td", "th", "div") and not names and position is None and len(path) > 2:
        return True
    return any(ancestor.tag == "article" for ancestor in path[:-1])


def _prepend_title(
    selected: list[int], blocks: list[Block], paths: list[Path]
) -> list[int]:
    """Prepend the nearest title that precedes the article body and shares its container.

    If the title has its own wrapper element, also include any summary text in that wrapper.
    """
    titles = [i for i, path in enumerate(paths) if path[-1].tag == "h1"]
    if not selected or set(titles) & set(selected):
        return selected
    body_path = paths[selected[0]]
    preceding_titles = [i for i in titles if i < selected[0]]

    def shares_body_container(title_path: Path) -> bool:
        container = tuple(
            segment
            for segment in title_path[:-1]
            if "header" not in {segment.tag, *segment.names}
        )
        return body_path[: len(container)] == container

    if matching_titles := [
        i for i in preceding_titles if shares_body_container(paths[i])
    ]:
        return matching_titles[-1:] + selected
    if (
        preceding_titles
        and blocks[preceding_titles[-1]].unlinked
        and body_path[-1].tag not in HEADINGS
    ):
        wrapper = paths[preceding_titles[-1]][:-1]
        between = range(preceding_titles[-1] + 1, selected[0])
        is_body_sibling = (
            len(wrapper) > 2 and body_path[: len(wrapper) - 1] == wrapper[:-1]
        )
        if is_body_sibling and all(
            paths[i][: len(wrapper)] == wrapper for i in between
        ):
            return (
                preceding_titles[-1:]
                + [i for i in between if blocks[i].unlinked > LABEL_LENGTH]
                + selected
            )
    return selected
