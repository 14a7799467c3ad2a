"""License detection over full document text using ordered regex rules.

Text is tokenized into runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
Rules match against the tokens joined by single spaces, so line breaks, comment markers and
punctuation do not affect matching. Each rule has a keyword that acts as a prefilter: the rule only
runs on texts that contain it. Most texts contain no keyword and skip the per-row Python loop.

Overlaps are resolved by priority: a detection is dropped if it overlaps a higher-priority detection
or is contained in one of equal priority. For identical spans, ties go to the earlier rule.

Null text is treated as empty, and text with no license statement has no detections. Rows are
scanned independently, so duplicate rows get the same result and no shuffle is needed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slottrace.llm.words import map_text_batches, tokenize_simple

# Confidence score for each rule kind, ordered from lowest to highest priority.
CONFIDENCE = {
    "hint": 0.3,
    "name": 0.6,
    "version": 0.8,
    "notice": 0.85,
    "link": 0.9,
    "wording": 0.95,
    "tag": 1.0,
    "denial": 0.0,
}

_SCAN_SCHEMA = (
    "n_words long, detections array<struct<"
    "start: long, end: long, label: string, confidence: double, pinned: boolean>>"
)
_DETECTIONS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "label": pa.string(),
            "confidence": pa.float64(),
            "pinned": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class Rule:
    """A regex ``pattern`` over whole tokens. Every match must contain the token ``keyword``.

    Capture groups fill the ``{}`` placeholders in ``label``. A ``denial`` rule is never reported
    and only suppresses other detections. A ``pinned`` rule reports every match, and neither
    suppresses other detections nor is suppressed by them.
    """

    kind: str
    label: str
    keyword: str
    pattern: str
    pinned: bool = False

    @classmethod
    def phrase(cls, words: str, label: str) -> Rule:
        """Create a pinned rule that matches the lowercase phrase ``words`` exactly."""
        return cls(
            "notice", label, max(words.split(), key=len), re.escape(words), pinned=True
        )

    @property
    def priority(self) -> int:
        """Priority used to resolve overlaps. Higher values take precedence."""
        return list(CONFIDENCE).index(self.kind)


@dataclass(frozen=True)
class Detection:
    """A match of ``rule`` on the token span from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: int
    end: int
    label: str
    rule: Rule


def load_standard_rules() -> list[Rule]:
    """Load the rules from ``license_rules.txt`` in file order."""
    rules = []
    rules_file = resources.files(__package__) / "license_rules.txt"
    for line in rules_file.read_text("utf-8").splitlines():
        if line and not line.startswith("#"):
            kind, label, pattern = line.split(maxsplit=2)
            prefix, keyword, suffix = re.split("[<>]", pattern)
            rules.append(Rule(kind, label, keyword, prefix + keyword + suffix))
    return rules


def scan_licenses(
    documents: DataFrame, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Scan the ``text`` column and add ``n_words`` and ``detections``, sorted by position.

    Each detection has zero-based ``start`` and ``end`` token offsets, a ``label``, a ``confidence``
    between 0 and 1, and its rule's ``pinned`` flag.
    """
    rules = load_standard_rules() if rules is None else list(rules)
    scanned = documents.withColumn(
        "detections", map_text_batches(partial(_scan, rules), _SCAN_SCHEMA, "text")
    )
    result = F.col("detections")
    return scanned.withColumns(
        {"n_words": result["n_words"], "detections": result["detections"]}
    )


def resolve_overlaps(detections: Iterable[Detection], n_words: int) -> list[Detection]:
    """Drop suppressed detections and denials. ``detections`` must be given in rule order."""
    token_priorities = np.full(n_words, -1)
    accepted = []
    for detection in sorted(
        detections, key=lambda d: (-d.rule.priority, d.start, -d.end)
    ):
        span = token_priorities[detection.start : detection.end]
        if detection.rule.pinned:
            accepted.append(detection)
        elif (
            span.max() <= detection.rule.priority and span[-1] < detection.rule.priority
        ):
            span[:] = detection.rule.priority
            accepted.append(detection)
    reported = (detection for detection in accepted if detection.rule.kind != "denial")
    return sorted(reported, key=lambda d: (d.start, d.end))


def _scan(rules: list[Rule], texts: pa.StringArray) -> pa.Array:
    tokens = tokenize_simple(texts)
    rules_by_keyword = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        rules_by_keyword[rule.keyword].append(rule_id)
    rule_groups = list(rules_by_keyword.values())
    keyword_lookup = pc.index_in(
        tokens.vocabulary, pa.array(list(rules_by_keyword), pa.string())
    ).fill_null(-1)
    keyword_ids = tokens.ids.through(keyword_lookup.to_numpy())
    keyword_ids = keyword_ids.where(keyword_ids.values >= 0)

    rows: list[list[tuple]] = [[] for _ in range(len(texts))]
    for row_idx in np.flatnonzero(keyword_ids.lengths):
        candidate_ids = sorted(
            {rule_id for k in set(keyword_ids[row_idx]) for rule_id in rule_groups[k]}
        )
        row_tokens = tokens.vocabulary.take(tokens.ids[row_idx])
        matches = _match_rules(
            [rules[rule_id] for rule_id in candidate_ids], row_tokens
        )
        rows[row_idx] = [
            (d.start, d.end, d.label, CONFIDENCE[d.rule.kind], d.rule.pinned)
            for d in resolve_overlaps(matches, len(row_tokens))
        ]
    columns = [pa.array(tokens.ids.lengths), pa.array(rows, _DETECTIONS_ARROW_TYPE)]
    return pa.StructArray.from_arrays(columns, ["n_words", "detections"])


def _match_rules(rules: list[Rule], tokens: pa.StringArray) -> Iterator[Detection]:
    text = f" {' '.join(tokens.to_numpy(zero_copy_only=False))} "
    space_offsets = np.concatenate(
        [[0], np.cumsum(pc.utf8_length(tokens).to_numpy() + 1)]
    )
    for rule in rules:
        # Use a lookahead so that overlapping matches are also found.
        for match in re.finditer(f" (?=({rule.pattern}) )", text):
            start, end = np.searchsorted(
                space_offsets, [match.start(), match.end(1)]
            ).tolist()
            label_parts = (
                group.strip().replace(" ", "-") for group in match.groups("")[1:]
            )
            yield Detection(start, end, rule.label.format(*label_parts), rule)
