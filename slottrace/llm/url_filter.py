"""Classify URLs using a small set of host rules and a blocklist of any size.

A blocked Bloom filter of the canonical blocklist URLs is broadcast to the executors and rules out
most pages without a shuffle. Only candidate matches are shuffled into an exact hash join with the
blocklist, which removes false positives. The filter size is capped; a blocklist that exceeds its
capacity sends more pages to the join but does not change any verdict.

The host is what follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z
lowercased. The path follows it, up to ``?``, ``#`` or the end. A URL that is null or has no
``://`` has no host or path, never matches the blocklist and is allowed. Duplicate pages are each
classified, and duplicate or invalid blocklist entries are ignored.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slottrace.functions.columns import evaluate_once
from slottrace.llm.frames import unique_column_name, materialize

BITS_PER_URL = 16

# 32 MB, which holds 16 million URLs at full precision.
MAX_BLOCKS = 2**19

# A block is one cache line. Each URL sets one bit in every word of its block.
_WORDS_PER_BLOCK = 8

_TRACKING_PARAMETER = (
    r"(?i)^(utm_\w+|gclid|dclid|fbclid|msclkid|mc_cid|mc_eid|igshid|ref)(=|\z)"
)


@dataclass(frozen=True)
class Rule:
    """A ``verdict`` for the paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, not {self.verdict!r}")

    def __str__(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, a ``listed`` flag and a ``verdict`` for each
    ``url``.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a
    page is blocked if ``blocklist`` has a ``url`` with the same canonical form.
    """
    flagged_df = flag_blocklisted(pages, blocklist, max_blocks)
    parsed_df = flagged_df.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    rule_name = F.lit(None).cast("string")
    verdict = F.when(F.col("listed"), "block").otherwise("allow")
    for rule in sorted(
        rules, key=lambda rule: (len(str(rule)), rule.verdict == "block")
    ):
        matches_host = F.concat(F.lit("."), "host").endswith(f".{rule.host.lower()}")
        matches_rule = matches_host & F.col("path").startswith(rule.path)
        rule_name = F.when(matches_rule, str(rule)).otherwise(rule_name)
        verdict = F.when(matches_rule, rule.verdict).otherwise(verdict)
    return parsed_df.withColumns({"rule": rule_name, "verdict": verdict})


def flag_blocklisted(
    pages: DataFrame, blocklist: DataFrame, max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Add ``listed``: whether the page's ``url`` is in ``blocklist``, comparing canonical forms."""
    join_key, block_col, entry_col = (
        unique_column_name(pages, name) for name in ("canonical", "block", "entry")
    )
    canonical = evaluate_once(canonical_url(F.col("url")))
    entries = materialize(
        blocklist.select(canonical.alias(entry_col)).dropna().distinct()
    )
    required_blocks = math.ceil(
        entries.count() * BITS_PER_URL / (64 * _WORDS_PER_BLOCK)
    )
    num_blocks = max(1, min(required_blocks, max_blocks))

    block_index, masks = _bloom_filter_bits(F.col(entry_col), num_blocks)
    bloom_filter = materialize(
        entries.groupBy(block_index.alias("number"))
        .agg(F.array(*map(F.bit_or, masks)).alias("words"))
        .select(F.struct("number", "words").alias(block_col))
    )
    block_index, masks = _bloom_filter_bits(F.col(join_key), num_blocks)
    bit_checks = (
        F.col(block_col)["words"][i].bitwiseAND(mask) != 0
        for i, mask in enumerate(masks)
    )
    is_candidate = F.coalesce(
        reduce(and_, bit_checks, F.col(join_key).isNotNull()), F.lit(False)
    )
    probed_df = pages.withColumn(join_key, canonical).join(
        F.broadcast(bloom_filter), block_index == F.col(block_col)["number"], "left"
    )
    unmatched_df = probed_df.where(~is_candidate).withColumn("listed", F.lit(False))
    candidates_df = (
        probed_df.where(is_candidate)
        .join(entries.hint("shuffle_hash"), F.col(join_key) == F.col(entry_col), "left")
        .withColumn("listed", F.col(entry_col).isNotNull())
    )
    return unmatched_df.drop(join_key, block_col).union(
        candidates_df.drop(join_key, block_col, entry_col)
    )


def url_host(url: Column) -> Column:
    """Extract the host, including any user info and port, with A-Z lowercased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path without normalizing it."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, default ports, leading ``www.``, fragment, duplicate and trailing
    slashes, trailing index file and tracking parameters. Remaining query parameters are sorted. In
    the path, percent escapes are decoded and ``.`` and ``..`` segments are resolved.
    """
    url = F.trim(url)
    host = F.regexp_replace(
        url_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:80|:443|:)?\z", ""
    )
    decoded_path = F.regexp_replace(_percent_decode(url_path(url)), r"/\.?(?=/)", "")
    path = F.regexp_replace(
        _resolve_parent_segments(decoded_path), r"/(\.|index\.(html?|php))?\z", ""
    )
    query = F.regexp_extract(url, r"(?s)^(?>.*?://)[^?#]*+\?([^#]*)", 1)
    parameters = F.filter(
        F.split(query, "&"), lambda p: (p != "") & ~p.rlike(_TRACKING_PARAMETER)
    )
    canonical_query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), canonical_query))


def _percent_decode(path: Column) -> Column:
    """Decode escapes except for ``%``, ``/`` and ``?``. Paths with invalid escapes are unchanged."""
    escaped = F.regexp_replace(
        F.regexp_replace(path, "%25", "%2525"), "%([23])[fF]", "%25$1F"
    )
    decoded = F.try_url_decode(F.regexp_replace(escaped, r"\+", "%2B"))
    is_valid_utf8 = ~decoded.contains("\N{REPLACEMENT CHARACTER}")
    return F.when(path.contains("%") & is_valid_utf8, decoded).otherwise(path)


def _resolve_parent_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*+\z", "")
        return F.when(segment == "/..", parent).otherwise(F.concat(acc, segment))

    resolved = F.aggregate(
        F.regexp_extract_all(path, F.lit("/[^/]*"), 0), F.lit(""), apply_segment
    )
    return F.when(path.contains("/.."), resolved).otherwise(path)


def _bloom_filter_bits(
    canonical: Column, num_blocks: int
) -> tuple[Column, list[Column]]:
    """Return a URL's block index and its bit mask for each word of that block."""
    bit_hash = F.xxhash64(F.lit(1), canonical)
    one = F.lit(1).cast("long")
    shifts = (
        F.shiftright(bit_hash, 6 * word).bitwiseAND(63)
        for word in range(_WORDS_PER_BLOCK)
    )
    masks = [F.call_function("shiftleft", one, shift.cast("int")) for shift in shifts]
    return F.pmod(F.xxhash64(canonical), F.lit(num_blocks)), masks
