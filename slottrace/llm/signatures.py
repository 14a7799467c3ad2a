"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006) for exact set-similarity joins.

Two sets with a Jaccard similarity of at least t differ in at most ``size * (1 - t) / t`` elements,
where ``size`` is that of the smaller set. Sizes are bucketed into bands, and a pair is matched in
the band of its smaller set. Each band splits the element domain into partitions, and each partition
into three parts. A set gets one signature per pair of parts in a partition, by hashing its elements
in those parts. One differing element changes two of a partition's three signatures, and it takes
two to change all three. Each band therefore has more than half as many partitions as the maximum
number of differences, which guarantees that similar sets share a signature.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from slottrace.llm.arrays import RaggedArray, concat_ranges, splitmix64

PARTS = 3

_MIN_BAND_RATIO = Fraction(3, 2)
_MAX_SET_SIZE = 2**31


@dataclass(frozen=True)
class Signatures:
    """One entry per signature. The lowest bit of ``value`` distinguishes a set's two bands.

    Similar sets share more than ``spare`` signatures in the band where they are matched, so prefix
    filtering may drop each set's last ``spare`` signatures per band, under any global ordering.
    """

    row: np.ndarray
    value: np.ndarray
    spare: np.ndarray


def band_upper_bounds(threshold: Fraction) -> np.ndarray:
    """Return each band's maximum set size. Similar sets fall in the same or adjacent bands."""
    ratio = max(_MIN_BAND_RATIO, 1 / threshold)
    upper_bounds = [0]
    while upper_bounds[-1] < _MAX_SET_SIZE:
        upper_bounds.append(int((upper_bounds[-1] + 1) * ratio))
    return np.array(upper_bounds)


def compute_signatures(sets: RaggedArray, threshold: Fraction) -> Signatures:
    """Compute signatures for sets of 64-bit hashes.

    Each set gets signatures for its own band, and for the band below if that could contain a
    similar set. Empty sets have no signatures.
    """
    numerator, denominator = threshold.as_integer_ratio()
    upper_bounds = band_upper_bounds(threshold)
    sizes = sets.lengths
    primary_band = np.searchsorted(upper_bounds, sizes)
    nonempty_rows = np.flatnonzero(sizes)
    lower_band_rows = nonempty_rows[
        sizes[nonempty_rows] * numerator
        <= upper_bounds[primary_band[nonempty_rows] - 1] * denominator
    ]
    rows = np.concatenate([nonempty_rows, lower_band_rows])
    bands = np.concatenate(
        [primary_band[nonempty_rows], primary_band[lower_band_rows] - 1]
    )

    # Partitions beyond the minimum provide spare signatures, especially for short texts.
    diff_bound = upper_bounds[bands] * (denominator - numerator) // numerator + 1
    num_partitions = np.ceil(diff_bound / 2 + 2 * np.sqrt(diff_bound)).astype(np.int64)
    max_diffs = (
        np.minimum(sizes[rows], upper_bounds[bands])
        * (denominator - numerator)
        // numerator
    )
    max_mismatches = max_diffs + (PARTS - 2) * np.minimum(max_diffs, num_partitions)
    num_parts = PARTS * num_partitions

    part_sums = _part_sums(sets.take(rows), num_parts).reshape(-1, PARTS)
    pair_sums = (part_sums.sum(axis=1, keepdims=True) - part_sums).ravel()
    salts = splitmix64(concat_ranges(bands << 40, num_parts))
    values = splitmix64(pair_sums + salts).view(np.int64) & ~1 | np.repeat(
        bands & 1, num_parts
    )
    return Signatures(
        np.repeat(rows, num_parts),
        values,
        np.repeat(num_parts - max_mismatches - 1, num_parts),
    )


def _part_sums(sets: RaggedArray, num_parts: np.ndarray) -> np.ndarray:
    """Sum each set's elements by part, as a fingerprint of the elements in that part."""
    set_indices = sets.owners
    part_indices = (sets.values % num_parts.astype(np.uint64)[set_indices]).view(
        np.int64
    )
    sums = np.zeros(num_parts.sum(), np.uint64)
    np.add.at(
        sums,
        (np.cumsum(num_parts) - num_parts)[set_indices] + part_indices,
        sets.values,
    )
    return sums
