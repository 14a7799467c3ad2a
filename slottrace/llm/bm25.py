"""A BM25 inverted index that uses block-max WAND to find all entries meeting a score threshold.

Each entry's weights are normalized to sum to 1, so a score is the fraction of the entry covered by
a query, and one threshold works for any entry length. The threshold is fixed, so block skipping
(Ding and Suel, 2011) can be vectorized across queries, with all cursors advancing in lockstep in
NumPy. The results match exhaustive scoring.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from slottrace.llm.arrays import RaggedArray

K1, B = 1.2, 0.75
BLOCK_ENTRIES = 8

# Block pruning assumes an entry's most frequent terms match without looking them up, up to this
# fraction of the threshold.
_GRANTED = 0.25
_BOUNDS_PER_BATCH = 2**18
_EPSILON = 1e-9


@dataclass(frozen=True)
class BM25Index:
    """Postings sorted by term and entry, with score upper bounds for each block of entries."""

    threshold: float
    terms: np.ndarray
    postings: np.ndarray
    weights: np.ndarray
    block_maxima: np.ndarray
    granted: np.ndarray
    rare_blocks: RaggedArray
    rare_maxima: RaggedArray

    @classmethod
    def build(cls, entries: RaggedArray, threshold: float) -> BM25Index:
        """Index ``entries``, each a non-empty row of word hashes."""
        entry_terms, term_freq = entries.tally()
        terms, term_ids, doc_freq = np.unique(
            entry_terms.values, return_inverse=True, return_counts=True
        )
        entry_ids = entry_terms.owners
        num_entries = len(entries)
        idf = np.log1p((num_entries - doc_freq + 0.5) / (doc_freq + 0.5))
        length_ratio = (
            entries.lengths[entry_ids] * num_entries / max(len(entries.values), 1)
        )
        weights = (
            idf[term_ids]
            * term_freq
            * (K1 + 1)
            / (term_freq + K1 * (1 - B + B * length_ratio))
        )
        weights /= np.bincount(entry_ids, weights)[entry_ids]

        freq_order = np.lexsort((-doc_freq[term_ids], entry_ids))
        cumulative_weights = np.empty(len(weights))
        cumulative_weights[freq_order] = np.cumsum(weights[freq_order]) - entry_ids
        is_rare = cumulative_weights > _GRANTED * threshold
        common_term_bounds = np.zeros(num_entries // BLOCK_ENTRIES + 1)
        np.maximum.at(
            common_term_bounds,
            entry_ids[~is_rare] // BLOCK_ENTRIES,
            cumulative_weights[~is_rare],
        )

        postings = term_ids * len(common_term_bounds) * BLOCK_ENTRIES + entry_ids
        order = np.argsort(postings)
        postings = postings[order]
        weights = weights[order]
        is_rare = is_rare[order]
        block_keys, block_sizes = np.unique(
            postings // BLOCK_ENTRIES, return_counts=True
        )
        maxima = RaggedArray.of_lengths(weights, block_sizes).reduce(np.maximum)
        rare_maxima = RaggedArray.of_lengths(weights * is_rare, block_sizes).reduce(
            np.maximum
        )
        block_term_ids, block_ids = np.divmod(block_keys, len(common_term_bounds))
        blocks_per_term = np.bincount(block_term_ids)
        return cls(
            threshold - _EPSILON,
            terms,
            postings,
            weights,
            np.repeat(maxima, block_sizes),
            common_term_bounds,
            RaggedArray.of_lengths(block_ids, blocks_per_term).where(rare_maxima > 0),
            RaggedArray.of_lengths(rare_maxima, blocks_per_term).where(rare_maxima > 0),
        )

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term ID for each word hash, or -1 if it is not in the index."""
        if not len(self.terms):
            return np.full(len(hashes), -1, np.int32)
        positions = np.searchsorted(self.terms, hashes).clip(max=len(self.terms) - 1)
        return np.where(self.terms[positions] == hashes, positions, -1).astype(np.int32)

    def search(self, queries: RaggedArray) -> list[tuple[int, int, float]]:
        """Return ``(query_id, entry_id, score)`` for every match that meets the threshold.

        Each query is a row of term IDs from :meth:`term_numbers`.
        """
        queries = queries.where(queries.values >= 0).distinct()
        batch_size = max(1, _BOUNDS_PER_BATCH // len(self.granted))
        hits = []
        for start in range(0, len(queries), batch_size):
            batch = queries.take(
                np.arange(start, min(start + batch_size, len(queries)))
            )
            query_ids, block_ids = self._live_blocks(batch)
            hits += self._walk(batch.take(query_ids), start + query_ids, block_ids)
        return hits

    def _live_blocks(self, queries: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, block) candidates whose score upper bound meets the threshold."""
        blocks = self.rare_blocks.take(queries.values)
        flat_indices = (
            np.repeat(queries.owners * len(self.granted), blocks.lengths)
            + blocks.values
        )
        maxima = self.rare_maxima.take(queries.values).values
        bounds = np.bincount(flat_indices, maxima, len(queries) * len(self.granted))
        return np.nonzero(
            bounds.reshape(len(queries), -1) + self.granted >= self.threshold
        )

    def _walk(
        self, terms: RaggedArray, query_ids: np.ndarray, block_ids: np.ndarray
    ) -> list[tuple[int, int, float]]:
        """Run WAND in each candidate block: find the pivot, advance the cursors to it, and score it."""
        candidate_ids = terms.owners
        block_starts = (
            terms.values.astype(np.int64) * len(self.granted) + block_ids[candidate_ids]
        ) * BLOCK_ENTRIES
        cursors = np.searchsorted(self.postings, block_starts)
        is_active = np.ones(len(terms), bool)
        hits = []
        while is_active.any():
            offsets = self.postings.take(cursors, mode="clip") - block_starts
            in_block = (
                is_active[candidate_ids]
                & (cursors < len(self.postings))
                & (offsets < BLOCK_ENTRIES)
            )
            candidate_ids = candidate_ids[in_block]
            block_starts = block_starts[in_block]
            cursors = cursors[in_block]
            offsets = offsets[in_block]
            num_bounds = len(terms) * BLOCK_ENTRIES
            bounds = np.bincount(
                candidate_ids * BLOCK_ENTRIES + offsets,
                self.block_maxima[cursors],
                num_bounds,
            )
            meets_threshold = (
                bounds.reshape(-1, BLOCK_ENTRIES).cumsum(axis=1) >= self.threshold
            )
            is_active = meets_threshold[:, -1]
            pivots = meets_threshold.argmax(axis=1)

            pivot_postings = block_starts + pivots[candidate_ids]
            before_pivot = offsets < pivots[candidate_ids]
            cursors[before_pivot] = np.searchsorted(
                self.postings, pivot_postings[before_pivot]
            )
            at_pivot = self.postings.take(cursors, mode="clip") == pivot_postings
            scores = np.bincount(
                candidate_ids[at_pivot], self.weights[cursors[at_pivot]], len(terms)
            )
            matches = np.flatnonzero(scores >= self.threshold)
            entry_ids = block_ids[matches] * BLOCK_ENTRIES + pivots[matches]
            hits += zip(
                query_ids[matches].tolist(),
                entry_ids.tolist(),
                scores[matches].tolist(),
            )
            cursors += at_pivot
        return hits
