"""Detect benchmark contamination in training documents.

Benchmark items are indexed with BM25, with long items split into chunks. Each document is split
into passages with 50% overlap, so any chunk it contains fits entirely within one passage, and each
passage is used as a query. Retrieved items are then verified against the full document. A word in
an item is covered if it belongs to an n-gram of ``NGRAM_SIZE`` words that also occurs in the
document. Question and answer coverage are measured separately, so any text between them has no
effect. Matching ignores case, punctuation and Unicode normalization form.

Documents are never shuffled. A benchmark too large for one index is searched in several passes.

Null texts are treated as empty and match nothing. Items with fewer than ``NGRAM_SIZE`` words are
ignored because they could match by chance. Duplicate documents are checked independently, and
benchmark items are deduplicated.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slottrace.llm.arrays import RaggedArray, hash_ngrams
from slottrace.llm.bm25 import BM25Index
from slottrace.llm.frames import materialize
from slottrace.llm.words import tokenize_unicode, map_text_batches, sanitize_utf8

NGRAM_SIZE = 4

# A match with fewer covered words may just be a common phrase, unless it covers the whole item.
_MIN_DISTINCTIVE_WORDS = 8

_METRICS = ["score", "question_overlap", "answer_overlap"]
_LEAKS_TYPE = (
    f"array<struct<item_id: long, {', '.join(f'{name}: double' for name in _METRICS)}>>"
)
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64()} | dict.fromkeys(_METRICS, pa.float64()))
)


@dataclass(frozen=True)
class SearchConfig:
    """Retrieval and verification settings for the contamination search.

    A passage retrieves a chunk if it matches at least ``min_score`` of the chunk's BM25 weight. An
    item counts as leaked if at least ``min_overlap`` of its words are covered. ``index_bytes``
    limits the item text per index, and therefore the amount of data sent to the executors.
    """

    passage_words: int = 128
    min_score: float = 0.4
    min_overlap: float = 0.5
    index_bytes: int = 4 * 2**20


def find_leaks(
    documents: DataFrame, items: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add a ``leaks`` column listing the items found in ``text``, sorted by id, each with its best
    ``score`` and the covered fractions of its question and answer.

    ``items`` must have ``item_id`` (integer), ``question`` and ``answer`` columns. The overlap is
    null for a question or answer with no words.
    """
    previous_leaks = F.array().cast(_LEAKS_TYPE)
    for shard, leaks in enumerate(_iter_leak_columns(items, config)):
        if shard:
            documents = materialize(documents)
            previous_leaks = F.col("leaks")
        documents = documents.withColumn(
            "leaks", F.sort_array(F.concat(previous_leaks, leaks))
        )
    return documents


def drop_contaminated(
    documents: DataFrame, items: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the ``documents`` in which :func:`find_leaks` detects no benchmark items."""
    for shard, leaks in enumerate(_iter_leak_columns(items, config)):
        documents = (materialize(documents) if shard else documents).where(
            F.size(leaks) == 0
        )
    return documents


def to_completion_items(
    benchmark: DataFrame, answer_fraction: float = 0.25
) -> DataFrame:
    """Split each item's ``text`` into a question and an answer, using the last words as the answer."""
    words = F.regexp_extract_all(sanitize_utf8("text"), F.lit(r"\S+"), 0)
    question_length = F.ceil(F.size(words) * (1 - answer_fraction)).cast("int")
    return benchmark.select(
        "item_id",
        F.array_join(F.slice(words, 1, question_length), " ").alias("question"),
        F.array_join(F.slice(words, question_length + 1, F.size(words)), " ").alias(
            "answer"
        ),
    )


def _iter_leak_columns(items: DataFrame, config: SearchConfig) -> Iterator[Column]:
    """Split the benchmark into size-limited shards and yield a leaks column for each shard."""
    if (
        config.passage_words < 2 * NGRAM_SIZE
        or min(config.min_score, config.min_overlap) <= 0
    ):
        raise ValueError(
            f"a passage needs {2 * NGRAM_SIZE} words, and thresholds must be positive"
        )
    text_columns = [sanitize_utf8(name).alias(name) for name in ("question", "answer")]
    items = items.select(F.col("item_id").cast("long"), *text_columns).distinct()
    size = items.agg(
        F.sum(F.octet_length("question") + F.octet_length("answer") + 1)
    ).first()[0]
    num_shards = math.ceil((size or 1) / config.index_bytes)
    for shard in range(num_shards):
        shard_items = items.where(
            F.pmod(F.xxhash64(*items.columns), F.lit(num_shards)) == shard
        )
        yield map_text_batches(
            _BenchmarkIndex(shard_items.toArrow(), config).leaks, _LEAKS_TYPE, "text"
        )


class _BenchmarkIndex:
    """A shard of benchmark items and its BM25 index, for use in executor tasks."""

    def __init__(self, items: pa.Table, config: SearchConfig) -> None:
        self.search = config
        self.item_ids = items["item_id"].to_pylist()
        texts = pa.chunked_array(
            items["question"].chunks + items["answer"].chunks, pa.string()
        )
        interleaved_order = np.arange(2 * len(items)).reshape(2, -1).T.ravel()
        self.parts = (
            tokenize_unicode(texts.combine_chunks()).hashes().take(interleaved_order)
        )

        item_words = RaggedArray(self.parts.values, self.parts.offsets[::2])
        chunk_size = config.passage_words // 2
        item_indices, chunks = item_words.windows(chunk_size, chunk_size)
        # Chunks of similar length have similar weights, so sorting keeps block-max bounds tight.
        by_length = np.argsort(chunks.lengths, kind="stable")
        chunk_indices = by_length[chunks.lengths[by_length] >= NGRAM_SIZE]
        self.item_of_piece = item_indices[chunk_indices]
        self.index = BM25Index.build(chunks.take(chunk_indices), config.min_score)

    def leaks(self, texts: pa.StringArray) -> pa.Array:
        words = tokenize_unicode(texts)
        hashes = words.vocabulary_hashes()
        terms = words.ids.through(self.index.term_numbers(hashes))
        passage_to_doc, passages = terms.windows(
            self.search.passage_words, self.search.passage_words // 2
        )
        candidates: dict[int, dict[int, float]] = defaultdict(dict)
        for passage_idx, chunk_idx, score in sorted(
            self.index.search(passages), key=lambda hit: hit[2]
        ):
            candidates[passage_to_doc[passage_idx]][
                self.item_of_piece[chunk_idx]
            ] = score

        leaks: list[list[tuple]] = [[] for _ in range(len(texts))]
        for doc_idx, best_scores in candidates.items():
            leaks[doc_idx] += self._verified(best_scores, hashes[words.ids[doc_idx]])
        return pa.array(leaks, _LEAKS_ARROW_TYPE)

    def _verified(
        self, best_scores: dict[int, float], document: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the candidates confirmed in ``document``, reusing its sorted n-grams across items."""
        get_doc_ngrams = cache(partial(_sorted_runs, document))
        for item_idx, score in best_scores.items():
            masks = [
                _coverage_mask(self.parts[2 * item_idx + field], get_doc_ngrams)
                for field in (0, 1)
            ]
            num_covered = sum(mask.sum() for mask in masks)
            length = sum(map(len, masks))
            if num_covered >= max(
                self.search.min_overlap * length, min(length, _MIN_DISTINCTIVE_WORDS)
            ):
                overlaps = [mask.mean() if len(mask) else None for mask in masks]
                yield self.item_ids[item_idx], round(score, 6), *overlaps


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    return hash_ngrams(RaggedArray.of_lengths(words, [len(words)]), size).values


def _sorted_runs(words: np.ndarray, size: int) -> np.ndarray:
    return np.sort(_runs(words, size))


def _coverage_mask(
    word_hashes: np.ndarray, get_doc_ngrams: Callable[[int], np.ndarray]
) -> np.ndarray:
    """Return a mask of the words covered by a document's n-grams. A short input is one n-gram."""
    if not len(word_hashes):
        return np.zeros(0, bool)
    size = min(NGRAM_SIZE, len(word_hashes))
    ngrams = _runs(word_hashes, size)
    doc_ngrams = get_doc_ngrams(size)
    is_match = (
        doc_ngrams.take(np.searchsorted(doc_ngrams, ngrams), mode="clip") == ngrams
    )
    return np.convolve(is_match, np.ones(size, bool))
