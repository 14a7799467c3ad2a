"""Document quality classification with an additive model over full-text statistics.

Features are computed on the executors and collected only for a bounded sample of labelled
documents. The driver fits the model's lookup tables and sends them back to the executors for
scoring. Text is the only input, and the same features are used for every language.

Null text is scored as an empty string, and identical texts get identical scores. If either class is
missing from the training data, every text gets the smoothed prior for label 1, which is 0.5 when
there are no examples at all.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from slottrace.llm.additive_model import AdditiveModel, BoostingConfig, fit
from slottrace.llm.arrays import RaggedArray, hash_ngrams
from slottrace.llm.frames import sample_labelled_texts
from slottrace.llm.words import map_text_batches, tokenize_whitespace, utf8_bytes

ROWS_PER_CLASS = 20_000
MIN_SCORE = 0.3

_BYTE_CLASSES = {
    "control": bytes(range(32)) + b"\x7f",
    "space": b" \t\r\n",
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "symbol": string.punctuation.encode(),
    "pause": b".,;:",
    "exclamation": b"!?",
    "beyond_ascii": bytes(range(128, 256)),
}

# A byte listed in several classes is assigned to the last one.
_CLASS_OF_BYTE = bytes(
    max(
        class_id
        for class_id, members in enumerate(_BYTE_CLASSES.values())
        if byte in members
    )
    for byte in range(256)
)


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_class: int = ROWS_PER_CLASS,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train a classifier on ``labels`` (``doc_id``, ``label``), where 1 means high quality.

    At most ``rows_per_class`` documents are sampled per label.
    """

    def extract_features(texts: pa.StringArray) -> pa.Array:
        return pa.array(list(_build_feature_matrix(texts)), pa.list_(pa.float64()))

    features = map_text_batches(extract_features, "array<double>", "text").alias(
        "features"
    )
    sample = sample_labelled_texts(documents, labels, rows_per_class)
    table = sample.select("draw", "label", features).toArrow()
    table = table.sort_by([("draw", "ascending"), ("label", "ascending")])
    feature_matrix = RaggedArray.from_arrow(table["features"]).values.reshape(
        len(table), len(feature_names())
    )
    return fit(feature_matrix, table["label"].to_numpy(), boosting)


def quality_score(model: AdditiveModel, text_col: str = "text") -> Column:
    """Return the predicted probability that the text in ``text_col`` is high quality."""

    def score_batch(texts: pa.StringArray) -> pa.Array:
        return pa.array(model.probabilities(_build_feature_matrix(texts)))

    return map_text_batches(score_batch, "double", text_col)


def drop_low_quality(
    documents: DataFrame, model: AdditiveModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep only the ``documents`` with a quality score of at least ``min_score``."""
    return documents.where(quality_score(model) >= min_score)


def feature_names() -> list[str]:
    """Return the feature names, ordered by the feature indices used in a model's terms."""
    return list(compute_text_statistics(pa.array([""])))


def compute_text_statistics(texts: pa.StringArray) -> dict[str, np.ndarray]:
    """Compute character, word, repetition and line statistics for each text."""
    return _byte_statistics(texts) | _word_statistics(texts) | _line_statistics(texts)


def _build_feature_matrix(texts: pa.StringArray) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values())).astype(
        np.float64
    )


def _row_means(rows: RaggedArray) -> np.ndarray:
    return rows.reduce(np.add) / np.maximum(rows.lengths, 1)


def _duplicate_ratio(rows: RaggedArray) -> np.ndarray:
    return (rows.lengths - rows.distinct().lengths) / np.maximum(rows.lengths, 1)


def _byte_statistics(texts: pa.StringArray) -> dict[str, np.ndarray]:
    text_bytes = utf8_bytes(texts)
    n_classes = len(_BYTE_CLASSES)
    bin_ids = np.repeat(np.arange(len(texts)) * n_classes, text_bytes.lengths)
    bin_ids += np.frombuffer(
        text_bytes.values.tobytes().translate(_CLASS_OF_BYTE), np.uint8
    )
    counts = np.bincount(bin_ids, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    ratios = counts.T / np.maximum(text_bytes.lengths, 1)
    return {f"{name}_bytes": ratio for name, ratio in zip(_BYTE_CLASSES, ratios)}


def _word_statistics(texts: pa.StringArray) -> dict[str, np.ndarray]:
    tokens = tokenize_whitespace(texts)
    vocab_bytes = utf8_bytes(tokens.vocabulary)
    is_letter = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
    letter_counts = vocab_bytes.through(is_letter).reduce(np.add)
    token_lengths = pc.utf8_length(tokens.vocabulary).to_numpy()
    distinct, counts = tokens.ids.tally()
    max_frequency = RaggedArray(counts, distinct.offsets).reduce(np.maximum)
    n_tokens = np.maximum(tokens.ids.lengths, 1)
    hashes = tokens.hashes()
    return {
        "words": tokens.ids.lengths,
        "word_length": _row_means(tokens.ids.through(token_lengths)),
        "longest_word": tokens.ids.through(token_lengths).reduce(np.maximum),
        "short_words": _row_means(
            tokens.ids.through((token_lengths <= 3) & (letter_counts > 0))
        ),
        "words_without_letters": _row_means(tokens.ids.through(letter_counts == 0)),
        "words_of_only_letters": _row_means(
            tokens.ids.through(letter_counts == vocab_bytes.lengths)
        ),
        "repeated_words": (tokens.ids.lengths - distinct.lengths) / n_tokens,
        "commonest_word": np.maximum(max_frequency - 1, 0) / n_tokens,
        "repeated_pairs": _duplicate_ratio(hash_ngrams(hashes, 2)),
        "repeated_phrases": _duplicate_ratio(hash_ngrams(hashes, 5)),
    }


def _line_statistics(texts: pa.StringArray) -> dict[str, np.ndarray]:
    raw_lines = pc.split_pattern(texts, "\n")
    encoded = pc.ascii_trim_whitespace(raw_lines.flatten()).dictionary_encode()
    lines = RaggedArray.of_lengths(
        encoded.indices.to_numpy(), raw_lines.value_lengths().to_numpy()
    )
    line_lengths = pc.binary_length(encoded.dictionary).to_numpy()
    lines = lines.where(line_lengths[lines.values] > 0)
    last_chars = pc.utf8_slice_codeunits(encoded.dictionary, -1)
    ends_sentence = pc.is_in(last_chars, pa.array(list('.!?"”。'))).to_numpy(
        zero_copy_only=False
    )
    return {
        "line_length": _row_means(lines.through(line_lengths)),
        "finished_lines": _row_means(lines.through(ends_sentence)),
        "repeated_lines": _duplicate_ratio(lines),
    }
