"""A toxicity classifier: a bidirectional GRU with attention over words and their characters.

A text is cut into overlapping windows of words. All windows are scored, and the text takes the
highest score, so a toxic passage counts as much at the end of a book as on its own. A word enters
the network as its own embedding and as the max-pooled embeddings of its character n-grams, which
carry over to inflected and misspelt forms.

Labels mark documents, not windows. So each pass of training takes the window of each document that
the network finds most toxic. To learn from few examples, one component of every embedding starts
at the evidence that the training counts hold for its word or n-gram.

The network is trained in the application on a bounded sample, and scores on the executors without a
shuffle. Nothing but the text is an input. A text without words, or null, scores 0, and so does
every text if the sample lacks one of the labels. Equal texts get equal scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from slottrace.llm.arrays import RaggedArray, hash_ngrams, splitmix64, sigmoid
from slottrace.llm.frames import sample_labelled_texts
from slottrace.llm.recurrent import Adam, ForwardPass, Weights, init_weights
from slottrace.llm.words import (
    TokenizedTexts,
    tokenize_unicode,
    map_text_batches,
    sanitize_utf8,
    utf8_bytes,
)

TOXICITY_THRESHOLD = 0.7

_WINDOW_BATCH_SIZE = 256
_MIN_DOCUMENT_FREQUENCY = 3


@dataclass(frozen=True)
class TrainingConfig:
    """The shape of the network, and the bounds of the sample that it learns from."""

    rows_per_class: int = 4000
    bytes_per_class: int = 4 * 2**20
    window_words: int = 64
    stride_words: int = 48
    gram_characters: int = 5
    vocabulary: int = 8192
    embedding_size: int = 8
    units: int = 12
    passes: int = 3
    steps_per_pass: int = 50
    batch_windows: int = 64
    learning_rate: float = 0.01
    embedding_rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class Embedding:
    """A vector for each known hash, and a last one for all others."""

    known: pd.Index
    vectors: np.ndarray

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """The row of ``vectors`` for each hash."""
        return self.known.get_indexer(hashes) % len(self.vectors)


@dataclass(frozen=True)
class ToxicityModel:
    """The embeddings and the network."""

    settings: TrainingConfig
    words: Embedding
    grams: Embedding
    weights: Weights

    def scores(self, texts: pa.StringArray) -> np.ndarray:
        """The score of each text's most toxic window."""
        words = tokenize_unicode(texts)
        text, windows = words.ids.windows(
            self.settings.window_words, self.settings.stride_words
        )
        logits = self.window_logits(self.embed(*self.encode(words)), windows)
        highest = RaggedArray.of_lengths(logits, np.bincount(text)).reduce(np.maximum)
        # The network's last digits depend on where in a batch a window stands.
        return np.where(words.ids.lengths > 0, sigmoid(highest), 0.0).round(4)

    def encode(self, words: TokenizedTexts) -> tuple[np.ndarray, RaggedArray]:
        """The embedding rows of each distinct word, and of its character n-grams."""
        grams = _char_ngrams(words.vocabulary, self.settings.gram_characters)
        gram_rows = RaggedArray(self.grams.rows(grams.values), grams.offsets)
        return self.words.rows(words.vocabulary_hashes()), gram_rows

    def embed(self, word_rows: np.ndarray, gram_rows: RaggedArray) -> np.ndarray:
        """The network's input for each encoded word."""
        spelling = gram_rows.through(self.grams.vectors).reduce(np.maximum)
        return np.hstack([self.words.vectors[word_rows], spelling])

    def window_logits(self, inputs: np.ndarray, windows: RaggedArray) -> np.ndarray:
        """Run the network over ``windows`` of rows of ``inputs``, in batches of like length."""
        logits = np.empty(len(windows))
        by_length = np.argsort(windows.lengths, kind="stable")
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch = by_length[start : start + _WINDOW_BATCH_SIZE]
            logits[batch] = ForwardPass(
                self.weights, *_pad_windows(inputs, windows.take(batch))
            ).logits
        return logits


def train_toxicity(
    documents: DataFrame, labels: DataFrame, settings: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Learn from ``labels`` of ``doc_id`` and ``label``, where 1 is toxic."""
    sample = sample_labelled_texts(
        documents, labels, settings.rows_per_class, settings.bytes_per_class
    )
    table = sample.withColumn("text", sanitize_utf8("text")).toArrow()
    table = table.sort_by([("draw", "ascending"), ("label", "ascending")])
    texts = table["text"].cast(pa.string()).combine_chunks()
    return fit(texts, table["label"].to_numpy(), settings)


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """From 0 to 1, how toxic the worst passage of the column ``text`` is."""
    return map_text_batches(lambda texts: pa.array(model.scores(texts)), "double", text)


def fit(
    texts: pa.StringArray,
    labels: np.ndarray,
    settings: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on texts in memory."""
    words = tokenize_unicode(texts)
    fresh = np.flatnonzero(_non_duplicate_mask(words, labels))
    words = TokenizedTexts(words.vocabulary, words.ids.take(fresh))
    toxic = labels[fresh] == 1
    random = np.random.default_rng(settings.seed)
    hashes = words.vocabulary_hashes()
    whole_words = RaggedArray(hashes, np.arange(len(hashes) + 1))
    grams = _char_ngrams(words.vocabulary, settings.gram_characters)
    model = ToxicityModel(
        settings,
        _init_embedding(whole_words, words.ids, toxic, settings, random),
        _init_embedding(grams, words.ids, toxic, settings, random),
        init_weights(2 * settings.embedding_size, settings.units, random),
    )
    if toxic.all() or not toxic.any():
        model.weights["output_bias"][:] = -np.inf
        return model

    text, windows = words.ids.windows(settings.window_words, settings.stride_words)
    encoded = model.encode(words)
    evidence = model.embed(*encoded)[:, :: settings.embedding_size].sum(axis=1)
    suspicion = windows.through(evidence).reduce(np.add)
    optimiser = Adam(settings.learning_rate)
    clean_windows = np.flatnonzero(~toxic[text])
    for number in range(settings.passes):
        if number:
            suspicion = model.window_logits(model.embed(*encoded), windows)
        worst = np.lexsort((suspicion, text))[np.cumsum(np.bincount(text)) - 1]
        pools = [worst[toxic], worst[~toxic], worst[~toxic], clean_windows]
        for _ in range(settings.steps_per_pass):
            drawn = [
                random.choice(pool, settings.batch_windows // len(pools))
                for pool in pools
            ]
            batch = np.concatenate(drawn)
            _train_step(
                model, optimiser, *encoded, windows.take(batch), toxic[text[batch]]
            )
    return model


def _train_step(
    model: ToxicityModel,
    optimiser: Adam,
    word_rows: np.ndarray,
    gram_rows: RaggedArray,
    windows: RaggedArray,
    toxic: np.ndarray,
) -> None:
    """One step down the cross-entropy of a batch, for the network and the embeddings in use."""
    word_rows = word_rows[windows.values]
    gram_rows = gram_rows.take(windows.values)
    inputs = model.embed(word_rows, gram_rows)
    steps, present = _pad_windows(
        inputs, RaggedArray(np.arange(len(inputs)), windows.offsets)
    )
    run = ForwardPass(model.weights, steps, present)
    by_weights, by_steps = run.gradients((sigmoid(run.logits) - toxic) / len(windows))
    optimiser.descend(model.weights, by_weights)

    change = -model.settings.embedding_rate * by_steps.swapaxes(0, 1)[present.T]
    for_words, for_spelling = np.hsplit(change, 2)
    word = gram_rows.owners
    pooled = model.grams.vectors[gram_rows.values] == np.hsplit(inputs, 2)[1][word]
    np.add.at(model.words.vectors, word_rows, for_words)
    np.add.at(model.grams.vectors, gram_rows.values, for_spelling[word] * pooled)


def _pad_windows(
    inputs: np.ndarray, windows: RaggedArray
) -> tuple[np.ndarray, np.ndarray]:
    """The inputs of ``windows`` by time and window, and which of them are no padding."""
    time = np.arange(windows.lengths.max(initial=1))[:, None]
    present = time < windows.lengths
    if not present.any():
        return np.zeros((*present.shape, inputs.shape[1]), inputs.dtype), present
    rows = windows.values.take(windows.offsets[:-1] + time, mode="clip")
    return inputs.take(rows, axis=0), present


def _char_ngrams(vocabulary: pa.StringArray, size: int) -> RaggedArray:
    """The n-grams of each word, with a space on either side to mark its ends."""
    marked = pc.binary_join_element_wise("", vocabulary, "", " ")
    wide = utf8_bytes(marked).values.tobytes().decode().encode("utf-32-le")
    characters = splitmix64(np.frombuffer(wide, "<u4"))
    return hash_ngrams(
        RaggedArray.of_lengths(characters, pc.utf8_length(marked).to_numpy()), size
    )


def _non_duplicate_mask(words: TokenizedTexts, labels: np.ndarray) -> np.ndarray:
    """Which texts are no near copy of earlier ones with their label.

    Many copies of one toxic text would make all its words look toxic.
    """
    phrases = hash_ngrams(words.hashes(), 3).distinct()
    seen = pd.Index(
        phrases.values + labels[phrases.owners].astype(np.uint64)
    ).duplicated()
    return 2 * phrases.where(seen).lengths < phrases.lengths


def _init_embedding(
    features: RaggedArray,
    texts: RaggedArray,
    toxic: np.ndarray,
    settings: TrainingConfig,
    random: np.random.Generator,
) -> Embedding:
    """Vectors for the commonest and the most telling ``features`` of the distinct words.

    The first component is the log of how much likelier a toxic text is to hold the feature. It is
    scaled down to nothing unless the likelihood ratio is more than so many features give by chance.
    """
    number, hashes = pd.factorize(features.values)
    numbered = RaggedArray(number, features.offsets)
    counts = np.zeros((2, len(hashes)))
    for text, label in enumerate(toxic.astype(int)):
        counts[label, numbered.take(texts[text]).values] += 1
    usable = counts.sum(axis=0) >= _MIN_DOCUMENT_FREQUENCY
    hashes, counts = hashes[usable], counts[:, usable]

    holders = counts.sum(axis=0)
    exposure = counts.sum(axis=1, keepdims=True) + 1
    expected = holders * exposure / exposure.sum()
    log_ratio = np.diff(np.log((counts + 0.5) / exposure), axis=0)[0].clip(min=0)
    surprise = (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0) * (
        log_ratio > 0
    )
    evidence = log_ratio * sigmoid(surprise - np.log1p(len(hashes)))

    half = settings.vocabulary // 2
    kept = np.union1d(
        *(np.argsort(-key, kind="stable")[:half] for key in (holders, surprise))
    )
    vectors = random.normal(0, 0.01, (len(kept) + 1, settings.embedding_size)).astype(
        np.float32
    )
    vectors[:, 0] = np.append(evidence[kept], 0)
    return Embedding(pd.Index(hashes[kept]), vectors)
