"""Test the quality and toxicity classifiers: numerics, holdout accuracy and edge cases."""

import shutil
import zlib
from random import Random

import numpy as np
import pandas as pd
import pytest

from slottrace.llm import additive_model, queries
from slottrace.llm.quality import drop_low_quality, quality_score, train_quality
from slottrace.llm.recurrent import ForwardPass, init_weights
from slottrace.llm.toxicity import TrainingConfig, toxicity_score, train_toxicity
from tests.llm.support import DOCUMENT_SCHEMA, generate_text

LABEL_SCHEMA = "doc_id long, label int"


def make_labelled_dfs(spark, examples):
    documents = [(i, text) for i, (text, _) in enumerate(examples)]
    labels = [(i, label) for i, (_, label) in enumerate(examples)]
    return spark.createDataFrame(documents, DOCUMENT_SCHEMA), spark.createDataFrame(
        labels, LABEL_SCHEMA
    )


def scores(spark, score_col, texts):
    documents_df = spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)
    return [row[0] for row in documents_df.select(score_col).collect()]


def test_pairwise_terms_capture_feature_interactions():
    features = np.random.default_rng(0).normal(size=(4000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)

    def fit_and_evaluate(num_pairs):
        model = additive_model.fit(
            features[:3000],
            labels[:3000],
            additive_model.BoostingConfig(pairs=num_pairs),
        )
        return (
            model,
            ((model.probabilities(features[3000:]) > 0.5) == labels[3000:]).mean(),
        )

    (_, baseline_accuracy), (model, accuracy) = fit_and_evaluate(0), fit_and_evaluate(1)
    assert baseline_accuracy < 0.6 and accuracy > 0.9
    assert model.terms[-1].features == (1, 3)


def test_gradients_match_finite_differences_and_padding_is_ignored():
    rng = np.random.default_rng(0)
    weights = {n: rng.normal(size=w.shape) for n, w in init_weights(3, 2, rng).items()}
    inputs = rng.normal(size=(5, 2, 3))
    mask = np.arange(5)[:, None] < [5, 3]
    forward_pass = ForwardPass(weights, inputs, mask)
    assert forward_pass.logits[1] == pytest.approx(
        ForwardPass(weights, inputs[:3, 1:], mask[:3, 1:]).logits[0]
    )

    weight_grads, input_grads = forward_pass.gradients(np.ones(2))
    for values, gradient in [
        (inputs, input_grads),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            delta = (
                ForwardPass(weights, inputs, mask).logits.sum()
                - forward_pass.logits.sum()
            )
            values[index] -= 1e-6
            assert delta / 1e-6 == pytest.approx(gradient[index], abs=1e-4)


def test_quality_score_uses_full_text(spark):
    rng = Random(0)
    high_quality = [(generate_text(rng, rng.randint(20, 300)), 1) for _ in range(150)]
    # The low-quality examples are synthetic.
    low_quality = [(text.replace(" ", "### "), 0) for text, _ in high_quality[:40]] + [
        (None, 0),
        ("", None),
    ]
    documents_df, labels_df = make_labelled_dfs(spark, high_quality + low_quality)
    model = train_quality(documents_df.union(documents_df), labels_df)
    noisy_text = generate_text(rng, 5000) + generate_text(rng, 50_000).replace(
        " ", "### "
    )
    clean_score, noisy_score, empty_score, null_score = scores(
        spark, quality_score(model), [high_quality[0][0], noisy_text, "", None]
    )
    assert (
        clean_score > 0.9 and noisy_score < 0.3 and 0 <= empty_score == null_score <= 1
    )
    assert drop_low_quality(documents_df.where("doc_id < 190"), model).count() == 150


def test_detects_toxicity_in_any_window_and_unseen_word_forms(spark):
    rng = Random(0)

    # The toxic words are synthetic.
    def make_toxic_text(words_before, words_after, suffixes):
        return f"{generate_text(rng, words_before)} grobnik{rng.choice(suffixes)} {generate_text(rng, words_after)}"

    examples = [(generate_text(rng, rng.randint(5, 200)), 0) for _ in range(200)] + [
        (None, 1)
    ]
    examples += [
        (make_toxic_text(*rng.choices(range(100), k=2), "aeos"), 1) for _ in range(80)
    ]
    model = train_toxicity(
        *make_labelled_dfs(spark, examples), TrainingConfig(steps_per_pass=25)
    )
    texts = [
        make_toxic_text(30_000, 0, "a"),
        make_toxic_text(0, 90, "e"),
        make_toxic_text(63, 70, ["ish"]),
    ]
    texts += [generate_text(rng, 30_000), texts[1], "", None]
    *toxic_scores, clean_score, duplicate_score, empty_score, null_score = scores(
        spark, toxicity_score(model), texts
    )
    assert min(toxic_scores) >= 0.7 > clean_score
    assert (duplicate_score, empty_score, null_score) == (toxic_scores[1], 0, 0)


def test_empty_training_set_gives_default_scores(spark):
    documents_df, labels_df = make_labelled_dfs(spark, [])
    texts = ["some words", None]
    assert scores(
        spark, quality_score(train_quality(documents_df, labels_df)), texts
    ) == [0.5, 0.5]
    assert scores(
        spark, toxicity_score(train_toxicity(documents_df, labels_df)), texts
    ) == [0, 0]


@pytest.mark.parametrize(
    "score, holdout, least",
    [
        (queries.quality_scores, queries.QUALITY_HOLDOUT, 0.97),
        (queries.toxicity_scores, queries.TOXICITY_HOLDOUT, 0.93),
    ],
)
def test_holdout_predictions_are_accurate_despite_flipped_holdout_labels(
    spark, corpus, tmp_path, score, holdout, least
):
    labels = pd.read_parquet(f"{corpus}/labels.parquet")
    is_holdout = labels.doc_id.map(
        lambda i: zlib.crc32(str(i).encode()) % holdout.folds == holdout.fold
    )
    flipped_labels = labels.assign(
        **{holdout.label: labels[holdout.label] ^ is_holdout.astype(int)}
    )
    flipped_labels.to_parquet(tmp_path / "labels.parquet")
    shutil.copy(f"{corpus}/documents.parquet", tmp_path)
    training_ids = {
        row.doc_id for row in holdout.training_labels(spark, str(tmp_path)).collect()
    }
    assert training_ids == set(labels.doc_id[~is_holdout])

    predictions = labels.merge(score(spark, str(tmp_path)).toPandas())
    assert (predictions.held_out == is_holdout).all() and predictions.score.between(
        0, 1
    ).all()
    assert (predictions.predicted == predictions[holdout.label])[
        is_holdout
    ].mean() >= least
