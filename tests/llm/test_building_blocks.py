"""Test tokenization, windows, running totals, sampling and components against plain Python."""

import re
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slottrace.llm import words
from slottrace.llm.arrays import RaggedArray
from slottrace.llm.frames import sample_labelled_texts, with_running_total, materialize
from slottrace.llm.links import connected_components
from tests.llm.support import DOCUMENT_SCHEMA

TEXTS = st.lists(st.text("aB9 \t\n\x0b\x00\x1c,_é\xa0İ漢", max_size=30), max_size=6)
property_settings = settings(deadline=None, database=None)


def decode_tokens(tokens):
    return [
        tokens.vocabulary.take(tokens.ids[row]).to_pylist()
        for row in range(len(tokens.ids))
    ]


@property_settings
@given(TEXTS)
def test_tokenizers_match_reference_regexes(texts):
    sliced = pa.array(["before", *texts, "after"])[1:-1]
    lowercased = [text.encode().lower().decode() for text in texts]
    simple_pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    assert decode_tokens(words.tokenize_whitespace(sliced)) == [
        re.findall(r"[^ \t-\r]+", t) for t in texts
    ]
    assert decode_tokens(words.tokenize_simple(sliced)) == list(
        map(simple_pattern.findall, lowercased)
    )


@property_settings
@given(TEXTS)
def test_distinct_tokens_have_distinct_hashes(texts):
    tokens = words.tokenize_whitespace(pa.array(texts, pa.string()))
    assert len(set(tokens.vocabulary_hashes())) == len(tokens.vocabulary)


def test_unicode_tokenizer_normalizes_case_form_and_punctuation():
    texts = pa.array(["«Straße»—CAFÉ, ﬁn 漢字", "STRASSE café fin… 漢 字", "", "…"])
    normalized = ["strasse", "café", "fin", "漢", "字"]
    assert decode_tokens(words.tokenize_unicode(texts)) == [
        normalized,
        normalized,
        [],
        [],
    ]


def test_batching_does_not_split_texts(monkeypatch):
    monkeypatch.setattr(words, "SLICE_BYTES", 10)
    texts = ["abc", "", "d" * 35, "efghi", "jklmnop", "q"]
    batches = list(words.iter_text_batches(pa.array(texts)))
    assert len(batches) > 2
    assert [text for _, batch in batches for text in batch.to_pylist()] == texts
    assert all(batch[0].as_py() == texts[start] for start, batch in batches)


def test_windows_reach_the_end_of_every_row():
    row_indices, windows = RaggedArray.of_lengths(np.arange(11), [9, 0, 2]).windows(
        size=4, stride=3
    )
    assert row_indices.tolist() == [0, 0, 0, 1, 2]
    expected = [[0, 1, 2, 3], [3, 4, 5, 6], [5, 6, 7, 8], [], [9, 10]]
    assert [windows[i].tolist() for i in range(len(windows))] == expected


def test_running_totals_are_exact_for_skewed_and_null_keys(spark):
    key = F.when(F.col("id") % 3 == 0, "hot").alias("key")
    df = spark.range(900).select(key, F.xxhash64("id").alias("draw"), "id")
    rows = sorted(
        with_running_total(df, "key", "draw", "id").collect(), key=lambda row: row.draw
    )
    for key_value in ("hot", None):
        group = [row for row in rows if row.key == key_value]
        assert [row.before + row.id for row in group] == list(
            accumulate(row.id for row in group)
        )
    assert len(rows) == 900


def test_sampling_respects_limits_and_excludes_invalid_labels(spark):
    texts = [(i, f"text {i:05}") for i in range(100)] + [
        (100, "text 00000"),
        (101, "x" * 999),
    ]
    labels = [(i, int(i < 3)) for i in range(102)] + [
        (1, 0),
        (2, None),
        (2, 7),
        (500, 1),
    ]
    documents_df = spark.createDataFrame(texts + texts[:1], DOCUMENT_SCHEMA)
    labels_df = spark.createDataFrame(labels, "doc_id long, label int")
    sample = sample_labelled_texts(
        documents_df, labels_df, rows_per_class=20, bytes_per_class=75
    ).collect()
    assert sorted(row.text for row in sample if row.label) == [
        "text 00000",
        "text 00002",
    ]
    assert sum(not row.label for row in sample) == 7


def test_connected_components_merge_across_partitions(spark):
    chain = Random(1).sample(range(-50, 1000), 300)
    edges = list(zip(chain, chain[1:])) + [(2100, leaf) for leaf in range(2000, 2101)]
    edges_df = materialize(spark.createDataFrame(edges, "id long, root long"))
    actual = connected_components(edges_df, links_per_task=150).collect()
    expected = [(node, min(chain)) for node in chain if node != min(chain)]
    assert sorted(actual) == sorted(
        expected + [(node, 2000) for node in range(2001, 2101)]
    )
