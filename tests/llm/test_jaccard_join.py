"""Test the Jaccard join against a brute-force baseline and check its signature overlap guarantee."""

from fractions import Fraction
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from slottrace.llm import jaccard_join, queries
from slottrace.llm.arrays import RaggedArray
from slottrace.llm.jaccard_join import drop_near_duplicates, find_similar_documents
from slottrace.llm.signatures import compute_signatures
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    brute_force_components,
    replace_random_words,
    generate_text,
    run_reference_sql,
)


def compute_shingles(text, size):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def make_edge_case_texts():
    rng = Random(3)
    base = generate_text(rng, 200)
    boilerplate = generate_text(rng, 80)
    long_text = generate_text(rng, 30_000)
    texts = [None, "", " \n", None, "one", "ONE", "one two", "one\ttwo ", "É", "é"]
    texts += [base] * 60 + [
        replace_random_words(rng, base, rng.randint(1, 7)) for _ in range(80)
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(1, 40))}" for _ in range(60)
    ]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 100),
        long_text[: len(long_text) // 2] + generate_text(rng, 15_000),
    ]
    unique_words = [f"w{i}" for i in range(400)]
    texts += [" ".join(unique_words[:length]) for length in range(3, 70)]
    texts += [
        " ".join(unique_words[start : start + 150]) for start in range(100, 250, 7)
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts, start=-5))


@pytest.mark.parametrize("size, percent, block", [(3, 90, 2**18), (5, 80, 4000)])
def test_clusters_and_link_counts_match_brute_force(spark, size, percent, block):
    texts = make_edge_case_texts()
    rows = [
        (doc_id, text, "clash")
        for doc_id, text in [*texts.items(), (0, texts[0]), (None, "one")]
    ]
    documents_df = spark.createDataFrame(rows, f"{DOCUMENT_SCHEMA}, signature string")
    shingles = {doc_id: compute_shingles(text, size) for doc_id, text in texts.items()}

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap)

    expected = brute_force_components(shingles, is_similar)
    actual = find_similar_documents(documents_df, size, percent / 100, block).collect()
    assert sorted(actual) == [
        (doc_id, len(shingles[doc_id]), root, n)
        for doc_id, (n, root) in expected.items()
    ]


@pytest.mark.parametrize("threshold", ["1/3", "4/5", "9/10", "1"])
def test_signature_overlap_exceeds_spare_count_at_threshold(threshold):
    threshold = Fraction(threshold)
    rng = np.random.default_rng(0)
    for union_size in [*range(1, 400), 5000]:
        elements = rng.integers(2**64, size=union_size, dtype=np.uint64)
        n_differences = int(union_size * (1 - threshold))
        for n_right_only in {0, n_differences // 2}:
            pair = (
                elements[n_right_only:],
                elements[: union_size - n_differences + n_right_only],
            )
            signatures = compute_signatures(
                RaggedArray.of_lengths(np.concatenate(pair), list(map(len, pair))),
                threshold,
            )
            shared_values = np.intersect1d(
                signatures.value[signatures.row == 0],
                signatures.value[signatures.row == 1],
            )
            is_shared = np.isin(signatures.value, shared_values)
            bands = [
                signatures.spare[is_shared & (signatures.value & 1 == band)]
                for band in (0, 1)
            ]
            assert any(
                len(spare_counts) // 2 > spare_counts.max(initial=0)
                for spare_counts in bands
            )


def test_shared_passage_generates_few_candidates(spark, monkeypatch):
    rng, candidate_counts = Random(4), []
    passage = generate_text(rng, 60)
    rows = [(i, f"{passage} {generate_text(rng, 240)}") for i in range(300)]
    original_compare = jaccard_join.compare_tiles

    def spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_compare(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "compare_tiles", spy)
    assert (
        find_similar_documents(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
        .where("n_links > 0")
        .isEmpty()
    )
    assert candidate_counts[0] < 10


def test_keeps_one_row_per_cluster(spark):
    rows = [
        ("a b", 2),
        ("A b", 1),
        ("A b", 1),
        ("c", 3),
        (None, 4),
        ("", 5),
        ("c", None),
    ]
    deduplicated_df = drop_near_duplicates(
        spark.createDataFrame(rows, "text string, doc_id long")
    )
    assert sorted(map(tuple, deduplicated_df.collect()), key=repr) == sorted(
        rows[2:], key=repr
    )


def test_duplicate_id_keeps_compared_text(spark):
    texts_df = spark.createDataFrame([("a b",), ("c d",)], "text string")
    compared_text, other_text = (
        row.text for row in texts_df.orderBy(F.xxhash64("text")).collect()
    )
    documents_df = spark.createDataFrame(
        [(1, other_text), (1, compared_text), (2, other_text)], DOCUMENT_SCHEMA
    )
    assert sorted(drop_near_duplicates(documents_df).collect()) == [
        (1, compared_text),
        (2, other_text),
    ]


def test_shingle_clusters_query_matches_reference_sql(spark, corpus):
    actual = queries.shingle_classes(spark, corpus).collect()
    assert sorted(actual) == sorted(
        run_reference_sql("shingle_classes", corpus, "documents")
    )
    assert any(row.n_links for row in actual)
