"""Test the BM25 index against brute-force scoring, and the detection of injected leaks."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from slottrace.llm import decontamination, queries
from slottrace.llm.arrays import RaggedArray
from slottrace.llm.bm25 import K1, B, BM25Index
from slottrace.llm.decontamination import SearchConfig, drop_contaminated, find_leaks
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    replace_random_words,
    get_physical_plan,
    generate_text,
)

ITEM_SCHEMA = "item_id long, question string, answer string"


def make_ragged_array(rows):
    return RaggedArray.of_lengths(np.concatenate(rows), [len(row) for row in rows])


@pytest.mark.parametrize("threshold", [0.05, 0.4, 1.0])
def test_pruned_search_returns_all_entries_above_threshold(threshold):
    rng = np.random.default_rng(0)
    rows = [
        rng.zipf(1.3, rng.integers(1, 40)).astype(np.uint64) % 500 for _ in range(230)
    ]
    entries, search_queries = rows[:100], rows[80:]
    doc_freq = Counter(term for entry in entries for term in set(entry))
    avg_length = np.mean([len(entry) for entry in entries])
    expected = {}
    for entry_id, entry in enumerate(entries):
        length_norm = K1 * (1 - B + B * len(entry) / avg_length)
        weights = {
            term: math.log(1 + (100.5 - doc_freq[term]) / (doc_freq[term] + 0.5))
            * tf
            / (tf + length_norm)
            for term, tf in Counter(entry).items()
        }
        for query_id, terms in enumerate(search_queries):
            score = sum(weights.get(term, 0) for term in set(terms)) / sum(
                weights.values()
            )
            if score >= threshold - 1e-9:
                expected[query_id, entry_id] = score

    index = BM25Index.build(make_ragged_array(entries), threshold)
    hits = index.search(
        make_ragged_array([index.term_numbers(terms) for terms in search_queries])
    )
    assert len(hits) == len(expected) >= 20
    assert {
        (query_id, entry_id): score for query_id, entry_id, score in hits
    } == pytest.approx(expected)


@pytest.mark.parametrize("search", [SearchConfig(), SearchConfig(index_bytes=6000)])
def test_detects_injected_leaks_and_keeps_clean_documents(spark, search):
    rng = Random(1)
    items = [(i, generate_text(rng, 36), generate_text(rng, 9)) for i in range(40)]
    items += [
        (40, generate_text(rng, 500), None),
        (41, "Is it?", "Yes"),
        (42, None, None),
        items[0],
    ]

    def get_item_text(item_id):
        return f"{items[item_id][1]} {items[item_id][2] or ''}"

    cases = [
        (
            f"{generate_text(rng, 100)} {get_item_text(0)} {generate_text(rng, 100)} {get_item_text(9)}",
            [0, 9],
        ),
        (f"{generate_text(rng, 40_000)} {get_item_text(1)}", [1]),
        (get_item_text(2).upper().replace(" ", ",\n"), [2]),
        (replace_random_words(rng, get_item_text(3), 3), [3]),
        (f"{items[4][1]} {generate_text(rng, 300)} {items[4][2]}", [4]),
        (items[5][1], [5]),
        (get_item_text(40), [40]),
        (" ".join(rng.sample(get_item_text(6).split(), 45)), []),
        (f"{items[7][2]} Is it? Yes", []),
        (generate_text(rng, 5000), []),
        ("", []),
        (None, []),
    ]
    rows = [(i, text, "clash") for i, (text, _) in enumerate(cases)] * 2
    documents_df = spark.createDataFrame(rows, f"{DOCUMENT_SCHEMA}, leaks string")
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA)
    leaks_df = find_leaks(documents_df, benchmark_df, search)
    leaks = {row.doc_id: row.leaks for row in leaks_df.collect()}
    assert [[leak.item_id for leak in leaks[i]] for i in range(12)] == [
        ids for _, ids in cases
    ]
    assert (leaks[4][0][2:], leaks[5][0][2:]) == ((1.0, 1.0), (1.0, 0.0))
    assert "Exchange" not in get_physical_plan(leaks_df)
    clean_rows = (
        drop_contaminated(documents_df, benchmark_df, search)
        .select("doc_id", "leaks")
        .collect()
    )
    assert sorted(clean_rows) == sorted([(i, "clash") for i in range(7, 12)] * 2)


def test_document_containing_entire_benchmark_is_sorted_once(monkeypatch):
    rng = Random(2)
    sort_calls = []
    original_sort = decontamination._sorted_runs
    questions, answers = (
        [generate_text(rng, num_words) for _ in range(99)] for num_words in (36, 9)
    )
    items = pa.table({"item_id": range(99), "question": questions, "answer": answers})
    benchmark_text = " ".join(
        f"{question} {answer}" for question, answer in zip(questions, answers)
    )
    monkeypatch.setattr(
        decontamination,
        "_sorted_runs",
        lambda *args: sort_calls.append(args) or original_sort(*args),
    )
    [leaks] = decontamination._BenchmarkIndex(items, SearchConfig()).leaks(
        pa.array([benchmark_text])
    )
    assert sorted(leak["item_id"] for leak in leaks.as_py()) == list(range(99))
    assert len(sort_calls) == 1


def test_empty_benchmark_yields_no_leaks(spark):
    documents_df = spark.createDataFrame(
        [(1, "some words to look through")], DOCUMENT_SCHEMA
    )
    assert (
        find_leaks(documents_df, spark.createDataFrame([], ITEM_SCHEMA)).first().leaks
        == []
    )


def test_query_flags_contaminated_documents_in_sample_corpus(spark, corpus):
    items = pq.read_table(f"{corpus}/benchmark.parquet")["text"].to_pylist()
    documents = pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    expected_ids = {
        row["doc_id"]
        for row in documents
        if any(item.casefold() in row["text"].casefold() for item in items)
    }
    rows = queries.benchmark_leaks(spark, corpus).collect()
    flagged_ids = {row.doc_id for row in rows if row.contaminated}
    assert len(rows) == len(documents)
    assert expected_ids and flagged_ids == expected_ids
