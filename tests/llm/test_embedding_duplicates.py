"""Test the forest-based embedding similarity search against brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from slottrace.llm import queries
from slottrace.llm.embedding_duplicates import ForestConfig, find_similar_embeddings
from tests.llm.support import run_reference_sql

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vector_at_cosine(rng, vector, cosine):
    """Return a random unit vector with exactly the given cosine similarity to ``vector``."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(unit))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_deep_trees_find_pairs_at_threshold_without_double_counting(spark):
    rng = np.random.default_rng(0)
    vectors = list(rng.normal(size=(1200, 32)) + 0.7)
    vectors += [make_vector_at_cosine(rng, vector, 0.9301) for vector in vectors[:400]]
    vectors += [
        make_vector_at_cosine(rng, vector, 0.9299) for vector in vectors[400:500]
    ]
    vectors += [make_vector_at_cosine(rng, vectors[600], 0.99) for _ in range(300)] + [
        vectors[700]
    ] * 50
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected_links = (unit_vectors @ unit_vectors.T >= 0.93).sum(axis=1) - 1

    df = spark.createDataFrame(
        [(i, v.tolist(), 1) for i, v in enumerate(vectors)], VECTOR_SCHEMA
    )
    rows = sorted(
        find_similar_embeddings(
            df, forest=ForestConfig(leaf_size=64, tile_size=128)
        ).collect()
    )
    actual_links = np.array([row.n_links for row in rows])
    assert (actual_links <= expected_links).all()
    assert actual_links[:400].sum() >= 0.99 * expected_links[:400].sum()
    assert (actual_links[1700:] == expected_links[1700:]).all()
    assert {row.component_id for row in rows[1700:]} == {600, 700}


def test_edge_case_vectors_match_reference_sql(spark, tmp_path):
    vectors = [
        [1, 0],
        [1, 0],
        [2, 0.7],
        [2, 1.5],
        [1, 0],
        [1, 0],
        [1, 0],
        [1, 0, 0],
        [-1, 0],
    ]
    vectors += [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 0]] * 2
    labels = [1, 1, 1, 1, 2, None, None] + [1] * 14
    columns = {
        "vec_id": range(21),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    columns |= {"label": labels, "leaf": ["clash"] * 21, "kept": ["clash"] * 21}
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    actual = sorted(queries.embedding_classes(spark, str(tmp_path)).collect())
    assert actual == sorted(
        run_reference_sql("embedding_classes", tmp_path, "embeddings")
    )
    assert [row.n_links for row in actual] == [2, 2, 3, 1] + [0] * 17


def test_deduplicates_rows_and_handles_empty_input(spark):
    rows = [(1, [1e300, 1.0], 1)] * 2 + [(2, [1e-300, 0.0], 1), (None, [1.0, 0.0], 1)]
    df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    assert sorted(find_similar_embeddings(df).collect()) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]
    assert find_similar_embeddings(df.limit(0)).collect() == []
