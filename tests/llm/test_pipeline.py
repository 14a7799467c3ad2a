"""End-to-end pipeline tests on the sample corpus with edge-case rows and on empty input."""

import shutil
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from slottrace.llm.frames import materialize


def test_each_stage_processes_previous_stage_output(spark, corpus):
    documents_df = spark.read.parquet(f"{corpus}/documents.parquet")
    edge_case_rows = [
        (5000, None, None, None, None),
        (5001, "", "en", None, 0),
        (None, "Hm.", "en", "a", 3),
    ]
    documents_df = documents_df.union(
        spark.createDataFrame(edge_case_rows, documents_df.schema)
    ).union(documents_df.where("doc_id < 20"))
    conflicting_columns = [
        "label",
        "id",
        "count",
        "leaks",
        "mix",
        "size",
        "point",
        "place",
        "shard",
    ]
    documents_df = documents_df.withColumns(
        dict.fromkeys(conflicting_columns, F.lit("clash"))
    )
    columns, outputs = documents_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.columns == columns
        documents_df = materialize(stage(spark, documents_df, corpus))
        outputs[name] = documents_df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()
    }

    labels = pq.read_table(f"{corpus}/labels.parquet").to_pylist()
    n_correct = sum(
        (row["doc_id"] in id_counts["quality"]) == row["quality"] for row in labels
    )
    assert n_correct >= 0.98 * len(labels)

    assert id_counts["near_duplicates"] < id_counts["quality"]
    assert set(
        Counter(row.text for row in outputs["near_duplicates"] if row.text).values()
    ) == {1}

    benchmark_items = pq.read_table(f"{corpus}/benchmark.parquet")["text"].to_pylist()
    texts = {row.doc_id: row.text or "" for row in outputs["near_duplicates"]}
    contaminated_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in benchmark_items)
    }
    assert (
        contaminated_ids
        and set(id_counts["near_duplicates"] - id_counts["decontamination"])
        == contaminated_ids
    )

    assert set(id_counts["mixing"]) < set(id_counts["decontamination"])
    assert max(id_counts["mixing"].values()) in (2, 3)
    assert id_counts["sharding"] == id_counts["mixing"]
    assert {row.shard for row in outputs["sharding"]} == set(range(16))
    assert len({(row.shard, row.slot) for row in outputs["sharding"]}) == len(
        outputs["mixing"]
    )
    assert {
        row[name] for row in outputs["sharding"] for name in conflicting_columns[:-1]
    } == {"clash"}


def test_empty_input_produces_no_shards(spark, corpus, tmp_path):
    for table in ("labels", "benchmark"):
        shutil.copy(f"{corpus}/{table}.parquet", tmp_path)
    empty_table = pq.read_schema(f"{corpus}/documents.parquet").empty_table()
    pq.write_table(empty_table, tmp_path / "documents.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == [*empty_table.column_names, "shard", "slot"]
        and result_df.isEmpty()
    )
