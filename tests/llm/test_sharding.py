"""Test size balance, locality and slot assignment in k-d tree sharding."""

import zlib
from collections import defaultdict
from random import Random

import pyarrow.parquet as pq

from slottrace.llm import queries
from slottrace.llm.sharding import shard_documents, write_shards

ROW_SCHEMA = "doc_id long, text string, source string, year double, point string"


def size(row):
    return len((row.text or "").encode()) + 1


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return shards


def test_shards_are_balanced_with_skewed_sources_and_duplicates(spark):
    rng = Random(0)
    rows = [(i, "a hot copy" * 9, "hot", 2000.0, "clash") for i in range(1000)]
    for i in range(1000, 3000):
        text = rng.choice([None, "", "é" * rng.randrange(200) + str(i)])
        year = rng.choice([None, float("nan"), 1990.0 + i % 30])
        rows.append((i, text, rng.choice(["hot", "a", None]), year, "clash"))
    rows += rows[-5:] + [(None, "no id", "a", 1.0, "clash")]
    actual = shard_documents(
        spark.createDataFrame(rows, ROW_SCHEMA), ["source", "year"], 7
    ).collect()
    assert sorted(repr(row[:5]) for row in actual) == sorted(map(repr, rows))
    sizes = {
        shard: sum(map(size, shard_rows))
        for shard, shard_rows in group_by_shard(actual).items()
    }
    assert sorted(sizes) == list(range(7))
    assert max(sizes.values()) < 1.04 * min(sizes.values())


def test_splits_grid_into_target_size_quadrants_and_writes_in_slot_order(
    spark, tmp_path
):
    rows = [
        (20 * x + y, f"{x:04},{y:04}", x, y * 1000)
        for x in range(20)
        for y in range(20)
    ]
    grid_df = spark.createDataFrame(rows, "doc_id long, text string, x int, y int")
    sharded_df = shard_documents(grid_df, ["x", "y"], target_bytes=1000)
    shards = group_by_shard(sharded_df.collect())
    quadrants = {
        shard: {(r.x // 10, r.y // 10_000) for r in shard_rows}
        for shard, shard_rows in shards.items()
    }
    assert quadrants == {0: {(0, 0)}, 1: {(0, 1)}, 2: {(1, 0)}, 3: {(1, 1)}}

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=2").glob("*.parquet"))
    written_texts = [
        text for file in files for text in pq.read_table(file)["text"].to_pylist()
    ]
    assert written_texts == [
        row.text for row in sorted(shards[2], key=lambda row: row.slot)
    ]


def test_oversized_document_may_leave_shards_empty(spark):
    rows = [(1, "long " * 200_000, None, None, None), (2, None, None, None, None)]
    actual = shard_documents(
        spark.createDataFrame(rows, ROW_SCHEMA), ["year"], 4
    ).collect()
    assert len(actual) == 2 and set(group_by_shard(actual)) <= {0, 1, 2, 3}


def test_document_shards_query_produces_sixteen_balanced_shards(spark, corpus):
    actual = queries.document_shards(spark, corpus).collect()
    documents = pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    encoded_texts = {row["doc_id"]: row["text"].encode() for row in documents}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text))
        for doc_id, text in encoded_texts.items()
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected)
    sizes = [
        sum(row.size for row in shard_rows)
        for shard_rows in group_by_shard(actual).values()
    ]
    assert len(sizes) == 16
    assert all(
        abs(shard_size - sum(sizes) / 16) <= max(row.size for row in actual)
        for shard_size in sizes
    )
