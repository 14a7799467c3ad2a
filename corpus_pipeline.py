"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a session, the output of the previous stage, and the directory containing the
label and benchmark tables. Every stage except the last preserves its input columns.
Stage docstrings describe how null, empty, very long and duplicate rows are handled. Empty input
produces empty output, and extra columns pass through regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slottrace.llm.decontamination import to_completion_items, drop_contaminated
from slottrace.llm.frames import materialize
from slottrace.llm.jaccard_join import drop_near_duplicates
from slottrace.llm.mixing import mix_sources, assign_cyclic_weights
from slottrace.llm.quality import drop_low_quality, train_quality
from slottrace.llm.queries import (
    QUALITY_HOLDOUT,
    SHARDS,
    SOURCE_WEIGHTS,
    shard_dimensions,
)
from slottrace.llm.sharding import shard_documents
from slottrace.sources.tables import load_table
from slottrace.workspace import repartition_if_small


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as empty, duplicate
    rows are kept or dropped together, and all rows are kept if there are no labels."""
    docs = repartition_if_small(docs)
    return drop_low_quality(
        docs, train_quality(docs, QUALITY_HOLDOUT.training_labels(spark, sf_dir))
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (Jaccard threshold 0.8 on
    five-word shingles). Rows with no words or no id never match and are kept."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(
        docs, to_completion_items(load_table(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times so that every source, including null, gets its
    weighted share of the total input word count."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=3)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, overwriting any existing ones. All rows are kept, and
    each copy of a document gets its own slot."""
    return shard_documents(docs, shard_dimensions(), SHARDS)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each to Parquet."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
