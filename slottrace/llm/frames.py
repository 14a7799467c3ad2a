"""DataFrame utilities shared by several operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slottrace.sources.filesystem import escape_glob
from slottrace.workspace import broadcast_if_small, new_workspace_path

_MIN_BUCKET_BITS = 8


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared workspace and read it back, so it is computed once.

    The table survives executor loss and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = new_workspace_path(spark, "corpus-step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize and count a narrow lookup table, to be broadcast if small and shuffled otherwise.

    Spark can split a skewed key in a shuffle join only if there is no aggregation between the
    shuffle and the join. Materializing the table guarantees this.
    """
    return prepare_lookup(materialize(df))


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Broadcast an already materialized table if it is small. See :func:`materialize_lookup`."""
    return broadcast_if_small(df, df.count())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name based on ``name`` that is not already used in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_running_total(
    df: DataFrame, key_col: str, order_col: str, value_col: str
) -> DataFrame:
    """Add a ``before`` column: the sum of ``value_col`` over preceding rows with the same ``key_col``.

    ``order_col`` must be a 64-bit hash that is unique within each key. Its leading bits split each
    key into roughly sqrt(n) buckets, so no window partition holds all rows of a key, even under
    heavy skew. Null is treated as a regular key.
    """
    bucket_bits = max(_MIN_BUCKET_BITS, df.count().bit_length() // 2)
    bucketed = df.withColumns(
        {
            "whole_key": F.struct(key_col),
            "bucket": F.shiftright(order_col, 64 - bucket_bits),
        }
    )
    key_window = Window.partitionBy("whole_key").orderBy("bucket")
    bucket_window = Window.partitionBy("whole_key", "bucket").orderBy(order_col)
    bucket_offsets = (
        bucketed.groupBy("whole_key", "bucket")
        .agg(F.sum(value_col).alias("sum"))
        .select(
            "whole_key",
            "bucket",
            (F.sum("sum").over(key_window) - F.col("sum")).alias("start"),
        )
    )
    preceding_total = (
        F.col("start") + F.sum(value_col).over(bucket_window) - F.col(value_col)
    )
    return bucketed.join(bucket_offsets.hint("merge"), ["whole_key", "bucket"]).select(
        *df.columns, preceding_total.alias("before")
    )


def sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_class: int,
    bytes_per_class: int | None = None,
) -> DataFrame:
    """Return a size-limited training sample of full texts, with ``draw``, ``label`` and ``text``.

    ``labels`` must have ``doc_id`` and ``label`` columns. Labels other than 0 and 1 are ignored, as
    are documents with conflicting labels. Texts are deduplicated within each class. ``draw`` is a
    hash of the text, and each class is sampled in hash order until a limit is reached, so the
    sample does not depend on how the input is partitioned.
    """
    label = F.col("label").try_cast("double")
    consistent_labels = (
        labels.where(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label).alias("label"))
        .where(label.isin(0, 1))
    )
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = documents.select(
        "doc_id", text.alias("text"), F.xxhash64(text).alias("draw")
    )
    candidates = materialize(
        texts.select("doc_id", "draw", F.octet_length("text").alias("bytes"))
        .join(consistent_labels.hint("merge"), "doc_id")
        .groupBy(label.cast("int").alias("label"), "draw")
        .agg(F.min("doc_id").alias("doc_id"), F.max("bytes").alias("bytes"))
    )
    if bytes_per_class is not None:
        candidates = candidates.where(F.col("bytes") <= bytes_per_class)
    negatives, positives = (
        candidates.where(F.col("label") == value).orderBy("draw").limit(rows_per_class)
        for value in (0, 1)
    )
    sample = negatives.union(positives)
    if bytes_per_class is not None:
        cumulative_bytes = F.sum("bytes").over(
            Window.partitionBy("label").orderBy("draw")
        )
        sample = sample.withColumn("bytes", cumulative_bytes).where(
            F.col("bytes") <= bytes_per_class
        )
    sample = broadcast_if_small(sample, 2 * rows_per_class)
    return (
        texts.join(sample, ["doc_id", "draw"])
        .select("draw", "label", "text")
        .distinct()
    )
