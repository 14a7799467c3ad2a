"""Deduplicate and count rows in tables that contain few duplicates."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_with_counts(
    df: DataFrame, partition_columns: Sequence[str], num_partitions: int
) -> DataFrame:
    """Return the distinct rows of ``df``, with each row's occurrence count in ``copies``.

    Repartitioning into ``num_partitions`` by ``partition_columns`` co-locates similar rows, so the
    shuffle and the output compress about as well as the input. Duplicates are pre-aggregated per
    Arrow batch, which collapses frequent rows without any task buffering or spilling all its input.
    """
    columns = df.columns

    # Nested so that it is serialized with the task and executors do not need this package.
    def preaggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(columns, use_threads=False)
            counts = groups.aggregate([([], "count_all")]).select(
                [*columns, "count_all"]
            )
            yield from counts.rename_columns([*columns, "copies"]).to_batches()

    return (
        df.mapInArrow(preaggregate, df.schema.toNullable().add("copies", "long"))
        .repartition(num_partitions, *partition_columns)
        .groupBy(*columns)
        .agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("copies"))
    )
