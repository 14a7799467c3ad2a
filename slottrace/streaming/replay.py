"""Backfill a stream by replaying archived data in batches, in its original arrival order.

After each batch the stream starts, catches up and stops, just as it would under a scheduler.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slottrace.schemas import MASTER_SCHEMA
from slottrace.sources import filesystem
from slottrace.sources.text_files import write_text_files

DEFAULT_NUM_BATCHES = 3

_ROWS_PER_FILE = 1_000_000

# Small row groups let tasks read a batch in parallel, even if it is a single file.
_WRITE_OPTIONS = {"parquet.block.row.count.limit": 100_000}


def replay_master(
    master_df: DataFrame,
    input_dir: str,
    start_stream: Callable[[], StreamingQuery],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay ``master_df``, unchanged and in stored order, as Parquet files in ``input_dir``.

    Rows are written once and split into batches at file boundaries, which avoids a sort.
    """
    spark = master_df.sparkSession
    staging_dir = f"{input_dir}-staging-{uuid.uuid4().hex}"
    df = master_df.select(*MASTER_SCHEMA.names)
    rows_per_file = min(_ROWS_PER_FILE, math.ceil(df.count() / num_batches))
    df.write.options(**_WRITE_OPTIONS, maxRecordsPerFile=rows_per_file).parquet(
        staging_dir
    )
    files = filesystem.glob_paths(spark, staging_dir, "part-*")
    for batch_id in range(num_batches):
        batch_files = files[
            batch_id
            * len(files)
            // num_batches : (batch_id + 1)
            * len(files)
            // num_batches
        ]
        batch_dir = f"{input_dir}/wave-{uuid.uuid4().hex}"
        for file in batch_files:
            filesystem.move(spark, file, f"{batch_dir}/{file.rpartition('/')[2]}")
        if batch_files:
            start_stream().awaitTermination()


def replay_run_files(
    files_df: DataFrame,
    runs_dir: str,
    start_stream: Callable[[], StreamingQuery],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay archived run files into their folders under ``runs_dir``, in ``modified_at`` order."""
    arrival = F.unix_seconds(F.col("modified_at").cast("timestamp"))
    contents_df = files_df.select(
        "file_path",
        F.lit(0).alias("position"),
        F.col("content").alias("text"),
        arrival.alias("arrival"),
    )
    batch_id_col = _batch_index(contents_df, num_batches)
    for batch_id in range(num_batches):
        if not write_text_files(
            contents_df.where(batch_id_col == batch_id), runs_dir
        ).isEmpty():
            start_stream().awaitTermination()


def _batch_index(df: DataFrame, num_batches: int) -> Column:
    """Return a zero-based index that splits ``df`` by ``arrival`` into roughly equal batches."""
    probabilities = [batch_id / num_batches for batch_id in range(1, num_batches)]
    boundaries = (
        df.select("arrival").approxQuantile("arrival", probabilities, 0.05)
        if probabilities
        else []
    )
    return sum(
        ((F.col("arrival") > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
