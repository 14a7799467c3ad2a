"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# About 50 MB of narrow rows, enough for one run per minute for a year.
MAX_BROADCAST_ROWS = 550_000

# Sorting or grouping this many narrow rows takes about 100 MB.
ROWS_PER_TASK = 500_000

_MIN_ROWS_PER_TASK = 20_000
_SMALL_TABLE_BYTES_PER_CORE = 8 * 2**20

Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_folder().name


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a temporary folder that is removed when the process exits."""
    return tempfile.TemporaryDirectory(prefix="slottrace-", ignore_cleanup_errors=True)


def get_shared_path(spark: SparkSession, name: str) -> str:
    """Return the path for ``name`` in this library's subfolder of the shared folder."""
    return f"{get_shared_folder(spark)}/slottrace/{name}"


def new_workspace_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder for a job without an output location."""
    return get_shared_path(spark, f"{purpose}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder so it can be reused without recomputation."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def fits_broadcast(rows: int) -> bool:
    """Return whether a narrow table with this row count is small enough to broadcast."""
    return rows <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Hint a broadcast join for a narrow table if its row count allows, else a sort-merge join."""
    return df.hint("broadcast" if fits_broadcast(rows) else "merge")


def prepare_for_join(df: DataFrame) -> DataFrame:
    """Checkpoint and count a narrow table, then add a join hint with :func:`broadcast_if_small`."""
    materialized_df = materialize(df)
    return broadcast_if_small(materialized_df, materialized_df.count())


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row work.

    A small file is read by a single task. A large table has enough partitions and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    return (
        df.repartition(parallelism, *keys)
        if size_bytes < parallelism * _SMALL_TABLE_BYTES_PER_CORE
        else df
    )


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate from a row count how many partitions are needed for each to fit in memory.

    Spark sizes partitions by compressed bytes, which underestimates highly repetitive data.
    """
    parallelism = min(spark.sparkContext.defaultParallelism, rows // _MIN_ROWS_PER_TASK)
    return max(1, parallelism, math.ceil(rows / ROWS_PER_TASK))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs can use idle cores."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
