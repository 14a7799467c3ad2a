"""Append-only CSV logs. Each entry is written as new files under the log's folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from slottrace.functions.times import STAMP_FORMAT, utc_now
from slottrace.sources import filesystem

_LOG_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def append_to_log(df: DataFrame, log_path: str, one_file: bool = True) -> None:
    """Append ``df`` to the log at ``log_path``.

    Pass ``one_file=False`` to write a large entry in parallel. Safe for concurrent writers.
    """
    entry = f"entry-{utc_now().strftime(STAMP_FORMAT)}-{uuid.uuid4().hex[:12]}"
    (df.repartition(1) if one_file else df).write.options(**_LOG_CSV_OPTIONS).csv(
        f"{log_path}/{entry}"
    )


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Read all rows of a log, with every column as a string."""
    return spark.read.options(**_LOG_CSV_OPTIONS, recursiveFileLookup=True).csv(
        filesystem.escape_glob(log_path)
    )
