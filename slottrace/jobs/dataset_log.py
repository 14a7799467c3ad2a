"""Log the start time, duration and dataset size of each analysis run."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slottrace.functions.times import time_literal, utc_now
from slottrace.operators.profile import compute_dataset_extent
from slottrace.sources import filesystem
from slottrace.sources.csv_files import read_master
from slottrace.sources.logs import append_to_log
from slottrace.workspace import materialize


@dataclass(frozen=True)
class Dataset:
    """A master table with its name, size and analysis start time."""

    master: DataFrame
    name: str
    size_in_bytes: int
    opened_at: datetime = field(default_factory=utc_now)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Dataset:
        """Read the master table at ``path`` and name the dataset after its file or folder."""
        size = filesystem.size_in_bytes(spark, path)
        return cls(read_master(spark, path), PurePosixPath(path).stem, size)


def log_analysis(dataset: Dataset, log_path: str) -> DataFrame:
    """Append an entry for the analysis of ``dataset`` to the log at ``log_path`` and return it."""
    extent = materialize(compute_dataset_extent(dataset.master))
    log_entry = extent.select(
        time_literal(dataset.opened_at).alias("started_at"),
        F.lit((utc_now() - dataset.opened_at).total_seconds()).alias(
            "duration_seconds"
        ),
        F.lit(dataset.name).alias("dataset"),
        F.lit(dataset.size_in_bytes).cast("long").alias("size_in_bytes"),
        "*",
    )
    append_to_log(log_entry, log_path)
    return log_entry
