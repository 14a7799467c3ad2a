"""Distributed directory listing and file reading on the executors.

Spark's file sources skip empty files and names that begin with ``_`` or ``.``, and keep the full
listing in driver memory. Collectors produce such files, along with millions of others.

Functions that run in tasks are nested so that they are serialized by value: executors do not need
this package installed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slottrace.sources import filesystem
from slottrace.sources.text_files import DRAFT_PREFIX
from slottrace.workspace import materialize

BYTES_PER_TASK = 32 * 2**20

# Estimated cost of opening a file, as an equivalent number of bytes read.
_FILE_OPEN_COST_BYTES = 2**16

_ENTRY_SCHEMA = (
    "location string, is_folder boolean, bytes bigint, modified_at timestamp"
)


def list_files(spark: SparkSession, folder: str, small_folder_prefix: str) -> DataFrame:
    """Recursively list the non-draft files under ``folder``, with their relative ``location``,
    ``bytes`` and ``modified_at``.

    The folders at each depth are distributed across all cores. A folder whose name starts with
    ``small_folder_prefix`` is assumed to be small and is listed recursively by a single task.
    """
    uri = filesystem.to_arrow_uri(spark, folder)
    parallelism = spark.sparkContext.defaultParallelism
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(folder)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for parent in (
            parent for batch in batches for parent in batch["location"].to_pylist()
        ):
            recursive = parent.rpartition("/")[2].startswith(small_folder_prefix)
            selector = FileSelector(f"{root}/{parent}".rstrip("/"), True, recursive)
            entries = [
                e for e in fs.get_file_info(selector) if e.is_file or not recursive
            ]
            if entries:
                columns = {
                    "location": [entry.path[len(root) + 1 :] for entry in entries],
                    "is_folder": [
                        entry.type == FileType.Directory for entry in entries
                    ],
                    "bytes": [entry.size or 0 for entry in entries],
                    "modified_at": pa.array(
                        [e.mtime for e in entries], pa.timestamp("us", "UTC")
                    ),
                }
                yield pa.record_batch(columns)

    is_draft = F.concat(F.lit("/"), "location").contains(f"/{DRAFT_PREFIX}")
    folders = spark.range(1).select(F.lit("").alias("location"))
    folder_count = 1
    levels = []
    while folder_count:
        entries_df = folders.repartition(min(folder_count, parallelism)).mapInArrow(
            list_entries, _ENTRY_SCHEMA
        )
        levels.append(materialize(entries_df.where(~is_draft)))
        folders = levels[-1].where("is_folder").select("location")
        folder_count = folders.count()
    return reduce(DataFrame.union, levels).where("NOT is_folder").drop("is_folder")


def with_content(files: DataFrame, folder: str) -> DataFrame:
    """Add a ``content`` column to ``files``, after repartitioning based on their total size.

    A file is opened only if its row has not been filtered out when the column is evaluated.
    """
    spark = files.sparkSession
    uri = filesystem.to_arrow_uri(spark, folder)

    def read_contents(locations: pa.Array) -> pa.Array:
        fs, root = FileSystem.from_uri(uri)
        contents = []
        for location in locations.to_pylist():
            with fs.open_input_stream(f"{root}/{location}", compression=None) as stream:
                contents.append(stream.read())
        return pa.array(contents, pa.binary())

    file_count, cost_bytes = files.select(
        F.count("*"), F.sum(F.col("bytes") + _FILE_OPEN_COST_BYTES)
    ).first()
    min_partitions = min(file_count, spark.sparkContext.defaultParallelism)
    partitioned = files.repartition(
        max(1, min_partitions, math.ceil((cost_bytes or 0) / BYTES_PER_TASK)),
        "location",
    )
    return partitioned.withColumn(
        "content", F.arrow_udf(read_contents, "binary")("location").cast("string")
    )
