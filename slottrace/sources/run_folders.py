"""Batch and streaming readers for run folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slottrace.layout import PARTS_SUFFIX, RUN_PREFIX, FileKind
from slottrace.sources import filesystem
from slottrace.sources.folder_listing import BYTES_PER_TASK, list_files, with_content

# Approximate micro-batch size when a stream is processing a backlog.
BYTES_PER_BATCH = 8 * 2**30

_MAX_FILE_AGE = "36500d"
_RUN_FILE_SCHEMA = "file_path string, modified_at timestamp, content string"
_RUN_FILE_COLUMNS = ["file_path", "modified_at", "content"]


def get_stream_options() -> dict[str, object]:
    """Return file stream options that ingest files of any depth and age in bounded batches."""
    return {
        "recursiveFileLookup": True,
        "maxFileAge": _MAX_FILE_AGE,
        "maxBytesPerTrigger": BYTES_PER_BATCH,
    }


def list_run_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files under ``folder`` with their ``file_path``, without reading their content.

    ``file_path`` equals ``location``, except that the part files of a split run are treated as
    direct children of the run folder.
    """
    parts_folder_pattern = rf"((?:\A|/){RUN_PREFIX}[^/]*/)[^/]*\Q{PARTS_SUFFIX}\E/"
    files = list_files(spark, folder, RUN_PREFIX)
    return files.withColumn(
        "file_path", F.regexp_replace("location", parts_folder_pattern, "$1")
    )


def read_run_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file under ``folder``, with its relative ``file_path``, ``modified_at``
    and ``content``. A ``.parquet`` path is assumed to already contain such a table."""
    if folder.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(filesystem.escape_glob(folder))
    return with_content(list_run_files(spark, folder), folder).select(
        *_RUN_FILE_COLUMNS
    )


class RunFolderWatcher:
    """Watches ``folder`` for new files of one ``kind``, for a stream that writes to ``output``.

    Spark's file stream collects the full listing on the driver at every trigger, and skips empty
    files and names that begin with ``_`` or ``.``. Instead, :meth:`sweep` discovers new files on the
    executors and stages them as a few large files in ``output``, which the stream reads. A running
    stream receives new files with each call to :meth:`sweep`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, kind: FileKind, output: str
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.kind = kind
        self.copies = f"{output}/landed_files"

    def stream(self) -> DataFrame:
        """Stage new files and stream each file once, in the :func:`read_run_folders` schema."""
        self.sweep()
        # Staged files are compressed, but each holds about BYTES_PER_TASK of raw text.
        files_per_batch = max(1, BYTES_PER_BATCH // BYTES_PER_TASK)
        reader = self.spark.readStream.options(
            maxFileAge=_MAX_FILE_AGE, maxFilesPerTrigger=files_per_batch
        )
        return reader.schema(_RUN_FILE_SCHEMA).parquet(
            filesystem.escape_glob(self.copies)
        )

    def sweep(self) -> None:
        """Stage the files that have arrived since the last sweep."""
        files = list_run_files(self.spark, self.folder).where(
            self.kind.matches(F.col("file_path"))
        )
        if filesystem.exists(self.spark, self.copies):
            staged = self.spark.read.schema(_RUN_FILE_SCHEMA).parquet(
                filesystem.escape_glob(self.copies)
            )
            files = files.join(
                staged.select("file_path").hint("merge"), "file_path", "anti"
            )
            if files.isEmpty():
                return
        with_content(files, self.folder).select(*_RUN_FILE_COLUMNS).write.parquet(
            self.copies, "append"
        )
