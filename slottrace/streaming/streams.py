"""Streaming entry points. Each query checkpoints to its output folder and resumes from there."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slottrace.jobs.quarantine import quarantine_files, quarantine_rows
from slottrace.layout import APPOINTMENT_FILES
from slottrace.operators.run_files import records
from slottrace.operators.sightings import Sightings
from slottrace.schemas import MASTER_SCHEMA
from slottrace.sources import filesystem
from slottrace.sources.run_folders import RunFolderWatcher, get_stream_options
from slottrace.sources.stored import StoredTable
from slottrace.stores import Store
from slottrace.workspace import run_concurrently

MIN_POLL_INTERVAL_SECONDS = 1


def read_master_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream master rows from Parquet files arriving anywhere under ``input_dir``."""
    reader = spark.readStream.options(**get_stream_options())
    return reader.schema(MASTER_SCHEMA).parquet(filesystem.escape_glob(input_dir))


def watch_appointment_files(
    spark: SparkSession, runs_dir: str, output_dir: str
) -> RunFolderWatcher:
    """A watch on the appointment files below ``runs``, for a stream that writes to ``output``."""
    return RunFolderWatcher(spark, runs_dir, APPOINTMENT_FILES, output_dir)


def poll_until_terminated(
    query: StreamingQuery, watcher: RunFolderWatcher, interval: str | None = None
) -> None:
    """Poll for new files until ``query`` terminates.

    ``interval`` should match the stream's trigger interval and defaults to one minute.
    """
    epoch_plus_interval = F.timestamp_seconds(F.lit(0)) + F.lit(
        interval or "1 minute"
    ).cast("interval")
    interval_seconds = (
        watcher.spark.range(0, 1, 1, 1)
        .select(F.unix_seconds(epoch_plus_interval))
        .first()[0]
    )
    while not query.awaitTermination(max(interval_seconds, MIN_POLL_INTERVAL_SECONDS)):
        watcher.sweep()


def stream_to_store(
    master_df: DataFrame,
    store: Store,
    interval: str | None = None,
    quarantine: bool = False,
) -> StreamingQuery:
    """Incrementally update ``store`` from a stream of master rows.

    With an ``interval`` such as ``"5 minutes"`` the stream runs until it is stopped; without one it
    ends when it has caught up. ``quarantine`` also saves invalid rows with their rejection reasons.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        steps = [lambda: store.add(Sightings.from_master(batch_df))]
        if quarantine:
            steps.append(lambda: quarantine_rows(batch_df, store.folder, batch_id))
        run_concurrently(batch_df.sparkSession, *steps)

    return _start_stream(master_df, process_batch, store.folder, interval)


def open_master_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Open the table written by :func:`append_to_master`: master rows with their ``file_path``."""
    return StoredTable(
        spark, f"{output_dir}/master", f"file_path string, {MASTER_SCHEMA.toDDL()}"
    )


def append_to_master(
    files_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream of run files to a master table, each file exactly once.

    Commits are numbered by batch ID, so replaying a batch after a restart is idempotent.
    """
    master_table = open_master_table(files_df.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: master_table.append(records(batch_df, APPOINTMENT_FILES), batch_id),
            lambda: quarantine_files(batch_df, APPOINTMENT_FILES, output_dir, add=True),
        )

    return _start_stream(files_df, process_batch, output_dir, interval)


def _start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    interval: str | None,
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_dir}/stream_progress")
        .trigger(**trigger)
        .start()
    )
