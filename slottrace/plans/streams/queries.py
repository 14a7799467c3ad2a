"""Queries that replay a stored table as a stream and return the final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from slottrace.plans.inputs import load_master, load_run_files
from slottrace.sources.tables import load_table
from slottrace.stores import Store
from slottrace.stores.activity import ActivityStore, UnusedSlotStore
from slottrace.stores.appearances import AppearanceStore
from slottrace.stores.availability import NextSlotBoard, OpenWindowStore
from slottrace.stores.schedule import ScheduleStore
from slottrace.streaming import streams
from slottrace.streaming.replay import replay_master, replay_run_files
from slottrace.workspace import new_workspace_path


def _replay_into_store(
    spark: SparkSession, folder: str, store: Store, quarantine: bool = False
) -> DataFrame:
    landing_path = f"{store.folder}/inbox"

    def start_query() -> StreamingQuery:
        stream_df = streams.read_master_stream(spark, landing_path)
        return streams.stream_to_store(stream_df, store, quarantine=quarantine)

    replay_master(load_master(spark, folder), landing_path, start_query)
    return store.read()


def stream_run_files(spark: SparkSession, folder: str) -> DataFrame:
    """Build the master table by appending each run file as it arrives."""
    output_path = new_workspace_path(spark, "master-stream")
    watcher = streams.watch_appointment_files(spark, f"{output_path}/runs", output_path)
    replay_run_files(
        load_run_files(spark, folder),
        watcher.folder,
        lambda: streams.append_to_master(watcher.stream(), output_path),
    )
    return streams.open_master_table(spark, output_path).read()


def stream_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and deduplicate sightings as rows arrive."""
    store = ScheduleStore(spark, new_workspace_path(spark, "schedule-stream"))
    return _replay_into_store(spark, folder, store, quarantine=True)


def stream_first_appearance(spark: SparkSession, folder: str) -> DataFrame:
    """Update each slot's first and latest appearance incrementally as rows arrive."""
    return _replay_into_store(
        spark,
        folder,
        AppearanceStore(spark, new_workspace_path(spark, "appearance-stream")),
    )


def stream_booking_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Write events for all slots as runs arrive, correcting them for late-arriving rows."""
    return _replay_into_store(
        spark,
        folder,
        ActivityStore(spark, new_workspace_path(spark, "activity-stream")),
    )


def stream_unused_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Emit unused slots as their appointment times pass."""
    return _replay_into_store(
        spark,
        folder,
        UnusedSlotStore(spark, new_workspace_path(spark, "unused-stream")),
    )


def stream_open_slot_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate open slots per series and three-hour window incrementally as rows arrive."""
    return _replay_into_store(
        spark,
        folder,
        OpenWindowStore(spark, new_workspace_path(spark, "window-stream")),
    )


def stream_next_available(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a live view of the next open slot for each center and test."""
    output_path = new_workspace_path(spark, "board-stream")
    store = NextSlotBoard(
        spark, output_path, lambda: load_table(spark, folder, "centers")
    )
    return _replay_into_store(spark, folder, store)
