"""Queries that seed a store from the master table and then merge pending run files into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slottrace.jobs.merges import merge_appointment_files, merge_center_files
from slottrace.plans.inputs import load_run_files, load_sightings
from slottrace.sources.tables import load_table
from slottrace.stores.activity import ActivityStore, diff_activity
from slottrace.stores.appearances import AppearanceStore, diff_first_appearances
from slottrace.stores.directory import DirectoryStore, diff_cards
from slottrace.stores.schedule import ScheduleStore, with_origin
from slottrace.workspace import new_workspace_path


def merge_new_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the run files into the stored schedule and label each sighting with its origin."""
    store = ScheduleStore(spark, new_workspace_path(spark, "schedule"))
    store.add(load_sightings(spark, folder))
    before_df = store.read()
    merge_commit = store.table.next_number()
    incoming = merge_appointment_files(load_run_files(spark, folder), store)
    return with_origin(before_df, store.read(since=merge_commit), incoming)


def upsert_first_appearance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each slot's stored first appearance before and after merging the run files."""
    store = AppearanceStore(spark, new_workspace_path(spark, "appearances"))
    store.add(load_sightings(spark, folder))
    before_df = store.read()
    merge_appointment_files(load_run_files(spark, folder), store)
    return diff_first_appearances(before_df, store.read())


def activity_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the events for past slots that are added or retracted by merging the run files."""
    store = ActivityStore(spark, new_workspace_path(spark, "activity"))
    store.add(load_sightings(spark, folder))
    before_df = store.read(past_only=True)
    merge_appointment_files(load_run_files(spark, folder), store)
    return diff_activity(before_df, store.read(past_only=True))


def upsert_center_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the center files and return each center's current card and whether it changed."""
    store = DirectoryStore(spark, new_workspace_path(spark, "directory"))
    store.add(load_table(spark, folder, "centers"))
    before_df = store.read()
    merge_center_files(load_run_files(spark, folder), store)
    return diff_cards(before_df, store.read())
