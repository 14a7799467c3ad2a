"""Queries that ingest run files, clean the master table and export subsets of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slottrace.jobs import master, reconstruction, subsets
from slottrace.jobs.dataset_log import log_analysis
from slottrace.jobs.quarantine import quarantine_rows
from slottrace.operators import prepare, run_files
from slottrace.plans.inputs import (
    load_dataset,
    load_master,
    load_run_files,
    load_sightings,
)
from slottrace.plans.reconstruction.queries import CLOSEUP_DAY
from slottrace.workspace import new_workspace_path, get_shared_path


def run_folder_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each run folder's timestamp, files and appointment data size."""
    return run_files.summarize_run_folders(load_run_files(spark, folder))


def run_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each appointment file's layout so problems can be reviewed before loading."""
    return run_files.audit_files(load_run_files(spark, folder))


def build_master(spark: SparkSession, folder: str) -> DataFrame:
    """Gather all appointment files into one CSV master."""
    output_path = new_workspace_path(spark, "master")
    files_df = load_run_files(spark, folder)
    return master.build_master(
        files_df, f"{output_path}/appointments", f"{output_path}/backups"
    )


def load_center_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load all center files into one typed table."""
    return master.load_center_files(
        load_run_files(spark, folder), new_workspace_path(spark, "centers")
    )


def prepare_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Write the master table's valid, deduplicated rows as a typed, sorted schedule."""
    output_path = new_workspace_path(spark, "schedule")
    return reconstruction.prepare_schedule(load_master(spark, folder), output_path)


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the master table's invalid rows, each with a rejection reason."""
    return quarantine_rows(
        load_master(spark, folder), new_workspace_path(spark, "quarantine")
    )


def clock_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find slots that fall in a DST transition hour or whose UTC and London dates differ."""
    return prepare.find_clock_change_slots(load_master(spark, folder))


def past_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sightings of past slots."""
    return load_sightings(spark, folder).past().rows()


def export_study_subsets(spark: SparkSession, folder: str) -> DataFrame:
    """Export the first day, week and three weeks of data as smaller master tables."""
    period_subsets = subsets.build_period_subsets(load_master(spark, folder))
    return subsets.export_subsets(period_subsets, new_workspace_path(spark, "subsets"))


def export_day_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Export one day's slots, for one series and for two centers, as sample master tables."""
    day_samples = subsets.build_day_samples(load_master(spark, folder), CLOSEUP_DAY)
    return subsets.export_subsets(day_samples, new_workspace_path(spark, "samples"))
