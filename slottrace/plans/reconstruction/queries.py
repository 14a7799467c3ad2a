"""Queries that reconstruct statuses, bookings and cancellations from sightings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slottrace.jobs.figures import draw_booking_figures, draw_closeup
from slottrace.jobs.reconstruction import reconstruct, build_final_statuses
from slottrace.operators import bookings, history, occupancy, spells
from slottrace.plans.inputs import (
    load_dataset,
    load_master,
    load_run_files,
    load_sightings,
)
from slottrace.schemas import SLOT_KEY
from slottrace.workspace import new_workspace_path

CLOSEUP_DAY = date(2024, 10, 25)


def slot_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each past slot's status at every run."""
    return history.history(load_sightings(spark, folder))


def slot_history_all(spark: SparkSession, folder: str) -> DataFrame:
    """Return each slot's status at every run, including future slots."""
    return history.history(load_sightings(spark, folder), past_only=False)


def slot_history_prefiltered(spark: SparkSession, folder: str) -> DataFrame:
    """Build the status history after filtering the sightings to past slots."""
    return history.history(load_sightings(spark, folder).past())


def status_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each slot's history as spells: contiguous intervals with the same status."""
    spells_df = spells.spells(load_sightings(spark, folder), past_only=False)
    return spells_df.select(*SLOT_KEY, "first_grab", "last_grab", "status", "grabs")


def any_booked_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Smooth the status history over hourly, three-hour and daily buckets of runs."""
    return history.build_smoothed_history(load_sightings(spark, folder))


def final_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each past slot was ultimately booked or unused."""
    return bookings.final_status(load_sightings(spark, folder))


def booking_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the booking and cancellation events for past slots."""
    return bookings.activity(load_sightings(spark, folder))


def activity_since_posting(spark: SparkSession, folder: str) -> DataFrame:
    """Return each past slot's numbered events, without counting its posting as a cancellation."""
    events_df = bookings.activity(load_sightings(spark, folder), since_posting=True)
    return bookings.with_event_numbers(events_df)


def slot_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Return each past slot with the overall, daily and hourly occupancy of its series."""
    return occupancy.slot_occupancy(final_status(spark, folder))


def daily_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count booked and unused slots per center, test and day."""
    return occupancy.count_daily_statuses(final_status(spark, folder))


def groups_without_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report which of history, final status and activity are empty for each center and test."""
    sightings = load_sightings(spark, folder)
    return spells.find_empty_series(
        sightings.series(), spells.compute_series_extents(spells.spells(sightings))
    )


def extent_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the size and time range of the history, final status and activity tables."""
    extents_df = spells.compute_series_extents(
        spells.spells(load_sightings(spark, folder))
    )
    return spells.compute_feature_extents(extents_df)


def center_closeup(
    spark: SparkSession,
    folder: str,
    day: date = CLOSEUP_DAY,
    center: int | None = None,
    test: str | None = None,
) -> DataFrame:
    """Return statuses and events for one day's slots in one series (default: the day's busiest)."""
    return history.build_closeup(load_master(spark, folder), day, center, test)


def reconstruct_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Write all reconstructed tables and return each past slot's outcome and first event."""
    return reconstruct(
        load_master(spark, folder), new_workspace_path(spark, "reconstruction")
    )


def final_status_from_run_files(spark: SparkSession, folder: str) -> DataFrame:
    """Build the final statuses from the run folders in a single restartable job."""
    return build_final_statuses(
        load_run_files(spark, folder), new_workspace_path(spark, "final-status")
    )


def booking_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Plot history, final status and activity per center and test, and list the output files."""
    return draw_booking_figures(
        load_master(spark, folder), new_workspace_path(spark, "figures")
    )


def closeup_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Plot the default day and series of :func:`center_closeup` and list the output files."""
    return draw_closeup(
        load_master(spark, folder), new_workspace_path(spark, "figures"), CLOSEUP_DAY
    )
