"""Infer bookings and cancellations from slots that disappear and reappear.

A slot has a status at each run of its series up to its appointment: *available* if the run lists
it, otherwise *booked*. A transition to booked is a *book* event, and a transition to available is
a *cancel* event.

``past_only`` filters the result to past appointments but still uses every run. This differs from
passing ``sightings.past()``, which also drops runs that listed only future slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slottrace.operators.changes import detect_listing_changes, with_last_run
from slottrace.operators.sightings import Sightings
from slottrace.schemas import (
    AVAILABLE,
    BOOK,
    BOOKED,
    CANCEL,
    SIGHTING_KEY,
    SLOT_KEY,
    require_columns,
)

ACTIVITY_COLUMNS = [*SIGHTING_KEY, "previous_grab", "action"]
FINAL_STATUS_COLUMNS = [*SLOT_KEY, "last_grab", "final_status"]


def status_label(is_listed: Column) -> Column:
    """Return ``AVAILABLE`` if the slot is listed, otherwise ``BOOKED``."""
    return F.when(is_listed, AVAILABLE).otherwise(BOOKED)


def action_label(is_listed: Column) -> Column:
    """Return ``CANCEL`` if the slot is listed after the event, otherwise ``BOOK``."""
    return F.when(is_listed, CANCEL).otherwise(BOOK)


def action_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count ``books`` and ``cancels``."""
    return [
        F.count_if(F.col("action") == BOOK).alias("books"),
        F.count_if(F.col("action") == CANCEL).alias("cancels"),
    ]


def activity(
    sightings: Sightings, past_only: bool = True, since_posting: bool = False
) -> DataFrame:
    """Return one row per event, each of which occurred between ``previous_grab`` and ``grab``.

    A slot looks booked until it is posted, so its first appearance is reported as a cancellation.
    Set ``since_posting`` to exclude those events.
    """
    selected = sightings.past() if past_only else sightings
    events = detect_listing_changes(selected.packed, sightings.runs()).where(
        "previous_grab IS NOT NULL AND grab <= appointment"
    )
    if since_posting:
        events = events.where("grab > first_appearance")
    return events.withColumn("action", action_label(F.col("listed"))).select(
        *ACTIVITY_COLUMNS
    )


def with_event_numbers(events: DataFrame) -> DataFrame:
    """Add ``event_no``, the 1-based sequence number of each event within its slot."""
    slot_window = Window.partitionBy(*SLOT_KEY).orderBy("grab")
    return events.withColumn("event_no", F.row_number().over(slot_window))


def get_last_listings(sightings: Sightings) -> DataFrame:
    """Return ``last_listed`` per slot: the last run to list it up to its appointment, or null."""
    appointment = F.col("appointment")
    last_valid_grab = F.array_max(F.filter("grabs", lambda grab: grab <= appointment))
    last_listed = F.when(
        F.col("last_grab") <= appointment, F.col("last_grab")
    ).otherwise(last_valid_grab)
    return sightings.packed.groupBy(*SLOT_KEY).agg(
        F.max(last_listed).alias("last_listed")
    )


def derive_final_status(last_listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Derive final statuses from the output of :func:`get_last_listings`.

    A slot is still available if its last run lists it, and booked otherwise.
    """
    status = status_label(F.col("last_listed") == F.col("last_grab"))
    final_statuses = with_last_run(last_listings, runs).withColumn(
        "final_status", status
    )
    return final_statuses.select(*FINAL_STATUS_COLUMNS)


def final_status(sightings: Sightings, past_only: bool = True) -> DataFrame:
    """Return each slot's final status (booked or available) and the run that determined it."""
    selected = sightings.past() if past_only else sightings
    return derive_final_status(get_last_listings(selected), sightings.runs())


def first_bookings(sightings: Sightings) -> DataFrame:
    """Return ``first_appearance`` and any ``first_booking`` per slot, including future slots."""
    is_booking = ~F.col("listed") & (F.col("grab") <= F.col("appointment"))
    return (
        detect_listing_changes(sightings.packed, sightings.runs())
        .groupBy(*SLOT_KEY, "first_appearance")
        .agg(F.min(F.when(is_booking, F.col("grab"))).alias("first_booking"))
    )


def summarize_slot_outcomes(final_statuses: DataFrame, events: DataFrame) -> DataFrame:
    """Return each slot's final status, event counts, and the time and action of its first event."""
    require_columns(final_statuses, FINAL_STATUS_COLUMNS, "the final status")
    require_columns(events, ACTIVITY_COLUMNS, "the activity")
    event_stats = events.groupBy(*SLOT_KEY).agg(
        *action_count_aggregates(),
        F.min("grab").alias("first_event_grab"),
        action_label(F.min_by(F.col("action") == CANCEL, "grab")).alias("first_action"),
    )
    outcomes = final_statuses.select(*SLOT_KEY, "final_status").join(
        event_stats, SLOT_KEY, "left"
    )
    return outcomes.fillna(0, ["books", "cancels"])
