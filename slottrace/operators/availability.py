"""Appointment availability: wait times, open slots and whole-day withdrawals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slottrace.functions.times import floor_to_hours, local_date, minutes_between
from slottrace.operators.changes import (
    is_listed_in_adjacent_run,
    detect_listing_changes,
    listings,
    with_run_sequence,
)
from slottrace.operators.sightings import Sightings, merge_grab_lists, week_index
from slottrace.operators.statistics import compute_summary_stats, with_rank
from slottrace.schemas import SERIES_KEY

WINDOW_HOURS = 3


def next_slot_aggregates(grab_column: str) -> list[Column]:
    """Return ``open_slots`` and ``next_appointment`` aggregates for slots after ``grab_column``."""
    upcoming = F.when(F.col("appointment") > F.col(grab_column), F.col("appointment"))
    return [
        F.count(upcoming).alias("open_slots"),
        F.min(upcoming).alias("next_appointment"),
    ]


def compute_next_slot_waits(sightings: Sightings) -> DataFrame:
    """Compute the open slot count, next appointment and wait in minutes per series and run."""
    return (
        sightings.rows()
        .groupBy(*SERIES_KEY, "grab")
        .agg(*next_slot_aggregates("grab"))
        .withColumn("wait_minutes", minutes_between("grab", "next_appointment"))
    )


def rank_centers_by_wait(waits: DataFrame) -> DataFrame:
    """Rank centers by median wait across all their tests; ties share a rank."""
    center_stats = (
        compute_summary_stats(waits, ["id"], F.col("wait_minutes"))
        .where(F.col("values") > 0)
        .select(
            "id",
            F.col("values").alias("waits"),
            *(
                F.col(name).alias(f"{name}_minutes")
                for name in ("mean", "median", "max")
            ),
        )
    )
    return with_rank(center_stats, "median_minutes", "id", "wait_rank")


def window_start(grab_column: str = "grab") -> Column:
    """Return the start of the three-hour UTC window containing the grab timestamp."""
    return floor_to_hours(grab_column, WINDOW_HOURS).alias("window_start")


def open_slot_windows(sightings: Sightings) -> DataFrame:
    """Aggregate runs, distinct slots and mean slots per run by series and three-hour window."""
    # Windows never cross a week boundary. Counting each slot only at its first grab in the window
    # avoids a distinct count over all slots and windows.
    previous_listing = F.get("grabs", F.col("entry") - 1)
    is_first_in_window = previous_listing.isNull() | (
        previous_listing < F.col("window_start")
    )
    return (
        sightings.packed.select(
            *SERIES_KEY, "grabs", F.posexplode("grabs").alias("entry", "grab")
        )
        .select("*", window_start())
        .groupBy(*SERIES_KEY, "window_start", "grab")
        .agg(
            F.count_if(is_first_in_window).alias("slots"),
            F.count("*").alias("open_slots"),
        )
        .groupBy(*SERIES_KEY, "window_start")
        .agg(
            F.count("*").alias("runs"),
            F.sum("slots").alias("slots"),
            F.avg("open_slots").alias("mean_open_slots"),
        )
    )


def whole_day_withdrawals(sightings: Sightings, min_slots: int = 5) -> DataFrame:
    """Find future days that lost all their open slots (at least ``min_slots``) between two runs.

    This suggests a clinic closure rather than bookings. ``returned_at`` is the run that listed the
    day again, if any.
    """
    day_key = [*SERIES_KEY, "appointment_date"]
    slots = sightings.packed.withColumn("appointment_date", local_date("appointment"))
    delisted_days = (
        detect_listing_changes(
            merge_grab_lists(slots, day_key), sightings.runs(), day_key
        )
        .withColumn(
            "returned_at",
            F.lead("grab").over(Window.partitionBy(*day_key).orderBy("grab")),
        )
        .where(~F.col("listed") & (F.col("appointment_date") > local_date("grab")))
    )
    return (
        delisted_days.select(
            *day_key,
            "grab",
            "previous_grab",
            "returned_at",
            week_index("previous_grab"),
        )
        .join(slots.select(*day_key, "week", "grabs").hint("merge"), [*day_key, "week"])
        .where(F.array_contains("grabs", F.col("previous_grab")))
        .groupBy(*day_key, "week", "grab", "previous_grab", "returned_at")
        .agg(F.count("*").alias("slots_lost"))
        .where(F.col("slots_lost") >= min_slots)
        .select(*day_key, "grab", "previous_grab", "slots_lost", "returned_at")
    )


def detect_partial_runs(
    sightings: Sightings, min_missing: int = 5, min_missing_share: float = 0.5
) -> DataFrame:
    """Find runs that likely captured only some of a series' slots, e.g. from a truncated page.

    ``expected`` counts the slots listed by both adjacent runs. ``missing`` counts those absent from
    this run, each of which would be misread as a booking followed by a cancellation.
    ``first_missing`` is the earliest missing slot.
    """
    run_key = [*SERIES_KEY, "grab"]
    runs = sightings.runs()
    slot_listings = listings(sightings.packed, runs)
    stable_counts = (
        slot_listings.where(
            is_listed_in_adjacent_run("previous") & is_listed_in_adjacent_run("next")
        )
        .groupBy(*run_key)
        .count()
    )
    gaps = (
        slot_listings.where(~is_listed_in_adjacent_run("next"))
        .selectExpr(
            *SERIES_KEY, "appointment", "next_grab AS grab", "next_listing AS next_grab"
        )
        .groupBy(*run_key, "next_grab")
        .agg(F.count("*").alias("missing"), F.min("appointment").alias("first_missing"))
        .where(F.col("missing") >= min_missing)
    )
    return (
        gaps.join(with_run_sequence(runs), [*run_key, "next_grab"])
        .join(stable_counts, run_key, "left")
        .withColumn("expected", F.col("missing") + F.coalesce("count", F.lit(0)))
        .where(F.col("missing") >= min_missing_share * F.col("expected"))
        .select(
            *run_key,
            "previous_grab",
            "next_grab",
            "expected",
            "missing",
            "first_missing",
        )
    )
