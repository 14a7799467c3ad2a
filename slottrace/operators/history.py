"""The status history: one row per slot and run of its series up to the appointment."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slottrace.functions.columns import integer_divide
from slottrace.functions.times import floor_to_hours, time_literal, to_utc
from slottrace.operators.bookings import ACTIVITY_COLUMNS, action_label, status_label
from slottrace.operators.changes import with_run_sequence
from slottrace.operators.sightings import Sightings
from slottrace.operators.spells import spell_start_action, spells
from slottrace.schemas import (
    AVAILABLE,
    BOOKED,
    SERIES_KEY,
    SIGHTING_KEY,
    SLOT_KEY,
    require_columns,
)

HISTORY_COLUMNS = [*SIGHTING_KEY, "status"]

# Smoothed status columns and their bucket sizes in hours.
BUCKET_HOURS = {"status_hour": 1, "status_3_hours": 3, "status_day": 24}

_RUNS_PER_CHUNK = 32


def history(sightings: Sightings, past_only: bool = True) -> DataFrame:
    """Return each slot's status (available or booked) at every run of its series."""
    return expand_spells_to_history(spells(sightings, past_only), sightings.runs())


def expand_spells_to_history(slot_spells: DataFrame, runs: DataFrame) -> DataFrame:
    """Expand each spell into one row per run."""
    require_columns(
        slot_spells, [*SLOT_KEY, "status", "first_run", "grabs"], "the spells"
    )
    return _join_spells_to_runs(slot_spells, with_run_sequence(runs)).select(
        *HISTORY_COLUMNS
    )


def _join_spells_to_runs(
    slot_spells: DataFrame, runs: DataFrame, *run_columns: str
) -> DataFrame:
    """Range-join each spell to the runs that it covers.

    Adding a chunk of consecutive runs to the join key spreads a skewed series over many tasks, and
    the result only expands to full size after the last shuffle.
    """
    first_run = F.col("first_run")
    last_run = F.col("first_run") + F.col("grabs") - 1
    chunks = F.sequence(
        integer_divide(first_run, _RUNS_PER_CHUNK),
        integer_divide(last_run, _RUNS_PER_CHUNK),
    )
    chunk = integer_divide(F.col("run_no"), _RUNS_PER_CHUNK).alias("chunk")
    return (
        slot_spells.withColumn("chunk", F.explode(chunks))
        .join(
            runs.select(*SERIES_KEY, chunk, "run_no", "grab", *run_columns),
            [*SERIES_KEY, "chunk"],
        )
        .where(F.col("run_no").between(first_run, last_run))
    )


def build_smoothed_history(sightings: Sightings) -> DataFrame:
    """Build the history with smoothed statuses: booked at any run in the same London time bucket.

    Spells alternate, so a bucket contains a booked status if and only if the row's own spell is
    booked or the bucket overlaps an adjacent spell. This avoids a window over the history.
    """
    bucket_bounds, smoothed_columns = {}, []
    for name, hours in BUCKET_HOURS.items():
        bucket_window = Window.partitionBy(
            *SERIES_KEY, floor_to_hours("grab_local", hours)
        )
        bucket_bounds[f"{name}_from"] = F.min("run_no").over(bucket_window)
        bucket_bounds[f"{name}_until"] = F.max("grab").over(bucket_window)
        spans_spells = (F.col(f"{name}_from") < F.col("first_run")) | (
            F.col(f"{name}_until") >= F.col("next_grab")
        )
        smoothed_columns.append(
            F.when(spans_spells, BOOKED).otherwise(F.col("status")).alias(name)
        )
    runs = with_run_sequence(sightings.runs()).withColumns(bucket_bounds)
    return _join_spells_to_runs(spells(sightings), runs, *bucket_bounds).select(
        *HISTORY_COLUMNS, *smoothed_columns
    )


def with_actions(statuses: DataFrame) -> DataFrame:
    """Add ``previous_grab`` and ``action`` (null if the status is unchanged) to a history."""
    require_columns(statuses, HISTORY_COLUMNS, "the history")
    slot_window = Window.partitionBy(*SLOT_KEY).orderBy("grab")
    status_changed = F.col("status") != F.lag("status").over(slot_window)
    return statuses.withColumns(
        {
            "previous_grab": F.lag("grab").over(slot_window),
            "action": F.when(
                status_changed, action_label(F.col("status") == AVAILABLE)
            ),
        }
    )


def activity_of_history(statuses: DataFrame) -> DataFrame:
    """Extract the events from any history table, such as a stored, filtered or corrected one."""
    return with_actions(statuses).where("action IS NOT NULL").select(*ACTIVITY_COLUMNS)


def final_status_of_history(statuses: DataFrame) -> DataFrame:
    """Return each slot's latest status from any history table."""
    require_columns(statuses, HISTORY_COLUMNS, "the history")
    return statuses.groupBy(*SLOT_KEY).agg(
        F.max("grab").alias("last_grab"),
        status_label(F.max_by(F.col("status") == AVAILABLE, "grab")).alias(
            "final_status"
        ),
    )


def build_closeup(
    master: DataFrame, day: date, center: int | None = None, test: str | None = None
) -> DataFrame:
    """Build the history and events of one day's slots; see :func:`select_series_sightings`."""
    sightings = select_series_sightings(master, center, test, day).materialized()
    action = F.when(F.col("run_no") == F.col("first_run"), spell_start_action())
    statuses = _join_spells_to_runs(
        spells(sightings).where(is_on_day(day)), with_run_sequence(sightings.runs())
    )
    return statuses.select(*HISTORY_COLUMNS, action.alias("action"))


def is_on_day(day: date) -> Column:
    """Check whether a slot falls on ``day`` in London time, excluding both midnights."""
    midnight = datetime.combine(day, time())
    start, end = (
        to_utc(time_literal(midnight + timedelta(days=days))) for days in (0, 1)
    )
    return (F.col("appointment") > start) & (F.col("appointment") < end)


def select_series_sightings(
    master: DataFrame,
    center: int | None = None,
    test: str | None = None,
    day: date | None = None,
) -> Sightings:
    """Select the past slots of one center and test, pushing the filter down to the master scan.

    If ``center`` or ``test`` is omitted, use the matching series with the most sightings of slots
    on ``day``, or of past slots if no day is given. The series is then analyzed in isolation, so
    its own runs determine which of these slots have a history.
    """
    latest_grab = Sightings.scanned(master).packed.select(F.max("last_grab")).first()[0]
    is_past = F.col("appointment") <= time_literal(latest_grab)
    if center is None or test is None:
        candidates = _filter_master(master, center, test)
        if day:
            candidates = candidates.where(
                F.col("appointment_timestamp").startswith(str(day))
            )
        center, test = (
            Sightings.scanned(candidates)
            .packed.where(is_on_day(day) if day else is_past)
            .groupBy(*SERIES_KEY)
            .agg(F.sum(F.size("grabs")).alias("sightings"))
            .orderBy(F.desc("sightings"), *SERIES_KEY)
            .select(*SERIES_KEY)
            .first()
        ) or (None, None)
    series_rows = master.where(
        (F.col("center_id") == center) & (F.col("test_type") == test)
    )
    return Sightings.scanned(series_rows).where(is_past)


def _filter_master(
    master: DataFrame, center: int | None, test: str | None
) -> DataFrame:
    for name, value in (("center_id", center), ("test_type", test)):
        if value is not None:
            master = master.where(F.col(name) == value)
    return master
