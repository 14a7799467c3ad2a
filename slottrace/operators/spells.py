"""Spells: contiguous intervals in which a slot's status does not change.

Spells are a run-length encoding of the history with only a few rows per slot, so counts and
extents of the history are computed from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slottrace.functions.text import format_duration
from slottrace.operators.bookings import action_label, status_label
from slottrace.operators.changes import detect_listing_changes, with_last_run
from slottrace.operators.sightings import Sightings
from slottrace.operators.statistics import create_values_df
from slottrace.schemas import AVAILABLE, SERIES_KEY, SLOT_KEY, require_columns

# The three reconstructed tables, each with its series names for available and booked slots.
FEATURE_SERIES = {
    "history": ["history_available", "history_booked"],
    "final_status": ["final_available", "final_booked"],
    "activity": ["cancel", "book"],
}


def spells(sightings: Sightings, past_only: bool = True) -> DataFrame:
    """Return one row per spell: ``status``, ``first_grab``, ``last_grab`` and ``grabs`` count.

    ``first_run`` is the number of its first run in the series. ``previous_grab`` and ``next_grab``
    are the grabs just before and after it, null before a slot's first spell and after its last.
    """
    selected = sightings.past() if past_only else sightings
    runs = sightings.runs()
    changes = detect_listing_changes(selected.packed, runs).where("grab <= appointment")
    end_boundaries = with_last_run(selected.slots().select(*SLOT_KEY), runs).select(
        *SLOT_KEY,
        (F.col("statuses") + 1).alias("run_no"),
        F.col("last_grab").alias("previous_grab"),
        "series_start",
    )
    # Each boundary ends the spell that began at the previous boundary. A slot's first spell is an
    # unlisted one from the start of the series, and is empty if the first run lists the slot.
    slot_window = Window.partitionBy(*SLOT_KEY)
    ordered_window = slot_window.orderBy("run_no")
    first_run = F.lag("run_no", 1, 1).over(ordered_window)
    first_grab = F.coalesce(
        F.lag("grab").over(ordered_window), F.max("series_start").over(slot_window)
    )
    return (
        changes.unionByName(end_boundaries, allowMissingColumns=True)
        .select(
            *SLOT_KEY,
            first_grab.alias("first_grab"),
            F.col("previous_grab").alias("last_grab"),
            status_label(F.lag("listed").over(ordered_window)).alias("status"),
            (F.col("run_no") - first_run).alias("grabs"),
            first_run.alias("first_run"),
            F.lag("previous_grab").over(ordered_window).alias("previous_grab"),
            F.col("grab").alias("next_grab"),
        )
        .where("grabs > 0")
    )


def spell_start_action() -> Column:
    """Return the action that starts a spell, or null for a slot's first spell."""
    return F.when(
        F.col("previous_grab").isNotNull(), action_label(F.col("status") == AVAILABLE)
    )


def derive_activity_from_spells(slot_spells: DataFrame) -> DataFrame:
    """Return one event for the start of each spell, excluding each slot's first spell."""
    require_columns(
        slot_spells, [*SLOT_KEY, "status", "first_grab", "previous_grab"], "the spells"
    )
    return slot_spells.where("previous_grab IS NOT NULL").select(
        *SLOT_KEY,
        F.col("first_grab").alias("grab"),
        "previous_grab",
        spell_start_action().alias("action"),
    )


def derive_final_status_from_spells(slot_spells: DataFrame) -> DataFrame:
    """Return each slot's final status, taken from its last spell."""
    require_columns(
        slot_spells, [*SLOT_KEY, "status", "last_grab", "next_grab"], "the spells"
    )
    return slot_spells.where("next_grab IS NULL").select(
        *SLOT_KEY, "last_grab", F.col("status").alias("final_status")
    )


def summarize_slots(slot_spells: DataFrame) -> DataFrame:
    """Return each slot's history row count, final status and first event, if any."""
    event_grab = F.when(F.col("previous_grab").isNotNull(), F.col("first_grab"))
    return slot_spells.groupBy(*SLOT_KEY).agg(
        F.sum("grabs").alias("history_rows"),
        F.max("last_grab").alias("last_grab"),
        F.max_by("status", "last_grab").alias("final_status"),
        F.min(event_grab).alias("first_event_grab"),
        F.min_by(spell_start_action(), event_grab).alias("first_action"),
    )


def build_feature_series(slot_spells: DataFrame) -> DataFrame:
    """Return the row count and grab range each spell contributes per ``feature`` and ``series``."""

    def make_entry(
        feature: str, series: Column, row_count: Column, first_col: str, last_col: str
    ) -> Column:
        return F.struct(
            F.lit(feature).alias("feature"),
            series.alias("series"),
            row_count.cast("long").alias("row_count"),
            F.col(first_col).alias("first_grab"),
            F.col(last_col).alias("last_grab"),
        )

    history_series = F.concat(F.lit("history_"), "status")
    final_series = F.when(
        F.col("next_grab").isNull(), F.concat(F.lit("final_"), "status")
    )
    entries = F.array(
        make_entry(
            "history", history_series, F.col("grabs"), "first_grab", "last_grab"
        ),
        make_entry("final_status", final_series, F.lit(1), "last_grab", "last_grab"),
        make_entry(
            "activity", spell_start_action(), F.lit(1), "first_grab", "first_grab"
        ),
    )
    return slot_spells.select(*SLOT_KEY, F.inline(entries)).where("series IS NOT NULL")


def compute_series_extents(slot_spells: DataFrame) -> DataFrame:
    """Compute the row count and time range of each non-empty ``series`` per center and test."""
    per_series = build_feature_series(slot_spells).groupBy(
        *SERIES_KEY, "feature", "series"
    )
    return per_series.agg(*_extent_aggregates("appointment", "appointment"))


def _extent_aggregates(
    first_appointment_col: str, last_appointment_col: str
) -> list[Column]:
    return [
        F.sum("row_count").alias("row_count"),
        F.min("first_grab").alias("first_grab"),
        F.max("last_grab").alias("last_grab"),
        F.min(first_appointment_col).alias("first_appointment"),
        F.max(last_appointment_col).alias("last_appointment"),
    ]


def compute_feature_extents(extents: DataFrame) -> DataFrame:
    """Roll up :func:`compute_series_extents` to a row count and time range per feature."""
    totals = extents.groupBy("feature").agg(
        *_extent_aggregates("first_appointment", "last_appointment")
    )
    features = create_values_df(extents.sparkSession, "feature", list(FEATURE_SERIES))
    return features.join(totals, "feature", "left").select(
        "feature",
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        "first_grab",
        "last_grab",
        format_duration("first_grab", "last_grab").alias("grab_span"),
        "first_appointment",
        "last_appointment",
        format_duration("first_appointment", "last_appointment").alias(
            "appointment_span"
        ),
    )


def find_empty_series(series: DataFrame, extents: DataFrame) -> DataFrame:
    """Find which of the six feature series have no rows for each center and test in ``series``."""
    series_names = [name for pair in FEATURE_SERIES.values() for name in pair]
    expected = series.select(
        *SERIES_KEY, F.explode(F.lit(series_names)).alias("series")
    )
    return expected.join(extents, [*SERIES_KEY, "series"], "left_anti")


def compute_series_totals(slots: DataFrame, extents: DataFrame) -> DataFrame:
    """Count slots, history rows, final statuses and events per center and test in ``slots``."""
    series_by_metric = {
        "history_rows": FEATURE_SERIES["history"],
        "final_available": ["final_available"],
        "final_booked": ["final_booked"],
        "books": ["book"],
        "cancels": ["cancel"],
    }
    metric_counts = extents.groupBy(*SERIES_KEY).agg(
        *(
            F.sum(F.when(F.col("series").isin(series_names), F.col("row_count"))).alias(
                metric
            )
            for metric, series_names in series_by_metric.items()
        )
    )
    slot_counts = slots.groupBy(*SERIES_KEY).agg(F.count("*").alias("slots"))
    return slot_counts.join(metric_counts, SERIES_KEY, "left").fillna(
        0, list(series_by_metric)
    )
