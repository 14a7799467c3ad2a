"""Change detection for reconstructing bookings without cross joining slots and runs.

:func:`detect_listing_changes` finds the runs in which a slot appears or disappears, and
:func:`with_last_run` finds the last run at or before its appointment. Their window partitions hold
at most one row per calendar minute, regardless of how many rows the center has in the master table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slottrace.functions.columns import evaluate_once
from slottrace.operators.sightings import week_index
from slottrace.schemas import SERIES_KEY, SLOT_KEY


def with_run_sequence(runs: DataFrame) -> DataFrame:
    """Add each run's ``run_no``, ``previous_grab`` and ``next_grab`` within its series."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("grab")
    return runs.withColumns(
        {
            "run_no": F.row_number().over(series_window),
            "previous_grab": F.lag("grab").over(series_window),
            "next_grab": F.lead("grab").over(series_window),
        }
    )


def listings(
    packed: DataFrame, runs: DataFrame, key: Sequence[str] = SLOT_KEY
) -> DataFrame:
    """Explode packed sightings into one row per ``key`` and run that lists it.

    ``previous_grab`` and ``next_grab`` are the adjacent runs in the series. ``previous_listing``
    and ``next_listing`` are the nearest runs that also list the key. The arrays are exploded only
    after the last shuffle, which joins each one to the runs of its series and week.
    """
    key_window = Window.partitionBy(*key).orderBy("week")
    weekly_grabs = packed.select(
        *key,
        "week",
        "grabs",
        F.first("first_grab").over(key_window).alias("first_appearance"),
        F.lag("last_grab").over(key_window).alias("listed_before"),
        F.lead("first_grab").over(key_window).alias("listed_after"),
    )
    weekly_runs = (
        with_run_sequence(runs)
        .groupBy(*SERIES_KEY, week_index("grab"))
        .agg(
            F.sort_array(F.collect_list("grab")).alias("runs"),
            F.min("run_no").alias("first_run"),
            F.min_by("previous_grab", "grab").alias("run_before"),
            F.max_by("next_grab", "grab").alias("run_after"),
        )
    )
    grab_index = F.col("entry")
    run_index = F.col("run")
    return (
        weekly_grabs.join(weekly_runs.hint("merge"), [*SERIES_KEY, "week"])
        .select("*", F.posexplode("grabs").alias("entry", "grab"))
        .withColumn(
            "run",
            evaluate_once(F.array_position("runs", F.col("grab")).cast("int") - 1),
        )
        .select(
            *key,
            "first_appearance",
            "grab",
            (F.col("first_run") + run_index).alias("run_no"),
            F.coalesce(F.get("runs", run_index - 1), "run_before").alias(
                "previous_grab"
            ),
            F.coalesce(F.get("runs", run_index + 1), "run_after").alias("next_grab"),
            F.coalesce(F.get("grabs", grab_index - 1), "listed_before").alias(
                "previous_listing"
            ),
            F.coalesce(F.get("grabs", grab_index + 1), "listed_after").alias(
                "next_listing"
            ),
        )
    )


def is_listed_in_adjacent_run(direction: str) -> Column:
    """Check whether the ``previous`` or ``next`` run also lists a :func:`listings` row's key."""
    return F.coalesce(
        F.col(f"{direction}_listing") == F.col(f"{direction}_grab"), F.lit(False)
    )


def detect_listing_changes(
    packed: DataFrame, runs: DataFrame, key: Sequence[str] = SLOT_KEY
) -> DataFrame:
    """Return one row for each run in which ``key`` appears in or disappears from its series.

    Columns: ``key``, its ``first_appearance``, the run's ``run_no``, ``grab`` and ``previous_grab``
    (null for the series' first run), and whether the run ``listed`` the key.
    """
    is_added = ~is_listed_in_adjacent_run("previous")
    is_removed_next = F.col("next_grab").isNotNull() & ~is_listed_in_adjacent_run(
        "next"
    )
    changes = F.array(
        F.when(
            is_added, _change(F.col("run_no"), "grab", "previous_grab", listed=True)
        ),
        F.when(
            is_removed_next,
            _change(F.col("run_no") + 1, "next_grab", "grab", listed=False),
        ),
    )
    return (
        listings(packed, runs, key)
        .where(is_added | is_removed_next)
        .select(*key, "first_appearance", F.inline(changes))
        .where("listed IS NOT NULL")
    )


def _change(
    run_no: Column, grab_column: str, previous_grab_column: str, listed: bool
) -> Column:
    return F.struct(
        run_no.alias("run_no"),
        F.col(grab_column).alias("grab"),
        F.col(previous_grab_column).alias("previous_grab"),
        F.lit(listed).alias("listed"),
    )


def with_last_run(slots: DataFrame, runs: DataFrame) -> DataFrame:
    """As-of join each slot to the runs of its series at or before its appointment.

    Adds the run count (``statuses``), the first run (``series_start``) and the last run
    (``last_grab``). Slots that precede every run in their series are dropped.
    """
    timeline = slots.withColumn("at", F.col("appointment")).unionByName(
        runs.select(*SERIES_KEY, "grab", F.col("grab").alias("at")),
        allowMissingColumns=True,
    )
    cumulative_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("at", F.col("grab").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return timeline.select(
        *slots.columns,
        F.count("grab").over(cumulative_window).alias("statuses"),
        F.min("grab").over(cumulative_window).alias("series_start"),
        F.max("grab").over(cumulative_window).alias("last_grab"),
    ).where("appointment IS NOT NULL AND statuses > 0")
