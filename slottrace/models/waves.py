"""Detect spikes in bookings, cancellations or closures at the center or town level.

A whole-day withdrawal is treated as a closure rather than demand. Its slots are not counted as
bookings when they disappear or as cancellations when they reappear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slottrace.functions.times import (
    floor_to_hours,
    local_date,
    minutes_between,
    to_local,
)
from slottrace.operators.availability import whole_day_withdrawals
from slottrace.operators.bookings import action_count_aggregates, activity
from slottrace.operators.changes import with_run_sequence
from slottrace.operators.sightings import Sightings
from slottrace.schemas import BOOK, CANCEL, SERIES_KEY
from slottrace.workspace import materialize

BUCKET_HOURS = 3
CLOSURE = "closure"

# Pseudocount added to the numerator and denominator so that ratios of small counts stay near 1.
PRIOR_EVENTS = 3
# A spike is not town-wide if one center accounts for more than this share of the excess events.
MAX_CENTER_SHARE = 2 / 3

_BUCKET_KEYS = ["action", "bucket_start"]


def compute_expected_activity(sightings: Sightings) -> DataFrame:
    """Compute observed and ``expected`` ``events`` per center, action and local three-hour bucket.

    The baseline is the center's average rate times the minutes covered by the bucket's runs, scaled
    by activity across all centers and by the center's time-of-day seasonality. This avoids flagging
    weekday effects, a center's daily peak or the backlog after a collector outage as spikes.
    """
    center_window = Window.partitionBy("id", "action")
    event_rate = F.sum("events").over(center_window) / F.sum("minutes").over(
        center_window
    )
    buckets = materialize(
        _aggregate_observed_buckets(sightings).withColumn(
            "expected", event_rate * F.col("minutes")
        )
    )

    global_factor = _smoothed_ratio(F.sum("events"), F.sum("expected")).alias(
        "busyness"
    )
    hour_window = Window.partitionBy("id", "action", F.hour("bucket_start"))
    other_day_sums = (
        F.sum(name).over(hour_window) - F.col(name) for name in ("events", "expected")
    )
    hour_factor = _smoothed_ratio(*other_day_sums)
    return (
        buckets.join(buckets.groupBy(*_BUCKET_KEYS).agg(global_factor), _BUCKET_KEYS)
        .withColumn("expected", F.col("expected") * F.col("busyness"))
        .select(
            "id",
            *_BUCKET_KEYS,
            "events",
            (F.col("expected") * hour_factor).alias("expected"),
        )
    )


def _aggregate_observed_buckets(sightings: Sightings) -> DataFrame:
    """Aggregate ``events`` and ``minutes`` of exposure per center, action and bucket."""
    run_intervals = with_run_sequence(sightings.runs()).select(
        "id", "grab", minutes_between("previous_grab", "grab").alias("minutes")
    )
    day_key = [*SERIES_KEY, "appointment_date"]
    withdrawals = materialize(whole_day_withdrawals(sightings))
    closure_transitions = withdrawals.select(
        *day_key, F.explode(F.array("grab", "returned_at")).alias("grab")
    )
    return (
        activity(sightings, past_only=False, since_posting=True)
        .withColumn("appointment_date", local_date("appointment"))
        .join(closure_transitions, [*day_key, "grab"], "anti")
        .groupBy("id", "grab")
        .agg(*action_count_aggregates())
        .unionByName(
            withdrawals.select("id", "grab", "slots_lost"), allowMissingColumns=True
        )
        .unionByName(run_intervals, allowMissingColumns=True)
        .groupBy(
            "id", floor_to_hours(to_local("grab"), BUCKET_HOURS).alias("bucket_start")
        )
        .agg(
            F.sum("minutes").alias("minutes"),
            F.coalesce(F.sum("books"), F.lit(0)).alias(BOOK),
            F.coalesce(F.sum("cancels"), F.lit(0)).alias(CANCEL),
            F.coalesce(F.sum("slots_lost"), F.lit(0)).alias(CLOSURE),
        )
        .where("minutes > 0")
        .unpivot(
            ["id", "bucket_start", "minutes"],
            [BOOK, CANCEL, CLOSURE],
            "action",
            "events",
        )
    )


def _smoothed_ratio(observed: Column, expected: Column) -> Column:
    return (observed + PRIOR_EVENTS) / (expected + PRIOR_EVENTS)


def detect_activity_spikes(
    expected_activity: DataFrame,
    nearest_towns: DataFrame,
    min_score: float = 3.5,
    min_events: int = 5,
) -> DataFrame:
    """Return the buckets in which a ``center`` or ``town`` had far more events than expected.

    ``score`` is the square root of the Poisson deviance and can be read like a z-score.
    ``centers`` is the number of centers that exceeded their expected count.
    """
    observed = F.col("events")
    expected = F.col("expected")
    with_towns = expected_activity.join(
        nearest_towns.select("id", "town_id", "town_name"), "id", "left"
    )
    town_bucket_key = ["town_id", "town_name", *_BUCKET_KEYS]
    centers = with_towns.selectExpr(
        "'center' AS scope",
        "id",
        *town_bucket_key,
        "1L AS centers",
        "events",
        "expected",
    )
    towns = (
        with_towns.where("town_id IS NOT NULL")
        .groupBy(F.lit("town").alias("scope"), *town_bucket_key)
        .agg(
            F.count_if(observed > expected).alias("centers"),
            F.sum(observed).alias("events"),
            F.sum(expected).alias("expected"),
            F.max(observed - expected).alias("largest_surplus"),
        )
        .where(F.col("largest_surplus") <= MAX_CENTER_SHARE * (observed - expected))
        .drop("largest_surplus")
    )
    deviance = 2 * (
        observed * F.log(F.try_divide(observed, expected)) - (observed - expected)
    )
    return (
        centers.unionByName(towns, allowMissingColumns=True)
        .where((observed >= min_events) & (observed > expected))
        .withColumn("score", F.sqrt(F.greatest(deviance, F.lit(0.0))))
        .where(F.col("score") >= min_score)
    )
