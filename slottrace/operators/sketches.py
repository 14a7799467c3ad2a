"""Cheap approximate aggregates from mergeable sketches, whose size does not grow with the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slottrace.functions.times import local_date, minutes_between
from slottrace.operators.sightings import (
    Sightings,
    select_keyed_rows,
    with_appointment,
    with_grab,
)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def estimate_distinct_slots(master: DataFrame) -> DataFrame:
    """Estimate the distinct slots listed per test on each London day, and over ``all`` days.

    Sketches ignore duplicates, so they are built directly from the scan and only the sketches are
    shuffled.
    """
    daily_sketches = (
        with_appointment(with_grab(select_keyed_rows(master)))
        .groupBy("test", local_date("grab").alias("period"))
        .agg(
            F.hll_sketch_agg(F.xxhash64("id", "appointment"), _REGISTER_BITS).alias(
                "sketch"
            )
        )
        .withColumn("period", F.col("period").cast("string"))
    )
    return (
        daily_sketches.withColumn("period", F.explode(F.array("period", F.lit("all"))))
        .groupBy("test", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("slots_estimate"))
    )


def estimate_lead_time_quantiles(
    sightings: Sightings, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate lead time percentiles per test, in minutes from a run to its available slots."""
    lead_quantiles = F.percentile_approx(
        minutes_between("grab", "appointment"),
        [p / 100 for p in percentiles],
        _QUANTILE_ACCURACY,
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "leads")
    return (
        sightings.rows()
        .where("appointment > grab")
        .groupBy("test")
        .agg(F.count("*").alias("sightings"), lead_quantiles.alias("leads"))
        .select(
            "test",
            "sightings",
            F.explode(by_percentile).alias("percentile", "lead_minutes"),
        )
        .select("test", "percentile", "sightings", "lead_minutes")
    )
