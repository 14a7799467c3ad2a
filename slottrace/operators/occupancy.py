"""Occupancy: the percentage of slots whose final status is booked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slottrace.functions.columns import percent
from slottrace.functions.times import floor_to_hours, local_date, to_local
from slottrace.schemas import AVAILABLE, BOOKED, SERIES_KEY, SLOT_KEY, require_columns


def slot_occupancy(final: DataFrame) -> DataFrame:
    """Add the series' overall, daily and hourly occupancy rates to each final status.

    A series has at most one slot per minute, and final statuses are already partitioned by series,
    so the three windows are small and need no additional shuffle.
    """
    require_columns(final, [*SLOT_KEY, "final_status"], "the final status")

    def occupancy_rate(*period_columns: str) -> Column:
        window = Window.partitionBy(*SERIES_KEY, *period_columns)
        booked_count = F.count_if(F.col("final_status") == BOOKED).over(window)
        return percent(booked_count, F.count("*").over(window))

    return (
        final.withColumn("appointment_hour", floor_to_hours(to_local("appointment"), 1))
        .withColumn("appointment_day", F.col("appointment_hour").cast("date"))
        .select(
            *SLOT_KEY,
            "final_status",
            occupancy_rate().alias("overall_rate"),
            "appointment_day",
            occupancy_rate("appointment_day").alias("daily_rate"),
            "appointment_hour",
            occupancy_rate("appointment_hour").alias("hourly_rate"),
        )
    )


def count_daily_statuses(final: DataFrame) -> DataFrame:
    """Count booked and available slots per series and London day, with the occupancy rate."""
    require_columns(final, [*SLOT_KEY, "final_status"], "the final status")
    return (
        final.groupBy(*SERIES_KEY, local_date("appointment").alias("appointment_day"))
        .agg(
            *(
                F.count_if(F.col("final_status") == s).alias(s)
                for s in (BOOKED, AVAILABLE)
            )
        )
        .withColumn("rate", percent(F.col(BOOKED), F.col(BOOKED) + F.col(AVAILABLE)))
    )
