"""Survival analysis of how long slots stay unbooked after they are posted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slottrace.functions.times import whole_days_between
from slottrace.schemas import AVAILABLE, SLOT_KEY


def estimate_survival(slot_spells: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of unbooked slots by test and days online.

    Each slot is observed over its first available spell. If that spell does not end in a booking,
    the slot is right-censored at the spell's last run.
    """
    spell_end = F.coalesce("next_grab", "last_grab")
    durations = (
        slot_spells.where(F.col("status") == AVAILABLE)
        .groupBy(*SLOT_KEY)
        .agg(
            whole_days_between(F.min("first_grab"), F.min(spell_end)).alias(
                "days_online"
            ),
            F.min("next_grab").alias("first_booking"),
        )
    )
    test_window = Window.partitionBy("test").orderBy("days_online")
    at_risk = F.sum("ending").over(
        Window.partitionBy("test").orderBy(F.desc("days_online"))
    )
    return (
        durations.groupBy("test", "days_online")
        .agg(F.count("*").alias("ending"), F.count("first_booking").alias("booked"))
        .select("test", "days_online", at_risk.alias("at_risk"), "booked")
        .withColumn(
            "survival",
            F.product(1 - F.col("booked") / F.col("at_risk")).over(test_window),
        )
    )
