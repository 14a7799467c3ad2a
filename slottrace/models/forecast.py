"""Forecast which slots will be booked, one week ahead.

Weeks are counted back from the latest grab. Each slot's features are computed as of the forecast
*origin*, the start of the week containing the slot. Week 0 is the coming week, week 1 the one that
just ended, and so on; the model for a given week is trained only on earlier weeks.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slottrace.functions.times import hours, minutes_between, whole_days_between
from slottrace.operators.sightings import Sightings
from slottrace.operators.spells import spells
from slottrace.schemas import AVAILABLE, SERIES_KEY, SLOT_KEY
from slottrace.sources.stored import StoredTable, replace_tables

HORIZON_HOURS = 168

# Weight of the prior as a pseudo-count of slots. Shrinks small-sample rates towards the prior.
PRIOR_SLOTS = 20
# Prior probability that a slot has the same status at the start and end of the week.
PRIOR_PERSISTENCE = 0.75

_FEATURE_COLUMNS = ["listed", "days_ahead"]


def build_weekly_examples(sightings: Sightings) -> DataFrame:
    """Return each slot through the coming ``week``, with its features at the origin and its label.

    ``listed`` is null for a slot that was not online by the origin. ``booked`` is null in week 0.
    """
    within_horizon = F.col("appointment") <= sightings.latest_grab + hours(
        HORIZON_HOURS
    )
    weeks_back = F.floor(
        minutes_between("appointment", "latest_grab") / (HORIZON_HOURS * 60)
    )
    is_available = F.col("status") == AVAILABLE
    started_by_origin = F.col("first_grab") <= F.col("origin")
    available_at_origin = F.max_by(
        is_available, F.when(started_by_origin, F.col("first_run"))
    )
    return (
        spells(sightings, past_only=False)
        .where(within_horizon)
        .withColumn("latest_grab", sightings.latest_grab)
        .withColumn("week", (weeks_back + 1).cast("int"))
        .withColumn(
            "origin", F.col("latest_grab") - hours(F.col("week") * HORIZON_HOURS)
        )
        .groupBy(
            *SLOT_KEY,
            "week",
            whole_days_between("origin", "appointment").alias("days_ahead"),
        )
        .agg(
            F.when(
                F.bool_or(is_available & started_by_origin), available_at_origin
            ).alias("listed"),
            F.when(F.col("week") > 0, ~F.max_by(is_available, "first_run")).alias(
                "booked"
            ),
        )
    )


@dataclass(frozen=True)
class BookingModel:
    """Booking ``rates`` by a slot's status and days ahead, with ``adjustments`` per series.

    Both are shrunk towards their parent level, so that sparse groups cannot skew a forecast.
    """

    rates: DataFrame
    adjustments: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> BookingModel:
        """Fit the model on the labelled rows from :func:`build_weekly_examples`."""
        counts = (
            examples.where("listed IS NOT NULL AND booked IS NOT NULL")
            .groupBy(*SERIES_KEY, *_FEATURE_COLUMNS)
            .agg(F.count("*").alias("slots"), F.count_if("booked").alias("booked"))
        )
        status_window = Window.partitionBy("listed")
        status_rate = _smoothed_rate(
            F.sum("booked").over(status_window),
            F.sum("slots").over(status_window),
            _prior_rate(),
        )
        rate = _smoothed_rate(F.col("booked"), F.col("slots"), status_rate)
        rates = (
            counts.groupBy(*_FEATURE_COLUMNS)
            .agg(F.sum("slots").alias("slots"), F.sum("booked").alias("booked"))
            .select(*_FEATURE_COLUMNS, rate.alias("rate"))
        )
        residual = F.sum(F.col("booked") - F.col("slots") * F.col("rate"))
        adjustments = (
            counts.join(rates, _FEATURE_COLUMNS)
            .groupBy(*SERIES_KEY, "listed")
            .agg(
                _smoothed_rate(residual, F.sum("slots"), F.lit(0.0)).alias("adjustment")
            )
        )
        return cls(rates, adjustments)

    def save(self, path: str) -> BookingModel:
        """Write the model's tables under ``path`` and return a model backed by the saved tables."""
        return BookingModel(**replace_tables(path, vars(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BookingModel:
        """Read a saved model."""
        return cls(
            *(
                StoredTable(spark, f"{path}/{field.name}").read()
                for field in fields(cls)
            )
        )

    def score(self, examples: DataFrame) -> DataFrame:
        """Predict the booking ``probability`` of each slot that was online by its origin."""
        estimate = F.coalesce("rate", _prior_rate()) + F.coalesce(
            "adjustment", F.lit(0.0)
        )
        probability = F.greatest(F.least(estimate, F.lit(1.0)), F.lit(0.0))
        return (
            examples.where("listed IS NOT NULL")
            .join(self.rates, _FEATURE_COLUMNS, "left")
            .join(self.adjustments, [*SERIES_KEY, "listed"], "left")
            .select(*SLOT_KEY, "booked", probability.alias("probability"))
        )


def _prior_rate() -> Column:
    return F.when(F.col("listed"), 1 - PRIOR_PERSISTENCE).otherwise(PRIOR_PERSISTENCE)


def _smoothed_rate(total: Column, num_slots: Column, prior: Column) -> Column:
    return (total + PRIOR_SLOTS * prior) / (num_slots + PRIOR_SLOTS)


def evaluate_forecast(
    predictions: DataFrame, training_examples: DataFrame
) -> DataFrame:
    """Return one row with the mean squared errors of the forecast and a historical-rate baseline."""
    label = F.col("booked").cast("double")
    return predictions.withColumn(
        "share", training_examples.select(F.avg(label)).scalar()
    ).select(
        F.count("*").alias("slots"),
        F.avg(F.pow(label - F.col("probability"), 2)).alias("model_error"),
        F.avg(F.pow(label - F.col("share"), 2)).alias("baseline_error"),
    )
