"""Queries on wait times, booking speed and patient booking patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slottrace.jobs.forecast import backtest_forecast
from slottrace.models import clusters, rate_factors, regression, survival, waves
from slottrace.operators import availability, bookings
from slottrace.operators.spells import spells
from slottrace.plans.inputs import load_distances, load_master, load_sightings
from slottrace.workspace import new_workspace_path


def _load_events(spark: SparkSession, folder: str) -> DataFrame:
    return bookings.activity(load_sightings(spark, folder), since_posting=True)


def _load_first_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return bookings.first_bookings(load_sightings(spark, folder))


def next_slot_wait(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the wait time until the next open slot for each center, test and run."""
    return availability.compute_next_slot_waits(load_sightings(spark, folder))


def center_wait_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank centers by median wait time, shortest first."""
    return availability.rank_centers_by_wait(next_slot_wait(spark, folder))


def whole_day_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    """Detect days whose open slots all disappeared at once, e.g. because a clinic closed."""
    days_df = availability.whole_day_withdrawals(load_sightings(spark, folder))
    return days_df.withColumn("returned", days_df["returned_at"].isNotNull()).drop(
        "returned_at"
    )


def center_town_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each center's nearest town and the distance to it."""
    return load_distances(spark, folder)


def booking_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each test's survival curve: the fraction of slots still unbooked by days online."""
    return survival.estimate_survival(
        spells(load_sightings(spark, folder), past_only=False)
    )


def booking_rate_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the separate effects of center, weekday and hour on the booking rate."""
    return rate_factors.fit_rate_factors(
        bookings.final_status(load_sightings(spark, folder))
    )


def booking_speed_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear model of centers' hours to booking on distance, test count and age group."""
    features_df = regression.build_center_features(
        load_master(spark, folder),
        load_sightings(spark, folder),
        load_distances(spark, folder),
    )
    return regression.fit_least_squares(
        features_df, regression.CENTER_FEATURES, "mean_hours"
    )


def slot_booking_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last week's slots with their actual outcomes and week-ahead forecasts."""
    return backtest_forecast(
        load_master(spark, folder), new_workspace_path(spark, "forecast")
    )


def center_pattern_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group centers into three clusters by the time of day their patients book."""
    return clusters.with_clusters(
        clusters.build_booking_profiles(_load_first_bookings(spark, folder))
    )


def unusual_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spikes in bookings, cancellations or closures at a center or across a town."""
    expected_df = waves.compute_expected_activity(load_sightings(spark, folder))
    return waves.detect_activity_spikes(expected_df, load_distances(spark, folder))
