"""Queries that profile the collected data: its columns, centers, runs and time range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slottrace.operators import availability, centers, prepare, profile, sketches
from slottrace.operators.sightings import Sightings, explode_grabs
from slottrace.plans.inputs import load_master, load_sightings, scan_sightings
from slottrace.schemas import SIGHTING_KEY
from slottrace.sources.tables import load_table
from slottrace.workspace import materialize


def _load_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.count_rows_by_category(load_master(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the type, completeness and cardinality of each column in the raw master table."""
    return profile.profile_columns(load_master(spark, folder))


def schedule_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the cleaned schedule's columns to get the actual center, test and run counts."""
    packed_df = materialize(prepare.build_packed_schedule(load_master(spark, folder)))
    return profile.profile_columns(
        explode_grabs(packed_df).select(*SIGHTING_KEY, "age_group")
    )


def category_values(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct age groups and test labels with their row and center counts."""
    return profile.summarize_categories(_load_category_counts(spark, folder))


def center_info(spark: SparkSession, folder: str) -> DataFrame:
    """Return the age group each center serves and the tests it offers."""
    return prepare.center_info(load_master(spark, folder))


def center_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each center's age groups, tests and records, with its sort positions by them."""
    return profile.with_center_sort_positions(
        profile.summarize_centers(_load_category_counts(spark, folder))
    )


def center_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute histograms of the test and record counts per center."""
    return profile.center_histograms(
        profile.summarize_centers(_load_category_counts(spark, folder))
    )


def center_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find centers that violate a data quality rule the analyses rely on."""
    return profile.find_rule_violations(
        load_master(spark, folder), load_table(spark, folder, "centers")
    )


def center_card_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the version history of each center's name, address, coordinates and URLs."""
    return centers.build_card_versions(load_table(spark, folder, "centers"))


def slots_per_center_test(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct slots per series, both overall and for past slots only."""
    return profile.count_slots_per_series(scan_sightings(spark, folder))


def partial_run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Detect runs in the spring dataset that captured only some of a series' open slots."""
    master_df = load_table(spark, folder, "spring_appointments")
    return availability.detect_partial_runs(Sightings.from_master(master_df))


def approx_distinct_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct slots offered per test, by day and overall."""
    return sketches.estimate_distinct_slots(load_master(spark, folder))


def approx_lead_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate three percentiles of open-slot lead time for each test."""
    return sketches.estimate_lead_time_quantiles(scan_sightings(spark, folder))
