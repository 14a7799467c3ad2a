"""Data profiling of the master's columns, categories and centers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slottrace.functions.geo import is_default_position, is_valid_position
from slottrace.functions.times import is_valid_minute
from slottrace.operators.sightings import Sightings
from slottrace.operators.statistics import (
    Bins,
    compute_histograms,
    with_global_row_number,
)
from slottrace.schemas import SERIES_KEY
from slottrace.workspace import materialize

CENTER_HISTOGRAMS = {"test_types": Bins(0.5, 3.5, 9), "records": Bins(0, 1_000_000, 80)}
MAX_TESTS_PER_CENTER = 3

# Center sort orders and their primary and secondary sort keys. The id breaks ties.
_CENTER_SORT_KEYS = {
    "order_by_tests": ("test_types", "test_types"),
    "order_by_records": ("records", "records"),
    "order_by_both": ("test_types", "records"),
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the type and the row, non-null and exact distinct counts of each column of any table.

    Each column is scanned separately, so with a columnar format no data is read twice.
    """
    row_count, zero = F.col("count"), F.lit(0)
    profiles = [
        df.groupBy(df[name].alias("value"))
        .count()
        .select(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.coalesce(F.sum(row_count), zero).alias("row_count"),
            F.coalesce(
                F.sum(F.when(F.col("value").isNotNull(), row_count)), zero
            ).alias("non_null"),
            F.count("value").alias("distinct_values"),
        )
        for name, data_type in df.dtypes
    ]
    return reduce(DataFrame.unionByName, profiles)


def compute_dataset_extent(master: DataFrame) -> DataFrame:
    """Return one row with the master's ``row_count`` and its min and max valid raw timestamps."""

    def compute_extent(name: str) -> DataFrame:
        valid_timestamp = F.when(is_valid_minute("written"), F.col("written"))
        return (
            master.groupBy(F.col(f"{name}_timestamp").alias("written"))
            .count()
            .select(
                F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"),
                F.min(valid_timestamp).alias(f"first_{name}"),
                F.max(valid_timestamp).alias(f"last_{name}"),
            )
        )

    extents = compute_extent("grab").unionByName(
        compute_extent("appointment"), allowMissingColumns=True
    )
    return extents.select(*(F.max(name).alias(name) for name in extents.columns))


def count_rows_by_category(master: DataFrame) -> DataFrame:
    """Count rows per center, age group and test. This is the only input the summaries need."""
    return master.groupBy("center_id", "center_age_group", "test_type").count()


def summarize_categories(category_counts: DataFrame) -> DataFrame:
    """Count rows and centers per age group and per test from :func:`count_rows_by_category`."""
    category_columns = ["center_age_group", "test_type"]
    return (
        category_counts.unpivot(
            ["center_id", "count"], category_columns, "column_name", "value"
        )
        .where("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(
            F.sum("count").alias("row_count"),
            F.count_distinct("center_id").alias("centers"),
        )
    )


def summarize_centers(category_counts: DataFrame) -> DataFrame:
    """Aggregate :func:`count_rows_by_category` per center into ``age_groups`` and ``tests`` lists
    and ``test_types`` and ``records`` counts."""
    record_count = F.when(F.col("test_type").isNotNull(), F.col("count")).otherwise(0)
    return (
        category_counts.where("center_id IS NOT NULL")
        .groupBy(F.col("center_id").alias("id"))
        .agg(
            F.sort_array(F.collect_set("center_age_group")).alias("age_groups"),
            F.sort_array(F.collect_set("test_type")).alias("tests"),
            F.count_distinct("test_type").alias("test_types"),
            F.sum(record_count).alias("records"),
        )
    )


def with_center_sort_positions(summary: DataFrame) -> DataFrame:
    """Add each center's position by tests, by records and by both, using a single sort."""
    summary = materialize(summary)
    center_count = summary.count()
    sort_keys = [
        F.struct(
            F.lit(n).alias("order"),
            F.col(major).alias("major"),
            F.col(minor).alias("minor"),
        )
        for n, (major, minor) in enumerate(_CENTER_SORT_KEYS.values())
    ]
    stacked = summary.select("id", F.inline(F.array(*sort_keys)))
    positions = (
        with_global_row_number(stacked, ["order", "major", "minor", "id"], "position")
        .groupBy("id")
        .agg(
            *(
                F.max(
                    F.when(F.col("order") == n, F.col("position") - n * center_count)
                ).alias(name)
                for n, name in enumerate(_CENTER_SORT_KEYS)
            )
        )
    )
    return summary.join(positions, "id")


def center_histograms(summary: DataFrame) -> DataFrame:
    """Compute histograms of the test and record counts per center."""
    values = summary.unpivot([], list(CENTER_HISTOGRAMS), "histogram", "value")
    return compute_histograms(values, CENTER_HISTOGRAMS, "centers")


def find_rule_violations(master: DataFrame, cards: DataFrame) -> DataFrame:
    """Return one row per center and violation of a data quality rule that the analyses assume."""
    master_counts = (
        count_rows_by_category(master)
        .where("center_id IS NOT NULL")
        .groupBy("center_id")
        .agg(
            F.count_distinct("center_age_group").alias("age_groups"),
            F.count_distinct("test_type").alias("tests"),
        )
    )
    coordinates = F.col("center_latitude"), F.col("center_longitude")
    card_flags = (
        cards.where("center_id IS NOT NULL")
        .groupBy("center_id")
        .agg(
            F.bool_or(is_default_position(*coordinates)).alias("at_default"),
            F.bool_or(~is_valid_position(*coordinates)).alias("misplaced"),
        )
    )
    rules = {
        "several_age_groups": F.col("age_groups") > 1,
        "over_three_tests": F.col("tests") > MAX_TESTS_PER_CENTER,
        "no_card": F.col("misplaced").isNull(),
        "no_slots": F.col("tests").isNull(),
        "default_position": F.col("at_default"),
        "bad_position": F.col("misplaced"),
    }
    violations = F.array(
        *(F.when(is_violated, rule) for rule, is_violated in rules.items())
    )
    return (
        master_counts.join(card_flags, "center_id", "full")
        .select(F.col("center_id").alias("id"), F.explode(violations).alias("rule"))
        .where("rule IS NOT NULL")
    )


def count_slots_per_series(sightings: Sightings) -> DataFrame:
    """Count the distinct ``slots`` of each series, and the ``past_slots`` among them."""
    return (
        sightings.slots()
        .withColumn("is_past", F.col("appointment") <= sightings.latest_grab)
        .groupBy(*SERIES_KEY)
        .agg(F.count("*").alias("slots"), F.count_if("is_past").alias("past_slots"))
    )
