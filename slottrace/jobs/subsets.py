"""Extract smaller study datasets from the master, preserving its format."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slottrace.functions.times import (
    format_minute,
    is_valid_minute,
    parse_minute,
    time_literal,
)
from slottrace.operators.prepare import with_rejection_reason
from slottrace.schemas import MASTER_SCHEMA, require_columns
from slottrace.sources.csv_files import CsvTable
from slottrace.workspace import run_concurrently

# Maps each subset name to its collection period, in days from the first run.
PERIOD_DAYS = {"24-hours": 1, "one-week": 7, "three-weeks": 21}


def build_period_subsets(
    master: DataFrame, periods: Mapping[str, int] = PERIOD_DAYS
) -> dict[str, DataFrame]:
    """Return the first N days of collection for each of ``periods``, plus the first week filtered
    to its top two centers by row count.

    Rows need a center ID and a valid ``grab_timestamp``; they are not otherwise cleaned or
    deduplicated.
    """
    require_columns(master, MASTER_SCHEMA.names, "the master")
    rows_with_center = master.where("center_id IS NOT NULL")
    grab_timestamps = rows_with_center.select("grab_timestamp").distinct()
    start = time_literal(
        grab_timestamps.select(F.min(parse_minute("grab_timestamp"))).first()[0]
    )

    def filter_first_days(days: int) -> DataFrame:
        # Valid timestamps sort lexicographically, and string comparisons are pushed down to Parquet.
        before_cutoff = F.col("grab_timestamp") < format_minute(
            start + timedelta(days=days)
        )
        return rows_with_center.where(before_cutoff & is_valid_minute("grab_timestamp"))

    subsets = {name: filter_first_days(days) for name, days in periods.items()}
    return {
        **subsets,
        "one-week-two-centers": _filter_top_keys(filter_first_days(7), 2, "center_id"),
    }


def build_day_samples(master: DataFrame, day: date) -> dict[str, DataFrame]:
    """Return fast-loading samples with complete histories: all valid rows for one day's slots.

    One covers that day's top center and test by row count, the other all tests at its top two
    centers.
    """
    day_rows = master.where(F.col("appointment_timestamp").startswith(day.isoformat()))
    valid_rows = with_rejection_reason(day_rows).where("reason IS NULL")
    return {
        "one-day-one-test": _filter_top_keys(valid_rows, 1, "center_id", "test_type"),
        "one-day-two-centers": _filter_top_keys(valid_rows, 2, "center_id"),
    }


def _filter_top_keys(df: DataFrame, top_n: int, *keys: str) -> DataFrame:
    """Filter to the ``top_n`` most frequent values of ``keys``, breaking ties by ascending key."""
    top_keys = df.groupBy(*keys).count().orderBy(F.desc("count"), *keys).limit(top_n)
    return df.join(F.broadcast(top_keys), list(keys), "semi")


def export_subsets(subsets: Mapping[str, DataFrame], output: str) -> DataFrame:
    """Write each subset as the CSV table ``appointments-NAME``, and summarize the written data."""

    def export(name: str, df: DataFrame) -> DataFrame:
        written = CsvTable(df.sparkSession, f"{output}/appointments-{name}").replace(df)
        return _summarize_subset(written).select(F.lit(name).alias("subset"), "*")

    spark = next(iter(subsets.values())).sparkSession
    summaries = run_concurrently(
        spark, *(partial(export, *subset) for subset in subsets.items())
    )
    return reduce(DataFrame.unionByName, summaries)


def _summarize_subset(df: DataFrame) -> DataFrame:
    # Aggregate centers and runs in separate grouping sets. Unless the input happens to be sorted,
    # every task sees most (center, run) pairs, and grouping by both would shuffle all of them.
    keys = ["center_id", "grab_timestamp"]
    center_rows = F.when(F.grouping("center_id") == 0, F.count("*"))
    return (
        df.groupingSets([[key] for key in keys], *keys)
        .agg(center_rows.alias("center_rows"))
        .withColumn("grab", parse_minute("grab_timestamp"))
        .select(
            F.coalesce(F.sum("center_rows"), F.lit(0)).alias("row_count"),
            F.count_distinct("center_id").alias("centers"),
            F.count_distinct("grab").alias("runs"),
            F.min("grab").alias("first_grab"),
            F.max("grab").alias("last_grab"),
        )
    )
