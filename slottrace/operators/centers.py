"""Derive version history, the current directory and center locations from center cards."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slottrace.functions.columns import evaluate_once
from slottrace.functions.geo import distance_km, is_default_position, is_valid_position
from slottrace.functions.times import parse_minute
from slottrace.schemas import CENTER_SCHEMA, require_columns

CARD_COLUMNS = [
    "center_name",
    "center_web",
    "center_latitude",
    "center_longitude",
    "center_address",
    "center_appointments_url",
]
DIRECTORY_COLUMNS = ["center_id", *CARD_COLUMNS, "first_seen", "last_seen"]

# Approximate limit on the number of towns sent to a task in a single array.
TOWNS_PER_LIST = 10_000


def get_valid_cards(cards: DataFrame) -> DataFrame:
    """Return cards that have a center ID and a valid timestamp, parsed into ``grab``."""
    require_columns(cards, CENTER_SCHEMA.names, "the center cards")
    return cards.select(
        "center_id",
        *CARD_COLUMNS,
        evaluate_once(parse_minute("grab_timestamp")).alias("grab"),
    ).where("center_id IS NOT NULL AND grab IS NOT NULL")


def _latest_by(time: str, *columns: str) -> Column:
    """Aggregate to ``columns`` at the latest ``time``; break ties ascending, nulls first."""
    age = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") - F.col(time)
    return F.min(F.struct(age.alias("age"), *columns))


def build_card_versions(cards: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with a new version each time a center's card changes."""
    center_window = Window.partitionBy("center_id").orderBy("grab")
    version_starts = (
        get_valid_cards(cards)
        .groupBy("center_id", "grab")
        .agg(F.min(F.struct(*CARD_COLUMNS)).alias("card"))
        .withColumns(
            {
                "run_no": F.row_number().over(center_window),
                "runs": F.count("*").over(Window.partitionBy("center_id")),
                "is_new": ~F.col("card").eqNullSafe(F.lag("card").over(center_window)),
            }
        )
        .where("is_new")
    )
    next_start = F.coalesce(F.lead("run_no").over(center_window), F.col("runs") + 1)
    return version_starts.select(
        "center_id",
        F.row_number().over(center_window).alias("version"),
        F.col("grab").alias("valid_from"),
        F.lead("grab").over(center_window).alias("valid_to"),
        (next_start - F.col("run_no")).alias("grabs"),
        "card.*",
    )


def directory(cards: DataFrame) -> DataFrame:
    """Return each center's latest card with its ``first_seen`` and ``last_seen`` timestamps."""
    seen_columns = {"first_seen": F.col("grab"), "last_seen": F.col("grab")}
    return merge_directory_entries(get_valid_cards(cards).withColumns(seen_columns))


def merge_directory_entries(entries: DataFrame) -> DataFrame:
    """Merge directory entries into one row per center, always keeping the latest card."""
    return (
        entries.groupBy("center_id")
        .agg(
            _latest_by("last_seen", *CARD_COLUMNS).alias("card"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .select(
            "center_id",
            *(f"card.{name}" for name in CARD_COLUMNS),
            "first_seen",
            "last_seen",
        )
    )


def get_latest_center_names(cards: DataFrame) -> DataFrame:
    """Return the latest non-null name for each center."""
    return (
        get_valid_cards(cards)
        .where("center_name IS NOT NULL")
        .groupBy(F.col("center_id").alias("id"))
        .agg(_latest_by("grab", "center_name")["center_name"].alias("center_name"))
    )


def get_latest_coordinates(cards: DataFrame) -> DataFrame:
    """Return each center's latest in-range coordinates, ignoring the portal's placeholder."""
    latitude = F.col("center_latitude")
    longitude = F.col("center_longitude")
    latest = F.max(
        F.struct("grab", latitude.alias("latitude"), longitude.alias("longitude"))
    )
    return (
        get_valid_cards(cards)
        .where(
            is_valid_position(latitude, longitude)
            & ~is_default_position(latitude, longitude)
        )
        .groupBy(F.col("center_id").alias("id"))
        .agg(latest.alias("latest"))
        .select("id", "latest.latitude", "latest.longitude")
    )


def find_nearest_towns(cards: DataFrame, towns: DataFrame) -> DataFrame:
    """Find the nearest town and its distance for each center with coordinates.

    Towns are counted and hash-bucketed into arrays of bounded size, usually just one. Searching the
    arrays avoids creating a row for every center-town pair. Ties go to the lowest town ID.
    """
    town_struct = F.struct("town_id", "town_name", "latitude", "longitude")
    num_buckets = max(math.ceil(towns.count() / TOWNS_PER_LIST), 1)
    town_buckets = towns.groupBy(
        F.pmod(F.xxhash64("town_id"), F.lit(num_buckets)).alias("list")
    ).agg(F.collect_list(town_struct).alias("towns"))

    def build_candidate(town: Column) -> Column:
        center_coords = (F.col("latitude"), F.col("longitude"))
        town_coords = (town.latitude, town.longitude)
        return F.struct(
            distance_km(center_coords, town_coords).alias("distance_km"),
            town.town_id.alias("town_id"),
            town.town_name.alias("town_name"),
        )

    return (
        get_latest_coordinates(cards)
        .withColumn(
            "list", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_buckets - 1)))
        )
        .join(town_buckets.hint("broadcast" if num_buckets == 1 else "merge"), "list")
        .groupBy("id", "latitude", "longitude")
        .agg(F.min(F.array_min(F.transform("towns", build_candidate))).alias("town"))
        .select(
            "id",
            "latitude",
            "longitude",
            "town.town_id",
            "town.town_name",
            "town.distance_km",
        )
    )
