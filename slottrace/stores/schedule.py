"""Storage for the deduplicated schedule of sightings and the log of runs per series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slottrace.functions.columns import evaluate_once
from slottrace.functions.times import time_literal, to_local
from slottrace.operators.sightings import (
    Sightings,
    merge_grab_lists,
    collect_partial_grab_lists,
    explode_grabs,
    week_index,
)
from slottrace.schemas import SERIES_KEY, SIGHTING_KEY, SLOT_KEY, SLOT_KEY_DDL
from slottrace.sources.stored import StoredTable
from slottrace.workspace import prepare_for_join, estimate_num_partitions

# Bloom filter size in 64-bit words: small enough to broadcast; a million runs set 3% of the bits.
_SIEVE_WORDS = 2**19


def _grab_date() -> Column:
    return F.col("grab").cast("date").alias("grab_date")


def _prefilter_by_run_hash(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Prefilter ``df`` without shuffling it, using a single-hash Bloom filter of ``runs``.

    All matching rows are kept, along with some false positives. The broadcast size is bounded;
    more runs only raise the false positive rate.
    """
    run_hash = F.xxhash64(
        F.col("id").cast("bigint"), "test", F.col("grab").cast("timestamp_ntz")
    )
    word_index = F.pmod(F.shiftright(run_hash, 6), _SIEVE_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(run_hash, 64).cast("int")
    )
    bloom_filter = runs.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    might_match = (word_index == F.col("word")) & (
        bit_mask.bitwiseAND(F.col("bits")) != 0
    )
    return df.join(F.broadcast(bloom_filter), might_match, "semi")


class ScheduleStore:
    """Sightings partitioned by grab date, so a merge reads only the affected partitions."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.table = StoredTable(
            spark,
            f"{folder}/schedule",
            f"{SLOT_KEY_DDL}, grab timestamp_ntz, appointment_local timestamp_ntz, grab_date date",
            partition_by=["grab_date"],
        )

    def read(self, since: int = 0) -> DataFrame:
        """Read all sightings, or only those added from commit number ``since`` onwards."""
        return self.table.read(since).select(*SIGHTING_KEY, "appointment_local")

    def on_days_of(self, runs: DataFrame) -> DataFrame:
        """Read the sightings in the date partitions that cover the ``grab`` values of ``runs``."""
        grab_dates = [
            row.grab_date for row in runs.select(_grab_date()).distinct().collect()
        ]
        return (
            self.table.read()
            .where(F.col("grab_date").isin(grab_dates))
            .select(*SIGHTING_KEY)
        )

    def of_runs(self, runs: DataFrame) -> Sightings:
        """Checkpoint and return the stored sightings of ``runs``, keyed by series and ``grab``.

        Series are joined in packed form, so individual sightings are never shuffled.
        """
        requested_grabs = runs.groupBy(*SERIES_KEY, week_index("grab")).agg(
            F.collect_set("grab").alias("wanted")
        )
        matching_grabs = evaluate_once(F.array_intersect("grabs", "wanted"))
        return Sightings(
            self._at_grabs_of(runs)
            .join(requested_grabs.hint("merge"), [*SERIES_KEY, "week"])
            .select(*SLOT_KEY, "week", matching_grabs.alias("grabs"))
            .where(F.size("grabs") > 0)
            .withColumns(
                {"first_grab": F.array_min("grabs"), "last_grab": F.array_max("grabs")}
            )
        ).materialized()

    def _at_grabs_of(self, runs: DataFrame) -> DataFrame:
        """Read packed sightings of ``runs``, possibly including other series at the same grabs."""
        grabs = prepare_for_join(runs.select("grab").distinct())
        candidates_df = self.on_days_of(grabs).join(grabs, "grab", "semi")
        return merge_grab_lists(
            collect_partial_grab_lists(
                _prefilter_by_run_hash(candidates_df, runs), SLOT_KEY
            ),
            SLOT_KEY,
        )

    def add(self, incoming: Sightings) -> None:
        """Append new sightings, deduplicating against the stored ones in packed form."""
        new_df = incoming.packed.select(*SLOT_KEY, "week", "grabs")
        if self.table.exists():
            stored_df = self._at_grabs_of(incoming.rows())
            known_df = stored_df.select(
                *SLOT_KEY, "week", F.col("grabs").alias("known")
            ).hint("merge")
            new_grabs = F.coalesce(F.array_except("grabs", "known"), "grabs")
            new_df = new_df.join(known_df, [*SLOT_KEY, "week"], "left").withColumn(
                "grabs", new_grabs
            )
        # Size partitions by the exploded row count, as each task sorts those rows by date on write.
        incoming_count = incoming.packed.select(F.sum(F.size("grabs"))).first()[0] or 0
        num_partitions = estimate_num_partitions(self.table.spark, incoming_count)
        partitioned_df = new_df.select(*SLOT_KEY, "week", "grabs").repartitionByRange(
            num_partitions, "week", *SLOT_KEY
        )
        exploded_df = explode_grabs(
            partitioned_df.withColumn("appointment_local", to_local("appointment"))
        )
        self.table.append(
            exploded_df.select(*SIGHTING_KEY, "appointment_local", _grab_date())
        )


def with_origin(
    existing_df: DataFrame, added_df: DataFrame, incoming: Sightings
) -> DataFrame:
    """Return the merged schedule with an ``origin`` of ``stored``, ``matched`` or ``inserted``.

    Only existing rows from the incoming runs are compared; the rest are not shuffled.
    """
    grabs = prepare_for_join(incoming.grabs())
    unaffected_df = existing_df.join(grabs, "grab", "anti").withColumn(
        "origin", F.lit("stored")
    )
    compared_df = (
        existing_df.join(grabs, "grab", "semi")
        .join(
            incoming.rows().withColumn("origin", F.lit("matched")), SIGHTING_KEY, "left"
        )
        .fillna("stored", ["origin"])
    )
    inserted_df = added_df.withColumn("origin", F.lit("inserted"))
    return (
        unaffected_df.unionByName(compared_df)
        .unionByName(inserted_df)
        .select(*SIGHTING_KEY, "origin")
    )


class RunLog:
    """Log of grab times per series. A run ingested in several parts has several rows."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = "id bigint, test string, grab timestamp_ntz"
        self.table = StoredTable(
            spark, f"{folder}/runs", schema, condense=DataFrame.distinct
        )

    def add(self, incoming: Sightings) -> None:
        """Append the runs of ``incoming`` to the log."""
        self.table.append(incoming.runs().select(*SERIES_KEY, "grab"))

    def latest_grab(self) -> Column:
        """Return the latest grab across all series as a scalar subquery."""
        return self.table.read().select(F.max("grab")).scalar()

    def since(self, start: Column) -> DataFrame:
        """Return each series' runs from ``start`` onwards, plus its last run before ``start``."""
        runs = self.table.read()
        last_prior_runs = (
            runs.where(F.col("grab") < start)
            .groupBy(*SERIES_KEY)
            .agg(F.max("grab").alias("grab"))
        )
        return runs.where(F.col("grab") >= start).unionByName(last_prior_runs)

    def span_unsettled_by(self, incoming: Sightings) -> tuple[Column, Column]:
        """Return the first and last appointment time of past slots that ``incoming`` may affect.

        A run affects earlier slots only by making them past slots. The range therefore starts at
        the last grab before the incoming ones, which remains correct when they are replayed.
        """
        previous_grab = F.max(
            F.when(F.col("grab") < incoming.earliest_grab(), F.col("grab"))
        )
        bounds = (
            self.table.read()
            .select(F.coalesce(previous_grab, F.min("grab")), F.max("grab"))
            .first()
        )
        return time_literal(bounds[0]), time_literal(bounds[1])
