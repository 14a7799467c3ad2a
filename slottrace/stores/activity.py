"""Incremental stores for bookings, cancellations and unused slots, corrected for late runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slottrace.operators.bookings import (
    ACTIVITY_COLUMNS,
    activity,
    get_last_listings,
    derive_final_status,
)
from slottrace.operators.sightings import Sightings
from slottrace.schemas import (
    AVAILABLE,
    SERIES_KEY,
    SIGHTING_KEY,
    SLOT_KEY,
    SLOT_KEY_DDL,
)
from slottrace.sources.stored import DatePartitionedTable, StoredTable
from slottrace.stores.schedule import RunLog, ScheduleStore
from slottrace.workspace import prepare_for_join, materialize, run_concurrently

_RUN_KEY = [*SERIES_KEY, "grab"]


class ActivityStore:
    """Stores the events of all slots, including future slots.

    An event depends only on two consecutive runs of its series. Incoming rows can therefore affect
    only the events at their own runs and at the immediately following runs, so only those are
    recomputed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.schedule = ScheduleStore(spark, folder)
        self.runs = RunLog(spark, folder)
        self.table = DatePartitionedTable(
            spark,
            f"{folder}/activity",
            f"{SLOT_KEY_DDL}, grab timestamp_ntz, previous_grab timestamp_ntz, action string",
            SIGHTING_KEY,
            time="grab",
        )

    def read(self, past_only: bool = False) -> DataFrame:
        """Read the events. ``past_only`` limits them to slots at or before the latest stored grab."""
        events = self.table.read()
        if past_only:
            events = events.where(F.col("appointment") <= self.runs.latest_grab())
        return events

    def add(self, incoming: Sightings) -> None:
        """Store ``incoming``, add the events derived from it and retract those it invalidates."""
        writes = [lambda: self.schedule.add(incoming), lambda: self.runs.add(incoming)]
        if self.schedule.table.exists() or self.table.exists():
            run_concurrently(self.spark, *writes)
            self._correct_around(incoming)
        else:
            all_events = activity(incoming, past_only=False)
            run_concurrently(self.spark, *writes, lambda: self.table.upsert(all_events))

    def _correct_around(self, incoming: Sightings) -> None:
        start = incoming.earliest_grab()
        run_pairs = materialize(
            _get_affected_run_pairs(incoming.runs(), self.runs.since(start))
        )
        pair_grabs = F.explode(F.array("previous_grab", "grab")).alias("grab")
        sightings = self.schedule.of_runs(
            run_pairs.select(*SERIES_KEY, pair_grabs).dropna()
        )
        self.table.reconcile(
            stored=self.table.starting(start).join(run_pairs, _RUN_KEY, "semi"),
            wanted=activity(sightings, past_only=False).join(
                run_pairs, _RUN_KEY, "semi"
            ),
        )


def _get_affected_run_pairs(incoming_runs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the pairs of consecutive ``runs`` in each series that include an incoming run."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("grab")
    return (
        runs.withColumn("touched", F.lit(False))
        .unionByName(incoming_runs.select(*_RUN_KEY, F.lit(True).alias("touched")))
        .groupBy(*_RUN_KEY)
        .agg(F.bool_or("touched").alias("touched"))
        .withColumn("previous_grab", F.lag("grab").over(series_window))
        .withColumn("follows_touched", F.lag("touched").over(series_window))
        .where("touched OR follows_touched")
        .select(*_RUN_KEY, "previous_grab")
    )


def diff_activity(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the events that were ``added`` or ``retracted`` between two activity snapshots."""
    signed = after.withColumn("sign", F.lit(1)).unionByName(
        before.withColumn("sign", F.lit(-1))
    )
    change_type = F.when(F.col("sign") > 0, "added").otherwise("retracted")
    return (
        signed.groupBy(*ACTIVITY_COLUMNS)
        .agg(F.sum("sign").alias("sign"))
        .where("sign <> 0")
        .select(*SIGHTING_KEY, change_type.alias("change"), "previous_grab", "action")
    )


class UnusedSlotStore:
    """Stores past slots that were still open at the last run before their appointment time.

    Retains only each series' runs and each slot's last listing, not the individual sightings.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.runs = RunLog(spark, folder)
        self.listings = StoredTable(
            spark,
            f"{folder}/last_listings",
            f"{SLOT_KEY_DDL}, last_listed timestamp_ntz",
            condense=_get_latest_listings,
        )
        self.table = DatePartitionedTable(
            spark,
            f"{folder}/unused_slots",
            f"{SLOT_KEY_DDL}, last_grab timestamp_ntz",
            SLOT_KEY,
            time="appointment",
        )

    def read(self) -> DataFrame:
        """Return the unused slots, each with the ``last_grab`` that still listed it."""
        return self.table.read()

    def add(self, incoming: Sightings) -> None:
        """Update the final status of newly due slots at any center and slots affected by late data."""
        incoming_listings = get_last_listings(incoming).where("last_listed IS NOT NULL")
        run_concurrently(
            self.spark,
            lambda: self.runs.add(incoming),
            lambda: self.listings.append(incoming_listings),
        )
        start, end = self.runs.span_unsettled_by(incoming)
        is_affected = F.col("appointment").between(start, end)
        listings = _get_latest_listings(self.listings.read().where(is_affected))
        unused = derive_final_status(listings, self.runs.since(start)).where(
            F.col("final_status") == AVAILABLE
        )
        self.table.reconcile(
            stored=self.table.starting(start).where(is_affected), wanted=unused
        )


def _get_latest_listings(listings: DataFrame) -> DataFrame:
    return listings.groupBy(*SLOT_KEY).agg(F.max("last_listed").alias("last_listed"))
