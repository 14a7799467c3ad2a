"""Incremental availability stores: open slots per time window and the next slot of each series."""

from __future__ import annotations

import math
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slottrace.operators.availability import (
    next_slot_aggregates,
    open_slot_windows,
    window_start,
)
from slottrace.operators.centers import get_latest_center_names
from slottrace.operators.sightings import Sightings
from slottrace.schemas import SERIES_KEY, SLOT_KEY, SLOT_KEY_DDL
from slottrace.sources.stored import DatePartitionedTable, KeyedTable, StoredTable
from slottrace.stores.schedule import ScheduleStore
from slottrace.workspace import prepare_for_join, materialize

NAME_CACHE_TTL_SECONDS = 3600


class OpenWindowStore:
    """Stores open slot counts per series and three-hour window, recomputing windows with new rows."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.schedule = ScheduleStore(spark, folder)
        self.table = DatePartitionedTable(
            spark,
            f"{folder}/open_slot_windows",
            "id bigint, test string, window_start timestamp_ntz,"
            " runs bigint, slots bigint, mean_open_slots double",
            [*SERIES_KEY, "window_start"],
            time="window_start",
        )

    def read(self) -> DataFrame:
        """Return all windows, including the latest incomplete one."""
        return self.table.read()

    def add(self, incoming: Sightings) -> None:
        """Store ``incoming`` and upsert the windows that its runs fall into."""
        is_first_batch = not self.schedule.table.exists()
        self.schedule.add(incoming)
        window_sightings = incoming if is_first_batch else self._in_windows_of(incoming)
        self.table.upsert(open_slot_windows(window_sightings))

    def _in_windows_of(self, incoming: Sightings) -> Sightings:
        affected_windows = prepare_for_join(
            incoming.grabs().select(window_start()).distinct()
        )
        same_day_rows = self.schedule.on_days_of(affected_windows.toDF("grab")).select(
            "*", window_start()
        )
        return Sightings.from_schedule(
            same_day_rows.join(affected_windows, "window_start", "semi")
        )


class NextSlotBoard:
    """Stores the next available slot of each series as of its latest run, with the center's name.

    Only each series' latest listing is kept. Names from ``load_cards`` are cached for an hour, so
    renamed centers are picked up without a restart and without reloading all cards in every batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, load_cards: Callable[[], DataFrame]
    ) -> None:
        self.folder, self.load_cards = folder, load_cards
        self._names: DataFrame | None = None
        self._names_expire = -math.inf
        self.listing = StoredTable(
            spark, f"{folder}/latest_listing", f"{SLOT_KEY_DDL}, as_of timestamp_ntz"
        )
        self.table = KeyedTable(
            spark,
            f"{folder}/board",
            "id bigint, test string, center_name string, as_of timestamp_ntz,"
            " open_slots bigint, next_appointment timestamp_ntz",
            SERIES_KEY,
        )

    def read(self) -> DataFrame:
        """Return the availability board, with one row per center and test."""
        return self.table.read()

    def add(self, incoming: Sightings) -> None:
        """Apply newer runs and additional rows for the current runs; ignore older runs."""
        incoming_listings = incoming.packed.select(
            *SLOT_KEY, F.col("last_grab").alias("as_of")
        )
        candidates = self.listing.read().unionByName(incoming_listings)
        latest_runs = candidates.groupBy(*SERIES_KEY).agg(F.max("as_of").alias("as_of"))
        current = candidates.join(latest_runs, [*SERIES_KEY, "as_of"], "semi").select(
            *incoming_listings.columns
        )
        board = (
            self.listing.replace(current.distinct())
            .groupBy(*SERIES_KEY, "as_of")
            .agg(*next_slot_aggregates("as_of"))
            .join(self._center_names(), "id", "left")
        )
        self.table.reconcile(stored=self.read(), wanted=board)

    def _center_names(self) -> DataFrame:
        if time.monotonic() >= self._names_expire:
            self._names = materialize(get_latest_center_names(self.load_cards()))
            self._names_expire = time.monotonic() + NAME_CACHE_TTL_SECONDS
        return self._names
