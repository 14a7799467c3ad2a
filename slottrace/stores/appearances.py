"""Incremental store for each slot's first and last appearance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slottrace.operators.sightings import Sightings
from slottrace.schemas import SLOT_KEY, SLOT_KEY_DDL
from slottrace.sources.stored import DatePartitionedTable

_STORED_COLUMN_ALIASES = {
    "first_appearance": "stored_first_appearance",
    "last_appearance": "stored_last_appearance",
}


class AppearanceStore:
    """Stores one row per slot. A late run can move a first appearance earlier, but never later."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.table = DatePartitionedTable(
            spark,
            f"{folder}/appearances",
            f"{SLOT_KEY_DDL}, first_appearance timestamp_ntz, last_appearance timestamp_ntz",
            SLOT_KEY,
            time="appointment",
        )

    def read(self) -> DataFrame:
        """Return every slot with its ``first_appearance`` and ``last_appearance``."""
        return self.table.read()

    def add(self, incoming: Sightings) -> None:
        """Upsert slots that are new or whose appearance range is extended by ``incoming``."""
        earliest_slot = incoming.packed.select(F.min("appointment")).scalar()
        stored = self.table.starting(earliest_slot)
        self.table.upsert(
            incoming.slots()
            .join(
                stored.withColumnsRenamed(_STORED_COLUMN_ALIASES).hint("merge"),
                SLOT_KEY,
                "left",
            )
            .where(
                "stored_first_appearance IS NULL"
                " OR first_appearance < stored_first_appearance"
                " OR last_appearance > stored_last_appearance"
            )
            .selectExpr(
                *SLOT_KEY,
                "least(first_appearance, stored_first_appearance) AS first_appearance",
                "greatest(last_appearance, stored_last_appearance) AS last_appearance",
            )
        )


def diff_first_appearances(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each slot's first appearance before and after a merge, with the ``change`` type."""
    stored_first = F.col("stored_first_appearance")
    change_type = (
        F.when(stored_first.isNull(), "inserted")
        .when(F.col("first_appearance") < stored_first, "updated")
        .otherwise("unchanged")
    )
    return after.join(
        before.withColumnsRenamed(_STORED_COLUMN_ALIASES).hint("merge"),
        SLOT_KEY,
        "left",
    ).select(*SLOT_KEY, stored_first, "first_appearance", change_type.alias("change"))
