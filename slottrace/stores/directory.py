"""The center directory: one current card per center."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slottrace.operators.centers import (
    CARD_COLUMNS,
    DIRECTORY_COLUMNS,
    directory,
    merge_directory_entries,
)
from slottrace.schemas import CENTER_SCHEMA
from slottrace.sources.stored import KeyedTable


class DirectoryStore:
    """Stores the latest card per center. A late-arriving older card never replaces a newer one."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        card_ddl = ", ".join(
            f"{name} {CENTER_SCHEMA[name].dataType.simpleString()}"
            for name in CARD_COLUMNS
        )
        self.folder = folder
        self.table = KeyedTable(
            spark,
            f"{folder}/directory",
            f"center_id bigint, {card_ddl}, first_seen timestamp_ntz, last_seen timestamp_ntz",
            ["center_id"],
        )

    def read(self) -> DataFrame:
        """Return each center's current card, with ``first_seen`` and ``last_seen``."""
        return self.table.read()

    def add(self, cards: DataFrame) -> None:
        """Upsert the entries that ``cards`` add or change."""
        stored = self.read()
        self.table.reconcile(
            stored, wanted=merge_directory_entries(stored.unionByName(directory(cards)))
        )


def diff_cards(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the directory ``after`` a merge, with each card's ``change`` type."""
    change_type = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("stored").eqNullSafe(F.struct(*CARD_COLUMNS)), "unchanged")
        .otherwise("updated")
    )
    stored = before.select("center_id", F.struct(*CARD_COLUMNS).alias("stored"))
    joined = after.join(stored, "center_id", "left")
    return joined.select(*DIRECTORY_COLUMNS, change_type.alias("change"))
