"""Sightings in packed form, the input to every analysis of the master.

Each run lists nearly the same slots as the previous one, so the master is highly redundant.
Packing aggregates a slot's sightings in one week into one row, with the grabs as a sorted list.
This single aggregation deduplicates and combines on the map side regardless of key skew.
Appointments are parsed and converted only afterwards.

The week is computed directly from the grab, and a list contains only the runs that saw its slot.
No lookup table of runs is needed, and packing works equally well whatever minute the collectors
start at. A list has at most one entry per minute of a week.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slottrace.functions.columns import evaluate_once
from slottrace.functions.times import parse_minute, time_literal, to_local, to_utc
from slottrace.operators.gather import gather
from slottrace.schemas import SERIES_KEY, SIGHTING_KEY, SLOT_KEY, require_columns
from slottrace.workspace import materialize

_KEY_COLUMNS = {
    "id": "center_id",
    "test": "test_type",
    "appointment_key": "appointment_timestamp",
    "grab_key": "grab_timestamp",
}


def select_keyed_rows(master: DataFrame, **extra_columns: str) -> DataFrame:
    """Select the master rows with a non-null center and test, leaving both timestamps unparsed."""
    column_mapping = {**_KEY_COLUMNS, **extra_columns}
    require_columns(master, column_mapping.values(), "the master")
    df = master.select(
        *(F.col(source).alias(name) for name, source in column_mapping.items())
    )
    return df.where("id IS NOT NULL AND test IS NOT NULL")


def with_grab(df: DataFrame) -> DataFrame:
    """Add the parsed ``grab`` to :func:`select_keyed_rows` output, dropping unparseable rows."""
    return df.withColumn("grab", evaluate_once(parse_minute("grab_key"))).dropna(
        subset="grab"
    )


def with_appointment(df: DataFrame) -> DataFrame:
    """Add ``appointment`` in UTC to :func:`select_keyed_rows` output, dropping unparseable rows."""
    appointment_utc = evaluate_once(to_utc(parse_minute("appointment_key")))
    return df.withColumn("appointment", appointment_utc).where(
        "appointment IS NOT NULL"
    )


def week_index(timestamp_col: str) -> Column:
    """Return the index of a timestamp's seven-day bucket, counted from the Unix epoch."""
    return F.floor(F.unix_date(F.col(timestamp_col).cast("date")) / 7).alias("week")


def pack_grabs(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate to one row per ``keys`` and ``week``, with its sorted distinct ``grabs``.

    ``first_grab`` and ``last_grab`` are separate aggregates, so a plan that needs only those
    builds no lists. Building the lists here sorts all of ``df``; :func:`collect_partial_grab_lists`
    followed by :func:`merge_grab_lists` gives the same result without that sort.
    """
    return df.groupBy(*keys, week_index("grab")).agg(
        F.sort_array(F.collect_set("grab")).alias("grabs"),
        F.min("grab").alias("first_grab"),
        F.max("grab").alias("last_grab"),
    )


def collect_partial_grab_lists(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each task's ``grabs`` per ``keys`` and ``week``, for :func:`merge_grab_lists`."""
    return gather(df.select(*keys, week_index("grab"), "grab"), "grab", "grabs")


def merge_grab_lists(partial_lists: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the ``grabs`` of rows with the same ``keys`` and ``week``, as in :func:`pack_grabs`."""
    return partial_lists.groupBy(*keys, "week").agg(*_grab_merge_aggregates())


def _merge_grab_lists_by_slot(partial_lists: DataFrame) -> DataFrame:
    """Like :func:`merge_grab_lists` by slot, co-locating a series' slots by appointment week.

    If partitioned by slot, every task would hold nearly every run of every series, and finding the
    distinct runs would shuffle them once per task. Neighbouring slots also have nearly the same
    list in a week, so they compress well in the same partition.
    """
    partition_keys = ["week", *SERIES_KEY, "appointment_week"]
    return (
        partial_lists.select(*SLOT_KEY, "week", "grabs")
        .withColumn("appointment_week", week_index("appointment"))
        .repartition(*partition_keys)
        .groupBy(*partition_keys, "appointment")
        .agg(*_grab_merge_aggregates())
        .select(*SLOT_KEY, "week", "grabs", "first_grab", "last_grab")
    )


def _grab_merge_aggregates() -> list[Column]:
    return [
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("grabs")))).alias(
            "grabs"
        ),
        F.min(F.array_min("grabs")).alias("first_grab"),
        F.max(F.array_max("grabs")).alias("last_grab"),
    ]


def explode_grabs(packed: DataFrame) -> DataFrame:
    """Explode each packed row into one row per ``grab``."""
    return packed.withColumn("grab", F.explode("grabs"))


@dataclass(frozen=True)
class Sightings:
    """The distinct (``id``, ``test``, ``appointment``, ``grab``) tuples of a dataset, in UTC.

    ``packed`` has one row per slot and week; see :func:`pack_grabs`.
    """

    packed: DataFrame

    @classmethod
    def scanned(cls, master: DataFrame) -> Sightings:
        """Build sightings lazily for single-pass analyses; every use rescans the raw rows.

        Rows are dropped unless they have a center, a test and two valid timestamps.
        """
        raw_packed = pack_grabs(
            with_grab(select_keyed_rows(master)), [*SERIES_KEY, "appointment_key"]
        )
        # A local time in the spring DST gap is the same instant as the time one hour later, so two
        # raw timestamps can map to the same slot.
        merged_grabs = F.sort_array(
            F.array_distinct(F.flatten(F.collect_list("grabs")))
        )
        return cls(
            with_appointment(raw_packed)
            .groupBy(*SLOT_KEY, "week")
            .agg(
                merged_grabs.alias("grabs"),
                F.min("first_grab").alias("first_grab"),
                F.max("last_grab").alias("last_grab"),
            )
        )

    @classmethod
    def from_master(cls, master: DataFrame) -> Sightings:
        """Build sightings from raw rows and checkpoint them eagerly for reuse across analyses."""
        partial_lists = collect_partial_grab_lists(
            with_grab(select_keyed_rows(master)), [*SERIES_KEY, "appointment_key"]
        )
        return cls(
            _merge_grab_lists_by_slot(with_appointment(partial_lists))
        ).materialized()

    @classmethod
    def from_schedule(cls, schedule: DataFrame) -> Sightings:
        """Build and eagerly checkpoint sightings from typed rows, which may contain duplicates."""
        require_columns(schedule, SIGHTING_KEY, "the schedule")
        partial_lists = collect_partial_grab_lists(
            schedule.select(*SIGHTING_KEY).dropna(), SLOT_KEY
        )
        return cls(_merge_grab_lists_by_slot(partial_lists)).materialized()

    @property
    def latest_grab(self) -> Column:
        """The latest grab over all centers and tests, as a scalar subquery."""
        return self.packed.select(F.max("last_grab")).scalar()

    def earliest_grab(self) -> Column:
        """Return the earliest grab as a literal, to allow predicate pushdown."""
        return time_literal(self.packed.select(F.min("first_grab")).first()[0])

    def where(self, condition: Column) -> Sightings:
        """Keep the slots that meet ``condition``, as if the others had never been collected."""
        return Sightings(self.packed.where(condition))

    def past(self) -> Sightings:
        """Keep the slots whose appointment is at or before the latest grab."""
        return self.where(F.col("appointment") <= self.latest_grab)

    def materialized(self) -> Sightings:
        """Return a checkpointed copy for reuse across analyses."""
        return Sightings(materialize(self.packed))

    def rows(self) -> DataFrame:
        """Return one row per sighting."""
        return explode_grabs(self.packed).select(*SIGHTING_KEY)

    def series(self) -> DataFrame:
        """Return one row per center and test."""
        return self.packed.select(*SERIES_KEY).distinct()

    def slots(self) -> DataFrame:
        """Return one row per slot, with its ``first_appearance`` and ``last_appearance``."""
        return self.packed.groupBy(*SLOT_KEY).agg(
            F.min("first_grab").alias("first_appearance"),
            F.max("last_grab").alias("last_appearance"),
        )

    def runs(self) -> DataFrame:
        """Return one row per series and run in which it listed a slot, including the local time."""
        series_runs = self.rows().select(*SERIES_KEY, "grab").distinct()
        return series_runs.withColumn("grab_local", to_local("grab"))

    def grabs(self) -> DataFrame:
        """Return one row per run in which any series listed a slot."""
        return self.rows().select("grab").distinct()
