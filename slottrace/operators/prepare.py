"""Convert the raw master into the typed schedule and identify rejected rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slottrace.functions.columns import evaluate_once
from slottrace.functions.times import (
    dst_flag,
    is_valid_minute,
    parse_minute,
    constant_utc_offset,
    to_local,
    to_utc,
)
from slottrace.operators.sightings import (
    select_keyed_rows,
    merge_grab_lists,
    collect_partial_grab_lists,
    with_grab,
)
from slottrace.schemas import (
    MASTER_SCHEMA,
    SERIES_KEY,
    SLOT_KEY,
    header_name,
    require_columns,
)

SCHEDULE_COLUMNS = [
    *SERIES_KEY,
    "age_group",
    "appointment",
    "grab",
    "appointment_local",
    "grab_local",
    "dst_flag",
]

# The only hours in which London has had DST transitions or its date can differ from the UTC date.
_NIGHT_HOURS = ["23", "00", "01", "02", "03"]


def schedule(master: DataFrame) -> DataFrame:
    """Return the master's distinct valid rows, with both timestamps in UTC and London local time.

    The result is ordered by center, test, appointment and grab. Rows are deduplicated and sorted
    while still packed, which avoids shuffling or sorting the full-size table.
    """
    # A slot has several lists in a week if it appears under several age groups or raw timestamps.
    detail_columns = ["age_group", "appointment_local", "dst_flag"]
    grab_range = F.array_min("lists.first_grab"), F.array_max("lists.last_grab")
    slot_weeks = (
        build_packed_schedule(master)
        .repartitionByRange(*SLOT_KEY, "week")
        .groupBy(*SLOT_KEY, "week")
        .agg(
            F.collect_list(
                F.struct("grabs", "first_grab", "last_grab", *detail_columns)
            ).alias("lists")
        )
        .sortWithinPartitions(*SLOT_KEY, "week")
        .withColumns({name: F.col("lists")[name] for name in detail_columns})
        .withColumn("entries", _interleave_grabs(F.col("lists.grabs")))
        .withColumn("offset", constant_utc_offset(*grab_range))
    )
    # Lists are never empty; a plain inline would evaluate the entries twice to check for that.
    return (
        slot_weeks.select("*", F.inline_outer("entries"))
        .withColumns({name: F.get(name, "list_no") for name in detail_columns})
        .withColumn(
            "grab_local", F.coalesce(F.col("grab") + F.col("offset"), to_local("grab"))
        )
        .select(*SCHEDULE_COLUMNS)
    )


def _interleave_grabs(grab_lists: Column) -> Column:
    """Merge ``grab_lists`` into one sorted array of (``grab``, ``list_no``) structs."""

    def zip_with_list_no(grabs: Column, list_no: Column) -> Column:
        entries = F.arrays_zip(grabs, F.array_repeat(list_no, F.size(grabs)))
        return entries.cast("array<struct<grab: timestamp_ntz, list_no: int>>")

    return F.sort_array(F.flatten(F.transform(grab_lists, zip_with_list_no)))


def build_packed_schedule(master: DataFrame) -> DataFrame:
    """Build an unsorted :func:`schedule` with each week's ``grabs`` packed into one row."""
    rows = with_grab(select_keyed_rows(master, age_group="center_age_group"))
    keys = [*SERIES_KEY, "age_group", "appointment_key"]
    return _with_appointment_times(
        merge_grab_lists(collect_partial_grab_lists(rows, keys), keys)
    )


def with_rejection_reason(master: DataFrame) -> DataFrame:
    """Add a ``reason`` column naming the first check that a row fails; null for valid rows."""
    require_columns(master, MASTER_SCHEMA.names, "the master")
    is_header = F.col("appointment_timestamp") == header_name("appointment_timestamp")
    reason = (
        F.when(is_header, "header_line")
        .when(F.col("center_id").isNull(), "no_center")
        .when(F.col("test_type").isNull(), "no_test")
        .when(~is_valid_minute("appointment_timestamp"), "bad_appointment")
        .when(~is_valid_minute("grab_timestamp"), "bad_grab")
    )
    return master.select(*MASTER_SCHEMA.names, reason.alias("reason"))


def get_invalid_rows(master: DataFrame) -> DataFrame:
    """Return the rows that :func:`schedule` rejects, unchanged and each with its ``reason``."""
    return with_rejection_reason(master).where("reason IS NOT NULL")


def center_info(master: DataFrame) -> DataFrame:
    """Return the distinct (``id``, ``age_group``, ``test``) among the master's valid rows."""
    return (
        select_keyed_rows(master, age_group="center_age_group")
        .groupBy(*SERIES_KEY, "age_group", "grab_key")
        .agg(F.bool_or(is_valid_minute("appointment_key")).alias("has_slot"))
        .where(is_valid_minute(F.when(F.col("has_slot"), F.col("grab_key"))))
        .transform(center_info_of_schedule)
    )


def center_info_of_schedule(rows: DataFrame) -> DataFrame:
    """Return the distinct (``id``, ``age_group``, ``test``) of a schedule."""
    columns = ["id", "age_group", "test"]
    require_columns(rows, columns, "the schedule")
    return rows.select(*columns).distinct()


def find_clock_change_slots(master: DataFrame) -> DataFrame:
    """Find slots that fall in a DST gap or overlap, or whose local and UTC dates differ."""
    night_slots = (
        select_keyed_rows(master)
        .where(F.substring("appointment_key", 12, 2).isin(_NIGHT_HOURS))
        .where(is_valid_minute("grab_key"))
        .select(*SERIES_KEY, "appointment_key")
        .distinct()
    )
    day_differs = F.col("appointment").cast("date") != F.col("appointment_local").cast(
        "date"
    )
    return (
        _with_appointment_times(night_slots)
        .withColumn("day_differs", day_differs)
        .where("dst_flag <> 'ok' OR day_differs")
        .select(
            *SERIES_KEY, "appointment_local", "appointment", "dst_flag", "day_differs"
        )
    )


def _with_appointment_times(rows: DataFrame) -> DataFrame:
    return (
        rows.withColumn(
            "appointment_local", evaluate_once(parse_minute("appointment_key"))
        )
        .where("appointment_local IS NOT NULL")
        .withColumn("appointment", to_utc("appointment_local"))
        .withColumn("dst_flag", dst_flag("appointment_local", "appointment"))
    )
