"""Tests for slot history, final status and booking activity on small, hand-checkable inputs."""

from datetime import date, timedelta

import pytest

import slottrace
from slottrace import MissingColumnsError, Sightings
from slottrace.functions.times import dst_flag, to_utc
from slottrace.operators.history import build_closeup
from slottrace.operators.prepare import find_clock_change_slots
from tests.support import assert_same_rows, naive_datetime, make_df, collect_sorted_rows

# Slot time -> hours of the runs that list it. Five hourly runs in January, when London is on UTC.
LISTED_AT = {"10:30": [8, 10], "11:30": [9, 10], "13:00": [8, 9, 10, 11, 12]}


def make_timestamp(time_of_day):
    return naive_datetime(f"2019-01-15 {time_of_day}")


def make_master_df(spark, run_hours_by_slot, center=1):
    rows = [
        (f"2019-01-15 {slot}", "adult", center, "Draw", f"2019-01-15 {hour:02}:00")
        for slot, hours in run_hours_by_slot.items()
        for hour in hours
    ]
    return make_df(spark, "appointments", rows)


def collect_without_series_key(df):
    return collect_sorted_rows(df.drop("id", "test"))


@pytest.fixture(scope="module")
def sightings(spark):
    return Sightings.from_master(make_master_df(spark, LISTED_AT))


def test_history(sightings):
    statuses = {
        "10:30": ["available", "booked", "available"],
        "11:30": ["booked", "available", "available", "booked"],
    }
    expected = [
        (make_timestamp(slot), make_timestamp(f"{hour:02}:00"), status)
        for slot in statuses
        for hour, status in enumerate(statuses[slot], 8)
    ]
    assert collect_without_series_key(
        slottrace.history(sightings)
    ) == collect_sorted_rows(expected)
    assert slottrace.history(sightings, past_only=False).count() == 12


def test_dropping_future_slots_first_also_drops_their_runs(sightings):
    assert slottrace.history(sightings.past()).isEmpty()


def test_activity(sightings):
    posting_event = (
        make_timestamp("11:30"),
        make_timestamp("09:00"),
        make_timestamp("08:00"),
        "cancel",
    )
    events = [
        (
            make_timestamp("10:30"),
            make_timestamp("09:00"),
            make_timestamp("08:00"),
            "book",
        ),
        (
            make_timestamp("10:30"),
            make_timestamp("10:00"),
            make_timestamp("09:00"),
            "cancel",
        ),
        (
            make_timestamp("11:30"),
            make_timestamp("11:00"),
            make_timestamp("10:00"),
            "book",
        ),
    ]
    assert collect_without_series_key(
        slottrace.activity(sightings)
    ) == collect_sorted_rows([*events, posting_event])
    assert collect_without_series_key(
        slottrace.activity(sightings, since_posting=True)
    ) == collect_sorted_rows(events)


def test_final_status_and_occupancy(sightings):
    day = date(2019, 1, 15)
    assert collect_without_series_key(
        slottrace.slot_occupancy(slottrace.final_status(sightings))
    ) == [
        (make_timestamp("10:30"), "available", 50, day, 50, make_timestamp("10:00"), 0),
        (make_timestamp("11:30"), "booked", 50, day, 50, make_timestamp("11:00"), 100),
    ]


def test_final_status_with_sightings_at_or_after_appointment_time(spark):
    run_hours_by_slot = {"07:00": [8], "09:00": [9], "09:30": [10]}
    final_status_df = slottrace.final_status(
        Sightings.from_master(make_master_df(spark, run_hours_by_slot))
    )
    assert collect_without_series_key(final_status_df) == [
        (make_timestamp("09:00"), make_timestamp("09:00"), "available"),
        (make_timestamp("09:30"), make_timestamp("09:00"), "booked"),
    ]


def test_detects_gaps_at_every_run_across_block_and_month_boundaries(spark):
    grabs = [
        naive_datetime("2019-01-26") + timedelta(hours=hour) for hour in range(160)
    ]
    slots = [
        naive_datetime("2019-03-01") + timedelta(minutes=minute)
        for minute in range(160)
    ]
    rows = [
        (f"{slot:%Y-%m-%d %H:%M}", None, 1, "Draw", f"{grab:%Y-%m-%d %H:%M}")
        for slot, missing_grab in zip(slots, grabs)
        for grab in grabs
        if grab != missing_grab
    ]
    bookings = [(*event, "book") for event in zip(slots[1:], grabs[1:], grabs)]
    cancellations = [(*event, "cancel") for event in zip(slots, grabs[1:], grabs)]
    sightings = Sightings.from_master(make_df(spark, "appointments", rows))
    assert collect_without_series_key(
        slottrace.activity(sightings, past_only=False)
    ) == collect_sorted_rows(bookings + cancellations)


def test_materialized_history_yields_same_final_status_and_activity(spark, folders):
    master = slottrace.read_master(spark, f"{folders['odd']}/appointments.parquet")
    sightings = Sightings.from_schedule(slottrace.schedule(master))
    history = slottrace.history(sightings).checkpoint()
    assert_same_rows(
        slottrace.final_status_of_history(history), slottrace.final_status(sightings)
    )
    assert_same_rows(
        slottrace.activity_of_history(history), slottrace.activity(sightings)
    )


def test_closeup_selects_requested_center(spark):
    low_volume_df = make_master_df(spark, {"09:30": [8, 10]}, center=2)
    master = make_master_df(spark, LISTED_AT).union(low_volume_df)
    assert collect_sorted_rows(
        build_closeup(master, date(2019, 1, 15), center=2, test="Draw")
    ) == [
        (2, "Draw", make_timestamp("09:30"), make_timestamp("08:00"), "available", None)
    ]


@pytest.mark.parametrize(
    "step",
    [
        Sightings.from_master,
        Sightings.from_schedule,
        slottrace.schedule,
        slottrace.center_info,
        slottrace.activity_of_history,
        slottrace.final_status_of_history,
        slottrace.slot_occupancy,
    ],
)
def test_missing_required_column_raises(spark, step):
    with pytest.raises(MissingColumnsError, match="test"):
        step(make_master_df(spark, LISTED_AT).drop("test_type"))


def test_dst_audit_finds_all_affected_hours_across_years(spark):
    local_times = spark.range(130 * 366 * 24).selectExpr(
        "timestamp_ntz '1910-01-01 00:30' + make_dt_interval(0, id) AS wall"
    )
    master = local_times.selectExpr(
        "left(string(wall), 16) AS appointment_timestamp",
        "1L AS center_id",
        "'Draw' AS test_type",
        "'1900-01-01 00:00' AS grab_timestamp",
    )
    utc_time = to_utc("wall")
    is_affected = (dst_flag("wall", utc_time) != "ok") | (
        utc_time.cast("date") != local_times.wall.cast("date")
    )
    assert (
        find_clock_change_slots(master).count()
        == local_times.where(is_affected).count()
    )
