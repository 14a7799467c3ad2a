"""Failure recovery and idempotency tests for incremental merges and streams."""

import os
from functools import partial

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from slottrace import StoredTable, read_master
from slottrace.jobs.merges import (
    open_file_ledger,
    merge_appointment_files,
    merge_center_files,
)
from slottrace.layout import APPOINTMENT_FILES
from slottrace.operators.bookings import activity
from slottrace.operators.run_files import records
from slottrace.operators.sightings import Sightings
from slottrace.plans.definitions import get_query_sql
from slottrace.plans.inputs import load_master, load_run_files, load_sightings
from slottrace.sources import run_folders, stored
from slottrace.sources.tables import load_table
from slottrace.stores.activity import ActivityStore, UnusedSlotStore
from slottrace.stores.appearances import AppearanceStore
from slottrace.stores.availability import NextSlotBoard, OpenWindowStore
from slottrace.stores.directory import DirectoryStore
from slottrace.stores.schedule import ScheduleStore
from slottrace.streaming import streams
from tests.made_up import make_arrow_table, to_csv_text, header
from tests.support import (
    Stopped,
    assert_same_rows,
    naive_datetime,
    make_df,
    collect_sorted_rows,
    sql,
    fail_before_commit,
)


def test_retried_merge_matches_full_rebuild_and_is_idempotent(
    spark, folders, tmp_path, monkeypatch
):
    files_df = load_run_files(spark, folders["odd"])
    store = ActivityStore(spark, str(tmp_path))
    store.add(load_sightings(spark, folders["odd"]))
    initial_rows = collect_sorted_rows(store.read())
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        fail_before_commit(patch, "activity")
        merge_appointment_files(files_df, store)
    assert collect_sorted_rows(store.read()) == initial_rows

    incoming_sightings = merge_appointment_files(files_df, store)
    records_df = records(files_df, APPOINTMENT_FILES).drop("file_path")
    rebuilt_sightings = Sightings.from_master(
        records_df.union(load_master(spark, folders["odd"]))
    )
    assert_same_rows(store.read(), activity(rebuilt_sightings, past_only=False))
    audited_paths = sql(folders["odd"], get_query_sql("run_file_audit")).select(
        ["file_path"]
    )
    assert_same_rows(
        open_file_ledger(spark, store.folder).read().select("file_path"), audited_paths
    )

    assert merge_appointment_files(files_df, store).rows().isEmpty()
    next_commit_number = store.table.next_number()
    store.add(incoming_sightings)
    assert store.table.read(since=next_commit_number).isEmpty()
    assert_same_rows(store.read(), activity(rebuilt_sightings, past_only=False))
    assert_same_rows(
        store.schedule.read().drop("appointment_local"), rebuilt_sightings.rows()
    )


def test_interrupted_initial_load_leaves_no_stale_events(spark, tmp_path, monkeypatch):
    def make_sightings(run_hours_by_slot):
        rows = [
            (f"2019-01-16 {slot}", None, 1, "Draw", f"2019-01-15 {hour}:00")
            for slot, hours in run_hours_by_slot.items()
            for hour in hours
        ]
        return Sightings.from_master(make_df(spark, "appointments", rows))

    store = ActivityStore(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        fail_before_commit(patch, "schedule")
        store.add(make_sightings({"09:00": [10], "09:30": [10, 12]}))
    store.add(make_sightings({"09:00": [10], "09:30": [10, 11, 12]}))
    assert collect_sorted_rows(store.read().select("grab", "action")) == [
        (naive_datetime("2019-01-15 11:00"), "book")
    ]


def test_directory_merged_in_two_batches_matches_reference(spark, folders, tmp_path):
    files_df = load_run_files(spark, folders["odd"])
    store = DirectoryStore(spark, str(tmp_path))
    merge_center_files(files_df.where("file_path LIKE 'portal 0%'"), store)
    merge_center_files(files_df, store)
    for _ in range(2):
        store.add(load_table(spark, folders["odd"], "centers"))
    expected = sql(
        folders["odd"], get_query_sql("upsert_center_directory")
    ).drop_columns("change")
    assert_same_rows(store.read(), expected)


@pytest.mark.parametrize(
    ("name", "make_store", "last_table"),
    [
        ("stream_schedule", ScheduleStore, "quarantined_rows"),
        ("stream_first_appearance", AppearanceStore, "quarantined_rows"),
        ("stream_booking_activity", ActivityStore, "activity"),
        ("stream_unused_slots", UnusedSlotStore, "unused_slots"),
        ("stream_open_slot_windows", OpenWindowStore, "open_slot_windows"),
        ("stream_next_available", NextSlotBoard, "board"),
    ],
)
def test_stream_recovers_from_mid_batch_failure_with_late_data(
    spark, folders, tmp_path, monkeypatch, name, make_store, last_table
):
    """Deliver all early runs, plus the morning slots of the remaining runs, as late data."""
    monkeypatch.setattr(stored, "COMPACT_AFTER", 2)
    dataset_dir = folders["odd"]
    landing_dir = tmp_path / "inbox"
    if make_store is NextSlotBoard:
        make_store = partial(
            make_store, load_cards=lambda: load_table(spark, dataset_dir, "centers")
        )

    def run_stream():
        store = make_store(spark, str(tmp_path))
        stream_df = streams.read_master_stream(spark, str(landing_dir))
        streams.stream_to_store(stream_df, store, quarantine=True).awaitTermination()
        return store

    master_table = pq.read_table(f"{dataset_dir}/appointments.parquet")
    is_early_run = pc.less(master_table["grab_timestamp"], "2024-10-24")
    is_morning_slot = pc.match_substring(master_table["appointment_timestamp"], " 0")
    is_late = pc.or_(is_early_run, is_morning_slot).fill_null(True)
    landing_dir.mkdir()
    pq.write_table(
        master_table.filter(pc.invert(is_late)), landing_dir / "first.parquet"
    )
    run_stream()
    pq.write_table(master_table.filter(is_late), landing_dir / "late.parquet")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        fail_before_commit(patch, last_table)
        run_stream()
    assert_same_rows(run_stream().read(), sql(dataset_dir, get_query_sql(name)))
    quarantined_df = StoredTable(spark, str(tmp_path / "quarantined_rows")).read()
    assert_same_rows(
        quarantined_df, sql(dataset_dir, get_query_sql("quarantine_bad_rows"))
    )


def test_running_stream_ingests_new_files(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    store = AppearanceStore(spark, str(tmp_path))
    landing_dir.mkdir()
    query = streams.stream_to_store(
        streams.read_master_stream(spark, str(landing_dir)), store, "0 seconds"
    )
    try:
        for hour in ("12", "09"):
            row = ("2019-01-16 10:00", None, 1, "Draw", f"2019-01-15 {hour}:00")
            pq.write_table(
                make_arrow_table("appointments", [row]), landing_dir / ".landing"
            )
            (landing_dir / ".landing").rename(landing_dir / f"{hour}.parquet")
            # The first call may return based on a listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert store.read().first().first_appearance == naive_datetime(row[-1])
    finally:
        query.stop()


def test_each_file_is_appended_to_master_exactly_once(
    spark, folders, tmp_path, monkeypatch
):
    runs_dir = tmp_path / "runs"
    output_dir = str(tmp_path / "output")

    def write_files(files, mtime):
        for file in files:
            path = runs_dir / file["file_path"]
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(file["content"].encode())
            os.utime(path, (mtime, mtime))

    def run_stream():
        files_df = streams.watch_appointment_files(
            spark, str(runs_dir), output_dir
        ).stream()
        streams.append_to_master(files_df, output_dir).awaitTermination()

    run_files = pq.read_table(f"{folders['odd']}/run_files.parquet").to_pylist()
    write_files(run_files[::2], mtime=1_700_000_000)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        fail_before_commit(patch, "quarantined_files")
        run_stream()
    write_files(run_files[1::2], mtime=1_600_000_000)
    run_stream()
    run_stream()
    expected = sql(folders["odd"], get_query_sql("stream_run_files"))
    assert_same_rows(streams.open_master_table(spark, output_dir).read(), expected)
    assert_same_rows(
        read_master(spark, f"{output_dir}/master"), expected.drop_columns("file_path")
    )

    row = ("2019-01-16 10:00", "adult", 1, "Draw", "2019-01-15 09:00")
    hidden_path = "RUN-9/_appointments-b.csv"
    empty_path = "RUN-9/appointments.csv"
    contents = {
        hidden_path: to_csv_text([header("appointments"), row], "\n"),
        empty_path: "",
    }
    write_files(
        [{"file_path": path, "content": text} for path, text in contents.items()],
        1_500_000_000,
    )
    run_stream()
    run_stream()
    run_filter = "file_path LIKE 'RUN-9/%'"
    master_df = streams.open_master_table(spark, output_dir).read()
    assert collect_sorted_rows(master_df.where(run_filter)) == [(hidden_path, *row)]
    quarantined_df = (
        StoredTable(spark, f"{output_dir}/quarantined_files").read().where(run_filter)
    )
    assert collect_sorted_rows(quarantined_df.select("file_path", "reason")) == [
        (empty_path, "empty")
    ]


def test_backlog_is_processed_in_multiple_micro_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(run_folders, "BYTES_PER_BATCH", 1)
    landing_dir = tmp_path / "inbox"
    store = AppearanceStore(spark, str(tmp_path))
    landing_dir.mkdir()
    for center_id in range(3):
        row = ("2019-01-16 10:00", None, center_id, "Draw", "2019-01-15 09:00")
        pq.write_table(
            make_arrow_table("appointments", [row]),
            landing_dir / f"{center_id}.parquet",
        )
    streams.stream_to_store(
        streams.read_master_stream(spark, str(landing_dir)), store
    ).awaitTermination()
    assert store.read().count() == len(store.table.commits()) == 3
