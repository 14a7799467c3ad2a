"""Tests for large-job optimizations: file compression and sorting/shuffling sightings as arrays.

All rows and files in this module are synthetic.
"""

import gzip
import re
from datetime import timedelta
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from slottrace import Sightings, activity, read_master, schedule, workspace
from slottrace.jobs.master import import_master
from slottrace.jobs.subsets import export_subsets, build_period_subsets
from slottrace.operators import gather
from slottrace.operators.availability import whole_day_withdrawals
from slottrace.stores.activity import ActivityStore
from slottrace.stores.schedule import ScheduleStore
from slottrace.streaming import streams
from slottrace.streaming.replay import replay_master
from tests.made_up import to_csv_text, header
from tests.support import assert_same_rows, naive_datetime, make_df, collect_sorted_rows


def make_master_rows(hours, centers=range(3), slots=range(20)):
    """Build master rows in which every center lists the same future slots at each of ``hours``."""
    return [
        (
            f"2019-01-18 10:{slot:02d}",
            "adult",
            center,
            "Draw",
            f"2019-01-15 {hour:02d}:00",
        )
        for hour in hours
        for center in centers
        for slot in slots
    ]


def make_sightings(spark, rows):
    return Sightings.from_master(make_df(spark, "appointments", rows))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(node):
    """Return the total shuffle records written by an executed plan node and its descendants."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(node.plan())
    metric = node.metrics().get("shuffleRecordsWritten")
    children = node.children()
    records_written = metric.get().value() if metric.isDefined() else 0
    return records_written + sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )


@pytest.fixture
def checkpointed(spark, monkeypatch):
    """Capture the physical plan of every DataFrame checkpointed during a test."""
    df_class, plans = type(spark.range(0)), []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    return plans


def test_import_master_writes_compressed_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 10_000)
    rows = make_master_rows(range(24), range(25))
    lines = [(index, *row) for index, row in enumerate(rows + rows[:100])]
    text = to_csv_text([["", *header("appointments")], *lines], "\n")
    (tmp_path / "foreign.csv.gz").write_bytes(gzip.compress(text.encode()))
    counts_df = import_master(spark, str(tmp_path / "foreign.csv.gz"), str(tmp_path))
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        [(*row, 1 + (n < 100)) for n, row in enumerate(rows)]
    )
    assert collect_sorted_rows(
        read_master(spark, str(tmp_path / "master"))
    ) == collect_sorted_rows(rows)
    sizes = [file.stat().st_size for file in tmp_path.glob("master/*/part-*")]
    assert len(sizes) == 2 and sum(sizes) < len(text) / 8


def test_uncompressed_stored_master_is_readable(spark, tmp_path):
    commit_dir = tmp_path / "commit=0000000000-full-plain"
    rows = make_master_rows([9])
    commit_dir.mkdir()
    (commit_dir / "part-0.csv").write_text(
        to_csv_text([header("appointments"), *rows], "\n")
    )
    (commit_dir / "_SUCCESS").touch()
    assert collect_sorted_rows(
        read_master(spark, str(tmp_path))
    ) == collect_sorted_rows(rows)


@pytest.mark.parametrize("most_bytes", [1, 500_000, 2**27])
def test_gather_preserves_all_values_regardless_of_buffer_size(
    spark, monkeypatch, most_bytes
):
    monkeypatch.setattr(gather, "BYTES_HELD", most_bytes)
    key_expr = "IF(id % 2 = 0, NULL, string(id % 10001)) AS key"
    df = spark.range(0, 90_000, 1, 1).selectExpr(key_expr, "id % 3 AS value")
    groups = gather.gather(df, "value", "values").toArrow().to_pylist()
    assert all(len(set(row["values"])) == len(row["values"]) for row in groups)
    assert {(row["key"], value) for row in groups for value in row["values"]} == set(
        collect_sorted_rows(df)
    )
    assert (len(groups) == 10_002) == (most_bytes == 2**27)


def test_sightings_are_aggregated_into_arrays_before_shuffle(spark, checkpointed):
    master = make_df(spark, "appointments", make_master_rows([9, 11, 10, 9]))
    packed = Sightings.from_master(master).packed
    [plan] = checkpointed
    assert "collect_set" not in plan and plan.count("Exchange") == 1
    assert_same_rows(packed, Sightings.scanned(master).packed)


def test_each_run_is_shuffled_only_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    runs = make_sightings(session, make_master_rows(range(12))).runs()
    assert (
        len(runs.collect())
        == count_shuffled_rows(runs._jdf.queryExecution().executedPlan())
        == 3 * 12
    )


def write_run_folders(folder, hours):
    for hour in hours:
        (folder / f"RUN-{hour}").mkdir(parents=True)
        text = to_csv_text([header("appointments"), *make_master_rows([hour])], "\n")
        (folder / f"RUN-{hour}/appointments.csv").write_text(text)


def test_stream_ingests_run_files_without_checkpointing_their_paths(spark, tmp_path):
    runs_dir = tmp_path / "runs"
    output_dir = tmp_path / "output"
    timeouts = []
    write_run_folders(runs_dir, range(12))
    watcher = streams.watch_appointment_files(spark, str(runs_dir), str(output_dir))
    query = streams.append_to_master(watcher.stream(), str(output_dir), "0 seconds")

    def fake_await_termination(seconds):
        timeouts.append(seconds)
        return len(timeouts) > 1

    try:
        write_run_folders(runs_dir, [12])
        streams.poll_until_terminated(
            SimpleNamespace(awaitTermination=fake_await_termination),
            watcher,
            "5 minutes",
        )
        # Wait twice: the first call may return on a file listing that started before the poll.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert timeouts == [300, 300]
    master = streams.open_master_table(spark, str(output_dir)).read()
    assert_same_rows(master.drop("file_path"), make_master_rows(range(13)))
    source_logs = [
        log.read_text() for log in output_dir.glob("stream_progress/sources/*/[0-9]*")
    ]
    assert source_logs and not any("RUN-" in log for log in source_logs)


def test_replay_writes_batches_in_order_without_sorting(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(DataFrameWriter, "partitionBy")
    rows = make_master_rows(range(6))
    landing_dir = tmp_path / "inbox"
    snapshots = []

    def fake_start_query():
        snapshots.append(collect_sorted_rows(pq.read_table(landing_dir)))
        return SimpleNamespace(awaitTermination=lambda: None)

    replay_master(
        make_df(spark, "appointments", rows).coalesce(1),
        str(landing_dir),
        fake_start_query,
    )
    assert snapshots == [
        collect_sorted_rows(make_master_rows(range(hours))) for hours in (2, 4, 6)
    ]


def test_subsets_are_exported_as_gzipped_csv_with_master_header(spark, tmp_path):
    rows = make_master_rows(range(24))
    subsets = build_period_subsets(make_df(spark, "appointments", rows).coalesce(1))
    export_subsets({"day": subsets["24-hours"]}, str(tmp_path))
    [file] = tmp_path.glob("appointments-day/*/part-*")
    text = to_csv_text([header("appointments"), *rows], "\n")
    assert gzip.decompress(file.read_bytes()).decode().splitlines() == text.splitlines()
    assert file.stat().st_size < len(text) / 8


def test_subset_summary_does_not_shuffle_every_center_run_pair(spark, tmp_path):
    master = make_df(
        spark, "appointments", make_master_rows(range(24), range(25), range(8))
    ).repartition(4)
    summary_df = export_subsets({"day": master}, str(tmp_path))
    time_range = naive_datetime("2019-01-15 00:00"), naive_datetime("2019-01-15 23:00")
    assert summary_df.collect() == [("day", 24 * 25 * 8, 25, 24, *time_range)]
    assert (
        0
        < count_shuffled_rows(summary_df._jdf.queryExecution().executedPlan())
        < 24 * 25
    )


def test_schedule_store_limits_rows_per_write_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 200)
    store = ScheduleStore(spark, str(tmp_path))
    for hours in (range(12), range(10, 24)):
        store.add(make_sightings(spark, make_master_rows(hours)))
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("part-*.parquet")
    ]
    assert max(row_counts) < 300
    assert (
        sum(row_counts)
        == store.read().distinct().count()
        == len(make_master_rows(range(24)))
    )


def test_batch_is_deduplicated_only_against_overlapping_runs(
    spark, tmp_path, monkeypatch
):
    store = ScheduleStore(spark, str(tmp_path))
    compared_counts = []
    store.add(make_sightings(spark, make_master_rows(range(12))))
    incoming = make_sightings(spark, make_master_rows([11, 12]))
    monkeypatch.setattr(
        "slottrace.operators.sightings.gather",
        lambda df, *cols: compared_counts.append(df.count())
        or gather.gather(df, *cols),
    )
    store.add(incoming)
    assert compared_counts == [len(make_master_rows([11]))]
    assert store.read().count() == len(make_master_rows(range(13)))


@pytest.mark.parametrize("sieve_is_full", [False, True])
def test_late_runs_repack_only_affected_centers(
    spark, tmp_path, monkeypatch, sieve_is_full
):
    store = ActivityStore(spark, str(tmp_path))
    repacked_rows = []
    stored_rows = make_master_rows([8, 12], range(200), range(2)) + make_master_rows(
        [10], range(200), [0]
    )
    late_rows = make_master_rows([10], range(100), range(2))
    store.add(make_sightings(spark, stored_rows))
    incoming = make_sightings(spark, late_rows)
    with monkeypatch.context() as patch:
        if sieve_is_full:
            patch.setattr("slottrace.stores.schedule._SIEVE_WORDS", 1)
        patch.setattr(
            "slottrace.operators.sightings.gather",
            lambda df, *cols: repacked_rows.extend(df.collect())
            or gather.gather(df, *cols),
        )
        store.add(incoming)
    assert ({row.id for row in repacked_rows} == set(range(100))) != sieve_is_full
    rebuilt = make_sightings(spark, stored_rows + late_rows)
    assert_same_rows(store.read(), activity(rebuilt, past_only=False))
    assert_same_rows(store.schedule.read().drop("appointment_local"), rebuilt.rows())


def test_corrections_do_not_shuffle_sightings_when_runs_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch, checkpointed
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 6)
    stored_rows = make_master_rows([6, 8, 12, 14]) + make_master_rows(
        [10], slots=range(5)
    )
    late_rows = make_master_rows([7], [0, 1], range(10)) + make_master_rows(
        [13], [2], range(15)
    )
    store = ActivityStore(spark, str(tmp_path))
    for rows in (stored_rows, late_rows):
        store.add(make_sightings(spark, rows))
    scan_plans = [plan for plan in checkpointed if "grab_date" in plan]
    run_shuffle_pattern = r"hashpartitioning\(id#\w+, test#\w+, grab#"
    assert scan_plans and not any(
        re.search(run_shuffle_pattern, plan) for plan in scan_plans
    )
    assert_same_rows(
        store.read(),
        activity(make_sightings(spark, stored_rows + late_rows), past_only=False),
    )


def test_schedule_is_ordered_without_sorting_individual_sightings(spark):
    # The spring DST transition maps 01:30 and 02:30 local time to the same UTC instant.
    variants = [("01:30", "adult"), ("02:30", "adult"), ("02:30", None)] * 3
    rows = [
        (f"2025-03-30 {time}", age_group, 1, "Draw", f"2025-03-28 0{hour}:00")
        for hour, (time, age_group) in enumerate(variants)
    ]
    schedule_df = schedule(make_df(spark, "appointments", rows[::-1] * 2))
    assert not re.search(r"Sort \[.*\bgrab#", get_physical_plan(schedule_df))
    assert [
        (f"{row.appointment_local:%H:%M}", row.age_group)
        for row in schedule_df.collect()
    ] == variants


def test_grab_times_use_weekly_utc_offset_except_in_dst_transition_weeks(spark):
    offset_hours = {
        "10-20 12:00": 1,
        "10-27 00:59": 1,
        "10-27 01:00": 0,
        "11-05 12:00": 0,
    }
    offset_by_grab = {
        f"2024-{time}": timedelta(hours=hours) for time, hours in offset_hours.items()
    }
    rows = [("2024-12-01 10:00", None, 1, "Draw", grab) for grab in offset_by_grab]
    grabs_df = schedule(make_df(spark, "appointments", rows)).select(
        "grab", "grab_local"
    )
    assert re.search(r"grab#\d+ \+ offset#", get_physical_plan(grabs_df))
    assert_same_rows(
        grabs_df,
        [
            (naive_datetime(grab), naive_datetime(grab) + offset)
            for grab, offset in offset_by_grab.items()
        ],
    )


def test_whole_day_withdrawals_reuse_slot_arrays_without_collect_set(spark):
    other_day = [
        ("2019-01-19 10:00", *row[1:])
        for row in make_master_rows([9, 10, 11], [1], [0])
    ]
    withdrawals = whole_day_withdrawals(
        make_sightings(spark, make_master_rows([9, 11], [1]) + other_day)
    )
    assert "collect_set" not in get_physical_plan(withdrawals)
    expected = [
        (naive_datetime("2019-01-15 10:00"), naive_datetime("2019-01-15 11:00"))
    ]
    assert collect_sorted_rows(withdrawals.select("grab", "returned_at")) == expected


def test_lost_slots_are_counted_only_for_withdrawn_days(spark):
    # The last run falls in a different week bucket from the earlier runs.
    last_run = [
        ("2019-01-19 10:00", None, center, "Draw", "2019-01-17 09:00")
        for center in (0, 1)
    ]
    rows = (
        make_master_rows([8], [0, 1])
        + make_master_rows([9], [0], range(5))
        + make_master_rows([9], [1], range(4))
        + last_run
    )
    withdrawals = whole_day_withdrawals(make_sightings(spark, rows))
    assert not re.search(
        r"hashpartitioning\(.*appointment_date#\d+, grab#",
        get_physical_plan(withdrawals),
    )
    assert collect_sorted_rows(
        withdrawals.select("id", "slots_lost", "returned_at")
    ) == [(0, 5, None)]
