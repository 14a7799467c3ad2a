"""Tests for reading and writing stored tables, CSV master files and run folders."""

from datetime import datetime

import pytest
from pyspark.errors import PythonException

from slottrace import (
    MissingColumnsError,
    StoredTable,
    read_centers,
    read_master,
    read_run_folders,
)
from slottrace.functions.times import time_literal
from slottrace.jobs.master import import_master
from slottrace.sources import stored
from slottrace.sources.csv_files import CsvTable
from slottrace.sources.stored import DatePartitionedTable, KeyedTable
from slottrace.sources.text_files import write_text_files
from tests.made_up import to_csv_text, header
from tests.support import make_df, collect_sorted_rows

ROW = (
    "2024-10-22 09:00",
    "adult",
    5_000_000_001,
    ' Curve; "long" \\ ',
    "2024-10-21 13:40",
)


@pytest.fixture
def folder(tmp_path):
    """Create a directory whose name contains characters that are special in globs and URIs."""
    path = tmp_path / "out [1] 50% é"
    path.mkdir()
    return path


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = StoredTable(spark, str(folder))
    first_snapshot = table.replace(spark.range(3))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.replace(spark.range(99).where("assert_true(id < 90) IS NULL"))
    assert StoredTable(spark, str(folder)).read().count() == 3
    assert table.replace(spark.range(5)).count() == 5
    assert first_snapshot.count() == 3


def test_append_is_idempotent_per_commit_number(spark, folder):
    table = StoredTable(spark, str(folder), "id bigint")
    assert table.read().isEmpty()
    for commit_number in (0, 1, 1, 0):
        table.append(spark.range(commit_number, commit_number + 1), commit_number)
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    assert collect_sorted_rows(table.read(since=1)) == [(1,)]


def test_reading_missing_table_without_schema_raises(spark, folder):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(folder)).read()


def test_keyed_table_preserves_updates_and_deletes_across_compaction(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(stored, "COMPACT_AFTER", 2)
    schema = "key int, value string"
    table = KeyedTable(spark, str(folder), schema, ["key"])
    for rows in (
        [(1, "a"), (2, None)],
        [(1, None), (3, "c")],
        [(2, "b")],
        [(1, "a"), (2, "b")],
    ):
        table.reconcile(table.read(), spark.createDataFrame(rows, schema))
        assert collect_sorted_rows(table.read()) == rows
        assert len(table.live_commits()) <= 2


def test_small_changes_do_not_rewrite_large_base_commit(spark, folder, monkeypatch):
    monkeypatch.setattr(stored, "COMPACT_AFTER", 4)
    table = KeyedTable(spark, str(folder), "id bigint, value bigint", ["id"])
    table.upsert(spark.range(20_000).selectExpr("id", "xxhash64(id) AS value"))
    [base_commit] = table.commits()
    table.reconcile(stored=table.read().where("id = 0"), wanted=table.read().limit(0))
    for value in range(7):
        table.upsert(spark.range(1, 2, 1, 1).selectExpr("id", f"{value}L AS value"))
    assert table.live_commits()[0] == base_commit and len(table.live_commits()) <= 4
    assert (
        collect_sorted_rows(table.read().where("id < 2")) == [(1, 6)]
        and table.read().count() == 19_999
    )


def make_partitioned_table(spark, folder):
    return DatePartitionedTable(
        spark, str(folder), "at timestamp_ntz, value int", ["at"], time="at"
    )


def make_daily_rows(spark, first_day, last_day, value):
    noon_expr = "make_timestamp_ntz(2024, 10, id, 12, 0, 0) AS at"
    return spark.range(first_day, last_day + 1, 1, 1).selectExpr(
        noon_expr, f"{value} AS value"
    )


def collect_values_by_day(df):
    return dict(df.selectExpr("day(at)", "value").collect())


def test_unaffected_date_partitions_are_not_rewritten_or_scanned(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(stored, "COMPACT_AFTER", 2)
    table = make_partitioned_table(spark, folder)
    table.upsert(make_daily_rows(spark, 1, 4, 0))
    for day in (4, 5):
        table.upsert(make_daily_rows(spark, day, day + 1, day))
    unaffected_files = sorted(folder.glob("*/day=2024-10-03/*.parquet"))
    table.reconcile(
        stored=table.read().where("day(at) < 3"),
        wanted=make_daily_rows(spark, 2, 2, -1),
    )
    for day in range(6, 11):
        table.upsert(make_daily_rows(spark, day, day + 1, day))

    assert (
        unaffected_files
        and sorted(folder.glob("*/day=2024-10-03/*.parquet")) == unaffected_files
    )
    assert collect_values_by_day(table.read()) == {
        2: -1,
        3: 0,
        **{day: day for day in range(4, 11)},
        11: 10,
    }
    recent_df = table.starting(time_literal(datetime(2024, 10, 10, 13)))
    assert collect_values_by_day(recent_df) == {11: 10}
    assert all("day=2024-10-1" in path for path in recent_df.inputFiles())


def test_partitioned_table_tolerates_empty_commits_and_failed_compaction(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(stored, "COMPACT_AFTER", 2)
    table = make_partitioned_table(spark, folder)
    table.upsert(make_daily_rows(spark, 1, 1, 7))
    for _ in range(4):
        table.reconcile(stored=table.read(), wanted=table.read())
    # Simulate the directory left behind by an interrupted compaction.
    (folder / "commit=0000000004-from4-until2024-10-01-stopped/day=2024-10-01").mkdir(
        parents=True
    )
    assert collect_values_by_day(make_partitioned_table(spark, folder).read()) == {1: 7}
    assert table.starting(time_literal(None)).isEmpty()


def test_read_skips_existence_checks_for_superseded_commits(spark, folder, monkeypatch):
    # Simulate a long commit history followed by an interrupted write and an interrupted compaction.
    for commit_number in range(2000):
        (folder / f"commit={commit_number:010d}-part-old").mkdir(parents=True)
        (folder / f"commit={commit_number:010d}-part-old/_SUCCESS").touch()
    table = StoredTable(spark, str(folder), "id bigint")
    table.replace(spark.range(1))
    table.append(spark.range(1, 2))
    for incomplete_commit in ("0000002002-full", "0000002001-from0"):
        (folder / f"commit={incomplete_commit}-stopped").mkdir()
    calls = []
    original_exists = stored.filesystem.exists
    monkeypatch.setattr(
        stored.filesystem,
        "exists",
        lambda *args: calls.append(args) or original_exists(*args),
    )
    assert collect_sorted_rows(table.read()) == [(0,), (1,)] and len(calls) == 4
    assert table.exists() and table.next_number() == 2002


def test_csv_master_round_trip_preserves_special_characters(spark, folder):
    labels = ["two\nlines", "a\r\nb", "c\rd", "#note", '"', "é\N{NO-BREAK SPACE}"]
    rows = [
        ROW,
        ROW,
        (None,) * 5,
        *((label, None, 1, label, label) for label in labels),
    ]
    CsvTable(spark, str(folder)).replace(make_df(spark, "appointments", rows))
    assert collect_sorted_rows(read_master(spark, str(folder))) == collect_sorted_rows(
        rows
    )


def test_external_master_is_read_by_column_name(spark, folder):
    columns = header("appointments")
    lines = [
        ["", *columns[::-1], "collector"],
        [0, *ROW[::-1], "x"],
        [1, *columns[::-1], "x"],
    ]
    (folder / "master.csv").write_text(to_csv_text(lines, "\r\n"), newline="")
    header_line = (*columns[:2], None, *columns[3:])
    assert collect_sorted_rows(read_master(spark, str(folder / "master.csv"))) == [
        ROW,
        header_line,
    ]
    with pytest.raises(MissingColumnsError, match="center name"):
        read_centers(spark, str(folder / "master.csv"))


@pytest.mark.parametrize("indexed", [True, False])
def test_import_master_deduplicates_rows_and_quarantines_malformed_lines(
    spark, folder, indexed
):
    columns = header("appointments")
    padded_id_row = (*ROW[:2], " 1 ", *ROW[3:])
    lines = [columns, ROW, ROW, padded_id_row, columns, (*ROW, "sixth"), ROW[:3]]
    if indexed:
        lines = [(index or "", *line) for index, line in enumerate(lines)]
    (folder / "master.csv").write_text(to_csv_text(lines, "\n"))
    counts_df = import_master(spark, str(folder / "master.csv"), str(folder))
    expected = [
        (*ROW, 2),
        *((*row[:2], None, *row[3:], 1) for row in (padded_id_row, columns)),
    ]
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(expected)
    assert collect_sorted_rows(
        read_master(spark, f"{folder}/master")
    ) == collect_sorted_rows([row[:5] for row in expected])
    assert StoredTable(spark, f"{folder}/quarantined_lines").read().count() == 2


def test_text_file_round_trip_preserves_content_and_chunk_order(spark, folder):
    lines = [("RUN-1/long [é].csv", n, f"{n};é\n") for n in range(30_000)]
    chunks = [
        *reversed(lines),
        ("RUN-1/empty 5%.csv", 0, ""),
        ("_a/.b/c.log.gz", 0, "plain"),
    ]
    write_text_files(
        spark.createDataFrame(chunks, ["file_path", "position", "text"]), str(folder)
    )
    files = read_run_folders(spark, str(folder))
    assert dict(files.select("file_path", "content").collect()) == {
        "RUN-1/long [é].csv": "".join(text for *_, text in lines),
        "RUN-1/empty 5%.csv": "",
        "_a/.b/c.log.gz": "plain",
    }


def test_file_missing_last_chunk_is_not_published(spark, folder, monkeypatch):
    lines = [("cut.csv", position, "line\n") for position in range(3)]
    chunks_df = spark.createDataFrame(lines, ["file_path", "position", "text"])
    map_in_arrow = type(chunks_df).mapInArrow
    monkeypatch.setattr(
        type(chunks_df),
        "mapInArrow",
        lambda df, *args: map_in_arrow(df.where("NOT is_last"), *args),
    )
    with pytest.raises(PythonException, match="broke off"):
        write_text_files(chunks_df, str(folder))
    assert not (folder / "cut.csv").exists()


def test_write_text_files_rejects_path_traversal(spark, folder):
    chunks_df = spark.createDataFrame(
        [("../outside", 0, "x")], ["file_path", "position", "text"]
    )
    with pytest.raises(PythonException, match="leads out"):
        write_text_files(chunks_df, str(folder))
    assert not (folder.parent / "outside").exists()
