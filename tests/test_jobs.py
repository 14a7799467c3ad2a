"""Tests for batch job output, failure recovery and reruns."""

import csv
import logging
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from slottrace import StoredTable, read_master, read_run_folders
from slottrace.jobs import master as master_jobs
from slottrace.jobs import reconstruction, scrape, subsets
from slottrace.jobs.dataset_log import Dataset, log_analysis
from slottrace.layout import APPOINTMENT_FILES, CENTER_FILES
from slottrace.operators.run_files import records
from slottrace.plans.definitions import get_query_sql
from slottrace.plans.inputs import load_crawl, load_master, load_run_files
from slottrace.sources.logs import read_log
from slottrace.sources.run_writer import RunFolderWriter
from slottrace.sources.text_files import write_text_files
from tests import page_reader
from tests.support import (
    Stopped,
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    sql,
    fail_before_commit,
)


@pytest.fixture
def sample(folders):
    return folders["sample"]


@pytest.fixture
def table(spark, tmp_path):
    return lambda name: StoredTable(spark, str(tmp_path / name))


@pytest.fixture(autouse=True)
def log_everything(caplog):
    caplog.set_level(logging.INFO, "slottrace")


def read_written_records(spark, folder, file_kind):
    return records(read_run_folders(spark, str(folder)), file_kind).drop("file_path")


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def get_expected_run_folders(listings):
    """Return the expected relative folder path for each run in ``listings``."""
    return {
        f"{url.split('group=')[1].rsplit('_', 1)[0].lower()}/RUNS/RUN-{run_time:%Y-%m-%d-%H-%M-%S}"
        for url, run_time in listings.select("url", "run_time").collect()
    }


def test_interrupted_run_is_not_visible_and_restart_leaves_no_stale_rows(
    spark, sample, tmp_path, monkeypatch
):
    def fail_publish(*_):
        raise Stopped

    crawl = load_crawl(spark, sample)
    doubled = crawl.listing_pages.withColumn("html", F.repeat("html", 2))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(RunFolderWriter, "_publish", fail_publish)
        scrape.scrape_appointments(
            replace(crawl, listing_pages=doubled), str(tmp_path), 50
        )
    assert list(tmp_path.rglob("*.csv"))
    assert read_written_records(spark, tmp_path, APPOINTMENT_FILES).isEmpty()

    repartitioned = replace(crawl, slot_pages=crawl.slot_pages.repartition(3))
    scraped_df = scrape.scrape_appointments(
        repartitioned, str(tmp_path), rows_per_file=200
    )
    assert_same_rows(scraped_df, list(page_reader.scrape_run_appointments(sample)))
    assert_same_rows(
        read_written_records(spark, tmp_path, APPOINTMENT_FILES), scraped_df
    )
    run_folders = {
        str(folder.relative_to(tmp_path)) for folder in tmp_path.glob("*/*/*")
    }
    assert run_folders == get_expected_run_folders(crawl.listing_pages) and list(
        tmp_path.rglob("*.parts")
    )

    logs = "".join(path.read_text() for path in tmp_path.rglob("*.log"))
    failures = crawl.slot_pages.where("status_code <> 200").collect()
    assert failures
    assert all(
        f"{fetch.url} failed with status {fetch.status_code}" in logs
        for fetch in failures
    )

    mtimes_before = get_file_mtimes(tmp_path)
    assert scrape.scrape_appointments(crawl, str(tmp_path)).isEmpty()
    assert get_file_mtimes(tmp_path) == mtimes_before

    scrape.scrape_centers(crawl.listing_pages, str(tmp_path))
    expected_centers = [row[2:] for row in page_reader.scrape_run_centers(sample)]
    assert_same_rows(
        read_written_records(spark, tmp_path, CENTER_FILES), expected_centers
    )
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_scrape_skips_existing_collector_run_but_writes_other_portal(
    spark, sample, tmp_path
):
    listings = load_crawl(spark, sample).listing_pages
    run_id = listings.first().run_id
    listings = listings.where(F.col("run_id") == run_id)
    [folder] = get_expected_run_folders(listings)
    existing_file = tmp_path / folder / f"centers-{folder.split('RUN-')[1]}.csv"
    existing_file.parent.mkdir(parents=True)
    existing_file.write_text("theirs")
    assert scrape.scrape_centers(listings, str(tmp_path)).isEmpty()
    assert (
        list(existing_file.parent.iterdir()) == [existing_file]
        and existing_file.read_text() == "theirs"
    )
    assert read_log(spark, str(tmp_path / "skipped_runs")).first().run_id == str(run_id)

    unknown_portal_df = listings.withColumn("url", F.replace("url", F.lit("group=")))
    centers_df = scrape.scrape_centers(unknown_portal_df, str(tmp_path))
    assert (
        read_written_records(spark, tmp_path / "unknown", CENTER_FILES).count()
        == centers_df.count()
        > 0
    )


def test_multiline_labels_are_loaded_into_master_after_failed_commit(
    spark, sample, tmp_path, monkeypatch, caplog
):
    crawl = load_crawl(spark, sample)
    multiline_html = F.regexp_replace(
        "html", "(?i)(<h4[^>]*>)(?![^<]*Cancel)", "$1Two\r\nlines "
    )
    crawl = replace(
        crawl, center_pages=crawl.center_pages.withColumn("html", multiline_html)
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        fail_before_commit(patch, "master")
        scrape.pages_to_activity(crawl, str(tmp_path))
    events = scrape.pages_to_activity(crawl, str(tmp_path)).collect()
    assert events and all(event.test.startswith("Two  lines ") for event in events)
    row_count = len(list(page_reader.scrape_run_appointments(sample)))
    assert f"{row_count} rows scraped, {row_count} rows in the master" in caplog.text


def test_run_log_counts_exploded_rows_and_rows_with_line_breaks(spark, tmp_path):
    folder = "portal/RUNS/RUN-2024-10-21-08-00-00"
    runs = spark.createDataFrame([(1, folder)], "run_id long, run_folder string")
    writer = RunFolderWriter(runs, str(tmp_path), APPOINTMENT_FILES)
    pages = [
        (["a", "b\nc", "d"], "Blood"),
        (["a", "b\rc"], "Two\nlines"),
        ([], "X"),
        (None, "X"),
    ]
    df = spark.createDataFrame(
        pages, "appointment_timestamp array<string>, test_type string"
    )
    literals = {
        "run_folder": folder,
        "center_age_group": None,
        "center_id": 1,
        "grab_timestamp": "",
    }
    df = df.withColumns({name: F.lit(value) for name, value in literals.items()})
    writer.write(
        df, runs.withColumn("note", F.lit("INFO")), listed="appointment_timestamp"
    )
    [csv_file], [log_file] = (
        list((tmp_path / folder).glob(f"*.{ext}")) for ext in ("csv", "log")
    )
    assert len(csv_file.read_text().splitlines()) == 1 + 5
    assert (
        "INFO 5 appointments" in log_file.read_text()
        and "spaces in 3 rows" in log_file.read_text()
    )


def test_build_master_backs_up_previous_version_and_keeps_it_readable_on_failure(
    spark, folders, tmp_path, monkeypatch, caplog, table
):
    archive = load_run_files(spark, folders["odd"])
    chunks_df = archive.selectExpr("file_path", "0 AS position", "content AS text")
    write_text_files(chunks_df, str(tmp_path / "_runs"))
    files = read_run_folders(spark, str(tmp_path / "_runs"))
    assert_same_rows(files.drop("modified_at"), archive.drop("modified_at"))
    master_path = str(tmp_path / "master")
    backup_dir = tmp_path / "backups"
    initial_files = files.where(F.col("file_path").startswith("portal 1"))
    old_rows = collect_sorted_rows(
        master_jobs.build_master(initial_files, master_path, str(backup_dir))
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        fail_before_commit(patch, "master")
        master_jobs.build_master(files, master_path, str(backup_dir))
    assert collect_sorted_rows(read_master(spark, master_path)) == old_rows

    master_jobs.build_master(files, master_path, str(backup_dir))
    assert_same_rows(
        read_master(spark, master_path),
        sql(folders["odd"], get_query_sql("build_master")),
    )
    [backup] = backup_dir.glob("appointments-20??-??-??-??-??-??-*")
    assert collect_sorted_rows(read_master(spark, str(backup))) == old_rows

    audit = sql(folders["odd"], get_query_sql("run_file_audit")).to_pylist()
    skipped = [
        (f["file_path"], 1 if f["missing_columns"] else f["ragged_lines"])
        for f in audit
    ]
    quarantine_counts = (
        table("master/quarantined_files").read().groupBy("file_path").count()
    )
    assert collect_sorted_rows(quarantine_counts) == collect_sorted_rows(
        [entry for entry in skipped if entry[1]]
    )
    assert f"and {len(audit)} appointment files" in caplog.text


def test_schedule_is_overwritten_and_stored_sorted(
    spark, sample, tmp_path, caplog, table
):
    master = load_master(spark, sample)
    reconstruction.prepare_schedule(
        master.where("center_age_group = 'child'"), str(tmp_path)
    )
    reconstruction.prepare_schedule(master, str(tmp_path))
    paths = sorted(max((tmp_path / "schedule").iterdir()).glob("*.parquet"))
    sort_cols = ["id", "test", "appointment", "grab"]
    keys = [
        tuple(r.values())
        for p in paths
        for r in pq.ParquetFile(p).read(sort_cols).to_pylist()
    ]
    assert keys == sorted(keys)
    assert len(keys) == sql(sample, get_query_sql("prepare_schedule")).num_rows
    invalid_rows = sql(sample, get_query_sql("quarantine_bad_rows"))
    assert_same_rows(table("quarantined_rows").read(), invalid_rows)
    assert f"good rows: {master.count() - invalid_rows.num_rows}" in caplog.text


def test_reconstruction_resumes_from_first_uncommitted_table(
    spark, sample, tmp_path, monkeypatch, table
):
    master = load_master(spark, sample)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        fail_before_commit(patch, "activity")
        reconstruction.reconstruct(master, str(tmp_path))
    commits_before = table("schedule").commits() + table("history").commits()
    outcomes = reconstruction.reconstruct(master, str(tmp_path))
    assert table("schedule").commits() + table("history").commits() == commits_before
    assert_same_rows(outcomes, sql(sample, get_query_sql("reconstruct_bookings")))
    query_by_table = {"history": "slot_history", "activity": "booking_activity"}
    for name in ("history", "final_status", "activity", "center_info"):
        assert_same_rows(
            table(name).read(),
            sql(sample, get_query_sql(query_by_table.get(name, name))),
        )

    assert reconstruction.reconstruct(master.where("false"), str(tmp_path)).isEmpty()


def test_build_final_statuses_recovers_from_failure_at_each_stage(
    spark, folders, tmp_path, monkeypatch, table
):
    files = load_run_files(spark, folders["odd"])
    stages = ["master", "quarantined_rows", "final_status"]
    for stage in stages:
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            fail_before_commit(patch, stage)
            reconstruction.build_final_statuses(files, str(tmp_path))
    final_status_df = reconstruction.build_final_statuses(files, str(tmp_path))
    assert_same_rows(
        final_status_df,
        sql(folders["odd"], get_query_sql("final_status_from_run_files")),
    )
    assert all(len(table(name).commits()) == 1 for name in [*stages, "schedule"])
    assert not any(
        table(f"quarantined_{kind}").read().isEmpty() for kind in ("files", "rows")
    )


def test_subsets_support_custom_period_lengths(spark):
    days = ["01-01", "02-11", "02-12", "01-32"]
    master = make_df(
        spark, "appointments", [(None, None, 1, None, f"2019-{d} 08:00") for d in days]
    )
    assert (
        subsets.build_period_subsets(master, {"six-weeks": 42})["six-weeks"].count()
        == 2
    )


def test_dataset_log_is_append_only(spark, sample, tmp_path):
    path = Path(sample) / "appointments.parquet"
    log_analysis(Dataset.open(spark, str(path)), str(tmp_path))
    existing_logs = {
        log_file: log_file.read_text() for log_file in tmp_path.rglob("*.csv")
    }
    log_analysis(Dataset.open(spark, str(path)), str(tmp_path))
    assert all(log_file.read_text() == text for log_file, text in existing_logs.items())
    [new_log] = set(tmp_path.rglob("*.csv")) - existing_logs.keys()
    [record] = csv.DictReader(new_log.read_text().splitlines())
    assert record["dataset"] == "appointments" and float(record["duration_seconds"]) > 0
    assert int(record["size_in_bytes"]) == path.stat().st_size
