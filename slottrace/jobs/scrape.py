"""Parse fetched pages into run folders, and derive booking activity from them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slottrace.functions.times import time_literal
from slottrace.jobs.quarantine import quarantine_files, quarantine_rows
from slottrace.layout import APPOINTMENT_FILES, CENTER_FILES
from slottrace.operators.bookings import activity
from slottrace.operators.crawl import (
    Crawl,
    union_fetches,
    build_appointment_rows,
    extract_center_cards,
    resolve_slot_pages,
    derive_run_folders,
)
from slottrace.operators.pages import PORTAL
from slottrace.operators.run_files import records
from slottrace.operators.sightings import Sightings
from slottrace.sources import filesystem
from slottrace.sources.csv_files import CsvTable
from slottrace.sources.run_folders import read_run_folders
from slottrace.sources.run_writer import (
    ROWS_PER_FILE,
    RunFolderWriter,
    count_logged_rows,
)
from slottrace.sources.stored import StoredTable
from slottrace.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)


def scrape_appointments(
    crawl: Crawl, runs_path: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Write each unfinished run's appointments file and log under ``runs_path``; return the rows."""
    folders = derive_run_folders(crawl.listing_pages)
    writer = RunFolderWriter(folders, runs_path, APPOINTMENT_FILES, rows_per_file)
    recent_pages = _filter_since_first_unfinished(crawl.by_kind(), writer)
    slot_pages = resolve_slot_pages(Crawl(*recent_pages.values(), crawl.portal))
    slot_pages = materialize(writer.of_unfinished(slot_pages))
    output_pages = slot_pages.withColumnRenamed("slots", "appointment_timestamp")
    writer.write(
        output_pages,
        _build_failure_notes(recent_pages, writer),
        listed="appointment_timestamp",
    )
    return build_appointment_rows(slot_pages)


def scrape_centers(
    listing_pages: DataFrame, runs_path: str, portal: str = PORTAL
) -> DataFrame:
    """Write each unfinished run's centers file and log under ``runs_path``; return the cards."""
    writer = RunFolderWriter(derive_run_folders(listing_pages), runs_path, CENTER_FILES)
    recent_pages = _filter_since_first_unfinished({"listing": listing_pages}, writer)
    cards = materialize(
        writer.of_unfinished(extract_center_cards(recent_pages["listing"], portal))
    )
    writer.write(cards, _build_failure_notes(recent_pages, writer))
    return cards.drop("run_id", "run_folder")


def pages_to_activity(crawl: Crawl, output: str) -> DataFrame:
    """Scrape into ``runs``, consolidate them into ``master``, and write ``activity`` for all slots.

    Finished runs are preserved and the tables are overwritten, so restarting after any stage is
    idempotent and a later crawl extends the tables. Returns the activity.
    """
    spark = crawl.listing_pages.sparkSession
    runs_path = f"{output}/runs"
    scrape_appointments(crawl, runs_path)
    filesystem.ensure_folder(spark, runs_path)
    files = read_run_folders(spark, runs_path)
    master, scraped_count, _ = run_concurrently(
        spark,
        lambda: CsvTable(spark, f"{output}/master").replace(
            records(files, APPOINTMENT_FILES)
        ),
        lambda: count_logged_rows(files, APPOINTMENT_FILES),
        lambda: quarantine_files(files, APPOINTMENT_FILES, output),
    )
    table = StoredTable(spark, f"{output}/activity")
    events, master_count, _ = run_concurrently(
        spark,
        lambda: table.replace(activity(Sightings.from_master(master), past_only=False)),
        master.count,
        lambda: quarantine_rows(master, output),
    )
    level = logging.INFO if scraped_count == master_count else logging.WARNING
    log.log(
        level, "%d rows scraped, %d rows in the master", scraped_count, master_count
    )
    return events


def _filter_since_first_unfinished(
    pages_by_kind: dict[str, DataFrame], writer: RunFolderWriter
) -> dict[str, DataFrame]:
    """Drop fetches older than the first unfinished run.

    Uses a filter that is pushed down to the reader, since a join might shuffle the HTML.
    """
    start = time_literal(writer.unfinished.select(F.min("run_time")).first()[0])
    return {
        kind: pages.where(F.col("run_time") >= start)
        for kind, pages in pages_by_kind.items()
    }


def _build_failure_notes(
    pages_by_kind: dict[str, DataFrame], writer: RunFolderWriter
) -> DataFrame:
    status = F.coalesce(F.col("status_code").cast("string"), F.lit("none"))
    note = F.format_string(
        "WARNING %s page %s failed with status %s", "page_kind", "url", status
    )
    return writer.of_unfinished(
        union_fetches(pages_by_kind).where("failed")
    ).withColumn("note", note)
