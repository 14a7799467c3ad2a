"""Consolidate run files into the master table and the centers table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slottrace.functions.times import STAMP_FORMAT, utc_now
from slottrace.jobs.quarantine import quarantine_files, log_quarantine_reasons
from slottrace.layout import APPOINTMENT_FILES, CENTER_FILES
from slottrace.operators.copies import deduplicate_with_counts
from slottrace.operators.run_files import summarize_run_folders, records
from slottrace.sources import filesystem
from slottrace.sources.csv_files import CsvTable, ExternalCsv
from slottrace.sources.stored import StoredTable, replace_tables
from slottrace.workspace import run_concurrently, estimate_num_partitions

log = logging.getLogger(__name__)


def build_master(files: DataFrame, master_path: str, backup_folder: str) -> DataFrame:
    """Write all appointment files as one CSV master, and return it as read back.

    The previous master stays the readable one until the new one is complete. Only then does it move
    to ``backups``, which must be on the same file system, under the time of this build.
    """
    spark = files.sparkSession
    table = CsvTable(spark, master_path)
    master, *_ = run_concurrently(
        spark,
        lambda: table.replace(records(files, APPOINTMENT_FILES)),
        lambda: quarantine_files(files, APPOINTMENT_FILES, master_path),
        lambda: _log_file_counts(files),
    )
    timestamp = utc_now().strftime(STAMP_FORMAT)
    for commit in table.commits()[:-1]:
        backup_path = f"{backup_folder}/appointments-{timestamp}-v{commit.number}"
        filesystem.move(spark, commit.path, backup_path)
        log.info("kept the previous master as %s", backup_path)
    return master


def _log_file_counts(files: DataFrame) -> None:
    counts = summarize_run_folders(files).select(
        F.count("*"), F.sum("csv_files"), F.sum("appointment_files")
    )
    log.info(
        "found %d runs, %d CSV files and %d appointment files",
        *counts.fillna(0).first(),
    )


def import_master(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Import the external CSV master at ``path``; return its distinct rows with a ``copies`` count.

    An index column makes every row unique, so it is dropped before deduplication. Writes the
    distinct rows to ``master``, their counts to ``copies`` and malformed lines to
    ``quarantined_lines``.
    """
    source = ExternalCsv(spark, path)
    page_key = ["center_id", "test_type", "grab_timestamp"]
    deduplicated = deduplicate_with_counts(
        source.records(), page_key, estimate_num_partitions(spark, source.line_count())
    )
    tables = replace_tables(
        output, {"copies": deduplicated, "quarantined_lines": source.ragged_lines()}
    )
    log_quarantine_reasons(tables["quarantined_lines"], f"{output}/quarantined_lines")
    CsvTable(spark, f"{output}/master").replace(tables["copies"])
    return tables["copies"]


def load_center_files(files: DataFrame, output: str) -> DataFrame:
    """Load all center files into the typed ``centers`` table, and return it."""
    table = StoredTable(files.sparkSession, f"{output}/centers")
    cards, _ = run_concurrently(
        files.sparkSession,
        lambda: table.replace(records(files, CENTER_FILES)),
        lambda: quarantine_files(files, CENTER_FILES, output),
    )
    return cards
