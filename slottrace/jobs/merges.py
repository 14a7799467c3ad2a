"""Incrementally merge new run files into a store."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slottrace.jobs.quarantine import quarantine_files
from slottrace.layout import APPOINTMENT_FILES, CENTER_FILES, FileKind
from slottrace.operators.run_files import records
from slottrace.operators.sightings import Sightings
from slottrace.sources.stored import StoredTable
from slottrace.stores import Store
from slottrace.stores.directory import DirectoryStore
from slottrace.workspace import fits_broadcast, materialize

log = logging.getLogger(__name__)


def merge_appointment_files(files: DataFrame, store: Store) -> Sightings:
    """Add the appointment files that ``store`` has not loaded yet; return their sightings."""
    with _incremental_load(files, APPOINTMENT_FILES, store.folder) as new_records:
        new_sightings = Sightings.from_master(new_records)
        store.add(new_sightings)
    return new_sightings


def merge_center_files(files: DataFrame, store: DirectoryStore) -> None:
    """Merge the center files that the directory store has not loaded yet."""
    with _incremental_load(files, CENTER_FILES, store.folder) as cards:
        store.add(cards)


def open_file_ledger(spark: SparkSession, folder: str) -> StoredTable:
    """Return the ledger of files already loaded into the store at ``folder``."""
    schema = "file_path string, modified_at timestamp_ntz"
    return StoredTable(
        spark, f"{folder}/loaded_files", schema, condense=DataFrame.distinct
    )


@contextmanager
def _incremental_load(
    files: DataFrame, kind: FileKind, folder: str
) -> Iterator[DataFrame]:
    """Yield the records from unloaded files, then add those files to the ledger on success.

    An interrupted load leaves the ledger unchanged, so the files are reprocessed on restart.
    """
    ledger = open_file_ledger(files.sparkSession, folder)
    pending = files.where(kind.matches(F.col("file_path")))
    if ledger.exists():
        pending = filter_unloaded_files(pending, ledger.read())
    yield records(pending, kind)
    quarantine_files(pending, kind, folder, add=True)
    ledger.append(
        pending.select("file_path", F.col("modified_at").cast("timestamp_ntz"))
    )
    log.info("the merge into %s is complete", folder)


def filter_unloaded_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the files missing from ``ledger``, selecting by path to avoid shuffling their content.

    Files older than the oldest unloaded file are never opened. If there are too many paths to
    broadcast, every file modified since then is returned, which is safe as stores are idempotent.
    """
    modified_at = F.col("modified_at").cast("timestamp_ntz")
    unloaded = materialize(
        files.select("file_path", modified_at).join(ledger, ledger.columns, "anti")
    )
    count, min_modified_at = unloaded.select(
        F.count("*"), F.min("modified_at").cast("string")
    ).first()
    cutoff = F.lit(min_modified_at).cast(files.schema["modified_at"].dataType)
    recent_files = files.where(F.col("modified_at") >= cutoff)
    if not fits_broadcast(count):
        return recent_files
    return recent_files.join(
        F.broadcast(unloaded.select("file_path")), "file_path", "semi"
    )
