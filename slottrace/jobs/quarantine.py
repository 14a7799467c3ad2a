"""Quarantine and log invalid input so that no data is dropped silently."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from slottrace.layout import FileKind
from slottrace.operators.prepare import get_invalid_rows
from slottrace.operators.run_files import get_rejected_records
from slottrace.sources.stored import StoredTable

log = logging.getLogger(__name__)

QUARANTINED_ROWS = "quarantined_rows"
QUARANTINED_FILES = "quarantined_files"


def quarantine_rows(
    master: DataFrame, output: str, batch_id: int | None = None
) -> DataFrame:
    """Write invalid master rows with their rejection reasons, and log valid and invalid counts.

    Overwrites the quarantine table, or appends idempotently when given a streaming ``batch_id``.
    """
    table = StoredTable(master.sparkSession, f"{output}/{QUARANTINED_ROWS}")
    if batch_id is None:
        quarantined = table.replace(get_invalid_rows(master))
    else:
        table.append(get_invalid_rows(master), batch_id)
        quarantined = table.read(since=batch_id)
    invalid_count = log_quarantine_reasons(quarantined, table.path)
    log.info("good rows: %d", master.count() - invalid_count)
    return quarantined


def quarantine_files(
    files: DataFrame, kind: FileKind, output: str, add: bool = False
) -> None:
    """Record and log the run files of ``kind`` that are missing a column, and any skipped lines.

    Overwrites the quarantine table or, with ``add``, appends entries for files not already in it.
    """
    rejected = get_rejected_records(files, kind)
    table = StoredTable(
        files.sparkSession, f"{output}/{QUARANTINED_FILES}", rejected.schema.toDDL()
    )
    commit_number = table.next_number()
    if add:
        table.append(rejected.join(table.read(), "file_path", "anti"))
    else:
        table.replace(rejected)
    log_quarantine_reasons(table.read(since=commit_number), table.path)


def log_quarantine_reasons(quarantined: DataFrame, location: str) -> int:
    """Log the row count per reason and return the total. Reasons are few enough to collect."""
    counts = sorted(quarantined.groupBy("reason").count().collect())
    for reason, count in counts:
        log.warning("%s: %d set aside in %s", reason, count, location)
    return sum(count for _, count in counts)
