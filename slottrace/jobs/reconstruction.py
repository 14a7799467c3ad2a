"""Build the reconstructed tables from the master or directly from the run folders."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame

from slottrace.jobs.quarantine import (
    QUARANTINED_FILES,
    QUARANTINED_ROWS,
    quarantine_rows,
    log_quarantine_reasons,
)
from slottrace.jobs.stages import StageCheckpoints
from slottrace.layout import APPOINTMENT_FILES
from slottrace.operators import bookings, prepare, run_files
from slottrace.operators.history import expand_spells_to_history
from slottrace.operators.sightings import Sightings
from slottrace.operators.spells import (
    derive_activity_from_spells,
    derive_final_status_from_spells,
    spells,
)
from slottrace.schemas import MASTER_SCHEMA, require_columns
from slottrace.sources.csv_files import CsvTable
from slottrace.sources.stored import StoredTable
from slottrace.workspace import materialize, run_concurrently


def prepare_schedule(master: DataFrame, output: str) -> DataFrame:
    """Overwrite the ``schedule`` table and its quarantine table, and return the schedule."""
    require_columns(master, MASTER_SCHEMA.names, "the master")
    table = StoredTable(master.sparkSession, f"{output}/schedule")
    schedule, _ = run_concurrently(
        master.sparkSession,
        lambda: table.replace(prepare.schedule(master)),
        lambda: quarantine_rows(master, output),
    )
    return schedule


def reconstruct(master: DataFrame, output: str) -> DataFrame:
    """Write the schedule and all tables derived from it, and return each past slot's outcome.

    Downstream tables are built from the persisted schedule, so they stay consistent even if the
    master grows between an interruption and the restart.
    """
    table_names = [
        "schedule",
        "history",
        "final_status",
        "activity",
        "center_info",
        "outcomes",
    ]
    stages = StageCheckpoints(
        {
            name: StoredTable(master.sparkSession, f"{output}/{name}")
            for name in table_names
        }
    )
    schedule = stages.build("schedule", lambda: prepare.schedule(master))
    get_sightings = cache(lambda: Sightings.from_schedule(schedule))
    get_spells = cache(lambda: materialize(spells(get_sightings())))
    stages.build(
        "history",
        lambda: expand_spells_to_history(get_spells(), get_sightings().runs()),
    )
    final_status = stages.build(
        "final_status", lambda: derive_final_status_from_spells(get_spells())
    )
    events = stages.build("activity", lambda: derive_activity_from_spells(get_spells()))
    stages.build("center_info", lambda: prepare.center_info_of_schedule(schedule))
    return stages.build(
        "outcomes", lambda: bookings.summarize_slot_outcomes(final_status, events)
    )


def build_final_statuses(files: DataFrame, output: str) -> DataFrame:
    """Build the CSV master, the schedule and the final statuses from run files."""
    spark = files.sparkSession
    kind = APPOINTMENT_FILES
    table_names = [QUARANTINED_FILES, QUARANTINED_ROWS, "schedule", "final_status"]
    tables = {name: StoredTable(spark, f"{output}/{name}") for name in table_names}
    stages = StageCheckpoints({"master": CsvTable(spark, f"{output}/master"), **tables})

    def quarantine(name: str, rejected: DataFrame) -> None:
        log_quarantine_reasons(stages.build(name, lambda: rejected), tables[name].path)

    master, _ = run_concurrently(
        spark,
        lambda: stages.build("master", lambda: run_files.records(files, kind)),
        lambda: quarantine(
            QUARANTINED_FILES, run_files.get_rejected_records(files, kind)
        ),
    )
    schedule, _ = run_concurrently(
        spark,
        lambda: stages.build("schedule", lambda: prepare.schedule(master)),
        lambda: quarantine(QUARANTINED_ROWS, prepare.get_invalid_rows(master)),
    )
    return stages.build(
        "final_status", lambda: bookings.final_status(Sightings.from_schedule(schedule))
    )
