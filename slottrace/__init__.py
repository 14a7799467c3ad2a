"""Reconstruct bookings and cancellations from repeated snapshots of open appointment slots."""

from slottrace.operators.bookings import activity, final_status, first_bookings
from slottrace.operators.history import (
    activity_of_history,
    final_status_of_history,
    history,
)
from slottrace.operators.occupancy import slot_occupancy
from slottrace.operators.prepare import center_info, schedule
from slottrace.operators.sightings import Sightings
from slottrace.operators.spells import spells
from slottrace.schemas import MissingColumnsError
from slottrace.session import build_session
from slottrace.sources.csv_files import read_centers, read_master
from slottrace.sources.run_folders import read_run_folders
from slottrace.sources.stored import StoredTable

__all__ = [
    "MissingColumnsError",
    "Sightings",
    "StoredTable",
    "activity",
    "activity_of_history",
    "build_session",
    "center_info",
    "final_status",
    "final_status_of_history",
    "first_bookings",
    "history",
    "read_centers",
    "read_master",
    "read_run_folders",
    "schedule",
    "slot_occupancy",
    "spells",
]
