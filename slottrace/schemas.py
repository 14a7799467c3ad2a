"""Column names, keys and fixed schemas shared by the whole library."""

from __future__ import annotations

from collections.abc import Container, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

# A series is one test at one center, a slot one appointment time of a series, and a sighting
# one slot that one collection run (known by its start, the grab) saw open.
SERIES_KEY = ["id", "test"]
SLOT_KEY = [*SERIES_KEY, "appointment"]
SIGHTING_KEY = [*SLOT_KEY, "grab"]
SLOT_KEY_DDL = "id bigint, test string, appointment timestamp_ntz"

AVAILABLE, BOOKED = "available", "booked"
BOOK, CANCEL = "book", "cancel"

MASTER_SCHEMA = StructType(
    [
        StructField("appointment_timestamp", StringType()),
        StructField("center_age_group", StringType()),
        StructField("center_id", LongType()),
        StructField("test_type", StringType()),
        StructField("grab_timestamp", StringType()),
    ]
)

CENTER_SCHEMA = StructType(
    [
        StructField("grab_timestamp", StringType()),
        StructField("center_age_group", StringType()),
        StructField("center_id", LongType()),
        StructField("center_name", StringType()),
        StructField("center_web", StringType()),
        StructField("center_latitude", DoubleType()),
        StructField("center_longitude", DoubleType()),
        StructField("center_address", StringType()),
        StructField("center_appointments_url", StringType()),
    ]
)


class MissingColumnsError(ValueError):
    """An input lacks columns that the requested step needs."""


def require_columns(frame: DataFrame, names: Iterable[str], what: str) -> None:
    """Refuse ``frame`` unless it has all ``names``. Looks at the schema only; runs no job."""
    require_names(frame.columns, names, what)


def require_names(present: Container[str], names: Iterable[str], what: str) -> None:
    """Refuse an input with the columns ``present`` unless all ``names`` are among them."""
    missing = [name for name in names if name not in present]
    if missing:
        raise MissingColumnsError(
            f"required columns are missing from {what}: {', '.join(missing)}"
        )


def header_name(column: str) -> str:
    """The name that a column has in the header line of a CSV file."""
    return column.replace("_", " ")
