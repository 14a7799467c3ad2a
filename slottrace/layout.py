"""Collector output layout: one ``RUN-<time>/`` folder per run, holding its CSV files and logs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slottrace.schemas import CENTER_SCHEMA, MASTER_SCHEMA, header_name

RUN_PREFIX = "RUN-"

# A run too large for a single file is split into part files in a subfolder with this suffix.
PARTS_SUFFIX = ".parts"


def in_run_folder(path: Column) -> Column:
    """Return whether the file at ``path`` is directly inside a run folder."""
    return path.rlike(rf"(?:\A|/){RUN_PREFIX}[^/]*/[^/]*\z")


@dataclass(frozen=True)
class FileKind:
    """A type of CSV file produced by a run, defined by a file name keyword and a schema."""

    name: str
    schema: StructType

    @property
    def header(self) -> list[str]:
        """The column names in the standard CSV header."""
        return [header_name(column) for column in self.schema.names]

    def matches(self, path: Column) -> Column:
        """Return whether ``path`` is a file of this kind directly inside a run folder."""
        file_name = F.substring_index(path, "/", -1)
        return (
            path.endswith(".csv") & file_name.contains(self.name) & in_run_folder(path)
        )


APPOINTMENT_FILES = FileKind("appointments", MASTER_SCHEMA)
CENTER_FILES = FileKind("centers", CENTER_SCHEMA)
