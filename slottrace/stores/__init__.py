"""Tables that are updated incrementally as runs arrive.

Stores accept out-of-order and duplicate sightings. Each step writes only the difference between a
table's current and target state, so replaying the same sightings after an interruption completes
the update without creating duplicates. Both file merges and streams write to these stores.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame

from slottrace.operators.sightings import Sightings


class Store(Protocol):
    """A result persisted in ``folder`` and updated incrementally from sightings."""

    folder: str

    def add(self, incoming: Sightings) -> None:
        """Update the result with the ``incoming`` sightings."""

    def read(self) -> DataFrame:
        """Return a snapshot of the result; later changes don't affect the returned DataFrame."""
