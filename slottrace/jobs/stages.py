"""Checkpoint multi-table jobs so that they can resume after any stage."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from slottrace.sources.stored import StoredTable

log = logging.getLogger(__name__)


class StageCheckpoints:
    """Track a job's progress through its output tables, which share one commit number per job run.

    If the numbers differ, the last run was interrupted: completed tables are reused and the rest
    are built. If they match, a new run starts from the current input.
    """

    def __init__(self, tables: Mapping[str, StoredTable]) -> None:
        self.tables = tables
        next_commits = {table.next_number() for table in tables.values()}
        self.number = (
            max(next_commits) if len(next_commits) == 1 else max(next_commits) - 1
        )

    def build(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return table ``name``, calling ``build_fn`` only if this job run has not written it yet."""
        table = self.tables[name]
        if table.next_number() > self.number:
            log.info("%s is finished already", table.path)
            return table.read()
        return table.replace(build_fn(), self.number)
