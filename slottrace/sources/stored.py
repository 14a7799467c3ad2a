"""Output tables with atomic commits.

Every write goes to a new, numbered *commit* folder, which becomes visible only once Spark has
written its ``_SUCCESS`` marker. Nothing is overwritten or deleted, so a DataFrame remains a snapshot
of the table at the time it was read. Each table supports a single writer at a time.

When enough commits accumulate, the small recent ones are compacted into one. An older commit is
rewritten only once later commits add up to its size, which keeps compaction cost proportional to the
data added. Resolving a table takes one directory listing and never opens a superseded commit.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from slottrace.sources import filesystem
from slottrace.workspace import run_concurrently

COMPACT_AFTER = 32

# A "full" commit holds the whole table, "part" appends to earlier commits, and "from<N>" compacts
# all commits from N onward. Date-partitioned compactions add their last day as "until<day>".
_COMMIT_FOLDER_PATTERN = re.compile(
    r".*/commit=(\d+)-(?:(full)|part|from(\d+)(?:-until([\d-]+))?)-\w+"
)
_MIN_DAY_SENTINEL = "0"


class Commit(NamedTuple):
    """A single write, covering the commits from ``first`` through its own ``number``."""

    number: int
    first: int
    path: str
    last_day: str


class StoredTable:
    """A Parquet table that can be replaced or appended to.

    Given a DDL ``schema``, the table reads as empty before its first write. ``condense`` can
    reduce the rows during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema and StructType.fromDDL(schema)
        self.partition_by = list(partition_by)
        self.condense = condense
        self._schema_is_fixed = schema is not None

    def commits(self) -> list[Commit]:
        """Return all completed commits, including superseded ones, oldest first."""
        return list(filter(self._is_finished, self._started()))

    def live_commits(self) -> list[Commit]:
        """Return the completed commits that have not been superseded, oldest first."""
        return list(self._live_newest_first())[::-1]

    def exists(self) -> bool:
        """Return whether the table has a completed commit."""
        return self.next_number() > 0

    def next_number(self) -> int:
        """Return the next commit number, or 0 if the table has never been written."""
        return next((commit.number + 1 for commit in self._live_newest_first()), 0)

    def replace(self, df: DataFrame, commit_number: int | None = None) -> DataFrame:
        """Replace the table's contents with ``df`` and return the table as read back."""
        self._commit(df, "full", commit_number)
        return self.read()

    def append(self, df: DataFrame, commit_number: int | None = None) -> None:
        """Append ``df``. An already committed ``commit_number`` is skipped as a retry."""
        self._commit(df, "part", commit_number)

    def read(self, since: int = 0) -> DataFrame:
        """Read the table, optionally limited to commits numbered ``since`` or later."""
        commits = [commit for commit in self._content() if commit.number >= since]
        if commits:
            return self._load(commits)
        if self.schema is None:
            raise FileNotFoundError(f"no finished table at {self.path}")
        return self._no_rows(self.schema)

    def _content(self) -> list[Commit]:
        return self.live_commits()

    def _no_rows(self, schema: StructType) -> DataFrame:
        return (
            self.spark.range(0)
            .select(F.inline(F.lit(None).cast(ArrayType(schema))))
            .limit(0)
        )

    def _started(self) -> list[Commit]:
        """Parse all commits from their folder names, including incomplete ones, oldest first."""
        folders = filesystem.glob_paths(self.spark, self.path, "commit=*")
        matches = filter(None, map(_COMMIT_FOLDER_PATTERN.fullmatch, folders))
        commits = (
            Commit(int(m[1]), 0 if m[2] else int(m[3] or m[1]), m[0], m[4] or "")
            for m in matches
        )
        return sorted(commits, key=lambda commit: (commit.number, -commit.first))

    def _is_finished(self, commit: Commit) -> bool:
        return filesystem.exists(self.spark, f"{commit.path}/_SUCCESS")

    def _live_newest_first(self) -> Iterator[Commit]:
        covered_from = math.inf
        for commit in reversed(self._started()):
            if commit.number < covered_from and self._is_finished(commit):
                yield commit
                covered_from = commit.first

    def _commit(self, df: DataFrame, kind: str, commit_number: int | None) -> None:
        next_number = self.next_number()
        commit_number = next_number if commit_number is None else commit_number
        if not self._schema_is_fixed:
            self.schema = df.schema
        if commit_number >= next_number:
            if kind == "part":
                self._compact()
            self._write(df, f"{commit_number:010d}-{kind}")

    def _compact(self) -> None:
        remaining = self.live_commits()
        if len(remaining) < max(COMPACT_AFTER, 2):
            return
        to_compact, total_bytes = [], 0
        while remaining:
            commit_bytes = filesystem.size_in_bytes(self.spark, remaining[-1].path)
            if (
                len(remaining) <= COMPACT_AFTER // 2
                and len(to_compact) > 1
                and commit_bytes > total_bytes
            ):
                break
            to_compact.insert(0, remaining.pop())
            total_bytes += commit_bytes
        self._write(
            self._merged(to_compact),
            f"{to_compact[-1].number:010d}-from{to_compact[0].first}",
        )

    def _merged(self, commits: Sequence[Commit]) -> DataFrame:
        return self.condense(self._load(commits))

    def _write(self, df: DataFrame, name: str) -> None:
        writer = self._writer(df).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.save(f"{self.path}/commit={name}-{uuid.uuid4().hex[:12]}")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet").partitionBy(*self.partition_by)

    def _load(self, commits: Sequence[Commit]) -> DataFrame:
        return self._scan(commits, self.schema).drop("commit")

    def _scan(self, commits: Sequence[Commit], schema: StructType | None) -> DataFrame:
        paths = [filesystem.escape_glob(commit.path) for commit in commits]
        return self.spark.read.load(paths, "parquet", schema, basePath=self.path)


def replace_tables(
    folder: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Replace several tables under ``folder`` concurrently and return them as read back."""
    spark = next(iter(tables.values())).sparkSession
    writes = (
        partial(StoredTable(spark, f"{folder}/{name}").replace, df)
        for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *writes)))


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per ``key``, updated by writing only changed rows.

    Reads return the latest version of each key.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str]
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = list(key)

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows of ``df``, replacing existing rows with the same key."""
        self._change(df.withColumn("deleted", F.lit(False)))

    def reconcile(self, stored: DataFrame, wanted: DataFrame) -> None:
        """Write the minimal changes that turn ``stored``, a subset of the table, into ``wanted``."""

        def pack_values(df: DataFrame, name: str) -> DataFrame:
            value_columns = (
                column for column in self.schema.names if column not in self.key
            )
            return df.select(*self.key, F.struct(*value_columns).alias(name))

        self._change(
            pack_values(wanted, "wanted")
            .join(pack_values(stored, "stored"), self.key, "full")
            .where("wanted IS DISTINCT FROM stored")
            .selectExpr(*self.key, "wanted.*", "wanted IS NULL AS deleted")
        )

    def _change(self, changes: DataFrame) -> None:
        self.append(changes.select(*self.schema.names, "deleted"))

    def _merged(self, commits: Sequence[Commit]) -> DataFrame:
        """Return the latest version of each key.

        Tombstones are retained because older commits may still contain their keys.
        """
        schema = StructType(list(self.schema)).add("deleted", "boolean")
        versions = self._scan(commits, schema) if commits else self._no_rows(schema)
        if len({commit.number for commit in commits}) > 1:
            version_rank = F.row_number().over(
                Window.partitionBy(*self.key).orderBy(F.desc("commit"))
            )
            versions = versions.withColumn("age", version_rank).where("age = 1")
        return versions.select(*self.schema.names, "deleted")

    def _load(self, commits: Sequence[Commit]) -> DataFrame:
        return self._merged(commits).where("NOT deleted").drop("deleted")


class DatePartitionedTable(KeyedTable):
    """A keyed table that grows over time, partitioned by the date of the key column ``time``.

    Compaction fully rewrites the partitions changed since the previous compaction and leaves the
    rest in place. A partition is read from its latest compaction plus any uncompacted commits.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str], time: str
    ) -> None:
        if time not in key:
            raise ValueError(
                f"{time} must be part of the key, so that a row never changes its day"
            )
        super().__init__(spark, path, schema, key)
        self.time = time

    def starting(self, start: Column) -> DataFrame:
        """Read rows at or after ``start``, pruning earlier partitions without listing their files."""
        first_day = (
            self.spark.range(0, 1, 1, 1).select(_to_date_string(start)).first()[0]
        )
        partitions = self._content(first_day) if first_day else []
        return self._load(partitions).where(F.col(self.time) >= start)

    def _content(self, first_day: str = _MIN_DAY_SENTINEL) -> list[Commit]:
        uncompacted = self._days(self._unmerged())
        compactions = (
            commit for commit in self._started() if commit.last_day >= first_day
        )
        compacted = {
            p.last_day: p for p in self._days(filter(self._is_finished, compactions))
        }
        return [
            p for p in (*compacted.values(), *uncompacted) if p.last_day >= first_day
        ]

    def _unmerged(self) -> list[Commit]:
        return list(
            takewhile(lambda commit: not commit.last_day, self._live_newest_first())
        )[::-1]

    def _days(self, commits: Iterable[Commit]) -> list[Commit]:
        """Expand ``commits`` into one entry per day partition."""
        return [
            commit._replace(path=folder, last_day=folder.rpartition("=")[2])
            for commit in commits
            for folder in filesystem.glob_paths(self.spark, commit.path, "day=*")
        ]

    def _compact(self) -> None:
        to_compact = self._unmerged()
        if len(to_compact) >= COMPACT_AFTER:
            changed_days = {p.last_day for p in self._days(to_compact)} or {
                _MIN_DAY_SENTINEL
            }
            partitions = [
                p
                for p in self._content(min(changed_days))
                if p.last_day in changed_days
            ]
            name = f"{to_compact[-1].number:010d}-from{to_compact[0].first}-until{max(changed_days)}"
            self._write(self._merged(partitions), name)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Rebalance so that a small partition gets one file and a large one is split across tasks.
        rebalanced = df.withColumn("day", _to_date_string(F.col(self.time))).hint(
            "rebalance", "day"
        )
        return rebalanced.write.format("parquet").partitionBy("day")


def _to_date_string(time: Column) -> Column:
    return time.cast("date").cast("string")
