"""Atomic writes of runs to their ``PORTAL/RUNS/RUN-<time>`` folders.

A partial run would be misread as a spike in bookings, so each run is published by a single rename:
of its file or, for a split run, of the draft folder that holds all its parts. An interrupted job
leaves only drafts, which readers ignore, and those runs are rewritten on restart.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import reduce
from operator import or_
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from slottrace.functions.text import SEPARATOR, join_fields
from slottrace.layout import PARTS_SUFFIX, RUN_PREFIX, FileKind
from slottrace.sources import filesystem
from slottrace.sources.folder_listing import with_content
from slottrace.sources.logs import append_to_log
from slottrace.sources.run_folders import list_run_files
from slottrace.sources.text_files import DRAFT_PREFIX, write_text_files
from slottrace.workspace import broadcast_if_small, materialize

log = logging.getLogger(__name__)

# Larger runs are split into multiple files so they can be written and read in parallel.
ROWS_PER_FILE = 250_000

SKIPPED_RUNS_LOG = "skipped_runs"

_RUN_LOG_TEMPLATE = "INFO holds run %d."


class RunFolderWriter:
    """Writes one kind of file under ``folder`` for ``runs`` with a ``run_id`` and ``run_folder``.

    A run whose file already exists, regardless of who wrote it, is considered finished and is never
    modified. The remaining runs are exposed as ``unfinished``.
    """

    def __init__(
        self,
        runs: DataFrame,
        folder: str,
        kind: FileKind,
        rows_per_file: int = ROWS_PER_FILE,
    ) -> None:
        self.folder = folder
        self.kind = kind
        self.rows_per_file = rows_per_file
        if filesystem.exists(runs.sparkSession, folder):
            existing_files = list_run_files(runs.sparkSession, folder)
            is_run_file = F.col("file_path") == self._path(self._name(".csv"))
            self._report_strangers(
                runs.join(existing_files, is_run_file, "semi"), existing_files
            )
            runs = runs.join(existing_files, is_run_file, "anti")
        self.unfinished = materialize(runs)
        self._count = self.unfinished.count()

    def of_unfinished(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to unfinished runs by ``run_id`` and add their ``run_folder``."""
        folders = self.unfinished.select("run_id", "run_folder")
        return df.join(broadcast_if_small(folders, self._count), "run_id")

    def write(self, df: DataFrame, notes: DataFrame, listed: str | None = None) -> None:
        """Write each unfinished run's log from ``notes``, then its records from ``df``.

        Both inputs come from :meth:`of_unfinished`; log lines are in the ``note`` column. ``listed``
        names a string array column, which is exploded to one record per element only at write time.
        A run without rows gets a header-only file. Each record is one line, so line breaks in values
        become spaces. ``df`` must have a deterministic row order, e.g. by coming from a checkpoint.
        """
        counts = self._counts(df, listed)
        if listed:
            df = df.withColumn(listed, F.explode(listed))
        run_stats = materialize(
            self.unfinished.select("run_folder")
            .distinct()
            .join(counts, "run_folder", "left")
            .fillna(0)
            .withColumn(
                "parts",
                F.greatest(F.ceil(F.col("rows") / self.rows_per_file), F.lit(1)),
            )
        )
        draft_folder = f"{DRAFT_PREFIX}{uuid4().hex}"
        write_text_files(self._log_pieces(notes, run_stats), self.folder)
        write_text_files(self._data_pieces(df, run_stats, draft_folder), self.folder)
        self._publish(run_stats.where("parts > 1"), draft_folder)
        log.info(
            "wrote the %s of %d runs to %s", self.kind.name, self._count, self.folder
        )

    def _counts(self, df: DataFrame, listed: str | None) -> DataFrame:
        """Count all records (``rows``) and multiline records (``wrapped``) per ``run_folder``."""
        string_columns = (
            field.name for field in self.kind.schema if field.dataType == StringType()
        )
        is_multiline = reduce(
            or_,
            (_has_line_break(F.col(name)) for name in string_columns if name != listed),
        )
        record_count = F.array_size(listed) if listed else F.lit(1)
        multiline_count = F.when(is_multiline, record_count)
        if listed:
            multiline_item_count = F.array_size(F.filter(listed, _has_line_break))
            multiline_count = multiline_count.when(
                _has_line_break(F.array_join(listed, "")), multiline_item_count
            )
        return df.groupBy("run_folder").agg(
            F.sum(record_count).alias("rows"), F.sum(multiline_count).alias("wrapped")
        )

    def _data_pieces(
        self, df: DataFrame, run_stats: DataFrame, draft_folder: str
    ) -> DataFrame:
        run_columns = ["run_folder", "parts"]
        headers = run_stats.select(
            *run_columns,
            F.explode(F.sequence(F.lit(1).cast("long"), "parts")).alias("part"),
            F.lit(-1).alias("position"),
            _append_newline(F.lit(SEPARATOR.join(self.kind.header))),
        )
        body = (
            df.withColumn("position", F.monotonically_increasing_id())
            .join(broadcast_if_small(run_stats, self._count), "run_folder")
            .withColumn("part", F.pmod(F.xxhash64("position"), "parts") + 1)
            .select(
                *run_columns,
                "part",
                "position",
                _append_newline(join_fields(*self.kind.schema.names)),
            )
        )
        suffix = F.when(F.col("part") == 1, ".csv").otherwise(
            F.expr("concat('-', part, '.csv')")
        )
        path = self._path(F.when(F.col("parts") > 1, draft_folder), self._name(suffix))
        return headers.unionByName(body).select(
            path.alias("file_path"), "position", "text"
        )

    def _log_pieces(self, notes: DataFrame, run_stats: DataFrame) -> DataFrame:
        summary = F.format_string(
            f"INFO %d {self.kind.name} in %d file(s)", "rows", "parts"
        )
        line_break_warning = F.format_string(
            "WARNING line breaks became spaces in %d rows", "wrapped"
        )
        entries = (
            notes.select("run_folder", "note")
            .union(run_stats.select("run_folder", summary))
            .union(
                run_stats.where("wrapped > 0").select("run_folder", line_break_warning)
            )
            .union(
                self.unfinished.select(
                    "run_folder", F.format_string(_RUN_LOG_TEMPLATE, "run_id")
                )
            )
        )
        path = self._path(self._name(".log")).alias("file_path")
        return entries.select(
            path, F.col("note").alias("position"), _append_newline(F.col("note"))
        )

    def _publish(self, split_runs: DataFrame, draft_folder: str) -> None:
        uri = filesystem.to_arrow_uri(split_runs.sparkSession, self.folder)

        def rename_drafts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            for batch in batches:
                for move in batch.to_pylist():
                    if (
                        fs.get_file_info(f"{root}/{move['final']}").type
                        == FileType.NotFound
                    ):
                        fs.move(f"{root}/{move['draft']}", f"{root}/{move['final']}")
                yield batch

        moves = split_runs.select(
            self._path(F.lit(draft_folder)).alias("draft"),
            self._path(self._name(PARTS_SUFFIX)).alias("final"),
        )
        materialize(moves.mapInArrow(rename_drafts, moves.schema))

    def _report_strangers(
        self, finished_runs: DataFrame, existing_files: DataFrame
    ) -> None:
        """Report skipped runs whose ID is missing from the log in their run folder."""
        expected_logs = finished_runs.withColumn(
            "file_path", self._path(self._name(".log"))
        )
        logs = with_content(
            expected_logs.join(existing_files, "file_path"), self.folder
        )
        logged_runs = logs.where(
            F.contains("content", F.format_string(_RUN_LOG_TEMPLATE, "run_id"))
        )
        conflicting_runs = materialize(
            finished_runs.join(logged_runs, ["run_id", "run_folder"], "anti")
        )
        if count := conflicting_runs.count():
            path = f"{self.folder}/{SKIPPED_RUNS_LOG}"
            append_to_log(conflicting_runs, path, one_file=False)
            log.warning(
                "skipped %d runs whose folders hold other runs; see %s", count, path
            )

    def _name(self, suffix: Column | str) -> Column:
        timestamp = F.substring_index("run_folder", RUN_PREFIX, -1)
        return F.concat(F.lit(f"{self.kind.name}-"), timestamp, F.lit(suffix))

    def _path(self, *segments: Column) -> Column:
        return F.concat_ws("/", "run_folder", *segments)


def count_logged_rows(files: DataFrame, kind: FileKind) -> int:
    """Sum the scraped row counts for ``kind`` reported by the run logs in ``files``."""
    logs = files.where(F.col("file_path").rlike(rf"/{kind.name}-[\d-]+\.log\z"))
    row_count = F.regexp_extract(
        "content", rf"(?m)^INFO (\d+) {kind.name} in ", 1
    ).try_cast("long")
    return logs.select(F.sum(row_count)).first()[0] or 0


def _has_line_break(text: Column) -> Column:
    return text.contains("\r") | text.contains("\n")


def _append_newline(text: Column) -> Column:
    return F.concat(text, F.lit("\n")).alias("text")
