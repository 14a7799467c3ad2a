"""Read and write the ``;``-delimited CSV format used to exchange master tables and center lists."""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from slottrace.functions.columns import evaluate_all_once, evaluate_once
from slottrace.functions.text import SEPARATOR, parse_field, unquote, split_raw_fields
from slottrace.schemas import (
    CENTER_SCHEMA,
    MASTER_SCHEMA,
    header_name,
    require_columns,
    require_names,
)
from slottrace.sources import filesystem
from slottrace.sources.stored import Commit, StoredTable

# Escape embedded quotes by doubling them, and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "sep": SEPARATOR,
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Snapshots are highly redundant, so they compress well even at the fastest gzip level.
# Each file is read by a single task, so cap it at a million rows (about 64 MB uncompressed).
CSV_WRITE_OPTIONS = CSV_OPTIONS | {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 1_000_000,
}

# A delimiter that never occurs in the data makes Spark's CSV reader return whole lines while still
# validating and skipping each file's header.
_NO_SEPARATOR = "\x1f\x1e\x1d\x1c"


class ExternalCsv:
    """An external CSV file or folder, parsed as strictly as run files: one record per line.

    Columns in ``schema`` are matched by header name, so column order, an unnamed index column and
    extra columns are ignored. Reading fails if a required column is missing or if the files in a
    folder have different headers.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = MASTER_SCHEMA
    ) -> None:
        read_options = CSV_OPTIONS | {
            "sep": _NO_SEPARATOR,
            "quote": "",
            "enforceSchema": False,
        }
        lines_df = spark.read.options(**read_options).csv(filesystem.escape_glob(path))
        self.schema = schema
        self.header = next(csv.reader(lines_df.columns, delimiter=SEPARATOR), [])
        require_names(self.header, map(header_name, schema.names), path)
        fields = evaluate_once(split_raw_fields(F.col("line")))
        self._whole_lines = lines_df.toDF("line")
        self.lines = self._whole_lines.withColumn("fields", fields)

    def line_count(self) -> int:
        """Count the data lines, excluding headers, without parsing their fields."""
        return self._whole_lines.count()

    def records(self) -> DataFrame:
        """Return the typed rows. Empty fields and unparseable numbers become null."""
        raw_cols = [
            unquote(F.col("fields")[self.header.index(header_name(name))]).alias(name)
            for name in self.schema.names
        ]
        typed_cols = [parse_field(F.col(field.name), field) for field in self.schema]
        valid_df = self.lines.where(F.size("fields") == len(self.header))
        return valid_df.select(*raw_cols).select(evaluate_all_once(*typed_cols))

    def ragged_lines(self) -> DataFrame:
        """Return each ``line`` that :meth:`records` drops for having the wrong field count."""
        malformed_df = self.lines.where(F.size("fields") != len(self.header))
        return malformed_df.select("line", F.lit("ragged_line").alias("reason"))


class CsvTable(StoredTable):
    """A stored table in the master format: gzipped, ``;``-delimited CSV files with a header."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = MASTER_SCHEMA
    ) -> None:
        super().__init__(spark, path, schema.toDDL())

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        renamed_df = df.select(*self.schema.names).toDF(
            *map(header_name, self.schema.names)
        )
        return renamed_df.write.format("csv").options(**CSV_WRITE_OPTIONS)

    def _load(self, commits: Sequence[Commit]) -> DataFrame:
        csv_schema = StructType(
            [StructField(header_name(f.name), f.dataType) for f in self.schema]
        )
        paths = [filesystem.escape_glob(commit.path) for commit in commits]
        reader = self.spark.read.options(**CSV_OPTIONS, multiLine=True, lineSep="\n")
        return reader.csv(paths, csv_schema, enforceSchema=False).toDF(
            *self.schema.names
        )


def read_master(spark: SparkSession, path: str) -> DataFrame:
    """Read a master table from a stored table, ``.parquet`` path or external CSV file or folder."""
    return _read_table(spark, path, MASTER_SCHEMA)


def read_centers(spark: SparkSession, path: str) -> DataFrame:
    """Read center cards from any source type supported by :func:`read_master`."""
    return _read_table(spark, path, CENTER_SCHEMA)


def _read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        df = spark.read.parquet(filesystem.escape_glob(path))
    elif not (commits := StoredTable(spark, path).live_commits()):
        df = ExternalCsv(spark, path, schema).records()
    elif filesystem.glob_paths(spark, commits[-1].path, "*.{csv,csv.gz}"):
        df = CsvTable(spark, path, schema).read()
    else:
        df = StoredTable(spark, path).read()
    require_columns(df, schema.names, path)
    return df.select(*schema.names)
