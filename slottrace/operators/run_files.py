"""Parse the collectors' run folders, given as one ``file_path`` and ``content`` row per file.

Schemas drift between collectors, so each file is parsed using its own header. Spark's CSV source
would apply one header to all files and silently misalign the columns of those that differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slottrace.functions.columns import evaluate_all_once, evaluate_once, drop_first
from slottrace.functions.text import (
    size_label,
    split_fields,
    split_lines,
    parse_field,
    unquote,
    split_raw_fields,
)
from slottrace.functions.times import parse_stamp
from slottrace.layout import APPOINTMENT_FILES, RUN_PREFIX, FileKind, in_run_folder
from slottrace.schemas import require_columns


def _parse_files(files: DataFrame, kind: FileKind) -> DataFrame:
    """Split files of ``kind`` into ``header`` and data ``lines``, and list ``missing_columns``."""
    require_columns(files, ["file_path", "content"], "the run files")
    return (
        files.where(kind.matches(F.col("file_path")))
        .select(
            "file_path",
            (F.col("content") == "").alias("is_empty"),
            evaluate_once(split_lines("content")).alias("lines"),
        )
        .withColumns(
            {
                "header": split_fields(F.col("lines")[0]),
                "lines": drop_first(F.col("lines"), 1),
            }
        )
        .withColumn("missing_columns", F.array_except(F.lit(kind.header), "header"))
    )


def _has_wrong_field_count(line: Column, expected_count: Column) -> Column:
    return (line != "") & (F.size(split_raw_fields(line)) != expected_count)


def records(files: DataFrame, kind: FileKind) -> DataFrame:
    """Parse all files of ``kind`` into typed rows, each with its ``file_path``.

    Files with missing columns and lines with the wrong number of fields are skipped; see
    :func:`get_rejected_records`. Empty fields and unparseable numbers become null. All other
    values are unchanged.
    """
    field_indices = [
        (F.array_position("header", name) - 1).cast("int").alias(column)
        for column, name in zip(kind.schema.names, kind.header)
    ]
    raw_values = [
        unquote(F.get("fields", F.col(column))).alias(column)
        for column in kind.schema.names
    ]
    typed_values = [parse_field(F.col(field.name), field) for field in kind.schema]
    return (
        _parse_files(files, kind)
        .where(F.size("missing_columns") == 0)
        .select("file_path", *field_indices, F.size("header").alias("width"), "lines")
        .withColumn("line", F.explode("lines"))
        .withColumn("fields", evaluate_once(split_raw_fields(F.col("line"))))
        .where(F.size("fields") == F.col("width"))
        .select("file_path", *raw_values)
        .select("file_path", evaluate_all_once(*typed_values))
    )


def get_rejected_records(files: DataFrame, kind: FileKind) -> DataFrame:
    """Return what :func:`records` skips, as ``file_path``, ``line_no``, ``reason`` and ``detail``.

    A file that is empty or has missing columns produces one row. Any other file produces one row
    per ragged line (a line with the wrong number of fields).
    """

    def make_rejection(line_no: Column, reason: Column, detail: Column) -> Column:
        return F.struct(
            line_no.alias("line_no"), reason.alias("reason"), detail.alias("detail")
        )

    file_rejection = make_rejection(
        F.lit(1),
        F.when(F.col("is_empty"), "empty").otherwise("missing_columns"),
        F.array_join("missing_columns", ", "),
    )
    line_rejections = F.transform(
        "lines",
        lambda line, index: F.when(
            _has_wrong_field_count(line, F.size("header")),
            make_rejection(index + 2, F.lit("ragged_line"), line),
        ),
    )
    rejections = F.when(
        F.size("missing_columns") > 0, F.array(file_rejection)
    ).otherwise(F.array_compact(line_rejections))
    return _parse_files(files, kind).select("file_path", F.inline(rejections))


def audit_files(files: DataFrame, kind: FileKind = APPOINTMENT_FILES) -> DataFrame:
    """Classify each file's header and count its data lines and ragged lines."""
    header = F.col("header")
    verdict = (
        F.when(F.col("is_empty"), "empty")
        .when(F.size("missing_columns") > 0, "missing_columns")
        .when(header[0] == "", "indexed")
        .when(F.size(header) > len(kind.header), "extra_columns")
        .when(header != F.lit(kind.header), "reordered")
        .otherwise("standard")
    )
    data_lines = F.array_remove("lines", "")
    ragged_lines = F.filter(
        "lines", lambda line: _has_wrong_field_count(line, F.size(header))
    )
    return _parse_files(files, kind).select(
        "file_path",
        verdict.alias("verdict"),
        "missing_columns",
        F.size(data_lines).cast("long").alias("data_lines"),
        F.size(ragged_lines).cast("long").alias("ragged_lines"),
    )


def summarize_run_folders(files: DataFrame) -> DataFrame:
    """Return the timestamp, file counts and appointment data size of each run folder."""
    path = F.col("file_path")
    is_appointment_file = APPOINTMENT_FILES.matches(path)
    appointment_bytes = F.when(
        is_appointment_file, F.octet_length("content")
    ).otherwise(0)
    raw_timestamp = F.substr(
        F.substring_index("run_folder", "/", -1), F.lit(len(RUN_PREFIX) + 1)
    )
    aggregates = {
        "files": F.count("*"),
        "csv_files": F.count_if(path.endswith(".csv")),
        "appointment_files": F.count_if(is_appointment_file),
        "appointment_bytes": F.sum(appointment_bytes),
    }
    return (
        files.where(in_run_folder(path))
        .groupBy(F.regexp_replace(path, r"/[^/]*\z", "").alias("run_folder"))
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select(
            "run_folder",
            parse_stamp(raw_timestamp).alias("run_time"),
            *aggregates,
            size_label("appointment_bytes").alias("size_label"),
        )
    )
