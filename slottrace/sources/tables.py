"""Helpers for reading input tables stored in a folder as ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Return the path of the table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))
