"""Helpers for building small test inputs and comparing results."""

from datetime import datetime

import duckdb
import pyarrow as pa
import pytest

from slottrace.plans.definitions import prepend_shared_steps
from slottrace.sources.stored import StoredTable
from tests import made_up

NON_EMPTY_DATASETS = ["sample", "odd"]
ALL_DATASETS = [*NON_EMPTY_DATASETS, "empty"]


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def naive_datetime(text):
    """Parse an ISO timestamp without an offset into a naive datetime."""
    return datetime.fromisoformat(text)


def make_df(spark, table_name, rows):
    """Build a DataFrame with the schema of input ``table_name`` from tuples in column order."""
    return spark.createDataFrame(
        made_up.make_arrow_table(table_name, rows), made_up.SCHEMAS[table_name]
    )


def collect_sorted_rows(result):
    """Return the rows of a DataFrame, Arrow table or list as tuples in a deterministic order."""
    if not isinstance(result, list):
        table = result if isinstance(result, pa.Table) else result.toArrow()
        result = zip(*(column.to_pylist() for column in table.columns))

    def sort_key(row):
        return [
            f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
        ]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, with a float tolerance and NaN equal to NaN."""

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, nan_ok=True)
            if isinstance(value, float)
            else value
        )

    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or actual_row == tuple(
            map(approx_if_float, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def sql(folder, statement):
    """Run a complete DuckDB ``statement`` over the tables in ``folder``."""
    with duckdb.connect() as connection:
        for table_name in made_up.SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{folder}/{table_name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def run_sql_with_steps(folder, steps, statement):
    """Run ``statement`` with the shared SQL ``steps`` prepended and return the rows as dicts."""
    return sql(
        folder, prepend_shared_steps(f"-- uses: {steps}\n{statement}")
    ).to_pylist()


def fail_before_commit(monkeypatch, table_name):
    """Make the job under test raise ``Stopped`` just before it commits to ``table_name``."""
    original_commit = StoredTable._commit

    def commit_or_fail(table, *args):
        if table.path.endswith(f"/{table_name}"):
            raise Stopped(table_name)
        original_commit(table, *args)

    monkeypatch.setattr(StoredTable, "_commit", commit_or_fail)
