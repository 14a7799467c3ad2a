"""Shared fixtures for the Spark session, input datasets and cached query results."""

import os
from concurrent.futures import ThreadPoolExecutor, wait
from pathlib import Path

import pytest

from slottrace import build_session
from slottrace.plans.catalog import get_query_registry
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with its own DST rules, which must not affect any result."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/Havana",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("slottrace-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return the input folders: ``sample`` data, a ``damaged`` copy with nulls and duplicates if
    one exists next to it, synthetic edge cases (``odd``), and ``empty`` tables."""
    sample_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"
    damaged_dir = sample_dir.with_name("odd")
    return {
        "sample": str(sample_dir),
        "damaged": str(damaged_dir if damaged_dir.is_dir() else sample_dir),
        "odd": made_up.write_tables(
            tmp_path_factory.mktemp("odd"), made_up.generate_edge_case_tables(seed=7)
        ),
        "empty": made_up.write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="session")
def result(request, spark, folders):
    """Provide ``result(query, tables)``, which returns a named query's cached Arrow table.

    Results referenced by test parameters are precomputed concurrently.
    """
    futures = {}

    def submit_query(query, tables):
        if (query, tables) not in futures:
            query_fn = get_query_registry()[query]
            futures[query, tables] = pool.submit(
                lambda: query_fn(spark, folders[tables]).toArrow()
            )
        return futures[query, tables]

    pool = ThreadPoolExecutor(6)
    for item in request.session.items:
        parameters = item.callspec.params if hasattr(item, "callspec") else {}
        if {"query", "tables"} <= parameters.keys():
            submit_query(parameters["query"], parameters["tables"])
    wait(futures.values())
    yield lambda query, tables: submit_query(query, tables).result()
    pool.shutdown()
