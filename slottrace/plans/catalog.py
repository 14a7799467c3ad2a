"""Registry for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from slottrace.plans.demand import queries as demand
from slottrace.plans.ingestion import queries as ingestion
from slottrace.plans.merging import queries as merging
from slottrace.plans.posting import queries as posting
from slottrace.plans.profiling import queries as profiling
from slottrace.plans.reconstruction import queries as reconstruction
from slottrace.plans.scraping import queries as scraping
from slottrace.plans.streams import queries as streams

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    scraping,
    ingestion,
    profiling,
    reconstruction,
    posting,
    demand,
    merging,
    streams,
)


def get_query_registry() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
