"""Compare each named query that has an exact result with a naive reference implementation."""

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from slottrace.plans.catalog import get_query_registry
from slottrace.plans.definitions import list_sql_queries, get_query_sql
from tests import page_reader
from tests.support import ALL_DATASETS, assert_same_rows, sql

PAGE_QUERIES = [
    "scrape_run_appointments",
    "scrape_run_centers",
    "crawl_coverage",
    "missed_pages",
    "bookings_from_pages",
]
OTHER_QUERIES = sorted(
    get_query_registry().keys() - {*list_sql_queries(), *PAGE_QUERIES}
)

_SLOT_DDL = "id bigint, test string, appointment timestamp_ntz"
_GRABS_DDL = "grab timestamp_ntz, previous_grab timestamp_ntz"
EXPECTED_SCHEMAS = {
    "slot_history": f"{_SLOT_DDL}, grab timestamp_ntz, status string",
    "final_status": f"{_SLOT_DDL}, last_grab timestamp_ntz, final_status string",
    "booking_activity": f"{_SLOT_DDL}, {_GRABS_DDL}, action string",
    "partial_run_audit": f"id bigint, test string, {_GRABS_DDL}, next_grab timestamp_ntz,"
    " expected bigint, missing bigint, first_missing timestamp_ntz",
    "whole_day_withdrawals": f"id bigint, test string, appointment_date date, {_GRABS_DDL},"
    " slots_lost bigint, returned boolean",
}


def get_normalized_types(table):
    """Return column types, ignoring numeric widths because they differ between the two engines."""

    def normalize_type(data_type):
        if pa.types.is_list(data_type):
            return [normalize_type(data_type.value_type)]
        is_integral = (
            pa.types.is_integer(data_type) or getattr(data_type, "scale", None) == 0
        )
        is_fractional = pa.types.is_floating(data_type) or pa.types.is_decimal(
            data_type
        )
        return (
            "whole" if is_integral else "fraction" if is_fractional else str(data_type)
        )

    return {field.name: normalize_type(field.type) for field in table.schema}


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
@pytest.mark.parametrize("tables", ["damaged"])
def test_core_query_matches_expected_rows_and_schema_on_damaged_tables(
    result, folders, query, tables
):
    actual = result(query, tables)
    assert from_arrow_schema(actual.schema, True).toNullable() == StructType.fromDDL(
        EXPECTED_SCHEMAS[query]
    )
    assert_same_rows(actual, sql(folders[tables], get_query_sql(query)))


@pytest.mark.parametrize("query", PAGE_QUERIES)
@pytest.mark.parametrize("tables", ALL_DATASETS)
def test_page_query_matches_reference_html_parser(result, folders, query, tables):
    expected = list(getattr(page_reader, query)(folders[tables]))
    assert_same_rows(result(query, tables), expected)
    assert tables == "empty" or expected


@pytest.mark.parametrize("query", OTHER_QUERIES)
@pytest.mark.parametrize("tables", ["empty"])
def test_estimates_and_figures_preserve_column_types_on_empty_input(
    result, query, tables
):
    assert result(query, tables).schema.types == result(query, "sample").schema.types
