"""Small helpers for composing column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_MAX_SLICE_LENGTH = 2**30


def as_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a ``Column``, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def array_literal(values: list, element_type: str) -> Column:
    """Return ``values`` as one array constant, cheaper to plan than a literal per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` for ``select`` so downstream filters reuse it instead of re-evaluating it."""
    return F.explode(F.array(value))


def evaluate_all_once(*named_cols: Column) -> Column:
    """Like :func:`evaluate_once`, but for multiple columns in a single ``select``."""
    return F.inline(F.array(F.struct(*named_cols)))


def drop_first(items: Column, count: Column | int) -> Column:
    """Drop the first ``count`` elements of the array ``items``."""
    return F.slice(items, count + 1, _MAX_SLICE_LENGTH)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact over the full ``bigint`` range."""
    return F.call_function("div", dividend, F.lit(divisor))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, truncated to an integer."""
    return integer_divide(part * 100, total).cast("int")
