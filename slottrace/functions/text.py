"""Parse delimited fields and numbers, and format human-readable labels."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField

from slottrace.functions.columns import ColumnOrName, as_column, integer_divide
from slottrace.functions.times import MINUTES_PER_DAY, minutes_between

SEPARATOR = ";"

# A field is quoted only if it starts with a quote; an unclosed quote runs to the end of the line.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'{SEPARATOR}((?:"{_QUOTED_TEXT}"?)?[^{SEPARATOR}]*+)'
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'

_INTEGER = r"\A[+-]?\d+\z"
_DECIMAL = r"\A[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"

_SIZE_UNITS = {"GB": 10**9, "MB": 10**6, "KB": 10**3}


def split_lines(text: ColumnOrName) -> Column:
    """Split ``text`` into lines on LF or CRLF."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def split_raw_fields(line: Column) -> Column:
    """Split a ``;``-delimited line into raw fields, preserving quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(SEPARATOR), line), F.lit(_FIELD), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(
        F.split(line, SEPARATOR)
    )


def split_fields(line: Column) -> Column:
    """Split a ``;``-delimited line into unquoted values."""
    return F.transform(split_raw_fields(line), unquote)


def unquote(field: Column) -> Column:
    """Unquote a field from :func:`split_raw_fields`, unescaping doubled quotes."""
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_FIELD, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)


def join_fields(*values: ColumnOrName) -> Column:
    """Join ``values`` into a ``;``-delimited line, quoting where needed. Nulls become empty fields,
    and each CR or LF is replaced with a space."""

    def format_field(value: ColumnOrName) -> Column:
        text = F.coalesce(as_column(value).cast("string"), F.lit(""))
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        needs_quotes = reduce(or_, map(text.contains, SEPARATOR + '"'))
        return F.when(needs_quotes, quoted).otherwise(text)

    line = F.concat_ws(SEPARATOR, *map(format_field, values))
    space = F.lit(" ")
    return F.replace(F.replace(line, F.lit("\r"), space), F.lit("\n"), space)


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace from ``text``."""
    return F.regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def parse_integer(text: Column) -> Column:
    """Parse ``text`` as a ``bigint``. Return null if it is not a plain integer or overflows."""
    return F.when(text.rlike(_INTEGER), text.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """Parse ``text`` as a ``double``. Return null if it is not a plain decimal number."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def parse_field(text: Column, field: StructField) -> Column:
    """Parse ``text`` into the schema ``field``. Empty strings and invalid numbers become null."""
    parsers = {
        StringType(): empty_to_null,
        LongType(): parse_integer,
        DoubleType(): parse_decimal,
    }
    return parsers[field.dataType](text).alias(field.name)


def size_label(size: ColumnOrName) -> Column:
    """Format a byte count in the largest unit that it exceeds, such as ``24KB`` or ``1000B``."""
    size = as_column(size)
    unit_labels = [
        F.when(size > factor, F.concat(integer_divide(size, factor), F.lit(unit)))
        for unit, factor in _SIZE_UNITS.items()
    ]
    return F.coalesce(*unit_labels, F.concat(size, F.lit("B")))


def thousands_label(number: Column) -> Column:
    """Format a number in whole thousands, such as ``125K``."""
    return F.concat(integer_divide(number.cast("long"), 1000), F.lit("K"))


def format_duration(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Format the duration from ``start`` to ``end``, such as ``1 days 3 hours 0 minutes``."""
    minutes = minutes_between(start, end)
    return F.concat(
        integer_divide(minutes, MINUTES_PER_DAY),
        F.lit(" days "),
        integer_divide(minutes % MINUTES_PER_DAY, 60),
        F.lit(" hours "),
        minutes % 60,
        F.lit(" minutes"),
    )
