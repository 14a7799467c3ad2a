"""Strict timestamp parsing, London time zone conversion, and date arithmetic.

All timestamps are ``timestamp_ntz``: an *instant* is in UTC, a *wall time* is London local time.
Nothing here depends on the session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from slottrace.functions.columns import ColumnOrName, as_column, integer_divide

LOCAL_ZONE = "Europe/London"
MINUTES_PER_DAY = 24 * 60

# Timestamp format used in the names of run folders, backups and figure folders.
STAMP_FORMAT = "%Y-%m-%d-%H-%M-%S"

_NON_LEAP_MONTH_DAY = (
    r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])"
    r"|(?:0[13-9]|1[0-2])-(?:29|30)"
    r"|(?:0[13578]|1[02])-31"
)
_LEAP_YEAR = r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
_DATE = rf"(?!0000)(?:\d\d\d\d-(?:{_NON_LEAP_MONTH_DAY})|(?:{_LEAP_YEAR})-02-29)"
_HOUR = r"(?:[01]\d|2[0-3])"
_SIXTIETH = r"[0-5]\d"
_MINUTE_PATTERN = rf"\A{_DATE} {_HOUR}:{_SIXTIETH}\z"
_STAMP_PATTERN = rf"\A({_DATE})-({_HOUR})-({_SIXTIETH})-({_SIXTIETH})\z"


def is_valid_minute(text: ColumnOrName) -> Column:
    """Check whether ``text`` is strictly a valid ``yyyy-MM-dd HH:mm`` time. Never returns null."""
    return as_column(text).isNotNull() & as_column(text).rlike(_MINUTE_PATTERN)


def parse_minute(text: ColumnOrName) -> Column:
    """Parse ``text`` as a timestamp. Return null if it would fail :func:`is_valid_minute`.

    This runs on every row of the master table, so it avoids the regex. Given digits at both ends
    and correctly positioned separators, Spark's cast accepts only the expected format.
    """
    text = as_column(text)
    matches_format = (F.octet_length(text) == 16) & text.between("0001", "9999.")
    matches_format &= F.substring(text, 16, 1).between("0", "9")
    for position, separator in {5: "-", 8: "-", 11: " ", 14: ":"}.items():
        matches_format &= F.substring(text, position, 1) == separator
    return F.when(matches_format, text.try_cast("timestamp_ntz"))


def format_minute(time: ColumnOrName) -> Column:
    """Format ``time`` as ``yyyy-MM-dd HH:mm``, truncating the seconds."""
    return F.substring(as_column(time).cast("string"), 1, 16)


def parse_stamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd-HH-mm-ss`` folder timestamp. Return null if it is invalid."""
    normalized = F.regexp_replace(text, _STAMP_PATTERN, "$1 $2:$3:$4")
    return F.when(text.rlike(_STAMP_PATTERN), normalized.try_cast("timestamp_ntz"))


def format_stamp(time: ColumnOrName) -> Column:
    """Format ``time`` as ``yyyy-MM-dd-HH-mm-ss`` for use in folder names."""
    return F.translate(F.substring(as_column(time).cast("string"), 1, 19), " :", "--")


def utc_now() -> datetime:
    """Return the current UTC time as a naive ``datetime``, consistent with all other timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(time: datetime | None) -> Column:
    """Convert a naive ``datetime`` to a literal, independent of the system time zone."""
    return F.lit(time and time.isoformat(sep=" ")).cast("timestamp_ntz")


def hours(count: Column | int) -> Column:
    """Return an interval of ``count`` hours."""
    return F.make_dt_interval(F.lit(0), F.lit(count))


def to_utc(wall: ColumnOrName) -> Column:
    """Convert London time to UTC. Times in a DST gap or overlap use the pre-transition offset."""
    return F.convert_timezone(F.lit(LOCAL_ZONE), F.lit("UTC"), wall)


def to_local(utc_time: ColumnOrName) -> Column:
    """Convert a UTC timestamp to London time."""
    return F.convert_timezone(F.lit("UTC"), F.lit(LOCAL_ZONE), utc_time)


def constant_utc_offset(start: Column, end: Column) -> Column:
    """Return London's offset over the UTC range ``start`` to ``end``, or null if DST changes it.

    The range must span at most a week, so that it cannot contain two DST transitions.
    """
    offset = to_local(start) - start
    return F.when(offset == to_local(end) - end, offset)


def local_date(utc_time: ColumnOrName) -> Column:
    """Return the London date of a UTC timestamp."""
    return to_local(utc_time).cast("date")


def dst_flag(wall: ColumnOrName, utc_time: ColumnOrName) -> Column:
    """Return ``gap`` if DST skips ``wall``, ``fold`` if DST makes it ambiguous, else ``ok``."""
    wall = as_column(wall)
    utc_time = as_column(utc_time)
    return (
        F.when(to_local(utc_time) != wall, "gap")
        .when(to_local(utc_time + hours(1)) == wall, "fold")
        .otherwise("ok")
    )


def midnight(time: ColumnOrName) -> Column:
    """Truncate ``time`` to the start of the day."""
    return as_column(time).cast("date").cast("timestamp_ntz")


def floor_to_hours(time: ColumnOrName, bucket_hours: int) -> Column:
    """Floor ``time`` to a bucket of ``bucket_hours`` hours, aligned to midnight."""
    hour = F.hour(time)
    return midnight(time) + hours(hour - hour % bucket_hours)


def iso_weekday(time: ColumnOrName) -> Column:
    """Return the ISO day of the week, from 1 for Monday to 7 for Sunday."""
    return F.weekday(time) + 1


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole minutes from ``start`` to ``end``."""
    return integer_divide((as_column(end) - as_column(start)).cast("long"), 60)


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole 24-hour periods from ``start`` to a later ``end``."""
    return integer_divide(minutes_between(start, end), MINUTES_PER_DAY).cast("int")
