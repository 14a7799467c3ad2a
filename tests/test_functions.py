"""Validate column expressions against equivalent pure Python implementations."""

import csv
import html
import random
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from slottrace.functions import geo, text, times
from tests.made_up import INVALID_TIMESTAMPS
from tests.support import naive_datetime

LONDON = ZoneInfo("Europe/London")


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values, data_type="string"):
        input_df = spark.createDataFrame(
            list(enumerate(values)), f"place int, value {data_type}"
        )
        output_rows = input_df.select("place", expression(F.col("value"))).collect()
        return [output for _, output in sorted(output_rows, key=lambda row: row.place)]

    return evaluate_expression


def test_parse_minute_requires_valid_timestamp_in_exact_format(evaluate):
    def parse_or_none(value):
        try:
            return datetime.strptime(value, "%Y-%m-%d %H:%M")
        except ValueError:
            return None

    years = [0, 4, 1900, 2000, 2023, 2024, 2100, 9996]
    values = [
        f"{y:04}-{m:02}-{d:02} 23:59"
        for y in years
        for m in range(14)
        for d in range(33)
    ]
    values += [f"2024-05-05 {h:02}:{m:02}" for h in range(26) for m in (0, 59, 60)]
    assert evaluate(times.parse_minute, values) == [
        parse_or_none(value) for value in values
    ]
    malformed = [
        *INVALID_TIMESTAMPS,
        "2024-10-22 09:05\n",
        "2024-10-22 09:05Z",
        "２０２４-10-22 09:05",
    ]
    assert evaluate(times.is_valid_minute, malformed) == [False] * len(malformed)


def test_utc_conversion_uses_dst_rules_for_each_year(evaluate):
    transition_dates = [
        "1975-03-16",
        "1995-10-22",
        "1995-10-29",
        "2024-10-27",
        "2025-03-30",
        "2031-10-26",
    ]
    local_times = [
        naive_datetime(day) + timedelta(minutes=m)
        for day in transition_dates
        for m in range(-60, 300, 30)
    ]
    utc_times = [
        local_time.replace(tzinfo=LONDON).astimezone(UTC).replace(tzinfo=None)
        for local_time in local_times
    ]
    assert evaluate(times.to_utc, local_times, "timestamp_ntz") == utc_times

    def get_expected_flag(local_time):
        offset_before, offset_after = (
            local_time.replace(tzinfo=LONDON, fold=fold).utcoffset() for fold in (0, 1)
        )
        return (
            "ok"
            if offset_before == offset_after
            else "gap" if offset_before < offset_after else "fold"
        )

    flags = evaluate(
        lambda local_time: times.dst_flag(local_time, times.to_utc(local_time)),
        local_times,
        "timestamp_ntz",
    )
    assert flags == [get_expected_flag(local_time) for local_time in local_times]
    assert set(flags) == {"ok", "gap", "fold"}


def test_timestamp_arithmetic_ignores_session_time_zone_dst(evaluate):
    session_dst_gap_times = [naive_datetime("2024-03-10 00:30")]

    def evaluate_in_gap(expression):
        return evaluate(expression, session_dst_gap_times, "timestamp_ntz")[0]

    assert evaluate_in_gap(
        lambda timestamp: times.floor_to_hours(timestamp, 3)
    ) == naive_datetime("2024-03-10 00:00")
    assert evaluate_in_gap(times.format_minute) == "2024-03-10 00:30"
    day_before = times.time_literal(naive_datetime("2024-03-09"))
    assert (
        evaluate_in_gap(lambda timestamp: times.minutes_between(day_before, timestamp))
        == 1470
    )


def test_parses_folder_timestamps(evaluate):
    timestamps = [
        "2024-02-29-23-59-07",
        "2023-02-29-00-00-00",
        "2024-02-29-23-59",
        "latest",
    ]
    assert evaluate(times.parse_stamp, timestamps) == [
        naive_datetime("2024-02-29 23:59:07"),
        None,
        None,
        None,
    ]


def test_split_fields_matches_csv_module_on_malformed_quoting(evaluate):
    # Synthetic lines, deliberately malformed for this test.
    rng = random.Random(1)
    lines = [
        "".join(rng.choices('a;;"" é\\', k=rng.randint(1, 12))) for _ in range(3000)
    ]
    lines.append('"' + 'long "" ;' * 50_000 + '";end')
    csv.field_size_limit(10**6)
    expected = [next(csv.reader([line], delimiter=";")) for line in lines]
    assert evaluate(text.split_fields, lines) == expected


def test_join_and_split_fields_round_trip(evaluate):
    values = ["plain", ' say "hi"; twice ', "", '"']
    actual = evaluate(
        lambda value: text.split_fields(text.join_fields(value, value)), values
    )
    assert actual == [[value, value] for value in values]


def test_numeric_parsing_is_strict(evaluate):
    integers = {
        "7": 7,
        "-8": -8,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "7.0": None,
    }
    assert evaluate(text.parse_integer, integers) == list(integers.values())
    decimals = {
        "-1.5": -1.5,
        "1e2": 100.0,
        ".5": 0.5,
        "NaN": None,
        "1d": None,
        "inf": None,
    }
    assert evaluate(text.parse_decimal, decimals) == list(decimals.values())


def test_formats_size_count_and_duration_labels(evaluate):
    sizes = {0: "0B", 1000: "1000B", 1001: "1KB", 10**6: "1000KB", 2_999_999_999: "2GB"}
    assert evaluate(text.size_label, sizes, "bigint") == list(sizes.values())
    assert evaluate(text.thousands_label, [125_900.0], "double") == ["125K"]
    start_time = times.time_literal(naive_datetime("2024-01-01 00:00"))
    end_times = [naive_datetime("2024-01-02 03:05")]
    durations = evaluate(
        lambda end_time: text.format_duration(start_time, end_time),
        end_times,
        "timestamp_ntz",
    )
    assert durations == ["1 days 3 hours 5 minutes"]


def test_distance_handles_antimeridian_crossing(evaluate):
    def distance_from_179_east(longitude):
        return geo.distance_km((F.lit(0.0), F.lit(179.0)), (F.lit(0.0), longitude))

    distances = evaluate(distance_from_179_east, [179.0, -179.0, -1.0], "double")
    assert distances == pytest.approx([0, 222.39, 20015.09], abs=0.01)


def test_timestamp_parser_and_validator_agree_on_two_character_mutations(spark):
    valid_timestamp = "2024-02-29 23:59"
    candidates = {
        valid_timestamp,
        "0000-01-01 00:00",
        "0001-01-01 00:00",
        "9999-12-31 23:59",
    }
    for _ in range(2):
        candidates |= {
            value[:i] + char + value[i + 1 :]
            for value in candidates
            for i in range(16)
            for char in "09 -+:.TZ\té"
        }
    df = spark.createDataFrame([(value,) for value in candidates], "text string")
    is_parsed = times.parse_minute("text").isNotNull()
    assert df.where(is_parsed != times.is_valid_minute("text")).collect() == []
