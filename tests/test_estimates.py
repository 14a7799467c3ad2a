"""Validate sketches and models against exact counts, model invariants or held-out outcomes."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from slottrace import Sightings, StoredTable, read_master
from slottrace.jobs.forecast import backtest_forecast, forecast_coming_week
from slottrace.models import clusters, regression, waves
from slottrace.operators.centers import find_nearest_towns
from tests.support import (
    NON_EMPTY_DATASETS,
    assert_same_rows,
    naive_datetime,
    make_df,
    collect_sorted_rows,
    run_sql_with_steps,
)

TO_LONDON_SQL = "timezone('Europe/London', timezone('UTC', {}))"


def parametrize_non_empty_datasets(query):
    return pytest.mark.parametrize(
        ("query", "tables"), [(query, dataset) for dataset in NON_EMPTY_DATASETS]
    )


@parametrize_non_empty_datasets("approx_distinct_slots")
def test_approx_distinct_slots_are_within_five_percent(result, folders, query, tables):
    exact_rows = run_sql_with_steps(
        folders[tables],
        "sightings",
        f"""SELECT test, period, count(DISTINCT (id, appointment)) AS slots
            FROM (SELECT *, unnest([{TO_LONDON_SQL.format("grab")}::DATE::TEXT, 'all']) AS period
                  FROM sightings)
            GROUP BY ALL""",
    )
    estimates = {
        (test_type, period): count
        for test_type, period, count in collect_sorted_rows(result(query, tables))
    }
    expected = {(row["test"], row["period"]): row["slots"] for row in exact_rows}
    assert estimates == pytest.approx(expected, rel=0.05, abs=2)


@parametrize_non_empty_datasets("approx_lead_quantiles")
def test_lead_time_quantiles_are_within_half_a_percentile(
    result, folders, query, tables
):
    exact_rows = run_sql_with_steps(
        folders[tables],
        "sightings",
        """SELECT test, list(date_diff('minute', grab, appointment)) AS leads
           FROM sightings WHERE appointment > grab GROUP BY test""",
    )
    lead_times = {row["test"]: np.array(row["leads"]) for row in exact_rows}
    estimates = collect_sorted_rows(result(query, tables))
    assert {row[:2] for row in estimates} == {
        (test_type, p) for test_type in lead_times for p in (50, 90, 99)
    }
    for test_type, percentile, sighting_count, lead_time in estimates:
        assert (
            sighting_count == len(lead_times[test_type])
            and lead_time in lead_times[test_type]
        )
        assert 100 * np.mean(lead_times[test_type] <= lead_time) >= percentile - 0.5
        assert 100 * np.mean(lead_times[test_type] < lead_time) <= percentile + 0.5


@parametrize_non_empty_datasets("booking_rate_factors")
def test_rate_factors_reproduce_marginal_totals(result, folders, query, tables):
    cells = result(query, tables)
    local_time_sql = TO_LONDON_SQL.format("appointment")
    exact_rows = run_sql_with_steps(
        folders[tables],
        "statuses",
        f"""SELECT id, isodow({local_time_sql}), hour({local_time_sql}), count(*), count(*) FILTER (status = 'booked')
            FROM statuses WHERE is_final GROUP BY ALL""",
    )
    assert_same_rows(
        cells.select(range(5)), [tuple(row.values()) for row in exact_rows]
    )
    factor_cols = {
        "id": "center_factor",
        "weekday": "weekday_factor",
        "hour": "hour_factor",
    }
    for group_col, factor_col in factor_cols.items():
        groups = defaultdict(list)
        for cell in cells.to_pylist():
            groups[cell[group_col]].append(cell)
            product = cell["slots"] * math.prod(
                cell[name] for name in factor_cols.values()
            )
            assert cell["expected"] == pytest.approx(product) and cell[factor_col] >= 0
        for group in groups.values():
            assert len({cell[factor_col] for cell in group}) == 1
            booked_total = pytest.approx(
                sum(cell["booked"] for cell in group), rel=0.005, abs=0.05
            )
            assert sum(cell["expected"] for cell in group) == booked_total


@parametrize_non_empty_datasets("booking_speed_regression")
def test_regression_matches_numpy_least_squares(result, folders, query, tables):
    centers = run_sql_with_steps(
        folders[tables],
        "first_bookings, distances",
        """SELECT 1 AS intercept, distance_km, count(DISTINCT test) AS tests,
                  (id IN (SELECT center_id FROM appointments WHERE center_age_group = 'child'))
                      IS TRUE AS child,
                  avg(hours_online) AS mean_hours
           FROM first_bookings JOIN distances USING (id)
           GROUP BY id, distance_km HAVING mean_hours IS NOT NULL""",
    )
    matrix = np.array([list(center.values()) for center in centers], float)
    coefficients = np.linalg.lstsq(matrix[:, :-1], matrix[:, -1])[0]
    assert dict(collect_sorted_rows(result(query, tables))) == pytest.approx(
        dict(zip(centers[0], coefficients))
    )


@pytest.mark.parametrize("second", ["0.1d", "3 * id + 1"])
def test_regression_returns_nulls_for_collinear_features(spark, second):
    df = spark.range(20).selectExpr("id AS a", f"{second} AS b", "id * id AS y")
    coefficients_df = regression.fit_least_squares(df, ["a", "b"], "y")
    assert collect_sorted_rows(coefficients_df) == [
        ("a", None),
        ("b", None),
        ("intercept", None),
    ]


@parametrize_non_empty_datasets("center_pattern_clusters")
def test_every_center_is_assigned_to_nearest_centroid(result, folders, query, tables):
    centers = collect_sorted_rows(result(query, tables))
    bookings = run_sql_with_steps(
        folders[tables],
        "first_bookings",
        f"""SELECT id, hour({TO_LONDON_SQL.format("first_booking")}) // 3
            FROM first_bookings WHERE first_booking IS NOT NULL""",
    )
    actual_counts = {
        (center_id, block): count
        for center_id, counts, _ in centers
        for block, count in enumerate(counts)
        if count
    }
    assert actual_counts == Counter(tuple(row.values()) for row in bookings)
    profiles = np.array([np.array(counts) / sum(counts) for _, counts, _ in centers])
    labels = np.array([cluster for *_, cluster in centers])
    assert set(labels) == {0, 1, 2}
    centroids = [profiles[labels == cluster].mean(axis=0) for cluster in range(3)]
    for profile, cluster in zip(profiles, labels):
        distances = [math.dist(profile, centroid) for centroid in centroids]
        assert distances[cluster] <= min(distances) + 0.001


def test_clusters_do_not_depend_on_partitioning(spark):
    rng = random.Random(3)
    rows = [
        (center_id, [rng.randint(1, 9) for _ in range(8)]) for center_id in range(30)
    ]
    profiles_df = spark.createDataFrame(rows, "id bigint, block_counts array<bigint>")
    single_partition_df, multi_partition_df = (
        clusters.with_clusters(profiles_df.repartition(num_partitions))
        for num_partitions in (1, 5)
    )
    assert collect_sorted_rows(single_partition_df) == collect_sorted_rows(
        multi_partition_df
    )


def test_two_distinct_profiles_produce_two_clusters(spark):
    rows = [(1, [1] * 8), (2, [5] * 8), (3, [1] + [0] * 7)]
    profiles_df = spark.createDataFrame(rows, "id bigint, block_counts array<bigint>")
    first_label, second_label, third_label = (
        row[2] for row in collect_sorted_rows(clusters.with_clusters(profiles_df))
    )
    assert first_label == second_label != third_label


def test_forecast_has_no_data_leakage_and_model_is_reusable(
    spark, result, folders, tmp_path
):
    master_df = read_master(spark, f"{folders['sample']}/appointments.parquet")
    [latest_run] = run_sql_with_steps(
        folders["sample"], "sightings", "SELECT max(grab) latest FROM sightings"
    )
    cutoff, latest_timestamp = (
        f"{latest_run['latest'] - timedelta(days=days):%Y-%m-%d %H:%M}"
        for days in (7, 0)
    )
    filtered_df = master_df.where(
        (master_df.grab_timestamp <= cutoff)
        | (master_df.grab_timestamp == latest_timestamp)
    )
    scored_df = backtest_forecast(filtered_df, str(tmp_path)).drop("booked")
    assert_same_rows(
        scored_df, result("slot_booking_forecast", "sample").drop_columns("booked")
    )

    metrics = StoredTable(spark, str(tmp_path / "errors")).read().first()
    assert (
        metrics.slots == scored_df.count()
        and metrics.model_error < metrics.baseline_error
    )
    predictions = forecast_coming_week(master_df, str(tmp_path)).collect()
    assert predictions and all(0 <= slot.probability <= 1 for slot in predictions)
    lead_times = [slot.appointment - latest_run["latest"] for slot in predictions]
    assert timedelta(0) < min(lead_times) and max(lead_times) <= timedelta(days=7)


def test_detects_injected_spikes_and_ignores_outages_and_seasonality(spark):
    """Simulate two weeks of 24 centers in 8 towns, each with two bookings between runs.

    Centers 0, 1 and 20 have a single booking spike, center 9 spikes daily, and center 5 has a
    two-day data gap. Center 12 gets 25 cancellations at once, and center 15 temporarily withdraws
    all slots for one day.
    """
    rows = []
    for center_id in range(24):
        booked_count = 0
        for run_index in range(14 * 8):
            is_spike = (center_id in (0, 1, 20) and run_index == 13) or (
                center_id == 9 and run_index % 8 == 3
            )
            booked_count += (
                25 if is_spike else -25 if (center_id, run_index) == (12, 13) else 2
            )
            if center_id != 5 or not 30 <= run_index < 46:
                rows.append(
                    (
                        center_id,
                        naive_datetime("2024-01-01") + timedelta(hours=3 * run_index),
                        booked_count,
                    )
                )
    runs_df = spark.createDataFrame(rows, "id bigint, grab timestamp_ntz, booked int")
    schedule_df = runs_df.selectExpr(
        "*", "explode(sequence(booked, 600)) AS slot"
    ).selectExpr(
        "*",
        "'Draw' AS test",
        "timestampadd(minute, slot, timestamp_ntz '2024-02-01') appointment",
    )
    closure_condition = (
        "id = 15 AND grab BETWEEN '2024-01-02 15:00' AND '2024-01-05 00:00'"
    )
    next_day_df = schedule_df.where(f"slot > 570 AND NOT ({closure_condition})")
    next_day_df = next_day_df.withColumn(
        "appointment", next_day_df.appointment + timedelta(days=1)
    )
    schedule_df = schedule_df.union(next_day_df)
    center_rows = [
        (
            "2024-01-01 00:00",
            "adult",
            center_id,
            None,
            None,
            50.0 + center_id // 3,
            0.0,
            None,
            None,
        )
        for center_id in range(24)
    ]
    town_rows = [
        (town_id, f"Town {town_id}", 50.0 + town_id, 0.0, 1) for town_id in range(8)
    ]
    spikes_df = waves.detect_activity_spikes(
        waves.compute_expected_activity(Sightings.from_schedule(schedule_df)),
        find_nearest_towns(
            make_df(spark, "centers", center_rows), make_df(spark, "towns", town_rows)
        ),
    )
    locations = [
        ("center", 0, 0),
        ("center", 1, 0),
        ("center", 20, 6),
        ("town", None, 0),
    ]
    expected_spikes = [(*location, "book") for location in locations]
    expected_spikes += [("center", 12, 4, "cancel"), ("center", 15, 5, "closure")]
    assert collect_sorted_rows(
        spikes_df.select("scope", "id", "town_id", "action", "bucket_start")
    ) == collect_sorted_rows(
        [(*spike, naive_datetime("2024-01-02 15:00")) for spike in expected_spikes]
    )


def test_clustering_raises_when_it_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(clusters, "MAX_PASSES", 1)
    rows = [(center_id, [center_id, 9 - center_id] + [1] * 6) for center_id in range(9)]
    with pytest.raises(RuntimeError, match="did not settle"):
        clusters.with_clusters(
            spark.createDataFrame(rows, "id bigint, block_counts array<bigint>")
        )
