"""Tests for code paths specific to large inputs and the query plan properties needed at scale."""

import random
import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from slottrace import Sightings, activity, history, schedule, workspace
from slottrace.jobs.merges import filter_unloaded_files
from slottrace.operators import centers, crawl, statistics
from slottrace.operators.history import select_series_sightings
from slottrace.operators.sightings import select_keyed_rows, pack_grabs, with_grab
from slottrace.plans.catalog import get_query_registry
from slottrace.plans.definitions import get_query_sql
from slottrace.plans.inputs import (
    load_crawl,
    load_distances,
    load_master,
    load_sightings,
)
from slottrace.session import apply_parallelism_defaults
from slottrace.sources.tables import load_table
from tests.support import assert_same_rows, naive_datetime, collect_sorted_rows, sql


def get_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def many_tasks(spark):
    """Return a session with AQE partition coalescing and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_staggered_collector_times_preserve_packing_density(
    many_tasks, folders, capsys
):
    sightings = Sightings.from_master(
        load_table(many_tasks, folders["odd"], "spring_appointments")
    )
    events = activity(sightings)
    assert "Broadcast" not in get_plan(events, capsys)
    reference_sql = re.sub(
        r"\bappointments\b", "spring_appointments", get_query_sql("booking_activity")
    )
    assert_same_rows(events, sql(folders["odd"], reference_sql))
    aligned_sightings = load_sightings(many_tasks, folders["odd"])
    assert sightings.packed.count() < 1.2 * aligned_sightings.packed.count()


def test_series_filter_is_pushed_down_to_master_scan(spark, folders, capsys):
    series_sightings = select_series_sightings(
        load_master(spark, folders["odd"]), 1, "Draw"
    )
    pushed_filters = "".join(
        re.findall("PushedFilters.*", get_plan(series_sightings.packed, capsys))
    )
    assert (
        "EqualTo(center_id,1)" in pushed_filters
        and "EqualTo(test_type,Draw)" in pushed_filters
    )


@pytest.mark.parametrize("name", ["approx_distinct_slots"])
def test_simple_queries_scan_once_without_collect_aggregates(
    spark, folders, capsys, name
):
    plan = get_plan(get_query_registry()[name](spark, folders["sample"]), capsys)
    assert (
        re.findall(r"\(\d+\) Scan (\w+)", plan) == ["parquet"]
        and "collect_" not in plan
    )


@pytest.mark.parametrize("most_rows", [10**6, 1])
def test_merge_does_not_shuffle_file_contents(
    many_tasks, folders, monkeypatch, capsys, most_rows
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", most_rows)
    files = load_table(many_tasks, folders["odd"], "run_files")
    is_loaded = "file_path LIKE 'portal 0%'"
    pending = filter_unloaded_files(
        files, files.where(is_loaded).select("file_path", "modified_at")
    )
    assert not re.search(r"\(\d+\) Exchange", get_plan(pending, capsys))
    assert set(collect_sorted_rows(files.where(f"NOT {is_loaded}"))) <= set(
        collect_sorted_rows(pending)
    )


def test_schedule_is_globally_sorted_across_partitions(many_tasks, folders):
    schedule_df = schedule(load_master(many_tasks, folders["odd"]))
    keys = [
        (row.id, row.test, row.appointment, row.grab) for row in schedule_df.collect()
    ]
    assert keys == sorted(keys)


def test_distances_are_correct_when_towns_span_multiple_arrays(
    many_tasks, folders, monkeypatch
):
    monkeypatch.setattr(centers, "TOWNS_PER_LIST", 5)
    expected = sql(folders["sample"], get_query_sql("center_town_distance"))
    assert_same_rows(load_distances(many_tasks, folders["sample"]), expected)


def test_ranks_are_correct_when_ties_span_partitions(many_tasks):
    rng = random.Random(5)
    values = [rng.choice([500, rng.randrange(1000)]) for _ in range(2000)]
    df = many_tasks.createDataFrame(list(enumerate(values)), "id int, value int")
    sorted_values = sorted(values)
    expected = [
        (key, value, sorted_values.index(value) + 1) for key, value in enumerate(values)
    ]
    assert collect_sorted_rows(
        statistics.with_rank(df, "value", "id", "rank")
    ) == collect_sorted_rows(expected)


def test_master_is_pruned_and_partially_aggregated_before_single_shuffle(
    spark, folders, capsys
):
    master = load_master(spark, folders["sample"])
    packed = pack_grabs(with_grab(select_keyed_rows(master)), ["id", "test"])
    plan = get_plan(packed, capsys)
    assert (
        len(re.findall(r"\(\d+\) Exchange", plan)) == 1
        and "partial_collect_set" in plan
    )
    assert "IsNotNull(center_id)" in plan and "center_age_group" not in plan


def test_expensive_queries_avoid_cross_joins_and_python_udfs(spark, folders, capsys):
    sample = folders["sample"]
    dfs = [
        history(load_sightings(spark, sample)),
        crawl.resolve_slot_pages(load_crawl(spark, sample)),
        load_distances(spark, sample),
    ]
    for df in dfs:
        assert not re.search(
            "Cartesian|NestedLoop|EvalPython|InPandas", get_plan(df, capsys)
        )


def test_checkpoint_dir_is_optional_only_in_local_mode():
    def resolve_folder(master_url, conf):
        context = SimpleNamespace(master=master_url, getCheckpointDir=lambda: None)
        return workspace.get_shared_folder(
            SimpleNamespace(sparkContext=context, conf=conf)
        )

    assert (
        resolve_folder("yarn", {"spark.checkpoint.dir": "hdfs:///scratch/"})
        == "hdfs:///scratch"
    )
    assert Path(resolve_folder("local[2]", {})).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_folder("yarn", {})


def test_loading_table_does_not_modify_session_config(spark, folders):
    session = spark.newSession()
    conf_before = session.conf.getAll
    load_master(session, folders["sample"])
    assert session.conf.getAll == conf_before


def test_parallelism_defaults_preserve_user_config(spark):
    session = spark.newSession()
    conf_key = "spark.sql.files.openCostInBytes"
    session.conf.set(conf_key, "16m")
    apply_parallelism_defaults(session)
    assert session.conf.get(conf_key) == "16m"
