"""End-to-end CLI tests, from fetched pages to incrementally updated tables."""

import pytest

from slottrace import StoredTable, cli, read_master
from slottrace.plans.catalog import get_query_registry
from slottrace.stores.appearances import AppearanceStore
from tests import page_reader
from tests.support import assert_same_rows


def run_cli(*args):
    cli.main([str(arg) for arg in args])


def test_pipeline_builds_master_schedule_and_incremental_tables(
    spark, folders, tmp_path
):
    runs_dir = tmp_path / "runs"
    master_dir = tmp_path / "master"
    run_cli("scrape-appointments", folders["sample"], runs_dir)
    run_cli("audit-runs", runs_dir, tmp_path)
    run_cli("build-master", runs_dir, master_dir, tmp_path / "backups")
    run_cli("prepare", master_dir, tmp_path)
    run_cli("stream-runs", "appearances", runs_dir, tmp_path / "streamed")
    run_cli("merge-runs", "appearances", runs_dir, tmp_path / "merged")

    scraped_rows = list(page_reader.scrape_run_appointments(folders["sample"]))
    assert_same_rows(read_master(spark, str(master_dir)), scraped_rows)
    audit_df, schedule_df = (
        StoredTable(spark, f"{tmp_path}/{table_name}").read()
        for table_name in ("audit", "schedule")
    )
    assert {row.verdict for row in audit_df.collect()} == {"standard"}
    expected_df = schedule_df.groupBy("id", "test", "appointment").agg({"grab": "min"})
    for store_name in ("streamed", "merged"):
        store = AppearanceStore(spark, str(tmp_path / store_name))
        assert_same_rows(store.read().drop("last_appearance"), expected_df)


def test_rejects_wrong_input_schema_before_writing(spark, folders, tmp_path):
    with pytest.raises(SystemExit, match="test_type"):
        run_cli("reconstruct", f"{folders['sample']}/centers.parquet", tmp_path)
    assert not list(tmp_path.iterdir())


def test_list_queries_prints_names_and_descriptions(capsys):
    run_cli("list-queries")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_query_registry())
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        run_cli(command, "--help")
    assert command in capsys.readouterr().out
