"""Command-line interface. Each function in ``COMMANDS`` defines a subcommand and its arguments."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from slottrace.jobs import (
    figures,
    forecast,
    merges,
    reconstruction,
    scrape,
    studies,
    subsets,
)
from slottrace.jobs import master as master_jobs
from slottrace.jobs.dataset_log import Dataset, log_analysis
from slottrace.layout import APPOINTMENT_FILES
from slottrace.operators import history, run_files
from slottrace.operators.pages import PORTAL
from slottrace.operators.sightings import Sightings
from slottrace.plans.catalog import get_query_registry
from slottrace.plans.inputs import load_crawl
from slottrace.schemas import MissingColumnsError
from slottrace.session import build_session
from slottrace.sources.csv_files import read_centers, read_master
from slottrace.sources.run_folders import read_run_folders
from slottrace.sources.stored import StoredTable, replace_tables
from slottrace.sources.tables import load_table
from slottrace.stores import Store
from slottrace.stores.activity import ActivityStore, UnusedSlotStore
from slottrace.stores.appearances import AppearanceStore
from slottrace.stores.availability import NextSlotBoard, OpenWindowStore
from slottrace.stores.directory import DirectoryStore
from slottrace.stores.schedule import ScheduleStore
from slottrace.streaming import streams

_STORES = {
    "schedule": ScheduleStore,
    "appearances": AppearanceStore,
    "activity": ActivityStore,
    "unused-slots": UnusedSlotStore,
    "open-windows": OpenWindowStore,
    "board": NextSlotBoard,
}

_ARGUMENTS = {
    "pages": {
        "help": "folder with the listing_pages, center_pages and slot_pages tables"
    },
    "runs": {"help": "folder with RUN-* folders anywhere below it"},
    "master": {"help": "the master: a stored one, a CSV file or a .parquet table"},
    "centers": {"help": "center cards: a stored table, a CSV file or a .parquet table"},
    "backups": {"help": "folder for previous masters, on the master's file system"},
    "output": {"help": "folder to write to"},
    "log": {"help": "folder of the log"},
    "model": {"help": "folder of the forecast model"},
    "tables": {"help": "folder of input tables, each NAME.parquet"},
    "portal": {"help": "address that the pages' links are relative to"},
    "day": {"help": "London date, yyyy-mm-dd", "type": date.fromisoformat},
    "days": {
        "help": "lengths of the subsets (default: 1 7 21)",
        "type": int,
        "nargs": "+",
    },
    "center": {"help": "center id (default: the busiest)", "type": int},
    "test": {"help": "test label (default: the busiest)"},
    "store": {"help": "the result to keep current", "choices": list(_STORES)},
    "interval": {
        "help": "keep running, and look for files this often, e.g. '5 minutes'"
    },
    "name": {
        "help": "see list-queries",
        "choices": list(get_query_registry()),
        "metavar": "name",
    },
}

COMMANDS: dict[str, Callable[..., None]] = {}


def _command(function: Callable[..., None]) -> Callable[..., None]:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@_command
def scrape_appointments(
    spark: SparkSession, pages: str, runs: str, portal: str = PORTAL
) -> None:
    """Write an appointments file for each crawl run."""
    scrape.scrape_appointments(load_crawl(spark, pages, portal), runs)


@_command
def scrape_centers(
    spark: SparkSession, pages: str, runs: str, portal: str = PORTAL
) -> None:
    """Write a centers file for each crawl run."""
    scrape.scrape_centers(load_table(spark, pages, "listing_pages"), runs, portal)


@_command
def scrape_activity(
    spark: SparkSession, pages: str, output: str, portal: str = PORTAL
) -> None:
    """Build run folders, a master table, and bookings and cancellations from crawled pages."""
    scrape.pages_to_activity(load_crawl(spark, pages, portal), output)


@_command
def audit_runs(spark: SparkSession, runs: str, output: str) -> None:
    """Write an inventory of the run folders and an audit of their appointment files."""
    files = read_run_folders(spark, runs)
    reports = {
        "inventory": run_files.summarize_run_folders(files),
        "audit": run_files.audit_files(files),
    }
    replace_tables(output, reports)


@_command
def build_master(spark: SparkSession, runs: str, master: str, backups: str) -> None:
    """Gather all appointment files into the master, keeping the previous one as a backup."""
    master_jobs.build_master(read_run_folders(spark, runs), master, backups)


@_command
def import_master(spark: SparkSession, master: str, output: str) -> None:
    """Import an external master CSV, dropping its index column and duplicate rows."""
    master_jobs.import_master(spark, master, output)


@_command
def load_centers(spark: SparkSession, runs: str, output: str) -> None:
    """Load all center files into one typed table."""
    master_jobs.load_center_files(read_run_folders(spark, runs), output)


@_command
def prepare(spark: SparkSession, master: str, output: str) -> None:
    """Write the typed schedule and quarantine invalid rows."""
    reconstruction.prepare_schedule(read_master(spark, master), output)


@_command
def reconstruct(spark: SparkSession, master: str, output: str) -> None:
    """Write the schedule, history, final status, activity, center info and outcomes."""
    reconstruction.reconstruct(read_master(spark, master), output)


@_command
def settle_runs(spark: SparkSession, runs: str, output: str) -> None:
    """Compute final slot statuses from the run folders."""
    reconstruction.build_final_statuses(read_run_folders(spark, runs), output)


@_command
def booking_study(spark: SparkSession, master: str, output: str) -> None:
    """Write the booking-history study."""
    studies.booking_history_study(Dataset.open(spark, master), output)


@_command
def posting_study(spark: SparkSession, master: str, output: str) -> None:
    """Write the posting study."""
    studies.posting_study(read_master(spark, master), output)


@_command
def closeup(
    spark: SparkSession,
    master: str,
    output: str,
    day: date,
    center: int | None = None,
    test: str | None = None,
) -> None:
    """Write slot statuses and events for a single day, center and test."""
    statuses = history.build_closeup(read_master(spark, master), day, center, test)
    StoredTable(spark, output).replace(statuses)


@_command
def series_study(
    spark: SparkSession,
    master: str,
    output: str,
    center: int | None = None,
    test: str | None = None,
) -> None:
    """Write the history, final status and activity for one center and test across all days."""
    studies.series_study(read_master(spark, master), output, center, test)


@_command
def draw_bookings(spark: SparkSession, master: str, output: str) -> None:
    """Plot the history, final status and activity for every center and test."""
    figures.draw_booking_figures(read_master(spark, master), output)


@_command
def draw_closeup(
    spark: SparkSession,
    master: str,
    output: str,
    day: date,
    center: int | None = None,
    test: str | None = None,
) -> None:
    """Plot the slots for a single day, center and test."""
    figures.draw_closeup(read_master(spark, master), output, day, center, test)


@_command
def draw_histograms(spark: SparkSession, master: str, output: str) -> None:
    """Plot the histograms for the posting study."""
    figures.draw_histograms(read_master(spark, master), output)


@_command
def export_subsets(
    spark: SparkSession, master: str, output: str, days: Sequence[int] = ()
) -> None:
    """Export subsets of the master table covering the first N days of collection."""
    periods = {f"{num_days}-days": num_days for num_days in days} or subsets.PERIOD_DAYS
    period_subsets = subsets.build_period_subsets(read_master(spark, master), periods)
    subsets.export_subsets(period_subsets, output).show()


@_command
def export_samples(spark: SparkSession, master: str, output: str, day: date) -> None:
    """Export small samples of one day's slots from the master table."""
    subsets.export_subsets(
        subsets.build_day_samples(read_master(spark, master), day), output
    ).show()


@_command
def log_dataset(spark: SparkSession, master: str, log: str) -> None:
    """Append the master table's size and time span to a log."""
    log_analysis(Dataset.open(spark, master), log)


@_command
def fit_forecast(spark: SparkSession, master: str, model: str) -> None:
    """Fit the booking forecast model, backtest it on the last week and save it."""
    forecast.backtest_forecast(read_master(spark, master), model)


@_command
def forecast_week(spark: SparkSession, master: str, model: str, output: str) -> None:
    """Score the coming week's slots with a saved forecast model."""
    scored = forecast.forecast_coming_week(read_master(spark, master), model)
    StoredTable(spark, output).replace(scored)


@_command
def merge_runs(
    spark: SparkSession,
    store: str,
    runs: str,
    output: str,
    master: str | None = None,
    centers: str | None = None,
) -> None:
    """Merge new appointment files into a store, after seeding it with a master if one is given."""
    target = _open_store(spark, store, output, centers)
    if master:
        target.add(Sightings.from_master(read_master(spark, master)))
    merges.merge_appointment_files(read_run_folders(spark, runs), target)


@_command
def merge_centers(
    spark: SparkSession, runs: str, output: str, centers: str | None = None
) -> None:
    """Merge new center files into the directory, optionally seeding it from center cards first."""
    directory = DirectoryStore(spark, output)
    if centers:
        directory.add(read_centers(spark, centers))
    merges.merge_center_files(read_run_folders(spark, runs), directory)


@_command
def stream_master(
    spark: SparkSession, runs: str, output: str, interval: str | None = None
) -> None:
    """Append appointment files to a master table as they land."""
    watcher = streams.watch_appointment_files(spark, runs, output)
    streams.poll_until_terminated(
        streams.append_to_master(watcher.stream(), output, interval), watcher, interval
    )


@_command
def stream_runs(
    spark: SparkSession,
    store: str,
    runs: str,
    output: str,
    interval: str | None = None,
    centers: str | None = None,
) -> None:
    """Keep a store current as appointment files land."""
    watcher = streams.watch_appointment_files(spark, runs, output)
    records = run_files.records(watcher.stream(), APPOINTMENT_FILES)
    target = _open_store(spark, store, output, centers)
    streams.poll_until_terminated(
        streams.stream_to_store(records, target, interval, quarantine=True),
        watcher,
        interval,
    )


@_command
def query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> None:
    """Run a named query and either show its first rows or save the result."""
    result = get_query_registry()[name](spark, tables)
    if output:
        StoredTable(spark, output).replace(result)
    else:
        result.show(truncate=40)


def _open_store(
    spark: SparkSession, store: str, path: str, centers: str | None
) -> Store:
    if _STORES[store] is not NextSlotBoard:
        return _STORES[store](spark, path)
    if not centers:
        raise SystemExit("the board needs --centers for the centers' names")
    return NextSlotBoard(spark, path, lambda: read_centers(spark, centers))


def build_parser() -> argparse.ArgumentParser:
    """Build the parser. Required parameters become positional arguments; others become options."""
    parser = argparse.ArgumentParser(
        "slottrace", description="Appointment snapshot analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list-queries", help="List the named queries.")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=function.__doc__)
        subparser.description = function.__doc__
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            arg_options = _ARGUMENTS[parameter.name]
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **arg_options)
            else:
                subparser.add_argument(
                    f"--{parameter.name}", default=parameter.default, **arg_options
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    if command == "list-queries":
        for name, function in get_query_registry().items():
            print(f"{name:28} {function.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"slottrace {command}")
    try:
        COMMANDS[command](spark, **arguments)
    except MissingColumnsError as exc:
        raise SystemExit(f"slottrace {command}: {exc}") from exc
