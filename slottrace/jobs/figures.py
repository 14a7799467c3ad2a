"""Render figures into timestamped folders so that earlier output is preserved."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slottrace.figures.bookings import build_figure_manifest, render_figure_fragments
from slottrace.figures.histograms import render_histogram_fragments
from slottrace.functions.times import STAMP_FORMAT, utc_now
from slottrace.jobs.studies import DESCRIPTION_LOG
from slottrace.layout import RUN_PREFIX
from slottrace.operators import posting, profile
from slottrace.operators.history import is_on_day, select_series_sightings
from slottrace.operators.sightings import Sightings
from slottrace.operators.spells import (
    compute_feature_extents,
    compute_series_extents,
    spells,
)
from slottrace.schemas import SERIES_KEY
from slottrace.sources.logs import append_to_log
from slottrace.sources.text_files import write_text_files
from slottrace.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)

_CENTER_MEASURES = {"test_types": "Number of tests", "records": "Number of records"}
_WINDOW_MEASURES = {
    "first": "Days posted ahead at the first peak",
    "second": "Days posted ahead at the second peak",
    "both": "Days posted ahead at either peak",
}


def draw_booking_figures(master: DataFrame, output: str) -> DataFrame:
    """Render three booking-history figures per center and test, and return their manifest."""
    sightings = Sightings.from_master(master)
    return _draw_spells(spells(sightings.past()), sightings.series(), output)


def draw_closeup(
    master: DataFrame,
    output: str,
    day: date,
    center: int | None = None,
    test: str | None = None,
) -> DataFrame:
    """Render the three booking-history figures for a single day, center and test."""
    sightings = select_series_sightings(master, center, test, day).materialized()
    return _draw_spells(
        spells(sightings).where(is_on_day(day)), sightings.series(), output
    )


def draw_histograms(master: DataFrame, output: str) -> DataFrame:
    """Render histograms of test counts, record counts and posting lead times; return the files."""
    centers = profile.center_histograms(
        profile.summarize_centers(profile.count_rows_by_category(master))
    )
    appearances = posting.with_peaks(
        posting.first_appearances(Sightings.from_master(master))
    )
    windows = posting.window_histograms(posting.open_windows(appearances))
    fragments = render_histogram_fragments(
        centers, "centers", _CENTER_MEASURES
    ).unionByName(render_histogram_fragments(windows, "center_tests", _WINDOW_MEASURES))
    return write_text_files(fragments, _create_dated_folder(output))


def _create_dated_folder(output: str) -> str:
    folder = f"{output}/{RUN_PREFIX}{utc_now().strftime(STAMP_FORMAT)}"
    log.info("drawing into %s", folder)
    return folder


def _draw_spells(slot_spells: DataFrame, series: DataFrame, output: str) -> DataFrame:
    folder = _create_dated_folder(output)
    slot_spells = materialize(slot_spells)
    extents = compute_series_extents(slot_spells)
    manifest = materialize(build_figure_manifest(series, extents))
    description = compute_feature_extents(extents).select(
        F.lit(folder).alias("folder"), "*"
    )
    files, _ = run_concurrently(
        series.sparkSession,
        lambda: write_text_files(
            render_figure_fragments(slot_spells, manifest), folder
        ),
        lambda: append_to_log(description, f"{output}/{DESCRIPTION_LOG}"),
    )
    return manifest.join(files, "file_path").selectExpr(
        *SERIES_KEY,
        "feature",
        "file_path",
        "counts[0] + counts[1] AS row_count",
        "bytes",
    )
