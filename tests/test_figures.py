"""Check that each figure is written as one well-formed SVG with correctly positioned markers."""

import re
from datetime import date
from xml.etree import ElementTree

from slottrace.jobs.figures import draw_booking_figures, draw_closeup, draw_histograms
from slottrace.plans.definitions import get_query_sql
from slottrace.plans.inputs import load_master
from tests.support import make_df, sql

SVG_NAMESPACE = "{http://www.w3.org/2000/svg}"


def read_figures(output_dir):
    [run_dir] = output_dir.glob("RUN-20??-??-??-??-??-??")
    return {path.name: ElementTree.parse(path).getroot() for path in run_dir.iterdir()}


def test_booking_marker_aligns_with_axis_ticks(spark, tmp_path):
    run_times_by_slot = {"15:00": ["06:00"], "18:00": ["06:00", "09:00", "18:00"]}
    rows = [
        (f"2019-01-15 {slot}", "adult", 1, "../Draw", f"2019-01-15 {run_time}")
        for slot, run_times in run_times_by_slot.items()
        for run_time in run_times
    ]
    draw_closeup(make_df(spark, "appointments", rows), str(tmp_path), date(2019, 1, 15))
    [figure] = (
        svg for name, svg in read_figures(tmp_path).items() if "activity" in name
    )
    labels = {
        (element.text, element.get("text-anchor")): element
        for element in figure.iter(f"{SVG_NAMESPACE}text")
    }
    cancellation_markers, booking_markers = (
        path.get("d") for path in figure if "marks" in path.get("class", "")
    )
    expected_position = labels["15:00", "middle"].get("x"), labels["09:00", "end"].get(
        "y"
    )
    assert (
        re.findall(r"M(\d+) (\d+)", booking_markers) == [expected_position]
        and not cancellation_markers
    )
    assert ("book (1)", None) in labels and ("cancel (0)", None) in labels


def test_histograms_have_one_bar_per_non_empty_bin(spark, folders, tmp_path):
    draw_histograms(load_master(spark, folders["sample"]), str(tmp_path))
    figures = read_figures(tmp_path)
    assert len(figures) == 5
    bins = (
        sql(folders["sample"], get_query_sql("center_histograms"))
        .sort_by("bin")
        .to_pylist()
    )
    expected_counts = [
        row["centers"]
        for row in bins
        if row["histogram"] == "test_types" and row["centers"]
    ]
    bars = figures["histogram-test_types.svg"].findall(
        f"{SVG_NAMESPACE}rect/{SVG_NAMESPACE}title"
    )
    assert [int(bar.text.rpartition(" ")[2]) for bar in bars] == expected_counts
    assert "500K" in figures["histogram-records.svg"].itertext()
