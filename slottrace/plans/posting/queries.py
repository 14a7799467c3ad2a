"""Queries on when, and how far in advance, centers post their slots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slottrace.jobs.figures import draw_histograms
from slottrace.plans.inputs import load_master, load_sightings, scan_sightings
from slottrace.workspace import materialize, new_workspace_path


def histogram_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Plot the center and open-window histograms and list the output files."""
    return draw_histograms(
        load_master(spark, folder), new_workspace_path(spark, "figures")
    )
