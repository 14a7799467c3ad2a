"""Loaders that read the inputs of the named queries from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slottrace.jobs.dataset_log import Dataset
from slottrace.operators.centers import find_nearest_towns
from slottrace.operators.crawl import Crawl
from slottrace.operators.pages import PORTAL
from slottrace.operators.sightings import Sightings
from slottrace.sources import filesystem
from slottrace.sources.tables import load_table, table_path
from slottrace.workspace import repartition_if_small


def load_master(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw master table."""
    return load_table(spark, folder, "appointments")


def load_dataset(spark: SparkSession, folder: str) -> Dataset:
    """Load the raw master table with the name and size to record in the analysis log."""
    size_bytes = filesystem.size_in_bytes(spark, table_path(folder, "appointments"))
    return Dataset(load_master(spark, folder), "appointments", size_bytes)


def load_sightings(spark: SparkSession, folder: str) -> Sightings:
    """Load sightings from the master table."""
    return Sightings.from_master(load_master(spark, folder))


def scan_sightings(spark: SparkSession, folder: str) -> Sightings:
    """Load sightings from the master table without checkpointing, for single-pass queries."""
    return Sightings.scanned(load_master(spark, folder))


def load_run_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the table of files from the collectors' run folders."""
    return repartition_if_small(load_table(spark, folder, "run_files"), "file_path")


def load_crawl(spark: SparkSession, folder: str, portal: str = PORTAL) -> Crawl:
    """Load the crawled listing, center and slot pages."""
    table_names = ("listing_pages", "center_pages", "slot_pages")
    return Crawl(*(load_table(spark, folder, name) for name in table_names), portal)


def load_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nearest town for each center that has coordinates."""
    return find_nearest_towns(
        load_table(spark, folder, "centers"), load_table(spark, folder, "towns")
    )
