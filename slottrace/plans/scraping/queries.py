"""Queries on the crawled portal pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slottrace.jobs.scrape import pages_to_activity, scrape_appointments, scrape_centers
from slottrace.operators import crawl
from slottrace.plans.inputs import load_crawl
from slottrace.sources.tables import load_table
from slottrace.workspace import new_workspace_path


def scrape_run_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """Traverse each run's pages from listings to slots and write its appointments file."""
    return scrape_appointments(
        load_crawl(spark, folder), new_workspace_path(spark, "runs")
    )


def scrape_run_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the center cards from each run's listing pages and write its centers file."""
    return scrape_centers(
        load_table(spark, folder, "listing_pages"), new_workspace_path(spark, "runs")
    )


def bookings_from_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Build run folders and a master table from the pages, then derive events for all slots."""
    return pages_to_activity(
        load_crawl(spark, folder), new_workspace_path(spark, "page-activity")
    )


def failed_fetch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the pages that failed to download and whether a retry succeeded."""
    return crawl.summarize_failed_fetches(load_crawl(spark, folder))


def crawl_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the centers and tests each run discovered, and how many of their pages it missed."""
    return crawl.compute_coverage(load_crawl(spark, folder))


def missed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """List the pages a collector must refetch to complete its runs."""
    return crawl.missed_pages(load_crawl(spark, folder))
