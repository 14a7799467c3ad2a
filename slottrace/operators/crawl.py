"""Resolve the links between a run's fetched pages, from listings to centers to slots.

Pages are parsed in the task that reads them, so raw HTML is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slottrace.functions.columns import evaluate_once
from slottrace.functions.text import empty_to_null
from slottrace.functions.times import format_minute, format_stamp
from slottrace.layout import RUN_PREFIX
from slottrace.operators import pages
from slottrace.schemas import MASTER_SCHEMA
from slottrace.workspace import materialize

PAGE_KEY = ["run_id", "url"]


@dataclass(frozen=True)
class Crawl:
    """Fetches from a set of runs, with one table per page kind, and their source portal."""

    listing_pages: DataFrame
    center_pages: DataFrame
    slot_pages: DataFrame
    portal: str = pages.PORTAL

    def by_kind(self) -> dict[str, DataFrame]:
        """Return the three tables, keyed by the page kind used in reports."""
        return {
            "listing": self.listing_pages,
            "center": self.center_pages,
            "slot": self.slot_pages,
        }


def derive_run_folders(listing_pages: DataFrame) -> DataFrame:
    """Return the ``run_time`` and ``run_folder`` (``PORTAL/RUNS/RUN-<time>``) per ``run_id``.

    The portal name is extracted from the listing URL, between ``group=`` and the last ``_``. Unsafe
    characters are replaced to prevent path traversal.
    """
    raw_name = F.lower(F.regexp_extract("url", "group=(.*)_", 1))
    sanitized_name = empty_to_null(F.regexp_replace(raw_name, r"[/\\:]|\A\.", "-"))
    portal = F.coalesce("portal", F.lit("unknown"))
    folder = F.concat(portal, F.lit(f"/RUNS/{RUN_PREFIX}"), format_stamp("run_time"))
    return (
        listing_pages.groupBy("run_id")
        .agg(F.min("run_time").alias("run_time"), F.min(sanitized_name).alias("portal"))
        .select("run_id", "run_time", folder.alias("run_folder"))
    )


def get_latest_successful_fetches(
    fetches: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return ``fetch_id`` and ``columns`` from the latest successful fetch per run and URL."""
    payload = evaluate_once(F.struct("fetch_id", *columns))
    return (
        pages.answered(fetches)
        .select(*PAGE_KEY, "fetch_id", payload.alias("shown"))
        .groupBy(*PAGE_KEY)
        .agg(F.max_by("shown", "fetch_id").alias("shown"))
        .select(*PAGE_KEY, "shown.*")
    )


def _join_linked_pages(
    links: DataFrame, target_pages: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join links to their target pages.

    Uses a sort-merge join and never broadcasts, as compressed size poorly predicts parsed size.
    """
    return links.join(target_pages.hint("merge"), PAGE_KEY, how)


def extract_center_cards(
    listing_pages: DataFrame, portal: str = pages.PORTAL
) -> DataFrame:
    """Extract one row per center card, with its ``run_id``, ``fetch_id`` and ``card_no``."""
    cards = F.transform(
        pages.cards("html"),
        lambda card: F.struct(
            pages.card_details(card).alias("details"),
            pages.booking_href(card).alias("href"),
        ),
    )
    details = F.col("card.details")
    href = empty_to_null(F.col("card.href"))
    latitude, longitude = pages.map_position(details["onclick"])
    return (
        get_latest_successful_fetches(
            listing_pages, "run_time", "age_group", cards.alias("cards")
        )
        .select("*", F.posexplode("cards").alias("position", "card"))
        .select(
            "run_id",
            "fetch_id",
            (F.col("position") + 1).alias("card_no"),
            format_minute("run_time").alias("grab_timestamp"),
            F.col("age_group").alias("center_age_group"),
            pages.center_id(href).alias("center_id"),
            empty_to_null(details["name"]).alias("center_name"),
            empty_to_null(details["web"]).alias("center_web"),
            latitude.alias("center_latitude"),
            longitude.alias("center_longitude"),
            empty_to_null(details["address"]).alias("center_address"),
            pages.link_url(href, portal).alias("center_appointments_url"),
        )
    )


def _extract_booking_links(listing_pages: DataFrame) -> DataFrame:
    hrefs = F.transform(pages.cards("html"), pages.booking_href).alias("hrefs")
    return get_latest_successful_fetches(listing_pages, "run_time", "age_group", hrefs)


def _extract_test_links(center_pages: DataFrame) -> DataFrame:
    links = pages.offered_tests("html").alias("links")
    return get_latest_successful_fetches(center_pages, links)


def resolve_slot_pages(crawl: Crawl) -> DataFrame:
    """Return one row per card and test link that resolves to a slot page, with its ``slots``.

    A missing or failed page drops only its own branch of the crawl.
    """
    slots = pages.slot_times(pages.timetable("html")).alias("slots")
    center_links = (
        _extract_booking_links(crawl.listing_pages)
        .select("run_id", "run_time", "age_group", F.explode("hrefs").alias("href"))
        .where("href <> ''")
        .withColumn("url", pages.link_url("href", crawl.portal))
    )
    test_links = (
        _join_linked_pages(center_links, _extract_test_links(crawl.center_pages))
        .select(*center_links.columns, F.explode("links").alias("link"))
        .withColumn("url", pages.link_url("link.href", crawl.portal))
    )
    return _join_linked_pages(
        test_links, get_latest_successful_fetches(crawl.slot_pages, slots)
    ).select(
        "run_id",
        "slots",
        F.col("age_group").alias("center_age_group"),
        pages.center_id("href").alias("center_id"),
        "link.test_type",
        format_minute("run_time").alias("grab_timestamp"),
    )


def build_appointment_rows(resolved_pages: DataFrame) -> DataFrame:
    """Explode the output of :func:`resolve_slot_pages` into one master table row per slot."""
    slots = resolved_pages.withColumn("appointment_timestamp", F.explode("slots"))
    return slots.select(*MASTER_SCHEMA.names)


def union_fetches(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the page tables, adding ``page_kind`` and ``failed`` and dropping response bodies."""
    is_failed = ~F.col("status_code").eqNullSafe(pages.HTTP_OK)
    columns = [
        *PAGE_KEY,
        "run_time",
        "fetch_id",
        "status_code",
        is_failed.alias("failed"),
    ]
    return reduce(
        DataFrame.unionByName,
        (
            table.select(F.lit(kind).alias("page_kind"), *columns)
            for kind, table in tables.items()
        ),
    )


def summarize_failed_fetches(crawl: Crawl) -> DataFrame:
    """Summarize each page that failed at least once, including whether any attempt succeeded."""
    last_failed_status = F.max_by(
        "status_code", F.when(F.col("failed"), F.col("fetch_id"))
    )
    return (
        union_fetches(crawl.by_kind())
        .groupBy("page_kind", *PAGE_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.count_if("failed").alias("failures"),
            last_failed_status.alias("last_failed_status"),
            F.bool_or(~F.col("failed")).alias("recovered"),
        )
        .where("failures > 0")
    )


def _get_linked_pages(crawl: Crawl, listings: DataFrame) -> DataFrame:
    """Return the center and slot pages reachable from ``listings``, with a ``missed`` flag."""

    def resolve_links(
        kind: str, hrefs: DataFrame, target_pages: DataFrame
    ) -> DataFrame:
        urls = hrefs.select(
            "run_id", pages.link_url("href", crawl.portal).alias("url")
        ).distinct()
        status_columns = {
            "page_kind": F.lit(kind),
            "missed": F.col("fetch_id").isNull(),
        }
        return _join_linked_pages(urls, target_pages, "left").withColumns(
            status_columns
        )

    booking_hrefs = listings.selectExpr("run_id", "explode(hrefs) AS href").where(
        "href <> ''"
    )
    centers = materialize(
        resolve_links("center", booking_hrefs, _extract_test_links(crawl.center_pages))
    )
    test_hrefs = centers.selectExpr("run_id", "explode(links.href) AS href")
    slots = resolve_links(
        "slot", test_hrefs, get_latest_successful_fetches(crawl.slot_pages)
    )
    return (
        centers.drop("links")
        .unionByName(slots)
        .select("page_kind", *PAGE_KEY, "missed")
    )


def compute_coverage(crawl: Crawl) -> DataFrame:
    """Count the listings, cards, linked center and slot pages, and missed pages per run."""
    listings = materialize(
        _extract_booking_links(crawl.listing_pages).select("run_id", "hrefs")
    )
    listing_counts = listings.selectExpr(
        "run_id", "1 AS listings", "array_size(hrefs) AS cards"
    )
    link_counts = _get_linked_pages(crawl, listings).selectExpr(
        "run_id",
        "int(page_kind = 'center') AS center_urls",
        "int(page_kind = 'center' AND missed) AS centers_missed",
        "int(page_kind = 'slot') AS test_urls",
        "int(page_kind = 'slot' AND missed) AS tests_missed",
    )
    counts = listing_counts.unionByName(
        link_counts, allowMissingColumns=True
    ).unionByName(crawl.listing_pages.select("run_id"), allowMissingColumns=True)
    totals = [F.sum(name).alias(name) for name in counts.columns if name != "run_id"]
    return counts.groupBy("run_id").agg(*totals).fillna(0)


def missed_pages(crawl: Crawl) -> DataFrame:
    """Return the ``page_kind``, ``run_id`` and ``url`` of each page a collector must refetch.

    Includes listings for which every attempt failed and linked pages with no successful fetch.
    """
    failed_listings = summarize_failed_fetches(crawl).where(
        "page_kind = 'listing' AND NOT recovered"
    )
    missed_links = _get_linked_pages(
        crawl, _extract_booking_links(crawl.listing_pages)
    ).where("missed")
    return failed_listings.select("page_kind", *PAGE_KEY).unionByName(
        missed_links.drop("missed")
    )
