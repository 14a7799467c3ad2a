"""Reference parser for portal pages, built on Python's HTMLParser, to validate the Spark jobs."""

import re
from collections import defaultdict
from datetime import UTC, datetime
from html.parser import HTMLParser
from itertools import pairwise
from xml.etree.ElementTree import Element, SubElement
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

from tests.made_up import PORTAL


class _TreeParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("page")]

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.open[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("br", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        SubElement(self.open[-1], "text").text = data


def _parse_html(html):
    parser = _TreeParser()
    parser.feed(html or "")
    parser.close()
    return parser.open[0]


def _find_all(parent, tag, test=lambda element: True):
    candidates = [] if parent is None else parent.iter(tag)
    return [
        element for element in candidates if element is not parent and test(element)
    ]


def _find_first(parent, tag, test=lambda element: True):
    return next(iter(_find_all(parent, tag, test)), None)


def _get_classes(element):
    return element.get("class", "").split()


def _match_classes(class_names):
    return lambda element: _get_classes(element) == class_names.split()


def _get_text(element):
    return None if element is None else "".join(element.itertext())


def _get_href(parent):
    link = _find_first(parent, "a", lambda element: "href" in element.attrib)
    return None if link is None else link.get("href")


def _parse_center_id(href):
    id_match = re.search(r"=(-?\d+)$", href or "")
    return int(id_match[1]) if id_match and abs(int(id_match[1])) < 2**63 else None


def _parse_float(text):
    try:
        return float(text.strip(" '"))
    except ValueError:
        return None


def cards(html):
    """Yield (id, name, website, latitude, longitude, address, booking URL) for each center card."""
    for card in _find_all(
        _parse_html(html), "div", _match_classes("search-result row")
    ):
        column_classes = "search-result-content col-md-3"
        details = _find_first(card, "div", _match_classes(f"{column_classes} col-xs-6"))
        href = _get_href(
            _find_first(
                card, "div", _match_classes(f"{column_classes} col-xs-12 col-lg-4")
            )
        )
        button = _find_first(details, "button")
        coordinates = (
            ","
            if button is None
            else button.get("onclick").partition("(")[2].rstrip(")")
        )
        yield (
            _parse_center_id(href),
            _get_text(_find_first(details, "h3")) or None,
            _get_href(details) or None,
            *map(_parse_float, coordinates.split(",")),
            (_get_text(button) or "").strip().replace("\n", "") or None,
            PORTAL + href if href else None,
        )


def links(html):
    """Yield (label, href) for each test link."""
    menu = _find_first(
        _parse_html(html), "div", _match_classes("container text-center")
    )
    for tile in _find_all(
        menu, "div", lambda element: "col-sm-8" in _get_classes(element)
    ):
        label = _get_text(_find_first(tile, "h4"))
        href = _get_href(tile)
        if (
            label is not None
            and href is not None
            and label.strip() != "Cancel Appointment"
        ):
            yield label.strip(), href


def slots(html):
    """Return (date, time) for each slot, or None if the page has no timetable."""
    timetable = _find_first(
        _parse_html(html), "div", lambda element: element.get("id") == "timescreen"
    )
    if timetable is None:
        return None
    return [
        (day.get("data-date"), item.get("data-time"))
        for day in _find_all(
            timetable, "div", lambda element: "data-date" in element.attrib
        )
        if "timescreen-day" in _get_classes(day)
        for item in _find_all(day, "li", lambda element: "data-time" in element.attrib)
    ]


def _read_fetches(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").sort_by("fetch_id").to_pylist()


def _read_successful_fetches(folder, table):
    return [
        fetch for fetch in _read_fetches(folder, table) if fetch["status_code"] == 200
    ]


def _read_latest_successful_fetches(folder, table):
    return {
        (fetch["run_id"], fetch["url"]): fetch
        for fetch in _read_successful_fetches(folder, table)
    }


def extract_test_links(folder):
    for page in _read_successful_fetches(folder, "center_pages"):
        for position, (label, href) in enumerate(links(page["html"]), 1):
            yield page["fetch_id"], position, page["run_id"], label, href, PORTAL + href


def extract_page_slots(folder):
    for page in _read_successful_fetches(folder, "slot_pages"):
        for position, slot in enumerate(slots(page["html"]) or [], 1):
            yield page["fetch_id"], position, page["run_id"], " ".join(slot)


def slot_page_counters(folder):
    for page in _read_successful_fetches(folder, "slot_pages"):
        parsed_slots = slots(page["html"])
        page_slots = parsed_slots or []
        counts = (
            len(page_slots),
            len(set(page_slots)),
            len({date for date, _ in page_slots}),
        )
        yield page["fetch_id"], page["run_id"], page[
            "url"
        ], parsed_slots is not None, *counts


def scrape_run_centers(folder):
    for page in _read_latest_successful_fetches(folder, "listing_pages").values():
        grab_timestamp = page["run_time"].strftime("%Y-%m-%d %H:%M")
        for position, card in enumerate(cards(page["html"]), 1):
            yield page["fetch_id"], position, grab_timestamp, page["age_group"], *card


def scrape_run_appointments(folder):
    center_pages = _read_latest_successful_fetches(folder, "center_pages")
    slot_pages = _read_latest_successful_fetches(folder, "slot_pages")
    for (run_id, _), page in _read_latest_successful_fetches(
        folder, "listing_pages"
    ).items():
        grab_timestamp = page["run_time"].strftime("%Y-%m-%d %H:%M")
        for center_id, *_, url in cards(page["html"]):
            for label, href in links(center_pages.get((run_id, url), {}).get("html")):
                for slot in (
                    slots(slot_pages.get((run_id, PORTAL + href), {}).get("html")) or []
                ):
                    yield " ".join(slot), page[
                        "age_group"
                    ], center_id, label, grab_timestamp


def _walk(folder):
    """Yield each run's ID, latest listings, cards, and linked and missed pages by page type."""
    listing_pages = _read_latest_successful_fetches(folder, "listing_pages")
    fetched = {
        page_type: _read_latest_successful_fetches(folder, f"{page_type}_pages")
        for page_type in ("center", "slot")
    }
    for run_id in {fetch["run_id"] for fetch in _read_fetches(folder, "listing_pages")}:
        listing_htmls = [
            page["html"] for page in listing_pages.values() if page["run_id"] == run_id
        ]
        center_cards = [card for html in listing_htmls for card in cards(html)]
        linked = {"center": {(run_id, card[-1]) for card in center_cards if card[-1]}}
        center_htmls = [
            fetched["center"][page_key]["html"]
            for page_key in linked["center"] & fetched["center"].keys()
        ]
        linked["slot"] = {
            (run_id, PORTAL + href) for html in center_htmls for _, href in links(html)
        }
        yield run_id, listing_htmls, center_cards, linked, {
            page_type: linked[page_type] - fetched[page_type].keys()
            for page_type in fetched
        }


def crawl_coverage(folder):
    for run_id, listing_htmls, center_cards, linked, missed in _walk(folder):
        page_key_sets = (
            keys_by_type[page_type]
            for page_type in ("center", "slot")
            for keys_by_type in (linked, missed)
        )
        yield run_id, len(listing_htmls), len(center_cards), *map(len, page_key_sets)


def missed_pages(folder):
    requested = {
        (fetch["run_id"], fetch["url"])
        for fetch in _read_fetches(folder, "listing_pages")
    }
    yield from (
        ("listing", *page_key)
        for page_key in requested
        - _read_latest_successful_fetches(folder, "listing_pages").keys()
    )
    for *_, missed in _walk(folder):
        yield from (
            (page_type, *page_key)
            for page_type in missed
            for page_key in missed[page_type]
        )


def _parse_to_utc(text, zone):
    """Strictly parse a local timestamp in ``zone`` and convert it to UTC; return None if invalid."""
    try:
        local_time = datetime.strptime(text or "", "%Y-%m-%d %H:%M")
    except ValueError:
        return None
    is_exact_format = f"{local_time:%Y-%m-%d %H:%M}" == text
    return (
        local_time.replace(tzinfo=zone).astimezone(UTC).replace(tzinfo=None)
        if is_exact_format
        else None
    )


def bookings_from_pages(folder):
    slots_by_series = defaultdict(lambda: defaultdict(set))
    for (
        raw_appointment,
        _,
        center_id,
        test_type,
        grab_timestamp,
    ) in scrape_run_appointments(folder):
        appointment = _parse_to_utc(raw_appointment, ZoneInfo("Europe/London"))
        if appointment and center_id is not None and test_type:
            slots_by_series[center_id, re.sub("[\r\n]", " ", test_type)][
                _parse_to_utc(grab_timestamp, UTC)
            ].add(appointment)
    for series_key, slots_by_run in slots_by_series.items():
        for previous_run_time, run_time in pairwise(sorted(slots_by_run)):
            for slot in slots_by_run[previous_run_time] ^ slots_by_run[run_time]:
                if slot >= run_time:
                    yield *series_key, slot, run_time, previous_run_time, (
                        "cancel" if slot in slots_by_run[run_time] else "book"
                    )
