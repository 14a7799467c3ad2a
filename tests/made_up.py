"""Generate small input tables with edge cases. Names, addresses and corrupt data are synthetic."""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from html import escape
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq

PORTAL = "https://slots.example/"

_MASTER_DDL = (
    "appointment_timestamp string, center_age_group string, center_id bigint, "
    "test_type string, grab_timestamp string"
)
_FETCH_DDL = "url string, fetched_at timestamp_ntz, status_code int, html string"
SCHEMAS = {
    "appointments": _MASTER_DDL,
    "spring_appointments": _MASTER_DDL,
    "centers": "grab_timestamp string, center_age_group string, center_id bigint, "
    "center_name string, center_web string, center_latitude double, center_longitude double, "
    "center_address string, center_appointments_url string",
    "run_files": "file_path string, modified_at timestamp_ntz, content string",
    "listing_pages": "fetch_id bigint, run_id bigint, run_time timestamp_ntz, "
    f"age_group string, {_FETCH_DDL}",
    "center_pages": f"fetch_id bigint, run_id bigint, run_time timestamp_ntz, {_FETCH_DDL}",
    "slot_pages": f"fetch_id bigint, run_id bigint, run_time timestamp_ntz, {_FETCH_DDL}",
    "towns": "town_id bigint, town_name string, latitude double, longitude double, "
    "population bigint",
}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

START = datetime(2024, 10, 20, 6)
LABELS = ["Draw", "draw", "Dra\xa0w", 'Curve; "long" <b> & 5%', " Prélèvement ", "Iron"]
CENTER_IDS = [1, 2, 3, 4, 5, 6, 7, -8, 5_000_000_009]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-10-22",
    "2024-10-22 9:05",
    " 2024-10-22 09:05",
    "2024-10-22 09:05:00",
    "2024-10-22T09:05",
    "2024-10-22 24:00",
    "2024-11-31 09:00",
    "2023-02-29 09:00",
    "22/10/2024 09:05",
]
# Covers both DST transitions, the time that a nonexistent local time resolves to,
# overnight slots during DST, and midnights.
EDGE_CASE_SLOTS = [
    "2024-10-19 09:00",
    "2024-10-25 00:00",
    "2024-10-25 00:30",
    "2024-10-25 11:00",
    "2024-10-26 00:00",
    "2024-10-27 00:59",
    "2024-10-27 01:00",
    "2024-10-27 01:30",
    "2024-10-27 02:00",
    "2025-03-30 01:30",
    "2025-03-30 02:30",
]


def make_arrow_table(table_name, rows):
    """Build an Arrow table from ``rows`` using the schema of input table ``table_name``."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(output_dir, tables):
    """Write all input tables to ``output_dir`` as Parquet; any not in ``tables`` are empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def header(table_name):
    """Return the CSV header fields for input table ``table_name``."""
    return [
        column.split()[0].replace("_", " ")
        for column in SCHEMAS[table_name].split(", ")
    ]


def to_csv_text(rows, line_terminator="\n"):
    """Serialize ``rows`` in the semicolon-delimited CSV format used by run files."""
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";", lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue()


def generate_edge_case_tables(seed):
    """Generate input tables for about 200 runs.

    The latest runs and a few earlier ones are stored as run files pending ingestion.
    """
    rng = random.Random(seed)
    run_times = {
        START + timedelta(minutes=30 * rng.randrange(48 * 24)) for _ in range(220)
    }
    run_times = sorted(
        run_times | {datetime(2024, 10, 27, 0, 30), datetime(2024, 10, 27, 1, 30)}
    )
    listings = _generate_listings(rng, run_times)
    cards = _generate_cards(rng, run_times)
    late_runs = rng.sample(run_times[1:-8], 5) + run_times[:1]
    ingested_runs = [
        run_time for run_time in run_times[:-8] if run_time not in late_runs
    ]
    pending_runs = run_times[-8:] + late_runs + rng.sample(ingested_runs, 3)
    return {
        "appointments": _build_master_rows(
            rng, [listings[run_time] for run_time in ingested_runs]
        ),
        "centers": [card for run_time in ingested_runs for card in cards[run_time]],
        "run_files": _generate_run_files(rng, pending_runs, listings, cards),
        "towns": [
            (12, "Twinby", 52.0, -1.0, 900),
            (11, "Twinby Magna", 52.0, -1.0, 5000),
            (13, "Northam", 53.1, -1.2, 700),
            (14, "Farside", -41.0, 179.9, 10),
        ],
        **_pages(rng),
        "spring_appointments": _build_master_rows(
            rng,
            [
                _simulate_per_center_collectors(rng, listings[run_time], run_time)
                for run_time in run_times
            ],
        ),
    }


def _simulate_per_center_collectors(rng, rows, run_time):
    """Offset one run's timestamps by center to simulate independent collectors, occasionally
    dropping rows to simulate truncated pages."""
    sampled_rows = rows[::3] if rng.random() < 0.1 else rows
    return [
        (*row[:4], _format_minute(run_time + timedelta(minutes=7 * row[2] % 29)))
        for row in sampled_rows
    ]


def _format_minute(timestamp):
    return timestamp.strftime("%Y-%m-%d %H:%M")


def _generate_listings(rng, run_times):
    """Generate master table rows keyed by run time.

    A (center, test type) series may start late, end early, miss runs or have multi-day gaps.
    """
    listings = {run_time: [] for run_time in run_times}
    series = [
        (c, t) for c in CENTER_IDS for t in rng.sample(LABELS, rng.choice([1, 1, 2, 4]))
    ]
    for series_index, (center_id, test_type) in enumerate(series):
        gap_start = (
            rng.randrange(len(run_times)) if series_index % 3 == 1 else len(run_times)
        )
        active_runs = [
            ts
            for ts in run_times[:gap_start] + run_times[gap_start + 90 :]
            if rng.random() < 0.85
        ]
        active_runs = active_runs[40:] if series_index % 5 == 4 else active_runs
        slots = [
            START + timedelta(minutes=30 * rng.randrange(48 * 34)) for _ in range(25)
        ]
        slots += map(datetime.fromisoformat, rng.sample(EDGE_CASE_SLOTS, 8))
        horizon_days = rng.choice([4, 9, 200])
        booking_probability = rng.uniform(0.005, 0.05)
        for slot in slots:
            is_open = True
            removal_delay = timedelta(hours=rng.choice([0, 0, 50]))
            for run_time in active_runs:
                if (
                    slot.date() - run_time.date()
                ).days <= horizon_days and run_time <= slot + removal_delay:
                    is_open ^= rng.random() < (booking_probability if is_open else 0.01)
                    if is_open:
                        age_group = "child" if center_id % 3 == 0 else "adult"
                        listings[run_time].append(
                            (
                                _format_minute(slot),
                                age_group,
                                center_id,
                                test_type,
                                _format_minute(run_time),
                            )
                        )
    listings[run_times[50]].append(
        ("2025-01-06 09:00", None, 77, "Only future", _format_minute(run_times[50]))
    )
    listings[run_times[51]].append(
        ("2024-10-01 09:00", "adult", 78, "Only stale", _format_minute(run_times[51]))
    )
    return listings


def _corrupt_row(rng, row):
    field_index = rng.randrange(5)
    value = rng.choice(
        {0: INVALID_TIMESTAMPS, 1: [None, "adult"], 4: INVALID_TIMESTAMPS}.get(
            field_index, [None]
        )
    )
    return (*row[:field_index], value, *row[field_index + 1 :])


def _build_master_rows(rng, runs):
    """Concatenate all runs and add duplicate, corrupt and out-of-order rows.

    One row is repeated until it makes up a third of the output.
    """
    rows = [row for run in [runs[0], *runs] for row in run]
    rows += [_corrupt_row(rng, row) for row in rng.sample(rows, 300)]
    rows += [(*header("appointments")[:2], None, *header("appointments")[3:])] * 2
    rows += [
        ("2024-10-22 09:00", "adult", 79, "Two\nlines", rows[0][4]),
        ("x", "", 80, None, ""),
    ]
    rows += [rows[500]] * (len(rows) // 2)
    arrival_order = [
        rng.random() * len(rows) if rng.random() < 0.02 else n for n in range(len(rows))
    ]
    return [
        row for _, row in sorted(zip(arrival_order, rows), key=lambda pair: pair[0])
    ]


def _generate_cards(rng, run_times):
    """Generate center card rows keyed by run time.

    Includes attributes that change and revert, duplicates and invalid coordinates.
    """
    cards = {run_time: [] for run_time in run_times}
    bad_coords = [
        (None, -1.0),
        (math.nan, -1.0),
        (54.0, -2.5),
        (95.0, -1.0),
        (52.0, 200.0),
    ]
    for center_id in [*CENTER_IDS[1:], 90, None]:
        base_coords = (52 + rng.random(), -1 - rng.random())
        variants = [(f"Clinic {center_id}", "https://web.example/", *base_coords)] * 6
        variants += [
            (None, None, *base_coords),
            (' Café; "B" ', None, *rng.choice(bad_coords)),
        ]
        variants += [
            (f"Annex {center_id}", None, base_coords[0] + 0.01, base_coords[1])
        ]
        for run_time in (
            run_times[-8:] if center_id == 2 else run_times[::4] + run_times[-8:]
        ):
            for card in rng.sample(variants, rng.choice([1, 1, 1, 2])):
                timestamp = (
                    _format_minute(run_time)
                    if rng.random() < 0.97
                    else rng.choice(INVALID_TIMESTAMPS[1:])
                )
                link = f"{PORTAL}choose.php?id={center_id}"
                cards[run_time].append(
                    (timestamp, "adult", center_id, *card, "1 Made-up Row", link)
                )
    return cards


def _generate_run_files(rng, run_times, listings, cards):
    files = []
    for run_index, run_time in enumerate(run_times):
        timestamp = run_time.strftime("%Y-%m-%d-%H-%M-07")
        run_dir = f"portal {run_index % 2}/RUNS/RUN-{timestamp}"
        rows = listings[run_time] + [
            _corrupt_row(rng, row) for row in listings[run_time][:3]
        ]
        appointments_csv = _render_run_file(
            rng, header("appointments"), rows, run_index
        )
        centers_csv = _render_run_file(
            rng, header("centers"), cards[run_time], run_index
        )
        contents = {
            f"{run_dir}/appointments-{timestamp}.csv": appointments_csv,
            f"{run_dir}/centers-{timestamp}.csv": centers_csv,
            f"{run_dir}/logfile-{timestamp}.log": "collector awake\n",
        }
        if run_index == 0:
            filenames = [
                "copy-of-appointments.csv",
                "appointments.csv.tmp",
                "Appointments.CSV",
            ]
            paths = [
                f"{run_dir}/{name}" for name in [*filenames, "old/appointments.csv"]
            ]
            paths += [
                "p/RUNS/DATA-1/appointments.csv",
                "RUN-2024-02-30-00-00-00/appointments.csv",
            ]
            contents |= dict.fromkeys(paths, appointments_csv)
            contents[f"{run_dir}/empty-appointments.csv"] = ""
            contents[f"{run_dir}/bare-appointments.csv"] = ";".join(
                header("appointments")
            )
        modified_at = START + timedelta(days=30, minutes=rng.randrange(9999))
        files += [(path, modified_at, content) for path, content in contents.items()]
    return files


def _render_run_file(rng, column_names, rows, run_index):
    lines = [column_names, *map(list, rows), column_names]
    layout = run_index % 8
    if layout == 1:
        lines = [line[::-1] for line in lines]
    elif layout == 2:
        lines = [[line_index or "", *line] for line_index, line in enumerate(lines)]
    elif layout == 3:
        lines = [[*line, "collector"] for line in lines]
    elif layout == 4:
        lines = [line[:1] + line[3:] for line in lines]
    ragged_lines = [[], rng.choice(lines)[:2], [*rng.choice(lines), "?"]]
    text = to_csv_text(
        [lines[0], *ragged_lines, *lines[1:]], "\r\n" if run_index % 3 == 0 else "\n"
    )
    return text.rstrip() if run_index % 2 else text


def _pages(rng):
    """Generate four runs of page fetches with failures, retries, duplicate cards and missing links.

    Each run is repeated twice, hours later, with some slot times changed.
    """
    tables = {"listing_pages": [], "center_pages": [], "slot_pages": []}

    def simulate_fetch(table_name, run_id, href, render, *age_group):
        run_time = START + timedelta(hours=run_id // 2, seconds=59)
        status_sequences = [[200]] * 5 + [
            [],
            [500],
            [None, 200],
            [200, 200],
            [200, 404],
        ]
        for status in (
            [503]
            if run_id == 3
            else rng.choice(status_sequences[:1] if age_group else status_sequences)
        ):
            body = (
                render()
                if rng.random() < 0.9
                else rng.choice([None, "", "<p>Stand by</p>"])
            )
            row = (run_id, run_time, *age_group, PORTAL + href, run_time, status, body)
            tables[table_name].append((len(tables[table_name]) + 1, *row))

    hrefs = [
        f"choose.php?src=list&id={center_id}"
        for center_id in [*CENTER_IDS, "tbc", 10**20]
    ]
    for run_id in range(4):
        for group in ("adult", "child"):
            simulate_fetch(
                "listing_pages",
                run_id,
                group,
                lambda: generate_listing_page(rng, hrefs),
                group,
            )
        for href in hrefs:
            links = [f"{href}&type={type_id}" for type_id in range(3)]
            simulate_fetch(
                "center_pages", run_id, href, lambda: generate_center_page(rng, links)
            )
            for link in links:
                simulate_fetch(
                    "slot_pages", run_id, link, lambda: generate_slot_page(rng)
                )
    for rows in tables.values():
        for (_, run_id, run_time, *other_fields, body), repeat in product(rows, (1, 2)):
            updated_body = body and body.replace("TBC", f"1{repeat}:00").replace(
                "9:30", "09:30"
            )
            rerun_time = run_time + timedelta(hours=5 * repeat)
            rows.append(
                (
                    len(rows) + 1,
                    run_id + 4 * repeat,
                    rerun_time,
                    *other_fields,
                    updated_body,
                )
            )
    return tables


def _render_element(rng, tag, *content, **attributes):
    """Render an HTML element with randomized case, quoting, spacing and attribute order."""
    rendered_attrs = []
    for name, value in attributes.items():
        name = rng.choice([str.lower, str.upper])(name.strip("_").replace("_", "-"))
        can_omit_quotes = value.replace("-", "").replace(":", "").isalnum()
        quote = rng.choice(['"', "'", ""] if can_omit_quotes else ['"', "'"])
        rendered_attrs.append(
            f"{name}{rng.choice(['=', '=', ' = '])}{quote}{escape(value)}{quote}"
        )
    decoy_attrs = [
        "hidden",
        'data-time-zone="local"',
        "data-class='search-result row'",
        "title=\"class='col-sm-8' href='no' data-time='no'\"",
        "data-tip='<div><!-- <li data-time=\"no\"> a > b'",
    ]
    if rng.random() < 0.15:
        rendered_attrs.append(rng.choice(decoy_attrs))
    rng.shuffle(rendered_attrs)
    start_tag = rng.choice([" ", "\n  "]).join(
        [rng.choice([tag, tag.upper()]), *rendered_attrs]
    )
    return (
        f"<{start_tag}>{''.join(content)}</{rng.choice([tag, tag.upper(), tag + ' '])}>"
    )


def _wrap_markup(rng, markup):
    for _ in range(rng.choice([0, 0, 1, 2, 40])):
        markup = f"<div>{markup}</div><div></div>"
    return markup


def _render_page(rng, main_markup, decoy_markup):
    hidden = f"<!-- {decoy_markup} --><SCRIPT>var x = `{decoy_markup}`;</script>"
    return f"<!DOCTYPE html><html><body>1 < 2{hidden}{_wrap_markup(rng, main_markup)}{hidden}</body></html>"


def generate_listing_page(rng, hrefs):
    """Generate a listing page with cards for some of ``hrefs``; any card field may be missing."""

    def maybe_omit(markup):
        return markup if rng.random() < 0.85 else ""

    def render_card():
        name = rng.choice(
            ["", " Caf&eacute; <small>&amp; Care</small>", "&#x27;&#150;&bogus; &"]
        )
        coords = rng.choice(
            ["'52.5','-1.25'", " '52.5' , '-1.25' ", "'', ''", "'north','1e1'"]
        )
        address = rng.choice(
            ["\n <i></i> 1 Row,\n Twinby&nbsp;\n", "", "2 &quot;Lane&quot;; &lt;b&gt;"]
        )
        details = [
            maybe_omit(_render_element(rng, "h3", name)),
            _render_element(rng, "a", "anchor", name="top"),
            maybe_omit(
                _render_element(
                    rng, "a", "Web", href=rng.choice(["", "https://web.example/?a&b"])
                )
            ),
            maybe_omit(
                _render_element(
                    rng, "button", address, onclick=f"goToAddress({coords})"
                )
            ),
        ]
        links = maybe_omit(
            _render_element(rng, "a", "Book", href=rng.choice(hrefs))
            + "<a href='help'>?</a>"
        )
        column_class = "search-result-content col-md-3"
        details = [_wrap_markup(rng, detail) for detail in details]
        sections = [
            maybe_omit(
                _render_element(rng, "div", *details, class_=f"{column_class} col-xs-6")
            ),
            _render_element(
                rng, "div", "<h3>Hours</h3><a href='hours'>See</a>", class_=column_class
            ),
            maybe_omit(
                _render_element(
                    rng, "div", links, class_=f"{column_class} col-xs-12 col-lg-4"
                )
            ),
        ]
        rng.shuffle(sections)
        css_class = "search-result " + rng.choice(["row"] * 5 + [" row ", "row ad"])
        return _render_element(rng, "div", *sections, class_=css_class)

    return _render_page(
        rng,
        "".join(_wrap_markup(rng, render_card()) for _ in range(rng.randint(4, 9))),
        render_card(),
    )


def generate_center_page(rng, links):
    """Generate a center page whose first menu contains some of ``links``."""

    def render_tile(nested=""):
        label = escape(rng.choice([*LABELS, "Cancel Appointment", ""]))
        heading = _render_element(
            rng, "h4", rng.choice(["%s", "\n <b>%s</b> "]) % label
        )
        link = _render_element(rng, "a", heading, href=rng.choice(links))
        content = rng.choice(
            [link] * 5 + [heading, _render_element(rng, "a", "?", href=links[0])]
        )
        css_class = rng.choice(
            ["col-sm-8", "tile col-sm-8", "col-sm-8 wide", "col-sm-80"]
        )
        return _render_element(rng, "div", nested, content, class_=css_class)

    def render_menu():
        tiles = (
            render_tile(render_tile() if rng.random() < 0.2 else "")
            for _ in range(rng.randint(0, 4))
        )
        return _render_element(rng, "div", *tiles, class_="container text-center")

    return _render_page(
        rng,
        f"<div class='container'>{render_tile()}</div>{render_menu()}{render_menu()}",
        render_menu(),
    )


def generate_slot_page(rng):
    """Generate a slot page with a timetable and decoy items outside it."""

    def render_item():
        if rng.random() < 0.1:
            return _render_element(rng, "li", "More", class_="note")
        return _render_element(
            rng, "li", "x", data_time=rng.choice(["09:00", "9:30", "TBC", "a&b", ""])
        )

    def render_day():
        date_attrs = (
            {"data_date": f"2024-11-0{rng.randint(1, 3)}"} if rng.random() < 0.9 else {}
        )
        items = _wrap_markup(
            rng, "".join(render_item() for _ in range(rng.randint(0, 4)))
        )
        css_class = rng.choice(
            ["timescreen-day", "col timescreen-day", "timescreen-day-title"]
        )
        title = "<div class=timescreen-day-title>1</div>"
        return _render_element(rng, "div", title, items, class_=css_class, **date_attrs)

    def render_timetable():
        days = (render_day() + render_item() for _ in range(rng.randint(0, 4)))
        return _render_element(rng, "div", *days, id="timescreen")

    return _render_page(
        rng,
        f"{render_day()}{render_timetable()}{render_day()}{render_timetable()}",
        render_timetable(),
    )
