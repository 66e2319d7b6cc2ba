"""A small dataset of the edge cases that the schemas allow. All data is synthetic, including the malformed JSON."""

import json
import random
from datetime import timedelta

from tests.railway import (
    make_timestamp,
    connection,
    make_jsonld_document,
    log_line,
    page_entry,
    page_path,
    report,
    station,
    station_entry,
)

LISTED_STOPS = ["A", "B", "C", "D", "E", "a", "É", "A ", "😀", "～"]
STOPS = [*LISTED_STOPS, "X", ""]
ROUTES = ["XP1", "XP2", "Ux3B", "bus4", "", "None"]
DELAYS = [0, 0, 0, 60, -60, 299.5, 300, 300.5, 900]
LABELS = ["low", "medium", "high", "High", ""]
USER_AGENTS = ["app/1", "app/2", "", "None", "UNKNOWN", "端末 'x'\\"]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(11)
    stored_connections = _make_connections(rng, days=[-9, -8, -1, 0])
    landed_connections = _make_connections(rng, days=[0, 1]) + rng.sample(
        stored_connections, 30
    )
    tables = {
        "rail_connections": stored_connections + _make_weekly_route(),
        "rail_stations": _make_stations(),
        "crowding_reports": _make_reports(rng, stored_connections),
        "timetable_pages": _make_pages(rng, landed_connections),
        "station_documents": _make_station_documents(),
        "feedback_lines": _make_log_lines(rng, landed_connections),
    }
    return tables | {
        "refetched_pages": _make_refetched_files(
            rng,
            _make_pages(rng, landed_connections),
            "page_json",
            page_path=page_path(make_timestamp("05:00")),
        ),
        "refetched_lines": _make_refetched_files(
            rng, tables["feedback_lines"], "line_json", line_no=1
        ),
    }


def _make_weekly_route() -> list[dict]:
    """Build a route that misses two of five Sundays (counted as a gap) and two of four Mondays (not a gap)."""
    days = [-43, -43, -42, -36, -21, -15]
    return [
        connection("A", "B", make_timestamp("23:59", day), "WK1", id=f"weekly/{n}")
        for n, day in enumerate(days)
    ]


def _make_refetched_files(
    rng: random.Random, files: list[dict], text_column: str, **new_key
) -> list[dict]:
    """Sample most of ``files``, give about half of them another file's content, and add one new file."""
    texts = [row[text_column] for row in files]
    refetched = [
        row | {text_column: rng.choice([row[text_column], rng.choice(texts)])}
        for row in files
        if rng.random() < 0.8
    ]
    return [*refetched, files[0] | new_key]


def _make_connections(rng: random.Random, days: list[int]) -> list[dict]:
    """Build runs that revisit stops, tie, overlap, and cross midnight and DST. A skewed run has a third of the rows."""
    rows = []
    run_specs = [
        (day, route, rng.randint(1, 14)) for day in days for route in ROUTES
    ] + [(days[-2], "HOT9", 110)]
    for day, route, length in run_specs:
        departure_time = make_timestamp(
            rng.choice(["01:50", "06:40", "06:55", "07:05", "11:45", "23:30"]), day
        )
        stop = "A"
        if route == "HOT9":
            departure_time = make_timestamp("06:30", day)
        for _ in range(length):
            arrival_stop = rng.choice(STOPS)
            travel_time = timedelta(
                minutes=rng.choice([-1, 0, 2, 5, 9]),
                seconds=rng.choice([0, 0, 0, 20.25]),
            )
            overrides = {
                "id": f"{rng.getrandbits(40):x}",
                "arrivaltime": departure_time + travel_time,
                "arrivaldelay": float(rng.choice(DELAYS)),
                "trip": rng.choice(["t1", "T2", " ", ""]),
                "load_seq": rng.randrange(100),
            }
            rows.append(
                connection(
                    stop,
                    arrival_stop,
                    departure_time,
                    route,
                    rng.choice(DELAYS),
                    **overrides,
                )
            )
            gap_minutes = (
                [0, 3, 5] if route == "HOT9" else [0, 3, 5, 5, 10, 15, 180, 181]
            )
            departure_time += timedelta(
                minutes=rng.choice(gap_minutes), seconds=rng.choice([0, 0, 0, 0, 0.5])
            )
            stop = arrival_stop if rng.random() < 0.8 else rng.choice(STOPS)
    coupled_rows = [
        row | {"id": f"{row['id']}/twin", "route": "XP7"} for row in rng.sample(rows, 8)
    ]
    return rows + coupled_rows


def _make_stations() -> list[dict]:
    names = [
        "Alder",
        "Twin",
        "Twin",
        "twin",
        "None",
        "St. Mary's, `Top`",
        "Écluse",
        "Alder ",
        "😀",
        "～",
    ]
    stations = [
        station(
            stop, name, country=str(n % 3), longitude=n * 1.25 - 3, latitude=50 + n / 7
        )
        for n, (stop, name) in enumerate(zip(LISTED_STOPS, names))
    ]
    return [*stations, station("unused")]


def _make_reports(rng: random.Random, connections: list[dict]) -> list[dict]:
    rows = [
        report(
            connection_row,
            rng.choice(LABELS),
            stationto=rng.choice(STOPS),
            useragent=rng.choice(USER_AGENTS),
        )
        for connection_row in rng.choices(connections, k=150)
    ]
    unmatched_overrides = [
        {"vehicle": "xp1"},
        {"traveldate": "7/10/2024"},
        {"traveldate": ""},
        {"stationfrom": "nowhere"},
    ]
    return [
        *rows,
        *[rows[n] | override for n, override in enumerate(unmatched_overrides)],
        *[rows[5]] * 60,
    ]


def _make_pages(rng: random.Random, connections: list[dict]) -> list[dict]:
    def make_entries() -> list:
        updated_rows = [
            row | {"departuredelay": rng.choice(DELAYS)}
            for row in rng.choices(connections, k=3)
        ]
        hot_key_rows = [
            connections[0] | {"departuredelay": rng.choice(DELAYS)} for _ in range(6)
        ]
        return list(
            map(
                page_entry,
                [*rng.choices(connections, k=10), *updated_rows, *hot_key_rows],
            )
        )

    valid_entry = page_entry(connections[1])
    overrides = [
        {"@id": None},
        {"departureTime": "2024-02-30T08:00:00"},
        {"arrivalTime": "2024-10-07 08:00:00", "departureDelay": ""},
        {"departureDelay": "NaN"},
        {"arrivalDelay": " 5"},
        {"departureDelay": None, "@id": "no prefix"},
        {"gtfs:trip": "t" * 256},
        {"gtfs:trip": "😀" * 255, "@id": "longest trip"},
    ]
    slots = [
        make_timestamp("01:00", 1) + timedelta(minutes=10 * n)
        for n in [*range(-300, -296), *range(170, 178)]
    ]
    json_by_path = {
        page_path(slot, feed): make_jsonld_document(*make_entries())
        for feed in ("north", "_so uth+%41")
        for slot in slots
    }
    malformed_pages = [
        None,
        "",
        " ",
        "<html>",
        make_jsonld_document(valid_entry)[:-9],
        make_jsonld_document(valid_entry) + "}",
        f"[{make_jsonld_document(valid_entry)}]",
        "{}",
    ]
    json_by_path |= {
        page_path(slot, "broken"): text
        for slot, text in zip(
            slots, [*malformed_pages, '{"@graph": {}}', make_jsonld_document()]
        )
    }
    json_by_path |= {
        page_path(slots[5], "faulty"): make_jsonld_document(
            *[valid_entry | override for override in overrides], None, 7, valid_entry
        ),
        page_path(slots[5] + timedelta(minutes=3)): make_jsonld_document(
            *make_entries()
        ),
        page_path(slots[6]) + ".tmp": make_jsonld_document(*make_entries()),
        page_path(slots[7]).rpartition("/")[2]: make_jsonld_document(*make_entries()),
        "north/connections/2024-13-01T00-00.json": make_jsonld_document(
            *make_entries()
        ),
    }
    return [
        {
            "page_path": path,
            "landed_at": make_timestamp("09:00", 2)
            + timedelta(minutes=rng.randrange(9)),
            "page_json": text,
        }
        for path, text in json_by_path.items()
    ]


def _make_station_documents() -> list[dict]:
    first, second, *others = map(station_entry, _make_stations()[:-2])
    json_by_feed = {
        "east": make_jsonld_document(
            first | {"longitude": "4,5"},
            second | {"name": "L'Autre"},
            second,
            *others,
            {"@id": "only"},
        ),
        "west": make_jsonld_document(
            first, second | {"name": "Later"}, station_entry(station("X", "n" * 255))
        ),
        "lost": None,
        "cut": make_jsonld_document(first)[:40],
    }
    json_by_path = {
        f"{feed}/stations/stations.json": text for feed, text in json_by_feed.items()
    }
    for n, nonstandard_path in enumerate(
        [
            "eu/region-1/stations/stations.json",
            "_list.txt",
            page_path(make_timestamp("08:00")),
            "",
        ]
    ):
        json_by_path[nonstandard_path] = make_jsonld_document(
            station_entry(station(f"elsewhere {n}"))
        )
    return [
        {"document_path": path, "document_json": text}
        for path, text in json_by_path.items()
    ]


def _make_log_lines(rng: random.Random, connections: list[dict]) -> list[dict]:
    reports = _make_reports(rng, connections)
    valid_line = log_line(reports[0])
    invalid_lines = [
        log_line(reports[0], vehicle=None),
        json.dumps(json.loads(valid_line) | {"post": "gone", "querytime": "now"}),
    ]
    lines = [
        *map(log_line, reports),
        *invalid_lines,
        None,
        "",
        " ",
        valid_line[:-1],
        valid_line + valid_line,
        f"[{valid_line}]",
        "null",
        f"{valid_line}\r",
    ]
    rng.shuffle(lines)
    return [{"line_no": 3 * n, "line_json": line} for n, line in enumerate(lines)]
