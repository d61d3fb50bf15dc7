"""Small input tables that consist mostly of edge cases. All rows, including the corrupted ones, are synthetic.

In each table about a third of the rows share one key or are duplicates of one row.
"""

import json
import random
from datetime import datetime, timedelta

from kerbline.fields import CALENDAR_COLUMNS, LABEL_COLUMNS, REQUIRED_COLUMNS
from kerbline.plans.warehouse.model import DIMENSION_KEYS
from tests.support import NAN

ROAD_NAMES = [
    "Vía Ñu",
    "Vía Ñu",
    "VIA NU",
    "Vi\u0301a  N\u0303u ",
    "Calle Łęgo",
    "Calle ﬁn",
    'El "Alto", 2',
    "x" * 300,
]
MISSING_ROAD_NAMES = [None, "Sin nombre", "UNKNOWN", " "]
CATEGORIES = [
    "RAIN",
    "rain",
    " Rain\t",
    "\xa0fog\u2003",
    "FOG",
    "Niebla fría",
    'a "b", c',
    None,
    "nan",
    "y" * 260,
]
INJURIES = [
    "FATAL",
    " serious",
    "Minor\xa0",
    "NO INJURY",
    "NO INJURY",
    "POSSIBLE",
    "unclear",
    None,
    " ",
]
DATES = [
    "07/09/2023 01:05:00 PM",
    "7/9/2023 1:05:00 PM",
    "2023-07-09 13:05:00",
    "3/12/2023 2:30:00 AM",
    "1/1/2022 12:00:00 AM",
    "2/29/2024 12:59:59 PM",
    "2022-10-30 02:30:00",
    "2/30/2023 1:00:00 PM",
    "2023-07-09",
    "",
    None,
]
BASE_COORDINATES = (41.8, -47.9)
INVALID_COORDINATES = [
    (None, None),
    (NAN, NAN),
    (0.0, 0.0),
    (999.0, 999.0),
    (BASE_COORDINATES[0], None),
    BASE_COORDINATES[::-1],
    (85.0, 180.0),
]
TAG_VALUES = {
    "highway": ["primary", "primary", "residential", "", None],
    "name": ROAD_NAMES[:4] + [None],
    "surface": ["asphalt", "z" * 60],
    "lit": ["yes", "Yes", "no"],
    "oneway": ["yes", "no", "no", "-1"],
    "maxspeed": [
        "50",
        "30 mph",
        "35mph",
        "50;70",
        "none",
        "a 7.5\xa020",
        "150 MPH",
        None,
        None,
        None,
    ],
}
EDGE_CASE_TAG_KEYS = [
    "fixme",
    "FIXME",
    "addr:street",
    "a.b",
    "a b",
    "back`tick",
    "latitude",
    "road_name",
    "way_id",
    "",
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"\xff{}",
    b"{'a': 1}",
    b'{"a": 1',
    b"{} x",
    b"{},{}",
    b"[{}]",
    b"5",
    b"null",
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    pick = random.Random(5).choice
    return {
        "accidents": _assign_ids("seq", [_make_accident(pick) for _ in range(300)]),
        "accident_lines": _lines(pick),
        "road_points": _assign_ids("point_id", [_make_point(pick) for _ in range(80)]),
        "ways": _assign_ids(
            "way_id",
            [
                {"geometry": geometry, "tags": _make_tags(pick)}
                for geometry in _make_geometries()
            ],
        ),
        "tag_responses": _with_duplicates([_make_response(pick, i) for i in range(80)]),
        "accident_messages": _assign_ids(
            "message_id", [_make_message(pick) for _ in range(600)]
        ),
        "stored_labels": _make_stored_labels(),
        "stored_roads": _assign_ids(
            "road_id", [_make_stored_road(pick) for _ in range(60)]
        ),
        "stored_times": _assign_ids("time_id", _make_stored_times()),
        "stored_facts": _with_duplicates([_make_fact(pick, i) for i in range(120)]),
        "ways_revised": _assign_ids(
            "way_id",
            [
                {"geometry": geometry, "tags": _make_tags(pick)}
                for geometry in _make_geometries()[1:]
            ],
        ),
    }


def _with_duplicates(rows: list[dict]) -> list[dict]:
    return rows + [rows[1]] * (len(rows) // 2)


def _assign_ids(id_column: str, rows: list[dict]) -> list[dict]:
    """Add duplicates, assign non-contiguous IDs ranging from negative to beyond double precision, and shuffle."""
    rows = [
        row | {id_column: 3 * i - 5} for i, row in enumerate(_with_duplicates(rows))
    ]
    rows[-1][id_column] = 2**53 + 1
    random.Random(1).shuffle(rows)
    return rows


def _make_point(pick) -> dict:
    valid_coords = (
        BASE_COORDINATES[0] + 0.00021 * pick(range(-3, 18)),
        BASE_COORDINATES[1] + 0.00031 * pick(range(-3, 14)),
    )
    latitude, longitude = pick(
        [valid_coords, valid_coords, valid_coords, pick(INVALID_COORDINATES)]
    )
    return {
        "road_name": pick(ROAD_NAMES + MISSING_ROAD_NAMES),
        "latitude": latitude,
        "longitude": longitude,
    }


def _make_accident(pick) -> dict:
    return {
        **{
            name: pick(CATEGORIES * 3 + ["", "\t"])
            for name in (*LABEL_COLUMNS, "lighting_condition", "alignment")
        },
        **_make_point(pick),
        "most_severe_injury": pick(INJURIES),
        "crash_date": pick(DATES),
        "crash_hour": pick([13, 13, 13, 0, 2, 2, 23, 24, -1, None]),
        "crash_day_of_week": pick([1, 1, 7, 0, None]),
        "num_units": pick([1, 2, 2, 0, 99, None, 2**31 - 1]),
        "injuries_total": pick([0.0, -0.0, 1.0, NAN, None]),
        "injuries_unknown": 0,
        "damage_cost": pick([0.1, 1500.0, 1e12, None]),
        "remarks": pick(
            [None, None, "", 'a "b",\r\nc\\', "#\n\n", " NA ", '\\\\"\r', "w " * 20_000]
        ),
    }


def _make_geometries() -> list[list[dict] | None]:
    def vertex(north: float, east: float) -> dict:
        return {
            "lat": BASE_COORDINATES[0] + 0.001 * north,
            "lon": BASE_COORDINATES[1] + 0.001 * east,
        }

    streets = [
        [vertex(row, step), vertex(row, step + 1)]
        for row in range(4)
        for step in range(4)
    ]
    avenues = [
        [vertex(step, column), vertex(step + 1, column)]
        for column in (0, 2)
        for step in range(8)
    ]
    return [
        *streets,
        *avenues,
        streets[3][::-1],
        [vertex(-100, -100), vertex(100, 101)],
        [vertex(0.5, 0.5)],
        [vertex(1.5, 1.5), vertex(1.5, 1.5)],
        [
            vertex(2.5, 0),
            {"lat": None, "lon": 1.0},
            None,
            {"lat": NAN, "lon": NAN},
            vertex(2.5, 3),
        ],
        [vertex(-2, -2), vertex(-2, 7), vertex(7, 7), vertex(7, -2), vertex(-2, -2)],
        [{"lat": 84.9998, "lon": 179.997}, {"lat": 86.0, "lon": 179.0}],
        [],
        None,
    ]


def _make_tags(pick) -> list[tuple] | None:
    tags = [(key, pick(values)) for key, values in TAG_VALUES.items() if pick(range(8))]
    return pick(
        [tags] * 8
        + [[*tags, (pick(EDGE_CASE_TAG_KEYS), pick(["", "1", None]))]] * 8
        + [[], None]
    )


def _lines(pick) -> list[dict]:
    required = list(REQUIRED_COLUMNS)
    headers = [
        required,
        ["extra", *reversed(required), "extra", "num_units"],
        [f'"{name}"' for name in (*required, "alignment", "a, b")],
        [f"\ufeff{required[0]}", *required[1:], "lighting_condition", ""],
        ["Crash_Date", " crash_hour", *required[2:]],
        required[:3],
    ]
    field_values = [
        "2",
        "2",
        "-1",
        "2.0",
        "2.5",
        "two",
        "3000000000",
        "NA",
        '"null"',
        "",
        '""',
        " rain ",
        '"a ""b"", c"',
    ]
    lines = []
    for file_id, (header, num_records) in enumerate(
        zip(headers, (90, 20, 20, 20, 10, 0))
    ):
        file_lines = [",".join(header)]
        for _ in range(num_records):
            record = ",".join(
                pick(DATES[:-1] if "crash_date" in name else field_values)
                for name in header
            )
            file_lines.append(
                pick(
                    [record] * 8
                    + [
                        "",
                        " ",
                        record[:30],
                        record + ",1",
                        record + '"',
                        '"x"y,' + record,
                    ]
                )
            )
        lines += [
            {"line_id": 10 * i + file_id, "file_id": file_id, "line_text": text}
            for i, text in enumerate(file_lines)
        ]
    return lines[::-1]


def _make_response(pick, response_id: int) -> dict:
    tags = {
        key: pick([*values, 50, ["x"]])
        for key, values in TAG_VALUES.items()
        if pick(range(4))
    }
    body = json.dumps(
        {
            "version": 0.6,
            "elements": [{"id": 7, "tags": tags}, {"tags": {"highway": "second"}}],
        }
    )
    empty_bodies = [
        '{"elements": []}',
        '{"elements": [{}]}',
        '{"elements": [{"tags": {}}]}',
        '{"elements": [null, 1]}',
    ]
    malformed_bodies = [
        None,
        "",
        "<html>",
        body[:-3],
        body + "x",
        f"[{body}]",
        "{}",
        '{"elements": {"tags": {"a": "b"}}}',
    ]
    return {
        "response_id": response_id,
        "point_id": pick([1, 3 * pick(range(20)) - 5, 3 * pick(range(20)) - 5, -1000]),
        "fetched_at": datetime(2024, 11, pick([1, 2, 3]), pick([1, 2])),
        "status": pick([200] * 6 + [429, None]),
        "body": pick([body, body, pick(empty_bodies), pick(malformed_bodies)]),
    }


def _make_message(pick) -> dict:
    row = {
        **{
            name: pick(["RAIN", "FOG", "NAN", "FRÍA \U0001f9ca"] * 6 + [None, 5])
            for name in (*LABEL_COLUMNS, "alignment")
        },
        "row_id": pick(
            [pick(range(300)), pick(range(300)), 7, 2**63 - 1, 2**63, None, "7"]
        ),
        "crash_year": pick([2023] * 8 + [2023.0, 0, 10_000, None]),
        "crash_month_num": pick([3, 3, 3.0, 7, 2]),
        "crash_day": pick([9, 12, 12, 13, 30]),
        "crash_hour": pick([2, 8, 13, 13.0, 15, 22, 13.5, 24, "13", True]),
        "crash_day_of_week": pick([1, 1.0, None]),
        "num_units": pick([1, 2.0, 2**31, None, [2]]),
        "road_name": pick([*ROAD_NAMES[:3], None, {"name": "x"}]),
        "highway": pick(["primary", None]),
        "maxspeed": pick(["50", 50]),
        "maxspeed_kmh": pick([48.3, 50, None, "50"]),
        "lit_bin": pick([0, 1.0, 2]),
        "oneway_bin": pick([0, None]),
        pick(["Road_Name", "nested", ""]): {"row_id": 1},
    }
    text = json.dumps(
        {name: value for name, value in row.items() if pick(range(40))},
        ensure_ascii=pick([True, False]),
    )
    return {
        "sent_at": datetime(2025, 3, pick([8, 9]), 2)
        + timedelta(seconds=150 * pick(range(8))),
        "payload": pick(
            [text.encode()] * 8
            + [f" \n{text}\t".encode(), b"{}", pick(MALFORMED_PAYLOADS)]
        ),
    }


def _make_stored_labels() -> list[dict]:
    labels = ["RAIN", "FOG", "RAIN", "rain", "FATAL", "SERIOUS", "NAN", None, "Y" * 260]
    pairs = [(name, label) for name in LABEL_COLUMNS for label in labels]
    return [
        {"label_id": i, "dim_name": name, "label_text": label}
        for i, (name, label) in enumerate(pairs)
    ]


def _make_stored_road(pick) -> dict:
    return {
        "road_name": pick([*ROAD_NAMES[:4], ROAD_NAMES[-1], None, ""]),
        "highway_type": pick(["primary", None]),
        "surface": pick([None, None, None, "asphalt", "z" * 60]),
        "maxspeed_kmh": pick([48.3, 50.0, None, NAN]),
        "lit": pick([True, False, None]),
        "oneway": pick([False, None]),
    }


def _make_stored_times() -> list[dict]:
    days = [(2023, 7, 9), (2023, 3, 12), (2024, 2, 29), (None, None, None)]
    times = [
        (*day, hour, weekday)
        for day in days
        for hour in (2, 13, 24, None)
        for weekday in (1, None)
    ]
    return [dict(zip(CALENDAR_COLUMNS, time)) for time in times]


def _make_fact(pick, index: int) -> dict:
    random_keys = {key: pick([*range(45), 99, None]) for key in DIMENSION_KEYS}
    valid_keys = dict(zip(DIMENSION_KEYS, (40, pick([0, 2]), 9, 18, 27)))
    return {
        **random_keys,
        **pick([{}, valid_keys]),
        "id_fact": 2 * index if index else 2**53 + 1,
        "crash_date": pick(
            [
                datetime(2020, 3, 8, 2),
                datetime(2020, 3, 29, 2),
                datetime(2021, 1, 1),
                None,
            ]
        ),
        "num_units": pick([1, 2, None]),
        "road_id": pick([1, 3 * pick(range(90)) - 5, 3 * pick(range(90)) - 5, 0, None]),
        "time_id": pick([3 * pick(range(48)) - 5] * 4 + [0, None]),
    }
