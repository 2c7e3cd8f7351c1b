"""Small edge-case input tables. All rows and malformed lines are synthetic."""

import math
import random
from datetime import datetime, timedelta

from spokeflow.operators.features import FEATURES
from spokeflow.sources.schemas import (
    RIDE_COLUMNS,
    WEATHER_FEED,
    WEATHER_VALUE_COLUMNS,
    ZONES,
)
from tests.support import HOUR, ride, utc

_BOUNDARY_TIMES = [
    "2023-03-12 01:30",
    "2023-07-31 19:30",
    "2023-08-31 19:30",
    "2023-09-30 23:30",
    "2023-11-05 00:30",
]
_DURATIONS_SECONDS = [
    -1,
    0,
    0.4,
    1,
    600,
    900,
    900.000001,
    2400,
    3600,
    7200,
    86_400,
    86_400.9,
    86_401,
]
_STATION_IDS = ["1001.05"] * 6 + [
    "3001.10",
    "3001.1",
    "x026",
    "X026",
    "X026 ",
    "",
    "é",
    "😀",
    "～",
    None,
]
_STATION_NAMES = [
    "Elm St",
    " elm  ST",
    "Café",
    "Café",
    'The "Pier", N\\S',
    "É",
    "é",
    "",
    "  ",
    None,
]
_NUMERIC_COORDINATES = [
    "40.7",
    "40.70",
    " 40.75 ",
    "+4.08e1",
    ".5",
    "41.",
    "0",
    "-74",
    "95",
]
_MALFORMED_COORDINATES = [
    "n/a",
    "NaN",
    "Infinity",
    "40,7",
    "",
    "1e999",
    "40.7d",
    "0x1p3",
    None,
]
_WEATHER_CATEGORIES = ["Clear", "Clear", "Clear", "Rain", "rain", " Rain", "", None]
_WEATHER_DESCRIPTIONS = [
    "rain, at times",
    ' "so-called" haze ',
    "two\r\nlines",
    "back\\slash",
    "雨",
    "",
    None,
]
_WEATHER_MEASUREMENTS = [0.0, 1.5, -3.25, 10_000.0, None, None]
_CENTRES = [(27, 1, 0), (3, -1, 0), (9, 41, 41), (8, 41, 41), (5, -74, 40)]

REQUEST_TEXTS = [
    "2023-09-29T12:00Z",
    "2023-09-29t12:00:00z",
    "2023-09-29T08:00:00.000-04:00",
    "2023-09-29T17:30:00.000000999 05:30",
    "2023-09-29T11:30-00:30",
    "2023-09-30T06:00+18:00",
    "2023-09-29T12:00:00.123456789Z",
    "2023-09-29T12:00+18:01",
    "2023-09-29T12:00:00",
    "2023-09-29 12:00:00Z",
    "2023-09-29T24:00Z",
    "2023-09-29T12:00:60Z",
    "2023-09-29T12:00.5Z",
    "2023-09-29T12:00:00.Z",
    "2023-09-29T12:00:00.1234567890Z",
    "2023-09-29T12:00+0000",
    "2023-09-29T12:00Z\n",
    "2023-02-29T12:00Z",
    "２０２３-09-29T12:00Z",
    "",
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "trips": _make_trips(rng),
        "trip_lines": _make_archive(RIDE_COLUMNS, _make_ride_lines(rng)),
        "weather_obs": _make_weather_readings(rng),
        "weather_lines": _make_archive(WEATHER_FEED.names, _make_weather_lines(rng)),
        "zone_hours": _make_series(rng),
        "zone_centres": [dict(zip(ZONES.names, zone)) for zone in _CENTRES],
        "map_requests": _make_requests(),
        "forecast_trees": make_malformed_trees(rng),
        "drifting_hours": _make_series(rng),
    }


def _make_trips(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(500):
        start = datetime.fromisoformat(rng.choice(_BOUNDARY_TIMES))
        start += timedelta(
            minutes=5 * rng.randrange(30), seconds=rng.choice([0, 0, 0.7])
        )
        row = ride(start, None, rng.choice(_STATION_IDS), rng.choice(_STATION_IDS))
        row["ride_id"] = rng.choice([f"R{rng.randrange(250)}"] * 20 + [""])
        row["ended_at"] = start + timedelta(seconds=rng.choice(_DURATIONS_SECONDS))
        row["delivery"] = rng.choice([202303, 202308, 202311])
        for side in ("start", "end"):
            if rng.random() < 0.03:
                row[f"{side}_station_name"] = rng.choice(_STATION_NAMES)
            for axis in ("lat", "lng"):
                row[f"{side}_{axis}"] = rng.choice(
                    _NUMERIC_COORDINATES + _MALFORMED_COORDINATES
                )
        if rng.random() < 0.3:
            row[rng.choice(RIDE_COLUMNS)] = None
        rows.append(row)
    redelivered = [{**row, "delivery": 202311} for row in rows[:30]]
    corrected = [{**row, "member_casual": None} for row in rows[30:60]]
    return rows + redelivered + corrected + [ride(origin="1001.05")] * 200


def _make_weather_readings(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(120):
        hour = (
            utc(rng.choice(_BOUNDARY_TIMES)).replace(minute=0)
            + rng.randrange(1, 9) * HOUR
        )
        row = {
            name: rng.choice([*_WEATHER_MEASUREMENTS, math.nan])
            for name in WEATHER_VALUE_COLUMNS
        }
        row.update(
            weather_main=rng.choice(_WEATHER_CATEGORIES),
            weather_description="fog, thick",
        )
        row["dt"] = int(hour.timestamp()) + rng.choice([0, 0, 0, 1, 1800])
        rows.append(row)
    return [*rows, *rows[:10], {"temp": 1.0}]


def _make_series(rng: random.Random) -> list[dict]:
    periods_by_zone = {
        27: [
            ("2023-07-30", 120),
            ("2023-08-30", 90),
            ("2023-09-14", 450),
            ("2023-11-04", 60),
        ],
        3: [("2023-03-11", 200), ("2023-09-28", 100)],
        5: [("2023-09-20", 320)],
        99: [("2023-09-29", 40)],
    }
    rows = []
    for zone_id, periods in periods_by_zone.items():
        times = [
            utc(day) + hour * HOUR for day, hours in periods for hour in range(hours)
        ]
        if zone_id == 27:
            times = [time for time in times if rng.random() > 0.03] + [
                times[60] + HOUR / 3
            ]
        for time in [*times, None]:
            row = {
                name: rng.choice(_WEATHER_MEASUREMENTS)
                for name in WEATHER_VALUE_COLUMNS
            }
            row.update(
                zone_id=zone_id, zone_lat=40.5, zone_lng=-73.0 - zone_id, time=time
            )
            row["weather_main"] = rng.choice(_WEATHER_CATEGORIES)
            row["weather_description"] = rng.choice(_WEATHER_DESCRIPTIONS)
            row.update(
                demand=rng.choice([0, 1, 2, 3, 4, 5, 90]), supply=rng.randrange(4)
            )
            if zone_id == 5:
                row.update(demand=3, supply=0, weather_main="Clear", wind_gust=None)
            rows.append(row)
    rng.shuffle(rows)
    return rows


def _make_requests() -> list[dict]:
    selections = [
        (9, 29, 8),
        (3, 12, 2),
        (11, 5, 1),
        (2, 29, 0),
        (13, 1, 0),
        (9, 29, 24),
        (9, None, 8),
    ]
    rows = [{"time_text": text} for text in [*REQUEST_TEXTS, None]]
    rows += [
        dict(zip(("pick_month", "pick_day", "pick_hour"), values))
        for values in selections
    ]
    rows += [{"time_text": "junk", "pick_month": 9, "pick_day": 29, "pick_hour": 8}]
    return [{"request_id": request_id, **row} for request_id, row in enumerate(rows)]


def _format_csv_line(rng: random.Random, values) -> str:
    texts = [
        "" if v is None else str(v).replace('"', "").replace("\\", "") for v in values
    ]
    return ",".join(
        f'"{text}"' if "," in text or rng.random() < 0.2 else text for text in texts
    )


def _make_ride_lines(rng: random.Random) -> list[str | None]:
    lines = [
        _format_csv_line(rng, [row[name] for name in RIDE_COLUMNS])
        for row in _make_trips(rng)[:300]
    ]
    valid = ",".join(str(ride()[name]) for name in RIDE_COLUMNS)
    invalid_times = ["2023-02-30 08:10:00", "2023-8-1 08:10:00", "2023-08-01 24:00:00"]
    invalid_times += [" ", "2023-08-01"]
    lines += [valid.replace("2023-08-01 08:10:00", text) for text in invalid_times]
    lines += [
        valid,
        valid,
        f"#{valid}",
        f" {valid} ",
        f"{valid},",
        valid[:60],
        "," * 12,
        "see note",
    ]
    return [*lines, ",".join(RIDE_COLUMNS), "", "   ", None]


def _make_weather_lines(rng: random.Random) -> list[str | None]:
    rows = _make_weather_readings(rng)
    rows += [
        {"dt": "1.6725E+09"},
        {"dt": 10**19},
        {"dt": "+7", "weather_id": 2**31, "temp": "1f"},
    ]
    rows += [
        {
            "dt": 0,
            "temp": "3,5",
            "visibility": "1e4",
            "weather_id": "8.0",
            "city_name": " X ",
        }
    ]
    lines = [
        _format_csv_line(rng, [row.get(name) for name in WEATHER_FEED.names])
        for row in rows
    ]
    return [
        *lines,
        f"{lines[0]},extra",
        "7200,short",
        ",".join(WEATHER_FEED.names),
        "",
        " ",
        None,
    ]


def _make_archive(columns, lines: list[str | None]) -> list[dict]:
    headers = {
        "top.csv": ",".join(columns),
        "2023/_a b/é.csv": "",
        "../up/x.csv.gz": lines[0],
    }
    return [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for file_index, (path, header) in enumerate(headers.items())
        for line_no, text in enumerate([header, *lines[file_index :: len(headers)]], 1)
    ]


def make_malformed_trees(rng: random.Random, num_trees: int = 12) -> list[dict]:
    """Generate unbalanced trees with missing nodes, unknown features, and null or NaN values."""
    rows = []
    for tree_no in range(num_trees):
        pending = [1]
        while pending:
            node = {"tree_no": 7 * tree_no, "node_no": pending.pop()}
            if node["node_no"] < 2 ** (tree_no % 9) and rng.random() < 0.95:
                node["feature"] = rng.choice([*FEATURES] * 4 + ["Hour"])
                node["threshold"] = rng.choice(
                    [-1, 0, 0.5, 1, 2, 3, 9.5] * 6 + [math.nan, None]
                )
                pending += [2 * node["node_no"], 2 * node["node_no"] + 1]
            else:
                node["leaf_value"] = rng.choice([rng.uniform(-1, 1)] * 9 + [None])
            if rng.random() < 0.98:
                rows.append(node)
    return rows
