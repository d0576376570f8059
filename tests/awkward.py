"""Generators for dirty raw tables. All names, readings and corrupted text are synthetic.

The data is skewed: one sensor and one site hold a third of the rows, and one timestamp is heavily
duplicated. Some timestamps fall in the test session's DST gap or at the limits of the date range.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from airshed.sources.tables import SHEET_CELLS
from tests.helpers import START, at, make_file_row, make_sensor_row, make_sheet_row

SITES = ["town", "Town", "vila são joão", 'the "old" port, east', "🌋", "ｚ"]
SENSORS = [
    None,
    "",
    " padded ",
    "é",
    "e\u0301",
    'a,"b"',
    "two\nlines",
    "back\\",
    "🌫",
    "ｚ",
]

UNPARSEABLE_TIMESTAMPS = [
    None,
    "",
    "Data/Hora",
    "2024",
    "2024-02-30 10:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01 10:00",
    "2024-01-01 10:00:00Z",
    " 2024-01-01 10:00:00",
    "2024-01-01 10:00:00.1234567",
    "0000-01-01 00:00:00",
]
EDGE_CASE_TIMESTAMPS = [
    *UNPARSEABLE_TIMESTAMPS,
    "0001-01-01 00:00:00",
    "1582-10-10 12:00:00",
    "1969-12-31 23:59:59.999999",
    "2024-03-10 02:30:00",
    "2024-11-03 01:30:00",
    "9999-12-31 23:59:59",
]
INVALID_NUMBERS = [None, "", "----", "NaN", "inf", "12,5"]
EDGE_CASE_NUMBERS = [*INVALID_NUMBERS, "1e2", "1e999", " 7 ", "-9999", "9999", "1d"]
EDGE_CASE_STATUSES = [None, "ok", "Ok ", "Calib", "NoData", "InVld", "Inv", "INVÁLIDO"]
EDGE_CASE_FLOATS = [None, math.nan, math.inf, -1.0, 0.0, 500.0, 501.0]


def _maybe_inject_edge_case(
    rng: random.Random, default: object, edge_cases: list, share: float = 0.06
) -> object:
    return rng.choice(edge_cases) if rng.random() < share else default


def _random_timestamp_string(rng: random.Random, timestamp: datetime) -> str | None:
    formatted = rng.choice(
        [
            str(timestamp),
            timestamp.isoformat(),
            timestamp.isoformat(" ", "milliseconds"),
        ]
    )
    return _maybe_inject_edge_case(rng, formatted, EDGE_CASE_TIMESTAMPS)


def _assign_ids_and_shuffle(
    rng: random.Random, rows: list[dict], id_col: str
) -> list[dict]:
    """Assign non-contiguous IDs in ``landed_at`` order and return the rows in random order."""
    rows.sort(key=lambda row: row["landed_at"])
    rows_with_ids = [row | {id_col: index * 70_001} for index, row in enumerate(rows)]
    return rng.sample(rows_with_ids, len(rows_with_ids))


def generate_sensor_rows(rng: random.Random, n_sessions: int = 150) -> list[dict]:
    rows = []
    for session in range(n_sessions):
        sensor = "busy" if session % 3 == 0 else rng.choice(SENSORS)
        site = rng.choice(SITES[:-1])
        timestamp = at(days=rng.randrange(0, 420, 15), minutes=rng.randrange(2880))
        aqi = 20.0
        for _ in range(rng.choice([1, 2, 8, 25])):
            timestamp += timedelta(seconds=rng.choice([0, 0.5, 30, 1800, 3600]))
            aqi = _maybe_inject_edge_case(
                rng, aqi, [5.0, 20.0, 21.0, 80.0, 300.0], share=0.2
            )
            weather_units = {
                "temperature": "°C",
                "humidity": "%",
                "wind_speed": " km/h",
            }
            weather_values = {
                name: f"{_maybe_inject_edge_case(rng, rng.randrange(10, 40), EDGE_CASE_NUMBERS)}{unit}"
                for name, unit in weather_units.items()
            }
            landed_at = timestamp + timedelta(
                days=_maybe_inject_edge_case(rng, 0, [1, 9, 200])
            )
            rows.append(
                make_sensor_row(
                    0,
                    _random_timestamp_string(rng, timestamp),
                    sensor,
                    site=site,
                    landed_at=landed_at,
                    **weather_values,
                )
                | {
                    "aqi": _maybe_inject_edge_case(rng, aqi, EDGE_CASE_FLOATS),
                    "pm25": _maybe_inject_edge_case(
                        rng, rng.randrange(400) / 10, EDGE_CASE_FLOATS
                    ),
                    "aqi_category": _maybe_inject_edge_case(
                        rng, "Bom", [None, "não encontrado", "error\r\n500"]
                    ),
                }
            )
    duplicate_rows = [
        make_sensor_row(0, START, "busy", aqi=n % 3 + 0.0, landed_at=at(days=n))
        for n in range(300)
    ]
    return _assign_ids_and_shuffle(rng, rows + duplicate_rows, "reading_id")


def generate_sheet_rows(rng: random.Random, n_periods: int = 50) -> list[dict]:
    rows = []
    for period in range(n_periods):
        site = "Town" if period % 3 == 0 else rng.choice(SITES[1:])
        timestamp = at(days=rng.randrange(0, 420, 15), hours=rng.randrange(24))
        pm25 = 15
        for _ in range(rng.choice([1, 7, 40])):
            timestamp += timedelta(
                hours=_maybe_inject_edge_case(rng, 1, [0, 5], share=0.15)
            )
            pm25 = _maybe_inject_edge_case(
                rng, pm25, [0, 2.5, 12, 15, 25, 31.3, 100, 500], share=0.3
            )
            cells = {
                name: (
                    _maybe_inject_edge_case(rng, "Ok", EDGE_CASE_STATUSES)
                    if name.endswith("_status")
                    else _maybe_inject_edge_case(
                        rng, rng.randrange(500) / 10, EDGE_CASE_NUMBERS
                    )
                )
                for name in SHEET_CELLS
            }
            cells["a_pm25"] = cells["b_pm25"] = _maybe_inject_edge_case(
                rng, pm25, EDGE_CASE_NUMBERS
            )
            cells["a_rain"] = _maybe_inject_edge_case(
                rng, 0, [None, 0.1, 0.2, 5, 20, 200], share=0.1
            )
            landed_at = timestamp.replace(hour=0) + timedelta(
                days=_maybe_inject_edge_case(rng, 1, [4, 150])
            )
            rows.append(
                make_sheet_row(
                    0,
                    _random_timestamp_string(rng, timestamp),
                    site,
                    landed_at=landed_at,
                    **cells,
                )
            )
    duplicate_rows = [
        make_sheet_row(0, START, "Town", a_pm25=n // 9, landed_at=at(days=n))
        for n in range(200)
    ]
    return _assign_ids_and_shuffle(rng, rows + duplicate_rows, "sheet_row_id")


def generate_training_sheet_rows(days: int = 130) -> list[dict]:
    """Generate dirty hourly rows where PM2.5 depends on site, hour of day and the previous hour."""
    rng = random.Random(11)
    rows = []
    for site, baseline in [("town", 6), ("vila são joão", 25)]:
        ar_noise = 0.0
        for hour in range(24 * days):
            ar_noise = 0.9 * ar_noise + rng.gauss(0, 0.15)
            pm25 = round(
                baseline * math.exp(ar_noise + 0.6 * math.sin(hour * math.tau / 24)), 1
            )
            cells = {
                "a_pm25": pm25,
                "a_no2": pm25 + rng.randrange(30),
                "a_co": 0.4,
                "a_rain": 0,
            }
            cells = {
                name: _maybe_inject_edge_case(rng, cell, INVALID_NUMBERS, 0.03)
                for name, cell in cells.items()
            }
            cells["a_pm25_status"] = _maybe_inject_edge_case(
                rng, "Ok", EDGE_CASE_STATUSES, 0.03
            )
            timestamp = _maybe_inject_edge_case(
                rng, at(days=150, hours=hour), UNPARSEABLE_TIMESTAMPS, 0.02
            )
            rows += [
                make_sheet_row(0, timestamp, site, **cells)
            ] * _maybe_inject_edge_case(rng, 1, [0, 2, 5])
    return _assign_ids_and_shuffle(rng, rows, "sheet_row_id")


def deliveries() -> list[dict]:
    sensor_header = "created_at,sensor_location,aqi,pm25"
    sensor_texts = [
        "",
        sensor_header,
        "\ufeff"
        + sensor_header
        + '\r\n2024-01-01 00:00:00,"a, ""b""",1e1,x\r\n\r\n,,\r\n',
        'pm25,"aqi",aqi,extra,sensor_location,created_at\n1,2,3,4, s ,t,surplus\n5',
        "Created_at,sensor_location,aqi\n1,2,3\n",
        "\n" + sensor_header + "\n1,2,3,4",
    ]
    station_header = "Data/Hora;PM25 (ug/m3);Status PM25;Rain;PM25 (ug/m3);STATUS"
    station_texts = [
        "",
        "one\ntwo",
        "one\ntwo\nPM25;Status\n1;Ok",
        f"one\r\n\r\n{station_header}\r\n2024-01-01 01:00:00;5;Inv;0,2; 7 ;Ok\r\n\r\nMean;1\r\n",
        f"one\ntwo\n{station_header}\n{station_header}\n2024-01-01T02:00:00;5;\n2024-01-01 02:00:00",
    ]
    files = [("sensor", text) for text in sensor_texts] + [("other", "?")]
    files += [("station", text) for text in station_texts]
    return [
        make_file_row(file_id, text, feed, file_name=f"file{file_id % 4}.csv")
        for file_id, (feed, text) in enumerate(files)
    ]


def generate_dashboard_views(rng: random.Random) -> list[dict]:
    def sample_selection(options: list) -> list | None:
        return _maybe_inject_edge_case(
            rng, rng.choices(options, k=rng.randrange(6)), [None], share=0.15
        )

    return [
        {
            "view_id": view_id,
            "site": rng.choice([*SITES, None, "nowhere"]),
            "chosen_months": sample_selection([*range(-1, 14), None]),
            "chosen_sensors": sample_selection([*SENSORS, "busy", "unknown"]),
        }
        for view_id in range(60)
    ]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "sensor_readings": generate_sensor_rows(rng),
        "station_sheets": generate_sheet_rows(rng),
        "landed_files": deliveries(),
        "dashboard_views": generate_dashboard_views(rng),
    }
