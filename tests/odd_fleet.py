"""Generate a small synthetic fleet dataset with frequent ties, boundary values and malformed records.

Timestamps are drawn from a coarse grid so that they often coincide, readings fall exactly on thresholds, and the
log files are deliberately corrupted. The data is skewed: one vessel accounts for most of the rows.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wattwake.functions.readings import LOG_HEADER
from wattwake.settings import KNOTS_PER_METRE_PER_SECOND
from wattwake.sources.tables import SCHEMAS

Rows = list[tuple]

VESSELS = (1, 1, 1, 1, 2, 3)
# Just before a year boundary, just before New York's daylight saving gap, and a much later date.
TRIP_START_TIMES = (
    datetime(2023, 12, 31, 23, 40),
    datetime(2024, 3, 10, 1, 50),
    datetime(2024, 6, 30, 23, 50),
)
CLOCK_RESET_TIME = datetime(1, 1, 2)
MISSING_VALUES = (None, math.nan, math.inf, -math.inf)
BATTERY_PATHS = ("/Soc", "/Dc/0/Voltage", "/Dc/0/Current")
GPS_PATHS = (
    "/Position/Latitude",
    "/Position/Longitude",
    "/Speed",
    "/Speed/Backup",
    "/Altitude",
    "/Course",
)
SERVICES = (
    *["com.example.battery.main", "com.example.gps.mast"] * 4,
    "com.example.battery.aux",
    "com.example.gps",
    "com.example.gps.demo_1",
    "com.example.gps.demoX1",
    "com.example.settings",
    "com.example.Battery.main",
    "panel",
)
MONITOR_LIST = [
    ("com.example.battery", "/Soc", "soc", None),
    ("com.example.battery", "/Dc/0/Voltage", "voltage", None),
    ("com.example.battery", "/Dc/0/Current", "current", None),
    ("com.example.gps", "/Position/Latitude", "gps_lat", None),
    ("com.example.gps", "/Position/Longitude", "gps_lon", None),
    ("com.example.gps", "/Speed", "gps_speed", None),
    ("com.example.gps", "/Speed/Backup", "gps_speed", None),
    ("com.example.gps", "/Altitude", "altitude", None),
    ("com.example.settings", "/Soc", "", None),
    ("com.example.settings", "/Dc/0/Voltage", None, None),
]
IGNORED_SERVICES = [
    ("com.example.gps.demo_",),
    ("com.example.gps.demo_",),
    ("com.example.gps.demo_1",),
    ("nothing",),
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<struct<path:string,value:double,text:string>>": pa.list_(
        pa.struct({"path": pa.string(), "value": pa.float64(), "text": pa.string()})
    ),
}


def make_tables(seed: int = 7) -> dict[str, Rows]:
    """Generate rows for all ten input tables, keyed by table name."""
    rng = random.Random(seed)
    log = _make_sensor_log(rng)
    return {
        "sensor_log": rng.sample(log, len(log)),
        "log_files": _make_log_files(rng),
        "value_changes": _make_value_changes(rng),
        "bus_messages": [_make_message(rng, message_id) for message_id in range(700)],
        "service_events": [
            _make_service_event(rng, event_id) for event_id in range(220)
        ],
        "logger_runs": [_make_logger_run(rng, run_id) for run_id in range(30)],
        "value_requests": [
            (n, *_random_change_key(rng), rng.choice([None, -1.0])) for n in range(300)
        ],
        "path_watches": [(n, *_random_change_key(rng)) for n in range(80)],
        "monitor_list": MONITOR_LIST,
        "ignored_services": IGNORED_SERVICES,
    }


def write_tables(tables: dict[str, Rows], output_dir: Path, part: int = 0) -> None:
    """Write one Parquet part file to each table's directory."""
    for name, rows in tables.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in map(str.split, SCHEMAS[name].split(", "))
            }
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        (output_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(table, output_dir / f"{name}.parquet" / f"part-{part}.parquet")


def _maybe_edge_case(rng: random.Random, default, *edge_cases, chance: float = 0.06):
    return rng.choice(edge_cases) if rng.random() < chance else default


def _snapshots(rng: random.Random, start: datetime, n_rows: int, lon: float) -> Rows:
    ts = start
    lat = 59.9
    amps = -20.0
    speed = 2.0
    stale_gps_rows = 0
    boundary_speeds = [
        knots / KNOTS_PER_METRE_PER_SECOND for knots in (0.5, 2, 8, 12, 13, -0.2, -1)
    ]
    snapshots = []
    for index in range(n_rows):
        ts += timedelta(
            seconds=_maybe_edge_case(
                rng, rng.choice([0, 1.25, 5, 10]), 61, 61.000001, 300, 301, -30
            )
        )
        if rng.random() < 0.2:
            amps = rng.choice(
                [-20.0, -20.0, -35.5, -90.0, -0.5, -0.4, -0.3, -0.1, 0.0, 15.0, 40.0]
            )
        stale_gps_rows = max(
            stale_gps_rows - 1, _maybe_edge_case(rng, 0, 9, chance=0.02)
        )
        if not stale_gps_rows:
            speed = _maybe_edge_case(
                rng, speed, 0.0, 0.1, 1.1, 2.0, 2.02, 3.3, *boundary_speeds, chance=0.15
            )
            lat = round(lat + speed * rng.uniform(-1e-5, 6e-5), 6)
            lon = round((lon + speed * rng.uniform(-1e-4, 1e-4) + 180) % 360 - 180, 6)
        snapshots.append(
            (
                _maybe_edge_case(rng, ts, None, chance=0.03),
                _maybe_edge_case(
                    rng, round(90 - index / 10, 1), 0.0, 100.0, 101.0, *MISSING_VALUES
                ),
                _maybe_edge_case(
                    rng,
                    round(rng.uniform(50, 54), 2),
                    45.0,
                    70.0,
                    44.99,
                    12.5,
                    -3.0,
                    *MISSING_VALUES,
                ),
                _maybe_edge_case(
                    rng, amps, -300.0, 300.0, -300.5, -220.0, *MISSING_VALUES
                ),
                _maybe_edge_case(
                    rng, lat, 0.0, 91.0, -35.2, lat + 0.01, *MISSING_VALUES, chance=0.04
                ),
                _maybe_edge_case(
                    rng, lon, 0.0, 181.0, 180.0, *MISSING_VALUES, chance=0.04
                ),
                _maybe_edge_case(rng, speed, *MISSING_VALUES, chance=0.03),
            )
        )
    return snapshots


def _make_sensor_log(rng: random.Random) -> Rows:
    log = []
    for vessel_id, n_rows, lon in ((1, 350, 179.9995), (2, 90, 0.0004), (3, 40, 21.7)):
        for start in TRIP_START_TIMES:
            snapshots = _snapshots(rng, start, n_rows, lon)
            for name, lines in (
                (f"log_{start:%Y%m%d}.csv", snapshots),
                (f"Ä {start:%m}.csv", snapshots[:12]),
            ):
                log += [
                    (vessel_id, name, line_no, *line)
                    for line_no, line in enumerate(lines, start=2)
                ]
    log.append(
        (4, "one.csv", 2, TRIP_START_TIMES[0], 50.0, 52.0, -20.0, 10.0, 10.0, 2.0)
    )
    log += [
        (5, "no_clock.csv", line_no, None, 50.0, 52.0, -20.0, 10.0, 10.0, 2.0)
        for line_no in (2, 3, 4)
    ]
    log += [
        (2, "reset.csv", line_no, *line)
        for line_no, line in enumerate(_snapshots(rng, CLOCK_RESET_TIME, 9, 5.0), 2)
    ]
    log.append((6, "blank.csv", 2, *[None] * 7))
    return log


def _make_log_text(
    rng: random.Random, start: datetime, columns: list[str], line_ending: str
) -> str:
    lines = [",".join(columns)]
    for ts, *readings in _snapshots(rng, start, 60, 21.7):
        texts = [
            (
                rng.choice(["", "nan", " NaN "])
                if n is None or not math.isfinite(n)
                else str(n)
            )
            for n in readings
        ]
        fields = dict(
            zip(
                LOG_HEADER,
                [ts.isoformat(rng.choice("T ")) if ts else "", *texts],
                strict=True,
            )
        )
        line = ",".join(
            _maybe_edge_case(rng, "{}", '"{}"', " {} ").format(fields.get(name, "x"))
            for name in columns
        )
        malformed = (
            line[:14],
            line[:40],
            line * 2,
            line + ',"open',
            lines[0],
            "",
            " ",
            line.replace(".", "..", 3),
        )
        lines.append(_maybe_edge_case(rng, line, *malformed, chance=0.15))
    return line_ending.join(lines) + rng.choice(["", line_ending])


def _make_log_files(rng: random.Random) -> Rows:
    header = list(LOG_HEADER)
    files = [
        (
            1,
            "log_20231231.csv",
            _make_log_text(rng, TRIP_START_TIMES[0], header, "\r\n"),
        ),
        (
            1,
            "log_20240701.csv",
            "\ufeff"
            + _make_log_text(rng, datetime(2024, 7, 1, 23, 58), header[::-1], "\n"),
        ),
        (
            1,
            "LOG 2.csv",
            _make_log_text(
                rng, TRIP_START_TIMES[1], ["remark", *header, "soc"], "\r\n"
            ),
        ),
        (
            1,
            "log_20240310.csv",
            _make_log_text(rng, TRIP_START_TIMES[1], header[:-2], "\n"),
        ),
        (1, "log_20240630.csv", None),
        (1, "log_empty.csv", ""),
        (1, "log_20240630.CSV", _make_log_text(rng, TRIP_START_TIMES[2], header, "\n")),
        (
            1,
            "old/log_20240630.csv",
            _make_log_text(rng, TRIP_START_TIMES[2], header, "\n"),
        ),
        (2, "log_20240310.csv", ",".join(f'"{name}"' for name in header)),
        (
            2,
            "törn.csv",
            _make_log_text(rng, datetime(2024, 6, 30, 23, 45), header, "\n"),
        ),
        (
            3,
            "log_20240630.csv",
            _make_log_text(
                rng, TRIP_START_TIMES[2], [name.upper() for name in header], "\n"
            ),
        ),
        (7, "notes.txt", "Hull cleaned."),
    ]
    return [
        (n, vessel_id, path, rng.choice(TRIP_START_TIMES), text)
        for n, (vessel_id, path, text) in enumerate(files)
    ]


def _random_timestamp(rng: random.Random) -> datetime:
    step_seconds = rng.choice([20, 20, 0.5])
    return rng.choice(TRIP_START_TIMES[:2]) + timedelta(
        seconds=step_seconds * rng.randrange(int(1800 / step_seconds))
    )


def _random_path(rng: random.Random, service: str) -> str:
    return rng.choice(GPS_PATHS + ("/Speed",) if "gps" in service else BATTERY_PATHS)


def _random_change_key(rng: random.Random) -> tuple:
    service = rng.choice(SERVICES)
    return (
        rng.choice(VESSELS),
        _random_timestamp(rng),
        service,
        _maybe_edge_case(rng, _random_path(rng, service), "/soc", "/Soc "),
    )


def _random_value(rng: random.Random, path: str) -> float | None:
    typical_values = {
        "/Dc/0/Voltage": (51.0, 52.5),
        "/Dc/0/Current": (-20.0, -0.4),
        "/Position/Latitude": (59.9, 59.9004),
        "/Position/Longitude": (21.7, 21.7003),
    }
    return _maybe_edge_case(
        rng,
        rng.choice(typical_values.get(path, (0.0, 2.0, 3.0))),
        *MISSING_VALUES,
        chance=0.15,
    )


def _make_value_changes(rng: random.Random) -> Rows:
    changes = []
    for event_id in range(1200):
        vessel_id, sent_at, service, path = _random_change_key(rng)
        received_at = sent_at + timedelta(
            seconds=_maybe_edge_case(rng, 0.02, 10, 10.000001, 7200, -3, chance=0.2)
        )
        value = _random_value(rng, path)
        text = rng.choice([None, "x"])
        changes.append(
            (event_id, vessel_id, sent_at, received_at, service, path, value, text)
        )
    changes += [
        (n, 2, CLOCK_RESET_TIME, CLOCK_RESET_TIME, SERVICES[1], "/Speed", 2.0, None)
        for n in range(1200, 1204)
    ]
    changes += rng.choices(changes, k=100)
    return rng.sample(changes, len(changes))


def _random_owner(rng: random.Random) -> str:
    return f":1.{rng.randrange(4)}"


def _make_message(rng: random.Random, message_id: int) -> tuple:
    def make_entry(path: str) -> object:
        value = _random_value(rng, path)
        json_value = (
            value
            if value is not None and math.isfinite(value)
            else rng.choice([[], None, "7", [1], True])
        )
        return _maybe_edge_case(
            rng,
            {"Value": json_value, "Text": rng.choice(["7 V", 7])},
            {"Text": "x"},
            4.0,
        )

    paths = rng.sample(BATTERY_PATHS + GPS_PATHS, 3)
    signal, path, payload = rng.choice(
        [
            ("PropertiesChanged", paths[0], make_entry(paths[0])),
            ("ItemsChanged", "/", {p: make_entry(p) for p in paths}),
        ]
    )
    text = json.dumps(payload, separators=(",", ":"))
    text = _maybe_edge_case(rng, text, None, text[:-2], f"[{text}]", text + "x")
    return (
        message_id,
        rng.choice(VESSELS),
        _random_timestamp(rng),
        _random_owner(rng),
        _maybe_edge_case(rng, signal, "Ping"),
        path,
        text,
    )


def _make_service_event(rng: random.Random, event_id: int) -> tuple:
    vessel_id, ts, service, _ = _random_change_key(rng)
    if rng.random() < 0.2:
        return event_id, vessel_id, ts, service, _random_owner(rng), "", None
    instance = _maybe_edge_case(rng, 256.0, -2.9, 2.0**63, *MISSING_VALUES, chance=0.15)
    paths = [_random_path(rng, service) for _ in range(4)]
    items = [
        ("/DeviceInstance", instance),
        *[(path, _random_value(rng, path)) for path in paths],
    ]
    scan = [{"path": path, "value": value, "text": None} for path, value in items]
    return (
        event_id,
        vessel_id,
        ts,
        service,
        "",
        _random_owner(rng),
        _maybe_edge_case(rng, scan, None, [], [None, *scan]),
    )


def _make_logger_run(rng: random.Random, run_id: int) -> tuple:
    start = _random_timestamp(rng)
    end = start + timedelta(
        seconds=_maybe_edge_case(
            rng, rng.choice([40, 340, 900, 1500]), 0, -5, chance=0.15
        )
    )
    valid_intervals = [
        (None, None),
        (None, None),
        (500, 30_000),
        (7000, 45_000),
        (20_000, 600_000),
        (101, 10_000),
    ]
    intervals = _maybe_edge_case(
        rng,
        rng.choice(valid_intervals),
        (100, None),
        (None, 1000),
        (None, 600_001),
        chance=0.15,
    )
    stop_flag = rng.choice([True, True, False, None])
    buffer_size = rng.choice([None, 3, 0])
    return run_id, rng.choice(VESSELS), start, end, stop_flag, buffer_size, *intervals
