"""Builders for small test archives. All data, including the malformed text, is synthetic."""

import random
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from millwright.schemas import (
    FEEDS,
    LANDING_FILES,
    MACHINE_RATINGS,
    MACHINE_UPDATES,
    MACHINES,
    PLANNED_SHIFTS,
    SENSOR,
)

SCHEMAS = {feed.name: feed.raw for feed in FEEDS} | {
    "machine_updates": MACHINE_UPDATES,
    "landing_files": LANDING_FILES,
}
SCHEMAS |= {"machine_ratings": MACHINE_RATINGS, "planned_shifts": PLANNED_SHIFTS}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us"),
}
SENSOR_HEADER = ",".join(SENSOR.source_columns)
NOON = datetime(2024, 3, 1, 12)


def write_archive(folder: Path, **tables: list[tuple]) -> str:
    """Write the given tables as Parquet and return the archive path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        arrow_schema = pa.schema(
            [
                (field.name, ARROW_TYPES[field.dataType.simpleString()])
                for field in schema
            ]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.pop(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), folder / f"{name}.parquet"
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def _str_or_none(value) -> str | None:
    return None if value is None else str(value)


def machine(
    machine_id,
    machine_type="lathe",
    plant="North",
    manufacturer="Acme",
    installed="2020-01-01",
) -> tuple:
    return machine_id, machine_type, plant, manufacturer, installed


def make_reading(
    reading_id,
    machine_id=1,
    time=NOON,
    temperature=70,
    vibration=2,
    pressure=100,
    rpm=900,
    received=NOON,
):
    return (
        reading_id,
        machine_id,
        *map(_str_or_none, (time, temperature, vibration, pressure, rpm)),
        received,
    )


def log(
    log_id, machine_id=1, time=NOON, issue="wear", hours=1, notes=None, received=NOON
) -> tuple:
    return (
        log_id,
        machine_id,
        _str_or_none(time),
        issue,
        _str_or_none(hours),
        notes,
        received,
    )


def record(
    record_id, machine_id=1, day=NOON.date(), units=100, defects=1, received=NOON
) -> tuple:
    return record_id, machine_id, *map(_str_or_none, (day, units, defects)), received


def make_landing_file(file_id, text, feed=SENSOR.name, received=NOON) -> tuple:
    return file_id, feed, f"file_{file_id}.csv", text, received


EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "ERR",
    "NaN",
    "-Infinity",
    "1e999",
    "71,5",
    "1d",
    "0x1p3",
    "\t7",
    "7\n",
    "٧١",
    ".",
    "1e",
]
EDGE_CASE_NUMBERS += [" 7. ", "+.5", "-0", "9.1E+1", "-40"]
EDGE_CASE_TIMES = [
    None,
    "",
    "  ",
    "2024",
    "2024-03-01",
    "2024-02-30 10:00:00",
    "2024-03-01 24:00:00",
    "2024-3-1 10:00:00",
]
EDGE_CASE_TIMES += [
    "13-01-2024 10:00:00",
    "2024-03-01 10:00:00Z",
    "2024-03-01 10:00:00\n",
    " 29/02/2024 23:59 ",
]
EDGE_CASE_TIMES += ["2000-01-01 00:00:00", "1969-12-31 23:59:59", "2031-01-01T00:00:00"]
EDGE_CASE_DATES = [
    None,
    "",
    "n/a",
    "2023-02-29",
    "2024-03-01 25:00:00",
    "2024-03-01T06:30:00",
    " 2024-03-02 ",
    "1969-12-31",
]
EDGE_CASE_COUNTS = [
    None,
    "",
    "0",
    "-1",
    "12.7",
    "12.",
    ".5",
    "+8",
    "1e3",
    " 160 ",
    "9223372036854775808",
    "ERR",
]
EDGE_CASE_LABELS = [None, "", " ", "LATHE", "lathe ", 'a,"b"', "Ünï", "😀", "\uffee"]
EDGE_CASE_NOTES = [
    None,
    "",
    '"',
    '""',
    "a\nb",
    "a\r\nb",
    "\r",
    "\n",
    "back\\",
    '\\"',
    " padded ",
    "#1",
    "x" * 30_000,
]
EDGE_CASE_FILES = [
    None,
    "",
    "\ufeff",
    "\n\r\n",
    " ",
    SENSOR_HEADER,
    f"{SENSOR_HEADER}\r",
    f"{SENSOR_HEADER},\n1,1,a,b,c,d,e,",
    f"{SENSOR_HEADER},rpm\n1,1,a,b,c,d,e,f",
    "reading_id,Zeta,alpha,zeta,É\n1,2,3,4,5",
    f"\ufeff\ufeff{SENSOR_HEADER}\n1,1,a,b,c,d,e",
    f'\ufeff\r\n\n{SENSOR_HEADER}\r\n\r\n"9001","",2024-03-01 10:00:00,"7,5","""",\\,""\r\n \r\n9002,1,,,,,\r',
    '" RPM ",pressure,vibration,temperature,timestamp,machine_id,reading_id\n900,151,2,70,01/03/2024 10:00,2,7',
    f'{SENSOR_HEADER}\n1,1,a"b,c,d,e,f\n2,1,"a"b,c,d,e,f\n3,1,"open,c,d,e,f\n4,1, "a",c,d,e,f\n{SENSOR_HEADER}',
    f"{SENSOR_HEADER}\n,1,a,b,c,d,e\n-1,1,a,b,c,d,e\n1, 1,a,b,c,d,e\n{'9' * 19},1,a,b,c,d,e\n{'9' * 18},007,a,b,c,d,e",
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate low-cardinality tables with frequent ties, duplicates and exact boundary values.

    Machine 1 accounts for about half of every table, machines 8 and 9 are unregistered and machine 6 has no fact rows.
    """
    rng = random.Random(seed)

    def maybe_corrupt(value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.12 else _str_or_none(value)

    def random_machine_id():
        return rng.choice([1] * 8 + [2, 3, 4, 5, 7, 8, 9, None])

    def random_time() -> datetime:
        day = rng.choice(
            [
                datetime(2024, 2, 3),
                datetime(2024, 3, 14),
                datetime(2024, 3, 29),
                datetime(2024, 4, 3),
            ]
        )
        return day + timedelta(
            hours=4 * rng.randrange(36), seconds=rng.choice([0, 0, 0, 1, -1])
        )

    def format_raw_time(time: datetime):
        time_format = rng.choice(
            [
                "%Y-%m-%d %H:%M:%S",
                "%d/%m/%Y %H:%M",
                "%m-%d-%Y %H:%M:%S",
                "%Y-%m-%dT%H:%M:%S",
            ]
        )
        return maybe_corrupt(time.strftime(time_format), EDGE_CASE_TIMES)

    def random_arrival(time: datetime) -> datetime:
        hours = rng.choice([0, 0, 1, 1, 24, 72, -72, 168, 336, -336])
        return time + timedelta(hours=hours, microseconds=rng.choice([0, 0, 1, -1]))

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        duplicates = rng.choices(rows, k=len(rows) // 10)
        conflicts = [
            (*row[:3], *rng.choice(rows)[3:-1], row[-1])
            for row in rng.choices(rows, k=len(rows) // 10)
        ]
        reused_ids = [
            (rng.randrange(12), *row[1:]) for row in rng.choices(rows, k=len(rows) // 5)
        ]
        return rng.sample(
            all_rows := rows + duplicates + conflicts + reused_ids, len(all_rows)
        )

    def random_attributes() -> tuple:
        labels = [
            rng.choice(choices)
            for choices in (["lathe"], ["North", "North", "South"], ["Acme"])
        ]
        return *[
            maybe_corrupt(label, EDGE_CASE_LABELS) for label in labels
        ], maybe_corrupt("2020-01-01", EDGE_CASE_DATES)

    def random_shift(shift_id: int) -> tuple:
        start = random_time()
        duration = timedelta(hours=rng.choice([8, 8, 72, 0, -8]))
        return (
            shift_id,
            random_machine_id(),
            *[rng.choice([time] * 9 + [None]) for time in (start, start + duration)],
        )

    readings, logs, records = [], [], []
    for row_id in range(1200):
        sensor_values = [
            rng.choice([70.25, 71.5, "71.50", 80, 90, 90.01, 96]),
            rng.choice([2] * 12 + [3.5, 4.0, 4.6]),
            rng.choice([100, 130.5, 150, 161]),
            rng.choice([450, 900, 910, 1200]),
        ]
        time = random_time()
        sensor_values[2] = (
            sensor_values[2] if time.month == 4 else rng.choice([100, 101, 102.5])
        )
        readings.append(
            (
                row_id,
                random_machine_id(),
                format_raw_time(time),
                *[maybe_corrupt(x, EDGE_CASE_NUMBERS) for x in sensor_values],
                random_arrival(time),
            )
        )
    for row_id in range(120):
        time, issue = random_time(), maybe_corrupt(
            rng.choice(["wear", "heat"]), EDGE_CASE_LABELS
        )
        hours = maybe_corrupt(
            rng.choice([0.008, 0.025, 0.5, 4, 30, 400]), EDGE_CASE_NUMBERS
        )
        logs.append(
            (
                row_id,
                random_machine_id(),
                format_raw_time(time),
                issue,
                hours,
                rng.choice(EDGE_CASE_NOTES),
                random_arrival(time),
            )
        )
    for row_id in range(400):
        time, counts = random_time(), [
            rng.choice([1, 32, 160, 800]),
            rng.choice([0, 1, 1, 10, 23]),
        ]
        day = maybe_corrupt(time.date(), EDGE_CASE_DATES)
        records.append(
            (
                row_id,
                random_machine_id(),
                day,
                *[maybe_corrupt(count, EDGE_CASE_COUNTS) for count in counts],
                random_arrival(time),
            )
        )

    updates = [
        (
            row_id,
            random_machine_id() or 10,
            *random_attributes(),
            random_arrival(random_time().replace(hour=0)),
        )
        for row_id in range(150)
    ]
    duplicate_lines = [
        ",".join(f'"{cell or ""}"' for cell in row[:-1])
        for row in rng.sample(readings, 60)
    ]
    texts = [
        *EDGE_CASE_FILES,
        *[
            "\n".join([SENSOR_HEADER, *duplicate_lines[start : start + 30]])
            for start in (0, 15, 30)
        ],
    ]
    files = [
        make_landing_file(file_id, text, received=random_arrival(random_time()))
        for file_id, text in enumerate(texts)
    ]
    machines_csv = (
        ",".join(MACHINES.source_columns)
        + "\n,a,b,c,d\n5,1,1.5,,2020-01-01\n6,x, 2 ,,2020-01-01T10:00:00"
    )
    files += [
        make_landing_file(
            100, f"{SENSOR_HEADER}\n1,1,a,b,c,d,e", feed="Sensor_Readings"
        ),
        make_landing_file(101, None, feed="weather"),
        make_landing_file(102, machines_csv, feed="machines"),
    ]
    machines = [
        machine(1),
        machine(2),
        machine(3, None, None, "", "n/a"),
        machine(4, "", "South", " ", None),
    ]
    return {
        "machines": [
            *machines,
            *[(machine_id, *random_attributes()) for machine_id in (5, 6, 7)],
        ],
        "sensor_readings": add_duplicates(readings),
        "maintenance_logs": add_duplicates(logs),
        "production_output": add_duplicates(records),
        "machine_updates": updates + updates[::7],
        "landing_files": files,
        "machine_ratings": [(1, 900), (2, 0), (3, None), (4, -1), (8, 50)],
        "planned_shifts": [random_shift(shift_id) for shift_id in range(200)],
    }


def make_extreme_value_tables() -> dict[str, list[tuple]]:
    """Generate the edge-case tables with extra rows at the limits of the ID, numeric and timestamp ranges."""
    tables = make_edge_case_tables(seed=1)
    max_long = 2**63 - 1
    times = [
        "0001-01-01 00:00:00",
        "1582-10-10 12:00:00",
        "9999-12-25 00:00:00",
        "2024-03-10 00:00:00",
    ]
    times += ["2024-03-20 00:00:00", "2024-04-07 23:59:59"]
    numbers = ["1.7e308", "-1.7e308", "1e-320", "1e19"]
    tables["machines"] += [
        machine(max_long, "\x00", installed="0001-01-01"),
        machine(-max_long - 1, " LATHE"),
    ]
    for index, (machine_id, time, number) in enumerate(
        product([1, max_long, -max_long - 1], times, numbers)
    ):
        row_id = (max_long - index) * (-1) ** index
        count = max_long if float(number) > 0 else -max_long - 1
        tables["sensor_readings"].append(
            make_reading(row_id, machine_id, time, *[number] * 4)
        )
        tables["maintenance_logs"].append(
            log(row_id, machine_id, time, hours=number, notes="\x00")
        )
        tables["production_output"].append(
            record(row_id, machine_id, time, count, count)
        )
    return tables
