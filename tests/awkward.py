"""A small archive of edge cases: ties, duplicates, boundary values, hot keys and malformed input.

All data here is synthetic, including the corrupt messages and responses.
"""

import itertools
import json
import math
import random
from collections.abc import Iterator
from datetime import date, timedelta
from pathlib import Path

from tests.building import at, make_reading, write_archive

NAN, INF = math.nan, math.inf
MICROSECOND = timedelta(microseconds=1)

SENSORS = [
    (1, 1, "home", None),
    (2, 1, "outdoor", "north wall"),
    (3, 1, "outdoor", "è più all'ombra"),
    (4, 2, "cellar", None),
    (5, None, "office", None),
    (6, None, "outdoor", None),
    (7, 3, None, None),
    (8, 4, "Outdoor", None),
    (9, 99, "garage", None),
    (10, 5, "outdoor", None),
    (11, 6, "home", None),
    (12, 7, "home", "never reports"),
    (-13, 1, "outdoor", None),
]
UNREGISTERED_SENSOR = 77

SITES = [
    (1, "orchard", 41.9, 12.5, "Europe/Rome"),
    (2, "polar hut", 78.2, 15.6, "Arctic/Longyearbyen"),
    (3, None, -36.8, 174.8, "Pacific/Chatham"),
    (4, "orchard", 21.3, -157.9, "europe/rome"),
    (5, "nowhere", 95.0, 10.0, "+05:30"),
    (6, "unsurveyed", None, 10.0, ""),
]

ROOM_LIMITS = [
    ("home", 18.0, 26.0, 30.0, 65.0),
    ("cellar", None, 16.0, None, 80.0),
    ("office", None, None, None, None),
]

TIME_TEXTS = [
    "2024-01-10T18:20:00.000Z",
    "2024-06-20T23:59:59.9999999Z",
    "2024-06-21T01:30:00+02:00",
    "2024-09-10 19:20:30",
    "2024-09-10 19:20",
    "2024-03-31 02:30",
    "2024-10-27 02:30",
    "2024-10-27 03:00",
    "2024-01-01 00:30",
    "2024-02-29",
    "2023-02-29 10:00",
    "2024-09-10 24:00",
    "10/09/2024 19:20",
    " 2024-09-10 19:20",
    "2024",
    "success",
    "",
]
NUMBER_TEXTS = [
    "21.5",
    "-0.3",
    " 58 ",
    "+.5e1",
    "7.",
    "NaN",
    "-inf",
    "3e9",
    "",
    "--",
    "21,5",
    "21.5C",
    "1d",
    "0x10",
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " \t\n",
    "not json",
    "[1]",
    "7",
    '"text"',
    "null",
    "{",
    '{"a": 1} more',
    "{'a': 1}",
    "{}",
    "{} {}",
]


def _generate_sensor_series(
    sensor: int,
    start: str,
    hours: int,
    step_minutes: int,
    base_temp: float,
    rng: random.Random,
) -> Iterator[tuple]:
    """Generate a noisy daily sine wave, rounded so that ties are common. Some readings are dropped or arrive late."""
    for step in range(hours * 60 // step_minutes):
        time = at(start) + timedelta(minutes=step * step_minutes)
        wave = math.sin(2 * math.pi * (time.hour - 9 - sensor % 3) / 24) * (
            2 + time.day % 4
        )
        delay = rng.choice(
            [timedelta(seconds=rng.uniform(-5, 90))] * 8
            + [timedelta(hours=1), timedelta(days=200)]
        )
        if rng.random() > 0.004:
            temperature = round(2 * (base_temp + wave + rng.gauss(0, 0.5))) / 2
            yield make_reading(
                sensor,
                time,
                temperature,
                float(round(72 - 3 * wave + rng.gauss(0, 1))),
                time + delay,
            )


def _build_readings() -> list[tuple]:
    rng, rows = random.Random(5), []
    for start, base_temp in [
        ("2023-12-17", 1.0),
        ("2024-06-17", 28.0),
        ("2024-09-07", 19.0),
    ]:
        for sensor, step_minutes in [(1, 20), (2, 30), (3, 60), (4, 60), (10, 60)]:
            rows += _generate_sensor_series(
                sensor, start, 6 * 24, step_minutes, base_temp, rng
            )
        for sensor in (5, 6, 7, 8, 9, 11, -13, UNREGISTERED_SENSOR):
            rows += _generate_sensor_series(
                sensor, start, 30, 120, base_temp + sensor % 4, rng
            )
    for week in range(130):
        time = at("2021-09-01") + timedelta(days=7 * week, hours=5 * week % 24)
        rows.append(
            make_reading(
                2,
                time,
                45.0 if week == 40 else round(15 + 9 * math.sin(week / 8.3), 1),
                60.0,
            )
        )

    # Boundaries of seasons, years and the relative ranges that end at the latest reading.
    latest = at("2024-11-05T12:00:00.5")
    boundaries = [
        at(f"2024-{day}")
        for day in ("01-01", "02-29", "03-21", "06-21", "09-09", "09-10", "09-21")
    ]
    boundaries += [
        latest - timedelta(hours=hours) for hours in (2, 12, 7 * 24, 366 * 24)
    ]
    rows += [
        make_reading(4, boundary + offset * MICROSECOND, -0.3, 37.0)
        for boundary in boundaries
        for offset in (-1, 0, 1)
    ]
    rows += [
        make_reading(4, latest, 35.0, 40.0),
        make_reading(5, latest, 35.0, 100.0),
        make_reading(6, latest, 34.9, 101.0),
    ]
    rows += [
        make_reading(11, "2000-01-01", 9.999999999, 0.0),
        make_reading(11, "2024-12-24", None, 50.0),
    ]

    # A stuck sensor with long gaps, spikes, and gaps exactly at the jobs' thresholds.
    rows += [
        make_reading(5, at("2022-02-01") + timedelta(days=9 * step), 19.0, 71.0)
        for step in range(12)
    ]
    rows += [
        make_reading(6, at("2022-02-01") + timedelta(hours=step), 19.0, 71.0)
        for step in range(11)
    ]
    spike_series = enumerate([8.1, 13.1, 8.0, 14.0, 8.0])
    rows += [
        make_reading(7, at("2022-05-01") + timedelta(hours=2 * step), temperature)
        for step, temperature in spike_series
    ]
    gaps = [
        timedelta(minutes=minutes) + extra * MICROSECOND
        for minutes in (100, 120, 360)
        for extra in (0, 0, 0, 1)
    ]
    rows += [
        make_reading(11, at("2022-07-31T20:00") + elapsed, 30.0, 90.0)
        for elapsed in itertools.accumulate(gaps)
    ]

    invalid_values = [None, NAN, INF, -INF, 1e9, -3e12]
    rows += [
        make_reading(1, "2024-06-18T10:00", *pair)
        for value in invalid_values
        for pair in [(value, 50.0), (20.0, value)]
    ]
    rows += [
        make_reading(1, None),
        make_reading(2, None, NAN, None),
        make_reading(3, None, 999_999_999.5),
    ]

    # Duplicates: exact, corrected later, and tied on arrival time. Then skew on one timestamp and on one hour.
    for sensor, time, temperature, humidity, arrived in rng.sample(rows[:3_000], 150):
        redelivered_at = arrived + rng.choice([timedelta(0), timedelta(days=30)])
        rows.append(
            (
                sensor,
                time,
                temperature + rng.choice([0, 0, 0.5]),
                humidity - rng.choice([0, 5]),
                redelivered_at,
            )
        )
    rows += [make_reading(1, "2024-09-09T07:00", 22.0, 75.0)] * 1_500
    for step in range(1_500):
        time = at("2024-06-19T03:00") + step * timedelta(seconds=2.25)
        rows.append(
            make_reading(
                rng.choice([1, 1, 2]),
                time,
                rng.uniform(20, 21),
                71.0 if rng.random() < 0.99 else 70.0,
            )
        )
    rng.shuffle(rows)
    return rows


def _build_messages() -> list[tuple]:
    field_names = ("Timestamp", "Temperature_Celsius", "Relative_Humidity")
    records = [
        (time, 21.5, "60") for time in [*TIME_TEXTS, None, 5, {"at": "2024-01-01"}]
    ]
    records += [
        (TIME_TEXTS[0], value, 60)
        for value in [*NUMBER_TEXTS, None, True, [1], {"value": 1}, 1e300, 21]
    ]
    records += [(TIME_TEXTS[3], -0.5, value) for value in NUMBER_TEXTS]
    payloads = [
        json.dumps(dict(zip(field_names, record))) for record in records
    ] * 2 + MALFORMED_PAYLOADS
    payloads += [
        '{"timestamp": "2024-01-01", "temperature_celsius": 1, "relative_humidity": 2}',
        '{"log": {"Temperature_Celsius": 1}, "Relative_Humidity": 2}',
        '\n{"Relative_Humidity": 2,\n "note": "%s", "Temperature_Celsius": 1}\n'
        % ("très long " * 3_000),
        '{"Temperature_Celsius": 1, "Relative_Humidity": 2',
        '[{"Temperature_Celsius": 1, "Relative_Humidity": 2}]',
    ]
    keys = itertools.cycle(["Sensor", "Sensor", None])
    return [
        (i, i % 7 // 3, 1 + i % 2, at("2024-09-10"), next(keys), payload)
        for i, payload in enumerate(payloads)
    ]


def _build_history_lines() -> list[tuple]:
    lines = [
        "Timestamp,Temperature_Celsius,Relative_Humidity",
        "Date,T,RH",
        "date,T,RH",
        "",
        "junk",
        ",,",
        "a;1;2",
    ]
    lines += [f"{time},18.5,71" for time in TIME_TEXTS] + [
        f"2023-05-04 19:20,{value},71" for value in NUMBER_TEXTS
    ]
    lines += [
        '"2023-05-04 19:21","18.5","71"',
        '2023-05-04 19:22,"18,5",71',
        '2023-05-04 19:23,18.5,71,"a ""b"", c"',
    ]
    lines += [
        '2023-05-04 19:24,"18.5,71',
        '2023-05-04 19:25,18.5,71,5" pipe',
        "2023-05-04 19:26,18.5",
    ]
    lines += [
        "2024-09-09 09:00,22,75",
        "2024-09-09 09:20,3.5,75",
        "2024-09-09 09:21,20,70",
        "2024-09-09 09:22,21,71",
    ]
    reads = [(at("2024-10-01"), line) for line in lines]
    reads += [(at("2024-11-01"), line.replace("18.5", "18.9")) for line in lines[::2]]
    return [
        (i, 1, "meter-1/log.csv", read_at, i, line)
        for i, (read_at, line) in enumerate(reads, 1)
    ]


def _build_polls(**envelope: object) -> list[tuple]:
    values = [*NUMBER_TEXTS, 19.4, 0, 58.0, None, True, {"value": 1}]
    responses = [
        {**envelope, "body": {"humidity": "58", "temperature": value}}
        for value in values
    ]
    bodies = [
        {},
        None,
        "busy",
        [1],
        {"Temperature": 1, "Humidity": 2},
        {"data": {"temperature": 1, "humidity": 2}},
    ]
    responses += [{**envelope, "body": body} for body in bodies]
    responses += [
        {"statusCode": status, "message": "quota used up"}
        for status in (190, "190", 100.0, None)
    ]
    responses += [{"statusCode": 190, "body": {"temperature": 1, "humidity": 2}}]
    payloads = [
        json.dumps(response, indent=i % 2 or None)
        for i, response in enumerate(responses)
    ] + MALFORMED_PAYLOADS
    times = [
        at("2024-09-09T07:20:00.000001") + timedelta(seconds=10 * i)
        for i in range(len(payloads))
    ]
    return [
        (i, 1, *poll)
        for i, poll in enumerate([*zip(times, payloads), (times[0], payloads[0])])
    ]


def _build_rain_notes() -> list[tuple]:
    days = [
        start + timedelta(days=offset)
        for start in (date(2023, 12, 17), date(2024, 6, 17))
        for offset in range(5)
    ]
    site_days = itertools.product([1, 10, 1, 42], days)
    return [
        (i, site, day, [True, False, None][i % 3])
        for i, (site, day) in enumerate(site_days)
    ]


def write_edge_case_archive(directory: Path) -> str:
    return write_archive(
        directory,
        readings=_build_readings(),
        topic_messages=_build_messages(),
        history_lines=_build_history_lines(),
        api_polls=_build_polls(statusCode=100, message="success"),
        hub_polls=_build_polls(),
        sensors=SENSORS,
        sites=SITES,
        room_limits=ROOM_LIMITS,
        rain_notes=_build_rain_notes(),
    )
