"""Small edge-case input tables with nulls, ties, duplicates and boundary values.

All data is synthetic, including the personal details and the malformed CSV lines and JSON.
Values are sampled from short lists with a fixed seed, so collisions are frequent.
"""

import json
import random
from datetime import date, timedelta
from decimal import Decimal
from itertools import pairwise

from spokehouse.schemas import TRIPS
from tests.support import at

_TIMES = [
    None,
    *map(
        at,
        """
        1969-12-31T23:59:59 2017-12-31T23:59:59.999999 2018-01-01 2018-03-11T02:30 2017-11-05T01:30
        2018-04-01 2018-04-30T23:59:59.999999 2018-05-01 2018-05-30 2018-05-30T00:00:01 2018-06-01
        2018-06-07T23:59:59.5 2018-06-08 2018-06-09 2018-06-09T08:00 2018-06-10T23:59:59 2018-06-11
        2018-06-30T23:59:59 2018-07-01 2018-07-31T12:00
        """.split(),
    ),
]
_STATIONS = [None, 239, 239, 2006, 3171, -5, 7, 2**40]
_NAMES = [
    None,
    "",
    "Lexington Ave",
    "LEXINGTON AVE & 3 St ",
    'Pier "A", West',
    "Café ｚ",
    "Café 🚲",
]
_POSITIONS = [
    (None, None),
    (40.75, None),
    (0.0, 0.0),
    (0.0, 0.001),
    (40.75, -73.98),
    (40.7501, -73.9801),
    (40.7522, -73.98),
    (40.7523, -73.98),
    (40.9, -73.7),
    (-16.5, 179.9995),
    (89.9995, 10.0),
    (95.0, 20.0),
]

GOOD_LINE = (
    "60,2018-03-11 02:30:00,2018-03-11 02:31:00.5,"
    "1,A,40.5,-73.5,2,B,40.6,-73.6,9,Day,Customer,1990,1"
)


def line_with(**overrides: str) -> str:
    """Return ``GOOD_LINE`` with the given fields overridden."""
    return ",".join((dict(zip(TRIPS.names, GOOD_LINE.split(","))) | overrides).values())


GOOD_LINES = [
    GOOD_LINE,
    GOOD_LINE,
    "",
    "," * 15,
    ",".join(['""'] * 16),
    ",".join(f'"{field}"' for field in GOOD_LINE.split(",")),
    line_with(
        start_station_name='"a, ""b"" "', end_station_name=" Café 🚲 ", usertype="NULL"
    ),
    line_with(
        start_station_name='""""', end_station_name="back\\slash", membership_type="#1"
    ),
    line_with(bikeid="9223372036854775807", gender="-007", tripduration="+5"),
    line_with(starttime="2016-02-29 23:59:59.123456", start_station_latitude="40"),
]
BAD_LINES = [
    " ",
    ",".join(TRIPS.names),
    GOOD_LINE + ",",
    GOOD_LINE.rpartition(",")[0],
    line_with(start_station_name='"open'),
    line_with(gender='"1'),
    line_with(gender="NULL"),
    line_with(gender="1 "),
    line_with(birth_year="1990.0", gender="x"),
    line_with(bikeid="9223372036854775808"),
    line_with(starttime="2018-02-30 10:00:00"),
    line_with(starttime="2018-02-03"),
    line_with(stoptime="2018-02-03 24:00:00"),
    line_with(stoptime="2018-02-03T10:00:00"),
    line_with(end_station_latitude="NaN"),
    line_with(end_station_longitude="1.5d"),
]

_PEOPLE = [
    None,
    "",
    "null",
    "7",
    '[{"id": 1}]',
    '{"id": 1, "email": "cut off',
    '{"id": 1} trailing',
    '{"id": 1}{"id": 2}',
    '{"id": 1}, 5]',
    '{"id": 1, "id": 2}',
    '{"id": 1, "extra": {"a": 1, "a": 2}}',
    "{'id': 1}",
    "{}",
    '\n{"id": 1, "email": "a@example.org", "city": "V\\u00e4xj\\u00f6 ", "street_number": "007"}\n',
    '{"id": "1", "email": null, "street_number": "12b", "phone": 5550100}',
    '{"id": 1.4, "Email": "b@example.org", "street_number": 12.5, "street": "a\\"b\\\\c"}',
    '{"id": -2.5, "street_number": " 3", "language": true, "first_name": [1, {"a": null}]}',
    '{\n "id": 9223372036854775807,\n "ci\\u0074y": "🚲", "a.b": {"c": 1}, "": 0\n}',
    '{"id": 9223372036854775808, "street_number": "", "ip_address": "192.0.2.1"}',
    '{"ID": 3, "id": null, "street_number": false}',
]


def _generate_trip(rng: random.Random) -> dict:
    row = {
        "tripduration": rng.choice(
            [None, 0, -7, 1, 60, 61, 600, 10_800, 10_801, 10**12]
        ),
        "starttime": rng.choice(_TIMES),
        "stoptime": rng.choice(_TIMES),
        "bikeid": rng.choice([None, 1, 1, 1, 2, 3]),
        "membership_type": rng.choice([None, "", 'Year "Plus"']),
        "usertype": rng.choice([None, "", "Customer", "Subscriber", "subscriber"]),
        "birth_year": rng.choice([None, 1886, 1918, 1919, 1989, 1990, 2018, 2019]),
        "gender": rng.choice([None, 0, 1, 2]),
    }
    for side in ("start", "end"):
        row[f"{side}_station_id"] = rng.choice(_STATIONS)
        row[f"{side}_station_name"] = rng.choice(_NAMES)
        row[f"{side}_station_latitude"], row[f"{side}_station_longitude"] = rng.choice(
            _POSITIONS
        )
    return row


def _generate_trips(rng: random.Random) -> list[dict]:
    trips = [_generate_trip(rng) for _ in range(400)]
    sparse_trips = [
        {},
        {"start_station_id": 50},
        {"end_station_id": 51, "end_station_name": "No time"},
        {"start_station_id": 60, "end_station_id": 61},
        {"start_station_id": 62, "end_station_id": 62},
    ]
    return trips + trips[:40] + sparse_trips


def _generate_changes(rng: random.Random) -> list[dict]:
    commit_times = {
        1: "2018-04-01",
        2: "2018-06-01",
        5: "2018-06-20T14:30",
        22: "2018-06-20T14:30:00.000001",
        23: "2018-07-11",
        24: "2018-07-10",
        29: "2018-08-01T11:50",
        30: "2018-08-01T11:55",
        34: "2018-08-01T12:00:01",
    }
    current_rows, changes = {}, []
    for commit_seq, commit_time in commit_times.items():
        for row_id in rng.sample([*range(-2, 60), 2**62, 2**35], 25):
            old = current_rows.pop(row_id, None)
            candidates = (
                [None, old, old | {"usertype": None}, _generate_trip(rng)]
                if old
                else [_generate_trip(rng)]
            )
            if new := rng.choice(candidates):
                current_rows[row_id] = new
            metadata = {
                "row_id": row_id,
                "commit_seq": commit_seq,
                "changed_at": at(commit_time),
            }
            metadata["metadata_isupdate"] = bool(old and new)
            for action, values in (("DELETE", old), ("INSERT", new)):
                if values:
                    changes.append(metadata | values | {"metadata_action": action})
    return rng.sample(changes, len(changes))


def _generate_file_lines(rng: random.Random) -> list[tuple]:
    files = {f"bad_{n}.csv": [GOOD_LINE, line] for n, line in enumerate(BAD_LINES)}
    files |= dict.fromkeys(
        ["good.csv", "_a b+c%20=d.csv", "../up/é:*.csv", ""], GOOD_LINES
    )
    files["blank.csv"] = ["", ""]
    arrival_times = [
        at("2018-05-31T23:59:59"),
        at("2018-06-01"),
        at("2018-06-01"),
        at("2018-07-01"),
    ]
    rows = [
        (file_name, line_number, rng.choice(arrival_times), line)
        for file_name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]
    return [*rng.sample(rows, len(rows)), ("late.csv", 1, at("2018-06-01"), GOOD_LINE)]


def _generate_archive_rows(rng: random.Random) -> list[tuple]:
    days = ["2017-03-01", "2017-03-12 02:30:00.25"]
    days += [None, 20170301, "2017-02-30", "2017-03-01T00:00"]
    elements = [
        None,
        5,
        [],
        {},
        {"duration": 2.5, "userDetails": {"userType": "", "userbirthYear": 1990}},
        {
            "duration": "-2.5",
            "endStation": "É",
            "membershipType": 3,
            "userDetails": None,
        },
        {"duration": "ten", "EndStation": "x", "userDetails": {"usertype": "Customer"}},
        {
            "duration": 10**19,
            "userDetails": {"userType": "Customer", "userbirthYear": "19x"},
        },
    ]
    documents = [
        {"stationName": rng.choice(_NAMES), "day": day, "trips": trips}
        for day in days
        for trips in (
            None,
            [],
            {"duration": 1},
            "[1]",
            elements,
            rng.choices(elements, k=3),
        )
    ]
    texts = [
        *map(json.dumps, documents),
        *_PEOPLE,
        '{"trips": [{"duration": 1, "duration": 2}]}',
    ]
    return [(text,) for text in texts + texts[:8]]


def _generate_query_history(rng: random.Random) -> list[dict]:
    base_times = [
        at("2018-03-11T01:59"),
        at("2018-05-31T23:58"),
        at("2018-06-30T23:58"),
    ]
    query_texts = [None, "", "select 1", "SELECT 1", "select 1 "]
    return [
        {
            "query_id": f"{rng.choice('aZé')}{i}",
            "query_text": rng.choice([*query_texts, f"x{i}"]),
            "query_type": rng.choice([None, "SELECT", "select", "COPY"]),
            "warehouse_name": rng.choice(
                [None, "MAIN", "MAIN", "main", "W1", "W2", "UNMETERED"]
            ),
            "warehouse_size": rng.choice([None, "SMALL"]),
            "execution_status": rng.choice(
                [None, "SUCCESS", "SUCCESS", "success", "FAIL"]
            ),
            "start_time": rng.choice(base_times)
            + timedelta(minutes=rng.randrange(9), microseconds=rng.choice([0, 0, 1])),
            "execution_time": (
                rng.choice([None, -1, 0, 1, 60_000, 60_000, 120_000])
                if i % 60
                else 26 * 3_600_000
            ),
            "task_name": rng.choice(
                [None, "T_RIDES_AGG", "T_RIDES_LOG", "t_rides_agg"]
            ),
        }
        for i in range(200)
    ]


def _generate_metering_rows(rng: random.Random) -> list[tuple]:
    base_times = [
        at("2018-03-11T01:00"),
        at("2018-05-31T23:00"),
        at("2018-06-30T23:00"),
    ]
    warehouse_names = [
        None,
        "MAIN",
        "MAIN",
        "MAIN",
        "main",
        *[f"W{n}" for n in range(11)],
    ]
    credits = [
        None,
        *map(Decimal, ["0", "0.000000001", "0.999999999", "1", "9", "-9", "450"]),
    ]
    rows = [
        (
            rng.choice(base_times)
            + timedelta(minutes=rng.choice([0, 0, 20, 60, 120, 600])),
            rng.choice(warehouse_names),
            *rng.choices(credits, k=3),
        )
        for _ in range(250)
    ]
    return rows + rows[:20]


def _generate_access_grants(rng: random.Random) -> list[tuple]:
    roles = [
        "ANALYST",
        "analyst",
        "SYSADMIN",
        "DEVELOPER",
        "OUT",
        *[f"R{n}" for n in range(9)],
    ]
    grantees = [(role, "ROLE") for role in roles] + [
        (n, "SHARE") for n in ("OUT", "../x y", "007")
    ]
    objects = [
        ("DATABASE", "RIDES"),
        ("DATABASE", "RIDES.PUBLIC"),
        ("SCHEMA", "RIDES.PUBLIC"),
        ("SCHEMA", "RIDES"),
        ("SCHEMA", "LAB.WORK"),
        ("TABLE", "RIDES.PUBLIC.TRIPS"),
        ("TABLE", "RIDES.PUBLIC.PEOPLE_JSON"),
        ("TABLE", "RIDES.PUBLIC.TRIPS.OLD"),
        ("TABLE", "RIDES.PUBLIC"),
        ("WAREHOUSE", "ANALYST"),
    ]
    privileges = ["USAGE", "SELECT", "ALL", "CREATE TABLE"]
    role_cycle = [f"C{n}" for n in range(9)] + ["C0"]
    rows = [
        (*rng.choice(grantees), rng.choice(privileges), *rng.choice(objects))
        for _ in range(130)
    ]
    rows += [
        (*rng.choice(grantees), "USAGE", "ROLE", rng.choice(roles)) for _ in range(16)
    ]
    rows += [
        (role, "ROLE", "USAGE", "ROLE", inherited)
        for role, inherited in pairwise(role_cycle)
    ]
    rows += [("C8", "ROLE", "ALL", *obj) for obj in objects]
    rows += [(share, "SHARE", "USAGE", "ROLE", "C6") for share in ("../x y", "007")]
    return rows + rows[:10]


def _generate_column_tags() -> list[tuple]:
    return [
        ("RIDES.PUBLIC.TRIPS", "BIKEID", "security_level", None),
        ("RIDES.PUBLIC.TRIPS", "bikeid", "security_level", "pii"),
        ("RIDES.PUBLIC.TRIPS", "usertype", "security_level", "pii"),
        ("RIDES.PUBLIC.TRIPS", "dropped", "security_level", "pii"),
        ("RIDES.PUBLIC.TRIPS", "gender", "SECURITY_LEVEL", "pii"),
        ("rides.public.trips", "birth_year", "security_level", "pii"),
        ("RIDES.PUBLIC.TRIPS.OLD", "gender", "security_level", "pii"),
        ("RIDES.PUBLIC", "gender", "security_level", "pii"),
    ]


def _generate_places() -> list[tuple]:
    extreme_coords = [
        (-16.5, -179.9995),
        (89.9995, -170.0),
        (-40.75, 106.02),
        (10.0, 181.0),
    ]
    cities = [None, "New York", "NEW YORK", "New York ", "West New York"]
    shops = [
        (city, *coords) for city in cities for coords in _POSITIONS + extreme_coords
    ]
    return [(place_id, "Shop", None, *shop) for place_id, shop in enumerate(shops)]


def _generate_weather_rows(rng: random.Random) -> list[tuple]:
    return [
        (
            rng.choice(["New York", "New York", "NEW YORK"]),
            rng.choice(_TIMES[3:]).date(),
            rng.choice(["history", "history", "forecast"]),
            rng.choice([None, date(2018, 7, 1), date(2018, 7, 2)]),
            rng.choice([None, -4.0, 68.0]),
            rng.choice([None, 0.0, 1.5]),
        )
        for _ in range(120)
    ]


def build_tables(seed: int = 7) -> dict[str, list]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    yesterday = date(2018, 7, 31)
    return {
        "trips": _generate_trips(rng),
        "trip_changes": _generate_changes(rng),
        "trip_file_lines": _generate_file_lines(rng),
        "people_json": [(text, rng.choice(_TIMES[:3])) for text in _PEOPLE * 2],
        "station_day_json": _generate_archive_rows(rng),
        "query_history": _generate_query_history(rng),
        "metering_history": _generate_metering_rows(rng),
        "storage_usage": [
            (yesterday, 2**40, 1, 2),
            (yesterday, 2**30, 0, 0),
            (yesterday, 2**50, None, 0),
            (date(2018, 8, 1), 5, 5, 5),
        ],
        "access_grants": _generate_access_grants(rng),
        "column_tags": _generate_column_tags(),
        "places": _generate_places(),
        "city_weather": _generate_weather_rows(rng),
    }
