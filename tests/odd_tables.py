"""Generate a small synthetic dataset with a high proportion of edge cases.

Values are sampled from short lists so that ties, duplicates and boundary values are common.
Timestamps cluster around week, day and hour boundaries, and coordinates around the poles and the
antimeridian.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

from pyspark.sql.types import DoubleType, IntegerType, LongType, StructType

from contrail import schemas
from tests.rows import (
    NAN,
    NOON,
    make_body,
    make_leg,
    make_response,
    values,
    write_parquet_file,
)

# Covers multi-day gaps, a month boundary, a weekend and a DST gap in the test time zone.
SNAPSHOTS = [
    "20250226_235959",
    "20250227_000000",
    "20250301_101010",
    "20250302_120000",
    "20250309_023000",
    "20250310_120000",
    "20250312_080000",
    "20250312_090000",
]
SNAPSHOT_WITHOUT_POSITIONS = "20250301_101010"

# Start of an epoch-aligned week: 2025-03-06.
_WEEK_START = 1741219200
_OFFSETS = [-50000, -3601, -1801, -1800, -901, -900, -1, 0, 1]
_OFFSETS += [600, 899, 900, 1799, 1800, 3600, 7201]
_EXTREME_TIMESTAMPS = [0, -1, -1801, 253402300799, 253402300800, 2**62, -(2**62), None]

_COORDINATES = [
    (179.98, 10),
    (-179.98, 10),
    (8.5, 47),
    (-0.01, -0.01),
    (45, 89.97),
    (-135, 89.97),
]
_EDGE_CASE_COORDINATES = [(0, 0), (180, 10.01), (-180, 10.02), (3, 90)]
_EDGE_CASE_COORDINATES += [(181, 0), (0, -91), (NAN, 1), (None, 1)]
_COUNTRIES = [
    "Alpha",
    "alpha",
    "Alpha ",
    "",
    'Beta, "Free"',
    "Côte",
    "Côte",
    "𝒁ed",
    "Ｚed",
    None,
]
_CALLSIGNS = [
    "AAA1    ",
    "aaa1",
    " AAA0001",
    "BBB22",
    "BBB22222",
    "ZZZ9\n",
    "Q1",
    "",
    "   ",
    None,
]

_DRIFTED_TYPES = {
    "time_position": DoubleType(),
    "sensors": IntegerType(),
    "position_source": LongType(),
}
LEGACY_SCHEMA = StructType().add("file_name", "string").add("state_pos", "integer")
for field in schemas.STATE:
    LEGACY_SCHEMA.add(field.name, _DRIFTED_TYPES.get(field.name, field.dataType))


def _state(rng: random.Random) -> dict:
    def sample_value(default, *edge_cases):
        return default if rng.random() < 0.8 else rng.choice(edge_cases)

    def sample_timestamp():
        return sample_value(
            _WEEK_START + rng.choice(_OFFSETS) + rng.choice([0, 0, 86400]),
            *_EXTREME_TIMESTAMPS,
        )

    longitude, latitude = rng.choice(_COORDINATES)
    jittered = longitude + rng.uniform(-0.02, 0.02), latitude + rng.uniform(-0.03, 0.03)
    longitude, latitude = sample_value(jittered, *_EDGE_CASE_COORDINATES)
    country = sample_value(rng.choice(_COUNTRIES[:6]), *_COUNTRIES)
    return {
        "icao24": sample_value(
            rng.choice(["000001", f"a{rng.randrange(25):05x}"]), "A00001", "", None
        ),
        "callsign": sample_value("AAA1    ", *_CALLSIGNS),
        "origin_country": country,
        "time_position": sample_timestamp(),
        "last_contact": sample_timestamp(),
        "longitude": longitude,
        "latitude": latitude,
        "baro_altitude": sample_value(
            rng.choice([9000, 9300, 9300.5, 600]),
            None,
            NAN if country == "" else -60,
            20000,
            20001,
        ),
        "on_ground": sample_value(False, True, True, None),
        "velocity": sample_value(
            round(rng.gauss(200, 20), 2),
            None,
            NAN if country == "alpha" else 0,
            -12.5,
            -0.5,
            450,
        ),
        "true_track": sample_value(0.0, -0.0, None),
        "vertical_rate": sample_value(round(rng.gauss(0, 5), 1), None, NAN),
        "sensors": sample_value(
            None, [], [None], [1], [1, 1, None], [1, 2], [2, 1], [-3, 4, 5]
        ),
        "geo_altitude": sample_value(9100, None, NAN),
        "squawk": rng.choice(["7700", "7700", "7700", "7500", "1200", "7700 ", None]),
        "spi": sample_value(False, True, None),
        "position_source": sample_value(0, 3, None),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[len(rows) // 2]] * 40
    rng.shuffle(rows)
    return rows


def _generate_raw_states(rng: random.Random) -> list[dict]:
    rows = []
    for snapshot_id, size in zip(SNAPSHOTS, [150, 200, 20, 30, 250, 200, 12, 150]):
        positions = [0, 2**31 - 1, *rng.sample(range(1, 400), size)]
        overrides = (
            {"longitude": None} if snapshot_id == SNAPSHOT_WITHOUT_POSITIONS else {}
        )
        for position in positions:
            rows.append(
                _state(rng)
                | overrides
                | {"snapshot_id": snapshot_id, "state_pos": position}
            )
    return _with_duplicates(rng, rows)


def _generate_legacy_states(rng: random.Random) -> list[dict]:
    timestamps = ["20241231_235959", SNAPSHOTS[1], "20250227_010000"]
    timestamps += ["20250230_000000", "20250101_240000"]
    file_names = [f"flights_raw_{suffix}.parquet" for suffix in [*timestamps, "backup"]]
    file_names += [
        file_names[0] + ".tmp",
        file_names[0] + "\n",
        file_names[0].upper(),
        "z_" + file_names[0],
    ]
    rows = [
        _state(rng)
        | {
            "file_name": file_name,
            "state_pos": position,
            "time_position": rng.choice([17.9, -17.9, NAN, None, 1e30, 2.0**63]),
            "sensors": None,
            "position_source": rng.choice([1, 2**40, None]),
        }
        for file_name in file_names
        for position in range(8)
    ]
    return _with_duplicates(rng, rows)


def _generate_responses(rng: random.Random) -> list[dict]:
    def make_state_vectors(size: int) -> list[list]:
        states = (_state(rng).values() for _ in range(size))
        return [
            [None if value != value else value for value in state] for state in states
        ]

    valid_body = make_body(*make_state_vectors(3))
    bodies = [
        make_body(*make_state_vectors(205)),
        make_body(
            values(),
            values()[:6],
            [],
            values(last_contact="n/a", time_position=1741608000.0),
        ),
        make_body(
            values(
                last_contact=17.5, longitude="n/a", on_ground=1, position_source=2**40
            )
        ),
        json.dumps(
            {"states": make_state_vectors(2), "other": {"states": 1}},
            indent=1,
            ensure_ascii=False,
        ),
        *(
            make_body(*states)
            for states in ([], [values()[:16]], [values(), [*values(), 1]])
        ),
        *(
            make_body(values(), invalid_state)
            for invalid_state in (None, 7, "text", {})
        ),
        *(
            valid_body[:-1],
            valid_body[:40],
            valid_body + "}",
            valid_body + valid_body,
            valid_body + " x",
            f"[{valid_body}]",
        ),
        *(
            "{}",
            '{"states":null}',
            '{"states":"none"}',
            '{"states":""}',
            '{"states":{}}',
        ),
        *(None, "", "null", "[]", "<html></html>", "{'states':[]}"),
    ]
    rows = [
        make_response(index, body, day=index % 2) for index, body in enumerate(bodies)
    ]
    statuses = [None, 399, 400, 599, 600]
    rows += [
        make_response(100 + index, valid_body, 1, status)
        for index, status in enumerate(statuses)
    ]
    rows += [make_response(200, make_body(), 2), make_response(201, valid_body, 3, 503)]
    rows += [
        make_response(202, make_body(values(longitude=None)), 4),
        make_response(203, make_body(values()), -1.4),
    ]
    return _with_duplicates(rng, rows)


def _generate_legs(rng: random.Random) -> list[dict]:
    airports = ["XAAA", "aaa", " XBBB ", "BBB", "XCCC", "XDDD", "NEW", "XEEE", "", None]
    rows = []
    for leg_id in rng.sample(range(-50, 10**9), 500):
        for revision in rng.sample(range(5), rng.choice([1, 1, 2, 3])):
            day_offset = rng.choice([-4.5, -4.5, -4.5, -3.5, -10, -70])
            row = make_leg(
                leg_id,
                departs=day_offset * 1440
                + rng.choice([0, 60, 120, 240, 241, 480, -60, -120]),
                late=rng.choice([-16, -1, 0, 14.99, 15, 15, 30, 45, 45, 2000]),
                revision=revision,
                carrier=rng.choice(["AAA", "aa ", "BBB", "BB", "NEW", " ", None]),
                icao24=rng.choice(
                    ["000001", f"a{rng.randrange(25):05x}", "A00001", None]
                ),
                origin=rng.choice(airports),
                destination=rng.choice(airports),
                cancelled=rng.choice([False] * 6 + [True, None]),
            )
            if rng.random() < 0.3:
                time_columns = [
                    name for name in row if name.endswith(("_departure", "_arrival"))
                ]
                time_column = rng.choice(time_columns)
                row[time_column] = rng.choice(
                    [None, NOON - timedelta(9000), NOON + timedelta(40)]
                )
            rows.append(row)
    return _with_duplicates(rng, rows)


def write_edge_case_tables(
    output_dir: Path, seed: int = 1, empty: bool = False
) -> None:
    """Write the seven input tables as Parquet, with schemas but no rows if `empty` is set."""
    rng = random.Random(seed)
    locations = [(179.99, 10), (8.5, 47), (8.5, 47), (0, 90), (None, None), (NAN, 0)]
    airports = [
        dict(
            zip(
                schemas.AIRPORTS.names,
                ("X" + letter * 3, letter * 3, letter, "Alpha", *location),
            )
        )
        for letter, location in zip("ABCDEF", locations)
    ]
    carriers = [
        dict(zip(schemas.CARRIERS.names, (c * 3, c * 2, f"Air {c}"))) for c in "AC"
    ]
    threshold_sets = [
        ("usual", None, None, None),
        ("lax", 9e9, 9e9, 0),
        ("strict", 700.0, 9300.0, 100),
    ]
    tables = {
        "raw_states": (_generate_raw_states(rng), schemas.RAW_STATES),
        "legacy_states": (_generate_legacy_states(rng), LEGACY_SCHEMA),
        "api_responses": (_generate_responses(rng), schemas.RESPONSES),
        "flight_legs": (_generate_legs(rng), schemas.FLIGHT_LEGS),
        "airports": (airports, schemas.AIRPORTS),
        "carriers": (carriers, schemas.CARRIERS),
        "threshold_sets": (
            [dict(zip(schemas.THRESHOLD_SETS.names, row)) for row in threshold_sets],
            schemas.THRESHOLD_SETS,
        ),
    }
    for name, (rows, schema) in tables.items():
        write_parquet_file(
            output_dir / f"{name}.parquet", [] if empty else rows, schema
        )
