"""A synthetic dataset with a high density of edge cases.

Values are drawn from short lists, so ties, duplicate keys and boundary values are common. A third of
the rows are duplicates of one trip, and one month appears in both yellow schema versions.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from farehouse.services import GREEN, YELLOW
from tests.samples import make_raw_schema, make_raw_table, make_trip

ZONES = [
    (1, "Northside", "Old Harbour", "Core"),
    (2, "Northside", "Old Harbour", "Core"),
    (3, "Southside", ' Mill "Lane", Upper ', "Outer"),
    (4, "Southside", "Aérodrome\\Sud", "Airfield"),
    (5, None, None, "Airfield"),
    (6, "N/A", "", "N/A"),
    (7, "northside", "Two\nlines", None),
    (2**40, "Offshore", "Never visited", "Outer"),
]
REQUESTS = [
    (5, " YELLOW", " 2023 "),
    (1, None, None),
    (2, "green\t", "2022"),
    (3, "yellow", "２０２２"),
    (4, "green", "0022"),
    (6, "yellow", None),
    (7, "", "22"),
]
MONTHS = [(2021, 1), (2021, 12), (2022, 1), (2022, 2), (2022, 11), (2023, 1), (2023, 2)]
DAYS = [
    datetime(*day)
    for day in [
        (2021, 1, 1),
        (2021, 12, 31),
        (2022, 1, 1),
        (2022, 1, 31),
        (2022, 12, 1),
    ]
]

# Each column has a pair of lists: (typical values, edge-case values).
AMOUNTS = (
    [10.0, 10.0, 10.0, 10.5, 12.0, 80.0],
    [None, nan, inf, 0.0, -0.0, 1.005, -2.675, 0.004, 9e15, 1e16],
)
FEES = ([0.0, 0.0, 0.0, 0.01], [None, nan, -0.5, 0.125, 9e15])
COLUMN_VALUE_CHOICES = {
    "vendorid": ([1, 2], [None, 9, -1, 2**53, 2**53 + 1]),
    "passenger_count": ([1], [None, nan, 1.9, -0.9, 2147483647.5, 2147483648.0, -inf]),
    "trip_distance": (
        [1.0, 2.0, 2.5],
        [None, nan, inf, 0.0, -0.0, -3.0, 100.0, 100.5, 500.0, 501.0],
    ),
    "ratecodeid": ([1, 1, 2], [None, nan, 1.5, 99, 3e9]),
    "store_and_fwd_flag": (["N", "N", "Y"], [None, "", " N", "y", "Ｎ", "N" * 3000]),
    "pulocationid": ([1, 1, 2, 3, 4, 5], [None, 6, 7, 999, -1, 2**40]),
    "dolocationid": ([1, 2, 2, 3, 4, 6], [None, 5, 7, 999, -1, 2**40]),
    "payment_type": ([1, 1, 2], [None, 0, 4, 9]),
    "trip_type": ([1, 2], [None, nan]),
    "fare_amount": AMOUNTS,
    "total_amount": AMOUNTS,
    "tip_amount": ([0.0, 2.0, 2.1], AMOUNTS[1]),
    **dict.fromkeys(
        [
            "extra",
            "mta_tax",
            "tolls_amount",
            "ehail_fee",
            "airport_fee",
            "district_fee",
        ],
        FEES,
    ),
}


def _pick_value(rng: random.Random, typical_values: list, edge_values: list):
    return rng.choice(edge_values if rng.random() < 0.12 else typical_values)


def _generate_trip_variants(rng: random.Random) -> list[dict]:
    """Generate a trip, often with a duplicate, a reversal, time-shifted copies or trips with colliding keys."""
    day = _pick_value(rng, DAYS, [datetime(1969, 12, 31), datetime(2036, 2, 29)])
    offset = rng.choice([0, 6, 12, 23, 23.5]) * 3600 + rng.choice(
        [0, 0, 60, 61, 1800, 1800.000001, 3600]
    )
    pickup = day + timedelta(seconds=offset)
    duration = _pick_value(
        rng, [60, 600, 900.5, 1800, 3600], [0, -60, 59, 10800, 10801, 86400, 86401]
    )
    row = {
        name: _pick_value(rng, *choices)
        for name, choices in COLUMN_VALUE_CHOICES.items()
    }
    row |= {
        "pickup": _pick_value(rng, [pickup], [None, pickup]),
        "dropoff": pickup + timedelta(seconds=duration),
    }
    variants = [
        [],
        [row],
        [
            row
            | {
                "total_amount": row["total_amount"] and -row["total_amount"],
                "payment_type": 4,
            }
        ],
        [
            row | {"pickup": pickup + timedelta(seconds=shift)}
            for shift in (60, 120, 181)
        ],
        [
            row | {"pulocationid": 3, "dolocationid": None},
            row | {"pulocationid": None, "dolocationid": 3},
        ],
        [
            row | {"pickup": pickup, "dropoff": None},
            row | {"pickup": None, "dropoff": pickup},
        ],
    ]
    return [row, *rng.choice(variants)]


def _sample_trips_into_files(
    rng: random.Random, pool: list[dict], count: int, files: list[dict]
) -> list[dict]:
    hot_key_trip = make_trip(pulocationid=1, dolocationid=2)
    return [
        (hot_key_trip if rng.random() < 1 / 3 else rng.choice(pool)) | rng.choice(files)
        for _ in range(count)
    ]


def _fits_newer_layout(row: dict) -> bool:
    codes = [
        row[name]
        for name in (
            "vendorid",
            "passenger_count",
            "ratecodeid",
            "pulocationid",
            "dolocationid",
        )
    ]
    return all(code is None or isinstance(code, int) and code < 2**31 for code in codes)


def _generate_zone_editions(rng: random.Random) -> pa.Table:
    """Generate snapshots that drop, duplicate and rename zones, with effective times equal to many pickup times."""
    entries = [
        {
            "effective_at": day,
            "locationid": zone_id,
            "borough": borough,
            "zone_name": name,
            "service_zone": service_zone,
        }
        for day in DAYS
        for zone_id, borough, base_name, service_zone in rng.choices(
            [*ZONES, (999, "New", "New", "Core")], k=16
        )
        for name in [
            rng.choice([base_name, base_name, base_name, None, f"{base_name} "])
        ]
    ]
    entry_ids = rng.sample(range(len(entries)), len(entries))
    return pa.Table.from_pylist(
        [{"entry_id": entry_id} | entry for entry_id, entry in zip(entry_ids, entries)]
    )


def write_edge_case_dataset(output_dir: Path, size: int = 1500) -> str:
    rng = random.Random(7)
    pool = [row for _ in range(size // 3) for row in _generate_trip_variants(rng)]
    months = [{"file_year": year, "file_month": month} for year, month in MONTHS]
    v2_months = [{"file_year": 2023, "file_month": month} for month in (2, 3, 5)]
    resent_files = [
        {"file_year": 2022, "file_month": month, "revision": revision}
        for month, revision in [(1, 2), (1, 3), (2, 2), (7, 3)]
    ]
    partition_types = {"file_year": pa.int32(), "file_month": pa.int32()}
    v1_types = {"payment_type": pa.int64()}
    v2_types = v1_types | dict.fromkeys(
        ["vendorid", "pulocationid", "dolocationid"], pa.int32()
    )
    v2_types |= {
        "passenger_count": pa.int64(),
        "ratecodeid": pa.int64(),
        "district_fee": pa.float64(),
    }
    v2_pool = [row for row in pool if _fits_newer_layout(row)]
    request_ids, services, years = zip(*REQUESTS)
    tables = {
        "green_trips": make_raw_table(
            GREEN,
            _sample_trips_into_files(rng, pool, size // 2, months),
            make_raw_schema(GREEN, **partition_types),
        ),
        "yellow_trips": make_raw_table(
            YELLOW,
            _sample_trips_into_files(rng, pool, size, months),
            make_raw_schema(YELLOW, **v1_types, **partition_types),
        ),
        "yellow_trips_v2": make_raw_table(
            YELLOW,
            _sample_trips_into_files(rng, v2_pool, size // 5, v2_months),
            make_raw_schema(YELLOW, **v2_types, **partition_types),
        ),
        "yellow_resends": make_raw_table(
            YELLOW,
            _sample_trips_into_files(rng, pool, size // 2, resent_files),
            make_raw_schema(YELLOW, **v1_types, **partition_types, revision=pa.int32()),
        ),
        "zone_lookup": pa.table(
            list(zip(*ZONES)), ["locationid", "borough", "zone_name", "service_zone"]
        ),
        "zone_editions": _generate_zone_editions(rng),
        "load_requests": pa.table(
            [
                request_ids,
                [datetime(2023, 9, day) for day in request_ids],
                services,
                years,
            ],
            ["request_id", "requested_at", "service_arg", "year_arg"],
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
