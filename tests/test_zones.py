"""Tests for loading the zone lookup CSV into the location dimension."""

from collections import Counter

import pytest

from farehouse.errors import InvalidInputError
from farehouse.sources.zones import read_zone_csv, write_zone_csv
from farehouse.warehouse.dimensions import load_location_csv, read_locations
from tests.samples import row_multiset, make_zones_df

ZONE_CSV_HEADER = '"LocationID","Borough","Zone","service_zone"'
# Synthetic names that CSV readers often parse incorrectly.
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "N/A",
    "null",
    "\\N",
    '"',
    '""',
    '"a"',
    'a,"b',
    "a\\",
    '\\"',
    " a ",
    "#a",
    "É\U0001f695",
]
EDGE_CASE_NAMES += [
    "\n",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\r",
    "a\n\n",
    "\ta",
    "a\x00b",
    "﻿a",
]


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    zones = [
        (location_id, name, name, name)
        for location_id, name in enumerate(EDGE_CASE_NAMES)
    ]
    write_zone_csv(make_zones_df(spark, zones), str(tmp_path / "zones"))
    assert row_multiset(read_zone_csv(spark, str(tmp_path / "zones"))) == Counter(zones)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_fully_quoted_csv_overwrites_dimension(warehouse, tmp_path, line_end):
    path = tmp_path / "zones.csv"
    for csv_rows in (
        ['9,"Gone","Gone","Gone"'],
        ['1,"N/A","Mill ""Lane"", Upper",""', '2,," Quay\\",'],
    ):
        path.write_bytes(line_end.join([ZONE_CSV_HEADER, *csv_rows, ""]).encode())
        load_location_csv(warehouse, str(path))
    assert row_multiset(read_locations(warehouse)) == {
        (1, "N/A", 'Mill "Lane", Upper', ""): 1,
        (2, None, " Quay\\", None): 1,
    }


@pytest.mark.parametrize("bad_row", ['1,"A","Again","Core"', ',"A","No id","Core"'])
def test_csv_with_duplicate_or_null_ids_does_not_overwrite_dimension(
    warehouse, tmp_path, bad_row
):
    path = tmp_path / "zones.csv"
    path.write_text(f'{ZONE_CSV_HEADER}\n1,"A","Quay","Core"\n')
    load_location_csv(warehouse, str(path))
    path.write_text(f"{path.read_text()}{bad_row}\n")
    with pytest.raises(InvalidInputError):
        load_location_csv(warehouse, str(path))
    assert read_locations(warehouse).count() == 1
